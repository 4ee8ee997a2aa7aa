"""Helpers for running vectorised functions over DataFrame text and checkpointing results between jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postingflow.session import materialize

# Name of the struct that holds the caller's passthrough columns, so they cannot collide with intermediate columns.
ROW_ID = "row"

Columns = Mapping[str, np.ndarray | pa.Array | pa.ChunkedArray | list]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared checkpoint directory and immediately delete its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        # The setting is read when a DataFrame is created, so create a new one.
        df = df.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)
    return materialize(df)


def wrap(docs: DataFrame, without: Iterable[str], **inputs: Column) -> DataFrame:
    """Select an operator's named `inputs` and a `ROW_ID` struct of all columns except those in `without`."""
    passthrough_cols = [
        col("`" + name.replace("`", "``") + "`") for name in docs.drop(*without).columns
    ]
    return docs.select(
        struct(*passthrough_cols).alias(ROW_ID),
        *(column.alias(name) for name, column in inputs.items()),
    )


def pack_text_rows(docs: DataFrame, result_schema: str, **inputs: Column) -> DataFrame:
    """Apply `wrap` for an operator that replaces `text` with the columns of `result_schema`."""
    return wrap(
        docs,
        ["text", *StructType.fromDDL(result_schema).names],
        text=col("text").cast("string"),
        **inputs,
    )


def row_join_key(doc_id: Column, content_hash: Column) -> Column:
    """Build the key for joining results back to their rows.

    The full id is included because a hash alone would collide across billions of rows.
    Null ids match each other, and keys sort by hash first.
    """
    return struct(content_hash.alias("hash"), doc_id.alias("doc_id"))


def unpack_rows(rows: DataFrame) -> DataFrame:
    return rows.select(f"{ROW_ID}.*", *rows.drop(ROW_ID).columns)


def schema_with_row_struct(rows: DataFrame, result_schema: str) -> StructType:
    """Return `result_schema` with the `ROW_ID` struct field of `rows` prepended."""
    return StructType([rows.schema[ROW_ID], *StructType.fromDDL(result_schema)])


def as_arrow_schema(schema: StructType | str) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def rebatch(batches: Iterable[pa.RecordBatch], batch_bytes: int) -> Iterator[pa.Table]:
    """Regroup rows into tables of about `batch_bytes`. Oversized rows are never split."""
    buffer, remaining_bytes = [], batch_bytes
    for batch in batches:
        text_columns = [
            column
            for column in batch.columns
            if column.type in (pa.string(), pa.binary())
        ]
        text_bytes = sum(
            pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
            for column in text_columns
        )
        other_bytes_per_row = max(batch.nbytes - int(np.sum(text_bytes)), 0) // max(
            len(batch), 1
        )
        cumulative_bytes = np.cumsum(
            text_bytes + np.full(len(batch), other_bytes_per_row + 1)
        )
        start, consumed_bytes = 0, 0
        while start < len(batch):
            end = min(
                int(np.searchsorted(cumulative_bytes, consumed_bytes + remaining_bytes))
                + 1,
                len(batch),
            )
            buffer.append(batch.slice(start, end - start))
            remaining_bytes -= cumulative_bytes[end - 1] - consumed_bytes
            start = end
            consumed_bytes = cumulative_bytes[end - 1]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining_bytes = [], batch_bytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.Table], Columns],
    schema: StructType | str,
    batch_bytes: int = 1 << 20,
) -> DataFrame:
    """Apply `func` to tables of about `batch_bytes`, so that memory use is independent of partition size."""
    arrow_schema = as_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch(batches, batch_bytes):
            yield from pa.table(func(table), schema=arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.ChunkedArray], Columns],
    result_schema: str,
    batch_bytes: int = 1 << 20,
) -> DataFrame:
    """Replace `text` with the columns that `func` computes from it, one output row per input row."""
    rows = pack_text_rows(docs, result_schema)
    schema = schema_with_row_struct(rows, result_schema)
    return unpack_rows(
        map_batches(
            rows,
            lambda table: {ROW_ID: table[ROW_ID], **func(table["text"])},
            schema,
            batch_bytes,
        )
    )
