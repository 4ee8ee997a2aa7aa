"""Corpus-wide counts for every word, shingle or window of every document, without a Spark row for each.

Documents are packed into compressed blocks of a few megabytes, one row each. In an `exchange`, every
block pre-aggregates its keys and sends each shard the slice that falls in the shard's hash range.
The shard returns one reply per entry, and the replies are joined back to the block in request order.

Keys are shuffled without document ids, and even the hottest key produces only one entry per block.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from postingflow.llm.arrays import to_binary_array, flatten_bytes, group, run_bounds
from postingflow.llm.tasks import (
    Columns,
    as_arrow_schema,
    map_batches,
    checkpoint_and_free_shuffle,
)

BLOCK = "block"
BLOCK_BYTES = 8 << 20
SHARD_ENTRIES = 1 << 20

# This many blocks hold as much text as one default-sized Spark input split.
MOST_PER_TASK = 16

# A deserialized block: its id under `BLOCK`, and its tables and arrays keyed by column name.
Block = dict
Parts = Mapping[str, pa.Table | np.ndarray]
Entries = Mapping[str, np.ndarray]
Layout = Mapping[str, type]

# `Layout` type for mostly small counts. Each is encoded as one byte; large values go to an int64 overflow column.
COUNT = int
_LARGE = 255


def _serialize_part(part: pa.Table | np.ndarray) -> bytes:
    if isinstance(part, np.ndarray):
        # Byte planes compress far better than whole integers, whose high bytes rarely change.
        planes = np.ascontiguousarray(part).view(np.uint8).reshape(-1, part.itemsize).T
        part = pa.table(
            {str(index): plane for index, plane in enumerate(planes)},
            metadata={"dtype": part.dtype.str},
        )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, part.schema, options=options) as writer:
        writer.write_table(part.combine_chunks())
    return sink.getvalue().to_pybytes()


def _deserialize_part(frozen: pa.Buffer) -> pa.Table | np.ndarray:
    table = pa.ipc.open_stream(
        frozen, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
    dtype = (table.schema.metadata or {}).get(b"dtype")
    if not dtype:
        return table
    return (
        np.column_stack([plane.to_numpy() for plane in table.columns])
        .ravel()
        .view(dtype.decode())
    )


def _block_schema(parts: Iterable[str], first: str = f"{BLOCK} int") -> str:
    return ", ".join([first, *(f"`{name}` binary" for name in parts)])


def _serialize_row(parts: Parts) -> Columns:
    return {name: [_serialize_part(part)] for name, part in parts.items()}


def deal(rows: DataFrame, number: str, count: int) -> DataFrame:
    """Repartition round-robin by the id column `number`, whose values are below `count`.

    Hash partitioning so few, large keys would cause skew. The partition count exceeds the session's
    shuffle partitions when needed to cap each task at `MOST_PER_TASK` ids, so task size does not grow
    with the corpus.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionById(
        max(min(count, shuffle_partitions), math.ceil(count / MOST_PER_TASK), 1), number
    )


@dataclass(frozen=True)
class Packed:
    """`count` checkpointed blocks with ids starting at 0. `n_bytes` is the total size of the source rows."""

    blocks: DataFrame
    count: int
    n_bytes: int

    def plus(self, *parts: DataFrame) -> "Packed":
        """Left-join `parts` to the blocks. Each DataFrame must have at most one row per block."""
        parts_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts
        )
        blocks, parts_df = deal(self.blocks, BLOCK, self.count), deal(
            parts_df, BLOCK, self.count
        )
        if len(parts) > 1:
            # Combine the parts first: each separate join would hold its own sort buffer and copy of the block.
            agg_exprs = (
                F.first(name, ignorenulls=True).alias(name)
                for name in parts_df.drop(BLOCK).columns
            )
            parts_df = parts_df.groupBy(BLOCK).agg(*agg_exprs)
        return replace(self, blocks=blocks.join(parts_df.hint("merge"), BLOCK, "left"))


def pack_blocks(
    rows: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    split: Callable[[pa.Table], Parts] = lambda table: {"rows": table},
    parts: Sequence[str] = ("rows",),
) -> Packed:
    """Pack `rows` into checkpointed blocks, using `split` to turn each block's rows into the named `parts`."""

    def serialize_block(table: pa.Table) -> Columns:
        return {"bytes": [table.nbytes], **_serialize_row(split(table))}

    serialized_df = map_batches(
        rows, serialize_block, _block_schema(parts, first="bytes long"), block_bytes
    )
    # The low bits of this id are the row index within the partition.
    row_index = (monotonically_increasing_id() % (1 << 31)).cast("int")
    blocks = checkpoint_and_free_shuffle(
        serialized_df.withColumns({"task": spark_partition_id(), BLOCK: row_index})
    )
    task_stats = blocks.groupBy("task").agg(F.count("*"), F.sum("bytes")).collect()
    counts = {task: count for task, count, _ in task_stats}
    offsets = list(
        accumulate(
            (counts.get(task, 0) for task in range(max(counts, default=0) + 1)),
            initial=0,
        )
    )
    block_id = from_json(lit(json.dumps(offsets)), "array<int>")[col("task")] + col(
        BLOCK
    )
    return Packed(
        blocks.select(block_id.alias(BLOCK), *parts),
        offsets[-1],
        sum(n_bytes for *_, n_bytes in task_stats),
    )


def map_blocks(
    blocks: DataFrame, func: Callable[[Block], Columns], schema: StructType | str
) -> DataFrame:
    """Apply `func` to each deserialized block and return the resulting rows."""
    arrow_schema = as_arrow_schema(schema)

    def deserialize_cell(cell: pa.Scalar):
        return (
            _deserialize_part(cell.as_buffer())
            if isinstance(cell, pa.BinaryScalar)
            else cell.as_py()
        )

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                block = {
                    name: deserialize_cell(batch[name][index])
                    for name in batch.schema.names
                }
                yield from pa.table(func(block), schema=arrow_schema).to_batches()

    return blocks.mapInArrow(process_batches, schema)


def derive_blocks(
    packed: Packed, func: Callable[[Block], Parts], parts: Sequence[str]
) -> Packed:
    """Return checkpointed blocks with the same ids, holding the `parts` that `func` computes from each block."""

    def derive_block(block: Block) -> Columns:
        return {BLOCK: [block[BLOCK]], **_serialize_row(func(block))}

    return replace(
        packed,
        blocks=checkpoint_and_free_shuffle(
            map_blocks(packed.blocks, derive_block, _block_schema(parts))
        ),
    )


def _message_schema(layout: Layout) -> str:
    overflow_columns = [
        f"large_{name}" for name, dtype in layout.items() if dtype is COUNT
    ]
    return f"shard int, {_block_schema([*layout, *overflow_columns])}"


def _split_messages(entries: Entries, layout: Layout, bounds: np.ndarray) -> Columns:
    messages = {}
    for name, dtype in layout.items():
        values = entries[name]
        if dtype is COUNT:
            overflow = np.flatnonzero(values >= _LARGE)
            messages[f"large_{name}"] = to_binary_array(
                values[overflow].astype(np.int64), np.searchsorted(overflow, bounds)
            )
            values = np.minimum(values, _LARGE)
            dtype = np.uint8
        messages[name] = to_binary_array(values.astype(dtype, copy=False), bounds)
    return messages


def _concat_messages(messages: pa.Table, layout: Layout) -> Entries:
    def read_values(name: str, dtype: type) -> np.ndarray:
        return flatten_bytes(messages[name])[0].view(dtype)

    def read_counts(name: str) -> np.ndarray:
        counts = read_values(name, np.uint8).astype(np.int64)
        counts[counts == _LARGE] = read_values(f"large_{name}", np.int64)
        return counts

    return {
        name: read_counts(name) if dtype is COUNT else read_values(name, dtype)
        for name, dtype in layout.items()
    }


def exchange(
    packed: Packed,
    ask: Callable[[Block], Entries],
    request: Layout,
    answer: Callable[[Entries], Entries],
    reply: Layout,
    expected_entries: int,
) -> DataFrame:
    """Shuffle each block's requests to shards and return the checkpointed replies as parts for `Packed.plus`.

    `ask` returns equal-length arrays, including `key`, which holds 64-bit hashes in ascending order.
    The arrays are cast to the types in `request`. A key cast to 32 bits keeps its low half; the high
    half determines its shard. `answer` receives all entries of a shard, ordered by block, and returns
    the arrays declared in `reply`.
    """
    num_shards = max(math.ceil(expected_entries / SHARD_ENTRIES), 1)
    request_schema = _message_schema(request)
    reply_schema = _message_schema(reply)
    reply_arrow_schema = as_arrow_schema(reply_schema)
    parts_arrow_schema = as_arrow_schema(_block_schema(reply))

    def build_requests(block: Block) -> Columns:
        entries = ask(block)
        shard_ids = ((entries["key"] >> 32) * np.uint64(num_shards) >> 32).view(
            np.int64
        )
        bounds = run_bounds(shard_ids)
        if not len(shard_ids):
            # Send an empty request so that a block with no entries still has a reply to join to.
            shard_ids = np.array([block[BLOCK] % num_shards])
            bounds = np.zeros(2, np.int64)
        block_ids = np.full(len(bounds) - 1, block[BLOCK])
        return {
            "shard": shard_ids[bounds[:-1]],
            BLOCK: block_ids,
            **_split_messages(entries, request, bounds),
        }

    def handle_requests(messages: pa.Table) -> pa.Table:
        messages = messages.sort_by(BLOCK)
        bounds = flatten_bytes(messages["key"])[1] // np.dtype(request["key"]).itemsize
        replies = _split_messages(
            answer(_concat_messages(messages, request)), reply, bounds
        )
        return pa.table(
            {"shard": messages["shard"], BLOCK: messages[BLOCK], **replies},
            schema=reply_arrow_schema,
        )

    def merge_replies(messages: pa.Table) -> pa.Table:
        parts = _concat_messages(messages.sort_by("shard"), reply)
        return pa.table(
            {BLOCK: messages[BLOCK][:1], **_serialize_row(parts)},
            schema=parts_arrow_schema,
        )

    requests_df = deal(
        map_blocks(packed.blocks, build_requests, request_schema), "shard", num_shards
    )
    replies_df = deal(
        requests_df.groupBy("shard").applyInArrow(handle_requests, reply_schema),
        BLOCK,
        packed.count,
    )
    return checkpoint_and_free_shuffle(
        replies_df.groupBy(BLOCK).applyInArrow(merge_replies, _block_schema(reply))
    )


def find_duplicates(
    packed: Packed,
    fingerprints: Callable[[Block], tuple[np.ndarray, np.ndarray]],
    expected_entries: int,
) -> DataFrame:
    """Flag the 128-bit `fingerprints` that occur more than once in the corpus. Read the result with `is_duplicate`."""

    def count_fingerprints(block: Block) -> Entries:
        key, check = fingerprints(block)
        first_indices, group_ids = group(key, check)
        return {
            "key": key[first_indices],
            "check": check[first_indices],
            "count": np.minimum(np.bincount(group_ids), 2),
        }

    def flag_duplicates(entries: Entries) -> Entries:
        _, group_ids = group(entries["key"], entries["check"])
        return {"repeated": np.bincount(group_ids, entries["count"])[group_ids] > 1}

    request = {"key": np.uint64, "check": np.uint64, "count": np.uint8}
    return exchange(
        packed,
        count_fingerprints,
        request,
        flag_duplicates,
        {"repeated": np.bool_},
        expected_entries,
    )


def is_duplicate(
    block: Block, fingerprints: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return whether each fingerprint the block passed to `find_duplicates` occurs more than once in the corpus."""
    return block["repeated"][group(*fingerprints)[1]]
