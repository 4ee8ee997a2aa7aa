"""Read and write company lists as JSON, the format used for sharing and manual editing."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    format_string,
    from_json,
    lit,
    ltrim,
    octet_length,
    parse_json,
    raise_error,
    struct,
    to_json,
    try_variant_get,
    when,
    zeroifnull,
)

from postingflow.functions.columns import with_column_once
from postingflow.functions.payloads import string_value
from postingflow.operators.skew import lookup_join
from postingflow.schemas import Table
from postingflow.session import describe_error, materialize
from postingflow.sources import files

MAX_ARRAY_BYTES = 64 << 20


class CompanyListReadError(ValueError):
    """Raised when a company list is missing or contains malformed JSON."""


def write_json_lines(entries_df: DataFrame, path: str) -> None:
    """Write entries with a non-null slug to a new directory as JSON Lines."""
    entries_df.filter(col("slug").isNotNull()).write.json(path)


def write_json_array(
    entries_df: DataFrame, path: str, most_bytes: int = MAX_ARRAY_BYTES
) -> None:
    """Write entries with a non-null slug as one JSON array for manual editing. Raises if it exceeds `most_bytes`."""
    lines_df = entries_df.filter(col("slug").isNotNull()).select(
        to_json(struct("*")).alias("line")
    )
    if (
        lines_df.agg(zeroifnull(F.sum(octet_length("line") + 4))).first()[0] + 4
        > most_bytes
    ):
        raise ValueError(f"the list takes over {most_bytes} bytes; write it as lines")
    body = ",".join(f"\n  {line}" for (line,) in sorted(lines_df.collect()))
    files.write_text(entries_df.sparkSession, path, f"[{body}\n]\n")


def read_company_list(
    spark: SparkSession,
    path: str,
    table: Table,
    most_array_bytes: int = MAX_ARRAY_BYTES,
) -> DataFrame:
    """Read a company list using the schema of `table`.

    Each file may contain JSON Lines or a single JSON array, and each entry may be an object or a
    plain slug string. Arrays are not splittable, so files larger than `most_array_bytes` must use
    JSON Lines. Entries without a slug are dropped, but malformed JSON raises an error instead of
    being skipped. The byte-order mark (BOM) that some editors add is ignored.
    """
    text = col("value")
    file_path = col("_metadata.file_path").alias("file")
    text_without_bom = ltrim(text, lit("\ufeff")).alias("value")
    is_array_start = text.rlike(r"\A\s*+\[")
    small_files_df = spark.read.text(path, wholetext=True).filter(
        col("_metadata.file_size") <= most_array_bytes
    )
    arrays_df = small_files_df.select(text_without_bom, file_path).filter(
        is_array_start
    )
    lines_df = lookup_join(
        spark.read.text(path).select(text_without_bom, file_path),
        arrays_df.select("file"),
        ["file"],
        "left_anti",
    )

    oversized_array_error = raise_error(
        format_string("%s must have one entry per line", "file")
    )
    parsed_entry = parse_json(
        when(is_array_start, oversized_array_error).when(text.rlike(r"\S"), text)
    )
    elements_df = arrays_df.select(
        explode(from_json(text, "array<variant>", {"mode": "FAILFAST"}))
    )
    entries_df = (
        with_column_once(lines_df, "entry", parsed_entry)
        .select("entry")
        .union(elements_df)
    )

    def extract_field(name: str) -> Column:
        value = try_variant_get("entry", f"$.{name}", table.columns[name])
        return coalesce(value, string_value(col("entry"))) if name == "slug" else value

    return entries_df.select(
        [extract_field(name).alias(name) for name in table.columns]
    ).filter(col("slug").isNotNull())


def load_company_list(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Materialize `read_company_list` so that a malformed list fails before a job processes any of it."""
    try:
        return materialize(read_company_list(spark, path, table))
    except (PySparkException, Py4JJavaError) as error:
        raise CompanyListReadError(
            f"the list {path} cannot be read: {describe_error(error)}"
        ) from error
