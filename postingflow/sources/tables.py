"""Batch and streaming readers for a data directory with one `<table>.parquet` file or directory per table."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from postingflow.schemas import Table
from postingflow.sources import files


def table_path(data_dir: str, table: Table) -> str:
    return posixpath.join(data_dir, f"{table.name}.parquet")


def get_columns_on_disk(spark: SparkSession, path: str, table: Table) -> list[str]:
    """Return the declared columns present in the files. Older exports lack columns added to the schema later."""
    available_columns = set(spark.read.parquet(path).columns)
    return [name for name in table.columns if name in available_columns]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(table.ddl()).parquet(table_path(data_dir, table))


def read_optional_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist in `data_dir`."""
    table_exists = files.exists(spark, table_path(data_dir, table))
    return read_table(spark, data_dir, table) if table_exists else table.empty(spark)


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, oldest files first."""
    path = table_path(data_dir, table)
    reader = spark.readStream.schema(table.ddl())
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file stream source accepts a directory or a glob pattern, but not a plain file path.
        path = posixpath.join(data_dir, f"{{{posixpath.basename(path)}}}")
    return reader.parquet(path)
