"""Shared query helpers: the default as-of timestamp, scratch stores and temporary databases."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from postingflow.plans.maintenance import register_tables
from postingflow.schemas import JOBS, RAW_JOBS, Table
from postingflow.session import new_scratch_path
from postingflow.sources.store import Store
from postingflow.sources.tables import read_table

# Default "current time" for queries, fixed so that results are reproducible.
DEFAULT_AS_OF = datetime(2026, 8, 31, 7, tzinfo=UTC)


def create_scratch_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Create a scratch store seeded with the given tables from `data_dir`."""
    store = Store(spark, new_scratch_path(spark, "store"))
    register_tables(data_dir, store, *tables)
    return store


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[str]:
    """Yield the name of a temporary catalog database and drop it on exit. DataFrames of its views remain valid."""
    name = f"trial_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {{folder}}",
        folder=new_scratch_path(spark, "database"),
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


def read_jobs_and_raw_jobs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the `jobs` and `raw_jobs` tables directly from `data_dir`, for read-only reports."""
    return read_table(spark, data_dir, JOBS), read_table(spark, data_dir, RAW_JOBS)
