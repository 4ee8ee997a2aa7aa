"""Test helpers for building small input tables and comparing results. All postings and employers are fictional."""

import hashlib
import io
import json
import math
import re
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postingflow import schemas
from postingflow.schemas import Table
from postingflow.sources.store import Store

INPUT_TABLES = (
    schemas.POSTINGS,
    schemas.RAW_JOBS,
    schemas.JOBS,
    schemas.FEED_PAGES,
    schemas.JOB_DETAILS,
    schemas.BOARD_CHECKS,
    schemas.COMPANY_SLUGS,
    schemas.WATCH_LIST,
    schemas.TRUST_RECORDS,
    schemas.ROLE_RUBRICS,
    schemas.JOB_ADVERTS,
    schemas.RESUMES,
)


def day(number: int, **offset: float) -> datetime:
    """Return the daily run timestamp for the given day of September 2026, shifted by the timedelta kwargs `offset`."""
    return datetime(2026, 8, 31, 6, tzinfo=UTC) + timedelta(days=number, **offset)


def make_arrow_table(table: Table, records) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(table.ddl()))
    return pa.Table.from_pylist(
        [{**table.defaults, **record} for record in records], schema
    )


def frame(spark: SparkSession, table: Table, records) -> DataFrame:
    """Build a DataFrame from dicts, filling missing columns with the table's defaults."""
    return spark.createDataFrame(make_arrow_table(table, records))


def seed(store: Store, raw_jobs=(), jobs=()) -> Store:
    """Append records to the store's `raw_jobs` and `jobs` tables."""
    with store.transaction() as transaction:
        transaction.append(
            schemas.RAW_JOBS, frame(store.spark, schemas.RAW_JOBS, raw_jobs)
        )
        transaction.append(schemas.JOBS, frame(store.spark, schemas.JOBS, jobs))
    return store


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def force_broadcast_failure(spark: SparkSession):
    """Return a context manager in which Spark still plans broadcasts but fails when it executes one."""
    return settings(spark, {"spark.sql.maxBroadcastTableSize": "1"})


def rows(df: DataFrame, *columns: str) -> list[dict]:
    """Collect a DataFrame as dicts with timezone-aware timestamps."""
    return (df.select(*columns) if columns else df).toArrow().to_pylist()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted((tuple(row.values()) for row in rows(df, *columns)), key=_order)


def count_size_estimate_digits(df: DataFrame) -> int:
    """Return the digit count of the plan's largest size estimate, or 0 if all are small enough to print with a unit."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("cost")
    return max(
        (
            int(exponent) + 1
            for exponent in re.findall(r"sizeInBytes=[\d.]+E\+(\d+)", plan.getvalue())
        ),
        default=0,
    )


def evaluate_expression(
    spark: SparkSession, schema: str, inputs, expression: Column
) -> list:
    """Evaluate `expression` for each input, given as a tuple or a single value."""
    indexed_rows = [
        (index, *(value if isinstance(value, tuple) else (value,)))
        for index, value in enumerate(inputs)
    ]
    result_df = spark.createDataFrame(indexed_rows, f"index int, {schema}").select(
        "index", expression.alias("value")
    )
    return [value for _, value in collect_sorted(result_df)]


def make_posting(seq: int, **overrides) -> dict:
    defaults = dict(
        ingest_seq=seq,
        run_at=day(1),
        source="himalayas",
        title="Data Engineer",
        company="Acme",
        url="https://jobs.example/1",
        location="Remote",
        description="<p>Python, SQL and Airflow</p>",
    )
    return {**defaults, "scraped_at": overrides.get("run_at", day(1)), **overrides}


def hash_of(record: dict) -> str:
    parts = (
        record["title"].strip().lower(),
        record["company"].strip().lower(),
        record["url"].strip(),
    )
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def job(number: int, **overrides) -> dict:
    """Build a record that is valid for both the `jobs` and `raw_jobs` tables."""
    defaults = dict(
        job_hash=hashlib.sha256(str(number).encode()).hexdigest(),
        id=number,
        raw_job_id=number,
        title="Data Engineer",
        company="Acme",
        company_name="Acme",
        location="Remote",
        is_remote=True,
        experience_level="mid",
        ranking_score=50.0,
        source="himalayas",
        url=f"https://jobs.example/{number}",
        created_at=day(0),
        is_processed=True,
    )
    return {**defaults, **overrides}


def make_page(seq: int, source: str, elements=None, **overrides) -> dict:
    body = json.dumps(elements if source == "wfhng" else {"jobs": elements})
    defaults = dict(
        page_seq=seq,
        run_at=day(1),
        source=source,
        feed_key="data",
        page_no=1,
        status=200,
        fetched_at=day(1),
    )
    return {**defaults, "body": body, **overrides}


def make_detail(seq: int, job_id: str, content, **overrides) -> dict:
    defaults = dict(
        detail_seq=seq,
        run_at=day(1),
        feed_key="data",
        job_id=job_id,
        status=200,
        fetched_at=day(1),
    )
    return {**defaults, "body": json.dumps({"content": content}), **overrides}


def check(seq: int, slug: str, titles, **overrides) -> dict:
    body = json.dumps({"jobs": [{"title": title} for title in titles]})
    return {
        **dict(
            check_seq=seq,
            run_at=day(1),
            slug=slug,
            status=200,
            body=body,
            fetched_at=day(1),
        ),
        **overrides,
    }


def run_duckdb_query(sql: str, data_dir: Path):
    """Run `sql` in DuckDB against the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = data_dir / f"{table.name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def _order(row: tuple) -> tuple:
    return tuple(
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that two collections of tuples are equal, ignoring order and floating-point rounding error."""
    actual = sorted(actual, key=_order)
    expected = sorted(expected, key=_order)
    for actual_row, expected_row in zip(actual, expected):
        normalized_row = tuple(
            (
                expected_value
                if isinstance(value, float)
                and isinstance(expected_value, float)
                and math.isclose(value, expected_value)
                else value
            )
            for value, expected_value in zip(actual_row, expected_row, strict=True)
        )
        assert normalized_row == expected_row
    assert len(actual) == len(expected)
