"""Generate synthetic, deliberately corrupted copies of the sample tables for testing.

Only the schema guarantees are preserved: keys stay non-null and unique, and rows that share a sequence
number stay exact duplicates. Other cells are randomly set to null or extreme values, and hot keys add data skew.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import INPUT_TABLES, day

_NON_NULL_COLUMNS = {
    "ingest_seq",
    "run_at",
    "id",
    "job_hash",
    "page_seq",
    "page_no",
    "feed_key",
    "fetched_at",
    "detail_seq",
    "job_id",
    "check_seq",
    "resume_id",
    "postings.scraped_at",
    "postings.source",
    "raw_jobs.source",
    "feed_pages.source",
    "board_checks.slug",
}
_UNMODIFIED_TABLES = ("watch_list", "role_rubrics")
_LANDING_TABLES = (
    "feed_pages",
    "job_details",
    "board_checks",
    "company_slugs",
    "watch_list",
)

_EDGE_CASE_STRINGS = [
    "",
    " ",
    " x\t",
    "unknown",
    "UNKNOWN ",
    "all",
    "100% {x}",
    "🚀",
    "Ａ",
    "null",
    "{}",
    "[]",
    '{"jobs":[[{}],"{}"]}',
]
_EDGE_CASE_NUMBERS = [0.0, -1.0, 0.5, 44.999, 45.0, 79.5, 100.5, 2.5e8]

_HOT_KEY_VALUES = {
    "postings": dict(
        title="Junior Data Engineer", company="Flood", url="https://flood.example/1"
    ),
    "jobs": dict(
        company_name="Flood",
        url="https://flood.example/1",
        ranking_score=50.0,
        raw_job_id=None,
    ),
    "feed_pages": dict(feed_key="data"),
    "board_checks": dict(slug="flood"),
    "company_slugs": dict(slug="flood"),
}


def _random_edge_case_value(rng: random.Random, data_type: pa.DataType):
    if pa.types.is_string(data_type):
        return rng.choice(_EDGE_CASE_STRINGS)
    if pa.types.is_floating(data_type):
        return rng.choice(_EDGE_CASE_NUMBERS)
    if pa.types.is_timestamp(data_type):
        return day(rng.choice([-25_000, -1, 0, 400]), hours=rng.choice([-6, 1]))
    return rng.choice([0, 199, 399, 400]) if pa.types.is_integer(data_type) else None


def write_odd_tables(source: Path, target: Path, seed: int = 0) -> Path:
    rng = random.Random(seed)
    for name in (table.name for table in INPUT_TABLES):
        table = pq.read_table(source / f"{name}.parquet")
        records = list(
            {
                record[table.column_names[0]]: record for record in table.to_pylist()
            }.values()
        )
        nullable_fields = [
            field
            for field in table.schema
            if name not in _UNMODIFIED_TABLES
            and not {field.name, f"{name}.{field.name}"} & _NON_NULL_COLUMNS
        ]
        for record in records:
            if rng.random() < 1 / 3:
                record.update(_HOT_KEY_VALUES.get(name, {}))
            if "run_at" in record and rng.random() < 0.1:
                record["run_at"] = rng.choice(records)["run_at"]
            for field in nullable_fields:
                if rng.random() < 0.08:
                    record[field.name] = rng.choice(
                        [None, _random_edge_case_value(rng, field.type)]
                    )
        if name in _LANDING_TABLES:
            records += rng.choices(records, k=len(records) // 3)
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, table.schema), target / f"{name}.parquet"
        )
    return target


def write_empty_tables(source: Path, target: Path) -> Path:
    for table in INPUT_TABLES:
        pq.write_table(
            pq.read_schema(source / f"{table.name}.parquet").empty_table(),
            target / f"{table.name}.parquet",
        )
    return target
