"""Validate and deduplicate observations for the raw table, where a posting's first payload is never overwritten."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from postingflow.functions.columns import any_of
from postingflow.functions.identity import (
    content_hash,
    rejection_reason,
    truncate_location,
)
from postingflow.operators.ranking import SortOrder, with_row_number
from postingflow.operators.skew import is_broadcastable, broadcast_if_small

# Raw table columns populated from a posting's first observation.
PAYLOAD_COLUMNS = (
    "source",
    "title",
    "company",
    "location",
    "salary_raw",
    "skills_raw",
    "description",
    "url",
    "posted_at",
)

_MAX_ID_RANGES = 32


def validate(postings: DataFrame) -> DataFrame:
    """Add `is_valid` and the rejection `reason`, and truncate `location` to its stored form."""
    validated = postings.withColumns(
        {"reason": rejection_reason(), "location": truncate_location(col("location"))}
    )
    return validated.withColumn("is_valid", col("reason").isNull())


def split_valid(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split postings into valid rows and rejected rows with their `reason`."""
    validated = validate(postings)
    return validated.filter("is_valid").drop("is_valid", "reason"), validated.filter(
        ~col("is_valid")
    ).drop("is_valid")


def get_valid_observations(postings: DataFrame) -> DataFrame:
    """Return the valid postings with `job_hash` added and all other columns unchanged."""
    return postings.filter(rejection_reason().isNull()).withColumn(
        "job_hash", content_hash()
    )


def get_first_observations(
    observations: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Deduplicate by `job_hash`, returning `columns` from the row with the lowest `ingest_seq`, plus `extra_aggs`.

    All `columns` come from the same row, nulls included. Partial aggregation runs before the
    shuffle, so even a heavily duplicated posting shuffles only one row per task.
    """
    first_row = min_by(struct(*columns), "ingest_seq").alias("first")
    return (
        observations.groupBy("job_hash")
        .agg(first_row, *extra_aggs)
        .select("*", "first.*")
        .drop("first")
    )


def assign_sequential_ids(
    keys: DataFrame, max_id: int, order_by: SortOrder, max_rows: int | None = None
) -> DataFrame:
    """Assign narrow rows consecutive ids after `max_id`, sorted by `order_by`, so that older rows have lower ids.

    Rows are sorted in memory if `max_rows` is known and small. Otherwise a distributed sort is used.
    """
    if is_broadcastable(max_rows):
        numbered = (
            keys.orderBy(*order_by)
            .limit(max_rows)
            .withColumn("id", monotonically_increasing_id() + 1)
        )
    else:
        numbered = with_row_number(keys, "id", order_by)
    return broadcast_if_small(numbered.withColumn("id", col("id") + max_id), max_rows)


def id_range_predicate(
    df: DataFrame, row_count: int, min_id: int, max_id: int
) -> Column:
    """Build an `id` predicate that matches all `row_count` rows of `df` and can be pushed down for file skipping.

    It uses a bounded number of tight ranges, so a single old id does not force a scan of all later rows.
    """
    if max_id - min_id < _MAX_ID_RANGES * row_count:
        return col("id").between(min_id, max_id)
    bucket = floor(
        (col("id") - float(min_id)) / (float(max_id - min_id) + 1) * _MAX_ID_RANGES
    )
    ranges = df.groupBy(bucket).agg(F.min("id"), F.max("id")).collect()
    return any_of(col("id").between(lower, upper) for _, lower, upper in ranges)


def build_raw_upserts(
    postings: DataFrame, raw_jobs: DataFrame, max_id: int, max_rows: int | None = None
) -> DataFrame:
    """Build the raw table upserts for `postings` (at most `max_rows` rows), with one row per observed hash.

    Rows flagged `is_new` are complete inserts, with ids assigned after `max_id` in arrival order. The others are
    updates that carry only the changed values: `scraped_at` advances to the latest run that observed the posting,
    and `is_processed` is reset so it is cleaned again. `sightings` and `first_run` hold the observation count and
    earliest run. Rejected postings are counted in one extra row with null `job_hash` and `is_new`.

    Only keys are read from the existing table. Ids are assigned to the keys alone and then joined to the
    already partitioned payloads, so descriptions are shuffled only once.
    """
    incoming_keys = (
        get_valid_observations(postings)
        .groupBy("job_hash")
        .agg(F.min("ingest_seq").alias("first_seq"))
    )
    new_keys = incoming_keys.join(raw_jobs, "job_hash", "left_anti")
    ids = assign_sequential_ids(
        new_keys, max_id, ["first_seq", "job_hash"], max_rows
    ).select("job_hash", "id")

    is_valid = rejection_reason().isNull()
    hashed = postings.withColumns(
        {
            "job_hash": when(is_valid, content_hash()),
            "location": truncate_location(col("location")),
        }
    )
    run_time_aggs = F.max("run_at").alias("scraped_at"), F.min("run_at").alias(
        "first_run"
    )
    deduplicated = get_first_observations(
        hashed, PAYLOAD_COLUMNS, *run_time_aggs, count("*").alias("sightings")
    )
    is_new = when(col("job_hash").isNotNull(), col("id").isNotNull())
    return deduplicated.join(ids, "job_hash", "left").select(
        "job_hash",
        "id",
        *(when(is_new, col(name)).alias(name) for name in PAYLOAD_COLUMNS),
        "scraped_at",
        lit(False).alias("is_processed"),
        is_new.alias("is_new"),
        "first_run",
        "sightings",
    )


def upsert_counts() -> list[Column]:
    """Return aggregates that count inserted, updated and skipped rows in the output of `build_raw_upserts`.

    A new posting observed twice counts as one insert and one update.
    """

    def sum_observations_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("sightings"))), lit(0))

    inserted = count_if("is_new")
    is_rejected = col("is_new").isNull()
    return [
        inserted.alias("inserted"),
        (sum_observations_where(~is_rejected) - inserted).alias("updated"),
        sum_observations_where(is_rejected).alias("skipped"),
    ]
