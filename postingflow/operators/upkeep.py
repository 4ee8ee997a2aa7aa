"""Integrity and staleness checks for the stored tables."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, concat, explode, lit

from postingflow import rules
from postingflow.functions.columns import is_true, matching_labels
from postingflow.functions.identity import content_hash, has_identity
from postingflow.functions.labels import is_accessible
from postingflow.operators.loading import get_valid_observations
from postingflow.operators.marts import filter_active

STALE_AFTER = timedelta(days=30)


def find_key_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (`column`, `value`, `count`) for every null or duplicate value, checking each column independently."""
    values = df.select([col(name).cast("string") for name in columns]).unpivot(
        [], None, "column", "value"
    )
    return (
        values.groupBy("column", "value")
        .count()
        .filter(col("value").isNull() | (col("count") > 1))
    )


def audit_integrity(raw_jobs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Run row-level and cross-table integrity checks, returning one row per `job_hash` and `problem`."""
    salary_min = col("salary_min")
    salary_max = col("salary_max")
    job_checks = {
        "salary_bounds": (salary_min.isNull() != salary_max.isNull())
        | (salary_min > salary_max),
        "unknown_level": ~is_true(col("experience_level").isin(*rules.LEVELS)),
        "bad_score": ~is_true(col("ranking_score").between(0, rules.MAX_SCORE)),
    }
    raw_checks = {
        "hash_mismatch": ~(has_identity() & (content_hash() == col("job_hash"))),
        "no_mark": col("is_processed").isNull(),
    }
    has_job = col("of_job").isNotNull()
    has_raw_row = col("of_raw_row").isNotNull()
    cross_table_checks = {
        "no_raw_row": ~has_raw_row,
        "wrong_raw_id": has_job
        & has_raw_row
        & ~col("raw_job_id").eqNullSafe(col("id")),
        "lost_job": ~has_job & col("was_accepted"),
    }
    checked_jobs = jobs.select(
        "job_hash", "raw_job_id", matching_labels(job_checks).alias("of_job")
    )
    checked_raw_jobs = raw_jobs.select(
        "job_hash",
        "id",
        (col("is_processed") & is_accessible(col("location"))).alias("was_accepted"),
        matching_labels(raw_checks).alias("of_raw_row"),
    )
    row_problems = (
        coalesce(name, matching_labels({})) for name in ("of_job", "of_raw_row")
    )
    problems = concat(*row_problems, matching_labels(cross_table_checks))
    return checked_jobs.join(checked_raw_jobs, "job_hash", "full").select(
        "job_hash", explode(problems).alias("problem")
    )


def compute_staleness(
    jobs: DataFrame,
    raw_jobs: DataFrame,
    postings: DataFrame,
    as_of: datetime,
    stale_after: timedelta = STALE_AFTER,
) -> DataFrame:
    """Return each active job's `last_seen_at` across all inputs, flagged as `expired` if older than `stale_after`."""
    observations = (
        filter_active(jobs)
        .select(
            "job_hash", col("created_at").alias("seen_at"), lit(True).alias("is_job")
        )
        .union(raw_jobs.select("job_hash", "scraped_at", lit(False)))
        .union(
            get_valid_observations(postings).select("job_hash", "run_at", lit(False))
        )
    )
    last_seen = observations.groupBy("job_hash").agg(
        F.max("seen_at").alias("last_seen_at"), bool_or("is_job").alias("is_job")
    )
    is_expired = is_true(col("last_seen_at") < as_of.astimezone(UTC) - stale_after)
    return last_seen.filter("is_job").select(
        "job_hash", "last_seen_at", is_expired.alias("expired")
    )
