"""Queries for recent job matches, alert routing and daily digests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from postingflow.operators import alerts
from postingflow.operators.marts import job_sort_order
from postingflow.plans import daily
from postingflow.queries.inputs import DEFAULT_AS_OF, create_scratch_store
from postingflow.schemas import JOBS
from postingflow.sources.tables import read_table


def _read_recent_matches(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return alerts.recent_matches(read_table(spark, data_dir, JOBS), as_of)


def recent_matches(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return active jobs added in the last 24 hours that meet the score threshold, highest score first."""
    return (
        _read_recent_matches(spark, data_dir, as_of)
        .orderBy(*job_sort_order())
        .select(
            "job_hash",
            "title",
            "company_name",
            "location",
            "ranking_score",
            "experience_level",
            "salary_min",
            "salary_max",
            "url",
            "source",
            "beginner_friendly",
        )
    )


def route_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return one row per recent match and target audience, before the per-audience limit is applied."""
    return alerts.route_to_audiences(
        _read_recent_matches(spark, data_dir, as_of)
    ).select("audience", "job_hash", "title", "ranking_score")


def top_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the top 20 recent matches per audience."""
    return alerts.top_alerts(
        alerts.route_to_audiences(_read_recent_matches(spark, data_dir, as_of))
    ).select(
        "audience",
        "job_hash",
        "alert_rank",
        "title",
        "company_name",
        "location",
        "ranking_score",
        "url",
    )


def daily_digest(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write and return the daily digest for each audience."""
    digests = daily.write_digests(create_scratch_store(spark, data_dir, JOBS), as_of)
    return digests.select("audience", "matched", "listed", "subject", "body")


def digest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert lists for every historical date."""
    return alerts.backfill_alerts(read_table(spark, data_dir, JOBS))
