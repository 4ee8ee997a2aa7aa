"""Exact and approximate job market aggregates for skills, salaries and posting volumes."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from postingflow.operators import market, sketches
from postingflow.operators.marts import filter_active
from postingflow.plans import reports
from postingflow.queries.inputs import (
    DEFAULT_AS_OF,
    read_jobs_and_raw_jobs,
    create_scratch_store,
)
from postingflow.schemas import JOBS, POSTINGS, RAW_JOBS
from postingflow.sources.tables import read_table


def _read_job_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.extract_job_skills(*read_jobs_and_raw_jobs(spark, data_dir))


def trend_snapshots(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write and return a daily snapshot of job count, average salary and remote job count per role and skill."""
    return reports.snapshot_trends(
        create_scratch_store(spark, data_dir, RAW_JOBS, JOBS),
        as_of.astimezone(UTC).date(),
    )


def skill_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly share of each role's new jobs that mention each skill."""
    return market.skill_trends(_read_job_skills(spark, data_dir))


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skill pairs that co-occur in active jobs."""
    return market.skill_pairs(filter_active(_read_job_skills(spark, data_dir)))


def skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent skill sets with at least 5% support among each role's active jobs."""
    return market.mine_frequent_skill_sets(
        filter_active(_read_job_skills(spark, data_dir))
    )


def tag_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per role and feed-provided tag, flagging the tags that are in the rubric."""
    return market.tag_demand(read_table(spark, data_dir, POSTINGS))


def salary_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary quartiles by currency, role and seniority."""
    return market.salary_benchmarks(read_table(spark, data_dir, JOBS))


def approx_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct posting and employer counts per feed and day from the stored daily sketches."""
    return reports.write_daily_sketches(
        read_table(spark, data_dir, POSTINGS), create_scratch_store(spark, data_dir)
    )


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary percentiles for each skill."""
    return sketches.pay_percentiles_by_skill(read_table(spark, data_dir, POSTINGS))


def approx_heavy_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the employers and agencies that appear most frequently in the feeds (heavy hitters)."""
    return sketches.find_frequent_employers(read_table(spark, data_dir, POSTINGS))
