"""Aggregate jobs by employer. Names are matched exactly; `duplicates.resolve_employer_aliases` handles variants."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    unix_date,
    when,
)

from postingflow.functions.times import utc_date
from postingflow.operators.dashboard import with_flags
from postingflow.operators.marts import filter_active
from postingflow.operators.skew import lookup_join
from postingflow.rules import UNKNOWN_COMPANY


def _filter_known_companies(jobs: DataFrame) -> DataFrame:
    return jobs.filter(col("company_name") != UNKNOWN_COMPANY)


def build_company_dimension(jobs: DataFrame) -> DataFrame:
    """Build one row per company name, keyed by its minimum job id, which is unique and stable as jobs are added."""
    return (
        jobs.filter(col("company_name").isNotNull())
        .groupBy("company_name")
        .agg(
            F.min("id").alias("company_id"),
            count("*").alias("job_count"),
            F.min("created_at").alias("created_at"),
            F.max("created_at").alias("updated_at"),
        )
    )


def with_company_id(jobs: DataFrame, company_dim: DataFrame) -> DataFrame:
    """Look up each job's `company_id` in the company dimension; null if the job has no company name."""
    return lookup_join(
        jobs.drop("company_id"),
        company_dim.select("company_name", "company_id"),
        ["company_name"],
        "left",
    )


def compute_hiring_pace(jobs: DataFrame) -> DataFrame:
    """Compute daily, trailing 7-day, previous 7-day and cumulative job counts per employer and day with new jobs.

    Jobs are pre-aggregated by day, so an employer's window partition holds one row per calendar day.
    """
    daily_counts = (
        _filter_known_companies(jobs)
        .filter(col("created_at").isNotNull())
        .groupBy("company_name", utc_date(col("created_at")).alias("job_date"))
        .agg(count("*").alias("new_jobs"))
        .withColumn("day_no", unix_date("job_date"))
    )
    company_window = Window.partitionBy("company_name").orderBy("day_no")

    def sum_jobs_between(start_offset: int, end_offset: int) -> Column:
        return coalesce(
            F.sum("new_jobs").over(
                company_window.rangeBetween(start_offset, end_offset)
            ),
            lit(0),
        )

    return daily_counts.withColumns(
        {
            "last_7_days": sum_jobs_between(-6, 0),
            "previous_7_days": sum_jobs_between(-13, -7),
            "jobs_to_date": sum_jobs_between(Window.unboundedPreceding, 0),
        }
    ).drop("day_no")


def hidden_restrictions(jobs: DataFrame, raw_jobs: DataFrame) -> DataFrame:
    """Find employers with unrestricted jobs that carry a visa or on-site warning, with the top-scoring example."""
    score = col("ranking_score")
    sort_key = struct(
        score.isNull().alias("unscored"), (-score).alias("descending"), "job_hash"
    )
    warning_count = count_if("has_warning")
    return (
        with_flags(_filter_known_companies(filter_active(jobs)), raw_jobs)
        .filter("unrestricted")
        .groupBy("company_name")
        .agg(
            count("*").alias("unrestricted_jobs"),
            warning_count.alias("warned_jobs"),
            (warning_count / count("*")).alias("warned_share"),
            F.min(when(col("has_warning"), sort_key))["job_hash"].alias(
                "example_job_hash"
            ),
        )
        .filter(col("warned_jobs") > 0)
    )
