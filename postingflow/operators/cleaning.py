"""Transform pending raw rows into jobs: reject on-site roles and derive salary and seniority."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    count_if,
    length,
    lit,
    when,
)

from postingflow import rules
from postingflow.functions import labels
from postingflow.functions.columns import with_column_once
from postingflow.functions.salary import extract_salary_amounts, salary_currency


def cleaning_outcome(location: Column, is_known: Column) -> Column:
    """Classify a row as 'rejected' (not remote), 'known' (existing job), 'error' (location too long) or 'added'."""
    return (
        when(~labels.is_accessible(location), "rejected")
        .when(is_known, "known")
        .when(length(location) > rules.MAX_TEXT_LENGTH, "error")
        .otherwise("added")
    )


def is_valid_location(location: Column) -> Column:
    """Check whether a new row with this stored location would be added as a job."""
    return cleaning_outcome(location, is_known=lit(False)) == "added"


def classify_pending_rows(raw_jobs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the pending raw rows with their `outcome` and updated `is_processed` flag. Error rows stay pending."""
    pending_rows = raw_jobs.filter(~col("is_processed"))
    existing_jobs = jobs.select("job_hash", lit(True).alias("is_known"))
    return (
        pending_rows.join(existing_jobs, "job_hash", "left")
        .withColumn("outcome", cleaning_outcome(col("location"), col("is_known")))
        .withColumn("is_processed", col("outcome") != "error")
        .drop("is_known")
    )


def outcome_counts() -> list[Column]:
    """Return aggregates that count `classify_pending_rows` output by outcome. Existing jobs count as accepted."""
    outcome = col("outcome")
    return [
        count("*").alias("waiting"),
        count_if(outcome.isin("added", "known")).alias("accepted"),
        count_if(outcome == "added").alias("added"),
        count_if(outcome == "rejected").alias("rejected"),
        count_if(outcome == "error").alias("errors"),
    ]


def get_unmatched_raw_jobs(raw_jobs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the raw rows whose `job_hash` has no match in `jobs`."""
    return raw_jobs.join(jobs, "job_hash", "left_anti")


def with_salary(rows: DataFrame) -> DataFrame:
    """Add `salary_min`, `salary_max` and `salary_currency`, parsed from `salary_raw`."""
    salary_raw = col("salary_raw")
    bounds = {"salary_min": array_min("amounts"), "salary_max": array_max("amounts")}
    parsed_rows = with_column_once(rows, "amounts", extract_salary_amounts(salary_raw))
    return parsed_rows.withColumns(
        {**bounds, "salary_currency": salary_currency(salary_raw)}
    ).drop("amounts")


def as_jobs(raw_rows: DataFrame) -> DataFrame:
    """Convert raw rows to active, unscored jobs. Any row that passed the location rule is treated as remote."""
    title = col("title")
    renamed_rows = raw_rows.withColumnsRenamed(
        {"id": "raw_job_id", "company": "company_name"}
    )
    return with_salary(renamed_rows).withColumns(
        {
            "experience_level": labels.experience_level(title),
            "beginner_friendly": labels.is_beginner_friendly(title, col("description")),
            "is_remote": lit(True),
            "is_active": lit(True),
            "ranking_score": lit(rules.UNSCORED),
        }
    )
