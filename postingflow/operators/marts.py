"""Staging and mart models built on the jobs table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from postingflow.operators.ranking import top_k
from postingflow.rules import MATCH_SCORE_THRESHOLD, SCAM
from postingflow.schemas import REPORTING_COLUMNS


def job_sort_order() -> list[Column]:
    """Return the sort order for all job lists: score descending, with `job_hash` as a deterministic tiebreaker."""
    return [col("ranking_score").desc_nulls_last(), col("job_hash")]


def filter_active(jobs: DataFrame) -> DataFrame:
    """Return the active jobs. A null `is_active` is treated as inactive."""
    return jobs.filter(col("is_active"))


def build_staged_jobs(jobs: DataFrame) -> DataFrame:
    """Select the id and reporting columns of all active jobs, regardless of score."""
    return filter_active(jobs).select("id", *REPORTING_COLUMNS)


def build_jobs_mart(
    jobs: DataFrame, min_score: float = MATCH_SCORE_THRESHOLD
) -> DataFrame:
    """Return the staged jobs that score at least `min_score`, highest score first."""
    return (
        build_staged_jobs(jobs)
        .filter(col("ranking_score") >= min_score)
        .drop("id")
        .orderBy(*job_sort_order())
    )


def vetted_jobs(
    jobs: DataFrame,
    classifications: DataFrame,
    vacancies: DataFrame,
    min_score: float = MATCH_SCORE_THRESHOLD,
) -> DataFrame:
    """Build the jobs mart without scams, deduplicated to the highest-scoring listing per vacancy.

    A manual `label` overrides the model's classification. A job with neither is treated as legitimate,
    and a job not yet in `vacancies` is treated as unique.
    """
    classified = filter_active(jobs).join(classifications, "job_hash", "left")
    legitimate = classified.filter(
        ~coalesce("label", "trust_classification").eqNullSafe(SCAM)
    )
    listings = legitimate.join(vacancies, "id", "left").withColumn(
        "vacancy", coalesce("vacancy", "id")
    )
    return build_jobs_mart(
        top_k(listings, "listing_rank", 1, job_sort_order(), ["vacancy"]), min_score
    )
