"""Queries for posting history, duplicate detection and employer entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from postingflow.operators import duplicates, history
from postingflow.plans import enrichment, reports
from postingflow.queries.inputs import create_scratch_store
from postingflow.schemas import JOBS, POSTINGS, RAW_JOBS
from postingflow.sources.tables import read_table


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's discovery lag, how long it stayed listed and the number of runs that missed it."""
    return history.compute_posting_lifetimes(read_table(spark, data_dir, POSTINGS))


def posting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the SCD Type 2 history of changes to each posting's location, salary and description."""
    return reports.rebuild_version_history(
        read_table(spark, data_dir, POSTINGS), create_scratch_store(spark, data_dir)
    )


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each job to the oldest job in its duplicate cluster."""
    return enrichment.link_duplicates(create_scratch_store(spark, data_dir, JOBS))


def employer_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each company name variant to its canonical employer name."""
    return duplicates.resolve_employer_aliases(read_table(spark, data_dir, POSTINGS))


def repost_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs that repost an earlier description from the same employer, with a similarity score."""
    return enrichment.mark_reposts(
        create_scratch_store(spark, data_dir, RAW_JOBS, JOBS)
    )
