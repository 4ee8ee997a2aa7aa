"""Streaming queries, each run until all available input files have been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from postingflow import schemas
from postingflow.queries.inputs import create_scratch_store
from postingflow.schemas import (
    BOARD_CHECKS,
    FEED_PAGES,
    JOB_DETAILS,
    JOBS,
    POSTINGS,
    RAW_JOBS,
    REPORTING_COLUMNS,
)
from postingflow.sources.tables import read_table, stream_table
from postingflow.streaming import postings, responses


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, clean and score the postings stream, and return the newly inserted jobs."""
    store = create_scratch_store(spark, data_dir, RAW_JOBS, JOBS)
    postings.ingest(stream_table(spark, data_dir, POSTINGS), store).awaitTermination()
    new_jobs_df = store.read(JOBS).join(
        read_table(spark, data_dir, JOBS), "job_hash", "left_anti"
    )
    return new_jobs_df.select(*REPORTING_COLUMNS).drop("created_at")


def stream_job_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert outbox, with one row per audience for each new job that meets the score threshold."""
    store = create_scratch_store(spark, data_dir, RAW_JOBS)
    postings.job_alerts(
        stream_table(spark, data_dir, POSTINGS), store
    ).awaitTermination()
    return store.read(schemas.ALERT_OUTBOX)


def stream_source_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and data quality metrics per feed over three-day sliding windows."""
    store = create_scratch_store(spark, data_dir)
    postings.source_volume(
        stream_table(spark, data_dir, POSTINGS), store
    ).awaitTermination()
    return store.read(schemas.SOURCE_VOLUME)


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each posting's scrape history into continuous listing periods."""
    store = create_scratch_store(spark, data_dir)
    postings.listing_spells(
        stream_table(spark, data_dir, POSTINGS), store
    ).awaitTermination()
    return store.read(schemas.LISTING_SPELLS).select("job_hash", inline("spells"))


def stream_feed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the response stream for all four feeds and return the relevant postings."""
    store = create_scratch_store(spark, data_dir)
    responses.feed_postings(
        stream_table(spark, data_dir, FEED_PAGES), store
    ).awaitTermination()
    return store.read(schemas.FEED_POSTINGS).drop(
        "skills_raw", "description", "employment_type", "is_remote"
    )


def stream_attach_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match board postings to their detail responses with a stream-stream join."""
    store = create_scratch_store(spark, data_dir)
    pages, details = (
        stream_table(spark, data_dir, table) for table in (FEED_PAGES, JOB_DETAILS)
    )
    responses.attach_details(pages, details, store).awaitTermination()
    return store.read(schemas.DETAILED_POSTINGS)


def stream_board_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status of each job board."""
    store = create_scratch_store(spark, data_dir)
    responses.board_status(
        stream_table(spark, data_dir, BOARD_CHECKS), store
    ).awaitTermination()
    return store.read(schemas.BOARD_STATUS)
