"""Queries that run the load, clean and score stages and report their statistics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    explode,
    lit,
    sort_array,
    when,
)

from postingflow.functions.columns import is_true
from postingflow.operators import alerts, cleaning, funnel
from postingflow.operators.loading import PAYLOAD_COLUMNS
from postingflow.operators.marts import build_jobs_mart
from postingflow.plans import backfill, cycle, daily, reports, stages
from postingflow.queries.inputs import (
    DEFAULT_AS_OF,
    trial_database,
    create_scratch_store,
)
from postingflow.rules import DEFAULT_SEARCH
from postingflow.schemas import DIGESTS, JOBS, POSTINGS, RAW_JOBS, REPORTING_COLUMNS
from postingflow.sources.store import Store
from postingflow.sources.tables import read_table

_RECIPIENTS = {
    "data engineering": "data reader",
    "product management": "product reader",
}


def _with_is_new(jobs: DataFrame, data_dir: str) -> DataFrame:
    existing_jobs = read_table(jobs.sparkSession, data_dir, JOBS).select(
        "job_hash", lit(False).alias("is_new")
    )
    return jobs.join(existing_jobs, "job_hash", "left").fillna({"is_new": True})


def _merged_raw_jobs(store: Store, load_result: stages.StageResult) -> DataFrame:
    outcomes = load_result.rows.select(
        "job_hash",
        when(col("is_new"), "inserted").otherwise("updated").alias("outcome"),
    )
    merged = (
        store.read(RAW_JOBS)
        .join(outcomes, "job_hash", "left")
        .fillna({"outcome": "untouched"})
    )
    return merged.select(
        "job_hash", *PAYLOAD_COLUMNS, "scraped_at", "is_processed", "outcome"
    )


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily pipeline on the landing data and return the jobs mart."""
    store = create_scratch_store(spark, data_dir, RAW_JOBS, JOBS)
    daily.run(data_dir, store)
    return _with_is_new(build_jobs_mart(store.read(JOBS)), data_dir)


def weekly_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly and daily pipelines and return the published mart with each job's digest `recipients`."""
    store = create_scratch_store(spark, data_dir, RAW_JOBS, JOBS)
    with trial_database(spark) as database:
        cycle.run_weekly_cycle(
            data_dir,
            store,
            search=DEFAULT_SEARCH.addressed_to(_RECIPIENTS),
            database=database,
        )
        mart = spark.table(f"{database}.fct_active_jobs")

    digest_jobs = store.read(DIGESTS).select(
        "recipient", explode("job_hashes").alias("job_hash")
    )
    recipients = array_join(sort_array(collect_set("recipient")), ",").alias(
        "recipients"
    )
    recipients_by_job = digest_jobs.groupBy("job_hash").agg(recipients)
    mart_jobs = mart.select(
        "job_hash",
        "title",
        "company_name",
        "source",
        "url",
        "ranking_score",
        "created_at",
    )
    return (
        _with_is_new(mart_jobs, data_dir)
        .join(recipients_by_job, "job_hash", "left")
        .fillna({"recipients": ""})
    )


def ingest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the parsed postings into an empty store as one batch and return the jobs mart in rank order."""
    store = create_scratch_store(spark, data_dir)
    with store.transaction() as transaction:
        stages.ingest(transaction, read_table(spark, data_dir, POSTINGS))
    return build_jobs_mart(store.read(JOBS))


def scrape_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the relevant postings from the daily feeds into `raw_jobs` and return the table."""
    store = create_scratch_store(spark, data_dir, RAW_JOBS)
    return _merged_raw_jobs(store, daily.scrape_and_load(data_dir, store))


def upsert_raw_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all valid postings into `raw_jobs` and return the table."""
    store = create_scratch_store(spark, data_dir, RAW_JOBS)
    postings = read_table(spark, data_dir, POSTINGS)
    with store.transaction() as transaction:
        load_result = stages.load(transaction, postings, postings.count())
    return _merged_raw_jobs(store, load_result)


def unseen_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with no match in `jobs`, whether rejected or not yet processed."""
    unmatched = cleaning.get_unmatched_raw_jobs(
        read_table(spark, data_dir, RAW_JOBS), read_table(spark, data_dir, JOBS)
    )
    return unmatched.select(
        "job_hash", "id", "title", "company", "location", "is_processed"
    )


def clean_jobs(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Clean the unprocessed raw rows and return each row's outcome, with the stored job if one was added."""
    store = create_scratch_store(spark, data_dir, RAW_JOBS, JOBS)
    with store.transaction() as transaction:
        clean_result = stages.clean(transaction, as_of)
    added_jobs = (
        store.read(JOBS)
        .filter(col("created_at") == as_of)
        .withColumn("outcome", lit("added"))
    )
    return clean_result.rows.join(added_jobs, ["job_hash", "outcome"], "left").select(
        "job_hash",
        "outcome",
        "raw_job_id",
        "title",
        "company_name",
        "location",
        "salary_min",
        "salary_max",
        "salary_currency",
        "experience_level",
        "beginner_friendly",
    )


def score_jobs(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Score the unscored jobs and return all stored jobs."""
    store = create_scratch_store(spark, data_dir, RAW_JOBS, JOBS)
    with store.transaction() as transaction:
        scored_jobs = stages.score(transaction, as_of).rows.withColumn(
            "scored", lit(True)
        )
    jobs = (
        store.read(JOBS).join(scored_jobs, "job_hash", "left").fillna({"scored": False})
    )
    return jobs.select("job_hash", "id", "ranking_score", "updated_at", "scored")


def resume_stopped_run(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Resume an interrupted run and return the jobs that changed."""
    store = create_scratch_store(spark, data_dir, RAW_JOBS, JOBS)
    changed_jobs = daily.resume(store, as_of).rows
    return changed_jobs.join(store.read(JOBS), "job_hash").select(
        "job_hash",
        "work",
        "title",
        "experience_level",
        "ranking_score",
        "created_at",
        "updated_at",
        is_true(alerts.is_recent_match(as_of)).alias("is_recent_match"),
    )


def backfill_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every run in the parsed postings as of its original run time and return all jobs."""
    store = create_scratch_store(spark, data_dir, RAW_JOBS, JOBS)
    backfill.backfill_runs(read_table(spark, data_dir, POSTINGS), store)
    last_seen = store.read(RAW_JOBS).select(
        "job_hash", col("scraped_at").alias("last_seen_at")
    )
    jobs = (
        store.read(JOBS)
        .select(*REPORTING_COLUMNS, "is_active")
        .join(last_seen, "job_hash", "left")
    )
    return _with_is_new(jobs, data_dir)


def load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings that the load stage inserts, updates and skips in each run."""
    return funnel.load_stats(
        read_table(spark, data_dir, POSTINGS), read_table(spark, data_dir, RAW_JOBS)
    )


def stage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts that the clean and score stages would produce for the stored tables."""
    return funnel.stage_stats(
        read_table(spark, data_dir, RAW_JOBS), read_table(spark, data_dir, JOBS)
    )


def run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored log row for each run, with rejection reasons formatted as 'reason=count'."""
    logs = reports.log_run_previews(
        read_table(spark, data_dir, POSTINGS),
        create_scratch_store(spark, data_dir, RAW_JOBS),
    )
    return logs.withColumn("rejection_reasons", funnel.format_rejection_reasons()).drop(
        "is_loaded"
    )


def source_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scraped postings that pass each pipeline stage, per source."""
    return funnel.source_funnel(read_table(spark, data_dir, POSTINGS))
