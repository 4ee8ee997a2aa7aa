"""The load, clean and score stages shared by every ingestion path.

Each stage finds pending rows from table state alone, so it is safe to rerun, including after an interruption.
It only checks data written since its last run, so its cost scales with the batch size. Counts are
observed in the write tasks, which Spark counts exactly once regardless of retries.
"""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when

from postingflow.operators import cleaning, funnel, loading, scoring, scrapers
from postingflow.operators.skew import build_join_prefilter, unfiltered
from postingflow.plans import progress
from postingflow.rules import DEFAULT_RUBRIC, DEFAULT_SEARCH, Rubric, Search
from postingflow.schemas import JOBS, LOAD_OUTCOMES, RAW_JOBS
from postingflow.session import compute_aggregates
from postingflow.sources.store import Transaction

log = logging.getLogger(__name__)


class StageResult(NamedTuple):
    """The rows written by a stage, and its counts."""

    rows: DataFrame
    counts: dict[str, int]


def from_micros(micros: int | None) -> datetime | None:
    return (
        None
        if micros is None
        else datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)
    )


def collect_timestamp(rows: DataFrame, aggregate: Column) -> datetime | None:
    """Collect a timestamp aggregate as a UTC datetime, avoiding conversion through the driver's local time zone."""
    return from_micros(rows.agg(unix_micros(aggregate)).first()[0])


def _record_counts(
    transaction: Transaction, step: str, counts: dict[str, int]
) -> dict[str, int]:
    """Log a stage's counts and save them in the commit metadata."""
    log.info("%s: %s", step, counts)
    transaction.marks[f"{step}_counts"] = counts
    return counts


def load(
    transaction: Transaction, postings: DataFrame, max_rows: int | None = None
) -> StageResult:
    """Upsert postings into the raw table, counting each one as inserted, updated or skipped.

    `max_rows` is an upper bound on the batch size. If it is small, only stored keys matching the batch are shuffled.
    """
    stats = progress.get_current_stats(transaction, RAW_JOBS)
    observation = Observation()
    prefilter = (
        unfiltered
        if max_rows is None
        else build_join_prefilter(
            loading.get_valid_observations(postings), "job_hash", max_rows
        )
    )
    upserts = loading.build_raw_upserts(
        postings, transaction.read(RAW_JOBS, prefilter), stats.highest_id, max_rows
    )
    observed_df = upserts.observe(
        observation, *loading.upsert_counts(), F.count("is_new").alias("sighted")
    )
    merged_df = transaction.merge(RAW_JOBS, observed_df, ["scraped_at", "is_processed"])

    counts = dict(observation.get)
    max_id = stats.highest_id + counts["inserted"]
    pending_count = stats.waiting + counts.pop("sighted")
    progress.save_stats(
        transaction, RAW_JOBS, stats._replace(highest_id=max_id, waiting=pending_count)
    )
    return StageResult(
        merged_df.filter(col("is_new").isNotNull()),
        _record_counts(transaction, "load", counts),
    )


def record_empty_load(transaction: Transaction) -> StageResult:
    """Record zero counts for a load with no postings, without touching the raw table."""
    counts = dict.fromkeys(("inserted", "updated", "skipped"), 0)
    return StageResult(
        RAW_JOBS.empty(transaction.spark), _record_counts(transaction, "load", counts)
    )


def log_load(
    transaction: Transaction,
    postings: DataFrame,
    load_result: StageResult,
    titles: Sequence[str],
    whole_runs: bool,
) -> DataFrame:
    """Append the outcomes of `postings` to the log in the same transaction as their load, and return them.

    With `whole_runs`, the batch includes postings from earlier loads of its runs, which are not double-counted.
    """
    new_rows = load_result.rows.filter("is_new").select(
        col("first_run").alias("run_at"), funnel.location_rejection_reason()
    )
    load_columns = {
        "load_no": lit(transaction.last_write(LOAD_OUTCOMES) + 1),
        "is_whole_run": lit(whole_runs),
    }
    return transaction.append(
        LOAD_OUTCOMES,
        funnel.count_run_outcomes(postings, new_rows, titles).withColumns(load_columns),
    )


def _append_jobs(
    transaction: Transaction,
    raw_rows: DataFrame,
    added: DataFrame,
    count: int,
    rubric: Rubric | None,
) -> None:
    """Append a job for each of the `count` hashes in `added`. Join first so that only their descriptions are parsed."""
    stats = progress.get_current_stats(transaction, JOBS)
    job_ids = loading.assign_sequential_ids(
        added, stats.highest_id, ["created_at", "id", "job_hash"], count
    )
    jobs = cleaning.as_jobs(
        raw_rows.join(job_ids.withColumnRenamed("id", "job_id"), "job_hash")
    )
    if rubric is not None:
        jobs = scoring.with_scores(jobs, rubric).withColumn(
            "ranking_score", col("total")
        )
    jobs = jobs.withColumns({"id": col("job_id"), "updated_at": col("created_at")})
    transaction.append(
        JOBS, jobs.select([name for name in jobs.columns if name in JOBS.columns])
    )
    unscored_count = stats.waiting + (count if rubric is None else 0)
    progress.save_stats(
        transaction,
        JOBS,
        stats._replace(highest_id=stats.highest_id + count, waiting=unscored_count),
    )


def clean(
    transaction: Transaction,
    as_of: datetime,
    rubric: Rubric | None = None,
    arrival_times: DataFrame | None = None,
) -> StageResult:
    """Process all pending raw rows, append the accepted ones to the jobs table and return each row's `outcome`.

    With a `rubric`, new jobs are scored in the same pass, so the score stage does not have to reread
    their descriptions. `arrival_times` optionally overrides `created_at` and `scraped_at` per hash.
    """
    stats = progress.get_current_stats(transaction, RAW_JOBS)
    prefilter = progress.build_pending_prefilter(transaction, RAW_JOBS)
    classified_df = cleaning.classify_pending_rows(
        transaction.read(RAW_JOBS, prefilter), transaction.read(JOBS, prefilter)
    )
    is_added = col("outcome") == "added"
    observation = Observation()
    added_id = when(is_added, col("id"))
    observed_df = classified_df.select(
        "job_hash", "id", "scraped_at", "outcome", "is_processed"
    ).observe(
        observation,
        *cleaning.outcome_counts(),
        F.min(added_id).alias("lowest_id"),
        F.max(added_id).alias("highest_id"),
    )
    outcomes = transaction.update(RAW_JOBS, observed_df, ["is_processed"])
    counts = dict(observation.get)
    # Rows with errors stay pending. This write includes their keys, so the watermark can advance to it.
    updated_stats = stats._replace(
        waiting=counts["errors"], waiting_since=transaction.last_write(RAW_JOBS)
    )
    progress.save_stats(transaction, RAW_JOBS, updated_stats)

    min_id = counts.pop("lowest_id")
    max_id = counts.pop("highest_id")
    counts["scored"] = 0 if rubric is None else counts["added"]
    if counts["added"]:
        added = outcomes.filter(is_added).select(
            "job_hash", "id", "scraped_at", lit(as_of).alias("created_at")
        )
        payloads = transaction.read(
            RAW_JOBS, build_join_prefilter(added, "job_hash", counts["added"])
        )
        payloads = payloads.filter(
            loading.id_range_predicate(added, counts["added"], min_id, max_id)
        )
        if arrival_times is not None:
            added = added.select("job_hash", "id").join(arrival_times, "job_hash")
        _append_jobs(
            transaction,
            payloads.drop("scraped_at", "is_processed"),
            added,
            counts["added"],
            rubric,
        )
    return StageResult(
        outcomes.select("job_hash", "outcome"),
        _record_counts(transaction, "clean", counts),
    )


def score(
    transaction: Transaction,
    as_of: datetime,
    rubric: Rubric = DEFAULT_RUBRIC,
    raw_jobs: DataFrame | None = None,
) -> StageResult:
    """Score jobs whose stored score is exactly 0, using descriptions from `raw_jobs` (default: the stored table)."""
    stats = progress.get_current_stats(transaction, JOBS)
    if not stats.waiting:
        return StageResult(
            JOBS.empty(transaction.spark).select("job_hash"),
            _record_counts(transaction, "score", {"scored": 0}),
        )
    prefilter = progress.build_pending_prefilter(transaction, JOBS)
    observation = Observation()
    jobs = scoring.unscored(transaction.read(JOBS, prefilter))
    raw_rows = prefilter(transaction.read(RAW_JOBS) if raw_jobs is None else raw_jobs)
    scores = scoring.with_scores(
        scoring.with_description(jobs, raw_rows), rubric
    ).select(
        "job_hash", col("total").alias("ranking_score"), lit(as_of).alias("updated_at")
    )
    scored = transaction.update(
        JOBS,
        scores.observe(observation, F.count("*").alias("scored")),
        ["ranking_score", "updated_at"],
    )
    progress.save_stats(transaction, JOBS, stats._replace(waiting=0))
    return StageResult(
        scored.select("job_hash"),
        _record_counts(transaction, "score", dict(observation.get)),
    )


def combine_results(cleaned: StageResult, scored: StageResult) -> StageResult:
    """Union the jobs changed by `clean` (with a rubric) and `score`, labeled by `work`, and merge their counts."""
    added = cleaned.rows.filter(col("outcome") == "added").select("job_hash")
    return StageResult(
        added.withColumn("work", lit("cleaned_and_scored")).union(
            scored.rows.withColumn("work", lit("scored"))
        ),
        cleaned.counts | {"scored": cleaned.counts["scored"] + scored.counts["scored"]},
    )


def ingest(
    transaction: Transaction, postings: DataFrame, search: Search = DEFAULT_SEARCH
) -> dict[str, int]:
    """Load, log, clean and score the relevant postings as one batch, using the latest `run_at` as its logical time.

    A small batch shuffles only the stored keys that are pending or appear in the batch.
    """
    latest_run_micros, count = compute_aggregates(
        postings.select("run_at"), unix_micros(F.max("run_at")), F.count("*")
    )
    if latest_run_micros is None:
        return {}
    as_of = from_micros(latest_run_micros)
    relevant_postings = scrapers.relevant(postings, search.titles)
    loaded = load(transaction, relevant_postings, count)
    log_load(transaction, postings, loaded, search.titles, whole_runs=False)
    cleaned = clean(transaction, as_of, search.rubric)
    return (
        loaded.counts
        | combine_results(cleaned, score(transaction, as_of, search.rubric)).counts
    )
