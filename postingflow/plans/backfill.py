"""Backfill missed daily runs, producing the same tables as if each had run on schedule.

Runs are not replayed individually. A job is fully determined by the first observation of its posting,
so any number of runs can be batched into one load and one cleaning step, given the run in which each
posting arrived. The exception is work that was already pending, which is always assigned to the first run.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, unix_micros, when

from postingflow.operators.scrapers import relevant
from postingflow.operators.skew import lookup_join
from postingflow.plans import progress, stages
from postingflow.plans.runs import RunContext
from postingflow.rules import DEFAULT_SEARCH, Search
from postingflow.schemas import COMPLETED_RUNS, RAW_JOBS
from postingflow.session import compute_aggregates
from postingflow.sources import views
from postingflow.sources.store import Store


def _compute_first_arrivals(
    loaded_rows: DataFrame, raw_jobs: DataFrame, first_run: datetime
) -> DataFrame:
    """Return, per `job_hash`, the run that would have cleaned it first and its raw row's `scraped_at` at that time."""
    pending = raw_jobs.filter(~col("is_processed")).select(
        "job_hash", "scraped_at", lit(first_run).alias("due")
    )
    created_at = coalesce("due", "first_run")
    scraped_at = when(col("first_run") == created_at, created_at).otherwise(
        col("scraped_at")
    )
    return (
        loaded_rows.select("job_hash", "first_run")
        .join(pending, "job_hash", "full")
        .select(
            "job_hash", created_at.alias("created_at"), scraped_at.alias("scraped_at")
        )
    )


def backfill_runs(
    postings: DataFrame,
    store: Store,
    until: datetime | None = None,
    search: Search = DEFAULT_SEARCH,
    logged_as: RunContext | None = None,
) -> dict[str, int]:
    """Apply the runs in `postings`, up to `until`, that the store has not completed, and return the counts.

    Runs are marked completed in the same commit as their results, so none is ever applied twice. After
    the commit, the load outcomes are attached to `logged_as` for its run log entry.
    """
    run_at = col("run_at")
    eligible_postings = postings if until is None else postings.filter(run_at <= until)
    with store.transaction() as transaction:
        missed_runs = (
            eligible_postings.groupBy(run_at)
            .count()
            .join(transaction.read(COMPLETED_RUNS), "run_at", "left_anti")
        )
        runs = transaction.append(COMPLETED_RUNS, missed_runs)
        first_run_micros, posting_count = compute_aggregates(
            runs, unix_micros(F.min(run_at)), F.sum("count")
        )
        if (first_run := stages.from_micros(first_run_micros)) is None:
            # A previous attempt may have committed these runs but stopped before refreshing the views.
            views.refresh_views(store.snapshot)
            return {}

        existing_raw_jobs = transaction.read(RAW_JOBS)
        pending_raw_jobs = transaction.read(
            RAW_JOBS, progress.build_pending_prefilter(transaction, RAW_JOBS)
        )
        missed_postings = lookup_join(
            eligible_postings.filter(run_at >= first_run), runs, ["run_at"], "left_semi"
        )
        observations = relevant(missed_postings, search.titles).withColumn(
            "ingest_seq", struct(run_at, "ingest_seq")
        )
        loaded = stages.load(transaction, observations, posting_count)
        outcomes = stages.log_load(
            transaction, missed_postings, loaded, search.titles, whole_runs=True
        )
        cleaned = stages.clean(
            transaction,
            first_run,
            search.rubric,
            _compute_first_arrivals(loaded.rows, pending_raw_jobs, first_run),
        )

        # Jobs left unscored are assigned to the first run, so they must not use descriptions from later runs.
        first_run_inserts = loaded.rows.filter(
            col("is_new") & (col("first_run") == first_run)
        )
        raw_jobs_at_first_run = existing_raw_jobs.unionByName(
            first_run_inserts.select(existing_raw_jobs.columns)
        )
        scored = stages.score(
            transaction, first_run, search.rubric, raw_jobs_at_first_run
        )
    if logged_as:
        logged_as.outcomes = outcomes
    return loaded.counts | stages.combine_results(cleaned, scored).counts
