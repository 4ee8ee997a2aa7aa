"""Daily job: process landed responses into stored jobs, views and digests.

The job commits after loading, after cleaning and scoring, and after writing the digests. If it is interrupted,
the store stays at the last commit, and recovering with either `run` or `resume` produces the same jobs.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from postingflow.operators import alerts, scrapers
from postingflow.operators.scrapers import DAILY_SCRAPERS, LandingData, Scraper
from postingflow.plans import models, runs, stages
from postingflow.plans.stages import StageResult
from postingflow.rules import DEFAULT_SEARCH, Search
from postingflow.schemas import (
    COMPANY_SLUGS,
    DIGESTS,
    FEED_PAGES,
    JOB_DETAILS,
    JOBS,
    LOAD_OUTCOMES,
    LOADED_RUNS,
    WATCH_LIST,
    WATCHED_BOARDS,
)
from postingflow.session import set_aside
from postingflow.sources.company_lists import load_company_list
from postingflow.sources.store import Store, Transaction
from postingflow.sources.tables import read_table


def read_landing(
    spark: SparkSession, input_dir: str, watch_list: DataFrame | None = None
) -> LandingData:
    """Read the landed responses from `input_dir`. `watch_list` defaults to the one in that directory."""
    return LandingData(
        pages=read_table(spark, input_dir, FEED_PAGES),
        details=read_table(spark, input_dir, JOB_DETAILS),
        watch_list=(
            read_table(spark, input_dir, WATCH_LIST)
            if watch_list is None
            else watch_list
        ),
    )


def _filter_unprocessed_runs(
    transaction: Transaction, landing: LandingData
) -> LandingData | None:
    """Return `landing` from the earliest run with new responses onward, or None if there is no such run.

    A run is reprocessed in full, because a late-arriving page can extend pagination that had stopped at the gap.
    Later runs are included so that last-seen timestamps never move backwards. All of them are marked as loaded
    when the transaction commits.
    """
    changed_runs = landing.runs().join(
        transaction.read(LOADED_RUNS), list(LOADED_RUNS.columns), "left_anti"
    )
    first_run = stages.collect_timestamp(
        transaction.upsert(LOADED_RUNS, changed_runs), F.min("run_at")
    )
    transaction.fold(LOADED_RUNS)
    return landing.since(first_run) if first_run else None


def _load_and_log(
    input_dir: str,
    store: Store,
    search: Search,
    feeds: Sequence[Scraper],
    since: datetime | None,
    watch_list: DataFrame | str | None,
    only_new: bool,
) -> tuple[StageResult, DataFrame]:
    """Run the load stage and return its result and the logged outcomes. Responses are parsed only once."""
    with store.transaction() as transaction:
        if isinstance(watch_list, str):
            watch_list = load_company_list(store.spark, watch_list, COMPANY_SLUGS)
        elif watch_list is None and transaction.has(WATCHED_BOARDS):
            watch_list = transaction.read(WATCHED_BOARDS)
        landing = replace(
            read_landing(store.spark, input_dir, watch_list), titles=search.titles
        )
        landing = landing.since(since) if since else landing
        if only_new and not (landing := _filter_unprocessed_runs(transaction, landing)):
            return stages.record_empty_load(transaction), LOAD_OUTCOMES.empty(
                store.spark
            )
        with set_aside(scrapers.scrape(landing, feeds), "postings") as postings:
            loaded = stages.load(transaction, postings, postings.count())
            return loaded, stages.log_load(
                transaction, postings, loaded, search.titles, whole_runs=True
            )


def scrape_and_load(
    input_dir: str,
    store: Store,
    search: Search = DEFAULT_SEARCH,
    feeds: Sequence[Scraper] = DAILY_SCRAPERS,
    since: datetime | None = None,
    watch_list: DataFrame | str | None = None,
    only_new: bool = False,
) -> StageResult:
    """Merge the feeds' relevant postings into the raw table and log their runs.

    Boards come from `watch_list`, which may be the path of a JSON list. It defaults to the weekly job's
    latest selection, or to the list in `input_dir` if there is none.

    With `only_new`, the load is incremental: runs read by an earlier incremental load are skipped until a new
    response lands for them, however late. Changes to feeds, titles or boards therefore apply only to runs that
    are read after the change.
    """
    return _load_and_log(input_dir, store, search, feeds, since, watch_list, only_new)[
        0
    ]


def write_digests(
    store: Store, as_of: datetime, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Write the digests for the UTC date of `as_of`, overwriting any existing digests for that date."""
    date_filter = col("digest_date") == as_of.astimezone(UTC).date()
    with store.transaction() as transaction:
        digests = alerts.digests(
            transaction.read(JOBS), as_of, search.audiences, search.min_score
        )
        return transaction.replace_where(DIGESTS, date_filter, digests)


def resume(
    store: Store,
    as_of: datetime,
    search: Search = DEFAULT_SEARCH,
    database: str | None = None,
) -> StageResult:
    """Run all post-load stages from the progress saved in the store. `database` is passed to `models.publish`."""
    with store.transaction() as transaction:
        cleaned = stages.clean(transaction, as_of, search.rubric)
        scored = stages.score(transaction, as_of, search.rubric)
    write_digests(store, as_of, search)
    models.publish(store, search.min_score, database)
    return stages.combine_results(cleaned, scored)


def get_latest_run_time(spark: SparkSession, input_dir: str) -> datetime:
    """Return the timestamp of the latest landed run, or the current time if nothing has landed."""
    return stages.collect_timestamp(
        read_table(spark, input_dir, FEED_PAGES), F.max("run_at")
    ) or datetime.now(UTC)


def run(
    input_dir: str,
    store: Store,
    as_of: datetime | None = None,
    search: Search = DEFAULT_SEARCH,
    feeds: Sequence[Scraper] = DAILY_SCRAPERS,
    since: datetime | None = None,
    watch_list: DataFrame | str | None = None,
    database: str | None = None,
    run_id: str | None = None,
    only_new: bool = False,
) -> dict[str, int]:
    """Run the daily job end to end and return each stage's counts.

    `as_of` defaults to `get_latest_run_time`. All landed runs are processed as one batch. For incremental loads,
    `since` skips earlier runs and `only_new` skips runs already read (see `scrape_and_load`). The run is recorded
    in `pipeline_logs` under its `run_id`. If a step fails, the run stops and the error is logged and re-raised.
    """
    with runs.logged(store, "daily", run_id, as_of) as run_context:
        as_of = run_context.started_at = as_of or get_latest_run_time(
            store.spark, input_dir
        )
        loaded, run_context.outcomes = _load_and_log(
            input_dir, store, search, feeds, since, watch_list, only_new
        )
        return loaded.counts | resume(store, as_of, search, database).counts
