"""Jobs that initialize a store and maintain its tables."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from postingflow.operators import scoring, upkeep
from postingflow.plans import backfill, progress
from postingflow.plans.runs import RunContext
from postingflow.rules import DEFAULT_SEARCH, Search
from postingflow.schemas import JOBS, RAW_JOBS, STORED_TABLES, Table
from postingflow.session import materialize
from postingflow.sources import views
from postingflow.sources.store import Store
from postingflow.sources.tables import get_columns_on_disk, read_table, table_path

UNIQUE_COLUMNS = ("job_hash", "id")


def import_tables(input_dir: str, store: Store) -> None:
    """Import exported raw and job tables into a new store with their full schemas. Raise on null or duplicate keys."""
    with store.transaction() as transaction:
        for table in (RAW_JOBS, JOBS):
            if transaction.has(table):
                raise ValueError(
                    f"the store already has {table.name}; import into a new one"
                )
            source_columns = get_columns_on_disk(
                store.spark, table_path(input_dir, table), table
            )
            df = table.conform(
                read_table(store.spark, input_dir, table).select(source_columns)
            )
            if examples := upkeep.find_key_violations(df, UNIQUE_COLUMNS).take(5):
                raise ValueError(
                    f"{table.name} has null or repeated keys, such as {examples}"
                )
            progress.overwrite_with_stats(transaction, table, df)


def register_tables(input_dir: str, store: Store, *tables: Table) -> None:
    """Register existing tables in the store without copying or validating them. Their keys must already be valid."""
    with store.transaction() as transaction:
        for table in tables:
            transaction.adopt(table, table_path(input_dir, table))


def rescore(
    store: Store, as_of: datetime, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Recompute existing job scores after a rubric change and return the changes."""
    with store.transaction() as transaction:
        jobs = transaction.read(JOBS)
        raw_jobs = transaction.read(RAW_JOBS)
        changes = scoring.find_score_changes(
            jobs, raw_jobs, search.rubric, search.min_score
        )
        updates = {"ranking_score": col("new_score"), "updated_at": lit(as_of)}
        return transaction.update(
            JOBS, changes.withColumns(updates), list(updates)
        ).drop(*updates)


def expire(
    postings: DataFrame,
    store: Store,
    as_of: datetime,
    stale_after: timedelta = upkeep.STALE_AFTER,
) -> DataFrame:
    """Deactivate jobs not seen for `stale_after` and return the staleness of every job that was active."""
    with store.transaction() as transaction:
        staleness = materialize(
            upkeep.compute_staleness(
                transaction.read(JOBS),
                transaction.read(RAW_JOBS),
                postings,
                as_of,
                stale_after,
            )
        )
        updates = {"is_active": lit(False), "updated_at": lit(as_of)}
        transaction.update(
            JOBS,
            staleness.filter("expired").select("job_hash").withColumns(updates),
            list(updates),
        )
    return staleness


def run_maintenance(
    postings: DataFrame,
    store: Store,
    as_of: datetime,
    search: Search = DEFAULT_SEARCH,
    stale_after: timedelta = upkeep.STALE_AFTER,
    after_step: Callable[[str], None] = lambda step: None,
    logged_as: RunContext | None = None,
) -> dict[str, int]:
    """Backfill missed runs, rescore jobs and expire stale ones in separate commits, and return the counts.

    `after_step` is called with 'caught_up', 'rescored' and 'expired' as each step commits. Rerun if interrupted.
    """
    counts = backfill.backfill_runs(postings, store, search=search, logged_as=logged_as)
    after_step("caught_up")
    counts["rescored"] = rescore(store, as_of, search).count()
    after_step("rescored")
    counts["expired"] = (
        expire(postings, store, as_of, stale_after).filter("expired").count()
    )
    after_step("expired")
    return counts


def compact(store: Store) -> list[str]:
    """Compact each multi-folder table into a single folder, so reads no longer have to merge updates.

    Returns the superseded folders owned by the store, which can be deleted once no running job reads them.
    Published views stop referencing them, even if a previous attempt was interrupted right after its commit.
    """
    superseded = []
    with store.transaction() as transaction:
        for table in STORED_TABLES.values():
            if len(folders := transaction.folders(table)) > 1:
                progress.overwrite_with_stats(
                    transaction, table, transaction.read(table)
                )
                superseded += [
                    folder
                    for folder in folders
                    if folder.startswith(f"{store.root}/{table.name}/")
                ]
    if JOBS.name not in transaction.written_tables():
        views.refresh_views(store.snapshot)
    return superseded
