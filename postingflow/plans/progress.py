"""Incremental statistics that let the load, clean and score stages avoid scanning the raw and job tables.

Each stage saves the stats in its commit metadata, as do imports and compactions. Only writes that the
stats do not cover yet, such as registered external files, are scanned, and only once.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from postingflow.operators.skew import Prefilter, build_join_prefilter
from postingflow.rules import UNSCORED
from postingflow.schemas import JOBS, RAW_JOBS, Table
from postingflow.session import compute_aggregates
from postingflow.sources.store import Transaction

# The column and value that mark a row as pending for its next stage.
_PENDING_CONDITIONS = {
    RAW_JOBS: ("is_processed", False),
    JOBS: ("ranking_score", UNSCORED),
}


class TableStats(NamedTuple):
    """Table stats as of write `through`. At most `waiting` rows are pending, none from before write `waiting_since`."""

    through: int = -1
    highest_id: int = 0
    waiting: int = 0
    waiting_since: int = 0


def _load_stats(transaction: Transaction, table: Table) -> TableStats:
    return TableStats(**transaction.marks.get(f"{table.name}_tally", {}))


def _stats_aggregates(table: Table) -> tuple[Column, Column]:
    column, value = _PENDING_CONDITIONS[table]
    return F.max("id").alias("highest_id"), count_if(col(column) == value).alias(
        "waiting"
    )


def save_stats(transaction: Transaction, table: Table, stats: TableStats) -> TableStats:
    """Save `stats` in the commit metadata as covering every write to the table so far."""
    last_write = transaction.last_write(table)
    stats = stats._replace(
        through=last_write,
        waiting_since=stats.waiting_since if stats.waiting else last_write + 1,
    )
    transaction.marks[f"{table.name}_tally"] = stats._asdict()
    return stats


def get_current_stats(transaction: Transaction, table: Table) -> TableStats:
    """Return the table's stats, first updating them with any writes they do not cover."""
    stats, (column, _) = _load_stats(transaction, table), _PENDING_CONDITIONS[table]
    delta_df = transaction.cells_since(table, ["id", column], stats.through + 1)
    if delta_df is None:
        return stats
    max_id, pending_count = compute_aggregates(
        delta_df.select("id", column), *_stats_aggregates(table)
    )
    updated_stats = stats._replace(
        highest_id=max(stats.highest_id, max_id or 0),
        waiting=stats.waiting + pending_count,
    )
    return save_stats(transaction, table, updated_stats)


def overwrite_with_stats(transaction: Transaction, table: Table, df: DataFrame) -> None:
    """Overwrite the table with `df`, collecting its stats during the write if it tracks any. IDs are never reused."""
    if table not in _PENDING_CONDITIONS:
        transaction.replace(table, df)
        return
    observation = Observation()
    transaction.replace(table, df.observe(observation, *_stats_aggregates(table)))
    max_id = max(
        _load_stats(transaction, table).highest_id, observation.get["highest_id"] or 0
    )
    last_write = transaction.last_write(table)
    save_stats(
        transaction,
        table,
        TableStats(
            last_write, max_id, observation.get["waiting"], waiting_since=last_write
        ),
    )


def build_pending_prefilter(transaction: Transaction, table: Table) -> Prefilter:
    """Build a `job_hash` prefilter that matches all of the table's pending rows, with few false positives."""
    stats = get_current_stats(transaction, table)
    if not stats.waiting:
        return lambda df: df.limit(0)
    keys = transaction.keys_where(
        table, *_PENDING_CONDITIONS[table], stats.waiting_since
    )
    return build_join_prefilter(
        keys,
        "job_hash",
        stats.waiting,
        otherwise=lambda df: df.join(keys, "job_hash", "left_semi"),
    )
