"""Spark SQL definitions of the `stg_jobs` and `fct_active_jobs` views over a store's data directories.

The views copy no data. Each definition references only the jobs directories listed in one commit and joins
in their updates, so partially written or orphaned directories are never read. Once a store is published,
every commit to the jobs table refreshes the views, regardless of which job or process made it.
"""

import posixpath
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import DataFrame

from postingflow.operators import marts
from postingflow.rules import MATCH_SCORE_THRESHOLD
from postingflow.schemas import IS_NEW, JOBS, REPORTING_COLUMNS, WRITE_ORDER, Table
from postingflow.sources import files

if TYPE_CHECKING:
    from postingflow.sources.store import Snapshot

MARK = "publication"
SCRIPT = "models.sql"


class ViewConfig(NamedTuple):
    """The mart's minimum score and the catalog databases in which both views are created."""

    min_score: float
    databases: list[str]


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _build_from_clauses(
    snapshot: "Snapshot", table: Table, new_rows: bool
) -> Iterator[tuple[Sequence[str], str]]:
    """Yield (columns, FROM clause) for each group of directories that share a column layout and a parent path."""
    for columns, is_mixed, paths in snapshot.layouts(table, new_rows):
        for parent, siblings in groupby(sorted(paths), posixpath.dirname):
            dir_names = ",".join(map(posixpath.basename, siblings))
            clause = f"FROM parquet.{quoted(f'{parent}/{{{dir_names}}}')}"
            yield columns, (
                f"{clause} WHERE {IS_NEW} = {new_rows}" if is_mixed else clause
            )


def build_table_query(
    snapshot: "Snapshot", table: Table, selected: Sequence[str]
) -> str:
    """Build the SQL equivalent of `Snapshot.read` for the `selected` columns, which must include the key."""
    key, union = ", ".join(table.key), "\nUNION ALL\n"
    inserts = [
        f"SELECT {', '.join(table.cell(name, columns) for name in selected)}\n{clause}"
        for columns, clause in list(_build_from_clauses(snapshot, table, new_rows=True))
        or [((), "WHERE false")]
    ]
    updates = [
        update
        for update in _build_from_clauses(snapshot, table, new_rows=False)
        if set(update[0]) & set(selected)
    ]
    updated_cols = [
        name for name in selected if any(name in columns for columns, _ in updates)
    ]
    if not updated_cols:
        return union.join(inserts)

    def build_update_expr(name: str, columns: Sequence[str]) -> str:
        """Pair the value with its write order in a struct, so `max` picks the latest value even if it is null."""
        return (
            f"struct({WRITE_ORDER}, {name} AS value) AS {name}"
            if name in columns
            else f"NULL AS {name}"
        )

    update_queries = (
        f"SELECT {key}, {', '.join(build_update_expr(name, columns) for name in updated_cols)}\n{clause}"
        for columns, clause in updates
    )
    latest_aggs = ", ".join(f"max({name}) AS last_{name}" for name in updated_cols)
    select_exprs = (
        (
            f"nvl2(last_{name}, last_{name}.value, {name}) AS {name}"
            if name in updated_cols
            else name
        )
        for name in selected
    )
    return (
        f"SELECT {', '.join(select_exprs)}\nFROM ({union.join(inserts)})\n"
        f"LEFT JOIN (SELECT {key}, {latest_aggs} FROM ({union.join(update_queries)}) GROUP BY {key}) USING ({key})"
    )


def _build_view_ddl(
    snapshot: "Snapshot", min_score: float, prefix: str = ""
) -> list[str]:
    jobs_query = build_table_query(
        snapshot, JOBS, ("id", *REPORTING_COLUMNS, "is_active")
    )
    select_list = ", ".join(REPORTING_COLUMNS)
    return [
        f"CREATE OR REPLACE VIEW {prefix}stg_jobs AS SELECT id, {select_list}\nFROM ({jobs_query})\nWHERE is_active",
        f"CREATE OR REPLACE VIEW {prefix}fct_active_jobs AS SELECT {select_list}\n"
        f"FROM {prefix}stg_jobs WHERE ranking_score >= {float(min_score)} ORDER BY ranking_score DESC, job_hash",
    ]


def get_mart_threshold(snapshot: "Snapshot") -> float:
    """Return the mart's published minimum score, or the default if the store is unpublished."""
    view_config = snapshot.marks.get(MARK)
    return ViewConfig(**view_config).min_score if view_config else MATCH_SCORE_THRESHOLD


def create_temp_views(
    jobs: DataFrame, min_score: float = MATCH_SCORE_THRESHOLD
) -> None:
    """Register the staging and mart models of `jobs` as temporary views in the current session."""
    marts.build_staged_jobs(jobs).createOrReplaceTempView("stg_jobs")
    marts.build_jobs_mart(jobs, min_score).createOrReplaceTempView("fct_active_jobs")


def _define(snapshot: "Snapshot", publication: ViewConfig) -> None:
    spark = snapshot.spark
    for database in map(quoted, publication.databases):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for statement in _build_view_ddl(
            snapshot, publication.min_score, f"{database}."
        ):
            spark.sql(statement)
    script = "".join(
        f"{statement};\n"
        for statement in _build_view_ddl(snapshot, publication.min_score)
    )
    files.write_text(spark, posixpath.join(snapshot.root, SCRIPT), script)
    create_temp_views(snapshot.read(JOBS), publication.min_score)


def refresh_views(get_latest_snapshot: Callable[[], "Snapshot"]) -> None:
    """Point the views of a published store at its latest commit.

    The snapshot is rechecked after each refresh, so a slow job cannot leave the views stale after a concurrent commit.
    """
    applied_state = None
    while (snapshot := get_latest_snapshot()).marks.get(MARK) and (
        snapshot.marks[MARK],
        snapshot.folders(JOBS),
    ) != applied_state:
        _define(snapshot, ViewConfig(**snapshot.marks[MARK]))
        applied_state = snapshot.marks[MARK], snapshot.folders(JOBS)
