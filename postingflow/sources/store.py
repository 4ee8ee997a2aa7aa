"""A transactional table store built on plain directories and a commit log that lists the active ones.

A job writes its changes to new directories and then publishes the next commit file. Readers use the
latest commit, so multi-table changes are atomic and partial output is never visible. Files are never
overwritten or deleted.

Tables are merge-on-read: inserts are written as full rows and updates as the key plus the new values,
so no run rewrites stored descriptions. Reads join in the updates, and Spark eliminates that join when
a query uses none of the updated columns. Compaction applies the updates permanently, and
`Transaction.fold` compacts just the recent small writes, which limits the directory count for streams.

Concurrency is optimistic: jobs that write different tables may run at the same time, but if two write
the same table, the later commit fails.
"""

import json
import posixpath
import threading
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when

from postingflow.operators.skew import Prefilter, unfiltered
from postingflow.schemas import IS_NEW, JOBS, WRITE_ORDER, Table
from postingflow.sources import files, views
from postingflow.sources.tables import get_columns_on_disk

_COMMITS = "_commits"
_COMMIT_FILE = "commit.json"
_VERSION_DIGITS = 10

# Maximum number of writes a table can accumulate before `fold` compacts it.
MOST_WRITES = 16


class WriteConflictError(RuntimeError):
    """Raised when another job concurrently modified the same table. Nothing was committed, so it is safe to retry."""


class TablePart(NamedTuple):
    """One data directory of a table, with the columns it inserts and the columns it updates in existing rows.

    A part with both inserts and updates distinguishes them by the `is_new` column. `order` increases with
    every write to the table; compacted parts inherit the `order` of the last write they replace.
    """

    path: str
    inserts: Sequence[str] = ()
    updates: Sequence[str] = ()
    order: int = 0


# Parts that can share a scan: their columns, whether they mix inserts and updates, and their paths.
Layout = tuple[Sequence[str], bool, list[str]]


def _group_by_layout(parts: Sequence[TablePart], new_rows: bool) -> list[Layout]:
    paths_by_layout = defaultdict(list)
    for part in parts:
        if columns := part.inserts if new_rows else part.updates:
            paths_by_layout[tuple(columns), bool(part.inserts and part.updates)].append(
                part.path
            )
    return [(*layout, paths) for layout, paths in paths_by_layout.items()]


def _commit_path(root: str, version: int) -> str:
    return posixpath.join(root, _COMMITS, str(version).zfill(_VERSION_DIGITS))


def _find_latest_version(spark: SparkSession, root: str) -> int:
    """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
    version, step = 0, 1
    while files.exists(spark, _commit_path(root, version + step)):
        version, step = version + step, 2 * step
    while step := step // 2:
        version += step * files.exists(spark, _commit_path(root, version + step))
    return version


class Snapshot:
    """A consistent view of a store's tables as of one commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        commit = {"version": 0, "tables": {}, "marks": {}}
        if latest_version := _find_latest_version(spark, root):
            commit = json.loads(
                files.read_text(
                    spark,
                    posixpath.join(_commit_path(root, latest_version), _COMMIT_FILE),
                )
            )
        self.version: int = commit["version"]
        self.marks: dict[str, object] = commit["marks"]
        self._parts = {
            name: [TablePart(**part) for part in parts]
            for name, parts in commit["tables"].items()
        }

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written, even with no rows."""
        return table.name in self._parts

    def folders(self, table: Table) -> list[str]:
        """Return the table's active data directories. Any other directory under the table path is no longer read."""
        return [part.path for part in self._parts.get(table.name, ())]

    def layouts(self, table: Table, new_rows: bool) -> list[Layout]:
        """Return the layouts of the table's inserts if `new_rows` is true, otherwise those of its updates."""
        return _group_by_layout(self._parts.get(table.name, ()), new_rows)

    def read(self, table: Table, key_filter: Prefilter = unfiltered) -> DataFrame:
        """Read the table with its declared schema. The result is empty if the table has never been written.

        `key_filter` filters on the primary key and is pushed down to the scans, before updates are joined in.
        """
        return self._read(table, self._parts.get(table.name, ()), key_filter)

    def last_write(self, table: Table) -> int:
        """Return the sequence number of the table's latest write, which increases with every write."""
        parts = self._parts.get(table.name, ())
        return max([len(parts) - 1, *(part.order for part in parts)])

    def cells_since(
        self, table: Table, columns: Sequence[str], since: int
    ) -> DataFrame | None:
        """Return the keys and `columns` values written at or after `since`, or None if there is no such write.

        A key appears once per write, and columns that an update did not set are null. Earlier parts are not scanned.
        """
        parts = [
            part for part in self._parts.get(table.name, ()) if part.order >= since
        ]
        insert_dfs = [
            table.conform(df).select(*table.key, *columns, lit(-1).alias(WRITE_ORDER))
            for _, df in self._scan(table, parts, new_rows=True)
        ]
        update_dfs = [
            df.select(
                *table.key,
                *(
                    name if name in updated_columns else lit(None).alias(name)
                    for name in columns
                ),
                WRITE_ORDER,
            )
            for updated_columns, df in self._scan(
                table,
                [part for part in parts if {*part.updates} & {*columns}],
                new_rows=False,
            )
        ]
        return (
            reduce(DataFrame.unionByName, insert_dfs + update_dfs)
            if insert_dfs or update_dfs
            else None
        )

    def keys_where(
        self, table: Table, column: str, value: object, since: int = 0
    ) -> DataFrame | None:
        """Return keys whose `column` equals `value` and was written at or after `since`; None if no such write exists."""
        changes_df = self.cells_since(table, [column], since)
        matches_value = col(column) == value
        if changes_df is None:
            return None
        later_parts = [part for part in self._parts[table.name] if part.order >= since][
            1:
        ]
        if any(column in part.updates for part in later_parts):
            candidates_df = changes_df.filter(matches_value | (col(WRITE_ORDER) >= 0))
            changes_df = candidates_df.groupBy(*table.key).agg(
                max_by(column, WRITE_ORDER).alias(column)
            )
        return changes_df.filter(matches_value).select(*table.key)

    def _read(
        self,
        table: Table,
        parts: Sequence[TablePart],
        key_filter: Prefilter = unfiltered,
    ) -> DataFrame:
        insert_dfs = [
            table.conform(df) for _, df in self._scan(table, parts, new_rows=True)
        ]
        if not insert_dfs:
            return table.empty(self.spark)
        base_df = key_filter(reduce(DataFrame.unionByName, insert_dfs))
        updates = [
            (columns, key_filter(df))
            for columns, df in self._scan(table, parts, new_rows=False)
        ]
        return _apply_updates(table, base_df, updates) if updates else base_df

    def _scan(
        self, table: Table, parts: Sequence[TablePart], new_rows: bool
    ) -> Iterator[tuple[Sequence[str], DataFrame]]:
        """Yield one scan per layout so that the query plan does not grow with the number of commits."""
        for columns, is_mixed, paths in _group_by_layout(parts, new_rows):
            schema_ddl = (
                table.ddl(*columns) if new_rows else table.ddl(*table.key, *columns)
            )
            df = self.spark.read.load(
                paths,
                table.format,
                f"{schema_ddl}, {IS_NEW} boolean, {WRITE_ORDER} int",
            )
            yield columns, df.filter(col(IS_NEW) == new_rows) if is_mixed else df


def _apply_updates(
    table: Table, rows: DataFrame, updates: list[tuple[Sequence[str], DataFrame]]
) -> DataFrame:
    """Apply `updates` to `rows`. The last write wins for each key and column, even if it sets the value to null."""
    updated_columns = [
        name for name in table.columns if any(name in columns for columns, _ in updates)
    ]
    all_updates_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            df.select(
                *table.key,
                *columns,
                *(col(WRITE_ORDER).alias(f"{name}_order") for name in columns),
            )
            for columns, df in updates
        ),
    )
    latest_df = all_updates_df.groupBy(*table.key).agg(
        *(
            max_by(name, f"{name}_order").alias(f"{name}_value")
            for name in updated_columns
        ),
        *(F.max(f"{name}_order").alias(f"{name}_order") for name in updated_columns),
    )
    merged_columns = {
        name: when(col(f"{name}_order").isNull(), col(name)).otherwise(
            col(f"{name}_value")
        )
        for name in updated_columns
    }
    return (
        rows.join(latest_df, list(table.key), "left")
        .withColumns(merged_columns)
        .select(*table.columns)
    )


class Transaction(Snapshot):
    """A set of writes that are visible to this transaction immediately and to other readers after the commit.

    Each write returns its rows read back from the new directory, including undeclared columns, so that
    callers can reuse them without recomputation. Threads may share a transaction if they write different
    tables or update different columns; writes to the same table are serialized.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._parts_at_start, self._marks_at_start = dict(self._parts), dict(self.marks)
        self._write_locks: dict[str, threading.Lock] = {}

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Yield this transaction, so it can be passed in place of a `Store` and several jobs can share one commit."""
        yield self

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Insert rows. Their keys must not already exist in the table."""
        return self._write(table, rows, inserts=_get_declared_columns(table, rows))

    def update(
        self, table: Table, rows: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Update `columns` of existing rows by key. Each key must exist in the table and be unique in `rows`."""
        return self._write(table, rows, updates=columns)

    def merge(self, table: Table, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Insert rows where `is_new` is true and update `columns` where it is false, in a single write."""
        if not columns:
            return self.append(table, rows.filter(IS_NEW))
        return self._write(
            table, rows, inserts=_get_declared_columns(table, rows), updates=columns
        )

    def upsert(
        self, table: Table, rows: DataFrame, existing_df: DataFrame | None = None
    ) -> DataFrame:
        """Insert rows with new keys and update all supplied columns for existing keys.

        If the stored rows for these keys are already loaded, pass them as `existing_df` to avoid a full table scan.
        """
        if not self.has(table):
            return self.append(table, rows)
        existing_keys_df = (
            self.read(table) if existing_df is None else existing_df
        ).select(*table.key, lit(False).alias(IS_NEW))
        flagged_df = rows.join(existing_keys_df, list(table.key), "left").fillna(
            {IS_NEW: True}
        )
        columns = [
            name for name in _get_declared_columns(table, rows) if name not in table.key
        ]
        return self.merge(table, flagged_df, columns).drop(IS_NEW)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows`."""
        written_df = self.append(table, rows)
        del self._parts[table.name][:-1]
        return written_df

    def replace_where(
        self, table: Table, condition: Column, rows: DataFrame
    ) -> DataFrame:
        """Replace the stored rows matching `condition` with `rows`. Rewrites the whole table, so use on small tables."""
        return self.replace(
            table, self.read(table).filter(~condition).unionByName(rows)
        ).filter(condition)

    def adopt(self, table: Table, path: str) -> None:
        """Initialize the table from existing Parquet files, which are read in place and never modified."""
        columns = get_columns_on_disk(self.spark, path, table)
        self._parts[table.name] = [
            TablePart(
                files.qualify_path(self.spark, path),
                columns,
                order=self.last_write(table) + 1,
            )
        ]

    def fold(self, table: Table) -> None:
        """Compact the table's recent writes if it has more than `MOST_WRITES`. The table's contents are unchanged.

        The newer half is always compacted. An older write is included only if it is no larger than all later
        writes combined, which keeps write amplification low as the table grows.
        """
        parts = self._parts.get(table.name, [])
        orders = sorted({part.order for part in parts})
        if len(orders) <= MOST_WRITES:
            return

        def get_total_bytes(min_order: int, max_order: int) -> int:
            return sum(
                files.get_size_bytes(self.spark, part.path)
                for part in parts
                if min_order <= part.order <= max_order
            )

        cutoff = len(orders) // 2
        while cutoff and get_total_bytes(
            orders[cutoff - 1], orders[cutoff - 1]
        ) <= get_total_bytes(orders[cutoff], orders[-1]):
            cutoff -= 1
        older_parts, recent_parts = (
            [part for part in parts if (part.order >= orders[cutoff]) == is_recent]
            for is_recent in (False, True)
        )
        recent_df = self._read(table, recent_parts)
        compacted_parts = [
            TablePart(
                self._save(table, recent_df.hint("rebalance")),
                inserts=list(table.columns),
                order=orders[-1],
            )
        ]
        for columns, updates_df in self._scan(table, recent_parts, new_rows=False):
            latest_values = [
                max_by(name, WRITE_ORDER).alias(name)
                for name in (*columns, WRITE_ORDER)
            ]
            older_row_updates_df = (
                updates_df.groupBy(*table.key)
                .agg(*latest_values)
                .join(recent_df, list(table.key), "left_anti")
            )
            compacted_parts.append(
                TablePart(
                    self._save(table, older_row_updates_df),
                    updates=list(columns),
                    order=orders[-1],
                )
            )
        self._parts[table.name] = older_parts + compacted_parts

    def written_tables(self) -> list[str]:
        """Return the names of the tables written by this transaction so far."""
        return list(_get_changed_entries(self._parts_at_start, self._parts))

    def commit(self) -> None:
        """Commit this transaction's tables and marks on top of any non-conflicting concurrent commits."""
        changed_tables = _get_changed_entries(self._parts_at_start, self._parts)
        while True:
            latest = Snapshot(self.spark, self.root)
            if (
                conflicts := changed_tables.keys()
                & _get_changed_entries(self._parts_at_start, latest._parts).keys()
            ):
                raise WriteConflictError(", ".join(sorted(conflicts)))
            tables = {
                name: [part._asdict() for part in parts]
                for name, parts in (latest._parts | changed_tables).items()
            }
            marks = latest.marks | _get_changed_entries(
                self._marks_at_start, self.marks
            )
            commit_json = json.dumps(
                {"version": latest.version + 1, "tables": tables, "marks": marks}
            )
            if files.write_text_atomically(
                self.spark,
                _commit_path(self.root, latest.version + 1),
                _COMMIT_FILE,
                commit_json,
            ):
                return

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        inserts: Sequence[str] = (),
        updates: Sequence[str] = (),
    ) -> DataFrame:
        columns_to_cast = [
            name
            for name, data_type in rows.dtypes
            if table.columns.get(name, data_type) != data_type
        ]
        typed_df = rows.withColumns(
            {name: col(name).cast(table.columns[name]) for name in columns_to_cast}
        )
        with self._write_locks.setdefault(table.name, threading.Lock()):
            order = self.last_write(table) + 1
            path = self._save(
                table,
                typed_df.withColumn(WRITE_ORDER, lit(order)) if updates else typed_df,
            )
            self._parts[table.name] = [
                *self._parts.get(table.name, ()),
                TablePart(path, inserts, updates, order),
            ]
        return self.spark.read.load(path, table.format, typed_df.schema)

    def _save(self, table: Table, rows: DataFrame) -> str:
        path = posixpath.join(
            self.root,
            table.name,
            f"{self.version + 1:0{_VERSION_DIGITS}}-{uuid.uuid4().hex}",
        )
        rows.write.save(path, table.format)
        return path


def _get_changed_entries(before: dict, after: dict) -> dict:
    return {name: value for name, value in after.items() if before.get(name) != value}


def _get_declared_columns(table: Table, rows: DataFrame) -> list[str]:
    available_columns = set(rows.columns)
    return [name for name in table.columns if name in available_columns]


class Store:
    """A collection of tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit, for consistent reads across several tables."""
        return Snapshot(self.spark, self.root)

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the latest commit. Later commits do not affect the result."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes atomically, or none if it raises. Published views are refreshed after the commit."""
        transaction = Transaction(self.spark, self.root)
        yield transaction
        transaction.commit()
        if JOBS.name in transaction.written_tables():
            views.refresh_views(self.snapshot)
