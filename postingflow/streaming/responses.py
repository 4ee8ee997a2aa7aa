"""Streaming jobs over landed responses, which may be out of order, late or duplicated."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, make_interval, pmod
from pyspark.sql.streaming import StreamingQuery

from postingflow import schemas
from postingflow.operators import boards, feeds, responses, scrapers
from postingflow.operators.skew import lookup_join, build_join_prefilter
from postingflow.rules import TARGET_TITLES
from postingflow.schemas import Table
from postingflow.session import materialize
from postingflow.sources.store import Store, Transaction
from postingflow.streaming import sink

DETAIL_WINDOW = timedelta(hours=24)


def _read_since_batch_start(
    transaction: Transaction, table: Table, column: str, batch: DataFrame
) -> DataFrame:
    """Read the stored rows whose `column` is at least the batch minimum. Predicate pushdown skips older files."""
    stored = transaction.read(table)
    if not transaction.has(table):
        return stored
    batch_min = batch.agg(F.min(column).cast("bigint")).first()[0]
    return stored.filter(col(column) >= lit(batch_min).cast(table.columns[column]))


def feed_postings(
    pages: DataFrame,
    store: Store,
    titles: Sequence[str] = TARGET_TITLES,
    every: str | None = None,
) -> StreamingQuery:
    """Append each response's relevant postings exactly once and quarantine invalid responses.

    Each body is parsed once, before any shuffle. Deduplication then runs on the much smaller parsed output.
    """

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        configured = batch.filter(scrapers.is_configured_feed())
        unconfigured = batch.filter(~scrapers.is_configured_feed())
        parsed = (
            responses.explode_elements_outer(unconfigured)
            .filter(responses.is_page_representative())
            .drop("element")
        )
        for source in feeds.FEED_PARSERS:
            source_rows = scrapers.select_relevant_with_page_rows(
                responses.explode_elements_outer(configured, source), source, titles
            )
            parsed = parsed.unionByName(source_rows, allowMissingColumns=True)
        seen_pages = _read_since_batch_start(
            transaction, schemas.SEEN_PAGES, "page_seq", batch
        )
        new_rows = materialize(responses.deduplicate_responses(parsed)).join(
            seen_pages, "page_seq", "left_anti"
        )
        new_pages = new_rows.filter(responses.is_page_representative())
        invalid_pages = new_pages.filter(~col("is_sound"))
        transaction.append(
            schemas.FEED_POSTINGS,
            scrapers.to_common_schema(new_rows.filter("is_wanted")),
        )
        transaction.append(
            schemas.QUARANTINED_PAGES,
            invalid_pages.select(*schemas.QUARANTINED_PAGES.columns),
        )
        transaction.append(schemas.SEEN_PAGES, new_pages.select("page_seq"))

    return sink.start(pages, store, "feed_postings", process_batch, every)


def _is_fetched_within(within: timedelta) -> Column:
    # Use seconds, because Spark adds an interval's whole days in the session time zone.
    interval = make_interval(secs=lit(within.total_seconds()))
    return col("fetched_at").between(
        col("listed_at") - interval, col("listed_at") + interval
    )


def _append_join_side(
    transaction: Transaction, table: Table, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append the batch's new rows for one join side. Return (existing rows the batch may match, new rows)."""
    existing = _read_since_batch_start(transaction, table, "run_at", batch)
    incoming = (
        batch.select(*table.columns).dropna(subset=table.key).dropDuplicates(table.key)
    )
    return existing, transaction.append(
        table, incoming.join(existing, list(table.key), "left_anti")
    )


def _join_batch_with_stored(
    transaction: Transaction, batch: DataFrame, within: timedelta
) -> None:
    """Incrementally join a mixed batch of postings and details, appending pairs with at least one new side."""
    parsed = materialize(batch)
    old_postings, new_postings = _append_join_side(
        transaction, schemas.BOARD_POSTINGS, parsed
    )
    old_details, new_details = _append_join_side(
        transaction, schemas.BOARD_DETAILS, parsed
    )
    pairs = lookup_join(
        new_postings, old_details.unionByName(new_details), scrapers.DETAIL_KEY
    ).unionByName(lookup_join(old_postings, new_details, scrapers.DETAIL_KEY))
    _append_matches(transaction, pairs.filter(_is_fetched_within(within)))


def _append_matches(transaction: Transaction, pairs: DataFrame) -> None:
    transaction.append(
        schemas.DETAILED_POSTINGS, pairs.select(*schemas.DETAILED_POSTINGS.columns)
    )


def _replicate_to_grid(
    df: DataFrame, key: Sequence[str], salt_col: str, replica_col: str, grid: int
) -> DataFrame:
    """Salt rows by `key` on one grid axis and replicate them along the other, so each pair joins in just one cell."""
    salted = df.withColumn(salt_col, pmod(F.hash(*key), lit(grid)))
    return salted.withColumn(replica_col, explode(lit(list(range(grid)))))


def attach_details(
    pages: DataFrame,
    details: DataFrame,
    store: Store,
    within: timedelta = DETAIL_WINDOW,
    titles: Sequence[str] = TARGET_TITLES,
    every: str | None = None,
    max_lateness: str | None = None,
    grid: int = 1,
) -> StreamingQuery:
    """Join board postings to valid details fetched `within` of them, in either arrival order, and append the pairs.

    By default arbitrarily late rows are accepted. A stream-stream join would then hold every description
    in its state store indefinitely, so each side is buffered in a table instead, and a batch is joined
    only to stored rows from its own runs. If lateness is bounded, set `max_lateness` to use a watermarked
    stream-stream join, which needs no such tables and drops later rows.

    Spark does not handle skew in a stream-stream join automatically. `grid` salts each key into `grid` by `grid`
    cells, multiplying the state size by `grid`. It does not affect the output and must not change across restarts.
    """
    postings = scrapers.relevant(feeds.parse(pages, "greenhouse"), titles).filter(
        scrapers.has_detail_id()
    )
    listings = schemas.BOARD_POSTINGS.conform(
        postings.withColumnRenamed("fetched_at", "listed_at")
    )
    valid_details = scrapers.filter_valid_details(details)
    if max_lateness is None:
        combined = listings.unionByName(valid_details, allowMissingColumns=True)
        return sink.start(
            combined,
            store,
            "attach_details",
            partial(_join_batch_with_stored, within=within),
            every,
        )

    listings = listings.withWatermark("listed_at", max_lateness).dropDuplicates(
        [*schemas.BOARD_POSTINGS.key, "listed_at"]
    )
    valid_details = valid_details.withWatermark(
        "fetched_at", max_lateness
    ).dropDuplicates(["detail_seq", "fetched_at"])
    join_key = scrapers.DETAIL_KEY
    if grid > 1:
        listings = _replicate_to_grid(
            listings, schemas.BOARD_POSTINGS.key, "grid_row", "grid_column", grid
        )
        valid_details = _replicate_to_grid(
            valid_details, ["detail_seq"], "grid_column", "grid_row", grid
        )
        join_key = [*join_key, "grid_row", "grid_column"]
    pairs = listings.join(valid_details, join_key).filter(_is_fetched_within(within))
    return sink.start(pairs, store, "attach_details", _append_matches, every)


def board_status(
    board_checks: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the current status of each board.

    A late check can change the outcome of any earlier week, so all weekly outcomes are stored and
    the status of each board in a batch is recomputed from its history.
    """

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        latest_checks = boards.get_latest_checks(
            boards.count_board_jobs(batch).drop("matching_jobs")
        )
        new_runs = transaction.append(schemas.BOARD_RUNS, latest_checks)
        prefilter = build_join_prefilter(new_runs, "slug")
        weekly_runs = transaction.read(schemas.BOARD_RUNS, prefilter).join(
            new_runs, "slug", "left_semi"
        )
        stored = transaction.read(schemas.BOARD_STATUS, prefilter)
        transaction.upsert(
            schemas.BOARD_STATUS, boards.board_status(weekly_runs), stored
        )

    return sink.start(board_checks, store, "board_status", process_batch, every)
