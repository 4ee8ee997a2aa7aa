"""Streaming jobs over parsed postings.

Postings are retained indefinitely and arbitrarily late rows are accepted, so no watermark could
bound a per-posting state store. State is kept in store tables instead, where it is columnar and
queryable, and is accessed through aggregations that reduce hot keys before the shuffle.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    sort_array,
    struct,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from postingflow.functions.identity import rejection_reason
from postingflow.functions.labels import is_relevant
from postingflow.functions.text import is_non_empty
from postingflow.operators import alerts, history, scoring
from postingflow.operators.loading import get_first_observations, get_valid_observations
from postingflow.operators.scrapers import relevant
from postingflow.operators.skew import build_join_prefilter
from postingflow.plans import progress, stages
from postingflow.rules import DEFAULT_SEARCH, Search
from postingflow.schemas import (
    ALERT_OUTBOX,
    JUDGED_POSTINGS,
    LISTING_SPELLS,
    RAW_JOBS,
    SOURCE_VOLUME,
)
from postingflow.session import materialize
from postingflow.sources.store import Store, Transaction
from postingflow.streaming import sink

_PRE_STREAM_MAX_ID_KEY = "raw_id_before_streams"


def _get_pre_stream_max_id(transaction: Transaction) -> int:
    """Return the max raw id from before the ingest and alert streams began. The first one to run records it."""
    if _PRE_STREAM_MAX_ID_KEY not in transaction.marks:
        transaction.marks[_PRE_STREAM_MAX_ID_KEY] = progress.get_current_stats(
            transaction, RAW_JOBS
        ).highest_id
    return transaction.marks[_PRE_STREAM_MAX_ID_KEY]


def ingest(
    postings: DataFrame,
    store: Store,
    search: Search = DEFAULT_SEARCH,
    every: str | None = None,
) -> StreamingQuery:
    """Load, clean and score each micro-batch as a separate run, using its latest `run_at` as the run timestamp."""

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        _get_pre_stream_max_id(transaction)
        stages.ingest(transaction, batch, search)

    return sink.start(postings, store, "ingest", process_batch, every)


def job_alerts(
    postings: DataFrame,
    store: Store,
    search: Search = DEFAULT_SEARCH,
    every: str | None = None,
) -> StreamingQuery:
    """Append one alert per audience when a posting's first observation meets the score threshold.

    Raw rows count as already seen only if they predate the streams, so `ingest` can safely run ahead.
    Postings below the threshold are also recorded, so a later, higher-scoring observation triggers no alert.
    """

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        observations = get_valid_observations(relevant(batch, search.titles))
        prefilter = build_join_prefilter(observations, "job_hash", batch.count())
        pre_stream_jobs = transaction.read(RAW_JOBS, prefilter).filter(
            col("id") <= _get_pre_stream_max_id(transaction)
        )
        seen_hashes = pre_stream_jobs.select("job_hash").union(
            transaction.read(JUDGED_POSTINGS, prefilter)
        )
        first_seen = get_first_observations(
            observations, ["ingest_seq", "run_at", *scoring.SCORING_INPUT_COLUMNS]
        )
        scored = scoring.with_prospective_score(
            first_seen.join(seen_hashes, "job_hash", "left_anti"), search.rubric
        )
        candidates = materialize(
            scored.select([name for name in ALERT_OUTBOX.columns if name != "audience"])
        )
        transaction.append(JUDGED_POSTINGS, candidates.select("job_hash"))
        above_threshold = candidates.filter(col("ranking_score") >= search.min_score)
        transaction.append(
            ALERT_OUTBOX, alerts.route_to_audiences(above_threshold, search.audiences)
        )

    return sink.start(postings, store, "job_alerts", process_batch, every)


def source_volume(
    postings: DataFrame,
    store: Store,
    search: Search = DEFAULT_SEARCH,
    every: str | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Maintain volume and data quality counts per feed over sliding three-day windows.

    The state is one row per feed and day. By default it is never evicted, so late rows are always
    counted; `max_lateness` sets a watermark that closes older windows.
    """
    if max_lateness:
        postings = postings.withWatermark("scraped_at", max_lateness)
    counts = postings.groupBy(window("scraped_at", "3 days", "1 day"), "source").agg(
        count("*").alias("sightings"),
        count_if(is_relevant(col("title"), search.titles)).alias("relevant"),
        count(rejection_reason()).alias("invalid"),
        count_if(~is_non_empty(col("description"))).alias("no_description"),
        count_if(col("scraped_at") < col("run_at")).alias("late"),
    )

    def process_batch(transaction: Transaction, updates: DataFrame) -> None:
        transaction.upsert(
            SOURCE_VOLUME,
            updates.withColumn("window_start", col("window.start")).drop("window"),
        )

    return sink.start(
        counts, store, "source_volume", process_batch, every, output_mode="update"
    )


def listing_spells(
    postings: DataFrame,
    store: Store,
    gap: timedelta = history.SESSION_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each posting's observations into periods of continuous listing.

    Only the postings present in a batch are rewritten. A late row may merge two existing sessions.
    """

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        partial_sessions = materialize(history.build_partial_sessions(batch, gap))
        stored = transaction.read(
            LISTING_SPELLS, build_join_prefilter(partial_sessions, "job_hash")
        )
        existing_sessions = stored.join(
            partial_sessions, "job_hash", "left_semi"
        ).select("job_hash", inline("spells"))
        # Sessions are more than `gap` apart, so the size of each posting's array is bounded by elapsed time.
        sessions = sort_array(
            collect_list(struct("spell_start", "last_seen_at", "sightings"))
        ).alias("spells")
        merged = (
            history.merge_sessions(partial_sessions.unionByName(existing_sessions), gap)
            .groupBy("job_hash")
            .agg(sessions)
        )
        transaction.upsert(LISTING_SPELLS, merged, stored)

    observations = get_valid_observations(postings).select("job_hash", "scraped_at")
    return sink.start(observations, store, "listing_spells", process_batch, every)
