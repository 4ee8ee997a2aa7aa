"""Batch boundaries, order of arrival, restarts and redelivery change no streaming result."""

import os
import random
from datetime import timedelta
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import inline, input_file_name

from postingflow import schemas
from postingflow.plans.maintenance import register_tables, compact
from postingflow.queries import streams_sql
from postingflow.schemas import (
    BOARD_CHECKS,
    FEED_PAGES,
    JOB_DETAILS,
    JOBS,
    POSTINGS,
    RAW_JOBS,
)
from postingflow.sources.store import Transaction
from postingflow.sources.tables import read_table, stream_table
from postingflow.streaming import postings, responses
from tests import support
from tests.support import (
    assert_same_rows,
    check,
    day,
    make_detail,
    run_duckdb_query,
    frame,
    make_page,
    make_posting,
    seed,
    collect_sorted,
)

# job: (inputs, whether they arrive in order, result table, expected rows)
JOBS_UNDER_TEST = {
    postings.ingest: ([POSTINGS], True, JOBS, streams_sql.STREAM_INGEST),
    postings.job_alerts: (
        [POSTINGS],
        True,
        schemas.ALERT_OUTBOX,
        streams_sql.STREAM_JOB_ALERTS,
    ),
    postings.source_volume: (
        [POSTINGS],
        False,
        schemas.SOURCE_VOLUME,
        streams_sql.STREAM_SOURCE_VOLUME,
    ),
    postings.listing_spells: (
        [POSTINGS],
        False,
        schemas.LISTING_SPELLS,
        streams_sql.STREAM_LISTING_SPELLS,
    ),
    responses.feed_postings: (
        [FEED_PAGES],
        False,
        schemas.FEED_POSTINGS,
        streams_sql.STREAM_FEED_POSTINGS,
    ),
    responses.attach_details: (
        [FEED_PAGES, JOB_DETAILS],
        False,
        schemas.DETAILED_POSTINGS,
        streams_sql.STREAM_ATTACH_DETAILS,
    ),
    responses.board_status: (
        [BOARD_CHECKS],
        False,
        schemas.BOARD_STATUS,
        streams_sql.STREAM_BOARD_STATUS,
    ),
}


def split_into_batches(path: Path, in_order: bool, repeats: bool):
    """A table cut in three; shuffled, and with some rows landing again, where the job allows that."""
    table = pq.read_table(path)
    table = table.sort_by(table.column_names[0])
    positions = list(range(table.num_rows))
    if repeats:
        positions += positions[::5]
    if not in_order:
        random.Random(path.name).shuffle(positions)
    return [table.take(part) for part in np.array_split(positions, 3)]


@pytest.mark.parametrize("job", JOBS_UNDER_TEST, ids=lambda job: job.__name__)
def test_result_survives_batching_and_crashes_around_the_commit(
    spark, data_root, tmp_path, store, monkeypatch, job
):
    inputs, in_order, result_table, statement = JOBS_UNDER_TEST[job]
    data_dir = data_root / "sf0.01"
    register_tables(str(data_dir), store, RAW_JOBS, JOBS)
    for table in inputs:
        folder = tmp_path / f"{table.name}.parquet"
        folder.mkdir()
        for index, part in enumerate(
            split_into_batches(
                data_dir / folder.name, in_order, repeats=table is not POSTINGS
            )
        ):
            pq.write_table(part, folder / f"{index}.parquet")
            os.utime(folder / f"{index}.parquet", (index + 1, index + 1))

    def run():
        job(
            *(
                stream_table(spark, str(tmp_path), table, files_per_batch=1)
                for table in inputs
            ),
            store,
        ).awaitTermination()

    commit = Transaction.commit
    fates = iter(["commits", "crashes before", "crashes after", "commits"])

    def unreliable_commit(transaction):
        fate = (
            "commits"
            if transaction.written_tables() == [schemas.PIPELINE_LOGS.name]
            else next(fates)
        )
        if fate != "crashes before":
            commit(transaction)
        if fate != "commits":
            raise OSError(fate)

    monkeypatch.setattr(Transaction, "commit", unreliable_commit)
    for crash in ("crashes before", "crashes after"):
        with pytest.raises(StreamingQueryException, match=crash):
            run()
    run()
    assert next(fates, None) is None
    failures = collect_sorted(
        store.read(schemas.PIPELINE_LOGS), "error_message", "status", "dag_id", "run_id"
    )
    assert [row[:2] for row in failures] == [
        (f"OSError: crashes {when}", "failed") for when in ("after", "before")
    ]
    assert all(run_id.startswith(f"{dag_id}-1-") for *_, dag_id, run_id in failures)

    result = store.read(result_table)
    if result_table is JOBS:
        result = result.join(
            read_table(spark, str(data_dir), JOBS), "job_hash", "left_anti"
        )
    if result_table is schemas.LISTING_SPELLS:
        result = result.select("job_hash", inline("spells"))
    expected = run_duckdb_query(statement, data_dir)
    assert_same_rows(
        collect_sorted(result, *expected.column_names),
        [tuple(row.values()) for row in expected.to_pylist()],
    )


@pytest.fixture
def land(spark, tmp_path):
    def landed(table, *records):
        frame(spark, table, records).coalesce(1).write.mode("append").parquet(
            str(tmp_path / f"{table.name}.parquet")
        )
        return stream_table(spark, str(tmp_path), table)

    return landed


def test_a_late_sighting_joins_two_spells(store, land):
    def spells_after(*hours):
        sightings = (
            make_posting(index, scraped_at=day(0, hours=hour))
            for index, hour in enumerate(hours)
        )
        postings.listing_spells(land(POSTINGS, *sightings), store).awaitTermination()
        return collect_sorted(
            store.read(schemas.LISTING_SPELLS).select(inline("spells"))
        )

    assert len(spells_after(0, 120, 180.001)) == 3
    assert spells_after(60, 60) == [
        (day(0), day(0, hours=120), 4),
        (day(0, hours=180.001), day(0, hours=180.001), 1),
    ]


def test_a_late_check_overturns_its_own_week_only(store, land):
    def status_after(*checks):
        responses.board_status(land(BOARD_CHECKS, *checks), store).awaitTermination()
        return collect_sorted(
            store.read(schemas.BOARD_STATUS),
            "is_live",
            "total_jobs",
            "last_live_run",
            "dead_runs",
        )

    on_time = [check(10, "acme", ["A"]), check(20, "acme", ["A", "B"], run_at=day(8))]
    assert status_after(*on_time) == [(True, 2, day(8), 0)]
    assert status_after(check(19, "acme", [], run_at=day(8))) == [(True, 2, day(8), 0)]
    assert status_after(check(21, "acme", ["A"], run_at=day(8), status=304)) == [
        (False, 0, day(1), 1)
    ]


def test_unsound_responses_are_quarantined_once(store, land):
    failed = make_page(1, "remotive", [], status=None)
    cut_off = make_page(2, "remotive", body='{"jobs":[')
    for batch in ([failed, failed, make_page(3, "remotive", [])], [failed, cut_off]):
        responses.feed_postings(land(FEED_PAGES, *batch), store).awaitTermination()
    assert collect_sorted(
        store.read(schemas.QUARANTINED_PAGES), "page_seq", "body"
    ) == [(1, failed["body"]), (2, cut_off["body"])]


@pytest.mark.parametrize("max_lateness", [None, "2 days"])
def test_details_match_once_within_the_window_on_either_side(store, land, max_lateness):
    listed = make_page(
        1, "greenhouse", [{"id": 7, "title": "Data Engineer", "absolute_url": "u"}]
    )
    offsets = [
        dict(hours=-2),
        dict(hours=2),
        dict(hours=2, microseconds=1),
        dict(hours=-3),
    ]
    details = [
        make_detail(seq, "7", "text", fetched_at=day(1, **offset))
        for seq, offset in enumerate(offsets)
    ]
    for pages, arrived in (([], details[:1]), ([listed], []), ([listed], details)):
        streams = land(FEED_PAGES, *pages), land(JOB_DETAILS, *arrived)
        responses.attach_details(
            *streams, store, timedelta(hours=2), max_lateness=max_lateness
        ).awaitTermination()
    assert collect_sorted(store.read(schemas.DETAILED_POSTINGS), "detail_seq") == [
        (0,),
        (1,),
    ]


@pytest.mark.parametrize("max_lateness, windows", [(None, 7), ("2 days", 4)])
def test_old_volume_windows_close_only_if_asked_to(store, land, max_lateness, windows):
    for seq, seen in enumerate((day(20), day(21), day(1))):
        postings.source_volume(
            land(POSTINGS, make_posting(seq, scraped_at=seen)),
            store,
            max_lateness=max_lateness,
        ).awaitTermination()
    assert store.read(schemas.SOURCE_VOLUME).count() == windows


def test_a_stream_whose_progress_is_lost_fails_instead_of_skipping_input(store, land):
    with store.transaction() as transaction:
        transaction.marks["stream_listing_spells"] = 5
    with pytest.raises(StreamingQueryException, match="behind the store"):
        postings.listing_spells(
            land(POSTINGS, make_posting(1)), store
        ).awaitTermination()


def test_a_polling_stream_alerts_on_first_sightings_only(store, land):
    weak = make_posting(1, url="weak", description=None)
    strong = make_posting(2, url="strong")
    query = postings.job_alerts(
        land(POSTINGS, weak, strong), store, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        land(
            POSTINGS,
            make_posting(3, url="weak"),
            make_posting(4, url="strong"),
            make_posting(5, url="new"),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(
        store.read(schemas.ALERT_OUTBOX), "ingest_seq", "ranking_score"
    ) == [(2, 58), (5, 58)]


def test_the_watermarked_join_forgets_old_rows(store, land):
    for run in (1, 20, 40):
        when = dict(run_at=day(run), fetched_at=day(run))
        listed = make_page(
            run,
            "greenhouse",
            [{"id": 7, "title": "Data Engineer", "absolute_url": "u"}],
            **when,
        )
        streams = land(FEED_PAGES, listed), land(
            JOB_DETAILS, make_detail(run, "7", "text", **when)
        )
        query = responses.attach_details(*streams, store, max_lateness="2 days")
        query.awaitTermination()
    assert store.read(schemas.DETAILED_POSTINGS).count() == 3
    assert sorted(
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ) == [1, 1, 2]


def test_a_grid_spreads_a_hot_key_of_the_watermarked_join_and_keeps_each_pair_once(
    store, land
):
    pages = [
        make_page(
            seq,
            "greenhouse",
            [{"id": 7, "title": "Data Engineer", "absolute_url": "u"}],
        )
        for seq in range(12)
    ]
    details = [make_detail(seq, "7", "text") for seq in range(30)]
    streams = land(FEED_PAGES, *pages, *pages), land(JOB_DETAILS, *details, *details)
    responses.attach_details(
        *streams, store, max_lateness="2 days", grid=4
    ).awaitTermination()
    pairs = store.read(schemas.DETAILED_POSTINGS)
    assert collect_sorted(pairs, "page_seq", "detail_seq") == list(
        product(range(12), range(30))
    )
    assert (
        max(
            count
            for _, count in collect_sorted(pairs.groupBy(input_file_name()).count())
        )
        <= 12 * 30 / 2
    )


def test_the_detail_window_ignores_the_sessions_clock_change(store, land):
    # The test session's zone moves its clocks forward between these two days.
    listed = make_page(
        1,
        "greenhouse",
        [{"id": 7, "title": "Data Engineer", "absolute_url": "u"}],
        fetched_at=day(26),
    )
    streams = land(FEED_PAGES, listed), land(
        JOB_DETAILS, make_detail(1, "7", "text", fetched_at=day(27))
    )
    responses.attach_details(*streams, store).awaitTermination()
    assert store.read(schemas.DETAILED_POSTINGS).count() == 1


def test_ingestion_that_runs_ahead_silences_no_alert(store, land):
    seed(
        store, [support.job(1, job_hash=support.hash_of(make_posting(0, url="stored")))]
    )
    for batch in (["stored", "first"], ["first", "second"]):
        stream = land(
            POSTINGS, *(make_posting(seq, url=url) for seq, url in enumerate(batch))
        )
        for job in (postings.ingest, postings.job_alerts):
            job(stream, store).awaitTermination()
    assert collect_sorted(store.read(schemas.ALERT_OUTBOX), "url") == [
        ("first",),
        ("second",),
    ]


def test_a_compaction_during_a_batch_does_not_stop_the_stream(store, land, monkeypatch):
    seed(seed(store, [support.job(1)]), [support.job(2)])
    commit = Transaction.commit

    def overtaken_commit(transaction):
        monkeypatch.setattr(Transaction, "commit", commit)
        compact(store)
        commit(transaction)

    monkeypatch.setattr(Transaction, "commit", overtaken_commit)
    postings.ingest(land(POSTINGS, make_posting(1)), store).awaitTermination()
    assert (store.read(RAW_JOBS).count(), store.read(JOBS).count()) == (3, 1)


def test_a_stream_folds_its_folders_and_forgets_no_waiting_row(
    store, land, monkeypatch
):
    monkeypatch.setattr("postingflow.sources.store.MOST_WRITES", 2)
    for seq, location in enumerate(
        ["Remote" + "." * 250, "Remote", "Remote", "Hybrid"]
    ):
        batch = make_posting(2 * seq, url=str(seq), location=location), make_posting(
            2 * seq + 1, run_at=day(1 + seq)
        )
        postings.ingest(land(POSTINGS, *batch), store).awaitTermination()
    snapshot = store.snapshot()
    assert len(snapshot.folders(RAW_JOBS)) <= 6
    assert snapshot.marks["clean_counts"] == dict(
        waiting=3, accepted=1, added=0, rejected=1, errors=1, scored=0
    )
    assert collect_sorted(
        snapshot.read(RAW_JOBS), "id", "scraped_at", "is_processed"
    ) == [
        (1, day(1), False),
        (2, day(4), True),
        (3, day(1), True),
        (4, day(1), True),
        (5, day(1), True),
    ]
