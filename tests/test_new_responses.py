"""Tests that an incremental daily load produces the same tables as a full load. All pages are synthetic."""

import json
import uuid

import pyarrow.parquet as pq
import pytest

from postingflow import cli
from postingflow.operators import scrapers
from postingflow.plans import daily, reports, stages
from postingflow.schemas import (
    FEED_PAGES,
    JOB_DETAILS,
    JOBS,
    LOADED_RUNS,
    PIPELINE_LOGS,
    RAW_JOBS,
    WATCH_LIST,
)
from postingflow.sources.store import Store
from tests.support import make_arrow_table, day, make_detail, make_page, collect_sorted


def listing(seq: int, run_day: int, page_no: int, *urls: str, **overrides) -> dict:
    elements = [
        dict(title="Data Engineer", companyName="Acme", applicationLink=url)
        for url in urls
    ]
    return make_page(
        seq,
        "himalayas",
        elements,
        **{"run_at": day(run_day), "fetched_at": day(run_day), "page_no": page_no}
        | overrides,
    )


@pytest.fixture
def land(tmp_path):
    """Return a function that appends a Parquet file of records to a table in the landing directory."""

    def append_records(table, *records):
        table_dir = tmp_path / f"{table.name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table, records), table_dir / f"{uuid.uuid4().hex}.parquet"
        )

    for table in (FEED_PAGES, JOB_DETAILS, WATCH_LIST):
        append_records(table)
    return append_records


@pytest.fixture
def load(tmp_path, store):
    """Return a function that loads the landing directory and returns the (inserted, updated) posting counts."""

    def run_load(target_store=store, only_new=True, **options):
        counts = daily.scrape_and_load(
            str(tmp_path),
            target_store,
            feeds=[scrapers.himalayas],
            only_new=only_new,
            **options,
        )[1]
        return counts["inserted"], counts["updated"]

    return run_load


def test_late_page_reprocesses_its_run_and_skips_earlier_runs(
    spark, store, tmp_path, land, load
):
    full_load_store = Store(spark, str(tmp_path / "reading_all"))
    land(
        FEED_PAGES,
        listing(1, 1, 1, "old"),
        listing(2, 2, 1, "daily"),
        listing(4, 2, 3, "behind the gap"),
    )
    land(FEED_PAGES, listing(5, 3, 1, "daily"))
    assert load() == load(full_load_store, only_new=False) == (2, 1)

    land(FEED_PAGES, listing(3, 2, 2, "late", fetched_at=day(9)))
    assert (load(), load(full_load_store, only_new=False)) == ((2, 2), (2, 3))
    assert collect_sorted(store.read(RAW_JOBS), "id", "url", "scraped_at") == [
        (1, "old", day(1)),
        (2, "daily", day(3)),
        (3, "late", day(2)),
        (4, "behind the gap", day(2)),
    ]
    assert collect_sorted(store.read(RAW_JOBS)) == collect_sorted(
        full_load_store.read(RAW_JOBS)
    )
    assert collect_sorted(reports.read_run_log(store.snapshot())) == collect_sorted(
        reports.read_run_log(full_load_store.snapshot())
    )


def test_run_is_reprocessed_until_committed_and_when_new_detail_arrives(
    store, land, load, monkeypatch
):
    def failing_step(*_):
        raise OSError("stopped")

    land(FEED_PAGES, listing(1, 1, 1, "first"), listing(2, 2, 1, "second"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(stages, "load", failing_step)
        load()
    assert load(since=day(2)) == (1, 0)
    assert load() == (1, 1)

    folders = store.snapshot().folders(RAW_JOBS)
    assert load() == (0, 0) and store.snapshot().folders(RAW_JOBS) == folders
    land(JOB_DETAILS, make_detail(1, "7", "text", run_at=day(2), fetched_at=day(2)))
    assert load() == (0, 1)
    assert collect_sorted(store.read(LOADED_RUNS)) == [
        (day(1), 1, day(1)),
        (day(2), 2, day(2)),
    ]


def test_retry_without_new_input_processes_rows_loaded_by_failed_run(
    spark, store, tmp_path, land, load, capsys
):
    land(FEED_PAGES, listing(1, 1, 1, "loaded only"))
    assert load() == (1, 0)
    cli.main(
        ["daily", "--input", str(tmp_path), "--store", store.root, "--only-new"], spark
    )
    counts = json.loads(capsys.readouterr().out)
    assert (counts["inserted"], counts["updated"], counts["added"]) == (0, 0, 1)
    assert collect_sorted(store.read(JOBS), "url") == [("loaded only",)]
    assert collect_sorted(store.read(PIPELINE_LOGS), "status", "rows_scraped") == [
        ("success", 0)
    ]


def test_run_discovery_prunes_body_column(spark, tmp_path, land):
    runs_df = daily.read_landing(spark, str(tmp_path)).runs()
    assert "body" not in runs_df._jdf.queryExecution().executedPlan().toString()
