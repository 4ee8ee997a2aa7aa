"""Tests that posting load jobs log every run, regardless of the step at which it ends."""

import pytest
from pyspark.errors import AnalysisException

from postingflow import cli
from postingflow.plans import daily, runs, stages
from postingflow.schemas import DIGESTS, JOBS, PIPELINE_LOGS, POSTINGS, RAW_JOBS
from postingflow.sources.company_lists import CompanyListReadError
from postingflow.sources.store import Transaction
from tests.support import day, frame, make_posting, rows, collect_sorted

COUNT_COLUMNS = ("rows_scraped", "rows_loaded", "rows_deduplicated", "rows_rejected")


def test_logs_failures_before_and_after_load_and_successful_rerun(
    data_root, store, tmp_path, monkeypatch
):
    input_dir = str(data_root / "sf0.001")
    # Synthetic truncated JSON file.
    (tmp_path / "boards.json").write_text('["oskerwend-talent"')
    with pytest.raises(CompanyListReadError):
        daily.run(
            input_dir,
            store,
            day(18),
            watch_list=str(tmp_path / "boards.json"),
            run_id="bad list",
        )
    assert not store.snapshot().has(RAW_JOBS)

    def failing_step(*_):
        raise OSError("no room\nfor details")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="no room"):
        patch.setattr(stages, "score", failing_step)
        daily.run(input_dir, store, run_id="bad step")
    assert not store.snapshot().has(JOBS) and not store.snapshot().has(DIGESTS)
    counts = daily.run(input_dir, store, run_id="repair")

    bad_list_log, bad_step_log, repair_log = sorted(
        rows(store.read(PIPELINE_LOGS)), key=lambda row: row["run_id"]
    )
    assert [row["status"] for row in (bad_list_log, bad_step_log, repair_log)] == [
        "failed",
        "failed",
        "success",
    ]
    assert "boards.json cannot be read" in bad_list_log["error_message"]
    assert (bad_step_log["error_message"], repair_log["error_message"]) == (
        "OSError: no room",
        None,
    )
    assert [bad_list_log[name] for name in (*COUNT_COLUMNS, "rejection_reasons")] == [
        0,
        0,
        0,
        0,
        [],
    ]
    assert (
        bad_step_log["rows_loaded"]
        == counts["added"] + counts["errors"]
        > repair_log["rows_loaded"]
        == 0
    )
    for row in (bad_list_log, bad_step_log, repair_log):
        assert row["dag_id"] == "daily" and day(18) == row["started_at"] < row[
            "finished_at"
        ] < day(18, hours=1)
        assert row["rows_scraped"] == sum(row[name] for name in COUNT_COLUMNS[1:])
        assert row["rows_rejected"] == sum(
            count for _, count in row["rejection_reasons"]
        )


def test_backfill_logs_failure_then_total_counts_of_applied_runs(
    spark, store, tmp_path
):
    path_args = ["--input", str(tmp_path), "--store", store.root]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        cli.main(["backfill", *path_args], spark)
    missed_postings = [
        make_posting(1),
        make_posting(2, run_at=day(2)),
        make_posting(3, title="Chef"),
        make_posting(4, run_at=day(3), url="later"),
    ]
    frame(spark, POSTINGS, missed_postings).write.parquet(
        str(tmp_path / "postings.parquet")
    )
    cli.main(["backfill", *path_args, "--as-of", day(2).isoformat()], spark)
    cli.main(["upkeep", *path_args, "--as-of", day(3).isoformat()], spark)
    cli.main(["resume", "--store", store.root], spark)
    assert collect_sorted(
        store.read(PIPELINE_LOGS), "dag_id", "status", *COUNT_COLUMNS
    ) == [
        ("backfill", "failed", 0, 0, 0, 0),
        ("backfill", "success", 3, 1, 1, 1),
        ("resume", "success", 0, 0, 0, 0),
        ("upkeep", "success", 1, 1, 0, 0),
    ]


def test_retry_overwrites_its_log_row_and_runs_without_id_append(store):
    with pytest.raises(KeyError), runs.logged(store, "nightly", "retried"):
        raise KeyError("missing")
    for run_id in ("retried", None, None):
        with runs.logged(store, "nightly", run_id):
            pass
    assert (
        collect_sorted(store.read(PIPELINE_LOGS), "status", "error_message")
        == [("success", None)] * 3
    )


def test_status_is_running_during_run_and_failed_after_interrupt(store):
    def read_logs():
        return collect_sorted(
            store.read(PIPELINE_LOGS), "status", "error_message", "finished_at"
        )

    with pytest.raises(KeyboardInterrupt), runs.logged(store, "nightly", "stopped"):
        assert read_logs() == [("running", None, None)]
        raise KeyboardInterrupt("by hand")
    [(status, message, finished_at)] = read_logs()
    assert (status, message) == ("failed", "KeyboardInterrupt: by hand") and finished_at
    with runs.logged(store, "nightly", "stopped"):
        assert read_logs() == [("running", None, None)]


def test_log_write_failure_does_not_mask_original_error(store, monkeypatch):
    def failing_commit(_):
        raise OSError("store is down")

    monkeypatch.setattr(Transaction, "commit", failing_commit)
    with pytest.raises(KeyError, match="the cause"), runs.logged(store, "nightly"):
        raise KeyError("the cause")
