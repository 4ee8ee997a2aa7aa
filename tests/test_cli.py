"""End-to-end tests for the CLI, starting from an empty store."""

import json

import pytest

from postingflow import cli
from postingflow.operators import upkeep
from postingflow.schemas import (
    BOARD_STATUS,
    DASHBOARD_CARDS,
    DIGESTS,
    JOBS,
    PIPELINE_LOGS,
    TREND_SNAPSHOTS,
)
from tests.support import collect_sorted


def test_daily_workflow_end_to_end(spark, data_root, store, tmp_path, capsys):
    input_dir = str(data_root / "sf0.001")
    store_args = ["--store", store.root]
    input_args = ["--input", input_dir]

    def run_cli(*args):
        cli.main(args, spark)
        return capsys.readouterr().out

    run_cli("import", *input_args, *store_args)
    imported_count = store.read(JOBS).count()
    run_cli("weekly", *input_args, *store_args)
    options = [
        "--feeds",
        "greenhouse",
        "himalayas",
        "remotive",
        "--audiences",
        "data engineering",
        "--recipient",
        "Sam",
    ]
    counts = json.loads(run_cli("daily", *input_args, *store_args, *options))
    assert store.read(JOBS).count() == imported_count + counts["added"] > imported_count
    ((audience, body),) = collect_sorted(store.read(DIGESTS), "audience", "body")
    assert audience == "data engineering" and "hi Sam," in body

    run_cli(
        "rescore",
        *store_args,
        "--rubric",
        f"{input_dir}/role_rubrics.parquet",
        "--as-of",
        "2026-09-19",
    )
    run_cli("expire", *input_args, *store_args, "--as-of", "2026-09-19T08:00+02:00")
    run_cli("enrich", "requirements", *store_args)
    run_cli("trends", *store_args)
    run_cli("dashboard", *store_args, "--levels")
    run_cli("stream", "boards", *input_args, *store_args)
    assert not any(
        store.read(table).isEmpty()
        for table in (TREND_SNAPSHOTS, DASHBOARD_CARDS, BOARD_STATUS)
    )

    rows_before_compaction = collect_sorted(store.read(JOBS))
    run_cli("compact", *store_args)
    run_cli("export", "jobs", *store_args, "--output", str(tmp_path / "jobs"))
    assert (
        collect_sorted(spark.read.parquet(str(tmp_path / "jobs")))
        == rows_before_compaction
    )
    join_query = (
        "SELECT count(*) > 0 AS found FROM vetted_jobs JOIN raw_jobs USING (job_hash)"
    )
    assert "true" in run_cli("sql", join_query, *store_args)
    assert "companies" in run_cli("query", "header_counts", *input_args)
    assert "eligible" in run_cli(
        "query", "country_eligibility", *input_args, "--country", "ke"
    )
    assert collect_sorted(store.read(PIPELINE_LOGS), "dag_id", "status") == [
        ("daily", "success"),
        ("weekly", "success"),
    ]
    assert "true" in run_cli("export", "run_logs", *store_args)
    assert "(Aug 29)" in run_cli(
        "query", "daily_digest", *input_args, "--as-of", "2026-08-29"
    )


def test_all_registered_jobs_run_against_shared_store(spark, data_root, store):
    store_args = ["--store", store.root]
    input_args = ["--input", str(data_root / "sf0.001")]
    commands = [
        ["import", *input_args],
        ["publish"],
        ["withdraw"],
        ["resume"],
        *(["report", name, *input_args] for name in cli.REPORTS),
        *(["train", name, *input_args] for name in cli.TRAININGS),
        ["backfill", *input_args, "--as-of", "2026-09-07"],
        *(["stream", name, *input_args] for name in cli.STREAMS),
        ["upkeep", *input_args, "--as-of", "2026-09-15"],
        *(["enrich", name] for name in cli.ENRICHMENTS),
    ]
    for command in commands:
        previous_version = store.snapshot().version
        cli.main([*command, *store_args], spark)
        assert store.snapshot().version > previous_version, command

    jobs_df = store.read(JOBS)
    assert upkeep.find_key_violations(jobs_df, ["job_hash", "id"]).isEmpty()
    assert jobs_df.filter("trust_classification IS NULL OR ranking_score = 0").isEmpty()
    assert not jobs_df.filter(
        "company_id > 0 AND size(required_skills) > 0 AND resume_match_score > 0"
    ).isEmpty()


def test_daily_accepts_custom_watch_list_and_per_audience_recipients(
    spark, data_root, store, tmp_path
):
    (tmp_path / "boards.json").write_text('[\n  "oskerwend-talent"\n]')
    path_args = ["--input", str(data_root / "sf0.001"), "--store", store.root]
    recipient_args = ["--address", "product management", "Bo", "--recipient", "Ada"]
    cli.main(
        [
            "daily",
            *path_args,
            *recipient_args,
            "--watch-list",
            str(tmp_path / "boards.json"),
        ],
        spark,
    )
    urls = collect_sorted(store.read(JOBS).filter("source = 'greenhouse'"), "url")
    assert urls and all("oskerwend-talent" in url for (url,) in urls)
    greetings = [
        body.splitlines()[2][:6]
        for _, body in collect_sorted(store.read(DIGESTS), "audience", "body")
    ]
    assert greetings == ["hi Ada", "hi Bo,"]


def test_rejects_unknown_query_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", "--input", "anywhere"])
    assert "no_such_query" in capsys.readouterr().err
