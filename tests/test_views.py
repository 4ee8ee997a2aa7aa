"""Tests that published views expose every committed change to other sessions, and never a partial write."""

import random
import uuid

import pytest
from pyspark.sql.functions import col

from postingflow import cli
from postingflow.operators import marts
from postingflow.plans import backfill, daily, enrichment, maintenance, models
from postingflow.queries import catalog
from postingflow.schemas import JOBS, POSTINGS
from postingflow.sources import files, views
from postingflow.sources import store as stores
from postingflow.sources.store import Store
from postingflow.sources.tables import stream_table
from postingflow.streaming import postings as posting_streams
from tests.support import day, frame, job, make_posting, seed, collect_sorted


@pytest.fixture
def database(spark):
    name = f"models_{uuid.uuid4().hex}"
    yield name
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


@pytest.fixture
def shown(spark, store, database):
    """Return a function that checks both views against the store from another session and returns (id, score) rows."""
    reader_session = spark.newSession()

    def read_and_verify_views():
        jobs_df = store.read(JOBS)
        staged_rows = collect_sorted(reader_session.table(f"{database}.stg_jobs"))
        assert staged_rows == collect_sorted(marts.build_staged_jobs(jobs_df))
        assert (
            reader_session.table(f"{database}.fct_active_jobs").collect()
            == marts.build_jobs_mart(jobs_df).collect()
        )
        return collect_sorted(
            reader_session.table(f"{database}.stg_jobs"), "id", "ranking_score"
        )

    return read_and_verify_views


def set_score(transaction, job_id, score):
    updates_df = frame(transaction.spark, JOBS, [job(job_id, ranking_score=score)])
    transaction.update(
        JOBS, updates_df.select("job_hash", "ranking_score"), ["ranking_score"]
    )


def test_published_views_refresh_after_every_job_that_modifies_store(
    spark, store, database, shown, tmp_path
):
    models.publish(store, database=database)
    assert shown() == []
    other_session_store = Store(spark.newSession(), store.root)
    jobs = [
        job(1, created_at=day(-60)),
        job(2, ranking_score=0.0),
        job(3, is_active=False),
    ]
    seed(other_session_store, jobs, jobs)
    assert shown() == [(1, 50), (2, 0)]

    backfill.backfill_runs(frame(spark, POSTINGS, [make_posting(1)]), store)
    assert shown() == [(1, 50), (2, 43), (4, 58)]
    maintenance.rescore(other_session_store, day(2))
    assert shown() == [(1, 43), (2, 43), (4, 58)]
    maintenance.expire(frame(spark, POSTINGS, []), store, day(2))
    assert shown() == [(2, 43), (4, 58)]

    frame(spark, POSTINGS, [make_posting(2, url="streamed")]).write.parquet(
        str(tmp_path / "postings.parquet")
    )
    posting_streams.ingest(
        stream_table(spark, str(tmp_path), POSTINGS), store
    ).awaitTermination()
    enrichment.link_companies(store)
    assert shown() == [(2, 43), (4, 58), (5, 58)]
    superseded_folders = maintenance.compact(store)
    assert shown() == [(2, 43), (4, 58), (5, 58)]
    input_files = " ".join(spark.table(f"{database}.stg_jobs").inputFiles())
    assert not any(
        folder.rpartition("/")[2] in input_files for folder in superseded_folders
    )


def test_changes_are_visible_only_after_commit(store, database, shown):
    models.publish(seed(store, jobs=[job(1)]), database=database)
    with pytest.raises(OSError, match="stopped"), store.transaction() as transaction:
        set_score(transaction, 1, 99.0)
        transaction.append(JOBS, frame(store.spark, JOBS, [job(2)]))
        assert shown() == [(1, 50)]
        raise OSError("stopped")
    with store.transaction() as transaction:
        set_score(transaction, 1, None)
    assert shown() == [(1, None)]


def test_concurrent_commit_during_refresh_leaves_views_at_latest_version(
    store, database, shown, monkeypatch
):
    models.publish(seed(store, jobs=[job(1)]), database=database)
    original_define = views._define

    def define_after_concurrent_commit(snapshot, publication):
        monkeypatch.setattr(views, "_define", original_define)
        with store.transaction() as concurrent_transaction:
            set_score(concurrent_transaction, 1, 70.0)
        original_define(snapshot, publication)

    monkeypatch.setattr(views, "_define", define_after_concurrent_commit)
    with store.transaction() as transaction:
        set_score(transaction, 1, 60.0)
    assert shown() == [(1, 70)]


def test_retry_refreshes_views_after_failure_between_commit_and_refresh(
    store, database, shown, monkeypatch
):
    def fail_then_retry(run_job):
        def failing_define(*_):
            raise OSError("stopped")

        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(views, "_define", failing_define)
            run_job()
        assert not run_job()

    models.publish(seed(store, jobs=[job(1)]), database=database)
    fail_then_retry(
        lambda: backfill.backfill_runs(
            frame(store.spark, POSTINGS, [make_posting(1)]), store
        )
    )
    assert shown() == [(1, 50), (2, 58)]

    fail_then_retry(lambda: maintenance.compact(store))
    (folder,) = store.snapshot().folders(JOBS)
    input_folders = {
        path.split("/")[-2]
        for path in store.spark.table(f"{database}.stg_jobs").inputFiles()
    }
    assert input_folders == {folder.rpartition("/")[2]}


def test_sql_command_queries_mart_with_published_settings(spark, store, tmp_path):
    models.publish(seed(store, jobs=[job(1), job(2, ranking_score=70.0)]), min_score=60)
    statement = "SELECT ranking_score FROM fct_active_jobs"
    output_path = str(tmp_path / "listed")
    cli.main(
        ["sql", statement, "--store", store.root, "--output", output_path],
        spark.newSession(),
    )
    assert collect_sorted(spark.read.parquet(output_path)) == [(70,)]


def test_unpublished_views_stop_refreshing(spark, store, database):
    models.publish(seed(store, jobs=[job(1)]), database=database)
    models.withdraw(store)
    seed(store, jobs=[job(2)])
    assert collect_sorted(spark.table(f"{database}.stg_jobs"), "id") == [(1,)]


def test_daily_run_does_not_materialize_views(spark, store, tmp_path):
    seed(store, jobs=[job(job_id, created_at=day(-9)) for job_id in range(50)])
    existing_files = set((tmp_path / "store").rglob("*.parquet"))
    daily.resume(store, day(1))
    new_files = set((tmp_path / "store").rglob("*.parquet")) - existing_files
    assert spark.read.parquet(*map(str, new_files)).count() == 0
    assert store.snapshot().folders(JOBS)[0].rpartition("/")[2] in files.read_text(
        spark, f"{store.root}/{views.SCRIPT}"
    )


def test_table_query_matches_store_read_after_random_writes(spark, store, monkeypatch):
    monkeypatch.setattr(stores, "MOST_WRITES", 4)
    rng = random.Random(5)
    with seed(
        store, jobs=[job(job_id) for job_id in range(4)]
    ).transaction() as transaction:
        for step in range(7):
            records = [
                job(
                    job_id,
                    ranking_score=rng.choice([None, float(step)]),
                    title=f"v{step}",
                    is_active=step % 2 == 0,
                )
                for job_id in [*rng.sample(range(4 + step), 2), 4 + step]
            ]
            columns = rng.sample(
                ["ranking_score", "title", "is_active"], rng.randint(1, 2)
            )
            changes_df = frame(spark, JOBS, records).select(
                "job_hash", *columns, (col("id") == 4 + step).alias("is_new")
            )
            transaction.merge(JOBS, changes_df, columns)
            transaction.fold(JOBS)
    assert collect_sorted(
        spark.sql(views.build_table_query(store.snapshot(), JOBS, list(JOBS.columns)))
    ) == collect_sorted(store.read(JOBS))


def test_weekly_cycle_query_leaves_no_temporary_database(spark, data_root):
    databases_before = {entry.name for entry in spark.catalog.listDatabases()}
    mart_df = catalog()["weekly_cycle"](spark, str(data_root / "sf0.001"))
    assert {entry.name for entry in spark.catalog.listDatabases()} == databases_before
    assert {"", "data reader"} <= {
        recipients for (recipients,) in collect_sorted(mart_df, "recipients")
    }
