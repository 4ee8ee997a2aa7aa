"""Tests for store writes, atomic commits, and file import and export."""

import json
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from postingflow import session
from postingflow.plans import maintenance
from postingflow.schemas import (
    COMPANIES,
    COMPANY_SLUGS,
    JOBS,
    RAW_JOBS,
    ROLE_RUBRICS,
    STORED_TABLES,
    WATCH_LIST,
)
from postingflow.sources import company_lists, rubrics
from postingflow.sources.company_lists import read_company_list, write_json_lines
from postingflow.sources.store import MOST_WRITES, WriteConflictError
from tests.support import frame, job, rows, seed, collect_sorted


def cells(spark, schema, *values):
    return spark.createDataFrame(values, schema)


def test_unwritten_tables_read_as_empty_with_declared_schema(store):
    for table in STORED_TABLES.values():
        empty_df = store.read(table)
        assert empty_df.dtypes == list(table.columns.items())
        assert empty_df.isEmpty()


def test_last_write_wins_per_cell_including_nulls(spark, store):
    with store.transaction() as transaction:
        transaction.append(
            JOBS,
            cells(
                spark,
                "job_hash string, id int, title string",
                ("a", 1, "A"),
                ("b", 2, "B"),
                ("c", 3, "C"),
            ),
        )
        transaction.update(
            JOBS,
            cells(
                spark,
                "job_hash string, title string, url string",
                ("a", "A2", "u"),
                ("b", "B2", "v"),
            ),
            ["title", "url"],
        )
    with store.transaction() as transaction:
        transaction.update(
            JOBS, cells(spark, "job_hash string, title string", ("a", None)), ["title"]
        )
    expected = [
        ("a", 1, None, "u", True),
        ("b", 2, "B2", "v", True),
        ("c", 3, "C", None, True),
    ]
    assert (
        collect_sorted(store.read(JOBS), "job_hash", "id", "title", "url", "is_active")
        == expected
    )

    assert store.snapshot().folders(JOBS) == maintenance.compact(store)
    assert len(store.snapshot().folders(JOBS)) == 1
    assert (
        collect_sorted(store.read(JOBS), "job_hash", "id", "title", "url", "is_active")
        == expected
    )


def test_reading_unmodified_columns_avoids_join(spark, store):
    with store.transaction() as transaction:
        written_df = transaction.append(JOBS, frame(spark, JOBS, [job(1)]))
        transaction.update(JOBS, written_df, ["ranking_score"])
    assert (
        "Join"
        not in store.read(JOBS)
        .select("job_hash", "title")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )


def test_upsert_preserves_omitted_columns(spark, store):
    with store.transaction() as transaction:
        transaction.upsert(
            COMPANIES,
            cells(
                spark, "name string, id int, domain string", ("Acme", 1, "acme.example")
            ),
        )
        transaction.upsert(
            COMPANIES, cells(spark, "name string, id int", ("Acme", 5), ("Bolt", 6))
        )
    assert collect_sorted(
        store.read(COMPANIES), "name", "id", "domain", "scam_flags"
    ) == [("Acme", 5, "acme.example", []), ("Bolt", 6, None, [])]


def test_random_upserts_match_dict_reference_model(spark, store):
    rng = random.Random(11)
    choices = {
        "id": [1, 2, None],
        "domain": ["a", "", None],
        "is_verified": [True, None],
        "scam_flags": [["x"], [], None],
    }
    expected = {}
    for step in range(15):
        columns = rng.sample(list(choices), step % 4)
        records = [
            {"name": name} | {column: rng.choice(choices[column]) for column in columns}
            for name in rng.sample("abcdefghijkl", 4)
        ]
        with store.transaction() as transaction:
            transaction.upsert(
                COMPANIES, frame(spark, COMPANIES, records).select("name", *columns)
            )
        for record in records:
            expected.setdefault(
                record["name"], dict.fromkeys(COMPANIES.columns) | COMPANIES.defaults
            ).update(record)
        if step == 6:
            maintenance.compact(store)
    assert rows(store.read(COMPANIES).orderBy("name")) == [
        expected[name] for name in sorted(expected)
    ]


def test_incremental_compaction_preserves_data_and_bounds_folder_count(spark, store):
    rng = random.Random(12)
    expected, max_folders = {}, 0
    for step in range(50):
        column = ("id", "domain_age_days")[step % 2]
        records = [
            {
                "name": name,
                column: rng.choice([step, None]),
                "is_new": name not in expected,
            }
            for name in {str(step), str(rng.randint(0, step))}
        ]
        changes_df = spark.createDataFrame(
            records, f"name string, {column} int, is_new boolean"
        ).coalesce(1)
        with store.transaction() as transaction:
            transaction.merge(COMPANIES, changes_df, [column])
            transaction.fold(COMPANIES)
        for record in records:
            expected.setdefault(
                record["name"],
                {"name": record["name"], "id": None, "domain_age_days": None},
            )
            expected[record["name"]][column] = record[column]
        max_folders = max(max_folders, len(transaction.folders(COMPANIES)))
    stored_df = store.read(COMPANIES).orderBy("name")
    assert rows(stored_df, "name", "id", "domain_age_days") == [
        expected[name] for name in sorted(expected)
    ]
    assert max_folders <= MOST_WRITES + 4
    assert store.snapshot().version == 50


def test_keys_where_can_be_limited_to_later_writes(spark, store):
    with store.transaction() as transaction:
        transaction.append(
            RAW_JOBS,
            cells(
                spark,
                "job_hash string, is_processed boolean",
                ("a", False),
                ("b", True),
            ),
        )
        since = transaction.last_write(RAW_JOBS) + 1
        assert transaction.keys_where(RAW_JOBS, "is_processed", False, since) is None
        transaction.append(RAW_JOBS, cells(spark, "job_hash string", ("c",), ("d",)))
        updates_df = cells(
            spark, "job_hash string, is_processed boolean", ("b", False), ("c", None)
        )
        transaction.update(RAW_JOBS, updates_df, ["is_processed"])
    snapshot = store.snapshot()
    assert collect_sorted(snapshot.keys_where(RAW_JOBS, "is_processed", False)) == [
        ("a",),
        ("b",),
        ("d",),
    ]
    assert collect_sorted(
        snapshot.keys_where(RAW_JOBS, "is_processed", False, since)
    ) == [("b",), ("d",)]


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    with store.transaction() as transaction:
        transaction.append(JOBS, frame(spark, JOBS, [job(1)]))
    with pytest.raises(
        PySparkException, match="disk full"
    ), store.transaction() as transaction:
        transaction.append(RAW_JOBS, frame(spark, RAW_JOBS, [job(2)]))
        transaction.replace(
            JOBS,
            frame(spark, JOBS, [job(2)]).withColumn("title", raise_error("disk full")),
        )
    assert collect_sorted(store.read(JOBS), "id") == [(1,)]
    assert store.read(RAW_JOBS).isEmpty()


def test_concurrent_writes_to_same_table_fail_the_later_commit(spark, store):
    with pytest.raises(
        WriteConflictError, match="jobs"
    ), store.transaction() as slow_transaction:
        slow_transaction.append(JOBS, frame(spark, JOBS, [job(1)]))
        with store.transaction() as fast_transaction:
            fast_transaction.append(JOBS, frame(spark, JOBS, [job(2)]))
    assert collect_sorted(store.read(JOBS), "id") == [(2,)]


def test_concurrent_writes_to_different_tables_both_succeed(spark, store):
    with store.transaction() as slow_transaction:
        slow_transaction.append(JOBS, frame(spark, JOBS, [job(1)]))
        slow_transaction.marks["slow"] = 0
        with store.transaction() as fast_transaction:
            fast_transaction.append(RAW_JOBS, frame(spark, RAW_JOBS, [job(2)]))
            fast_transaction.marks["fast"] = 0
    assert (
        collect_sorted(store.read(JOBS), "id"),
        collect_sorted(store.read(RAW_JOBS), "id"),
    ) == ([(1,)], [(2,)])
    assert store.snapshot().marks == {"slow": 0, "fast": 0}


def test_concurrent_commits_are_not_lost(store):
    def commit_mark(index):
        with store.transaction() as transaction:
            transaction.marks[str(index)] = index

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(commit_mark, range(40)))
    assert sorted(store.snapshot().marks.values()) == list(range(40))


def export(spark, output_dir, records):
    frame(spark, RAW_JOBS, records).write.parquet(str(output_dir / "raw_jobs.parquet"))
    frame(spark, JOBS, records).drop(
        "visa_sponsorship", "required_skills"
    ).write.parquet(str(output_dir / "jobs.parquet"))
    return str(output_dir)


def test_import_preserves_values_and_defaults_only_missing_columns(
    spark, store, tmp_path
):
    edge_case_job = job(
        1,
        title="データ 🚀\x00",
        location="",
        is_active=None,
        ranking_score=None,
        posted_at=datetime(1, 1, 2, 0, 0, 0, 1, UTC),
    )
    maintenance.import_tables(export(spark, tmp_path, [edge_case_job]), store)
    assert rows(store.read(JOBS)) == [
        {name: {**JOBS.defaults, **edge_case_job}.get(name) for name in JOBS.columns}
    ]


@pytest.mark.parametrize(
    "second", [job(2, id=1), job(1, id=2), job(2, id=None), job(2, job_hash=None)]
)
def test_import_rejects_null_and_duplicate_keys(spark, store, tmp_path, second):
    with pytest.raises(ValueError, match="null or repeated keys"):
        maintenance.import_tables(export(spark, tmp_path, [job(1), second]), store)
    assert store.read(RAW_JOBS).isEmpty()


def test_import_does_not_overwrite_existing_tables(spark, store, tmp_path):
    with pytest.raises(ValueError, match="already has"):
        maintenance.import_tables(
            export(spark, tmp_path, [job(1)]), seed(store, jobs=[job(2)])
        )
    assert collect_sorted(store.read(JOBS), "id") == [(2,)]


def test_compaction_does_not_list_registered_external_files_for_removal(
    spark, store, tmp_path
):
    maintenance.register_tables(export(spark, tmp_path, [job(1)]), store, JOBS)
    _, managed_folder = seed(store, jobs=[job(2)]).snapshot().folders(JOBS)
    assert maintenance.compact(store) == [managed_folder]


def test_company_list_round_trips_through_json_lines(spark, tmp_path):
    slugs = ["acme", "acme", "", " padded ", "007", "société", "[x]", 'line\n"break"']
    write_json_lines(
        frame(spark, COMPANY_SLUGS, [{"slug": slug} for slug in [*slugs, None]]),
        str(tmp_path / "list"),
    )
    assert collect_sorted(
        read_company_list(spark, str(tmp_path / "list"), COMPANY_SLUGS)
    ) == [(slug,) for slug in sorted(slugs)]


def test_company_list_accepts_json_arrays_and_lines_of_objects_or_slugs(
    spark, tmp_path
):
    entry = {"slug": "a", "total_jobs": 3, "matching_jobs": 1}
    (tmp_path / "pretty array.json").write_text(json.dumps([entry, None], indent=2))
    (tmp_path / "slugs.json").write_text('\n ["b", "12"]')
    (tmp_path / "lines.json").write_text(f'{json.dumps(entry)}\n\n"c"\n')
    assert collect_sorted(read_company_list(spark, str(tmp_path), WATCH_LIST)) == [
        ("12", None, None),
        ("a", 3, 1),
        ("a", 3, 1),
        ("b", None, None),
        ("c", None, None),
    ]


@pytest.mark.parametrize("broken", ['"a"\n{"slug": "b"\n', '["a", "b"'])
def test_malformed_company_list_raises(spark, tmp_path, broken):
    # Synthetic truncated JSON files.
    (tmp_path / "list.json").write_text(broken)
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED_RECORD"):
        read_company_list(spark, str(tmp_path), COMPANY_SLUGS).collect()


def test_byte_order_mark_is_ignored(spark, tmp_path):
    (tmp_path / "array.json").write_text('[\n  "a"\n]', encoding="utf-8-sig")
    (tmp_path / "lines.json").write_text('"b"\n"c"', encoding="utf-8-sig")
    assert collect_sorted(read_company_list(spark, str(tmp_path), COMPANY_SLUGS)) == [
        ("a",),
        ("b",),
        ("c",),
    ]


@pytest.mark.parametrize("slugs", [[], ["b", None, 'é"']])
def test_company_list_round_trips_through_json_array(spark, tmp_path, slugs):
    path = str(tmp_path / "list.json")
    company_lists.write_json_array(
        frame(spark, COMPANY_SLUGS, [{"slug": slug} for slug in slugs]), path
    )
    assert collect_sorted(
        company_lists.load_company_list(spark, path, COMPANY_SLUGS)
    ) == [(slug,) for slug in slugs if slug]


def test_json_array_over_size_limit_raises(spark, tmp_path):
    (tmp_path / "list.json").write_text('["a", "b"]')
    with pytest.raises(PySparkException, match="one entry per line"):
        read_company_list(
            spark, str(tmp_path), COMPANY_SLUGS, most_array_bytes=5
        ).collect()
    with pytest.raises(ValueError, match="write it as lines"):
        company_lists.write_json_array(
            read_company_list(spark, str(tmp_path), COMPANY_SLUGS),
            str(tmp_path / "new"),
            most_bytes=5,
        )


def test_load_rubric_normalizes_sorts_and_enforces_role_limit(spark, monkeypatch):
    rubric_df = frame(
        spark,
        ROLE_RUBRICS,
        [
            dict(
                role_name="second",
                match_order=9,
                match_keywords=[],
                skills=[],
                priority_skills=[],
            ),
            dict(
                role_name="first",
                match_order=1,
                match_keywords=["ETL ", ""],
                skills=["SQL", "sql", None, "C++"],
                priority_skills=["Go"],
            ),
        ],
    )
    assert rubrics.load_rubric(rubric_df) == (
        rubrics.Role("first", ("etl ",), ("sql", "c++"), ("go",)),
        rubrics.Role("second", (), ()),
    )
    monkeypatch.setattr(rubrics, "MAX_ROLES", 1)
    with pytest.raises(ValueError, match="at most 1 roles"):
        rubrics.load_rubric(rubric_df)


def test_cluster_requires_configured_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.get_checkpoint_dir(spark)


def test_concurrent_updates_in_shared_transaction_commit_atomically_and_keep_both_columns(
    spark, store
):
    version = seed(store, jobs=[job(1)]).snapshot().version
    updates_df = frame(spark, JOBS, [job(1, title="New", location="Lagos")])

    def update_column(column):
        with shared_transaction.transaction() as transaction:
            transaction.update(JOBS, updates_df.select("job_hash", column), [column])

    with store.transaction() as shared_transaction:
        session.run_concurrently(
            spark, lambda: update_column("title"), lambda: update_column("location")
        )
        assert store.snapshot().version == version
    assert store.snapshot().version == version + 1
    assert collect_sorted(store.read(JOBS), "title", "location") == [("New", "Lagos")]
