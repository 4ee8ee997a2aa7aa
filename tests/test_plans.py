"""Tests for the physical plan properties that the jobs rely on to scale on a large cluster."""

import re
import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import pairwise

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col
from pyspark.sql.classic.dataframe import DataFrame

from postingflow.operators import cleaning, skew
from postingflow.plans import maintenance, stages
from postingflow.queries import catalog
from postingflow.schemas import JOBS, POSTINGS, RAW_JOBS
from postingflow.sources.tables import read_table, stream_table
from postingflow.streaming import postings as posting_streams
from tests.support import day, frame, job, make_posting, seed, settings

QUERIES = catalog()


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def recorded(spark):
    """Return a function that runs a callable with auto-broadcast disabled and returns its write and checkpoint plans."""
    plans = defaultdict(list)

    def install_spy(patch, cls, method_name, get_df):
        original = getattr(cls, method_name)

        def record_plan(self, *args, **kwargs):
            plans[spark.sparkContext.getLocalProperty("recording")].append(
                get_physical_plan(get_df(self))
            )
            return original(self, *args, **kwargs)

        patch.setattr(cls, method_name, record_plan)

    def capture_plans(action) -> list[str]:
        # Use a local property because the threads of any streaming queries the action starts inherit it.
        capture_id = uuid.uuid4().hex
        spark.sparkContext.setLocalProperty("recording", capture_id)
        action()
        return plans[capture_id]

    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.debug.maxToStringFields": "1000",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, conf_overrides), pytest.MonkeyPatch.context() as patch:
        install_spy(patch, DataFrame, "checkpoint", lambda df: df)
        install_spy(patch, DataFrameWriter, "save", lambda writer: writer._df)
        yield capture_plans


@pytest.fixture(scope="module")
def plan_of(spark, data_root, recorded):
    """Return a function that maps a query name to its concatenated physical plans. The queries run concurrently."""

    def run_query(name: str) -> None:
        QUERIES[name](spark, str(data_root / "sf0.001")).write.save(
            format="noop", mode="append"
        )

    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(recorded, partial(run_query, name)) for name in QUERIES
        }
        yield lambda name: "\n".join(futures[name].result())
        pool.shutdown(cancel_futures=True)


def get_shuffle_inputs(plan: str, partitioning: str = "") -> list[str]:
    """Return the child plan line of each Exchange that matches the `partitioning` regex."""
    return re.findall(rf" Exchange {partitioning}.*\n(.*)", plan)


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_udfs_cross_joins_or_unaggregated_single_partition_shuffles(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search(
        r"EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )
    assert all(
        re.search(r"Aggregate\(keys?=\[\]", line)
        for line in get_shuffle_inputs(plan, "SinglePartition")
    )


@pytest.mark.parametrize(
    "name", ["top_alerts", "daily_digest", "digest_backfill", "top_companies"]
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["union_feeds", "feed_health", "page_cutoff", "refresh_companies", "board_yield"],
)
def test_response_bodies_are_never_shuffled(plan_of, name):
    assert not any(
        re.search(r"[\[ ]body#\d+[,\]]", line.split("from_json")[0])
        for line in get_shuffle_inputs(plan_of(name))
    )


@pytest.mark.parametrize(
    "name",
    [
        "load_stats",
        "stage_stats",
        "store_audit",
        "expire_stale_jobs",
        "posting_lifetimes",
    ],
)
def test_unused_description_column_is_pruned(plan_of, name):
    assert "description" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["upsert_raw_jobs", "daily_run", "stream_ingest", "stream_job_alerts"]
)
def test_deduplication_uses_partial_aggregation_before_shuffle(plan_of, name):
    assert any(
        "partial_min_by" in line
        for line in get_shuffle_inputs(plan_of(name), r"hashpartitioning\(job_hash")
    )


def test_mart_filters_are_pushed_down_to_scan(plan_of):
    assert "EqualTo(is_active,true), GreaterThanOrEqual(ranking_score,45.0)" in plan_of(
        "fct_active_jobs"
    )


def test_score_filter_does_not_duplicate_text_search(plan_of):
    assert (
        len(
            re.findall(r"Contains\(lowered#\d+, airflow\)", plan_of("rescore_all_jobs"))
        )
        == 1
    )


def test_incremental_batch_writes_only_its_rows_and_skips_earlier_payloads(
    spark, store, recorded
):
    def ingest(urls):
        with store.transaction() as transaction:
            stages.ingest(
                transaction,
                frame(
                    spark, POSTINGS, [make_posting(url, url=str(url)) for url in urls]
                ),
            )

    ingest(range(100))
    plans = recorded(partial(ingest, range(99, 102)))

    *_, loaded_dir, cleaned_dir = store.snapshot().folders(RAW_JOBS)
    assert (
        spark.read.parquet(loaded_dir).count()
        == spark.read.parquet(cleaned_dir).count()
        == 3
    )
    payload_scans = re.findall(
        r"FileScan .*ReadSchema: .*description.*", "\n".join(plans)
    )
    assert payload_scans and all(
        "GreaterThanOrEqual(id," in scan for scan in payload_scans
    )

    # Stored keys are semi-joined with the batch before any shuffle. Scans of is_processed and outcome are excluded
    # because they read only the latest writes.
    key_scan_pattern = r"FileScan parquet \[job_hash(?!\S*outcome|#\d+,is_processed)"
    nodes = re.findall(rf" Exchange |LeftSemi|{key_scan_pattern}", "\n".join(plans))
    assert {
        parent for parent, node in pairwise(nodes) if node.startswith("FileScan")
    } == {"LeftSemi"}
    # There are no unscored jobs, and the batch determines this without scanning ranking_score.
    assert not re.search(r"FileScan parquet \S*ranking_score", "\n".join(plans))


def get_shuffled_columns(df) -> list[str]:
    """Return the schema string of each shuffle in the physical plan of `df`."""

    def collect_exchange_schemas(node) -> list[str]:
        node_schemas = (
            [node.schema().catalogString()] if node.nodeName() == "Exchange" else []
        )
        return node_schemas + [
            schema
            for index in range(node.children().size())
            for schema in collect_exchange_schemas(node.children().apply(index))
        ]

    return collect_exchange_schemas(
        df._jdf.queryExecution().executedPlan().initialPlan()
    )


@pytest.mark.parametrize("at_most", [None, 10_000], ids=["any size", "counted"])
def test_load_shuffles_descriptions_once_and_never_checkpoints_them(
    spark, data_root, store, recorded, at_most
):
    data_dir = str(data_root / "sf0.001")
    merged_dfs = []
    maintenance.register_tables(data_dir, store, RAW_JOBS)

    def load():
        with store.transaction() as transaction:
            original_merge = transaction.merge
            transaction.merge = lambda table, df, columns: merged_dfs.append(
                df
            ) or original_merge(table, df, columns)
            stages.load(transaction, read_table(spark, data_dir, POSTINGS), at_most)

    *earlier_plans, _ = recorded(load)
    assert not any("description" in plan for plan in earlier_plans)
    assert (
        sum("description" in columns for columns in get_shuffled_columns(*merged_dfs))
        == 1
    )


def test_micro_batch_runs_few_spark_jobs_and_does_not_rescan_for_max_id(
    spark, data_root, store, tmp_path, recorded
):
    data_dir = str(data_root / "sf0.001")
    job_counts = []
    maintenance.register_tables(data_dir, store, RAW_JOBS, JOBS)

    def run_batch(condition):
        read_table(spark, data_dir, POSTINGS).filter(condition).write.parquet(
            f"{tmp_path}/postings.parquet", "append"
        )
        query = posting_streams.ingest(
            stream_table(spark, str(tmp_path), POSTINGS), store
        )
        query.awaitTermination()
        job_counts.append(
            len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId))
        )

    is_early = col("run_at") < day(8)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        first_plans, second_plans = (
            "\n".join(recorded(partial(run_batch, condition)))
            for condition in (is_early, ~is_early)
        )
    assert 0 < job_counts[1] < job_counts[0] <= 28
    # Only the first batch on an imported store has to scan for the maximum ID.
    assert "max(id#" in first_plans and "max(id#" not in second_plans


def test_old_unprocessed_row_does_not_cause_full_scan_or_parse_in_cleaning(
    store, recorded, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 0)
    seed(
        store,
        [
            job(number, is_processed=number not in (1, 999, 1_000))
            for number in range(1, 1_001)
        ],
    )
    parsed_counts = []
    original_as_jobs = cleaning.as_jobs

    def spy_as_jobs(raw_df):
        parsed_counts.append(raw_df.count())
        return original_as_jobs(raw_df)

    def clean():
        with store.transaction() as transaction:
            stages.clean(transaction, day(1))

    monkeypatch.setattr(cleaning, "as_jobs", spy_as_jobs)
    (payload_scan,) = re.findall(
        r"FileScan .*ReadSchema: .*description.*", "\n".join(recorded(clean))
    )
    assert parsed_counts == [store.read(JOBS).count()] == [3]
    assert (
        "LessThanOrEqual(id,1)" in payload_scan
        and "GreaterThanOrEqual(id,999)" in payload_scan
    )


@pytest.mark.parametrize("name", ["union_feeds", "scrape_paged_feeds", "daily_run"])
def test_response_bodies_are_scanned_once_per_feed(plan_of, name):
    feeds = re.findall(
        r"FileScan parquet \[page_seq\S*body.*EqualTo\(source,(\w+)\)", plan_of(name)
    )
    assert "himalayas" in feeds and len(feeds) == len(set(feeds))


def test_feeds_are_unioned_without_checkpoint(plan_of):
    assert "ExistingRDD" not in plan_of("union_feeds")


def test_streamed_body_is_parsed_in_one_job_and_one_branch(plan_of):
    # One branch for each of the four feeds, and one for all other pages.
    assert (
        len(
            re.findall(
                r"Generate .*from_json\(StructField\(frame",
                plan_of("stream_feed_postings"),
            )
        )
        == 5
    )
