"""Tests that skew-tolerant operators return exact results and distribute hot keys across tasks."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, when

from postingflow.operators import graph, history, ranking, skew
from postingflow.schemas import POSTINGS
from tests.support import (
    assert_same_rows,
    day,
    count_size_estimate_digits,
    frame,
    hash_of,
    make_posting,
    settings,
    collect_sorted,
    force_broadcast_failure,
)


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that small inputs still span multiple partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_lookup_join_splits_hot_key_when_joined_to_own_aggregate(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "64",
    }
    facts_df = spark.range(0, 120_000, 1, 16).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    with settings(spark, skew_conf):
        joined_df = (
            skew.lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"])
            .groupBy("key")
            .agg(F.max(col("count") + col("id")))
        )
        assert len(joined_df.collect()) == 80_001
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("group", [[], ["key"]])
def test_row_numbers(spark, many_slices, group):
    rng = random.Random(1)
    values = [
        (rng.choice(["hot"] * 5 + ["a", "b", None]), rng.choice([1, 1, 2, None]), index)
        for index in range(2_000)
    ]
    df = spark.createDataFrame(values, "key string, score int, id int")
    ranked_df = ranking.with_row_number(
        df, "rank", [desc_nulls_last("score"), "id"], group
    )

    group_counts = Counter()
    expected = []
    for key, _, index in sorted(values, key=lambda value: (-(value[1] or 0), value[2])):
        group_counts[key if group else None] += 1
        expected.append((index, group_counts[key if group else None]))
    assert collect_sorted(ranked_df, "id", "rank") == sorted(expected)


def test_exact_quantiles(spark, many_slices):
    rng = random.Random(2)
    counts = [("hot", rng.randrange(300) / 2, rng.randint(1, 9)) for _ in range(500)]
    counts += [
        ("hot", None, 4),
        ("single", 7.0, 1),
        ("pair", 1.0, 1),
        ("pair", 2.0, 1),
        ("none", None, 2),
    ]
    probabilities = {"low": 0.0, "p25": 0.25, "p50": 0.5, "high": 1.0}
    result_df = ranking.exact_quantiles(
        spark.createDataFrame(counts, "key string, pay double, n bigint"),
        "pay",
        "n",
        ["key"],
        probabilities,
    )

    expected = []
    for key in ("hot", "single", "pair", "none"):
        all_values = [
            pay
            for name, pay, frequency in counts
            if name == key
            for _ in range(frequency)
        ]
        non_null_values = [pay for pay in all_values if pay is not None]
        quantiles = (
            np.quantile(non_null_values, list(probabilities.values())).tolist()
            if non_null_values
            else [None] * len(probabilities)
        )
        expected.append((key, len(non_null_values), len(all_values), *quantiles))
    assert_same_rows(collect_sorted(result_df), expected)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(300)] + [
        (2_000, node) for node in range(1_000, 1_300)
    ]
    edges += [
        (rng.randrange(3_000, 3_400), rng.randrange(3_000, 3_400)) for _ in range(200)
    ] + [(5, 5), (None, 7)]
    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted(
        graph.connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    ):
        nodes_by_component[component].add(node)

    expected = []
    for edge in ({a, b} for a, b in edges if a is not None and a != b):
        overlapping = [component for component in expected if component & edge]
        expected = [component for component in expected if not component & edge] + [
            edge.union(*overlapping)
        ]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_size_estimates_do_not_compound_across_iterations_on_long_chain(spark):
    components = graph.connected_components(
        spark.range(200).selectExpr("id AS a", "id + 1 AS b")
    )
    assert list(Counter(collect_sorted(components, "component")).values()) == [201]
    assert count_size_estimate_digits(components) < 100


def test_connected_components_do_not_require_broadcast(spark):
    with force_broadcast_failure(spark):
        components = graph.connected_components(
            spark.range(30).selectExpr("id AS a", "id + 1 AS b")
        )
        assert list(Counter(collect_sorted(components, "component")).values()) == [31]


@pytest.mark.parametrize("hot_rows", [20, skew.HOT_GROUP_ROWS])
def test_versions_match_with_and_without_hot_key_splitting(
    spark, many_slices, hot_rows
):
    rng = random.Random(4)
    records = []
    for url, num_observations, edit_probability in (
        ("restless", 300, 0.5),
        ("calm", 500, 0.01),
        ("constant", 300, 0),
        ("rare", 5, 0.5),
    ):
        state = dict(location="Remote", salary_raw=None, description="a")
        for step in range(num_observations):
            if rng.random() < edit_probability:
                state = state | {rng.choice(list(state)): rng.choice([None, "", "a"])}
            records.append(
                make_posting(
                    len(records),
                    url=url,
                    scraped_at=day(0, hours=-(step // 40)),
                    **state,
                )
            )

    expected = []
    sorted_records = sorted(
        records,
        key=lambda record: (
            hash_of(record),
            record["scraped_at"],
            record["ingest_seq"],
        ),
    )
    for job_hash, job_records in groupby(sorted_records, hash_of):
        versions = [
            list(version_records)
            for _, version_records in groupby(
                job_records,
                lambda record: (
                    record["location"],
                    record["salary_raw"],
                    record["description"],
                ),
            )
        ]
        for index, (first, *rest) in enumerate(versions):
            valid_to = (
                versions[index + 1][0]["scraped_at"]
                if index + 1 < len(versions)
                else None
            )
            description_changed = (
                index > 0
                and versions[index - 1][0]["description"] != first["description"]
            )
            expected.append(
                (
                    job_hash,
                    index + 1,
                    first["scraped_at"],
                    valid_to,
                    first["location"],
                    first["salary_raw"],
                    description_changed,
                    len(rest) + 1,
                )
            )
    assert_same_rows(
        collect_sorted(history.versions(frame(spark, POSTINGS, records), hot_rows)),
        expected,
    )
