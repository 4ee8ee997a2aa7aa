"""Tests for the array helpers and the block exchange, checked against pure-Python references."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from postingflow.llm import arrays, blocks, tasks
from tests.llm.corpus import split_words
from tests.support import collect_sorted


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("abAB \t\n\x0b\x00\x1f é🚀", max_size=40)),
    st.booleans(),
)
def test_word_splitting_and_hashing_match_reference(texts, lower):
    words = arrays.Words.of(pa.array(["skipped", *texts], pa.string())[1:], lower)
    expected = [word for text in texts for word in split_words(text, lower)]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words.hashes(), expected)))
        == len(set(words.hashes()))
        == len(set(expected))
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 1, 2, 3, 2**63, 2**64 - 2, 2**64 - 1]),
            st.integers(0, 1),
        )
    )
)
def test_group_distinguishes_keys_differing_only_in_low_bits_or_second_column(entries):
    first_indices, group_ids = arrays.group(
        *np.array(entries, np.uint64).reshape(-1, 2).T
    )
    distinct = sorted(set(entries))
    assert first_indices.tolist() == [entries.index(entry) for entry in distinct]
    assert group_ids.tolist() == [distinct.index(entry) for entry in entries]


@settings(deadline=None)
@given(st.lists(st.integers(0, 1), max_size=60), st.integers(1, 9))
def test_window_hashes_match_only_for_equal_windows(values, width):
    hashes = arrays.window_hashes(
        arrays.mix64(np.array(values, np.uint64)), width
    ).tolist()
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


def test_rebatch_groups_by_size_without_splitting_rows():
    texts = ["a" * 40] * 7 + ["b" * 1_000, None, "c" * 40]
    batches = [
        pa.record_batch({"text": pa.array(chunk, pa.string())})
        for chunk in (texts[:2], [], texts[2:])
    ]
    tables = list(tasks.rebatch(batches, 100))
    assert [len(table) for table in tables] == [3, 3, 2, 2]
    assert pa.concat_tables(tables)["text"].to_pylist() == texts


def test_exchange_responds_to_every_entry_and_sends_hot_key_once_per_block(spark):
    def build_requests(block):
        keys, counts = np.unique(
            arrays.mix64(block["rows"]["key"].to_numpy().view(np.uint64)),
            return_counts=True,
        )
        return {"key": keys, "count": counts}

    def aggregate_requests(entries):
        _, group_ids = arrays.group(entries["key"])
        return {
            "total": np.bincount(group_ids, entries["count"])[group_ids],
            "senders": np.bincount(group_ids)[group_ids],
        }

    def read_responses(block):
        keys = block["rows"]["key"].to_numpy()
        first_indices, _ = arrays.group(arrays.mix64(keys.view(np.uint64)))
        return {
            "key": keys[first_indices],
            "total": block["total"],
            "senders": block["senders"],
        }

    packed = blocks.pack_blocks(
        spark.range(0, 9_000, 1, 3).selectExpr("IF(id % 3 = 0, -1, id % 500) AS key"),
        8_000,
    )
    request_schema = {"key": np.uint64, "count": np.uint32}
    response_schema = {"total": np.int64, "senders": np.int64}
    responses_df = blocks.exchange(
        packed,
        build_requests,
        request_schema,
        aggregate_requests,
        response_schema,
        expected_entries=7 * blocks.SHARD_ENTRIES,
    )
    actual = collect_sorted(
        blocks.map_blocks(
            packed.plus(responses_df).blocks,
            read_responses,
            "key long, total long, senders long",
        )
    )
    expected = Counter(
        -1 if row_id % 3 == 0 else row_id % 500 for row_id in range(9_000)
    )
    assert {(key, total) for key, total, _ in actual} == set(expected.items())
    assert max(senders for *_, senders in actual) == packed.count > 3
    assert collect_sorted(packed.blocks, blocks.BLOCK) == [
        (block_id,) for block_id in range(packed.count)
    ]


def test_exchange_round_trips_counts_of_any_magnitude(spark):
    counts = np.array([0, 1, 254, 255, 256, 2**31, 2**53 + 1])

    def build_requests(block):
        ids = block["rows"]["id"].to_numpy()
        return {
            "key": np.sort(arrays.mix64(ids.view(np.uint64))),
            "any": counts[ids % len(counts)],
            "small": ids % 2,
        }

    def read_responses(block):
        return {"id": block["rows"]["id"], "any": block["any"], "small": block["small"]}

    packed = blocks.pack_blocks(spark.range(0, 100, 1, 2), 200)
    count_schema = {"any": blocks.COUNT, "small": blocks.COUNT}
    responses_df = blocks.exchange(
        packed,
        build_requests,
        {"key": np.uint64, **count_schema},
        dict,
        count_schema,
        9 * blocks.SHARD_ENTRIES,
    )
    result_df = blocks.map_blocks(
        packed.plus(responses_df).blocks,
        read_responses,
        "id long, any long, small long",
    )
    assert sorted(collect_sorted(result_df)) == [
        (row_id, counts[row_id % len(counts)], row_id % 2) for row_id in range(100)
    ]


def test_plus_adds_multiple_dataframes_with_single_join(spark):
    packed = blocks.pack_blocks(spark.range(0, 100, 1, 2), 200)
    block_ids_df = packed.blocks.select(blocks.BLOCK)
    extra_dfs = [
        block_ids_df.filter(f"block >= {offset}").selectExpr(
            "*", f"block + {offset} AS plus_{offset}"
        )
        for offset in range(3)
    ]
    joined_df = packed.plus(*extra_dfs).blocks.drop("rows")
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("SortMergeJoin"), plan.count("Exchange")) == (1, 2)
    assert set(collect_sorted(joined_df)) == {
        (
            block_id,
            *(block_id + offset if block_id >= offset else None for offset in range(3)),
        )
        for block_id in range(packed.count)
    }


@pytest.mark.parametrize(
    ("count", "tasks_used", "largest"),
    [(3, 3, 1), (20, 8, 3), (500, 32, blocks.MOST_PER_TASK)],
)
def test_blocks_per_partition_are_bounded_for_any_block_count(
    spark, count, tasks_used, largest
):
    block_ids_df = spark.range(count).select(col("id").cast("int").alias(blocks.BLOCK))
    partition_ids_df = blocks.deal(block_ids_df, blocks.BLOCK, count).select(
        spark_partition_id()
    )
    partition_sizes = Counter(
        partition_id for (partition_id,) in partition_ids_df.collect()
    )
    assert (
        partition_sizes.total(),
        len(partition_sizes),
        max(partition_sizes.values()),
    ) == (count, tasks_used, largest)
