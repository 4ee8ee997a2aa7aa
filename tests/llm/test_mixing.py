"""Tests for source mixing: hand-computed targets, the form of the sampling rates, and rounding error bounds."""

import math
import random
from collections import Counter, defaultdict

import pytest

from postingflow.llm.mixing import mix_sources, plan_mixture
from tests.llm.corpus import (
    documents,
    make_edge_case_records,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows, collect_sorted


def make_sized_docs(source, *sizes):
    return [dict(source=source, text="w " * size) for size in sizes]


def test_targets_are_capped_and_excess_is_redistributed(spark):
    records = [
        *make_sized_docs("B", 10),
        *make_sized_docs("a", 60, 40),
        *make_sized_docs("b", 400, 90),
        *make_sized_docs("é", 0),
        *make_sized_docs(None, 300, 100),
    ]
    plan_df = plan_mixture(documents(spark, records), (5, 2, 1))
    # Of 1,000 words, B is capped at 30 and é at 0. Then a is capped at 300, and b and null split the rest 1:2.
    expected = {"B": 30, "a": 300, "b": 670 / 3, "é": 0, None: 1_340 / 3}
    assert dict(collect_sorted(plan_df, "source", "target")) == pytest.approx(expected)
    assert collect_sorted(
        plan_df.filter("source IN ('B', 'a', 'é')"), "size", "copies"
    ) == [(0, 0), (10, 3), (40, 3), (60, 3)]


def test_rates_are_deterministic_exponential_tilts_that_meet_targets(spark):
    rng = random.Random(1)
    sources = rng.choices(
        ["a", "b", "c", "hot", "z", None], [9, 5, 3, 30, 12, 40], k=1_500
    )
    records = [
        dict(doc_id=index, source=source, text="w " * int(rng.lognormvariate(3, 1)))
        for index, source in enumerate(sources)
    ]
    plan_rows = rows(plan_mixture(documents(spark, records), (5, 2, 1)))

    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row["source"], row["target"]].append(row)
        assert math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= 3
    for (_, target), source_rows in rows_by_source.items():
        tilts = [
            math.log(row["rate"]) / row["size"]
            for row in source_rows
            if 1e-9 < row["rate"] < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert sum(row["rate"] * row["size"] for row in source_rows) == pytest.approx(
            target, rel=1e-4
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + target / 10_000
        )

    rerun_rows = rows(
        plan_mixture(documents(spark, records[::-1], partitions=1), (5, 2, 1))
    )
    assert sorted(rerun_rows, key=lambda row: row["doc_id"]) == sorted(
        plan_rows, key=lambda row: row["doc_id"]
    )


def test_mix_upsamples_edge_case_rows_intact_and_drops_sources_without_weight(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*make_edge_case_records(), *make_sized_docs("other", 90_000)])
    )
    mixed_df = mix_sources(
        docs_df,
        spark.createDataFrame(
            [("web", 1.0), (None, 1.0)], "source string, weight double"
        ),
    )
    non_blank_docs = [
        (record["doc_id"], record["text"])
        for record in make_edge_case_records()
        if split_words(record["text"])
    ]
    assert mixed_df.columns == docs_df.columns
    assert Counter(collect_sorted(mixed_df, "doc_id", "text")) == Counter(
        non_blank_docs * 3
    )


def test_plan_overwrites_conflicting_columns_and_handles_empty_input(spark):
    docs_df = documents(
        spark, [*make_sized_docs("a", 10, 20), *make_sized_docs("b", 30)]
    )
    plan_df = plan_mixture(with_conflicting_columns(docs_df), (1, 1))
    assert collect_sorted(plan_df, "size", "target", "taken", "score") == [
        (size, 30, size, "extra") for size in (10, 20, 30)
    ]
    empty_plan_df = plan_mixture(docs_df.limit(0), (1, 1))
    assert empty_plan_df.collect() == [] and {"size", "target", "taken"} <= set(
        empty_plan_df.columns
    )
