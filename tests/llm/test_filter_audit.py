"""Tests that the filter audit matches applying the filters in every possible order. All texts are synthetic."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col, lit, size

from postingflow.llm.filter_audit import audit_filters, rank_filter_orders
from tests.llm.corpus import (
    documents,
    make_edge_case_records,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, rows, settings, collect_sorted


def verdicts(spark, records=()):
    return spark.createDataFrame(list(records), "doc_id long, quality int, toxic int")


def get_failed_filters(doc, docs):
    text = doc["text"] or ""
    words = split_words(doc["text"])
    same_text_ids = [
        other["doc_id"]
        for other in docs
        if (other["text"] or "") == text and other["doc_id"] is not None
    ]
    failures = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": doc["doc_id"] is not None and min(same_text_ids) < doc["doc_id"],
    }
    return {filter_id for filter_id, fails in failures.items() if fails}


def reference_audit(docs, labels):
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[column] == 1} - {None}
        for column in (1, 2)
    )
    filter_results = [
        (doc["source"] or "", doc["doc_id"], get_failed_filters(doc, docs))
        for doc in docs
    ]
    steps, shapley_totals = [], Counter()
    for source in {source for source, _, _ in filter_results}:
        source_docs = [
            (doc_id, failed)
            for doc_source, doc_id, failed in filter_results
            if doc_source == source
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = source_docs
            for step, filter_id in enumerate(order, 1):
                removed = [
                    doc_id for doc_id, failed in remaining if filter_id in failed
                ]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if filter_id not in failed
                ]
                failure_sets = [
                    failed for _, failed in source_docs if filter_id in failed
                ]
                shapley_totals[source, filter_id] += len(removed)
                removed_by_label = (
                    sum(doc_id in labeled_ids for doc_id in removed)
                    for labeled_ids in (good_ids, toxic_ids)
                )
                counts = (
                    len(remaining),
                    len(removed),
                    len(failure_sets) - len(removed),
                    failure_sets.count({filter_id}),
                    *removed_by_label,
                )
                steps.append((source, order, step, *counts))
    return [(*row, shapley_totals[row[0], row[1][row[2] - 1]]) for row in steps]


def test_audit_matches_brute_force_for_every_order_including_edge_cases(spark):
    rng = random.Random(3)
    corruptions = [str.upper, lambda text: f"{text} {text}", lambda text: f"{text} |"]
    texts = [generate_text(rng, rng.choice([20, 49, 50, 80])) for _ in range(60)]
    for corrupt in corruptions:
        texts = [corrupt(text) if rng.random() < 0.3 else text for text in texts]
    boundary_texts = [
        "A" + "a" * 19,
        "A" + "a" * 18,
        *(" ".join([*map(str, range(n)), *["0"] * (20 - n)]) for n in (12, 13)),
    ]
    texts = [*rng.choices(texts, k=120), *boundary_texts]
    records = [
        dict(text=text, source=rng.choice(["web", "books", "", None])) for text in texts
    ]
    docs_df = documents(
        spark, [*records, *make_edge_case_records(), dict(doc_id=None, text=texts[0])]
    )
    labels = [
        (doc_id, rng.choice([0, 1, None]), rng.choice([0, 1]))
        for doc_id in [*range(-7, 90), 3, 3, 4, None]
    ]

    conflicting_df = with_conflicting_columns(docs_df).withColumns(
        {name: lit(0) for name in ("part", "mask", "words", "digest")}
    )
    assert_same_rows(
        collect_sorted(audit_filters(conflicting_df, verdicts(spark, labels))),
        reference_audit(rows(docs_df), labels),
    )


def test_custom_filters_work_beyond_recursive_cte_row_limit(spark):
    docs_df = documents(
        spark,
        [
            dict(text=text, lang=str(index))
            for index in range(50)
            for text in ("x", f"y {index}")
        ],
    )
    with settings(spark, {"spark.sql.cteRecursionRowLimit": "100"}):
        audit_df = audit_filters(
            docs_df,
            verdicts(spark),
            {"S": size("words") < 2},
            copy_filter="X",
            part="lang",
        )
    assert audit_df.count() == 50 * 2 * 2
    assert collect_sorted(
        audit_df.filter("part = '7'"),
        "filter_order",
        "step",
        "kept",
        "removed",
        "redundant",
        "shapley",
    ) == [
        ("SX", 1, 1, 1, 0, 1),
        ("SX", 2, 1, 0, 1, 1),
        ("XS", 1, 1, 1, 0, 1),
        ("XS", 2, 1, 0, 1, 1),
    ]


def test_ranks_filter_orders_by_cost_of_documents_processed(spark):
    texts_by_source = {
        "web": ["a", "b", "c", "d #", "e f"],
        "books": ["g #", "h #", "i #", "j #", "k l"],
        "news": ["m n"],
    }
    docs_df = documents(
        spark,
        [
            dict(text=text, source=source)
            for source, texts in texts_by_source.items()
            for text in texts
        ],
    )
    audit_df = audit_filters(
        docs_df,
        verdicts(spark),
        {"S": size("words") < 2, "H": col("text").contains("#")},
    )

    def compute_cost_in_tenths(order, remaining):
        total = 0
        for filter_id in order:
            total += {"S": 1, "H": 3, "E": 10}[filter_id] * len(remaining)
            remaining = [
                text
                for text in remaining
                if {"S": " " in text, "H": "#" not in text, "E": True}[filter_id]
            ]
        return total

    orders = list(map("".join, permutations("SHE")))
    expected = [
        (source, order, cost / 10, rank)
        for source, texts in texts_by_source.items()
        for rank, (cost, order) in enumerate(
            sorted((compute_cost_in_tenths(order, texts), order) for order in orders), 1
        )
    ]
    assert_same_rows(
        collect_sorted(rank_filter_orders(audit_df, {"S": 0.1, "H": 0.3})), expected
    )


def test_empty_input_produces_empty_audit(spark):
    audit_df = audit_filters(documents(spark, []), verdicts(spark))
    assert audit_df.collect() == [] and audit_df.columns[:3] == [
        "part",
        "filter_order",
        "step",
    ]
    assert rank_filter_orders(audit_df, {}).collect() == []


@pytest.mark.parametrize("names", [["E"], ["AB"], list("ABCDFGH")])
def test_rejects_duplicate_multi_letter_or_too_many_filter_ids(spark, names):
    with pytest.raises(ValueError, match="letter of its own"):
        audit_filters(
            documents(spark, []), verdicts(spark), dict.fromkeys(names, lit(True))
        )
