"""Test the quality rules against exact pure-Python references, and the classifier on held-out data."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate, pairwise, product, takewhile
from math import comb

import numpy as np
import pyarrow as pa
import pytest

from postingflow.llm.quality_classifier import (
    FourierFeatures,
    document_statistics,
    fit,
    isotonic_regression,
    score_quality,
)
from postingflow.llm.quality_rules import (
    RULES,
    Rule,
    drop_low_quality,
    evaluate_quality,
    build_cutoff_sequence,
    max_tolerated_errors,
)
from tests.llm.corpus import (
    documents,
    labels,
    make_edge_case_records,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted


def counted(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(windows)
    repeats = len(
        {
            start + step
            for start, window in enumerate(windows)
            if counts[window] > 1
            for step in range(5)
        }
    )
    symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
        not failed,
    )


def with_symbols(text: str) -> str:
    return text.replace(" ", "## ")


def test_counts_match_reference_and_only_base_rules_apply_without_labels(spark):
    rng = random.Random(1)
    tokens = ["a ", "b ", "\n", "\r\n", "#\t", "🚀 "]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(90))) for _ in range(150)]
    texts += [generate_text(rng, 9), generate_text(rng, 10)]
    texts += [f"v w x y z {generate_text(rng, gap)} v w x y z" for gap in (39, 40)]
    records = [
        *({"doc_id": index, "text": text} for index, text in enumerate(texts)),
        *make_edge_case_records(),
    ]
    result_df = evaluate_quality(
        with_conflicting_columns(documents(spark, records)), labels(spark, [])
    )
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    assert Counter(collect_sorted(result_df, *columns)) == Counter(
        (row["doc_id"], *counted(row["text"])) for row in records
    )


def test_max_tolerated_errors_matches_exact_binomial_tail(spark):
    def exact_max_errors(n):
        terms = (
            Fraction(comb(n, k) * 19 ** (n - k), 20**n) for k in range(n // 20 + 1)
        )
        return max(
            (
                k
                for k, tail in enumerate(accumulate(terms))
                if tail <= Fraction(1, 10_000)
            ),
            default=None,
        )

    sizes = [0, 1, 179, 180, 500, 12_000]
    sizes_df = spark.createDataFrame([(n,) for n in sizes], "n long")
    assert collect_sorted(max_tolerated_errors(sizes_df, rate=0.05, level=1e-4)) == [
        (n, exact_max_errors(n)) for n in sizes
    ]


def test_cutoffs_respect_false_rejection_limit_per_stratum(spark):
    rng = random.Random(2)
    # In stratum bb, the symbol rule catches most bad texts but also 10% of the good ones, too many false rejections.
    case_counts = {
        ("aa", 1, str): 1_000,
        ("aa", 0, with_symbols): 100,
        ("aa", 0, str.upper): 100,
        ("bb", 1, str): 900,
        ("bb", 1, with_symbols): 100,
        ("bb", 0, with_symbols): 400,
        ("bb", 0, str.upper): 100,
        ("cc", 1, str): 20,
        ("cc", 0, str.upper): 20,
        (None, 1, str): 20,
        (None, 0, str.upper): 20,
    }
    samples = [case for case, count in case_counts.items() for _ in range(count)]
    docs = documents(
        spark,
        [
            dict(lang=lang, text=transform(generate_text(rng, 30)))
            for lang, _, transform in samples
        ],
    )
    holdout = labels(
        spark,
        [
            (index, quality)
            for index, (_, quality, _) in enumerate(samples)
            if index % 2
        ],
    )
    retained_counts = Counter(
        samples[doc_id]
        for (doc_id,) in collect_sorted(drop_low_quality(docs, holdout), "doc_id")
    )
    rejected = [("aa", 0, with_symbols), ("aa", 0, str.upper), ("bb", 0, str.upper)]
    assert retained_counts == {
        case: count for case, count in case_counts.items() if case not in rejected
    }


def test_small_or_unlabelled_stratum_does_not_inherit_cutoffs(spark):
    rng = random.Random(3)
    large_strata = ("l1", "l2", "l3", None)
    case_counts = {(lang, 1, str): 350 for lang in large_strata} | {
        (lang, 0, with_symbols): 50 for lang in large_strata
    }
    case_counts |= {
        ("small", 1, with_symbols): 25,
        ("unlabelled", None, with_symbols): 5,
    }
    samples = [case for case, count in case_counts.items() for _ in range(count)]
    docs = documents(
        spark,
        [
            dict(lang=lang, text=transform(generate_text(rng, 30)))
            for lang, _, transform in samples
        ],
    )
    holdout = labels(
        spark,
        [
            *((index, quality) for index, (_, quality, _) in enumerate(samples)),
            (0, 0),
            (None, 1),
        ],
    )
    rejected = collect_sorted(
        evaluate_quality(docs, holdout).filter("NOT kept"), "doc_id"
    )
    assert rejected == [
        (index,) for index, (_, quality, _) in enumerate(samples) if quality == 0
    ]
    assert evaluate_quality(documents(spark, []), holdout).collect() == []


def test_cutoff_sequence_tightens_one_rule_at_a_time_from_disabled_to_strictest():
    sequence = build_cutoff_sequence(RULES)
    assert (sequence[0], sequence[len(RULES)], sequence[-1]) == (
        (3, 3, 3, 2, 2),
        (2, 2, 2, 1, 1),
        (0,) * 5,
    )
    assert all(
        sorted(np.subtract(*pair)) == [0, 0, 0, 0, 1] for pair in pairwise(sequence)
    )


def test_selected_cutoffs_match_brute_force_search(spark):
    rules = (
        Rule("symbols", "n_symbols", "n_words", (0.1, 0.3)),
        Rule("capitals", "n_capitals", "n_words", (0.1, 0.3)),
    )
    rng = random.Random(6)
    sizes = [40, 130, 200, 300, 400, 900]
    sequence = [(2, 2), (1, 2), (1, 1), (0, 1), (0, 0)]
    # (stratum, label, cutoffs exceeded per rule). The bad texts in stratum 3 fail both rules, so the rules tie.
    samples = [
        (stratum, None, severities)
        for stratum in range(6)
        for severities in product(range(3), repeat=2)
    ]
    for stratum, size in enumerate(sizes):
        rule_weights = [[200, 1, 0], [10, 1, 1] if stratum > 3 else [200, 2, 0]]
        samples += [
            (
                stratum,
                1,
                tuple(rng.choices(range(3), weights)[0] for weights in rule_weights),
            )
            for _ in range(size)
        ]
        samples += [
            (stratum, 0, (2, 2) if stratum == 3 else tuple(rng.choices(range(3), k=2)))
            for _ in range(30)
        ]

    def get_failed_rules(severities, cutoffs):
        return [
            rule.name
            for rule, severity, cutoff in zip(rules, severities, cutoffs)
            if severity > cutoff
        ]

    def find_best_cutoffs(stratum):
        good, bad = (
            [
                severities
                for key, label, severities in samples
                if (key, label) == (stratum, target)
            ]
            for target in (1, 0)
        )

        def count_false_rejections(cutoffs):
            return sum(
                bool(get_failed_rules(severities, cutoffs)) for severities in good
            )

        def binomial_tail(cutoffs):
            return sum(
                Fraction(comb(len(good), k) * 19 ** (len(good) - k), 20 ** len(good))
                for k in range(count_false_rejections(cutoffs) + 1)
            )

        alpha = Fraction(1, 20 * len(sizes) * 2)
        candidates = [
            sequence[0],
            *takewhile(lambda cutoffs: binomial_tail(cutoffs) <= alpha, sequence[1:]),
        ]
        candidates += [
            cutoffs
            for cutoffs in product(range(3), repeat=2)
            if binomial_tail(cutoffs) <= alpha / 9
        ]
        return min(
            candidates,
            key=lambda cutoffs: (
                count_false_rejections(cutoffs)
                + sum(not get_failed_rules(severities, cutoffs) for severities in bad),
                -sum(cutoffs),
                cutoffs[::-1],
            ),
        )

    def make_text(symbols, capitals):
        return " ".join([*"abcdefghi", "j" + "#" * 2 * symbols + "K" * 2 * capitals])

    docs = documents(
        spark,
        [
            dict(lang=str(stratum), text=make_text(*severities))
            for stratum, _, severities in samples
        ],
    )
    result_df = evaluate_quality(
        docs, labels(spark, enumerate(label for _, label, _ in samples)), rules=rules
    )
    best_cutoffs = list(map(find_best_cutoffs, range(6)))
    assert collect_sorted(result_df, "doc_id", "failed_rules") == [
        (doc_id, get_failed_rules(severities, best_cutoffs[stratum]))
        for doc_id, (stratum, _, severities) in enumerate(samples)
    ]
    assert best_cutoffs[0] == (2, 2) and len(set(best_cutoffs)) >= 4


def test_document_statistics_match_python_reference(spark):
    def reference_statistics(text):
        data = (text or "").encode()
        words = data.split()
        lines = [line for line in data.split(b"\n") if line]
        class_counts = [
            len(re.findall(b"[%s]" % char_class, data))
            for char_class in b"a-z_A-Z_0-9_ \t_\n_.,;:_!?_#*$%&|<>".split(b"_")
        ]

        def per_word(count):
            return count / max(len(words), 1)

        def duplicate_ratio(items):
            return (len(items) - len(set(items))) / max(len(items), 1)

        ratios = [
            *(
                count / max(len(data), 1)
                for count in [*class_counts, len(data) - sum(class_counts)]
            ),
            *(
                per_word(sum(len(word) in lengths for word in words))
                for lengths in ([1], [2, 3])
            ),
            duplicate_ratio(words),
            per_word(max(Counter(words).values(), default=1) - 1),
            duplicate_ratio(list(zip(words, words[1:], words[2:]))),
            duplicate_ratio(lines),
        ]
        return [
            *np.sqrt(ratios),
            *np.log1p(
                [
                    len(words),
                    per_word(len(b"".join(words))),
                    len(words) / max(len(lines), 1),
                ]
            ),
        ]

    rng, tokens = random.Random(8), [
        "a ",
        "Bé ",
        "12.",
        "\n",
        "no!\t",
        "#🚀 ",
        "lengthy-words ",
    ]
    texts = [
        None,
        "",
        "\n",
        *("".join(rng.choices(tokens, k=size)) for size in range(60)),
    ]
    actual = collect_sorted(
        document_statistics(documents(spark, texts)), "doc_id", "statistics"
    )
    assert np.array([stats for _, stats in actual]) == pytest.approx(
        np.array(list(map(reference_statistics, texts)))
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(6, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=0).of(
        pa.chunked_array([pa.array(list(points))])
    )
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert np.einsum("ik,jk->ij", features, features) == pytest.approx(kernel, abs=0.03)


def test_isotonic_regression_pools_violators_by_weight():
    assert isotonic_regression([0, 3, 0, 1, 4], [2, 3, 1, 4, 4]).tolist() == [
        0,
        0.5,
        0.5,
        0.5,
        1,
    ]


def test_partitioned_fit_matches_closed_form_ridge_regression(spark, monkeypatch):
    monkeypatch.setattr("postingflow.llm.quality_classifier._ROWS_PER_PARTITION", 20)
    rng = random.Random(4)
    stats_df = document_statistics(
        documents(spark, [generate_text(rng, rng.randrange(50)) for _ in range(70)])
    )
    quality = np.array([rng.randrange(2) for _ in range(70)])
    model = fit(
        stats_df, labels(spark, enumerate(quality.tolist())), n_features=12, ridge=0.5
    )
    features = model.features.of(stats_df.orderBy("doc_id").toArrow()["statistics"])
    expected = np.linalg.solve(
        features.T @ features + 0.5 * np.eye(12),
        features.T @ (quality - quality.mean()),
    )
    assert model.weights == pytest.approx(expected)

    def leave_one_out_score(row):
        x_train = np.delete(features, row, axis=0)
        y_train = np.delete(quality - quality.mean(), row)
        return features[row] @ np.linalg.solve(
            x_train.T @ x_train + 0.5 * np.eye(12), x_train.T @ y_train
        )

    assert (256 * model.knots).tolist() == sorted(
        {round(256 * leave_one_out_score(row)) for row in range(70)}
    )


def test_scores_are_calibrated_on_held_out_texts_and_defined_for_edge_cases(spark):
    rng = random.Random(5)
    cases = [
        (str, 0.95),
        (str.upper, 0.5),
        (with_symbols, 0.05),
        (lambda text: f"{text[:30]}\n" * 9, 0.05),
    ]
    samples = [cases[index % 4] for index in range(2_000)]
    texts = [
        transform(generate_text(rng, rng.randint(20, 80))) for transform, _ in samples
    ]
    train_labels = [
        (index, int(rng.random() < p_good))
        for index, (_, p_good) in enumerate(samples[:1_600])
    ]
    docs = with_conflicting_columns(
        documents(spark, [*texts, *make_edge_case_records()])
    )
    scored_rows = collect_sorted(
        score_quality(
            docs, labels(spark, [*train_labels, (None, 1), (-1, None), (-7, 1)])
        ),
        "doc_id",
        "score",
    )
    assert len(scored_rows) == docs.count() and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    scores = dict(scored_rows)
    for offset, (_, p_good) in enumerate(cases):
        assert np.mean(
            [scores[index] for index in range(1_600 + offset, 2_000, 4)]
        ) == pytest.approx(p_good, abs=0.07)
    assert scores[-1] == scores[-2]


@pytest.mark.parametrize(
    "texts, known, expected",
    [([], [], []), (["a", None], [], [0.5, 0.5]), (["a", ""], [1], [1, 1])],
)
def test_classifier_handles_empty_or_minimal_training_data(
    spark, texts, known, expected
):
    scored_df = score_quality(
        documents(spark, texts), labels(spark, enumerate(known)), n_features=8
    )
    assert [score for (score,) in collect_sorted(scored_df, "score")] == expected
