"""Tests language identification on held-out data and the language model against the Chinese restaurant process."""

import math
import random
import re
import string
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from postingflow.llm import arrays, blocks, language_id
from postingflow.llm.language_model import Prior, score_likelihood
from postingflow.llm.table_counts import TableCountDistribution
from tests.llm.corpus import (
    documents,
    make_edge_case_records,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 40])
def test_codeword_hamming_distance_is_at_least_quarter_of_length(languages):
    codewords = language_id.generate_codewords(languages)
    distances = (codewords[:, None] != codewords).mean(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert len(codewords) == languages and distances.min() >= 0.25
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decode_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = language_id.generate_codewords(4)
    model = language_id.LanguageModel(
        list("abcd"), codewords, np.zeros((7, 0)), np.full((4, 7), 1 / 7)
    )
    for language, codeword in enumerate(codewords):
        assert (
            model.decode(3.0 * codeword * (1 - 2 * np.eye(7))).argmax(axis=1)
            == language
        ).all()

    flipped_bits = np.isin(
        np.arange(7), np.flatnonzero(codewords[0] != codewords[1])[:3]
    )
    margins = np.where(flipped_bits, -3.0, 3.0) * codewords[:1]
    weighted_model = language_id.LanguageModel(
        list("abcd"), codewords, np.zeros((7, 0)), np.tile(~flipped_bits / 4, (4, 1))
    )
    assert (
        model.decode(margins).argmax(),
        weighted_model.decode(margins).argmax(),
    ) == (1, 0)


@pytest.mark.parametrize("languages", [3, 9])
def test_predicts_language_of_held_out_texts(spark, languages):
    rng = random.Random(1)
    syllables = [
        ["".join(rng.sample(string.ascii_lowercase[:12], 2)) for _ in range(12)]
        for _ in range(languages)
    ]

    def sample_text(language):
        return " ".join(
            "".join(rng.choices(syllables[language], k=3))
            for _ in range(rng.randint(8, 30))
        )

    # Imbalanced classes: the first language has most of the rows.
    labels = [rng.choice([0, rng.randrange(languages)]) for _ in range(900)]
    docs_df = documents(
        spark,
        [dict(lang=f"l{language}", text=sample_text(language)) for language in labels],
    )
    predictions_df = language_id.fit(docs_df.filter("doc_id < 600")).predict(
        docs_df.filter("doc_id >= 600")
    )
    predictions = collect_sorted(predictions_df, "lang", "lang_pred", "ambiguous")
    assert (
        np.mean(
            [
                lang == lang_pred and not ambiguous
                for lang, lang_pred, ambiguous in predictions
            ]
        )
        >= 0.99
    )


def test_weights_margins_and_reliabilities_match_reference(spark):
    def hash_ngrams(text):
        normalized = re.sub(rb"[^a-z\x80-\xff]", b" ", f" {text}     ".encode().lower())
        starts = [
            start
            for start in range(len(normalized) - 1)
            if normalized[start : start + 2] != b"  "
        ]
        ngrams = (
            int.from_bytes(normalized[start : start + order], "little")
            for order in (2, 3, 5)
            for start in starts
        )
        return [ngram * 0xD6E8FEB86659FD93 % 2**64 >> 46 for ngram in ngrams]

    rng = random.Random(5)
    languages = ("aa", "bb", "cc")
    # Add mislabeled texts to each language so that no bit classifier is always correct.
    texts = {
        lang: [
            generate_text(rng, 12, true_lang).title() + "! 7"
            for true_lang in [lang] * 6 + ["bb", "cc"]
        ]
        for lang in languages
    }
    counts = [
        Counter(bucket for text in texts[lang] for bucket in hash_ngrams(text))
        for lang in languages
    ]
    codewords = language_id.generate_codewords(3)
    smoothing = 0.5 / np.mean([lang_counts.total() for lang_counts in counts])

    def compute_margins(text):
        def compute_weight(bucket, bits):
            frequencies = np.array(
                [lang_counts[bucket] / lang_counts.total() for lang_counts in counts]
            )
            return math.log(
                (frequencies[bits == 1].mean() + smoothing)
                / (frequencies[bits == -1].mean() + smoothing)
            )

        return [
            sum(compute_weight(bucket, bits) for bucket in hash_ngrams(text))
            / len(hash_ngrams(text)) ** 0.5
            for bits in codewords.T
        ]

    model = language_id.fit(
        documents(
            spark,
            [dict(lang=lang, text=text) for lang in languages for text in texts[lang]],
        )
    )
    for lang, codeword, reliability in zip(languages, codewords, model.reliability):
        expected = np.array([compute_margins(text) for text in texts[lang]])
        assert model.margins(pa.chunked_array([texts[lang]])) == pytest.approx(
            expected, abs=1e-4
        )
        accuracy = (np.sign(expected) == codeword).mean(axis=0)
        assert reliability == pytest.approx(accuracy / accuracy.sum())


def test_fit_raises_instead_of_dropping_languages_over_limit(spark):
    docs_df = documents(
        spark, [dict(lang=lang, text=lang * 9) for lang in ("aa", "bb", "cc")]
    )
    assert language_id.fit(docs_df, most_languages=3).languages == ["aa", "bb", "cc"]
    with pytest.raises(ValueError, match="more than 2 values"):
        language_id.fit(docs_df, most_languages=2)


def test_language_id_handles_edge_case_rows(spark):
    rng = random.Random(2)
    records = [dict(lang="bb", text=generate_text(rng, 500, "bb"))]
    records += [dict(lang=None, text=text) for text in ("1 + 1 🚀", "語")]
    docs_df = with_conflicting_columns(
        documents(spark, records + make_edge_case_records())
    )
    predictions = collect_sorted(
        language_id.fit(docs_df).predict(docs_df),
        "doc_id",
        "lang_pred",
        "ambiguous",
        "score",
    )
    predictions_by_id = {doc_id: tuple(rest) for doc_id, *rest in predictions}
    assert len(predictions) == docs_df.count() and all(
        0 <= score <= 1 for *_, score in predictions
    )
    assert {predictions_by_id[doc_id] for doc_id in (1, -1, -2, -3)} == {
        ("und", True, 0)
    }
    assert [predictions_by_id[doc_id][:2] for doc_id in (0, -5, None)] == [
        ("bb", False),
        ("aa", False),
        ("aa", False),
    ]
    assert predictions_by_id[2] == ("aa", True, 0.5)


@pytest.mark.parametrize("taught, expected", [([], "und"), (["one language"], "aa")])
def test_language_id_handles_empty_or_single_language_training_set(
    spark, taught, expected
):
    model = language_id.fit(documents(spark, taught))
    assert collect_sorted(
        model.predict(documents(spark, ["anything"])), "lang_pred"
    ) == [(expected,)]
    assert model.predict(documents(spark, [])).count() == 0


@pytest.mark.parametrize("discount", [0.6, 0.9])
@pytest.mark.parametrize("customers", [1, 2, 9, 33, 400, 1_025, 5_000])
@pytest.mark.parametrize("weight_per_customer", [1e-4, 0.05, 0.4, 3, 2_000])
def test_table_count_samples_follow_chinese_restaurant_process(
    customers, weight_per_customer, discount
):
    tables = np.arange(customers + 1)
    weight = weight_per_customer * customers
    num_samples = 100_000
    log_weights = np.where(tables == 1, 0, -np.inf)
    for num_seated in range(1, customers):
        log_existing_table = log_weights[: num_seated + 2] + np.log(
            np.abs(num_seated - discount * tables[: num_seated + 2]) + 1e-300
        )
        log_weights[1 : num_seated + 2] = np.logaddexp(
            log_existing_table[1:], log_weights[: num_seated + 1] + math.log(weight)
        )
    probabilities = np.exp(log_weights - np.logaddexp.reduce(log_weights))

    keys = arrays.mix64(np.arange(num_samples, dtype=np.uint64))
    samples = TableCountDistribution(discount).draw(
        np.full(num_samples, customers), np.full(num_samples, float(weight)), keys
    )
    assert np.bincount(
        samples, minlength=customers + 1
    ).cumsum() / num_samples == pytest.approx(probabilities.cumsum(), abs=0.005)


@pytest.mark.parametrize("discount", [0.01, 0.6, 0.99])
def test_table_count_samples_are_in_range_at_any_scale_and_independent_of_batch(
    discount,
):
    rng = np.random.default_rng(0)
    distribution = TableCountDistribution(discount)
    customers = (10 ** rng.uniform(0, 13, 5_000)).astype(np.int64)
    weights = customers * 10 ** rng.uniform(-13, 6, 5_000)
    keys = rng.integers(2**64, size=5_000, dtype=np.uint64)
    samples = distribution.draw(customers, weights, keys)
    assert ((samples >= 1) & (samples <= customers)).all()
    assert np.array_equal(
        distribution.draw(customers[::7], weights[::7], keys[::7]), samples[::7]
    )


def test_counts_and_base_scores_match_reference(spark, monkeypatch):
    monkeypatch.setattr(blocks, "SHARD_ENTRIES", 3_000)
    rng = random.Random(3)
    records = [
        *(
            dict(doc_id=index, text=generate_text(rng, index).title())
            for index in range(60)
        ),
        *make_edge_case_records(),
    ]
    tokenized_docs = [
        [*split_words(record["text"], lower=True), None] for record in records
    ]
    counts = Counter(
        token
        for record, tokens in zip(records, tokenized_docs)
        if (record["doc_id"] or 0) % 3
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            record["doc_id"],
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens),
        )
        for record, tokens in zip(records, tokenized_docs)
    ]
    docs_df = with_conflicting_columns(documents(spark, records))
    is_training = col("doc_id") % 3 != 0
    scored_df = score_likelihood(
        docs_df, is_training, burn_in=0, samples=1, block_bytes=4_000
    )
    assert_same_rows(
        collect_sorted(
            scored_df, "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
        ),
        expected,
    )

    single_block_df = score_likelihood(
        documents(spark, records[::-1], partitions=1), is_training, burn_in=0, samples=1
    )
    assert_same_rows(
        collect_sorted(single_block_df, "doc_id", "score"),
        collect_sorted(scored_df, "doc_id", "score"),
    )


def test_unseen_bigrams_back_off_to_shared_parent_and_word_order_is_learned(spark):
    rng = random.Random(4)
    train_texts = [
        " ".join(rng.choices(["a b c", "b d", "a"], [8, 3, 1], k=6)) for _ in range(80)
    ]
    # "?" is out of vocabulary, so the next word uses only the parent distribution. No training text starts with c or d.
    probes = [
        "",
        "?",
        "? ?",
        *(f"{prefix}{word} ?" for prefix in ("", "? ") for word in "abcd"),
        "a b c",
        "c b a",
    ]
    docs_df = documents(spark, [*probes, *train_texts]).withColumn("probe", col("text"))
    is_training = col("doc_id") >= len(probes)
    scored_df = score_likelihood(
        docs_df, is_training, Prior(0.7, 2), Prior(0.5, 1), samples=1, block_bytes=2_000
    )
    prob_by_text = {
        text: 10**score for text, score in collect_sorted(scored_df, "probe", "score")
    }

    oov_prob = prob_by_text["? ?"] / prob_by_text["?"]
    lifts = {
        word: prob_by_text[f"{word} ?"] / prob_by_text[f"? {word} ?"] for word in "abcd"
    }
    assert lifts["c"] == pytest.approx(1 / oov_prob) and lifts["d"] == pytest.approx(
        1 / oov_prob
    )
    assert lifts["a"] > lifts["b"] > 1 / oov_prob
    assert prob_by_text["a b c"] > 100 * prob_by_text["c b a"]


def test_scores_match_closed_form_for_corpus_without_repeats(spark):
    docs_df = documents(spark, ["a b", "b x"])
    scored_df = score_likelihood(
        docs_df, col("doc_id") == 0, Prior(0.8, 2), Prior(0.5, 1), burn_in=0, samples=2
    )
    oov_prob = (1 + 0.5 * 3) / 4 / (1 + 3)
    in_vocab_prob = 0.5 / (1 + 3) + oov_prob
    backoff = (2 + 0.8) / (2 + 1)
    assert 3 * in_vocab_prob + oov_prob == 1
    expected = [
        (0.2 / 3 + backoff * in_vocab_prob) ** 3,
        backoff * in_vocab_prob * backoff * oov_prob * in_vocab_prob,
    ]
    assert [
        score for _, score in collect_sorted(scored_df, "doc_id", "score")
    ] == pytest.approx(np.log10(expected))


def test_scores_approach_posterior_mean_for_corpus_with_repeats(spark):
    context_prior = Prior(0.5, 4)
    parent_prior = Prior(0.5, 4)
    # In "a a a a a", the bigram (a, a) has four customers (occurrences); (end, a) and (a, end) have one each.

    def stirling(customers, tables):
        if not 0 < tables <= customers:
            return customers == tables
        return stirling(customers - 1, tables - 1) + (
            customers - 1 - 0.5 * tables
        ) * stirling(customers - 1, tables)

    def rising_factorial(step, count):
        return math.prod(4 + step * index for index in range(count))

    posterior_weights, probabilities = [], []
    for tables, parent_tables in product(range(1, 5), range(1, 6)):
        context_weight = rising_factorial(0.5, tables + 1) * stirling(4, tables)
        parent_weight = (
            rising_factorial(0.5, parent_tables + 1)
            / rising_factorial(1, tables + 2)
            * stirling(tables + 1, parent_tables)
        )
        posterior_weights.append(context_weight * parent_weight / 3**parent_tables)
        base_mass = parent_prior.new_table_weight(parent_tables + 1) / 3
        word_prob, end_prob = (
            (discounted_count + base_mass) / (6 + tables)
            for discounted_count in (tables + 1 - 0.5 * parent_tables, 0.5)
        )
        backoff_mass = context_prior.new_table_weight(tables + 1)
        probabilities.append(
            [
                (0.5 + 4.5 * word_prob) / 5,
                (4 - 0.5 * tables + backoff_mass * word_prob) / 9,
                (0.5 + backoff_mass * end_prob) / 9,
            ]
        )
    expected = np.log10(
        np.average(probabilities, axis=0, weights=posterior_weights)
    ).sum()

    docs_df = documents(spark, ["a a a a a", "a a"], partitions=1)
    scored_df = score_likelihood(
        docs_df, col("doc_id") == 0, context_prior, parent_prior, burn_in=1, samples=10
    )
    assert dict(collect_sorted(scored_df, "doc_id", "score"))[1] == pytest.approx(
        expected, abs=0.02
    )


@pytest.mark.parametrize("texts", [[], ["a b", None]])
def test_empty_training_set_produces_zero_scores(spark, texts):
    scored_df = score_likelihood(
        documents(spark, texts), lit(False), burn_in=0, samples=1
    )
    assert collect_sorted(
        scored_df, "n_known", "train_tokens", "base_score", "score"
    ) == [(0, 0, 0, 0)] * len(texts)
