"""Test the Jaccard join against brute-force pairwise comparison, and fingerprints against exact similarity."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from postingflow.llm import blocks, jaccard_join
from postingflow.llm.fingerprints import fingerprint, estimate_similarity, signatures
from postingflow.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    compute_signatures,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_records,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    count_size_estimate_digits,
    collect_sorted,
    force_broadcast_failure,
)


def reference_shingles_and_pairs(
    records, width, percent
) -> tuple[list[set], list[tuple[int, int]]]:
    tokenized = [split_words(record["text"], lower=True) for record in records]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in tokenized
    ]
    return shingle_sets, [
        (left, right)
        for left, right in combinations(range(len(records)), 2)
        if shingle_sets[left]
        and 100 * len(shingle_sets[left] & shingle_sets[right])
        >= percent * len(shingle_sets[left] | shingle_sets[right])
    ]


def brute_force_groups(records, width=5, percent=75) -> Counter:
    shingle_sets, edges = reference_shingles_and_pairs(records, width, percent)
    components = list(range(len(records)))
    for left, right in edges:
        old_label, new_label = components[right], components[left]
        components = [
            new_label if label == old_label else label for label in components
        ]
    ids = [
        (label, record["doc_id"])
        for label, record in zip(components, records)
        if record["doc_id"] is not None
    ]
    min_doc_ids = dict(sorted(ids, reverse=True))
    return Counter(
        (record["doc_id"], len(shingles), min_doc_ids.get(label))
        for record, shingles, label in zip(records, shingle_sets, components)
    )


@settings(deadline=None, max_examples=400)
@given(
    st.integers(1, 12) | st.integers(1, 300),
    st.sampled_from([30, 75, 90, 100]),
    st.integers(0, 2**32),
    st.data(),
)
def test_sets_at_threshold_always_share_a_signature(overlap, percent, seed, data):
    config = SimilarityConfig(percent=percent)
    rng = np.random.default_rng(seed)
    n_differences = overlap * (100 - percent) // percent
    n_left_only = data.draw(st.integers(0, n_differences))
    assume(
        config.links(
            overlap, overlap + n_left_only, overlap + n_differences - n_left_only
        )
    )
    hashes = rng.integers(2**64, size=overlap + n_differences, dtype=np.uint64)
    frequency = np.append(
        rng.integers(1, 4, overlap), rng.integers(seed % 2, 4, n_differences)
    ).astype(np.uint8)

    def get_signatures(exclusive_indices):
        members = np.array([*range(overlap), *exclusive_indices])
        shared = members[frequency[members] > 0]
        shared = shared[np.argsort(hashes[shared])]
        return set(
            compute_signatures(hashes[shared], frequency[shared], len(members), config)
        )

    assert get_signatures(range(overlap, overlap + n_left_only)) & get_signatures(
        range(overlap + n_left_only, overlap + n_differences)
    )


def test_shared_boilerplate_alone_produces_no_common_signature():
    rng = np.random.default_rng(0)
    boilerplate = rng.integers(2**64, size=60, dtype=np.uint64)
    signature_counts = Counter()
    for _ in range(200):
        hashes = np.sort(
            np.append(boilerplate, rng.integers(2**64, size=90, dtype=np.uint64))
        )
        frequency = np.where(np.isin(hashes, boilerplate), 30, 4).astype(np.uint8)
        signature_counts.update(
            compute_signatures(hashes, frequency, 150, SimilarityConfig())
        )
    assert max(signature_counts.values()) == 1


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(blocks, "SHARD_ENTRIES", 10_000)
    rng = random.Random(4)
    words = generate_text(rng, 400).split()
    boilerplate = generate_text(rng, 80)
    texts = [" ".join(words[start : start + 74]) for start in range(0, 320, 10)]
    for n_extra_words in (19, 20, 21) * 4:
        base = generate_text(rng, 64)
        texts += [base, f"{base.upper()} {generate_text(rng, n_extra_words)}"]
    for _ in range(30):
        body = generate_text(rng, rng.randint(6, 14))
        texts += [
            f"{boilerplate} {body} {generate_text(rng, rng.randint(0, 9))}"
            for _ in range(2)
        ]
    texts += [generate_text(rng, 30)] * 60 + [
        "a b",
        "A\nB",
        "a b c",
        "a b c d e",
        "a b c d e f",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    records = [
        *({"doc_id": index, "text": text} for index, text in enumerate(texts)),
        *make_edge_case_records(),
    ]
    records.append({"doc_id": None, "text": texts[0]})
    groups_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, records)),
        SimilarityConfig(),
        400,
        20_000,
    )
    assert Counter(collect_sorted(groups_df)) == brute_force_groups(records)


def test_tiled_comparison_finds_pairs_missed_by_hub_comparison(spark):
    rng = random.Random(5)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(6, 9)))
        for _ in range(300)
    ]
    records = [{"doc_id": index, "text": text} for index, text in enumerate(texts)]
    actual = collect_sorted(
        near_duplicate_groups(
            documents(spark, records), SimilarityConfig(1, 70), tile_shingles=30
        )
    )
    assert Counter(actual) == brute_force_groups(records, 1, 70)
    assert 50 < len({component for *_, component in actual}) < 280


def test_long_near_duplicate_chain_is_grouped_without_inflating_plan_size_estimates(
    spark,
):
    words = generate_text(random.Random(10), 2_100).split()
    records = [
        {"doc_id": index, "text": " ".join(words[10 * index :][:100])}
        for index in range(200)
    ]
    groups_df = near_duplicate_groups(documents(spark, records))
    assert Counter(collect_sorted(groups_df)) == brute_force_groups(records)
    assert count_size_estimate_digits(groups_df) < 500


def test_grouping_link_counts_and_deduplication_do_not_broadcast(spark):
    rng = random.Random(11)
    texts = [
        " ".join(rng.sample("abcdefghijklmno", rng.randint(6, 9))) for _ in range(100)
    ]
    records = [{"doc_id": index, "text": text} for index, text in enumerate(texts)]
    docs = documents(spark, records)
    expected = brute_force_groups(records, 1, 70)
    degrees = Counter(
        node
        for edge in reference_shingles_and_pairs(records, 1, 70)[1]
        for node in edge
    )
    with force_broadcast_failure(spark):
        actual = collect_sorted(
            near_duplicate_groups(docs, SimilarityConfig(1, 70), count_links=True)
        )
        retained_ids = collect_sorted(
            drop_near_duplicates(docs, SimilarityConfig(1, 70)), "doc_id"
        )
    assert actual == sorted(
        (doc_id, size, group, degrees[doc_id]) for doc_id, size, group in expected
    )
    assert retained_ids == sorted({(group,) for *_, group in expected})


def test_documents_sharing_a_template_are_compared_in_one_tile_grid(spark, monkeypatch):
    rng = random.Random(9)
    tile_dfs = []
    original_tiles = jaccard_join._tiles
    template = generate_text(rng, 300).split()
    texts = [
        " ".join(
            f"slot{rng.randrange(40)}" if i % 25 == 12 else word
            for i, word in enumerate(template)
        )
        for _ in range(400)
    ]

    def spy_tiles(*args):
        tile_dfs.append(original_tiles(*args))
        return tile_dfs[-1]

    monkeypatch.setattr(jaccard_join, "_tiles", spy_tiles)
    records = [{"doc_id": index, "text": text} for index, text in enumerate(texts)]
    actual = collect_sorted(near_duplicate_groups(documents(spark, records)))
    assert Counter(actual) == brute_force_groups(records)
    assert 300 < len({component for *_, component in actual}) < 400
    assert tile_dfs[0].count() <= 2 * len(texts)


def test_link_counts_match_brute_force(spark):
    rng = random.Random(8)
    texts = [
        " ".join(rng.sample("abcdefghijkl", rng.randint(7, 10))) for _ in range(80)
    ]
    template = [f"w{index}" for index in range(30)]
    texts += [
        " ".join([*rng.sample(template, rng.randint(23, 30)), f"own{index}"])
        for index in range(60)
    ]
    texts += rng.choices(texts, k=40) + ["", ""]
    records = [
        *({"doc_id": index, "text": text} for index, text in enumerate(texts)),
        *make_edge_case_records() * 2,
    ]
    degrees = Counter(
        node
        for edge in reference_shingles_and_pairs(records, 1, 70)[1]
        for node in edge
    )
    groups_df = near_duplicate_groups(
        documents(spark, records),
        SimilarityConfig(1, 70),
        tile_shingles=200,
        count_links=True,
    )
    expected = Counter(
        (record["doc_id"], degrees[index]) for index, record in enumerate(records)
    )
    assert Counter(collect_sorted(groups_df, "doc_id", "n_links")) == expected


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = generate_text(random.Random(6), 60)
    duplicates = [
        dict(doc_id=None, text=text),
        dict(doc_id=3, text=f"{text} more"),
        *[dict(doc_id=2, text=text)] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, [*duplicates, dict(doc_id=2, text="other"), None, ""])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert set(actual := collect_sorted(deduped_df, "doc_id", "text")) == {
        (2, text),
        (2, "other"),
        (5, None),
        (6, ""),
    }
    assert len(actual) == 4


def test_sample_collision_rate_approximates_weighted_jaccard():
    rng = random.Random(7)
    long_text = generate_text(rng, 3_000)
    pairs = [
        ("a a a b", "a b b b"),
        ("a " * 90, "a " * 100),
        ("a", "b"),
        ("x yy", "YY\nx"),
        (long_text, long_text[:9_000]),
    ]
    for pair in pairs:
        left, right = (Counter(split_words(text, lower=True)) for text in pair)
        intersection, union = (
            sum(len(word) * count for word, count in bag.items())
            for bag in (left & right, left | right)
        )
        left_signature, right_signature = signatures(
            pa.array(pair), samples=3_000, seed=0
        )
        assert (left_signature == right_signature).mean() == pytest.approx(
            intersection / union, abs=0.03
        )


def test_fingerprint_depends_only_on_document_text(spark):
    fingerprints_df = fingerprint(
        with_conflicting_columns(documents(spark, make_edge_case_records()))
    )
    row_signatures = [
        signatures(pa.array([record["text"]], pa.string()), 128, 0)[0]
        for record in make_edge_case_records()
    ]
    expected = [
        (record["doc_id"], signature.astype(">u4").tobytes().hex())
        for record, signature in zip(make_edge_case_records(), row_signatures)
    ]
    assert Counter(collect_sorted(fingerprints_df, "doc_id", "fingerprint")) == Counter(
        expected
    )
    assert [text for _, text in expected[:3]] == ["0" * 1024] * 3
    assert fingerprint(documents(spark, [])).count() == 0


def test_estimate_similarity_compares_whole_samples(spark):
    fingerprints_df = spark.createDataFrame(
        [("a" * 32, "a" * 15 + "b" + "a" * 16)], "one string, other string"
    )
    assert collect_sorted(
        fingerprints_df.select(
            estimate_similarity("one", "other"), estimate_similarity("one", "one")
        )
    ) == [(0.75, 1.0)]
