"""Test byte-level and word-level substring deduplication against brute-force window counts."""

import random
import tracemalloc
from collections import Counter
from contextlib import closing
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postingflow.llm import blocks, induced_sort, suffix_dedup
from postingflow.llm.induced_sort import SpillQueue, Workspace, build_suffix_array
from postingflow.llm.substring_dedup import merged_estimates, remove_repeated_windows
from postingflow.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    documents,
    make_edge_case_records,
    generate_overlapping_texts,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows, collect_sorted

SMALL_INTS = st.integers(1, 4)


def compute_repeat_masks(sequences, width) -> list[list[bool]]:
    windows = [
        [tuple(seq[start : start + width]) for start in range(len(seq) - width + 1)]
        for seq in sequences
    ]
    counts = Counter(window for seq_windows in windows for window in seq_windows)
    masks = [[False] * len(seq) for seq in sequences]
    for mask, seq_windows in zip(masks, windows):
        for start in (
            start for start, window in enumerate(seq_windows) if counts[window] > 1
        ):
            mask[start : start + width] = [True] * width
    return masks


def assert_suffixes_sorted(symbols, depth, workspace):
    text = bytes([*symbols, 0])
    suffix_array, lcp = build_suffix_array(
        np.frombuffer(text, np.uint8).astype(np.uint16), depth, workspace
    )
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    prefixes = [text[start : start + depth] for start in expected]
    assert suffix_array.tolist() == expected
    assert lcp.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(st.lists(SMALL_INTS, min_size=1, max_size=30), SMALL_INTS),
        min_size=1,
        max_size=5,
    ),
    st.sampled_from([1, 6, 200]),
    st.sampled_from([16, 2_000, 1 << 22]),
)
def test_induced_sort_builds_suffix_and_lcp_arrays(
    tmp_path_factory, runs, depth, budget
):
    symbols = [symbol for pattern, repeats in runs for symbol in pattern * repeats]
    assert_suffixes_sorted(
        symbols, depth, Workspace(str(tmp_path_factory.getbasetemp()), budget)
    )


@pytest.mark.parametrize("budget", [1_000, 1 << 22])
def test_induced_sort_handles_deep_recursion(tmp_path, budget):
    previous, fibonacci = [1], [1, 2]
    while len(fibonacci) < 2_000:
        previous, fibonacci = fibonacci, fibonacci + previous
    noise = random.Random(1).choices(range(1, 4), k=2_000)
    for symbols in (fibonacci, [2, 1] * 300, noise + noise[500:1_500]):
        assert_suffixes_sorted(symbols, 200, Workspace(str(tmp_path), budget))


@pytest.mark.parametrize("budget", [200, 1 << 22])
def test_induced_sort_handles_monotonic_runs_longer_than_context(tmp_path, budget):
    ascending = list(range(1, 256))
    for symbols in (
        ascending + ascending[::-1] + ascending,
        [255] * 90 + [1] * 90 + [255],
        [1],
        [3, 2, 1],
    ):
        assert_suffixes_sorted(symbols, 200, Workspace(str(tmp_path), budget))


def test_induce_scans_use_cached_symbols_and_look_up_mostly_lms_positions(monkeypatch):
    induce = induced_sort._RecursionLevel.induce
    contexts_at = induced_sort._RecursionLevel.contexts_at
    lookup_counts = Counter()

    def spy_contexts_at(level, positions):
        lookup_counts[level.size] += len(positions)
        return contexts_at(level, positions)

    def induce_without_text(level, lms_positions, with_prefixes):
        with monkeypatch.context() as patch:
            patch.setattr(level, "symbols", level.symbols[:0])
            patch.setattr(level, "small", None)
            return induce(level, lms_positions, with_prefixes)

    monkeypatch.setattr(induced_sort._RecursionLevel, "contexts_at", spy_contexts_at)
    monkeypatch.setattr(induced_sort._RecursionLevel, "induce", induce_without_text)
    text = generate_text(random.Random(3), 1_500).encode() + b"\0"
    assert_suffixes_sorted(text[:-1], 200, Workspace())
    lms_count = sum(
        text[i - 1 :] > text[i:] < text[i + 1 :] for i in range(1, len(text) - 1)
    )
    assert 2 * lms_count < lookup_counts[len(text)] < 2.5 * lms_count


def test_external_sort_peak_memory_is_below_output_size(tmp_path):
    text = np.append(
        np.tile(np.random.default_rng(0).integers(1, 9, 300_000), 2), 0
    ).astype(np.uint16)
    in_memory = build_suffix_array(text, 20)
    tracemalloc.start()
    on_disk = build_suffix_array(text, 20, Workspace(str(tmp_path), budget=1 << 16))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert all(np.array_equal(*pair) for pair in zip(on_disk, in_memory))
    assert peak < sum(array.nbytes for array in in_memory)
    assert not list(tmp_path.iterdir())


def test_raises_when_spill_is_required_without_spill_directory():
    with pytest.raises(MemoryError, match="must spill"):
        assert_suffixes_sorted([1, 2] * 100, 20, Workspace(most_unspilled=100))


def test_spill_queue_preserves_priority_and_fifo_order_across_spills(tmp_path):
    with closing(SpillQueue(Workspace(str(tmp_path), budget=2))) as queue:
        for priority, entry in [(5, 1), (2, 2), (5, 3), (2, 4), (5, 5)]:
            queue.push(priority, np.array([entry]))
        popped = [queue.pop(2) for _ in range(3)]
        assert [(priority, entries.tolist()) for priority, entries in popped] == [
            (2, [2, 4]),
            (5, [1, 3]),
            (5, [5]),
        ]
        assert not queue


@pytest.mark.parametrize("crowded_bytes", [32 << 20, 1_500])
def test_repeated_bytes_are_found_across_shards_and_blocks(
    spark, tmp_path, monkeypatch, crowded_bytes
):
    monkeypatch.setattr(blocks, "SHARD_ENTRIES", 2_000)
    rng = random.Random(2)
    at_threshold, too_short, to_split = (
        generate_text(rng, 80)[:length] for length in (200, 199, 300)
    )
    texts = generate_overlapping_texts(rng, 40, [15, 25, 60])
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{too_short}>",
        f"[{too_short}]",
        to_split,
        to_split[:150],
        to_split[150:],
    ]
    texts += ["q" * 200, "z" * 201, "ab" * 2_500, "é" + "ü" * 101, None]
    docs = documents(spark, texts)
    deduped_df = remove_repeated_bytes(
        docs,
        200,
        8_000,
        crowded_bytes,
        Workspace(str(tmp_path), 6_000),
        block_bytes=6_000,
    )

    encoded = [(text or "").encode() for text in texts]
    for row, data, mask in zip(
        rows(deduped_df.orderBy("doc_id")),
        encoded,
        compute_repeat_masks(encoded, 200),
        strict=True,
    ):
        expected_spans = (
            np.flatnonzero(np.diff([False, *mask, False])).reshape(-1, 2).tolist()
        )
        assert row["kept"] == bytes(
            byte for byte, removed in zip(data, mask) if not removed
        )
        assert (
            row["n_bytes"],
            [[span["start"], span["end"]] for span in row["spans"]],
        ) == (len(data), expected_spans)


def test_skewed_group_from_shared_phrase_is_split_and_deduplicated(spark, monkeypatch):
    rng = random.Random(4)
    group_sizes = []
    original_uncrowded = suffix_dedup._uncrowded
    phrase = generate_text(rng, 80)[:196]
    texts = [
        "".join([*rng.choices("abcd", k=30), phrase, *rng.choices("abcd", k=30)])
        for _ in range(150)
    ]

    def spy_uncrowded(*args):
        segments, distinct, total = original_uncrowded(*args)
        group_sizes.extend(
            size
            for _, size in distinct.selectExpr("leader", "length(data) AS n")
            .groupBy("leader")
            .sum("n")
            .collect()
        )
        return segments, distinct, total

    monkeypatch.setattr(suffix_dedup, "_uncrowded", spy_uncrowded)
    deduped_df = remove_repeated_bytes(
        documents(spark, texts), shard_bytes=50_000, crowded_bytes=2_000
    )
    expected = [
        bytes(byte for byte, removed in zip(text.encode(), mask) if not removed)
        for text, mask in zip(
            texts, compute_repeat_masks([text.encode() for text in texts], 200)
        )
    ]
    assert collect_sorted(deduped_df, "doc_id", "kept") == list(enumerate(expected))
    assert max(group_sizes) <= 2_000


def test_remove_repeated_bytes_handles_edge_cases(spark):
    deduped_df = remove_repeated_bytes(
        with_conflicting_columns(documents(spark, make_edge_case_records()))
    )
    expected = [(record["text"] or "").encode() for record in make_edge_case_records()]
    expected[5:8] = [b""] * 3
    assert Counter(collect_sorted(deduped_df, "doc_id", "kept")) == Counter(
        zip((record["doc_id"] for record in make_edge_case_records()), expected)
    )
    assert remove_repeated_bytes(documents(spark, [])).count() == 0


def test_count_min_sketch_never_underestimates_and_rarely_overestimates():
    keys = np.random.default_rng(0).permutation(1 << 16).astype(np.uint32)[:20_000]
    sketches = {
        "key": np.concatenate([keys, keys[:1_000]]),
        "count": np.ones(21_000, np.uint8),
    }
    estimates = merged_estimates(sketches, depth=3, counters_per_window=6)["estimate"]
    assert (estimates[:1_000] == 2).all() and (estimates[20_000:] == 2).all()
    assert (estimates[1_000:20_000] == 2).mean() < 0.01


@pytest.mark.parametrize("counters_per_window", [6, 0.01])
def test_remove_repeated_windows_is_independent_of_sketch_size(
    spark, monkeypatch, counters_per_window
):
    monkeypatch.setattr(blocks, "SHARD_ENTRIES", 3_000)
    rng = random.Random(3)
    at_threshold, too_short, to_split = (
        generate_text(rng, length).split() for length in (35, 34, 40)
    )
    texts = generate_overlapping_texts(rng, 40, [20, 35, 50])
    texts += [
        " ".join(at_threshold),
        "\n".join(at_threshold),
        " ".join(at_threshold).upper(),
        *[" ".join(too_short)] * 2,
    ]
    texts += [
        " ".join(part)
        for part in (to_split, to_split[:20], to_split[20:], ["la"] * 35, ["li"] * 36)
    ]
    records = [
        *({"doc_id": index, "text": text} for index, text in enumerate(texts)),
        *make_edge_case_records(),
    ]
    docs = with_conflicting_columns(documents(spark, records))
    deduped_df = remove_repeated_windows(
        docs, counters_per_window=counters_per_window, block_bytes=5_000
    )

    tokenized = [split_words(record["text"]) for record in records]
    expected = Counter(
        (
            record["doc_id"],
            len(words),
            sum(mask),
            *(word for word, removed in zip(words, mask) if not removed),
        )
        for record, words, mask in zip(
            records, tokenized, compute_repeat_masks(tokenized, 35)
        )
    )
    actual = collect_sorted(deduped_df, "doc_id", "n_words", "n_removed", "text")
    assert (
        Counter((*counts, *split_words(text)) for *counts, text in actual) == expected
    )


def test_remove_repeated_windows_preserves_remaining_whitespace(spark):
    texts = [" one\ttwo a b\n\nthree \n", "a  b four", "five a b ", "six\n\nseven"]
    deduped_df = remove_repeated_windows(documents(spark, texts), window=2)
    assert [text for _, text in collect_sorted(deduped_df, "doc_id", "text")] == [
        " one\ttwo three \n",
        "four",
        "five ",
        texts[3],
    ]
    assert remove_repeated_windows(documents(spark, [])).count() == 0
