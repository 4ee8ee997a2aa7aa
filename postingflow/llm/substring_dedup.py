"""Remove duplicate word sequences from a corpus, using a count-min sketch as a prefilter.

1. Each block of documents builds a sketch of its windows, and the sketches are summed. The merged
   sketch is sharded by hash range, so it scales with the corpus and never has to fit on one machine.
2. A count-min sketch never underestimates, so every duplicate window has an estimated count of at
   least two. Only these candidates are grouped, by a 128-bit fingerprint of their words.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingflow.llm import arrays
from postingflow.llm.arrays import Words
from postingflow.llm.blocks import (
    BLOCK_BYTES,
    Block,
    Entries,
    exchange,
    find_duplicates,
    is_duplicate,
    map_blocks,
    pack_blocks,
)
from postingflow.llm.tasks import (
    ROW_ID,
    Columns,
    schema_with_row_struct,
    unpack_rows,
    pack_text_rows,
)

_RESULT_SCHEMA = "text string, n_words long, n_removed long"
_BYTES_PER_WORD = 6


def _window_keys(words: Words, window: int, seed: int = 0) -> np.ndarray:
    return arrays.window_hashes(words.hashes(seed), window)[
        arrays.window_starts(words.bounds, window)
    ]


def _block_sketch(block: Block, window: int) -> Entries:
    """Build the block's sparse sketch: its distinct window hashes and their counts, capped at 2."""
    keys = np.sort(_window_keys(Words.of(block["rows"]["text"]), window))
    bounds = arrays.run_bounds(keys)
    return {"key": keys[bounds[:-1]], "count": np.minimum(np.diff(bounds), 2)}


def merged_estimates(
    sketches: Entries, depth: int, counters_per_window: float
) -> Entries:
    """Merge sparse sketches into `depth` rows of counters and return each entry's count-min estimate, capped at 2."""
    key_hashes = arrays.mix64(sketches["key"].astype(np.uint64))
    width = np.uint64(len(key_hashes) * counters_per_window + 1)
    estimates = np.full(len(key_hashes), 2, np.uint32)
    for row in range(depth):
        buckets = ((arrays.combine_hashes(key_hashes, row) >> 32) * width >> 32).view(
            np.int64
        )
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, sketches["count"].astype(np.uint32))
        np.minimum(estimates, counters[buckets], out=estimates)
    return {"estimate": estimates}


def _find_candidate_windows(
    block: Block, words: Words, window: int
) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Return the start word indices and fingerprints of windows with an estimated count above 1."""
    keys = _window_keys(words, window)
    is_candidate = (block["estimate"] > 1)[arrays.group(keys)[1]]
    fingerprints = keys[is_candidate], _window_keys(words, window, seed=1)[is_candidate]
    return arrays.window_starts(words.bounds, window)[is_candidate], fingerprints


def _remove_block_repeats(block: Block, window: int) -> Columns:
    words = Words.of(block["rows"]["text"])
    starts, fingerprints = _find_candidate_windows(block, words, window)
    starts = starts[is_duplicate(block, fingerprints)]
    is_removed = arrays.ranges_to_mask(starts, starts + window, len(words.starts))

    run_starts, run_ends = arrays.true_runs(is_removed, words.bounds)
    text_ends = words.byte_bounds[np.searchsorted(words.bounds, run_starts, "right")]
    span_starts = words.starts[run_starts]
    span_ends = np.minimum(
        np.append(words.starts, len(words.data))[run_ends], text_ends
    )
    bytes_removed_before = arrays.lengths_to_bounds(span_ends - span_starts)[
        np.searchsorted(span_starts, words.byte_bounds)
    ]
    retained_bytes = words.data[
        ~arrays.ranges_to_mask(span_starts, span_ends, len(words.data))
    ]
    return {
        ROW_ID: block["rows"][ROW_ID],
        "text": arrays.to_binary_array(
            retained_bytes, words.byte_bounds - bytes_removed_before
        ),
        "n_words": words.counts,
        "n_removed": arrays.reduce_rows(is_removed, words.bounds),
    }


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 35,
    depth: int = 3,
    counters_per_window: float = 6,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that occurs more than once, within or across documents.

    Adds `n_words` and `n_removed`. All occurrences are removed, including the first, and duplicates are
    detected on the original input. Each word is removed with its trailing whitespace; all other bytes
    are preserved. `depth` and `counters_per_window` size the sketch and affect only performance.

    Null text becomes empty, text shorter than `window` words is unchanged, and duplicate rows of at
    least that length lose all their words. Document ids are ignored.
    """
    rows = pack_text_rows(docs, _RESULT_SCHEMA)
    packed = pack_blocks(rows, block_bytes)
    estimates = exchange(
        packed,
        ask=partial(_block_sketch, window=window),
        request={"key": np.uint32, "count": np.uint8},
        answer=partial(
            merged_estimates, depth=depth, counters_per_window=counters_per_window
        ),
        reply={"estimate": np.uint8},
        expected_entries=packed.n_bytes // _BYTES_PER_WORD,
    )
    candidate_counts = map_blocks(
        estimates,
        lambda block: {"n": [np.count_nonzero(block["estimate"] > 1)]},
        "n long",
    )
    duplicates = find_duplicates(
        packed.plus(estimates),
        lambda block: _find_candidate_windows(
            block, Words.of(block["rows"]["text"]), window
        )[1],
        expected_entries=candidate_counts.agg(F.sum("n")).first()[0] or 0,
    )
    remove_repeats = partial(_remove_block_repeats, window=window)
    return unpack_rows(
        map_blocks(
            packed.plus(estimates, duplicates).blocks,
            remove_repeats,
            schema_with_row_struct(rows, _RESULT_SCHEMA),
        )
    )
