"""Weighted MinHash document fingerprints using improved consistent weighted sampling (Ioffe, 2010).

Each text is a bag of ASCII-lowercased words, weighted by the total bytes each word occupies. Each
sample selects one word and a quantized level below its weight, using two gamma variates and one uniform
variate that depend only on the word and the sample index. Two texts match in a sample with probability
sum(min(weights)) / sum(max(weights)), their generalised Jaccard similarity.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    length,
    lit,
    regexp_extract_all,
    size,
    zip_with,
)

from postingflow.llm import arrays
from postingflow.llm.tasks import (
    ROW_ID,
    Columns,
    schema_with_row_struct,
    map_batches,
    wrap,
)

_SAMPLE_DIGITS = 8
_BATCH_BYTES = 12 << 20
_TERM_BATCH_SIZE = 1 << 13

# The multipliers of the 32-bit MurmurHash3 finaliser.
_MIX_1 = np.uint32(0x85EBCA6B)
_MIX_2 = np.uint32(0xC2B2AE35)


def _weighted_minhash_values(
    hash_low: np.ndarray,
    hash_high: np.ndarray,
    log_weights: np.ndarray,
    salts: np.ndarray,
) -> np.ndarray:
    """Compute each term's 64-bit weighted MinHash value for one sample, from the two halves of its hash.

    The term with the minimum value is selected, and the low 32 bits of that value identify the sample.
    """
    bits = (hash_low ^ salts) * _MIX_1
    bits ^= bits >> 15
    bits += hash_high
    bits *= _MIX_2
    bits ^= bits >> 13
    bits *= _MIX_1
    uniform = (bits >> 8 | 1).view(np.int32).astype(np.float32)
    uniform *= np.float32(2**-24)

    step = -np.log(uniform[0] * uniform[1])
    scale = -np.log(uniform[2] * uniform[3])
    shift = uniform[4]
    level = np.floor(log_weights / step + shift)
    hash_values = np.empty((len(hash_low), 2), "<u4")
    hash_values[:, 0] = bits[4] + level.astype(np.uint32) * _MIX_2
    hash_values[:, 1] = (scale * np.exp(step * (shift - level - 1))).view(np.uint32)
    return hash_values.view("<u8").ravel()


def signatures(
    texts: pa.Array | pa.ChunkedArray, samples: int, seed: int
) -> np.ndarray:
    """Return one row of 32-bit MinHash samples per text, or zeros for a text with no words."""
    words = arrays.Words.of(texts, lower=True)
    hashes = words.hashes()
    first_indices, word_ids = arrays.group(hashes)
    hashes = hashes[first_indices]
    lengths = words.ends[first_indices] - words.starts[first_indices]
    postings = np.sort(arrays.row_indices(words.bounds) << 32 | word_ids)
    run_bounds = arrays.run_bounds(postings)
    postings = postings[run_bounds[:-1]]
    counts = np.diff(run_bounds)
    text_bounds = np.searchsorted(postings, np.arange(len(texts) + 1) << 32)

    # A term is a (word, weight) pair. It is hashed once per sample and reused across all texts in the batch.
    postings &= 0xFFFFFFFF
    first_indices, term_ids = arrays.group(
        arrays.combine_hashes(hashes[postings], counts)
    )
    term_ids = term_ids.astype(np.intp)
    term_hashes = hashes[postings[first_indices]]
    hash_low = term_hashes.astype(np.uint32)
    hash_high = (term_hashes >> 32).astype(np.uint32)
    log_weights = np.log(
        counts[first_indices] * lengths[postings[first_indices]]
    ).astype(np.float32)

    salts = np.random.default_rng(seed).integers(
        1 << 32, size=(samples, 5, 1), dtype=np.uint32
    )
    result = np.empty((samples, len(texts)), np.uint32)
    hash_values = np.empty(len(term_hashes), np.uint64)
    for sample in range(samples):
        for start in range(0, len(term_hashes), _TERM_BATCH_SIZE):
            batch = slice(start, start + _TERM_BATCH_SIZE)
            hash_values[batch] = _weighted_minhash_values(
                hash_low[batch], hash_high[batch], log_weights[batch], salts[sample]
            )
        result[sample] = arrays.reduce_rows(
            hash_values.take(term_ids), text_bounds, np.minimum
        )
    return result.T


def _fingerprint_columns(table: pa.Table, samples: int, seed: int) -> Columns:
    text_cols = table.drop_columns(ROW_ID).column_names
    texts = pa.concat_arrays(
        [chunk for name in text_cols for chunk in table[name].fill_null("").chunks]
    )
    encoded = texts.dictionary_encode()
    fingerprints = pa.array(
        [
            row.tobytes().hex()
            for row in signatures(encoded.dictionary, samples, seed).astype(">u4")
        ]
    )
    fingerprints = fingerprints.take(encoded.indices)
    return {
        ROW_ID: table[ROW_ID],
        **{
            name: fingerprints.slice(index * len(table), len(table))
            for index, name in enumerate(text_cols)
        },
    }


def fingerprint(
    docs: DataFrame,
    columns: Mapping[str, str] | None = None,
    samples: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Replace `text` with a `fingerprint` column of eight hex digits per sample, without a shuffle.

    To fingerprint other text columns instead, pass `columns` as a mapping from input to output names.
    A fingerprint depends only on its text, so identical texts and duplicate rows get the same one in any
    table. A null text or one with no words gets an all-zero fingerprint.
    """
    columns = columns or {"text": "fingerprint"}
    aliases = {f"text_{index}": source for index, source in enumerate(columns)}
    inputs = {alias: col(source).cast("string") for alias, source in aliases.items()}
    wrapped_df = wrap(docs, [*columns, *columns.values()], **inputs)
    schema = schema_with_row_struct(
        wrapped_df, ", ".join(f"{alias} string" for alias in aliases)
    )
    fingerprints_df = map_batches(
        wrapped_df,
        partial(_fingerprint_columns, samples=samples, seed=seed),
        schema,
        _BATCH_BYTES,
    )
    return fingerprints_df.select(
        f"{ROW_ID}.*",
        *(col(alias).alias(columns[source]) for alias, source in aliases.items()),
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the generalised Jaccard similarity as the fraction of matching samples in two fingerprints."""
    samples = [
        regexp_extract_all(column, lit(f".{{{_SAMPLE_DIGITS}}}"), 0)
        for column in (left, right)
    ]
    num_matches = size(array_remove(zip_with(*samples, lambda x, y: x == y), False))
    return num_matches * _SAMPLE_DIGITS / length(left)
