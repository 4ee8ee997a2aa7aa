"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1. Each bit has a linear classifier over hashed byte n-grams
that separates the +1 languages from the -1 languages. A text is assigned the language whose codeword is
nearest to its margins, with each bit's loss weighted by that bit's accuracy for the language
(Escalera, Pujol and Radeva, 2010). The model size is independent of the corpus size.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, log

from postingflow.llm import arrays
from postingflow.llm.tasks import (
    Columns,
    map_batches,
    map_texts,
    rebatch,
    checkpoint_and_free_shuffle,
)

UNDETERMINED = "und"

_NGRAM_ORDERS = (2, 3, 5)
_BUCKET_BITS = 18
_CHUNK_BYTES = 1 << 16
_MAX_BUFFERED_LANGUAGES = 32
_MAX_EXHAUSTIVE_LANGUAGES = 5
_CODE_TRIALS = 50

# An odd constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def _hash_ngrams(texts: pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ragged arrays with one row per text, which together hold the hash bucket of every n-gram.

    ASCII letters are lowercased and all other ASCII becomes a space. Padding stops n-grams from spanning two texts.
    """
    byte_map = np.where(np.arange(256) < 128, ord(" "), np.arange(256)).astype(np.uint8)
    byte_map[list(string.ascii_letters.encode())] = list(
        string.ascii_letters.lower().encode()
    )
    data, bounds = arrays.flatten_bytes(
        pc.binary_join_element_wise(
            " ", texts.fill_null(""), " " * max(_NGRAM_ORDERS), ""
        )
    )
    for offset in range(0, len(data), _CHUNK_BYTES):
        chunk = byte_map.take(data[offset : offset + _CHUNK_BYTES + 8])
        is_letter = chunk != ord(" ")
        starts = np.flatnonzero((is_letter[:-1] | is_letter[1:])[:_CHUNK_BYTES])
        windows = arrays.uint64_windows(chunk).copy()[starts]
        row_bounds = np.searchsorted(starts, bounds - offset)
        for order in _NGRAM_ORDERS:
            yield (
                (windows & (1 << 8 * order) - 1) * _HASH_MULTIPLIER >> 64 - _BUCKET_BITS
            ).view(np.int64), row_bounds


def generate_codewords(n_languages: int, seed: int = 0) -> np.ndarray:
    """Return one +1/-1 row per language: an exhaustive code for a few languages, else the best-separated random code."""
    if n_languages <= 1:
        return np.ones((n_languages, 1), np.int64)
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        return np.array(
            [(1, *rest) for rest in product((-1, 1), repeat=n_languages - 1)][:-1]
        ).T
    rng = np.random.default_rng(seed)
    balanced_code = np.tile(
        np.resize([1, -1], n_languages)[:, None], math.ceil(10 * math.log2(n_languages))
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(_CODE_TRIALS))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. `code` and `reliability` have shape (languages, bits); `weights` has one row per bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, texts: pa.ChunkedArray) -> np.ndarray:
        """Return each bit classifier's margin for +1. It scales with the square root of text length, as n-grams overlap."""
        sums = np.zeros((len(self.weights), len(texts)))
        counts = np.zeros(len(texts))
        for buckets, row_bounds in _hash_ngrams(texts):
            non_empty = np.flatnonzero(np.diff(row_bounds))
            sums[:, non_empty] += np.add.reduceat(
                self.weights.take(buckets, axis=1),
                row_bounds[non_empty],
                axis=1,
                dtype=float,
            )
            counts += np.diff(row_bounds)
        return (sums / np.sqrt(np.maximum(counts, 1))).T

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return a probability per language, as a softmax over the negated weighted logistic loss of each codeword."""
        distances = sum(
            np.logaddexp(0, -bit * margins) @ (self.reliability * (self.code == bit)).T
            for bit in (1, -1)
        )
        odds = np.exp(
            self.code.shape[1] * (distances.min(axis=1, keepdims=True) - distances)
        )
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, docs: DataFrame, min_score_gap: float = 0.5) -> DataFrame:
        """Replace `text` with `lang_pred`, its `score` from 0 to 1, and an `ambiguous` flag.

        A prediction is ambiguous if the top two scores differ by less than `min_score_gap`.
        A text that is null or has no letters is `und`, with score 0 and ambiguous, and so is every
        text if the model has no languages. Ties are broken by language name.
        """

        def predict_batch(texts: pa.ChunkedArray) -> Columns:
            probabilities = np.zeros((len(texts), len(self.languages) + 2))
            if self.languages:
                has_letter = (
                    pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy()
                )
                probabilities[:, 2:] = (
                    self.decode(self.margins(texts)).round(6) * has_letter[:, None]
                )
            second_best, best = np.sort(probabilities)[:, -2:].T
            labels = pa.array([UNDETERMINED, UNDETERMINED, *self.languages]).take(
                probabilities.argmax(axis=1)
            )
            return {
                "lang_pred": labels,
                "score": best,
                "ambiguous": best - second_best < min_score_gap,
            }

        return map_texts(
            docs, predict_batch, "lang_pred string, score double, ambiguous boolean"
        )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}

    def flush_counts(lang: str) -> pa.RecordBatch:
        bucket_counts = counts.pop(lang)
        nonzero = np.flatnonzero(bucket_counts)
        return pa.record_batch(
            {
                "lang": pa.repeat(lang, len(nonzero)),
                "bucket": nonzero,
                "count": bucket_counts[nonzero],
            }
        )

    for table in rebatch(batches, 1 << 22):
        for lang in table["lang"].unique().to_pylist():
            if lang not in counts and len(counts) == _MAX_BUFFERED_LANGUAGES:
                yield flush_counts(next(iter(counts)))
            lang_counts = counts.setdefault(lang, np.zeros(1 << _BUCKET_BITS, np.int64))
            for buckets, _ in _hash_ngrams(
                table["text"].filter(pc.equal(table["lang"], lang))
            ):
                np.add.at(lang_counts, buckets, 1)
    yield from map(flush_counts, list(counts))


def _bit_weights(
    counts: DataFrame, totals: dict[str, int], code: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return, per bit and bucket, the log ratio of mean n-gram frequency between the +1 and -1 languages."""
    class_masks = np.hstack([code == 1, code == -1])
    lang_weights = (
        class_masks
        / np.maximum(class_masks.sum(axis=0), 1)
        / np.array([*totals.values()])[:, None]
    )
    lang_weights_df = counts.sparkSession.createDataFrame(
        pa.table({"lang": list(totals), "shares": lang_weights.tolist()})
    )
    n_bits = code.shape[1]
    epsilon = smoothing * len(totals) / sum(totals.values())

    def log_frequency(class_idx: int) -> Column:
        return log(F.sum(col("count") * col("shares")[class_idx]) + epsilon)

    log_ratios = (
        (log_frequency(bit) - log_frequency(n_bits + bit)).cast("float").alias(str(bit))
        for bit in range(n_bits)
    )
    by_bucket = counts.join(broadcast(lang_weights_df), "lang").groupBy(
        col("bucket").cast("int").alias("bucket")
    )
    buckets, *columns = (
        column.to_numpy() for column in by_bucket.agg(*log_ratios).toArrow().columns
    )
    weights = np.zeros((n_bits, 1 << _BUCKET_BITS), np.float32)
    weights[:, buckets] = columns
    return weights


def fit(
    labelled: DataFrame,
    smoothing: float = 0.5,
    seed: int = 0,
    most_languages: int = 1_000,
) -> LanguageModel:
    """Train a model on the full `text` of every row with a non-null `lang`. Rows are not deduplicated.

    One pass counts n-grams and a second measures each bit's accuracy. Languages are weighted equally
    regardless of row count. Only the final weights are collected to the driver. They and the code matrix
    grow with the number of languages, so more than `most_languages` is treated as bad input and raises ValueError.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be above 0")
    labelled = labelled.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket long, count long"
    )
    counts = checkpoint_and_free_shuffle(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    )
    totals = dict(
        counts.groupBy("lang").sum("count").orderBy("lang").take(most_languages + 1)
    )
    if len(totals) > most_languages:
        raise ValueError(f"lang has more than {most_languages} values")
    code = generate_codewords(len(totals), seed)
    if not totals:
        return LanguageModel([], code, np.zeros((1, 0)), code)
    model = LanguageModel(
        list(totals),
        code,
        _bit_weights(counts, totals, code, smoothing),
        np.ones(code.shape),
    )

    def compute_votes(table: pa.Table) -> Columns:
        return {
            "lang": table["lang"],
            "votes": list(np.sign(model.margins(table["text"]))),
        }

    mean_votes = array(*(avg(col("votes")[bit]) for bit in range(code.shape[1])))
    votes_df = map_batches(labelled, compute_votes, "lang string, votes array<double>")
    means_by_lang = dict(
        votes_df.filter(col("lang").isin(model.languages))
        .groupBy("lang")
        .agg(mean_votes)
        .collect()
    )
    accuracy = np.maximum(
        (1 + code * np.array([means_by_lang[lang] for lang in model.languages])) / 2,
        1e-3,
    )
    return replace(model, reliability=accuracy / accuracy.sum(axis=1, keepdims=True))
