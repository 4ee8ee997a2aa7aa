"""Score quality from document statistics using kernel ridge regression with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a linear model, so
fitting reduces to one small system of normal equations, summed over partitions. Each labelled document
then gets a leave-one-out score, and an isotonic regression calibrates those scores into probabilities.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_pop

from postingflow.llm import arrays
from postingflow.llm.tasks import (
    ROW_ID,
    Columns,
    schema_with_row_struct,
    map_batches,
    map_texts,
    rebatch,
    checkpoint_and_free_shuffle,
    unpack_rows,
    wrap,
)

# ASCII character classes whose fraction of each text is measured. All other bytes form one extra class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:",
    "!?",
    "#*$%&|<>",
)
_N_STATISTICS = len(_CHAR_CLASSES) + 10

_ROWS_PER_PARTITION = 25_000
_BATCH_BYTES = 1 << 19
_CALIBRATION_STEPS = 256


def _repetition_ratios(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per row, the fraction of hashes that are duplicates and the fraction that duplicate the most frequent one."""
    keys = np.sort((arrays.row_indices(bounds) << 40) | (hashes >> 24).view(np.int64))
    runs = arrays.run_bounds(keys)
    repeats = np.diff(runs) - 1
    row_bounds = np.searchsorted(runs, bounds)
    sizes = np.maximum(np.diff(bounds), 1)
    return (
        arrays.reduce_rows(repeats, row_bounds) / sizes,
        arrays.reduce_rows(repeats, row_bounds, np.maximum) / sizes,
    )


def _compute_statistics(texts: pa.ChunkedArray) -> Columns:
    words = arrays.Words.of(texts)
    byte_to_class = np.full(256, len(_CHAR_CLASSES), np.uint8)
    for class_index, characters in enumerate(_CHAR_CLASSES):
        byte_to_class[list(characters.encode())] = class_index
    flat_indices = (
        arrays.row_indices(words.byte_bounds) * (len(_CHAR_CLASSES) + 1)
        + byte_to_class[words.data]
    )
    class_counts = np.bincount(
        flat_indices, minlength=len(texts) * (len(_CHAR_CLASSES) + 1)
    ).reshape(len(texts), -1)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return arrays.reduce_rows(values, words.bounds) / np.maximum(words.counts, 1)

    hashes = words.hashes()
    lengths = words.ends - words.starts
    trigram_hashes = arrays.window_hashes(hashes, 3)[
        arrays.window_starts(words.bounds, 3)
    ]
    line_starts, line_ends = arrays.true_runs(
        words.data != ord("\n"), words.byte_bounds
    )
    line_bounds = np.searchsorted(line_starts, words.byte_bounds)
    ratios = [
        *(class_counts.T / np.maximum(np.diff(words.byte_bounds), 1)),
        mean_per_word(lengths == 1),
        mean_per_word((lengths > 1) & (lengths <= 3)),
        *_repetition_ratios(hashes, words.bounds),
        _repetition_ratios(
            trigram_hashes, arrays.lengths_to_bounds(np.maximum(words.counts - 2, 0))
        )[0],
        _repetition_ratios(
            arrays.span_hashes(words.data, line_starts, line_ends), line_bounds
        )[0],
    ]
    sizes = [
        words.counts,
        mean_per_word(lengths),
        words.counts / np.maximum(np.diff(line_bounds), 1),
    ]
    statistics = np.column_stack([*np.sqrt(ratios), *np.log1p(sizes)])
    return {
        "statistics": arrays.to_list_array(
            statistics.ravel(), np.arange(len(texts) + 1) * _N_STATISTICS
        )
    }


def document_statistics(docs: DataFrame) -> DataFrame:
    """Replace `text` with lexicon-free `statistics`: character class ratios, word and line lengths, and repetition."""
    return map_texts(
        docs, _compute_statistics, "statistics array<double>", _BATCH_BYTES
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features, whose inner product approximates a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample features for the kernel exp(-|(x - y) / bandwidths|**2 / 2)."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(bandwidths), n_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def of(self, statistics: pa.ChunkedArray) -> np.ndarray:
        points = (
            statistics.combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(self.frequencies))
        )
        return np.cos(points @ self.frequencies + self.phases) * math.sqrt(
            2 / len(self.phases)
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a calibration curve that maps the scores at `knots` to ascending `probabilities`."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, doc_stats: DataFrame) -> DataFrame:
        """Replace the `statistics` column from `document_statistics` with `score`, the probability of label 1."""

        def score_batch(table: pa.Table) -> Columns:
            ridge_scores = self.features.of(table["statistics"]) @ self.weights
            return {
                ROW_ID: table[ROW_ID],
                "score": np.interp(ridge_scores, self.knots, self.probabilities).round(
                    6
                ),
            }

        rows = wrap(doc_stats, ["statistics", "score"], statistics=col("statistics"))
        return unpack_rows(
            map_batches(
                rows,
                score_batch,
                schema_with_row_struct(rows, "score double"),
                _BATCH_BYTES,
            )
        )


def _normal_equations(
    labelled: DataFrame, features: FourierFeatures, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y for the centred labels y. Each partition sums its rows and emits only the upper triangle."""
    size = len(features.phases) + 1

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for table in rebatch(batches, _BATCH_BYTES):
            augmented = np.column_stack(
                [features.of(table["statistics"]), table["label"].to_numpy() - prior]
            )
            products += augmented.T @ augmented
        flat_indices = np.flatnonzero(np.triu(products))
        yield pa.record_batch(
            {"cell": flat_indices, "product": products.take(flat_indices)}
        )

    sums = (
        labelled.mapInArrow(sum_partition, "cell long, product double")
        .groupBy("cell")
        .sum("product")
        .toArrow()
    )
    products = np.zeros((size, size))
    products.put(sums[0].to_numpy(), sums[1].to_numpy())
    products += np.triu(products, 1).T
    return products[:-1, :-1], products[:-1, -1]


def _invert_positive_definite(matrix: np.ndarray) -> np.ndarray:
    """Invert a positive definite matrix using Gauss-Jordan sweeps.

    `numpy.linalg.inv` can deadlock in a process that has forked, which includes any process that started Spark.
    """
    swept = matrix.copy()
    for index in range(len(swept)):
        column = swept[index].copy()
        pivot = swept[index, index]
        swept -= np.outer(column, column / pivot)
        swept[index] = swept[:, index] = column / pivot
        swept[index, index] = -1 / pivot
    return -swept


def isotonic_regression(totals: Iterable[float], counts: Iterable[float]) -> np.ndarray:
    """Fit non-decreasing values to `totals / counts`, weighted by count, with the pool adjacent violators algorithm."""
    pools: list[np.ndarray] = []
    for total, count in zip(totals, counts):
        pool = np.array([total, count, 1.0])
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool += pools.pop()
        pools.append(pool)
    return np.concatenate(
        [np.full(int(pool_size), total / count) for total, count, pool_size in pools]
    )


def fit(
    doc_stats: DataFrame,
    labels: DataFrame,
    n_features: int = 512,
    bandwidth: float = 1,
    ridge: float = 1,
    seed: int = 0,
) -> QualityModel:
    """Train on all rows from `document_statistics` whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Null and other label values are ignored, and multiple labels for one id are averaged. The kernel width
    is `bandwidth` times the typical distance between standardised statistics. If there are no
    labels, every score is 0.5.
    """
    doc_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    labelled = checkpoint_and_free_shuffle(
        doc_stats.select("doc_id", "statistics")
        .join(doc_labels, "doc_id")
        .drop("doc_id")
    )
    stddevs = [stddev_pop(col("statistics")[index]) for index in range(_N_STATISTICS)]
    count, prior, *stddevs = labelled.agg(F.count("*"), avg("label"), *stddevs).first()
    # Floor the standard deviation so that a statistic that is nearly constant in training cannot dominate distances.
    bandwidths = (
        np.array([max(stddev or 0, 0.05) for stddev in stddevs])
        * bandwidth
        * math.sqrt(_N_STATISTICS)
    )
    features = FourierFeatures.draw(bandwidths, n_features, seed)
    if not count:
        return QualityModel(
            features, np.zeros(n_features), np.zeros(1), np.full(1, 0.5)
        )

    gram, moments = _normal_equations(
        labelled.repartition(math.ceil(count / _ROWS_PER_PARTITION)), features, prior
    )
    inverse = _invert_positive_definite(gram + ridge * np.eye(n_features))
    weights = (inverse * moments).sum(axis=1)

    def score_leave_one_out(table: pa.Table) -> Columns:
        points = features.of(table["statistics"])
        label = table["label"].to_numpy()
        leverage = ((points @ inverse) * points).sum(axis=1)
        scores = (points @ weights - leverage * (label - prior)) / (1 - leverage)
        return {
            "step": np.rint(np.clip(scores, -2, 2) * _CALIBRATION_STEPS),
            "label": label,
        }

    score_bins = map_batches(
        labelled, score_leave_one_out, "step double, label double", _BATCH_BYTES
    ).groupBy("step")
    knots, positives, counts = np.array(
        sorted(score_bins.agg(F.sum("label"), F.count("*")).collect())
    ).T
    return QualityModel(
        features,
        weights,
        knots / _CALIBRATION_STEPS,
        isotonic_regression(positives, counts),
    )


def score_quality(docs: DataFrame, labels: DataFrame, **fit_options) -> DataFrame:
    """Run `fit` on the labelled documents and replace every row's `text` with its `score`, reading the texts once.

    Null or empty texts are scored on all-zero statistics. Rows with a null id are scored but excluded
    from training, and duplicate rows each count in training.
    """
    doc_stats = checkpoint_and_free_shuffle(document_statistics(docs))
    return fit(doc_stats, labels, **fit_options).score(doc_stats)
