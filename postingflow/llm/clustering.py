"""Lloyd's k-means in exact integer arithmetic, with PCA-based pruning of distance computations.

Vectors are rotated onto their principal axes once, then summarized by their leading coordinates and
the residual norm. Rotation preserves distances, so by the reverse triangle inequality

    |leading(x) - leading(c)|^2 + (|residual(x)| - |residual(c)|)^2  <=  |x - c|^2.

A centroid is pruned if its lower bound exceeds the best exact distance so far. The remaining distances
are computed in integers, so floating-point error affects only the amount of work, never the result.

No row-level data is shuffled: each block emits one partial sum per centroid.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    asc_nulls_last,
    col,
    concat,
    greatest,
    lit,
    posexplode,
    sha2,
)

from postingflow.llm import arrays, blocks
from postingflow.llm.blocks import Block, Parts
from postingflow.llm.tasks import (
    ROW_ID,
    Columns,
    schema_with_row_struct,
    map_batches,
    unpack_rows,
    wrap,
)

_RESULT_SCHEMA = "cluster int, distance long"
_SEARCH_PARTS = ("vectors", "summaries")

# Summaries are stored as float32. This tolerance, relative to their squared norms, is several times the rounding error.
_BOUND_TOLERANCE = 1e-6

# Components are clipped to this magnitude for pruning, which keeps floats finite and never increases a distance.
_CLIP_LIMIT = 2.0**40


def _clip_vectors(vectors: np.ndarray) -> np.ndarray:
    return np.clip(vectors, -_CLIP_LIMIT, _CLIP_LIMIT).astype(np.float64)


@dataclass(frozen=True)
class PcaRotation:
    """A PCA rotation about `mean`. The columns of `axes` are sorted by descending variance; `leading` of them are kept."""

    mean: np.ndarray
    axes: np.ndarray
    leading: int

    def summarize(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leading rotated coordinates of each vector, followed by its residual norm."""
        rotated = (_clip_vectors(vectors) - self.mean) @ self.axes
        return np.column_stack(
            [
                rotated[:, : self.leading],
                np.linalg.norm(rotated[:, self.leading :], axis=1),
            ]
        )


@dataclass(frozen=True)
class ClusteringResult:
    """The input rows with their `cluster` and squared `distance`, plus per-cluster statistics.

    `measured_share` is the fraction of vector-to-centroid distances that were computed exactly,
    rather than pruned, in the final assignment.
    """

    assignments: DataFrame
    centroids: list[list[int]]
    sizes: list[int]
    inertias: list[int]
    measured_share: float


def distance_lower_bounds(
    summaries: np.ndarray, centroid_summaries: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the squared distance between each centroid (row) and vector (column)."""
    summaries = summaries.astype(np.float64)
    squared_norms = (centroid_summaries**2).sum(axis=1)[:, None] + (
        summaries**2
    ).sum(axis=1)
    return squared_norms * (1 - _BOUND_TOLERANCE) - 2 * centroid_summaries @ summaries.T


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, lower_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each vector's nearest centroid and squared distance, and the number of distances computed.

    Ties go to the lowest centroid index.
    """

    def squared_norms(differences: np.ndarray) -> np.ndarray:
        return (differences * differences).sum(axis=1)

    initial_ids = lower_bounds.argmin(axis=0)
    cluster_ids = initial_ids.copy()
    distances = squared_norms(vectors - centroids[initial_ids])
    num_computed = len(vectors)
    for cluster_id, centroid in enumerate(centroids):
        candidates = np.flatnonzero(
            (lower_bounds[cluster_id] <= distances) & (initial_ids != cluster_id)
        )
        exact = squared_norms(vectors[candidates] - centroid)
        best = distances[candidates]
        is_better = (exact < best) | (
            (exact == best) & (cluster_id < cluster_ids[candidates])
        )
        cluster_ids[candidates[is_better]], distances[candidates[is_better]] = (
            cluster_id,
            exact[is_better],
        )
        num_computed += len(candidates)
    return cluster_ids, distances, num_computed


def _is_valid_vector(vector: Column, dimensions: int, scale: int) -> Column:
    """Check that a vector has exactly `dimensions` components, all non-null and finite after scaling.

    Spark sorts NaN above infinity, so checking the minimum and maximum catches every non-finite value.
    """
    is_complete = (array_size(vector) == dimensions) & (
        array_size(array_compact(vector)) == dimensions
    )
    max_abs = greatest(-array_min(vector), array_max(vector)).cast("double")
    return is_complete & (scale * max_abs < float("inf"))


def _quantize(vectors: pa.ChunkedArray, dimensions: int, scale: int) -> np.ndarray:
    """Scale and floor the components. The results stay float64, which represents them exactly."""
    components = vectors.combine_chunks().flatten().to_numpy().astype(np.float64)
    return np.floor(scale * components).reshape(-1, dimensions)


def _to_exact_integers(*matrices: np.ndarray) -> list[np.ndarray]:
    """Convert integer-valued matrices to int64, or to Python ints if a squared distance could overflow."""
    max_abs = max(int(np.abs(matrix).max()) for matrix in matrices)
    if (2 * max_abs) ** 2 * matrices[0].shape[1] < 2**63:
        return [matrix.astype(np.int64) for matrix in matrices]
    return [np.frompyfunc(int, 1, 1)(matrix) for matrix in matrices]


def _sum_partials(partials: DataFrame, data_type: str) -> list:
    """Sum the arrays in the `partial` column element-wise, using the SQL type `data_type`."""
    sums_df = (
        partials.select(posexplode("partial"))
        .groupBy("pos")
        .agg(F.sum(col("col").cast(data_type)))
    )
    return [total for _, total in sorted(sums_df.collect())]


def _principal_axes(covariance: np.ndarray) -> np.ndarray:
    return np.linalg.eigh(covariance).eigenvectors[:, ::-1].copy()


def _fit_rotation(
    df: DataFrame, origin: np.ndarray, scale: int, leading: int
) -> PcaRotation:
    """Fit PCA on all vectors. Moments are taken about `origin`, one of the vectors, for numerical stability."""
    augmented_dim = len(origin) + 1

    def compute_moments(table: pa.Table) -> Columns:
        vectors = _clip_vectors(_quantize(table["vector"], len(origin), scale)) - origin
        augmented = np.column_stack([vectors, np.ones(len(vectors))])
        return {"partial": [(augmented.T @ augmented).ravel()]}

    partials = map_batches(
        df.select("vector"),
        compute_moments,
        "partial array<double>",
        blocks.BLOCK_BYTES,
    )
    totals = np.array(_sum_partials(partials, "double")).reshape(
        augmented_dim, augmented_dim
    )
    means = totals / totals[-1, -1]
    covariance = means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
    return PcaRotation(origin + means[-1, :-1], _principal_axes(covariance), leading)


def _assign_block(
    block: Block, centroids: np.ndarray, rotation: PcaRotation
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return the block's vectors, followed by the results of `find_nearest_centroids` for them."""
    vectors, centroids = _to_exact_integers(
        block["vectors"].reshape(-1, centroids.shape[1]), centroids
    )
    lower_bounds = distance_lower_bounds(
        block["summaries"].reshape(len(vectors), -1), rotation.summarize(centroids)
    )
    return vectors, *find_nearest_centroids(vectors, centroids, lower_bounds)


def _assigned_rows(
    block: Block, centroids: np.ndarray, rotation: PcaRotation
) -> Columns:
    _, cluster_ids, distances, _ = _assign_block(block, centroids, rotation)
    int64_distances = pa.array(
        np.minimum(distances, 2**63 - 1).astype(np.int64), mask=distances > 2**63 - 1
    )
    return {
        ROW_ID: block["rows"][ROW_ID],
        "cluster": cluster_ids,
        "distance": int64_distances,
    }


def _sum_by_cluster(
    values: np.ndarray, clusters: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return one row per cluster: the column sums of `values`, followed by the cluster size."""
    order = np.argsort(clusters)
    sizes = np.bincount(clusters, minlength=num_clusters)
    sums = np.zeros((num_clusters, values.shape[1]), values.dtype)
    sums[sizes > 0] = np.add.reduceat(
        values[order], arrays.lengths_to_bounds(sizes)[:-1][sizes > 0]
    )
    return np.column_stack([sums, sizes])


def _exact_integer_sum(
    packed: blocks.Packed, partial_fn: Callable[[Block], np.ndarray], length: int
) -> np.ndarray:
    """Sum one integer array per block with arbitrary precision, splitting values into 32-bit limbs for the shuffle."""

    def split_into_limbs(block: Block) -> Columns:
        remaining, limbs = partial_fn(block), []
        while np.abs(remaining).max() >> 32:
            remaining, limbs = remaining >> 32, [*limbs, remaining & 0xFFFFFFFF]
        return {"partial": [np.concatenate([*limbs, remaining]).astype(np.int64)]}

    partials = blocks.map_blocks(
        packed.blocks.select(*_SEARCH_PARTS), split_into_limbs, "partial array<long>"
    )
    limb_sums = np.array(
        [int(total) for total in _sum_partials(partials, "decimal(28)")], object
    ).reshape(-1, length)
    return sum(limb << 32 * index for index, limb in enumerate(limb_sums))


def _update_centroids(
    packed: blocks.Packed, centroids: np.ndarray, rotation: PcaRotation
) -> np.ndarray:
    def compute_partial_sums(block: Block) -> np.ndarray:
        vectors, cluster_ids, _, _ = _assign_block(block, centroids, rotation)
        return _sum_by_cluster(vectors, cluster_ids, len(centroids)).ravel()

    totals = _exact_integer_sum(
        packed, compute_partial_sums, centroids.size + len(centroids)
    ).reshape(len(centroids), -1)
    sizes = totals[:, -1:]
    return np.where(sizes > 0, totals[:, :-1] // np.maximum(sizes, 1), centroids)


def _compute_cluster_stats(
    packed: blocks.Packed, centroids: np.ndarray, rotation: PcaRotation
) -> tuple[list[int], list[int], float]:
    def compute_partial_stats(block: Block) -> np.ndarray:
        _, cluster_ids, distances, num_computed = _assign_block(
            block, centroids, rotation
        )
        return np.append(
            _sum_by_cluster(
                distances.astype(object)[:, None], cluster_ids, len(centroids)
            ),
            num_computed,
        )

    totals = _exact_integer_sum(packed, compute_partial_stats, 2 * len(centroids) + 1)
    inertias, sizes = totals[:-1].reshape(-1, 2).T
    return (
        sizes.tolist(),
        inertias.tolist(),
        totals[-1] / (sizes.sum() * len(centroids)),
    )


def cluster_vectors(
    embeddings: DataFrame,
    dimensions: int = 64,
    clusters: int = 40,
    rounds: int = 5,
    scale: int = 256,
    seed: int = 2,
    leading: int = 32,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> ClusteringResult:
    """Run k-means on (`vec_id`, `embedding`) rows, quantizing each component x to floor(`scale` * x).

    Centroids are initialized to the vectors with the smallest SHA-256 of '<seed>:<vec_id>', numbered in
    that order. Each round assigns every vector and updates each centroid to the floor of its cluster's
    mean; empty clusters keep their centroid. A final assignment follows the last round. `leading` is the
    number of principal components used for pruning, and affects only performance.

    A row is dropped unless its vector has exactly `dimensions` components, all non-null and finite after
    scaling. Arithmetic is exact at any magnitude, but a `distance` that overflows 64 bits is null. Duplicate
    rows are all counted. During initialization, null ids sort last and equal ids are ordered by vector.
    With fewer vectors than `clusters`, every vector is a centroid; empty input yields no clusters. Columns
    other than `embedding` are passed through, but result columns overwrite any with the same name.
    """
    valid_df = embeddings.filter(_is_valid_vector(col("embedding"), dimensions, scale))
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    wrapped_df = wrap(
        valid_df,
        ["embedding", "cluster", "distance"],
        vector=col("embedding"),
        draw=sample_key,
    )
    seeds = (
        wrapped_df.select("draw", "vector")
        .orderBy(asc_nulls_last("draw"), "vector")
        .limit(clusters)
        .toArrow()
    )
    schema = schema_with_row_struct(wrapped_df, _RESULT_SCHEMA)
    if not len(seeds):
        return ClusteringResult(
            unpack_rows(wrapped_df.sparkSession.createDataFrame([], schema)),
            [],
            [],
            [],
            0.0,
        )

    (centroids,) = _to_exact_integers(_quantize(seeds["vector"], dimensions, scale))
    rotation = _fit_rotation(wrapped_df, _clip_vectors(centroids[0]), scale, leading)

    def build_block_parts(table: pa.Table) -> Parts:
        vectors = _quantize(table["vector"], dimensions, scale)
        summaries = rotation.summarize(vectors).astype(np.float32)
        return {
            "rows": table.select([ROW_ID]),
            "vectors": vectors,
            "summaries": summaries,
        }

    packed = blocks.pack_blocks(
        wrapped_df.drop("draw"),
        block_bytes,
        build_block_parts,
        ("rows", *_SEARCH_PARTS),
    )
    for _ in range(rounds):
        prev_centroids = centroids
        centroids = _update_centroids(packed, centroids, rotation)
        if np.array_equal(prev_centroids, centroids):
            break

    assign_fn = partial(_assigned_rows, centroids=centroids, rotation=rotation)
    assignments = unpack_rows(blocks.map_blocks(packed.blocks, assign_fn, schema))
    return ClusteringResult(
        assignments,
        centroids.tolist(),
        *_compute_cluster_stats(packed, centroids, rotation),
    )


def assign_vectors(
    embeddings: DataFrame,
    centroids: Sequence[Sequence[int]],
    scale: int = 256,
    leading: int = 32,
) -> DataFrame:
    """Assign new rows to `centroids` fitted with the same `scale`, in a single pass with no shuffle.

    The centroids are fixed, so pruning uses their own principal axes, along which they vary most. No
    action is triggered, so `embeddings` may be a streaming DataFrame. Rows, ties and columns are
    handled as in `cluster_vectors`. Raises ValueError if `centroids` is empty.
    """
    if not len(centroids):
        raise ValueError("there is no centroid to assign vectors to")
    centroid_matrix = np.array(centroids, object)
    dimensions = centroid_matrix.shape[1]
    mean = _clip_vectors(centroid_matrix).mean(axis=0)
    centered = _clip_vectors(centroid_matrix) - mean
    rotation = PcaRotation(mean, _principal_axes(centered.T @ centered), leading)

    def assign_batch(table: pa.Table) -> Columns:
        vectors = _quantize(table["vector"], dimensions, scale)
        block = {
            "rows": table,
            "vectors": vectors,
            "summaries": rotation.summarize(vectors),
        }
        return _assigned_rows(block, centroid_matrix, rotation)

    valid_df = embeddings.filter(_is_valid_vector(col("embedding"), dimensions, scale))
    wrapped_df = wrap(
        valid_df, ["embedding", "cluster", "distance"], vector=col("embedding")
    )
    return unpack_rows(
        map_batches(
            wrapped_df, assign_batch, schema_with_row_struct(wrapped_df, _RESULT_SCHEMA)
        )
    )


def lookup_by_cluster(values: Sequence, data_type: str) -> Column:
    """Return a column that looks up each row's `cluster` in `values`, or null if the cast to `data_type` fails."""
    return (
        array(*(lit(str(value)) for value in values))
        .cast("array<string>")[col("cluster")]
        .try_cast(data_type)
    )
