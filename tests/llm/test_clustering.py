"""Tests that k-means with lower-bound pruning matches naive k-means on Python integers. All vectors are synthetic."""

import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from postingflow.llm.clustering import (
    PcaRotation,
    assign_vectors,
    cluster_vectors,
    distance_lower_bounds,
)
from tests.support import assert_same_rows, collect_sorted

_EMBEDDING_SCHEMA = pa.schema(dict(vec_id=pa.int64(), embedding=pa.list_(pa.float32())))


def embeddings(spark, records):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(_EMBEDDING_SCHEMA.names, record)) for record in records],
            _EMBEDDING_SCHEMA,
        )
    )


def reference_kmeans(records, num_clusters, num_iterations):
    """Run naive k-means and return the centroids and each record's (id, cluster, squared distance)."""

    def seed_sort_key(record):
        return (
            record[0] is None,
            hashlib.sha256(f"2:{record[0]}".encode()).hexdigest(),
            record[1],
        )

    def find_nearest(point):
        return min(
            (sum((x - c) ** 2 for x, c in zip(point, centroid)), cluster_id)
            for cluster_id, centroid in enumerate(centroids)
        )

    records = sorted(records, key=seed_sort_key)
    points = [
        [math.floor(256 * float(np.float32(x))) for x in vector]
        for _, vector in records
    ]
    centroids = points[:num_clusters]
    for _ in range(num_iterations):
        labels = [find_nearest(point)[1] for point in points]
        clusters = [
            [p for p, label in zip(points, labels) if label == cluster_id]
            for cluster_id in range(len(centroids))
        ]
        centroids = [
            [sum(xs) // len(members) for xs in zip(*members)] or previous
            for members, previous in zip(clusters, centroids)
        ]
    return centroids, [
        (vec_id, *find_nearest(point)[::-1])
        for (vec_id, _), point in zip(records, points)
    ]


def assert_matches_reference(result, records, num_clusters, num_iterations):
    centroids, assignments = reference_kmeans(records, num_clusters, num_iterations)
    assert result.centroids == centroids
    expected_rows = [
        (vec_id, label, distance if distance < 2**63 else None)
        for vec_id, label, distance in assignments
    ]
    assert_same_rows(
        collect_sorted(result.assignments, "vec_id", "cluster", "distance"),
        expected_rows,
    )
    distances_by_cluster = [
        [distance for _, label, distance in assignments if label == cluster_id]
        for cluster_id in range(len(centroids))
    ]
    assert (result.sizes, result.inertias) == (
        [len(distances) for distances in distances_by_cluster],
        [sum(distances) for distances in distances_by_cluster],
    )


def test_pruning_skips_most_distances_on_clustered_vectors_without_changing_result(
    spark,
):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 4)) @ rng.normal(size=(4, 24))
    records = list(
        enumerate(
            (
                centres[rng.integers(12, size=500)] + rng.normal(0, 0.1, (500, 24))
            ).tolist()
        )
    )
    result = cluster_vectors(
        embeddings(spark, records).repartition(3),
        24,
        12,
        3,
        leading=4,
        block_bytes=8000,
    )
    assert_matches_reference(result, records, 12, 3)
    assert result.measured_share < 0.25


@pytest.mark.parametrize("leading", [0, 2, 9])
def test_ties_break_to_lowest_cluster_id_and_empty_clusters_keep_their_centroid(
    spark, leading
):
    records = list(
        enumerate((np.random.default_rng(1).integers(-1, 2, (200, 3)) / 256).tolist())
    )
    result = cluster_vectors(
        embeddings(spark, records).coalesce(2), 3, 14, 2, leading=leading
    )
    assert_matches_reference(result, records, 14, 2)
    reassigned_df = assign_vectors(
        embeddings(spark, records), result.centroids, leading=leading
    )
    assert collect_sorted(reassigned_df) == collect_sorted(result.assignments)
    assert 0 in result.sizes


@pytest.mark.parametrize("spread, offset", [(3, 0), (100, 0), (2, 10**8), (10**8, 0)])
def test_lower_bound_never_exceeds_distance(spread, offset):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-spread, spread + 1, (300, 8)) + offset
    rotation = PcaRotation(
        rng.normal(size=8), np.linalg.qr(rng.normal(size=(8, 8)))[0], leading=7
    )
    bounds = distance_lower_bounds(
        rotation.summarize(vectors).astype(np.float32), rotation.summarize(vectors[:30])
    )
    assert (bounds <= ((vectors[:30, None] - vectors) ** 2).sum(axis=2)).all()


def test_drops_invalid_vectors_and_keeps_valid_edge_case_rows(spark):
    large_value = 4e6
    valid_records = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (1, [0.25, 1.0]),
        (None, [-3.0, 2.0]),
    ]
    valid_records += [
        (vec_id, [large_value * (-1) ** vec_id, large_value * (-1) ** (vec_id // 2)])
        for vec_id in range(2, 30)
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [1.0, 2.0, None],
        [math.nan, 0.0],
        [0.0, -math.inf],
    ]
    embeddings_df = embeddings(
        spark, valid_records + list(enumerate(invalid_vectors, 100))
    )
    conflicting_df = embeddings_df.withColumns(
        {name: lit("extra") for name in ("cluster", "vector", "draw", "row", "a.b")}
    )

    result = cluster_vectors(conflicting_df, dimensions=2, clusters=1, rounds=1)
    assert_matches_reference(result, valid_records, 1, 1)
    assert result.inertias[0] > 2**63
    assert result.assignments.columns == [
        "vec_id",
        "vector",
        "draw",
        "row",
        "a.b",
        "cluster",
        "distance",
    ]
    assert collect_sorted(
        assign_vectors(conflicting_df, result.centroids)
    ) == collect_sorted(result.assignments)
    assert_matches_reference(
        cluster_vectors(embeddings_df, dimensions=2, clusters=40, rounds=1),
        valid_records,
        40,
        1,
    )


def test_clustering_is_exact_for_components_of_any_magnitude(spark):
    records = list(
        enumerate(
            [
                [0.5, 1.0],
                [1e7, 0.0],
                [3e38, -3e38],
                [1e30, 1.0],
                [-2.0, 4.0],
                [0.0, 1e-40],
            ]
        )
    )
    result = cluster_vectors(
        embeddings(spark, records).repartition(3),
        dimensions=2,
        clusters=2,
        rounds=2,
        leading=1,
    )
    assert_matches_reference(result, records, 2, 2)
    assert collect_sorted(
        assign_vectors(embeddings(spark, records), result.centroids)
    ) == collect_sorted(result.assignments)


def test_assigns_streaming_vectors_to_nearest_centroid(spark, tmp_path):
    rng = np.random.default_rng(3)
    centroids = rng.integers(-99, 99, (10, 16))
    points = rng.integers(-99, 99, (300, 16))
    input_path, output_path, checkpoint_path = (
        str(tmp_path / name) for name in ("landed", "assigned", "progress")
    )
    embeddings_df = embeddings(spark, list(enumerate((points / 256).tolist())))
    embeddings_df.write.parquet(input_path)
    stream_df = assign_vectors(
        spark.readStream.schema(embeddings_df.schema).parquet(input_path),
        centroids.tolist(),
        leading=6,
    )
    stream_df.writeStream.trigger(availableNow=True).start(
        output_path, checkpointLocation=checkpoint_path
    ).awaitTermination()

    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert collect_sorted(spark.read.parquet(output_path)) == [
        (vec_id, row.argmin(), row.min()) for vec_id, row in enumerate(distances)
    ]


def test_empty_input_produces_no_clusters(spark):
    result = cluster_vectors(embeddings(spark, []))
    assert (result.assignments.collect(), result.centroids) == ([], [])
    assert result.assignments.columns == ["vec_id", "cluster", "distance"]
    assert assign_vectors(embeddings(spark, []), [[0, 0]]).collect() == []
    with pytest.raises(ValueError, match="no centroid"):
        assign_vectors(embeddings(spark, []), result.centroids)
