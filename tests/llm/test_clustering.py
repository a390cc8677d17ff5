"""Tests for subvector dictionary encoding and clustering, checked against pure-Python k-means."""

import math
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from costloom.llm.clustering import SubvectorPage, cluster_vectors
from costloom.llm.queries import vector_clusters
from costloom.llm.queries_sql import VECTOR_CLUSTERS
from tests.llm.support import run_sample_sql
from tests.support import assert_same_table, get_data_folder, collect_sorted_rows


def embeddings(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    values = pa.array(list(vectors), pa.list_(pa.float64()))
    extra_columns = dict.fromkeys(("id", "vector", "cluster"), ids)
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": values, **extra_columns})
    )


def reference_k_means(vectors, k, rounds):
    points = [[math.floor(1024 * x) for x in vector] for vector in vectors]
    hash_order = sorted(
        range(len(points)), key=lambda i: sha256(b"0:%d" % i).hexdigest()
    )
    centroids = [points[i] for i in hash_order[:k]]

    def find_nearest_centroid(point):
        distances = (
            sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids
        )
        return min((distance, cluster) for cluster, distance in enumerate(distances))[
            ::-1
        ]

    for _ in range(rounds):
        labels = [find_nearest_centroid(point)[0] for point in points]
        for cluster in set(labels):
            members = [
                point for point, label in zip(points, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return centroids, [find_nearest_centroid(point) for point in points]


def assert_matches_reference(spark, vectors, k, rounds, **options):
    centroids, assignments = reference_k_means(vectors, k, rounds)
    embeddings_df = embeddings(spark, vectors).repartition(3)
    result = cluster_vectors(
        embeddings_df, k, len(vectors[0]), rounds=rounds, **options
    )
    assert result.centroids == centroids
    assert collect_sorted_rows(result.assignments) == [
        (i, cluster, distance if distance < 2**63 else None)
        for i, (cluster, distance) in enumerate(assignments)
    ]
    distances = [
        [d for label, d in assignments if label == cluster]
        for cluster in range(len(centroids))
    ]
    assert (result.sizes, result.inertias) == (
        list(map(len, distances)),
        list(map(sum, distances)),
    )
    return result


@pytest.mark.parametrize("largest", [3, 127, 128, 2**31, 2**70])
def test_page_deduplicates_subvectors_and_round_trips(largest):
    vectors = np.random.default_rng(0).choice(
        [-largest * 1.0, -0.0, 0.0, largest * 1.0], (500, 7)
    )
    page = SubvectorPage.from_bytes(SubvectorPage.encode(vectors, 3).to_bytes())
    assert np.diff(page.offsets).tolist() == [27, 27, 3]
    decoded = np.hstack(page.entries[page.offsets[:-1, None] + page.codes])
    assert np.array_equal(decoded[:, :7], vectors)


@pytest.mark.parametrize(
    ("block_dimensions", "page_rows", "rounds"), [(4, 8192, 3), (1, 16, 0)]
)
def test_random_vectors_match_reference(spark, block_dimensions, page_rows, rounds):
    vectors = np.random.default_rng(1).normal(size=(300, 10))
    options = {"block_dimensions": block_dimensions, "page_rows": page_rows}
    assert_matches_reference(spark, vectors, 5, rounds, **options)


def test_breaks_ties_by_lowest_cluster_id_and_keeps_empty_clusters(spark):
    vectors = np.random.default_rng(2).integers(-1, 2, (200, 3)) / 1024
    vectors[::2] = vectors[0]
    assert 0 in assert_matches_reference(spark, vectors, 8, 4, block_dimensions=2).sizes


def test_large_components_do_not_lose_precision(spark):
    vectors = np.random.default_rng(3).normal(size=(40, 5))
    vectors *= np.tile([1, 1, 1e6, 3e6, 1e12, 1, 1, 3e38], 5)[:, None]
    assert_matches_reference(spark, vectors, 6, 3, page_rows=2)


def test_handles_invalid_duplicate_and_fewer_than_k_vectors(spark):
    invalid = [
        None,
        [],
        [1.0],
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
        [1.0] * 100_000,
    ]
    embeddings_df = embeddings(
        spark, [*invalid, [0.0, 0.0], [0.0, 0.0], [1.0, -0.5]], [*range(7), 9, 9, None]
    )
    result = cluster_vectors(embeddings_df, 8, 2)
    assert result.centroids == [[0, 0], [0, 0], [1024, -512]]
    assert collect_sorted_rows(result.assignments) == [
        (None, 2, 0),
        (9, 0, 0),
        (9, 0, 0),
    ]
    empty_result = cluster_vectors(embeddings_df.limit(0), 8, 2)
    assert empty_result.centroids == [] and empty_result.assignments.count() == 0


def test_sample_vector_clusters_match_reference_sql(spark):
    actual = vector_clusters(spark, get_data_folder("sf0.1")).toArrow()
    assert_same_table(actual, run_sample_sql(VECTOR_CLUSTERS, "sf0.1", "embeddings"))
