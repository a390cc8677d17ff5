"""Test recall, exact scores and tie-breaking of the tree search against brute force."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from costloom.llm.kmeans_tree import KMeansTree
from costloom.llm.neighbors import (
    Shard,
    VectorIndex,
    SearchBudget,
    find_nearest_neighbors,
    filter_valid_vectors,
)
from costloom.llm.queries import nearest_vectors
from tests.llm.support import records, load_sample_rows
from tests.support import get_data_folder


def embeddings(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    values = pa.array(list(vectors), pa.list_(pa.float64()))
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": values, "score": ids})
    )


def find_exact_neighbors(vectors: np.ndarray, query_id: int, k: int) -> list[int]:
    scores = (vectors * vectors[query_id]).sum(axis=1)
    return [
        vec_id for vec_id in np.argsort(-scores, kind="stable") if vec_id != query_id
    ][:k]


def compute_recall(rows: list[dict], vectors: np.ndarray, k: int) -> float:
    neighbors = defaultdict(list)
    for row in rows:
        neighbors[row["query_id"]].append(row["vec_id"])
        assert row["rank"] == len(neighbors[row["query_id"]])
        assert row["score"] == pytest.approx(
            vectors[row["query_id"]] @ vectors[row["vec_id"]], 1e-12
        )
    assert neighbors.keys() == set(range(0, len(vectors), 20))
    assert all(len(set(ids)) == k for ids in neighbors.values())
    hits = [
        len({*ids} & {*find_exact_neighbors(vectors, query_id, k)})
        for query_id, ids in neighbors.items()
    ]
    return sum(hits) / (k * len(neighbors))


def get_leaf_sizes(index: VectorIndex) -> np.ndarray:
    shards = (Shard.from_bytes(row["content"]) for row in records(index.shards))
    return np.concatenate([np.diff(shard.bounds) for shard in shards])


def test_traversal_visits_every_leaf_once():
    sample = np.random.default_rng(0).normal(size=(900, 8))
    tree = KMeansTree.fit(sample, branching=4, leaf_size=20)
    assert sorted(tree.best_bins(sample[0])) == sorted(set(tree.leaves_of(sample)))


def test_ranks_unnormalized_vectors_by_inner_product(spark):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(30, 16))
    vectors = centers[np.arange(3000) % 29] + rng.normal(size=(3000, 16)) / 4
    vectors *= rng.lognormal(0, 0.5, (3000, 1))
    df = embeddings(spark, vectors)
    rows = records(
        find_nearest_neighbors(df, df.where("vec_id % 20 = 0"), 10), "query_id", "rank"
    )
    assert compute_recall(rows, vectors, 10) == pytest.approx(
        rows[0]["measured_recall"]
    )
    assert rows[0]["measured_recall"] >= 0.96


def test_splits_duplicate_vectors_across_shards_and_breaks_ties_by_lowest_id(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 8))
    vectors[::3] = 2 * vectors[0]
    valid_df = filter_valid_vectors(embeddings(spark, vectors), "vec_id", "embedding")
    index = VectorIndex.build(valid_df, leaf_rows=16, block_rows=25)
    router = index.routers.value[8]
    assert np.diff(router.shards).max() >= 8 and max(get_leaf_sizes(index)) <= 16
    queries = valid_df.where("id % 10 = 0")
    neighbor_ids = [
        row["id"] for row in records(index.search(queries, 5), "query_id", "rank")
    ]
    assert neighbor_ids == [
        vec_id
        for query_id in range(0, 600, 10)
        for vec_id in find_exact_neighbors(vectors, query_id, 5)
    ]
    assert (
        index.calibrate(queries, 5, 0.9).visits.cells
        < np.count_nonzero(router.sizes) / 2
    )
    assert index.search(queries, 40, SearchBudget(1, 1)).count() == 60 * 40


def test_index_scales_beyond_sample_size_with_decreasing_scan_fraction(spark):
    scan_fractions, shard_visit_rates = [], []
    for count in (3_000, 18_000):
        rng = np.random.default_rng(count)
        centers = rng.normal(size=(count // 500, 24))
        vectors = (
            centers[rng.integers(len(centers), size=count)]
            + rng.normal(size=(count, 24)) / 5
        )
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        valid_df = filter_valid_vectors(
            embeddings(spark, vectors), "vec_id", "embedding"
        )
        index = VectorIndex.build(
            valid_df, leaf_rows=32, block_rows=400, sample_values=24 * 150
        )
        assert max(get_leaf_sizes(index)) <= 32 and sum(get_leaf_sizes(index)) == count
        assert max(index.routers.value[24].sizes) <= 800

        queries = valid_df.where("id % 20 = 0")
        budget = index.calibrate(queries, 10, 0.95).visits
        candidates = index.candidates(queries, 10, budget).toPandas()
        top_k = candidates.sort_values(["score", "id"], ascending=[False, True])
        top_k = top_k.groupby("query_id").head(10)
        top_k = top_k.assign(
            vec_id=top_k["id"], rank=top_k.groupby("query_id").cumcount() + 1
        )
        assert compute_recall(top_k.to_dict("records"), vectors, 10) >= 0.9
        shard_visits = candidates.drop_duplicates(["query_id", "shard"])
        scan_fractions.append(shard_visits["scanned"].sum() / (count * count / 20))
        shard_visit_rates.append(len(shard_visits) / count)
    assert (
        scan_fractions[1] < scan_fractions[0] / 2
        and shard_visit_rates[1] < 3 * shard_visit_rates[0]
    )


def test_searches_only_vectors_of_same_dimension(spark):
    vectors = [
        [1.0, 0.0],
        [2.0, 0.0],
        [0.0, 3.0],
        [1.0, 1.0, 1.0],
        [1.0, 2.0, 3.0],
        [4.0],
    ]
    df = embeddings(spark, vectors, [0, 1, 2, 20, 21, 40])
    neighbors = find_nearest_neighbors(df, df.where("vec_id % 20 = 0")).drop(
        "measured_recall"
    )
    assert sorted(neighbors.collect()) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 0.0),
        (20, 1, 21, 6.0),
    ]


def test_ignores_invalid_rows(spark):
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_vectors = [[1.0, 0.0], [1.0, 0.0], [2.0, 1.0], [-1.0, 0.0], [5.0, 5.0]]
    df = embeddings(
        spark, edge_cases + valid_vectors, [*range(10, 17), 0, 0, 1, 2, None]
    )
    neighbors = find_nearest_neighbors(df, df.where("vec_id NOT IN (1, 2)"))
    assert sorted(neighbors.drop("measured_recall").collect()) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, -1.0),
    ]
    assert find_nearest_neighbors(df.limit(0), df).count() == 0


def test_recall_on_sample_embeddings(spark):
    vectors = np.array(
        [row["embedding"] for row in load_sample_rows("sf0.1", "embeddings")]
    )
    rows = records(nearest_vectors(spark, get_data_folder("sf0.1")), "query_id", "rank")
    assert compute_recall(rows, vectors, 20) >= 0.95
