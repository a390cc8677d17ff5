"""Approximate nearest neighbor search by inner product, using a hierarchical k-means tree.

The upper levels of the tree, the *router*, are broadcast. Its leaves are *cells*, and executors
split each oversized cell until it fits in a *shard*. A shard is stored as a single row containing
its vectors and the lower levels of the tree, fitted on all of those vectors. This keeps leaves
small regardless of dataset size.

Each query traverses the router in best-bin-first order and is routed to the shards of its top
cells, where the traversal continues. The number of cells and leaves to probe is calibrated against
an exact search.

A row is dropped if its id is null, or its vector is null, all zero, or contains a null or
non-finite value. Rows are deduplicated by id, keeping the lexicographically smallest vector. Each
vector dimension has its own tree, and queries only match vectors of the same dimension.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil, inf
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    xxhash64,
)

from costloom.llm.arrays import (
    arrays_from_bytes,
    arrays_to_bytes,
    sizes_to_offsets,
    positions_within_groups,
)
from costloom.llm.kmeans_tree import KMeansTree
from costloom.llm.steps import bounded_sample, keep, limit_arrow_batch_size, workspace
from costloom.operators.relational import top_per_group
from costloom.operators.skew import lookup_join

_ROUTE_SCHEMA = "id long, vector array<double>, shard long, turn long"
_CANDIDATE_SCHEMA = "query_id long, id long, score double, shard long, turn long, visit long, scanned long"
_QUERY_BATCH_SIZE = 128
_FEWEST_SAMPLED_PER_CELL = 8
_SAMPLED_PER_CELL = 256
_WIDTH_GROWTH_FACTOR = 1.1


class SearchBudget(NamedTuple):
    """Per-query limits: probe the top ``cells`` cells, and ``leaves / n`` leaves in the n-th."""

    cells: float
    leaves: float


EXHAUSTIVE_SEARCH = SearchBudget(inf, inf)


class Calibration(NamedTuple):
    """A calibrated search budget and the recall it achieved on the sampled queries."""

    visits: SearchBudget
    recall: float


def find_nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    recall: float = 0.96,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Index ``vectors``, calibrate to ``recall`` and search for every row of ``queries``.

    Returns ``query_id``, a 1-based ``rank``, the neighbor's id, its exact ``score`` and the
    ``measured_recall``. A query's own id is excluded, and ties go to the smaller id. Other
    columns are ignored. The result is empty if there are no vectors or no queries.
    """
    index = VectorIndex.build(filter_valid_vectors(vectors, id_col, vector_col))
    valid_queries = keep(filter_valid_vectors(queries, id_col, vector_col), "queries")
    calibration = index.calibrate(valid_queries, k, recall)
    return index.search(valid_queries, k, calibration.visits).select(
        *("query_id", "rank", col("id").alias(id_col), "score"),
        lit(calibration.recall).alias("measured_recall"),
    )


def filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return finite, non-zero vectors, deduplicated to one ``vector`` of doubles per ``id``."""
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return (
        df.select(col(id_col).cast("long"), col(vector_col).cast("array<double>"))
        .toDF("id", "vector")
        .where(f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)")
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


class Router(NamedTuple):
    """The routing tree for one vector dimension, with each node's row count and shard id range."""

    tree: KMeansTree
    sizes: list[int]
    shards: np.ndarray


class Shard(NamedTuple):
    """A subtree and its vectors. Node i holds ``vectors[bounds[i]:bounds[i + 1]]``."""

    tree: KMeansTree
    bounds: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def from_bytes(cls, serialized: bytes) -> Self:
        """Deserialize a shard written by ``to_bytes``."""
        *tree_arrays, bounds, ids, vectors = arrays_from_bytes(serialized)
        return cls(KMeansTree.from_arrays(*tree_arrays), bounds, ids, vectors)

    def to_bytes(self) -> bytes:
        """Serialize the shard to a single binary value."""
        return arrays_to_bytes(
            *self.tree.to_arrays(), self.bounds, self.ids, self.vectors
        )


@dataclass(frozen=True)
class VectorIndex:
    """A ``Router`` per vector dimension, and each ``shard`` with its serialized ``content``."""

    routers: Broadcast
    shards: DataFrame
    block_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        branching: int = 16,
        leaf_rows: int = 128,
        block_rows: int = 8192,
        sample_values: int = 1 << 21,
        router_values: int = 1 << 24,
    ) -> Self:
        """Index the output of ``filter_valid_vectors``, with at most ``leaf_rows`` rows per leaf.

        A task holds up to roughly ``block_rows`` vectors, and as many queries during a search. Each
        cell split samples up to roughly ``sample_values`` scalars, and splits add at most
        ``router_values`` scalars to the routers. A cell that cannot be split, because of these
        limits or because its vectors are identical, is hash-partitioned across several shards.
        """
        spark = vectors.sparkSession
        limit_arrow_batch_size(spark)

        def build_shard(table: pa.Table) -> pa.Table:
            table = table.sort_by("id")
            ids = table["id"].to_numpy()
            matrix = _to_matrix(table["vector"])
            tree, leaves = KMeansTree.file(matrix, branching, leaf_rows)
            order = np.argsort(leaves, kind="stable")
            bounds = sizes_to_offsets(np.bincount(leaves, minlength=len(tree.children)))
            content = Shard(tree, bounds, ids[order], matrix[order]).to_bytes()
            return pa.table({"shard": table["shard"][:1], "content": [content]})

        with workspace(spark, "index") as materialize:
            df = materialize(vectors)
            capacity = min(
                block_rows, max(leaf_rows, 2 * df.count() // _min_task_count(df))
            )
            local_routers = _build_routers(
                df, capacity, branching, sample_values, router_values
            )
            routers = spark.sparkContext.broadcast(local_routers)

            @arrow_udf("long")
            def assign_shard_ids(batch: pa.Array, id_hashes: pa.Array) -> pa.Array:
                shards = np.zeros(len(batch), np.int64)
                for dim, indices, matrix in _group_by_dimension(batch):
                    tree, _, bounds = routers.value[dim]
                    cells = tree.leaves_of(matrix)
                    shard_counts = np.maximum(bounds[cells + 1] - bounds[cells], 1)
                    shards[indices] = (
                        bounds[cells] + id_hashes.to_numpy()[indices] % shard_counts
                    )
                return pa.array(shards)

            shards_df = (
                df.withColumn("shard", assign_shard_ids("vector", xxhash64("id")))
                .groupBy("shard")
                .applyInArrow(build_shard, "shard long, content binary")
            )
            return cls(routers, keep(shards_df, "index", wide=True), block_rows)

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 400
    ) -> Calibration:
        """Increase the search budget until ``sample_size`` sampled queries reach ``recall``.

        Half of the allowed recall loss is allocated to the cell limit, the rest to the leaf limit.
        """
        if not 0 < recall <= 1:
            raise ValueError("recall must be in (0, 1]")
        sampled_queries = keep(bounded_sample(queries, sample_size, "id"), "probes")
        ground_truth = self.search(sampled_queries, k).select("turn", "visit").collect()
        cell_ranks, leaf_ranks = np.array(ground_truth or [(1, 1)]).T
        max_cells = _choose_search_width(cell_ranks, (1 + recall) / 2)
        required_leaves = np.where(
            cell_ranks <= max_cells, (leaf_ranks - 1) * cell_ranks + 1, inf
        )
        max_leaves = _choose_search_width(required_leaves, recall)
        return Calibration(
            SearchBudget(max_cells, max_leaves),
            float(np.mean(required_leaves <= max_leaves)),
        )

    def search(
        self, queries: DataFrame, k: int, budget: SearchBudget = EXHAUSTIVE_SEARCH
    ) -> DataFrame:
        """Return the top ``k`` of each query's ``candidates``, with their ``rank``."""
        order = [desc("score"), "id"]
        top_k = top_per_group(
            self.candidates(queries, k, budget), ["query_id"], order, k
        )
        return top_k.withColumnRenamed("place", "rank")

    def candidates(self, queries: DataFrame, k: int, budget: SearchBudget) -> DataFrame:
        """Return each query's top ``k`` among the rows ``scanned`` in each ``shard`` it probes.

        ``turn`` and ``visit`` are the probe ranks of the cell and of the leaf within it. A query
        keeps probing until it has seen more than ``k`` rows. A shard is replicated once per
        ``block_rows`` queries routed to it; shards with no queries are not shuffled for scanning.
        """
        if k < 1:
            raise ValueError("k must be positive")
        routers = self.routers
        n_tasks = ceil(queries.count() / self.block_rows)
        routes = queries.repartition(max(n_tasks, _min_task_count(queries))).mapInArrow(
            lambda batches: _route_queries(batches, routers.value, budget.cells, k),
            _ROUTE_SCHEMA,
        )
        routes = keep(routes, "routes")
        n_replicas = F.ceil(count("*") / self.block_rows).alias("copies")
        replica_counts = keep(routes.groupBy("shard").agg(n_replicas), "routes")
        salted_queries = lookup_join(
            routes, replica_counts, ["shard"], rows_per_task=self.block_rows
        )
        salted_queries = salted_queries.withColumn(
            "copy", pmod(xxhash64("id"), "copies")
        )
        replicas = lookup_join(
            self.shards, replica_counts, ["shard"], spread_by=["shard"]
        )
        replicas = replicas.selectExpr(
            "shard", "explode(sequence(0L, copies - 1)) AS copy", "content"
        )
        return (
            salted_queries.groupBy("shard", "copy")
            .cogroup(replicas.groupBy("shard", "copy"))
            .applyInArrow(
                lambda left, right: _search_shard(left, right, budget.leaves, k),
                _CANDIDATE_SCHEMA,
            )
        )


def _build_routers(
    df: DataFrame, capacity: int, branching: int, sample_values: int, router_budget: int
) -> dict[int, Router]:
    """Split cells with over twice ``capacity`` rows on executors until no more can be split."""
    trees, attempted = {}, set()
    while True:
        broadcast_trees = df.sparkSession.sparkContext.broadcast(trees)
        cells = _assign_cell(broadcast_trees) if trees else expr("0L")
        assigned_df = df.withColumns({"length": F.size("vector"), "cell": cells})
        sizes = assigned_df.groupBy("length", "cell").count().collect()
        oversized = [
            cell
            for cell in sizes
            if cell["count"] > 2 * capacity and cell[:2] not in attempted
        ]
        for dim, _, _ in sizes:
            trees.setdefault(
                dim, KMeansTree(np.zeros((1, dim)), np.zeros(1), [range(0)])
            )
        if not oversized or router_budget <= 0:
            return _assign_shards(trees, sizes, capacity)
        attempted.update(cell[:2] for cell in oversized)

        subtrees = defaultdict(dict)
        for dim, cell, serialized in _split_oversized_cells(
            assigned_df, oversized, capacity, branching, sample_values
        ):
            subtree = KMeansTree.from_arrays(*arrays_from_bytes(serialized))
            if (router_budget := router_budget - subtree.centers.size) < 0:
                break
            subtrees[dim][cell] = subtree
        trees = {dim: tree.grafted(subtrees[dim]) for dim, tree in trees.items()}


def _assign_cell(trees: Broadcast) -> Column:
    @arrow_udf("long")
    def find_cells(batch: pa.Array) -> pa.Array:
        cells = np.zeros(len(batch), np.int64)
        for dim, indices, matrix in _group_by_dimension(batch):
            cells[indices] = trees.value[dim].leaves_of(matrix)
        return pa.array(cells)

    return find_cells.asNondeterministic()("vector")


def _split_oversized_cells(
    df: DataFrame,
    oversized: Sequence[tuple],
    capacity: int,
    branching: int,
    sample_values: int,
) -> Iterator[tuple[int, int, bytes]]:
    """Fit a subtree for each oversized cell on an executor, using a sample of the cell's rows."""
    dims, cells, sizes = np.array(oversized).T
    fractions = np.minimum(
        min(1, _SAMPLED_PER_CELL / capacity), sample_values / dims / sizes
    )
    sample_rates = pa.table({"length": dims, "cell": cells, "share": fractions})

    def fit_subtree(sample: pa.Table) -> pa.Table:
        per_cell = max(
            _FEWEST_SAMPLED_PER_CELL, int(sample["share"][0].as_py() * capacity)
        )
        tree = KMeansTree.fit(
            _to_matrix(sample.sort_by("id")["vector"]), branching, per_cell
        )
        serialized = pa.array([arrays_to_bytes(*tree.to_arrays())])
        return (
            sample.select(["length", "cell"])
            .slice(0, 1)
            .append_column("tree", serialized)
        )

    subtrees = (
        df.join(
            broadcast(df.sparkSession.createDataFrame(sample_rates)), ["length", "cell"]
        )
        .where(f"pmod(xxhash64(id, cell), {2**40}) < share * {2**40}")
        .groupBy("length", "cell")
        .applyInArrow(fit_subtree, "length int, cell long, tree binary")
    )
    return (
        keep(subtrees, "index", wide=True).orderBy("length", "cell").toLocalIterator()
    )


def _assign_shards(
    trees: Mapping[int, KMeansTree], cells: Iterable[tuple], capacity: int
) -> dict[int, Router]:
    """Assign a contiguous range of shard ids to each cell."""
    sizes = {dim: [0] * len(tree.children) for dim, tree in sorted(trees.items())}
    for dim, cell, size in cells:
        sizes[dim][cell] = size
    routers, next_shard_id = {}, 0
    for dim, node_sizes in sizes.items():
        bounds = next_shard_id + sizes_to_offsets(-(-np.array(node_sizes) // capacity))
        routers[dim], next_shard_id = Router(trees[dim], node_sizes, bounds), bounds[-1]
    return routers


def _min_task_count(df: DataFrame) -> int:
    """Return the minimum number of tasks needed to keep the cluster busy."""
    return 2 * df.sparkSession.sparkContext.defaultParallelism


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _group_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(dimension, row indices, matrix)`` for each distinct vector dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims).tolist():
        indices = np.flatnonzero(dims == dim)
        yield dim, indices, _to_matrix(vectors.take(indices))


def _choose_search_width(required_widths: np.ndarray, recall: float) -> int:
    width = 1
    while np.mean(required_widths <= width) < recall:
        width = ceil(width * _WIDTH_GROWTH_FACTOR)
    return width


def _walk(
    tree: KMeansTree,
    sizes: Sequence[int],
    queries: np.ndarray,
    limits: Iterable[float],
    k: int,
) -> np.ndarray:
    """Return the query index, leaf and rank of each probe, up to each query's rank in ``limits``.

    Empty leaves are skipped, and every probe has rank 1 until more than ``k`` rows have been seen.
    """
    probes = []
    for query_idx, (query, limit) in enumerate(zip(queries, limits)):
        rows_seen = 0
        for position, leaf in enumerate(
            (leaf for leaf in tree.best_bins(query) if sizes[leaf]), 1
        ):
            if (rank := position if rows_seen > k else 1) > limit:
                break
            probes += query_idx, leaf, rank
            rows_seen += sizes[leaf]
    return np.array(probes, np.int64).reshape(-1, 3).T


def _route_queries(
    batches: Iterable[pa.RecordBatch],
    routers: Mapping[int, Router],
    max_cells: float,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and shard, covering the shards of each query's top cells."""
    for batch in batches:
        for start in range(0, len(batch), _QUERY_BATCH_SIZE):
            sub_batch = batch.slice(start, _QUERY_BATCH_SIZE)
            for dim, indices, matrix in _group_by_dimension(sub_batch["vector"]):
                if dim not in routers:
                    continue
                tree, sizes, bounds = routers[dim]
                rows, cells, ranks = _walk(
                    tree, sizes, matrix, [max_cells] * len(indices), k
                )
                n_shards = bounds[cells + 1] - bounds[cells]
                shards = np.repeat(bounds[cells], n_shards) + positions_within_groups(
                    n_shards
                )
                yield (
                    sub_batch.take(np.repeat(indices[rows], n_shards))
                    .append_column("shard", pa.array(shards))
                    .append_column("turn", pa.array(np.repeat(ranks, n_shards)))
                )


def _search_shard(
    queries: pa.Table, shard: pa.Table, max_leaves: float, k: int
) -> pa.Table:
    """Return each query's top ``k`` matches from the leaves it probes in one shard."""
    if not len(queries) or not len(shard):
        return pa.table({})
    tree, bounds, ids, vectors = Shard.from_bytes(shard["content"][0].as_py())
    sizes = np.diff(bounds)
    max_abs = np.abs(vectors).max()
    results = []
    for batch in queries.to_batches(_QUERY_BATCH_SIZE):
        query_ids = batch["id"].to_numpy()
        query_matrix = _to_matrix(batch["vector"])
        limits = np.ceil(max_leaves / batch["turn"].to_numpy()).tolist()
        query_idx, leaves, leaf_ranks = _walk(
            tree, sizes.tolist(), query_matrix, limits, k
        )
        probe_counts = np.bincount(query_idx)
        slots = positions_within_groups(probe_counts)
        approx_scores = np.full((len(batch), probe_counts.max(), sizes.max()), -np.inf)
        for leaf in np.unique(leaves):
            probes = np.flatnonzero(leaves == leaf)
            span = slice(bounds[leaf], bounds[leaf + 1])
            products = query_matrix[query_idx[probes]] @ vectors[span].T
            products[query_ids[query_idx[probes], None] == ids[span]] = -np.inf
            approx_scores[query_idx[probes], slots[probes], : sizes[leaf]] = products

        # Rounding in matrix products varies by position, so rescore the candidates in or near the
        # top k with a fixed summation order.
        effective_k = min(k, approx_scores[0].size)
        cutoff = np.partition(
            approx_scores.reshape(len(batch), -1), -effective_k, axis=1
        )[:, -effective_k]
        cutoff -= 1e-12 * np.abs(query_matrix).sum(axis=1) * max_abs
        rows, slot, position = np.nonzero(
            (approx_scores >= cutoff[:, None, None]) & (approx_scores > -np.inf)
        )
        probe_idx = sizes_to_offsets(probe_counts)[rows] + slot
        vector_idx = bounds[leaves[probe_idx]] + position
        scores = np.zeros(len(rows))
        for left, right in zip(query_matrix.T, vectors.T):
            scores += left[rows] * right[vector_idx]
        top_k = np.lexsort((ids[vector_idx], -scores, rows))[
            positions_within_groups(np.bincount(rows)) < k
        ]

        rows = rows[top_k]
        result = {
            "query_id": query_ids[rows],
            "id": ids[vector_idx[top_k]],
            "score": scores[top_k],
        }
        result |= {name: batch[name].take(rows) for name in ("shard", "turn")}
        scanned = np.bincount(query_idx, sizes[leaves]).astype(np.int64)
        results.append(
            pa.table(
                {
                    **result,
                    "visit": leaf_ranks[probe_idx[top_k]],
                    "scanned": scanned[rows],
                }
            )
        )
    return pa.concat_tables(results)
