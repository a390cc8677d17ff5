"""Connected components of an edge table, computed by recursive per-partition graph contraction."""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from costloom.llm.arrays import splitmix64
from costloom.llm.steps import Materializer
from costloom.operators.skew import lookup_join

EDGES_PER_TASK = 500_000


def label_components(
    edges: DataFrame,
    materialize: Materializer,
    links_per_task: int = EDGES_PER_TASK,
    level: int = 0,
) -> DataFrame:
    """Label every ``node`` of the materialized edges ``(a, b)`` with its ``component``.

    A component is identified by one of its nodes. Edges are partitioned evenly, so high-degree
    nodes do not cause skew. Each task elects a leader for each local component, and every node is
    assigned to its lowest-ranked leader. Ranks are pseudorandom, which shrinks any graph, including
    long chains, by a constant factor per level.
    """
    num_partitions = max(1, ceil(edges.count() / links_per_task))
    leaders = materialize(
        edges.select("a", "b")
        .repartition(num_partitions)
        .mapInArrow(
            lambda batches: _find_local_leaders(batches, level),
            "node long, leader long, rank long",
        )
        .groupBy("node")
        .agg(min_by("leader", "rank").alias("component"))
    )
    if num_partitions == 1:
        return leaders

    def relabel_and_reverse(df: DataFrame) -> DataFrame:
        joined = lookup_join(
            df, leaders.withColumnRenamed("node", "a"), ["a"], spread_by=["b"]
        )
        return materialize(joined.selectExpr("b AS a", "component AS b").distinct())

    contracted_edges = relabel_and_reverse(relabel_and_reverse(edges)).where("a != b")
    leader_labels = label_components(
        contracted_edges, materialize, links_per_task, level + 1
    ).toDF("component", "top")
    return lookup_join(
        leaders, leader_labels, ["component"], "left", spread_by=["node"]
    ).selectExpr("node", "coalesce(top, component) AS component")


def _find_local_leaders(
    batches: Iterable[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    endpoints = np.concatenate(edge_arrays, axis=1).ravel()
    ranks, first_indices, codes = np.unique(
        splitmix64(endpoints, seed).view(np.int64),
        return_index=True,
        return_inverse=True,
    )
    nodes = endpoints[first_indices]
    parent = np.arange(len(ranks))
    a, b = codes.reshape(2, -1)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[a] != parent[b]
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]
    yield pa.record_batch(
        {"node": nodes, "leader": nodes[parent], "rank": ranks[parent]}
    )
