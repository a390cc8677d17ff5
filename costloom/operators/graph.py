"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from costloom.operators.relational import union_all
from costloom.operators.skew import lookup_join
from costloom.session import materialize


def connected_components(edge_list: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Find the connected components of an undirected graph of ``(node, other)`` edges.

    Each connected node gets its component's smallest node as ``group_id``, the ``group_size`` and
    its degree as ``neighbors``. Each ``within`` partition is treated as a separate graph.

    Each iteration contracts every node into the lowest-hash node among itself and its neighbors,
    shrinking the graph by a constant factor regardless of topology. The iteration count is thus
    logarithmic even for long paths, and a component drops out once contracted to a single node.
    """
    node_keys = [*within, "node"]
    symmetric_sql = (
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    edges = materialize(
        edge_list.where("node != other").selectExpr(*within, symmetric_sql).distinct(),
        "components",
    )
    members = edges.groupBy(*node_keys).agg(
        expr("node AS member"), expr("count(*) AS neighbors")
    )
    converged = []
    for seed in count():
        if edges.isEmpty():
            break
        state = materialize(_contract_graph(edges, members, within, seed), "components")
        edges = state.where("other IS NOT NULL").select(*node_keys, "other")
        members = state.where("is_open").select(*node_keys, "member", "neighbors")
        converged.append(state.where("NOT is_open").select(*members.columns))

    labeled = union_all([*converged, members])
    components = labeled.groupBy(*node_keys).agg(
        expr("min(member) AS group_id"), expr("count(*) AS group_size")
    )
    return lookup_join(labeled, components, node_keys, spread_by=["member"]).selectExpr(
        *within, "member AS node", "group_id", "group_size", "neighbors"
    )


def _contract_graph(
    edges: DataFrame, members: DataFrame, within: Sequence[str], seed: int
) -> DataFrame:
    """Contract once, unioning remaining edges and relabeled members to be materialized together."""
    node_keys = [*within, "node"]
    parent_sql = f"""least(
        min(struct(xxhash64({seed}, other) AS rank, other AS id)),
        struct(xxhash64({seed}, node) AS rank, node AS id)).id AS parent"""
    parents = edges.groupBy(*node_keys).agg(expr(parent_sql))

    def relabel_and_reverse(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, parents, node_keys, "left", spread_by=["other"])
        return joined.selectExpr(*within, "other AS node", "parent AS other")

    contracted = (
        relabel_and_reverse(relabel_and_reverse(edges))
        .where("node != other")
        .distinct()
    )
    relabeled = lookup_join(
        members, parents, node_keys, "left", spread_by=["member"]
    ).selectExpr(
        *within,
        "coalesce(parent, node) AS node",
        "member",
        "neighbors",
        "parent IS NOT NULL AS is_open",
    )
    return union_all([contracted, relabeled])
