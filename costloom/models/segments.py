"""Customer segmentation by storage workload mix.

Implements k-means with one aggregation per iteration. Spark ML's version samples initial centers
per partition and can produce empty clusters. This version samples by hashing customer ids, so the
result is independent of input partitioning, and it leaves no segment empty.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    count_if,
    expr,
    get,
    lit,
    log,
    pmod,
    sqrt,
    try_divide,
    xxhash64,
)

from costloom.functions.numbers import totals
from costloom.operators.footprint import STORAGE_WORKLOADS
from costloom.operators.licenses import TENANT
from costloom.operators.relational import literal_rows
from costloom.session import materialize

Center = list[float]


@dataclass(frozen=True)
class Segmentation:
    """Customer assignments (``segment``, ``distance``) and each segment's size and center."""

    members: DataFrame
    centers: DataFrame


def storage_profiles(footprint: DataFrame) -> DataFrame:
    """Return each customer's total ``stored_bytes`` and one share-of-total column per workload."""
    shares = [
        expr(
            f"double(sum(if(workload = '{name}', stored_bytes, 0))) / sum(stored_bytes) {name}"
        )
        for name in STORAGE_WORKLOADS
    ]
    by_tenant = footprint.where("stored_bytes > 0").groupBy(*TENANT)
    return by_tenant.agg(*totals("stored_bytes"), *shares)


def segment_tenants(
    footprint: DataFrame,
    n_segments: int = 6,
    tolerance: float = 0.005,
    max_iter: int = 200,
) -> Segmentation:
    """Cluster customers into ``n_segments`` segments, capped at the number of distinct profiles.

    Each center is the mean of its members. Iteration stops when the fraction of customers closer
    to another center than to their own is at most ``tolerance``.
    """
    # Shares are never null; marking them non-nullable keeps the distance codegen small enough to
    # compile.
    profiles = materialize(storage_profiles(footprint), "segments").fillna(
        0, STORAGE_WORKLOADS
    )
    initial_centers = _add_centers(profiles, [], n_segments)
    assignment_centers, means, sizes = _run_kmeans(
        profiles, initial_centers, tolerance, max_iter
    )
    members = profiles.withColumn(
        "segment", _nearest_center(assignment_centers)
    ).select(
        *TENANT,
        "stored_bytes",
        "segment",
        sqrt(get(_squared_distances(means), "segment")).alias("distance"),
    )
    rows = [
        {
            "segment": segment,
            "size": sizes[segment],
            **dict(zip(STORAGE_WORKLOADS, mean)),
        }
        for segment, mean in enumerate(means)
    ]
    shares_ddl = ", ".join(f"{name} double" for name in STORAGE_WORKLOADS)
    centers = literal_rows(
        footprint.sparkSession, rows, f"segment int, size bigint, {shares_ddl}"
    )
    return Segmentation(members, centers)


def _squared_distances(centers: list[Center]) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(STORAGE_WORKLOADS, center)
        )
        for center in centers
    )
    return expr(f"CAST(array({', '.join(distance_exprs)}) AS array<double>)")


def _nearest_center(centers: list[Center]) -> Column:
    distances = _squared_distances(centers)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _add_centers(
    profiles: DataFrame, centers: list[Center], n_centers: int
) -> list[Center]:
    """Add centers by k-means++ sampling, weighted by squared distance to the nearest center."""
    centers = list(centers)
    while len(centers) < n_centers:
        weight = array_min(_squared_distances(centers)) if centers else lit(1.0)
        uniform = (pmod(xxhash64(*TENANT, lit(len(centers))), 2**52) + 1) / 2**52
        sampled_row = (
            profiles.withColumn("key", try_divide(-log(uniform), weight))
            .where("key IS NOT NULL")
            .orderBy("key", *TENANT)
            .first()
        )
        if sampled_row is None:
            break
        centers.append([sampled_row[name] for name in STORAGE_WORKLOADS])
    return centers


def _run_kmeans(
    profiles: DataFrame, centers: list[Center], tolerance: float, max_iter: int
) -> tuple[list[Center], list[Center], list[int]]:
    """Run Lloyd's algorithm and return the assignment centers, cluster means and cluster sizes."""
    prev_centers, sizes = None, []
    for _ in range(max_iter):
        assigned = profiles.withColumn("segment", _nearest_center(centers))
        moved = (
            col("segment") != _nearest_center(prev_centers)
            if prev_centers
            else lit(True)
        )
        cluster_stats = assigned.groupBy("segment").agg(
            expr("count(*) AS size"),
            count_if(moved).alias("moved"),
            expr(
                f"array({', '.join(f'avg({name})' for name in STORAGE_WORKLOADS)}) AS mean"
            ),
        )
        clusters = sorted(cluster_stats.collect())
        if sum(row.moved for row in clusters) <= tolerance * sum(
            row.size for row in clusters
        ):
            return prev_centers or [], centers, sizes
        means = [row.mean for row in clusters]
        sizes = [row.size for row in clusters]
        prev_centers = centers if len(means) == len(centers) else None
        centers = _add_centers(profiles, means, len(centers))
    raise RuntimeError(f"the segments did not settle within {max_iter} steps")
