"""Approximate device statistics for capacity planning, using fixed-size mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    when,
    xxhash64,
)

from costloom.functions.numbers import totals
from costloom.operators.relational import literal_rows, union_all, explode_values

_PLATFORM = "coalesce(cplatform, '') AS platform"


def platform_users(devices: DataFrame, precision: int = 14) -> DataFrame:
    """Count devices and estimate distinct users and customers, per platform and overall.

    The HyperLogLog sketches have ``2 ** precision`` registers, for a standard error of 0.8% by
    default. The total row merges the per-platform sketches, so the devices are scanned once.
    """
    id_cols = {"user_estimate": "user_id", "customer_estimate": "customerid"}
    sketches = devices.groupBy(expr(_PLATFORM)).agg(
        expr("count(*) AS device_count"),
        *(
            hll_sketch_agg(
                when(isnotnull(column), xxhash64("shard", column)), precision
            ).alias(name)
            for name, column in id_cols.items()
        ),
    )
    total_row = literal_rows(
        devices.sparkSession, [{"is_total": True}], "is_total boolean"
    )
    return (
        union_all([explode_values(sketches, "is_total", [False, True]), total_row])
        .groupBy(expr("if(is_total, '', platform) AS platform"), "is_total")
        .agg(
            *totals("device_count"),
            *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in id_cols),
        )
    )


def device_size_quantiles(devices: DataFrame, sketch_size: int = 4096) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the max of stored bytes, by shard and platform.

    The KLL sketch stores sizes as 64-bit integers, so every estimate is an observed value. Its
    rank error is under 0.1% at the default ``sketch_size``.
    """
    quantiles_sql = "kll_sketch_get_quantile_bigint(sketch, array(0.5D, 0.9D, 0.99D))"
    return (
        devices.where("fstotalu IS NOT NULL")
        .groupBy("shard", expr(_PLATFORM))
        .agg(
            expr("count(*) AS device_count"),
            expr(f"kll_sketch_agg_bigint(fstotalu, {sketch_size:d}) AS sketch"),
            expr("max(fstotalu) AS max_bytes"),
        )
        .withColumn("quantiles", expr(quantiles_sql))
        .selectExpr(
            "shard",
            "platform",
            "device_count",
            "quantiles[0] AS p50_bytes",
            "quantiles[1] AS p90_bytes",
            "quantiles[2] AS p99_bytes",
            "max_bytes",
        )
    )
