"""General-purpose relational helpers for DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, from_json, inline, lit

from costloom.functions.labels import quoted
from costloom.functions.numbers import totals


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Build a small DataFrame from literal rows in the JVM, to avoid starting a Python worker."""
    rows_json = json.dumps(list(rows), default=str)
    parsed = from_json(lit(rows_json), f"array<struct<{schema}>>", {"mode": "FAILFAST"})
    return spark.range(0, 1, numPartitions=1).select(inline(parsed))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def totals_by(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` and sum all non-key columns by ``keys``; null sums default to 0."""
    combined = union_all(dfs)
    return combined.groupBy(*keys).agg(
        *totals(*(name for name in combined.columns if name not in keys))
    )


def totals_on_grid(grid: DataFrame, *dfs: DataFrame) -> DataFrame:
    """Sum ``dfs`` by the columns of ``grid``, returning zeros for grid rows with no data.

    The grid is unioned into the aggregation as rows with null values, which avoids a join.
    """
    return totals_by(grid.columns, grid, *dfs)


def explode_values(
    df: DataFrame, output_col: str, values: Iterable[object]
) -> DataFrame:
    """Explode each row into one row per value in a small list of constants."""
    return df.withColumn(output_col, explode(lit(list(values))))


def explode_matches(
    df: DataFrame, output_col: str, conditions: Mapping[str, str]
) -> DataFrame:
    """Explode each row into one row per matching SQL condition, labeled in ``output_col``."""
    labels = ", ".join(
        f"if({condition}, {quoted(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return (
        df.where(" OR ".join(f"({condition})" for condition in conditions.values()))
        .withColumn(output_col, expr(f"explode(array({labels}))"))
        .where(f"{output_col} IS NOT NULL")
    )


def values_at_max(order_by: str, *columns: str) -> list[Column]:
    """Build aggregates that take ``columns``, even if null, from the row with the max ``order_by``.

    ``order_by`` must be unique within a group. Each column is a separate aggregate so that the
    optimizer can prune unused ones.
    """
    return [expr(f"max_by({name}, {order_by}) AS {name}") for name in columns]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int = 1
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based row number in ``place``.

    Spark applies the group limit within each input partition before the shuffle, so a large group
    is never sent to a single task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(f"place <= {limit:d}")
