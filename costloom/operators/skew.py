"""Joins and rankings that preserve parallelism on skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from costloom.operators.relational import literal_rows
from costloom.session import materialize

ROWS_PER_TASK = 2_000_000
MAX_BROADCAST_ROWS = 100_000

# Only the most frequent keys are salted. Any key beyond this limit has under 0.1% of the rows.
_MAX_SALTED_KEYS = 1_000
_PROBES_PER_TASK = 100

# Number of low bits that ``monotonically_increasing_id`` uses for the row index in a partition.
_ROW_BITS = 33


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate for a DataFrame, in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Collect a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    Intended for small aggregates of a large input, which the planner estimates to be as large as
    that input. A DataFrame over the limit is returned unchanged and uses a shuffle join.
    """
    collected = df.limit(max_rows + 1).toArrow()
    if collected.num_rows > max_rows:
        return df
    return broadcast(df.sparkSession.createDataFrame(collected, df.schema))


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = ("id",),
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join ``facts`` to a lookup table with one row per key, handling skewed join keys.

    A lookup within the broadcast threshold is broadcast. Otherwise each hot key is salted into
    buckets of about ``rows_per_task`` rows by hashing ``spread_by``, and its lookup row is
    replicated per bucket. Adaptive query execution cannot handle the skew when the lookup comes
    directly from an aggregation. ``how`` must be ``inner``, ``left``, ``semi`` or ``anti``.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    join_keys = list(join_keys)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), join_keys, how)
    hot_keys = _find_hot_keys(facts, join_keys, rows_per_task)
    if hot_keys is None:
        return facts.join(lookup, join_keys, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            broadcast(hot_keys), _key_hash(join_keys) == col("_key_hash"), "left"
        )
        return joined.withColumn("_salt", salt).drop("_key_hash", "_pieces")

    num_buckets = expr("coalesce(_pieces, 1)")
    salted_facts = add_salt(facts, pmod(xxhash64(*spread_by), num_buckets))
    salted_lookup = add_salt(lookup, explode(sequence(lit(0), num_buckets - 1)))
    return salted_facts.join(salted_lookup, [*join_keys, "_salt"], how).drop("_salt")


def _key_hash(join_keys: Sequence[str]) -> Column:
    """Hash join keys as strings so that equal keys match even if one table uses a wider type."""
    return xxhash64(*(col(key).cast("string") for key in join_keys))


def _find_hot_keys(
    facts: DataFrame, join_keys: Sequence[str], rows_per_task: int
) -> DataFrame | None:
    """Return the hash and salt bucket count of each key too large for one task, or None if all fit.

    Key frequencies are estimated from a sample. They affect only partitioning, not the join result.
    """
    fraction = min(1.0, _PROBES_PER_TASK / rows_per_task)
    hot_keys = (
        facts.select(*join_keys)
        .sample(fraction, seed=0)
        .groupBy(_key_hash(join_keys).alias("_key_hash"))
        .agg(ceil(count("*") / (fraction * rows_per_task)).alias("_pieces"))
        .where("_pieces > 1")
        .orderBy(desc("_pieces"))
        .take(_MAX_SALTED_KEYS)
    )
    if not hot_keys:
        return None
    rows = [row.asDict() for row in hot_keys]
    return literal_rows(facts.sparkSession, rows, "_key_hash bigint, _pieces bigint")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based global row number in ``place``, without a single-partition sort.

    ``order_by`` must be unique. Rows are range-partitioned, numbered within each partition and
    offset by the row count of the preceding partitions. Range boundaries are randomly sampled, so
    the numbered rows are materialized before being reused. The offsets have one row per partition.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        sorted_df.withColumn("_id", monotonically_increasing_id()), "ranking"
    )
    numbered = numbered.withColumn("_range", shiftright("_id", _ROW_BITS))
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        numbered.groupBy("_range")
        .count()
        .select("_range", F.sum("count").over(offset_window).alias("_offset"))
    )
    return (
        numbered.join(broadcast(offsets), "_range")
        .withColumn("place", expr(f"coalesce(_offset, 0) + _id % {2**_ROW_BITS} + 1"))
        .select(*df.columns, "place")
    )
