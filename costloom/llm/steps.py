"""Shared Spark utilities for the operators: materialization, Arrow stages and row handling."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    collect_list,
    count_if,
    floor,
    lit,
    log2,
    sort_array,
    struct,
    xxhash64,
)

from costloom.llm.arrays import chunk_by_bytes
from costloom.session import create_scratch_folder, get_shared_root
from costloom.sources.filesystem import Folder

# Writes an intermediate DataFrame to shared storage and returns a scan of it.
Materializer = Callable[[DataFrame], DataFrame]

ROW_KEY = ["row_hash", "row_check"]
BATCH_BYTES = 8 << 20

_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
_FREE_SHUFFLES_OPTION = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SMALL_ROW_GROUPS = {
    "parquet.block.size": BATCH_BYTES,
    "parquet.page.size.row.check.min": 1,
}


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a materializer backed by a temporary shared folder that is deleted on exit.

    Materialized data survives executor loss and has no lineage. Use ``keep`` for the final result.
    """
    name = f"costloom-{purpose}-{uuid.uuid4().hex}"
    with Folder(spark, get_shared_root(spark)).working_subfolder(name) as folder:
        step_ids = count()
        yield lambda rows: _write(rows, f"{folder.path}/step-{next(step_ids)}")


def keep(rows: DataFrame, purpose: str, *, wide: bool = False) -> DataFrame:
    """Persist rows to shared storage until the application ends, and return a scan of them.

    Set ``wide`` for rows of many kilobytes each. They are written in small row groups because a
    reader loads a whole row group into memory.
    """
    path = f"{create_scratch_folder(rows.sparkSession, purpose)}/rows"
    return _write(rows, path, **(_SMALL_ROW_GROUPS if wide else {}))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compact_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a narrow result to two partitions per core to avoid writing many small files.

    Partition assignment depends on row bytes, so a retried task must produce identical rows.
    Sort any array columns first.
    """
    return rows.repartition(2 * rows.sparkSession.sparkContext.defaultParallelism)


def _write(rows: DataFrame, path: str, **options: int) -> DataFrame:
    """Write Parquet and return a scan of it, letting Spark clean up the unneeded shuffle files."""
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_FREE_SHUFFLES_OPTION)
    spark.conf.set(_FREE_SHUFFLES_OPTION, "true")
    try:
        rows.write.options(**options).parquet(path, compression="zstd")
    finally:
        spark.conf.set(_FREE_SHUFFLES_OPTION, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES`` unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(_BATCH_BYTES_OPTION, str(BATCH_BYTES))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    text_col: Column | str,
    return_type: str,
    chunk_bytes: int = 1 << 20,
) -> Column:
    """Apply an Arrow array function to a text column in chunks of about ``chunk_bytes``."""
    limit_arrow_batch_size(SparkSession.active())

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in chunk_by_bytes(batch, chunk_bytes)]
        )

    # Marked nondeterministic so the optimizer does not copy the UDF into filters and run it twice.
    return arrow_udf(apply, return_type).asNondeterministic()(text_col)


def nest_input_columns(rows: DataFrame, **inputs: Column | str) -> DataFrame:
    """Nest the caller's columns in a ``row`` struct to avoid name clashes with working columns."""
    input_cols = (
        col(value) if isinstance(value, str) else value for value in inputs.values()
    )
    return rows.select(struct("*"), *input_cols).toDF("row", *inputs)


def restore_input_columns(rows: DataFrame, *outputs: str) -> DataFrame:
    """Unnest the caller's columns and append ``outputs``, replacing columns of the same name."""
    temp_aliases = {f"{name}_{uuid.uuid4().hex}": name for name in outputs}
    output_cols = (col(name).alias(alias) for alias, name in temp_aliases.items())
    return (
        rows.select("row.*", *output_cols)
        .drop(*outputs)
        .withColumnsRenamed(temp_aliases)
    )


def row_key(*columns: Column | str) -> dict[str, Column]:
    """Build the ``ROW_KEY`` columns: a 128-bit content hash that does not rely on unique ids."""
    return dict(zip(ROW_KEY, (xxhash64(*columns), xxhash64(lit("check"), *columns))))


def merge_spans(repeated: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into one sorted list per ``ROW_KEY``."""
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start")
    max_previous_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repeated.withColumn("opens", col("start") > max_previous_stop)
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy(*ROW_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("spans"))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it inside higher-order functions."""
    return aggregate(array(), value, lambda acc, _: acc, finish=body)


def select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count`` from a materialized table.

    The threshold comes from a histogram of a few hundred bins, so the rows are never sorted or
    collected.
    """
    count_bin = floor(log2("count") * 8)
    total = 0
    for bin_id, bin_size in sorted(
        counts.groupBy(count_bin).count().collect(), reverse=True
    ):
        total += bin_size
        if total > limit:
            return counts.where(count_bin > bin_id)
    return counts


def bounded_sample(rows: DataFrame, limit: int, *key: str) -> DataFrame:
    """Sample the ``limit`` rows with the lowest ``key`` hashes, independent of partitioning."""
    key_hash = xxhash64(*key)
    fraction = min(1.0, (2 * limit + 100) / max(rows.count(), 1))
    return (
        rows.where(key_hash < (2 * fraction - 1) * 2.0**63)
        .orderBy(key_hash, *key)
        .limit(limit)
    )
