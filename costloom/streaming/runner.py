"""Read input tables as streams and run a callback on each micro-batch.

On restart, Spark replays the uncommitted micro-batch. All streams in this package write through
idempotent upserts, so no input is lost or double-counted.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from costloom.sources.filesystem import STRICT_READ_OPTIONS
from costloom.sources.schemas import SCHEMAS, to_ddl


def read_stream(
    spark: SparkSession, table_name: str, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``, using the input table's declared schema."""
    reader = spark.readStream.schema(to_ddl(SCHEMAS[table_name]))
    return reader.options(
        maxFilesPerTrigger=files_per_batch, **STRICT_READ_OPTIONS
    ).parquet(folder)


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Use ``count`` state store partitions for streams started in this block.

    A stream's shuffle partition count is fixed on its first run, and each partition writes files
    in every micro-batch, so a value tuned for batch jobs is often too high.
    """
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, count)
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def start(
    stream: DataFrame,
    on_batch: Callable[[DataFrame], None],
    output_path: str,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``on_batch``.

    With an ``interval``, such as ``"5 minutes"``, the query runs indefinitely. Otherwise it stops
    after processing all available input. Checkpoints are stored under ``output_path``.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _: on_batch(batch_df))
        .option("checkpointLocation", f"{output_path}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
