"""A hash-bucketed scratch copy of a static table for efficient repeated key lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from costloom.operators.skew import estimated_bytes
from costloom.session import create_scratch_folder

_BYTES_PER_BUCKET = 256 << 20
_FEWEST_BUCKETS, _MOST_BUCKETS = 16, 1 << 16


class BucketedCopy:
    """A table copy partitioned by hash bucket of ``key``, so joins can avoid a full scan."""

    def __init__(self, df: DataFrame, key: str) -> None:
        spark = df.sparkSession
        num_buckets = min(
            max(estimated_bytes(df) // _BYTES_PER_BUCKET, _FEWEST_BUCKETS),
            _MOST_BUCKETS,
        )
        self._bucket = pmod(F.hash(key), lit(num_buckets))
        bucketed_df = df.withColumn("bucket", self._bucket)
        path = f"{create_scratch_folder(spark, key)}/rows"
        bucketed_df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
            path
        )
        self._rows = spark.read.schema(bucketed_df.schema).parquet(path)

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows in the buckets that ``keys_df`` hashes to, pruning other partitions."""
        buckets = [row[0] for row in keys_df.select(self._bucket).distinct().collect()]
        return self._rows.where(col("bucket").isin(buckets)).drop("bucket")
