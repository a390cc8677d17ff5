"""File and folder utilities for any file system that Spark supports."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

# A cluster may be configured to skip corrupt files. Reports must fail rather than undercount.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


def read_lines(
    spark: SparkSession, path: str, metadata_field: str = "file_path"
) -> DataFrame:
    """Read each ``line`` with its ``file_name`` and the sort keys ``split_start`` and ``line_id``.

    Large files are split across tasks. Lines end at a line feed and keep any carriage return.
    ``metadata_field`` selects the field of Spark's file metadata to use as ``file_name``.
    """
    lines_df = spark.read.options(**STRICT_READ_OPTIONS).text(path, lineSep="\n")
    return lines_df.selectExpr(
        f"url_decode(replace(_metadata.{metadata_field}, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS line_id",
        "value AS line",
    )


class Folder:
    """A folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._to_path(self.path))

    def uri(self) -> str:
        """Return the fully qualified URI, using the default file system if no scheme is given."""
        return self._fs.makeQualified(self._to_path(self.path)).toUri().toASCIIString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to this folder."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._to_path(f"{self.path}/{pattern}")) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it exists."""
        self._fs.create(self._to_path(f"{self.path}/{name}"), False).close()

    def create(self) -> None:
        """Create this folder, failing if it exists."""
        if self.exists():
            raise FileExistsError(self.path)
        if not self._fs.mkdirs(self._to_path(self.path)):
            raise OSError(f"cannot create {self.path}")

    def make_temporary(self, name: str) -> Self:
        """Create a subfolder that is deleted when the application exits."""
        child = type(self)(self.spark, f"{self.path}/{name}")
        child.create()
        self._fs.deleteOnExit(self._to_path(child.path))
        return child

    @contextmanager
    def working_subfolder(self, name: str) -> Iterator[Self]:
        """Create a subfolder that is deleted when the ``with`` block exits."""
        child = self.make_temporary(name)
        try:
            yield child
        finally:
            self._fs.delete(self._to_path(child.path), True)
