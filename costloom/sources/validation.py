"""Validate that an input is readable and that each of its files has the required columns.

Spark fills columns missing from a file with nulls, which would silently understate totals.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.dataset
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

# Reading this many footers on the driver is faster than starting a job. Executors read the rest.
_FILES_CHECKED_AT_ONCE = 8


class InputError(RuntimeError):
    """Raised when an input is unreadable or is missing columns required by the reports."""


def open_validated(
    load: Callable[[], DataFrame],
    columns: Iterable[str],
    label: str,
    source: str = "parquet",
) -> DataFrame:
    """Open a table, raising ``InputError`` if that fails or one of ``columns`` is missing.

    When ``source`` is Parquet or ORC, every file must provide each column, either in its schema
    or as a partition column in its path. Only footers are read.
    """
    try:
        df = load()
        _require_columns(columns, df.columns, label)
        if source in ("parquet", "orc"):
            files = df.inputFiles()
            if not files:
                raise InputError(f"cannot read {label}: it has no files")
            for uri, file_columns in _iter_distinct_schemas(
                df.sparkSession, files, source
            ):
                partition_columns = (
                    part.partition("=")[0]
                    for part in unquote(uri).split("/")
                    if "=" in part
                )
                _require_columns(
                    columns, [*file_columns, *partition_columns], f"{label}, in {uri},"
                )
    except (PySparkException, Py4JJavaError) as error:
        raise InputError(f"cannot read {label}") from error
    return df


def _require_columns(
    columns: Iterable[str], actual_columns: Iterable[str], label: str
) -> None:
    available = {name.lower() for name in actual_columns}
    if missing := [name for name in columns if name.lower() not in available]:
        raise InputError(f"{label} lacks the columns {', '.join(missing)}")


def _iter_distinct_schemas(
    spark: SparkSession, files: Sequence[str], source: str
) -> Iterator[tuple[str, list]]:
    """Yield the URI and column names of at least one file per distinct set of columns."""
    for uri in files[:_FILES_CHECKED_AT_ONCE]:
        yield uri, _read_column_names(spark, uri, source)
    if not (remaining_files := files[_FILES_CHECKED_AT_ONCE:]):
        return

    def read_footer(uri: str) -> list[str] | None:
        try:
            fs, path = FileSystem.from_uri(uri.replace("s3a://", "s3://"))
            return pyarrow.dataset.dataset(
                path, format=source, filesystem=fs
            ).schema.names
        except (OSError, pa.ArrowException):
            return None

    def read_footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [read_footer(uri) for uri in batch["uri"].to_pylist()]
            yield batch.append_column("names", pa.array(names, pa.list_(pa.string())))

    # Fall back to Spark for files Arrow cannot open, e.g. on storage that only Spark can access.
    schemas_df = (
        spark.createDataFrame(pa.table({"uri": remaining_files}))
        .repartition(min(len(remaining_files), spark.sparkContext.defaultParallelism))
        .mapInArrow(read_footers, "uri string, names array<string>")
        .selectExpr("uri", "names", "if(names IS NULL, uri, NULL) AS unopened")
        .dropDuplicates(["names", "unopened"])
    )
    for uri, names, _ in schemas_df.collect():
        yield uri, _read_column_names(spark, uri, source) if names is None else names


def _read_column_names(spark: SparkSession, uri: str, source: str) -> list[str]:
    if source != "parquet":
        return spark.read.load(unquote(uri), source).columns
    jvm = spark._jvm
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(unquote(uri))
    reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    schema = (
        reader.readFooter(spark._jsc.hadoopConfiguration(), path)
        .getFileMetaData()
        .getSchema()
    )
    return [schema.getFieldName(index) for index in range(schema.getFieldCount())]
