"""Versioned result tables with atomic, non-destructive writes.

Overwriting Parquet in place deletes the old data before renaming the new files, so a failure in
between loses data. Instead, each write goes to a new ``<table>/version=<n>`` folder and is
committed by creating a marker file. Readers use the latest committed version of each partition or
key. Concurrent writers to the same table are not supported.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import desc, expr

from costloom.operators.relational import literal_rows, top_per_group
from costloom.sources.filesystem import STRICT_READ_OPTIONS, Folder
from costloom.sources.schemas import Schema, build_cast_exprs, to_ddl

# A committed version has one of these markers. The second indicates a full table snapshot.
_FINISHED = "_FINISHED"
_FULL_SNAPSHOT_MARKER = "_FINISHED_WHOLE"
# Placeholder file that preserves the folder of a partition that is now empty.
_EMPTY = "_EMPTY"
# Partition value under which a transaction stages its pending rows.
_PENDING = "__PENDING__"


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a full snapshot of the table at ``path`` and return a scan of it."""
    table = Folder(rows.sparkSession, path)
    return _scan(
        table, dict(rows.dtypes), [_write(table, rows.write, _FULL_SNAPSHOT_MARKER)]
    ).drop("version")


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot written to ``path`` by ``save_table``."""
    versions = _list_active_versions(Folder(spark, path))
    if not versions:
        raise FileNotFoundError(f"no finished table at {path}")
    return spark.read.options(**STRICT_READ_OPTIONS).parquet(f"{path}/{versions[-1]}")


def has_finished_write(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a committed version, regardless of table type."""
    return bool(_list_active_versions(Folder(spark, path)))


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders that new readers no longer use, for a retention policy to archive or delete.

    An uncommitted version is listed only after a later version has been committed.
    """
    table = Folder(spark, path)
    active_versions = _list_active_versions(table)
    latest_version = max(active_versions, default="")
    stale_versions = [
        name
        for name in table.glob("version=*")
        if name < latest_version and name not in active_versions
    ]
    depth = 0
    while table.glob("version=*" + "/*=*" * (depth + 1)):
        depth += 1
    stale_partitions = _list_partition_folders(table, depth)[1] if depth else set()
    return [
        f"{table.path}/{folder}"
        for folder in sorted([*stale_versions, *stale_partitions])
    ]


@dataclass(frozen=True)
class PartitionedTable:
    """A table that supports atomic overwrites of one or more partitions."""

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: Sequence[str]
    # The uncommitted version that receives writes during a ``transaction``.
    draft: str | None = None

    @contextmanager
    def transaction(self) -> Iterator[Self]:
        """Yield a table handle whose ``write_ahead`` and ``replace`` calls write to one version.

        The version is committed when the block exits without an error.
        """
        table = Folder(self.spark, self.path)
        version = _get_next_version(table)
        with table.working_subfolder(f"{version}/{self.partition_by[0]}={_PENDING}"):
            yield type(self)(
                self.spark, self.path, self.schema, self.partition_by, version
            )
        table.touch(f"{version}/{_FINISHED}")

    def write_ahead(self, rows: DataFrame) -> DataFrame:
        """Write the rows where ``pending`` is null and stage the rest in the same pass.

        Returns a scan of the staged ``pending`` values, valid only until the transaction ends.
        """
        if not self.draft:
            raise RuntimeError("only a transaction can write ahead")
        path = f"{self.path}/{self.draft}"
        partition_col = self.partition_by[0]
        partition_value = expr(
            f"if(pending IS NULL, string({partition_col}), '{_PENDING}')"
        )
        rows = rows.selectExpr(*build_cast_exprs(self.schema), "pending").withColumn(
            partition_col, partition_value
        )
        rows.write.mode("append").partitionBy(*self.partition_by).parquet(path)
        reader = self.spark.read.schema(rows.select("pending").schema).options(
            **STRICT_READ_OPTIONS
        )
        return reader.parquet(f"{path}/{partition_col}={_PENDING}")

    def replace(
        self,
        rows: DataFrame,
        *,
        covering: Iterable[Sequence] = (),
        rebalance: bool = True,
    ) -> None:
        """Atomically overwrite the partitions present in ``rows``.

        ``covering`` lists the values of partitions to overwrite even if they receive no rows.
        Rebalancing shuffles the rows into evenly sized files and splits large partitions. Bulk
        loads with few partitions can skip that shuffle.
        """
        rows = rows.selectExpr(*build_cast_exprs(self.schema))
        if rebalance:
            rows = rows.hint("rebalance", *self.partition_by)
        table = Folder(self.spark, self.path)
        version = self.draft or _get_next_version(table)
        writer = rows.write.mode("append" if self.draft else "error")
        writer.partitionBy(*self.partition_by).parquet(f"{table.path}/{version}")
        if target_folders := [
            f"{version}/{self._subfolder(values)}" for values in covering
        ]:
            written = set(
                map(
                    _parse_partition,
                    table.glob(version + "/*=*" * len(self.partition_by)),
                )
            )
            for folder in {
                folder
                for folder in target_folders
                if _parse_partition(folder) not in written
            }:
                table.touch(f"{folder}/{_EMPTY}")
        if not self.draft:
            table.touch(f"{version}/{_FINISHED}")

    def replace_partition(self, rows: DataFrame, **partition: object) -> None:
        """Overwrite the given partition with ``rows``, even if ``rows`` is empty."""
        subfolder = self._subfolder([partition[name] for name in self.partition_by])
        data_schema = {
            name: dtype for name, dtype in self.schema.items() if name not in partition
        }
        writer = rows.selectExpr(*build_cast_exprs(data_schema)).write
        _write(Folder(self.spark, self.path), writer, subfolder=subfolder)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return has_finished_write(self.spark, self.path)

    def partitions(self) -> list[tuple[str, ...]]:
        """Return the values of the current partitions as strings."""
        current, _ = _list_partition_folders(
            Folder(self.spark, self.path), len(self.partition_by)
        )
        return sorted(
            tuple(part.split("=", 1)[1] for part in _parse_partition(folder))
            for folder in current
        )

    def _subfolder(self, values: Sequence) -> str:
        pairs = zip(self.partition_by, values, strict=True)
        return "/".join(
            f"{name}={_escape_partition_value(value)}" for name, value in pairs
        )

    def read(self, **partition: object) -> DataFrame:
        """Read the current rows, optionally filtered by partition values."""
        table = Folder(self.spark, self.path)
        current, superseded = _list_partition_folders(table, len(self.partition_by))
        filters = {f"{name}={value}" for name, value in partition.items()}
        selected = {
            folder for folder in current if filters <= set(_parse_partition(folder))
        }
        # Passing a version folder instead of all its partitions avoids a Spark file listing job.
        partial_versions = {
            _parse_version(folder) for folder in (current | superseded) - selected
        }
        roots = {
            (
                folder
                if _parse_version(folder) in partial_versions
                else _parse_version(folder)
            )
            for folder in selected
        }
        return _scan(table, self.schema, sorted(roots)).select(*self.schema)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Reads deduplicate by key, keeping the first row by ``precedence`` and breaking ties by latest
    write. After ``compact_after`` upserts, the current rows are compacted into a single version
    to keep reads fast.
    """

    spark: SparkSession
    path: str
    schema: Schema
    keys: Sequence[str]
    precedence: Sequence[Column] = ()
    compact_after: int = 24

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and return a scan of the written rows.

        Upserts are idempotent.
        """
        table = Folder(self.spark, self.path)
        version = _write(table, rows.selectExpr(*build_cast_exprs(self.schema)).write)
        if len(_list_active_versions(table)) > self.compact_after:
            _write(table, self.read().write, _FULL_SNAPSHOT_MARKER)
        return _scan(table, self.schema, [version]).drop("version")

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        table = Folder(self.spark, self.path)
        df = _scan(table, self.schema, _list_active_versions(table))
        order_by = [*self.precedence, desc("version")]
        return top_per_group(df, self.keys, order_by).select(*self.schema)


def _write(
    table: Folder, writer: DataFrameWriter, marker: str = _FINISHED, subfolder: str = ""
) -> str:
    """Write and commit a new version, and return its folder name."""
    version = _get_next_version(table)
    writer.parquet(f"{table.path}/{version}/{subfolder}")
    table.touch(f"{version}/{marker}")
    return version


def _get_next_version(table: Folder) -> str:
    versions = [int(name.removeprefix("version=")) for name in table.glob("version=*")]
    return f"version={max(versions, default=0) + 1:09d}"


def _scan(table: Folder, schema: Schema, folders: Sequence[str]) -> DataFrame:
    ddl = to_ddl({**schema, "version": "int"})
    if not folders:
        return literal_rows(table.spark, [], ddl)
    reader = table.spark.read.schema(ddl).options(
        basePath=table.path, **STRICT_READ_OPTIONS
    )
    return reader.parquet(*(f"{table.path}/{folder}" for folder in folders))


def _list_active_versions(table: Folder) -> list[str]:
    """List the committed versions from the latest full snapshot onward, oldest first."""
    markers = table.glob(f"version=*/{_FINISHED}*")
    latest_snapshot = max(
        (marker for marker in markers if marker.endswith(_FULL_SNAPSHOT_MARKER)),
        default="",
    )
    return [_parse_version(marker) for marker in markers if marker >= latest_snapshot]


def _list_partition_folders(table: Folder, depth: int) -> tuple[set[str], set[str]]:
    """Return the latest committed folder of each partition, and the folders they supersede."""
    # List markers first so that a version committed between the two listings is excluded entirely.
    active_versions = set(_list_active_versions(table))
    leaf_folders = table.glob("version=*" + "/*=*" * depth)
    folders = [
        folder for folder in leaf_folders if _parse_version(folder) in active_versions
    ]
    current = set({_parse_partition(folder): folder for folder in folders}.values())
    return current, set(folders) - current


def _escape_partition_value(value: object) -> str:
    """Percent-encode a partition value for a folder name. Spark only decodes ASCII escapes."""
    text = str(value) or "__HIVE_DEFAULT_PARTITION__"
    return re.sub(
        r"[^\w .\-\x80-\U0010ffff]", lambda match: f"%{ord(match[0]):02X}", text
    )


def _parse_version(folder: str) -> str:
    return folder.split("/")[0]


def _parse_partition(folder: str) -> tuple[str, ...]:
    return tuple(map(unquote, folder.split("/")[1:]))
