"""Lazily loaded input tables."""

from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from costloom.sources.filesystem import STRICT_READ_OPTIONS, Folder
from costloom.sources.schemas import SCHEMAS, Schema, to_ddl
from costloom.sources.stored import PartitionedTable, has_finished_write, load_table
from costloom.sources.validation import InputError, open_validated


class Tables:
    """Exposes each input table as an attribute, such as ``tables.device``."""

    def __init__(self, read: Callable[[str], DataFrame]) -> None:
        self._read = read

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"no input table is called {name!r}")
        table = self._read(name)
        setattr(self, name, table)
        return table

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replacing(self, **overrides: DataFrame) -> Self:
        """Return a copy with the given tables overridden."""
        return type(self)(
            lambda name: overrides[name] if name in overrides else self[name]
        )

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Read ``<folder>/<table>.parquet`` with its declared schema, or else a load job's output.

        Accessing a table raises ``InputError`` if it is unreadable or any file is missing a column.
        """

        def read_table(name: str) -> DataFrame:
            path = f"{folder}/{name}.parquet"
            if (
                not Folder(spark, path).exists()
                and Folder(spark, f"{folder}/{name}").exists()
            ):
                return _load_stored_table(spark, folder, name)
            return read_validated(spark, path, SCHEMAS[name], name)

        return cls(read_table)


def read_validated(
    spark: SparkSession, path: str, schema: Schema, name: str
) -> DataFrame:
    """Read Parquet with a declared schema, raising ``InputError`` as ``open_validated`` does."""
    reader = spark.read.schema(to_ddl(schema)).options(**STRICT_READ_OPTIONS)
    return open_validated(lambda: reader.parquet(path), schema, f"{name} at {path}")


def billing_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the loaded billing table, partitioned by ``usage_month`` (null for invalid rows)."""
    schema = {
        **SCHEMAS["billing_line"],
        "usage_month": "date",
        "problem": "string",
        "record": "string",
    }
    return PartitionedTable(spark, f"{folder}/billing_line", schema, ["usage_month"])


def read_billing_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid, typed billing lines from ``billing_table``."""
    records = billing_table(spark, folder).read()
    return records.where("usage_month IS NOT NULL").drop("problem", "record")


def _load_stored_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    if not has_finished_write(spark, f"{folder}/{name}"):
        raise InputError(f"no load of {name} into {folder} has finished")
    if name == "billing_line":
        return read_billing_table(spark, folder)
    return load_table(spark, f"{folder}/{name}")
