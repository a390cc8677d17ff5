"""Read the operational tables from each database shard's configured data source."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from costloom.operators.relational import union_all
from costloom.session import materialize
from costloom.sources.filesystem import STRICT_READ_OPTIONS
from costloom.sources.schemas import SCHEMAS, build_cast_exprs, to_ddl
from costloom.sources.tables import Tables
from costloom.sources.validation import InputError, open_validated

# These formats resolve schema columns by name. Other formats are cast to the schema after reading.
_SELF_DESCRIBING_FORMATS = ("parquet", "orc", "json")


@dataclass(frozen=True)
class Location:
    """The Spark data source format and options for one table on one shard.

    File sources need a ``path``. JDBC sources need ``url`` and ``dbtable``, plus
    ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions`` for large tables.
    """

    format: str = "parquet"
    options: Mapping[str, object] = field(default_factory=dict)


# Table locations, keyed by shard and then by table name.
ShardMap = Mapping[str, Mapping[str, Location]]


def load_shard_map(path: str) -> ShardMap:
    """Read locations from TOML sections named ``[<shard>.<table>]``."""
    with open(path, "rb") as file:
        config = tomllib.load(file)
    return {
        shard: {
            table: Location(options.pop("format", "parquet"), options)
            for table, options in tables.items()
        }
        for shard, tables in config.items()
    }


def read_sharded(spark: SparkSession, shards: ShardMap, table: str) -> DataFrame:
    """Union a table across all shards, resolving columns by name and adding a ``shard`` column.

    Raises ``InputError`` if a shard has no location, cannot be read or lacks a column. Parquet
    and ORC are validated per file. JSON files have no embedded schema, so a field missing from
    only some files is read as null in those files.
    """
    if not shards:
        raise InputError("no shard is configured")
    schema = SCHEMAS[table]
    source_schema = {
        name: data_type for name, data_type in schema.items() if name != "shard"
    }
    shard_dfs = []
    for shard, locations in shards.items():
        if table not in locations:
            raise InputError(f"shard {shard} has no location for {table}")
        location = locations[table]
        # Disable ``enforceSchema`` so that a CSV file with a mismatched header fails the read.
        options = {"enforceSchema": False, **location.options, **STRICT_READ_OPTIONS}
        reader = spark.read.format(location.format).options(**options)
        label = f"{table} of shard {shard}"
        df = open_validated(reader.load, source_schema, label, location.format)
        if location.format in _SELF_DESCRIBING_FORMATS:
            df = reader.schema(to_ddl(source_schema)).load()
        shard_dfs.append(
            df.withColumn("shard", lit(shard)).selectExpr(*build_cast_exprs(schema))
        )
    return union_all(shard_dfs)


def read_sharded_tables(spark: SparkSession, shards: ShardMap) -> Tables:
    """Return all operational tables, each loaded with ``read_sharded``.

    JDBC tables are materialized once, so all metrics in a run use the same snapshot.
    """

    def read_table(table: str) -> DataFrame:
        df = read_sharded(spark, shards, table)
        has_jdbc_source = any(
            locations[table].format == "jdbc" for locations in shards.values()
        )
        return materialize(df, table) if has_jdbc_source else df

    return Tables(read_table)
