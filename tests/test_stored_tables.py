from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, expr

from costloom.operators.relational import literal_rows
from costloom.sources.schemas import to_ddl
from costloom.sources.stored import (
    KeyedTable,
    PartitionedTable,
    load_table,
    save_table,
    list_superseded_folders,
)
from tests.support import collect_sorted_rows

SCHEMA = {"name": "string", "amount": "int"}


def build_dataframe(spark, *rows):
    return literal_rows(spark, [dict(zip(SCHEMA, row)) for row in rows], to_ddl(SCHEMA))


def test_replace_overwrites_only_written_partitions(spark, tmp_path):
    table = PartitionedTable(spark, f"{tmp_path}/with space", SCHEMA, ["name"])
    assert collect_sorted_rows(table.read()) == []
    table.replace(build_dataframe(spark, ("a", 1), ("b", 2), ("b", 2), ("c/d=é *", 3)))
    table.replace(build_dataframe(spark, ("a", 4)))
    assert collect_sorted_rows(table.read()) == [
        ("a", 4),
        ("b", 2),
        ("b", 2),
        ("c/d=é *", 3),
    ]
    assert collect_sorted_rows(table.read(name="c/d=é *")) == [("c/d=é *", 3)]
    [superseded_path] = list_superseded_folders(spark, table.path)
    assert Path(superseded_path).name == "name=a" and Path(superseded_path).exists()


def test_replace_partition_overwrites_or_clears_target_partition(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.replace(build_dataframe(spark, ("a", 1), ("é:1", 2)))
    table.replace_partition(build_dataframe(spark), name="a")
    table.replace_partition(build_dataframe(spark, (None, 3)), name="é:1")
    assert collect_sorted_rows(table.read()) == [("é:1", 3)]


def test_failed_and_uncommitted_writes_are_not_visible(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.replace(build_dataframe(spark, ("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            build_dataframe(spark, ("a", 0)).withColumn("amount", expr("1 div amount"))
        )
    build_dataframe(spark, ("a", 2)).write.partitionBy("name").parquet(
        f"{tmp_path}/version=000000007"
    )
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert list_superseded_folders(spark, table.path) == []
    table.replace(table.read().withColumn("amount", col("amount") + 10))
    assert collect_sorted_rows(table.read()) == [("a", 11)]
    superseded = [
        Path(folder).name for folder in list_superseded_folders(spark, table.path)
    ]
    assert superseded[0] == "name=a" and superseded[-1] == "version=000000007"


def test_compaction_preserves_upsert_results(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], compact_after=2)
    for rows in ([("a", 5), ("b", 1)], [("a", 4)], [("c", None)], [("b", 0)]):
        table.upsert(build_dataframe(spark, *rows))
    assert collect_sorted_rows(table.read()) == [("a", 4), ("b", 0), ("c", None)]
    assert len(list_superseded_folders(spark, table.path)) == 3


def test_upsert_precedence_overrides_write_order(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], [desc("amount")])
    table.upsert(build_dataframe(spark, ("a", 5)))
    table.upsert(build_dataframe(spark, ("a", 4)))
    assert collect_sorted_rows(table.read()) == [("a", 5)]


def test_save_table_overwrites_entire_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_table(spark, str(tmp_path))
    save_table(build_dataframe(spark, ("a", 1)), str(tmp_path))
    save_table(build_dataframe(spark), str(tmp_path))
    assert collect_sorted_rows(load_table(spark, str(tmp_path))) == []
