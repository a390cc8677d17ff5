"""Ledger storage, partitioned by report and period."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, expr, lit

from costloom.functions.labels import in_list_sql
from costloom.operators.relational import literal_rows, union_all
from costloom.sources.schemas import SCHEMAS, build_cast_exprs, to_ddl
from costloom.sources.stored import PartitionedTable
from costloom.sources.validation import InputError

_ENTRY_SCHEMA = SCHEMAS["ledger_entry"]
_SCHEMA = {**_ENTRY_SCHEMA, "carried": "boolean", "replaced": "boolean"}
_BLOCK_KEYS = ["report", "period_start"]

IS_COMPUTED = "entry_id IS NULL AND NOT carried"


class Ledger:
    """The cumulative history of all reports.

    An entry is imported from the workbook (with an ``entry_id``), computed by a job, or ``carried``
    forward by a period close. Computed entries take precedence over workbook entries, which take
    precedence over carried copies. Workbook entries that a job replaces are soft-deleted, since
    later months may still need to carry them forward.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = PartitionedTable(spark, path, _SCHEMA, _BLOCK_KEYS)

    def read(self, **partition_filters: object) -> DataFrame:
        """Return active entries, optionally filtered by ``report`` or ``period_start``."""
        return (
            self._stored(**partition_filters)
            .where("replaced IS NOT TRUE")
            .drop("replaced")
        )

    def require(self) -> None:
        """Raise ``InputError`` if the ledger table does not exist."""
        if not self.table.exists():
            raise InputError(f"there is no ledger at {self.table.path}")

    def carry_sources(self) -> DataFrame:
        """Return carry-forward candidates: all workbook and computed entries, even if replaced."""
        return self._stored().where("NOT carried").drop("replaced")

    def replace_period(
        self, entries_df: DataFrame, reports: Collection[str], period: date
    ) -> None:
        """Atomically replace a period's active entries for ``reports`` with ``entries_df``."""
        existing_df = self._stored(period_start=period).where(
            in_list_sql("report", reports)
        )
        replaced_df = existing_df.where("entry_id IS NOT NULL").withColumn(
            "replaced", lit(True)
        )
        partitions = [(report, period) for report in reports]
        self.table.replace(
            union_all([_add_missing_columns(entries_df), replaced_df]),
            covering=partitions,
        )

    def replace_figures(self, metrics_df: DataFrame, periods: Collection[date]) -> None:
        """Upsert computed metrics for ``periods``, leaving other series unchanged."""
        existing_df = self._stored().where(col("period_start").isin(*periods))
        combined_df = union_all(
            [
                existing_df,
                _add_missing_columns(metrics_df).withColumn("is_new", lit(True)),
            ]
        )
        flagged_df = combined_df.withColumn(
            "is_renewed", F.max("is_new").over(_metric_window())
        )
        self.table.replace(
            _apply_precedence(
                flagged_df.where("entry_id IS NOT NULL OR is_new <=> is_renewed")
            )
        )

    def import_history(self, entries_df: DataFrame) -> None:
        """Atomically replace the full workbook history with ``entries_df``.

        A (report, period) partition is rewritten if its entries differ in any way, even with the
        same IDs and row count, and cleared if none remain. Computed entries are preserved. An entry
        soft-deleted by a job stays soft-deleted as long as it is unchanged.
        """
        if not self.table.exists():
            self.table.replace(_add_missing_columns(entries_df))
            return
        stored_df = self._stored()
        # Collects only one row per changed partition, which the write has to list anyway.
        changed_partitions = _find_changed_blocks(
            stored_df.where("entry_id IS NOT NULL"), entries_df
        ).collect()
        if not changed_partitions:
            return
        partition_schema = to_ddl({name: _SCHEMA[name] for name in _BLOCK_KEYS})
        partitions_df = broadcast(
            literal_rows(
                self.table.spark, map(Row.asDict, changed_partitions), partition_schema
            )
        )
        existing_df = stored_df.join(partitions_df, _BLOCK_KEYS, "semi")
        replaced_df = existing_df.where("replaced").select(
            _serialize_entry(), "replaced"
        )
        incoming_df = entries_df.join(partitions_df, _BLOCK_KEYS, "semi").select(
            *_ENTRY_SCHEMA, _serialize_entry()
        )
        workbook_df = _add_missing_columns(
            incoming_df.join(replaced_df, "content", "left").drop("content")
        )
        merged_df = _apply_precedence(
            union_all([existing_df.where("entry_id IS NULL"), workbook_df])
        )
        self.table.replace(merged_df, covering=changed_partitions)

    def computed_periods(self, reports: Collection[str]) -> set[date]:
        """Return the periods that have computed entries for all ``reports``."""
        if not self.table.exists():
            return set()
        complete_periods_df = (
            self.read()
            .where(f"{IS_COMPUTED} AND {in_list_sql('report', reports)}")
            .groupBy("period_start")
            .agg(count_distinct("report").alias("written"))
            .where(f"written = {len(reports)}")
        )
        return {row.period_start for row in complete_periods_df.collect()}

    def _stored(self, **partition_filters: object) -> DataFrame:
        # An empty partition value reads back as null, but report names are never null.
        return self.table.read(**partition_filters).fillna("", ["report"])


def _metric_window() -> WindowSpec:
    return Window.partitionBy(*_BLOCK_KEYS, "entity", "metric")


def _apply_precedence(df: DataFrame) -> DataFrame:
    """Soft-delete workbook entries for computed metrics and drop superseded carried copies."""
    has_computed_entry = F.max(expr(IS_COMPUTED)).over(_metric_window())
    has_workbook_entry = F.max(
        expr("entry_id IS NOT NULL AND replaced IS NOT TRUE")
    ).over(_metric_window())
    return (
        df.withColumns(
            {"is_computed": has_computed_entry, "is_entered": has_workbook_entry}
        )
        .where("NOT (carried AND (is_computed OR is_entered))")
        .withColumn(
            "replaced",
            expr("entry_id IS NOT NULL AND (is_computed OR replaced IS TRUE)"),
        )
    )


def _add_missing_columns(df: DataFrame) -> DataFrame:
    defaults = {"entry_id": lit(None), "carried": lit(False), "replaced": lit(False)}
    missing_cols = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    return df.withColumns(missing_cols)


def _serialize_entry() -> Column:
    """Serialize an entry to JSON for null-safe comparison."""
    return expr(
        f"to_json(struct({', '.join(build_cast_exprs(_ENTRY_SCHEMA))})) AS content"
    )


def _find_changed_blocks(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the (report, period) partitions that differ or exist on only one side.

    A partition's fingerprint sums two hashes of each entry, so only aggregates are shuffled.
    """
    hash_sums = (
        f"sum(CAST(xxhash64({seed}, content) AS decimal(20,0)))" for seed in (1, 2)
    )
    fingerprint = expr(f"array(count(*), {', '.join(hash_sums)})")
    old_df, new_df = (
        df.select(*_BLOCK_KEYS, _serialize_entry())
        .groupBy(*_BLOCK_KEYS)
        .agg(fingerprint.alias(side))
        for side, df in (("old", stored_df), ("new", incoming_df))
    )
    return (
        old_df.join(new_df, _BLOCK_KEYS, "full")
        .where("NOT old <=> new")
        .select(*_BLOCK_KEYS)
    )
