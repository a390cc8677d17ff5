"""Jobs that incrementally update the customer history and state history from usage files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, trunc

from costloom.catalog import USAGE_MEASURES
from costloom.functions.labels import quoted
from costloom.functions.numbers import MEASURE_TYPE, parse_integer
from costloom.operators.customers import (
    LISTINGS_PER_TASK,
    customer_history,
    merge_state_intervals,
    build_state_intervals,
)
from costloom.operators.usage import file_sizes, irregular_files, with_snapshot
from costloom.plans.loads import parse_usage_folder, set_aside
from costloom.session import materialize
from costloom.settings import DEFAULTS, Settings
from costloom.sources.filesystem import Folder
from costloom.sources.stored import PartitionedTable
from costloom.sources.tables import Tables

_DETAILS = {"customer_name": "string", "further_columns": "map<string,string>"}

# Sentinel end_month partition value for open intervals.
_STILL_OPEN = date(9999, 12, 1)


def history_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the history table: one row per customer and snapshot, one partition per usage file."""
    schema = {
        "deployment": "string",
        "customerid": "bigint",
        "snapshot_date": "date",
        "customer_state": "string",
        "customer_type": "string",
        "is_live": "boolean",
        **dict.fromkeys(USAGE_MEASURES, MEASURE_TYPE),
        **_DETAILS,
    }
    path = f"{output}/customer_history"
    return PartitionedTable(spark, path, schema, ["deployment", "snapshot_date"])


def read_history(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the history from a folder's ``usage_snapshot``, falling back to its history table."""
    table = history_table(spark, folder)
    if (
        not Folder(spark, f"{folder}/usage_snapshot.parquet").exists()
        and table.exists()
    ):
        return table.read()
    return customer_history(Tables.in_folder(spark, folder).usage_snapshot, settings)


def state_intervals_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the customer state and type interval table, partitioned by deployment and end month."""
    schema = {
        "deployment": "string",
        "customerid": "bigint",
        "valid_from": "date",
        "valid_to": "date",
        "last_seen": "date",
        "customer_state": "string",
        "customer_type": "string",
        "snapshot_count": "bigint",
        "snapshot_dates": "array<date>",
        "end_month": "date",
    }
    return PartitionedTable(
        spark, f"{output}/customer_spells", schema, ["deployment", "end_month"]
    )


def load_history(
    usage: DataFrame, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load complete usage files, overwriting their previous loads, and return the full history.

    Files whose names cannot be parsed into a deployment and date are listed in ``irregular_files``.
    Rows are shuffled once, unless one customer's duplicates in a file would overload a task. In
    that case, duplicates are aggregated map-side and the result is rebalanced.
    """
    file_stats = materialize(file_sizes(usage), "usage-files")
    set_aside(
        irregular_files(file_stats, settings, weight="row_count"),
        f"{output}/irregular_files",
    )

    valid = with_snapshot(file_stats, settings).where(
        "snapshot_date IS NOT NULL AND listings > 0"
    )
    # Safe to collect: at most one row per deployment and day.
    valid_files = sorted(valid.collect())
    is_skewed = any(file.most_repeats > LISTINGS_PER_TASK / 10 for file in valid_files)
    sizes = (
        None if is_skewed else {file.file_name: file.listings for file in valid_files}
    )

    table = history_table(usage.sparkSession, output)
    history = customer_history(usage, settings, details=["customer_name"], sizes=sizes)
    table.replace(history.withColumn("further_columns", lit(None)), rebalance=is_skewed)
    return table.read().drop(*_DETAILS)


def load_usage_folder(
    spark: SparkSession, folder: str, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load a folder of usage CSV files, overwriting their previous loads, and return the history.

    Extra columns are stored in ``further_columns``, keyed by header. Files that are rejected,
    header-only or invalidly named are listed in ``unusable_files``. Records without a valid
    customer ID are quarantined in ``unidentified_records``.
    """
    file_names, records, file_errors = parse_usage_folder(spark, folder)
    files = with_snapshot(file_names, settings)
    name_errors = files.where("snapshot_date IS NULL").selectExpr(
        "file_name",
        "'irregular' AS status",
        "'the name gives no deployment and date' AS reason",
    )
    set_aside(file_errors.unionByName(name_errors), f"{output}/unusable_files")

    rows = materialize(
        records.withColumn("customerid", parse_integer("id_text")), "usage-rows"
    )
    invalid_id_rows = rows.where("customerid IS NULL").drop("customerid")
    set_aside(invalid_id_rows, f"{output}/unidentified_records")

    table = history_table(spark, output)
    usage = rows.withColumnRenamed("record_no", "row_id")
    # Safe to collect: one row per file.
    partitions = (
        files.select(*table.partition_by).where("snapshot_date IS NOT NULL").collect()
    )
    table.replace(
        customer_history(usage, settings, details=list(_DETAILS)), covering=partitions
    )
    return table.read()


def merge_state_history(
    usage: DataFrame, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge complete usage files into the state intervals and return all intervals.

    Files may be new, late-arriving or previously loaded. Intervals that ended before the month of
    a deployment's earliest incoming file are neither read nor rewritten.
    """
    table = state_intervals_table(usage.sparkSession, output)
    history = customer_history(usage, settings)
    if table.exists():
        first_months = history.groupBy("deployment").agg(
            trunc(F.min("snapshot_date"), "MM")
        )
        cutoffs = {name: str(month) for name, month in first_months.collect()}
        affected_partitions = [
            (name, end)
            for name, end in table.partitions()
            if name in cutoffs and end >= cutoffs[name]
        ]
        filters = (
            f"deployment = {quoted(name)} AND end_month >= '{cutoffs[name]}'"
            for name in cutoffs
        )
        intervals = merge_state_intervals(
            table.read().where(" OR ".join(filters) or "false"), history
        )
    else:
        intervals = build_state_intervals(history)
        affected_partitions = []
    end_month = coalesce(trunc("valid_to", "MM"), lit(_STILL_OPEN))
    table.replace(
        intervals.withColumn("end_month", end_month), covering=affected_partitions
    )
    return table.read().drop("snapshot_dates", "end_month")
