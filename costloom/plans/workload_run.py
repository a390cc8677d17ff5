"""Jobs that compute workload metrics and publish them as a workbook snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costloom.functions.dates import MONTH_NAMES, epoch_seconds, month_start
from costloom.functions.numbers import GIB_TYPE
from costloom.operators.workbook import fill_template, workload_cells, workload_layout
from costloom.operators.workload_figures import workload_figures
from costloom.settings import DEFAULTS, Settings
from costloom.sources.stored import PartitionedTable
from costloom.sources.tables import Tables


def figures_table(
    spark: SparkSession, output: str, settings: Settings = DEFAULTS
) -> PartitionedTable:
    """Return the workload metrics table, partitioned by run time in epoch seconds."""
    schema = {
        "run_time": "bigint",
        "subject": "string",
        "measure": "string",
        **dict.fromkeys([*settings.shards, "total"], GIB_TYPE),
    }
    return PartitionedTable(spark, f"{output}/workload_figures", schema, ["run_time"])


def snapshots_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the table of populated workload sheets, with one snapshot per month."""
    schema = {
        "snapshot_name": "string",
        "cell": "string",
        "cell_text": "string",
        "computed": "boolean",
    }
    return PartitionedTable(
        spark, f"{output}/workload_snapshots", schema, ["snapshot_name"]
    )


def run_workload_figures(
    spark: SparkSession,
    tables: Tables,
    as_of: date,
    output: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save and return the 29 workload metrics for ``as_of``, overwriting that run's partition.

    An unreadable table or shard, or a missing column, fails the job before anything is written.
    """
    table = figures_table(spark, output, settings)
    run_time = epoch_seconds(as_of)
    table.replace_partition(
        workload_figures(tables, as_of, settings.shards), run_time=run_time
    )
    return table.read(run_time=run_time).drop("run_time")


def publish_snapshot(
    spark: SparkSession, tables: Tables, as_of: date, template: DataFrame, output: str
) -> DataFrame:
    """Populate a copy of ``template`` and save it as a snapshot named after the ``as_of`` month.

    Returns the saved snapshot. Another run in the same month overwrites it.
    """
    month = month_start(as_of)
    snapshot_name = f"workloads-{MONTH_NAMES[month.month - 1]}-{month.year}"
    cells = workload_cells(workload_figures(tables, as_of), workload_layout(spark))
    table = snapshots_table(spark, output)
    table.replace_partition(fill_template(template, cells), snapshot_name=snapshot_name)
    return table.read(snapshot_name=snapshot_name)
