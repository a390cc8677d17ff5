"""Workload and endpoint reports, their component queries and audits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from costloom.functions.numbers import GIB_TYPE
from costloom.operators import audits, licenses, unscoped, workload_figures, workloads
from costloom.operators.relational import totals_on_grid, explode_values
from costloom.operators.workbook import blank_workload_sheet
from costloom.plans.reviews import audit_references
from costloom.plans.workload_run import publish_snapshot, run_workload_figures
from costloom.queries import SAMPLE_AS_OF
from costloom.session import create_scratch_folder
from costloom.settings import DEFAULTS, Settings
from costloom.sources.tables import Tables


def workload_figures_run(
    spark: SparkSession,
    folder: str,
    as_of: date = SAMPLE_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the workload job: 29 tenant, seat and storage metrics, per shard and in total."""
    tables = Tables.in_folder(spark, folder)
    return run_workload_figures(
        spark, tables, as_of, create_scratch_folder(spark, "figures"), settings
    )


def workload_snapshot_publish(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Populate the workload sheet template and save it under the current month's name."""
    tables = Tables.in_folder(spark, folder)
    output_path = create_scratch_folder(spark, "snapshot")
    return publish_snapshot(
        spark, tables, as_of, blank_workload_sheet(spark), output_path
    )


def shard_total(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Return the 29 workload metrics, each summed across shards."""
    return workload_figures.workload_figures(Tables.in_folder(spark, folder), as_of)


def workload_report(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Return tenants, seats, active users, active items and storage per cloud-app workload."""
    return workload_figures.workload_report(Tables.in_folder(spark, folder), as_of)


def endpoint_report(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Return the five endpoint backup metrics."""
    return workload_figures.endpoint_report(Tables.in_folder(spark, folder), as_of)


def entitled_customers(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Evaluate the reports' license criteria for each customer and product."""
    return licenses.entitled_customers(Tables.in_folder(spark, folder), as_of)


def license_summary(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Count commercial tenants, licensed seats and active seats for both cloud-app products."""
    return licenses.license_summary(Tables.in_folder(spark, folder), as_of)


def tenant_app_usage(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Return active mailbox and drive counts and storage per commercial tenant."""
    return workloads.tenant_app_usage(Tables.in_folder(spark, folder), as_of)


def _get_resource_shards(tables: Tables) -> DataFrame:
    return tables.app_resource.select("shard").distinct()


def _zero_fill_totals(grid_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    return totals_on_grid(grid_df, metrics_df).withColumn(
        "gib", col("gib").cast(GIB_TYPE)
    )


def resource_usage(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Return licensed customers' site, public folder and shared drive usage per shard."""
    tables = Tables.in_folder(spark, folder)
    grid_df = explode_values(
        _get_resource_shards(tables), "workload", workloads.RESOURCE_WORKLOADS
    )
    return _zero_fill_totals(grid_df, workloads.resource_usage(tables, as_of))


def teams_usage(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Return licensed customers' Teams usage per shard, including conversations."""
    tables = Tables.in_folder(spark, folder)
    return _zero_fill_totals(
        _get_resource_shards(tables), workloads.teams_usage(tables, as_of)
    )


def groups_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the configured group count and the storage of all groups per shard."""
    tables = Tables.in_folder(spark, folder)
    return _zero_fill_totals(
        _get_resource_shards(tables), workloads.groups_usage(tables.app_resource)
    )


def draft_cross_metrics(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Return the legacy report's metrics that are computed from cross joins."""
    return unscoped.cross_join_figures(Tables.in_folder(spark, folder), as_of)


def unscoped_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return usage for enabled devices and all resources, without license or platform filters."""
    return unscoped.unscoped_usage(Tables.in_folder(spark, folder))


def overcount_audit(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Measure miscounts from duplicate licenses, duplicate teams and users counted as devices."""
    return audits.overcount_audit(Tables.in_folder(spark, folder), as_of)


def referential_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphaned, mismatched and duplicate rows in the operational tables."""
    return audit_references(
        Tables.in_folder(spark, folder), create_scratch_folder(spark, "audit")
    )
