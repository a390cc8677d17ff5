"""Queries for per-customer storage, usage and cost."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costloom.functions.dates import previous_month
from costloom.operators import audits, capacity, footprint, unit_costs
from costloom.queries import SAMPLE_AS_OF
from costloom.settings import DEFAULTS, Settings
from costloom.sources.tables import Tables


def tenant_storage_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate storage by customer and workload, counting each item once."""
    return footprint.storage_footprint(Tables.in_folder(spark, folder))


def top_tenants_by_storage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each workload's top 20 customers by storage, with their share of its total."""
    return footprint.top_tenants(Tables.in_folder(spark, folder))


def seat_utilization(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Return purchased and used seats per commercial customer and product."""
    return footprint.seat_utilization(Tables.in_folder(spark, folder), as_of)


def license_expiry_exposure(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Return storage at risk where a customer's last product license expires within 90 days."""
    return footprint.license_expiry_exposure(Tables.in_folder(spark, folder), as_of)


def unlicensed_storage(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Return storage still used by customers with no current license for the product."""
    return footprint.unlicensed_storage(Tables.in_folder(spark, folder), as_of)


def tenant_cost_allocation(
    spark: SparkSession,
    folder: str,
    as_of: date = SAMPLE_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Allocate last month's public cloud cost to customers by stored bytes, exact to the cent."""
    tables = Tables.in_folder(spark, folder)
    return unit_costs.tenant_cost_allocation(tables, previous_month(as_of), settings)


def workload_unit_cost(
    spark: SparkSession,
    folder: str,
    as_of: date = SAMPLE_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each workload's share of last month's cost, per seat and per active item."""
    return unit_costs.workload_unit_cost(
        Tables.in_folder(spark, folder), as_of, settings
    )


def usage_license_reconciliation(
    spark: SparkSession,
    folder: str,
    as_of: date = SAMPLE_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find customers whose status differs between the latest usage file and license database."""
    tables = Tables.in_folder(spark, folder)
    return audits.usage_license_reconciliation(
        tables.usage_snapshot, tables.tenant_license, as_of, settings
    )


def linked_tenant_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of customers linked by devices.

    Two customers are linked when a device is registered to one and its user belongs to the other.
    """
    return audits.linked_tenant_groups(Tables.in_folder(spark, folder))


def approx_platform_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of users and customers with devices, per platform and overall."""
    return capacity.platform_users(Tables.in_folder(spark, folder).device)


def approx_device_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate backup size quantiles per shard and platform."""
    return capacity.device_size_quantiles(Tables.in_folder(spark, folder).device)
