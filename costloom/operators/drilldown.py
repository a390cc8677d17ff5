"""Drill-down queries for tracing workload metrics back to their source rows.

A row that a metric counts multiple times appears once, with its weight in ``license_rows``.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from costloom.operators import endpoints, workloads
from costloom.operators.licenses import (
    HOLDING,
    TENANT,
    commercial_licenses,
    commercial_tenants,
    tenant_ids,
    used_seats,
)
from costloom.operators.skew import lookup_join
from costloom.sources.tables import Tables

_DEVICE_COLUMNS = [*TENANT, "user_id", "id AS device_id", "cplatform"]


def reported_devices(devices: DataFrame) -> DataFrame:
    """Return the devices eligible for any metric, labeled with their workload."""
    endpoint_df = endpoints.endpoint_devices(devices).withColumn(
        "workload", lit("endpoint")
    )
    return (
        workloads.app_devices(devices)
        .unionByName(endpoint_df)
        .selectExpr(*_DEVICE_COLUMNS, "workload")
    )


def tenant_licenses(tables: Tables, as_of: date) -> DataFrame:
    """Return the commercial cloud-app licenses of customers in the tenant table."""
    license_counts = (
        commercial_licenses(tables.tenant_license, as_of)
        .groupBy(*HOLDING, "expiry", "seats")
        .agg(expr("count(*) AS license_rows"))
    )
    tenants = tenant_ids(tables.tenant)
    return lookup_join(
        license_counts, tenants, TENANT, "semi", spread_by=["expiry", "seats"]
    )


def tenant_seats(tables: Tables, as_of: date) -> DataFrame:
    """Return the seats counted as a product's active users."""
    seats = used_seats(tables.seat_consumption)
    licensed = lookup_join(seats, commercial_tenants(tables, as_of), HOLDING)
    return licensed.selectExpr(*HOLDING, "id AS seat_id", "license_rows")


def tenant_devices(tables: Tables, as_of: date) -> DataFrame:
    """Return the mailboxes and drives that count toward a cloud-app workload."""
    devices = workloads.with_product(workloads.owned_app_devices(tables))
    licensed = lookup_join(devices, commercial_tenants(tables, as_of), HOLDING)
    return licensed.selectExpr(
        *_DEVICE_COLUMNS, "workload", "device_disabled", "fstotalu", "license_rows"
    )


def licensed_endpoint_users(tables: Tables, as_of: date) -> DataFrame:
    """Return the users included in the endpoint user metrics, with their device counts."""
    license_totals = endpoints.endpoint_holders(tables.tenant_license, as_of)
    licensed = lookup_join(tables.tenant_user, license_totals, TENANT, "semi")
    return endpoints.endpoint_users(licensed, tables.device)


def endpoint_usage_rows(tables: Tables, as_of: date) -> DataFrame:
    """Return the devices included in the endpoint storage metric."""
    license_totals = endpoints.endpoint_holders(tables.tenant_license, as_of)
    enabled_users = tables.tenant_user.where("user_disabled = 0").selectExpr(
        "shard", "id AS user_id"
    )
    devices = lookup_join(
        endpoints.endpoint_devices(tables.device),
        enabled_users,
        endpoints.USER_KEY,
        "semi",
    )
    licensed = lookup_join(devices, license_totals, TENANT)
    return licensed.selectExpr(*_DEVICE_COLUMNS, "total_data_usage", "license_rows")
