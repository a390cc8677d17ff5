"""License, user and storage metrics for endpoint backup (computers and phones).

Devices join to users on user ID within a shard, even if they belong to different customers.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from costloom.catalog import ENDPOINT_PLATFORMS
from costloom.functions.labels import in_list_sql
from costloom.functions.numbers import sum_bytes, bytes_to_gib, total, totals
from costloom.operators.licenses import TENANT, endpoint_licenses
from costloom.operators.skew import lookup_join
from costloom.sources.tables import Tables

USER_KEY = ["user_id", "shard"]
ENDPOINT_MEASURES = (
    "tenants",
    "licensed_users",
    "active_users",
    "active_devices",
    "gib",
)


def endpoint_devices(devices: DataFrame) -> DataFrame:
    """Filter devices to computers and phones, including disabled ones."""
    return devices.where(in_list_sql("cplatform", ENDPOINT_PLATFORMS))


def endpoint_users(
    users: DataFrame, devices: DataFrame, *measures: Column
) -> DataFrame:
    """Return users with endpoint devices, adding a ``devices`` count and the given measures."""
    devices_by_user = endpoint_devices(devices).groupBy(*USER_KEY)
    device_totals = devices_by_user.agg(expr("count(*) AS devices"), *measures)
    return users.withColumnRenamed("id", "user_id").join(device_totals, USER_KEY)


def endpoint_holders(licenses: DataFrame, as_of: date) -> DataFrame:
    """Aggregate endpoint ``license_rows`` and ``seats`` by customer, including unknown ones."""
    licenses_by_tenant = endpoint_licenses(licenses, as_of).groupBy(*TENANT)
    return licenses_by_tenant.agg(expr("count(*) AS license_rows"), *totals("seats"))


def endpoint_customers(tables: Tables, license_totals: DataFrame) -> DataFrame:
    """Compute per-customer endpoint metrics, given the output of ``endpoint_holders``.

    Users count if their own customer is licensed, whereas ``bytes`` is weighted by the licenses of
    the device's customer. Weighting devices first lets both share a single join to the users.
    """
    devices = lookup_join(
        endpoint_devices(tables.device), license_totals, TENANT, "left"
    )
    weighted_bytes = sum_bytes(
        "CAST(total_data_usage AS decimal(19,0)) * license_rows"
    ).alias("bytes")
    user_totals = (
        endpoint_users(tables.tenant_user, devices, weighted_bytes)
        .groupBy(*TENANT)
        .agg(
            expr("count(*) AS users"),
            expr("count_if(user_disabled = 0) AS enabled_users"),
            *totals("devices"),
            total("if(user_disabled = 0, bytes, NULL)").alias("bytes"),
        )
    )
    count_cols = ("users", "enabled_users", "devices")
    licensed_counts = {
        name: expr(f"if(license_rows > 0, {name}, NULL)") for name in count_cols
    }
    return license_totals.join(user_totals, TENANT, "full").withColumns(licensed_counts)


def endpoint_figures(
    tables: Tables, as_of: date, license_totals: DataFrame | None = None
) -> DataFrame:
    """Compute the five endpoint metrics by shard.

    ``tenants`` counts license rows, and ``gib`` counts a device once per license row.
    ``active_devices`` keeps its published name but counts *users* who have a device. Pass
    ``license_totals`` to reuse a precomputed ``endpoint_holders`` result.
    """
    if license_totals is None:
        license_totals = endpoint_holders(tables.tenant_license, as_of)
    return (
        endpoint_customers(tables, license_totals)
        .groupBy("shard")
        .agg(
            total("license_rows").alias("tenants"),
            total("seats").alias("licensed_users"),
            total("enabled_users").alias("active_users"),
            total("users").alias("active_devices"),
            *totals("bytes"),
        )
        .withColumn("gib", bytes_to_gib("bytes"))
        .drop("bytes")
    )
