"""Metrics from the legacy workload report, which omitted most filters. Used for comparison."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from costloom.functions.labels import in_list_sql
from costloom.functions.numbers import BYTES_PER_GIB, GIB_TYPE, sum_bytes, bytes_to_gib
from costloom.operators.endpoints import endpoint_holders
from costloom.operators.licenses import TENANT, commercial_tenants
from costloom.operators.relational import (
    literal_rows,
    totals_by,
    totals_on_grid,
    union_all,
)
from costloom.operators.workloads import count_and_size
from costloom.sources.tables import Tables

_RESOURCE_KINDS = ("site", "team", "public_folder", "shared_drive")
_WIDE_GIB_TYPE = "decimal(38,4)"


def unscoped_usage(tables: Tables) -> DataFrame:
    """Aggregate usage of enabled devices and all resources, without license or platform filters."""
    devices = tables.device.where("device_disabled = 0").selectExpr(
        "shard", "'device' AS subject", "true AS is_active", "fstotalu"
    )
    resources = tables.app_resource.where(
        in_list_sql("kind", _RESOURCE_KINDS)
    ).selectExpr("shard", "kind AS subject", "configured = 1 AS is_active", "fstotalu")
    by_shard = count_and_size(
        union_all([devices, resources]),
        ["shard", "subject"],
        count_if("is_active"),
        "fstotalu",
    )
    subjects = [{"subject": subject} for subject in ("device", *_RESOURCE_KINDS)]
    grid = literal_rows(by_shard.sparkSession, subjects, "subject string")
    return totals_on_grid(grid, by_shard.drop("shard")).withColumn(
        "gib", col("gib").cast(GIB_TYPE)
    )


def cross_join_figures(tables: Tables, as_of: date) -> DataFrame:
    """Reproduce the four legacy metrics that used cross joins, for each licensed shard.

    A cross join only multiplies a count or sum by the other table's row count, so each side is
    aggregated separately and the Cartesian product is never built.
    """
    app_licenses = commercial_tenants(tables, as_of).selectExpr(
        "shard",
        "if(product = 'm365', seated_rows, 0) AS m365_licenses",
        "if(product = 'google', seated_rows, 0) AS google_licenses",
    )
    users = tables.tenant_user.groupBy(*TENANT).agg(expr("count(*) AS users"))
    devices = tables.device.groupBy(*TENANT).agg(
        expr("count(*) AS devices"), sum_bytes("total_data_usage").alias("bytes")
    )
    endpoint_tenants = endpoint_holders(tables.tenant_license, as_of)
    metric_inputs = [
        app_licenses,
        tables.tenant_license.selectExpr("shard", "1 AS licenses"),
        tables.seat_consumption.selectExpr("shard", "1 AS seats"),
        users.join(endpoint_tenants, TENANT, "left").selectExpr(
            "shard", "users", "if(license_rows > 0, users, 0) AS licensed_users"
        ),
        devices.join(endpoint_tenants, TENANT, "left").selectExpr(
            "shard", "devices", "bytes * license_rows AS bytes"
        ),
    ]
    shard_totals = totals_by(["shard"], *metric_inputs)
    # bytes * users can overflow 38 digits even if the GiB result fits, so extract whole GiB first.
    remainder_bytes = f"bytes % {BYTES_PER_GIB}"
    whole_gib = (
        f"CAST((bytes - {remainder_bytes}) / {BYTES_PER_GIB} AS decimal(33,0)) * users"
    )
    metrics = {
        "m365_active_users": "CAST(m365_licenses AS decimal(19,0)) * seats",
        "google_active_users": "CAST(google_licenses AS decimal(19,0)) * seats",
        "endpoint_users": "if(devices > 0, licensed_users, 0)",
        "endpoint_gib": f"{whole_gib} + odd_gib",
    }
    return (
        shard_totals.where("licenses > 0")
        .withColumn(
            "odd_gib", bytes_to_gib(f"{remainder_bytes} * CAST(users AS decimal(19,0))")
        )
        .selectExpr(
            "shard",
            *(f"CAST({v} AS {_WIDE_GIB_TYPE}) AS {k}" for k, v in metrics.items()),
        )
        .unpivot("shard", list(metrics), "metric", "amount")
    )
