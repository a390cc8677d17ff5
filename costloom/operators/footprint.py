"""Per-customer storage and seat usage, compared with license entitlements.

Unlike the workload report, the footprint counts every device and resource exactly once.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, lit

from costloom.catalog import (
    APP_PLATFORMS,
    ENDPOINT,
    ENDPOINT_PLATFORMS,
    WORKLOAD_BY_KIND,
    PRODUCTS,
)
from costloom.functions.dates import epoch_seconds
from costloom.functions.labels import in_list_sql, map_labels
from costloom.functions.numbers import sum_bytes, safe_divide, totals
from costloom.operators.endpoints import endpoint_users
from costloom.operators.licenses import (
    HOLDING,
    IS_COMMERCIAL,
    TENANT,
    commercial_licenses,
    product_licenses,
    used_seats,
    with_has_tenant,
)
from costloom.operators.relational import top_per_group, union_all
from costloom.operators.workloads import with_product
from costloom.session import materialize
from costloom.sources.tables import Tables

_PLATFORM_WORKLOADS = {**APP_PLATFORMS, **dict.fromkeys(ENDPOINT_PLATFORMS, "endpoint")}
STORAGE_WORKLOADS = tuple(
    dict.fromkeys([*_PLATFORM_WORKLOADS.values(), *WORKLOAD_BY_KIND.values()])
)

_SECONDS_PER_DAY = 86_400


def stored_items(tables: Tables) -> DataFrame:
    """Return every device and resource that has a customer, with its ``workload`` and ``bytes``."""
    devices = (
        tables.device.where(in_list_sql("cplatform", _PLATFORM_WORKLOADS))
        .withColumn("workload", map_labels("cplatform", _PLATFORM_WORKLOADS))
        .selectExpr(
            *TENANT,
            "workload",
            "if(workload = 'endpoint', total_data_usage, fstotalu) AS bytes",
        )
    )
    resources = (
        tables.app_resource.where(in_list_sql("kind", WORKLOAD_BY_KIND))
        .withColumn("workload", map_labels("kind", WORKLOAD_BY_KIND))
        .selectExpr(*TENANT, "workload", "fstotalu AS bytes")
    )
    return devices.unionByName(resources).where("customerid IS NOT NULL")


def aggregate_storage(items: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``item_count`` and ``stored_bytes`` by customer and any additional ``keys``."""
    return items.groupBy(*TENANT, *keys).agg(
        expr("count(*) AS item_count"), sum_bytes("bytes").alias("stored_bytes")
    )


def storage_footprint(tables: Tables) -> DataFrame:
    """Return the item count and stored bytes per customer and workload."""
    return aggregate_storage(stored_items(tables), "workload")


def _storage_by_product(tables: Tables) -> DataFrame:
    return aggregate_storage(with_product(stored_items(tables)), "product")


def top_tenants(tables: Tables, limit: int = 20) -> DataFrame:
    """Return each workload's top ``limit`` customers by storage, with their share of its total."""
    footprint = storage_footprint(tables).where("stored_bytes > 0")
    tenant_sizes = materialize(footprint.drop("item_count"), "footprint")
    top_ranked = top_per_group(
        tenant_sizes, ["workload"], [desc("stored_bytes"), *TENANT], limit
    )
    workload_sizes = tenant_sizes.groupBy("workload").agg(
        expr("sum(stored_bytes) AS workload_bytes")
    )
    running_total = F.sum("stored_bytes").over(
        Window.partitionBy("workload").orderBy("place")
    )
    tenant_names = tables.tenant.selectExpr("shard", "id AS customerid", "tenant_name")
    # Each broadcast holds at most ``limit`` rows for each of the nine workloads.
    top_tenant_names = tenant_names.join(broadcast(top_ranked), TENANT, "semi")
    return (
        top_ranked.withColumn("bytes_so_far", running_total)
        .join(broadcast(workload_sizes), "workload")
        .join(broadcast(top_tenant_names), TENANT, "left")
        .select(
            "workload",
            "place",
            *TENANT,
            "tenant_name",
            "stored_bytes",
            safe_divide("stored_bytes", "workload_bytes").alias("share"),
            safe_divide("bytes_so_far", "workload_bytes").alias("cumulative_share"),
        )
    )


def license_expiry_exposure(tables: Tables, as_of: date, days: int = 90) -> DataFrame:
    """Return storage by customer and product whose last commercial license ends within ``days``."""
    as_of_epoch = epoch_seconds(as_of)
    expiring = (
        commercial_licenses(tables.tenant_license, as_of, PRODUCTS)
        .where("customerid IS NOT NULL")
        .groupBy(*HOLDING)
        .agg(expr("max(expiry) AS last_expiry"))
        .where(f"last_expiry <= {as_of_epoch + days * _SECONDS_PER_DAY}")
    )
    return expiring.join(_storage_by_product(tables), HOLDING, "left").selectExpr(
        *HOLDING,
        "last_expiry",
        f"int((last_expiry - {as_of_epoch}) div {_SECONDS_PER_DAY}) AS days_left",
        "coalesce(item_count, 0) AS item_count",
        "coalesce(stored_bytes, 0) AS stored_bytes",
    )


def unlicensed_storage(tables: Tables, as_of: date) -> DataFrame:
    """Find storage held for customers with no active license of any type for the product."""
    latest_expiries = (
        product_licenses(tables.tenant_license)
        .where("expiry > 0")
        .groupBy(*HOLDING)
        .agg(expr("max(expiry) AS last_expiry"))
    )
    unlicensed = (
        _storage_by_product(tables)
        .where("stored_bytes > 0")
        .join(latest_expiries, HOLDING, "left")
        .where(f"last_expiry IS NULL OR last_expiry <= {epoch_seconds(as_of)}")
    )
    reason = """CASE WHEN NOT has_tenant THEN 'no_tenant'
                     WHEN last_expiry IS NULL THEN 'never_licensed' ELSE 'expired' END AS reason"""
    return with_has_tenant(unlicensed, tables.tenant).selectExpr(
        *HOLDING, "item_count", "stored_bytes", "last_expiry", reason
    )


def seat_utilization(tables: Tables, as_of: date) -> DataFrame:
    """Compare purchased and used seats per commercial customer and product.

    Identical licenses are deduplicated. Each enabled user with a computer or phone uses one
    endpoint seat.
    """
    licenses = tables.tenant_license.where(
        f"customerid IS NOT NULL AND {IS_COMMERCIAL}"
    ).distinct()
    purchased = (
        commercial_licenses(licenses, as_of, PRODUCTS, require_seats=True)
        .groupBy(*HOLDING)
        .agg(*totals("seats"))
    )
    endpoint_seats = (
        endpoint_users(tables.tenant_user, tables.device)
        .where("user_disabled = 0")
        .select(*TENANT, lit(ENDPOINT.name).alias("product"))
    )
    seats = union_all([used_seats(tables.seat_consumption), endpoint_seats])
    seat_usage = seats.groupBy(*HOLDING).agg(expr("count(*) AS used_seats"))
    return (
        purchased.join(seat_usage, HOLDING, "left")
        .fillna(0, ["used_seats"])
        .selectExpr(
            "*",
            "greatest(used_seats - seats, 0) AS overage",
            "used_seats / seats AS utilization",
        )
    )
