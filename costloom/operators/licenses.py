"""License filters, entitlements and seat counts by customer and product.

The reports apply different license filters to different workloads, and some count a customer once
per license row. These differences are preserved because the published figures depend on them. To
avoid join fan-out, license rows are counted per customer and the count is used as a multiplier.

IDs are only unique within a shard, so ``shard`` is part of every key.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from costloom.catalog import APP_PRODUCTS, ENDPOINT, PRODUCTS, Product
from costloom.functions.dates import epoch_seconds
from costloom.functions.numbers import total
from costloom.operators.relational import literal_rows, totals_on_grid, explode_matches
from costloom.session import materialize
from costloom.sources.tables import Tables

TENANT = ["shard", "customerid"]
HOLDING = [*TENANT, "product"]
IS_COMMERCIAL = "license_type = 'Commercial'"


def tenant_ids(tenants: DataFrame) -> DataFrame:
    """Select the tenant keys, renaming ``id`` to ``customerid`` to match the other tables."""
    return tenants.selectExpr("shard", "id AS customerid")


def with_has_tenant(customers: DataFrame, tenants: DataFrame) -> DataFrame:
    """Add a ``has_tenant`` flag to a DataFrame with at most a few rows per customer."""
    existing_tenants = tenant_ids(tenants).withColumn("has_tenant", lit(True))
    return customers.join(existing_tenants, TENANT, "left").fillna(
        False, ["has_tenant"]
    )


def product_licenses(
    licenses: DataFrame, products: Sequence[Product] = PRODUCTS
) -> DataFrame:
    """Unpivot to one row per license and product, with that product's ``expiry`` and ``seats``."""
    product_structs = ", ".join(
        f"struct('{p.name}' AS product, {p.expiry_column} AS expiry, {p.seats_column} AS seats)"
        for p in products
    )
    return licenses.selectExpr(
        *TENANT, "license_type", f"inline(array({product_structs}))"
    )


def unexpired_licenses(
    licenses: DataFrame, as_of: date, products: Sequence[Product] = PRODUCTS
) -> DataFrame:
    """Return ``product_licenses`` expiring strictly after ``as_of``, of any type or seat count."""
    cutoff = epoch_seconds(as_of)
    pushdown_filter = " OR ".join(
        f"{product.expiry_column} > {cutoff}" for product in products
    )
    return product_licenses(licenses.where(pushdown_filter), products).where(
        f"expiry > {cutoff}"
    )


def commercial_licenses(
    licenses: DataFrame,
    as_of: date,
    products: Sequence[Product] = APP_PRODUCTS,
    *,
    require_seats: bool = False,
) -> DataFrame:
    """Return unexpired commercial licenses, optionally only those with a positive seat count."""
    commercial = unexpired_licenses(licenses.where(IS_COMMERCIAL), as_of, products)
    return commercial.where("seats > 0") if require_seats else commercial


def endpoint_licenses(licenses: DataFrame, as_of: date) -> DataFrame:
    """Return unexpired endpoint licenses of any type with nonzero (including negative) seats."""
    return unexpired_licenses(
        licenses.where(f"{ENDPOINT.seats_column} != 0"), as_of, [ENDPOINT]
    )


def entitlements(
    licenses: DataFrame, as_of: date, products: Sequence[Product] = APP_PRODUCTS
) -> DataFrame:
    """Return the distinct customer and product pairs that have an unexpired license."""
    return unexpired_licenses(licenses, as_of, products).select(*HOLDING).distinct()


def commercial_tenants(
    tables: Tables, as_of: date, products: Sequence[Product] = APP_PRODUCTS
) -> DataFrame:
    """Aggregate unexpired commercial licenses by existing customer and product.

    ``license_rows`` counts all of them; ``seated_rows`` and ``seats`` include only those with a
    positive seat count.
    """
    return (
        commercial_licenses(tables.tenant_license, as_of, products)
        .groupBy(*HOLDING)
        .agg(
            expr("count(*) AS license_rows"),
            expr("count_if(seats > 0) AS seated_rows"),
            total("greatest(seats, 0)").alias("seats"),
        )
        .join(tenant_ids(tables.tenant), TENANT, "semi")
    )


class LicenseHolders(NamedTuple):
    """Customers matching each license filter, in the corresponding operator's output schema."""

    # Same schema as ``commercial_tenants``.
    commercial: DataFrame
    # Same schema as ``entitlements``.
    entitled: DataFrame
    # Same schema as ``endpoint_holders``.
    endpoint: DataFrame


def summarize_holders(tables: Tables, as_of: date) -> LicenseHolders:
    """Evaluate and materialize all license filters in one pass, for reports that need them all."""
    summary = (
        unexpired_licenses(tables.tenant_license, as_of)
        .groupBy(*HOLDING)
        .agg(
            expr(f"count_if({IS_COMMERCIAL}) AS license_rows"),
            expr(f"count_if({IS_COMMERCIAL} AND seats > 0) AS seated_rows"),
            total(f"if({IS_COMMERCIAL}, greatest(seats, 0), 0)").alias("seats"),
            expr("count_if(seats != 0) AS nonzero_rows"),
            total("seats").alias("all_seats"),
        )
    )
    holders = materialize(with_has_tenant(summary, tables.tenant), "licenses")
    apps = holders.where(f"product != '{ENDPOINT.name}'")
    commercial = apps.where("license_rows > 0 AND has_tenant")
    endpoint = holders.where(f"product = '{ENDPOINT.name}' AND nonzero_rows > 0")
    return LicenseHolders(
        commercial.select(*HOLDING, "license_rows", "seated_rows", "seats"),
        apps.select(*HOLDING),
        endpoint.selectExpr(
            *TENANT, "nonzero_rows AS license_rows", "all_seats AS seats"
        ),
    )


def used_seats(
    consumption: DataFrame, products: Sequence[Product] = APP_PRODUCTS
) -> DataFrame:
    """Return one row per seat and cloud-app product for which the seat is active."""
    active_conditions = {
        product.name: f"{product.seat_state_column} = 1" for product in products
    }
    return explode_matches(consumption, "product", active_conditions).select(
        *HOLDING, "id"
    )


def license_figures(
    tables: Tables, as_of: date, products: Sequence[Product] = APP_PRODUCTS
) -> DataFrame:
    """Count tenants, licensed seats and active seats by shard and product, once per license row."""
    commercial = commercial_tenants(tables, as_of, products)
    return seat_figures(commercial, used_seats(tables.seat_consumption, products))


def seat_figures(commercial: DataFrame, seats: DataFrame) -> DataFrame:
    """Compute ``license_figures`` from the outputs of ``commercial_tenants`` and ``used_seats``."""
    return (
        commercial.join(seats.groupBy(*HOLDING).count(), HOLDING, "left")
        .groupBy("shard", "product")
        .agg(
            total("seated_rows").alias("tenants"),
            total("seats").alias("licensed_users"),
            total("license_rows * count").alias("active_users"),
        )
    )


def license_summary(tables: Tables, as_of: date) -> DataFrame:
    """Sum ``license_figures`` across shards for both cloud-app products."""
    product_rows = [{"product": product.name} for product in APP_PRODUCTS]
    figures = license_figures(tables, as_of).drop("shard")
    return totals_on_grid(
        literal_rows(figures.sparkSession, product_rows, "product string"), figures
    )


def entitled_customers(tables: Tables, as_of: date) -> DataFrame:
    """Count the license rows matching each of the reports' filters, by customer and product."""
    license_counts = (
        unexpired_licenses(tables.tenant_license, as_of)
        .where("customerid IS NOT NULL")
        .groupBy(*HOLDING)
        .agg(
            expr("count(*) AS unexpired_rows"),
            expr(f"count_if({IS_COMMERCIAL}) AS commercial_rows"),
            expr(f"count_if({IS_COMMERCIAL} AND seats > 0) AS seated_rows"),
            expr("count_if(seats != 0) AS nonzero_rows"),
        )
    )
    return with_has_tenant(license_counts, tables.tenant)
