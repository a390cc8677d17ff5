"""Cloud cost per customer, workload, seat and gigabyte."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from costloom.functions.dates import previous_month
from costloom.functions.numbers import safe_divide
from costloom.operators.billing import billing_months
from costloom.operators.cost_scopes import public_cost
from costloom.operators.footprint import aggregate_storage, stored_items
from costloom.operators.licenses import TENANT
from costloom.operators.monthly import scope_figures
from costloom.operators.skew import with_global_row_number
from costloom.operators.usage import month_end_usage
from costloom.operators.workload_figures import endpoint_report, workload_report
from costloom.session import materialize
from costloom.settings import DEFAULTS, Settings
from costloom.sources.tables import Tables


def allocate_cents(
    df: DataFrame, keys: list[str], weight_col: str, cents: int
) -> DataFrame:
    """Add ``cost_cents``, allocating ``cents`` in proportion to a positive integer ``weight_col``.

    Uses the largest remainder method: each row gets its exact share rounded down, and the
    remaining cents go to the rows with the largest remainders. Ties go to the lowest ``keys``.
    """
    df = materialize(df, "allocation")
    total_weight = df.agg(F.sum(weight_col)).first()[0] or 1
    numerator = f"CAST({weight_col} AS decimal(38,0)) * {cents:d}"
    shares = df.selectExpr(
        "*", f"pmod({numerator}, {total_weight}) AS dropped"
    ).selectExpr("*", f"({numerator} - dropped) div {total_weight} AS base_cents")
    remaining_cents = shares.agg(expr(f"{cents:d} - sum(base_cents)")).scalar()
    ranked = with_global_row_number(shares, [desc("dropped"), *keys])
    extra_cent = (col("place") <= remaining_cents).cast("bigint")
    return ranked.select(
        *df.columns, (col("base_cents") + extra_cent).alias("cost_cents")
    )


def tenant_cost_allocation(
    tables: Tables, month: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate the month's public cloud cost to customers by stored bytes, exact to the cent."""
    cost = public_cost(tables.billing_line, month, settings)
    cents = cost.selectExpr("bigint(round(total, 2) * 100)").first()[0]
    storage = (
        aggregate_storage(stored_items(tables))
        .where("stored_bytes > 0")
        .drop("item_count")
    )
    return allocate_cents(storage, TENANT, "stored_bytes", cents)


def workload_unit_cost(
    tables: Tables, as_of: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate last month's public cloud cost to workloads by GiB, with cost per seat and item."""
    apps = workload_report(tables, as_of).select(
        "workload", "gib", "licensed_users", "active"
    )
    endpoint = endpoint_report(tables, as_of).selectExpr(
        "'endpoint' AS workload", "gib", "licensed_users", "active_devices AS active"
    )
    total_cost = public_cost(
        tables.billing_line, previous_month(as_of), settings
    ).select("total")
    # The unpartitioned window is safe because there is only one row per workload.
    share = expr("try_divide(double(gib), double(sum(gib) OVER ()))")
    return (
        apps.unionByName(endpoint)
        .withColumn("cost", share * total_cost.scalar().cast("double"))
        .withColumn("cost_per_seat", safe_divide("cost", "licensed_users"))
        .withColumn("cost_per_active", safe_divide("cost", "active"))
    )


def _figures_by_month(
    billing: DataFrame, usage: DataFrame, settings: Settings, scopes: list[str]
) -> DataFrame:
    """Compute metrics per billed month, using each deployment's latest usage file in that month."""
    months = billing_months(billing).toDF("period_start")
    return scope_figures(
        months, billing, month_end_usage(usage, settings), settings, scopes
    )


def unit_cost_trend(
    billing: DataFrame, usage: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly cloud cost per licensed user and per stored gigabyte for both scopes."""
    return _figures_by_month(billing, usage, settings, list(settings.scopes)).select(
        "scope",
        expr("period_start AS usage_month"),
        expr("total AS cost"),
        "licensed_users",
        "used_storage_gb",
        safe_divide("total", "licensed_users").alias("cost_per_user"),
        safe_divide("total", "used_storage_gb").alias("cost_per_gb"),
    )


def storage_reconciliation(
    billing: DataFrame, usage: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile monthly billed storage with paying customers' storage in the public usage files."""
    # Adding at precision 38 would reduce the scale; precision 36 leaves room for two carries.
    cast_sql = "CAST({} AS decimal(36,10))".format
    return (
        _figures_by_month(billing, usage, settings, ["public"])
        .withColumn(
            "billed_gb", expr(f"{cast_sql('standard_gb')} + {cast_sql('archive_gb')}")
        )
        .select(
            expr("period_start AS usage_month"),
            "standard_gb",
            "archive_gb",
            expr("int(file_count) AS file_count"),
            expr("s3_usage_gb AS reported_gb"),
            expr(f"billed_gb - {cast_sql('s3_usage_gb')} AS gap_gb"),
            safe_divide("billed_gb", "s3_usage_gb").alias("billed_ratio"),
        )
    )
