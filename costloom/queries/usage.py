"""Queries on the weekly usage snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costloom.catalog import USAGE_MEASURES
from costloom.functions.dates import as_utc
from costloom.operators import customers, usage
from costloom.plans.customer_history import (
    read_history,
    load_history,
    merge_state_history,
)
from costloom.queries import SAMPLE_AS_OF
from costloom.session import create_scratch_folder
from costloom.settings import DEFAULTS, Settings
from costloom.sources.tables import Tables

_ROW = ("row_id", "file_name", "customerid")


def _read_usage_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return Tables.in_folder(spark, folder).usage_snapshot


def coerce_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return every usage row with its four measures cast to numeric values."""
    return usage.coerce_measures(_read_usage_snapshots(spark, folder)).select(
        *_ROW, *USAGE_MEASURES
    )


def scope_files(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the usage rows in the public and government scopes, labeled by scope."""
    return usage.scope_files(_read_usage_snapshots(spark, folder), settings).select(
        "scope", *_ROW
    )


def live_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return live paid and evaluation customers from all usage files, with numeric measures."""
    live_df = usage.live_customers(_read_usage_snapshots(spark, folder))
    return live_df.select(*_ROW, "customer_type", *USAGE_MEASURES)


def usage_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Count live customers and sum paying customers' seats and storage per usage file."""
    return usage.usage_by_file(_read_usage_snapshots(spark, folder))


def usage_scope_totals(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return per-file usage totals and a grand total for each scope (public and government)."""
    return usage.usage_scope_totals(_read_usage_snapshots(spark, folder), settings)


def usage_public(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return per-file usage totals and the grand total for the public scope."""
    return (
        usage_scope_totals(spark, folder, settings)
        .where("scope = 'public'")
        .drop("scope")
    )


def usage_gov(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return per-file usage totals and the grand total for the government scope."""
    return (
        usage_scope_totals(spark, folder, settings).where("scope = 'gov'").drop("scope")
    )


def usage_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each usage file for data its totals silently drop, double-count or coerce to zero."""
    return usage.usage_quality_audit(_read_usage_snapshots(spark, folder))


def customer_history(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the usage files into a typed table with a row per customer and snapshot date."""
    return load_history(
        _read_usage_snapshots(spark, folder),
        create_scratch_folder(spark, "history"),
        settings,
    )


def customer_state_history(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store each customer's state and type as validity intervals (SCD Type 2)."""
    return merge_state_history(
        _read_usage_snapshots(spark, folder),
        create_scratch_folder(spark, "spells"),
        settings,
    )


def customer_movements(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down weekly changes in paying customers and seats into gains, losses and resizing."""
    return customers.customer_movements(read_history(spark, folder, settings))


def eval_conversion_cohorts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute evaluation-to-paid conversions and median days to convert per monthly cohort."""
    return customers.eval_conversion_cohorts(read_history(spark, folder, settings))


def customer_usage_metering(
    spark: SparkSession,
    folder: str,
    as_of: date = SAMPLE_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute seat-days and gigabyte-days per customer and month."""
    return customers.meter_usage(
        read_history(spark, folder, settings), as_utc(as_of).date()
    )
