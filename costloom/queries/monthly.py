"""Queries for the monthly close, its report blocks, and trends in the same metrics."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costloom.functions.dates import month_start, previous_month
from costloom.operators import monthly, unit_costs, workbook
from costloom.operators.ledger import SERIES_KEY
from costloom.operators.mailed_usage import selected_file_totals, chosen_files
from costloom.plans.monthly_close import (
    backfill,
    close_month,
    open_ledger,
    publish_workbook,
)
from costloom.queries import SAMPLE_AS_OF
from costloom.session import create_scratch_folder
from costloom.settings import DEFAULTS, Settings
from costloom.sources.tables import Tables


def monthly_close(
    spark: SparkSession,
    folder: str,
    as_of: date = SAMPLE_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Close last month and return its four report blocks from the written ledger."""
    tables = Tables.in_folder(spark, folder)
    output_dir = create_scratch_folder(spark, "close")
    closed_df = close_month(spark, tables, as_of, output_dir, settings)
    return closed_df.select(
        *SERIES_KEY, "period_start", "run_date", "amount", "carried"
    )


def monthly_close_backfill(
    spark: SparkSession,
    folder: str,
    as_of: date = SAMPLE_AS_OF,
    settings: Settings = DEFAULTS,
    months: int = 6,
) -> DataFrame:
    """Backfill the metrics of the last ``months`` closed months into a new ledger."""
    tables = Tables.in_folder(spark, folder)
    output_dir = create_scratch_folder(spark, "backfill")
    first_month = month_start(as_of, -months)
    last_month = previous_month(as_of)
    backfilled_df = backfill(
        spark, tables, first_month, last_month, as_of, output_dir, settings
    )
    return backfilled_df.select("period_start", *SERIES_KEY, "amount")


def ledger_workbook(
    spark: SparkSession,
    folder: str,
    as_of: date = SAMPLE_AS_OF,
    settings: Settings = DEFAULTS,
    months: int = 26,
    rebuilt_months: int = 6,
) -> DataFrame:
    """Backfill and close into one ledger, then return its last ``months`` as workbook cells."""
    tables = Tables.in_folder(spark, folder)
    output_dir = create_scratch_folder(spark, "workbook")
    ledger = open_ledger(spark, output_dir)
    last_month = previous_month(as_of)
    backfill(
        spark,
        tables,
        month_start(as_of, -rebuilt_months),
        last_month,
        as_of,
        output_dir,
        settings,
    )
    close_month(spark, tables, as_of, output_dir, settings)
    return publish_workbook(
        ledger, month_start(as_of, -months), last_month, output_dir, settings
    )


def _compute_last_month_metrics(
    spark: SparkSession,
    folder: str,
    as_of: date,
    settings: Settings,
    scopes: Collection[str],
) -> DataFrame:
    tables = Tables.in_folder(spark, folder)
    anchor_dates = [month_start(as_of)]
    files_df = chosen_files(
        tables.mail_message, tables.mail_attachment, anchor_dates, settings
    )
    return monthly.close_figures(
        [previous_month(as_of)],
        tables.billing_line,
        selected_file_totals(files_df),
        settings,
        scopes,
    )


def public_monthly_report(
    spark: SparkSession,
    folder: str,
    as_of: date = SAMPLE_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return last month's customer usage, billed storage and cost for the public deployments."""
    metrics_df = _compute_last_month_metrics(spark, folder, as_of, settings, ["public"])
    return monthly.report_block(metrics_df, "public", as_of)


def gov_monthly_report(
    spark: SparkSession,
    folder: str,
    as_of: date = SAMPLE_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return last month's cost by service and customer usage for the government deployment."""
    metrics_df = _compute_last_month_metrics(spark, folder, as_of, settings, ["gov"])
    return monthly.report_block(metrics_df, "gov", as_of)


def gov_chart_report(
    spark: SparkSession,
    folder: str,
    as_of: date = SAMPLE_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the government deployment's monthly chart row, with run date and customer counts."""
    metrics_df = _compute_last_month_metrics(spark, folder, as_of, settings, ["gov"])
    return monthly.report_block(metrics_df, "gov_chart", as_of)


def account_cost_report(
    spark: SparkSession,
    folder: str,
    as_of: date = SAMPLE_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return last month's costs and period end date for each separately reported account."""
    billing_df = Tables.in_folder(spark, folder).billing_line
    metrics_df = monthly.close_figures(
        [previous_month(as_of)], billing_df, None, settings, ["account"]
    )
    return monthly.account_blocks(metrics_df, as_of)


def report_cells(
    spark: SparkSession,
    folder: str,
    as_of: date = SAMPLE_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Map last month's labels and metrics to their workbook cells."""
    metrics_df = _compute_last_month_metrics(
        spark, folder, as_of, settings, monthly.SCOPES
    )
    fields_df = monthly.report_fields(metrics_df, as_of)
    return workbook.report_cells(fields_df, workbook.monthly_layout(spark, settings))


def unit_cost_trend(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly cloud cost per licensed user and per stored gigabyte for both scopes."""
    tables = Tables.in_folder(spark, folder)
    return unit_costs.unit_cost_trend(
        tables.billing_line, tables.usage_snapshot, settings
    )


def storage_reconciliation(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile monthly billed storage with paying customers' storage in the usage files."""
    tables = Tables.in_folder(spark, folder)
    return unit_costs.storage_reconciliation(
        tables.billing_line, tables.usage_snapshot, settings
    )
