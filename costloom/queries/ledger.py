"""Queries on the ledger of historical report metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costloom.functions.dates import month_range, month_start, previous_month
from costloom.operators import ledger
from costloom.plans.monthly_close import record_account_costs
from costloom.plans.reviews import clean_ledger
from costloom.queries import SAMPLE_AS_OF
from costloom.session import create_scratch_folder
from costloom.sources.tables import Tables


def _read_ledger_entries(spark: SparkSession, folder: str) -> DataFrame:
    return Tables.in_folder(spark, folder).ledger_entry


def _get_closed_months(as_of: date, count: int) -> list[date]:
    return month_range(month_start(as_of, -count), previous_month(as_of))


def ledger_write(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Write each account's cost for the previous month to a persisted copy of the ledger."""
    tables = Tables.in_folder(spark, folder)
    output_path = create_scratch_folder(spark, "ledger")
    entries = record_account_costs(spark, tables, as_of, output_path)
    return entries.select(
        "report", "period_start", "run_date", "entity", "metric", "amount"
    )


def ledger_carry_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Return every ledger month, forward-filling missing metric values."""
    return ledger.forward_fill(_read_ledger_entries(spark, folder))


def ledger_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the metrics for each report's latest populated period."""
    return ledger.latest_period(_read_ledger_entries(spark, folder))


def ledger_pivot(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF, months: int = 12
) -> DataFrame:
    """Pivot the last ``months`` closed months to one row per metric and one column per month."""
    return ledger.pivot_periods(
        _read_ledger_entries(spark, folder), _get_closed_months(as_of, months)
    )


def ledger_rerun_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate ledger entries written by reruns and flag the values that changed."""
    return clean_ledger(
        _read_ledger_entries(spark, folder),
        create_scratch_folder(spark, "ledger-cleanup"),
    )


def ledger_billing_reconciliation(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF, months: int = 6
) -> DataFrame:
    """Reconcile the ledger's account totals against the current billing lines."""
    tables = Tables.in_folder(spark, folder)
    periods = _get_closed_months(as_of, months)
    return ledger.reconcile_with_billing(
        tables.ledger_entry, tables.billing_line, periods
    )
