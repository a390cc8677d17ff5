"""Monthly close jobs that build the ledger from emailed usage files and billing lines."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from costloom.functions.dates import as_utc, month_range, month_start, previous_month
from costloom.functions.labels import in_list_sql
from costloom.operators.cost_scopes import ACCOUNT_METRICS, account_cost
from costloom.operators.ledger import complete_period
from costloom.operators.monthly import (
    REPORTS,
    close_figures,
    ledger_figures,
    report_fields,
    with_source_messages,
)
from costloom.operators.workbook import (
    Blocks,
    field_positions,
    ledger_cells,
    monthly_blocks,
)
from costloom.plans.loads import load_mail_archive
from costloom.plans.mail_ingest import ingest_usage_mail, mailed_usage_table
from costloom.session import run_concurrently
from costloom.settings import DEFAULTS, Settings
from costloom.sources.ledger import IS_COMPUTED, Ledger
from costloom.sources.stored import save_table
from costloom.sources.tables import Tables

log = logging.getLogger(__name__)

_IS_REPORTED = in_list_sql("report", REPORTS)


def open_ledger(spark: SparkSession, output: str) -> Ledger:
    """Return the ledger in an output folder."""
    return Ledger(spark, f"{output}/ledger")


def fresh_fields(
    spark: SparkSession,
    tables: Tables,
    periods: Sequence[date],
    run_date: date,
    output: str,
    settings: Settings,
) -> DataFrame:
    """Ingest the usage emails for ``periods`` and return the resulting ``report_fields``."""
    anchors = [month_start(period, 1) for period in periods]
    usage_totals = ingest_usage_mail(spark, tables, anchors, output, settings)
    metrics = close_figures(periods, tables.billing_line, usage_totals, settings)
    return report_fields(metrics, run_date)


def _with_run_date(entries: DataFrame, run_date: date) -> DataFrame:
    return entries.withColumn("run_date", lit(as_utc(run_date).date()))


def close_month(
    spark: SparkSession,
    tables: Tables,
    run_date: date,
    output: str,
    settings: Settings = DEFAULTS,
    *,
    ledger: Ledger | None = None,
) -> DataFrame:
    """Write all four reports for the month before ``run_date`` and return the saved entries.

    The ledger, by default the one in ``output``, is first synced with the workbook's history.
    Series that the close does not compute, such as budgets, are forward-filled from their last
    amount. The four reports are replaced atomically, so the job is idempotent and safe to retry.
    A missing or rejected usage file contributes 0, is logged, and is listed by ``missing_usage``.
    """
    period = previous_month(run_date)
    ledger = ledger or open_ledger(spark, output)
    _, fields = run_concurrently(
        spark,
        partial(ledger.import_history, tables.ledger_entry),
        partial(fresh_fields, spark, tables, [period], run_date, output, settings),
    )
    new_entries = ledger_figures(fields)
    entries = complete_period(
        ledger.carry_sources().where(_IS_REPORTED), new_entries, period
    )
    ledger.replace_period(_with_run_date(entries, run_date), REPORTS, period)
    return ledger.read(period_start=period).where(_IS_REPORTED)


def close_from_archive(
    spark: SparkSession,
    archive: str,
    tables: Tables,
    run_date: date,
    output: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run ``load_mail_archive`` and then ``close_month`` on the loaded mail.

    Each newly computed usage metric includes its source email IDs in ``source_messages``.
    """
    mail_tables = load_mail_archive(spark, archive, output)
    entries = close_month(
        spark, tables.replacing(**mail_tables), run_date, output, settings
    )
    usage_totals = mailed_usage_table(spark, output).read(anchor=month_start(run_date))
    return with_source_messages(entries, usage_totals, settings)


def backfill(
    spark: SparkSession,
    tables: Tables,
    first: date,
    last: date,
    run_date: date,
    output: str,
    settings: Settings = DEFAULTS,
    *,
    months_per_step: int = 12,
    rebuild: bool = False,
) -> DataFrame:
    """Backfill metrics for the months ``first`` to ``last`` and return the saved entries.

    Nothing is forward-filled, and other series in these months are preserved. Each batch processes
    ``months_per_step`` months with one input scan and one ledger write. Months already written by
    a job are skipped unless ``rebuild`` is set, so an interrupted run resumes where it left off.
    ``missing_usage`` lists the months without a valid usage file.
    """
    ledger = open_ledger(spark, output)
    periods = month_range(first, last)
    completed = set() if rebuild else ledger.computed_periods(REPORTS)
    pending = [period for period in periods if period not in completed]
    log.info("backfilling %d of %d months", len(pending), len(periods))
    for start in range(0, len(pending), months_per_step):
        batch = pending[start : start + months_per_step]
        new_entries = ledger_figures(
            fresh_fields(spark, tables, batch, run_date, output, settings)
        )
        ledger.replace_figures(_with_run_date(new_entries, run_date), batch)
    computed_entries = ledger.read().where(f"{_IS_REPORTED} AND {IS_COMPUTED}")
    return computed_entries.where(col("period_start").isin(*periods))


def record_account_costs(
    spark: SparkSession, tables: Tables, run_date: date, output: str
) -> DataFrame:
    """Overwrite last month's account report with *every* account's cost and return the ledger."""
    period = previous_month(run_date)
    ledger = open_ledger(spark, output)
    ledger.import_history(tables.ledger_entry)
    entries = (
        account_cost(tables.billing_line, period)
        .withColumnRenamed("account", "entity")
        .unpivot("entity", list(ACCOUNT_METRICS), "metric", "amount")
        .withColumns({"report": lit("account_cost"), "period_start": lit(period)})
    )
    ledger.replace_period(_with_run_date(entries, run_date), ["account_cost"], period)
    return ledger.read()


def publish_workbook(
    ledger: Ledger,
    first: date,
    last: date,
    output: str,
    settings: Settings = DEFAULTS,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Save and return the ledger entries for the months ``first`` to ``last`` as workbook cells."""
    ledger.require()
    layout = field_positions(ledger.table.spark, blocks or monthly_blocks(settings))
    cells = ledger_cells(ledger.read(), month_range(first, last), layout)
    return save_table(cells, f"{output}/workbook")
