"""Monthly reports that combine cloud cost and customer usage.

All reports derive from ``scope_figures``, which scans billing data once for any number of months.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from costloom.catalog import USAGE_MEASURES, USAGE_TOTALS
from costloom.functions.dates import as_utc, month_start
from costloom.functions.labels import map_labels
from costloom.operators import cost_scopes
from costloom.operators.billing import (
    billing_period,
    by_service_bucket,
    cost_total,
    quantity_total,
    usage_month,
)
from costloom.operators.relational import literal_rows, totals_by, explode_matches
from costloom.settings import DEFAULTS, Settings

SCOPES = ("public", "gov", "account")

# SQL expressions for the reports' date labels, based on ``period_start`` and ``run_date``.
LABELS = {
    "period_label": "date_format(period_start, 'MM/yyyy')",
    "period_end": "date_format(last_day(period_start), 'MM/dd/yyyy')",
    "run_label": "date_format(run_date, 'MM/dd/yyyy')",
}
_MAIN_COSTS = ("total", "s3", "dynamodb", "ec2")
_COUNTS = ("eval_count", "paid_count")


@dataclass(frozen=True)
class Report:
    """Definition of a workbook block: its scope and its ordered label and metric fields."""

    scope: str
    fields: Sequence[str]


REPORTS = {
    "public": Report(
        "public",
        (
            "period_label",
            *USAGE_MEASURES,
            "standard_gb",
            "archive_gb",
            *_MAIN_COSTS,
            *_COUNTS,
        ),
    ),
    "gov": Report(
        "gov", ("period_end", "dynamodb", "ec2", "rds", "s3", "total", *USAGE_MEASURES)
    ),
    "gov_chart": Report(
        "gov", ("period_end", "run_label", *USAGE_MEASURES, *_MAIN_COSTS, *_COUNTS)
    ),
    "account_cost": Report("account", ("period_end", *cost_scopes.ACCOUNT_METRICS)),
}

# Billing filters for each scope's cost and storage metrics, keyed by "<scope>.<metric>".
_BILLING_FILTERS = {
    "public.total": cost_scopes.public_lines,
    "public.standard_gb": cost_scopes.standard_storage_lines,
    "public.archive_gb": cost_scopes.archive_storage_lines,
    "gov.total": cost_scopes.gov_lines,
    "account.total": cost_scopes.separate_account_lines,
}


def _aggregate_billing(
    billing: DataFrame, scopes: Collection[str], settings: Settings
) -> DataFrame:
    """Sum each scope's cost and storage quantities by service in a single scan."""
    conditions = {
        name: build_filter(settings).condition()
        for name, build_filter in _BILLING_FILTERS.items()
        if name.partition(".")[0] in scopes
    }
    return (
        explode_matches(billing, "feeds", conditions)
        .groupBy(usage_month(), "feeds", "linked_account", "service")
        .agg(quantity_total(), cost_total())
        .selectExpr(
            "usage_month AS period_start",
            "substring_index(feeds, '.', 1) AS scope",
            "if(feeds = 'account.total', linked_account, 'all') AS entity",
            "if(feeds = 'public.standard_gb', quantity, NULL) AS standard_gb",
            "if(feeds = 'public.archive_gb', quantity, NULL) AS archive_gb",
            "if(endswith(feeds, '.total'), cost, NULL) AS total",
            "service",
        )
        .select("*", *by_service_bucket("total"))
        .drop("service")
    )


def scope_figures(
    periods: DataFrame,
    billing: DataFrame,
    usage: DataFrame | None,
    settings: Settings = DEFAULTS,
    scopes: Collection[str] = SCOPES,
) -> DataFrame:
    """Aggregate cost, storage and usage by period, scope and entity, defaulting to 0.

    ``periods`` lists the months in ``period_start``. ``usage`` has one row of totals per file, with
    its ``period_start`` and ``deployment``; if it is None, the usage columns are omitted. The
    entity is the account in the ``account`` scope and 'all' elsewhere.
    """
    entities = [
        struct(lit(scope).alias("scope"), lit(entity).alias("entity"))
        for scope in scopes
        for entity in (settings.separate_accounts if scope == "account" else ["all"])
    ]
    entity_array = array(*entities).cast("array<struct<scope: string, entity: string>>")
    grid = periods.select("period_start", inline(entity_array))
    dfs = [
        grid.withColumn("on_grid", lit(1)),
        _aggregate_billing(billing, scopes, settings),
    ]
    if usage is not None:
        scope_by_deployment = {
            name: scope for scope, names in settings.scopes.items() for name in names
        }
        scoped_usage = usage.withColumn(
            "scope", map_labels("deployment", scope_by_deployment)
        )
        dfs.append(
            scoped_usage.selectExpr(
                "period_start",
                "scope",
                "'all' AS entity",
                "1 AS file_count",
                *USAGE_TOTALS,
            )
        )
    return totals_by(grid.columns, *dfs).where("on_grid > 0").drop("on_grid")


def close_figures(
    periods: Sequence[date],
    billing: DataFrame,
    usage: DataFrame | None,
    settings: Settings = DEFAULTS,
    scopes: Collection[str] = SCOPES,
) -> DataFrame:
    """Compute ``scope_figures`` for closed months, using files emailed near the next month's start.

    ``usage`` is the output of ``selected_file_totals``.
    """
    period_rows = [{"period_start": period} for period in periods]
    billing_lines = billing_period(billing, min(periods), month_start(max(periods), 1))
    if usage is not None:
        usage = usage.withColumn("period_start", add_months("anchor", -1))
    date_spine = literal_rows(billing.sparkSession, period_rows, "period_start date")
    return scope_figures(date_spine, billing_lines, usage, settings, scopes)


def _with_labels(figures: DataFrame, run_date: date) -> DataFrame:
    with_run_date = figures.withColumn("run_date", lit(as_utc(run_date).date()))
    return with_run_date.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in LABELS.items())
    )


def report_block(figures: DataFrame, report_name: str, run_date: date) -> DataFrame:
    """Return the named report's fields as columns, with one row per period and entity."""
    report = REPORTS[report_name]
    scope_rows = figures.where(col("scope") == report.scope)
    return _with_labels(scope_rows, run_date).select(*report.fields)


def account_blocks(figures: DataFrame, run_date: date) -> DataFrame:
    """Unpivot the separately reported accounts to one row per account, period and metric."""
    account_rows = _with_labels(figures.where("scope = 'account'"), run_date)
    return account_rows.withColumnRenamed("entity", "account").unpivot(
        ["account", "period_end"], list(cost_scopes.ACCOUNT_METRICS), "metric", "amount"
    )


def report_fields(figures: DataFrame, run_date: date) -> DataFrame:
    """Unpivot all reports to one row per field, with either a ``label_text`` or an ``amount``."""

    def build_field_struct(report: str, scope: str, field: str) -> str:
        label, amount = (field, "NULL") if field in LABELS else ("NULL", field)
        return f"""struct('{report}' AS report, '{scope}' AS shown_for, '{field}' AS field,
            string({label}) AS label_text, CAST({amount} AS decimal(38,10)) AS amount)"""

    field_structs = ", ".join(
        build_field_struct(name, report.scope, field)
        for name, report in REPORTS.items()
        for field in report.fields
    )
    return (
        _with_labels(figures, run_date)
        .selectExpr(
            "period_start", "scope", "entity", f"inline(array({field_structs}))"
        )
        .where("scope = shown_for")
        .select("period_start", "report", "entity", "field", "label_text", "amount")
    )


def ledger_figures(fields: DataFrame) -> DataFrame:
    """Return the numeric rows of ``report_fields`` with the ledger's column names."""
    numeric_fields = fields.where("amount IS NOT NULL")
    return numeric_fields.selectExpr(
        "period_start", "report", "entity", "field AS metric", "amount"
    )


def with_source_messages(
    entries: DataFrame, usage: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``source_messages``, the source email IDs of one period's newly computed usage figures.

    ``usage`` is the output of ``selected_file_totals`` for that period. The column is null for
    forward-filled and non-usage entries.
    """
    scope_by_deployment = {
        name: scope for scope, names in settings.scopes.items() for name in names
    }
    sources = (
        usage.where("status = 'ok'")
        .groupBy(map_labels("deployment", scope_by_deployment).alias("scope"))
        .agg(F.expr("array_join(sort_array(collect_list(message_id)), ',') AS ids"))
    )
    is_from_email = ~col("carried") & col("metric").isin(*USAGE_TOTALS)
    scope = map_labels(
        "report", {name: report.scope for name, report in REPORTS.items()}
    )
    source_messages = when(is_from_email, coalesce("ids", lit(""))).alias(
        "source_messages"
    )
    joined = entries.withColumn("scope", scope).join(
        broadcast(sources), "scope", "left"
    )
    return joined.select(*entries.columns, source_messages)
