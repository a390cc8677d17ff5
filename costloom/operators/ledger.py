"""Queries over the ledger, which stores the history of every report's metric values.

A *series* is identified by ``(report, entity, metric)``, and a *figure* is its value for one
period. When a figure has multiple entries, the one with the highest ``entry_id`` is current, even
if its amount is null.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, lit, min_by, trunc

from costloom.functions.dates import month_start
from costloom.functions.labels import first_matching_label
from costloom.operators.billing import (
    billing_filter,
    billing_period,
    cost_total,
    usage_month,
)
from costloom.operators.cost_scopes import UNDISCOUNTED_CHARGES
from costloom.operators.relational import union_all, values_at_max
from costloom.operators.skew import broadcast_if_small, lookup_join

SERIES_KEY = ["report", "entity", "metric"]
FIGURE_KEY = ["report", "period_start", "entity", "metric"]


def current_entries(entries: DataFrame) -> DataFrame:
    """Return the ``run_date`` and ``amount`` of the latest entry for each figure.

    Entries produced by a job have a null ``entry_id`` and take precedence.
    """
    order_expr = f"coalesce(entry_id, {2**63 - 1})"
    return entries.groupBy(*FIGURE_KEY).agg(
        *values_at_max(order_expr, "run_date", "amount")
    )


def latest_period(entries: DataFrame) -> DataFrame:
    """Return the current figures for each report's latest period with entries."""
    max_periods = entries.groupBy("report").agg(
        F.max("period_start").alias("period_start")
    )
    latest_entries = entries.join(
        broadcast_if_small(max_periods), ["report", "period_start"], "semi"
    )
    return current_entries(latest_entries).select(
        *SERIES_KEY, "period_start", "run_date", "amount"
    )


def forward_fill(entries: DataFrame) -> DataFrame:
    """Forward-fill each series by month, through its report's latest month.

    Each non-null amount is exploded over the months until the next one, avoiding a date spine join.
    """
    monthly = entries.withColumn("period_start", trunc("period_start", "MM"))
    report_ends = monthly.groupBy("report").agg(
        F.max("period_start").alias("report_end")
    )
    next_period = lead("period_start").over(
        Window.partitionBy(*SERIES_KEY).orderBy("period_start")
    )
    gap_months = "int(months_between(coalesce(add_months(next_filled, -1), report_end), period_start))"
    return (
        current_entries(monthly)
        .where("amount IS NOT NULL")
        .withColumn("next_filled", next_period)
        .join(broadcast_if_small(report_ends), "report")
        .withColumn("age", expr(f"explode(sequence(0, {gap_months}))"))
        .selectExpr(
            *SERIES_KEY,
            "add_months(period_start, age) AS period_start",
            "amount",
            "period_start AS source_period",
            "age > 0 AS carried",
        )
    )


def complete_period(
    entries: DataFrame, new_figures: DataFrame, period: date
) -> DataFrame:
    """Return a period's ``new_figures``, forward-filling missing series from earlier periods.

    Existing ledger entries for the period are ignored, so rerunning a close never carries forward
    its own previous output.
    """
    history = current_entries(entries.where(col("period_start") < period))
    candidates = union_all(
        [
            history.where("amount IS NOT NULL"),
            new_figures.withColumn("period_start", lit(period)),
        ]
    )
    return candidates.groupBy(*SERIES_KEY).agg(
        *values_at_max("period_start", "amount"),
        (F.max("period_start") < period).alias("carried"),
        lit(period).alias("period_start"),
    )


def pivot_periods(entries: DataFrame, periods: Sequence[date]) -> DataFrame:
    """Pivot to one row per series and one column per period (``m2024_02``), with no forward fill."""
    current = current_entries(entries.where(col("period_start").isin(*periods)))
    period_columns = (
        expr(
            f"max(if(period_start = DATE '{period}', amount, NULL)) AS m{period:%Y_%m}"
        )
        for period in periods
    )
    return current.groupBy(*SERIES_KEY).agg(*period_columns)


def deduplicate_reruns(entries: DataFrame) -> DataFrame:
    """Return each figure's latest entry, its version count and whether its amount changed."""
    changed_expr = (
        "coalesce(min(amount) != max(amount) OR count(amount) != count(*), false)"
    )
    return entries.groupBy(*FIGURE_KEY).agg(
        F.max("entry_id").alias("entry_id"),
        *values_at_max("entry_id", "run_date", "amount"),
        min_by("amount", "entry_id").alias("first_amount"),
        count("*").alias("versions"),
        expr(f"count(amount) > 0 AND {changed_expr} AS changed"),
    )


def superseded_entries(entries: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the entries dropped by ``deduplicate_reruns``, each with the ID that superseded it."""
    reruns = deduplicated.where("versions > 1").selectExpr(
        *FIGURE_KEY, "entry_id AS superseded_by"
    )
    joined = lookup_join(entries, reruns, FIGURE_KEY, spread_by=["entry_id"])
    return joined.where("entry_id != superseded_by")


def figure_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two ``current_entries`` snapshots, returning both amounts and a ``change_kind``.

    ``change_kind`` is 'added', 'removed', 'changed' or 'same'. A figure with a null amount still
    counts as present.
    """
    before, after = (
        figures.selectExpr(
            *FIGURE_KEY, f"amount AS {side}_amount", f"true AS is_{side}"
        )
        for side, figures in (("old", old), ("new", new))
    )
    conditions = {
        "added": "is_old IS NULL",
        "removed": "is_new IS NULL",
        "same": "old_amount <=> new_amount",
    }
    return before.join(after, FIGURE_KEY, "full").select(
        *FIGURE_KEY,
        "old_amount",
        "new_amount",
        first_matching_label(conditions, "changed").alias("change_kind"),
    )


def find_invalid_entries(entries: DataFrame) -> DataFrame:
    """Return each ``entry_id`` that has a null key column or is duplicated, with its ``problem``."""
    has_null_key = " OR ".join(f"{name} IS NULL" for name in ("entry_id", *FIGURE_KEY))
    checks = {
        "lacks a key": f"bool_or({has_null_key})",
        "is used twice": "count(*) > 1",
    }
    checked = entries.groupBy("entry_id").agg(
        first_matching_label(checks).alias("problem")
    )
    return checked.where("problem IS NOT NULL")


def reconcile_with_billing(
    entries: DataFrame,
    billing: DataFrame,
    periods: Sequence[date],
    tolerance: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Reconcile each account's recorded monthly total against its current billing lines.

    The totals match if they differ by at most ``tolerance`` times the billed amount.
    """
    recorded = current_entries(
        entries.where("report = 'account_cost' AND metric = 'total'")
    ).selectExpr("entity AS account", "period_start", "amount AS recorded")
    billing_lines = billing_period(billing, min(periods), month_start(max(periods), 1))
    billed = (
        billing_filter(billing_lines, UNDISCOUNTED_CHARGES)
        .groupBy("linked_account", usage_month())
        .agg(cost_total())
        .toDF("account", "period_start", "billed")
    )
    # Decimal arithmetic at precision 38 would lose scale; 34 leaves room for the tolerance.
    billed_expr = "CAST(billed AS decimal(34,10))"
    status_expr = f"""CASE WHEN recorded IS NULL THEN 'unrecorded' WHEN billed IS NULL THEN 'unbilled'
                      WHEN abs({billed_expr} - recorded) <= abs({billed_expr}) * {tolerance:f} THEN 'match'
                      ELSE 'differs' END AS status"""
    return (
        union_all([recorded, billed])
        .where(col("period_start").isin(*periods))
        .groupBy("account", "period_start")
        .agg(F.max("recorded").alias("recorded"), F.max("billed").alias("billed"))
        .where("recorded IS NOT NULL OR billed IS NOT NULL")
        .selectExpr(
            "account",
            "period_start",
            "CAST(recorded AS decimal(38,10)) AS recorded",
            "billed",
            f"CAST({billed_expr} - recorded AS decimal(38,10)) AS difference",
            status_expr,
        )
    )
