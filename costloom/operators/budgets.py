"""Compare monthly account costs with the budgets in the ledger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, expr, last

from costloom.operators.billing import billing_filter, cost_total, usage_month
from costloom.operators.cost_scopes import UNDISCOUNTED_CHARGES
from costloom.operators.ledger import current_entries
from costloom.operators.relational import union_all

ACCOUNT_MONTH_KEY = ["usage_month", "linked_account"]


def daily_spend(billing: DataFrame) -> DataFrame:
    """Sum daily cost per account, before credits and discounts. Also supports streaming input."""
    charges = billing_filter(billing, UNDISCOUNTED_CHARGES)
    return charges.groupBy(usage_month(), "linked_account", "usage_date").agg(
        cost_total()
    )


def account_budgets(entries: DataFrame) -> DataFrame:
    """Return the ledger's current budgets, each with the ``usage_month`` it takes effect."""
    return (
        current_entries(entries.where("report = 'account_cost' AND metric = 'budget'"))
        .where("amount IS NOT NULL")
        .selectExpr(
            "entity AS linked_account",
            "period_start AS usage_month",
            "amount AS budget",
        )
    )


def budget_status(spend: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return ``budget``, ``cost`` and ``crossed_on`` for each account and month in ``daily_spend``.

    A budget applies from its period until the next one takes effect. To avoid a range join,
    budget rows are unioned with the daily rows and forward-filled within each account.
    ``crossed_on`` is the first day on which the month-to-date cost exceeds the budget.
    """
    account_window = Window.partitionBy("linked_account").orderBy(
        "usage_month", asc_nulls_first("usage_date")
    )
    mtd_window = Window.partitionBy("linked_account", "usage_month").orderBy(
        "usage_date"
    )
    return (
        union_all([spend, budgets])
        .withColumn("budget", last("budget", ignorenulls=True).over(account_window))
        .where("usage_date IS NOT NULL")
        .withColumn("so_far", F.sum("cost").over(mtd_window))
        .groupBy(*ACCOUNT_MONTH_KEY, "budget")
        .agg(
            expr("sum(cost) AS cost"),
            expr("min(if(so_far > budget, usage_date, NULL)) AS crossed_on"),
        )
    )
