"""Daily cost and budget alerts from a stream of billing lines.

There is no watermark because lines can arrive arbitrarily late and must still be counted. State
holds one sum per day and account (or per day, account and service), never the individual lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from costloom.operators.budgets import (
    ACCOUNT_MONTH_KEY,
    account_budgets,
    budget_status,
    daily_spend,
)
from costloom.operators.cost_analysis import daily_cost
from costloom.session import materialize
from costloom.sources.stored import KeyedTable
from costloom.streaming.runner import start


def daily_cost_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table of charges by day, account and service."""
    schema = {
        "usage_date": "date",
        "linked_account": "string",
        "service": "string",
        "line_count": "bigint",
        "cost": "decimal(38,10)",
        "last_posted_at": "timestamp",
    }
    keys = ["usage_date", "linked_account", "service"]
    return KeyedTable(spark, f"{output_path}/daily_cost", schema, keys)


def track_daily_cost(
    lines: DataFrame, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Stream updates to ``daily_cost_table``, upserting only the days each micro-batch changes."""
    table = daily_cost_table(lines.sparkSession, output_path)
    return start(daily_cost(lines), table.upsert, output_path, "daily_cost", interval)


def _spend_table(spark: SparkSession, output_path: str) -> KeyedTable:
    schema = {
        "usage_month": "date",
        "linked_account": "string",
        "usage_date": "date",
        "cost": "decimal(38,10)",
    }
    return KeyedTable(
        spark, f"{output_path}/daily_spend", schema, [*ACCOUNT_MONTH_KEY, "usage_date"]
    )


def _status_table(spark: SparkSession, output_path: str) -> KeyedTable:
    schema = {
        "usage_month": "date",
        "linked_account": "string",
        "budget": "decimal(28,10)",
        "cost": "decimal(38,10)",
        "crossed_on": "date",
    }
    return KeyedTable(spark, f"{output_path}/budget_status", schema, ACCOUNT_MONTH_KEY)


def read_budget_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the account-months that are over budget based on the lines received so far."""
    return _status_table(spark, output_path).read().where("cost > budget")


def track_budgets(
    lines: DataFrame,
    ledger_entries: DataFrame,
    output_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream status updates for ``read_budget_alerts``, using the budgets in ``ledger_entries``.

    Each account-month affected by a micro-batch is recomputed from all its days, so a late line
    can move an alert to an earlier day and a negative amount can clear it. Budgets are
    snapshotted from ``ledger_entries`` when the stream starts.
    """
    spend_table = _spend_table(lines.sparkSession, output_path)
    status_table = _status_table(lines.sparkSession, output_path)
    budgets = materialize(account_budgets(ledger_entries), "budgets")

    def update_budget_status(changed_days: DataFrame) -> None:
        affected_keys = spend_table.upsert(changed_days).select(*ACCOUNT_MONTH_KEY)
        earliest_month = affected_keys.agg(F.min("usage_month")).first()[0]
        recent_spend = spend_table.read().where(col("usage_month") >= earliest_month)
        status_table.upsert(
            budget_status(
                recent_spend.join(affected_keys, ACCOUNT_MONTH_KEY, "semi"), budgets
            )
        )

    return start(
        daily_spend(lines), update_budget_status, output_path, "budgets", interval
    )
