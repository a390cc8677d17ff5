"""Forecasts of customer storage and account cloud cost."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    datediff,
    expr,
    greatest,
    lit,
    when,
)

from costloom.functions.dates import month_start
from costloom.functions.numbers import total, totals
from costloom.models.regression import fit_regression
from costloom.operators.billing import billing_filter, cost_total, usage_month
from costloom.operators.cost_scopes import USAGE_CHARGES
from costloom.operators.customers import CUSTOMER
from costloom.operators.usage import IS_PAYING
from costloom.session import materialize

_CLOSING_DAYS = 14
_RATES = ("last_rate", "closing_rate", "earlier_rate")


def storage_growth_forecast(
    history: DataFrame, target: date, min_points: int = 4
) -> DataFrame:
    """Forecast each paying customer's storage at ``target`` using a least-squares linear trend.

    Days are measured relative to the target date, so the intercept is the forecast.
    """
    return (
        history.where(f"{IS_PAYING} AND used_storage_gb > 0")
        .withColumn("day", datediff("snapshot_date", lit(target)))
        .groupBy(*CUSTOMER)
        .agg(
            expr("count(*) AS points"),
            expr("regr_slope(used_storage_gb, day) AS gb_per_day"),
            expr("greatest(regr_intercept(used_storage_gb, day), 0D) AS forecast_gb"),
        )
        .where(f"points >= {min_points:d}")
    )


def account_cost_forecast(billing: DataFrame, month: date) -> DataFrame:
    """Return each account's forecast and actual usage cost for ``month``.

    A single regression, pooled over all accounts and earlier months, predicts a month's daily cost
    from that of the previous two months and the previous 14 days. To guard against overfitting a
    short history, the forecast averages this prediction with ``naive_cost``, which extrapolates
    last month's daily cost.
    """
    end = month_start(month, 1)
    line_items = billing_filter(billing, USAGE_CHARGES).where(col("usage_date") < end)
    is_month_end = f"datediff(last_day(usage_date), usage_date) < {_CLOSING_DAYS}"
    monthly_costs = materialize(
        line_items.groupBy("linked_account", usage_month()).agg(
            cost_total(),
            total(f"if({is_month_end}, net_amortized_cost, NULL)").alias(
                "closing_cost"
            ),
        ),
        "forecast",
    )
    is_past = col("usage_month") < month
    is_target = col("usage_month") == month
    features = _with_lagged_rates(monthly_costs)
    train_start = monthly_costs.agg(add_months(F.min("usage_month"), 2)).scalar()
    daily_rate = _fit_daily_rate(
        features.where(is_past & (col("usage_month") >= train_start))
    )

    days = (end - month).days
    naive = col("last_rate") * days
    forecast = greatest((naive + daily_rate * days) / 2, lit(0.0))
    metrics = {
        "actual_cost": col("cost"),
        "naive_cost": naive,
        "forecast_cost": forecast,
    }
    return (
        features.groupBy("linked_account")
        .agg(
            bool_or(is_past).alias("has_history"),
            *(
                total(when(is_target, value)).alias(name)
                for name, value in metrics.items()
            ),
        )
        .where("has_history")
        .drop("has_history")
    )


def _with_lagged_rates(monthly_costs: DataFrame) -> DataFrame:
    """Return ``cost`` per account and month, with daily rates from the previous two months."""
    lag_rows_sql = f"""inline(array(
        struct(0 AS ahead, cost, 0D AS last_rate, 0D AS closing_rate, 0D AS earlier_rate),
        struct(1 AS ahead, NULL AS cost, rate AS last_rate,
               double(closing_cost) / {_CLOSING_DAYS} AS closing_rate, 0D AS earlier_rate),
        struct(2 AS ahead, NULL AS cost, 0D AS last_rate, 0D AS closing_rate, rate AS earlier_rate)
    ))"""
    return (
        monthly_costs.withColumn(
            "rate", expr("double(cost) / day(last_day(usage_month))")
        )
        .selectExpr("linked_account", "usage_month", lag_rows_sql)
        .groupBy(
            "linked_account", expr("add_months(usage_month, ahead) AS usage_month")
        )
        .agg(*totals("cost", *_RATES))
    )


def _fit_daily_rate(features: DataFrame) -> Column:
    """Fit daily cost on ``_RATES``, shrunk toward last month's rate, and return the prediction.

    Errors grow with account size, so each month is weighted by the inverse of its cost scale.
    """
    cost_scale = " + ".join(f"abs({name})" for name in _RATES)
    examples = (
        features.where(f"{cost_scale} > 0")
        .withColumn("label", expr("double(cost) / day(last_day(usage_month))"))
        .withColumn("weight", expr(f"1 / ({cost_scale} + abs(label))"))
    )
    prior = {**dict.fromkeys(_RATES, 0.0), "last_rate": 1.0}
    return fit_regression(examples, prior, logistic=False)
