"""Queries for forecasts, propensity scores and customer segments."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from costloom.functions.dates import as_utc, previous_month
from costloom.models import forecasts, propensity
from costloom.plans.customer_history import read_history
from costloom.plans.reviews import publish_segments
from costloom.queries import SAMPLE_AS_OF
from costloom.session import create_scratch_folder
from costloom.settings import DEFAULTS, Settings
from costloom.sources.tables import Tables

_FORECAST_HORIZON = timedelta(days=90)

# Score customers this long before the run date, so later outcomes can be used for evaluation.
_HOLDOUT = timedelta(weeks=9)


def storage_growth_forecast(
    spark: SparkSession,
    folder: str,
    as_of: date = SAMPLE_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast each paying customer's storage 90 days ahead from its linear trend."""
    target_date = as_utc(as_of).date() + _FORECAST_HORIZON
    return forecasts.storage_growth_forecast(
        read_history(spark, folder, settings), target_date
    )


def account_cost_forecast(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Backtest each account's usage cost forecast against the last closed month's billed cost."""
    billing_df = Tables.in_folder(spark, folder).billing_line
    return forecasts.account_cost_forecast(billing_df, previous_month(as_of))


def paid_churn_scores(
    spark: SparkSession,
    folder: str,
    as_of: date = SAMPLE_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return paying customers' churn scores as of nine weeks ago, with actual outcomes."""
    cutoff = as_utc(as_of).date() - _HOLDOUT
    return propensity.score_customers(
        read_history(spark, folder, settings), cutoff, propensity.CHURN
    )


def eval_conversion_scores(
    spark: SparkSession,
    folder: str,
    as_of: date = SAMPLE_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return evaluation customers' conversion scores as of nine weeks ago, with actual outcomes."""
    cutoff = as_utc(as_of).date() - _HOLDOUT
    return propensity.score_customers(
        read_history(spark, folder, settings), cutoff, propensity.CONVERSION
    )


def tenant_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into six segments by each workload's share of their storage."""
    return publish_segments(
        Tables.in_folder(spark, folder), create_scratch_folder(spark, "segments")
    )
