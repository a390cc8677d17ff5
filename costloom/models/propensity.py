"""Propensity scores for customer churn and evaluation-to-paid conversion.

Both are logistic regressions. Each historical snapshot of an eligible customer is a training
example, labeled by whether the event occurred within the prediction horizon. Data after the cutoff
is never used for training; it only populates the outcome column used to evaluate the scores.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, isnotnull, lead, lit

from costloom.functions.numbers import safe_divide
from costloom.models.regression import fit_regression
from costloom.operators.customers import BY_CUSTOMER, CUSTOMER
from costloom.session import materialize

_FEATURES = ("use", "usual_use", "is_expiring", "is_new", "log_seats")


@dataclass(frozen=True)
class Outcome:
    """A prediction target: the event, the eligible customer type and the prediction horizon."""

    name: str
    customer_type: str
    event: str
    horizon_days: int
    rises_with_activity: bool


CHURN = Outcome(
    "churned", "Paid", "customer_state = 'Expired'", 56, rises_with_activity=False
)
CONVERSION = Outcome(
    "converted", "Eval", "customer_type = 'Paid'", 42, rises_with_activity=True
)


def score_customers(history: DataFrame, cutoff: date, outcome: Outcome) -> DataFrame:
    """Score customers that are live and of the outcome's type as of ``cutoff``, from 0 to 1.

    ``activity`` is the ratio of active to licensed users in the latest snapshot up to the cutoff.
    The model is regularized toward a prior in which activity is the only predictor.
    """
    snapshots = materialize(
        _build_snapshot_features(history, cutoff, outcome), "scores"
    )
    train_end = cutoff - timedelta(days=outcome.horizon_days)
    examples = snapshots.where(col("snapshot_date") <= train_end).withColumn(
        "label",
        expr(
            f"double((datediff(next_event, snapshot_date) <= {outcome.horizon_days}) IS TRUE)"
        ),
    )
    return snapshots.where("is_last").select(
        *CUSTOMER,
        "activity",
        isnotnull("next_event").alias(outcome.name),
        _fit_propensity(examples, outcome).alias("score"),
    )


def _build_snapshot_features(
    history: DataFrame, cutoff: date, outcome: Outcome
) -> DataFrame:
    """Return eligible snapshots up to the cutoff with as-of features and the next event date."""
    customer_window = Window.partitionBy(*BY_CUSTOMER).orderBy("snapshot_date")
    future_window = customer_window.rowsBetween(1, Window.unboundedFollowing)
    event_date = expr(f"if({outcome.event}, snapshot_date, NULL)")
    activity = coalesce(safe_divide("active_users", "licensed_users"), lit(0))
    return (
        history.withColumn("activity", activity)
        .withColumn("use", expr("least(greatest(activity, 0D), 1D)"))
        .withColumns(
            {
                "usual_use": avg("use").over(customer_window.rowsBetween(-3, 0)),
                "is_expiring": expr("double(customer_state <=> 'Expiring soon')"),
                "is_new": expr("double(customer_state <=> 'Created')"),
                "log_seats": expr("log1p(greatest(licensed_users, 0))"),
                "next_event": F.min(event_date).over(future_window),
                "is_last": coalesce(
                    lead("snapshot_date").over(customer_window) > cutoff, lit(True)
                ),
            }
        )
        .where(col("is_live") & (col("customer_type") == outcome.customer_type))
        .where(col("snapshot_date") <= cutoff)
        .select(
            *CUSTOMER, "snapshot_date", "activity", "next_event", "is_last", *_FEATURES
        )
    )


def _fit_propensity(examples: DataFrame, outcome: Outcome) -> Column:
    """Fit a logistic regression on ``_FEATURES`` and return the event probability expression."""
    direction = 1 if outcome.rises_with_activity else -1
    prior = {
        **dict.fromkeys(_FEATURES, 0.0),
        "use": 4.0 * direction,
        "1D": -2.0 * direction,
    }
    return fit_regression(examples.withColumn("weight", lit(1.0)), prior, logistic=True)
