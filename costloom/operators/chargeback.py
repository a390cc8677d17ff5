"""Allocate the cost of shared accounts to the accounts they serve."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from costloom.operators.billing import (
    billing_filter,
    billing_period,
    cost_total,
    tag_value,
)
from costloom.operators.cost_scopes import USAGE_CHARGES
from costloom.operators.relational import union_all
from costloom.operators.skew import lookup_join
from costloom.session import materialize
from costloom.settings import DEFAULTS, Settings

_STEPS_PER_JOB = 5


def shared_cost_chargeback(
    billing: DataFrame,
    month: date,
    settings: Settings = DEFAULTS,
    num_steps: int = 20,
    targets_per_task: int = 1_000_000,
) -> DataFrame:
    """Return each account's direct usage cost for the month and its final cost after chargeback.

    An account allocates to each target the share of its cost tagged for that target and retains
    the rest. Received cost is reallocated the same way over ``num_steps`` steps, so it propagates
    through chains and cycles. Any balance left after the last step stays with its current account.

    Each step is one join and one aggregation. The join key is salted for accounts with more than
    ``targets_per_task`` targets, so a skewed account does not cause a straggler in every step.
    """
    shares = materialize(
        _allocation_shares(billing, month, settings, targets_per_task), "chargeback"
    )
    accounts = shares.where("source = target")
    balances = accounts.selectExpr(
        "source", "pieces", "double(direct_cost) AS moving", "0D AS kept"
    )
    for step in range(1, num_steps + 1):
        balances = _propagate_balances(balances, shares)
        if step % _STEPS_PER_JOB == 0 and step < num_steps:
            balances = materialize(balances, "chargeback")
    return balances.join(accounts.select("source", "direct_cost"), "source").selectExpr(
        "source AS linked_account", "direct_cost", "kept + moving AS final_cost"
    )


def _allocation_shares(
    billing: DataFrame, month: date, settings: Settings, targets_per_task: int
) -> DataFrame:
    """Compute the ``share`` per source and target; ``source = target`` is the retained share."""
    tagged_costs = materialize(
        billing_filter(billing_period(billing, month), USAGE_CHARGES)
        .where("net_amortized_cost > 0")
        .groupBy(
            expr("linked_account AS source"),
            tag_value(settings.charge_tag).alias("target"),
        )
        .agg(cost_total()),
        "chargeback",
    )
    accounts = tagged_costs.groupBy("source").agg(
        expr("sum(cost) AS direct_cost"),
        expr(f"int(ceil(count(*) / {targets_per_task:d})) AS pieces"),
    )
    valid_targets = accounts.selectExpr("source AS target", "true AS is_known")
    resolved_costs = lookup_join(
        tagged_costs, valid_targets, ["target"], "left", spread_by=["source"]
    ).selectExpr("source", "if(is_known, target, source) AS target", "cost")
    allocations = (
        union_all([resolved_costs, accounts.selectExpr("source", "source AS target")])
        .groupBy("source", "target")
        .agg(expr("double(coalesce(sum(cost), 0)) AS cost"))
    )
    return lookup_join(
        allocations, accounts, ["source"], spread_by=["target"]
    ).selectExpr(
        "source",
        "target",
        "cost / double(direct_cost) AS share",
        "int(pmod(xxhash64(target), pieces)) AS piece",
        "pieces",
        "direct_cost",
    )


def _propagate_balances(balances: DataFrame, shares: DataFrame) -> DataFrame:
    return (
        balances.selectExpr(
            "source", "moving", "kept", "explode(sequence(0, pieces - 1)) AS piece"
        )
        .join(shares, ["source", "piece"])
        .selectExpr("*", "source = target AS stays", "moving * share AS part")
        .groupBy(expr("target AS source"))
        .agg(
            expr("max(if(stays, pieces, 1)) AS pieces"),
            expr("sum(if(stays, 0, part)) AS moving"),
            expr("sum(if(stays, kept + part, 0)) AS kept"),
        )
    )
