"""Attribute a month-over-month cost change to a few slices of the billing data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, desc, expr, lit, try_divide, when

from costloom.functions.dates import month_start
from costloom.functions.labels import quoted
from costloom.functions.numbers import total, totals
from costloom.operators.billing import billing_filter, billing_period, with_service_tag
from costloom.operators.cost_scopes import CHARGES
from costloom.operators.relational import literal_rows, union_all
from costloom.session import materialize
from costloom.settings import DEFAULTS, Settings

DIMENSIONS = ("linked_account", "region_code", "service", "usage_type", "service_tag")

# Reserve one digit of precision so subtraction keeps all ten decimal places.
_COST_TYPE = "decimal(37,10)"

_PAGE_SIZE = 2_000


def explain_cost_change(
    billing: DataFrame,
    month: date,
    settings: Settings = DEFAULTS,
    max_slices: int = 8,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Split the month-over-month change in charges into disjoint slices and a remainder.

    A slice fixes the values of some dimensions; null is a wildcard and '' is a missing value. Its
    score is its squared change divided by its absolute cost in both months, so a spike is
    attributed to the narrowest slice containing it and uniform growth to a broad one. Slices are
    selected greedily by score, and each must differ from every earlier one in some fixed value.
    The output deltas sum to the total change.
    """
    cube = materialize(
        _score_slices(billing, month, settings, dimensions), "cost-change"
    )
    selected = _select_disjoint_slices(
        cube.where("fixed > 0 AND score > 0"), dimensions, max_slices
    )
    dimension_ddl = ", ".join(f"{name} string" for name in dimensions)
    slices = literal_rows(
        billing.sparkSession,
        selected,
        f"place int, {dimension_ddl}, previous_cost {_COST_TYPE}, cost {_COST_TYPE}",
    )
    grand_total = cube.where("fixed = 0").select("previous_cost", "cost")
    negated_slices = slices.selectExpr(
        "-previous_cost AS previous_cost", "-cost AS cost"
    )
    remainder = union_all([grand_total, negated_slices]).agg(
        lit(len(selected) + 1).alias("place"),
        *(
            total(name).cast(_COST_TYPE).alias(name)
            for name in ("previous_cost", "cost")
        ),
    )
    total_change = grand_total.selectExpr("double(cost - previous_cost)").scalar()
    return union_all([slices, remainder]).select(
        "place",
        expr(f"place > {len(selected)} AS is_remainder"),
        *dimensions,
        expr("CAST(previous_cost AS decimal(38,10)) AS previous_cost"),
        expr("CAST(cost AS decimal(38,10)) AS cost"),
        expr("cost - previous_cost AS delta"),
        try_divide(expr("double(cost - previous_cost)"), total_change).alias(
            "share_of_change"
        ),
    )


def _select_disjoint_slices(
    slices: DataFrame, dimensions: Sequence[str], max_slices: int
) -> list[dict]:
    """Greedily select up to ``max_slices`` non-overlapping slices in descending score order.

    Candidates are collected one page at a time. Every slice in a page is either selected or
    overlaps a selected one, so filtering out overlaps yields the next page without an offset.
    """
    selected: list[dict] = []

    def get_fixed_values(row: dict) -> dict[str, str]:
        return {name: row[name] for name in dimensions if row[name] is not None}

    def overlaps(left: dict, right: dict) -> bool:
        return all(
            right[name] in (None, value)
            for name, value in get_fixed_values(left).items()
        )

    while page := slices.orderBy(desc("score"), desc("fixed"), *dimensions).take(
        _PAGE_SIZE
    ):
        for row in map(Row.asDict, page):
            if any(overlaps(row, selected_row) for selected_row in selected):
                continue
            selected.append({**row, "place": len(selected) + 1})
            if len(selected) == max_slices:
                return selected
            predicates = (
                f"{name} != {quoted(value)}"
                for name, value in get_fixed_values(row).items()
            )
            slices = slices.where(" OR ".join(predicates))
    return selected


def _score_slices(
    billing: DataFrame, month: date, settings: Settings, dimensions: Sequence[str]
) -> DataFrame:
    """Compute each slice's cost in both months, ``score`` and number of ``fixed`` dimensions."""
    line_items = billing_period(billing, month_start(month, -1), month_start(month, 1))
    is_previous_month = col("usage_date") < month_start(month)
    cost = col("net_amortized_cost")
    leaf_totals = (
        with_service_tag(billing_filter(line_items, CHARGES), settings)
        .fillna("", list(dimensions))
        .groupBy(*dimensions)
        .agg(
            total(when(is_previous_month, cost)).alias("previous_cost"),
            total(when(~is_previous_month, cost)).alias("cost"),
        )
        .withColumn("volume", expr("abs(previous_cost) + abs(cost)"))
    )
    return (
        leaf_totals.cube(*dimensions)
        .agg(
            expr(f"{len(dimensions)} - bit_count(grouping_id()) AS fixed"),
            *(
                total(name).cast(_COST_TYPE).alias(name)
                for name in ("previous_cost", "cost")
            ),
            *totals("volume"),
        )
        .withColumn(
            "score", expr("try_divide(pow(cost - previous_cost, 2), double(volume))")
        )
        .drop("volume")
    )
