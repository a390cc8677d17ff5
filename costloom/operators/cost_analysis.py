"""Cloud cost breakdowns, trends, anomalies and late-arriving charges.

Every operator first aggregates line items to its own grain, so a skewed account is reduced by
map-side aggregation before it reaches a join or a window.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    count_if,
    expr,
    unix_date,
    when,
)

from costloom.functions.numbers import prorate, total, totals
from costloom.operators.billing import (
    billing_filter,
    cost_total,
    line_count,
    usage_month,
    with_service_tag,
)
from costloom.operators.cost_scopes import CHARGES, USAGE_CHARGES
from costloom.operators.relational import top_per_group, totals_by
from costloom.operators.skew import broadcast_if_small
from costloom.session import materialize
from costloom.settings import DEFAULTS, Settings


def daily_cost(billing: DataFrame) -> DataFrame:
    """Aggregate charges by day, account and service. Supports batch and streaming input."""
    return (
        billing_filter(billing, CHARGES)
        .groupBy("usage_date", "linked_account", "service")
        .agg(line_count(), cost_total(), F.max("posted_at").alias("last_posted_at"))
    )


def cost_rollup(billing: DataFrame) -> DataFrame:
    """Roll up monthly charges by account, service and region; '*' marks a subtotal."""
    levels = ["linked_account", "service", "region_code"]
    region = expr("coalesce(region_code, '') AS region_code")
    leaf_totals = (
        billing_filter(billing, CHARGES)
        .groupBy(usage_month(), "linked_account", "service", region)
        .agg(line_count(), cost_total())
    )
    grouping_sets = [
        ["usage_month", *levels[:depth]] for depth in range(len(levels) + 1)
    ]
    depth = expr(f"{len(levels)} - bit_count(grouping_id()) AS depth")
    return (
        leaf_totals.groupingSets(grouping_sets, "usage_month", *levels)
        .agg(depth, *totals("line_count", "cost"))
        .fillna("*", levels)
        .select("usage_month", "depth", *levels, "line_count", "cost")
    )


def cost_movers(billing: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the account and service pairs with each month's largest increases and decreases.

    A month is ranked only if both it and the previous month have charges.
    """
    keys = ["linked_account", "service"]
    charges = billing_filter(billing, CHARGES)
    monthly = materialize(
        charges.groupBy(usage_month(), *keys).agg(cost_total()), "movers"
    )
    current_and_previous_sql = """inline(array(
        struct(usage_month, cost, NULL AS previous_cost),
        struct(add_months(usage_month, 1) AS usage_month, NULL AS cost, cost AS previous_cost)))"""
    delta = total("coalesce(cost, -previous_cost)").alias("delta")
    changes = (
        monthly.selectExpr(*keys, current_and_previous_sql)
        .groupBy("usage_month", *keys)
        .agg(*totals("previous_cost", "cost"), delta)
        .where("delta != 0")
        .withColumn("direction", expr("if(delta > 0, 'up', 'down')"))
    )
    ranked = top_per_group(
        changes, ["usage_month", "direction"], [F.abs("delta").desc(), *keys], top_n
    )
    months = monthly.select("usage_month").distinct()
    comparable_months = months.intersect(months.select(add_months("usage_month", 1)))
    return ranked.join(comparable_months, "usage_month", "semi").select(
        "usage_month", "direction", "place", *keys, "previous_cost", "cost", "delta"
    )


def daily_cost_anomalies(
    billing: DataFrame,
    window_days: int = 28,
    min_history_days: int = 7,
    factor: int = 3,
    min_excess: int = 10,
) -> DataFrame:
    """Find days on which an account's usage cost for a service spikes above its rolling median.

    The baseline is the lower median of the days with cost in the preceding ``window_days``. A
    window partition has one row per calendar day, and a frame has at most ``window_days`` rows. A
    median is never below the series minimum, so it is computed only for spikes over that minimum.
    """
    keys = ["linked_account", "service"]
    daily = (
        billing_filter(billing, USAGE_CHARGES)
        .groupBy(*keys, "usage_date")
        .agg(cost_total())
    )
    date_window = Window.partitionBy(*keys).orderBy(unix_date("usage_date"))
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def is_spike_sql(cost: str, baseline: str) -> str:
        # Arithmetic at precision 38 would lose scale; precision 34 leaves room for the factor.
        baseline = f"CAST({baseline} AS decimal(34,10))"
        return f"{cost} > {factor:d} * {baseline} AND {cost} >= {baseline} + {min_excess:d}"

    return (
        daily.withColumns(
            {
                "highest": F.max("cost").over(full_window),
                "lowest": F.min("cost").over(full_window),
            }
        )
        .where(is_spike_sql("highest", "lowest"))
        .withColumn(
            "history",
            collect_list("cost").over(date_window.rangeBetween(-window_days, -1)),
        )
        .where(
            f"size(history) >= {min_history_days:d} AND {is_spike_sql('cost', 'lowest')}"
        )
        .selectExpr(
            *keys,
            "usage_date",
            "cost",
            "get(sort_array(history), int((size(history) - 1) div 2)) AS baseline",
            "size(history) AS history_days",
        )
        .where(is_spike_sql("cost", "baseline"))
    )


def late_billing_restatement(billing: DataFrame, close_day: int = 3) -> DataFrame:
    """Restate monthly account costs with charges posted after ``close_day`` of the next month."""
    cutoff_day_sql = f"unix_date(last_day(usage_date)) + {close_day:d}"
    cost_col = "net_amortized_cost"
    return (
        billing_filter(billing, CHARGES)
        .withColumn(
            "late", expr(f"unix_seconds(posted_at) >= ({cutoff_day_sql}) * 86400L")
        )
        .groupBy(usage_month(), "linked_account")
        .agg(
            total(f"if(late, NULL, {cost_col})").alias("closed_cost"),
            total(f"if(late, {cost_col}, NULL)").alias("late_cost"),
            total(cost_col).alias("restated_cost"),
            count_if("late").alias("late_lines"),
            F.max("posted_at").alias("last_posted_at"),
        )
        .where("late_lines > 0")
    )


def tag_coverage(billing: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Report the usage cost and resource count without a service tag, per account and month."""
    resource_costs = (
        with_service_tag(billing_filter(billing, USAGE_CHARGES), settings)
        .withColumn("untagged", expr("coalesce(service_tag, '') = ''"))
        .groupBy(
            usage_month(),
            "linked_account",
            "untagged",
            expr("if(untagged, resource_id, NULL) AS untagged_resource"),
        )
        .agg(cost_total())
    )
    return (
        resource_costs.groupBy("usage_month", "linked_account")
        .agg(
            *totals("cost"),
            total("if(untagged, cost, NULL)").alias("untagged_cost"),
            count("untagged_resource").alias("untagged_resources"),
        )
        .selectExpr(
            "usage_month",
            "linked_account",
            "cost",
            "untagged_cost",
            "try_divide(double(untagged_cost), double(cost)) AS untagged_share",
            "untagged_resources",
        )
    )


def heavy_cost_resources(billing: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return resources that each account for at least ``min_share`` of all positive usage cost.

    Map-side aggregation by resource already reduces the data, so the costs are exact and no sketch
    is needed. A small tolerance ensures that resources exactly at the threshold are included.
    """
    costs = (
        billing_filter(billing, USAGE_CHARGES)
        .where("net_amortized_cost > 0 AND resource_id IS NOT NULL")
        .groupBy("resource_id")
        .agg(cost_total())
    )
    threshold = col("total_cost").cast("double") * (min_share * (1 - 1e-12))
    return costs.select(
        "resource_id",
        expr("double(cost) AS cost_estimate"),
        costs.agg(F.sum("cost")).scalar().alias("total_cost"),
    ).where(col("cost_estimate") >= threshold)


def rate_volume_split(billing: DataFrame) -> DataFrame:
    """Decompose month-over-month cost changes into rate and volume effects, by account and service.

    An item is keyed by account, service, region and usage type. If it has usage in both months, its
    ``volume_effect`` is the quantity change at the previous month's rate, to four decimal places,
    and its ``rate_effect`` is the remainder. Otherwise its whole change is classified as ``new``,
    ``ended`` or ``other``. A month is compared only if both it and the previous month have charges.
    """
    keys = ["linked_account", "service", "region_code", "usage_type"]
    quantity = total(f"if({USAGE_CHARGES.condition()}, usage_quantity, NULL)").alias(
        "quantity"
    )
    charges = billing_filter(billing, CHARGES)
    monthly = materialize(
        charges.groupBy(usage_month(), *keys).agg(cost_total(), quantity), "effects"
    )
    months = monthly.select("usage_month")
    comparable_months = months.intersect(months.select(add_months("usage_month", 1)))
    previous_monthly = monthly.selectExpr(
        "add_months(usage_month, 1) AS usage_month",
        *keys,
        "cost AS previous_cost",
        "quantity AS previous_quantity",
    )
    # Reserve two digits of precision so the subtractions below keep all ten decimal places.
    metric_cols = ("cost", "previous_cost", "quantity", "previous_quantity")
    items = (
        totals_by(["usage_month", *keys], monthly, previous_monthly)
        .join(broadcast_if_small(comparable_months), "usage_month", "semi")
        .withColumns({name: col(name).cast("decimal(36,10)") for name in metric_cols})
    )
    volume_effect = prorate(
        "previous_cost", "quantity - previous_quantity", "previous_quantity", 4
    )
    cause_sql = """CASE WHEN quantity > 0 AND previous_quantity > 0 THEN 'rate'
        WHEN quantity > 0 THEN 'new' WHEN previous_quantity > 0 THEN 'ended' ELSE 'other' END"""
    remainder_sql = "cost - previous_cost - volume_effect"
    effects = (
        total(f"if(cause = '{name}', {remainder_sql}, 0)").alias(f"{name}_effect")
        for name in ("rate", "new", "ended", "other")
    )
    return (
        items.withColumn("cause", expr(cause_sql))
        .withColumn(
            "volume_effect", when(col("cause") == "rate", volume_effect).otherwise(0)
        )
        .groupBy("usage_month", "linked_account", "service")
        .agg(*totals("previous_cost", "cost", "volume_effect"), *effects)
    )
