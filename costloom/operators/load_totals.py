"""Control totals for reconciling loaded tables against their source systems."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from costloom.operators.billing import (
    cost_total,
    line_count,
    quantity_total,
    usage_month,
    with_service_tag,
)
from costloom.operators.relational import union_all
from costloom.settings import DEFAULTS, Settings


def billing_control_totals(
    billing: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate line counts, quantity and cost by month and account, across all record types."""
    return (
        with_service_tag(billing, settings)
        .groupBy(usage_month(), "linked_account")
        .agg(
            line_count(),
            expr("count_if(net_amortized_cost IS NULL) AS no_cost_lines"),
            expr("count_if(service_tag != '') AS tagged_lines"),
            quantity_total(),
            cost_total(),
        )
    )


def shard_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and distinct customers by operational table and shard."""
    combined = union_all(
        df.select(
            lit(name).alias("table_name"),
            "shard",
            col("id" if name == "tenant" else "customerid").alias("customer"),
        )
        for name, df in tables.items()
    )
    return combined.groupBy("table_name", "shard").agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT customer) AS customer_count"),
    )
