"""Filter and aggregate billing line items.

Identical line items are separate charges, so they are never deduplicated.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, try_element_at

from costloom.catalog import SERVICE_CATEGORIES
from costloom.functions.dates import month_start
from costloom.functions.labels import in_list_sql, quoted
from costloom.functions.numbers import total, totals
from costloom.operators.relational import union_all
from costloom.settings import DEFAULTS, Settings

DIMENSIONS = (
    "linked_account",
    "region_code",
    "service",
    "record_type",
    "usage_type_group",
    "usage_type",
    "operation_name",
    "service_tag",
)


@dataclass(frozen=True)
class BillingFilter:
    """A line item filter with included and excluded values per column, and required tag values.

    Strings match exactly. A null fails an include filter but passes an exclude filter.
    """

    include: Mapping[str, Sequence[str]] = field(default_factory=dict)
    exclude: Mapping[str, Sequence[str]] = field(default_factory=dict)
    tags: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def condition(self) -> str:
        """Return a SQL predicate whose column filters can be pushed down to the file scan."""
        predicates = [
            in_list_sql(name, values) for name, values in self.include.items()
        ]
        for name, values in self.exclude.items():
            predicates.append(f"({name} IS NULL OR NOT {in_list_sql(name, values)})")
        for key, values in self.tags.items():
            predicates.append(
                in_list_sql(f"try_element_at(tags, {quoted(key)})", values)
            )
        return " AND ".join(predicates) or "true"


def tag_value(key: str) -> Column:
    """Return a line item's value for the tag ``key``, or null if the tag is missing."""
    return try_element_at("tags", lit(key))


def usage_month() -> Column:
    """Truncate ``usage_date`` to the first day of its month."""
    return expr("trunc(usage_date, 'MM') AS usage_month")


def line_count() -> Column:
    """Count the line items in a group."""
    return expr("count(*) AS line_count")


def cost_total() -> Column:
    """Sum the net amortized cost of the line items in a group."""
    return total("net_amortized_cost").alias("cost")


def quantity_total() -> Column:
    """Sum the usage quantity of the line items in a group."""
    return total("usage_quantity").alias("quantity")


def by_service_bucket(
    amount: str,
    service: str = "service",
    buckets: Iterable[str] = tuple(SERVICE_CATEGORIES),
) -> list[Column]:
    """Return one column per bucket: ``amount`` where the service matches, otherwise null."""
    return [
        expr(
            f"if({service} = {quoted(SERVICE_CATEGORIES[bucket])}, {amount}, NULL) AS {bucket}"
        )
        for bucket in buckets
    ]


def billing_period(
    billing: DataFrame, start: date, end: date | None = None
) -> DataFrame:
    """Filter line items to ``[start, end)``; ``end`` defaults to the start of the next month.

    On a table partitioned by ``usage_month``, the other months' partitions are pruned.
    """
    end = end or month_start(start, 1)
    lower_bounds = {"usage_date": start}
    if "usage_month" in billing.columns:
        lower_bounds["usage_month"] = month_start(start)
    for name, lower_bound in lower_bounds.items():
        billing = billing.where(
            f"{name} >= DATE '{lower_bound}' AND {name} < DATE '{end}'"
        )
    return billing


def billing_filter(billing: DataFrame, line_filter: BillingFilter) -> DataFrame:
    """Return the line items that match ``line_filter``."""
    return billing.where(line_filter.condition())


def billing_months(billing: DataFrame) -> DataFrame:
    """Return the distinct months in the billing data."""
    return billing.select(usage_month()).distinct()


def with_service_tag(billing: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``service_tag``, which attributes each line item to a product component."""
    return billing.withColumn("service_tag", tag_value(settings.service_tag))


def billing_by_month(
    billing: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Sum monthly quantity and cost by each of ``dimensions`` separately; nulls become ''.

    Line items are pre-aggregated by several dimensions at once, so only aggregates are unpivoted.
    Accounts are aggregated separately because of their high cardinality: grouping them with the
    other dimensions, which come from the provider's price list, would barely reduce the shuffle.
    """
    line_items = with_service_tag(billing, settings)
    account_dims = [name for name in dimensions if name == "linked_account"]
    other_dims = [name for name in dimensions if name not in account_dims]
    unpivoted = union_all(
        line_items.groupBy(usage_month(), *group_cols)
        .agg(quantity_total(), cost_total())
        .unpivot(["usage_month", "quantity", "cost"], group_cols, "dimension", "value")
        for group_cols in (account_dims, other_dims)
        if group_cols
    )
    value = expr("coalesce(value, '') AS dimension_value")
    return unpivoted.groupBy("usage_month", "dimension", value).agg(
        *totals("quantity", "cost")
    )
