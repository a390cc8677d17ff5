"""Billing filters and cost aggregations for each monthly report scope."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from costloom import catalog
from costloom.functions.labels import first_matching_label, in_list_sql
from costloom.functions.numbers import total, totals
from costloom.operators.billing import (
    BillingFilter,
    billing_filter,
    billing_period,
    by_service_bucket,
    cost_total,
    line_count,
    quantity_total,
    usage_month,
    with_service_tag,
)
from costloom.settings import DEFAULTS, Settings

CHARGES = BillingFilter(exclude={"record_type": catalog.CREDIT_CHARGE_TYPES})
UNDISCOUNTED_CHARGES = BillingFilter(
    exclude={"record_type": catalog.CREDIT_CHARGE_TYPES + catalog.DISCOUNT_CHARGE_TYPES}
)
USAGE_CHARGES = BillingFilter(include={"record_type": [catalog.USAGE_CHARGE_TYPE]})

ACCOUNT_METRICS = ("total", "dynamodb", "ec2", "rds", "s3")


def public_lines(settings: Settings) -> BillingFilter:
    """Build the filter for public deployment costs, excluding fees, support and gov regions."""
    return BillingFilter(
        include={"linked_account": settings.public_accounts},
        exclude={
            "region_code": settings.gov_regions,
            "record_type": catalog.CREDIT_CHARGE_TYPES + catalog.FEE_CHARGE_TYPES,
            "service": [catalog.ENTERPRISE_SUPPORT],
        },
    )


def gov_lines(settings: Settings) -> BillingFilter:
    """Build the filter for government deployment costs, including fees and support."""
    include = {
        "linked_account": settings.gov_accounts,
        "region_code": settings.gov_regions,
    }
    return replace(CHARGES, include=include)


def separate_account_lines(settings: Settings) -> BillingFilter:
    """Build the filter for separately reported accounts, in all regions and before discounts."""
    return replace(
        UNDISCOUNTED_CHARGES, include={"linked_account": settings.separate_accounts}
    )


def standard_storage_lines(settings: Settings) -> BillingFilter:
    """Build the filter for backups in the standard and infrequent-access storage classes."""
    base_filter = _object_storage_filter(
        settings, usage_type_group=catalog.STANDARD_STORAGE_GROUPS
    )
    return replace(
        base_filter, tags={settings.service_tag: [settings.storage_tag_value]}
    )


def archive_storage_lines(settings: Settings) -> BillingFilter:
    """Build the filter for the instant-retrieval archive storage class, regardless of tag."""
    return _object_storage_filter(
        settings,
        operation_name=[catalog.ARCHIVE_OPERATION],
        usage_type=catalog.ARCHIVE_USAGE_TYPES,
    )


def _object_storage_filter(
    settings: Settings, **include: Sequence[str]
) -> BillingFilter:
    return BillingFilter(
        include={
            "linked_account": settings.storage_accounts,
            "service": [catalog.S3],
            **include,
        },
        exclude={
            "region_code": settings.gov_regions,
            "record_type": catalog.CREDIT_CHARGE_TYPES,
        },
    )


def standard_storage_usage(
    billing: DataFrame, month: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row with the month's billed quantity of standard backup storage."""
    line_items = billing_filter(
        billing_period(billing, month), standard_storage_lines(settings)
    )
    return line_items.agg(
        lit(settings.storage_tag_value).alias("tag"), quantity_total()
    )


def archive_storage_usage(
    billing: DataFrame, month: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum the month's billed archive storage quantity by service tag ('' if untagged)."""
    line_items = billing_filter(
        billing_period(billing, month), archive_storage_lines(settings)
    )
    tag = expr("coalesce(service_tag, '') AS tag")
    return with_service_tag(line_items, settings).groupBy(tag).agg(quantity_total())


def last_tag_quantity(usage_by_tag: DataFrame) -> DataFrame:
    """Return one row with the last tag's quantity (shown in legacy reports) and the total."""
    return usage_by_tag.agg(
        expr("max(tag) AS last_tag"),
        expr("coalesce(max_by(quantity, tag), 0) AS last_quantity"),
        total("quantity").alias("all_quantity"),
    )


def cost_breakdown(
    df: DataFrame, buckets: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the ``total`` cost and the cost of each service bucket, grouped by ``keys``."""
    cost_col = "net_amortized_cost"
    return (
        df.select(*keys, cost_col, *by_service_bucket(cost_col, buckets=buckets))
        .groupBy(*keys)
        .agg(total(cost_col).alias("total"), *totals(*buckets))
    )


def public_cost(
    billing: DataFrame, month: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row with the month's cost breakdown for the public deployments."""
    line_items = billing_filter(billing_period(billing, month), public_lines(settings))
    return cost_breakdown(line_items, ["s3", "dynamodb", "ec2"])


def gov_cost(
    billing: DataFrame, month: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row with the month's cost breakdown for the government deployment."""
    line_items = billing_filter(billing_period(billing, month), gov_lines(settings))
    return cost_breakdown(line_items, ["s3", "dynamodb", "ec2", "rds"])


def account_cost(billing: DataFrame, month: date) -> DataFrame:
    """Return each billed account's pre-discount cost for the month, with zeros if inactive.

    Line items from other months supply only the account ID, so their other columns are pruned.
    """
    line_items = billing_filter(billing_period(billing, month), UNDISCOUNTED_CHARGES)
    accounts = billing.select("linked_account").distinct()
    combined = line_items.unionByName(accounts, allowMissingColumns=True)
    costs = cost_breakdown(combined, ACCOUNT_METRICS[1:], ["linked_account"])
    return costs.withColumnRenamed("linked_account", "account")


def cost_scope_bridge(billing: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Reconcile each month's full bill to the reports by grouping line items by report scope.

    ``excluded`` is cost in reported accounts that the report filters out, such as fees;
    ``unreported`` is cost in accounts that no cost report covers.
    """
    account_ids = [
        *settings.gov_accounts,
        *settings.public_accounts,
        *settings.separate_accounts,
    ]
    category = first_matching_label(
        {
            "credit_or_refund": in_list_sql("record_type", catalog.CREDIT_CHARGE_TYPES),
            "gov": gov_lines(settings).condition(),
            "public": public_lines(settings).condition(),
            "account": separate_account_lines(settings).condition(),
            "excluded": in_list_sql("linked_account", account_ids),
        },
        default="unreported",
    )
    return billing.groupBy(usage_month(), category.alias("category")).agg(
        line_count(), cost_total()
    )


def archive_usage_type_gaps(
    billing: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find archive storage the report omits because its usage type is not in the catalog."""
    archive_filter = _object_storage_filter(
        settings, operation_name=[catalog.ARCHIVE_OPERATION]
    )
    unknown_type_filter = BillingFilter(
        exclude={"usage_type": catalog.ARCHIVE_USAGE_TYPES}
    )
    return (
        billing_filter(billing_filter(billing, archive_filter), unknown_type_filter)
        .groupBy(usage_month(), expr("coalesce(usage_type, '') AS usage_type"))
        .agg(line_count(), quantity_total(), cost_total())
    )
