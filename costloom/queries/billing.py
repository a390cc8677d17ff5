"""Queries on billing lines and on saved billing service responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costloom import catalog
from costloom.functions.dates import month_start, previous_month
from costloom.operators import (
    billing,
    chargeback,
    cost_analysis,
    cost_explanation,
    cost_responses,
    cost_scopes,
)
from costloom.plans.loads import unnest_cost_responses
from costloom.queries import SAMPLE_AS_OF
from costloom.session import create_scratch_folder
from costloom.settings import DEFAULTS, Settings
from costloom.sources.tables import Tables

_LINE_DETAILS = (
    "linked_account",
    "usage_date",
    "region_code",
    "service",
    "record_type",
    "usage_type",
    "service_tag",
    "usage_quantity",
    "net_amortized_cost",
)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return Tables.in_folder(spark, folder).billing_line


def _read_responses(spark: SparkSession, folder: str) -> DataFrame:
    return Tables.in_folder(spark, folder).cost_response


def billing_period(
    spark: SparkSession,
    folder: str,
    as_of: date = SAMPLE_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return last month's billing lines."""
    lines = billing.billing_period(_lines(spark, folder), previous_month(as_of))
    return billing.with_service_tag(lines, settings).select(*_LINE_DETAILS)


def billing_filter(
    spark: SparkSession,
    folder: str,
    as_of: date = SAMPLE_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return backup storage and index charges from the 15th two months ago through last month."""
    storage_and_index_filter = billing.BillingFilter(
        include={
            "linked_account": sorted(
                {*settings.storage_accounts, *settings.public_accounts}
            ),
            "service": [
                catalog.SERVICE_CATEGORIES[category] for category in ("s3", "dynamodb")
            ],
        },
        exclude={
            "region_code": settings.gov_regions,
            "record_type": catalog.CREDIT_CHARGE_TYPES,
        },
        tags={settings.service_tag: [settings.storage_tag_value, "index"]},
    )
    start = month_start(as_of, -2).replace(day=15)
    end = month_start(as_of)
    period_lines = billing.billing_period(_lines(spark, folder), start, end)
    lines = billing.billing_filter(period_lines, storage_and_index_filter)
    return billing.with_service_tag(lines, settings).select(*_LINE_DETAILS)


def billing_by_month(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate monthly cost and usage by each billing dimension and by service tag."""
    return billing.billing_by_month(_lines(spark, folder), settings=settings)


def standard_storage_usage(
    spark: SparkSession,
    folder: str,
    as_of: date = SAMPLE_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return last month's billed quantity of standard and infrequent-access backup storage."""
    month = previous_month(as_of)
    return cost_scopes.standard_storage_usage(_lines(spark, folder), month, settings)


def archive_storage_usage(
    spark: SparkSession,
    folder: str,
    as_of: date = SAMPLE_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return last month's billed quantity of archive storage for each service tag."""
    return cost_scopes.archive_storage_usage(
        _lines(spark, folder), previous_month(as_of), settings
    )


def archive_last_tag_usage(
    spark: SparkSession,
    folder: str,
    as_of: date = SAMPLE_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare last month's legacy single-tag archive quantity with the total across all tags."""
    return cost_scopes.last_tag_quantity(
        archive_storage_usage(spark, folder, as_of, settings)
    )


def public_cost(
    spark: SparkSession,
    folder: str,
    as_of: date = SAMPLE_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return last month's cloud cost for the public deployments."""
    return cost_scopes.public_cost(
        _lines(spark, folder), previous_month(as_of), settings
    )


def gov_cost(
    spark: SparkSession,
    folder: str,
    as_of: date = SAMPLE_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return last month's cloud cost for the government deployment."""
    return cost_scopes.gov_cost(_lines(spark, folder), previous_month(as_of), settings)


def account_cost(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Return last month's cloud cost by service for every linked account."""
    return cost_scopes.account_cost(_lines(spark, folder), previous_month(as_of))


def cost_scope_bridge(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each month's total bill into costs included in and excluded from the reports."""
    return cost_scopes.cost_scope_bridge(_lines(spark, folder), settings)


def archive_usage_type_gaps(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find archive storage excluded from the report because its usage type is not listed."""
    return cost_scopes.archive_usage_type_gaps(_lines(spark, folder), settings)


def cost_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up monthly cost with subtotals by account, service and region."""
    return cost_analysis.cost_rollup(_lines(spark, folder))


def cost_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's top ten account-service pairs by cost increase and by cost decrease."""
    return cost_analysis.cost_movers(_lines(spark, folder))


def cost_rate_volume_split(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each month's cost change into volume, rate, and new or discontinued usage."""
    return cost_analysis.rate_volume_split(_lines(spark, folder))


def daily_cost_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect daily cost spikes against the recent baseline for each account and service."""
    return cost_analysis.daily_cost_anomalies(_lines(spark, folder))


def late_billing_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Find account-months that need restating because of late-arriving billing lines."""
    return cost_analysis.late_billing_restatement(_lines(spark, folder))


def tag_coverage(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute how much of each account's monthly usage cost lacks the service tag."""
    return cost_analysis.tag_coverage(_lines(spark, folder), settings)


def approx_heavy_cost_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Find cloud resources that each account for at least 0.1% of total usage cost."""
    return cost_analysis.heavy_cost_resources(_lines(spark, folder))


def cost_change_explanation(
    spark: SparkSession,
    folder: str,
    as_of: date = SAMPLE_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Attribute last month's cost change to a few disjoint slices and a residual."""
    month = previous_month(as_of)
    return cost_explanation.explain_cost_change(_lines(spark, folder), month, settings)


def shared_cost_chargeback(
    spark: SparkSession,
    folder: str,
    as_of: date = SAMPLE_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return last month's final cost allocation after charging back shared account costs."""
    return chargeback.shared_cost_chargeback(
        _lines(spark, folder), previous_month(as_of), settings
    )


def cost_response_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten saved billing responses into one typed row per period and group."""
    return unnest_cost_responses(
        _read_responses(spark, folder), create_scratch_folder(spark, "responses")
    )


def unreadable_cost_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the malformed billing responses that must be fetched again, with the reason."""
    return cost_responses.unreadable_responses(_read_responses(spark, folder))


def cost_response_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each saved billing response's total and its breakdown by service category."""
    return cost_responses.response_buckets(_read_responses(spark, folder))


def last_group_value(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each storage response's last group value with the sum across all its groups."""
    return cost_responses.last_group_value(_read_responses(spark, folder), settings)
