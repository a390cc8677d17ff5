"""Parse stored billing API responses: JSON documents of periods, groups and metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    exists,
    expr,
    get,
    isnotnull,
    struct,
    transform,
    when,
)

from costloom.catalog import ENTERPRISE_SUPPORT, SERVICE_CATEGORIES
from costloom.functions.dates import extract_date
from costloom.functions.json_text import parse_json, parse_object
from costloom.functions.labels import quoted
from costloom.functions.numbers import (
    AMOUNT_TYPE,
    parse_decimal_sql,
    parse_decimal_or_zero,
    total,
)
from costloom.operators.relational import top_per_group
from costloom.settings import DEFAULTS, Settings

_BODY_SCHEMA = "ResultsByTime: array<string>"
_PERIOD_SCHEMA = "TimePeriod struct<Start: string>, Groups array<string>"
_GROUP_SCHEMA = """Keys array<string>, Metrics struct<
    NetAmortizedCost: struct<Amount: string>, UsageQuantity: struct<Amount: string>>"""


def _parse_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed ``periods`` and ``readable``, true if the body is exactly one JSON object.

    Array elements are parsed individually, so an element of the wrong type keeps its position
    and does not affect the others.
    """

    def parse_groups(period: Column) -> Column:
        groups = transform(
            period["Groups"], lambda text: parse_json(text, _GROUP_SCHEMA)
        )
        return struct(period["TimePeriod"].alias("TimePeriod"), groups.alias("Groups"))

    raw_periods = col("document.ResultsByTime")
    periods = transform(
        transform(raw_periods, lambda text: parse_json(text, _PERIOD_SCHEMA)),
        parse_groups,
    )
    documents = responses.withColumn("document", parse_object("body", _BODY_SCHEMA))
    return documents.withColumns(
        {"readable": isnotnull("document"), "periods": periods}
    )


def _explode_groups(parsed: DataFrame) -> DataFrame:
    """Explode to one row per group; an empty response or period gets a row with null ``group_pos``.

    An inner explode would make the optimizer duplicate the parsing in a pushed-down filter.
    """
    return (
        parsed.selectExpr("*", "posexplode_outer(periods) AS (period_pos, period)")
        .withColumn("period_start", extract_date("period.TimePeriod.Start"))
        .selectExpr("*", "posexplode_outer(period.Groups) AS (group_pos, item)")
        .withColumns(
            {
                "group_key": expr("get(item.Keys, 0)"),
                "cost": parse_decimal_or_zero(
                    "item.Metrics.NetAmortizedCost.Amount", AMOUNT_TYPE
                ),
                "quantity": parse_decimal_or_zero(
                    "item.Metrics.UsageQuantity.Amount", AMOUNT_TYPE
                ),
            }
        )
    )


def _is_tag_key(key: Column, settings: Settings) -> Column:
    """Check for the ``<tag>$<value>`` key format of storage responses, which are grouped by tag."""
    return key.startswith(f"{settings.service_tag}$")


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Return one typed row per response, period and group. Missing or invalid amounts become 0."""
    return (
        _explode_groups(_parse_responses(responses))
        .where("group_pos IS NOT NULL")
        .select(
            "response_id",
            "period_pos",
            "group_pos",
            "period_start",
            "group_key",
            "cost",
            "quantity",
        )
    )


def unreadable_responses(responses: DataFrame) -> DataFrame:
    """Return the unparseable responses that must be refetched, with the failure reason."""
    reasons_sql = """CASE WHEN body IS NULL THEN array('no body')
                      WHEN NOT readable THEN array('not one complete JSON object') END"""
    return _parse_responses(responses).selectExpr(
        "response_id",
        "linked_account",
        "fetched_at",
        f"explode({reasons_sql}) AS reason",
    )


def response_buckets(responses: DataFrame) -> DataFrame:
    """Return each response's status, total with and without support, and cost per service bucket.

    All of a response's groups are in one row, so they are aggregated without a shuffle.
    """
    cost_sql = parse_decimal_sql("item.Metrics.NetAmortizedCost.Amount", AMOUNT_TYPE)
    charges_sql = f"""transform(
        flatten(array_compact(periods.Groups)),
        item -> struct(get(item.Keys, 0) AS service, coalesce({cost_sql}, 0) AS cost))"""
    status_sql = """CASE WHEN NOT readable THEN 'unreadable'
                     WHEN size(charges) = 0 THEN 'empty' ELSE 'ok' END AS status"""
    bucket_conditions = {
        "total": "true",
        "total_without_support": f"NOT charge.service <=> {quoted(ENTERPRISE_SUPPORT)}",
        **{
            name: f"charge.service = {quoted(key)}"
            for name, key in SERVICE_CATEGORIES.items()
        },
    }
    # Addition at precision 38 would lose a decimal place, so cast the accumulator to 37.
    sum_exprs = (
        f"""aggregate(charges, CAST(0 AS decimal(38,10)), (sum, charge) ->
                if({condition}, CAST(sum AS decimal(37,10)) + charge.cost, sum)) AS {name}"""
        for name, condition in bucket_conditions.items()
    )
    return (
        _parse_responses(responses)
        .selectExpr(
            "response_id", "readable", f"coalesce({charges_sql}, array()) AS charges"
        )
        .selectExpr("response_id", status_sql, *sum_exprs)
    )


def last_group_value(responses: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare the quantity of each storage response's last group with its total quantity.

    Legacy reports treated the last group as the total; ``missed_quantity`` is the difference.
    """
    last_group_sql = "max(struct(period_pos, group_pos, group_key, quantity)) AS last"
    return (
        _explode_groups(_parse_responses(responses))
        .where("group_pos IS NOT NULL")
        .groupBy("response_id")
        .agg(
            expr(last_group_sql),
            total("quantity").alias("all_quantity"),
            bool_or(_is_tag_key(col("group_key"), settings)).alias("is_storage"),
        )
        .where("is_storage")
        .selectExpr(
            "response_id",
            "last.group_key AS last_key",
            "CAST(last.quantity AS decimal(38,10)) AS last_quantity",
            "all_quantity",
            "CAST(all_quantity AS decimal(37,10)) - last.quantity AS missed_quantity",
        )
    )


def latest_response_costs(
    responses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each account's monthly cost from the latest response with groups for that month.

    Storage responses and groups without a valid period are excluded.
    """
    is_storage = exists(
        "periods",
        lambda period: exists(
            period["Groups"], lambda group: _is_tag_key(get(group["Keys"], 0), settings)
        ),
    )
    cost_periods = when(is_storage, None).otherwise(col("periods"))
    response_totals = (
        _explode_groups(_parse_responses(responses).withColumn("periods", cost_periods))
        .where("group_pos IS NOT NULL AND period_start IS NOT NULL")
        .groupBy("linked_account", "period_start", "response_id", "fetched_at")
        .agg(count("*").alias("group_count"), total("cost").alias("total"))
    )
    keys = ["linked_account", "period_start"]
    return top_per_group(response_totals, keys, last_fetched_first()).drop("place")


def last_fetched_first() -> list[Column]:
    """Return the precedence order for a month's responses: latest fetch first, then highest ID."""
    return [desc("fetched_at"), desc("response_id")]
