"""DuckDB SQL for the expected results of the billing queries."""

from costloom.catalog import ARCHIVE_USAGE_TYPES
from costloom.queries.common_sql import IN_FEBRUARY, USAGE_MONTH, added, number

_SERVICES = {
    "s3": "Amazon Simple Storage Service",
    "dynamodb": "Amazon DynamoDB",
    "ec2": "Amazon Elastic Compute Cloud - Compute",
    "rds": "Amazon Relational Database Service",
}
_NO_CREDIT = "record_type NOT IN ('Credit', 'Refund')"
_NOT_GOV = "region_code IS DISTINCT FROM 'us-gov-west-1'"
_IS_STORAGE = f"""linked_account IN ('A', 'B', 'C') AND {_NOT_GOV} AND {_NO_CREDIT}
    AND service = 'Amazon Simple Storage Service'"""
_IS_GLACIER_STORAGE = (
    f"{_IS_STORAGE} AND operation_name = 'GlacierInstantRetrievalStorage'"
)
_IS_ARCHIVE_USAGE_TYPE = f"(usage_type IN {ARCHIVE_USAGE_TYPES})"
_COST = added("net_amortized_cost")
_QUANTITY = added("usage_quantity")
_DETAIL_COLUMNS = """linked_account, usage_date, region_code, service, record_type, usage_type,
    tags['service'] AS service_tag, usage_quantity, net_amortized_cost"""

IS_UNDISCOUNTED = (
    f"{_NO_CREDIT} AND record_type != 'Enterprise Discount Program Discount'"
)
IS_PUBLIC = f"""linked_account IN ('G', 'A', 'B') AND {_NOT_GOV} AND {_NO_CREDIT}
    AND record_type NOT IN ('Support_fee', 'Upfront_reservation_fee')
    AND service != 'AWS Support (Enterprise)'"""
IS_GOV = f"linked_account = 'G' AND region_code = 'us-gov-west-1' AND {_NO_CREDIT}"
IS_STANDARD = f"""{_IS_STORAGE} AND tags['service'] = 'storage' AND usage_type_group IN
    ('S3: Storage - Standard', 'S3: Storage - Standard Infrequent Access')"""
IS_ARCHIVE = f"{_IS_GLACIER_STORAGE} AND {_IS_ARCHIVE_USAGE_TYPE}"


def buckets(*services: str, where: str = "true") -> str:
    """Build SQL aggregates for the total and per-service cost of lines matching ``where``."""
    conditions = {"total": where} | {
        s: f"{where} AND service = '{_SERVICES[s]}'" for s in services
    }
    return ", ".join(
        f"{added('net_amortized_cost', condition)} AS {alias}"
        for alias, condition in conditions.items()
    )


BILLING_PERIOD = f"SELECT {_DETAIL_COLUMNS} FROM billing_line WHERE {IN_FEBRUARY}"

BILLING_FILTER = f"""
SELECT {_DETAIL_COLUMNS} FROM billing_line
WHERE usage_date BETWEEN DATE '2024-01-15' AND DATE '2024-02-29'
  AND linked_account IN ('A', 'B', 'C', 'G') AND {_NOT_GOV} AND {_NO_CREDIT}
  AND service IN ('Amazon Simple Storage Service', 'Amazon DynamoDB')
  AND tags['service'] IN ('storage', 'index')
"""

BILLING_BY_MONTH = " UNION ALL ".join(
    f"""
    SELECT {USAGE_MONTH} AS usage_month, '{dimension}' AS dimension,
           coalesce({dimension}, '') AS dimension_value, {_QUANTITY} AS quantity, {_COST} AS cost
    FROM (SELECT *, tags['service'] AS service_tag FROM billing_line) GROUP BY 1, 3
    """
    for dimension in (
        "linked_account",
        "region_code",
        "service",
        "record_type",
        "usage_type_group",
        "usage_type",
        "operation_name",
        "service_tag",
    )
)

STANDARD_STORAGE_USAGE = f"""
SELECT 'storage' AS tag, {_QUANTITY} AS quantity
FROM billing_line WHERE {IN_FEBRUARY} AND {IS_STANDARD}
"""

ARCHIVE_STORAGE_USAGE = f"""
SELECT coalesce(tags['service'], '') AS tag, {_QUANTITY} AS quantity
FROM billing_line WHERE {IN_FEBRUARY} AND {IS_ARCHIVE} GROUP BY 1
"""

ARCHIVE_LAST_TAG_USAGE = f"""
SELECT last(tag ORDER BY tag) AS last_tag,
       coalesce(last(quantity ORDER BY tag), 0) AS last_quantity,
       {added("quantity")} AS all_quantity
FROM ({ARCHIVE_STORAGE_USAGE})
"""

PUBLIC_COST = f"""
SELECT {buckets("s3", "dynamodb", "ec2")} FROM billing_line WHERE {IN_FEBRUARY} AND {IS_PUBLIC}
"""

GOV_COST = (
    f"SELECT {buckets(*_SERVICES)} FROM billing_line WHERE {IN_FEBRUARY} AND {IS_GOV}"
)

ACCOUNT_COST = f"""
SELECT linked_account AS account,
       {buckets("dynamodb", "ec2", "rds", "s3", where=f"{IN_FEBRUARY} AND {IS_UNDISCOUNTED}")}
FROM billing_line GROUP BY 1
"""

COST_SCOPE_BRIDGE = f"""
SELECT {USAGE_MONTH} AS usage_month,
       CASE WHEN NOT ({_NO_CREDIT}) THEN 'credit_or_refund'
            WHEN {IS_GOV} THEN 'gov'
            WHEN {IS_PUBLIC} THEN 'public'
            WHEN linked_account IN ('P1', 'P2') AND {IS_UNDISCOUNTED} THEN 'account'
            WHEN linked_account IN ('G', 'A', 'B', 'P1', 'P2') THEN 'excluded'
            ELSE 'unreported' END AS category,
       count(*) AS line_count, {_COST} AS cost
FROM billing_line GROUP BY 1, 2
"""

ARCHIVE_USAGE_TYPE_GAPS = f"""
SELECT {USAGE_MONTH} AS usage_month, coalesce(usage_type, '') AS usage_type,
       count(*) AS line_count, {_QUANTITY} AS quantity, {_COST} AS cost
FROM billing_line WHERE {_IS_GLACIER_STORAGE} AND {_IS_ARCHIVE_USAGE_TYPE} IS NOT TRUE GROUP BY 1, 2
"""

COST_ROLLUP = f"""
SELECT {USAGE_MONTH} AS usage_month, depth::INT AS depth,
       if(depth >= 1, linked_account, '*') AS linked_account,
       if(depth >= 2, service, '*') AS service,
       if(depth >= 3, coalesce(region_code, ''), '*') AS region_code,
       count(*) AS line_count, {_COST} AS cost
FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM billing_line WHERE {_NO_CREDIT})
GROUP BY 1, 2, 3, 4, 5
"""

COST_MOVERS = f"""
WITH monthly AS (
    SELECT {USAGE_MONTH} AS usage_month, linked_account, service, {_COST} AS cost
    FROM billing_line WHERE {_NO_CREDIT} GROUP BY ALL
), shifted AS (
    SELECT (usage_month + INTERVAL 1 MONTH)::DATE AS usage_month, linked_account, service, cost
    FROM monthly
), pairs AS (
    SELECT usage_month, linked_account, service, coalesce(shifted.cost, 0) AS previous_cost,
           coalesce(monthly.cost, 0) AS cost,
           coalesce(monthly.cost, 0) - coalesce(shifted.cost, 0) AS delta
    FROM monthly FULL JOIN shifted USING (usage_month, linked_account, service)
)
SELECT usage_month, if(delta > 0, 'up', 'down') AS direction,
       row_number() OVER (PARTITION BY usage_month, delta > 0
                          ORDER BY abs(delta) DESC, linked_account, service)::INT AS place,
       linked_account, service, previous_cost, cost, delta
FROM pairs
WHERE delta != 0 AND usage_month IN (SELECT usage_month FROM monthly)
  AND usage_month IN (SELECT usage_month FROM shifted)
QUALIFY place <= 10
"""

DAILY_COST_ANOMALIES = f"""
WITH daily AS (
    SELECT linked_account, service, usage_date, {_COST} AS cost
    FROM billing_line WHERE record_type = 'Usage' GROUP BY ALL
)
SELECT d.linked_account, d.service, d.usage_date, d.cost,
       list_sort(list(h.cost))[(count(*) + 1) // 2] AS baseline, count(*)::INT AS history_days
FROM daily d JOIN daily h
  ON d.linked_account = h.linked_account AND d.service = h.service
 AND h.usage_date BETWEEN d.usage_date - 28 AND d.usage_date - 1
GROUP BY 1, 2, 3, 4
HAVING history_days >= 7 AND d.cost > 3 * baseline AND d.cost >= baseline + 10
"""

LATE_BILLING_RESTATEMENT = f"""
SELECT {USAGE_MONTH} AS usage_month, linked_account,
       {added("net_amortized_cost", "NOT late")} AS closed_cost,
       {added("net_amortized_cost", "late")} AS late_cost, {_COST} AS restated_cost,
       count(*) FILTER (WHERE late) AS late_lines,
       max(posted_at) FILTER (WHERE late) AS last_posted_at
FROM (SELECT *, epoch(posted_at) >= epoch({USAGE_MONTH} + INTERVAL '1 month 2 days') AS late
      FROM billing_line WHERE {_NO_CREDIT})
GROUP BY 1, 2 HAVING late_lines > 0
"""

TAG_COVERAGE = f"""
SELECT {USAGE_MONTH} AS usage_month, linked_account, {_COST} AS cost,
       {added("net_amortized_cost", "untagged")} AS untagged_cost,
       untagged_cost::DOUBLE / nullif(cost, 0)::DOUBLE AS untagged_share,
       count(DISTINCT resource_id) FILTER (WHERE untagged) AS untagged_resources
FROM (SELECT *, coalesce(tags['service'], '') = '' AS untagged FROM billing_line)
WHERE record_type = 'Usage' GROUP BY 1, 2
"""

APPROX_HEAVY_COST_RESOURCES = """
SELECT resource_id, sum(net_amortized_cost)::DOUBLE AS cost_estimate,
       sum(sum(net_amortized_cost)) OVER () AS total_cost
FROM billing_line WHERE record_type = 'Usage' AND net_amortized_cost > 0 AND resource_id NOT NULL
GROUP BY 1 QUALIFY sum(net_amortized_cost) * 1000 >= total_cost
"""

_RESPONSES = """
SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS document
FROM cost_response
"""

RESPONSE_GROUPS = f"""
WITH periods AS (
    SELECT response_id, unnest(items) AS period, generate_subscripts(items, 1) - 1 AS period_pos
    FROM (SELECT response_id, json_extract(document, '$.ResultsByTime[*]') AS items
          FROM ({_RESPONSES}))
), items AS (
    SELECT response_id, period_pos, period ->> '$.TimePeriod.Start' AS start,
           unnest(items) AS item, generate_subscripts(items, 1) - 1 AS group_pos
    FROM (SELECT *, json_extract(period, '$.Groups[*]') AS items FROM periods)
)
SELECT response_id, period_pos::INT AS period_pos, group_pos::INT AS group_pos,
       try_cast(regexp_extract(start, '^[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]$') AS DATE)
           AS period_start,
       item ->> '$.Keys[0]' AS group_key,
       coalesce({number("(item ->> '$.Metrics.NetAmortizedCost.Amount')", 10)}, 0) AS cost,
       coalesce({number("(item ->> '$.Metrics.UsageQuantity.Amount')", 10)}, 0) AS quantity
FROM items
"""

COST_RESPONSE_FLATTEN = RESPONSE_GROUPS

UNREADABLE_COST_RESPONSES = f"""
SELECT response_id, linked_account, fetched_at,
       if(body IS NULL, 'no body', 'not one complete JSON object') AS reason
FROM ({_RESPONSES}) WHERE document IS NULL
"""

_RESPONSE_SERVICE_COSTS = ", ".join(
    added("cost", f"group_key = '{service}'") + f" AS {alias}"
    for alias, service in _SERVICES.items()
)

COST_RESPONSE_BUCKETS = f"""
SELECT response_id,
       CASE WHEN count(document) = 0 THEN 'unreadable'
            WHEN count(group_pos) = 0 THEN 'empty' ELSE 'ok' END AS status,
       {added("cost")} AS total,
       {added("cost", "group_key IS DISTINCT FROM 'AWS Support (Enterprise)'")}
           AS total_without_support,
       {_RESPONSE_SERVICE_COSTS}
FROM ({_RESPONSES}) LEFT JOIN ({RESPONSE_GROUPS}) USING (response_id) GROUP BY 1
"""

LAST_GROUP_VALUE = f"""
SELECT response_id, last(group_key ORDER BY period_pos, group_pos) AS last_key,
       last(quantity ORDER BY period_pos, group_pos)::DECIMAL(38,10) AS last_quantity,
       sum(quantity) AS all_quantity, all_quantity - last_quantity AS missed_quantity
FROM ({RESPONSE_GROUPS}) GROUP BY 1 HAVING bool_or(starts_with(group_key, 'service$'))
"""

_COST_ITEM_KEYS = "linked_account, service, region_code, usage_type"
_EFFECT_CONDITIONS = {
    "rate": "was > 0 AND used > 0",
    "new": "was <= 0 AND used > 0",
    "ended": "was > 0 AND used <= 0",
    "other": "was <= 0 AND used <= 0",
}
_EFFECT_SUMS = ", ".join(
    f"{added('cost - previous_cost - volume', condition)} AS {effect}_effect"
    for effect, condition in _EFFECT_CONDITIONS.items()
)


def _to_scaled_integer(amount_expr: str) -> str:
    return f"replace(({amount_expr})::DECIMAL(38,10)::TEXT, '.', '')::HUGEINT"


COST_RATE_VOLUME_SPLIT = f"""
WITH lines AS (SELECT *, {USAGE_MONTH} AS own_month FROM billing_line WHERE {_NO_CREDIT}),
items AS (
    SELECT (own_month + INTERVAL (back) MONTH)::DATE AS usage_month, {_COST_ITEM_KEYS},
           {added("net_amortized_cost", "back = 0")} AS cost,
           {added("net_amortized_cost", "back = 1")} AS previous_cost,
           {_to_scaled_integer(added("usage_quantity", "back = 0 AND record_type = 'Usage'"))} AS used,
           {_to_scaled_integer(added("usage_quantity", "back = 1 AND record_type = 'Usage'"))} AS was
    FROM (SELECT *, unnest([0, 1]) AS back FROM lines) GROUP BY 1, {_COST_ITEM_KEYS}
), effects AS (
    SELECT *, {_to_scaled_integer("previous_cost")} * (used - was) AS moved,
           if(was > 0 AND used > 0, (moved // was + sign(moved) * 500000) // 1000000, 0)
               ::DECIMAL(28,0) * 0.0001 AS volume
    FROM items
    WHERE usage_month IN (SELECT own_month FROM lines)
      AND usage_month IN (SELECT own_month + INTERVAL 1 MONTH FROM lines)
)
SELECT usage_month, linked_account, service, sum(previous_cost) AS previous_cost, sum(cost) AS cost,
       sum(volume) AS volume_effect, {_EFFECT_SUMS}
FROM effects GROUP BY 1, 2, 3
"""
