"""DuckDB SQL equivalents of the workload queries."""

from costloom.queries import drilldown_sql as rows
from costloom.queries.common_sql import added, gib

_SHARDS = "SELECT DISTINCT shard FROM app_resource"
_CONFIGURED_COUNT = "count(*) FILTER (WHERE configured = 1) AS active"
_WORKLOADS = """['exchange', 'onedrive', 'sharepoint', 'teams', 'groups', 'public_folders',
    'gmail', 'gdrive', 'shared_drives']"""
_ENDPOINT_MEASURES = [
    "tenants",
    "licensed_users",
    "active_users",
    "active_devices",
    "gib",
]

ENTITLED_CUSTOMERS = f"""
SELECT l.shard, customerid, product, count(*) AS unexpired_rows,
       count(*) FILTER (WHERE license_type = 'Commercial') AS commercial_rows,
       count(*) FILTER (WHERE license_type = 'Commercial' AND seats > 0) AS seated_rows,
       count(*) FILTER (WHERE seats != 0) AS nonzero_rows, count(t.id) > 0 AS has_tenant
FROM ({rows.UNEXPIRED_LICENSES}) l LEFT JOIN tenant t ON t.shard = l.shard AND t.id = l.customerid
WHERE customerid NOT NULL GROUP BY 1, 2, 3
"""

TENANT_APP_USAGE = f"""
SELECT shard, customerid, workload, count(*) FILTER (WHERE device_disabled = 0) AS active,
       {gib("sum(fstotalu)")} AS gib
FROM ({rows.DEVICE_LICENSE_JOIN}) GROUP BY 1, 2, 3
"""

RESOURCE_USAGE = f"""
SELECT shard, workload, {_CONFIGURED_COUNT}, {gib("sum(fstotalu)")} AS gib
FROM (SELECT shard, unnest(['sharepoint', 'public_folders', 'shared_drives']) AS workload
      FROM ({_SHARDS}))
LEFT JOIN (FROM ({rows.ENTITLED_ROWS}) WHERE enabled = 1 OR kind = 'public_folder')
    USING (shard, workload)
GROUP BY 1, 2
"""

TEAMS_USAGE = f"""
SELECT shard, count(*) FILTER (WHERE is_configured) AS active,
       {gib("sum(team_bytes) + sum(conversation_bytes)")} AS gib
FROM ({_SHARDS}) LEFT JOIN ({rows.TEAM_CONVERSATION_JOIN}) USING (shard) GROUP BY 1
"""

GROUPS_USAGE = f"""
SELECT shard, count(*) FILTER (WHERE kind = 'group' AND configured = 1) AS active,
       {gib(added("fstotalu", "kind IN ('group_metadata_stat', 'planner_stat', 'gmb_stat')"))}
           AS gib
FROM app_resource GROUP BY 1
"""

_ITEM_USAGE = f"""
SELECT shard, workload, active, gib FROM ({TENANT_APP_USAGE})
UNION ALL SELECT shard, workload, active, gib FROM ({RESOURCE_USAGE})
UNION ALL SELECT shard, 'teams', active, gib FROM ({TEAMS_USAGE})
UNION ALL SELECT shard, 'groups', active, gib FROM ({GROUPS_USAGE})
"""

# Each row's contribution to a metric.
_SHARD_MEASURES = f"""
SELECT shard, workload AS subject, unnest(['active', 'gib']) AS measure,
       unnest([active::DECIMAL(38,4), gib]) AS amount FROM ({_ITEM_USAGE})
UNION ALL SELECT shard, product, unnest(['tenants', 'licensed_users']), unnest([1, seats])
    FROM (FROM ({rows.LICENSE_TENANT_JOIN}) WHERE seats > 0 UNION ALL {rows.ENDPOINT_LICENSES})
UNION ALL SELECT shard, product, 'active_users', 1 FROM ({rows.SEAT_LICENSE_JOIN})
UNION ALL SELECT shard, 'endpoint', unnest(['active_devices', 'active_users']),
    unnest([1, if(user_disabled = 0, 1, 0)]) FROM ({rows.ENDPOINT_USER_DEVICES})
UNION ALL SELECT shard, 'endpoint', 'gib', {gib("sum(total_data_usage)")}
    FROM ({rows.ENDPOINT_LICENSE_JOIN}) GROUP BY 1
"""


def _pivot_measures(*measures: str) -> str:
    return ", ".join(
        added("amount", f"measure = '{name}'")
        + f"::{'DECIMAL(24,4)' if name == 'gib' else 'BIGINT'} AS {name}"
        for name in measures
    )


def figure(subject: str, *measures: str) -> str:
    """Build a single-row query that sums a subject's measures across all shards."""
    return f"SELECT {_pivot_measures(*measures)} FROM ({_SHARD_MEASURES}) WHERE subject = '{subject}'"


WORKLOAD_FIGURES_RUN = f"""
WITH expected AS (
    SELECT subject, unnest(measures) AS measure FROM (
        SELECT unnest({_WORKLOADS}) AS subject, ['active', 'gib'] AS measures
        UNION ALL SELECT unnest(['m365', 'google']), {_ENDPOINT_MEASURES[:3]}
        UNION ALL SELECT 'endpoint', {_ENDPOINT_MEASURES})
)
SELECT subject, measure, {added("amount", "shard = 'us0'")} AS us0,
       {added("amount", "shard = 'ap1'")} AS ap1, {added("amount")} AS total
FROM expected LEFT JOIN ({_SHARD_MEASURES}) USING (subject, measure) GROUP BY 1, 2
"""

SHARD_TOTAL = f"SELECT subject, measure, total FROM ({WORKLOAD_FIGURES_RUN})"

LICENSE_SUMMARY = " UNION ALL ".join(
    f"SELECT '{product}' AS product, * FROM ({figure(product, *_ENDPOINT_MEASURES[:3])})"
    for product in ("m365", "google")
)

WORKLOAD_REPORT = f"""
SELECT product, workload, tenants, licensed_users, active_users, active, gib
FROM (SELECT workload, {_pivot_measures("active", "gib")}
      FROM (SELECT unnest({_WORKLOADS}) AS workload)
      LEFT JOIN ({_SHARD_MEASURES}) ON subject = workload GROUP BY 1)
JOIN ({LICENSE_SUMMARY}) ON product = {rows.WORKLOAD_PRODUCT}
"""

ENDPOINT_REPORT = figure("endpoint", *_ENDPOINT_MEASURES)

WORKLOAD_SNAPSHOT_PUBLISH = f"""
WITH template AS (
    SELECT 'A1' AS cell, 'Workloads' AS blank
    UNION ALL SELECT unnest(['B', 'C', 'D', 'E', 'F']) || n, 'n/a' FROM range(4, 18) AS t(n)
), figures AS (
    SELECT unnest(['B', 'C', 'D', 'E', 'F']) || (3 + list_position({_WORKLOADS}, workload)) AS cell,
           unnest([tenants::TEXT, licensed_users::TEXT, active_users::TEXT, active::TEXT,
                   gib::TEXT]) AS shown
    FROM ({WORKLOAD_REPORT})
    UNION ALL SELECT unnest(['E', 'F']) || n, shown FROM (
        SELECT unnest(range(13, 18)) AS n,
               unnest([{", ".join(f"{name}::TEXT" for name in _ENDPOINT_MEASURES)}]) AS shown
        FROM ({ENDPOINT_REPORT}))
)
SELECT 'workloads-March-2024' AS snapshot_name, cell, coalesce(shown, blank) AS cell_text,
       shown NOT NULL AS computed
FROM template LEFT JOIN figures USING (cell)
"""

_LICENSE_SEAT_CROSS_JOIN_COUNT = f"""
    (SELECT count(*) FROM ({rows.LICENSE_TENANT_JOIN}) l
     WHERE l.shard = s.shard AND seats > 0 AND product = '{{}}')
  * (SELECT count(*) FROM seat_consumption c WHERE c.shard = s.shard)"""
_DEVICE_USER_CROSS_JOIN_BYTES = f"""
    (SELECT sum(total_data_usage) FROM device d
     JOIN ({rows.ENDPOINT_LICENSES}) USING (shard, customerid) WHERE d.shard = s.shard)
  * (SELECT count(*) FROM tenant_user u WHERE u.shard = s.shard)"""

DRAFT_CROSS_METRICS = f"""
SELECT shard,
       unnest(['m365_active_users', 'google_active_users', 'endpoint_users', 'endpoint_gib'])
           AS metric,
       unnest([m365, google, users, size]::DECIMAL(38,4)[]) AS amount
FROM (
    SELECT shard, {_LICENSE_SEAT_CROSS_JOIN_COUNT.format("m365")} AS m365,
           {_LICENSE_SEAT_CROSS_JOIN_COUNT.format("google")} AS google,
           (SELECT count(*) FROM tenant_user u
            SEMI JOIN ({rows.ENDPOINT_LICENSES}) USING (shard, customerid)
            WHERE u.shard = s.shard AND u.shard IN (SELECT shard FROM device)) AS users,
           {gib(_DEVICE_USER_CROSS_JOIN_BYTES)} AS size
    FROM (SELECT DISTINCT shard FROM tenant_license) s
)
"""

UNSCOPED_USAGE = f"""
SELECT subject, {added("active")}::BIGINT AS active, {added("gib")} AS gib
FROM (SELECT unnest(['device', 'site', 'team', 'public_folder', 'shared_drive']) AS subject)
LEFT JOIN (
    SELECT kind AS subject, {_CONFIGURED_COUNT}, {gib("sum(fstotalu)")} AS gib
    FROM app_resource GROUP BY shard, kind
    UNION ALL SELECT 'device', count(*), {gib("sum(fstotalu)")}
    FROM device WHERE device_disabled = 0 GROUP BY shard
) USING (subject) GROUP BY 1
"""

OVERCOUNT_AUDIT = f"""
WITH counted AS (
    SELECT product || '_tenants' AS figure, shard, customerid AS id
    FROM (FROM ({rows.LICENSE_TENANT_JOIN}) WHERE seats > 0 UNION ALL {rows.ENDPOINT_LICENSES})
    UNION ALL SELECT workload, shard, device_id FROM ({rows.DEVICE_LICENSE_JOIN}) WHERE device_disabled = 0
    UNION ALL SELECT 'teams', shard, team_id FROM ({rows.TEAM_CONVERSATION_JOIN}) WHERE is_configured
), figures AS (
    SELECT figure, count(shard) AS reported, count(DISTINCT shard || '/' || id) AS corrected
    FROM (SELECT unnest(['m365_tenants', 'google_tenants', 'endpoint_tenants', 'exchange',
                         'onedrive', 'gmail', 'gdrive', 'teams']) AS figure)
    LEFT JOIN counted USING (figure) GROUP BY 1
    UNION ALL SELECT 'endpoint_devices', count(*), {added("devices")}::BIGINT
    FROM ({rows.ENDPOINT_USER_DEVICES})
)
SELECT *, reported - corrected AS difference FROM figures
"""

_WORKLOAD_RESOURCES = f"(FROM app_resource WHERE {rows.RESOURCE_WORKLOAD} NOT NULL)"
_MISSING_TENANT_CHECKS = " UNION ALL ".join(
    f"""SELECT r.shard, '{name}_without_tenant' AS check_name
        FROM {table} r ANTI JOIN tenant t ON t.shard = r.shard AND t.id = r.customerid"""
    for name, table in {
        "license": "tenant_license",
        "user": "tenant_user",
        "consumption": "seat_consumption",
        "device": "device",
        "resource": _WORKLOAD_RESOURCES,
    }.items()
)

REFERENTIAL_AUDIT = f"""
WITH failures AS (
    {_MISSING_TENANT_CHECKS}
    UNION ALL SELECT d.shard, 'device_without_user'
    FROM device d ANTI JOIN tenant_user u ON u.shard = d.shard AND u.id = d.user_id
    UNION ALL SELECT d.shard, 'device_other_customer'
    FROM device d JOIN tenant_user u ON u.shard = d.shard AND u.id = d.user_id
    WHERE u.customerid != d.customerid
    UNION ALL SELECT c.shard, 'conversation_without_team'
    FROM app_resource c
    ANTI JOIN app_resource t ON t.shard = c.shard AND t.id = c.teamid AND t.kind = 'team'
    WHERE c.kind = 'conversation_stat'
    UNION ALL SELECT t.shard, 'tenant_without_license'
    FROM tenant t ANTI JOIN tenant_license l ON l.shard = t.shard AND l.customerid = t.id
    UNION ALL SELECT shard, 'license_repeated'
    FROM (FROM tenant_license EXCEPT ALL SELECT DISTINCT * FROM tenant_license)
), expected AS (
    SELECT shard, unnest([
        'license_without_tenant', 'user_without_tenant', 'consumption_without_tenant',
        'device_without_tenant', 'resource_without_tenant', 'device_without_user',
        'device_other_customer', 'conversation_without_team', 'tenant_without_license',
        'license_repeated']) AS check_name
    FROM (SELECT shard FROM tenant UNION SELECT shard FROM tenant_license
          UNION SELECT shard FROM tenant_user UNION SELECT shard FROM seat_consumption
          UNION SELECT shard FROM device UNION SELECT shard FROM app_resource)
)
SELECT shard, check_name, count(failures.shard) AS failing
FROM expected LEFT JOIN failures USING (shard, check_name) GROUP BY 1, 2
"""
