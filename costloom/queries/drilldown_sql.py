"""DuckDB SQL for the expected results of the drill-down queries, using plain row-level joins."""

from costloom.queries.common_sql import NOW, added

IS_ENDPOINT = "cplatform IN ('win32', 'darwin', 'linux2', 'ios', 'android', 'windows8')"
DEVICE_WORKLOAD = f"""CASE
    WHEN cplatform = 'Office 365 Exchange Online' THEN 'exchange'
    WHEN cplatform = 'Office 365 OneDrive' THEN 'onedrive'
    WHEN cplatform = 'G Suite Gmail' THEN 'gmail'
    WHEN cplatform = 'G Suite Google Drive' THEN 'gdrive'
    WHEN {IS_ENDPOINT} THEN 'endpoint' END"""
RESOURCE_WORKLOAD = """CASE kind
    WHEN 'site' THEN 'sharepoint' WHEN 'team' THEN 'teams' WHEN 'conversation_stat' THEN 'teams'
    WHEN 'public_folder' THEN 'public_folders' WHEN 'shared_drive' THEN 'shared_drives' END"""
WORKLOAD_PRODUCT = """CASE WHEN workload IN ('gmail', 'gdrive', 'shared_drives') THEN 'google'
    WHEN workload = 'endpoint' THEN 'endpoint' WHEN workload NOT NULL THEN 'm365' END"""


def build_product_licenses_sql(table: str = "tenant_license") -> str:
    """Build SQL that unpivots ``table`` into one row per license row and product."""
    return f"""
    SELECT shard, customerid, license_type, unnest(['m365', 'google', 'endpoint']) AS product,
           unnest([m365_license_expiry, google_license_expiry, timelimit]) AS expiry,
           unnest([total_m365_users, total_google_users, total_device_users]) AS seats
    FROM {table}
    """


UNEXPIRED_LICENSES = (
    f"SELECT * FROM ({build_product_licenses_sql()}) WHERE expiry > {NOW}"
)

COMMERCIAL_LICENSES = (
    f"{UNEXPIRED_LICENSES} AND license_type = 'Commercial' AND product != 'endpoint'"
)

ENDPOINT_LICENSES = f"{UNEXPIRED_LICENSES} AND product = 'endpoint' AND seats != 0"

PLATFORM_DEVICES = f"""
SELECT shard, customerid, user_id, id AS device_id, cplatform, {DEVICE_WORKLOAD} AS workload
FROM device WHERE workload = 'endpoint' OR workload NOT NULL AND backup_initiated = 1
"""

LICENSE_TENANT_JOIN = f"""
SELECT l.* FROM ({COMMERCIAL_LICENSES}) l JOIN tenant t ON t.shard = l.shard AND t.id = l.customerid
"""

TENANT_LICENSES = f"""
SELECT shard, customerid, product, expiry, seats, count(*) AS license_rows
FROM ({LICENSE_TENANT_JOIN}) GROUP BY ALL
"""

SEAT_LICENSE_JOIN = f"""
SELECT shard, customerid, product, id AS seat_id
FROM ({LICENSE_TENANT_JOIN}) JOIN seat_consumption USING (shard, customerid)
WHERE if(product = 'm365', m365_license_state, google_license_state) = 1
"""

TENANT_CONSUMPTION = (
    f"SELECT *, count(*) AS license_rows FROM ({SEAT_LICENSE_JOIN}) GROUP BY ALL"
)

DEVICE_LICENSE_JOIN = f"""
SELECT d.shard, d.customerid, user_id, d.id AS device_id, cplatform, workload, device_disabled,
       fstotalu
FROM (SELECT *, {DEVICE_WORKLOAD} AS workload FROM device WHERE backup_initiated = 1) d
JOIN tenant_user u ON u.shard = d.shard AND u.id = d.user_id AND u.customerid = d.customerid
JOIN ({LICENSE_TENANT_JOIN}) l
  ON l.shard = d.shard AND l.customerid = d.customerid AND l.product = {WORKLOAD_PRODUCT}
"""

TENANT_DEVICES = (
    f"SELECT *, count(*) AS license_rows FROM ({DEVICE_LICENSE_JOIN}) GROUP BY ALL"
)

ENTITLED_ROWS = f"""
SELECT * FROM (SELECT *, {RESOURCE_WORKLOAD} AS workload FROM app_resource) r
SEMI JOIN ({UNEXPIRED_LICENSES}) l
  ON l.shard = r.shard AND l.customerid = r.customerid AND l.product = {WORKLOAD_PRODUCT}
"""

ENTITLED_RESOURCES = f"""
SELECT shard, customerid, workload, kind, id, configured, enabled, fstotalu FROM ({ENTITLED_ROWS})
"""

TEAM_CONVERSATION_JOIN = f"""
SELECT t.shard, t.id AS team_id, t.configured IS NOT DISTINCT FROM 1 AS is_configured,
       coalesce(t.fstotalu, 0) AS team_bytes, coalesce(c.fstotalu, 0) AS conversation_bytes
FROM ({ENTITLED_ROWS}) t JOIN ({ENTITLED_ROWS}) c ON c.shard = t.shard AND c.teamid = t.id
WHERE t.kind = 'team' AND t.enabled = 1 AND c.kind = 'conversation_stat'
"""

TEAM_CONVERSATIONS = f"""
SELECT shard, team_id, is_configured, count(*) AS conversations,
       team_bytes::DECIMAL(38,0) AS team_bytes,
       {added("conversation_bytes")}::DECIMAL(38,0) AS conversation_bytes
FROM ({TEAM_CONVERSATION_JOIN}) GROUP BY ALL
"""

ENDPOINT_USER_DEVICES = f"""
SELECT u.shard, u.customerid, u.id AS user_id, user_disabled, count(DISTINCT d.id) AS devices
FROM tenant_user u JOIN ({ENDPOINT_LICENSES}) l USING (shard, customerid)
JOIN device d ON d.shard = u.shard AND d.user_id = u.id AND {IS_ENDPOINT} GROUP BY ALL
"""

ENDPOINT_LICENSE_JOIN = f"""
SELECT d.shard, d.customerid, user_id, d.id AS device_id, cplatform, total_data_usage
FROM device d JOIN ({ENDPOINT_LICENSES}) l USING (shard, customerid)
JOIN tenant_user u ON u.shard = d.shard AND u.id = d.user_id
WHERE {IS_ENDPOINT} AND user_disabled = 0
"""

ENDPOINT_USAGE_ROWS = (
    f"SELECT *, count(*) AS license_rows FROM ({ENDPOINT_LICENSE_JOIN}) GROUP BY ALL"
)
