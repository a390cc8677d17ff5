"""DuckDB SQL that computes the expected results of the per-customer queries."""

from costloom.queries import drilldown_sql as rows
from costloom.queries.billing_sql import PUBLIC_COST
from costloom.queries.common_sql import IS_PAYING, NOW, added
from costloom.queries.usage_sql import CUSTOMER_HISTORY
from costloom.queries.workloads_sql import ENDPOINT_REPORT, WORKLOAD_REPORT

_TENANT_LOOKUP = (
    "(SELECT shard, id AS customerid, tenant_name, true AS has_tenant FROM tenant)"
)

TENANT_STORAGE_FOOTPRINT = f"""
SELECT shard, customerid, workload, count(*) AS item_count,
       {added("size")}::DECIMAL(38,0) AS stored_bytes
FROM (SELECT shard, customerid, {rows.DEVICE_WORKLOAD} AS workload,
             if({rows.IS_ENDPOINT}, total_data_usage, fstotalu) AS size FROM device
      UNION ALL SELECT shard, customerid, {rows.RESOURCE_WORKLOAD}, fstotalu FROM app_resource)
WHERE customerid NOT NULL AND workload NOT NULL GROUP BY 1, 2, 3
"""

_STORAGE_BY_PRODUCT = f"""
SELECT shard, customerid, {rows.WORKLOAD_PRODUCT} AS product,
       sum(item_count)::BIGINT AS item_count, sum(stored_bytes) AS stored_bytes
FROM ({TENANT_STORAGE_FOOTPRINT}) GROUP BY 1, 2, 3
"""

TOP_TENANTS_BY_STORAGE = f"""
SELECT workload, (row_number() OVER ranked)::INT AS place, shard, customerid, tenant_name,
       stored_bytes, stored_bytes / sum(stored_bytes) OVER whole AS share,
       sum(stored_bytes) OVER ranked / sum(stored_bytes) OVER whole AS cumulative_share
FROM ({TENANT_STORAGE_FOOTPRINT}) LEFT JOIN {_TENANT_LOOKUP} USING (shard, customerid)
WHERE stored_bytes > 0
WINDOW whole AS (PARTITION BY workload),
       ranked AS (PARTITION BY workload ORDER BY stored_bytes DESC, shard, customerid)
QUALIFY place <= 20
"""

SEAT_UTILIZATION = f"""
WITH bought AS (
    SELECT shard, customerid, product, sum(seats)::BIGINT AS seats
    FROM ({rows.build_product_licenses_sql("(SELECT DISTINCT * FROM tenant_license)")})
    WHERE license_type = 'Commercial' AND expiry > {NOW} AND seats > 0 AND customerid NOT NULL
    GROUP BY 1, 2, 3
), used AS (
    SELECT shard, customerid, id, 'm365' AS product
    FROM seat_consumption WHERE m365_license_state = 1
    UNION ALL SELECT shard, customerid, id, 'google'
    FROM seat_consumption WHERE google_license_state = 1
    UNION ALL SELECT u.shard, u.customerid, u.id, 'endpoint' FROM tenant_user u
    SEMI JOIN device d ON d.shard = u.shard AND d.user_id = u.id AND {rows.IS_ENDPOINT}
    WHERE user_disabled = 0
)
SELECT shard, customerid, product, seats, count(id) AS used_seats,
       greatest(count(id) - seats, 0) AS overage, count(id) / seats AS utilization
FROM bought LEFT JOIN used USING (shard, customerid, product) GROUP BY 1, 2, 3, 4
"""

LICENSE_EXPIRY_EXPOSURE = f"""
SELECT shard, customerid, product, last_expiry, ((last_expiry - {NOW}) // 86400)::INT AS days_left,
       coalesce(item_count, 0) AS item_count, coalesce(stored_bytes, 0) AS stored_bytes
FROM (SELECT shard, customerid, product, max(expiry) AS last_expiry
      FROM ({rows.build_product_licenses_sql()})
      WHERE license_type = 'Commercial' AND customerid NOT NULL GROUP BY 1, 2, 3)
LEFT JOIN ({_STORAGE_BY_PRODUCT}) USING (shard, customerid, product)
WHERE last_expiry > {NOW} AND last_expiry <= {NOW} + 90 * 86400
"""

UNLICENSED_STORAGE = f"""
SELECT shard, customerid, product, item_count, stored_bytes, last_expiry,
       CASE WHEN has_tenant IS NULL THEN 'no_tenant'
            WHEN last_expiry IS NULL THEN 'never_licensed' ELSE 'expired' END AS reason
FROM ({_STORAGE_BY_PRODUCT})
LEFT JOIN (SELECT shard, customerid, product, max(expiry) AS last_expiry
           FROM ({rows.build_product_licenses_sql()}) WHERE expiry > 0 GROUP BY 1, 2, 3)
    USING (shard, customerid, product)
LEFT JOIN {_TENANT_LOOKUP} USING (shard, customerid)
WHERE stored_bytes > 0 AND coalesce(last_expiry, 0) <= {NOW}
"""

TENANT_COST_ALLOCATION = f"""
WITH holders AS (
    SELECT shard, customerid, sum(stored_bytes)::HUGEINT AS size,
           (SELECT (round(total, 2) * 100)::HUGEINT FROM ({PUBLIC_COST})) AS pool
    FROM ({TENANT_STORAGE_FOOTPRINT}) GROUP BY 1, 2 HAVING size > 0
), shares AS (
    SELECT *, sum(size) OVER () AS whole, (pool * size % whole + whole) % whole AS dropped,
           (pool * size - dropped) // whole AS cents
    FROM holders
)
SELECT shard, customerid, size::DECIMAL(38,0) AS stored_bytes,
       (cents + (row_number() OVER (ORDER BY dropped DESC, shard, customerid)
                 <= pool - sum(cents) OVER ())::INT)::BIGINT AS cost_cents
FROM shares
"""

WORKLOAD_UNIT_COST = f"""
WITH costs AS (
    SELECT *,
           (SELECT total::DOUBLE FROM ({PUBLIC_COST})) * gib / nullif(sum(gib) OVER (), 0) AS cost
    FROM (SELECT workload, gib, licensed_users, active FROM ({WORKLOAD_REPORT})
          UNION ALL SELECT 'endpoint', gib, licensed_users, active_devices FROM ({ENDPOINT_REPORT}))
)
SELECT *, if(licensed_users > 0, cost / licensed_users, NULL) AS cost_per_seat,
       if(active > 0, cost / active, NULL) AS cost_per_active
FROM costs
"""

USAGE_LICENSE_RECONCILIATION = f"""
WITH listed AS (
    SELECT deployment AS shard, *, {IS_PAYING} AS paying FROM ({CUSTOMER_HISTORY})
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY deployment)
), licensed AS (
    SELECT DISTINCT shard, customerid, true AS has_license FROM ({rows.UNEXPIRED_LICENSES})
    WHERE license_type = 'Commercial' AND customerid NOT NULL
)
SELECT shard, customerid,
       if(has_license, 'licensed_not_paying', 'paying_unlicensed') AS finding,
       paying NOT NULL AS in_file, customer_state, customer_type
FROM listed FULL JOIN licensed USING (shard, customerid)
WHERE shard IN ('us0', 'ap1') AND coalesce(paying, false) != coalesce(has_license, false)
"""

LINKED_TENANT_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT d.shard, unnest([d.customerid, u.customerid]) AS customerid,
           unnest([u.customerid, d.customerid]) AS other
    FROM device d JOIN tenant_user u ON u.shard = d.shard AND u.id = d.user_id
    WHERE u.customerid != d.customerid
), reached AS (
    SELECT * FROM links
    UNION SELECT r.shard, r.customerid, l.other
    FROM reached r JOIN links l ON l.shard = r.shard AND l.customerid = r.other
)
SELECT * FROM (SELECT shard, customerid, min(other) AS group_id, count(*) AS group_size
               FROM reached GROUP BY 1, 2)
JOIN (SELECT shard, customerid, count(*) AS neighbors FROM links GROUP BY 1, 2)
    USING (shard, customerid)
"""
