"""DuckDB SQL that computes the expected results of the usage queries."""

from costloom.queries.common_sql import (
    SUMMED_TOTALS,
    IS_LIVE,
    IS_PAYING,
    MEASURES,
    USAGE_TOTALS,
    added,
    number,
)

_NUMERIC_MEASURES = ", ".join(
    f"coalesce({number(name, 6)}, 0) AS {name}" for name in MEASURES
)
_FILE_DATE_PATTERN = r"_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$"
_SCOPE_FILTERS = {
    "public": "regexp_matches(lower(file_name), 'us0|ap1')",
    "gov": "contains(lower(file_name), 'gov')",
}

REGULAR_ROWS = f"""
SELECT *, file_name[:3] AS deployment, try_cast(
    regexp_extract(file_name, '^(?:us0|ap1|gov)_Complete_Report{_FILE_DATE_PATTERN}', 1) AS DATE
) AS snapshot_date
FROM usage_snapshot WHERE snapshot_date NOT NULL
"""

COERCE_MEASURES = (
    f"SELECT row_id, file_name, customerid, {_NUMERIC_MEASURES} FROM usage_snapshot"
)

SCOPE_FILES = " UNION ALL ".join(
    f"SELECT '{scope}' AS scope, row_id, file_name, customerid FROM usage_snapshot WHERE {predicate}"
    for scope, predicate in _SCOPE_FILTERS.items()
)

LIVE_CUSTOMERS = f"""
SELECT row_id, file_name, customerid, customer_type, {_NUMERIC_MEASURES}
FROM usage_snapshot WHERE {IS_LIVE} AND customer_type IN ('Paid', 'Eval')
"""

USAGE_BY_FILE = f"""
SELECT file_name, try_cast(regexp_extract(file_name, '{_FILE_DATE_PATTERN}', 1) AS DATE) AS creation_date,
       {USAGE_TOTALS}
FROM usage_snapshot GROUP BY 1
"""

USAGE_PUBLIC, USAGE_GOV = (f"""
    SELECT file_name, false AS is_total, {SUMMED_TOTALS}
    FROM ({USAGE_BY_FILE}) WHERE {predicate} GROUP BY 1
    UNION ALL SELECT '', true, {SUMMED_TOTALS} FROM ({USAGE_BY_FILE}) WHERE {predicate}
    """ for predicate in _SCOPE_FILTERS.values())

USAGE_SCOPE_TOTALS = f"""
SELECT 'public' AS scope, * FROM ({USAGE_PUBLIC}) UNION ALL SELECT 'gov', * FROM ({USAGE_GOV})
"""

USAGE_QUALITY_AUDIT = f"""
WITH files AS (
    SELECT file_name, count(*) AS row_count, count(*) - count(customerid) AS no_id_rows,
           count(customerid) - count(DISTINCT customerid) AS repeated_rows,
           count(*) FILTER (
               WHERE lower(trim(customer_state, ' ')) IN ('expiring soon', 'active', 'created')
                 AND lower(trim(customer_type, ' ')) IN ('paid', 'eval')
                 AND NOT ({IS_LIVE} AND customer_type IN ('Paid', 'Eval'))) AS near_miss_rows
    FROM usage_snapshot GROUP BY 1
), cells AS (
    SELECT file_name, trim(coalesce(cell, ''), ' ') = '' AS is_blank, {number("cell", 6)} AS amount
    FROM (SELECT file_name, unnest([{", ".join(MEASURES)}]) AS cell
          FROM usage_snapshot WHERE {IS_PAYING})
)
SELECT files.*, count(*) FILTER (WHERE is_blank) AS blank_cells,
       count(*) FILTER (WHERE NOT is_blank AND amount IS NULL) AS junk_cells,
       count(*) FILTER (WHERE amount < 0) AS negative_cells
FROM files LEFT JOIN cells USING (file_name) GROUP BY ALL
"""

CUSTOMER_HISTORY = f"""
SELECT deployment, customerid, snapshot_date, customer_state, customer_type,
       {IS_LIVE} AS is_live, {_NUMERIC_MEASURES}
FROM ({REGULAR_ROWS}) WHERE customerid NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY deployment, customerid, snapshot_date)
"""

CUSTOMER_STATE_HISTORY = f"""
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY deployment, customerid ORDER BY snapshot_date)
            - row_number() OVER (PARTITION BY deployment, customerid, customer_state, customer_type
                                 ORDER BY snapshot_date) AS island
    FROM ({CUSTOMER_HISTORY})
)
SELECT deployment, customerid, min(snapshot_date) AS valid_from,
       lead(min(snapshot_date)) OVER (
           PARTITION BY deployment, customerid ORDER BY min(snapshot_date)) AS valid_to,
       max(snapshot_date) AS last_seen, customer_state, customer_type, count(*) AS snapshot_count
FROM islands GROUP BY deployment, customerid, customer_state, customer_type, island
"""

CUSTOMER_MOVEMENTS = f"""
WITH history AS ({CUSTOMER_HISTORY}), steps AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY deployment ORDER BY snapshot_date)
              AS previous_date
    FROM (SELECT DISTINCT deployment, snapshot_date FROM history) QUALIFY previous_date NOT NULL
), paying AS (
    SELECT deployment, customerid, snapshot_date, licensed_users FROM history WHERE {IS_PAYING}
), pairs AS (
    SELECT deployment, snapshot_date, was, licensed_users AS has
    FROM paying FULL JOIN (
        SELECT s.deployment, customerid, s.snapshot_date, licensed_users AS was
        FROM steps s JOIN paying p
          ON p.deployment = s.deployment AND p.snapshot_date = s.previous_date
    ) USING (deployment, customerid, snapshot_date)
)
SELECT deployment, snapshot_date, previous_date,
       count(has) FILTER (WHERE was IS NULL) AS gained,
       count(was) FILTER (WHERE has IS NULL) AS lost, count(has - was) AS kept,
       {added("was")} AS opening_seats, {added("has", "was IS NULL")} AS gained_seats,
       {added("was", "has IS NULL")} AS lost_seats, {added("has - was")} AS resized_seats,
       {added("has")} AS closing_seats
FROM steps LEFT JOIN pairs USING (deployment, snapshot_date) GROUP BY 1, 2, 3
"""

EVAL_CONVERSION_COHORTS = f"""
WITH trials AS (
    SELECT deployment, date_trunc('month', min(snapshot_date))::DATE AS cohort_month,
           min(snapshot_date) FILTER (WHERE {IS_PAYING}) - min(snapshot_date) AS wait
    FROM ({CUSTOMER_HISTORY}) GROUP BY deployment, customerid
    HAVING first(customer_type ORDER BY snapshot_date) = 'Eval'
)
SELECT deployment, cohort_month, count(*) AS trials, count(wait) AS converted,
       count(wait) / count(*) AS conversion_rate,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2]::INT AS median_days
FROM trials GROUP BY 1, 2
"""

CUSTOMER_USAGE_METERING = f"""
WITH history AS (FROM ({CUSTOMER_HISTORY}) WHERE snapshot_date < DATE '2024-03-10'), spans AS (
    SELECT *, lead(snapshot_date, 1, DATE '2024-03-10')
              OVER (PARTITION BY deployment ORDER BY snapshot_date) AS ends
    FROM (SELECT DISTINCT deployment, snapshot_date FROM history)
), days AS (SELECT *, unnest(range(snapshot_date, ends, INTERVAL 1 DAY)) AS day FROM spans)
SELECT deployment, customerid, date_trunc('month', day)::DATE AS usage_month, customer_type,
       count(*)::INT AS live_days, sum(licensed_users) AS seat_days,
       sum(active_users) AS active_user_days, sum(used_storage_gb) AS used_gb_days,
       sum(s3_usage_gb) AS s3_gb_days
FROM history JOIN days USING (deployment, snapshot_date)
WHERE is_live AND customer_type IN ('Paid', 'Eval') GROUP BY 1, 2, 3, 4
"""
