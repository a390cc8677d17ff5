"""DuckDB SQL that computes the expected results of the monthly queries."""

from costloom.queries import billing_sql as bill
from costloom.queries.common_sql import SUMMED_TOTALS, USAGE_MONTH, USAGE_TOTALS, added
from costloom.queries.ledger_sql import CURRENT_ENTRIES
from costloom.queries.mail_sql import USAGE_MAIL_INGEST
from costloom.queries.usage_sql import REGULAR_ROWS

_USAGE_METRICS = "licensed_users, active_users, used_storage_gb, s3_usage_gb"
_CHART_METRICS = "total, s3, dynamodb, ec2, eval_count, paid_count"
_METRICS = {
    "public": f"{_USAGE_METRICS}, standard_gb, archive_gb, {_CHART_METRICS}",
    "gov": f"dynamodb, ec2, rds, s3, total, {_USAGE_METRICS}",
    "gov_chart": f"{_USAGE_METRICS}, {_CHART_METRICS}",
    "account_cost": "dynamodb, ec2, rds, s3, total",
}
_STORAGE_TOTALS = f"""{added("usage_quantity", bill.IS_STANDARD)} AS standard_gb,
    {added("usage_quantity", bill.IS_ARCHIVE)} AS archive_gb"""
_IS_FEBRUARY = "period_start = DATE '2024-02-01'"
_PERIODS = """
SELECT day::DATE AS period_start
FROM generate_series(DATE '2023-09-01', DATE '2024-02-01', INTERVAL 1 MONTH) AS months(day)
"""


def _block(billing_filter: str, file_pattern: str) -> str:
    return f"""
    SELECT *, 'all' AS entity FROM (
        SELECT period_start, {bill.buckets("s3", "dynamodb", "ec2", "rds", where=billing_filter)}, {_STORAGE_TOTALS}
        FROM ({_PERIODS}) LEFT JOIN billing_line ON {USAGE_MONTH} = period_start GROUP BY 1
    ) JOIN (
        SELECT period_start, {SUMMED_TOTALS} FROM ({_PERIODS}) LEFT JOIN mailed
          ON anchor = period_start + INTERVAL 1 MONTH AND regexp_matches(file_name, '^({file_pattern})')
        GROUP BY 1
    ) USING (period_start)
    """


_REPORT_BLOCK_CTES = f"""
WITH mailed AS MATERIALIZED ({USAGE_MAIL_INGEST}),
public_block AS ({_block(bill.IS_PUBLIC, "us0|ap1")}),
gov_block AS ({_block(bill.IS_GOV, "gov")}),
gov_chart_block AS (FROM gov_block),
account_cost_block AS (
    SELECT period_start, entity,
           {bill.buckets("s3", "dynamodb", "ec2", "rds", where=bill.IS_UNDISCOUNTED)}
    FROM (SELECT *, unnest(['P1', 'P2']) AS entity FROM ({_PERIODS}))
    LEFT JOIN billing_line ON {USAGE_MONTH} = period_start AND linked_account = entity GROUP BY 1, 2
)
"""

PUBLIC_MONTHLY_REPORT = f"""{_REPORT_BLOCK_CTES}
SELECT '02/2024' AS period_label, {_METRICS["public"]} FROM public_block WHERE {_IS_FEBRUARY}
"""

GOV_MONTHLY_REPORT = f"""{_REPORT_BLOCK_CTES}
SELECT '02/29/2024' AS period_end, {_METRICS["gov"]} FROM gov_block WHERE {_IS_FEBRUARY}
"""

GOV_CHART_REPORT = f"""{_REPORT_BLOCK_CTES}
SELECT '02/29/2024' AS period_end, '03/10/2024' AS run_label, {_METRICS["gov_chart"]}
FROM gov_block WHERE {_IS_FEBRUARY}
"""

MONTHLY_CLOSE_BACKFILL = _REPORT_BLOCK_CTES + " UNION ALL ".join(f"""
    SELECT period_start, '{report}' AS report, entity, unnest({metrics.split(", ")}) AS metric,
           unnest([{metrics.replace(",", "::DECIMAL(28,10),")}::DECIMAL(28,10)]) AS amount
    FROM {report}_block
    """ for report, metrics in _METRICS.items())

_CURRENT_CLOSE_METRICS = (
    f"SELECT * FROM ({MONTHLY_CLOSE_BACKFILL}) WHERE {_IS_FEBRUARY}"
)

ACCOUNT_COST_REPORT = f"""
SELECT entity AS account, '02/29/2024' AS period_end, metric, amount
FROM ({_CURRENT_CLOSE_METRICS}) WHERE report = 'account_cost'
"""

MONTHLY_CLOSE = f"""
WITH fresh AS MATERIALIZED ({_CURRENT_CLOSE_METRICS}), earlier AS (
    SELECT report, entity, metric, arg_max(amount, period_start) AS amount FROM ({CURRENT_ENTRIES})
    WHERE period_start < DATE '2024-02-01' AND amount NOT NULL AND report IN {tuple(_METRICS)}
    GROUP BY 1, 2, 3
)
SELECT report, entity, metric, DATE '2024-02-01' AS period_start, DATE '2024-03-10' AS run_date,
       coalesce(fresh.amount, earlier.amount) AS amount, fresh.amount IS NULL AS carried
FROM fresh FULL JOIN earlier USING (report, entity, metric)
"""

# Workbook cell for each metric, keyed by (report, entity).
_CELLS = {
    (
        "public",
        "all",
    ): """B licensed_users, C active_users, D used_storage_gb, E s3_usage_gb,
        F standard_gb, G archive_gb, H total, I s3, J dynamodb, K ec2, N eval_count,
        O paid_count""",
    ("gov", "all"): """25 dynamodb, 26 ec2, 27 rds, 28 s3, 32 total, 33 licensed_users,
        34 active_users, 35 s3_usage_gb, 36 used_storage_gb""",
    (
        "gov_chart",
        "all",
    ): """CW licensed_users, CX active_users, CY s3_usage_gb,
        CZ used_storage_gb, DC total, DD s3, DE dynamodb, DF ec2, DI eval_count, DJ paid_count""",
    ("account_cost", "P1"): "66 dynamodb, 67 ec2, 68 rds, 69 s3, 74 total",
    ("account_cost", "P2"): "83 dynamodb, 84 ec2, 85 rds, 86 s3, 91 total",
}
_LAYOUT = ", ".join(
    str((*block_key, *spec.split()))
    for block_key, specs in _CELLS.items()
    for spec in specs.split(",")
)

REPORT_CELLS = f"""
SELECT report, cell, metric AS field, NULL::TEXT AS label_text, amount
FROM ({_CURRENT_CLOSE_METRICS}) JOIN (VALUES {_LAYOUT}) AS layout(report, entity, cell, metric)
    USING (report, entity, metric)
UNION ALL VALUES
    ('public', 'A', 'period_label', '02/2024', NULL),
    ('gov', '23', 'period_end', '02/29/2024', NULL),
    ('gov_chart', 'A', 'period_end', '02/29/2024', NULL),
    ('gov_chart', 'CV', 'run_label', '03/10/2024', NULL),
    ('account_cost', '64', 'period_end', '02/29/2024', NULL),
    ('account_cost', '81', 'period_end', '02/29/2024', NULL)
"""


def build_workbook_sql(entries_sql: str) -> str:
    """Build the SQL for the workbook rows, keeping the latest write (highest ``turn``) per key."""
    return f"""
WITH written AS ({entries_sql}), figures AS MATERIALIZED (
    SELECT *, (dense_rank() OVER (PARTITION BY report ORDER BY period_start))::INT AS slot
    FROM written
    WHERE day(period_start) = 1 AND period_start BETWEEN DATE '2022-01-01' AND DATE '2024-02-01'
    QUALIFY turn = max(turn) OVER (PARTITION BY report, period_start, entity, metric)
)
SELECT report, period_start, entity, metric AS field, slot, cell, NULL::TEXT AS label_text, amount
FROM figures LEFT JOIN (VALUES {_LAYOUT}) AS layout(report, entity, cell, metric)
    USING (report, entity, metric)
UNION ALL
SELECT report, period_start, entity, field, slot, cell,
       CASE field WHEN 'period_label' THEN strftime(period_start, '%m/%Y')
                  WHEN 'period_end' THEN strftime(last_day(period_start), '%m/%d/%Y')
                  ELSE strftime(max(run_date), '%m/%d/%Y') END, NULL
FROM figures JOIN (VALUES
    ('public', 'all', 'period_label', 'A'), ('gov', 'all', 'period_end', '23'),
    ('gov_chart', 'all', 'period_end', 'A'), ('gov_chart', 'all', 'run_label', 'CV'),
    ('account_cost', 'P1', 'period_end', '64'), ('account_cost', 'P2', 'period_end', '81')
) AS dates(report, entity, field, cell) USING (report, entity) GROUP BY 1, 2, 3, 4, 5, 6
"""


LEDGER_WORKBOOK = build_workbook_sql(f"""
    SELECT report, period_start, entity, metric, run_date, amount, 1 AS turn
    FROM ({CURRENT_ENTRIES}) WHERE NOT ({_IS_FEBRUARY} AND report IN {tuple(_METRICS)})
    UNION ALL SELECT report, period_start, entity, metric, DATE '2024-03-10', amount, 2
    FROM ({MONTHLY_CLOSE_BACKFILL})
    UNION ALL SELECT report, period_start, entity, metric, run_date, amount, 3
    FROM ({MONTHLY_CLOSE})
""")

_MONTH_END_FILES = f"""
SELECT if(deployment = 'gov', 'gov', 'public') AS scope,
       date_trunc('month', snapshot_date)::DATE AS usage_month, file_name, {USAGE_TOTALS}
FROM ({REGULAR_ROWS}) GROUP BY deployment, snapshot_date, file_name
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY deployment, last_day(snapshot_date))
"""

UNIT_COST_TREND = f"""
WITH costs AS (
    SELECT {USAGE_MONTH} AS usage_month, unnest(['public', 'gov']) AS scope,
           unnest([{added("net_amortized_cost", bill.IS_PUBLIC)},
                   {added("net_amortized_cost", bill.IS_GOV)}]) AS cost
    FROM billing_line GROUP BY 1
)
SELECT scope, usage_month, cost, licensed_users, used_storage_gb,
       if(licensed_users > 0, cost / licensed_users, NULL) AS cost_per_user,
       if(used_storage_gb > 0, cost / used_storage_gb, NULL) AS cost_per_gb
FROM (SELECT scope, usage_month, cost, {SUMMED_TOTALS}
      FROM costs LEFT JOIN ({_MONTH_END_FILES}) USING (scope, usage_month) GROUP BY 1, 2, 3)
"""

STORAGE_RECONCILIATION = f"""
SELECT usage_month, standard_gb, archive_gb, count(file_name)::INT AS file_count,
       {added("s3_usage_gb")} AS reported_gb, standard_gb + archive_gb - reported_gb AS gap_gb,
       if(reported_gb > 0, (standard_gb + archive_gb) / reported_gb, NULL) AS billed_ratio
FROM (SELECT {USAGE_MONTH} AS usage_month, {_STORAGE_TOTALS} FROM billing_line GROUP BY 1)
LEFT JOIN (FROM ({_MONTH_END_FILES}) WHERE scope = 'public') USING (usage_month) GROUP BY 1, 2, 3
"""
