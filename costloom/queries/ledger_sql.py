"""DuckDB SQL for the expected results of the ledger queries."""

from costloom.queries.billing_sql import ACCOUNT_COST, IS_UNDISCOUNTED
from costloom.queries.common_sql import USAGE_MONTH, added

CURRENT_ENTRIES = """
SELECT * FROM ledger_entry
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY report, period_start, entity, metric)
"""

LEDGER_WRITE = f"""
SELECT report, period_start, run_date, entity, metric, amount FROM ledger_entry
WHERE NOT (report = 'account_cost' AND period_start = DATE '2024-02-01')
UNION ALL
SELECT 'account_cost', DATE '2024-02-01', DATE '2024-03-10', account,
       unnest(['total', 'dynamodb', 'ec2', 'rds', 's3']),
       unnest([total, dynamodb, ec2, rds, s3])::DECIMAL(28,10)
FROM ({ACCOUNT_COST})
"""

LEDGER_CARRY_FORWARD = """
WITH monthly AS (
    SELECT *, date_trunc('month', period_start)::DATE AS source_period,
           max(period_start) OVER (PARTITION BY report) AS report_end
    FROM ledger_entry
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY report, entity, metric, source_period)
), reach AS (
    SELECT report, entity, metric,
           unnest(generate_series(source_period, report_end, INTERVAL 1 MONTH))::DATE
               AS period_start,
           amount, source_period
    FROM monthly WHERE amount NOT NULL
)
SELECT *, source_period < period_start AS carried FROM reach
QUALIFY source_period = max(source_period) OVER (PARTITION BY report, entity, metric, period_start)
"""

LEDGER_LATEST = f"""
SELECT report, entity, metric, period_start, run_date, amount FROM ({CURRENT_ENTRIES})
QUALIFY period_start = max(period_start) OVER (PARTITION BY report)
"""

_MONTH_COLUMNS = ", ".join(
    f"max(amount) FILTER (WHERE period_start = make_date({y}, {m}, 1)) AS m{y}_{m:02d}"
    for y, m in [*((2023, month) for month in range(3, 13)), (2024, 1), (2024, 2)]
)

LEDGER_PIVOT = f"""
SELECT report, entity, metric, {_MONTH_COLUMNS} FROM ({CURRENT_ENTRIES})
WHERE period_start BETWEEN DATE '2023-03-01' AND DATE '2024-02-01' AND day(period_start) = 1
GROUP BY 1, 2, 3
"""

LEDGER_RERUN_CLEANUP = """
SELECT report, period_start, entity, metric, max(entry_id) AS entry_id,
       last(run_date ORDER BY entry_id) AS run_date, last(amount ORDER BY entry_id) AS amount,
       first(amount ORDER BY entry_id) AS first_amount, count(*) AS versions,
       count(DISTINCT coalesce(amount::TEXT, 'none')) > 1 AS changed
FROM ledger_entry GROUP BY 1, 2, 3, 4
"""

LEDGER_BILLING_RECONCILIATION = f"""
SELECT account, period_start, recorded, billed, billed - recorded AS difference,
       CASE WHEN recorded IS NULL THEN 'unrecorded' WHEN billed IS NULL THEN 'unbilled'
            WHEN abs(difference) * 100 <= abs(billed) THEN 'match' ELSE 'differs' END AS status
FROM (SELECT entity AS account, period_start, amount AS recorded FROM ({CURRENT_ENTRIES})
      WHERE report = 'account_cost' AND metric = 'total' AND amount NOT NULL)
FULL JOIN (SELECT linked_account AS account, {USAGE_MONTH} AS period_start,
                  {added("net_amortized_cost")} AS billed
           FROM billing_line WHERE {IS_UNDISCOUNTED} GROUP BY 1, 2) USING (account, period_start)
WHERE period_start BETWEEN DATE '2023-09-01' AND DATE '2024-02-01' AND day(period_start) = 1
"""
