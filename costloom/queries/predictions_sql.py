"""DuckDB SQL for the storage growth forecast, the only prediction with a closed-form solution."""

from costloom.queries.common_sql import IS_PAYING
from costloom.queries.usage_sql import CUSTOMER_HISTORY

STORAGE_GROWTH_FORECAST = f"""
SELECT deployment, customerid, count(*) AS points, covar_pop(gb, day) / var_pop(day) AS gb_per_day,
       greatest(avg(gb) - gb_per_day * avg(day), 0) AS forecast_gb
FROM (SELECT *, used_storage_gb::DOUBLE AS gb, snapshot_date - DATE '2024-06-08' AS day
      FROM ({CUSTOMER_HISTORY}))
WHERE {IS_PAYING} AND gb > 0 GROUP BY 1, 2 HAVING points >= 4
"""
