"""DuckDB SQL fragments shared by the reference queries.

The reference queries hard-code constants for the sample run date and default settings, and use
the simplest possible logic, to avoid reproducing bugs in the library.
"""

NOW = 1710028800
USAGE_MONTH = "date_trunc('month', usage_date)::DATE"
IN_FEBRUARY = f"{USAGE_MONTH} = DATE '2024-02-01'"
IS_LIVE = "coalesce(customer_state IN ('Expiring soon', 'Active', 'Created'), false)"
IS_PAYING = f"({IS_LIVE} AND customer_type IS NOT DISTINCT FROM 'Paid')"
MEASURES = ("licensed_users", "active_users", "used_storage_gb", "s3_usage_gb")


def number(text_expr: str, scale: int) -> str:
    """Build SQL that parses a string as a decimal, returning null if it is invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"""CASE WHEN regexp_full_match(trim({text_expr}, ' '), '{pattern}')
                    THEN try_cast(trim({text_expr}, ' ') AS DECIMAL(28,{scale})) END"""


def added(value_expr: str, where: str = "true") -> str:
    """Build a filtered SQL sum that defaults to 0 when no rows match."""
    return f"coalesce(sum({value_expr}) FILTER (WHERE {where}), 0)"


def gib(bytes_expr: str) -> str:
    """Build SQL that converts non-negative bytes to GiB (four decimals) using integer math."""
    scaled_gib = (
        f"(coalesce({bytes_expr}, 0)::HUGEINT * 10000 + 536870912) // 1073741824"
    )
    return f"(({scaled_gib})::DECIMAL(33,0) * 0.0001)::DECIMAL(38,4)"


USAGE_TOTALS = ", ".join(
    [
        f"count(*) FILTER (WHERE {IS_LIVE} AND customer_type = 'Eval') AS eval_count",
        f"count(*) FILTER (WHERE {IS_PAYING}) AS paid_count",
        *(f"{added(number(name, 6), IS_PAYING)} AS {name}" for name in MEASURES),
    ]
)
SUMMED_TOTALS = ", ".join(
    [
        *(f"{added(name)}::BIGINT AS {name}" for name in ("eval_count", "paid_count")),
        *(f"{added(name)} AS {name}" for name in MEASURES),
    ]
)
