"""Exact arithmetic on monetary amounts, usage measures and byte counts.

Arguments named ``value`` accept a column name or a SQL expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

AMOUNT_TYPE = "decimal(28,10)"
MEASURE_TYPE = "decimal(28,6)"
GIB_TYPE = "decimal(24,4)"
BYTES_PER_GIB = 2**30

_MANTISSA = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)"
_INTEGER = r"\A *+[+-]?+[0-9]++ *+\z"
_PLAIN_NUMBER = rf"\A *+{_MANTISSA} *+\z"
_SCIENTIFIC_NUMBER = rf"\A *+{_MANTISSA}[eE][+-]?+[0-9]++ *+\z"


def parse_decimal(value: str, data_type: str) -> Column:
    """Parse a string as a decimal, rounding half up. Return null on invalid input or overflow.

    Accepts ASCII digits with an optional sign, decimal point, exponent and surrounding spaces.
    Tiny values short-circuit to 0, since rescaling ``1e-999999999`` would stall the task.
    """
    return expr(parse_decimal_sql(value, data_type))


def parse_decimal_sql(value: str, data_type: str) -> str:
    """Return the SQL for ``parse_decimal``, for use inside a SQL lambda."""
    return f"""
        CASE WHEN {value} RLIKE r'{_PLAIN_NUMBER}' THEN try_cast({value} AS {data_type})
             WHEN {value} RLIKE r'{_SCIENTIFIC_NUMBER}' THEN try_cast(
                 if(abs(try_cast({value} AS double)) < 1e-40, '0', {value}) AS {data_type})
        END
    """


def parse_integer(value: str) -> Column:
    """Parse a string as a bigint. Return null on invalid input or overflow.

    Accepts ASCII digits with an optional sign and surrounding spaces.
    """
    return expr(f"if({value} RLIKE r'{_INTEGER}', try_cast({value} AS bigint), NULL)")


def parse_decimal_or_zero(value: str, data_type: str) -> Column:
    """Like ``parse_decimal``, but return 0 for blank or invalid input."""
    return coalesce(parse_decimal(value, data_type), lit(0))


def total(value: str | Column) -> Column:
    """Sum values, returning 0 instead of null for empty or all-null input."""
    if isinstance(value, Column):
        return coalesce(F.sum(value), lit(0))
    return expr(f"coalesce(sum({value}), 0)")


def totals(*columns: str) -> list[Column]:
    """Return the ``total`` of each column, aliased to the column name."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]


def sum_bytes(value: str) -> Column:
    """Return the ``total`` of 64-bit byte counts as a decimal to avoid overflow on large sums."""
    return expr(
        f"CAST(coalesce(sum(CAST({value} AS decimal(28,0))), 0) AS decimal(38,0))"
    )


def bytes_to_gib(value: str, data_type: str = GIB_TYPE) -> Column:
    """Convert bytes to GiB, rounding once (half up) to four decimal places.

    Plain decimal division would round twice, first to six places. Instead, the whole GiB part is
    divided exactly, and the remainder is a binary fraction that a double represents exactly.
    """
    remainder = f"(({value}) % {BYTES_PER_GIB})"
    return expr(f"""
        CAST((({value}) - {remainder}) / {BYTES_PER_GIB}
             + CAST(double({remainder}) / {BYTES_PER_GIB} AS decimal(5,4)) AS {data_type})
    """)


def prorate(amount: str, part: str, whole: str, scale: int) -> Column:
    """Compute ``amount * part / whole``, rounding once (half away from zero) to ``scale`` places.

    All three operands are ``AMOUNT_TYPE`` values. The product can need 56 digits but decimal
    precision is capped at 38, so this uses long division over nine-digit limbs.
    """

    def cast_integral(value: str) -> str:
        return f"CAST({value} AS decimal(38,0))"

    amount, part, whole = (
        cast_integral(f"CAST({x} AS {AMOUNT_TYPE}) * 1e10BD")
        for x in (amount, part, whole)
    )
    limbs = ", ".join(
        cast_integral(
            f"({amount} % 1e{power + 9}BD - {amount} % 1e{power}BD) / 1e{power}BD"
        )
        for power in (27, 18, 9, 0)
    )
    dividend = f"(done.rest * 1e9BD + limb * {part})"
    quotient = f"done.quotient * 1e9BD + {cast_integral(f'({dividend} - {dividend} % {whole}) / {whole}')}"
    return expr(f"""aggregate(
        array({limbs}),
        struct({cast_integral("0")} AS quotient, {cast_integral("0")} AS rest),
        (done, limb) -> struct({cast_integral(quotient)} AS quotient, {dividend} % {whole} AS rest),
        done -> CAST(round(done.quotient, {scale - 10}) / 1e10BD AS decimal(36,10)))""")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide as doubles, returning null unless the denominator is positive."""
    return expr(
        f"if({denominator} > 0, double({numerator}) / double({denominator}), NULL)"
    )
