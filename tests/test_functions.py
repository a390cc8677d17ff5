import random
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from costloom.functions import dates
from costloom.functions.labels import map_labels
from costloom.functions.numbers import (
    MEASURE_TYPE,
    sum_bytes,
    bytes_to_gib,
    parse_decimal,
)
from costloom.operators.relational import literal_rows
from tests.support import collect_sorted_rows


def evaluate_expression(spark, values, data_type, expression):
    df = literal_rows(spark, [{"x": value} for value in values], f"x {data_type}")
    return dict(collect_sorted_rows(df.select("x", expression)))


def test_parse_decimal_is_exact_and_returns_null_for_invalid_input(spark):
    valid = {
        " 42 ": "42",
        "1e3": "1000",
        "+.5E1": "5",
        "5.": "5",
        "-0.0000005": "-0.000001",
        "0.00000049999999999999999999999999999999999999": "0",
        "9999999999999999999999": "9999999999999999999999",
        "0e100": "0",
        "1e-999999999": "0",
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "inf",
        "1,234",
        "12d",
        "\t1",
        "1\n",
        "٤٢",
        "1e22",
        "1e99999",
    ]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert (
        evaluate_expression(spark, expected, "string", parse_decimal("x", MEASURE_TYPE))
        == expected
    )


def test_bytes_to_gib_rounds_half_up_without_double_rounding(spark):
    rng = random.Random(1)
    sizes = [0, 53_687, 53_688, 2**25, 2**25 - 1, -(2**25), 2**30 - 1, 10**28 + 53_687]
    sizes += [rng.randrange(10**digits) for digits in range(1, 28) for _ in range(20)]
    with localcontext(prec=80):
        expected = {
            size: (Decimal(size) / 2**30).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            for size in sizes
        }
    assert (
        evaluate_expression(spark, sizes, "decimal(38,0)", bytes_to_gib("x"))
        == expected
    )


def test_sum_bytes_avoids_64_bit_overflow(spark):
    sizes_df = literal_rows(spark, [{"x": 2**63 - 1}] * 3 + [{}], "x bigint")
    assert collect_sorted_rows(sizes_df.agg(sum_bytes("x"))) == [(3 * (2**63 - 1),)]


def test_map_labels_handles_special_characters_in_keys_and_labels(spark):
    texts = [
        "it's",
        "back\\",
        "\\u0041",
        "${env:HOME}",
        "') OR true --",
        "50%\\_",
        "é\n",
    ]
    actual = evaluate_expression(
        spark, [*texts, "other"], "string", map_labels("x", {t: t for t in texts})
    )
    assert actual == {text: text for text in texts} | {"other": None}


def test_utc_date_ignores_session_timezone(spark, configure):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    expected = {
        -1: date(1969, 12, 31),
        1_709_251_199_999: date(2024, 2, 29),
        1_709_251_200_000: date(2024, 3, 1),
    }
    assert (
        evaluate_expression(spark, expected, "bigint", dates.utc_date("x")) == expected
    )


def test_previous_month_crosses_year_boundary():
    assert dates.previous_month(date(2024, 1, 31)) == date(2023, 12, 1)


def test_month_start_converts_timezone_aware_datetime_to_utc():
    run_time = datetime(2024, 3, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    assert dates.month_start(run_time) == date(2024, 2, 1)


def test_month_range_is_inclusive_and_rejects_reversed_bounds():
    months = dates.month_range(date(2023, 12, 15), date(2024, 1, 2))
    assert months == [date(2023, 12, 1), date(2024, 1, 1)]
    with pytest.raises(ValueError):
        dates.month_range(date(2024, 2, 1), date(2024, 1, 1))
