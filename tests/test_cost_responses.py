import json
from decimal import Decimal

from pyspark.sql.functions import col, concat, lit, repeat

from costloom import catalog
from costloom.operators import cost_responses
from tests.builders import FEBRUARY, make_response_body, make_response, table
from tests.support import collect_sorted_rows


def responses(spark, *bodies):
    return table(
        spark,
        "cost_response",
        [make_response(n, body) for n, body in enumerate(bodies)],
    )


def test_body_must_be_a_single_valid_json_object(spark):
    valid = make_response_body((catalog.S3, "1"))
    # Intentionally malformed response bodies.
    malformed = [
        None,
        "",
        valid[:-1],
        valid + " x",
        valid + valid,
        f"{valid},{valid}",
        f"{valid}] {{}}",
    ]
    malformed += [
        f"[{valid}]",
        valid.replace('"', "'"),
        "null",
        "7",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    responses_df = responses(spark, f" \n{valid}\n", '{"Error": {}}', *malformed)
    statuses = collect_sorted_rows(
        cost_responses.response_buckets(responses_df), "response_id", "status", "total"
    )
    unreadable_ids = range(2, 2 + len(malformed))
    assert statuses == [
        (0, "ok", 1),
        (1, "empty", 0),
        *((n, "unreadable", 0) for n in unreadable_ids),
    ]
    unreadable_rows = collect_sorted_rows(
        cost_responses.unreadable_responses(responses_df), "response_id"
    )
    assert unreadable_rows == [(n,) for n in unreadable_ids]


def test_duplicate_keys_and_deep_nesting_are_readable(spark):
    valid = make_response_body((catalog.S3, "5"))
    meta_values = ['{"a": 1, "a": 2}', "[" * 1500 + "]" * 1500, "9" * 2000]
    bodies = [f'{{"Meta": {value}, {valid[1:]}' for value in meta_values]
    bodies.append(
        valid.replace('"Groups": [', '"Groups": [7, "x", [], {"Metrics": 1}, ')
    )
    buckets_df = cost_responses.response_buckets(responses(spark, *bodies))
    assert collect_sorted_rows(buckets_df, "status", "total") == [("ok", 5)] * 4


def test_results_of_wrong_type_are_treated_as_empty(spark):
    bodies = [
        f'{{"ResultsByTime": {value}}}'
        for value in ("7", '"x"', '{"a": [1]}', "[7, []]")
    ]
    buckets_df = cost_responses.response_buckets(responses(spark, *bodies))
    assert collect_sorted_rows(buckets_df, "status") == [("empty",)] * 4


def test_body_over_128_mib_is_readable(spark):
    padding = repeat(lit('"' + "x" * 997 + '",'), (col("id") + 140_000).cast("int"))
    body = concat(
        lit('{"Meta": ['),
        padding,
        lit("0], " + make_response_body((catalog.S3, "5"))[1:]),
    )
    responses_df = spark.range(1).select(
        col("id").alias("response_id"), body.alias("body")
    )
    assert collect_sorted_rows(
        cost_responses.response_buckets(responses_df), "status", "total"
    ) == [("ok", 5)]


def test_flatten_tolerates_malformed_elements_and_preserves_positions(spark):
    groups = [
        {"Keys": [], "Metrics": {"NetAmortizedCost": {"Amount": "1.5E-10"}}},
        None,
        {"Keys": ['é"', "second"], "Metrics": {"netamortizedcost": {"Amount": "3"}}},
        {"Keys": "no list", "Metrics": {"NetAmortizedCost": {"Amount": "1e18"}}},
    ]
    periods = [
        {"Groups": None},
        {"TimePeriod": {"Start": "2024-02-30"}, "Groups": groups},
    ]
    responses_df = responses(spark, json.dumps({"ResultsByTime": periods}))
    assert collect_sorted_rows(cost_responses.flatten_responses(responses_df)) == [
        (0, 1, 0, None, None, Decimal("0.0000000002"), 0),
        (0, 1, 1, None, None, 0, 0),
        (0, 1, 2, None, 'é"', 0, 0),
        (0, 1, 3, None, None, 0, 0),
    ]


def test_groups_without_keys_count_toward_both_totals(spark):
    responses_df = responses(
        spark, make_response_body((None, "1"), (catalog.ENTERPRISE_SUPPORT, "2"))
    )
    buckets_df = cost_responses.response_buckets(responses_df)
    assert collect_sorted_rows(buckets_df, "total", "total_without_support", "s3") == [
        (3, 1, 0)
    ]


def test_bucket_totals_are_exact_and_avoid_shuffle(spark):
    max_amount = "999999999999999999.9999999999"
    responses_df = responses(
        spark,
        make_response_body(
            (catalog.S3, max_amount), (catalog.S3, max_amount), ("x", "1e-10")
        ),
    )
    buckets_df = cost_responses.response_buckets(responses_df)
    assert collect_sorted_rows(buckets_df, "total", "s3") == [
        (
            Decimal("1999999999999999999.9999999999"),
            Decimal("1999999999999999999.9999999998"),
        )
    ]
    assert "Exchange" not in buckets_df._jdf.queryExecution().executedPlan().toString()


def test_last_group_value_is_returned_even_when_zero(spark):
    storage_body = make_response_body(
        ("service$z", "5"), ("service$a", "0"), metric="UsageQuantity"
    )
    responses_df = responses(spark, storage_body, make_response_body((catalog.S3, "1")))
    assert collect_sorted_rows(cost_responses.last_group_value(responses_df)) == [
        (0, "service$a", 0, 5, 5)
    ]


def test_latest_costs_ignore_empty_and_storage_responses(spark):
    responses_df = responses(
        spark,
        make_response_body(("x", "1")),
        make_response_body(("x", "2")),
        make_response_body(),
        make_response_body(("service$", "9")),
    )
    latest_df = cost_responses.latest_response_costs(responses_df)
    assert collect_sorted_rows(latest_df, "period_start", "response_id", "total") == [
        (FEBRUARY, 1, 2)
    ]
