from datetime import date
from decimal import Decimal

from costloom import catalog
from costloom.operators import billing, cost_analysis, cost_scopes
from costloom.settings import Settings
from tests.builders import FEBRUARY, line, table
from tests.support import collect_sorted_rows


def lines(spark, *rows):
    return table(spark, "billing_line", rows)


def test_billing_period_excludes_adjacent_months(spark):
    days = ["2024-01-31", "2024-02-01", "2024-02-29", "2024-03-01"]
    period_df = billing.billing_period(
        lines(spark, *(line(day=day) for day in days)), FEBRUARY
    )
    assert collect_sorted_rows(period_df, "usage_date") == [
        (date(2024, 2, 1),),
        (date(2024, 2, 29),),
    ]


def test_nulls_fail_include_filters_but_pass_exclude_filters(spark):
    billing_df = lines(
        spark,
        line(1, region_code=None, tags={"service": "storage"}),
        line(2, region_code="eu", tags={"service": "storage"}),
        line(3, tags={"service": "Storage"}),
        line(4, tags={"service": None}),
        line(5),
    )
    filters = billing.BillingFilter(
        exclude={"region_code": ["eu"]}, tags={"service": ["storage"]}
    )
    assert collect_sorted_rows(
        billing.billing_filter(billing_df, filters), "net_amortized_cost"
    ) == [(1,)]
    assert billing.billing_filter(billing_df, billing.BillingFilter()).count() == 5


def test_support_fee_and_region_filters_differ_by_scope(spark):
    gov_fields = {"linked_account": "G", "region_code": "us-gov-west-1"}
    billing_df = lines(
        spark,
        line(1, linked_account="G", region_code=None),
        line(10, service=catalog.ENTERPRISE_SUPPORT),
        line(100, record_type="Support_fee"),
        line(1000, service=catalog.ENTERPRISE_SUPPORT, **gov_fields),
        line(-7, record_type="Credit", **gov_fields),
        line(-3, record_type="Enterprise Discount Program Discount"),
        line(9, "2024-01-05", linked_account="idle"),
    )
    assert collect_sorted_rows(cost_scopes.public_cost(billing_df, FEBRUARY)) == [
        (-2, -2, 0, 0)
    ]
    assert collect_sorted_rows(cost_scopes.gov_cost(billing_df, FEBRUARY)) == [
        (1000, 0, 0, 0, 0)
    ]
    account_totals = collect_sorted_rows(
        cost_scopes.account_cost(billing_df, FEBRUARY), "account", "total"
    )
    assert account_totals == [("A", 110), ("G", 1001), ("idle", 0)]


def test_empty_month_returns_zeros(spark):
    assert collect_sorted_rows(cost_scopes.public_cost(lines(spark), FEBRUARY)) == [
        (0, 0, 0, 0)
    ]
    assert collect_sorted_rows(
        cost_scopes.standard_storage_usage(lines(spark), FEBRUARY)
    ) == [("storage", 0)]


def test_accounts_and_tag_keys_are_read_from_settings(spark):
    settings = Settings(storage_accounts=["mine"], service_tag="acme:part")
    storage_fields = {"usage_type_group": "S3: Storage - Standard", "usage_quantity": 4}
    billing_df = lines(
        spark,
        line(linked_account="mine", tags={"acme:part": "storage"}, **storage_fields),
        line(tags={"service": "storage"}, **storage_fields),
    )
    assert collect_sorted_rows(
        cost_scopes.standard_storage_usage(billing_df, FEBRUARY, settings)
    ) == [("storage", 4)]


def test_archive_lines_are_either_reported_or_listed_as_gaps(spark):
    archive_fields = {"operation_name": catalog.ARCHIVE_OPERATION, "usage_quantity": 1}
    usage_types = [*catalog.ARCHIVE_USAGE_TYPES, "MEC1-TimedStorage-GIR-ByteHrs", None]
    billing_df = lines(
        spark, *(line(usage_type=name, **archive_fields) for name in usage_types)
    )
    assert collect_sorted_rows(
        cost_scopes.archive_storage_usage(billing_df, FEBRUARY)
    ) == [("", 21)]
    gaps = collect_sorted_rows(
        cost_scopes.archive_usage_type_gaps(billing_df), "usage_type"
    )
    assert gaps == [("",), ("MEC1-TimedStorage-GIR-ByteHrs",)]


def test_cost_movers_include_discontinued_spend_but_skip_months_after_a_gap(spark):
    billing_df = lines(
        spark,
        line(5, "2023-11-03"),
        line("2.0000000001", "2024-01-03", linked_account="gone"),
        line(4, "2024-01-03"),
        line(4, "2024-02-03"),
    )
    movers = collect_sorted_rows(
        cost_analysis.cost_movers(billing_df), "usage_month", "direction", "delta"
    )
    assert movers == [(FEBRUARY, "down", Decimal("-2.0000000001"))]


def test_anomaly_detection_uses_full_decimal_precision(spark):
    def make_series(account, last_cost):
        history = [
            line(10, f"2024-02-0{day}", linked_account=account) for day in range(1, 8)
        ]
        return [*history, line(last_cost, "2024-02-29", linked_account=account)]

    billing_df = lines(
        spark, *make_series("over", "30.0000000001"), *make_series("level", 30)
    )
    anomalies_df = cost_analysis.daily_cost_anomalies(billing_df)
    assert collect_sorted_rows(
        anomalies_df, "linked_account", "baseline", "history_days"
    ) == [("over", 10, 7)]


def test_line_posted_at_close_cutoff_is_late(spark):
    billing_df = lines(
        spark,
        line(1, posted_at="2024-03-02T23:59:59.999Z"),
        line(2, posted_at="2024-03-03T00:00:00Z"),
    )
    restated_df = cost_analysis.late_billing_restatement(billing_df)
    assert collect_sorted_rows(
        restated_df, "closed_cost", "late_cost", "late_lines"
    ) == [(1, 2, 1)]


def test_heavy_hitter_share_threshold_is_inclusive(spark):
    costs = {"big": "29.941", "edge": "0.03", "small": "0.029"}
    billing_df = lines(
        spark, *(line(cost, resource_id=name) for name, cost in costs.items()), line(99)
    )
    heavy_hitters_df = cost_analysis.heavy_cost_resources(billing_df)
    assert collect_sorted_rows(heavy_hitters_df, "resource_id", "total_cost") == [
        ("big", 30),
        ("edge", 30),
    ]
