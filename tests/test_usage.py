from datetime import date
from decimal import Decimal

from costloom.operators import customers, usage
from tests.builders import make_usage_row, table
from tests.support import collect_sorted_rows

WEEKS = [date(2024, 1, day) for day in (1, 8, 15, 22)]


def build_usage_snapshots(spark, *rows):
    return table(spark, "usage_snapshot", rows)


def history(spark, *rows):
    return customers.customer_history(build_usage_snapshots(spark, *rows))


def test_only_live_paid_rows_are_summed(spark):
    snapshots_df = build_usage_snapshots(
        spark,
        make_usage_row(1, WEEKS[0], licensed_users="100", used_storage_gb="512.25"),
        make_usage_row(
            1, WEEKS[0], "Expiring soon", licensed_users="Unlimited", active_users="5"
        ),
        make_usage_row(2, WEEKS[0], "Created", "Eval", licensed_users="25"),
        make_usage_row(3, WEEKS[0], "active", licensed_users="40"),
        make_usage_row(4, "2024-02-30", "Expired", licensed_users="40"),
    )
    assert collect_sorted_rows(usage.usage_by_file(snapshots_df).drop("file_name")) == [
        (None, 0, 0, 0, 0, 0, 0),
        (WEEKS[0], 1, 2, 100, 5, Decimal("512.25"), 0),
    ]


def test_file_can_match_both_scopes_and_total_rows_are_always_present(spark):
    snapshots_df = build_usage_snapshots(
        spark,
        make_usage_row(1, "", file_name="US0_gov.csv"),
        make_usage_row(1, "", file_name="eu"),
    )
    assert collect_sorted_rows(
        usage.usage_scope_totals(snapshots_df), "scope", "file_name", "paid_count"
    ) == [
        ("gov", "", 1),
        ("gov", "US0_gov.csv", 1),
        ("public", "", 1),
        ("public", "US0_gov.csv", 1),
    ]
    zero_totals_df = usage.usage_scope_totals(build_usage_snapshots(spark))
    assert collect_sorted_rows(zero_totals_df, "scope", "is_total", "paid_count") == [
        ("gov", True, 0),
        ("public", True, 0),
    ]


def test_flags_file_names_that_do_not_exactly_match_naming_convention(spark):
    invalid_names = [
        "US0_Complete_Report_2024-01-01.csv",
        "eu2_Complete_Report_2024-01-01.csv",
        "us0_Complete_Report_2024-01-01.csv\n",
        "us0_Complete_Report_2024-02-30.csv",
        "us0_Complete_Report_x_Complete_Report_2024-01-01.csv",
    ]
    rows = [
        make_usage_row(1, WEEKS[0]),
        *(make_usage_row(1, "", file_name=name) for name in invalid_names),
    ]
    assert collect_sorted_rows(
        usage.irregular_files(build_usage_snapshots(spark, *rows))
    ) == [(name, 1) for name in invalid_names]


def test_quality_audit_counts_cell_and_row_issues_by_type(spark):
    cells = {
        "licensed_users": " ",
        "active_users": "1,2",
        "used_storage_gb": "-0.0000004",
    }
    snapshots_df = build_usage_snapshots(
        spark,
        make_usage_row(1, WEEKS[0], s3_usage_gb="-1", **cells),
        make_usage_row(1, WEEKS[0], " ACTIVE", **cells),
        make_usage_row(None, WEEKS[0], None),
    )
    assert collect_sorted_rows(
        usage.usage_quality_audit(snapshots_df).drop("file_name")
    ) == [(3, 1, 1, 1, 1, 1, 1)]


def test_deduplication_keeps_last_record_even_with_nulls(spark):
    history_df = history(
        spark,
        make_usage_row(1, WEEKS[0], licensed_users="9"),
        make_usage_row(1, WEEKS[0], None),
    )
    assert collect_sorted_rows(
        history_df, "customer_state", "is_live", "licensed_users"
    ) == [(None, False, 0)]


def test_customer_missing_for_one_week_counts_as_lost_then_gained(spark):
    history_df = history(
        spark,
        *(
            make_usage_row(1, week, licensed_users="10")
            for week in (WEEKS[0], WEEKS[2])
        ),
        *(
            make_usage_row(2, week, licensed_users=str(n + 1))
            for n, week in enumerate(WEEKS[:3])
        ),
        make_usage_row(2, WEEKS[3], "Expired", licensed_users="3"),
    )
    assert collect_sorted_rows(
        customers.customer_movements(history_df).drop("deployment", "previous_date")
    ) == [
        (WEEKS[1], 0, 1, 1, 11, 0, 10, 1, 2),
        (WEEKS[2], 1, 0, 1, 2, 10, 0, 1, 13),
        (WEEKS[3], 0, 2, 0, 13, 0, 13, 0, 0),
    ]


def test_state_intervals_include_null_states_and_span_gaps(spark):
    states = {WEEKS[0]: None, WEEKS[2]: None, WEEKS[3]: "Active"}
    intervals_df = customers.build_state_intervals(
        history(spark, *(make_usage_row(1, *row) for row in states.items()))
    )
    assert collect_sorted_rows(
        intervals_df, "valid_from", "valid_to", "last_seen", "snapshot_count"
    ) == [
        (WEEKS[0], WEEKS[3], WEEKS[2], 2),
        (WEEKS[3], None, WEEKS[3], 1),
    ]


def test_time_to_conversion_uses_lower_median(spark):
    trials = [
        make_usage_row(customer_id, WEEKS[0], kind="Eval")
        for customer_id in (1, 2, 3, 4)
    ]
    history_df = history(
        spark,
        *trials,
        make_usage_row(1, WEEKS[1]),
        make_usage_row(2, WEEKS[3]),
        make_usage_row(5, WEEKS[0]),
    )
    cohorts_df = customers.eval_conversion_cohorts(history_df)
    assert collect_sorted_rows(cohorts_df) == [("us0", WEEKS[0], 4, 2, 0.5, 7)]
