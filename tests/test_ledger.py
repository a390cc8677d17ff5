from datetime import date
from decimal import Decimal

from costloom.operators import ledger
from costloom.operators.budgets import account_budgets, budget_status, daily_spend
from tests.builders import FEBRUARY, JANUARY, MARCH, entry, line, table
from tests.support import collect_sorted_rows

DECEMBER = date(2023, 12, 1)


def entries(spark, *rows):
    return table(spark, "ledger_entry", rows)


def test_forward_fill_fills_gaps_and_nulls_but_preserves_zero(spark):
    history_df = entries(
        spark,
        entry("2023-11-01", None),
        entry("2023-12-20", 5),
        entry(JANUARY, 6),
        entry(JANUARY, None),
        entry(FEBRUARY, 0),
        entry(MARCH, None, "never filled"),
    )
    assert collect_sorted_rows(
        ledger.forward_fill(history_df).drop(*ledger.SERIES_KEY)
    ) == [
        (DECEMBER, 5, DECEMBER, False),
        (JANUARY, 5, DECEMBER, True),
        (FEBRUARY, 0, FEBRUARY, False),
        (MARCH, 0, FEBRUARY, True),
    ]


def test_latest_period_is_selected_per_report(spark):
    history_df = entries(
        spark,
        entry(JANUARY, 1, report="gov"),
        entry(JANUARY, 2, "s3"),
        entry(FEBRUARY, None),
    )
    latest_rows = collect_sorted_rows(
        ledger.latest_period(history_df), "report", "period_start", "amount"
    )
    assert latest_rows == [("account_cost", FEBRUARY, None), ("gov", JANUARY, 1)]


def test_rerun_deduplication_uses_null_safe_amount_comparison(spark):
    reruns = {
        "same": [1, 1],
        "other": [1, 2],
        "withdrawn": [1, None],
        "empty": [None, None],
    }
    history_df = entries(
        spark,
        *(
            entry(JANUARY, amount, metric)
            for metric in reruns
            for amount in reruns[metric]
        )
    )
    deduplicated_df = ledger.deduplicate_reruns(history_df)
    assert collect_sorted_rows(deduplicated_df, "metric", "amount", "changed") == [
        ("empty", None, False),
        ("other", 2, True),
        ("same", 1, False),
        ("withdrawn", None, True),
    ]
    assert ledger.superseded_entries(history_df, deduplicated_df).count() == 4
    assert (
        collect_sorted_rows(ledger.deduplicate_reruns(deduplicated_df), "versions")
        == [(1,)] * 4
    )


def test_reconciliation_tolerates_up_to_one_percent_difference(spark):
    ledger_amounts = {"edge": 99, "beyond": "98.9999999999", "idle": 1, "blank": None}
    history_df = entries(
        spark,
        *(
            entry(FEBRUARY, amount, entity=name)
            for name, amount in ledger_amounts.items()
        )
    )
    accounts = ("edge", "beyond", "new")
    billing_df = table(
        spark, "billing_line", [line(100, linked_account=name) for name in accounts]
    )
    reconciled_df = ledger.reconcile_with_billing(history_df, billing_df, [FEBRUARY])
    assert collect_sorted_rows(reconciled_df, "account", "status", "difference") == [
        ("beyond", "differs", Decimal("1.0000000001")),
        ("edge", "match", 1),
        ("idle", "unbilled", None),
        ("new", "unrecorded", None),
    ]


def test_budget_applies_until_next_effective_date(spark):
    budgets_df = entries(
        spark,
        entry(JANUARY, 10, "budget"),
        entry("2024-02-05", 99, "budget"),
        entry(FEBRUARY, 1, "budget"),
        entry(FEBRUARY, None, "budget"),
    )
    cost_by_day = {
        "2023-12-01": 50,
        "2024-02-01": 10,
        "2024-02-09": 1,
        "2024-03-01": 50,
    }
    spend_df = daily_spend(
        table(
            spark,
            "billing_line",
            [line(cost, day) for day, cost in cost_by_day.items()],
        )
    )
    status_df = budget_status(spend_df, account_budgets(budgets_df))
    assert collect_sorted_rows(status_df, "usage_month", "budget", "crossed_on") == [
        (DECEMBER, None, None),
        (FEBRUARY, 10, date(2024, 2, 9)),
        (MARCH, 99, None),
    ]
