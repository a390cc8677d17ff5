"""Test analytical queries against hand-computed results. All emails are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from costloom import catalog
from costloom.operators.load_totals import billing_control_totals, shard_control_totals
from costloom.queries import billing, ledger, monthly, tenants, usage
from costloom.sources.tables import Tables
from tests import builders
from tests.builders import (
    FEBRUARY,
    GIB,
    JANUARY,
    MARCH,
    NOW,
    device,
    entry,
    make_license_row,
    line,
    make_usage_row,
    make_message,
    resource,
    tenant,
    make_usage_attachment,
    user,
)
from tests.support import collect_sorted_rows

S3 = catalog.S3
STANDARD_STORAGE_FIELDS = {
    "tags": {"service": "storage"},
    "usage_type_group": "S3: Storage - Standard",
}
ARCHIVE_STORAGE_FIELDS = {
    "operation_name": "GlacierInstantRetrievalStorage",
    "usage_type": "TimedStorage-GIR-ByteHrs",
}


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs a query on in-memory rows, passed by table name."""

    def run_query(query, **rows):
        monkeypatch.setattr(
            Tables, "in_folder", lambda *_: builders.make_tables(spark, **rows)
        )
        return query(spark, str(tmp_path))

    return run_query


def test_each_dimension_sums_to_monthly_total(run):
    rows = [
        line(2, usage_quantity=1, tags={"service": "x"}),
        line(-5, record_type="Credit", region_code=None),
        line(None, region_code="", usage_quantity=3),
    ]
    actual = collect_sorted_rows(
        run(billing.billing_by_month, billing_line=rows).drop("usage_month")
    )
    assert actual == [
        ("linked_account", "A", 4, -3),
        ("operation_name", "", 4, -3),
        ("record_type", "Credit", 0, -5),
        ("record_type", "Usage", 4, 2),
        ("region_code", "", 3, -5),
        ("region_code", "us-east-1", 1, 2),
        ("service", S3, 4, -3),
        ("service_tag", "", 3, -5),
        ("service_tag", "x", 1, 2),
        ("usage_type", "", 4, -3),
        ("usage_type_group", "", 4, -3),
    ]


def test_rollup_distinguishes_null_region_from_subtotal(run):
    rows = [
        line(1),
        line(1),
        line(None, region_code=None),
        line(-9, record_type="Refund"),
    ]
    assert collect_sorted_rows(
        run(billing.cost_rollup, billing_line=rows).drop("usage_month")
    ) == [
        (0, "*", "*", "*", 3, 2),
        (1, "A", "*", "*", 3, 2),
        (2, "A", S3, "*", 3, 2),
        (3, "A", S3, "", 1, 0),
        (3, "A", S3, "us-east-1", 2, 2),
    ]


def test_empty_and_wrong_case_tags_count_as_untagged(run):
    invalid_tags = [None, {"service": ""}, {"Service": "x"}]
    rows = [line(1, tags=tags, resource_id=tags and "r") for tags in invalid_tags]
    rows += [
        line(9, tags={"service": "x"}),
        line(7, record_type="Tax"),
        line(0, "2024-01-01"),
    ]
    assert collect_sorted_rows(run(billing.tag_coverage, billing_line=rows)) == [
        (JANUARY, "A", 0, 0, None, 0),
        (FEBRUARY, "A", 12, 3, 0.25, 1),
    ]


def test_rate_volume_split_decomposes_cost_change(run):
    def make_lines(usage_type, previous, current, **columns):
        months = (("2024-01-05", previous), ("2024-02-05", current))
        return [
            line(
                measures[0],
                day,
                usage_type=usage_type,
                usage_quantity=measures[1],
                **columns
            )
            for day, measures in months
            if measures
        ]

    large_value = 10**17
    rows = (
        make_lines(None, (10, 3), (20, 4))
        + make_lines("new", None, (5, 1))
        + make_lines("old", (7, 1), (1, 0))
    )
    rows += make_lines("tax", (1, 9), (3, 9), record_type="Tax") + [
        line(99, "2024-05-01")
    ]
    rows += make_lines("half", ("0.0001", 2), (0, 1), linked_account="B")
    rows += make_lines(
        "huge",
        (large_value + 1, 3 * large_value),
        (0, 5 * large_value),
        linked_account="C",
    )
    volume_effect = Decimal("66666666666666667.3333")
    assert collect_sorted_rows(
        run(billing.cost_rate_volume_split, billing_line=rows).drop("service")
    ) == [
        (FEBRUARY, "A", 18, 29, Decimal("3.3333"), Decimal("6.6667"), 5, -6, 2),
        (FEBRUARY, "B", Decimal("0.0001"), 0, Decimal("-0.0001"), 0, 0, 0, 0),
        (
            FEBRUARY,
            "C",
            large_value + 1,
            0,
            volume_effect,
            -large_value - 1 - volume_effect,
            0,
            0,
            0,
        ),
    ]


def test_metering_applies_each_snapshot_until_the_next(run):
    rows = [
        make_usage_row(1, "2024-01-29", licensed_users="2"),
        make_usage_row(2, "2024-01-29", kind="Eval", licensed_users="1"),
        make_usage_row(3, "2024-02-05", "Expired"),
        make_usage_row(1, "2024-02-28", licensed_users="-0.5"),
        make_usage_row(1, "2024-03-10", licensed_users="99"),
    ]
    metered_df = run(usage.customer_usage_metering, usage_snapshot=rows)
    assert collect_sorted_rows(
        metered_df, "customerid", "usage_month", "live_days", "seat_days"
    ) == [
        (1, JANUARY, 3, 6),
        (1, FEBRUARY, 6, 7),
        (1, MARCH, 9, -4.5),
        (2, JANUARY, 3, 3),
        (2, FEBRUARY, 4, 4),
    ]


def test_ledger_pivot_shows_latest_amounts_without_forward_fill(run):
    rows = [entry(JANUARY, 1), entry(JANUARY, 2), entry("2023-02-01", 3, "too early")]
    rows += [entry(FEBRUARY, 4, "budget"), entry(FEBRUARY, None, "budget")]
    pivoted_df = run(ledger.ledger_pivot, ledger_entry=rows)
    assert collect_sorted_rows(
        pivoted_df, "metric", "m2023_03", "m2024_01", "m2024_02"
    ) == [
        ("budget", None, None, None),
        ("total", None, 2, None),
    ]


def test_seat_utilization_deduplicates_license_rows(run):
    seats = [
        {"id": n, "shard": "us0", "customerid": 1, "m365_license_state": 1}
        for n in range(6)
    ]
    utilization_df = run(
        tenants.seat_utilization,
        tenant_license=[make_license_row(1, total_m365_users=n) for n in (1, 1, 3)]
        + [make_license_row(None)],
        seat_consumption=[*seats, {**seats[0], "shard": "ap1"}],
        tenant_user=[user(1, 1), user(2, 1, disabled=1), user(3, 1)],
        device=[
            device(1, 1, "ios"),
            device(1, 1, "win32"),
            device(2, 1, "ios"),
            device(3, 1),
        ],
    )
    assert collect_sorted_rows(utilization_df) == [
        ("us0", 1, "endpoint", 10, 1, 0, 0.1),
        ("us0", 1, "m365", 4, 6, 2, 1.5),
    ]


def test_top_tenants_breaks_ties_by_shard_and_id(run):
    sites = [resource("site", n, fstotalu=4) for n in range(24)]
    sites += [
        resource("site", 30, shard="ap1", fstotalu=4),
        resource("site", 31, fstotalu=0),
    ]
    tenant_rows = [{**tenant(0), "tenant_name": "First"}]
    top_tenants = collect_sorted_rows(
        run(tenants.top_tenants_by_storage, app_resource=sites, tenant=tenant_rows)
    )
    assert top_tenants[0] == ("sharepoint", 1, "ap1", 30, None, 4, 0.04, 0.04)
    assert top_tenants[1] == ("sharepoint", 2, "us0", 0, "First", 4, 0.04, 0.08)
    assert top_tenants[-1] == (
        "sharepoint",
        20,
        "us0",
        18,
        None,
        4,
        0.04,
        pytest.approx(0.8),
    )


def test_cost_is_allocated_to_workloads_by_storage(run):
    inputs = {
        "billing_line": [line(80)],
        "tenant": [tenant(1)],
        "tenant_license": [make_license_row(1)],
    }
    resources = [
        resource("site", 1, fstotalu=3 * GIB),
        resource("public_folder", 1, configured=0),
    ]
    costs_df = run(tenants.workload_unit_cost, **inputs, app_resource=resources)
    assert collect_sorted_rows(
        costs_df.where("workload IN ('gmail', 'public_folders', 'sharepoint')")
    ) == [
        ("gmail", 0, 0, 0, 0, None, None),
        ("public_folders", 1, 10, 0, 20, 2, None),
        ("sharepoint", 3, 10, 1, 60, 6, 60),
    ]
    assert (
        collect_sorted_rows(run(tenants.workload_unit_cost, **inputs), "cost")
        == [(None,)] * 10
    )


def test_unit_costs_and_storage_reconciliation_use_latest_snapshot_per_month(run):
    metrics = {"licensed_users": "4", "used_storage_gb": "0", "s3_usage_gb": "8"}
    inputs = {
        "billing_line": [
            line(6, "2024-01-09", usage_quantity=5, **STANDARD_STORAGE_FIELDS),
            line(10, usage_quantity=7, **STANDARD_STORAGE_FIELDS),
            line(2, usage_quantity=3, **ARCHIVE_STORAGE_FIELDS),
        ],
        "usage_snapshot": [
            make_usage_row(1, "2024-02-01", licensed_users="99", s3_usage_gb="99"),
            make_usage_row(1, "2024-02-22", **metrics),
            make_usage_row(1, "2024-02-30", licensed_users="99"),
        ],
    }
    assert collect_sorted_rows(run(monthly.unit_cost_trend, **inputs)) == [
        ("gov", JANUARY, 0, 0, 0, None, None),
        ("gov", FEBRUARY, 0, 0, 0, None, None),
        ("public", JANUARY, 6, 0, 0, None, None),
        ("public", FEBRUARY, 12, 4, 0, 3, None),
    ]
    assert collect_sorted_rows(run(monthly.storage_reconciliation, **inputs)) == [
        (JANUARY, 5, 0, 0, 0, 5, None),
        (FEBRUARY, 7, 3, 1, 8, 2, 1.25),
    ]


def test_latest_snapshot_is_reconciled_with_licenses(run):
    day = date(2024, 3, 4)
    latest_rows = [
        make_usage_row(1, day),
        make_usage_row(2, day),
        make_usage_row(3, day),
        make_usage_row(3, day, "Expired"),
    ]
    expired = make_license_row(2, m365_license_expiry=NOW, timelimit=NOW)
    mismatches_df = run(
        tenants.usage_license_reconciliation,
        usage_snapshot=[*latest_rows, make_usage_row(4, "2024-02-26")],
        tenant_license=[
            make_license_row(1),
            expired,
            make_license_row(3),
            make_license_row(4),
            make_license_row(4),
        ],
    )
    assert collect_sorted_rows(mismatches_df) == [
        ("us0", 2, "paying_unlicensed", True, "Active", "Paid"),
        ("us0", 3, "licensed_not_paying", True, "Expired", "Paid"),
        ("us0", 4, "licensed_not_paying", False, None, None),
    ]


def test_metrics_map_to_workbook_cells(run):
    messages = [
        make_message(
            "m",
            "Main Weekly Report on 1 Mar 2024",
            "2024-03-01",
            make_usage_attachment(5),
        ),
        make_message(
            "g",
            "GovCloud Weekly Report on 1 Mar 2024",
            "2024-03-01",
            make_usage_attachment(6),
        ),
    ]
    lines = [
        line(7, usage_quantity=8, **STANDARD_STORAGE_FIELDS),
        line(9, linked_account="G", region_code="us-gov-west-1"),
        line(11, linked_account="P2"),
    ]
    cells = collect_sorted_rows(
        run(monthly.report_cells, mail_message=messages, billing_line=lines)
    )
    populated_cells = {}
    for report, cell, _, label, amount in cells:
        if label or amount:
            populated_cells.setdefault(report, {})[cell] = label or amount
    month_end = "02/29/2024"
    assert len(cells) == 47
    assert populated_cells == {
        "public": {
            "A": "02/2024",
            "B": 5,
            "C": 1,
            "D": 2,
            "E": 3,
            "F": 8,
            "H": 7,
            "I": 7,
            "O": 1,
        },
        "gov": {"23": month_end, "28": 9, "32": 9, "33": 6, "34": 1, "35": 3, "36": 2},
        "gov_chart": {
            "A": month_end,
            "CV": "03/10/2024",
            "CW": 6,
            "CX": 1,
            "CY": 3,
            "CZ": 2,
        }
        | {"DC": 9, "DD": 9, "DJ": 1},
        "account_cost": {"64": month_end, "81": month_end, "86": 11, "91": 11},
    }


def test_control_totals_count_every_row(spark):
    lines = [line(2, tags={"service": "x"}, usage_quantity=1)] * 2
    lines += [
        line(None, tags={"service": ""}),
        line(-1, "2024-01-31", record_type="Credit"),
    ]
    assert collect_sorted_rows(
        billing_control_totals(builders.table(spark, "billing_line", lines))
    ) == [
        (JANUARY, "A", 1, 0, 0, 0, -1),
        (FEBRUARY, "A", 3, 1, 2, 2, 4),
    ]
    rows = {
        "tenant": [tenant(1), tenant(1, "ap1")],
        "tenant_license": [
            make_license_row(1),
            make_license_row(1),
            make_license_row(None),
        ],
    }
    tables = {name: builders.table(spark, name, rows[name]) for name in rows}
    assert collect_sorted_rows(shard_control_totals(tables)) == [
        ("tenant", "ap1", 1, 1),
        ("tenant", "us0", 1, 1),
        ("tenant_license", "us0", 3, 1),
    ]
