"""Tests for batch job idempotency and failure recovery. All emails are synthetic."""

import random
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from costloom import cli
from costloom.operators import customers
from costloom.operators.workbook import sheet
from costloom.plans import (
    customer_history,
    loads,
    mail_ingest,
    monthly_close,
    reviews,
    workload_run,
)
from costloom.sources import validation
from costloom.sources.filesystem import Folder
from costloom.sources.schemas import SHARDED_TABLES
from costloom.sources.shards import Location
from costloom.sources.stored import load_table
from costloom.sources.tables import Tables
from costloom.sources.validation import InputError
from tests import builders
from tests.builders import (
    AS_OF,
    FEBRUARY,
    JANUARY,
    entry,
    line,
    make_usage_row,
    make_message,
    make_usage_attachment,
)
from tests.support import get_data_folder, collect_sorted_rows


class SimulatedJobFailure(Exception):
    pass


def fail_before_commit(monkeypatch, table_name, version):
    """Inject a failure after a table version's files are written but before its commit marker."""
    original_touch = Folder.touch

    def touch_or_fail(folder, name):
        if folder.path.endswith(table_name) and name.startswith(
            f"version={version:09d}"
        ):
            raise SimulatedJobFailure
        original_touch(folder, name)

    monkeypatch.setattr(Folder, "touch", touch_or_fail)


def build_month_close_inputs(spark, cost=7):
    return builders.make_tables(
        spark,
        mail_message=[
            make_message(
                "jan",
                "Main Weekly Report on 1 Feb 2024",
                "2024-02-01",
                make_usage_attachment(4),
            ),
            make_message(
                "feb",
                "Main Weekly Report on 1 Mar 2024",
                "2024-03-01",
                make_usage_attachment(5),
            ),
        ],
        billing_line=[line(cost, "2024-01-31"), line(cost)],
        ledger_entry=[
            entry("2023-12-01", 30, "budget"),
            entry(JANUARY, 40, "budget"),
            entry(JANUARY, None, "budget"),
            entry(JANUARY, 99, report="public", entity="all"),
            entry(FEBRUARY, 50, "budget"),
            entry(FEBRUARY, 60, "from an early run"),
            entry(FEBRUARY, 70, report=""),
        ],
    )


def test_monthly_close_carries_forward_overwrites_and_recovers_from_failure(
    spark, tmp_path, monkeypatch, caplog
):
    inputs = build_month_close_inputs(spark)
    output_dir = str(tmp_path)
    ledger = monthly_close.open_ledger(spark, output_dir)
    fail_before_commit(monkeypatch, "ledger", version=2)
    with pytest.raises(SimulatedJobFailure):
        monthly_close.close_month(spark, inputs, AS_OF, output_dir)
    assert collect_sorted_rows(ledger.read().drop("carried")) == collect_sorted_rows(
        inputs.ledger_entry
    )

    closed_month_df = monthly_close.close_month(spark, inputs, AS_OF, output_dir)
    rows = collect_sorted_rows(closed_month_df, "carried", "report", "metric", "amount")
    assert len(rows) == 42
    assert rows[-1] == (True, "account_cost", "budget", 30)
    public_metrics = {
        metric: amount for _, report, metric, amount in rows if report == "public"
    }
    assert (public_metrics["total"], public_metrics["licensed_users"]) == (7, 5)
    assert (public_metrics["used_storage_gb"], public_metrics["s3_usage_gb"]) == (2, 3)
    assert "no usage figures for gov" in caplog.text

    rows_before_rerun = collect_sorted_rows(ledger.read())
    assert len(rows_before_rerun) == 42 + 5
    monthly_close.close_month(spark, inputs, AS_OF, output_dir)
    assert collect_sorted_rows(ledger.read()) == rows_before_rerun


def test_resumed_backfill_preserves_completed_months(spark, tmp_path, monkeypatch):
    def backfill_and_get_public_totals(cost, **options):
        inputs = build_month_close_inputs(spark, cost)
        backfilled_df = monthly_close.backfill(
            spark, inputs, JANUARY, FEBRUARY, AS_OF, str(tmp_path), **options
        )
        assert backfilled_df.count() == 2 * 41
        totals_df = backfilled_df.where("report = 'public' AND metric = 'total'")
        return collect_sorted_rows(totals_df, "period_start", "amount")

    fail_before_commit(monkeypatch, "ledger", version=2)
    with pytest.raises(SimulatedJobFailure):
        backfill_and_get_public_totals(1, months_per_step=1)
    assert backfill_and_get_public_totals(2) == [(JANUARY, 1), (FEBRUARY, 2)]
    assert collect_sorted_rows(
        mail_ingest.missing_usage(spark, str(tmp_path)), "period_start", "family"
    ) == [
        (period, family) for period in (JANUARY, FEBRUARY) for family in ("ap1", "gov")
    ]
    assert backfill_and_get_public_totals(3, rebuild=True) == [
        (JANUARY, 3),
        (FEBRUARY, 3),
    ]


def test_account_costs_overwrite_only_their_report_and_period(spark, tmp_path):
    inputs = build_month_close_inputs(spark)
    for _ in range(2):
        ledger_df = monthly_close.record_account_costs(
            spark, inputs, AS_OF, str(tmp_path)
        )
    assert ledger_df.count() == 10
    february_df = ledger_df.where("period_start = '2024-02-01' AND amount > 0")
    assert collect_sorted_rows(february_df, "report", "metric", "amount") == [
        ("", "total", 70),
        ("account_cost", "s3", 7),
        ("account_cost", "total", 7),
    ]


def test_monthly_close_matches_on_new_and_backfilled_ledgers(spark, tmp_path):
    inputs = Tables.in_folder(spark, get_data_folder("sf0.01"))
    output_dir = f"{tmp_path}/used"
    expected = collect_sorted_rows(
        monthly_close.close_month(spark, inputs, AS_OF, f"{tmp_path}/new")
    )
    for _ in range(2):
        monthly_close.backfill(
            spark, inputs, date(2023, 9, 1), FEBRUARY, AS_OF, output_dir, rebuild=True
        )
        assert (
            collect_sorted_rows(
                monthly_close.close_month(spark, inputs, AS_OF, output_dir)
            )
            == expected
        )


def test_budget_entered_after_close_overrides_carried_forward_value(spark, tmp_path):
    def run_close(run_date, workbook_entries):
        inputs = builders.make_tables(
            spark, ledger_entry=workbook_entries, billing_line=[line(7)]
        )
        monthly_close.close_month(spark, inputs, run_date, str(tmp_path))

    workbook_entries = [entry(JANUARY, 40, "budget"), entry(FEBRUARY, 5, "other_cost")]
    run_close(AS_OF, workbook_entries)
    manual_total_entry = entry(FEBRUARY, 1, report="public", entity="all")
    run_close(
        date(2024, 4, 10),
        [*workbook_entries, entry(FEBRUARY, 99, "budget"), manual_total_entry],
    )
    ledger_df = (
        monthly_close.open_ledger(spark, str(tmp_path)).read().where("amount > 0")
    )
    assert collect_sorted_rows(
        ledger_df, "period_start", "metric", "amount", "carried"
    ) == [
        (JANUARY, "budget", 40, False),
        (FEBRUARY, "budget", 99, False),
        (FEBRUARY, "s3", 7, False),
        (FEBRUARY, "total", 7, False),
        (builders.MARCH, "budget", 99, True),
        (builders.MARCH, "other_cost", 5, True),
    ]


def test_selected_files_are_read_in_separate_partitions(spark, tmp_path):
    messages = [
        make_message(
            name,
            f"{name} Weekly Report on 1 Mar 2024",
            "2024-03-01",
            make_usage_attachment(1),
        )
        for name in ("Main", "AP1 Main", "GovCloud")
    ]
    inputs = builders.make_tables(spark, mail_message=messages)
    mail_ingest.ingest_usage_mail(spark, inputs, [builders.MARCH], str(tmp_path))
    files_df = mail_ingest.selected_files_table(spark, str(tmp_path)).read()
    assert files_df.selectExpr("spark_partition_id()").distinct().count() == 3


def test_landing_attachments_is_idempotent(spark, tmp_path):
    first_run = collect_sorted_rows(
        mail_ingest.land_attachments(
            spark, build_month_close_inputs(spark), str(tmp_path)
        )
    )
    second_run = collect_sorted_rows(
        mail_ingest.land_attachments(
            spark, build_month_close_inputs(spark), str(tmp_path)
        )
    )
    assert len(first_run) == 2 and second_run == first_run


def build_tenant_license_tables(spark, license_count):
    rows = [builders.make_license_row(1)] * license_count
    return builders.make_tables(spark, tenant=[builders.tenant(1)], tenant_license=rows)


def test_snapshot_overwrites_only_its_own_month(spark, tmp_path):
    template = sheet(spark, {"A1": "Title", "B4": "blank"})
    for run_date, license_count in [
        (date(2024, 2, 10), 1),
        (AS_OF, 2),
        (date(2024, 3, 1), 3),
    ]:
        inputs = build_tenant_license_tables(spark, license_count)
        workload_run.publish_snapshot(spark, inputs, run_date, template, str(tmp_path))
    snapshots_df = workload_run.snapshots_table(spark, str(tmp_path)).read()
    assert collect_sorted_rows(snapshots_df.where("cell IN ('A1', 'B4', 'F4')")) == [
        ("workloads-February-2024", "A1", "Title", False),
        ("workloads-February-2024", "B4", "1", True),
        ("workloads-February-2024", "F4", "0.0000", True),
        ("workloads-March-2024", "A1", "Title", False),
        ("workloads-March-2024", "B4", "3", True),
        ("workloads-March-2024", "F4", "0.0000", True),
    ]


@pytest.mark.parametrize(
    ("files", "short"), [(1, 0), (2, 0), (2, 1), (12, 3), (12, 11)]
)
def test_jobs_write_nothing_if_any_file_lacks_a_column(
    spark, tmp_path, monkeypatch, files, short
):
    monkeypatch.setattr(validation, "_FILES_CHECKED_AT_ONCE", 0 if files > 2 else 2)
    for name in SHARDED_TABLES:
        source_table = pq.read_table(f"{get_data_folder('sf0.001')}/{name}.parquet")
        (tmp_path / f"{name}.parquet").mkdir()
        for file_index in range(files if name == "device" else 1):
            part_table = (
                source_table.drop("fstotalu")
                if (name, file_index) == ("device", short)
                else source_table
            )
            pq.write_table(
                part_table, tmp_path / f"{name}.parquet" / f"part {file_index}.parquet"
            )
    inputs = Tables.in_folder(spark, str(tmp_path))
    output_dir = f"{tmp_path}/out"
    with pytest.raises(
        InputError, match=f"{short}.parquet, lacks the columns fstotalu"
    ):
        workload_run.run_workload_figures(spark, inputs, AS_OF, output_dir)
    shard_locations = {
        name: Location(options={"path": f"{tmp_path}/{name}.parquet"})
        for name in SHARDED_TABLES
    }
    with pytest.raises(InputError, match="fstotalu"):
        loads.combine_shards(spark, {"us0": shard_locations}, output_dir)
    assert (
        cli.main(
            ["query", "exchange_usage", "--input", str(tmp_path), "--save", output_dir]
        )
        == 1
    )
    assert not (tmp_path / "out").exists()


def test_reloading_file_replaces_its_rows(spark, tmp_path):
    initial_rows = [
        make_usage_row(1, "2024-01-01"),
        make_usage_row(2, "2024-01-08"),
        make_usage_row(3, "2024-01-08"),
    ]
    for rows in (
        initial_rows,
        [make_usage_row(2, "2024-01-08"), make_usage_row(9, "undated")],
    ):
        usage_df = builders.table(spark, "usage_snapshot", rows)
        history_df = customer_history.load_history(usage_df, str(tmp_path))
    assert collect_sorted_rows(history_df, "customerid") == [(1,), (2,)]
    irregular_files = collect_sorted_rows(
        load_table(spark, f"{tmp_path}/irregular_files")
    )
    assert irregular_files == [("us0_Complete_Report_undated.csv", 1)]


def test_state_intervals_are_independent_of_batch_order(spark, tmp_path):
    rng = random.Random(3)

    def make_weekly_snapshot(week):
        day = JANUARY + timedelta(weeks=week)
        customer_ids = rng.sample(range(12), 9)
        return [
            make_usage_row(n, day, rng.choice(["Active", "Active", None]))
            for n in customer_ids
        ]

    snapshots = [make_weekly_snapshot(week) for week in range(8)]
    snapshots.append(
        [make_usage_row(1, "", file_name="gov_Complete_Report_2024-01-03.csv")]
    )
    superseded_snapshot = make_weekly_snapshot(5)
    batches = [
        snapshots[0] + snapshots[2] + snapshots[4] + snapshots[8] + superseded_snapshot,
        snapshots[6] + snapshots[7],
        snapshots[1] + snapshots[3] + snapshots[5],
        snapshots[3],
    ]
    for rows in batches:
        usage_df = builders.table(spark, "usage_snapshot", rows)
        merged_df = customer_history.merge_state_history(usage_df, str(tmp_path))
    all_usage_df = builders.table(
        spark, "usage_snapshot", [row for rows in snapshots for row in rows]
    )
    full_rebuild_df = customers.build_state_intervals(
        customers.customer_history(all_usage_df)
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        full_rebuild_df.drop("snapshot_dates")
    )


def test_incremental_merge_does_not_rewrite_old_closed_intervals(spark, tmp_path):
    def merge_rows(*rows):
        usage_df = builders.table(spark, "usage_snapshot", rows)
        return customer_history.merge_state_history(usage_df, str(tmp_path))

    november_rows = make_usage_row(1, "2023-11-06", "Created"), make_usage_row(
        1, "2023-11-13"
    )
    merge_rows(*november_rows, make_usage_row(1, "2024-02-05", None))
    intervals_df = merge_rows(make_usage_row(1, "2024-02-05"))
    assert collect_sorted_rows(intervals_df, "customer_state", "snapshot_count") == [
        ("Active", 2),
        ("Created", 1),
    ]
    rewritten_partitions = {
        path.name for path in tmp_path.glob("customer_spells/version=000000002/*=*/*=*")
    }
    assert rewritten_partitions == {"end_month=2024-02-01", "end_month=9999-12-01"}


def test_referential_audit_stores_failing_rows(spark, tmp_path):
    inputs = builders.make_tables(
        spark, tenant_license=[builders.make_license_row(None, "ap1")] * 3
    )
    summary_df = reviews.audit_references(inputs, str(tmp_path))
    expected = [("license_repeated", 2), ("license_without_tenant", 3)]
    assert summary_df.count() == 10
    assert (
        collect_sorted_rows(summary_df.where("failing > 0"), "check_name", "failing")
        == expected
    )
    failures_df = load_table(spark, f"{tmp_path}/referential_failures")
    assert (
        collect_sorted_rows(
            failures_df.where("record LIKE '%Commercial%'"), "check_name", "failing"
        )
        == expected
    )
