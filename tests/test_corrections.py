"""Test applying workbook corrections to an existing ledger."""

import random
from datetime import date

import pytest

from costloom import cli
from costloom.operators.ledger import current_entries
from costloom.plans.corrections import correct_and_close
from costloom.plans.monthly_close import close_month, open_ledger
from costloom.sources.schemas import SCHEMAS
from costloom.sources.validation import InputError
from tests import builders
from tests.builders import AS_OF, FEBRUARY, JANUARY, entry, line
from tests.support import get_data_folder, collect_sorted_rows
from tests.test_jobs import SimulatedJobFailure, fail_before_commit

DECEMBER = date(2023, 12, 1)


def entries(spark, rows):
    return builders.table(spark, "ledger_entry", rows)


def test_import_applies_all_edit_types_and_rewrites_only_changed_partitions(
    spark, tmp_path
):
    ledger = open_ledger(spark, str(tmp_path))
    budget = entry(JANUARY, 1, "budget")
    other_cost = entry(JANUARY, 2, "other_cost")
    edge_cases = [entry(JANUARY, 3, report=""), entry(JANUARY, 4, report="a/b=c")]
    exports = [
        ([budget, other_cost, *edge_cases], 4),
        ([budget, other_cost, *edge_cases], 0),
        ([{**budget, "amount": 2}, {**other_cost, "amount": 1}, *edge_cases], 1),
        ([{**budget, "amount": None}, {**other_cost, "run_date": AS_OF}], 3),
        ([{**budget, "period_start": FEBRUARY}], 2),
        ([budget, other_cost, *edge_cases], 4),
    ]
    for rows, expected_rewrites in exports:
        partitions_before = set(tmp_path.glob("ledger/*/*=*/*=*"))
        export_df = entries(spark, [*rows, {**entry(DECEMBER, 9), "entry_id": 1}])
        ledger.import_history(export_df)
        assert collect_sorted_rows(
            ledger.read(), *SCHEMAS["ledger_entry"]
        ) == collect_sorted_rows(export_df)
        assert (
            len(set(tmp_path.glob("ledger/*/*=*/*=*")) - partitions_before)
            == expected_rewrites
        )


def test_incremental_ledger_matches_full_rebuild_after_random_edits(spark, tmp_path):
    rng = random.Random(0)
    choices = {
        "report": ["public", "account_cost", "other"],
        "period_start": [DECEMBER, JANUARY, FEBRUARY],
        "entity": ["all", "P1"],
        "metric": ["total", "budget", "Budget"],
        "amount": [None, *range(9)],
    }
    workbook = [
        {
            "entry_id": n,
            **{name: rng.choice(values) for name, values in choices.items()},
        }
        for n in range(120)
    ]
    edited = [
        {**row, (name := rng.choice(list(choices))): rng.choice(choices[name])}
        for row in rng.sample(workbook, 70)
    ]
    for output, rows in (("used", workbook), ("used", edited), ("new", edited)):
        inputs = builders.make_tables(spark, ledger_entry=rows, billing_line=[line(7)])
        close_month(spark, inputs, AS_OF, f"{tmp_path}/{output}")
    incremental, rebuilt = (
        open_ledger(spark, f"{tmp_path}/{name}") for name in ("used", "new")
    )
    assert collect_sorted_rows(incremental.read()) == collect_sorted_rows(
        rebuilt.read()
    )
    assert collect_sorted_rows(incremental.carry_sources()) == collect_sorted_rows(
        rebuilt.carry_sources()
    )


def test_failed_correction_completes_on_retry_and_reports_all_changes(
    spark, tmp_path, monkeypatch
):
    workbook = [
        entry(DECEMBER, 30, "budget"),
        entry(DECEMBER, None, "note"),
        entry(JANUARY, 40, "budget"),
        entry(JANUARY, 5, "other_cost", report="gov", entity="all"),
    ]
    inputs = builders.make_tables(spark, ledger_entry=workbook)
    ledger = open_ledger(spark, str(tmp_path))
    close_month(spark, inputs, AS_OF, str(tmp_path))
    export_df = entries(spark, [*workbook[:2], {**workbook[2], "metric": "plan"}])

    def run_correction():
        return correct_and_close(
            spark, inputs, ledger, export_df, AS_OF, f"{tmp_path}/elsewhere"
        )

    fail_before_commit(monkeypatch, "ledger", version=4)
    with pytest.raises(SimulatedJobFailure):
        run_correction()
    changes_df = run_correction()
    columns = ("period_start", "metric", "old_amount", "new_amount", "change_kind")
    assert collect_sorted_rows(
        changes_df.where("change_kind != 'same' OR metric = 'note'"), *columns
    ) == [
        (DECEMBER, "note", None, None, "same"),
        (JANUARY, "budget", 40, None, "removed"),
        (JANUARY, "other_cost", 5, None, "removed"),
        (JANUARY, "plan", None, 40, "added"),
        (FEBRUARY, "budget", 40, 30, "changed"),
        (FEBRUARY, "other_cost", 5, None, "removed"),
        (FEBRUARY, "plan", None, 40, "added"),
    ]
    expected_counts = [("same", current_entries(ledger.read()).count())]
    assert (
        collect_sorted_rows(run_correction().groupBy("change_kind").count())
        == expected_counts
    )
    assert len(list(tmp_path.glob("elsewhere/corrections/run=*"))) == 2


def test_correction_writes_nothing_for_invalid_export_or_missing_ledger(
    spark, tmp_path
):
    assert (
        cli.main(
            [
                "correct",
                "--input",
                get_data_folder("sf0.001"),
                "--output",
                str(tmp_path),
            ]
        )
        == 1
    )
    ledger = open_ledger(spark, str(tmp_path))
    valid_row = entry(JANUARY, 1)
    ledger.import_history(entries(spark, [valid_row]))
    for rows, expected_error in [
        ([valid_row, valid_row], "used twice"),
        ([{**valid_row, "metric": None}], "lacks"),
    ]:
        with pytest.raises(InputError, match=expected_error):
            export_df = entries(spark, rows)
            correct_and_close(
                spark,
                builders.make_tables(spark),
                ledger,
                export_df,
                AS_OF,
                str(tmp_path),
            )
    assert [path.name for path in tmp_path.glob("*/*")] == ["version=000000001"]
