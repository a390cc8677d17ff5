"""Tests for appending a month to a workbook. The notes in the cells are synthetic test data."""

from itertools import product
from pathlib import Path
from string import ascii_uppercase

import pytest

from costloom import cli
from costloom.functions.cells import column_letters_sql, column_number_sql
from costloom.operators.relational import literal_rows
from costloom.operators.sheets import SHEET_CELLS, append_month
from costloom.operators.workbook import Block
from costloom.plans.sheets import append_to_workbook, read_sheets
from costloom.sources.schemas import to_ddl
from costloom.sources.validation import InputError
from tests import builders
from tests.support import get_data_folder, collect_sorted_rows

BLOCKS = {
    "public": Block("rows", "A", {"all": {"A": "period_label", "B": "total"}}),
    "gov": Block(
        "columns", "9", {"all": {"9": "period_end", "10": "total"}}, ("9", "12")
    ),
    "account_cost": Block("columns", "20", {"P1": {"20": "period_end"}}, ("20", "21")),
}


def build_cell_value_fields(value):
    return {"label_text" if isinstance(value, str) else "amount": value}


def workbook(spark, *cells):
    rows = [
        {"sheet": sheet, "cell": cell, **build_cell_value_fields(value)}
        for sheet, cell, value in cells
    ]
    return literal_rows(spark, rows, to_ddl(SHEET_CELLS))


def append_and_collect_cells(spark, cells, month, total):
    values = [
        {
            "report": report,
            "cell": position,
            **build_cell_value_fields(total if field == "total" else month),
        }
        for report, block in BLOCKS.items()
        for fields in block.cells.values()
        for position, field in fields.items()
    ]
    values = literal_rows(spark, values, f"report string, {to_ddl(SHEET_CELLS)}").drop(
        "sheet"
    )
    rows = collect_sorted_rows(append_month(workbook(spark, *cells), values, BLOCKS))
    return [
        (sheet, cell, text or amount, origin)
        for sheet, cell, text, amount, origin in rows
    ]


def test_column_letters_and_numbers_round_trip(spark):
    names = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product(ascii_uppercase, repeat=length)
    ]
    letters_expr = column_letters_sql("id")
    result_df = spark.range(1, len(names) + 2).selectExpr(
        "id", column_number_sql(letters_expr), letters_expr
    )
    assert collect_sorted_rows(result_df) == [
        (n, n, name) for n, name in enumerate([*names, "AAAA"], 1)
    ]


def test_append_copies_last_month_including_blanks_and_rerun_updates_in_place(spark):
    unchanged = [
        *(
            ("rows", "A2", "Dec"),
            ("rows", "A9", "Jan"),
            ("rows", "B9", 1),
            ("rows", "ZZ9", "mine"),
        ),
        *(("rows", "C11", "below"), ("columns", "Z9", "Jan"), ("columns", "Z12", 7)),
        *(
            ("columns", "Z100", "outside"),
            ("columns", "AA8", "above"),
            ("columns", "A21", "early"),
        ),
        ("other", "A10", "elsewhere"),
    ]
    cleared = [
        ("rows", "C10", "draft"),
        ("rows", "A12", None),
        ("columns", "AA11", "draft"),
    ]
    copied = [("rows", "ZZ10", "mine"), ("columns", "AA12", 7)]

    def build_written_cells(total):
        dates = [
            ("rows", "A10", "Feb"),
            ("columns", "AA9", "Feb"),
            ("columns", "A20", "Feb"),
        ]
        return [*dates, ("rows", "B10", total), ("columns", "AA10", total)]

    def tag_with_origin(**cells_by_origin):
        return sorted(
            (*cell, origin)
            for origin, cells in cells_by_origin.items()
            for cell in cells
        )

    first_result = append_and_collect_cells(spark, unchanged + cleared, "Feb", 5)
    assert first_result == tag_with_origin(
        kept=unchanged, copied=copied, written=build_written_cells(5)
    )
    unchanged_on_rerun = [*unchanged, *copied, ("rows", "A11", "Mar")]
    rerun_result = append_and_collect_cells(
        spark, unchanged_on_rerun + build_written_cells(5), "Feb", 6
    )
    assert rerun_result == tag_with_origin(
        kept=unchanged_on_rerun, written=build_written_cells(6)
    )


def test_append_month_command_uses_custom_layout(spark, tmp_path):
    layout_path = str(Path(__file__).parents[1] / "examples/layout.toml")
    existing_df = workbook(
        spark, ("Summary", "A1", "01/2024"), ("Summary", "D1", "checked")
    )
    existing_df.write.parquet(f"{tmp_path}/cells")
    args = [
        "--input",
        get_data_folder("sf0.001"),
        "--output",
        str(tmp_path),
        "--as-of",
        "2024-03-10",
    ]
    for source_args in (["--cells", f"{tmp_path}/cells"], []):
        assert (
            cli.main(["append-month", *args, "--layout", layout_path, *source_args])
            == 0
        )
    assert collect_sorted_rows(
        read_sheets(spark, str(tmp_path)), "sheet", "cell", "label_text"
    ) == [
        ("Accounts", "A2", "02/29/2024"),
        *(("Accounts", f"A{row}", None) for row in (3, 4, 6, 7)),
        *(("Summary", "A1", "01/2024"), ("Summary", "A2", "02/2024")),
        *(("Summary", "B2", None), ("Summary", "C2", None)),
        *(
            ("Summary", "D1", "checked"),
            ("Summary", "D2", "checked"),
            ("Summary", "E2", None),
        ),
    ]


@pytest.mark.parametrize("cell", ["A1", "a1", "A0", "1A", None])
def test_rejects_duplicate_cell_or_invalid_address(spark, tmp_path, cell):
    cells_df = workbook(spark, ("public", "A1", "x"), ("public", cell, 1))
    with pytest.raises(InputError, match="several values|not an address"):
        append_to_workbook(
            spark, builders.make_tables(spark), cells_df, builders.AS_OF, str(tmp_path)
        )
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize(
    "cells",
    [
        {"all": {"A": "total"}},
        {"all": {"A": "period_end", "2": "total"}},
        {"P1": {"A": "period_end"}, "P2": {"A": "period_end"}},
    ],
)
def test_rejects_inconsistent_layout(cells):
    with pytest.raises(ValueError):
        Block("sheet", "A", cells)
