"""Job that appends a month to the manually maintained and annotated workbook."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costloom.functions.dates import previous_month
from costloom.operators.relational import literal_rows
from costloom.operators.sheets import SHEET_CELLS, append_month, find_invalid_cells
from costloom.operators.workbook import (
    Blocks,
    field_positions,
    monthly_blocks,
    report_cells,
)
from costloom.plans.monthly_close import fresh_fields
from costloom.settings import DEFAULTS, Settings
from costloom.sources.schemas import to_ddl
from costloom.sources.stored import has_finished_write, load_table, save_table
from costloom.sources.tables import Tables
from costloom.sources.validation import InputError


def read_sheets(spark: SparkSession, output: str) -> DataFrame:
    """Read the last workbook saved in ``output``, or return an empty one if none exists."""
    if has_finished_write(spark, f"{output}/sheets"):
        return load_table(spark, f"{output}/sheets")
    return literal_rows(spark, [], to_ddl(SHEET_CELLS))


def append_to_workbook(
    spark: SparkSession,
    tables: Tables,
    cells: DataFrame,
    run_date: date,
    output: str,
    settings: Settings = DEFAULTS,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Append the month before ``run_date`` to a workbook's ``cells`` and return all saved cells.

    See ``append_month`` for what is copied and written. The full workbook is saved atomically, and
    rerunning on the result overwrites the month. A cell with an invalid address or multiple values
    raises ``InputError`` before anything is written.
    """
    if invalid := find_invalid_cells(cells).first():
        raise InputError(
            f"cell {invalid.cell!r} of sheet {invalid.sheet!r} {invalid.problem}"
        )
    blocks = blocks or monthly_blocks(settings)
    fields = fresh_fields(
        spark, tables, [previous_month(run_date)], run_date, output, settings
    )
    new_cells = report_cells(fields, field_positions(spark, blocks))
    return save_table(append_month(cells, new_cells, blocks), f"{output}/sheets")
