"""Cell-level operations on the monthly workbook, whose sheets mix report values with user notes.

A month's *slot* is its 1-based row or column index in a report's block.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from costloom.functions.cells import (
    COLUMN_LETTERS_PATTERN,
    ROW_NUMBER_PATTERN,
    column_letters_sql,
    column_number_sql,
)
from costloom.functions.labels import first_matching_label
from costloom.operators.relational import literal_rows, union_all
from costloom.operators.skew import broadcast_if_small
from costloom.operators.workbook import Blocks
from costloom.sources.schemas import build_cast_exprs

SHEET_CELLS = {
    "sheet": "string",
    "cell": "string",
    "label_text": "string",
    "amount": "decimal(38,10)",
}

_CELL_KEY = ["sheet", "cell"]
_IS_FILLED = "label_text IS NOT NULL OR amount IS NOT NULL"


def sheet_cells(values: DataFrame, blocks: Blocks) -> DataFrame:
    """Resolve each value's full address from its ``report``, ``slot`` and position in ``cell``.

    Accepts rows like those of ``ledger_cells``. Rows with no position or no value are dropped.
    """
    address_expr = (
        f"if(has_month_rows, cell || slot, {column_letters_sql('slot')} || cell)"
    )
    return (
        values.select("report", "slot", "cell", "label_text", "amount")
        .where(f"cell IS NOT NULL AND ({_IS_FILLED})")
        .join(_block_table(values, blocks), "report")
        .withColumn("cell", F.expr(address_expr))
        .selectExpr(*build_cast_exprs(SHEET_CELLS))
    )


def append_month(cells: DataFrame, values: DataFrame, blocks: Blocks) -> DataFrame:
    """Upsert one month's ``report_cells`` into a workbook's non-empty cells.

    Each block's last dated slot is copied over the next one, including blanks, and the values are
    written there. If a slot already has the month's date, it is updated and nothing is copied, so
    the operation is idempotent. A block with no dates starts at slot 1. Each output cell has an
    ``origin`` of 'written', 'copied' or 'kept'.
    """
    non_empty = cells.selectExpr(*build_cast_exprs(SHEET_CELLS)).where(_IS_FILLED)
    values = broadcast_if_small(values)
    block_cells = _locate_cells(non_empty, blocks)
    slots = broadcast_if_small(_resolve_slots(block_cells, values, blocks))

    copy_range = block_cells.join(slots, "report").where(
        "is_copied AND source IS NOT NULL"
    )
    shifted = copy_range.where("slot = source").withColumn("slot", col("target"))
    copied = sheet_cells(shifted.withColumn("cell", col("position")), blocks)
    written = sheet_cells(
        values.join(slots.withColumnRenamed("target", "slot"), "report"), blocks
    )
    overwritten_keys = (
        copy_range.where("slot = target")
        .select(*_CELL_KEY)
        .union(written.select(*_CELL_KEY))
    )
    cells_by_origin = {
        "kept": non_empty.join(broadcast_if_small(overwritten_keys), _CELL_KEY, "anti"),
        "copied": copied.join(broadcast(written), _CELL_KEY, "anti").distinct(),
        "written": written,
    }
    return union_all(
        df.withColumn("origin", lit(origin)) for origin, df in cells_by_origin.items()
    )


def find_invalid_cells(cells: DataFrame) -> DataFrame:
    """Return non-empty cells with an invalid address or multiple values, and their ``problem``."""
    is_address = rf"cell RLIKE r'\A{COLUMN_LETTERS_PATTERN}{ROW_NUMBER_PATTERN}\z'"
    checks = {
        "is not an address": f"sheet IS NULL OR ({is_address}) IS NOT TRUE",
        "has several values": "count(label_text) + count(amount) > 1",
    }
    checked = (
        cells.where(_IS_FILLED)
        .groupBy(*_CELL_KEY)
        .agg(first_matching_label(checks).alias("problem"))
    )
    return checked.where("problem IS NOT NULL")


def _block_table(df: DataFrame, blocks: Blocks) -> DataFrame:
    field_names = ("sheet", "has_month_rows", "dated_at", "copied")
    rows = [
        {"report": report, **{name: getattr(block, name) for name in field_names}}
        for report, block in blocks.items()
    ]
    schema = """report string, sheet string, has_month_rows boolean, dated_at string,
        copied array<string>"""
    return broadcast(literal_rows(df.sparkSession, rows, schema))


def _locate_cells(cells: DataFrame, blocks: Blocks) -> DataFrame:
    """Join cells to each block on their sheet, adding ``slot``, ``position`` and ``is_copied``."""
    letters, digits = (
        f"regexp_substr(cell, '{pattern}')"
        for pattern in (COLUMN_LETTERS_PATTERN, ROW_NUMBER_PATTERN)
    )
    # Column letters and row numbers both sort by length, then lexicographically.
    position_key, start_key, end_key = (
        f"named_struct('size', length({expr}), 'text', {expr})"
        for expr in ("position", "get(copied, 0)", "get(copied, 1)")
    )
    return (
        cells.join(_block_table(cells, blocks), "sheet")
        .selectExpr(
            "*",
            f"if(has_month_rows, bigint({digits}), {column_number_sql(letters)}) AS slot",
            f"if(has_month_rows, {letters}, {digits}) AS position",
        )
        .withColumn(
            "is_copied",
            F.expr(
                f"size(copied) = 0 OR {position_key} BETWEEN {start_key} AND {end_key}"
            ),
        )
    )


def _resolve_slots(
    block_cells: DataFrame, values: DataFrame, blocks: Blocks
) -> DataFrame:
    """Return the month's ``target`` slot and the ``source`` slot to copy, if any, per report."""
    months = (
        values.join(_block_table(values, blocks), "report")
        .where("cell = dated_at")
        .selectExpr("report", "label_text AS month")
    )
    date_cells = block_cells.where("position = dated_at").join(
        broadcast(months), "report"
    )
    return (
        union_all([date_cells, months])
        .groupBy("report")
        .agg(
            F.expr("max(slot) AS last"),
            F.expr("max(if(label_text = month, slot, NULL)) AS own"),
        )
        .selectExpr(
            "report",
            "coalesce(own, last + 1, 1) AS target",
            "if(own IS NULL, last, NULL) AS source",
        )
    )
