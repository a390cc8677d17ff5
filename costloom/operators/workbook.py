"""Map metrics to cells in the report workbooks using configurable layouts."""

import re
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, row_number

from costloom.catalog import APP_WORKLOADS
from costloom.functions.cells import COLUMN_LETTERS_PATTERN, ROW_NUMBER_PATTERN
from costloom.operators.endpoints import ENDPOINT_MEASURES
from costloom.operators.ledger import current_entries
from costloom.operators.monthly import LABELS, REPORTS
from costloom.operators.relational import literal_rows, union_all
from costloom.operators.skew import broadcast_if_small
from costloom.operators.workload_figures import ITEM_MEASURES, LICENSE_MEASURES
from costloom.settings import DEFAULTS, Settings

# Field positions: column letters in sheets with one row per month, row numbers in transposed ones.
MONTHLY_POSITIONS = {
    "public": {
        "A": "period_label",
        "B": "licensed_users",
        "C": "active_users",
        "D": "used_storage_gb",
        "E": "s3_usage_gb",
        "F": "standard_gb",
        "G": "archive_gb",
        "H": "total",
        "I": "s3",
        "J": "dynamodb",
        "K": "ec2",
        "N": "eval_count",
        "O": "paid_count",
    },
    "gov": {
        "23": "period_end",
        "25": "dynamodb",
        "26": "ec2",
        "27": "rds",
        "28": "s3",
        "32": "total",
        "33": "licensed_users",
        "34": "active_users",
        "35": "s3_usage_gb",
        "36": "used_storage_gb",
    },
    "gov_chart": {
        "A": "period_end",
        "CV": "run_label",
        "CW": "licensed_users",
        "CX": "active_users",
        "CY": "s3_usage_gb",
        "CZ": "used_storage_gb",
        "DC": "total",
        "DD": "s3",
        "DE": "dynamodb",
        "DF": "ec2",
        "DI": "eval_count",
        "DJ": "paid_count",
    },
}

# Rows for the first separately reported account; each later one is offset by the block height.
ACCOUNT_ROWS = {
    64: "period_end",
    66: "dynamodb",
    67: "ec2",
    68: "rds",
    69: "s3",
    74: "total",
}
ACCOUNT_BLOCK_HEIGHT = 17

FIRST_WORKLOAD_ROW = 4


@dataclass(frozen=True)
class Block:
    """Layout of one report in the monthly workbook.

    Its *positions* are column letters if each month is a row, and row numbers if each is a column.
    """

    sheet: str
    # Position of each month's date field.
    dated_at: str
    # Mapping of entity -> position -> field name.
    cells: Mapping[str, Mapping[str, str]]
    # First and last position copied into a new month from the previous one; defaults to all.
    copied: Sequence[str] = ()

    def __post_init__(self) -> None:
        assignments = [
            (pos, field)
            for cells in self.cells.values()
            for pos, field in cells.items()
        ]
        pattern = COLUMN_LETTERS_PATTERN if self.has_month_rows else ROW_NUMBER_PATTERN
        if not all(
            re.fullmatch(pattern, pos) for pos in (*dict(assignments), *self.copied)
        ):
            raise ValueError(
                f"the positions of a block must all have the form of {self.dated_at}"
            )
        if len(dict(assignments)) < len(assignments) or len(self.copied) not in (0, 2):
            raise ValueError(
                "a position takes one field, and a copied range has two ends"
            )
        if dict(assignments).get(self.dated_at) not in ("period_label", "period_end"):
            raise ValueError(
                f"position {self.dated_at} must hold period_label or period_end"
            )

    @property
    def has_month_rows(self) -> bool:
        """Whether months are laid out as rows rather than columns."""
        return self.dated_at.isalpha()


# A workbook layout, mapping each report name to its block.
Blocks = Mapping[str, Block]


def monthly_blocks(settings: Settings = DEFAULTS) -> Blocks:
    """Build the default layout, with the accounts below the ``gov`` block on the same sheet."""
    accounts = {
        account: {
            str(row + i * ACCOUNT_BLOCK_HEIGHT): name
            for row, name in ACCOUNT_ROWS.items()
        }
        for i, account in enumerate(settings.separate_accounts)
    }
    blocks = {
        "public": Block("public", "A", {"all": MONTHLY_POSITIONS["public"]}),
        "gov": Block("gov", "23", {"all": MONTHLY_POSITIONS["gov"]}, ("23", "43")),
        "gov_chart": Block("gov_chart", "A", {"all": MONTHLY_POSITIONS["gov_chart"]}),
    }
    if accounts:
        blocks["account_cost"] = Block("gov", "64", accounts, ("64", "110"))
    return blocks


def load_blocks(path: str) -> Blocks:
    """Load a layout from a TOML file containing one table of ``Block`` fields per report."""
    with open(path, "rb") as file:
        reports = tomllib.load(file)
    if not reports or reports.keys() - REPORTS.keys():
        raise ValueError(f"a layout places one or more of {', '.join(REPORTS)}")
    return {report: Block(**fields) for report, fields in reports.items()}


def field_positions(spark: SparkSession, blocks: Blocks) -> DataFrame:
    """Build a lookup table from report, entity and field to the ``cell`` position in a layout."""
    positions = [
        {"report": report, "entity": entity, "field": field, "cell": cell}
        for report, block in blocks.items()
        for entity, cells in block.cells.items()
        for cell, field in cells.items()
    ]
    return literal_rows(
        spark, positions, "report string, entity string, field string, cell string"
    )


def monthly_layout(spark: SparkSession, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the ``field_positions`` of the default layout."""
    return field_positions(spark, monthly_blocks(settings))


def report_cells(fields: DataFrame, layout: DataFrame) -> DataFrame:
    """Join one period's ``report_fields`` to their positions; a field may map to several cells."""
    joined = fields.join(layout, ["report", "entity", "field"])
    return joined.select("report", "cell", "field", "label_text", "amount")


def ledger_cells(
    entries: DataFrame, periods: Sequence[date], layout: DataFrame
) -> DataFrame:
    """Return the current metrics for ``periods`` with their ``cell``, which is null if unmapped.

    Entities in the layout also get their date fields for each month that has metrics.
    ``slot`` is the 1-based index of a report's populated months and gives the sheet row or column.
    """
    month_keys = ["report", "period_start"]
    join_keys = ["report", "entity", "field"]
    period_entries = entries.where(col("period_start").isin(*periods))
    metrics = current_entries(period_entries).withColumnRenamed("metric", "field")
    dates = (
        metrics.join(broadcast(layout), ["report", "entity"], "semi")
        .groupBy(*month_keys, "entity")
        .agg(F.max("run_date").alias("run_date"))
        .withColumns({name: expr(sql) for name, sql in LABELS.items()})
        .unpivot([*month_keys, "entity"], list(LABELS), "field", "label_text")
    )
    cells = union_all(
        [
            metrics.join(broadcast(layout), join_keys, "left"),
            dates.join(broadcast(layout), join_keys),
        ]
    )
    slot = row_number().over(Window.partitionBy("report").orderBy("period_start"))
    slots = broadcast_if_small(
        period_entries.select(*month_keys).distinct().withColumn("slot", slot)
    )
    return cells.join(slots, month_keys).select(
        *month_keys, "entity", "field", "slot", "cell", "label_text", "amount"
    )


def workload_layout(spark: SparkSession) -> DataFrame:
    """Map workload metrics to cells: one sheet row per workload, then one per endpoint metric."""
    positions = []
    for row, (workload, product) in enumerate(
        APP_WORKLOADS.items(), FIRST_WORKLOAD_ROW
    ):
        metrics = [(product.name, name) for name in LICENSE_MEASURES]
        metrics += [(workload, name) for name in ITEM_MEASURES]
        for column, (subject, measure) in zip("BCDEF", metrics, strict=True):
            positions.append(
                {"subject": subject, "measure": measure, "cell": f"{column}{row}"}
            )
    for row, measure in enumerate(
        ENDPOINT_MEASURES, FIRST_WORKLOAD_ROW + len(APP_WORKLOADS)
    ):
        for column in "EF":
            positions.append(
                {"subject": "endpoint", "measure": measure, "cell": f"{column}{row}"}
            )
    return literal_rows(spark, positions, "subject string, measure string, cell string")


def workload_cells(metrics: DataFrame, layout: DataFrame) -> DataFrame:
    """Format each metric as cell text: GiB with four decimal places, counts as plain integers."""
    text_expr = "if(measure = 'gib', string(total), string(bigint(total))) AS cell_text"
    return metrics.join(layout, ["subject", "measure"]).selectExpr("cell", text_expr)


def sheet(spark: SparkSession, cells: Mapping[str, str]) -> DataFrame:
    """Build a sheet as a DataFrame with ``cell`` and ``cell_text`` columns."""
    rows = [{"cell": cell, "cell_text": text} for cell, text in cells.items()]
    return literal_rows(spark, rows, "cell string, cell_text string")


def blank_workload_sheet(spark: SparkSession) -> DataFrame:
    """Build the default template, with a title and 'n/a' in every cell of the metrics grid."""
    height = len(APP_WORKLOADS) + len(ENDPOINT_MEASURES)
    rows = range(FIRST_WORKLOAD_ROW, FIRST_WORKLOAD_ROW + height)
    grid = {f"{column}{row}": "n/a" for row in rows for column in "BCDEF"}
    return sheet(spark, {"A1": "Workloads", **grid})


def fill_template(template: DataFrame, cells: DataFrame) -> DataFrame:
    """Merge computed ``cells`` into a template, leaving all other cells unchanged."""
    computed_cells = cells.selectExpr("cell", "cell_text AS figure")
    return template.join(computed_cells, "cell", "full").selectExpr(
        "cell",
        "coalesce(figure, cell_text) AS cell_text",
        "figure IS NOT NULL AS computed",
    )
