"""Generate dirty copies of the sample tables that still satisfy their key constraints."""

import random
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import NOW

# The columns that are never null.
_NON_NULL_COLUMNS = {
    "tenant": ("id", "shard"),
    "tenant_license": ("shard",),
    "tenant_user": ("id", "shard"),
    "seat_consumption": ("id", "shard"),
    "device": ("id", "shard"),
    "app_resource": ("id", "kind", "shard"),
    "billing_line": (
        "linked_account",
        "posted_at",
        "record_type",
        "service",
        "usage_date",
    ),
    "cost_response": ("fetched_at", "linked_account", "response_id"),
    "usage_snapshot": ("file_name", "row_id"),
    "mail_message": ("internal_date_ms", "message_id"),
    "mail_attachment": ("attachment_id", "message_id"),
    "ledger_entry": ("entity", "entry_id", "metric", "period_start", "report"),
}
_TABLES_ALLOWING_DUPLICATES = (
    "tenant_license",
    "billing_line",
    "mail_message",
    "mail_attachment",
)

_EDGE_CASE_STRINGS = [
    "",
    "*",
    " a ",
    "x\r\ny",
    '"',
    "o'k\\",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
]
_EDGE_CASE_NUMERIC_STRINGS = [
    "1e22",
    ".5",
    "5.",
    "+3",
    "-2.5e-1",
    "1e-7",
    "\t4",
    "1 2",
    "1e",
    "0x10",
    "0.0000005",
]
_EDGE_CASE_EXPIRIES = [-5, NOW, NOW + 1, NOW + 90 * 86_400, 2**62]

# Maps a column to edge-case values to sample from, or to a function of the original value.
_EDGE_CASES_BY_COLUMN: dict[str, Sequence | Callable] = {
    "customerid": [1001, 1002, 1003, -1],
    **dict.fromkeys(["fstotalu", "total_data_usage"], [0, 2**63 - 1]),
    **dict.fromkeys(
        ["m365_license_expiry", "google_license_expiry", "timelimit"],
        _EDGE_CASE_EXPIRIES,
    ),
    **dict.fromkeys(
        ["linked_account", "region_code", "service", "usage_type"], _EDGE_CASE_STRINGS
    ),
    **dict.fromkeys(
        ["licensed_users", "active_users", "used_storage_gb", "s3_usage_gb"],
        _EDGE_CASE_NUMERIC_STRINGS,
    ),
    "net_amortized_cost": [Decimal("-1234.0000000001"), Decimal("0.0000000001")],
    "usage_date": [date(2021, 5, 31), date(2030, 1, 1)],
    "file_name": [
        "AP1gov",
        "ap1_Complete_Report_2024-02-30.csv",
        "gov_Complete_Report_.csv",
    ],
    "report": ["", "Public", "a/b=c"],
    "body": lambda text: text + " x",
    "internal_date_ms": lambda millis: millis - millis % 86_400_000,
    "period_start": lambda day: day.replace(day=15),
    "entry_id": lambda entry_id: -entry_id,
    "row_id": lambda row_id: -row_id,
}


def write_dirty_tables(source: str, target: str, fraction: float = 0.05) -> None:
    """Copy the tables, injecting duplicate rows and a ``fraction`` each of edge cases and nulls."""
    rng = random.Random(0)
    for name, non_null_columns in _NON_NULL_COLUMNS.items():
        table = pq.read_table(f"{source}/{name}.parquet")
        rows = table.to_pylist()
        if name.startswith("mail_"):
            rows = list(
                {
                    tuple(row[column] for column in non_null_columns): row
                    for row in rows
                }.values()
            )
        for row in rows:
            for column, value in row.items():
                draw = rng.random()
                edge_cases = _EDGE_CASES_BY_COLUMN.get(column)
                if draw < fraction and edge_cases and value is not None:
                    row[column] = (
                        edge_cases(value)
                        if callable(edge_cases)
                        else rng.choice(edge_cases)
                    )
                elif draw > 1 - fraction and column not in non_null_columns:
                    row[column] = None
        if name in _TABLES_ALLOWING_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 5) + [rows[0]] * (len(rows) // 2)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), f"{target}/{name}.parquet"
        )
