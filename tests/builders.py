"""Builders for small test input tables. All names, emails and figures are synthetic."""

import base64
import json
from collections.abc import Iterable
from datetime import UTC, date, datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from costloom import catalog
from costloom.operators.relational import literal_rows
from costloom.sources.schemas import SCHEMAS, to_ddl
from costloom.sources.tables import Tables

AS_OF = date(2024, 3, 10)
NOW = 1_710_028_800
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
GIB = 2**30
EXCHANGE = "Office 365 Exchange Online"
HEADER = ",".join(catalog.USAGE_HEADERS.values())

_ids = count(1000)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build an input table, filling omitted columns with nulls."""
    return literal_rows(spark, rows, to_ddl(SCHEMAS[name]))


def make_tables(spark: SparkSession, **rows_by_table: Iterable[dict]) -> Tables:
    """Build all input tables, leaving each empty unless rows are given for it."""
    return Tables(lambda name: table(spark, name, rows_by_table.get(name, [])))


def line(cost: object = 1, day: str = "2024-02-10", **columns: object) -> dict:
    return {
        "linked_account": "A",
        "usage_date": day,
        "region_code": "us-east-1",
        "service": catalog.S3,
        "record_type": "Usage",
        "net_amortized_cost": cost,
        "posted_at": f"{day}T12:00:00Z",
        **columns,
    }


def tenant(customer_id: int, shard: str = "us0") -> dict:
    return {"id": customer_id, "shard": shard}


def make_license_row(
    customer_id: int | None, shard: str = "us0", **columns: object
) -> dict:
    return {
        "customerid": customer_id,
        "shard": shard,
        "license_type": "Commercial",
        "m365_license_expiry": NOW + 1,
        "total_m365_users": 10,
        "timelimit": NOW + 1,
        "total_device_users": 5,
        **columns,
    }


def user(
    user_id: int, customer_id: int | None, shard: str = "us0", disabled: int = 0
) -> dict:
    return {
        "id": user_id,
        "shard": shard,
        "customerid": customer_id,
        "user_disabled": disabled,
    }


def device(
    user_id: int | None, customer_id: int | None, platform: str = EXCHANGE, **columns
) -> dict:
    return {
        "id": next(_ids),
        "shard": "us0",
        "customerid": customer_id,
        "user_id": user_id,
        "cplatform": platform,
        "device_disabled": 0,
        "backup_initiated": 1,
        "fstotalu": GIB,
        "total_data_usage": GIB,
        **columns,
    }


def resource(kind: str, customer_id: int | None, **columns: object) -> dict:
    return {
        "id": next(_ids),
        "shard": "us0",
        "kind": kind,
        "customerid": customer_id,
        "configured": 1,
        "enabled": 1,
        "fstotalu": GIB,
        **columns,
    }


def make_usage_row(
    customer_id: int | None,
    day: object,
    state: str | None = "Active",
    kind: str = "Paid",
    **columns,
) -> dict:
    return {
        "row_id": next(_ids),
        "file_name": f"us0_Complete_Report_{day}.csv",
        "customerid": customer_id,
        "customer_state": state,
        "customer_type": kind,
        **columns,
    }


def entry(
    period: object, amount: object, metric: str = "total", **columns: object
) -> dict:
    return {
        "entry_id": next(_ids),
        "report": "account_cost",
        "period_start": period,
        "entity": "A",
        "metric": metric,
        "amount": amount,
        **columns,
    }


def encode_base64(content: str | bytes) -> str:
    data = content.encode() if isinstance(content, str) else content
    return base64.urlsafe_b64encode(data).decode()


def part(
    content: str | bytes | None = None, filename: str = "report.csv", **body: str
) -> dict:
    inline = {} if content is None else {"data": encode_base64(content)}
    return {"filename": filename, "body": {**inline, **body}}


def make_usage_attachment(seats: int) -> dict:
    """Build a usage CSV attachment with one paying customer."""
    return part(f"{HEADER}\nActive,Paid,{seats},1,2,3\n")


def make_message(
    message_id: str, subject: str | None, received_at: str, *parts: dict
) -> dict:
    received_utc = datetime.fromisoformat(received_at).replace(tzinfo=UTC)
    return {
        "message_id": message_id,
        "internal_date_ms": round(received_utc.timestamp() * 1000),
        "payload": {
            "headers": [{"name": "Subject", "value": subject}],
            "mime_parts": list(parts),
        },
    }


def make_response_body(
    *groups: tuple, start: str = "2024-02-01", metric: str = "NetAmortizedCost"
) -> str:
    """Build a single-period billing service JSON response from ``(key, amount)`` pairs."""
    items = [
        {"Keys": [key], "Metrics": {metric: {"Amount": amount}}}
        for key, amount in groups
    ]
    return json.dumps(
        {"ResultsByTime": [{"TimePeriod": {"Start": start}, "Groups": items}]}
    )


def make_response(
    response_id: int, body: str | None, fetch_date: str = "2024-03-02"
) -> dict:
    return {
        "response_id": response_id,
        "linked_account": "A",
        "fetched_at": f"{fetch_date}T00:00:00Z",
        "body": body,
    }
