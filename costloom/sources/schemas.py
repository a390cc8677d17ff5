"""Declared schemas of the input tables."""

from collections.abc import Mapping

Schema = Mapping[str, str]

_MAIL_PAYLOAD = """struct<
    headers: array<struct<name: string, value: string>>,
    mime_parts: array<struct<
        filename: string,
        mime_type: string,
        body: struct<data: string, attachment_id: string>
    >>
>"""

SCHEMAS: dict[str, Schema] = {
    # A customer.
    "tenant": {"id": "bigint", "shard": "string", "tenant_name": "string"},
    # A customer's license for up to three products, with expiry times in epoch seconds.
    # May contain duplicate rows.
    "tenant_license": {
        "customerid": "bigint",
        "shard": "string",
        "license_type": "string",
        "m365_license_expiry": "bigint",
        "total_m365_users": "bigint",
        "google_license_expiry": "bigint",
        "total_google_users": "bigint",
        "timelimit": "bigint",
        "total_device_users": "bigint",
    },
    # A customer's user. Here and below, flags are 0 or 1; other values are neither true nor false.
    "tenant_user": {
        "id": "bigint",
        "shard": "string",
        "customerid": "bigint",
        "user_disabled": "int",
    },
    # A cloud-app seat; state 1 means that it is in use for the product.
    "seat_consumption": {
        "id": "bigint",
        "shard": "string",
        "customerid": "bigint",
        "m365_license_state": "int",
        "google_license_state": "int",
    },
    # A mailbox, drive, computer or phone. Sizes are in bytes: fstotalu is reported for cloud apps
    # and total_data_usage for endpoints.
    "device": {
        "id": "bigint",
        "shard": "string",
        "customerid": "bigint",
        "user_id": "bigint",
        "cplatform": "string",
        "device_disabled": "int",
        "backup_initiated": "int",
        "fstotalu": "bigint",
        "total_data_usage": "bigint",
    },
    # Sites, teams, folders, shared drives, groups and their statistics; kind is the discriminator.
    "app_resource": {
        "id": "bigint",
        "shard": "string",
        "kind": "string",
        "customerid": "bigint",
        "teamid": "bigint",
        "configured": "int",
        "enabled": "int",
        "fstotalu": "bigint",
    },
    # A cloud charge for one day, in dollars. It may be posted weeks after its usage date.
    "billing_line": {
        "linked_account": "string",
        "usage_date": "date",
        "region_code": "string",
        "service": "string",
        "record_type": "string",
        "usage_type_group": "string",
        "usage_type": "string",
        "operation_name": "string",
        "resource_id": "string",
        "tags": "map<string,string>",
        "usage_quantity": "decimal(28,10)",
        "net_amortized_cost": "decimal(28,10)",
        "posted_at": "timestamp",
    },
    # A stored billing API response, as raw JSON.
    "cost_response": {
        "response_id": "bigint",
        "linked_account": "string",
        "fetched_at": "timestamp",
        "body": "string",
    },
    # A row of a weekly usage file, with measures as raw strings; row_id increases within a file.
    "usage_snapshot": {
        "row_id": "bigint",
        "file_name": "string",
        "customerid": "bigint",
        "customer_name": "string",
        "customer_state": "string",
        "customer_type": "string",
        "licensed_users": "string",
        "active_users": "string",
        "used_storage_gb": "string",
        "s3_usage_gb": "string",
    },
    # A message in the report mailbox. Rows with the same ID are duplicates.
    "mail_message": {
        "message_id": "string",
        "internal_date_ms": "bigint",
        "payload": _MAIL_PAYLOAD,
    },
    # An attachment stored separately from its message, as URL-safe base64.
    "mail_attachment": {
        "message_id": "string",
        "attachment_id": "string",
        "data": "string",
    },
    # A metric value in the report workbook; later entries for the same metric have higher IDs.
    "ledger_entry": {
        "entry_id": "bigint",
        "report": "string",
        "period_start": "date",
        "run_date": "date",
        "entity": "string",
        "metric": "string",
        "amount": "decimal(28,10)",
    },
}

# Tables present on every database shard. Their IDs are scoped to a single shard.
SHARDED_TABLES = (
    "tenant",
    "tenant_license",
    "tenant_user",
    "seat_consumption",
    "device",
    "app_resource",
)


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def build_cast_exprs(schema: Schema) -> list[str]:
    """Build SQL expressions that cast each column to its declared type, in schema order."""
    return [
        f"CAST({name} AS {data_type}) AS {name}" for name, data_type in schema.items()
    ]
