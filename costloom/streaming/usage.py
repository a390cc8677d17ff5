"""Customer usage from streams of report emails and usage rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from costloom.catalog import USAGE_MEASURES
from costloom.functions.numbers import MEASURE_TYPE
from costloom.operators.attachments import (
    decodable_attachments,
    last_received_first,
    filter_stored_attachments,
)
from costloom.operators.customers import CUSTOMER, latest_customers
from costloom.operators.mail import report_messages
from costloom.operators.relational import top_per_group
from costloom.operators.usage_csv import file_totals
from costloom.plans.mail_ingest import TOTALS_SCHEMA
from costloom.settings import DEFAULTS, Settings
from costloom.sources.bucketed import BucketedCopy
from costloom.sources.stored import KeyedTable
from costloom.streaming.runner import start

_FILE_SCHEMA = {
    "file_name": "string",
    "message_id": "string",
    "part_pos": "int",
    "internal_date_ms": "bigint",
}


def payloads_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table holding the latest received attachment's bytes per landing file name."""
    schema = {**_FILE_SCHEMA, "content": "binary"}
    path = f"{output_path}/usage_payloads"
    return KeyedTable(spark, path, schema, ["file_name"], last_received_first())


def file_totals_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table holding each landed attachment's totals or rejection reason."""
    schema = {**_FILE_SCHEMA, "status": "string", "reason": "string", **TOTALS_SCHEMA}
    path = f"{output_path}/usage_file_totals"
    return KeyedTable(spark, path, schema, ["file_name"], last_received_first())


def track_mail_usage(
    messages: DataFrame,
    stored_attachments: DataFrame,
    output_path: str,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest and aggregate the usage files attached to incoming emails.

    The tables deduplicate each file name by receive time, so late and duplicate emails need no
    stream state. ``stored_attachments`` holds the non-inline attachments. It is bucketed by message
    ID once at startup, and each micro-batch reads only the buckets it needs.
    """
    buckets = BucketedCopy(stored_attachments, "message_id")
    payloads = payloads_table(messages.sparkSession, output_path)
    totals = file_totals_table(messages.sparkSession, output_path)
    status = expr("if(reason IS NULL, 'ok', 'rejected')")

    def ingest_batch(batch_df: DataFrame) -> None:
        reports = report_messages(batch_df, settings)
        batch_attachments = filter_stored_attachments(reports, buckets.near(reports))
        files = decodable_attachments(
            reports, batch_attachments, "file_name", "internal_date_ms"
        )
        landed_files = payloads.upsert(
            top_per_group(files, ["file_name"], last_received_first())
        )
        totals.upsert(
            file_totals(landed_files, list(_FILE_SCHEMA)).withColumn("status", status)
        )

    return start(messages, ingest_batch, output_path, "mail_usage", interval)


def customers_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table holding the latest record for each customer."""
    schema = {
        "deployment": "string",
        "customerid": "bigint",
        "first_seen": "date",
        "last_seen": "date",
        "customer_state": "string",
        "customer_type": "string",
        **dict.fromkeys(USAGE_MEASURES, MEASURE_TYPE),
    }
    return KeyedTable(spark, f"{output_path}/customers", schema, CUSTOMER)


def track_customers(
    usage: DataFrame,
    output_path: str,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream updates to ``customers_table``, keeping one state row per customer."""
    table = customers_table(usage.sparkSession, output_path)
    return start(
        latest_customers(usage, settings),
        table.upsert,
        output_path,
        "customers",
        interval,
    )
