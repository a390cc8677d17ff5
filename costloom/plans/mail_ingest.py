"""Jobs that ingest usage files from the report mailbox."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from costloom.catalog import USAGE_MEASURES
from costloom.operators.attachments import (
    PART_KEY,
    decodable_attachments,
    last_received_first,
    latest_files,
    filter_stored_attachments,
)
from costloom.operators.mail import report_messages
from costloom.operators.mailed_usage import selected_file_totals, chosen_files
from costloom.operators.usage_csv import chunk_problems, chunk_records, file_chunks
from costloom.plans.loads import set_aside
from costloom.session import materialize
from costloom.settings import DEFAULTS, Settings
from costloom.sources.stored import KeyedTable, PartitionedTable
from costloom.sources.tables import Tables

log = logging.getLogger(__name__)

TOTALS_SCHEMA = {
    "eval_count": "bigint",
    "paid_count": "bigint",
    **dict.fromkeys(USAGE_MEASURES, "decimal(38,6)"),
}
_CHOICE_SCHEMA = {
    "anchor": "date",
    "family": "string",
    "message_id": "string",
    "deployment": "string",
    "file_name": "string",
}


def landed_files_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the landing table, which holds the latest payload for each file name."""
    schema = {
        "file_name": "string",
        "message_id": "string",
        "part_pos": "int",
        "internal_date_ms": "bigint",
        "replaced": "bigint",
        "content": "binary",
    }
    path = f"{output}/landed_files"
    return KeyedTable(spark, path, schema, ["file_name"], last_received_first())


def selected_files_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the table of files selected for each family and month start, with their content.

    Each file has its own partition, so that it is read and split by a separate task.
    """
    schema = {**_CHOICE_SCHEMA, "part_pos": "int", "content": "binary"}
    return PartitionedTable(
        spark, f"{output}/chosen_files", schema, ["anchor", "family"]
    )


def mailed_usage_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the table of totals per selected file, with reasons for missing or rejected files."""
    schema = {**_CHOICE_SCHEMA, "status": "string", "reason": "string", **TOTALS_SCHEMA}
    return PartitionedTable(spark, f"{output}/mailed_usage", schema, ["anchor"])


def missing_usage(spark: SparkSession, output: str) -> DataFrame:
    """Return closed months for which a family's file was missing or rejected, with the reason."""
    failures = mailed_usage_table(spark, output).read().where("status != 'ok'")
    return failures.selectExpr(
        "add_months(anchor, -1) AS period_start",
        "family",
        "message_id",
        "status",
        "reason",
    )


def land_attachments(
    spark: SparkSession, tables: Tables, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the last received payload for each file name and return the full landing table."""
    table = landed_files_table(spark, output)
    table.upsert(latest_files(tables.mail_message, tables.mail_attachment, settings))
    return table.read()


def parse_mailed_files(
    tables: Tables, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse all report email attachments, listing empty or rejected files in ``unusable_files``."""
    reports = report_messages(tables.mail_message, settings)
    files = decodable_attachments(
        reports, filter_stored_attachments(reports, tables.mail_attachment)
    )
    chunks = materialize(file_chunks(files, PART_KEY), "mailed-files")
    set_aside(chunk_problems(chunks, PART_KEY), f"{output}/unusable_files")
    return chunk_records(chunks, PART_KEY)


def ingest_usage_mail(
    spark: SparkSession,
    tables: Tables,
    anchors: Sequence[date],
    output: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest, validate and aggregate the report closest to each anchor date for every family.

    Returns the ``mailed_usage_table`` rows for ``anchors`` and logs those without a valid file.
    """
    anchor_filter = col("anchor").isin(*anchors)
    file_table = selected_files_table(spark, output)
    usage_table = mailed_usage_table(spark, output)
    file_table.replace(
        chosen_files(tables.mail_message, tables.mail_attachment, anchors, settings)
    )
    usage_table.replace(selected_file_totals(file_table.read().where(anchor_filter)))
    totals = usage_table.read().where(anchor_filter)
    # Safe to collect: one row per anchor and family.
    for row in totals.where("status != 'ok'").collect():
        log.warning(
            "no usage figures for %s at %s: %s", row.family, row.anchor, row.reason
        )
    return totals
