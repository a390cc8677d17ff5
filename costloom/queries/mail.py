"""Queries on the report mailbox and its usage file attachments."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from costloom.catalog import USAGE_MEASURES, USAGE_TOTALS
from costloom.functions.dates import month_range, month_start
from costloom.operators import attachments, mail
from costloom.operators.attachments import PART_KEY
from costloom.operators.usage_csv import file_problems
from costloom.plans.customer_history import load_usage_folder
from costloom.plans.loads import scan_usage_folder
from costloom.plans.mail_ingest import (
    ingest_usage_mail,
    land_attachments,
    parse_mailed_files,
)
from costloom.queries import SAMPLE_AS_OF
from costloom.session import create_scratch_folder
from costloom.settings import DEFAULTS, Settings
from costloom.sources.tables import Tables
from costloom.sources.usage_folder import write_usage_folder


def mail_classify(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each message's deployment, report date and landing file name."""
    return mail.classify_messages(
        Tables.in_folder(spark, folder).mail_message, settings
    )


def mail_search(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the weekly report emails received within seven days of any month start."""
    return mail.search_reports(Tables.in_folder(spark, folder).mail_message, settings)


def nearest_report(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the email whose subject date is nearest to each month start, per report family."""
    nearest_reports = mail.nearest_reports(
        Tables.in_folder(spark, folder).mail_message, settings
    )
    return nearest_reports.drop("deployment", "file_name")


def attachment_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status, size and checksum of every attachment, inline or stored separately."""
    tables = Tables.in_folder(spark, folder)
    parts = attachments.extract_attachments(tables.mail_message, tables.mail_attachment)
    return parts.drop("content")


def attachment_land(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write one payload per landing file name and return metadata for the landed files."""
    tables = Tables.in_folder(spark, folder)
    landed_files = land_attachments(
        spark, tables, create_scratch_folder(spark, "landing"), settings
    )
    return attachments.fingerprint(landed_files).select(
        "file_name", *PART_KEY, "n_bytes", "content_sha256", "replaced"
    )


def attachment_rows(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse customer rows from all emailed usage files, skipping rejected files."""
    tables = Tables.in_folder(spark, folder)
    return parse_mailed_files(
        tables, create_scratch_folder(spark, "mailed-files"), settings
    )


def unusable_usage_files(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the report attachments that yield no customer rows (rejected or header-only)."""
    tables = Tables.in_folder(spark, folder)
    reports = mail.report_messages(tables.mail_message, settings)
    stored_attachments = attachments.filter_stored_attachments(
        reports, tables.mail_attachment
    )
    files = attachments.decodable_attachments(reports, stored_attachments, "file_name")
    return file_problems(files, [*PART_KEY, "file_name"])


def _land_usage_files(spark: SparkSession, folder: str, settings: Settings) -> str:
    tables = Tables.in_folder(spark, folder)
    landing_path = f"{create_scratch_folder(spark, 'landing')}/files"
    files = attachments.latest_files(
        tables.mail_message, tables.mail_attachment, settings
    )
    write_usage_folder(files, landing_path)
    return landing_path


def usage_csv_scan(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the emailed usage files to a landing folder and read their rows back."""
    landing_path = _land_usage_files(spark, folder, settings)
    return scan_usage_folder(
        spark, landing_path, create_scratch_folder(spark, "usage-files")
    )


def usage_folder_history(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the emailed usage files to a landing folder and load them into the customer history."""
    landing_path = _land_usage_files(spark, folder, settings)
    return load_usage_folder(
        spark, landing_path, create_scratch_folder(spark, "history"), settings
    ).select(
        *("deployment", "customerid", "snapshot_date"),
        *(
            "customer_name",
            "customer_state",
            "customer_type",
            "is_live",
            *USAGE_MEASURES,
        ),
    )


def usage_mail_ingest(
    spark: SparkSession,
    folder: str,
    as_of: date = SAMPLE_AS_OF,
    settings: Settings = DEFAULTS,
    months: int = 6,
) -> DataFrame:
    """Land and sum each family's month-start report for this month and the previous ``months``."""
    anchor_dates = month_range(month_start(as_of, -months), as_of)
    tables = Tables.in_folder(spark, folder)
    output_path = create_scratch_folder(spark, "mail-ingest")
    totals = ingest_usage_mail(spark, tables, anchor_dates, output_path, settings)
    return totals.select(
        "anchor", "family", "message_id", "file_name", "status", *USAGE_TOTALS
    )


def report_delivery_gaps(
    spark: SparkSession,
    folder: str,
    as_of: date = SAMPLE_AS_OF,
    settings: Settings = DEFAULTS,
    months: int = 6,
) -> DataFrame:
    """Find late or missing weekly reports in the last ``months`` closed months."""
    tables = Tables.in_folder(spark, folder)
    first_day = month_start(as_of, -months)
    last_day = month_start(as_of) - timedelta(days=1)
    return attachments.delivery_gaps(
        tables.mail_message, tables.mail_attachment, first_day, last_day, settings
    )
