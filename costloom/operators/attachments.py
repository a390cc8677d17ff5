"""Decode, select and deduplicate email attachments.

Payloads account for most of a mailbox's size. Selection uses only ids and statuses, so payload
bytes are shuffled only for the selected messages.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, expr, when

from costloom.functions.encoding import base64_status, decode_urlsafe_base64
from costloom.operators.mail import report_messages
from costloom.operators.relational import literal_rows, union_all
from costloom.operators.skew import broadcast_if_small
from costloom.settings import DEFAULTS, Settings

PART_KEY = ["message_id", "part_pos"]
_STORED_PART_KEY = ["message_id", "attachment_id"]
_DECODED_COLUMNS = ("status", "content", "n_bytes", "content_sha256")


def fingerprint(files: DataFrame) -> DataFrame:
    """Add the size (``n_bytes``) and checksum (``content_sha256``) of ``content``."""
    return files.selectExpr(
        "*",
        "bigint(octet_length(content)) AS n_bytes",
        "sha2(content, 256) AS content_sha256",
    )


def _decode(encoded: DataFrame) -> DataFrame:
    decoded = encoded.withColumn("status", base64_status("data")).withColumn(
        "content", when(expr("status = 'ok'"), decode_urlsafe_base64("data"))
    )
    return fingerprint(decoded.drop("data"))


def extract_attachments(
    messages: DataFrame, stored: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one row per MIME part with a file name, decoded from inline data or from ``stored``.

    ``status`` is ``ok``, ``missing`` or ``undecodable``; ``extra_cols`` lists message columns to
    pass through. Both sides are decoded before the join, so no payload is shuffled unless the
    caller selects ``content``.
    """
    parts = (
        messages.selectExpr("*", "posexplode(payload.mime_parts) AS (part_pos, part)")
        .where("part.filename != ''")
        .selectExpr(
            *PART_KEY,
            *extra_cols,
            "part.filename",
            "part.body.attachment_id",
            "part.body.data",
            "part.body.data IS NOT NULL AS is_inline",
        )
    )
    stored_parts = _decode(stored.select(*_STORED_PART_KEY, "data")).withColumnsRenamed(
        {name: f"stored_{name}" for name in _DECODED_COLUMNS}
    )
    return (
        _decode(parts)
        .dropDuplicates(PART_KEY)
        .join(stored_parts.dropDuplicates(_STORED_PART_KEY), _STORED_PART_KEY, "left")
        .selectExpr(
            *PART_KEY,
            *extra_cols,
            "filename",
            "is_inline",
            *(
                f"if(is_inline OR stored_status IS NULL, {name}, stored_{name}) AS {name}"
                for name in _DECODED_COLUMNS
            ),
        )
    )


def decodable_attachments(
    messages: DataFrame, stored: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the rows of ``extract_attachments`` that decoded successfully."""
    return extract_attachments(messages, stored, *extra_cols).where("status = 'ok'")


def filter_stored_attachments(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Filter ``stored`` to the attachments of ``messages`` to avoid decoding the rest."""
    message_ids = broadcast_if_small(messages.select("message_id").distinct())
    return stored.join(message_ids, "message_id", "semi")


def extract_selected_attachments(
    selected: DataFrame, messages: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the key and ``content`` of each decodable part of the messages in ``selected``."""
    ids = selected.select("message_id")
    parts = decodable_attachments(
        messages.join(ids, "message_id", "semi"), stored.join(ids, "message_id", "semi")
    )
    return parts.select(*PART_KEY, "content")


def last_received_first() -> list[Column]:
    """Return the sort order that ranks attachments with the same landing name, latest first."""
    return [desc("internal_date_ms"), asc("message_id"), desc("part_pos")]


def latest_files(
    messages: DataFrame, stored: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest report attachment per landing name, as ranked by ``last_received_first``.

    ``replaced`` counts the superseded attachments with that name.
    """
    reports = report_messages(messages, settings)
    latest_part_sql = """min_by(struct(message_id, part_pos, internal_date_ms),
                       struct(-internal_date_ms, message_id, -part_pos)) AS winner"""
    latest_parts = broadcast_if_small(
        decodable_attachments(reports, stored, "file_name", "internal_date_ms")
        .groupBy("file_name")
        .agg(expr(latest_part_sql), expr("count(*) - 1 AS replaced"))
        .select("file_name", "winner.*", "replaced")
    )
    files = extract_selected_attachments(latest_parts, messages, stored).join(
        latest_parts, PART_KEY
    )
    return files.select(
        "file_name", *PART_KEY, "internal_date_ms", "replaced", "content"
    )


def delivery_gaps(
    messages: DataFrame,
    stored: DataFrame,
    start_date: date,
    end_date: date,
    settings: Settings = DEFAULTS,
    grace_days: int = 1,
) -> DataFrame:
    """Classify each report family's weekly delivery as on time, late or missing.

    A delivery is a report email with a decodable attachment and a report date in that week. Weeks
    start on Monday and cover ``start_date`` through ``end_date``.
    """
    first_monday = start_date - timedelta(days=start_date.weekday())
    n_weeks = (end_date - first_monday).days // 7 + 1
    week_starts = [first_monday + timedelta(weeks=week) for week in range(n_weeks)]
    families = settings.report_phrases
    expected = literal_rows(
        messages.sparkSession,
        [
            {"family": family, "week_start": day}
            for family in families
            for day in week_starts
        ],
        "family string, week_start date",
    )
    reports = (
        report_messages(messages, settings)
        .selectExpr(
            "*",
            "trunc(report_date, 'WEEK') AS week_start",
            "datediff(received_on, report_date) AS delay_days",
        )
        .where(col("week_start").between(first_monday, end_date))
    )
    cols = ["family", "week_start", "delay_days"]
    delivered = (
        decodable_attachments(reports, stored, *cols)
        .select("message_id", *cols)
        .distinct()
    )
    status_sql = f"""CASE WHEN deliveries = 0 THEN 'missing'
                      WHEN delay_days > {grace_days:d} THEN 'late' ELSE 'on_time' END"""
    return (
        union_all([expected, delivered])
        .groupBy("family", "week_start")
        .agg(
            count("message_id").alias("deliveries"),
            F.min("delay_days").alias("delay_days"),
        )
        .withColumn("status", expr(status_sql))
    )
