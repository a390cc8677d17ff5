"""Find and classify weekly usage report emails in a mailbox.

A report's *family* is the deployment whose report phrase appears in its subject. An *anchor* is
the first day of a month; the previous month's close uses the reports nearest to that date.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from costloom.catalog import USAGE_FILE_INFIX
from costloom.functions.dates import MONTH_NAMES, utc_date
from costloom.functions.labels import first_matching_label, quoted
from costloom.operators.relational import top_per_group
from costloom.settings import DEFAULTS, Settings

SEARCH_DAYS = 7

# Matches the date at the end of a subject, e.g. "Weekly Report on 3 Mar 2024".
_SUBJECT_DATE = r"(?:\A| on )([0-9]{1,2}) ++([A-Za-z]{3}) ++((?!0000)[0-9]{4})\z"


def with_envelope(messages: DataFrame) -> DataFrame:
    """Add ``received_at``, ``attachment_count`` and ``subject`` (empty string if missing)."""
    return messages.selectExpr(
        "*",
        "timestamp_millis(internal_date_ms) AS received_at",
        "coalesce(get(filter(payload.headers, h -> h.name = 'Subject'), 0).value, '') AS subject",
        "greatest(size(filter(payload.mime_parts.filename, f -> f != '')), 0) AS attachment_count",
    )


def with_report_labels(messages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the envelope columns and the report metadata parsed from the subject.

    ``family`` is null for non-report emails. Family phrases are ASCII case-insensitive while
    ``deployment`` markers are case-sensitive, so the two can differ. ``file_name`` uses the
    received date, not ``report_date``.
    """
    family_conditions = {
        family: f"subject RLIKE {quoted('(?i)' + re.escape(phrase))}"
        for family, phrase in settings.report_phrases.items()
    }
    deployment_conditions = {
        deployment: f"contains(subject, {quoted(marker)})"
        for deployment, marker in settings.deployment_markers.items()
    }
    labels = {
        "family": first_matching_label(family_conditions),
        "deployment": first_matching_label(
            deployment_conditions, settings.default_deployment
        ),
        "report_date": _report_date(),
        "received_on": utc_date("internal_date_ms"),
    }
    file_name = f"concat(deployment, '{USAGE_FILE_INFIX}', string(received_on), '.csv')"
    return (
        with_envelope(messages)
        .withColumns(labels)
        .withColumn("file_name", expr(file_name))
    )


def _report_date() -> Column:
    day, month, year = (
        f"regexp_extract(subject, r'{_SUBJECT_DATE}', {n})" for n in (1, 2, 3)
    )
    abbreviations = ", ".join(f"'{name[:3].lower()}'" for name in MONTH_NAMES)
    month_number = f"string(array_position(array({abbreviations}), lower({month})))"
    return expr(
        f"try_cast(nullif(concat_ws('-', {year}, {month_number}, {day}), '-0-') AS date)"
    )


def report_messages(messages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return labeled messages that match a report family, including replies and forwards."""
    return with_report_labels(messages, settings).where("family IS NOT NULL")


def classify_messages(messages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return distinct messages with their deployment, report date and landing file name."""
    labeled = with_report_labels(messages, settings)
    return labeled.select(
        "message_id", "deployment", "report_date", "file_name"
    ).distinct()


def _near_month_start(
    messages: DataFrame, settings: Settings, window_days: int
) -> DataFrame:
    """Return report emails received in ``[anchor - window_days, anchor + window_days)``.

    Anchor windows never overlap, so the anchor is derived from the received date without a join.
    """
    if not 1 <= window_days <= 14:
        raise ValueError(
            "the search window must be 1 to 14 days either side of a month start"
        )
    return (
        report_messages(messages, settings)
        .withColumn(
            "anchor", expr(f"trunc(date_add(received_on, {window_days:d}), 'MM')")
        )
        .where(f"datediff(received_on, anchor) < {window_days:d}")
    )


def search_reports(
    messages: DataFrame, settings: Settings = DEFAULTS, window_days: int = SEARCH_DAYS
) -> DataFrame:
    """Return distinct report emails received within ``window_days`` of any month start."""
    reports = _near_month_start(messages, settings, window_days)
    return reports.select(
        "message_id", "anchor", "family", "subject", "received_at"
    ).distinct()


def nearest_reports(
    messages: DataFrame, settings: Settings = DEFAULTS, window_days: int = SEARCH_DAYS
) -> DataFrame:
    """Return the email with the nearest subject date within ``window_days``, per anchor and family.

    Ties are broken by latest received time, then by lowest message ID.
    """
    candidates = (
        _near_month_start(messages, settings, window_days)
        .withColumn("distance_days", expr("abs(datediff(report_date, anchor))"))
        .where(f"distance_days <= {window_days:d}")
    )
    order_by = ["distance_days", desc("internal_date_ms"), "message_id"]
    return top_per_group(candidates, ["anchor", "family"], order_by).select(
        "anchor",
        "family",
        "message_id",
        "report_date",
        "distance_days",
        "deployment",
        "file_name",
    )
