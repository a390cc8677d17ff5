"""Extract usage totals from the report emails nearest to each month start."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last

from costloom.catalog import USAGE_TOTALS
from costloom.functions.dates import epoch_seconds
from costloom.operators.attachments import extract_selected_attachments
from costloom.operators.mail import SEARCH_DAYS, nearest_reports
from costloom.operators.relational import literal_rows, top_per_group, union_all
from costloom.operators.skew import broadcast_if_small
from costloom.operators.usage_csv import file_totals
from costloom.settings import DEFAULTS, Settings

_SELECTION_COLUMNS = ["anchor", "family", "message_id", "deployment", "file_name"]


def chosen_files(
    messages: DataFrame,
    attachments: DataFrame,
    anchors: Sequence[date],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select the nearest report email and its last decodable attachment per anchor and family.

    Every pair gets a row: ``message_id`` is null if no email matches, and ``content`` is null if
    there is no file.
    """
    margin = timedelta(days=SEARCH_DAYS)
    in_date_range = col("internal_date_ms").between(
        epoch_seconds(min(anchors) - margin) * 1000,
        epoch_seconds(max(anchors) + margin) * 1000,
    )
    filtered_messages = messages.where(in_date_range)
    nearest = nearest_reports(filtered_messages, settings).where(
        col("anchor").isin(*anchors)
    )
    selected = broadcast_if_small(nearest.select(*_SELECTION_COLUMNS))
    files = extract_selected_attachments(selected, filtered_messages, attachments).join(
        selected, "message_id"
    )
    expected_keys = literal_rows(
        messages.sparkSession,
        [
            {"anchor": day, "family": name}
            for day in anchors
            for name in settings.report_phrases
        ],
        "anchor date, family string",
    )
    completeness_order = [desc_nulls_last("part_pos"), desc_nulls_last("message_id")]
    candidates = union_all([expected_keys, selected, files])
    return top_per_group(candidates, ["anchor", "family"], completeness_order).drop(
        "place"
    )


def selected_file_totals(files: DataFrame) -> DataFrame:
    """Compute the ``status`` and the six usage totals for each row of ``chosen_files``.

    If the status is not ``ok``, ``reason`` explains why and the totals are 0. There is no fallback
    to another email.
    """
    status_expr = """CASE WHEN message_id IS NULL THEN 'no_mail' WHEN part_pos IS NULL THEN 'no_file'
                     WHEN reason IS NOT NULL THEN 'rejected' ELSE 'ok' END AS status"""
    reason_expr = """CASE WHEN message_id IS NULL THEN 'no report mail near the month start'
                     WHEN part_pos IS NULL THEN 'the mail has no decodable attachment'
                     ELSE reason END AS reason"""
    totals = file_totals(files, [*_SELECTION_COLUMNS, "part_pos"])
    return totals.selectExpr(
        *_SELECTION_COLUMNS, status_expr, reason_expr, *USAGE_TOTALS
    )
