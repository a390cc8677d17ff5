"""Streaming tests for late data, duplicates and restarts. The emails are synthetic test data."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from costloom.sources.stored import KeyedTable
from costloom.streaming import billing, cost_responses, usage
from costloom.streaming.runner import read_stream
from tests import builders
from tests.builders import (
    FEBRUARY,
    make_response_body,
    line,
    make_usage_row,
    make_message,
    make_response,
    make_usage_attachment,
)
from tests.support import collect_sorted_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes one file per batch to a source folder and returns its stream."""

    def stream_batches(table_name, *batches):
        for rows in batches:
            builders.table(spark, table_name, rows).write.mode("append").parquet(
                f"{tmp_path}/inbox"
            )
        return read_stream(spark, table_name, f"{tmp_path}/inbox", files_per_batch=1)

    return stream_batches


def test_replayed_batch_is_not_double_counted(spark, tmp_path, deliver, monkeypatch):
    output_dir = str(tmp_path)
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, df):
        original_upsert(table, df)
        raise RuntimeError("stopped before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        lines_df = deliver("billing_line", [line(1), line(1), line(5, "2024-03-08")])
        billing.track_daily_cost(lines_df, output_dir).awaitTermination()

    late_rows = [line(None), line(2, "2020-01-01"), line(-9, record_type="Refund")]
    billing.track_daily_cost(
        deliver("billing_line", late_rows), output_dir
    ).awaitTermination()
    daily_cost_df = billing.daily_cost_table(spark, output_dir).read()
    assert collect_sorted_rows(daily_cost_df, "usage_date", "line_count", "cost") == [
        (date(2020, 1, 1), 1, 2),
        (date(2024, 2, 10), 3, 2),
        (date(2024, 3, 8), 1, 5),
    ]


def test_budget_alert_is_raised_updated_and_cleared(spark, tmp_path, deliver):
    budgets_df = builders.table(
        spark, "ledger_entry", [builders.entry(FEBRUARY, 10, "budget")]
    )

    def ingest_and_get_alerts(*rows):
        lines_df = deliver("billing_line", rows)
        billing.track_budgets(lines_df, budgets_df, str(tmp_path)).awaitTermination()
        return collect_sorted_rows(
            billing.read_budget_alerts(spark, str(tmp_path)), "cost", "crossed_on"
        )

    assert ingest_and_get_alerts(line(6, "2024-02-05"), line(6, "2024-02-20")) == [
        (12, date(2024, 2, 20))
    ]
    assert ingest_and_get_alerts(line(5, "2024-02-01")) == [(17, date(2024, 2, 5))]
    assert ingest_and_get_alerts(line(-7, "2024-02-28")) == []


def test_keeps_latest_message_by_receive_time(spark, tmp_path, deliver):
    subject = "Main Weekly Report"
    output_dir = str(tmp_path)
    newer = make_message("newer", subject, "2024-03-01T09:00", make_usage_attachment(2))
    older = make_message("older", subject, "2024-03-01T08:00", make_usage_attachment(1))
    valid = make_message("good", subject, "2024-03-02T08:00", make_usage_attachment(3))
    invalid = make_message(
        "bad", subject, "2024-03-02T09:00", builders.part(attachment_id="a")
    )
    attachment_rows = [
        {
            "message_id": "bad",
            "attachment_id": "a",
            "data": builders.encode_base64("no table"),
        }
    ]
    messages_df = deliver("mail_message", [newer, valid], [older, invalid, valid])
    attachments_df = builders.table(spark, "mail_attachment", attachment_rows)
    usage.track_mail_usage(messages_df, attachments_df, output_dir).awaitTermination()
    totals_df = usage.file_totals_table(spark, output_dir).read()
    actual = collect_sorted_rows(totals_df, "message_id", "status", "licensed_users")
    assert actual == [("bad", "rejected", 0), ("newer", "ok", 2)]
    payloads = dict(
        collect_sorted_rows(
            usage.payloads_table(spark, output_dir).read(), "message_id", "content"
        )
    )
    assert payloads.keys() == {"bad", "newer"} and payloads["bad"] == b"no table"


def test_late_arriving_snapshot_only_updates_first_seen(spark, tmp_path, deliver):
    for row in (
        make_usage_row(1, "2024-02-08", None),
        make_usage_row(1, "2024-02-01", licensed_users="9"),
    ):
        usage.track_customers(
            deliver("usage_snapshot", [row]), str(tmp_path)
        ).awaitTermination()
    customers_df = usage.customers_table(spark, str(tmp_path)).read()
    assert collect_sorted_rows(
        customers_df, "first_seen", "last_seen", "customer_state", "licensed_users"
    ) == [(date(2024, 2, 1), date(2024, 2, 8), None, 0)]


def test_keeps_latest_valid_response_by_fetch_time(spark, tmp_path, deliver):
    output_dir = str(tmp_path)
    responses_df = deliver(
        "cost_response",
        [make_response(1, make_response_body(("x", "5")), "2024-03-05")],
        [
            make_response(2, make_response_body(("x", "4")), "2024-03-04"),
            make_response(3, "{", "2024-03-06"),
        ],
    )
    cost_responses.track_response_costs(responses_df, output_dir).awaitTermination()
    costs_df = cost_responses.response_costs_table(spark, output_dir).read()
    assert collect_sorted_rows(costs_df, "response_id", "total") == [(1, 5)]
    malformed_df = cost_responses.unreadable_responses_table(spark, output_dir).read()
    assert collect_sorted_rows(malformed_df, "response_id") == [(3,)]
