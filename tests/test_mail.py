"""Tests for report email selection and attachment extraction. All emails are synthetic."""

import hashlib
from datetime import date

from costloom.operators import attachments, mail
from costloom.operators.mailed_usage import selected_file_totals, chosen_files
from costloom.settings import Settings
from tests.builders import (
    MARCH,
    encode_base64,
    make_message,
    part,
    table,
    make_usage_attachment,
)
from tests.support import collect_sorted_rows

MAIN_SUBJECT_PREFIX = "Main Weekly Report on "


def build_mail_messages(spark, *rows):
    return table(spark, "mail_message", rows)


def test_subject_date_parsing_is_strict(spark):
    expected = {
        "x on 3 Mar 2024": date(2024, 3, 3),
        "x on 03  mAR  2024": date(2024, 3, 3),
        "x on on 29 Feb 2024": date(2024, 2, 29),
        "3 Mar 2024": date(2024, 3, 3),
        "x on 31 Feb 2024": None,
        "x on 3 March 2024": None,
        "x on 3 Abc 2024": None,
        "x on 3 Mar 0000": None,
        "x on  3 Mar 2024": None,
        "x on 3 Mar 2024\n": None,
        "x on 3 Mar 2024 on hold": None,
        "": None,
    }
    messages_df = build_mail_messages(
        spark, *(make_message(subject, subject, "2024-03-04") for subject in expected)
    )
    assert (
        dict(
            collect_sorted_rows(
                mail.classify_messages(messages_df), "message_id", "report_date"
            )
        )
        == expected
    )


def test_families_ignore_ascii_case_but_deployments_do_not(spark):
    subjects = [
        "GovCloud copy: AP1 Main Weekly Report",
        "ap1 main weekly report",
        "Main Wee\N{KELVIN SIGN}ly Report",
        None,
    ]
    messages_df = build_mail_messages(
        spark,
        *(make_message(str(n), text, "2024-03-04") for n, text in enumerate(subjects))
    )
    assert collect_sorted_rows(
        mail.with_report_labels(messages_df), "message_id", "family", "deployment"
    ) == [
        ("0", "ap1", "ap1"),
        ("1", "ap1", "us0"),
        ("2", None, "us0"),
        ("3", None, "us0"),
    ]


def test_configured_phrases_are_matched_literally(spark):
    settings = Settings(report_phrases={"eu1": "[EU] Bob's report (v1.0)"})
    messages_df = build_mail_messages(
        spark,
        make_message("hit", "Re: [eu] Bob's report (v1.0)", "2024-03-01"),
        make_message("miss", "E Bob's report v1x0", "2024-03-01"),
    )
    assert collect_sorted_rows(
        mail.search_reports(messages_df, settings), "message_id"
    ) == [("hit",)]


def test_search_window_includes_start_and_excludes_end(spark):
    timestamps = [
        "2024-02-22T23:59:59.999",
        "2024-02-23",
        "2024-03-07T23:59:59.999",
        "2024-03-08",
    ]
    messages_df = build_mail_messages(
        spark, *(make_message(ts, MAIN_SUBJECT_PREFIX, ts) for ts in timestamps * 2)
    )
    matched_rows = collect_sorted_rows(
        mail.search_reports(messages_df), "message_id", "anchor"
    )
    assert matched_rows == [(timestamps[1], MARCH), (timestamps[2], MARCH)]


def test_nearest_report_breaks_ties_by_latest_received_then_lowest_id(spark):
    messages_df = build_mail_messages(
        spark,
        make_message("a", MAIN_SUBJECT_PREFIX + "3 Mar 2024", "2024-03-03"),
        make_message("c", MAIN_SUBJECT_PREFIX + "28 Feb 2024", "2024-03-04"),
        make_message("b", MAIN_SUBJECT_PREFIX + "28 Feb 2024", "2024-03-04"),
        make_message("too far", "GovCloud Weekly Report on 9 Mar 2024", "2024-03-07"),
    )
    assert collect_sorted_rows(
        mail.nearest_reports(messages_df), "message_id", "distance_days"
    ) == [("b", 2)]


def test_decodes_inline_and_separately_stored_attachments(spark):
    content = b"\xfb\xff\xfe\x00"
    assert {"-", "_"} <= set(encode_base64(content))
    parts = [
        part("the mail's own text", filename=""),
        part(content, attachment_id="other"),
        part(attachment_id="kept"),
        part(attachment_id="lost"),
        part(data=encode_base64(content).rstrip("=")),
        part(data=""),
        # Intentionally invalid base64url.
        part(data="ab+/"),
        part(data="abcde==="),
    ]
    attachment_rows = [
        {"message_id": "m", "attachment_id": "kept", "data": encode_base64(content)},
        {
            "message_id": "m",
            "attachment_id": "other",
            "data": encode_base64("not this"),
        },
        {
            "message_id": "someone else",
            "attachment_id": "lost",
            "data": encode_base64("nor this"),
        },
    ]
    messages_df = build_mail_messages(
        spark, *[make_message("m", "", "2024-03-01", *parts)] * 2
    )
    extracted_df = attachments.extract_attachments(
        messages_df, table(spark, "mail_attachment", attachment_rows * 2)
    )
    digest = hashlib.sha256(content).hexdigest()
    assert collect_sorted_rows(
        extracted_df, "part_pos", "is_inline", "status", "content", "content_sha256"
    ) == [
        (1, True, "ok", content, digest),
        (2, False, "ok", content, digest),
        (3, False, "missing", None, None),
        (4, True, "ok", content, digest),
        (5, True, "ok", b"", hashlib.sha256().hexdigest()),
        (6, True, "undecodable", None, None),
        (7, True, "undecodable", None, None),
    ]


def test_latest_files_selects_last_valid_part_of_latest_message(spark):
    messages_df = build_mail_messages(
        spark,
        make_message("early", MAIN_SUBJECT_PREFIX, "2024-03-01T08:00", part("old")),
        make_message(
            "late",
            MAIN_SUBJECT_PREFIX,
            "2024-03-01T09:00",
            part("draft"),
            part("new"),
            part(data="!"),
        ),
        make_message("unrelated", "Lunch", "2024-03-01T10:00", part("menu")),
    )
    latest_files_df = attachments.latest_files(
        messages_df, table(spark, "mail_attachment", [])
    )
    assert collect_sorted_rows(latest_files_df, "file_name", "content", "replaced") == [
        ("us0_Complete_Report_2024-03-01.csv", b"new", 2)
    ]


def test_missing_or_rejected_file_has_no_fallback(spark):
    messages_df = build_mail_messages(
        spark,
        make_message(
            "near",
            MAIN_SUBJECT_PREFIX + "1 Mar 2024",
            "2024-03-01",
            make_usage_attachment(5),
            part("logo"),
        ),
        make_message(
            "far",
            MAIN_SUBJECT_PREFIX + "4 Mar 2024",
            "2024-03-04",
            make_usage_attachment(7),
        ),
        make_message("bare", "GovCloud Weekly Report on 2 Mar 2024", "2024-03-02"),
    )
    totals_df = selected_file_totals(
        chosen_files(messages_df, table(spark, "mail_attachment", []), [MARCH])
    )
    assert collect_sorted_rows(
        totals_df, "family", "message_id", "status", "licensed_users"
    ) == [
        ("ap1", None, "no_mail", 0),
        ("gov", "bare", "no_file", 0),
        ("us0", "near", "rejected", 0),
    ]


def test_week_is_late_only_if_all_deliveries_are_late(spark):
    messages_df = build_mail_messages(
        spark,
        make_message(
            "a", MAIN_SUBJECT_PREFIX + "11 Feb 2024", "2024-02-12", part("x"), part("y")
        ),
        make_message("b", MAIN_SUBJECT_PREFIX + "5 Feb 2024", "2024-02-20", part("x")),
        make_message("c", MAIN_SUBJECT_PREFIX + "12 Feb 2024", "2024-02-14", part("x")),
        make_message("d", MAIN_SUBJECT_PREFIX + "19 Feb 2024", "2024-02-19"),
    )
    attachments_df = table(spark, "mail_attachment", [])
    weekly_status_df = attachments.delivery_gaps(
        messages_df, attachments_df, date(2024, 2, 7), date(2024, 2, 19)
    )
    assert collect_sorted_rows(
        weekly_status_df.where("family = 'us0'").drop("family")
    ) == [
        (date(2024, 2, 5), 2, 1, "on_time"),
        (date(2024, 2, 12), 1, 2, "late"),
        (date(2024, 2, 19), 0, None, "missing"),
    ]
