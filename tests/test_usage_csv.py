import csv
import io
import random

from pyspark.sql.functions import concat, lit, repeat

from costloom.catalog import USAGE_HEADERS
from costloom.functions.encoding import decode_urlsafe_base64
from costloom.operators.relational import literal_rows
from costloom.operators.usage_csv import file_problems, file_totals, usage_records
from tests.builders import HEADER, encode_base64
from tests.support import collect_sorted_rows


def files(spark, *contents):
    rows = [
        {"file": file_id, "data": encode_base64(content)}
        for file_id, content in enumerate(contents)
    ]
    encoded_df = literal_rows(spark, rows, "file int, data string")
    return encoded_df.select("file", decode_urlsafe_base64("data").alias("content"))


def test_random_records_round_trip_through_csv_writer(spark):
    rng = random.Random(7)
    tokens = [
        "a",
        "é",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\\",
        "1",
        "'",
        "\N{GRINNING FACE}",
    ]
    contents, expected = [], []
    for file_id in range(150):
        headers = [*USAGE_HEADERS.values(), 'Notes, "misc"', "Extra"]
        rng.shuffle(headers)
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            headers,
            lineterminator=rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writeheader()
        for record_no in range(1, rng.randrange(8)):
            row = {h: "".join(rng.choices(tokens, k=rng.randrange(4))) for h in headers}
            writer.writerow(row)
            expected.append(
                (file_id, record_no, *(row[h] or None for h in USAGE_HEADERS.values()))
            )
        body = rng.choice([buffer.getvalue(), buffer.getvalue().rstrip("\r\n")])
        contents.append(body.encode(rng.choice(["utf-8", "utf-8-sig"])))
    assert (
        collect_sorted_rows(usage_records(files(spark, *contents), ["file"]))
        == expected
    )


def test_malformed_records_are_parsed_permissively(spark):
    content = f'\n{HEADER},Customer State\n5" disk,a\\,1,2,3,4,ignored,surplus\nshort\n""\n \n'
    assert collect_sorted_rows(usage_records(files(spark, content), [])) == [
        (1, '5" disk', "a\\", "1", "2", "3", "4"),
        (2, "short", None, None, None, None, None),
        (3, None, None, None, None, None, None),
        (4, " ", None, None, None, None, None),
    ]


def test_invalid_file_is_rejected_entirely_with_reason(spark):
    valid_csv = f"{HEADER}\nActive,Paid,1,1,1,1\n"
    # Intentionally corrupted files.
    invalid_df = files(
        spark,
        valid_csv.encode() + b"\xff",
        valid_csv + 'Active,"Paid"",1\nActive,Paid,1\n',
        valid_csv.replace("Customer Type", "customer type"),
        "\N{ZERO WIDTH NO-BREAK SPACE}\r\n",
        HEADER,
    )
    assert collect_sorted_rows(file_problems(invalid_df, ["file"])) == [
        (0, "rejected", "invalid UTF-8"),
        (1, "rejected", "unclosed quote"),
        (2, "rejected", "missing header: Customer Type"),
        (3, "rejected", "empty file"),
        (4, "header_only", "no records"),
    ]
    assert usage_records(invalid_df, ["file"]).isEmpty()
    assert (
        collect_sorted_rows(
            file_totals(invalid_df, ["file"]), "paid_count", "licensed_users"
        )
        == [(0, 0)] * 5
    )


def test_large_files_and_long_fields_are_not_truncated(spark):
    long_field = concat(lit(',"'), repeat(lit('x"",\n'), 200_000), lit('"\n'))
    text = concat(
        lit(f"{HEADER}\nActive,Paid,1,0,0,0"),
        long_field,
        repeat(lit("Active,Paid,1,0,0,0\n"), 50_000),
    )
    large_file_df = spark.range(1).select(text.cast("binary").alias("content"))
    assert collect_sorted_rows(usage_records(large_file_df, []), "record_no") == [
        (n + 1,) for n in range(50_001)
    ]
    totals_df = file_totals(large_file_df, [])
    assert collect_sorted_rows(totals_df, "reason", "paid_count", "licensed_users") == [
        (None, 50_001, 50_001)
    ]
