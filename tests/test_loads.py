import json
from datetime import date
from hashlib import sha512
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from costloom.operators.billing import billing_period
from costloom.operators.relational import literal_rows
from costloom.plans import loads
from costloom.sources.billing_export import write_billing_export
from costloom.sources.schemas import SCHEMAS, SHARDED_TABLES
from costloom.sources.shards import (
    Location,
    load_shard_map,
    read_sharded,
    read_sharded_tables,
)
from costloom.sources.stored import load_table
from costloom.sources.tables import Tables
from costloom.sources.usage_folder import write_usage_folder
from costloom.sources.validation import InputError
from tests.builders import FEBRUARY, HEADER, line, make_message, part, table, tenant
from tests.support import get_data_folder, collect_sorted_rows

BILLING_COLUMNS = list(SCHEMAS["billing_line"])


def test_billing_export_round_trip_is_lossless(spark, tmp_path, configure):
    configure("spark.sql.session.timeZone", "Asia/Kolkata")
    edge_case_strings = [
        None,
        "",
        " padded ",
        'a, "b"',
        '""',
        "two\r\nlines\n",
        "back\\",
        "\\N",
        "#é",
    ]
    tags = [None, {}, {"service": None}, {"service": "", 'k"': "a,b\n"}]
    rows = [
        line(n, usage_type=text, resource_id=text)
        for n, text in enumerate(edge_case_strings)
    ]
    rows += [
        line(None, linked_account=f"T{n}", tags=value) for n, value in enumerate(tags)
    ]
    rows += [
        line("-123456789012345678.0000000001", posted_at="2024-02-11T01:02:03.456789Z")
    ] * 2
    source_df = table(spark, "billing_line", rows)
    write_billing_export(source_df, f"{tmp_path}/export")
    loaded_df = loads.load_billing_export(
        spark, f"{tmp_path}/export", f"{tmp_path}/out"
    )
    assert collect_sorted_rows(loaded_df, *BILLING_COLUMNS) == collect_sorted_rows(
        source_df
    )
    assert load_table(spark, f"{tmp_path}/out/billing_rejects").isEmpty()


def test_billing_load_overwrites_only_months_in_export(spark, tmp_path):
    exports = {"first": [line(1, "2024-01-05"), line(2), line(3)], "second": [line(4)]}
    for name, rows in exports.items():
        write_billing_export(table(spark, "billing_line", rows), f"{tmp_path}/{name}")
    for name in ("first", "second", "second"):
        loaded_df = loads.load_billing_export(
            spark, f"{tmp_path}/{name}", f"{tmp_path}/out"
        )
    assert collect_sorted_rows(loaded_df, "net_amortized_cost") == [(1,), (4,)]
    assert collect_sorted_rows(
        billing_period(loaded_df, FEBRUARY), "net_amortized_cost"
    ) == [(4,)]


@pytest.mark.parametrize("multi_line", [True, False])
def test_invalid_billing_records_are_quarantined(spark, tmp_path, multi_line):
    valid_record = "A,2024-02-01,,S,Usage,,,,,{},1,2.5,2024-02-02T00:00:00Z"
    # Intentionally malformed records.
    invalid_records = {
        "wrong number of fields": valid_record + ",surplus",
        "invalid usage_date": valid_record.replace("02-01", "02-30"),
        "invalid tags": valid_record.replace("{}", "{"),
        "invalid net_amortized_cost": valid_record.replace("2.5", "n/a"),
        "missing linked_account": valid_record[1:],
    }
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        "\n".join([",".join(BILLING_COLUMNS), valid_record, *invalid_records.values()])
    )
    loaded_df = loads.load_billing_export(
        spark, str(export_path), f"{tmp_path}/out", multi_line=multi_line
    )
    assert loaded_df.count() == 1
    rejects_df = load_table(spark, f"{tmp_path}/out/billing_rejects")
    rejects_by_reason = dict(collect_sorted_rows(rejects_df, "problem", "record"))
    assert rejects_by_reason.keys() == invalid_records.keys()
    assert "n/a" in rejects_by_reason["invalid net_amortized_cost"]


def test_large_dirty_export_is_read_once_and_cast_in_parallel(
    spark, tmp_path, monkeypatch
):
    record_template = "A,2024-02-01,,S,Usage,,,,{},{{}},1,2.5,2024-02-02T00:00:00Z"
    lines = (
        record_template.format(sha512(b"%d" % n).hexdigest()) for n in range(60_000)
    )
    export_path = tmp_path / "export.csv"
    # The last record is intentionally malformed.
    export_path.write_text("\n".join([",".join(BILLING_COLUMNS), *lines, "cut,off"]))
    original_set_aside = loads.set_aside

    def assert_no_csv_scan_and_quarantine(df, path):
        assert not any(name.endswith(".csv") for name in df.inputFiles())
        original_set_aside(df, path)

    monkeypatch.setattr(loads, "set_aside", assert_no_csv_scan_and_quarantine)
    loaded_df = loads.load_billing_export(spark, str(export_path), f"{tmp_path}/out")
    assert loaded_df.count() == 60_000
    assert len([name for name in loaded_df.inputFiles() if "2024-02-01" in name]) >= 3
    assert collect_sorted_rows(
        load_table(spark, f"{tmp_path}/out/billing_rejects"), "record"
    ) == [("cut,off",)]


def test_empty_export_loads_no_rows(spark, tmp_path):
    write_billing_export(table(spark, "billing_line", []), f"{tmp_path}/export")
    assert loads.load_billing_export(
        spark, f"{tmp_path}/export", f"{tmp_path}/out"
    ).isEmpty()


def test_shards_are_combined_by_column_name(spark, tmp_path):
    source_tables = Tables.in_folder(spark, get_data_folder("sf0.001"))
    toml_sections = []
    for name in SHARDED_TABLES:
        for shard, column_step in (("us0", 1), ("ap1", -1)):
            shard_df = source_tables[name].where(col("shard") == shard).drop("shard")
            shard_df.select(*shard_df.columns[::column_step]).write.parquet(
                f"{tmp_path}/{shard}/{name}"
            )
            toml_sections.append(
                f'[{shard}.{name}]\npath = "{tmp_path}/{shard}/{name}"'
            )
    (tmp_path / "shards.toml").write_text("\n".join(toml_sections))
    shard_map = load_shard_map(f"{tmp_path}/shards.toml")
    for name, combined_df in loads.combine_shards(
        spark, shard_map, f"{tmp_path}/out"
    ).items():
        assert collect_sorted_rows(combined_df) == collect_sorted_rows(
            source_tables[name]
        )


def test_reads_shard_from_jdbc_source(spark, tmp_path):
    """Use embedded Derby, which runs in-process and does not listen on a port."""
    spark._jvm.System.setProperty("derby.stream.error.file", f"{tmp_path}/derby.log")
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    source_df = table(
        spark, "tenant", [{**tenant(n), "tenant_name": f"t{n}"} for n in range(9)]
    )
    source_df.drop("shard").write.jdbc(url, "customers")
    partition_options = {
        "partitionColumn": "id",
        "lowerBound": 0,
        "upperBound": 9,
        "numPartitions": 3,
    }
    location = Location(
        "jdbc", {"url": url, "dbtable": "customers", **partition_options}
    )
    loaded_df = read_sharded(spark, {"us0": {"tenant": location}}, "tenant")
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(source_df)

    snapshot_df = read_sharded_tables(spark, {"us0": {"tenant": location}}).tenant
    source_df.drop("shard").write.jdbc(url, "customers", mode="append")
    assert collect_sorted_rows(snapshot_df) == collect_sorted_rows(source_df)


def test_unreadable_or_incomplete_shard_raises_input_error(spark, tmp_path):
    table(spark, "tenant", [tenant(1)]).drop("tenant_name").write.parquet(
        f"{tmp_path}/short"
    )
    for locations, error_pattern in [
        ({}, "no location"),
        ({"tenant": Location(options={"path": f"{tmp_path}/absent"})}, "cannot read"),
        (
            {"tenant": Location(options={"path": f"{tmp_path}/short"})},
            "lacks.*tenant_name",
        ),
    ]:
        with pytest.raises(InputError, match=error_pattern):
            read_sharded(spark, {"us0": locations}, "tenant")


def test_malformed_mail_lines_are_reported(spark, tmp_path):
    valid_line = json.dumps(
        make_message("m", " é ", "2024-03-01", part("x"), part("y", filename=""))
    )
    minimal_line = '{"message_id": "n", "internal_date_ms": 1}'
    # Intentionally malformed lines.
    malformed_lines = [
        valid_line[:-9],
        '{"message_id": "o", "internal_date_ms": "soon"}',
        '{"message_id":"p"}',
    ]
    (tmp_path / "mail.json").write_text(
        "\n".join([valid_line, valid_line, minimal_line, *malformed_lines])
    )
    index_df = loads.index_mail_archive(
        spark, f"{tmp_path}/mail.json", f"{tmp_path}/out"
    )
    indexed_rows = collect_sorted_rows(
        index_df, "message_id", "subject", "attachment_count"
    )
    assert indexed_rows == [("m", " é ", 1), ("n", "", 0)]
    rejects_df = load_table(spark, f"{tmp_path}/out/unreadable_mail")
    assert {
        text for (text,) in collect_sorted_rows(rejects_df, "unreadable_line")
    } == set(malformed_lines)


def test_each_usage_file_is_parsed_with_its_own_header(spark, tmp_path):
    reversed_header = ",".join(reversed(HEADER.split(",")))
    contents = {
        "us0_2024-03-01.csv": f"{HEADER}\nActive,Paid,1,2,3,4\n",
        "copy (1) 100%.csv": f"{reversed_header}\r\n4,3,2,1,Paid,Active\r\n",
        "empty.csv": "",
        "header.csv": HEADER,
        "logo.png": "not a table",
    }
    rows = [{"file_name": name, "text": text} for name, text in contents.items()]
    files_df = literal_rows(spark, rows, "file_name string, text string").selectExpr(
        "file_name", "binary(text) AS content"
    )
    usage_dir = f"{tmp_path}/usage files"
    assert write_usage_folder(files_df, usage_dir) == len(contents)
    assert {file.name: file.read_bytes() for file in Path(usage_dir).iterdir()} == dict(
        collect_sorted_rows(files_df)
    )
    with pytest.raises(FileExistsError):
        write_usage_folder(files_df, usage_dir)
    assert collect_sorted_rows(
        loads.scan_usage_folder(spark, usage_dir, f"{tmp_path}/out")
    ) == [
        ("copy (1) 100%.csv", None, "Active", "Paid", "1", "2", "3", "4"),
        ("us0_2024-03-01.csv", date(2024, 3, 1), "Active", "Paid", "1", "2", "3", "4"),
    ]
    assert collect_sorted_rows(
        load_table(spark, f"{tmp_path}/out/unusable_files"), "file_name", "status"
    ) == [
        ("empty.csv", "rejected"),
        ("header.csv", "header_only"),
        ("logo.png", "rejected"),
    ]
