"""Test reading billing exports across input splits. Malformed records are intentional."""

import csv
import io
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from costloom.operators import csv_lines
from costloom.plans.loads import load_billing_export
from costloom.sources.billing_export import read_billing_export
from costloom.sources.filesystem import read_lines
from costloom.sources.schemas import SCHEMAS
from costloom.sources.stored import load_table
from costloom.sources.tables import billing_table, read_billing_table
from costloom.sources.validation import InputError
from tests.support import collect_sorted_rows

HEADER = ",".join(SCHEMAS["billing_line"])


def record(cost: object, resource_id: str = "", day: str = "2024-02-01") -> str:
    return f'A,{day},,S,Usage,,,,{resource_id},"{{""env"":""x""}}",1,{cost},2024-02-02T00:00:00Z'


def write_billing_export(path, *records, header=HEADER):
    path.write_bytes("\r\n".join([header, *records]).encode())
    return str(path)


@pytest.fixture
def small_splits(configure):
    configure("spark.sql.files.maxPartitionBytes", "20000")
    configure("spark.sql.files.openCostInBytes", "0")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")


def test_split_read_matches_sequential_csv_reader(
    spark, tmp_path, small_splits, monkeypatch
):
    monkeypatch.setattr(csv_lines, "LINES_PER_RUN", 5)
    rng, expected = random.Random(0), []
    tokens = ["a", "é", ",", "\n", "\r\n", "\n\n", '"', '""', ',"', '",']
    for file_index, quote_weight in enumerate([1, 0.02, 0.0001, 0]):
        body = "".join(rng.choices(tokens, [1] * 6 + [quote_weight] * 4, k=40_000))
        text = "\n" * file_index + f'head\n{body}ends any quote"'
        (tmp_path / f"{file_index}.csv").write_bytes(text.encode())
        rows = filter(None, csv.reader(io.StringIO(text, newline="")))
        expected += [
            (f"{file_index}.csv", i == 0, fields) for i, fields in enumerate(rows)
        ]
    records_df = csv_lines.unordered_records(read_lines(spark, str(tmp_path))).where(
        "NOT is_cut_off"
    )
    assert sorted(expected) == sorted(
        (name[-5:], is_header, *csv.reader(io.StringIO(text, newline="")))
        for name, is_header, text in collect_sorted_rows(
            records_df, "file_name", "is_header", "record"
        )
    )


def test_single_export_is_read_in_parallel_with_minimal_shuffle(
    spark, tmp_path, small_splits, monkeypatch
):
    original_walk, row_counts = csv_lines._walk, []
    monkeypatch.setattr(
        csv_lines,
        "_walk",
        lambda df: row_counts.append(df.count()) or original_walk(df),
    )
    embedded_record = "A,2024-02-01,,S,Usage,,,,,,1,-1,2024-02-02T00:00:00Z"
    multiline_ids = {
        n: f'say "{n}"\r\n{embedded_record}\n\nend' for n in range(0, 3000, 100)
    }
    records = [
        record(
            n,
            (
                '"' + multiline_ids[n].replace('"', '""') + '"'
                if n in multiline_ids
                else ""
            ),
        )
        for n in range(3000)
    ]
    records[1501], records[2501] = "cut,off", record("n/a", '"two\nlines"')
    export_path = write_billing_export(tmp_path / "export.csv", *records)
    assert (
        read_lines(spark, export_path).select(spark_partition_id()).distinct().count()
        > 10
    )

    loaded_df = load_billing_export(spark, export_path, f"{tmp_path}/out")
    expected = [(n, multiline_ids.get(n)) for n in range(3000) if n not in (1501, 2501)]
    assert (
        collect_sorted_rows(loaded_df, "net_amortized_cost", "resource_id") == expected
    )
    rejects = collect_sorted_rows(
        load_table(spark, f"{tmp_path}/out/billing_rejects"), "problem"
    )
    assert rejects == [("invalid net_amortized_cost",), ("wrong number of fields",)]
    assert row_counts[0] < 150


def test_load_has_low_write_amplification(spark, tmp_path, small_splits, monkeypatch):
    original_write = DataFrameWriter.parquet
    row_counts = {}

    def write_and_count_rows(writer, path):
        original_write(writer, path)
        for file in Path(path.removeprefix("file:")).rglob("*.parquet"):
            row_counts[file] = pq.read_metadata(file).num_rows

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_rows)
    records = [record(n, "" if n % 500 else '"two\nlines"') for n in range(3000)]
    export_path = write_billing_export(tmp_path / "export.csv", *records)
    assert load_billing_export(spark, export_path, f"{tmp_path}/out").count() == 3000
    assert sum(row_counts.values()) < 3100
    version_dir = tmp_path / "out/billing_line/version=000000001"
    assert [partition.name for partition in version_dir.glob("*=*")] == [
        "usage_month=2024-02-01"
    ]


@pytest.mark.parametrize(
    "ending", [[], [record(1, '"a\n\nb"', "2024-03-01"), 'A,"open', "B,more"]]
)
def test_load_matches_direct_read_for_edge_case_records(
    spark, tmp_path, small_splits, ending
):
    unquoted = "A,2024-01-01,,S,Usage,,,,,,,,2024-01-02T00:00:00Z"
    edge_cases = [
        "",
        "," * 12,
        "cut,off",
        record("n/a"),
        record("", '""'),
        record(1),
        record(1),
    ]
    records = [*edge_cases, *[unquoted] * 1000, *edge_cases, *ending]
    export_path = write_billing_export(tmp_path / "export.csv", *records)
    load_billing_export(spark, export_path, f"{tmp_path}/out")
    export_df = read_billing_export(spark, export_path)
    stored_rows = collect_sorted_rows(
        billing_table(spark, f"{tmp_path}/out").read(), *export_df.columns
    )
    assert stored_rows == collect_sorted_rows(export_df)
    assert len(stored_rows) == len(records) - records.count("")


def test_load_with_invalid_header_leaves_table_unchanged(spark, tmp_path):
    load_billing_export(
        spark, write_billing_export(tmp_path / "a", record(1)), f"{tmp_path}/out"
    )
    invalid_export = write_billing_export(
        tmp_path / "renamed.csv", record(2), header=HEADER.replace("tags", "notes")
    )
    with pytest.raises(InputError, match="renamed.csv"):
        load_billing_export(spark, invalid_export, f"{tmp_path}/out")
    assert collect_sorted_rows(
        read_billing_table(spark, f"{tmp_path}/out"), "net_amortized_cost"
    ) == [(1,)]


def test_unclosed_quote_rejects_each_remaining_line(spark, tmp_path):
    export_path = write_billing_export(
        tmp_path / "export.csv", record(1), 'A,"open', "B,more"
    )
    assert collect_sorted_rows(
        read_billing_export(spark, export_path), "problem", "record"
    ) == [(None, None), ("unclosed quote", 'A,"open'), ("unclosed quote", "B,more")]


def test_header_mismatch_raises_input_error(spark, tmp_path):
    write_billing_export(
        tmp_path / "good.csv",
        record(1),
        header="\ufeff" + HEADER.replace("tags", '"Tags"'),
    )
    assert read_billing_export(spark, str(tmp_path)).count() == 1
    write_billing_export(
        tmp_path / "swapped.csv", record(1), header=",".join(sorted(HEADER.split(",")))
    )
    with pytest.raises(InputError, match="swapped.csv"):
        read_billing_export(spark, str(tmp_path))


def test_rejects_are_retained_until_month_or_export_is_reloaded(spark, tmp_path):
    def load_and_get_rejects(name, *records):
        load_billing_export(
            spark, write_billing_export(tmp_path / name, *records), f"{tmp_path}/out"
        )
        rejects_df = load_table(spark, f"{tmp_path}/out/billing_rejects")
        rows = collect_sorted_rows(rejects_df, "export", "usage_month")
        return [(export_path.rpartition("/")[2], month) for export_path, month in rows]

    expected = [("a", None), ("a", date(2024, 1, 1))]
    assert (
        load_and_get_rejects(
            "a", record("n/a", day="2024-01-09"), record(1, day="soon")
        )
        == expected
    )
    assert load_and_get_rejects("b", record(1)) == expected
    assert load_and_get_rejects("c", record(1, day="2024-01-31")) == expected[:1]
    assert load_and_get_rejects("a") == []
