"""Tests for reading usage folders in parallel and loading them into the customer history."""

import random
from datetime import date

from pyspark.sql.functions import spark_partition_id

from costloom import cli
from costloom.catalog import USAGE_HEADERS
from costloom.operators import csv_lines
from costloom.operators.usage_csv import file_problems, usage_records
from costloom.plans.customer_history import history_table, load_usage_folder
from costloom.plans.loads import parse_usage_folder
from costloom.queries.usage import customer_movements
from costloom.sources.stored import load_table
from costloom.sources.usage_folder import read_usage_lines
from tests.builders import HEADER
from tests.support import collect_sorted_rows

FIRST, SECOND = (f"us0_Complete_Report_2024-01-0{day}.csv" for day in (1, 8))


def write_usage_folder(path, contents):
    path.mkdir()
    for name, content in contents.items():
        (path / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(path)


def test_parsing_file_splits_matches_parsing_whole_files(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.files.maxPartitionBytes", "3000")
    configure("spark.sql.files.openCostInBytes", "0")
    monkeypatch.setattr(csv_lines, "LINES_PER_RUN", 3)
    # Intentionally corrupted files with randomly placed quotes, commas and line breaks.
    rng = random.Random(1)
    tokens = ["a", "é", ",", ",", '"', '""', ',"', '",', "\n", "\r\n", "\n\n"]
    contents = {
        f"{n}+ %.csv": (
            rng.choice(["", "﻿", "\r\n"])
            + rng.choice([HEADER, f'"x\ny",{HEADER}', HEADER[1:]])
            + "".join(
                ["\n", *rng.choices(tokens, k=4000 if n < 6 else rng.randrange(40))]
            )
            + 'ends any quote"' * (n < 40)
        ).encode()
        + rng.choice([b""] * 9 + [b"\xff"])
        for n in range(120)
    }
    parsed = parse_usage_folder(spark, write_usage_folder(tmp_path / "files", contents))
    whole_files_df = spark.createDataFrame(
        contents.items(), "file_name string, content binary"
    )
    records = collect_sorted_rows(
        parsed.records, "file_name", "record_no", *USAGE_HEADERS
    )
    assert len(records) > 500 and records == collect_sorted_rows(
        usage_records(whole_files_df, ["file_name"])
    )
    assert collect_sorted_rows(parsed.problems) == collect_sorted_rows(
        file_problems(whole_files_df, ["file_name"])
    )


def test_large_file_is_split_across_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "500k")
    rows = "".join(f'Active,"Pa\nid",{n},1,2,3\n' for n in range(1, 120_001))
    folder = write_usage_folder(tmp_path / "files", {"long.csv": f"{HEADER}\n{rows}"})
    assert (
        read_usage_lines(spark, folder).select(spark_partition_id()).distinct().count()
        > 5
    )
    is_parsed_correctly = "licensed_users = record_no AND customer_type = 'Pa\\nid'"
    assert (
        parse_usage_folder(spark, folder).records.where(is_parsed_correctly).count()
        == 120_000
    )


def test_lines_are_assembled_into_records_without_shuffle(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    original_materialize = csv_lines.materialize
    plans = {}

    def materialize_spy(df, purpose):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return original_materialize(df, purpose)

    monkeypatch.setattr(csv_lines, "materialize", materialize_spy)
    expected = [f'{n},"' + "\n" * (n % 4) + '"' for n in range(100)]
    folder = write_usage_folder(tmp_path / "files", {"a.csv": "\n\n".join(expected)})
    records_df = csv_lines.split_files(read_usage_lines(spark, folder)).records
    assert sorted(collect_sorted_rows(records_df, "record_no", "record")) == list(
        enumerate(expected)
    )
    assert "Exchange" not in plans["csv-lines"] and "Sort" not in plans["csv-lines"]


def test_loads_usage_folder_into_customer_history(spark, tmp_path):
    raw_ids = ["007", " +7 ", "1.0", "", str(2**63)]
    first_file_rows = "".join(
        f'{raw_id},Active,Paid,{n},1,2,junk,"Ünï\nCo",eu,,x\n'
        for n, raw_id in enumerate(raw_ids)
    )
    contents = {
        FIRST: f"Customer ID,{HEADER},Customer Name,Region,Notes,Region\n{first_file_rows}",
        SECOND: f"{HEADER},Customer ID\nActive,Paid,5,1,2,3,7\n",
        "copy.csv": f"{HEADER},Customer ID\nActive,Paid,5,1,2,3,8\n",
    }
    output_dir = f"{tmp_path}/out"
    args = [
        "--files",
        write_usage_folder(tmp_path / "all", contents),
        "--output",
        output_dir,
    ]
    assert cli.main(["load-usage-files", *args]) == 0
    columns = (
        "customerid",
        "licensed_users",
        "s3_usage_gb",
        "customer_name",
        "further_columns",
    )
    assert collect_sorted_rows(history_table(spark, output_dir).read(), *columns) == [
        (7, 1, 0, "Ünï\nCo", [("Region", "eu"), ("Notes", None)]),
        (7, 5, 3, None, []),
    ]
    assert collect_sorted_rows(
        customer_movements(spark, output_dir), "kept", "resized_seats"
    ) == [(1, 4)]
    unidentified_df = load_table(spark, f"{output_dir}/unidentified_records")
    assert collect_sorted_rows(unidentified_df, "file_name", "record_no") == [
        (FIRST, 3),
        (FIRST, 4),
        (FIRST, 5),
    ]
    unusable_df = load_table(spark, f"{output_dir}/unusable_files")
    assert collect_sorted_rows(unusable_df, "file_name", "status") == [
        ("copy.csv", "irregular")
    ]

    reloaded_df = load_usage_folder(
        spark, write_usage_folder(tmp_path / "again", {FIRST: HEADER}), output_dir
    )
    assert collect_sorted_rows(reloaded_df, "snapshot_date") == [(date(2024, 1, 8),)]
