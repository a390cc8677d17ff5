"""Tests for the physical plan and stored output of the customer history load."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import input_file_name

from costloom.operators import customers
from costloom.plans import customer_history
from costloom.plans.customer_history import load_history
from costloom.session import materialize
from costloom.sources.stored import load_table
from tests.builders import make_usage_row, table
from tests.support import collect_sorted_rows

DAYS = ["2024-01-01", "2024-01-08", "2024-01-15"]


def materialize_usage_snapshots(spark, rows):
    return materialize(table(spark, "usage_snapshot", rows).repartition(4), "usage")


@pytest.fixture
def write_plans(monkeypatch):
    """Capture the physical plan of each DataFrame written to Parquet."""
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_load_shuffles_once_and_splits_large_files(
    spark, tmp_path, monkeypatch, write_plans
):
    monkeypatch.setattr(customers, "LISTINGS_PER_TASK", 200)
    rows = [
        make_usage_row(n, day)
        for day, row_count in zip(DAYS, (100, 3000, 100))
        for n in range(row_count)
    ]
    rows += [make_usage_row(None, DAYS[0]) for _ in range(1000)]
    history_df = load_history(materialize_usage_snapshots(spark, rows), str(tmp_path))
    assert write_plans[-1].count(" Exchange ") == 1
    rows_per_file = [
        row_count
        for _, row_count in history_df.groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 3200 and max(rows_per_file) < 300
    assert len(rows_per_file) < max(16, spark.sparkContext.defaultParallelism) + len(
        DAYS
    )


def test_skewed_customer_key_is_aggregated_before_shuffle(
    spark, tmp_path, monkeypatch, write_plans
):
    monkeypatch.setattr(customer_history, "LISTINGS_PER_TASK", 1000)
    rows = [
        make_usage_row(n if n % 5 else 0, DAYS[0], licensed_users=str(n))
        for n in range(5000)
    ]
    history_df = load_history(materialize_usage_snapshots(spark, rows), str(tmp_path))
    assert "partial_max_by" in write_plans[-1].rpartition("Exchange")[2]
    assert history_df.count() == 4001
    assert collect_sorted_rows(
        history_df.where("customerid = 0"), "licensed_users"
    ) == [(4995,)]


def test_load_matches_history_operator_on_dirty_rows(spark, tmp_path):
    rows = [make_usage_row(n, day) for day in DAYS for n in range(10, 110)]
    rows += [
        make_usage_row(1, DAYS[0], licensed_users="5"),
        make_usage_row(1, DAYS[0], None),
    ]
    rows += [make_usage_row(2, DAYS[0], licensed_users="1e3")] * 2
    rows += [make_usage_row(3, DAYS[0], row_id=None), make_usage_row(None, DAYS[0])]
    rows += [make_usage_row(None, "2024-01-22"), make_usage_row(5, "", file_name=None)]
    rows += [make_usage_row(4, "2024-02-30"), make_usage_row(None, "2024-02-30")]
    usage_df = materialize_usage_snapshots(spark, rows)
    history_df = load_history(usage_df, str(tmp_path))
    assert collect_sorted_rows(history_df) == collect_sorted_rows(
        customers.customer_history(usage_df)
    )
    edge_case_rows = collect_sorted_rows(
        history_df.where("customerid < 10"), "customerid", "is_live", "licensed_users"
    )
    assert edge_case_rows == [(1, False, 0), (2, True, 1000), (3, False, 0)]
    irregular_files = collect_sorted_rows(
        load_table(spark, f"{tmp_path}/irregular_files")
    )
    assert irregular_files == [(None, 1), ("us0_Complete_Report_2024-02-30.csv", 2)]


def test_empty_load_leaves_history_unchanged(spark, tmp_path):
    usage_df = materialize_usage_snapshots(spark, [make_usage_row(1, DAYS[0])])
    for batch_df in (
        usage_df,
        usage_df.limit(0),
        usage_df.where("customerid = 2"),
        materialize_usage_snapshots(spark, []),
    ):
        assert collect_sorted_rows(
            load_history(batch_df, str(tmp_path)), "customerid"
        ) == [(1,)]
