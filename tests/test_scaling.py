"""Tests for physical plan properties that determine whether a job scales on a large cluster."""

import contextlib
import io
import re

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from costloom.operators import licenses
from costloom.operators.skew import (
    broadcast_if_small,
    lookup_join,
    with_global_row_number,
)
from costloom.plans import mail_ingest
from costloom.queries import billing, mail, monthly, tenants, usage, workloads
from costloom.session import materialize
from costloom.sources.bucketed import BucketedCopy
from costloom.sources.tables import Tables
from tests.support import get_data_folder, collect_sorted_rows


def get_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_query_plan(spark, query):
    return get_plan(query(spark, get_data_folder("sf0.001")))


def capture_materialized_plans(monkeypatch, module):
    """Return a list that collects the plan of each DataFrame the module materializes."""
    plans = []

    def materialize_spy(df, purpose):
        plans.append(get_plan(df))
        return materialize(df, purpose)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return plans


@pytest.fixture
def skewed(spark):
    """Return a skewed fact table (1/3 key 1, 1/3 null keys) and a lookup table of odd keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN int(id % 500) END AS key"
    facts_df = spark.range(9000, numPartitions=4).selectExpr("id", key_expr)
    return facts_df, spark.range(1, 500, 2).selectExpr("id AS key", "id * 2 AS value")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(no_broadcast, skewed, how):
    facts_df, lookup_df = skewed
    salted_df = lookup_join(facts_df, lookup_df, ["key"], how, rows_per_task=200)
    assert "_salt" in get_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_hot_and_null_keys_are_spread_across_partitions(
    configure, no_broadcast, skewed
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    joined_df = lookup_join(*skewed, ["key"], "left", rows_per_task=100)
    partition_sizes = collect_sorted_rows(
        joined_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < (9000 / 8,)


def test_only_small_tables_are_broadcast(spark, no_broadcast):
    facts_df = spark.range(100)
    lookup_df = spark.range(10)
    assert "Broadcast" in get_plan(
        facts_df.join(broadcast_if_small(lookup_df, max_rows=10), "id")
    )
    assert "Broadcast" not in get_plan(
        facts_df.join(broadcast_if_small(lookup_df, max_rows=9), "id")
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = with_global_row_number(spark.range(1000), [desc("id")])
    assert collect_sorted_rows(ranked_df) == [(n, 1000 - n) for n in range(1000)]


@pytest.mark.parametrize(
    "query",
    [
        workloads.shard_total,
        workloads.draft_cross_metrics,
        monthly.report_cells,
        mail.report_delivery_gaps,
        usage.customer_movements,
        billing.cost_movers,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow|InPandas", get_query_plan(spark, query)
    )


def test_cost_query_pushes_down_filters_and_prunes_columns(spark):
    plan = get_query_plan(spark, billing.public_cost)
    [pushed_filters] = re.findall("PushedFilters: (.*)", plan)
    assert all(
        name in pushed_filters
        for name in ("usage_date", "linked_account", "record_type")
    )
    [read_schema] = re.findall("ReadSchema: (.*)", plan)
    assert "tags" not in read_schema and "usage_quantity" not in read_schema


def test_monthly_reports_share_one_billing_scan(spark):
    assert (
        get_query_plan(spark, monthly.report_cells).count("billing_line.parquet") == 1
    )


def test_mail_selection_does_not_read_attachments(spark):
    [read_schema] = re.findall(
        "ReadSchema: (.*)", get_query_plan(spark, mail.nearest_report)
    )
    assert "mime_parts" not in read_schema


def test_attachment_extract_does_not_shuffle_payloads(spark):
    plan = get_query_plan(spark, mail.attachment_extract)
    aggregates = re.findall(r"Functions \[\d+\]: (.*)", plan)
    shuffle_inputs = re.findall(r"Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffle_inputs and not re.search(
        r"\b(data|content|payload)#", " ".join(aggregates + shuffle_inputs)
    )


@pytest.mark.parametrize(
    "query", [billing.cost_response_buckets, billing.last_group_value]
)
def test_response_is_parsed_once(spark, query):
    assert get_query_plan(spark, query).count('bytes_before":') == 1


@pytest.mark.parametrize("query", [tenants.top_tenants_by_storage, mail.nearest_report])
def test_window_group_limit_is_applied_before_shuffle(spark, query):
    assert re.search(r"row_number\(\), \d+, Partial", get_query_plan(spark, query))


def test_workload_metrics_scan_licenses_and_resources_once(spark, monkeypatch):
    materialized_plans = capture_materialized_plans(monkeypatch, licenses)
    plans = get_query_plan(spark, workloads.shard_total) + "".join(materialized_plans)
    for table_name in ("tenant_license", "app_resource", "tenant"):
        assert plans.count(f"/{table_name}.parquet") == 1


def test_only_report_attachments_are_decoded_and_each_is_split_once(
    spark, tmp_path, monkeypatch
):
    materialized_plans = capture_materialized_plans(monkeypatch, mail_ingest)
    tables = Tables.in_folder(spark, get_data_folder("sf0.001"))
    records_df = mail_ingest.parse_mailed_files(tables, str(tmp_path))
    [plan] = materialized_plans
    plan_after_scan = plan[plan.index("mail_attachment.parquet") :]
    assert plan_after_scan.index("Join type: LeftSemi") < plan_after_scan.index(
        "unbase64"
    )
    record_end_pattern = r"\r(?!\n)"
    assert (
        plan.count(record_end_pattern),
        get_plan(records_df).count(record_end_pattern),
    ) == (1, 0)


def test_bucketed_copy_lookup_reads_one_bucket(spark):
    bucket_df = BucketedCopy(spark.range(1600), "id").near(spark.range(7, 8))
    assert re.search(r"PartitionFilters: .*bucket", get_plan(bucket_df))
    assert (7,) in collect_sorted_rows(bucket_df) and bucket_df.count() < 200
