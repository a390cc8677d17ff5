"""Compare each query with its DuckDB reference SQL, where available, on the sample tables."""

from importlib import import_module

import pytest

from costloom.queries.index import all_queries
from costloom.queries.mail_sql import FILES_WITHOUT_RECORDS
from tests.rough_tables import write_dirty_tables
from tests.support import assert_same_table, get_data_folder, run_sql

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

# These queries return subsets or alternate views of results that other queries compute in full.
VIEWS = {
    name for name, query in QUERIES.items() if query.__module__.endswith(".figures")
} | {
    "endpoint_report",
    "gov_chart_report",
    "gov_monthly_report",
    "public_monthly_report",
    "usage_gov",
    "usage_public",
    "workload_figures_run",
    "workload_report",
    "workload_snapshot_publish",
}


@pytest.fixture(scope="module")
def rough_folder(tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("rough"))
    write_dirty_tables(get_data_folder("sf0.001"), data_dir)
    return data_dir


def check(spark, query_name, data_dir):
    assert_same_table(
        QUERIES[query_name](spark, data_dir).toArrow(),
        run_sql(SQL_STATEMENTS[query_name], data_dir),
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_result_matches_sql(spark, configure, name):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    check(spark, name, get_data_folder("sf0.01"))


@pytest.mark.parametrize("name", sorted(SQL_STATEMENTS.keys() - VIEWS))
def test_result_matches_sql_on_dirty_tables(spark, rough_folder, name):
    check(spark, name, rough_folder)


@pytest.mark.parametrize("name", ["shard_total", "referential_audit", "tenant_devices"])
def test_result_matches_sql_without_broadcast_joins(spark, no_broadcast, name):
    check(spark, name, get_data_folder("sf0.001"))


def test_unusable_files_match_files_without_records(spark):
    data_dir = get_data_folder("sf0.01")
    unusable_files_df = QUERIES["unusable_usage_files"](spark, data_dir).where(
        "reason IS NOT NULL"
    )
    assert_same_table(
        unusable_files_df.drop("reason").toArrow(),
        run_sql(FILES_WITHOUT_RECORDS, data_dir),
    )


def test_only_expected_queries_lack_full_reference_sql():
    assert QUERIES.keys() - SQL_STATEMENTS.keys() == {
        "account_cost_forecast",
        "approx_device_size_quantiles",
        "approx_platform_users",
        "cost_change_explanation",
        "eval_conversion_scores",
        "paid_churn_scores",
        "shared_cost_chargeback",
        "tenant_segments",
        "unusable_usage_files",
    }
