"""Tests for model holdout accuracy, absence of data leakage, and reproducibility."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from costloom.models import forecasts, propensity, segments
from costloom.operators.customers import CUSTOMER, customer_history
from costloom.operators.footprint import STORAGE_WORKLOADS, storage_footprint
from costloom.sources.tables import Tables
from tests import builders
from tests.builders import FEBRUARY, device, line, make_usage_row
from tests.support import get_data_folder, collect_sorted_rows

CUTOFF_DATE = date(2024, 1, 7)


@pytest.fixture
def sample(spark):
    return Tables.in_folder(spark, get_data_folder("sf0.1"))


def area_under_roc(scores, labels):
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


@pytest.mark.parametrize(
    "outcome", [propensity.CHURN, propensity.CONVERSION], ids=lambda o: o.name
)
def test_propensity_auc_is_within_baseline_tolerance_without_leakage(sample, outcome):
    history_df = customer_history(sample.usage_snapshot)
    scores_pdf = (
        propensity.score_customers(history_df, CUTOFF_DATE, outcome)
        .orderBy(*CUSTOMER)
        .toPandas()
    )
    baseline_scores = (
        scores_pdf.activity if outcome.rises_with_activity else -scores_pdf.activity
    )
    labels = scores_pdf[outcome.name]
    assert scores_pdf.score.between(0, 1).all()
    assert (
        area_under_roc(scores_pdf.score, labels)
        >= area_under_roc(baseline_scores, labels) - 0.03
    )

    train_df = history_df.where(col("snapshot_date") <= CUTOFF_DATE).repartition(5)
    no_holdout_pdf = (
        propensity.score_customers(train_df, CUTOFF_DATE, outcome)
        .orderBy(*CUSTOMER)
        .toPandas()
    )
    assert not no_holdout_pdf[outcome.name].any()
    np.testing.assert_allclose(
        no_holdout_pdf.score, scores_pdf.score, rtol=0, atol=1e-6
    )


def test_scores_default_to_activity_baseline_and_learn_from_one_example(spark):
    rows = [
        make_usage_row(1, "2024-01-01", licensed_users="4", active_users="1"),
        make_usage_row(1, "2024-02-01", "Expired"),
        make_usage_row(2, "2024-01-07", licensed_users="Unlimited", active_users="1"),
        make_usage_row(3, "2023-12-01"),
        make_usage_row(3, "2024-01-01", "Suspended"),
    ]

    def compute_churn_scores(usage_rows):
        history_df = customer_history(
            builders.table(spark, "usage_snapshot", usage_rows)
        )
        return collect_sorted_rows(
            propensity.score_customers(history_df, CUTOFF_DATE, propensity.CHURN)
        )

    baseline_scores = compute_churn_scores(rows)
    assert baseline_scores == [
        ("us0", 1, 0.25, True, pytest.approx(1 / (1 + np.exp(-1)))),
        ("us0", 2, 0, False, pytest.approx(1 / (1 + np.exp(-2)))),
    ]
    idle_retained_customer = make_usage_row(4, "2023-10-01")
    assert (
        compute_churn_scores([*rows, idle_retained_customer])[1][-1]
        < baseline_scores[1][-1] - 0.1
    )
    assert compute_churn_scores([]) == []


def test_cost_forecast_beats_naive_baseline_without_leakage(sample):
    billing_df = sample.billing_line
    forecast_pdf = (
        forecasts.account_cost_forecast(billing_df, FEBRUARY)
        .orderBy("linked_account")
        .toPandas()
    )
    actual = forecast_pdf.actual_cost.astype(float)
    assert (forecast_pdf.forecast_cost >= 0).all()
    assert (forecast_pdf.forecast_cost - actual).abs().sum() < (
        forecast_pdf.naive_cost - actual
    ).abs().sum()

    train_df = billing_df.where(col("usage_date") < FEBRUARY)
    no_holdout_pdf = (
        forecasts.account_cost_forecast(train_df, FEBRUARY)
        .orderBy("linked_account")
        .toPandas()
    )
    np.testing.assert_allclose(
        no_holdout_pdf.forecast_cost, forecast_pdf.forecast_cost, rtol=1e-9
    )


def test_forecast_defaults_to_previous_month_and_learns_from_one_example(spark):
    rows = [
        line(62, "2024-01-02"),
        line(5),
        line(None, "2023-09-02", linked_account="dormant"),
        line(-31, "2024-01-02", linked_account="negative"),
        line(9, linked_account="new"),
    ]
    forecast_df = forecasts.account_cost_forecast(
        builders.table(spark, "billing_line", rows), FEBRUARY
    )
    assert collect_sorted_rows(forecast_df) == [
        ("A", 5, 58, 58),
        ("dormant", 0, 0, 0),
        ("negative", 0, -29, 0),
    ]

    doubling_cost_rows = [
        line(31, "2023-12-02", linked_account="B"),
        line(62, "2024-01-02", linked_account="B"),
    ]
    billing_df = builders.table(spark, "billing_line", [*rows, *doubling_cost_rows])
    assert (
        collect_sorted_rows(forecasts.account_cost_forecast(billing_df, FEBRUARY))[0][
            -1
        ]
        > 70
    )
    assert forecasts.account_cost_forecast(billing_df.limit(0), FEBRUARY).isEmpty()


def test_forecast_matches_naive_baseline_for_constant_daily_costs(spark):
    billing_df = spark.range(40 * 153).selectExpr(
        "string(id % 40) AS linked_account",
        "date_add(DATE '2023-09-01', int(id div 40)) AS usage_date",
        "'Usage' AS record_type",
        "CAST(id % 40 + 1 AS decimal(28,10)) AS net_amortized_cost",
    )
    forecast_pdf = forecasts.account_cost_forecast(billing_df, FEBRUARY).toPandas()
    np.testing.assert_allclose(
        forecast_pdf.forecast_cost, forecast_pdf.naive_cost, rtol=1e-3
    )


def test_storage_forecast_ignores_invalid_values_and_clamps_at_zero(spark):
    sizes_by_customer = {
        1: ["10", "12", "NaN", "16", "18"],
        2: ["9", "7", "5", "3"],
        3: ["1", "2", "3", "0"],
    }
    rows = [
        make_usage_row(customer_id, f"2024-01-0{day}", used_storage_gb=size)
        for customer_id in sizes_by_customer
        for day, size in enumerate(sizes_by_customer[customer_id], 1)
    ]
    history_df = customer_history(builders.table(spark, "usage_snapshot", rows))
    assert collect_sorted_rows(
        forecasts.storage_growth_forecast(history_df, date(2024, 1, 11))
    ) == [
        ("us0", 1, 4, pytest.approx(2), pytest.approx(30)),
        ("us0", 2, 4, pytest.approx(-2), 0),
    ]


def test_segmentation_converges_and_is_reproducible(sample):
    footprint_df = storage_footprint(sample)
    segmentation = segments.segment_tenants(footprint_df)
    members_pdf = (
        segmentation.members.toPandas().set_index(["shard", "customerid"]).sort_index()
    )
    sizes_pdf = (
        footprint_df.where("stored_bytes > 0")
        .toPandas()
        .astype({"stored_bytes": float})
    )
    sizes_pdf = sizes_pdf.pivot(
        index=["shard", "customerid"], columns="workload", values="stored_bytes"
    )
    profiles_pdf = sizes_pdf.div(sizes_pdf.sum(axis=1), axis=0).fillna(0)[
        list(STORAGE_WORKLOADS)
    ]
    expected_centers = profiles_pdf.groupby(members_pdf.segment).mean().to_numpy()
    distances = np.linalg.norm(
        profiles_pdf.to_numpy()[:, None] - expected_centers, axis=2
    )

    assert sorted(set(members_pdf.segment)) == list(range(6))
    assigned_center_distances = distances[
        np.arange(len(members_pdf)), members_pdf.segment
    ]
    np.testing.assert_allclose(
        members_pdf.distance, assigned_center_distances, rtol=0, atol=1e-9
    )
    assert (distances.argmin(axis=1) == members_pdf.segment).mean() >= 0.98
    centers_pdf = segmentation.centers.orderBy("segment").toPandas()
    np.testing.assert_allclose(
        centers_pdf[list(STORAGE_WORKLOADS)], expected_centers, atol=1e-9
    )
    assert list(centers_pdf["size"]) == list(members_pdf.groupby("segment").size())

    rerun_members_df = segments.segment_tenants(footprint_df.repartition(5)).members
    columns = ("shard", "customerid", "segment")
    assert collect_sorted_rows(rerun_members_df, *columns) == collect_sorted_rows(
        segmentation.members, *columns
    )


def test_segment_count_does_not_exceed_distinct_profile_count(spark):
    devices = [device(1, 1, fstotalu=5), device(1, 2, fstotalu=9), device(1, 3, "ios")]
    footprint_df = storage_footprint(builders.make_tables(spark, device=devices))
    members_df = segments.segment_tenants(footprint_df).members
    (_, segment_1, _), (_, segment_2, _), (_, segment_3, _) = collect_sorted_rows(
        members_df.drop("shard", "stored_bytes")
    )
    assert segment_1 == segment_2 and {segment_1, segment_3} == {0, 1}
    assert segments.segment_tenants(footprint_df.limit(0)).members.isEmpty()
