"""The workload report: 29 tenant, seat and storage metrics, per shard and in total."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, when

from costloom.catalog import APP_PRODUCTS, APP_WORKLOADS
from costloom.functions.numbers import GIB_TYPE, total
from costloom.operators import workloads
from costloom.operators.endpoints import ENDPOINT_MEASURES, endpoint_figures
from costloom.operators.licenses import (
    LicenseHolders,
    seat_figures,
    summarize_holders,
    used_seats,
)
from costloom.operators.relational import literal_rows, union_all
from costloom.sources.tables import Tables

LICENSE_MEASURES = ("tenants", "licensed_users", "active_users")
ITEM_MEASURES = ("active", "gib")

# The measures reported for each subject.
FIGURES = {
    **{product.name: LICENSE_MEASURES for product in APP_PRODUCTS},
    **dict.fromkeys(APP_WORKLOADS, ITEM_MEASURES),
    "endpoint": ENDPOINT_MEASURES,
}


def _sum_measures(measures: Sequence[str]) -> list[Column]:
    return [
        total(name).cast(GIB_TYPE if name == "gib" else "bigint").alias(name)
        for name in measures
    ]


def sum_across_shards(metrics: DataFrame, *measures: str) -> DataFrame:
    """Return one row with the sum of each measure, or zeros if the input is empty.

    Distinct counts are also additive because IDs are never shared between shards.
    """
    return metrics.agg(*_sum_measures(measures))


def _app_figures(tables: Tables, license_holders: LicenseHolders) -> DataFrame:
    """Compute additive metrics by ``shard`` and ``subject`` (a product or a workload)."""
    seats = seat_figures(
        license_holders.commercial, used_seats(tables.seat_consumption)
    )
    devices = workloads.licensed_app_devices(tables, license_holders.commercial)
    return union_all(
        [
            seats.withColumnRenamed("product", "workload"),
            workloads.scale_by_license_rows(devices).drop("customerid"),
            workloads.all_resource_usage(tables.app_resource, license_holders.entitled),
        ]
    ).withColumnRenamed("workload", "subject")


def workload_report(tables: Tables, as_of: date) -> DataFrame:
    """Return items and storage per cloud-app workload, with its product's tenants and seats."""
    metrics = _app_figures(tables, summarize_holders(tables, as_of))
    subject_lookup = literal_rows(
        metrics.sparkSession,
        [
            {"product": product.name, "workload": workload, "subject": subject}
            for workload, product in APP_WORKLOADS.items()
            for subject in (workload, product.name)
        ],
        "product string, workload string, subject string",
    )
    rows = union_all(
        [subject_lookup, metrics.join(broadcast(subject_lookup), "subject")]
    )
    return rows.groupBy("product", "workload").agg(
        *_sum_measures(LICENSE_MEASURES + ITEM_MEASURES)
    )


def endpoint_report(tables: Tables, as_of: date) -> DataFrame:
    """Return one row with the five endpoint metrics summed across all shards."""
    return sum_across_shards(endpoint_figures(tables, as_of), *ENDPOINT_MEASURES)


def workload_figures(
    tables: Tables, as_of: date, shards: Sequence[str] = ()
) -> DataFrame:
    """Return one row per subject and measure, pivoted on ``shards``, with a ``total`` column."""
    license_holders = summarize_holders(tables, as_of)
    endpoint = endpoint_figures(tables, as_of, license_holders.endpoint)
    endpoint = endpoint.withColumn("subject", lit("endpoint"))
    wide = union_all([_app_figures(tables, license_holders), endpoint])
    amounts = wide.unpivot(["shard", "subject"], None, "measure", "amount").dropna(
        subset="amount"
    )
    expected_metrics = literal_rows(
        wide.sparkSession,
        [
            {"subject": key, "measure": name}
            for key, names in FIGURES.items()
            for name in names
        ],
        "subject string, measure string",
    )
    amount = col("amount")
    shard_cols = {shard: when(col("shard") == shard, amount) for shard in shards}
    return (
        union_all([expected_metrics, amounts])
        .groupBy("subject", "measure")
        .agg(
            *(
                total(v).cast(GIB_TYPE).alias(name)
                for name, v in {**shard_cols, "total": amount}.items()
            )
        )
    )
