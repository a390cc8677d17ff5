"""Drill-down queries that return the detail rows underlying the workload metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costloom.operators import drilldown, licenses, workloads
from costloom.queries import SAMPLE_AS_OF
from costloom.sources.tables import Tables


def commercial_licenses(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Return unexpired commercial licenses for Microsoft 365 and Google."""
    return licenses.commercial_licenses(
        Tables.in_folder(spark, folder).tenant_license, as_of
    )


def endpoint_licenses(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Return unexpired endpoint licenses with a nonzero seat count."""
    return licenses.endpoint_licenses(
        Tables.in_folder(spark, folder).tenant_license, as_of
    )


def platform_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Return devices on the platforms covered by the reports, with their workload."""
    return drilldown.reported_devices(Tables.in_folder(spark, folder).device)


def tenant_licenses(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Return commercial cloud-app licenses that have a matching tenant record."""
    return drilldown.tenant_licenses(Tables.in_folder(spark, folder), as_of)


def tenant_consumption(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Return the seats counted as active users of a cloud-app product."""
    return drilldown.tenant_seats(Tables.in_folder(spark, folder), as_of)


def tenant_devices(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Return the mailboxes and drives that count toward a cloud-app workload."""
    return drilldown.tenant_devices(Tables.in_folder(spark, folder), as_of)


def entitled_resources(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Return the sites, teams, folders and drives covered by their customer's license."""
    tables = Tables.in_folder(spark, folder)
    resources = workloads.entitled_resources(
        tables.app_resource, tables.tenant_license, as_of
    )
    return resources.select(
        "shard",
        "customerid",
        "workload",
        "kind",
        "id",
        "configured",
        "enabled",
        "fstotalu",
    )


def team_conversations(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Return the conversation row count and size in bytes for each reported team."""
    return workloads.team_conversations(Tables.in_folder(spark, folder), as_of)


def endpoint_user_devices(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Return the users included in the endpoint user metrics, with a device count per user."""
    users = drilldown.licensed_endpoint_users(Tables.in_folder(spark, folder), as_of)
    return users.select("shard", "customerid", "user_id", "user_disabled", "devices")


def endpoint_usage_rows(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Return the devices included in the endpoint storage metric."""
    return drilldown.endpoint_usage_rows(Tables.in_folder(spark, folder), as_of)
