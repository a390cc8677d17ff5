"""Individual workload metrics across all shards. Each query reads only the tables it needs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costloom.catalog import GOOGLE, M365, Product
from costloom.operators import workloads
from costloom.operators.endpoints import endpoint_figures
from costloom.operators.licenses import endpoint_licenses, license_figures
from costloom.operators.unscoped import unscoped_usage
from costloom.operators.workload_figures import ITEM_MEASURES, sum_across_shards
from costloom.queries import SAMPLE_AS_OF
from costloom.sources.tables import Tables


def _aggregate_license_measure(
    spark: SparkSession, folder: str, as_of: date, product: Product, measure: str
) -> DataFrame:
    return sum_across_shards(
        license_figures(Tables.in_folder(spark, folder), as_of, [product]), measure
    )


def _aggregate_device_usage(
    spark: SparkSession, folder: str, as_of: date, workload: str
) -> DataFrame:
    usage = workloads.tenant_app_usage(
        Tables.in_folder(spark, folder), as_of, [workload]
    )
    return sum_across_shards(usage, *ITEM_MEASURES)


def _aggregate_resource_usage(
    spark: SparkSession, folder: str, as_of: date, workload: str
) -> DataFrame:
    usage = workloads.resource_usage(Tables.in_folder(spark, folder), as_of, [workload])
    return sum_across_shards(usage, *ITEM_MEASURES)


def _aggregate_groups_measure(
    spark: SparkSession, folder: str, measure: str
) -> DataFrame:
    return sum_across_shards(
        workloads.groups_usage(Tables.in_folder(spark, folder).app_resource), measure
    )


def _aggregate_endpoint_measure(
    spark: SparkSession, folder: str, as_of: date, measure: str
) -> DataFrame:
    return sum_across_shards(
        endpoint_figures(Tables.in_folder(spark, folder), as_of), measure
    )


def m365_tenants(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Count commercial Microsoft 365 licenses with seats."""
    return _aggregate_license_measure(spark, folder, as_of, M365, "tenants")


def m365_licensed_users(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Sum the seats on commercial Microsoft 365 licenses."""
    return _aggregate_license_measure(spark, folder, as_of, M365, "licensed_users")


def m365_active_users(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Count Microsoft 365 seats in use at commercial tenants."""
    return _aggregate_license_measure(spark, folder, as_of, M365, "active_users")


def exchange_usage(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Return the active mailbox count and storage usage for Exchange."""
    return _aggregate_device_usage(spark, folder, as_of, "exchange")


def onedrive_usage(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Return the active account count and storage usage for OneDrive."""
    return _aggregate_device_usage(spark, folder, as_of, "onedrive")


def sharepoint_usage(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Count configured SharePoint sites and sum storage across all enabled sites."""
    return _aggregate_resource_usage(spark, folder, as_of, "sharepoint")


def groups_active(spark: SparkSession, folder: str) -> DataFrame:
    """Count configured groups."""
    return _aggregate_groups_measure(spark, folder, "active")


def groups_storage(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the storage used by group metadata, planners and mailboxes."""
    return _aggregate_groups_measure(spark, folder, "gib")


def public_folder_usage(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Count configured public folders and sum storage across all public folders."""
    return _aggregate_resource_usage(spark, folder, as_of, "public_folders")


def google_tenants(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Count commercial Google licenses with seats."""
    return _aggregate_license_measure(spark, folder, as_of, GOOGLE, "tenants")


def google_licensed_users(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Sum the seats on commercial Google licenses."""
    return _aggregate_license_measure(spark, folder, as_of, GOOGLE, "licensed_users")


def google_active_users(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Count Google seats in use at commercial tenants."""
    return _aggregate_license_measure(spark, folder, as_of, GOOGLE, "active_users")


def gmail_usage(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Return the active mailbox count and storage usage for Gmail."""
    return _aggregate_device_usage(spark, folder, as_of, "gmail")


def gdrive_usage(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Return the active account count and storage usage for Google Drive."""
    return _aggregate_device_usage(spark, folder, as_of, "gdrive")


def shared_drive_usage(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Count configured shared drives and sum storage across all enabled shared drives."""
    return _aggregate_resource_usage(spark, folder, as_of, "shared_drives")


def endpoint_tenants(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Count unexpired endpoint licenses."""
    licenses = endpoint_licenses(Tables.in_folder(spark, folder).tenant_license, as_of)
    return licenses.selectExpr("count(*) AS tenants")


def endpoint_licensed_users(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Sum the seats on unexpired endpoint licenses."""
    licenses = endpoint_licenses(Tables.in_folder(spark, folder).tenant_license, as_of)
    return sum_across_shards(
        licenses.selectExpr("seats AS licensed_users"), "licensed_users"
    )


def endpoint_active_users(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Count enabled users with an endpoint device at licensed customers."""
    return _aggregate_endpoint_measure(spark, folder, as_of, "active_users")


def endpoint_active_devices(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Count users with an endpoint device at licensed customers, including disabled users."""
    return _aggregate_endpoint_measure(spark, folder, as_of, "active_devices")


def endpoint_storage(
    spark: SparkSession, folder: str, as_of: date = SAMPLE_AS_OF
) -> DataFrame:
    """Sum the storage used by enabled users' endpoint devices at licensed customers."""
    return _aggregate_endpoint_measure(spark, folder, as_of, "gib")


def device_usage_unscoped(spark: SparkSession, folder: str) -> DataFrame:
    """Return the enabled device count and storage usage across all platforms and customers."""
    usage = unscoped_usage(Tables.in_folder(spark, folder))
    return usage.where("subject = 'device'").drop("subject")


def resource_usage_unscoped(spark: SparkSession, folder: str) -> DataFrame:
    """Count configured resources and sum all resource storage by kind, across all customers."""
    return unscoped_usage(Tables.in_folder(spark, folder)).where("subject != 'device'")
