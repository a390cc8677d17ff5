"""Data quality checks on the operational tables and their impact on reported metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, max_by

from costloom.catalog import WORKLOAD_BY_KIND, PRODUCTS
from costloom.functions.labels import in_list_sql
from costloom.operators import workloads
from costloom.operators.customers import customer_history
from costloom.operators.endpoints import USER_KEY, endpoint_customers, endpoint_holders
from costloom.operators.graph import connected_components
from costloom.operators.licenses import (
    TENANT,
    commercial_licenses,
    commercial_tenants,
    tenant_ids,
)
from costloom.operators.relational import (
    literal_rows,
    totals_on_grid,
    union_all,
    explode_values,
)
from costloom.operators.skew import broadcast_if_small, lookup_join
from costloom.operators.usage import IS_PAYING, with_snapshot
from costloom.settings import DEFAULTS, Settings
from costloom.sources.schemas import SCHEMAS, SHARDED_TABLES
from costloom.sources.tables import Tables

REFERENTIAL_CHECKS = (
    "license_without_tenant",
    "user_without_tenant",
    "consumption_without_tenant",
    "device_without_tenant",
    "resource_without_tenant",
    "device_without_user",
    "device_other_customer",
    "conversation_without_team",
    "tenant_without_license",
    "license_repeated",
)


def overcount_audit(tables: Tables, as_of: date) -> DataFrame:
    """Compare each reported count with the distinct entity count that its name implies."""
    endpoint_counts_sql = """inline(array(
        struct('endpoint_tenants' AS figure, license_rows AS reported,
               bigint(license_rows > 0 AND customerid IS NOT NULL) AS corrected),
        struct('endpoint_devices' AS figure, users AS reported, devices AS corrected)))"""
    count_dfs = [
        commercial_tenants(tables, as_of).selectExpr(
            "concat(product, '_tenants') AS figure",
            "seated_rows AS reported",
            "bigint(seated_rows > 0) AS corrected",
        ),
        workloads.licensed_app_devices(
            tables, commercial_tenants(tables, as_of)
        ).selectExpr(
            "workload AS figure",
            "enabled_devices * license_rows AS reported",
            "enabled_devices AS corrected",
        ),
        workloads.team_conversations(tables, as_of)
        .where("is_configured")
        .selectExpr(
            "'teams' AS figure", "conversations AS reported", "1L AS corrected"
        ),
        endpoint_customers(
            tables, endpoint_holders(tables.tenant_license, as_of)
        ).selectExpr(endpoint_counts_sql),
    ]
    metrics = [f"{product.name}_tenants" for product in PRODUCTS]
    metrics += [*workloads.DEVICE_WORKLOADS, "teams", "endpoint_devices"]
    grid = literal_rows(
        count_dfs[0].sparkSession, [{"figure": m} for m in metrics], "figure string"
    )
    return totals_on_grid(grid, *count_dfs).withColumn(
        "difference", expr("reported - corrected")
    )


def _join_device_users(tables: Tables, how: str) -> DataFrame:
    users = tables.tenant_user.selectExpr(
        "shard", "id AS user_id", "customerid AS users_customer", "true AS has_user"
    )
    return lookup_join(tables.device, users, USER_KEY, how)


def referential_failures(tables: Tables) -> DataFrame:
    """Return rows that fail ``REFERENTIAL_CHECKS``, once per failed check, as JSON in ``record``.

    Identical license rows are deduplicated, and ``failing`` counts how many of them fail.
    """

    def format_failures(
        df: DataFrame, table: str, check_sql: str, count_sql: str = "1"
    ) -> DataFrame:
        return df.selectExpr(
            "shard",
            f"{check_sql} AS check_name",
            f"'{table}' AS table_name",
            f"to_json(struct({', '.join(SCHEMAS[table])})) AS record",
            f"bigint({count_sql}) AS failing",
        )

    tenants = tenant_ids(tables.tenant)
    resources = tables.app_resource
    tenant_checks = {
        "user_without_tenant": ("tenant_user", tables.tenant_user),
        "consumption_without_tenant": ("seat_consumption", tables.seat_consumption),
        "device_without_tenant": ("device", tables.device),
        "resource_without_tenant": (
            "app_resource",
            resources.where(in_list_sql("kind", WORKLOAD_BY_KIND)),
        ),
    }
    failures = [
        format_failures(lookup_join(df, tenants, TENANT, "anti"), table, f"'{check}'")
        for check, (table, df) in tenant_checks.items()
    ]

    license_cols = list(SCHEMAS["tenant_license"])
    licenses = tables.tenant_license.groupBy(*license_cols).agg(
        expr("count(*) AS copies")
    )
    orphan_licenses = lookup_join(
        licenses, tenants, TENANT, "anti", spread_by=license_cols
    )
    licensed = tables.tenant_license.selectExpr("shard", "customerid AS id").distinct()
    unlicensed = tables.tenant.join(licensed, ["shard", "id"], "anti")
    failures += [
        format_failures(
            orphan_licenses, "tenant_license", "'license_without_tenant'", "copies"
        ),
        format_failures(
            licenses.where("copies > 1"),
            "tenant_license",
            "'license_repeated'",
            "copies - 1",
        ),
        format_failures(unlicensed, "tenant", "'tenant_without_license'"),
    ]

    invalid_devices = _join_device_users(tables, "left").where(
        "has_user IS NULL OR users_customer != customerid"
    )
    teams = resources.where("kind = 'team'").selectExpr("shard", "id AS teamid")
    conversations = resources.where("kind = 'conversation_stat'")
    orphan_conversations = lookup_join(
        conversations, teams, ["shard", "teamid"], "anti"
    )
    failures += [
        format_failures(
            invalid_devices,
            "device",
            "if(has_user, 'device_other_customer', 'device_without_user')",
        ),
        format_failures(
            orphan_conversations, "app_resource", "'conversation_without_team'"
        ),
    ]
    return union_all(failures)


def referential_summary(tables: Tables, failures: DataFrame) -> DataFrame:
    """Count the failing rows for every check in every non-empty shard."""
    shards = union_all(
        tables[name].select("shard") for name in SHARDED_TABLES
    ).distinct()
    grid = explode_values(shards, "check_name", REFERENTIAL_CHECKS)
    return totals_on_grid(grid, failures.select("shard", "check_name", "failing"))


def linked_tenant_groups(tables: Tables) -> DataFrame:
    """Find connected components of customers, linking each device's customer to its user's."""
    edges = _join_device_users(tables, "inner").selectExpr(
        "shard", "customerid AS node", "users_customer AS other"
    )
    return connected_components(edges, within=["shard"]).withColumnRenamed(
        "node", "customerid"
    )


def usage_license_reconciliation(
    usage: DataFrame, licenses: DataFrame, as_of: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return customers who are paying but unlicensed, or licensed but not paying.

    Paying status comes from each shard's latest usage file.
    """
    files = usage.where("customerid IS NOT NULL").select("file_name").distinct()
    latest_files = (
        with_snapshot(files, settings)
        .where(in_list_sql("deployment", settings.shards))
        .groupBy("deployment")
        .agg(max_by("file_name", "snapshot_date").alias("file_name"))
        .select("file_name")
    )
    latest_usage = usage.join(broadcast_if_small(latest_files), "file_name", "semi")
    usage_customers = customer_history(latest_usage, settings).selectExpr(
        "deployment AS shard",
        "customerid",
        "customer_state",
        "customer_type",
        f"{IS_PAYING} AS paying",
    )
    licensed_customers = (
        commercial_licenses(licenses, as_of, PRODUCTS)
        .where(f"{in_list_sql('shard', settings.shards)} AND customerid IS NOT NULL")
        .groupBy(*TENANT)
        .agg(lit(True).alias("licensed"))
    )
    return (
        usage_customers.join(licensed_customers, TENANT, "full")
        .where("(paying IS TRUE) != (licensed IS TRUE)")
        .selectExpr(
            *TENANT,
            "if(paying, 'paying_unlicensed', 'licensed_not_paying') AS finding",
            "paying IS NOT NULL AS in_file",
            "customer_state",
            "customer_type",
        )
    )
