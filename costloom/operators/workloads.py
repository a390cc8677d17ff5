"""Active item counts and storage for the cloud-app workloads.

``active`` counts enabled or configured items, while ``gib`` also includes inactive items because
they still consume storage. Mailbox and drive storage is rounded per customer; the other workloads
are rounded per shard.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from costloom.catalog import (
    APP_PLATFORMS,
    APP_WORKLOADS,
    ENDPOINT,
    GROUP_STAT_KINDS,
    WORKLOAD_BY_KIND,
)
from costloom.functions.labels import in_list_sql, map_labels
from costloom.functions.numbers import sum_bytes, bytes_to_gib, total
from costloom.operators.licenses import (
    HOLDING,
    TENANT,
    commercial_tenants,
    entitlements,
)
from costloom.operators.skew import lookup_join
from costloom.sources.tables import Tables

DEVICE_WORKLOADS = tuple(APP_PLATFORMS.values())

# Resource filter for each workload. Public folders are included even when disabled.
RESOURCE_WORKLOADS = {
    "sharepoint": "kind = 'site' AND enabled = 1",
    "public_folders": "kind = 'public_folder'",
    "shared_drives": "kind = 'shared_drive' AND enabled = 1",
}


def with_product(df: DataFrame) -> DataFrame:
    """Add the ``product`` that licenses each row's ``workload``."""
    products = {workload: product.name for workload, product in APP_WORKLOADS.items()}
    return df.withColumn(
        "product", map_labels("workload", {**products, "endpoint": ENDPOINT.name})
    )


def count_and_size(
    df: DataFrame, keys: list[str], active_agg: Column, size_expr: str
) -> DataFrame:
    """Group by ``keys``, computing ``active_agg`` and the sum of ``size_expr`` bytes in GiB."""
    sums = df.groupBy(*keys).agg(
        active_agg.alias("active"), sum_bytes(size_expr).alias("bytes")
    )
    return sums.select(*keys, "active", bytes_to_gib("bytes").alias("gib"))


def app_devices(
    devices: DataFrame, workloads: Collection[str] = DEVICE_WORKLOADS
) -> DataFrame:
    """Filter to mailboxes and drives whose backup was initiated, and add their ``workload``."""
    platforms = {
        name: workload
        for name, workload in APP_PLATFORMS.items()
        if workload in workloads
    }
    initiated = devices.where("backup_initiated = 1").where(
        in_list_sql("cplatform", platforms)
    )
    return initiated.withColumn("workload", map_labels("cplatform", platforms))


def owned_app_devices(
    tables: Tables, workloads: Collection[str] = DEVICE_WORKLOADS
) -> DataFrame:
    """Return the ``app_devices`` whose user belongs to the same customer as the device."""
    users = tables.tenant_user.selectExpr(*TENANT, "id AS user_id")
    return lookup_join(
        app_devices(tables.device, workloads), users, ["user_id", *TENANT], "semi"
    )


def licensed_app_devices(
    tables: Tables, tenants: DataFrame, workloads: Collection[str] = DEVICE_WORKLOADS
) -> DataFrame:
    """Return enabled devices, bytes and license row counts per commercial tenant and workload."""
    device_totals = (
        owned_app_devices(tables, workloads)
        .groupBy(*TENANT, "workload")
        .agg(
            expr("count_if(device_disabled = 0) AS enabled_devices"),
            sum_bytes("fstotalu").alias("bytes"),
        )
    )
    return with_product(device_totals).join(tenants, HOLDING)


def tenant_app_usage(
    tables: Tables, as_of: date, workloads: Collection[str] = DEVICE_WORKLOADS
) -> DataFrame:
    """Return mailbox and drive usage per commercial tenant, counted once per license row."""
    tenants = commercial_tenants(tables, as_of)
    return scale_by_license_rows(licensed_app_devices(tables, tenants, workloads))


def scale_by_license_rows(devices: DataFrame) -> DataFrame:
    """Multiply ``licensed_app_devices`` by ``license_rows`` to get ``active`` and ``gib``."""
    return devices.select(
        *TENANT,
        "workload",
        expr("enabled_devices * license_rows AS active"),
        bytes_to_gib("bytes * license_rows").alias("gib"),
    )


def entitled_resources(
    resources: DataFrame, licenses: DataFrame, as_of: date
) -> DataFrame:
    """Filter to resources whose customer has any unexpired license for their ``workload``."""
    labeled = with_product(
        resources.withColumn("workload", map_labels("kind", WORKLOAD_BY_KIND))
    )
    return lookup_join(labeled, entitlements(licenses, as_of), HOLDING, "semi")


def resource_usage(
    tables: Tables, as_of: date, workloads: Collection[str] = tuple(RESOURCE_WORKLOADS)
) -> DataFrame:
    """Aggregate entitled sites, public folders and shared drives by shard and workload."""
    filtered = tables.app_resource.where(
        " OR ".join(RESOURCE_WORKLOADS[name] for name in workloads)
    )
    entitled = entitled_resources(filtered, tables.tenant_license, as_of)
    configured_count = expr("count_if(configured = 1)")
    return count_and_size(entitled, ["shard", "workload"], configured_count, "fstotalu")


def team_conversations(tables: Tables, as_of: date) -> DataFrame:
    """Return the conversation count and bytes for each enabled team that has conversation rows.

    A team and its conversations may belong to different customers, but each must be entitled. Both
    row types are grouped by team in a single pass, so map-side aggregation handles skewed teams.
    """
    filtered = tables.app_resource.where(
        "kind = 'team' AND enabled = 1 OR kind = 'conversation_stat'"
    )
    return (
        entitled_resources(filtered, tables.tenant_license, as_of)
        .withColumn("is_team", expr("kind = 'team'"))
        .groupBy("shard", expr("if(is_team, id, teamid) AS team_id"))
        .agg(
            expr("bool_or(is_team) AS has_team"),
            expr("bool_or(is_team AND configured <=> 1) AS is_configured"),
            expr("count_if(NOT is_team) AS conversations"),
            sum_bytes("if(is_team, fstotalu, NULL)").alias("team_bytes"),
            sum_bytes("if(is_team, NULL, fstotalu)").alias("conversation_bytes"),
        )
        .where("has_team AND conversations > 0")
        .drop("has_team")
    )


def teams_usage(tables: Tables, as_of: date) -> DataFrame:
    """Report Teams usage by shard, counting each team and its bytes once per conversation row."""
    return count_and_size(
        team_conversations(tables, as_of),
        ["shard"],
        total("if(is_configured, conversations, 0)"),
        "team_bytes * conversations + conversation_bytes",
    )


def groups_usage(resources: DataFrame) -> DataFrame:
    """Count configured groups and sum all group storage by shard, without a license filter."""
    return count_and_size(
        resources.where(in_list_sql("kind", ["group", *GROUP_STAT_KINDS])),
        ["shard"],
        expr("count_if(kind = 'group' AND configured = 1)"),
        "if(kind = 'group', NULL, fstotalu)",
    )


def all_resource_usage(resources: DataFrame, entitled: DataFrame) -> DataFrame:
    """Compute ``resource_usage``, ``teams_usage`` and ``groups_usage`` by workload in one pass.

    An *item* is a site, team, folder, drive or group; other rows only contribute storage. Teams are
    first aggregated by team ID because each is counted once per conversation row.
    """
    stat_kinds = ["conversation_stat", *GROUP_STAT_KINDS]
    workload = map_labels(
        "kind",
        {**WORKLOAD_BY_KIND, **dict.fromkeys(["group", *GROUP_STAT_KINDS], "groups")},
    )
    filters = [*RESOURCE_WORKLOADS.values(), "kind = 'team' AND enabled = 1"]
    filtered = resources.where(
        " OR ".join([*filters, in_list_sql("kind", ["group", *stat_kinds])])
    )
    labeled = with_product(filtered.withColumn("workload", workload))
    subtotals = (
        lookup_join(
            labeled, entitled.withColumn("is_entitled", lit(True)), HOLDING, "left"
        )
        .where("is_entitled OR workload = 'groups'")
        .withColumn("is_item", expr(f"NOT {in_list_sql('kind', stat_kinds)}"))
        .groupBy(
            "shard",
            "workload",
            expr("if(workload = 'teams', if(is_item, id, teamid), NULL)"),
        )
        .agg(
            expr("bool_or(is_item) AS has_item"),
            expr("count_if(is_item AND configured = 1) AS configured"),
            expr("if(workload = 'teams', count_if(NOT is_item), 1) AS times"),
            sum_bytes("if(is_item AND kind != 'group', fstotalu, NULL)").alias(
                "item_bytes"
            ),
            sum_bytes("if(is_item, NULL, fstotalu)").alias("other_bytes"),
        )
        .where("has_item OR workload != 'teams'")
    )
    size_expr = "item_bytes * times + other_bytes"
    return count_and_size(
        subtotals, ["shard", "workload"], total("configured * times"), size_expr
    )
