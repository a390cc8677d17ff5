from decimal import Decimal

from costloom.operators import audits, footprint, unscoped, workload_figures, workloads
from tests.builders import (
    AS_OF,
    NOW,
    device,
    make_license_row,
    resource,
    make_tables,
    tenant,
    user,
)
from tests.support import collect_sorted_rows


def test_each_workload_applies_its_own_license_filter(spark):
    """All shards contain the same customer and IDs; only the licenses differ."""
    licenses = {
        "plain": [{}],
        "none": [],
        "expiring_now": [{"m365_license_expiry": NOW, "timelimit": NOW}],
        "evaluation": [{"license_type": "Evaluation"}],
        "no_seats": [{"total_m365_users": 0, "total_device_users": -1}],
        "repeated": [{}, {}],
    }
    tables = make_tables(
        spark,
        tenant=[tenant(1, shard) for shard in licenses],
        tenant_license=[
            make_license_row(1, shard, **overrides)
            for shard in licenses
            for overrides in licenses[shard]
        ],
        tenant_user=[user(1, 1, shard) for shard in licenses],
        seat_consumption=[
            {"id": 1, "shard": shard, "customerid": 1, "m365_license_state": 1}
            for shard in licenses
        ],
        device=[device(1, 1, shard=shard) for shard in licenses]
        + [device(1, 1, "ios", shard=shard) for shard in licenses],
        app_resource=[resource("site", 1, shard=shard) for shard in licenses],
    )
    rows = collect_sorted_rows(
        workload_figures.workload_figures(tables, AS_OF, list(licenses))
    )
    metrics = {row[:2]: row[2:] for row in rows}
    assert len(metrics) == 29
    assert metrics["m365", "tenants"] == (1, 0, 0, 0, 0, 2, 3)
    assert metrics["m365", "active_users"] == (1, 0, 0, 0, 1, 2, 4)
    assert metrics["exchange", "gib"] == (1, 0, 0, 0, 1, 2, 4)
    assert metrics["sharepoint", "gib"] == (1, 0, 0, 1, 1, 1, 4)
    assert metrics["endpoint", "licensed_users"] == (5, 0, 0, 5, -1, 10, 19)
    assert metrics["endpoint", "active_users"] == (1, 0, 0, 1, 1, 1, 4)
    assert metrics["endpoint", "gib"] == (1, 0, 0, 1, 1, 2, 5)
    assert metrics["gmail", "active"] == (0,) * 7


def licensed(spark, **rows_by_table):
    customer_ids = (1, 2)
    return make_tables(
        spark,
        tenant=[tenant(customer_id) for customer_id in customer_ids],
        tenant_license=[make_license_row(customer_id) for customer_id in customer_ids],
        **rows_by_table,
    )


def test_disabled_mailbox_counts_toward_storage_but_is_not_active(spark):
    tables = licensed(
        spark, tenant_user=[user(1, 1)], device=[device(1, 1, device_disabled=1)]
    )
    assert collect_sorted_rows(
        workloads.tenant_app_usage(tables, AS_OF), "active", "gib"
    ) == [(0, 1)]


def test_user_customer_mismatch_excludes_mailbox_but_not_phone(spark):
    devices = [device(1, 2), device(1, 2, "ios")]
    tables = licensed(spark, tenant_user=[user(1, 1)], device=devices)
    assert workloads.tenant_app_usage(tables, AS_OF).isEmpty()
    assert collect_sorted_rows(workload_figures.endpoint_report(tables, AS_OF)) == [
        (2, 10, 1, 1, 1)
    ]


def test_active_devices_counts_users_and_audit_reports_corrected_count(spark):
    phones = [device(1, 1, "ios") for _ in range(3)]
    tables = licensed(spark, tenant_user=[user(1, 1, disabled=1)], device=phones)
    assert collect_sorted_rows(workload_figures.endpoint_report(tables, AS_OF)) == [
        (2, 10, 0, 1, 0)
    ]
    assert ("endpoint_devices", 1, 3, -2) in collect_sorted_rows(
        audits.overcount_audit(tables, AS_OF)
    )


def test_team_is_counted_once_per_licensed_conversation(spark):
    rows = [
        resource("team", 1, id=7),
        resource("team", 1, id=8),
        *(
            resource("conversation_stat", customer_id, teamid=7)
            for customer_id in (1, 2, 3)
        ),
        resource("conversation_stat", 1, teamid=9),
    ]
    tables = licensed(spark, app_resource=rows)
    assert collect_sorted_rows(workloads.teams_usage(tables, AS_OF)) == [("us0", 2, 4)]


def test_storage_is_rounded_per_customer_for_mailboxes_and_per_shard_for_sites(spark):
    tables = licensed(
        spark,
        tenant_user=[user(1, 1), user(2, 2)],
        device=[device(n, n, fstotalu=53_687) for n in (1, 2)],
        app_resource=[resource("site", n, fstotalu=53_687) for n in (1, 2)],
    )
    sizes = dict(
        collect_sorted_rows(
            workload_figures.workload_report(tables, AS_OF), "workload", "gib"
        )
    )
    assert (len(sizes), sizes["exchange"], sizes["sharepoint"]) == (
        9,
        0,
        Decimal("0.0001"),
    )


def test_cross_join_storage_total_is_exact_beyond_64_bits(spark):
    size_bytes = 2**63 - 2**25
    tables = licensed(
        spark,
        tenant_user=[user(n, None) for n in range(3)],
        device=[device(None, 1, total_data_usage=size_bytes) for _ in range(5)],
    )
    amounts = dict(
        collect_sorted_rows(
            unscoped.cross_join_figures(tables, AS_OF), "metric", "amount"
        )
    )
    assert amounts["endpoint_gib"] == 15 * 2**33 - Decimal("0.4687")


def test_expiry_exposure_excludes_customer_with_renewal_row(spark):
    expiry_cutoff = NOW + 90 * 86_400
    rows = [
        make_license_row(1, m365_license_expiry=expiry_cutoff, timelimit=None),
        make_license_row(2, timelimit=None),
        make_license_row(2, m365_license_expiry=expiry_cutoff + 1, timelimit=None),
    ]
    exposure_df = footprint.license_expiry_exposure(
        make_tables(spark, tenant_license=rows), AS_OF
    )
    assert collect_sorted_rows(
        exposure_df, "customerid", "days_left", "stored_bytes"
    ) == [(1, 90, 0)]


def test_unlicensed_storage_reports_reason(spark):
    tables = make_tables(
        spark,
        tenant=[tenant(n) for n in (1, 2, 3)],
        tenant_license=[
            make_license_row(1),
            make_license_row(2, m365_license_expiry=NOW),
            make_license_row(3, m365_license_expiry=0),
        ],
        device=[device(None, n) for n in (1, 2, 3, 4, None)],
    )
    actual = collect_sorted_rows(
        footprint.unlicensed_storage(tables, AS_OF), "customerid", "reason"
    )
    assert actual == [(2, "expired"), (3, "never_licensed"), (4, "no_tenant")]
