"""Test the iterative and approximate operators against plain Python reference results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit

from costloom.operators import capacity, cost_explanation
from costloom.operators.chargeback import shared_cost_chargeback
from costloom.operators.graph import connected_components
from costloom.operators.relational import literal_rows
from costloom.operators.unit_costs import allocate_cents
from tests.builders import FEBRUARY, line, table
from tests.support import collect_sorted_rows


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [("a", *pair) for pair in pairwise(range(-20, 100))]
    edges += [("b", 50, leaf) for leaf in range(60)]
    edges += [("c", rng.randrange(200), rng.randrange(200)) for _ in range(90)] * 2
    edges += [("c", 999, 999), ("c", None, 998)]
    neighbors = defaultdict(set)
    for shard, src, dst in edges:
        if src is not None and src != dst:
            neighbors[shard, src].add(dst)
            neighbors[shard, dst].add(src)
    expected = []
    for (shard, node), adjacent in sorted(neighbors.items()):
        component = {node}
        while (
            expanded := component.union(*(neighbors[shard, n] for n in component))
        ) != component:
            component = expanded
        expected.append((shard, node, min(component), len(component), len(adjacent)))

    rows = [dict(zip(("shard", "node", "other"), edge)) for edge in edges]
    edges_df = literal_rows(spark, rows, "shard string, node bigint, other bigint")
    assert collect_sorted_rows(connected_components(edges_df, ["shard"])) == expected
    assert collect_sorted_rows(connected_components(edges_df.limit(0), ["shard"])) == []


def test_chargeback_propagates_through_chains_and_cycles(spark):
    rng = random.Random(11)
    accounts = [f"X{n}" for n in range(12)]
    tags = [*accounts, "unknown", None]
    flows = [(a, rng.choice(tags), rng.randrange(1, 50)) for a in accounts * 4]
    flows += [("hub", account, 3) for account in accounts]
    flows += [("ping", "pong", 1), ("pong", "pang", 2), ("pang", "ping", 4)]
    direct_costs = Counter()
    for source, _, cost in flows:
        direct_costs[source] += cost
    retained, pending = Counter(), direct_costs
    for _ in range(20):
        received = Counter()
        for source, target, cost in flows:
            amount = pending[source] * cost / direct_costs[source]
            if target != source and target in direct_costs:
                received[target] += amount
            else:
                retained[source] += amount
        pending = received

    rows = [
        line(x, linked_account=src, tags={"charge_to": dst}) for src, dst, x in flows
    ]
    rows += [
        line(-5, linked_account="unknown"),
        line(5, "2024-01-31", linked_account="hub"),
    ]
    billing_df = table(spark, "billing_line", rows)
    assert collect_sorted_rows(
        shared_cost_chargeback(billing_df, FEBRUARY, targets_per_task=4)
    ) == [
        (
            name,
            direct_costs[name],
            pytest.approx(retained[name] + pending[name], abs=1e-9),
        )
        for name in sorted(direct_costs)
    ]


@pytest.mark.parametrize("cents", [100_003, -977])
def test_allocate_cents_uses_largest_remainder_method(spark, configure, cents):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    weights = [10**19] * 150 + [rng.randrange(1, 10**20) for _ in range(300)]
    shares = [divmod(cents * weight, sum(weights)) for weight in weights]
    keys_by_remainder = sorted(
        range(len(weights)), key=lambda key: (-shares[key][1], key)
    )
    rounded_up_keys = set(
        keys_by_remainder[: cents - sum(base_cents for base_cents, _ in shares)]
    )

    rows = [{"key": key, "weight": weight} for key, weight in enumerate(weights)]
    weights_df = literal_rows(spark, rows, "key int, weight decimal(38,0)")
    assert collect_sorted_rows(
        allocate_cents(weights_df, ["key"], "weight", cents), "key", "cost_cents"
    ) == [
        (key, base_cents + (key in rounded_up_keys))
        for key, (base_cents, _) in enumerate(shares)
    ]


def test_explain_cost_change_finds_injected_changes_in_disjoint_slices(spark):
    rng = random.Random(4)
    rows = []
    for account in "ABCD":
        for region in ("east", "west", None):
            for service in ("disk", "cpu"):
                change = Decimal(rng.randrange(-100, 100)) / 100
                change += 60 if (account, service) == ("B", "cpu") else 0
                change -= 40 if (region, service) == (None, "disk") else 0
                fields = {
                    "linked_account": account,
                    "region_code": region,
                    "service": service,
                }
                rows += [
                    line(100, "2024-01-15", **fields),
                    line(100 + change, **fields),
                ]
    result_df = cost_explanation.explain_cost_change(
        table(spark, "billing_line", rows), FEBRUARY
    )
    *slices, remainder = result_df.orderBy("place").collect()

    dimensions = ("linked_account", "region_code", "service")
    assert [tuple(row[name] for name in dimensions) for row in slices[:2]] == [
        ("B", None, "cpu"),
        (None, "", "disk"),
    ]
    deltas = Counter()
    for row in rows:
        matches = [
            s.place
            for s in slices
            if all(s[d] in (None, row[d] or "") for d in dimensions)
        ]
        [rank] = matches or [remainder.place]
        deltas[rank] += row["net_amortized_cost"] * (
            1 if row["usage_date"] > "2024-02" else -1
        )
    assert all(row.delta == deltas[row.place] for row in [*slices, remainder])
    assert remainder.is_remainder
    assert sum(row.share_of_change for row in [*slices, remainder]) == pytest.approx(1)


def test_explain_cost_change_returns_only_remainder_for_empty_input(spark):
    result_df = cost_explanation.explain_cost_change(
        table(spark, "billing_line", []), FEBRUARY
    )
    assert collect_sorted_rows(
        result_df, "is_remainder", "delta", "share_of_change"
    ) == [(True, 0, None)]


def test_approx_distinct_counts_scope_ids_by_shard_and_merge_across_platforms(spark):
    devices_df = spark.range(120_000, numPartitions=6).selectExpr(
        "if(id % 2 = 0, 'us0', 'ap1') AS shard",
        "if(id < 60000, 'ios', NULL) AS cplatform",
        "(id div 2) % 20000 AS user_id",
        "if(id < 60000, 7, NULL) AS customerid",
    )
    expected_users = pytest.approx(40_000, rel=0.05)
    assert collect_sorted_rows(capacity.platform_users(devices_df)) == [
        ("", False, 60_000, expected_users, 0),
        ("", True, 120_000, expected_users, 2),
        ("ios", False, 60_000, expected_users, 2),
    ]
    assert collect_sorted_rows(capacity.platform_users(devices_df.limit(0))) == [
        ("", True, 0, 0, 0)
    ]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark):
    count, base = 200_000, 2**60 + 1
    devices_df = spark.range(count, numPartitions=7).select(
        lit("us0").alias("shard"),
        lit("ios").alias("cplatform"),
        (col("id") * col("id") % 1_000_003 + base).alias("fstotalu"),
    )
    sizes = sorted(n * n % 1_000_003 + base for n in range(count))
    [(_, _, device_count, *estimates, max_size)] = collect_sorted_rows(
        capacity.device_size_quantiles(devices_df)
    )
    assert (device_count, max_size) == (count, sizes[-1])
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        ranks = range(
            bisect_left(sizes, estimate) + 1, bisect_right(sizes, estimate) + 1
        )
        assert any(abs(rank - quantile * count) <= 0.005 * count for rank in ranks)
