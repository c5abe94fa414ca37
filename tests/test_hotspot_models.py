"""Test hotspot models against single-machine reference implementations."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from parcelscope.models import effects, reallocation, segments, shrinkage, transport
from parcelscope.plans import hotspots
from parcelscope.schema import REASON_CODES
from parcelscope.sources.tables import load_deliveries
from tests.support import (
    assert_same_rows,
    make_deliveries_df,
    group_by_key,
    has_failed,
    make_pair_rows,
    get_physical_plan,
    collect_records,
    collect_sorted_rows,
)


def load_rows_by_pair(spark, data_dir):
    rows = collect_records(load_deliveries(spark, data_dir))
    return group_by_key(rows, lambda row: (row["region"], row["carrier"]))


def test_carrier_and_region_effects(spark, any_dir):
    pairs = load_rows_by_pair(spark, any_dir)
    failures = {pair: sum(map(has_failed, rows)) for pair, rows in pairs.items()}
    fitted = {pair: len(rows) for pair, rows in pairs.items()}
    for axis in [1, 0] * 25:
        for members in group_by_key(pairs, lambda pair: pair[axis]).values():
            observed_total, fitted_total = (
                sum(values[pair] for pair in members) for values in (failures, fitted)
            )
            fitted |= {
                pair: fitted[pair] * observed_total / fitted_total
                for pair in members
                if fitted_total
            }

    actual = collect_sorted_rows(hotspots.carrier_region_effects(spark, any_dir))
    assert len(actual) == len(pairs)
    for *pair, total, failed, expected, excess in actual:
        pair = tuple(pair)
        assert (total, failed) == (len(pairs[pair]), failures[pair])
        assert expected == pytest.approx(fitted[pair], rel=1e-9)
        assert excess == (pytest.approx(failed / expected) if fitted[pair] else None)


def test_effects_are_independent_of_partitioning(spark, request, awkward_dir):
    deliveries = load_deliveries(spark, awkward_dir)
    expected = effects.carrier_region_effects(deliveries, passes=3).toArrow()
    request.getfixturevalue("as_on_a_cluster")
    distributed_df = effects.carrier_region_effects(deliveries, passes=3)
    assert "factor" in get_physical_plan(distributed_df)
    assert_same_rows(distributed_df, expected)


def test_shrinkage_maximizes_likelihood(spark, any_dir):
    actual = collect_sorted_rows(hotspots.shrunk_hotspot_rates(spark, any_dir))
    mean = sum(row[3] for row in actual) / sum(row[2] for row in actual)
    strength = actual[0][4]

    def log_likelihood(k):
        def log_rising_factorial(start, terms):
            return np.log(np.longdouble(start) + np.arange(terms)).sum()

        return sum(
            log_rising_factorial(k * mean, failed)
            + log_rising_factorial(k * (1 - mean), total - failed)
            - log_rising_factorial(k, total)
            for _, _, total, failed, _, _ in actual
        )

    nearby = np.clip([strength * 0.9999, strength * 1.0001], 1, 10_000)
    candidates = [*nearby, *np.geomspace(1, 10_000, 30)]
    assert log_likelihood(strength) >= max(map(log_likelihood, candidates))
    for _, _, total, failed, k, rate in actual:
        assert (k, rate) == (strength, pytest.approx((failed + k * mean) / (total + k)))


@pytest.mark.parametrize(
    "counts, strength",
    [
        ([(20, 5)] * 4, 10_000),
        ([(20, 0), (20, 20)], 1),
        ([(1, 0), (1, 1), (1, 0)], 1),
        ([(5, 0), (3, 0)], None),
        ([(5, 5)], None),
    ],
)
def test_shrinkage_edge_cases(spark, counts, strength):
    rows = [
        row
        for n, pair in enumerate(counts)
        for row in make_pair_rows(str(n), "A", *pair)
    ]
    actual = shrinkage.shrunk_hotspot_rates(make_deliveries_df(spark, rows)).first()
    assert actual.prior_strength == strength
    assert strength or actual.shrunk_rate == actual.failures / actual.total_deliveries


def naive_drilldown(rows, reason_code):
    attributes = {
        "carrier": lambda row: row["carrier"],
        "region": lambda row: row["region"],
        "ship_month": lambda row: row["ship_date"] and row["ship_date"].isoformat()[:7],
        "ship_weekday": lambda row: row["ship_date"]
        and str(row["ship_date"].isoweekday()),
    }

    def count_failures(rows):
        return sum(
            has_failed(row) and row["failure_reason_code"] == reason_code
            for row in rows
        )

    for step in itertools.count(1):
        rate = Fraction(count_failures(rows), len(rows))
        candidates = [
            (len(subset) * rate - count_failures(subset), name, value, subset)
            for name, key_fn in attributes.items()
            for value, subset in group_by_key(rows, key_fn).items()
            if value is not None and len(subset) >= 15
        ]
        if not candidates or min(candidates)[0] >= 0:
            return
        neg_excess, name, value, rows = min(candidates)
        del attributes[name]
        yield reason_code, step, name, value, len(rows), count_failures(
            rows
        ), pytest.approx(float(-neg_excess))


def test_drilldown_matches_reference(spark, any_dir):
    rows = collect_records(load_deliveries(spark, any_dir))
    expected = [step for code in REASON_CODES for step in naive_drilldown(rows, code)]
    assert collect_sorted_rows(hotspots.hotspot_drilldown(spark, any_dir)) == expected


def test_segments_are_compact_and_match_saved_centroids(spark, medium_dir, tmp_path):
    pairs = {
        pair: rows
        for pair, rows in load_rows_by_pair(spark, medium_dir).items()
        if len(rows) >= 15
    }
    actual = collect_sorted_rows(
        hotspots.failure_profile_segments(spark, medium_dir, str(tmp_path))
    )
    assert len(actual) == len(pairs) >= 100
    for row in actual:
        rows = pairs[row[:2]]
        outcome_counts = Counter(
            delivery[
                "failure_reason_code" if has_failed(delivery) else "delivery_status"
            ]
            for delivery in rows
        )
        outcomes = [*REASON_CODES, "Delivered - Late"]
        assert row[2:6] == pytest.approx(
            [outcome_counts[outcome] / len(rows) for outcome in outcomes]
        )

    points = np.array([row[2:6] for row in actual])
    labels = np.array([row[6] - 1 for row in actual])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * points.var(
        axis=0
    ).sum() * len(points)
    summary = collect_sorted_rows(
        spark.read.csv(f"{tmp_path}/segments", header=True, inferSchema=True)
    )
    assert np.allclose(
        summary, np.column_stack([range(1, 5), np.bincount(labels), centroids])
    )


@pytest.mark.parametrize(
    "failures, expected",
    [
        ([3, 3], [1, 1]),
        ([0, 0, 9], [1, 1, 2]),
        ([0] * 9 + [1, 2, 200], [1] * 9 + [2, 3, 4]),
    ],
)
def test_segment_count_is_limited_by_distinct_profiles(spark, failures, expected):
    rows = sum(
        (
            make_pair_rows(f"{n:02}", "A", 200, failed)
            for n, failed in enumerate(failures)
        ),
        [],
    )
    actual = segments.segment_profiles(
        segments.failure_profiles(make_deliveries_df(spark, rows))
    )
    assert [row[-1] for row in collect_sorted_rows(actual)] == expected


def expected_failures(plan):
    """Assert that the plan is feasible and return its expected number of failures."""
    planned = plan["planned_deliveries"]
    current = plan["total_deliveries"]
    assert planned.between(0, 2 * current).all()
    for dimension in ("region", "carrier"):
        assert not (planned - current).groupby(plan[dimension]).sum().any()
    return (planned * plan["failures"] / current).sum()


def has_negative_cycle(plan):
    """Return whether any cycle of reallocations lowers expected failures (Floyd-Warshall)."""
    regions, carriers = (
        pd.factorize(plan[dimension])[0] for dimension in ("region", "carrier")
    )
    carriers += regions.max() + 1
    planned = plan["planned_deliveries"]
    current = plan["total_deliveries"]
    cost = np.full((carriers.max() + 1,) * 2, np.inf)
    cost[carriers, regions] = np.where(
        planned < 2 * current, plan["failures"] / current, np.inf
    )
    cost[regions, carriers] = np.where(planned > 0, -plan["failures"] / current, np.inf)
    cost += 1e-10
    for via in range(len(cost)):
        cost = np.minimum(cost, cost[:, via, None] + cost[via])
    return (cost.diagonal() < 0).any()


@pytest.mark.parametrize("seed", range(40))
def test_plan_block_is_optimal(seed):
    rng = random.Random(seed)
    grid = list(itertools.product(range(rng.randint(1, 8)), range(rng.randint(1, 20))))
    volumes = rng.choice([[16], [15, 40, 10**10]])
    pairs = rng.sample(grid, rng.randint(1, len(grid)))
    block = pd.DataFrame(pairs, columns=["region", "carrier"])
    block["total_deliveries"] = rng.choices(volumes, k=len(block))
    block["failures"] = [
        rng.randint(0, total // 3) for total in block["total_deliveries"]
    ]
    block = block.eval(
        "rate = failures / total_deliveries\ncapacity = 2 * total_deliveries"
    )
    plan = transport.plan_block(block).astype({"failures": float})
    assert expected_failures(plan) <= block["failures"].sum() * (1 + 1e-12)
    assert not has_negative_cycle(plan)


def test_reallocation_is_optimal(spark, any_dir):
    plan = hotspots.carrier_reallocation(spark, any_dir).toPandas()
    savings_rows = collect_sorted_rows(hotspots.carrier_switch_savings(spark, any_dir))
    assert sorted(row[:4] for row in plan.itertuples(index=False)) == [
        row[:4] for row in savings_rows
    ]
    assert expected_failures(plan) < plan["failures"].sum() and not has_negative_cycle(
        plan
    )


@pytest.mark.parametrize(
    "regions, carriers, block, tolerance",
    [(8, 400, 800, 0.005), (8, 400, 800, 0.0001), (150, 120, 4_000, 0.005)],
)
def test_reallocation_bounds_block_size_under_carrier_skew(
    spark, monkeypatch, caplog, regions, carriers, block, tolerance
):
    rng = np.random.default_rng(7)
    grid = itertools.product(range(regions), range(carriers))
    network = pd.DataFrame(grid, columns=["region", "carrier"])
    volume = 15 + rng.lognormal(13, 0.5, len(network)) / (network["carrier"] + 1) ** 1.3
    network["total_deliveries"] = volume.astype(int)
    network["failures"] = (volume * rng.uniform(0.1, 0.3, len(network))).astype(int)

    original_solve = reallocation._solved
    block_sizes = []

    def solve_spy(blocks_df):
        block_sizes.extend(
            size for _, size in blocks_df.groupBy("block").count().collect()
        )
        return original_solve(blocks_df)

    monkeypatch.setattr(reallocation, "_solved", solve_spy)
    plan = reallocation.plan_volumes(
        spark.createDataFrame(network), 2, tolerance, block
    ).toPandas()
    assert max(block_sizes) <= block and not caplog.records

    single_block = network.eval(
        "rate = failures / total_deliveries\ncapacity = 2 * total_deliveries"
    )
    optimal_plan = transport.plan_block(single_block)
    assert expected_failures(plan) <= (1 + tolerance) * expected_failures(optimal_plan)
