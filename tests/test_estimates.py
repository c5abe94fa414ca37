"""Sketches, samples and confidence intervals stay within their error bounds."""

import math
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelscope.models.bootstrap import failure_cost_intervals
from parcelscope.operators import sketches
from parcelscope.operators.sampling import stratified_sample
from parcelscope.plans import estimates, finance
from parcelscope.sources.tables import load_deliveries, load_scans
from tests.support import (
    FAILED,
    make_deliveries_df,
    make_delivery,
    group_by_key,
    has_failed,
    naive_label,
    make_pair_rows,
    collect_records,
    collect_sorted_rows,
    table,
)


def test_approx_distinct_orders_within_tolerance(spark, any_dir):
    rows = collect_records(load_deliveries(spark, any_dir))
    groups = group_by_key(
        rows, lambda row: (row["carrier"], True, None)
    ) | group_by_key(
        rows,
        lambda row: (
            row["carrier"],
            False,
            (day := row["ship_date"]) and day.replace(day=1),
        ),
    )
    actual = collect_sorted_rows(estimates.approx_distinct_orders(spark, any_dir))
    assert Counter(row[:3] for row in actual) == Counter(groups.keys())
    for *key, row_count, approx_orders, approx_failed_orders in actual:
        group = groups[tuple(key)]
        assert row_count == len(group)
        for estimate, subset in (
            (approx_orders, group),
            (approx_failed_orders, filter(has_failed, group)),
        ):
            exact = len({row["order_id"] for row in subset} - {None})
            assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_approx_distinct_orders_at_high_cardinality(spark):
    large_df = spark.range(400_000).select(
        F.lit("Alder Freight").alias("carrier"),
        F.make_date(F.lit(2023), (F.col("id") % 7 + 1).cast("int"), F.lit(1)).alias(
            "ship_date"
        ),
        (F.col("id") % 250_000).alias("order_id"),
        F.lit("Delivered").alias("delivery_status"),
    )
    actual = sketches.estimate_orders(sketches.monthly_order_sketches(large_df)).filter(
        "all_months"
    )
    assert collect_sorted_rows(actual)[0][3:] == (
        400_000,
        pytest.approx(250_000, rel=0.05),
        0,
    )


def test_export_lag_quantiles_within_rank_error(spark, any_dir):
    scans = collect_records(load_scans(spark, any_dir))
    groups = group_by_key(scans, lambda row: naive_label(row["carrier"]))
    actual = collect_sorted_rows(estimates.approx_export_lag_quantiles(spark, any_dir))
    assert [row[0] for row in actual] == sorted(groups)
    for carrier, row_count, *quantiles, max_lag in actual:
        lags = sorted(
            (np.datetime64(row["export_date"]) - np.datetime64(row["scanned_at"]))
            // np.timedelta64(1, "s")
            for row in groups[carrier]
        )
        assert (row_count, max_lag) == (len(lags), lags[-1]) and quantiles == sorted(
            quantiles
        )
        for fraction, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [rank for rank, lag in enumerate(lags, 1) if lag == value]
            assert (
                min(abs(rank - fraction * row_count) for rank in ranks)
                <= 0.005 * row_count + 1
            )


@pytest.mark.parametrize("arrange", [list.sort, list.reverse, random.Random(5).shuffle])
def test_frequent_failures_are_independent_of_row_order(spark, arrange):
    order_ids = [1] * 3_000 + [2] * 50 + [3] * 39 + list(range(100, 7_011))
    arrange(order_ids)
    rows = [
        make_delivery(**FAILED, order_id=order_id) for order_id in [*order_ids, None]
    ]
    deliveries = make_deliveries_df(
        spark, rows + [make_delivery(order_id=3) for _ in range(100)]
    )
    assert collect_sorted_rows(sketches.find_frequent_failures(deliveries)) == [
        (1, 3_000, 10_000),
        (2, 50, 10_000),
    ]


def test_stratified_audit_sample(spark, any_dir):
    deliveries = load_deliveries(spark, any_dir)
    strata = group_by_key(
        collect_records(deliveries), lambda row: (row["region"], row["carrier"])
    )
    sample = collect_records(estimates.stratified_audit_sample(spark, any_dir))
    sampled_strata = group_by_key(sample, lambda row: (row["region"], row["carrier"]))
    error = variance = 0
    for key, rows in strata.items():
        stratum_size = len(rows)
        sample_size = min(len(rows), 15)
        failure_flags = list(map(has_failed, rows))
        assert (
            len({row["delivery_id"] for row in sampled_strata[key]})
            == len(sampled_strata[key])
            == sample_size
        )
        weights = {(row["stratum_rows"], row["weight"]) for row in sampled_strata[key]}
        assert weights == {(stratum_size, stratum_size / sample_size)}
        error += sum(
            map(has_failed, sampled_strata[key])
        ) * stratum_size / sample_size - sum(failure_flags)
        variance += (
            stratum_size
            * (stratum_size - sample_size)
            / sample_size
            * np.var(failure_flags)
        )
    assert abs(error) <= 5 * math.sqrt(variance)

    repartitioned_sample = stratified_sample(deliveries.repartition(5)).select(
        "delivery_id"
    )
    assert collect_sorted_rows(repartitioned_sample) == sorted(
        (row["delivery_id"],) for row in sample
    )


def test_stratified_sample_is_not_biased_by_id(spark):
    ids_df = spark.range(20_000).select(
        "id", F.floor(F.col("id") / 100).alias("stratum")
    )
    offsets = [
        row.id % 100 for row in stratified_sample(ids_df, ["stratum"], ["id"]).collect()
    ]
    assert np.mean(offsets) == pytest.approx(49.5, abs=5 * 29 / math.sqrt(len(offsets)))


def test_cost_intervals_match_normal_approximation(spark):
    regions = {
        "North": (4_000, 700),
        None: (300, 40),
        "Calm": (50, 0),
        "Lost": (20, 20),
    }
    rows = [
        row
        for name, counts in regions.items()
        for row in make_pair_rows(name, "A", *counts)
    ]
    deliveries = make_deliveries_df(spark, rows)
    rates = table(spark, "rate_card", [(1, "ADDR_ERR", Decimal("18.50"))])
    actual = collect_sorted_rows(failure_cost_intervals(deliveries, rates))
    assert len(actual) == len(regions)
    for region, row_count, mean, low, high in actual:
        rate = regions[region][1] / row_count
        std_error = 18.5 * math.sqrt(rate * (1 - rate) / row_count)
        assert (row_count, mean) == (regions[region][0], pytest.approx(18.5 * rate))
        assert (low, high) == pytest.approx(
            (mean - 1.96 * std_error, mean + 1.96 * std_error), abs=std_error
        )
    assert (
        collect_sorted_rows(failure_cost_intervals(deliveries.repartition(4), rates))
        == actual
    )


def test_cost_intervals_contain_exact_mean_cost(spark, any_dir):
    exact = finance.failure_cost(spark, any_dir).groupBy("region").sum("failure_cost")
    actual = collect_sorted_rows(finance.failure_cost_intervals(spark, any_dir))
    for (region, row_count, mean, low, high), (name, cost) in zip(
        actual, collect_sorted_rows(exact), strict=True
    ):
        assert (region, mean * row_count) == (name, pytest.approx(float(cost)))
        assert low - 1e-9 <= mean <= high + 1e-9
