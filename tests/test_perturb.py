"""Injected noise has the expected rates, is deterministic per seed, and is reversed by cleaning."""

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from parcelscope.operators import perturb
from parcelscope.operators.sampling import build_exact_sample_predicate
from parcelscope.plans import stress
from parcelscope.schema import DATE_COLUMNS, LABEL_COLUMNS
from parcelscope.sources.tables import load_deliveries
from tests.support import (
    VALID_DELIVERY,
    make_deliveries_df,
    make_delivery,
    naive_label,
    collect_sorted_rows,
)

NUM_ROWS = 5_049


def is_within_binomial_tolerance(count, trials, prob):
    return abs(count - trials * prob) <= 5 * math.sqrt(trials * prob * (1 - prob))


@pytest.fixture(scope="module")
def uniform(spark):
    return make_deliveries_df(
        spark, [make_delivery(delivery_id=i) for i in range(NUM_ROWS)]
    )


@pytest.fixture(scope="module")
def dirty(uniform):
    return perturb.generate_dirty_export(uniform).toArrow()


def test_duplicate_and_null_counts_are_exact(dirty):
    assert Counter(dirty["copy_no"].to_pylist()) == {0: NUM_ROWS, 1: 100}
    assert len({row[:2] for row in collect_sorted_rows(dirty)}) == NUM_ROWS + 100
    assert dirty["region"].null_count == 51


@pytest.mark.parametrize("name", DATE_COLUMNS)
def test_date_formats_are_equally_likely(dirty, name):
    counts = Counter(dirty[name].to_pylist())
    variants = [
        VALID_DELIVERY[name].strftime(fmt)
        for fmt in ("%m/%d/%Y", "%Y-%m-%d", "%d-%b-%Y")
    ]
    assert set(counts) == set(variants)
    assert all(
        is_within_binomial_tolerance(count, len(dirty), 1 / 3)
        for count in counts.values()
    )


@pytest.mark.parametrize("name", LABEL_COLUMNS)
def test_each_label_variant_affects_five_percent_of_rows(dirty, name):
    label = VALID_DELIVERY[name]
    counts = Counter(dirty[name].drop_null().to_pylist())
    variants = [label.upper(), label.lower(), f"  {label}  "]
    assert set(counts) == {label, *variants}
    assert all(
        is_within_binomial_tolerance(counts[variant], len(dirty), 0.05)
        for variant in variants
    )


def test_columns_and_duplicates_are_perturbed_independently(dirty):
    rows = {(row["delivery_id"], row["copy_no"]): row for row in dirty.to_pylist()}
    joint_counts = Counter(
        (row["ship_date"], row["actual_delivery_date"]) for row in rows.values()
    )
    assert all(
        is_within_binomial_tolerance(count, len(rows), 1 / 9)
        for count in joint_counts.values()
    )
    match_count = sum(
        rows[key, 0]["ship_date"] == rows[key, n]["ship_date"] for key, n in rows if n
    )
    assert is_within_binomial_tolerance(match_count, 100, 1 / 3)


def test_dirty_export_is_deterministic_per_seed(uniform, dirty):
    reordered = uniform.repartition(5).sortWithinPartitions(F.desc("delivery_id"))
    assert collect_sorted_rows(
        perturb.generate_dirty_export(reordered)
    ) == collect_sorted_rows(dirty)
    assert collect_sorted_rows(
        perturb.generate_dirty_export(uniform, seed=7)
    ) != collect_sorted_rows(dirty)


@pytest.mark.parametrize(
    "size, fraction, picked",
    [(49, 0.02, 0), (100, 0.29, 29), (7, 1, 7), (400_000, 0.6, 240_000)],
)
def test_sample_predicate_selects_exact_row_count(spark, size, fraction, picked):
    ids_df = spark.range(size)
    assert (
        ids_df.filter(
            build_exact_sample_predicate(ids_df, ["id"], fraction, 1, "test")
        ).count()
        == picked
    )


def test_each_perturbation_changes_only_target_columns(spark, small_dir):
    original = load_deliveries(spark, small_dir)
    for plan, target_cols in [
        (stress.scramble_dates, DATE_COLUMNS),
        (stress.scramble_labels, LABEL_COLUMNS),
        (stress.blank_values, ["region"]),
    ]:
        perturbed = plan(spark, small_dir)
        assert collect_sorted_rows(perturbed.drop(*target_cols)) == collect_sorted_rows(
            original.drop(*target_cols)
        )
        assert collect_sorted_rows(perturbed) != collect_sorted_rows(original)
    with_duplicates = collect_sorted_rows(
        stress.inject_duplicates(spark, small_dir).drop("copy_no")
    )
    assert (
        set(with_duplicates) == set(collect_sorted_rows(original))
        and len(with_duplicates) == original.count() * 102 // 100
    )


def test_cleaning_reverses_perturbations(spark, awkward_dir, tmp_path):
    original = load_deliveries(spark, awkward_dir)
    cleaned = stress.cleaning_round_trip(spark, awkward_dir, str(tmp_path))
    first_copies = perturb.generate_dirty_export(original).filter("copy_no = 0")
    null_region_ids = {
        row[0] for row in first_copies.filter("region IS NULL").collect()
    }

    differences = Counter(dict.fromkeys(original.columns, 0))
    for before, after in zip(
        collect_sorted_rows(original), collect_sorted_rows(cleaned), strict=True
    ):
        for name, old, new in zip(original.columns, before, after):
            differences[name] += old != new
            if name == "region" and before[0] in null_region_ids:
                assert new == "Unknown"
            elif name in LABEL_COLUMNS:
                assert new == naive_label(old)
            else:
                assert new == (None if old == "" else old)
    assert date(1, 1, 1) in {row[4] for row in collect_sorted_rows(cleaned)}
    report = spark.read.csv(
        f"{tmp_path}/differences", "name string, rows int", header=True
    )
    assert dict(collect_sorted_rows(report)) == differences
