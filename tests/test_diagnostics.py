"""Tests for diagnostics, measures and financial metrics on data small enough to verify by hand."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parcelscope.operators import (
    cleaning,
    dashboard,
    diagnostics,
    finance,
    lead_times,
    measures,
)
from parcelscope.plans.diagnostics import run_named_sql
from parcelscope.sources.csv_files import read_raw_export
from tests.support import (
    SAMPLE_EXPORT_CSV,
    make_deliveries_df,
    make_delivery,
    make_pair_rows,
    collect_sorted_rows,
    table,
)


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("export") / "export.csv"
    path.write_text(SAMPLE_EXPORT_CSV)
    return read_raw_export(spark, str(path))


@pytest.fixture(scope="module")
def clean(export):
    return cleaning.clean_export(export)


def test_deduplication_keeps_first_record_over_more_complete_duplicate(export, clean):
    regions = [
        region
        for _, region in collect_sorted_rows(clean.select("delivery_id", "region"))
    ]
    assert (
        regions == "Mid-Coast Mid-Coast Unknown North North Unknown Gulf Gulf".split()
    )
    assert collect_sorted_rows(cleaning.reconcile_counts(export, clean)) == [(9, 8, 1)]


def test_promised_business_days(export):
    audit_df = cleaning.cleaning_audit(export).select(
        "source_seq", "promised_business_days"
    )
    assert [days for _, days in collect_sorted_rows(audit_df)] == [
        2,
        0,
        5,
        3,
        5,
        None,
        -5,
        1,
        5,
    ]


def test_headline_when_no_region_carrier_pair_meets_minimum_size(clean):
    metrics_df = diagnostics.headline(clean)
    assert collect_sorted_rows(metrics_df) == [
        (50.0, 12.5, 8, None, None, None, "CARRIER_DELAY", 50.0)
    ]
    assert dict(collect_sorted_rows(diagnostics.format_findings(metrics_df))) == {
        "total_records": "8",
        "first_attempt_rate": "50.0%",
        "otif_rate": "12.5%",
        "worst_failure_rate": None,
        "worst_pair": None,
        "top_cause": "Top failure cause: CARRIER_DELAY (50.0% of all failures)",
    }


def test_root_causes_overall_and_per_group(clean):
    assert collect_sorted_rows(diagnostics.root_cause_breakdown(clean)) == [
        (1, "CARRIER_DELAY", 2, 50.0),
        (2, "ADDR_ERR", 1, 25.0),
        (3, "CUST_UNAVAIL", 1, 25.0),
    ]
    flagged_df = clean.withColumn("far", F.col("distance_miles") > 60)
    assert collect_sorted_rows(
        diagnostics.root_cause_breakdown(flagged_df, ["far"])
    ) == [
        (1, False, "ADDR_ERR", 1, 50.0),
        (1, True, "CARRIER_DELAY", 2, 100.0),
        (2, False, "CUST_UNAVAIL", 1, 50.0),
    ]


def test_lead_time_statistics(clean):
    assert collect_sorted_rows(lead_times.lead_time_stats(clean)) == [
        ("Alder Freight", None, None, 0),
        ("Birch Logistics", 4.0, 4.24, 2),
        ("Cedar Express", 3.0, None, 1),
    ]


def test_lead_time_statistics_round_half_to_even(spark):
    # One lead time of x days and n - 1 zeros give mean x / n and standard deviation x / sqrt(n).
    cases = {"a": (1, 8), "b": (3, 8), "c": (1, 64), "d": (3, 64)}
    rows = [
        make_delivery(
            carrier=carrier,
            actual_delivery_date=date(2023, 3, 6) + timedelta(days * (i == 0)),
        )
        for carrier, (days, num_rows) in cases.items()
        for i in range(num_rows)
    ]
    assert collect_sorted_rows(
        lead_times.lead_time_stats(make_deliveries_df(spark, rows))
    ) == [
        ("a", 0.12, 0.35, 8),
        ("b", 0.38, 1.06, 8),
        ("c", 0.02, 0.12, 64),
        ("d", 0.05, 0.38, 64),
    ]


def test_hotspots_require_fifteen_rows_and_break_ties_by_label(spark):
    rows = make_pair_rows("Tiny", "A", 14, 14) + make_pair_rows("Zulu", "A", 15, 15)
    for region in [None, *"HGFEDCBA"]:
        rows += make_pair_rows(region, "A", 16, 4)
    hotspots = collect_sorted_rows(
        diagnostics.failure_hotspots(make_deliveries_df(spark, rows))
    )
    tied_rows = [
        (rank, region, "A", 16, 4, 25.0) for rank, region in enumerate("ABCDEFG", 2)
    ]
    assert hotspots == [(1, "Zulu", "A", 15, 15, 100.0), *tied_rows]


def test_hotspots_are_ranked_by_rounded_failure_rate(spark):
    deliveries = make_deliveries_df(
        spark, make_pair_rows("A", "X", 301, 1) + make_pair_rows("B", "X", 300, 1)
    )
    assert [
        row[1] for row in collect_sorted_rows(diagnostics.failure_hotspots(deliveries))
    ] == ["A", "B"]
    assert diagnostics.headline(deliveries).first().worst_combo_region == "A"


def test_wide_failure_matrix_pivots_on_carrier(clean):
    pivoted_df = dashboard.wide_failure_matrix(
        clean, ["Birch Logistics", "Dune Parcel"]
    )
    assert pivoted_df.columns == ["region", "Birch Logistics", "Dune Parcel"]
    assert collect_sorted_rows(pivoted_df) == [
        ("Gulf", None, 1.0),
        ("Mid-Coast", None, None),
        ("North", 0.5, None),
        ("Unknown", 0.0, None),
    ]
    assert len(dashboard.wide_failure_matrix(clean).columns) == 5


def test_custom_measures_and_grouping_sets(clean):
    custom_measures = {
        "long_haul": measures.Measure.share(F.col("distance_miles") >= 300)
    }
    measures_with_aggregate = custom_measures | {"farthest": F.max("distance_miles")}
    assert collect_sorted_rows(
        measures.evaluate_measures(clean, measures_with_aggregate)
    ) == [(0.25, 620)]
    cube_df = measures.build_measure_cube(
        clean, custom_measures, ["region", "carrier"], [[], ["region"]]
    )
    assert collect_sorted_rows(cube_df.drop("by_carrier", "carrier")) == [
        (False, None, 0.25),
        (True, "Gulf", 0.0),
        (True, "Mid-Coast", 0.0),
        (True, "North", 0.5),
        (True, "Unknown", 0.5),
    ]


def test_named_sql_queries_dataframe_passed_to_each_call(spark, clean):
    statements = {"size": "SELECT count(*) FROM deliveries"}
    first = diagnostics.run_sql(clean, statements)
    second = diagnostics.run_sql(
        make_deliveries_df(spark, [make_delivery()]), statements
    )
    assert (
        collect_sorted_rows(first["size"]),
        collect_sorted_rows(second["size"]),
    ) == ([(8,)], [(1,)])


def test_named_sql_supports_julianday_and_export_column_names(clean):
    days_expr = "julianday(Promised_Delivery_Date) - julianday(Ship_Date)"
    statement = (
        f"SELECT max({days_expr}), julianday(DATE '2000-01-01') FROM deliveries;"
    )
    assert collect_sorted_rows(
        diagnostics.run_sql(clean, {"days": statement})["days"]
    ) == [(4.0, 2451544.5)]


def test_julianday_preserves_time_of_day(clean):
    statement = "SELECT julianday('2023-03-12 12:00:00') - julianday(DATE '2023-03-11')"
    assert collect_sorted_rows(
        diagnostics.run_sql(clean, {"days": statement})["days"]
    ) == [(1.5,)]


def test_named_sql_plan_returns_every_row_of_every_statement(
    spark, medium_dir, medium_deliveries
):
    delivery_counts = {}
    for name, row in run_named_sql(spark, medium_dir).collect():
        delivery_counts[name] = (
            delivery_counts.get(name, 0) + json.loads(row)["deliveries"]
        )
    assert list(delivery_counts.values()) == [medium_deliveries.count()] * 3


def test_costs_scale_to_annual_delivery_volume(spark, clean):
    rates = table(spark, "rate_card", [(1, "CARRIER_DELAY", Decimal("12.00"))])
    half = Decimal("0.50")
    scenarios = table(spark, "scenarios", [("moderate", half, half, half)])
    unscaled_roi_df = finance.scenario_roi(clean, rates, scenarios)
    assert collect_sorted_rows(unscaled_roi_df) == [("moderate", 8, 24, 6, 2, 4, 3)]
    billion = 10**9
    assert collect_sorted_rows(
        finance.annual_roi(clean, rates, scenarios, 8 * billion)
    ) == [("moderate", *[amount * billion for amount in (8, 24, 6, 2, 4)], 3)]
