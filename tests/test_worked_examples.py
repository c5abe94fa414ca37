"""Test plans against small datasets with hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest

from parcelscope.plans import all_plans
from tests.support import (
    FAILED,
    assert_same_rows,
    make_delivery,
    make_pair_rows,
    make_scan,
    write_tables,
)

PLANS = all_plans()
JAN_1, JAN_2, JAN_9, JAN_11 = (date(2023, 1, day) for day in (1, 2, 9, 11))
FEB_1, FEB_6, FEB_7 = (date(2023, 2, day) for day in (1, 6, 7))
ADDRESS, DELAY = "ADDR_ERR", "CARRIER_DELAY"


def parse_decimals(amounts):
    return [Decimal(amount) for amount in amounts.split()]


def make_shipments(count, region, carrier, ship_date, lead_days=None, **overrides):
    """Build deliveries with a three-day promise; omit `lead_days` for wrong-address failures."""
    outcome = (
        {"actual_delivery_date": ship_date + timedelta(lead_days)}
        if lead_days
        else FAILED
    )
    dates = {"ship_date": ship_date, "promised_delivery_date": ship_date + timedelta(3)}
    values = (
        {"order_id": None, "region": region, "carrier": carrier}
        | dates
        | outcome
        | overrides
    )
    return [make_delivery(**values) for _ in range(count)]


# Region-carrier pairs (failures/deliveries): two tied at 6/15, one at 0/20 and one at 14/14.
INPUT_TABLES = {
    "deliveries": [
        *make_shipments(6, "North", "A", JAN_2, order_id=1),
        *make_shipments(8, "North", "A", JAN_2, 2, order_id=1),
        *make_shipments(
            1,
            "North",
            "A",
            JAN_2,
            9,
            order_id=1,
            delivery_status="Delivered - Late",
            delivery_id=0,
        ),
        *make_shipments(3, "North", "B", JAN_9),
        *make_shipments(
            3, "North", "B", JAN_9, failure_reason_code=DELAY, delivery_status="FAILED"
        ),
        *make_shipments(9, "North", "B", JAN_9, 2, order_id=2),
        *make_shipments(18, None, "A", JAN_9, 1, distance_miles=200),
        *make_shipments(2, None, "A", JAN_9, 1, distance_miles=299, order_complete="N"),
        *make_shipments(
            14, "Gulf", None, FEB_7, failure_reason_code=None, distance_miles=-1
        ),
    ],
    "raw_export": [
        make_scan(9, 2, ship_date="TBD", **FAILED),
        make_scan(
            1, 1, region="NORTH", delivery_status="delivered", ship_date="03/06/2023"
        ),
        make_scan(2, 1),
        make_scan(5, 1, region=" ", distance_miles="88 mi"),
    ],
    "export_lines": [
        ("a.csv", 1, "REGION,Delivery_ID"),
        ("a.csv", 2, " x,1"),
        ("a.csv", 3, "x"),
    ],
    "rate_card": [
        (2, ADDRESS, Decimal("99.00")),
        (1, ADDRESS, Decimal("10.00")),
        (3, DELAY, Decimal("10.00")),
        (4, None, Decimal("5.00")),
    ],
    "scenarios": [
        ("moderate", *parse_decimals("0.5 0.25 0.33")),
        ("bold", *parse_decimals("0.5 1 9")),
    ],
    "slicer_views": [(1, None, ["A", "A"]), (2, [None], [])],
    "market_volumes": [
        (1, "M", "North", 1_000),
        (2, "M", None, 64),
        (3, "M", "Gulf", None),
    ],
}

# Wilson score interval for 6 failures in 15 deliveries, with z = 1.96.
CENTRE = 7.9208 / 18.8416
HALF_WIDTH = 1.96 * 4.5604**0.5 / 18.8416

EXPECTED = {
    "failure_rate": [
        ("Gulf", 14, 14, 100.0),
        ("North", 30, 12, 40.0),
        (None, 20, 0, 0.0),
    ],
    "avg_lead_time": [("Gulf", None), ("North", 43 / 18), (None, 1.0)],
    "status_counts": [
        (1, "Delivered", 37),
        (2, "Failed - Wrong Address", 23),
        (3, "FAILED", 3),
        (4, "Delivered - Late", 1),
    ],
    "kpi_cards": [(64, 38 / 64, 35 / 64, 63 / 38, 0.4)],
    "carrier_scorecard": [("A", 45 / 29, 35), ("B", 2.0, 15), (None, None, 14)],
    "failure_matrix WHERE region IS NULL OR carrier IS NULL": [
        ("Gulf", None, 14, 14, 1.0),
        ("North", None, 0, 0, None),
        (None, "A", 20, 0, 0.0),
        (None, "B", 0, 0, None),
        (None, None, 0, 0, None),
    ],
    "dashboard_refresh WHERE region = 'North' OR all_regions AND visual = 'cards'": [
        (True, None, "cards", None, 64, 38 / 64, 35 / 64, 26 / 64, 63 / 38),
        (False, "North", "cards", None, 30, 0.6, 17 / 30, 0.4, 43 / 18),
        (False, "North", "carriers", "A", 15, 0.6, 8 / 15, 0.4, 25 / 9),
        (False, "North", "carriers", "B", 15, 0.6, 0.6, 0.4, 2.0),
        (False, "North", "causes", ADDRESS, 9, 0.0, 0.0, 1.0, None),
        (False, "North", "causes", DELAY, 3, 0.0, 0.0, 1.0, None),
    ],
    "sliced_measures": [
        (1, 35, 29 / 35, 26 / 35, 6 / 35, 45 / 29),
        (2, 0, *[None] * 4),
    ],
    "sliced_diagnostics": [
        (1, 82.86, 74.29, 35, "North", "A", 40.0, ADDRESS, 100.0, 2, 6),
        (2, None, None, 0, *[None] * 5, 0, 0),
    ],
    "hotspot_lift": [
        ("Gulf", None, 14, 14, 100.0, 64 / 26),
        *[("North", carrier, 15, 6, 40.0, 0.4 * 64 / 26) for carrier in "AB"],
        (None, "A", 20, 0, 0.0, 0.0),
    ],
    "severity_scale": [
        ("North", "A", 40.0, 1.0),
        ("North", "B", 40.0, 1.0),
        (None, "A", 0.0, 0.0),
    ],
    "hotspot_root_causes": [
        ("North", "A", ADDRESS, 6, 100.0, 34.62, True),
        ("North", "B", ADDRESS, 3, 50.0, 34.62, True),
        ("North", "B", DELAY, 3, 50.0, 11.54, True),
    ],
    "worst_carrier_by_region": [
        (1, "North", "A", 15, 6, 40.0, 40.0),
        (2, "North", "B", 15, 6, 40.0, 40.0),
        (1, None, "A", 20, 0, 0.0, 0.0),
    ],
    "hotspot_confidence": [
        ("Gulf", None, 14, 14, 14 / 17.8416, 1.0, "worse"),
        *[
            ("North", c, 15, 6, CENTRE - HALF_WIDTH, CENTRE + HALF_WIDTH, "unclear")
            for c in "AB"
        ],
        (None, "A", 20, 0, 0.0, 3.8416 / 23.8416, "better"),
    ],
    "hotspot_persistence": [
        ("Gulf", None, 1, 0, 0, 0, None),
        *[("North", carrier, 1, 1, 1, 1, JAN_1) for carrier in "AB"],
        (None, "A", 1, 1, 0, 0, None),
    ],
    "otif_loss_breakdown WHERE carrier = 'A'": [
        ("A", "otif", 26, 74.29),
        ("A", "failed", 6, 17.14),
        ("A", "incomplete", 2, 5.71),
        ("A", "late", 1, 2.86),
    ],
    "order_otif": [
        (1, 15, 6, 8, False, 1, JAN_2, JAN_11),
        (2, 9, 0, 9, True, 1, JAN_9, JAN_11),
    ],
    "distance_band_performance": [
        ("A", 100, 15, 40.0, 53.33, 25 / 9),
        ("A", 200, 20, 0.0, 90.0, 1.0),
        ("B", 100, 15, 40.0, 60.0, 2.0),
        (None, None, 14, 100.0, 0.0, None),
    ],
    "lead_time_percentiles": [
        ("North", "A", 9, 2, 9, 9, 9, 9),
        ("North", "B", 9, 2, 2, 2, 2, 2),
        (None, "A", 20, 1, 1, 1, 1, 1),
    ],
    "slow_deliveries": [(0, "A", 9, 5)],
    "weekly_carrier_trend": [
        ("A", JAN_2, 15, 60.0, 53.33, None),
        ("A", JAN_9, 20, 100.0, 90.0, 36.67),
        ("B", JAN_9, 15, 60.0, 60.0, None),
        (None, FEB_6, 14, 0.0, 0.0, None),
    ],
    "failure_change_drivers": [
        *[(FEB_1, carrier, -0.12, 0.0) for carrier in "AB"],
        (FEB_1, None, 1.0, 0.0),
    ],
    "in_transit_backlog": [("A", JAN_2, 9, 0), ("A", JAN_9, 21, 1), ("B", JAN_9, 9, 0)],
    "failure_cost_pareto": [
        (1, "North", "A", ADDRESS, 6, 60, 0.5),
        (2, "North", "B", ADDRESS, 3, 30, 0.75),
        (3, "North", "B", DELAY, 3, 30, 1.0),
        (4, "Gulf", None, None, 14, 0, 1.0),
    ],
    "roi_sensitivity WHERE region IS DISTINCT FROM 'Gulf'": [
        ("North", *parse_decimals("0.5 0.25 15 4.95 10.05"), 15 / 4.95),
        ("North", *parse_decimals("0.5 1 60 4.95 55.05"), 60 / 4.95),
        *[
            (None, *parse_decimals(f"0.5 {effect} 0 3.30 -3.30"), 0.0)
            for effect in ("0.25", "1")
        ],
    ],
    "fix_targeting": [
        (1, "North", "A", *parse_decimals("2.48 5.03 2.48 5.03")),
        (2, "North", "B", *parse_decimals("2.48 5.03 4.95 10.05")),
    ],
    "market_roi WHERE scenario = 'moderate'": [
        (
            "M",
            "moderate",
            1_064,
            *parse_decimals("4120 515 175.56 339.44"),
            515 / 175.56,
        )
    ],
    "export_quality_profile WHERE missing + dirty > 0": [
        (date(2023, 3, 9), "region", 4, 1, 2, 5, 1),
        (date(2023, 3, 9), "delivery_status", 4, 0, 3, 22, 1),
        (date(2023, 3, 9), "ship_date", 4, 0, 3, 10, 1),
        (date(2023, 3, 9), "actual_delivery_date", 4, 1, 1, 10, 0),
        (date(2023, 3, 9), "distance_miles", 4, 0, 2, 5, 1),
    ],
    "dirt_breakdown WHERE column_name IN ('region', 'ship_date')": [
        ("region", "clean", 2, 50.0),
        ("region", "missing", 1, 25.0),
        ("region", "wrong_case", 1, 25.0),
        ("ship_date", "yyyy-MM-dd", 2, 50.0),
        ("ship_date", "M/d/yyyy", 1, 25.0),
        ("ship_date", "unreadable", 1, 25.0),
    ],
    "duplicate_conflicts": [(1, 3, 1, 5, 3, 2, "region,distance_miles")],
    "label_variants WHERE column_name = 'region'": [
        ("region", " ", "Unknown", 1, 5, 1.0),
        ("region", "NORTH", "North", 1, 1, 1 / 3),
        ("region", "North", "North", 2, 2, 2 / 3),
    ],
    "cleaning_impact": [
        ("raw", 4, 3, 50.0, 50.0, 25.0),
        ("standardized", 4, 2, 75.0, 75.0, 25.0),
        ("deduplicated", 2, 1, 50.0, 50.0, 50.0),
    ],
}


def assert_rows(actual_df, expected):
    columns = list(map(list, zip(*expected)))
    assert_same_rows(
        actual_df, pa.table(columns, names=[str(n) for n in range(len(columns))])
    )


@pytest.fixture(scope="module")
def network_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("network"), INPUT_TABLES)


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(name, *settings, **tables):
        return PLANS[name](spark, write_tables(tmp_path, tables), *settings)

    return run_plan


@pytest.mark.parametrize("question", EXPECTED, ids=lambda question: question.split()[0])
def test_plan_returns_expected_rows(spark, network_dir, question):
    name, _, condition = question.partition(" WHERE ")
    assert_rows(
        PLANS[name](spark, network_dir).filter(condition or "true"), EXPECTED[question]
    )


def test_preview_and_append_preserve_raw_values(spark, network_dir):
    regions = [(1, "NORTH"), (2, "North"), (5, " "), (9, "North")]
    assert_rows(
        PLANS["raw_preview"](spark, network_dir).select("source_seq", "region"), regions
    )
    appended_df = PLANS["append_exports"](spark, network_dir).select(
        "file_name", "position", "region"
    )
    assert_rows(appended_df, [("a.csv", 2, " x"), *[(None, *row) for row in regions]])


def test_raw_preview_is_limited_to_150_rows(run):
    actual_df = run("raw_preview", raw_export=[make_scan(-n, 1) for n in range(151)])
    assert_rows(actual_df.select("source_seq"), [(-n,) for n in range(1, 151)])


def test_bi_extract_casts_ids_to_strings(run):
    row = make_delivery(
        delivery_id=10**15, order_id=None, region="", carrier=' a,"b"\n'
    )
    actual_df = run("bi_extract", deliveries=[row])
    assert_rows(actual_df, [("1000000000000000", None, None, *list(row.values())[3:])])


def test_failure_patterns_require_at_least_15_rows(run):
    rows = make_pair_rows("North", None, 15, 15) + make_pair_rows("Gulf", None, 14, 14)
    rows += make_pair_rows(None, None, 15, 0)
    region_only_rows = [
        row | {"ship_date": None, "distance_miles": None} for row in rows
    ]
    assert_rows(
        run("failure_patterns", deliveries=region_only_rows),
        [("North", *[None] * 4, 15, 15, 44 / 29)],
    )


def test_carrier_switch_savings_breaks_best_carrier_ties_by_volume(run):
    counts = {"A": (15, 5), "B": (30, 10), "C": (16, 8), "D": (14, 0)}
    rows = [
        row
        for name, pair_counts in counts.items()
        for row in make_pair_rows("North", name, *pair_counts)
    ]
    avoidable = {"A": 0.0, "B": 0.0, "C": 2.67}
    expected = [
        ("North", name, *counts[name], "B", 1 / 3, avoidable[name])
        for name in avoidable
    ]
    assert_rows(run("carrier_switch_savings", deliveries=rows), expected)


def test_classify_outcome_prioritizes_reason_codes_over_dates(run):
    rows = [
        make_delivery(delivery_id=1, failure_reason_code=DELAY),
        make_delivery(
            delivery_id=2, failure_reason_code="OTHER", promised_delivery_date=JAN_1
        ),
        make_delivery(delivery_id=3, promised_delivery_date=None),
        make_delivery(delivery_id=4, delivery_status=None, actual_delivery_date=None),
    ]
    expected = [
        (1, "Delivered", "Failed - Carrier Delay", False),
        (2, "Delivered", "Delivered - Late", False),
        (3, "Delivered", "Delivered", True),
        (4, None, None, True),
    ]
    assert_rows(run("classify_outcome", deliveries=rows), expected)


def test_promise_date_uses_first_order_term_or_three_day_default(run):
    rows = [
        make_delivery(delivery_id=n, order_id=order)
        for n, order in enumerate([7, 8, None])
    ]
    terms = [(2, 7, 9), (1, 7, 5), (3, 8, None), (4, None, 1)]
    expected = [
        (0, True, 5, date(2023, 3, 11), -2),
        (1, True, None, None, None),
        (2, False, 3, date(2023, 3, 9), 0),
    ]
    assert_rows(run("promise_date_check", deliveries=rows, order_terms=terms), expected)


def test_rolling_failure_rate_uses_28_day_window(run):
    counts = {JAN_1: (10, 2), date(2023, 1, 28): (5, 1), date(2023, 1, 29): (1, 0)}
    rows = [
        row | {"ship_date": day}
        for day in counts
        for row in make_pair_rows("N", "A", *counts[day])
    ]
    actual_df = run("rolling_failure_rate", deliveries=rows).drop(
        "region", "carrier", "ship_date"
    )
    assert_rows(actual_df, [(10, 10, 2, None), (5, 15, 3, 20.0), (1, 6, 1, None)])


@pytest.mark.parametrize(
    "settings, volume",
    [((), 2_622), ((None, (JAN_1, date(2023, 12, 31))), 2_600), ((10**10,), 10**10)],
)
def test_annual_volume_is_robust_to_weekend_gaps_and_outlier_date(
    run, settings, volume
):
    weekdays = [day for n in range(365) if (day := JAN_1 + timedelta(n)).weekday() < 5]
    rows = [
        make_delivery(ship_date=day) for day in [date(2203, 5, 5), *(weekdays * 10)[1:]]
    ]
    actual_df = run(
        "annual_roi",
        *settings,
        deliveries=rows,
        scenarios=INPUT_TABLES["scenarios"][:1],
    )
    assert_rows(actual_df.select("annual_deliveries"), [(volume,)])


def test_late_arriving_correction_restates_earlier_kpis(run):
    april_1 = date(2023, 4, 1)
    april_2 = date(2023, 4, 2)
    march = date(2023, 3, 1)
    scans = [
        make_scan(5, 2, export_date=april_1),
        make_scan(4, 2, export_date=april_2, **FAILED),
        make_scan(6, 1, export_date=april_2, **FAILED),
    ]
    existing_rows = [make_delivery(delivery_id=1, ship_date=None)]
    expected = [
        (april_1, None, 1, 1, 1, 0, 1),
        (april_1, march, 1, 1, 1, 0, 0),
        (april_2, march, 2, 1, 1, 1, 0),
    ]
    assert_rows(
        run("kpi_restatements", deliveries=existing_rows, raw_export=scans), expected
    )


def test_time_to_redelivery_right_censors_open_cases(run):
    failed_on = {1: 1, 2: 1, 3: 7, 4: 1}
    delivered_on = {1: 2, 2: 5, 3: 6, 5: 9}
    scans = [
        make_scan(
            sign * key, key, scanned_at=datetime(2023, 3, day, 12 - sign), **outcome
        )
        for sign, days, outcome in (
            (-1, failed_on, FAILED),
            (1, delivered_on, {"carrier": "B"}),
        )
        for key, day in days.items()
    ]
    expected = [
        (1, 4, 1, 0, 0.25),
        (2, 3, 0, 1, 0.25),
        (4, 2, 1, 0, 0.625),
        (8, 1, 0, 1, 0.625),
    ]
    actual_df = run("time_to_redelivery", raw_export=scans)
    assert_rows(actual_df, [("Alder Freight", *row) for row in expected])
