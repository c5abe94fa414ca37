"""Test column functions against hand-computed values and reference implementations."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelscope.functions import dates, labels, numbers, outcomes
from tests.support import (
    FAILED,
    make_deliveries_df,
    make_delivery,
    evaluate,
    naive_label,
    make_scan,
    make_scans_df,
)


def test_standardize_label(spark):
    cases = {
        "MID-COAST": "Mid-Coast",
        "  cedar   express ": "Cedar Express",
        "val d'or": "Val D'Or",
        "zone 7b": "Zone 7B",
        "ÎLE-VERTE": "Île-Verte",
        "fai\tled - x\n": "Failed - X",
        "a \x07 b": "A B",
        "\N{NO-BREAK SPACE}a": "\N{NO-BREAK SPACE}A",
        "İZMİR": "İzmir",
        " \t ": "Unknown",
        "": "Unknown",
        None: "Unknown",
    }
    assert evaluate(spark, labels.standardize_label, list(cases)) == list(
        cases.values()
    )


def test_standardize_label_matches_reference(spark):
    # Randomly generated synthetic strings.
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aAbBéÉø  -'7,_\t語", k=rng.randrange(9)))
        for _ in range(5_000)
    ]
    texts += ["Word " * 20_000 + "End", "word-" * 20_000]
    assert evaluate(spark, labels.standardize_label, texts) == [
        naive_label(t) for t in texts
    ]


def test_standardize_label_is_idempotent(spark):
    texts = ["ßa", "ǆa", "Ǆa", "ΟΔΟΣ", "İİİ", "ﬁx", "ǰa", "ŉa", "a  B-c"]
    standardized = evaluate(spark, labels.standardize_label, texts)
    assert standardized[:3] == ["Ssa", "Ǆa", "Ǆa"]
    assert evaluate(spark, labels.standardize_label, standardized) == standardized


def test_label_cleaning_steps_in_isolation(spark):
    text = [" a\tB  c "]
    assert evaluate(spark, labels.strip_controls, text) == [" aB  c "]
    assert evaluate(spark, labels.squeeze_spaces, text) == ["a\tB c"]
    assert evaluate(spark, labels.proper_case, text) == [" A\tB  C "]


def test_parse_mixed_date(spark):
    valid = ["01/05/2024", "1/5/2024", " 2024-01-05 ", "05-Jan-2024", "5-jAN-2024"]
    invalid = [
        "02/30/2024",
        "1/5/24",
        "2024-1-5",
        "2024-01-05\n",
        "01/05/0000",
        "5-Foo-2024",
    ]
    invalid += ["", None]
    expected = [date(2024, 1, 5)] * len(valid) + [None] * len(invalid)
    assert evaluate(spark, dates.parse_mixed_date, valid + invalid) == expected


def test_parses_every_day_of_leap_year_in_every_format(spark):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(366)]
    texts = [
        day.strftime(fmt)
        for fmt in ("%m/%d/%Y", "%Y-%m-%d", "%d-%b-%Y")
        for day in days
    ]
    assert evaluate(spark, dates.parse_mixed_date, texts) == days * 3


def test_custom_date_formats_are_tried_in_order(spark):
    def parse_day_first(text):
        return dates.parse_mixed_date(
            text, ["dd.MM.yyyy", "d/M/yyyy", "M/d/yyyy", "yyyyMMdd"]
        )

    actual = evaluate(
        spark, parse_day_first, ["31.01.2024", "1/2/2024", "1/31/2024", "31x01x2024"]
    )
    assert actual == [date(2024, 1, 31), date(2024, 2, 1), date(2024, 1, 31), None]
    assert evaluate(spark, parse_day_first, ["20240131", "20240231"]) == [
        date(2024, 1, 31),
        None,
    ]
    with pytest.raises(ValueError, match="may only use"):
        dates.parse_mixed_date("text", ["d/M/yy"])


def test_business_days_match_numpy_busday_count(spark):
    days = [date(1969, 12, 20) + timedelta(offset) for offset in range(25)]
    starts, ends = zip(*[(start, end) for start in days for end in days])
    expected = [
        (1 if start <= end else -1)
        * np.busday_count(min(start, end), max(start, end) + timedelta(1))
        for start, end in zip(starts, ends)
    ]
    actual = evaluate(
        spark, dates.business_days, [*starts, None, days[0]], [*ends, days[0], None]
    )
    assert actual == [*expected, None, None]


def test_promise_date_is_null_when_out_of_range(spark):
    lead_days = [3, None, 2**31 - 1, -(2**31)]
    actual = evaluate(spark, dates.promise_date, [date(2023, 12, 30)] * 4, lead_days)
    assert actual == [date(2024, 1, 2), None, None, None]


def test_timestamp_functions_use_wall_clock_time(spark):
    # Daylight saving time starts on this date in the session time zone.
    scanned_at = datetime(2024, 3, 10, 0, 0, 0, 1)
    export_dates = [date(2024, 3, day) for day in (11, 10, 9)]
    actual = make_scans_df(
        spark,
        [make_scan(1, 1, scanned_at=scanned_at, export_date=d) for d in export_dates],
    ).select(
        dates.seconds_between("scanned_at", "export_date"),
        dates.on_or_before("scanned_at", "export_date"),
    )
    assert actual.collect() == [(86_399, True), (-1, True), (-86_401, False)]


def test_percent_rounds_half_up(spark):
    numerators = [1, 201, 2, 0, 0, 2**61]
    denominators = [32, 20_000, 3, 5, 0, 2**62]
    assert evaluate(spark, numbers.percent, numerators, denominators) == [
        3.13,
        1.01,
        66.67,
        0,
        None,
        50,
    ]


def test_ratio_order_exceeds_double_precision(spark):
    big = 10**12
    assert (big - 1) / big == big / (big + 1) and Fraction(big - 1, big) < Fraction(
        big, big + 1
    )
    low, high, half, unreduced_half = evaluate(
        spark, numbers.ratio_order, [big - 1, big, 1, 3], [big, big + 1, 2, 6]
    )
    assert half == unreduced_half < low < high


def test_to_cents_and_safe_ratio(spark):
    amounts = [Decimal("0.005"), Decimal("-0.005"), Decimal("0.004")]
    assert evaluate(spark, numbers.to_cents, amounts) == [
        Decimal("0.01"),
        Decimal("-0.01"),
        0,
    ]
    assert evaluate(spark, numbers.safe_ratio, [1, 1], [4, 0]) == [0.25, None]


def test_parse_whole_number(spark):
    texts = [" 88 ", "+7", "-1", "88 mi", "1,000", "7.0", "7\n", "2147483648", "", None]
    assert (
        evaluate(spark, numbers.parse_whole_number, texts) == [88, 7, -1] + [None] * 7
    )


def test_outcome_flags_and_lead_time(spark):
    cases = [
        ({}, (True, False, True, 2)),
        ({"actual_delivery_date": date(2023, 3, 9)}, (True, False, True, 3)),
        ({"actual_delivery_date": date(2023, 3, 10)}, (True, False, False, 4)),
        ({"actual_delivery_date": None}, (True, False, False, None)),
        ({"order_complete": "y"}, (True, False, False, 2)),
        ({"delivery_status": "Delivered - Late"}, (True, False, False, 2)),
        ({"delivery_status": "DELIVERED"}, (False, False, False, None)),
        (FAILED, (False, True, False, None)),
        ({"delivery_status": "fAILED"}, (False, True, False, None)),
        ({"delivery_status": " Failed"}, (False, False, False, None)),
        ({"delivery_status": "FAİLED"}, (False, False, False, None)),
        ({"delivery_status": None}, (False, False, False, None)),
    ]
    actual = make_deliveries_df(
        spark, [make_delivery(**overrides) for overrides, _ in cases]
    ).select(
        F.struct(
            outcomes.is_delivered(),
            outcomes.is_failed(),
            outcomes.is_otif(),
            outcomes.lead_time_days(),
        )
    )
    assert [row[0] for row in actual.collect()] == [expected for _, expected in cases]
