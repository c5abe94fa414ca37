"""Test that models beat their baselines on holdout data without target leakage."""

import json
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from parcelscope.models.dispatch import (
    DEFAULT_CUTOFF,
    FailureReason,
    FailureRisk,
    LeadTime,
)
from parcelscope.models.forecast import failure_forecast
from parcelscope.plans import estimates
from parcelscope.schema import REASON_CODES
from parcelscope.sources.tables import load_deliveries
from tests.support import (
    assert_same_rows,
    make_deliveries_df,
    make_delivery,
    group_by_key,
    has_failed,
    collect_records,
    collect_sorted_rows,
)


def split_by_cutoff(deliveries):
    dated_rows = [row for row in collect_records(deliveries) if row["ship_date"]]
    splits = group_by_key(dated_rows, lambda row: row["ship_date"] >= DEFAULT_CUTOFF)
    return splits[False], sorted(splits[True], key=lambda row: row["delivery_id"])


def read_reported_errors(spark, out_dir):
    report = spark.read.csv(f"{out_dir}/evaluation", header=True, inferSchema=True)
    return [error for row in collect_sorted_rows(report) for error in row[2:]]


def replace_future_outcomes(deliveries):
    """Overwrite the outcome columns of deliveries shipped on or after the cutoff."""
    is_holdout = F.col("ship_date") >= DEFAULT_CUTOFF
    overrides = {
        "delivery_status": "Failed - Carrier Delay",
        "failure_reason_code": "CARRIER_DELAY",
        "actual_delivery_date": date(2030, 1, 1),
    }
    return deliveries.withColumns(
        {
            name: F.when(is_holdout, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )


def test_failure_risk(spark, medium_dir, medium_deliveries, tmp_path):
    train_rows, holdout_rows = split_by_cutoff(medium_deliveries)
    scores = estimates.failure_risk_model(spark, medium_dir, str(tmp_path))
    ids, failed, probabilities = map(np.array, zip(*collect_sorted_rows(scores)))
    assert list(zip(ids, failed)) == [
        (row["delivery_id"], has_failed(row)) for row in holdout_rows
    ]

    loss, baseline = (
        -np.log(np.where(failed, prediction, 1 - prediction)).mean()
        for prediction in (probabilities, np.mean(list(map(has_failed, train_rows))))
    )
    assert loss <= 0.98 * baseline
    assert read_reported_errors(spark, tmp_path) == pytest.approx(
        [loss, baseline], rel=1e-3
    )

    convergence = json.loads((tmp_path / "convergence").read_text())
    assert (
        convergence["tolerance"] == FailureRisk().tolerance
        and 0 < convergence["passes"] < 1_000
    )

    task = FailureRisk()
    saved_model = PipelineModel.load(f"{tmp_path}/model")
    masked_df = replace_future_outcomes(medium_deliveries).filter(task.held_out())
    assert_same_rows(
        task.score(saved_model, masked_df).drop("failed"), scores.drop("failed")
    )


def test_lead_time(spark, medium_dir, medium_deliveries, tmp_path):
    _, holdout_rows = split_by_cutoff(medium_deliveries)
    scores = collect_sorted_rows(
        estimates.lead_time_model(spark, medium_dir, str(tmp_path))
    )
    residuals = [
        (
            predicted - days,
            (row["promised_delivery_date"] - row["ship_date"]).days - days,
        )
        for (_, days, predicted), row in zip(scores, holdout_rows, strict=True)
        if days is not None and row["promised_delivery_date"]
    ]
    mse, baseline = np.square(residuals).mean(axis=0)
    assert mse < baseline
    assert read_reported_errors(spark, tmp_path) == pytest.approx([mse, baseline])


def test_lead_time_handles_long_promised_times_and_outlier_date(spark):
    def make_shipment(index):
        shipped = DEFAULT_CUTOFF + timedelta(index % 7 - 5)
        promised = shipped + timedelta(
            70 + index % 21 if index % 100 == 0 else 2 + index % 4
        )
        arrived = date(2203, 1, 1) if index == 1 else promised - timedelta(index % 3)
        return make_delivery(
            ship_date=shipped,
            promised_delivery_date=promised,
            actual_delivery_date=arrived,
        )

    task = LeadTime()
    deliveries = make_deliveries_df(spark, map(make_shipment, range(18_000)))
    train_df = task.training_cells(deliveries)
    scores = task.score(task.fit(train_df), deliveries.filter(task.held_out()))
    *_, mse, baseline = task.evaluate(scores, train_df).first()
    assert (mse, baseline) == pytest.approx((2 / 3, 5 / 3), abs=0.03)


def test_failure_reason(spark, medium_dir, medium_deliveries, tmp_path):
    train_rows, _ = split_by_cutoff(medium_deliveries)
    train_labels = {
        row["delivery_id"]: row["failure_reason_code"]
        for row in train_rows
        if has_failed(row) and row["failure_reason_code"] in REASON_CODES
    }
    failed_ids = {
        row["delivery_id"]
        for row in collect_records(medium_deliveries)
        if has_failed(row)
    }
    scores = collect_sorted_rows(
        estimates.failure_reason_model(spark, medium_dir, str(tmp_path))
    )
    assert [row[0] for row in scores] == sorted(failed_ids - train_labels.keys())

    priors = {
        code: list(train_labels.values()).count(code) / len(train_labels)
        for code in REASON_CODES
    }
    true_class_probs = [
        (p[REASON_CODES.index(code)], priors[code]) for _, code, *p in scores if code
    ]
    loss, baseline = -np.log(true_class_probs).mean(axis=0)
    assert loss <= 0.95 * baseline
    assert read_reported_errors(spark, tmp_path) == pytest.approx(
        [loss, baseline], rel=1e-3
    )


def test_edge_case_rows_get_valid_scores(spark, awkward_dir):
    _, holdout_rows = split_by_cutoff(load_deliveries(spark, awkward_dir))
    risks = [
        row[2]
        for row in collect_sorted_rows(estimates.failure_risk_model(spark, awkward_dir))
    ]
    assert len(risks) == len(holdout_rows) and all(
        0 < probability < 1 for probability in risks
    )
    lead_times = [
        row[2]
        for row in collect_sorted_rows(estimates.lead_time_model(spark, awkward_dir))
    ]
    for days, row in zip(lead_times, holdout_rows, strict=True):
        promised_days = (
            (row["promised_delivery_date"] or row["ship_date"]) - row["ship_date"]
        ).days
        assert days >= 0 and abs(days - max(promised_days, 0)) < 200
    reason_probs = [
        row[2:]
        for row in collect_sorted_rows(
            estimates.failure_reason_model(spark, awkward_dir)
        )
    ]
    assert np.min(reason_probs) > 0 and np.allclose(np.sum(reason_probs, axis=1), 1)


@pytest.mark.parametrize("task", [FailureRisk(), FailureReason(), LeadTime()])
def test_training_ignores_holdout_outcomes(medium_deliveries, task):
    masked_df = replace_future_outcomes(medium_deliveries)
    assert collect_sorted_rows(task.training_cells(masked_df)) == collect_sorted_rows(
        task.training_cells(medium_deliveries)
    )


def test_forecast(spark, medium_dir, medium_deliveries, tmp_path):
    train_rows, holdout_rows = split_by_cutoff(medium_deliveries)
    rows_by_region_day = group_by_key(
        train_rows + holdout_rows, lambda row: (row["region"], row["ship_date"])
    )

    def get_daily_counts(region, day):
        rows = rows_by_region_day.get((region, day), [])
        return len(rows), sum(map(has_failed, rows))

    result = collect_sorted_rows(
        estimates.failure_forecast(spark, medium_dir, str(tmp_path))
    )
    assert (
        len({row[:2] for row in result})
        == len(result)
        == 28 * len({r["region"] for r in train_rows})
    )
    actual = np.array([row[2:4] for row in result])
    forecast = np.array([row[4:] for row in result])
    assert actual.tolist() == [list(get_daily_counts(*row[:2])) for row in result]
    seasonal_naive = [
        get_daily_counts(
            region, DEFAULT_CUTOFF + timedelta((day - DEFAULT_CUTOFF).days % 7 - 7)
        )
        for region, day, *_ in result
    ]
    mse, baseline = (
        np.square(prediction - actual).mean(axis=0)
        for prediction in (forecast, seasonal_naive)
    )
    assert (mse <= 0.85 * baseline).all()
    assert read_reported_errors(spark, tmp_path) == pytest.approx(
        np.ravel([mse, baseline], "F")
    )


def test_forecast_learns_weekday_effect_with_enough_data(spark):
    shipped = F.date_sub(F.lit(DEFAULT_CUTOFF), (F.col("id") % 70 + 1).cast("int"))
    is_failed = F.floor(F.col("id") / 70) % 10 < F.when(
        F.weekday(shipped) == 2, 4
    ).otherwise(1)
    history = spark.range(70 * 10_000).select(
        F.lit("North").alias("region"),
        shipped.alias("ship_date"),
        F.when(is_failed, "Failed").otherwise("Delivered").alias("delivery_status"),
    )
    for row in collect_records(failure_forecast(history)):
        expected = 4_000 if row["ship_date"].weekday() == 2 else 1_000
        assert row["forecast_deliveries"] == pytest.approx(10_000)
        assert row["forecast_failures"] == pytest.approx(expected, rel=0.02)


def test_forecast_uses_history_of_any_age(spark):
    ship_dates = [DEFAULT_CUTOFF - timedelta(400 + index % 70) for index in range(700)]
    forecast = failure_forecast(
        make_deliveries_df(spark, [make_delivery(ship_date=day) for day in ship_dates])
    )
    assert [row[4] for row in collect_sorted_rows(forecast)] == pytest.approx(
        [10] * 28, rel=0.1
    )


def test_forecast_is_bounded_and_ignores_holdout_rows(spark, awkward_dir):
    deliveries = load_deliveries(spark, awkward_dir)
    columns = ["region", "ship_date", "forecast_deliveries", "forecast_failures"]
    forecast = failure_forecast(deliveries).select(columns)
    assert all(
        0 <= failures <= volume < 100
        for *_, volume, failures in collect_sorted_rows(forecast)
    )
    train_df = deliveries.filter(F.col("ship_date") < DEFAULT_CUTOFF)
    assert_same_rows(failure_forecast(train_df).select(columns), forecast)
