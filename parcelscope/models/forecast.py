"""Forecast daily shipments and failures per region for redelivery planning.

Daily counts for a single region are too noisy to extrapolate, so the forecast multiplies pooled
components: the network's weekly trend, its day-of-week seasonality, the region's recent share of
the volume and the region's recent failure rate on that weekday.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.numbers import safe_ratio
from parcelscope.models.dispatch import DEFAULT_CUTOFF
from parcelscope.operators.hotspots import with_baseline
from parcelscope.operators.joins import join_null_safe
from parcelscope.operators.measures import failure_counts
from parcelscope.workspace import materialize

HORIZON_DAYS = 28

# Half-life of the exponential decay weights applied to the full history.
_HALF_LIFE_DAYS = 90

# Prior strengths, in deliveries. A region's failure rate is shrunk toward the network rate, and
# its weekday rates toward the region rate. Observed counts dominate as they grow.
_REGION_PRIOR = 100
_WEEKDAY_PRIOR = 1_000

_COUNTS = {"deliveries": "total_deliveries", "failures": "failures"}


def _seasonal_reference_day() -> Column:
    """Map `day` to the same weekday in the last week before the cutoff."""
    return F.pmod("day", 7) - 7


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    cumulative_weights = np.cumsum(weights[order])
    return values[order][
        np.searchsorted(cumulative_weights, cumulative_weights[-1] / 2)
    ]


def _fit_theil_sen(
    weeks: np.ndarray, totals: np.ndarray, weights: np.ndarray
) -> tuple[float, ...]:
    """Return the intercept and slope of a weighted Theil-Sen fit, which is robust to outlier weeks.

    Weeks are paired only at lags of 1, 2, 4, 8 and so on, to keep long histories cheap to fit.
    """
    slope = 0.0
    if len(weeks) >= 8:
        lags = [1 << power for power in range((len(weeks) - 1).bit_length())]
        earlier = np.concatenate([np.arange(len(weeks) - lag) for lag in lags])
        later = np.concatenate([np.arange(lag, len(weeks)) for lag in lags])
        total_deltas = totals[later] - totals[earlier]
        week_deltas = weeks[later] - weeks[earlier]
        slope = _weighted_median(
            total_deltas / week_deltas, weights[earlier] * week_deltas
        )
    return _weighted_median(totals - slope * weeks, weights), slope


def _forecast_network_volume(daily_counts: DataFrame, horizon: int) -> list[float]:
    """Forecast network-wide shipments for each day of the horizon from historical daily totals."""
    daily_totals = (
        daily_counts.filter(F.col("day") < 0)
        .groupBy("day")
        .sum("total_deliveries")
        .collect()
    )
    if not daily_totals:
        return [0.0] * horizon
    days, volumes = np.array(daily_totals).T
    weeks, week_idx = np.unique(days // 7, return_inverse=True)
    history = np.zeros((len(weeks), 7))
    history[week_idx, days % 7] = volumes
    weights = 2.0 ** (7 * (weeks - weeks[-1]) / _HALF_LIFE_DAYS)
    intercept, slope = _fit_theil_sen(weeks, history.sum(axis=1), weights)
    seasonality = weights @ history / (weights @ history).sum()
    future_days = np.arange(horizon)
    return (
        np.maximum(intercept + slope * (future_days // 7), 0)
        * seasonality[future_days % 7]
    ).tolist()


def _shrunk_rate(prior_rate: Column, prior_deliveries: int) -> Column:
    deliveries, failures = (F.coalesce(name, F.lit(0.0)) for name in _COUNTS.values())
    return F.least(
        (failures + prior_deliveries * prior_rate) / (deliveries + prior_deliveries),
        F.lit(1),
    )


def _estimate_region_shares_and_rates(daily_counts: DataFrame) -> DataFrame:
    """Estimate each region's volume `share` and its failure `rate` per weekday (`like_day`).

    Counts are exponentially weighted toward recent days.
    """
    weight = F.pow(2.0, F.col("day") / _HALF_LIFE_DAYS)
    weighted_sums = [
        F.sum(weight * F.col(name)).alias(name) for name in _COUNTS.values()
    ]
    history = daily_counts.filter(F.col("day") < 0)
    region_stats = with_baseline(history.groupBy("region").agg(*weighted_sums)).select(
        "region",
        F.coalesce(safe_ratio("total_deliveries", "all_deliveries"), F.lit(0.0)).alias(
            "share"
        ),
        _shrunk_rate(safe_ratio("all_failures", "all_deliveries"), _REGION_PRIOR).alias(
            "rate"
        ),
        F.explode(F.lit(list(range(-7, 0)))).alias("like_day"),
    )
    weekday_counts = history.groupBy(
        "region", _seasonal_reference_day().alias("like_day")
    ).agg(*weighted_sums)
    return join_null_safe(
        region_stats, weekday_counts, ["region", "like_day"], "left"
    ).select(
        "region",
        "like_day",
        "share",
        _shrunk_rate(F.col("rate"), _WEEKDAY_PRIOR).alias("rate"),
    )


def failure_forecast(
    deliveries: DataFrame, cutoff: date = DEFAULT_CUTOFF, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return one forecast row per region and day from `cutoff`, fitted only on earlier shipments.

    The output has `forecast_*` columns, `actual_*` columns (zero where there is no data) and
    seasonal naive `baseline_*` columns from the same weekday in the last week before the cutoff.
    """
    with_day_offset = deliveries.withColumn(
        "day", F.datediff("ship_date", F.lit(cutoff))
    )
    daily_counts = materialize(
        failure_counts(
            with_day_offset.filter(F.col("day") < horizon), ["region", "day"]
        )
    )

    def select_counts(prefix: str, day_column: str) -> DataFrame:
        counts = [
            F.col(column).alias(f"{prefix}_{name}") for name, column in _COUNTS.items()
        ]
        return daily_counts.select("region", F.col("day").alias(day_column), *counts)

    def fill_null_counts(prefix: str) -> list[Column]:
        return [
            F.coalesce(f"{prefix}_{name}", F.lit(0)).alias(f"{prefix}_{name}")
            for name in _COUNTS
        ]

    network_volume = F.posexplode(
        F.lit(_forecast_network_volume(daily_counts, horizon))
    ).alias("day", "network")
    forecast = (
        _estimate_region_shares_and_rates(daily_counts)
        .select("*", network_volume)
        .filter(F.col("like_day") == _seasonal_reference_day())
    )
    forecast = join_null_safe(
        forecast, select_counts("actual", "day"), ["region", "day"], "left"
    )
    forecast = join_null_safe(
        forecast, select_counts("baseline", "like_day"), ["region", "like_day"], "left"
    )
    region_volume = F.col("network") * F.col("share")
    return forecast.select(
        "region",
        F.date_add(F.lit(cutoff), F.col("day")).alias("ship_date"),
        *fill_null_counts("actual"),
        region_volume.alias("forecast_deliveries"),
        (region_volume * F.col("rate")).alias("forecast_failures"),
        *fill_null_counts("baseline"),
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return the forecast and baseline mean squared errors for deliveries and for failures."""

    def mean_squared_error(prefix: str, name: str) -> Column:
        return F.avg((F.col(f"{prefix}_{name}") - F.col(f"actual_{name}")) ** 2)

    metrics = [
        F.struct(
            F.lit(f"squared_error_of_{name}").alias("metric"),
            F.count("*").alias("rows_judged"),
            mean_squared_error("forecast", name).alias("model_error"),
            mean_squared_error("baseline", name).alias("baseline_error"),
        )
        for name in _COUNTS
    ]
    return forecast.agg(F.array(*metrics).alias("rows")).select(F.inline("rows"))
