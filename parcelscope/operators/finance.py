"""Failure costs and the return on investment (ROI) of a fix.

A fix covers a share of deliveries (`adoption`), avoids a share of their failure cost
(`effectiveness`) and costs `unit_cost` per covered delivery. Amounts are exact decimals until they
are output. Deliveries are aggregated by reason first, to avoid joining prices to the fact table.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.numbers import (
    ratio_order,
    rounded_ratio,
    safe_ratio,
    to_cents,
    wide,
)
from parcelscope.operators.joins import cross_join_tiled, with_totals
from parcelscope.operators.measures import failure_counts, sum_or_zero
from parcelscope.operators.ranking import with_rank, build_ranking_order
from parcelscope.schema import MIN_ROWS, MONEY_TYPE, PAIR_COLUMNS, REASON_COLUMN

BASE_SCENARIO = "moderate"

# Fits an amount times two four-decimal ratios, and their sums and differences, without rounding.
_DECIMAL_TYPE = "decimal(34,10)"


def price_failures(
    deliveries: DataFrame, rate_card: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return counts, `cost_per_failure` and `failure_cost` per group and reason code.

    Each code is priced by its first rate card entry. Failures without a price cost 0.
    """
    counts = failure_counts(deliveries, list(dict.fromkeys([*by, REASON_COLUMN])))
    prices = rate_card.groupBy(REASON_COLUMN).agg(
        F.min_by("cost_per_failure", "entry_no").alias("cost_per_failure")
    )
    cost = F.col("failures") * F.coalesce("cost_per_failure", F.lit(0))
    return counts.join(prices, REASON_COLUMN, "left").select(
        *counts.columns, "cost_per_failure", cost.cast(MONEY_TYPE).alias("failure_cost")
    )


def failure_cost(
    deliveries: DataFrame, rate_card: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's failure cost and its count of failures with no rate card price."""
    unpriced = F.when(F.col("cost_per_failure").isNull(), F.col("failures"))
    return (
        price_failures(deliveries, rate_card, by)
        .groupBy(*by)
        .agg(
            sum_or_zero("total_deliveries").alias("total_deliveries"),
            sum_or_zero("failures").alias("failures"),
            sum_or_zero(unpriced).alias("unpriced_failures"),
            sum_or_zero("failure_cost").cast(MONEY_TYPE).alias("failure_cost"),
        )
    )


def _with_net_value(costs: DataFrame, assumptions: DataFrame) -> DataFrame:
    """Cross join costs with assumptions and add exact `benefit`, `spend` and `net_value`."""
    adoption = F.col("adoption")
    benefit = (F.col("failure_cost") * adoption * F.col("effectiveness")).cast(
        _DECIMAL_TYPE
    )
    spend = (F.col("total_deliveries") * adoption * F.col("unit_cost")).cast(
        _DECIMAL_TYPE
    )
    return cross_join_tiled(costs, assumptions).withColumns(
        {"benefit": benefit, "spend": spend, "net_value": benefit - spend}
    )


def _roi_columns() -> list[Column]:
    return [
        *[to_cents(name).alias(name) for name in ("benefit", "spend", "net_value")],
        safe_ratio("benefit", "spend").alias("benefit_cost_ratio"),
    ]


def scenario_roi(
    deliveries: DataFrame,
    rate_card: DataFrame,
    scenarios: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the fix's benefit, spend, net value and benefit-cost ratio per scenario and group."""
    roi = _with_net_value(failure_cost(deliveries, rate_card, by), scenarios)
    return roi.select(
        "scenario", *by, "total_deliveries", "failure_cost", *_roi_columns()
    )


def _days_covered(deliveries: DataFrame) -> Column:
    """Count the calendar days from the first shipment to the last, excluding outlier weeks.

    A week is an outlier if its volume is under a tenth of the delivery-weighted mean weekly volume.
    """
    weekly_volume = F.col("size")
    weeks = (
        deliveries.filter(F.col("ship_date").isNotNull())
        .groupBy(F.floor(F.unix_date("ship_date") / 7).alias("week"))
        .agg(F.count("*").cast("double"), F.min("ship_date"), F.max("ship_date"))
        .toDF("week", "size", "first", "last")
    )
    with_baseline = with_totals(
        weeks, {"usual": F.sum(weekly_volume * weekly_volume) / F.sum(weekly_volume)}
    )
    regular_weeks = with_baseline.filter(10 * weekly_volume >= F.col("usual"))
    return regular_weeks.agg(F.datediff(F.max("last"), F.min("first")) + 1).scalar()


def annual_roi(
    deliveries: DataFrame,
    rate_card: DataFrame,
    scenarios: DataFrame,
    parcels_per_year: int | None = None,
    period: tuple[date, date] | None = None,
) -> DataFrame:
    """Estimate the annual failure cost and the ROI of the fix per scenario.

    The observed cost per delivery is scaled to `parcels_per_year`, which defaults to 365 times the
    table's mean daily volume over `period` (both ends inclusive). If `period` is omitted, it is
    inferred from the ship dates, excluding outliers such as a mistyped year.
    """
    delivery_count = F.col("total_deliveries")
    annual_volume = F.lit(parcels_per_year).cast("long")
    if parcels_per_year is None:
        days = (
            F.lit((period[1] - period[0]).days + 1)
            if period
            else _days_covered(deliveries)
        )
        annual_volume = rounded_ratio(delivery_count * 365, days, 0).cast("long")
    annual_costs = failure_cost(deliveries, rate_card).select(
        annual_volume.alias("total_deliveries"),
        to_cents(
            F.try_divide(F.col("failure_cost") * annual_volume, delivery_count)
        ).alias("failure_cost"),
    )
    return _with_net_value(annual_costs, scenarios).select(
        "scenario",
        delivery_count.alias("annual_deliveries"),
        "failure_cost",
        *_roi_columns()
    )


def market_roi(
    deliveries: DataFrame,
    rate_card: DataFrame,
    scenarios: DataFrame,
    volumes: DataFrame,
) -> DataFrame:
    """Estimate the annual failure cost and per-scenario ROI for each market in `volumes`.

    Each row's `parcels_per_year` is multiplied by the observed cost per delivery in its `region`,
    falling back to the network average if no region matches exactly. Row costs are rounded to
    cents and summed per market. A null volume counts as 0.
    """
    region_costs = failure_cost(deliveries, rate_card, ["region"])
    metric_columns = ("failure_cost", "total_deliveries")
    network_totals = region_costs.agg(
        F.struct(*[F.sum(name).alias(name) for name in metric_columns])
    ).scalar()
    cost, delivery_count = (
        F.coalesce(name, F.col("network")[name]) for name in metric_columns
    )
    annual_volume = F.coalesce("parcels_per_year", F.lit(0))
    cost_cents = rounded_ratio(
        wide(cost * 100) * annual_volume, delivery_count, 0
    ).cast("decimal(22,0)")
    market_costs = (
        volumes.join(region_costs, "region", "left")
        .withColumn("network", network_totals)
        .groupBy("market")
        .agg(F.sum(annual_volume), to_cents(F.sum(cost_cents) / 100))
        .toDF("market", "total_deliveries", "failure_cost")
    )
    annual_deliveries = F.col("total_deliveries").alias("annual_deliveries")
    roi = _with_net_value(market_costs, scenarios)
    return roi.select(
        "market", "scenario", annual_deliveries, "failure_cost", *_roi_columns()
    )


def sensitivity_grid(scenarios: DataFrame, base: str = BASE_SCENARIO) -> DataFrame:
    """Cross join distinct adoption and effectiveness values, at the `base` scenario's unit cost."""
    adoption_values, effectiveness_values = (
        scenarios.select(name).dropna().distinct()
        for name in ("adoption", "effectiveness")
    )
    unit_cost = scenarios.filter(F.col("scenario") == base).select("unit_cost").scalar()
    return cross_join_tiled(adoption_values, effectiveness_values).withColumn(
        "unit_cost", unit_cost
    )


def roi_sensitivity(
    deliveries: DataFrame,
    rate_card: DataFrame,
    assumptions: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ROI of the fix per group at each point of a grid such as `sensitivity_grid`."""
    roi = _with_net_value(failure_cost(deliveries, rate_card, by), assumptions)
    return roi.select(*by, "adoption", "effectiveness", *_roi_columns())


def failure_cost_pareto(
    deliveries: DataFrame, rate_card: DataFrame, by: Sequence[str] = PAIR_COLUMNS
) -> DataFrame:
    """Rank group and reason combinations by descending cost, with their cumulative cost share."""
    keys = [*by, REASON_COLUMN]
    costs = (
        price_failures(deliveries, rate_card, by)
        .filter(F.col("failures") > 0)
        .select(*keys, "failures", "failure_cost")
    )
    ranked = with_rank(
        costs,
        build_ranking_order("failure_cost", keys),
        {"cost_so_far": F.col("failure_cost")},
    )
    return with_totals(ranked, {"all_cost": F.sum("failure_cost")}).select(
        "rank",
        *costs.columns,
        safe_ratio("cost_so_far", "all_cost").alias("cumulative_share")
    )


def fix_targeting(
    deliveries: DataFrame,
    rate_card: DataFrame,
    scenarios: DataFrame,
    scenario: str = BASE_SCENARIO,
    min_rows: int = MIN_ROWS,
) -> DataFrame:
    """Rank the pairs where the fix has positive net value by descending failure cost per delivery.

    Running totals show the return on any budget. A missing or incomplete scenario returns no rows.
    """
    costs = failure_cost(deliveries, rate_card, PAIR_COLUMNS).filter(
        F.col("total_deliveries") >= min_rows
    )
    selected_scenario = scenarios.filter(F.col("scenario") == scenario)
    cents_per_delivery = ratio_order(F.col("failure_cost") * 100, "total_deliveries")
    ranked = with_rank(
        _with_net_value(costs, selected_scenario).filter(F.col("net_value") > 0),
        build_ranking_order(cents_per_delivery, PAIR_COLUMNS),
        {"cumulative_spend": F.col("spend"), "cumulative_net": F.col("net_value")},
    )
    amount_columns = ("spend", "net_value", "cumulative_spend", "cumulative_net")
    return ranked.select(
        "rank", *PAIR_COLUMNS, *[to_cents(name).alias(name) for name in amount_columns]
    )
