"""Reallocate volume between carriers to minimise expected failures.

This is a transportation problem over region and carrier pairs. Carriers are randomly partitioned
into fixed-size blocks, with large carriers split, so that each block is representative of the
network (as in Narayanan et al., SOSP 2021). The blocks are solved in parallel. Their regional dual
prices then give a lower bound on any plan's cost, which bounds the combined plan's optimality gap.
The plan is repartitioned and solved again until that gap is within tolerance.
"""

import logging
import math
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from parcelscope.models import transport
from parcelscope.operators.hotspots import get_eligible_pairs
from parcelscope.operators.joins import with_totals
from parcelscope.operators.ranking import with_rank
from parcelscope.schema import MIN_ROWS, PAIR_COLUMNS, fields_of, record
from parcelscope.workspace import stage

_log = logging.getLogger(__name__)

# Serialize the block solver by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(transport)

# With many regions, each block covers only a subset of them so that it fits this many carriers.
_CARRIERS_PER_BLOCK = 16

# Stop after this many consecutive rounds that improve neither the plan nor the lower bound.
_MAX_STALLED_ROUNDS = 5


def _assign_blocks(plan: DataFrame, seed: int, pairs_per_block: int) -> DataFrame:
    """Split carriers into average-volume shards and randomly assign them to fixed-size `block`s."""
    num_pairs, num_regions, mean_volume = plan.agg(
        F.count("*"),
        F.count_distinct("region"),
        F.sum("volume") / F.count_distinct("carrier"),
    ).first()
    num_shards = F.col("pieces")
    shard_index = F.col("piece")
    target_shards = F.least(
        F.ceil(F.sum("volume") / mean_volume), F.lit(-(-num_pairs // pairs_per_block))
    )
    num_zones = math.ceil(num_regions * _CARRIERS_PER_BLOCK / pairs_per_block)
    shards = (
        with_totals(plan, {"pieces": target_shards}, ["carrier"])
        .withColumn("piece", F.explode(F.sequence(F.lit(0), num_shards - 1)))
        .withColumns(
            {
                n: F.floor((F.col(n) + shard_index) / num_shards)
                for n in ("volume", "capacity")
            }
        )
        .withColumn("zone", F.pmod(F.xxhash64(F.lit(seed), "region"), F.lit(num_zones)))
        .withColumn("lot", F.xxhash64(F.lit(seed), "carrier", shard_index))
    )
    block = F.floor((F.col("rank") - 1) / pairs_per_block).cast("int").alias("block")
    return with_rank(shards, ["zone", "lot", "region"]).select(
        block,
        *PAIR_COLUMNS,
        "rate",
        F.col("volume").alias("total_deliveries"),
        "capacity",
    )


def _solved(dealt: DataFrame) -> DataFrame:
    """Solve each block in its own task and aggregate the shards back to one row per pair."""
    schema = record(
        **fields_of(dealt.schema), planned_deliveries=LongType(), price=DoubleType()
    )
    return stage(
        dealt.repartitionById(dealt.agg(F.max("block")).first()[0] + 1, "block")
        .groupBy("block")
        .applyInPandas(transport.plan_block, schema)
        .groupBy(*PAIR_COLUMNS, "rate")
        .agg(
            F.sum("planned_deliveries").alias("volume"),
            F.sum("capacity").alias("capacity"),
            F.avg("price").alias("price"),
        )
    )


def _with_marginal_prices(plan: DataFrame, dimension: str, other: str) -> DataFrame:
    """Set `<dimension>_price` to the lowest net rate at which cumulative capacity covers volume."""
    net_rate = F.col("rate") - F.col(f"{other}_price")
    window = Window.partitionBy(dimension)
    covers_volume = F.sum("capacity").over(window.orderBy(net_rate)) >= F.sum(
        "volume"
    ).over(window)
    marginal_price = F.min(F.when(F.col("suffices"), net_rate)).over(window)
    return plan.withColumn("suffices", covers_volume).withColumn(
        f"{dimension}_price", marginal_price
    )


def _cost_and_bound(plan: DataFrame) -> tuple[float, float]:
    """Return the plan's expected failures and a lower bound on the optimum.

    The bound is a Lagrangian relaxation: with the region and carrier volume constraints replaced
    by dual prices, the optimum fills every pair whose rate is below the sum of its two prices.
    It holds for any prices. They are initialised from the blocks and refined by coordinate ascent.
    """
    priced = with_totals(plan, {"region_price": F.avg("price")}, ["region"])
    for dimension, other in (PAIR_COLUMNS[::-1], PAIR_COLUMNS, PAIR_COLUMNS[::-1]):
        priced = _with_marginal_prices(priced, dimension, other)
    volume = F.col("volume")
    price = F.col("region_price") + F.col("carrier_price")
    reduced_cost_term = F.col("capacity") * F.least(F.col("rate") - price, F.lit(0.0))
    return priced.agg(
        F.sum(volume * F.col("rate")), F.sum(volume * price + reduced_cost_term)
    ).first()


def plan_volumes(
    counts: DataFrame,
    max_growth: int = 2,
    tolerance: float = 0.005,
    pairs_per_block: int = 4_000,
) -> DataFrame:
    """Add `planned_deliveries` to pair counts, from 0 to `max_growth` times the current volume.

    Region and carrier totals are preserved, and the plan is never worse than the current one.
    No task gets more than `pairs_per_block` rows. Iteration stops when the relative optimality gap
    is within `tolerance`. If it stalls first, the remaining gap is logged as a warning.
    """
    counts = stage(counts)
    current_volume = F.col("total_deliveries")
    plan = counts.select(
        *PAIR_COLUMNS,
        (F.col("failures") / current_volume).alias("rate"),
        current_volume.alias("volume"),
        (max_growth * current_volume).alias("capacity"),
    )
    lower_bound, gaps = 0.0, []
    for iteration in () if counts.isEmpty() else count():
        plan = _solved(_assign_blocks(plan, iteration, pairs_per_block))
        cost, new_bound = _cost_and_bound(plan)
        lower_bound = max(lower_bound, new_bound)
        gaps.append(cost - lower_bound)
        if gaps[-1] <= tolerance * lower_bound + 1e-9 * cost:
            break
        if len(gaps) > _MAX_STALLED_ROUNDS and math.isclose(
            gaps[-1], gaps[-1 - _MAX_STALLED_ROUNDS]
        ):
            _log.warning(
                "the plan may expect up to %.1f failures more than the best", gaps[-1]
            )
            break
    planned = plan.select(*PAIR_COLUMNS, F.col("volume").alias("planned_deliveries"))
    return counts.join(planned, list(PAIR_COLUMNS))


def carrier_reallocation(deliveries: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Run `plan_volumes` on the pairs with at least `min_rows` deliveries."""
    return plan_volumes(get_eligible_pairs(deliveries, min_rows))
