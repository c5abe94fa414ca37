"""Exact min-cost flow solver for one block of carriers, using successive shortest paths.

Regions and carriers are the nodes of a residual graph. Each pair has two arcs: carrier to region
increases the pair's volume, and region to carrier decreases it.
"""

import numpy as np
import pandas as pd

# Rates are scaled to fixed-point integers so that path costs sum exactly.
_FIXED_POINT_SCALE = 2**40
_INFINITE_DISTANCE = 2**62


def _shortest_paths(
    distance: np.ndarray,
    tail: np.ndarray,
    head: np.ndarray,
    cost: np.ndarray,
    residual: np.ndarray,
) -> np.ndarray:
    """Run Bellman-Ford on residual arcs, updating `distance` in place; return predecessor arcs."""
    predecessor_arc = np.full(len(distance), -1)
    updated = distance < _INFINITE_DISTANCE
    while updated.any():
        arcs = np.flatnonzero(updated[tail] & (residual > 0))
        candidate_distance = distance[tail[arcs]] + cost[arcs]
        previous_distance = distance.copy()
        np.minimum.at(distance, head[arcs], candidate_distance)
        updated = distance < previous_distance
        relaxed_arcs = arcs[
            updated[head[arcs]] & (candidate_distance == distance[head[arcs]])
        ]
        predecessor_arc[head[relaxed_arcs]] = relaxed_arcs
    return predecessor_arc


def _build_greedy_plan(block: pd.DataFrame, cost: np.ndarray) -> np.ndarray:
    """Allocate each carrier's volume by lowest cost relative to the region mean, ignoring demand."""
    block = block.assign(cost=cost)
    relative_cost = block["cost"] - block.groupby("region")["cost"].transform(
        "mean"
    ).astype(np.int64)
    ordered = block.loc[relative_cost.sort_values(kind="stable").index]
    by_carrier = ordered.groupby("carrier")
    preceding_capacity = by_carrier["capacity"].cumsum() - ordered["capacity"]
    remaining_volume = (
        by_carrier["total_deliveries"].transform("sum") - preceding_capacity
    )
    return remaining_volume.clip(0, ordered["capacity"]).sort_index().to_numpy()


def plan_block(block: pd.DataFrame) -> pd.DataFrame:
    """Add `planned_deliveries`, minimising expected failures with region and carrier totals fixed.

    `price` is the region's dual price: the expected failures from one more parcel, up to a
    constant. The greedy plan is optimal for its own regional totals, and augmenting along shortest
    paths from surplus to deficit regions preserves that optimality.
    """
    block = block.sort_values(["carrier", "region"], ignore_index=True)
    region_nodes, regions = pd.factorize(block["region"])
    carrier_nodes = pd.factorize(block["carrier"])[0] + len(regions)
    num_pairs = len(block)
    num_nodes = carrier_nodes.max() + 1
    volume = block["total_deliveries"].to_numpy()
    rate = block["rate"].to_numpy()
    unit_cost = np.rint(rate * _FIXED_POINT_SCALE).astype(np.int64)

    plan = _build_greedy_plan(block, unit_cost)
    tail = np.concatenate([carrier_nodes, region_nodes])
    head = np.concatenate([region_nodes, carrier_nodes])
    cost = np.concatenate([unit_cost, -unit_cost])
    residual = np.concatenate([block["capacity"].to_numpy() - plan, plan])
    surplus = np.zeros(num_nodes, np.int64)
    np.add.at(surplus, region_nodes, plan - volume)

    while surplus.any():
        predecessor_arc = _shortest_paths(
            np.where(surplus > 0, 0, _INFINITE_DISTANCE), tail, head, cost, residual
        )
        for sink in np.flatnonzero((surplus < 0) & (predecessor_arc >= 0)):
            path, source = [], sink
            while predecessor_arc[source] >= 0:
                path.append(predecessor_arc[source])
                source = tail[path[-1]]
            flow = min(surplus[source], -surplus[sink], residual[path].min())
            residual[path] -= flow
            residual[(np.array(path) + num_pairs) % (2 * num_pairs)] += flow
            surplus[[source, sink]] += (-flow, flow)

    plan = residual[num_pairs:]
    potential = np.zeros(num_nodes, np.int64)
    _shortest_paths(potential, tail, head, cost, residual)
    price = (
        potential[region_nodes] - potential[: len(regions)].mean()
    ) / _FIXED_POINT_SCALE
    is_improvement = plan @ rate < volume @ rate * (1 - 1e-9)
    return block.assign(
        planned_deliveries=plan if is_improvement else volume, price=price
    )
