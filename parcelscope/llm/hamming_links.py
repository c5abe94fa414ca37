"""Hamming distance search over 64-bit fingerprints using matching bytes.

Fingerprints that differ in d bits match in at least 8 - d byte positions. They are added to an
inverted index keyed by (position, byte), shared postings are counted for each pair, and the exact
distance is computed only for pairs that reach that threshold.

Over a whole corpus, each posting list would hold 1/256 of the fingerprints and pair counting would
be quadratic. The index is therefore built per block of fingerprints that match in four selected
positions. Enough masks are used that any d differing bytes fall outside at least one of them.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.batches import (
    lengths_to_parent_indices,
    concat_ranges,
    run_bounds,
    rebatch_by_key,
)
from parcelscope.llm.staging import stage_to_storage

_POSITIONS = range(8)
_BLOCK_BYTES = 4
MAX_DISTANCE = 8 - _BLOCK_BYTES - 1


def _mask(positions) -> int:
    return int.from_bytes(
        bytes(255 * (p in positions) for p in _POSITIONS), "little", signed=True
    )


def block_masks(distance: int) -> list[int]:
    """Return masks of four bytes each, such that any `distance` positions lie outside some mask."""
    uncovered = [set(differing) for differing in combinations(_POSITIONS, distance)]
    masks = []
    while uncovered:
        best = max(
            combinations(_POSITIONS, _BLOCK_BYTES),
            key=lambda positions: sum(
                differing.isdisjoint(positions) for differing in uncovered
            ),
        )
        uncovered = [
            differing for differing in uncovered if not differing.isdisjoint(best)
        ]
        masks.append(_mask(best))
    return masks


def _byte(values: np.ndarray, position: int) -> np.ndarray:
    return (values >> (8 * position)) & 0xFF


def _find_pairs_by_byte_matches(
    fingerprints: np.ndarray, masks: np.ndarray, distance: int
) -> np.ndarray:
    """Find same-block pairs sharing at least 8 - `distance` bytes. Rows must be sorted by block."""
    block_ids = lengths_to_parent_indices(
        np.diff(run_bounds(masks, fingerprints & masks))
    )
    pair_keys = []
    for position in _POSITIONS:
        rows = np.flatnonzero(_byte(masks, position) == 0)
        postings = 256 * block_ids[rows] + _byte(fingerprints[rows], position)
        order = np.argsort(postings, kind="stable")
        rows = rows[order]
        bounds = run_bounds(postings[order])
        starts = np.arange(1, len(rows) + 1)
        lengths = np.repeat(bounds[1:], np.diff(bounds)) - starts
        pair_keys.append(
            np.repeat(rows, lengths) * len(fingerprints)
            + rows[concat_ranges(starts, lengths)]
        )
    pairs, match_counts = np.unique(np.concatenate(pair_keys), return_counts=True)
    candidates = pairs[_BLOCK_BYTES + match_counts >= 8 - distance]
    return fingerprints[np.stack(np.divmod(candidates, len(fingerprints)))]


def _find_pairs_by_bit_flips(
    fingerprints: np.ndarray, mask: int, distance: int
) -> Iterator[np.ndarray]:
    """Yield pairs that differ in at most `distance` bits, all outside `mask`."""
    fingerprints = np.unique(fingerprints)
    unmasked_bits = [bit for bit in np.int64(1) << np.arange(64) if not bit & mask]
    for num_flips in range(1, distance + 1):
        for bits in combinations(unmasked_bits, num_flips):
            probes = fingerprints ^ sum(bits)
            exists = (
                fingerprints.take(np.searchsorted(fingerprints, probes), mode="clip")
                == probes
            )
            yield np.stack([fingerprints, probes])[:, exists & (fingerprints < probes)]


def _build_spanning_forest(pairs: np.ndarray) -> np.ndarray:
    """Reduce `pairs` to at most one outgoing edge per node, preserving connected components."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(pairs.shape)
    root = np.arange(len(nodes))
    while ((edge_roots := root[edges])[0] != edge_roots[1]).any():
        np.minimum.at(root, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return np.stack([nodes, nodes[root]])[:, root != np.arange(len(nodes))]


def _link_blocks(batches, distance: int) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, ["mask", "block"]):
        fingerprints = batch["fingerprint"].to_numpy()
        masks = batch["mask"].to_numpy()
        is_refined = np.bitwise_count(masks.view(np.uint64)) > 8 * _BLOCK_BYTES
        candidates = [
            _find_pairs_by_byte_matches(
                fingerprints[~is_refined], masks[~is_refined], distance
            )
        ]
        for mask in np.unique(masks[is_refined]):
            candidates.extend(
                _find_pairs_by_bit_flips(fingerprints[masks == mask], mask, distance)
            )
        pairs = np.hstack(candidates)
        is_match = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= distance
        yield pa.record_batch(
            list(_build_spanning_forest(pairs[:, is_match])), ["node", "other"]
        )


def find_hamming_links(
    fingerprints: DataFrame, distance: int, max_block_size: int = 256
) -> DataFrame:
    """Return edges (`node`, `other`) connecting `fingerprint` values within `distance` bits.

    The edges give the same connected components as all matching pairs, but are far fewer in dense
    clusters. Blocks larger than `max_block_size` are split until their members match in
    8 - `distance` bytes, which caps their size at 256 ** `distance`. These blocks use bit-flip
    lookups instead of pairwise comparison, so the work stays linear and no match is missed.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {MAX_DISTANCE} bits")
    block_key = F.col("fingerprint").bitwiseAND(F.col("mask"))
    entries = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("mask", F.explode(F.lit(block_masks(distance)).cast("array<long>")))
        .withColumn("block", block_key)
    )
    block_sizes = stage_to_storage(
        entries.groupBy("mask", "block").count().filter(F.col("count") > 1)
    )
    refined_masks = F.filter(
        F.lit(
            [_mask(positions) for positions in combinations(_POSITIONS, 8 - distance)]
        ),
        lambda candidate: candidate.bitwiseAND(F.col("mask")) == F.col("mask"),
    )
    masks = F.when(F.col("count") > max_block_size, refined_masks).otherwise(
        F.array("mask")
    )
    return (
        entries.join(block_sizes, ["mask", "block"])
        .select("fingerprint", F.explode(masks).alias("mask"))
        .withColumn("block", block_key)
        .repartition("mask", "block")
        .sortWithinPartitions("mask", "block")
        .mapInArrow(partial(_link_blocks, distance=distance), "node long, other long")
    )
