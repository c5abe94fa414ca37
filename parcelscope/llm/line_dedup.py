"""Line-level deduplication of boilerplate shared across documents, such as menus and licences."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack_lists,
    slice_batches,
)
from parcelscope.llm.documents import DOC_KEY, key_to_id, select_keyed_texts
from parcelscope.llm.perfect_hash import build_perfect_hash, find_slots
from parcelscope.llm.sharded_arrays import Arrays, ShardedArrays, rows_by_shard
from parcelscope.llm.staging import stage_to_storage
from parcelscope.session import get_shuffle_partitions


class _Lines(NamedTuple):
    """Flattened lines of a batch; document `i` spans offsets `bounds[i]` to `bounds[i + 1]`."""

    texts: pa.Array
    bounds: np.ndarray


def _split_lines(docs: pa.RecordBatch) -> _Lines:
    lines = pc.split_pattern(docs["text"], "\n")
    return _Lines(lines.flatten(), lengths_to_offsets(lines.value_lengths().to_numpy()))


def _hash_lines(
    docs: pa.RecordBatch, lines: _Lines, min_chars: int
) -> tuple[np.ndarray, pa.Table]:
    """Return the indices and hash rows of lines whose key has at least `min_chars` characters."""
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.texts))
    indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    digests = map(
        xxhash.xxh3_128_digest, keys.take(indices).cast(pa.binary()).to_pylist()
    )
    halves = np.frombuffer(b"".join(digests), np.int64)
    doc_idx = lengths_to_parent_indices(np.diff(lines.bounds))[indices]
    key_columns = {name: docs[name].take(doc_idx) for name in DOC_KEY}
    hashes = {
        "line": indices - lines.bounds[doc_idx],
        "high": halves[0::2],
        "low": halves[1::2],
    }
    return indices, pa.table(key_columns | hashes)


def _get_hash_halves(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return rows["high"].to_numpy().view(np.uint64), rows["low"].to_numpy().view(
        np.uint64
    )


def _build_shard_index(keys: pa.Table) -> Arrays:
    """Build a perfect hash index of each key's fingerprint, document count and max document key."""
    high, low = _get_hash_halves(keys)
    table = build_perfect_hash(high, low)
    slot_order = np.argsort(find_slots(table, high, low))
    counts = keys["n_docs"].to_numpy()
    return table | {
        "fingerprints": low.astype(np.uint32)[slot_order],
        "counts": counts.astype(np.min_scalar_type(counts.max()))[slot_order],
        "last_docs": keys["last_doc"].to_numpy()[slot_order],
    }


def _is_dropped(shard: Arrays, rows: pa.Table, min_docs: int) -> np.ndarray:
    high, low = _get_hash_halves(rows)
    slots = find_slots(shard, high, low)
    is_indexed = (slots >= 0) & (shard["fingerprints"][slots] == low.astype(np.uint32))
    is_duplicate = shard["last_docs"][slots] != rows["doc_key"].to_numpy()
    return is_indexed & is_duplicate & (shard["counts"][slots] >= min_docs)


def _remove_lines(
    batches, dropped_lines: Callable[[pa.RecordBatch, _Lines], np.ndarray]
):
    for docs in slice_batches(batches, "text"):
        lines = _split_lines(docs)
        keep_mask = np.ones(len(lines.texts), bool)
        keep_mask[dropped_lines(docs, lines)] = False
        kept_offsets = lengths_to_offsets(keep_mask)[lines.bounds]
        kept_lines = pack_lists(
            lines.texts.filter(keep_mask).cast(pa.string()), kept_offsets
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_key"],
                "n_lines": np.diff(lines.bounds),
                "n_dropped": np.diff(lines.bounds - kept_offsets),
                "text": pc.binary_join(kept_lines, "\n"),
            }
        )


def remove_common_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, shard_lines: int = 1 << 19
) -> DataFrame:
    """Drop lines shared by at least `min_docs` documents from all but the one with the largest id.

    Text is split on line feeds. Lines are compared by a normalized key: the line with ASCII
    whitespace trimmed and A-Z lowercased. Lines whose key is shorter than `min_chars` code points
    are always kept.

    The distinct 128-bit key hashes are indexed in shards of at most about `shard_lines` keys. Each
    shard is a minimal perfect hash index using roughly 14 bytes per key. If the index is small
    enough to broadcast, lookups run map-side. Otherwise, the line hashes are shuffled to the
    shards, and only the line numbers to drop are joined back to the documents.

    Returns `doc_id`, `n_lines`, `n_dropped` and the remaining `text` for every row. Null or empty
    text counts as one empty line. Documents are counted by id, so duplicate rows count once and get
    the same result; a null id is treated as the largest. Other columns are ignored, and empty input
    produces empty output.
    """
    texts = select_keyed_texts(docs)

    def hash_batches(batches):
        for batch in slice_batches(batches, "text"):
            yield from _hash_lines(batch, _split_lines(batch), min_chars)[
                1
            ].to_batches()

    line_schema = "doc_key long, text_key long, line long"
    hashes = stage_to_storage(
        texts.mapInArrow(hash_batches, f"{line_schema}, high long, low long")
    )
    n_lines = hashes.count()
    n_shards = max(
        get_shuffle_partitions(docs.sparkSession), n_lines // shard_lines + 1
    )
    shard_column = {"shard": F.pmod("high", F.lit(n_shards))}
    keys = hashes.groupBy("high", "low").agg(
        F.count_distinct("doc_key").alias("n_docs"), F.max("doc_key").alias("last_doc")
    )
    index = ShardedArrays(keys.withColumns(shard_column), _build_shard_index)
    broadcast_index = index.broadcast()

    def probe_broadcast(batch, lines):
        line_indices, rows = _hash_lines(batch, lines, min_chars)
        drop_mask = np.zeros(len(line_indices), bool)
        for shard_id, idx in rows_by_shard(rows["high"].to_numpy() % n_shards):
            drop_mask[idx] = _is_dropped(
                broadcast_index.value[shard_id], rows.take(idx), min_docs
            )
        return line_indices[drop_mask]

    def probe_shard(shard, rows):
        return rows.filter(_is_dropped(shard, rows, min_docs)).select(
            [*DOC_KEY, "line"]
        )

    def read_drop_list(batch, lines):
        counts = batch["lines"].value_lengths().fill_null(0).to_numpy()
        return (
            np.repeat(lines.bounds[:-1], counts) + batch["lines"].flatten().to_numpy()
        )

    if not broadcast_index:
        probes = hashes.withColumns(shard_column)
        lines_per_task = 2 * n_lines // n_shards + 1
        lines_to_drop = index.probe(
            probes, probe_shard, line_schema, F.lit(1), lines_per_task
        )
        drop_lists = lines_to_drop.groupBy(*DOC_KEY).agg(
            F.collect_list("line").alias("lines")
        )
        texts = texts.join(stage_to_storage(drop_lists), DOC_KEY, "left")
    return texts.mapInArrow(
        partial(
            _remove_lines,
            dropped_lines=probe_broadcast if broadcast_index else read_drop_list,
        ),
        "doc_id long, n_lines long, n_dropped long, text string",
    ).withColumn("doc_id", key_to_id("doc_id"))
