"""Exact substring deduplication: remove long word sequences that occur in an earlier document.

Reference passages are hash-partitioned into shards of bounded size, and a suffix automaton is built
for each shard. Probing an automaton with a text yields its matching statistics, and matches that
reach the length threshold are removed. Probing every shard with every document would be quadratic,
so `anchors` first determines which shard, if any, can contain a match for each passage.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.anchors import find_candidate_passages
from parcelscope.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack_lists,
    concat_ranges,
    run_bounds,
    slice_batches,
    split_words,
)
from parcelscope.llm.documents import DOC_KEY, key_to_id, select_keyed_texts
from parcelscope.llm.sharded_arrays import Arrays, ShardedArrays
from parcelscope.llm.staging import stage_to_storage, compute_total
from parcelscope.llm.suffix_automaton import build_automaton, matching_statistics
from parcelscope.operators.joins import with_join_hint

_PASSAGE_SCHEMA = (
    "doc_key long, text_key long, start long, n_words long, passage string"
)


def _build(references: pa.Table) -> Arrays:
    references = references.sort_by("doc_key")
    return build_automaton(references["passage"], references["doc_key"].to_numpy())


def _find_maximal_matches(
    automaton: Arrays | None, rows: pa.Table, width: int
) -> pa.Table:
    """Return the maximal matched spans of each passage, with `passage` set to null.

    A passage in a split bucket (`is_split`) has been compared with only some of its candidates, so
    its unmatched spans are also returned, with their text.
    """
    words = split_words(rows["passage"])
    match_lengths = np.zeros(len(words.starts), np.int64)
    if automaton:
        match_lengths = matching_statistics(
            automaton, words, rows["doc_key"].to_numpy()
        )
    window_counts = np.diff(words.bounds) - width + 1
    row_idx, window_starts = lengths_to_parent_indices(window_counts), concat_ranges(
        words.bounds[:-1], window_counts
    )
    is_matched = match_lengths[window_starts + width - 1] >= width

    bounds = run_bounds(row_idx, is_matched)
    row_idx, window_starts, is_matched = (
        row_idx[bounds[:-1]],
        window_starts[bounds[:-1]],
        is_matched[bounds[:-1]],
    )
    n_words = np.diff(bounds) + width - 1
    start = rows["start"].to_numpy()[row_idx] + window_starts - words.bounds[row_idx]
    key_columns = {name: rows[name].take(row_idx) for name in DOC_KEY}
    spans = pa.table(key_columns | {"start": start, "n_words": n_words})
    is_unresolved = ~is_matched & rows["is_split"].to_numpy()[row_idx]
    unresolved_text = words.passages(
        window_starts[is_unresolved], (window_starts + n_words)[is_unresolved]
    )
    return pa.concat_tables(
        [
            spans.filter(is_matched).append_column(
                "passage", pa.nulls(is_matched.sum(), pa.string())
            ),
            spans.filter(is_unresolved).append_column("passage", unresolved_text),
        ]
    )


def _match_passages(passages: DataFrame, width: int, shard_words: int) -> DataFrame:
    """Match each passage against passages from earlier documents in the same `home` bucket."""
    n_shards = compute_total(passages, "n_words") // shard_words + 1
    sharded = passages.withColumn("shard", F.pmod(F.xxhash64("home"), F.lit(n_shards)))
    references = sharded.filter("has_later").groupBy("shard", "passage")
    automata = ShardedArrays(references.agg(F.min("doc_key").alias("doc_key")), _build)
    probes = sharded.filter("has_earlier OR is_split").drop(
        "home", "has_earlier", "has_later"
    )
    find_matches = partial(_find_maximal_matches, width=width)
    return stage_to_storage(
        automata.probe(
            probes, find_matches, _PASSAGE_SCHEMA, F.col("n_words"), 2 * shard_words
        )
    )


def _split_skewed_buckets(passages: DataFrame, shard_words: int) -> DataFrame:
    bucket_sizes = passages.groupBy("home").agg(
        F.ceil(F.sum("n_words") / shard_words).alias("parts")
    )
    skewed_buckets = with_join_hint(
        stage_to_storage(bucket_sizes.filter(F.col("parts") > 1))
    )
    salt = F.pmod(F.xxhash64(*DOC_KEY, "start"), "parts")
    salted_columns = {
        "home": F.xxhash64("home", salt),
        "is_split": F.col("parts").isNotNull(),
    }
    return (
        passages.join(skewed_buckets, "home", "left")
        .withColumns(salted_columns)
        .drop("parts")
    )


def _explode_windows(batches, width: int) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "passage", SLICE_BYTES // width + 1):
        words = split_words(batch["passage"]).single_spaced()
        window_counts = np.diff(words.bounds) - width + 1
        row_idx, window_offsets = lengths_to_parent_indices(
            window_counts
        ), concat_ranges(0, window_counts)
        window_starts = words.bounds[row_idx] + window_offsets
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_idx) for name in DOC_KEY},
                "start": batch["start"].to_numpy()[row_idx] + window_offsets,
                "n_words": np.full(len(row_idx), width),
                "passage": words.passages(window_starts, window_starts + width),
            }
        )


def _find_repeated_spans(texts: DataFrame, width: int, shard_words: int) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the words to remove.

    A bucket larger than one shard, such as that of a sentence found in a third of all documents,
    is split by salting. Duplicates are first resolved within each sub-bucket. The remaining
    windows are then matched across sub-buckets using a second set of automata.
    """
    passages = _split_skewed_buckets(find_candidate_passages(texts, width), shard_words)
    match_results = _match_passages(passages, width, shard_words)
    spans = match_results.filter("passage IS NULL")
    unresolved = match_results.filter("passage IS NOT NULL")
    if unresolved.isEmpty():
        return spans
    windows = stage_to_storage(
        unresolved.mapInArrow(partial(_explode_windows, width=width), _PASSAGE_SCHEMA)
    )
    flags = {
        "has_earlier": F.lit(True),
        "has_later": F.lit(True),
        "is_split": F.lit(False),
    }
    windows = windows.withColumns({"home": F.xxhash64("passage"), **flags})
    return spans.unionByName(_match_passages(windows, width, shard_words))


def _remove_spans(batches) -> Iterator[pa.RecordBatch]:
    for docs in slice_batches(batches, "text"):
        words = split_words(docs["text"])
        span_counts = docs["spans"].value_lengths().fill_null(0).to_numpy()
        start, n_words = map(np.asarray, docs["spans"].flatten().flatten())
        start = start + np.repeat(words.bounds[:-1], span_counts)
        size = len(words.starts) + 1
        coverage_deltas = np.bincount(start, minlength=size) - np.bincount(
            start + n_words, minlength=size
        )
        is_removed = np.cumsum(coverage_deltas)[:-1] > 0

        doc_idx = lengths_to_parent_indices(np.diff(words.bounds))
        bounds = run_bounds(doc_idx, is_removed)
        is_removed_run = is_removed[bounds[:-1]]
        span_starts = bounds[:-1][is_removed_run]
        span_stops = bounds[1:][is_removed_run]
        doc_offsets = words.bounds[doc_idx[span_starts]]
        spans = pa.StructArray.from_arrays(
            [span_starts - doc_offsets, span_stops - doc_offsets], ["start", "stop"]
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_key"],
                "n_words": np.diff(words.bounds),
                "n_removed": np.diff(lengths_to_offsets(is_removed)[words.bounds]),
                "spans": pack_lists(spans, np.searchsorted(span_starts, words.bounds)),
                "text": words.only(~is_removed).joined(),
            }
        )


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 13, shard_words: int = 1 << 16
) -> DataFrame:
    """Remove every span of at least `min_words` words that occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly, always against the original input.
    Each automaton indexes about `shard_words` words; this setting does not affect the result.

    Returns one row per input row with `doc_id`, `n_words`, `n_removed`, the maximal removed `spans`
    as word ranges, and the remaining words joined by single spaces as `text`. Null text is treated
    as empty. Repeats within the same id are kept, so duplicate rows get the same result. Null ids
    sort last. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_keyed_texts(docs)
    spans = (
        _find_repeated_spans(texts, min_words, shard_words)
        .groupBy(*DOC_KEY)
        .agg(F.collect_set(F.struct("start", "n_words")).alias("spans"))
    )
    schema = (
        "doc_id long, n_words long, n_removed long, "
        "spans array<struct<start:long,stop:long>>, text string"
    )
    deduplicated = texts.join(stage_to_storage(spans), DOC_KEY, "left").mapInArrow(
        _remove_spans, schema
    )
    return deduplicated.withColumn("doc_id", key_to_id("doc_id"))
