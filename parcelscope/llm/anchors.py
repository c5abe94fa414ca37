"""Prefilter a corpus to candidate passages that may be duplicated across documents.

The anchor of a word window is the minimum hash of its n-grams, with n about half the window width
(winnowing; Schleimer, Wilkerson and Aiken, SIGMOD 2003). Equal windows have equal anchors, so a
window whose anchor appears in no other document is unique. Adjacent windows usually share an
anchor, so there are about a quarter as many anchors as words.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.batches import (
    Words,
    lengths_to_parent_indices,
    concat_ranges,
    run_bounds,
    mix64,
    slice_batches,
    split_words,
)
from parcelscope.llm.documents import DOC_KEY
from parcelscope.llm.staging import stage_to_storage

# Number of consecutive windows in a document whose anchors hash to the same `home` bucket.
_WINDOWS_PER_BUCKET = 256

# Maximum number of windows per passage, even for highly repetitive text.
_WINDOWS_PER_PASSAGE = 4096


def _compute_window_anchors(words: Words, width: int) -> np.ndarray:
    """Return the anchor of the window starting at each word, even if it overruns its text."""
    byte_hashes = mix64(np.arange(1, 257, dtype=np.uint64))
    prefix_sums = np.zeros(len(words.data) + 1, np.uint64)
    np.cumsum(byte_hashes.take(words.data), out=prefix_sums[1:])
    word_hashes = np.pad(
        mix64(prefix_sums[words.ends] - prefix_sums[words.starts]), (0, 2 * width)
    )

    n_words = len(words.starts)
    ngram_size = (width + 1) // 2
    shifted = [word_hashes[i : i + n_words + width] for i in range(ngram_size)]
    ngram_hashes = mix64(
        reduce(lambda acc, x: acc * np.uint64(0x100000001B3) + x, shifted)
    )
    return reduce(
        np.minimum,
        [ngram_hashes[i : i + n_words] for i in range(width - ngram_size + 1)],
    )


def _find_anchor_runs(batches, width: int) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows with the same anchor."""
    for docs in slice_batches(batches, "text"):
        words = split_words(docs["text"])
        window_counts = (np.diff(words.bounds) - width + 1).clip(min=0)
        doc_idx, start = lengths_to_parent_indices(window_counts), concat_ranges(
            0, window_counts
        )
        anchors = _compute_window_anchors(words, width)[words.bounds[doc_idx] + start]
        bounds = run_bounds(doc_idx, anchors, start // _WINDOWS_PER_PASSAGE)
        run_starts = bounds[:-1]
        yield pa.record_batch(
            {
                **{name: docs[name].take(doc_idx[run_starts]) for name in DOC_KEY},
                "anchor": anchors[run_starts].view(np.int64),
                "start": start[run_starts].astype(np.int32),
                "windows": np.diff(bounds).astype(np.int32),
            }
        )


def _extract_passages(batches, width: int) -> Iterator[pa.RecordBatch]:
    """Merge each document's adjacent anchor runs that share a bucket, and extract their text."""
    for docs in slice_batches(batches, "text"):
        words = split_words(docs["text"])
        doc_idx = lengths_to_parent_indices(
            docs["stretches"].value_lengths().to_numpy()
        )
        fields = docs["stretches"].flatten().flatten()
        start, n_windows, bucket, has_earlier, has_later = map(np.asarray, fields)
        n_skipped = start + n_windows - np.cumsum(n_windows)
        first_run = run_bounds(
            doc_idx, bucket, n_skipped, start // _WINDOWS_PER_PASSAGE
        )[:-1]
        n_words = np.add.reduceat(n_windows, first_run) + width - 1
        first_word = words.bounds[doc_idx[first_run]] + start[first_run]
        yield pa.record_batch(
            {
                **{name: docs[name].take(doc_idx[first_run]) for name in DOC_KEY},
                "start": start[first_run].astype(np.int64),
                "n_words": n_words.astype(np.int64),
                "passage": words.passages(first_word, first_word + n_words),
                "home": bucket[first_run],
                "has_earlier": np.logical_or.reduceat(has_earlier, first_run),
                "has_later": np.logical_or.reduceat(has_later, first_run),
            }
        )


def find_candidate_passages(texts: DataFrame, width: int) -> DataFrame:
    """Return passages that together cover every `width`-word window shared between documents.

    Takes the output of `select_keyed_texts`. Each row has the document key, the word offset
    `start`, `n_words`, the `passage` text, and a `home` bucket common to all passages containing
    the same window. `has_earlier` and `has_later` are false if no document with a smaller or
    larger id, respectively, can share a window.
    """
    key_schema = "doc_key long, text_key long"
    anchor_runs = texts.mapInArrow(
        partial(_find_anchor_runs, width=width),
        f"{key_schema}, anchor long, start int, windows int",
    )
    anchor_stats = anchor_runs.groupBy("anchor").agg(
        F.min("doc_key").alias("first_doc"),
        F.max("doc_key").alias("last_doc"),
        F.min(F.hash("doc_key", F.floor(F.col("start") / _WINDOWS_PER_BUCKET))).alias(
            "home"
        ),
    )
    shared_anchors = stage_to_storage(
        anchor_stats.filter(F.col("first_doc") < F.col("last_doc"))
    )

    # Both join sides are plain shuffles, so AQE can split partitions skewed by a frequent anchor.
    run_struct = F.struct(
        "start",
        "windows",
        "home",
        (F.col("doc_key") > F.col("first_doc")).alias("has_earlier"),
        (F.col("doc_key") < F.col("last_doc")).alias("has_later"),
    )
    candidate_docs = stage_to_storage(
        anchor_runs.join(shared_anchors, "anchor")
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_set(run_struct)).alias("stretches"))
    )
    return stage_to_storage(
        texts.join(candidate_docs, DOC_KEY).mapInArrow(
            partial(_extract_passages, width=width),
            f"{key_schema}, start long, n_words long, passage string, "
            "home int, has_earlier boolean, has_later boolean",
        )
    )
