"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.batches import (
    lengths_to_parent_indices,
    concat_ranges,
    slice_batches,
    split_words,
)
from parcelscope.llm.documents import (
    DOC_KEY,
    key_to_id,
    keep_one_per_key,
    select_keyed_texts,
)
from parcelscope.llm.hamming_links import find_hamming_links
from parcelscope.llm.memory import releasing_memory
from parcelscope.llm.staging import stage_to_storage
from parcelscope.operators.components import connected_components
from parcelscope.operators.joins import join_salted

# Matches Spark's xxhash64 seed, so shingle hashes can be reproduced in SQL.
_HASH_SEED = 42

_TEXT_BYTES_PER_BATCH = 256 << 10


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes."""
    words = split_words(pc.ascii_lower(texts)).single_spaced()
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_idx = lengths_to_parent_indices(n_shingles)
    first_word = concat_ranges(words.bounds[:-1], n_shingles)
    last_word = np.minimum(first_word + shingle_words, words.bounds[text_idx + 1]) - 1
    data = words.data.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    spans = zip(words.starts[first_word].tolist(), words.ends[last_word].tolist())
    hashes = np.array(
        [hash_fn(data[start:end], _HASH_SEED) for start, end in spans], "<u8"
    )

    # Deriving bit counts from byte histograms takes an eighth of the steps of counting each bit.
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        np.float64
    )
    bit_counts = [
        np.bincount(256 * text_idx + values, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ bits
        for values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(2 * np.hstack(bit_counts) > n_shingles[:, None]).view("<i8")


@releasing_memory
def _fingerprint_batches(batches, shingle_words: int) -> Iterator[pa.RecordBatch]:
    for docs in slice_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
        simhashes = pa.array(fingerprints(docs["text"], shingle_words))
        yield docs.select(DOC_KEY).append_column("fingerprint", simhashes)


def _find_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, ...]:
    """Return each row's fingerprint and component, and each component's representative document."""
    simhashes = stage_to_storage(
        select_keyed_texts(docs).mapInArrow(
            partial(_fingerprint_batches, shingle_words=shingle_words),
            "doc_key long, text_key long, fingerprint long",
        )
    )
    components = connected_components(find_hamming_links(simhashes, max_distance))
    members = join_salted(
        simhashes, components.toDF("fingerprint", "component"), ["fingerprint"], "left"
    )
    members = stage_to_storage(
        members.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = members.groupBy("component").agg(
        F.min(F.struct(*DOC_KEY)).alias("leader")
    )
    return members, stage_to_storage(representatives)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Transitively group documents whose fingerprints are within Hamming distance `max_distance`.

    Shingles are n-grams of `shingle_words` words, with A-Z lowercased; a shorter text forms one
    shingle. Text that is null or has no words gets fingerprint zero and is grouped like any other.

    Returns `doc_id`, `fingerprint` (a signed 64-bit integer) and `component_id` (the smallest id in
    the group, nulls last) for every row. Duplicate rows get the same result. Other columns are
    ignored, and empty input produces empty output.
    """
    members, representatives = _find_components(docs, shingle_words, max_distance)
    return join_salted(members, representatives, ["component"]).select(
        key_to_id("doc_key").alias("doc_id"),
        "fingerprint",
        key_to_id("leader.doc_key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group; break ties by text hash."""
    members, representatives = _find_components(docs, shingle_words, max_distance)
    return keep_one_per_key(docs, members, representatives.select("leader.*"))
