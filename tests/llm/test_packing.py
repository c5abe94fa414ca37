"""Tests for chunking against the tokenizer, and packing against sequential best-fit decreasing."""

import bisect
import os
import random
import struct
import zlib
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from parcelscope.llm import packing, tokenization
from parcelscope.llm.packing import assemble_sequences, pack_best_fit
from parcelscope.llm.tokenization import (
    Encoder,
    tokenize_and_chunk,
    default_tokenizer_file,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import (
    make_df_from_columns,
    group_by_key,
    collect_records,
    collect_sorted_rows,
)

SPACES = "  \n\t\r\x0b\x1c\x85\xa0\N{OGHAM SPACE MARK}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}"
FRAGMENTS = [*SPACES, *"'.,é©字1", "s", "ll", "the", "<|endoftext|>"]


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def get_validated_sequences(packed_df, capacity):
    """Return chunk lengths per sequence, asserting that chunks are contiguous and fit `capacity`."""
    rows = collect_sorted_rows(packed_df.select("sequence_id", "offset", "length"))
    sequences = []
    for chunks in group_by_key(rows, lambda row: row[0]).values():
        sequences.append([length for *_, length in chunks])
        assert [offset for _, offset, _ in chunks] == [0, *accumulate(sequences[-1])][
            :-1
        ]
        assert sum(sequences[-1]) <= capacity
    return sorted(sequences)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_ids(name):
    path = Path(os.path.dirname(default_tokenizer_file()), name)
    encoder = Encoder(path.read_text("utf-8"))
    tokenizer = Tokenizer.from_file(str(path))
    rng = random.Random(0)
    for batch_size in (1, 1_000, 1_000):
        texts = ["".join(rng.choices(FRAGMENTS, k=n % 20)) for n in range(batch_size)]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected


def test_encoder_matches_tokenizer_ids_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_WORDS", 3)
    tokenizer_json = Path(default_tokenizer_file()).read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for text in ["one two", "one two", "", "two one three four", "four three"]:
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )
    assert encoder._words.to_pylist() == ["four", " three"]


def test_edge_case_documents_are_chunked_packed_and_assembled_losslessly(spark):
    rows = [*EDGE_CASE_ROWS, (7, " a" * 1_023), (8, " a" * 1_024), (9, " a" * 2_047)]
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        boundaries = [0, *range(len(ids) % 1_024 or 1_024, len(ids) + 1, 1_024)]
        for chunk, (start, stop) in enumerate(pairwise(boundaries)):
            crc = zlib.crc32(struct.pack(f"<{stop - start}I", *ids[start:stop]))
            expected.append((doc_id, chunk, start, stop - start, crc))

    packed_df = pack_best_fit(tokenize_and_chunk(documents(spark, rows)))
    assert Counter(
        collect_sorted_rows(packed_df.select(packed_df.columns[:5]))
    ) == Counter(expected)
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_records(assemble_sequences(packed_df))
    }
    assert len(sequences) == len(get_validated_sequences(packed_df, 1_024))
    for chunk in collect_records(packed_df):
        assert (
            sequences[chunk["sequence_id"]][chunk["offset"] :][: chunk["length"]]
            == chunk["ids"]
        )


def test_assigns_each_chunk_to_best_fitting_sequence(spark):
    packed_df = pack_best_fit(
        make_df_from_columns(spark, length=[55, 70, 80, 90, 19, 19, 9]), capacity=100
    )
    assert get_validated_sequences(packed_df, 100) == [
        [55],
        [70, 19],
        [80, 19],
        [90, 9],
    ]


@pytest.mark.parametrize("shortest, longest", [(1, 1_024), (200, 420), (1, 2)])
def test_sequence_count_is_close_to_sequential_best_fit(
    spark, as_on_a_cluster, shortest, longest
):
    rng = random.Random(longest)
    lengths = [rng.randint(shortest, longest) for _ in range(4_000)] + [600]
    sequences = get_validated_sequences(
        pack_best_fit(make_df_from_columns(spark, length=lengths)), 1_024
    )
    assert sorted(length for sequence in sequences for length in sequence) == sorted(
        lengths
    )
    assert len(sequences) <= 1.005 * best_fit_decreasing(lengths, 1_024)


def test_packs_short_chunks_of_many_lengths_in_few_passes(spark, monkeypatch):
    monkeypatch.setattr(packing, "_sweep", Mock(wraps=packing._sweep))
    lengths = list(range(1, 60)) * 50
    sequences = get_validated_sequences(
        pack_best_fit(make_df_from_columns(spark, length=lengths)), 1_024
    )
    assert len(sequences) <= best_fit_decreasing(lengths, 1_024) + 1
    assert packing._sweep.call_count <= 10


def test_remaining_capacity_is_updated_between_passes(spark):
    packed_df = pack_best_fit(
        make_df_from_columns(spark, length=[51, 40, 40, 40, 15, 12, 9]), capacity=100
    )
    assert get_validated_sequences(packed_df, 100) == [[12], [40, 40, 15], [51, 40, 9]]


def test_handles_invalid_lengths_and_empty_input(spark):
    chunks_df = with_conflicting_columns(
        make_df_from_columns(spark, length=[None, 0, 11, 10])
    )
    actual = collect_sorted_rows(
        pack_best_fit(chunks_df, capacity=10).select("length", "offset", "size")
    )
    assert actual == [
        (*row, "extra") for row in [(0, None), (10, 0), (11, None), (None, None)]
    ]
    assert pack_best_fit(tokenize_and_chunk(documents(spark, []))).count() == 0
