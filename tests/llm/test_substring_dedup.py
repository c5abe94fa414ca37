"""Tests for substring deduplication and the suffix automaton against brute-force references."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from parcelscope.llm import plans, substring_dedup
from parcelscope.llm.batches import split_words
from parcelscope.llm.substring_dedup import remove_repeated_spans
from parcelscope.llm.suffix_automaton import build_automaton, matching_statistics
from tests.llm.support import (
    EDGE_CASE_ROWS,
    PASSAGE,
    assert_plan_matches_sql,
    documents,
    prose,
    rank_of,
    words_of,
)
from tests.support import collect_sorted_rows


def brute_force_dedup(rows, width):
    def enumerate_ngrams(words):
        return enumerate(zip(*[words[offset:] for offset in range(width)]))

    first_rank_by_ngram = {}
    for doc_id, text in sorted(rows, key=lambda row: rank_of(row[0])):
        for _, ngram in enumerate_ngrams(words_of(text)):
            first_rank_by_ngram.setdefault(ngram, rank_of(doc_id))
    for doc_id, text in rows:
        words = words_of(text)
        starts = [
            start
            for start, ngram in enumerate_ngrams(words)
            if first_rank_by_ngram[ngram] < rank_of(doc_id)
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(width)
        }
        retained_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        yield doc_id, len(words), len(removed_indices), " ".join(retained_words)


def assert_matches_brute_force(spark, rows, width, **kwargs):
    actual = remove_repeated_spans(documents(spark, rows), width, **kwargs).drop(
        "spans"
    )
    assert Counter(collect_sorted_rows(actual)) == Counter(
        brute_force_dedup(rows, width)
    )


@pytest.mark.parametrize("seed", range(20))
def test_matching_statistics_use_only_earlier_documents(seed):
    rng = random.Random(seed)
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 30))) for _ in range(6)]
    query = "".join(rng.choices("aaabbc", k=60))
    automaton = build_automaton(
        pa.array([" ".join(text) for text in texts]), np.arange(6)
    )
    for doc_rank in range(7):
        expected = [
            max(
                n
                for n in range(end + 1)
                if query[end - n : end] in "|".join(texts[:doc_rank])
            )
            for end in range(1, len(query) + 1)
        ]
        words = split_words(pa.array([" ".join(query)]))
        assert (
            matching_statistics(automaton, words, np.array([doc_rank])).tolist()
            == expected
        )


def test_plan_matches_reference_sql(spark, small_dir):
    assert_plan_matches_sql(spark, plans.substring_dedup, small_dir)


def test_merges_adjacent_spans_and_ignores_matches_under_thirteen_words(spark):
    words = PASSAGE.split()
    partial_copy = ["x", *words[:12], "y\n", *words[20:35], *words[40:53], "z"]
    rows = [(1, PASSAGE), (2, " ".join(partial_copy))]
    actual = collect_sorted_rows(
        remove_repeated_spans(documents(spark, rows)).select("doc_id", "spans")
    )
    assert actual == [(1, []), (2, [{"start": 14, "stop": 42}])]


def test_handles_edge_case_rows(spark):
    repetitive_rows = [(20, "la " * 9_000), (21, "la " * 12), (22, "la\n" * 5_000)]
    assert_matches_brute_force(spark, EDGE_CASE_ROWS + repetitive_rows, 13)


def test_handles_dense_repeats_across_small_shards(spark, as_on_a_cluster):
    rows = [(n, prose(n, 80, vocabulary=4)) for n in range(40)] + [
        (None, prose(3, 80, 4))
    ] * 2
    assert_matches_brute_force(spark, rows, 6, shard_words=300)


def test_shard_size_is_bounded_when_all_documents_share_a_passage(spark, monkeypatch):
    original_build = substring_dedup._build

    def build_with_size_limit(references):
        if (
            sum(len(passage.split()) for passage in references["passage"].to_pylist())
            > 10_000
        ):
            raise OverflowError
        return original_build(references)

    monkeypatch.setattr(substring_dedup, "_build", build_with_size_limit)
    rows = [(n, f"{prose(n, 15)} {PASSAGE} {prose(n + 0.5, 15)}") for n in range(600)]
    assert_matches_brute_force(spark, rows, 13, shard_words=2_000)


def test_handles_empty_input(spark, either_way):
    assert remove_repeated_spans(documents(spark, [])).count() == 0
