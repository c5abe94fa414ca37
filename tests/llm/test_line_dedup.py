"""Tests for line deduplication against a brute-force reference, and for its perfect hash."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from parcelscope.llm import plans
from parcelscope.llm.line_dedup import remove_common_lines
from parcelscope.llm.perfect_hash import build_perfect_hash, find_slots
from tests.llm.support import (
    EDGE_CASE_ROWS,
    PASSAGE,
    ascii_lower,
    assert_plan_matches_sql,
    documents,
    prose,
    rank_of,
)
from tests.support import get_physical_plan, collect_sorted_rows


def brute_force_dedup(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ranks_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ranks_by_line[normalize(line)].add(rank_of(doc_id))
    retained_rank_by_line = {
        k: max(ranks)
        for k, ranks in doc_ranks_by_line.items()
        if len(k) >= 40 and len(ranks) >= 5
    }
    for doc_id, text in rows:
        lines, rank = (text or "").split("\n"), rank_of(doc_id)
        retained_lines = [
            line
            for line in lines
            if retained_rank_by_line.get(normalize(line), rank) == rank
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


@pytest.mark.parametrize("size", [1, 2, 65, 20_000])
def test_hash_is_minimal_and_perfect_when_high_bits_collide(size):
    low = np.random.default_rng(size).integers(2**64, size=size, dtype=np.uint64)
    high = low % np.uint64(3)
    table = build_perfect_hash(high, low)
    assert sorted(find_slots(table, high, low)) == list(range(size))
    assert 8 * (table["bits"].nbytes + table["ranks"].nbytes) < 5.2 * size + 1_000


def test_plan_matches_reference_sql(spark, medium_dir):
    assert_plan_matches_sql(spark, plans.line_dedup, medium_dir)


def test_edge_case_rows_with_length_and_frequency_thresholds(spark, either_way):
    rng = random.Random(1)
    line_pool = [prose(n, 9) for n in range(60)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
        PASSAGE,
    ] * 2

    def make_variant(line):
        return rng.choice([line, line, f" {line}\r", line.encode().upper().decode()])

    rows = [
        (n, "\n".join(map(make_variant, rng.choices(line_pool, k=4))))
        for n in range(10, 100)
    ]
    rows += EDGE_CASE_ROWS + [(200 + n, f"{PASSAGE}\n{PASSAGE}") for n in range(150)]
    result = remove_common_lines(documents(spark, rows), shard_lines=100)
    assert Counter(collect_sorted_rows(result)) == Counter(brute_force_dedup(rows))
    assert ("Exchange" in get_physical_plan(result)) == (either_way == "shuffled")


def test_handles_empty_input_and_no_long_lines(spark, either_way):
    assert remove_common_lines(documents(spark, [])).count() == 0
    assert collect_sorted_rows(remove_common_lines(documents(spark, [(1, None)]))) == [
        (1, 1, 0, "")
    ]
