"""Tests for SimHash fingerprints and near-duplicate groups against a pairwise reference."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from parcelscope.llm.hamming_links import block_masks, find_hamming_links
from parcelscope.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    prose,
    rank_of,
    words_of,
)
from tests.support import make_df_from_columns, collect_sorted_rows


def signed(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text):
    words = words_of(ascii_lower(text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    bits = "".join("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return signed(int(bits or "0", 2))


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_close_pairs(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(set(fingerprints), 2)
        if hamming_distance(*pair) <= max_distance
    ]


def test_distance_two_uses_six_block_masks():
    assert len(block_masks(2)) == 6


@pytest.mark.parametrize(
    "limit, block_limit", [(0, 256), (1, 4), (2, 256), (2, 4), (3, 60)]
)
def test_links_match_brute_force_connected_components(
    spark, as_on_a_cluster, limit, block_limit
):
    rng = random.Random(limit)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    for _ in range(900):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints[:40]) ^ flip_mask)
    fingerprints = list(map(signed, fingerprints))
    links = collect_sorted_rows(
        find_hamming_links(
            make_df_from_columns(spark, fingerprint=fingerprints), limit, block_limit
        )
    )
    assert find_connected_components(fingerprints, links) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, limit)
    )


def test_dense_cluster_is_connected_with_few_links(spark):
    fingerprints = list(range(4_096))
    links = collect_sorted_rows(
        find_hamming_links(make_df_from_columns(spark, fingerprint=fingerprints), 2)
    )
    assert len(set(find_connected_components(fingerprints, links).values())) == 1
    num_neighbours = 12 + 12 * 11 // 2
    assert len(links) < len(fingerprints) * num_neighbours // 2 / 8


def test_groups_and_drops_near_duplicates_with_edge_case_rows(spark):
    base_text = prose("base", 3_000)
    rows = [(100 + n, f"{base_text} {prose(n, n)}") for n in range(25)]
    rows += [
        *EDGE_CASE_ROWS,
        (50, "Two  WORDS"),
        (51, "two\nwords"),
        (52, "É"),
        (53, "é"),
    ]
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = find_connected_components(fingerprints, find_close_pairs(fingerprints, 2))
    assert max(map(len, groups.values())) > 3
    expected = [
        (
            doc_id,
            doc_fp,
            min(
                (row[0] for row, fp in zip(rows, fingerprints) if fp in groups[doc_fp]),
                key=rank_of,
            ),
        )
        for (doc_id, _), doc_fp in zip(rows, fingerprints)
    ]
    docs = documents(spark, rows)
    assert Counter(collect_sorted_rows(near_duplicate_groups(docs))) == Counter(
        expected
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    canonical_ids = {
        groups[doc_fp]: (canonical_id,) for _, doc_fp, canonical_id in expected
    }
    assert Counter(collect_sorted_rows(deduplicated_df.select("doc_id"))) == Counter(
        canonical_ids.values()
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_rejects_unsupported_distance(spark):
    with pytest.raises(ValueError):
        find_hamming_links(make_df_from_columns(spark, fingerprint=[1]), 4)
