"""Test fuzzy matching and spelling clusters against brute-force pairwise comparison.

All names and typos are synthetic test data.
"""

import random
from collections import Counter
from functools import cache
from itertools import cycle

import pytest

from parcelscope.operators import near_matches
from parcelscope.operators.components import connected_components
from parcelscope.operators.near_matches import find_nearest_matches
from parcelscope.operators.spelling import (
    cluster_carrier_spellings,
    repair_carrier_typos,
)
from tests.support import (
    make_df_from_columns,
    make_deliveries_df,
    make_delivery,
    naive_label,
    collect_sorted_rows,
    make_scan,
    make_scans_df,
)


@cache
def within(left, right, edits):
    """Return whether the Levenshtein distance between two strings is at most `edits`."""
    mismatch_index = next(
        (n for n, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if mismatch_index is None:
        return abs(len(left) - len(right)) <= edits
    return edits > 0 and any(
        within(
            left[mismatch_index + left_offset :],
            right[mismatch_index + right_offset :],
            edits - 1,
        )
        for left_offset, right_offset in ((1, 0), (0, 1), (1, 1))
    )


def inject_typos(rng, text, edits):
    for _ in range(edits):
        position = rng.choice(
            [0, len(text), rng.randint(0, len(text)), rng.randint(0, len(text))]
        )
        replacement = rng.choice(["", "a", "é", "\N{PACKAGE}"])
        text = text[:position] + replacement + text[position + rng.randint(0, 1) :]
    return text


@pytest.fixture(scope="module")
def spellings():
    """Return known names of varying length, including near-duplicates, and misspelled variants."""
    rng = random.Random(4)
    lengths = [1, 2, 3, 8, 8, 15, 46, 47, 48, 49, 50, 51, 90, 600]
    names = ["".join(rng.choices("abcé", k=length)) for length in lengths] + ["Unknowm"]
    known_names = [
        inject_typos(rng, name, edits) for name in names for edits in (0, 0, 1, 2)
    ]
    raw_names = [
        inject_typos(rng, name, rng.randint(0, 4)) for name in names for _ in range(40)
    ]
    return known_names + [None], raw_names + [None, "", "unknown"]


def test_typo_repair(spark, as_on_a_cluster, spellings):
    known_names, raw_names = spellings
    delivery_counts = Counter(map(naive_label, known_names))
    expected = []
    for label, scan_count in sorted(Counter(map(naive_label, raw_names)).items()):
        matches = [
            (edits, -delivery_count, name)
            for name, delivery_count in delivery_counts.items()
            for edits in range(3)
            if "Unknown" not in (label, name) and within(label, name, edits)
        ]
        edits, _, name = min(matches, default=(None, None, None))
        expected.append((label, scan_count, name, edits))

    raw_df = make_scans_df(
        spark, [make_scan(n, n, carrier=text) for n, text in enumerate(raw_names)]
    )
    deliveries = make_deliveries_df(
        spark, [make_delivery(carrier=text) for text in known_names]
    )
    assert collect_sorted_rows(repair_carrier_typos(raw_df, deliveries)) == expected
    assert {row[3] for row in expected} == {0, 1, 2, None}


@pytest.mark.parametrize("size", [3, 150])
def test_finds_all_nearest_matches_in_small_and_large_buckets(spark, size):
    rng = random.Random(size)
    templates = [
        "{}",
        "{} logistics",
        "left with a neighbour, ticket {}",
        "depot {} northern hub",
    ]
    labels, known_names = (
        {
            inject_typos(
                rng,
                template.format("".join(rng.choices("ab\N{PACKAGE}", k=length))),
                edits,
            )
            for template in templates
            for length, edits in zip(
                rng.choices(range(7), k=size), cycle([0] * 30 + [1, 2])
            )
        }
        for _ in range(2)
    )
    expected = []
    for label in sorted(labels):
        matches_by_distance = (
            [
                (label, name, edits)
                for name in sorted(known_names)
                if within(label, name, edits)
            ]
            for edits in range(3)
        )
        expected += next(filter(None, matches_by_distance), [])
    input_dfs = [
        make_df_from_columns(spark, label=sorted(values))
        for values in (labels, known_names)
    ]
    assert collect_sorted_rows(find_nearest_matches(*input_dfs)) == expected


def make_notes_with_typos(size):
    """Generate long notes with a common prefix and return (misspelled copies, originals)."""
    rng = random.Random(size)
    prefix = "parcel left with the neighbour at the request of the customer, "
    notes = [prefix + "".join(rng.choices("abcdefgh ", k=57)) for _ in range(size)]
    return sorted({inject_typos(rng, note, rng.randint(1, 3)) for note in notes}), notes


def test_common_prefix_does_not_cause_all_pairs_comparison(spark):
    def count_candidate_pairs(size):
        input_dfs = [
            make_df_from_columns(spark, label=values)
            for values in make_notes_with_typos(size)
        ]
        bucketed_df = near_matches._split_large_buckets(*input_dfs)
        query_df = bucketed_df.filter("NOT is_known")
        known_df = bucketed_df.filter("is_known")
        return near_matches._find_candidate_pairs(query_df, known_df, 2).count()

    assert count_candidate_pairs(2_000) < 2.5 * count_candidate_pairs(1_000) < 10_000

    typos, notes = make_notes_with_typos(200)
    expected = [
        (typo, note, next(edits for edits in range(3) if within(typo, note, edits)))
        for typo in typos
        for note in notes
        if within(typo, note, 2)
    ]
    actual = find_nearest_matches(
        make_df_from_columns(spark, label=typos),
        make_df_from_columns(spark, label=notes),
    )
    assert collect_sorted_rows(actual) == expected


def test_spelling_clusters(spark, as_on_a_cluster, spellings):
    raw_names = spellings[1] + ["z" * length for length in range(5, 45)]
    scan_counts = Counter(map(naive_label, raw_names))
    del scan_counts["Unknown"]
    clusters = []
    for label in scan_counts:
        linked = [
            cluster
            for cluster in clusters
            if any(within(label, member, 1) for member in cluster)
        ]
        clusters = [cluster for cluster in clusters if cluster not in linked] + [
            sum(linked, [label])
        ]
    expected = [
        (
            label,
            scan_counts[label],
            canonical_label,
            len(cluster),
            sum(scan_counts[member] for member in cluster),
        )
        for cluster in clusters
        for canonical_label in [
            min(cluster, key=lambda member: (-scan_counts[member], member))
        ]
        for label in cluster
    ]
    raw_df = make_scans_df(
        spark, [make_scan(n, n, carrier=text) for n, text in enumerate(raw_names)]
    )
    assert collect_sorted_rows(cluster_carrier_spellings(raw_df)) == sorted(expected)


def test_each_long_chain_forms_one_connected_component(spark):
    nodes = [node for node in range(600) if node % 300]
    edges = make_df_from_columns(spark, node=nodes, other=[node - 1 for node in nodes])
    actual = collect_sorted_rows(connected_components(edges))
    assert [node for node, _ in actual] == list(range(600))
    assert len({component for _, component in actual}) == 2
    assert all(node // 300 == component // 300 for node, component in actual)
