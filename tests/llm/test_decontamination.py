"""Tests for detecting verbatim and re-parameterised benchmark leaks, using synthetic questions."""

import pyarrow as pa
import pyarrow.parquet as pq

from parcelscope.llm import decontamination, plans
from parcelscope.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from parcelscope.llm.templates import with_templates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    PASSAGE,
    VERY_LONG_TEXT,
    assert_native_plan,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df_from_columns, collect_records, collect_sorted_rows

QUESTION = (
    "{0} walks {2} {4} to the große market while {1} cycles {3} {4} to school, so how much "
    "further does {5} travel than {6} over {7} days?"
)
ORIGINAL = QUESTION.format("Anna", "Ben", 3, 5, "miles", "Ben", "Anna", 7)
BENCHMARK_ITEMS = [
    (1, ORIGINAL),
    (0, ORIGINAL),
    (2, "which gas do plants take in?"),
    (3, "Is 2 + 2 = 4?"),
]
BENCHMARK_ITEMS += [
    (None, PASSAGE),
    (5, None),
    (6, ""),
    (7, "How far is 5 km exactly?"),
]


def benchmark(spark, items):
    ids = pa.array([i for i, _ in items], "int64")
    texts = pa.array([t for _, t in items], "string")
    return with_conflicting_columns(
        make_df_from_columns(spark, item_id=ids, text=texts)
    )


def test_templates_replace_entities_with_placeholders(spark):
    (row,) = collect_records(
        with_templates(
            make_df_from_columns(spark, text=["Zoë paid $1,200.50 for TEN kg!"])
        )
    )
    assert row["words"] == ["zoë", "paid", "$", "1,200.50", "for", "ten", "kg"]
    assert row["template"] == "<name> paid <money> <number> for <number> <mass>".split()
    assert row["caseless"] == ["zoë", *row["template"][1:]]


def test_classifies_verbatim_reparameterised_and_clean_documents(spark):
    reparameterised = QUESTION.format(
        "Chloé", "Dev", "twelve", 4.5, "km", "Dev", "Chloé", 2
    )
    cases = {
        f"{prose(1, 40)} {ORIGINAL} {prose(2, 40)}": (0, False),
        ORIGINAL.upper().replace(" ", "!!\n"): (0, False),
        ORIGINAL.title(): (0, False),
        " ".join(ORIGINAL.split()[5:18]): (0, False),
        " ".join(ORIGINAL.split()[5:17]): None,
        reparameterised: (0, True),
        f"{reparameterised} {ORIGINAL}": (0, True),
        # With inconsistent names, a document is flagged only if 18 tokens still match verbatim.
        QUESTION.format("Chloé", "Dev", 3, 5, "miles", "Eli", "Fay", 7): (0, False),
        QUESTION.format("Chloé", "Dev", 4, 5, "miles", "Eli", "Fay", 7): None,
        QUESTION.format("Chloé", "Dev", "twelve", 4.5, "km", "Eli", "Fay", 2): None,
        "How far is 26 miles exactly?": (7, True),
        "How far is 26 litres exactly?": None,
        "Quiz: Which gas do plants take in? Discuss.": (2, False),
        "which gas do plants give off?": None,
        "Is 3 + 3 = 6?": None,
    }
    result_df = find_contamination(
        documents(spark, list(enumerate(cases))), benchmark(spark, BENCHMARK_ITEMS)
    )
    actual = collect_sorted_rows(
        result_df.select("doc_id", "contaminated", "item_id", "reparameterised")
    )
    assert [row[2:] if row[1] else None for row in actual] == list(cases.values())


def test_detects_copied_sentences_regardless_of_following_text(spark):
    excerpt = "The ferry leaves the harbour at dawn. Most passengers sleep until it reaches the bay."
    items = benchmark(spark, [(1, f"{excerpt} The captain asks who stayed awake.")])
    texts = [
        excerpt,
        f"{excerpt} Our story starts here.",
        "The ferry leaves the harbour at dawn. So",
    ]
    docs = documents(spark, list(enumerate(texts)))
    result_df = find_contamination(docs, items).select(
        "doc_id", "matched_tokens", "reparameterised"
    )
    assert collect_sorted_rows(result_df) == [
        (0, 15, False),
        (1, 15, False),
        (2, 0, False),
    ]
    assert collect_sorted_rows(drop_contaminated(docs, items).select("doc_id")) == [
        (2,)
    ]


def test_mostly_numeric_items_require_verbatim_match(spark):
    token_counts = {
        "Find the median of 12, 45, 7, 23, 56, 89, 34, 18, 91, 66": 14,
        "What is 1234 + 5678?": 4,
        "Convert 72 km to miles": 5,
        "17 * 3 - 9 = 42": 4,
    }
    copies = {
        f"Try this. {item.upper()} Good luck!": count
        for item, count in token_counts.items()
    }
    non_matches = [
        "Find the median of 1, 2, 3, 4, 5, 6, 7, 8, 9, 10",
        "What is 1234 + 8765?",
    ]
    cases = (
        token_counts
        | copies
        | dict.fromkeys([*non_matches, "Convert 72 miles to km"], 0)
    )
    docs = documents(spark, list(enumerate(cases)))
    items = benchmark(spark, [*enumerate(token_counts)])
    result_df = find_contamination(docs, items).select(
        "doc_id", "matched_tokens", "reparameterised"
    )
    assert collect_sorted_rows(result_df) == [
        (doc_id, count, False) for doc_id, count in enumerate(cases.values())
    ]
    assert collect_sorted_rows(drop_contaminated(docs, items).select("doc_id")) == [
        (8,),
        (9,),
        (10,),
    ]


def test_handles_edge_case_rows(spark, as_on_a_cluster):
    docs = documents(spark, EDGE_CASE_ROWS)
    items = benchmark(spark, BENCHMARK_ITEMS)
    actual = collect_sorted_rows(
        find_contamination(docs, items).select("doc_id", "matched_tokens")
    )
    assert actual == [
        *[(-5, 0), (1, 0), (2, 0), (3, 0), (4, 0), (4, 60), (4, 60)],
        *[(2**40, 60), (None, 0), (None, 60)],
    ]
    clean_df = drop_contaminated(docs, items)
    assert clean_df.dtypes == docs.dtypes and clean_df.count() == 6
    assert_native_plan(
        decontamination._find_benchmark_matches(docs, items, ContaminationRule())
    )


def test_detects_single_line_from_very_long_item(spark):
    lines = VERY_LONG_TEXT.split("\n")[:1_500]
    docs = documents(spark, [(1, lines[-1]), (2, PASSAGE)])
    result_df = find_contamination(docs, benchmark(spark, [(1, "\n".join(lines))]))
    assert collect_sorted_rows(result_df.select("doc_id", "matched_tokens")) == [
        (1, 40),
        (2, 0),
    ]


def test_plan_flags_exactly_the_documents_containing_benchmark_items(spark, medium_dir):
    def read_casefolded(table_name):
        table = pq.read_table(f"{medium_dir}/{table_name}.parquet").select([0, 1])
        return {key: text.casefold() for key, text in collect_sorted_rows(table)}

    items = read_casefolded("benchmark").values()
    expected = {
        k: any(item in text for item in items)
        for k, text in read_casefolded("documents").items()
    }
    result_df = plans.benchmark_decontamination(spark, medium_dir).select(
        "doc_id", "contaminated"
    )
    assert dict(collect_sorted_rows(result_df)) == expected and any(expected.values())


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, ORIGINAL)]), benchmark(spark, [])
        ).count()
        == 1
    )
