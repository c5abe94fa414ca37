"""Detect documents containing benchmark items, even with different numbers, names or units.

Items and documents are normalised to templates, and their token windows are joined on hash.
Windows that match at the same relative offset form an alignment. Verbatim matches always count.
Matches with substituted slot values count only if the alignment is consistent: a value repeated in
the item must have the same replacement in the document. All processing runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.documents import (
    DOC_KEY,
    drop_by_keys,
    key_to_id,
    select_keyed_texts,
    null_to_empty,
)
from parcelscope.llm.staging import stage_to_storage
from parcelscope.llm.templates import is_placeholder, with_templates
from parcelscope.operators.joins import with_join_hint

_TEMPLATES = ("template", "caseless")
_LITERAL = ("words",)
_REPRESENTATIONS = _TEMPLATES + _LITERAL


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of `window` tokens must cover `min_tokens` or `min_share` of the item,
    whichever is smaller. Items shorter than a window must match in full, and items with at most
    `min_words` tokens never match. A window with fewer than `min_words` non-placeholder tokens is
    too generic as a template, so it must match verbatim. An alignment's consistency is the number
    of distinct values in the item's slots divided by the number of distinct (value, replacement)
    pairs found in the document.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.8
    min_words: int = 3
    min_consistency: float = 0.85


def _window_hash(tokens_col: str, start: Column | int, width: int) -> Column:
    return F.xxhash64(
        F.lit(width), *[F.get(tokens_col, start + offset) for offset in range(width)]
    )


def _build_item_windows(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Hash the windows of each distinct item, as templates if specific enough or else verbatim."""

    def build_window(position: Column) -> Column:
        slices = [
            F.slice(name, position + 1, rule.window).alias(name)
            for name in _REPRESENTATIONS
        ]
        return F.struct(position.alias("item_place"), *slices)

    def get_slot_value(token: Column, word: Column) -> Column:
        return F.when(is_placeholder(token), word)

    def has_min_words(tokens_col: str) -> Column:
        return (
            F.size(F.filter(tokens_col, lambda token: ~is_placeholder(token)))
            >= rule.min_words
        )

    items = benchmark.groupBy(null_to_empty("text").alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    n_tokens = F.size("words")
    positions = F.sequence(F.lit(0), F.greatest(n_tokens - rule.window, F.lit(0)))
    windows = with_templates(items.withColumn("item_key", F.xxhash64("text"))).select(
        "item_key",
        "item_id",
        F.least(F.ceil(n_tokens * rule.min_share), F.lit(rule.min_tokens)).alias(
            "needed"
        ),
        F.inline(F.transform(positions, build_window)),
    )

    widths = range(rule.min_words + 1, rule.window + 1)
    hashes = [
        F.when(n_tokens == width, _window_hash("reading", 0, width)) for width in widths
    ]
    representations = F.when(F.col("literal"), F.array(*_LITERAL)).otherwise(
        F.array(*_TEMPLATES)
    )
    slots = F.zip_with("template", "words", get_slot_value)
    return (
        windows.withColumn("literal", ~has_min_words("caseless"))
        .withColumn("reading", F.explode(representations))
        .filter(n_tokens.isin(*widths) & has_min_words("reading"))
        .withColumns(
            {"window_hash": F.coalesce(*hashes), "width": n_tokens, "slots": slots}
        )
        .drop("reading", *_REPRESENTATIONS)
        .distinct()
    )


def _collect_window_specs(item_windows: DataFrame) -> list[tuple[str, int]]:
    """Collect the (representation, width) pairs needed to match documents to the item windows."""
    return [
        (representation, width)
        for is_literal, width in sorted(
            item_windows.select("literal", "width").distinct().collect()
        )
        for representation in (_LITERAL if is_literal else _TEMPLATES)
    ]


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return one row per document and distinct benchmark item it contains."""
    item_windows = stage_to_storage(_build_item_windows(benchmark, rule))
    window_specs = _collect_window_specs(item_windows) or [("words", rule.window)]
    position = F.col("place")
    hashes = [
        _window_hash(tokens_col, position, width) for tokens_col, width in window_specs
    ]
    doc_windows = (
        with_templates(select_keyed_texts(docs))
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.size("words") - 1)))
        .withColumn("window_hash", F.explode(F.array(*hashes)))
        .withColumn("found", F.slice("words", position + 1, rule.window))
        .select(*DOC_KEY, "place", "window_hash", "found")
    )

    def collect_union(arrays: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(arrays)))

    def get_binding_part(binding: Column, count: int) -> Column:
        return F.substring_index(binding, " ", count)

    def has_substitution(bindings: Column) -> Column:
        return F.exists(
            bindings, lambda x: get_binding_part(x, 1) != get_binding_part(x, -1)
        )

    group_cols = [*DOC_KEY, "item_key", "item_id", "needed"]
    covered_positions = F.sequence(
        "item_place", F.col("item_place") + F.col("width") - 1
    )
    bindings = F.zip_with(
        "slots", "found", lambda slot, word: F.concat(slot, F.lit(" "), word)
    )
    alignments = (
        doc_windows.join(with_join_hint(item_windows), "window_hash")
        .withColumn("bindings", F.array_compact(bindings))
        .groupBy(*group_cols, (position - F.col("item_place")).alias("shift"))
        .agg(
            collect_union(covered_positions).alias("covered"),
            collect_union(
                F.when(~has_substitution(F.col("bindings")), covered_positions)
            ).alias("copied"),
            collect_union(F.col("bindings")).alias("bindings"),
        )
    )
    slot_values = F.array_distinct(
        F.transform("bindings", lambda x: get_binding_part(x, 1))
    )
    is_consistent = F.size(slot_values) >= rule.min_consistency * F.size("bindings")
    matched_positions = F.when(is_consistent, F.col("covered")).otherwise(
        F.col("copied")
    )
    return (
        alignments.groupBy(*group_cols)
        .agg(
            F.size(collect_union(matched_positions)).alias("matched_tokens"),
            F.bool_or(is_consistent & has_substitution(F.col("bindings"))).alias(
                "reparameterised"
            ),
        )
        .filter(F.col("matched_tokens") >= F.col("needed"))
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Flag whether each row of `docs` contains an item from `benchmark` (`item_id`, `text`).

    Returns `doc_id`, `contaminated`, `n_items` and, for the item with the most `matched_tokens`,
    its `item_id` and whether it was `reparameterised`. Ties are broken by the smallest item id, and
    items are deduplicated by text. Matching ignores case, punctuation and whitespace.

    Null and empty texts never match on either side, and an empty benchmark flags no documents.
    Null ids are passed through, and duplicate rows get the same result. Other columns are
    ignored, and empty input produces an empty result.
    """
    sort_key = F.struct(
        (-F.col("matched_tokens")).alias("missed"), "item_id", "reparameterised"
    )
    top_matches = (
        _find_benchmark_matches(docs, benchmark, rule)
        .groupBy(*DOC_KEY)
        .agg(F.count("*").alias("n_items"), F.min(sort_key).alias("worst"))
    )
    return (
        select_keyed_texts(docs)
        .join(stage_to_storage(top_matches), DOC_KEY, "left")
        .select(
            key_to_id("doc_key").alias("doc_id"),
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "worst.item_id",
            F.coalesce(-F.col("worst.missed"), F.lit(0)).alias("matched_tokens"),
            F.coalesce("worst.reparameterised", F.lit(False)).alias("reparameterised"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows of `docs` not flagged by `find_contamination`, preserving duplicates."""
    return drop_by_keys(
        docs,
        stage_to_storage(
            _find_benchmark_matches(docs, benchmark, rule).select(DOC_KEY).distinct()
        ),
    )
