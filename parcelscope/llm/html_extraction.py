"""Main text extraction from web pages.

Boosted trees predict whether each DOM node contains main text. Classifying nodes independently
could keep a paragraph inside a discarded comment section, so the whole tree is decoded jointly to
find the most likely labelling in which ancestors and descendants are consistent.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.randomness import DEFAULT_SEED, random_fraction
from parcelscope.llm.batches import slice_batches
from parcelscope.llm.boosting import Forest, fit_forest
from parcelscope.llm.documents import null_to_empty
from parcelscope.llm.dom import CUES, KINDS, DomTrees, parse_pages
from parcelscope.llm.page_layouts import example_page, is_article_text


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _is_boilerplate(trees: DomTrees) -> np.ndarray:
    return np.any([trees.has(cue) for cue in CUES if cue != "content"], axis=0)


def _is_outside_marked(trees: DomTrees, marked: np.ndarray) -> np.ndarray:
    """Flag nodes whose page has a `marked` node but whose subtree and ancestors have none."""
    counts = trees.below(marked)
    return (counts[trees.nearest(trees.is_a("page"))] > 0) & (
        counts + trees.above(marked) == 0
    )


def extract_node_features(trees: DomTrees) -> np.ndarray:
    """Build a matrix of subtree, markup, position and sibling features, with one row per node."""
    parent = trees.parent
    nodes = np.arange(len(trees.parent))
    page = trees.nearest(trees.is_a("page"))
    node_chars = np.fromiter(map(len, trees.text), np.int64)
    node_prose = node_chars - trees.link_chars
    chars, prose, blocks = map(
        trees.below, (node_chars, node_prose, trees.is_a("text"))
    )
    tags = trees.below(trees.inline_tags + ~trees.is_a("text"))
    link_density = 1 - _ratio(prose, chars)
    page_ratio = _ratio(prose, prose[page])
    titles = trees.below(trees.is_a("title"))
    controls = trees.below(trees.is_a("control"))
    subtree = [
        chars,
        blocks,
        _ratio(chars, tags),
        _ratio(chars, blocks),
        link_density,
        page_ratio,
    ]

    boilerplate = _is_boilerplate(trees)
    content = trees.has("content")
    boilerplate_node = trees.nearest(boilerplate)
    cue_node = trees.nearest(trees.cues > 0)
    articles = trees.below(content & ~boilerplate)
    clean_prose = trees.below(node_prose * ~boilerplate[cue_node])
    markup = [
        *[trees.is_a(kind) for kind in KINDS],
        *[trees.above(trees.has(cue)) for cue in CUES],
        *[
            boilerplate,
            boilerplate[cue_node],
            boilerplate[boilerplate_node],
            content[cue_node],
            trees.kind[parent],
        ],
        *[
            titles,
            controls,
            articles,
            articles[boilerplate_node],
            articles[page],
            page_ratio[boilerplate_node],
        ],
        *[
            _ratio(clean_prose, prose),
            _ratio(clean_prose, clean_prose[page]),
            articles[cue_node],
        ],
        trees.above(trees.is_a("article")),
        *[
            _is_outside_marked(trees, mask)
            for mask in (trees.is_a("article"), content & ~boilerplate)
        ],
    ]

    prose_offset = np.cumsum(node_prose) - node_prose
    cumulative_titles = np.cumsum(trees.is_a("title"))
    position = [
        trees.above(np.ones(len(nodes))),
        _ratio(prose_offset - prose_offset[page], prose[page]),
        cumulative_titles - cumulative_titles[page],
        titles[page],
        titles[page] - (cumulative_titles[trees.end - 1] - cumulative_titles[page]),
        _is_outside_marked(
            trees, np.bincount(parent, trees.is_a("title"), len(nodes)) > 0
        ),
    ]

    # An only child has no sibling signal, so use each node's outermost wrapper for these features.
    children = np.bincount(parent, (chars > 0) & (parent != nodes), len(nodes))
    wrapper = trees.nearest(children[parent] > 1)
    container = parent[wrapper]
    outer_container = parent[wrapper[container]]
    sibling_key = parent * len(KINDS) + trees.kind
    child_prose_ratio = _ratio(
        np.bincount(parent, prose * (blocks == 1), len(nodes)), prose[page]
    )
    siblings = [
        *[
            children[container],
            _ratio(np.bincount(sibling_key)[sibling_key[wrapper]], children[container]),
        ],
        *[
            _ratio(chars, chars[container]),
            _ratio(chars[container], blocks[container]),
            trees.kind[wrapper],
        ],
        *[
            _ratio(wrapper - container, trees.end[container] - container),
            trees.kind[container],
            child_prose_ratio,
        ],
        *[
            values[idx]
            for values in (link_density, page_ratio)
            for idx in (container, outer_container)
        ],
        *[
            values[idx]
            for values in (titles, child_prose_ratio, controls)
            for idx in (container, outer_container)
        ],
    ]
    return np.array([*subtree, *markup, *position, *siblings], np.float32).T.copy()


def decode_tree(trees: DomTrees, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of the highest-scoring node selection consistent with the tree structure.

    Selecting a node requires selecting its parent and, for non-text nodes, at least one child. Log
    odds are weighted by the subtree's text block count, so each level contributes equally per block.
    """
    blocks = trees.below(trees.is_a("text"))
    parents = trees.parent.tolist()
    scores = (log_odds * blocks).tolist()
    nodes = np.flatnonzero(blocks).tolist()
    best_child: dict[int, int] = {}
    for node in reversed(nodes):
        if node in best_child:
            scores[node] += min(scores[best_child[node]], 0)
        if (parent := parents[node]) != node:
            scores[parent] += max(scores[node], 0)
            if scores[node] >= scores[best_child.get(parent, node)]:
                best_child[parent] = node

    selected = [False] * len(parents)
    for node in nodes:
        parent = parents[node]
        if parent == node:
            selected[node] = scores[node] > 0
        else:
            selected[node] = selected[parent] and (
                scores[node] > 0 or best_child[parent] == node
            )
    return np.array(selected)


def _marked_as_main(trees: DomTrees) -> tuple[np.ndarray, np.ndarray]:
    """Return main text labels derived from markup, and a mask of nodes on unambiguous pages.

    An unambiguous page has exactly one innermost `article` or `main` element outside boilerplate.
    """
    outside_boilerplate = (
        trees.above(_is_boilerplate(trees) & ~trees.has("header")) == 0
    )
    candidates = trees.is_a("article") & outside_boilerplate
    articles = candidates & (trees.below(candidates) == 1)
    is_prose = 2 * trees.link_chars < np.fromiter(map(len, trees.text), np.int64)
    is_main = is_prose & outside_boilerplate & (trees.above(articles) > 0)
    return is_main, trees.below(articles)[trees.nearest(trees.is_a("page"))] == 1


def fit_extractor(
    sample: list[str], num_examples: int = 600, seed: int = DEFAULT_SEED
) -> Forest:
    """Fit on `num_examples` synthetic pages and the `sample` pages with clear article markup."""
    layouts = parse_pages(map(example_page, range(num_examples)))
    sources = [(layouts, np.array(list(map(is_article_text, layouts.text))), True)]
    if sample:
        sample_trees = parse_pages(sample)
        sources.append((sample_trees, *_marked_as_main(sample_trees)))
    features, labels = [], []
    for trees, is_main, is_usable in sources:
        train_mask = is_usable & (trees.below(trees.is_a("text")) > 0)
        features.append(extract_node_features(trees)[train_mask])
        labels.append(trees.below(is_main)[train_mask] > 0)
    rng = np.random.default_rng(seed)
    return fit_forest(np.concatenate(features), np.concatenate(labels), rng)


def train_extractor(
    pages: DataFrame,
    sample_size: int = 200,
    max_page_bytes: int = 100_000,
    seed: int = DEFAULT_SEED,
) -> Forest:
    """Run `fit_extractor` on up to `sample_size` hash-sampled pages, each within `max_page_bytes`."""
    sample_key = random_fraction(["page_id", "html"], seed, "page sample")
    # Downsample first so total task output stays near the sample size, regardless of task count.
    fraction = 2 * sample_size / max(pages.count(), 1)
    sample = (
        pages.select(null_to_empty("html").alias("html"), sample_key.alias("draw"))
        .filter(
            (F.col("draw") < fraction)
            & F.octet_length("html").between(1, max_page_bytes)
        )
        .orderBy("draw")
        .take(sample_size)
    )
    return fit_extractor(list(dict.fromkeys(row.html for row in sample)), seed=seed)


def predict_main_texts(pages: list[str], model: Forest) -> list[str]:
    """Return each page's selected text blocks in document order, separated by blank lines."""
    trees = parse_pages(pages)
    selected = decode_tree(trees, model.log_odds(extract_node_features(trees)))
    text_nodes = np.flatnonzero(selected & trees.is_a("text"))
    blocks = [trees.text[node] for node in text_nodes.tolist()]
    bounds = np.searchsorted(text_nodes, np.flatnonzero(trees.is_a("page"))).tolist()
    return [
        "\n\n".join(blocks[start:stop])
        for start, stop in pairwise([*bounds, len(text_nodes)])
    ]


def _extract_batches(batches, model: Forest) -> Iterator[pa.RecordBatch]:
    for pages in slice_batches(batches, "html"):
        texts = pa.array(
            predict_main_texts(pages["html"].to_pylist(), model), pa.string()
        )
        yield pages.select(["page_id", "url"]).append_column("text", texts)


def extract_main_text(pages: DataFrame, model: Forest) -> DataFrame:
    """Return `page_id`, `url` and the main `text` from each row's full `html`, without a shuffle.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are
    removed. Pages that are null, empty or have no article produce an empty string. Malformed markup
    and arbitrarily deep nesting are supported. Ids and URLs are passed through, including nulls and
    duplicates. Other columns are ignored, and empty input produces empty output.
    """
    input_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        null_to_empty("html").alias("html"),
    )
    schema = "page_id long, url string, text string"
    return input_df.mapInArrow(partial(_extract_batches, model=model), schema)
