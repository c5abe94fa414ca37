"""Tests for main-text extraction on hand-written and held-out pages. All pages are synthetic."""

import html
import itertools
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from parcelscope.llm import plans
from parcelscope.llm.boosting import fit_forest
from parcelscope.llm.dom import parse_pages
from parcelscope.llm.html_extraction import (
    decode_tree,
    extract_main_text,
    predict_main_texts,
    train_extractor,
)
from parcelscope.llm.page_layouts import example_page, is_article_text
from tests.llm.support import prose, with_conflicting_columns
from tests.support import make_df_from_columns, collect_sorted_rows

FIRST = prose(1, 70)
SECOND = prose(2, 45)
CHATTER = prose(3, 40)
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a><li><a href=/c>Sport</a></ul>"
STORY = f"<h1>A title</h1><p>{FIRST}<h2>Next</h2><p>{SECOND}</p><ul><li>one point<li>two</ul>"
PAGES = [
    f"<header><h2>Site</h2><nav>{LINKS}</nav></header><main><article>{STORY}</article>"
    f"<section id=comments><h3>Replies</h3><article><p>{CHATTER}</article></section></main>"
    f"<aside><p>{CHATTER}</aside><footer>&copy; Site</footer>",
    f"<div class='cookieNotice'><p>{CHATTER}<button>OK</button></div><div id=menu>{LINKS}</div>"
    f"<div class='post-body'>{STORY}<div class='ad-box'>{CHATTER}</div></div>"
    f"<form><p>Sign up for more</p><label>Mail</label></form><div id=footer>{CHATTER}</div>",
    f"<div><div>{LINKS}</div><div>{STORY}</div><div><h3>More</h3>{LINKS}</div></div>",
    f"<form id=page><table><tr><td>{LINKS}<td><div id=content>{STORY}</div></table></form>",
    f"<div>{CHATTER}</div><article>{STORY}</article><div><p>{CHATTER}<p>{CHATTER}</div>",
    f"<header><h1>Site</h1></header><main>{STORY}</main><footer>Legal notes</footer>",
    STORY,
]


def pages(spark, rows):
    ids, urls, texts = ([row[i] for row in rows] for i in range(3))
    columns = {"page_id": pa.array(ids, "int64"), "url": pa.array(urls, "string")}
    return with_conflicting_columns(
        make_df_from_columns(spark, **columns, html=pa.array(texts, "string"))
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(pages(spark, [(1, None, None), (None, "u", "")]))


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a <B>b</B>c<br>d\n\te&amp;f &#233;&nbsp;&lt;p&gt;", ["a bc d e&f é <p>"]),
        (
            '<script>s="</p>"</script><style>p{}</style><!-- <p>no --><title>t</title>x',
            ["x"],
        ),
        ("<div title='a>b'>a<p>b</div>c</p></span>1 < 2", ["a", "b", "c", "1 < 2"]),
        ("<svg/>a<svg><text>b</text></svg>c<script>never closed", ["ac"]),
        ("a<div class='never closed", ["a"]),
        (f"&#{'9' * 5_000};", ["\N{REPLACEMENT CHARACTER}"]),
        ("<p>a <span class=ad>x<span>y</span>z</span> b", ["y", "xz", "a b"]),
        (
            "<p>a <span hidden>x<p>b <img class=ad>c <my-word>d</my-word>",
            ["x", "a", "b c d"],
        ),
        ("<pre>a <span class=comment># b</span></pre><video/>c", ["a # b", "c"]),
    ],
    ids=range(9),
)
def test_parses_malformed_html(page, blocks):
    assert list(filter(None, parse_pages([page]).text)) == blocks


def test_boosting_learns_feature_interaction():
    rng = np.random.default_rng(0)
    features = rng.random((3_000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    forest = fit_forest(features[:2_000], labels[:2_000], rng)
    assert np.mean((forest.log_odds(features[2_000:]) > 0) == labels[2_000:]) > 0.95


@pytest.mark.parametrize("seed", range(10))
def test_decode_tree_finds_optimal_consistent_labeling(seed):
    trees = parse_pages(["<div><p>a</p><div>b<p>c</p></div></div><p>d</p>"])
    log_odds = np.random.default_rng(seed).normal(0.3, 1, len(trees.parent))
    node_scores = log_odds * trees.below(trees.is_a("text"))
    labelings = []
    for leaf_labels in itertools.product([False, True], repeat=4):
        leaf_mask = np.zeros(len(log_odds), bool)
        leaf_mask[trees.is_a("text")] = leaf_labels
        labelings.append(trees.below(leaf_mask) > 0)
    assert (
        decode_tree(trees, log_odds)
        == max(labelings, key=lambda labeling: labeling @ node_scores)
    ).all()


def test_extracts_main_text_from_hand_written_layouts(model):
    expected = "\n\n".join(["A title", FIRST, "Next", SECOND, "one point", "two"])
    assert predict_main_texts(PAGES, model) == [expected] * len(PAGES)


@pytest.mark.parametrize(
    "inside, between",
    [
        ("<span style='display:none'>{}</span>", ""),
        ("<span class=sponsored>{}</span>", ""),
        ("", "<ins class=advert>{}</ins>"),
        ("", "<ad-slot>{}</ad-slot>"),
        ("", "<comment-list><p>{}</p></comment-list>"),
        ("", "<div aria-label=Advertisement>{}</div>"),
        ("", "<video src=clip>{}</video>"),
        ("", "<div class=adbox>{}</div>"),
    ],
)
def test_removes_in_article_boilerplate_without_splitting_paragraphs(
    model, inside, between
):
    page = f"<article><p>{FIRST} {inside} end</p>{between}<p>{SECOND}</article>".format(
        CHATTER
    )
    assert predict_main_texts([page], model) == [f"{FIRST} end\n\n{SECOND}"]


def test_precision_and_recall_on_held_out_layouts(model):
    held_out_pages = [example_page(seed) for seed in range(10_000, 10_300)]
    expected_count = sum(map(is_article_text, parse_pages(held_out_pages).text))
    extracted = [
        block
        for text in predict_main_texts(held_out_pages, model)
        for block in text.split("\n\n")
        if block
    ]
    true_positives = sum(map(is_article_text, extracted))
    assert true_positives > 0.98 * expected_count and true_positives > 0.98 * len(
        extracted
    )


def test_plan_extracts_article_from_each_sample_page(spark, medium_dir):
    def extract_article(page):
        blocks = re.split(
            "<h1>|<p>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        texts = [
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        ]
        return "\n\n".join(filter(None, texts))

    input_rows = collect_sorted_rows(pq.read_table(f"{medium_dir}/pages.parquet"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in input_rows
    ]
    assert collect_sorted_rows(plans.html_extraction(spark, medium_dir)) == expected


def test_handles_edge_case_pages(spark, model):
    blocks = [prose(n, 30) for n in range(8_000)]
    long_page = f"<nav>{LINKS}</nav><article><p>{'<p>'.join(blocks)}</article>"
    nested_page = f"{'<div>' * 20_000}<article><p>{FIRST}"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{LINKS}</nav>"),
        (4, "u", long_page),
    ]
    rows += [(None, "u", nested_page)] * 2
    texts = [
        text
        for *_, text in collect_sorted_rows(
            extract_main_text(pages(spark, rows), model)
        )
    ]
    assert texts == ["", "", "", "\n\n".join(blocks), FIRST, FIRST]
    assert extract_main_text(pages(spark, []), model).count() == 0
