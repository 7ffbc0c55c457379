"""Tests for block parsing, the decision tree, and main text extraction on held-out pages. All pages are synthetic."""

import html
import re
import time

import numpy as np
import pytest

from reelmill.llm import queries
from reelmill.llm.block_features import extract_block_features
from reelmill.llm.decision_tree import fit_tree
from reelmill.llm.main_text import (
    extract_text,
    fit_block_classifier,
    label_blocks,
    main_text,
)
from reelmill.llm.markup import parse_page
from reelmill.llm.sample_pages import generate_labelled_pages
from tests.llm.corpora import read_table_rows
from tests.support import assert_same_rows, evaluate, make_df

LONG_PARAGRAPH = (
    "The harbour wall was mended in spring, after a winter in which the sea had come over it on eleven nights. "
    * 3
)
ARTICLE_LINES = [
    "Harbour wall mended",
    LONG_PARAGRAPH.strip(),
    "Why now?",
    "Money.",
    "See the full report for more.",
    LONG_PARAGRAPH.strip(),
]
ARTICLE_HTML = (
    f"<h1>{ARTICLE_LINES[0]}</h1><p>{LONG_PARAGRAPH}</p><h2>{ARTICLE_LINES[2]}</h2><p>{ARTICLE_LINES[3]}</p>"
    f'<p>See <a href="/r">the full report</a> for more.</p><p>{LONG_PARAGRAPH}</p>'
)
MENU_HTML = "<ul>" + '<li><a href="/">Home page</a>' * 5 + "</ul>"
COMMENT_HTML = "<p>I have lived here for forty years and never seen anything like it, and I doubt that I ever will.</p>"
LAYOUTS = {
    "semantic": f"<header><h1>Gazette</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article></main>"
    f"<aside>{COMMENT_HTML}</aside><footer>{COMMENT_HTML}</footer>",
    "named divisions": f'<div id="cookieBar">{COMMENT_HTML}</div><div class="top-nav">{MENU_HTML}</div>'
    f'<div class="story-body">{ARTICLE_HTML}</div><div id="comments">{COMMENT_HTML * 20}</div>',
    "bare divisions": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><div>{COMMENT_HTML}</div></div><div>{MENU_HTML}Imprint</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{MENU_HTML}<tr><td>All rights reserved</table>",
    "furniture in the article": f'<article><div class="share">{MENU_HTML}</div>{ARTICLE_HTML}<div class="ad">{COMMENT_HTML}</div>'
    f'<form>{COMMENT_HTML}</form><section class="comments"><article>{COMMENT_HTML}</article></section></article>',
    "wrapped in a form": f'<body class="has-sidebar"><form><nav>{MENU_HTML}</nav><div id="main">{ARTICLE_HTML}</div></form>',
    "without a container": f'{MENU_HTML}<div>Buy now and save</div>{ARTICLE_HTML}<div>All rights kept <a href="/">Terms</a></div>',
    "cut by an advert": f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>{MENU_HTML}</div>".replace(
        "<h2>", '</div><div><a href="/">Buy now and save</a></div><div><h2>'
    ),
    "nothing else": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def classifier():
    return fit_block_classifier()


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>b</b>c\n &amp;&nbsp;&#x1F600;&eacute;</p>d", ["a bc & 😀é", "d"]),
        ("<P><b>a<br><p>b<br>c<br> <br/>d", ["a", "b c", "d"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->a<svg><text>s</text></svg>b',
            ["ab"],
        ),
        ('<p title="a > b">1 < 2 <3 &lt;p&gt;', ["1 < 2 <3 <p>"]),
        (
            '<div hidden><p>a</div><p style="display: none">b<p>c<button>d</button><select><option>e</select>',
            ["c"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul></div></span>e", ["a", "b", "c", "d", "e"]),
        ("<p>a<svg><g><text>s</text></g></svg>b", ["ab"]),
        ("a<script>never closed", ["a"]),
        ('<script src="x"/><svg/>a<p', ["a"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
)
def test_parses_edge_case_markup_into_blocks(markup, blocks):
    assert [block.text for block in parse_page(markup).blocks] == blocks


@pytest.mark.parametrize(
    "piece",
    ["<div>a", "<a ", "<b>a</i>", "<!--", '<a b="', "<script>", "<li><b>a", "<h1>a"],
)
def test_pathological_markup_takes_linear_time(classifier, piece):
    start_time = time.process_time()
    extract_text(piece * 30_000, classifier)
    assert time.process_time() - start_time < 5


def test_block_features_include_neighbour_word_counts_and_link_density():
    features = extract_block_features(
        parse_page('<p><a href="/">one two</a><p>abcd <a href="/">efghi</a><p>x y z')
    )
    middle_block = {name: values[1] for name, values in features.items()}
    assert [
        middle_block[f"{prefix}words"] for prefix in ("previous_", "", "next_")
    ] == [2, 2, 3]
    assert [
        middle_block[f"{prefix}link_density"] for prefix in ("previous_", "", "next_")
    ] == [1, 0.5, 0]


def test_decision_tree_learns_nested_rules():
    features = np.random.default_rng(1).integers(10, size=(2000, 3))
    labels = (features[:, 0] > 4) & ((features[:, 1] < 3) | (features[:, 2] == 7))
    tree = fit_tree(features[:1000], labels[:1000], max_depth=5, min_leaf=1)
    assert np.array_equal(tree.predict(features[1000:]), labels[1000:])
    assert "if a <= 4.5:" in tree.describe("abc")


def test_classifier_accuracy_on_held_out_pages(classifier):
    features, labels = label_blocks(generate_labelled_pages(200, seed=1))
    assert np.mean(classifier.predict(features) == labels) >= 0.98


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(classifier, layout):
    assert extract_text(LAYOUTS[layout], classifier).split("\n") == ARTICLE_LINES


def test_page_main_texts_match_article_elements(spark, data_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_main_texts(spark, data_dir).collect(), expected)


def test_handles_null_empty_and_very_long_pages(spark, classifier):
    pages = [
        None,
        "",
        "<html></html>",
        f"<article>{f'<p>{LONG_PARAGRAPH}' * 5000}</article>",
    ]
    long_text = "\n".join([ARTICLE_LINES[1]] * 5000)
    assert evaluate(spark, lambda page: main_text(page, classifier), pages) == [
        "",
        "",
        "",
        long_text,
    ]
    assert evaluate(spark, lambda page: main_text(page, classifier), []) == []


def test_training_labels_determine_extracted_blocks(spark):
    page = f"<nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article>"
    schema = "html string, main_text string"
    labelled_df = make_df(
        spark, schema, [(page, "Home page"), (None, "a"), (page, None)]
    )
    menu_classifier = fit_block_classifier(labelled_df, min_leaf=1)
    assert extract_text(page, menu_classifier).split("\n") == ["Home page"] * 5
    assert (
        extract_text(page, fit_block_classifier(make_df(spark, schema, []))).split("\n")
        == ["Home page"] * 5 + ARTICLE_LINES
    )
