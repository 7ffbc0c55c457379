"""Main text extraction for web pages: a decision tree classifies each text block as content or boilerplate.

Only training uses a sample. Extraction processes every page in full and needs no shuffle.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, xxhash64

from reelmill.llm.block_features import extract_block_features
from reelmill.llm.decision_tree import DecisionTree, fit_tree
from reelmill.llm.markup import Page, parse_page
from reelmill.llm.sample_pages import generate_labelled_pages


def fit_block_classifier(
    labelled_df: DataFrame | None = None,
    *,
    max_pages: int = 2000,
    max_depth: int = 20,
    min_leaf: int = 5,
    leaf_cost: float = 0.0001,
) -> DecisionTree:
    """Train on a hash-based sample of at most ``max_pages`` rows with ``html`` and ``main_text`` columns.

    A block is labelled as main text if it matches a line of ``main_text``. Rows with a null in either column are
    skipped. Defaults to pages generated by ``sample_pages``. An empty DataFrame gives a tree that keeps every block.
    """
    if labelled_df is None:
        # Pages with few semantic hints in their markup are the most informative training examples.
        pages = generate_labelled_pages(max_pages, telling=0.5)
    else:
        valid_df = labelled_df.select("html", "main_text").dropna()
        pages = valid_df.orderBy(xxhash64("html", "main_text")).take(max_pages)
    return fit_tree(*label_blocks(pages), max_depth, min_leaf, leaf_cost)


def label_blocks(pages: Iterable[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Return an ``extract_block_features`` row and a main-text label per block, given (html, main text) pairs."""
    features, labels = [], []
    for html, text in pages:
        page, lines = parse_page(html), {
            " ".join(line.split()) for line in text.split("\n")
        }
        features.extend(_build_feature_matrix(page))
        labels += [block.text in lines for block in page.blocks]
    return np.array(features), np.array(labels, bool)


def main_text(html: Column | str, classifier: DecisionTree) -> Column:
    """Return the main text blocks in page order, one per line, or an empty string if there are none or html is null."""

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text(page.as_py() or "", classifier) for page in pages],
            pa.string(),
        )

    return extract(make_valid_utf8(html))


def extract_text(html: str, classifier: DecisionTree) -> str:
    """Extract the main text of a single page. See ``main_text`` for the output format."""
    page = parse_page(html)
    is_main = classifier.predict(_build_feature_matrix(page))
    return "\n".join(block.text for block, keep in zip(page.blocks, is_main) if keep)


def _build_feature_matrix(page: Page) -> np.ndarray:
    return (
        np.array([*extract_block_features(page).values()]).T
        if page.blocks
        else np.empty((0, 0))
    )
