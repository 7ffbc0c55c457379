"""Shallow text features for classifying blocks as content or boilerplate.

The base features come from Kohlschütter, Fankhauser and Nejdl, "Boilerplate detection using shallow text features"
(WSDM 2010): word count and link density of a block and of both its neighbours. These alone cannot classify a
one-word paragraph or a long reader comment, so each block also gets features from its enclosing markup and from
its relation to the page's core block: the longest block in the parent element with the most unlinked words.
"""

import re
from collections.abc import Callable, Hashable
from typing import NamedTuple

import numpy as np

from reelmill.llm.markup import Block, Element, Page

# A comment can be longer than its article. When selecting the core block, words are therefore weighted by this
# factor if they are under the headline, and again if they are inside an article element.
_ARTICLE_BONUS = 4

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPHS = frozenset("blockquote caption dd dt figcaption li p pre td th".split())
# Tags, roles and class name tokens commonly used to mark page sections.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle adslot advert advertisement advertising adverts alert alertdialog aside banner breadcrumb "
    "breadcrumbs byline comment commentlist comments complementary consent contentinfo cookie cookies copyright "
    "crumbs dialog disclaimer discussion disqus foot footer gdpr login masthead menu menubar modal nav navbar "
    "navigation newsletter notice pager pagination paywall popup promo rail recommended related replies reply "
    "respond search share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar topbar "
    "trending widget".split()
)
_HEADER_NAMES = frozenset({"head", "header"})
_CONTENT_NAMES = frozenset("article content entry main post story".split())
# Class names such as "has-sidebar" or "category-social" describe the page, not the element.
_MODIFIER_NAME = re.compile(r"(?<![a-z])(?:has|with|without|no|category|tag)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Scripts written without spaces, where a word is roughly two characters long.
_UNSPACED_SCRIPT_PAIR = re.compile(r"[\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff]{2}")


class _AncestorContext(NamedTuple):
    furniture: Element | None = None
    content_mark: int = 0


def extract_block_features(page: Page) -> dict[str, np.ndarray]:
    """Return an array of per-block values for each feature. The page must have at least one block."""
    word_counts = np.array([_word_count(block.text) for block in page.blocks], float)
    link_density = np.array([block.link_density for block in page.blocks])
    markup = _markup_features(page, word_counts * (1 - link_density))
    return {
        "words": word_counts,
        "link_density": link_density,
        "previous_words": np.append(0, word_counts[:-1]),
        "previous_link_density": np.append(0, link_density[:-1]),
        "next_words": np.append(word_counts[1:], 0),
        "next_link_density": np.append(link_density[1:], 0),
        **markup,
        **_core_features(page, word_counts, link_density, markup),
    }


def _markup_features(page: Page, unlinked_words: np.ndarray) -> dict[str, np.ndarray]:
    tags = [block.container.tag for block in page.blocks]
    heading_levels = np.array([int(tag[1]) if tag in _HEADINGS else 0 for tag in tags])
    contexts = _compute_ancestor_contexts(page)
    wrappers = _find_content_wrappers(page, unlinked_words)
    in_boilerplate = np.array(
        [contexts[block.element].furniture not in wrappers for block in page.blocks]
    )
    content_words = unlinked_words * ~in_boilerplate
    containers = _find_content_containers(page, content_words * (heading_levels == 0))
    return {
        "heading_level": heading_levels,
        "is_paragraph": np.array([tag in _PARAGRAPHS for tag in tags]),
        "is_list_item": np.equal(tags, "li"),
        # Inside an element whose tag, role or name indicates boilerplate, such as a menu, advert or comment.
        "in_furniture": in_boilerplate,
        # 2 inside an article, 1 inside any other element marked as content, otherwise 0.
        "content_mark": np.array(
            [contexts[block.element].content_mark for block in page.blocks]
        ),
        "under_headline": _position_relative_to_heading(
            page, content_words, containers, "h1"
        ),
        "under_subheading": _position_relative_to_heading(
            page, content_words, containers, "h2"
        ),
    }


def _core_features(
    page: Page,
    word_counts: np.ndarray,
    link_density: np.ndarray,
    markup: dict[str, np.ndarray],
) -> dict[str, np.ndarray]:
    """Select the core block and compute each block's features relative to it.

    A block's siblings share its parent element. Its branch is the largest enclosing element that excludes the core.
    """
    is_content = ~markup["in_furniture"]
    content_words = word_counts * (1 - link_density) * is_content
    word_shares = content_words / max(content_words.sum(), 1)
    sibling_sum = _make_group_aggregator(
        [block.container.parent for block in page.blocks]
    )
    sibling_shares = sibling_sum(word_shares) * is_content
    article_signals = (markup["under_headline"] == 2).astype(int) + (
        markup["content_mark"] == 2
    )
    core_index = np.lexsort(
        [content_words, sibling_shares * _ARTICLE_BONUS**article_signals]
    )[-1]

    branches, distances = _find_branches(page, page.blocks[core_index])
    branch_sum = _make_group_aggregator(branches)
    styles = [_style_key(block) for block in page.blocks]
    tags = np.array([block.container.tag for block in page.blocks])
    depths = np.array([block.container.block_depth for block in page.blocks])
    has_core_style = np.array([style == styles[core_index] for style in styles])
    indices = np.arange(len(word_counts))
    cumulative_link_blocks = np.cumsum(link_density > 0.5)
    return {
        "sibling_word_share": sibling_shares,
        "sibling_link_density": sibling_sum(word_counts * link_density)
        / sibling_sum(word_counts),
        "levels_from_core": distances,
        "link_blocks_from_core": np.abs(
            cumulative_link_blocks - cumulative_link_blocks[core_index]
        ),
        "depth_below_core": depths - depths[core_index],
        "content_mark_below_core": markup["content_mark"][core_index]
        - markup["content_mark"],
        "styled_like_core": has_core_style,
        "sibling_core_style_share": sibling_sum(word_counts * has_core_style)
        / sibling_sum(word_counts)
        * is_content,
        "blocks_before_core_style": np.maximum(
            indices[has_core_style].min() - indices, 0
        ),
        "blocks_after_core_style": np.maximum(
            indices - indices[has_core_style].max(), 0
        ),
        "style_word_share": _make_group_aggregator(styles)(word_shares) * is_content,
        "branch_link_density": branch_sum(word_counts * link_density)
        / branch_sum(word_counts),
        "branch_words_per_block": branch_sum(word_counts) / branch_sum(None),
        "branch_core_style_share": branch_sum(word_counts * has_core_style)
        / branch_sum(word_counts)
        * is_content,
        "branch_core_tag_share": branch_sum(tags == tags[core_index])
        / branch_sum(None),
    }


def _word_count(text: str) -> int:
    return (
        text.count(" ")
        + 1
        + (0 if text.isascii() else len(_UNSPACED_SCRIPT_PAIR.findall(text)))
    )


def _make_group_aggregator(
    group_keys: list[Hashable],
) -> Callable[[np.ndarray | None], np.ndarray]:
    """Return a function that computes each block's group sum of the given values, or its group size if passed None."""
    key_to_id: dict[Hashable, int] = {}
    group_ids = np.array(
        [key_to_id.setdefault(key, len(key_to_id)) for key in group_keys]
    )
    return lambda values: np.bincount(group_ids, values)[group_ids]


def _style_key(block: Block) -> tuple:
    element = block.container
    parent = block.container.parent or block.container
    return (
        element.tag,
        element.attributes.get("class"),
        parent.tag,
        parent.attributes.get("class"),
        element.block_depth,
    )


def _find_branches(page: Page, core_block: Block) -> tuple[list[Element], np.ndarray]:
    """Return the element where each block branches off the core's ancestors, and its ranked distance from the core."""
    branch_points = {None: (None, 0)}
    ancestor = core_block.container.parent
    while ancestor:
        branch_points[ancestor], ancestor = (None, len(branch_points)), ancestor.parent
    for element in page.elements:
        branch, height = branch_points[element.parent]
        branch_points.setdefault(element, (branch or element, height))
    branches, heights = zip(*(branch_points[block.container] for block in page.blocks))
    return [*branches], np.searchsorted(sorted(set(heights)), heights)


def _compute_ancestor_contexts(page: Page) -> dict[Element | None, _AncestorContext]:
    """Map each element to the nearest boilerplate element and highest content mark among itself and its ancestors."""
    contexts = {None: _AncestorContext()}
    for element in page.elements:
        contexts[element] = boilerplate, mark = contexts[element.parent]
        if element.tag in ("html", "head", "body") or (
            not element.attributes and element.tag in _PARAGRAPHS
        ):
            continue
        tokens = _extract_name_tokens(element)
        if not tokens.isdisjoint(_CONTENT_NAMES):
            mark = max(mark, 2 if element.tag == "article" else 1)
        is_page_header = not tokens.isdisjoint(_HEADER_NAMES) and (
            not mark or not tokens.isdisjoint(("site", "main"))
        )
        if (
            element.tag in _BOILERPLATE_TAGS
            or is_page_header
            or not tokens.isdisjoint(_BOILERPLATE_NAMES)
        ):
            boilerplate = element
        contexts[element] = _AncestorContext(boilerplate, mark)
    return contexts


def _extract_name_tokens(element: Element) -> set[str]:
    """Return the element's tag and the lowercase tokens of its class, role, itemprop and id.

    A heading's id is ignored because it repeats the heading text and says nothing about its role in the page.
    """
    attrs = (
        ("class", "role", "itemprop")
        if element.tag in _HEADINGS
        else ("class", "role", "itemprop", "id")
    )
    names = " ".join(
        [element.attributes[attr] for attr in attrs if attr in element.attributes]
    )
    if not names:
        return {element.tag}
    return {
        element.tag,
        *map(str.lower, _NAME_WORD.findall(_MODIFIER_NAME.sub("", names))),
    }


def _find_content_wrappers(
    page: Page, unlinked_words: np.ndarray
) -> set[Element | None]:
    """Find elements containing a headline and most of the text. These are not boilerplate, whatever their names."""
    totals = _sum_subtree_sizes(page, unlinked_words)
    wrappers = {None}
    threshold, seen = unlinked_words.sum() / 2, {None}
    anchors = [element for element in page.elements if element.tag in ("h1", "main")]
    for element in (
        anchors or [element for element in page.elements if element.tag == "h2"][:1]
    ):
        while element not in seen:
            seen.add(element)
            if totals[element] > threshold and element.tag not in (
                "header",
                "nav",
                "aside",
                "footer",
            ):
                wrappers.add(element)
            element = element.parent
    return wrappers


def _find_content_containers(
    page: Page, body_words: np.ndarray
) -> dict[Element | None, Element]:
    """Map each element to the smallest enclosing element that is an article or has over 1/16 of the body text."""
    totals = _sum_subtree_sizes(page, body_words)
    threshold = body_words.sum() / 16
    containers = {None: page.elements[0]}
    for element in page.elements:
        has_body = totals[element] > threshold and _extract_name_tokens(
            element
        ).isdisjoint(_HEADER_NAMES)
        containers[element] = (
            element
            if has_body or element.tag == "article"
            else containers[element.parent]
        )
    return containers


def _position_relative_to_heading(
    page: Page,
    content_words: np.ndarray,
    containers: dict[Element | None, Element],
    tag: str,
) -> np.ndarray:
    """Encode each block's position relative to the first ``tag`` heading that is neither boilerplate nor a link.

    The value is -2 before the heading, -1 after its content container, 0 if there is no such heading, 1 inside a
    container that extends to the end of the page, and 2 inside one that ends earlier.
    """
    heading_index = next(
        (
            i
            for i, block in enumerate(page.blocks)
            if block.container.tag == tag and content_words[i]
        ),
        None,
    )
    if heading_index is None:
        return np.zeros(len(page.blocks))
    subtree = {containers[page.blocks[heading_index].container]}
    for element in page.elements:
        if element.parent in subtree:
            subtree.add(element)
    codes = np.where(
        [block.element in subtree for block in page.blocks],
        2 - (page.blocks[-1].element in subtree),
        -1,
    )
    codes[:heading_index] = -2
    return codes


def _sum_subtree_sizes(page: Page, sizes: np.ndarray) -> dict[Element | None, float]:
    """Map each element to the total size of the blocks in its subtree."""
    totals = dict.fromkeys([None, *page.elements], 0.0)
    for block, size in zip(page.blocks, sizes.tolist()):
        totals[block.element] += size
    for element in reversed(page.elements):
        totals[element.parent] += totals[element]
    return totals
