"""Single-pass HTML parser that splits a page into flat blocks of visible text and tolerates malformed markup."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

# HTML element categories. Any element not listed as inline starts and ends a block.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym audio b bdi bdo big br button canvas cite code data del dfn em font i img input ins kbd label "
    "link mark math meta mi mn mo mrow nobr object picture q rp rt ruby s samp select small source span strike "
    "strong sub sup svg time tt u var video wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "body": {"head"},
}

# Every alternative can also terminate at end of input, so unclosed markup is never rescanned.
_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<opaque>script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>])[^>]*(?:>|\Z)
        (?:(?<=/>)|(?P<content>.*?)(?:</(?P=opaque)(?=[\s/>])[^>]*>?|\Z))
      | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | [!?/][^>]*(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, repr=False, slots=True)
class Element:
    """An HTML element with a reference to its parent."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = None
    is_hidden: bool = False
    block_depth: int = 0


@dataclass(slots=True)
class Block:
    """The text between two block boundaries, its link density, and the element containing its longest text node."""

    text: str
    link_density: float
    element: Element
    container: Element


@dataclass
class Page:
    """A parsed page: its title, and its text blocks and elements in document order."""

    title: str | None = None
    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML into a ``Page``, ignoring text in scripts, styles, comments, form controls and hidden elements.

    Within a block, character references are decoded and whitespace is collapsed. A single ``<br>`` is treated as
    whitespace; two in a row end the block.
    """
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        raw_text_tag, content, slash, tag, attributes = match.groups()
        if tag and slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        elif (
            raw_text_tag
            and raw_text_tag.lower() == "title"
            and parser.page.title is None
        ):
            parser.page.title = " ".join(_decode_entities(content or "").split())
    parser.text(html[position:])
    parser.end_block(0)
    return parser.page


class _PageParser:
    def __init__(self) -> None:
        self.open = [Element("", {})]
        self.page = Page(elements=[*self.open])
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.parts: list[str] = []
        self.link: Element | None = None
        self.linked_size = self.longest_part = 0
        self.holder = self.open[0]
        self.after_break = False

    def text(self, raw_text: str) -> None:
        if self.open[-1].is_hidden:
            return
        self.parts.append(_decode_entities(raw_text))
        if size := len(self.parts[-1].strip()):
            self.after_break = False
            self.linked_size += size if self.link else 0
            if size > self.longest_part:
                self.longest_part, self.holder = size, self.open[-1]

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            return self._line_break()
        is_in_hidden_inline = (
            self.open[-1].is_hidden
            and not self.open[self.open[-1].block_depth].is_hidden
        )
        if tag not in _INLINE_TAGS and not is_in_hidden_inline:
            self.end_block()
            while self.open[self.open[-1].block_depth].tag in _IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self._close(self.open[-1].block_depth)
        parent = self.open[-1]
        attributes = _parse_attributes(raw_attributes) if raw_attributes else {}
        is_hidden = (
            parent.is_hidden
            or tag in _NON_TEXT_TAGS
            or bool(attributes and _is_hidden(attributes))
        )
        element = Element(
            tag,
            attributes,
            parent,
            is_hidden,
            parent.block_depth if tag in _INLINE_TAGS else len(self.open),
        )
        self.page.elements.append(element)
        if tag not in _VOID_TAGS and not (is_hidden and raw_attributes.endswith("/")):
            self.depths[tag].append(len(self.open))
            self.open.append(element)
        if tag == "a":
            self.link = element if "href" in attributes else None

    def end(self, tag: str) -> None:
        if tag == "a":
            self.link = None
        if not self.depths[tag]:
            return
        depth = self.depths[tag][-1]
        if tag not in _INLINE_TAGS:
            self.end_block(depth)
        elif depth < self.open[-1].block_depth and not self.open[depth].is_hidden:
            return
        self._close(depth)

    def end_block(self, depth: int = -1) -> None:
        """Flush the current block at a boundary of or within the element at ``depth``, unless that element is hidden."""
        if not self.parts or self.open[depth].is_hidden:
            return
        if text := " ".join("".join(self.parts).split()):
            container = self.open[min(self.holder.block_depth, len(self.open) - 1)]
            self.page.blocks.append(
                Block(
                    text, min(1.0, self.linked_size / len(text)), self.holder, container
                )
            )
        self.parts, self.linked_size, self.longest_part = [], 0, 0

    def _line_break(self) -> None:
        if self.after_break:
            self.end_block()
        self.parts.append(" ")
        self.after_break = True

    def _close(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            self.depths[element.tag].pop()
            if element is self.link:
                self.link = None


def _parse_attributes(raw: str) -> dict[str, str]:
    return {
        name.lower(): _decode_entities("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(raw))
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text
