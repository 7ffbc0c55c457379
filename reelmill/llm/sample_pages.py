"""A small synthetic dataset for training the block classifier when no hand-labelled pages are available.

Pages combine common site components in random sizes and orders. Their markup varies in how informative it is:
semantic tags, descriptive class names, obfuscated class names or none of these. The text is placeholder content,
since no feature depends on the wording.
"""

from collections.abc import Callable
from itertools import count
from random import Random
from zlib import crc32


def generate_labelled_pages(
    num_pages: int = 2000, seed: int = 0, telling: float = 1.0
) -> list[tuple[str, str]]:
    """Generate (``html``, ``main_text``) pairs. ``telling`` scales the probability of semantic tags and class names."""
    rng = Random(seed)
    return [_PageGenerator(rng, telling).page() for _ in range(num_pages)]


class _PageGenerator:
    """Generates one random page. Methods return HTML, and ``_main`` also records the expected line of main text."""

    def __init__(self, rng: Random, telling: float):
        self.random = rng
        self.has_tags, self.has_names, self.has_codes = map(
            self._chance, (0.55 * telling, 0.6 * telling, 0.6)
        )
        self.serial = count()
        self.main_lines: list[str] = []

    def page(self) -> tuple[str, str]:
        body = self._surrounded_article() if self._chance(0.9) else self._article()
        return f"<html><body>{body}</body></html>", "\n".join(self.main_lines)

    def _surrounded_article(self) -> str:
        top = self._some(self._notice, self._header, self._menu, self._advert)
        column = self._some(self._menu, self._advert, chance=0.2) + self._article()
        column += self._some(self._disclaimer, chance=0.25)
        column += self._some(
            self._link_list,
            self._teasers,
            self._advert,
            self._comments,
            self._form,
            chance=0.35,
        )
        if self._chance(0.6):
            column = self._part("main", "content", column)
        columns = [column, self._some(self._sidebar)]
        self.random.shuffle(columns)
        middle = (
            self._part("div", "layout", "".join(columns))
            if self._chance(0.5)
            else "".join(columns)
        )
        bottom = self._some(self._footer, chance=0.9) + self._some(
            self._notice, chance=0.2
        )
        if not self.has_tags and self._chance(0.15):
            return f"<table><tr><td>{top}<tr><td>{'<td>'.join(columns)}<tr><td>{bottom}</table>"
        return top + middle + bottom

    def _article(self) -> str:
        title = self._some(
            lambda: self._main("h1" if self._chance(0.8) else "h2", 1, 14), chance=0.9
        )
        tag = "p" if self._chance(0.85) else "div"
        max_words = self.random.choice([20, 60, 150, 150])

        def render_section(heading: str = "") -> str:
            heading = heading or self._some(lambda: self._main("h2", 1, 8), chance=0.4)
            return self._part(
                "section", "entry-text", heading + self._passage(tag, max_words)
            )

        def render_article(content: str) -> str:
            return self._part(
                "article",
                "post",
                content + self._some(self._link_list, self._comments, chance=0.12),
            )

        def render_header() -> str:
            return self._part(
                "header",
                "entry-header",
                title + self._some(lambda: self._main("p", 8, 40)),
            )

        layout_weights = {
            lambda: render_article(title + self._passage(tag, max_words)): 10,
            lambda: render_article(render_header() + render_section()): 3,
            lambda: render_article(title + self._repeat(render_section)): 2,
            lambda: render_article(
                render_section(title)
                + self._part("div", "ad", self._link(2, 12))
                + render_section()
            ): 1,
            lambda: f"<div>{title}</div>{render_article(self._passage(tag, max_words))}": 1,
            lambda: title + self._passage("p", max_words): 1,
        }
        return self.random.choices([*layout_weights], [*layout_weights.values()])[0]()

    def _passage(self, tag: str, max_words: int) -> str:
        blocks = [self._main(tag, 3, max_words)]
        for _ in range(self.random.choice([0, 1, 3, 6, 10, 16])):
            blocks.append(
                self._inset() if self._chance(0.2) else self._main(tag, 1, max_words)
            )
        return "".join(
            map("<div>{}</div>".format, blocks) if self._chance(0.1) else blocks
        )

    def _inset(self) -> str:
        renderers = [
            lambda: self._main("h2", 1, 8),
            lambda: f"<section>{self._main('h2', 1, 8)}{self._main('p', 1, 120)}</section>",
            lambda: f"<ul>{self._repeat(lambda: self._main('li', 1, 20))}</ul>",
            lambda: f"<blockquote>{self._main('p', 1, 50)}</blockquote>",
            lambda: f"<table><tr>{self._repeat(lambda: self._main('td', 1, 5))}</tr></table>",
            lambda: f"<figure><img>{self._main('figcaption', 2, 20)}</figure>",
            lambda: self._part("aside", "advert", self._link(2, 12)),
            self._form,
        ]
        return self.random.choice(renderers)()

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        """Render an article block and record its text. Some blocks contain a link, and a few paragraphs are link-only."""
        text = self._words(
            min_words, max_words if self._chance(0.8) else min(max_words, min_words + 3)
        )
        link_text = self._words(1, 6) if self._chance(0.15) else ""
        if link_text and tag == "p" and self._chance(0.15):
            text = ""
        self.main_lines.append(f"{text} {link_text}".strip())
        return f'<{tag}>{text} <a href="/">{link_text}</a></{tag}>'

    def _header(self) -> str:
        tag = self.random.choice(["div", "div", "h1"])
        site_name = self._link(1, 3) if self._chance(0.6) else self._words(1, 3)
        tagline = f"<p>{self._words(3, 12)}</p>" * self._chance(0.5)
        return self._part(
            "header",
            "site-header",
            f"<{tag}>{site_name}</{tag}>{tagline}{self._some(self._menu)}",
        )

    def _menu(self) -> str:
        if self._chance(0.4):
            return self._part(
                "nav", "menu", self._repeat(lambda: f"{self._link(1, 2)} | ")
            )
        return self._part("nav", "menu", self._links())

    def _link_list(self) -> str:
        return self._part("div", "related", self._caption() + self._links())

    def _links(self) -> str:
        max_words = self.random.choice([2, 12])
        return (
            f"<ul>{self._repeat(lambda: f'<li>{self._link(1, max_words)}</li>')}</ul>"
        )

    def _teasers(self) -> str:
        def render_teaser() -> str:
            return self._part(
                "article",
                "card",
                f"<h3>{self._link(3, 10)}</h3><p>{self._words(8, 30)}</p>",
            )

        return self._part("section", "recommended", self._repeat(render_teaser))

    def _comments(self) -> str:
        tag = self.random.choice(["article", "div", "li"])
        reply_link = self._some(lambda: self._link(1, 2))
        template = self.random.choice(
            [
                "<div>{}</div><p>{}</p>",
                "{}<p>{}</p>",
                "<p>{}</p><div>{}</div>",
                "{}: {}",
            ]
        )

        def render_comment() -> str:
            return self._part(
                tag,
                "comment",
                template.format(self._phrase(0, 5), self._words(2, 70)) + reply_link,
            )

        return self._part(
            "section", "comments", self._caption() + self._repeat(render_comment)
        )

    def _sidebar(self) -> str:
        about = self._some(
            lambda: f"{self._caption()}<p>{self._phrase(8, 50)}</p>", self._links
        )
        return self._part(
            "aside",
            "sidebar",
            about + self._some(self._link_list, self._advert, self._form, chance=0.3),
        )

    def _advert(self) -> str:
        return self._part(
            "div", "ad", self._link(2, 15) if self._chance(0.3) else self._phrase(1, 25)
        )

    def _notice(self) -> str:
        return self._part("div", "cookie-notice", self._loose_text(6, 45))

    def _disclaimer(self) -> str:
        return self._part(
            "aside", "disclaimer", f"<div><p>{self._phrase(8, 50)}</p></div>"
        )

    def _form(self) -> str:
        return f"<form><p>{self._words(3, 25)}</p><label>{self._words(1, 3)}</label><input></form>"

    def _footer(self) -> str:
        return self._part(
            "footer",
            "footer",
            self._some(self._menu, chance=0.3) + self._loose_text(3, 30),
        )

    def _caption(self) -> str:
        return "<h{0}>{1}</h{0}>".format(
            self.random.choice("2334"), self._words(1, 3)
        ) * self._chance(0.8)

    def _loose_text(self, min_words: int, max_words: int) -> str:
        return self.random.choice(["{}", "<p>{}</p>"]).format(
            self._phrase(min_words, max_words)
        )

    def _phrase(self, min_words: int, max_words: int) -> str:
        return f"{self._words(min_words, max_words)} {self._some(lambda: self._link(1, 3))}"

    def _part(self, tag: str, class_name: str, content: str) -> str:
        tag = tag if self.has_tags else "div"
        class_name = (
            class_name
            if self.has_names
            else f"c{crc32(class_name.encode())}" if self.has_codes else ""
        )
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            [f"w{next(self.serial)}"] * self.random.randint(min_words, max_words)
        )

    def _some(self, *renderers: Callable[[], str], chance: float = 0.55) -> str:
        return "".join(render() for render in renderers if self._chance(chance))

    def _repeat(self, render: Callable[[], str]) -> str:
        return "".join(render() for _ in range(self.random.randint(2, 5)))

    def _chance(self, chance: float) -> bool:
        return self.random.random() < chance
