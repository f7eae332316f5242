"""Synthetic labelled pages for training the extractor when no hand-labelled pages exist.

Pages contain filler text in common article layouts. Their regions are identified by semantic
tags, by class names, by both or by neither.
"""

import random
from collections.abc import Callable

from starmart.llm.dom import ATTRIBUTE_FLAGS

_NEUTRAL_NAMES = ["box", "col-8", "container", "inner", "row", "wrap", "x7f"]


def example_page(seed: int | str) -> str:
    """Generate a page with ``data-main`` on its article elements. Deterministic for a seed."""
    return _LayoutGenerator(seed).page()


class _LayoutGenerator:
    def __init__(self, seed: int | str):
        self.random = random.Random(seed)
        self.semantic = self.random.choice([0, 0, 0.6, 1, 1])
        self.named = self.random.choice([0, 0.6, 1, 1])
        self.stops = self.random.choice([0, 0.05, 0.1, 0.1, 0.2, 0.3])
        self.paragraph_words = self.random.choice([4, 15, 40, 40, 80, 80, 250])

    def page(self) -> str:
        column = self.some({self.menu: 0.2, self.advert: 0.15}) + self.maybe(
            0.94, self.article
        )
        column += self.some({self.comments: 0.4, self.teasers: 0.3, self.form: 0.15})
        column = (
            self.region("main", "named_content", column) if self.chance(0.4) else column
        )
        middle = self.maybe(0.2, self.sidebar) + column + self.maybe(0.4, self.sidebar)
        if self.chance(0.08):
            cells = (self.sidebar(), column, self.maybe(0.5, self.advert))
            middle = f"<table><tr>{''.join(f'<td>{cell}</td>' for cell in cells)}</tr></table>"
        top = self.some(
            {self.notice: 0.25, self.header: 0.6, self.menu: 0.7, self.advert: 0.35}
        )
        bottom = self.some({self.advert: 0.2, self.notice: 0.15}) + self.maybe(
            0.85, self.footer
        )
        body = (
            self.article(0.5)
            if self.chance(0.1)
            else top + self.wrapped(middle) + bottom
        )
        return f"<form>{body}</form>" if self.chance(0.03) else self.wrapped(body)

    def article(self, wrap_prob: float = 0.94) -> str:
        headline = self.main(self.random.choice(["h1"] * 7 + ["h2"]), self.words(1, 12))
        headline += self.maybe(
            0.2, lambda: self.inset("div", "named_extra", self.words(2, 8))
        )
        if self.chance(0.25):
            headline = self.region("header", "named_header", headline)
        body = self.paragraph() + self.several(
            0, self.random.choice([0, 3, 8, 20]), self.block
        )
        if self.chance(0.3):
            body = self.region("div", "named_content", body)
        footer = self.maybe(
            0.15, lambda: self.inset("footer", "named_extra", self.line())
        )
        footer += self.maybe(0.1, self.comments)
        html = headline * self.chance(0.88) + body + footer
        return (
            self.region("article", "named_content", html)
            if self.chance(wrap_prob)
            else html
        )

    def block(self) -> str:
        def make_builder(tag: str, max_words: int) -> Callable[[], str]:
            return lambda: self.main(tag, self.words(1, max_words))

        def build_row() -> str:
            return f"<tr>{self.several(2, 3, make_builder('td', 5))}</tr>"

        weights = {
            self.paragraph: 28,
            make_builder("h2", 8): 4,
            make_builder("pre", 30): 1,
            make_builder("blockquote", 40): 1,
            make_builder("div", 2 * self.paragraph_words): 2,
            lambda: make_builder("span", 2 * self.paragraph_words)()
            + self.paragraph(): 1,
            lambda: f"<blockquote>{self.paragraph()}</blockquote>": 1,
            lambda: f"<ul>{self.several(2, 5, make_builder('li', 14))}</ul>": 2,
            lambda: f"<table>{self.several(1, 3, build_row)}</table>": 1,
            lambda: f"<figure><img>{make_builder('figcaption', 14)()}</figure>": 1,
            lambda: f"<section>{make_builder('h2', 8)()}{self.several(1, 3, self.paragraph)}</section>": 2,
            self.interruption: 4,
        }
        return self.random.choices(list(weights), list(weights.values()))[0]()

    def paragraph(self) -> str:
        text = self.words(1, 2 * self.paragraph_words)
        if self.chance(0.25):
            text += f" {self.link(4)} {self.words(3, 20)}"
        return self.main("p", text)

    def interruption(self) -> str:
        tag, flag = self.random.choice(
            [
                ("div", "named_advert"),
                ("span", "named_advert"),
                ("aside", "named_sidebar"),
                ("div", "named_extra"),
                ("div", "named_notice"),
                ("form", "named_form"),
                ("nav", "named_menu"),
            ]
        )
        if tag == "span":
            return f"<div>{self.inset(tag, flag, self.words(1, 20))}</div>"
        if self.chance(0.25):
            return self.region(tag, flag, self.links())
        return self.inset(tag, flag, self.maybe(0.3, self.heading) + self.line())

    def header(self) -> str:
        site_name = self.random.choice(["<h1>{}</h1>", "<div>{}</div>", "{}"])
        site_name = site_name.format(
            self.link(3) if self.chance(0.6) else self.words(1, 4)
        )
        parts = self.some({self.line: 0.3, self.menu: 0.5, self.form: 0.15})
        return self.region("header", "named_header", site_name + parts)

    def menu(self) -> str:
        return self.region("nav", "named_menu", self.links())

    def advert(self) -> str:
        return self.region("div", "named_advert", self.line())

    def notice(self) -> str:
        return self.region("div", "named_notice", self.line())

    def form(self) -> str:
        fields = (
            self.maybe(0.5, self.line) + f"<label>{self.words(1, 5)}</label><input>"
        )
        return self.inset("form", "named_form", self.maybe(0.3, self.heading) + fields)

    def sidebar(self) -> str:
        def build_widget() -> str:
            content = self.random.choice(
                [self.links, self.line, self.prose, self.advert]
            )()
            return self.wrapped(self.maybe(0.6, self.heading) + content)

        return self.region("aside", "named_sidebar", self.several(1, 3, build_widget))

    def teasers(self) -> str:
        def build_teaser() -> str:
            content = f"<h3>{self.link(9)}</h3>{self.maybe(0.5, self.line)}"
            return self.region("article", "named_extra", content)

        content = self.several(2, 4, build_teaser) if self.chance(0.5) else self.links()
        return self.region(
            "section", "named_extra", self.maybe(0.7, self.heading) + content
        )

    def comments(self) -> str:
        tag = self.random.choice(["div", "div", "li", "article"])
        show_author = self.chance(0.75)
        wrap_text = self.chance(0.3)

        def build_comment() -> str:
            author = (
                f"<div>{self.link(2) if self.chance(0.5) else self.words(1, 5)}</div>"
            )
            text = (
                self.region("div", "named_content", self.prose())
                if wrap_text
                else self.prose()
            )
            return self.region(tag, "named_comment", author * show_author + text)

        thread = self.maybe(0.7, self.heading) + self.several(1, 6, build_comment)
        return self.region(
            "section", "named_comment", thread + self.maybe(0.25, self.form)
        )

    def footer(self) -> str:
        parts = self.some({self.links: 0.5, self.prose: 0.15}) + self.line()
        return self.region("footer", "named_footer", parts)

    def region(self, tag: str, flag: str, content: str) -> str:
        """Build an element, using a semantic tag or descriptive class with per-page probability."""
        class_names = (
            ATTRIBUTE_FLAGS[flag].split() if self.chance(self.named) else _NEUTRAL_NAMES
        )
        tag = tag if self.chance(self.semantic) else "div"
        if tag not in ("div", "section", "li") and self.chance(0.6):
            class_names = _NEUTRAL_NAMES
        content = f"<div>{content}</div>" if self.chance(0.12) else content
        return f'<{tag} class="{self.random.choice(class_names)}">{content}</{tag}>'

    def inset(self, tag: str, flag: str, content: str) -> str:
        """Build an element that always has either a semantic tag or a descriptive class."""
        if tag not in ("div", "span") and self.chance(0.7):
            return f"<{tag}>{content}</{tag}>"
        tag = tag if tag == "span" else "div"
        class_name = self.random.choice(ATTRIBUTE_FLAGS[flag].split())
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def wrapped(self, content: str) -> str:
        """Wrap content in zero or more divs whose class names may be misleading."""
        while self.chance(0.35):
            class_names = [
                *_NEUTRAL_NAMES * 2,
                "content",
                "main",
                "has-sidebar",
                "with-ads",
                "nav-open",
            ]
            content = f'<div class="{self.random.choice(class_names)}">{content}</div>'
        return content

    def links(self) -> str:
        max_words = self.random.choice([1, 2, 8])
        if self.chance(0.3):
            return (
                f"<div>{self.several(2, 8, lambda: f'{self.link(max_words)} | ')}</div>"
            )
        return (
            f"<ul>{self.several(1, 7, lambda: f'<li>{self.link(max_words)}</li>')}</ul>"
        )

    def line(self) -> str:
        text = self.words(1, 25) + self.maybe(0.3, lambda: f" {self.link(4)}")
        return f"<p>{text}</p>" if self.chance(0.5) else text

    def prose(self) -> str:
        return self.several(1, 2, lambda: f"<p>{self.words(3, 70)}</p>")

    def heading(self) -> str:
        return f"<h3>{self.words(1, 4)}</h3>"

    def link(self, max_words: int) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a>'

    def main(self, tag: str, text: str) -> str:
        return f"<{tag} data-main>{text}</{tag}>"

    def words(self, min_words: int, max_words: int) -> str:
        count = self.random.randint(min_words, max_words)
        weights = [0.3, 0.4, 0.3, self.stops]
        return " ".join(
            self.random.choices(["ab", "abcde", "abcdefgh", "abcd."], weights, k=count)
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def maybe(self, probability: float, builder: Callable[[], str]) -> str:
        return builder() if self.chance(probability) else ""

    def some(self, probabilities: dict[Callable[[], str], float]) -> str:
        parts = [
            self.maybe(probability, builder)
            for builder, probability in probabilities.items()
        ]
        self.random.shuffle(parts)
        return "".join(parts)

    def several(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(
            builder() for _ in range(self.random.randint(min_count, max_count))
        )
