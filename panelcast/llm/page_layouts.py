"""Synthetic annotated training pages: placeholder text in randomly chosen common site layouts.

Crawled pages are unlabelled, and labels can be inferred from markup only in the easy cases.
Synthetic pages cover the rest: the same components appear with semantic tags, with descriptive
class names or with neither, so the model must also learn from density and position.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from panelcast.llm.dom import ANNOTATION, HINT_WORDS

_SEMANTIC_TAGS = {
    "article": "article",
    "content": "main",
    "header": "header",
    "navigation": "nav",
    "footer": "footer",
    "aside": "aside",
    "form": "form",
}


def annotated_page(seed: int) -> str:
    """Generate the HTML of one annotated page, deterministically for a given seed."""
    return _Layout(seed).page()


class _Layout:
    def __init__(self, seed: int) -> None:
        self.draw = random.Random(seed)
        self.semantic_share = self.draw.choice((0, 0, 0.7, 1))
        self.named_share = self.draw.choice((0, 0.8, 1, 1))

    def page(self) -> str:
        main_column = self.some(0.25, self.advert) + self.article()
        main_column += self.some(0.3, self.related) + self.some(0.45, self.comments)
        if self.chance(0.5):
            main_column = self.box("content", main_column)
        middle = (
            self.some(0.25, self.sidebar) + main_column + self.some(0.5, self.sidebar)
        )
        top = self.some(0.3, self.notice) + self.some(0.6, self.masthead)
        top += self.some(0.7, self.menu)
        bottom = self.some(0.25, self.form) + self.some(0.9, self.footer)
        bottom += self.some(0.2, self.notice)
        body = self.nested(
            top + self.some(0.3, self.advert) + self.nested(middle) + bottom
        )
        if self.chance(0.06):
            body = self.article()
        return f'<html><body {ANNOTATION}="0">{body}</body></html>'

    def article(self) -> str:
        tag = self.draw.choice(("p", "p", "p", "p", "div", None))
        blocks = []
        for _ in range(self.draw.choice((1, 1, 2, 3, 4, 5, 6, 8, 12, 20))):
            blocks.append(
                f"<{tag}>{self.prose()}</{tag}>" if tag else f"{self.prose()}<br>"
            )
            blocks.append(self.some(0.2, self.inset) + self.some(0.08, self.intrusion))
        if self.chance(0.12):
            groups = ("".join(blocks[i : i + 6]) for i in range(0, len(blocks), 6))
            blocks = [
                f"<section><h2>{self.words(2, 8)}</h2>{group}</section>"
                for group in groups
            ]
        text = f"<div>{''.join(blocks)}</div>" if self.chance(0.3) else "".join(blocks)
        title = f"<h1>{self.words(1, 14)}</h1>" if self.chance(0.88) else ""
        if title and self.chance(0.15):
            title = self.box("header", title)
        footer = self.some(0.15, self.related) + self.some(0.12, self.comments)
        return self.box("article", title + text + footer, is_main=True)

    def inset(self) -> str:
        """Generate a non-paragraph article element: a heading, quote, code block, list or table."""
        cells = "".join(
            f"<td>{self.words(1, 4)}</td>" for _ in range(self.draw.randint(2, 3))
        )
        return self.draw.choice(
            (
                f"<h2>{self.words(1, 9)}</h2>",
                f"<blockquote><p>{self.words(5, 50)}</p></blockquote>",
                f"<pre>{self.words(3, 40)}</pre>",
                f"<ul>{self.several(2, 5, lambda: f'<li>{self.words(1, 25)}</li>')}</ul>",
                f"<table>{f'<tr>{cells}</tr>' * self.draw.randint(1, 3)}</table>",
            )
        )

    def intrusion(self) -> str:
        """Generate in-article boilerplate, identifiable only by its class name or links."""
        if self.chance(self.named_share):
            css_class = self.name(
                self.draw.choice(("advert", "aside", "notice", "form"))
            )
            tag = self.draw.choice(("div", "div", "p"))
            return f'<{tag} class="{css_class}" {ANNOTATION}="0">{self.words(2, 40)}</{tag}>'
        return f'<div {ANNOTATION}="0">{self.words(0, 2)} {self.link(3, 12)}</div>'

    def masthead(self) -> str:
        title = self.draw.choice(("<h1>{}</h1>", "<div>{}</div>", "{}")).format(
            self.link(1, 3)
        )
        tagline = self.some(0.4, lambda: f"<p>{self.words(3, 14)}</p>")
        return self.box("header", title + tagline + self.some(0.5, self.menu))

    def menu(self) -> str:
        return self.box("navigation", self.links(1, 2))

    def sidebar(self) -> str:
        def render_widget() -> str:
            inner_html = (
                self.links(1, 8) if self.chance(0.6) else f"<p>{self.words(8, 60)}</p>"
            )
            return self.nested(
                self.some(0.7, lambda: f"<h3>{self.words(1, 3)}</h3>") + inner_html
            )

        return self.box("aside", self.several(1, 3, render_widget))

    def related(self) -> str:
        return self.box("aside", f"<h3>{self.words(1, 3)}</h3>{self.links(3, 10)}")

    def comments(self) -> str:
        tag = self.draw.choice(
            ("div", "div", "li", "article" if self.semantic_share else "div")
        )
        template = self.draw.choice(
            ("<div>{}</div><p>{}</p>", "<b>{}</b><p>{}</p>", "<p>{}: {}</p>")
        )
        reply = self.some(0.4, lambda: self.link(1, 1))

        def render_comment() -> str:
            return f"<{tag}>{template.format(self.words(1, 4), self.words(3, 80))}{reply}</{tag}>"

        heading = self.some(0.7, lambda: f"<h3>{self.words(1, 3)}</h3>")
        return self.box(
            "comments", heading + self.nested(self.several(1, 6, render_comment))
        )

    def advert(self) -> str:
        return self.box(
            "advert", self.link(2, 12) if self.chance(0.5) else self.words(2, 25)
        )

    def notice(self) -> str:
        text = f"{self.words(6, 40)} {self.some(0.6, lambda: self.link(1, 3))}"
        return self.box("notice", f"<p>{text}</p>" if self.chance(0.5) else text)

    def form(self) -> str:
        return self.box(
            "form", f"<p>{self.words(2, 16)}</p><label>{self.words(1, 2)}</label>"
        )

    def footer(self) -> str:
        line = self.draw.choice(("<p>{}</p>", "{}")).format(self.words(3, 35))
        return self.box("footer", self.some(0.5, lambda: self.links(1, 2)) + line)

    def box(self, hint: str, inner_html: str, is_main: bool = False) -> str:
        tag = (
            _SEMANTIC_TAGS.get(hint, "div")
            if self.chance(self.semantic_share)
            else "div"
        )
        css_class = (
            self.name("content" if is_main else hint)
            if self.chance(self.named_share)
            else "x"
        )
        return f'<{tag} class="{css_class}" {ANNOTATION}="{is_main:d}">{inner_html}</{tag}>'

    def nested(self, inner_html: str) -> str:
        depth = self.draw.choice((0, 0, 0, 1, 1, 2))
        return "<div>" * depth + inner_html + "</div>" * depth

    def links(self, min_words: int, max_words: int) -> str:
        if self.chance(0.3):
            return self.several(2, 7, lambda: f"{self.link(min_words, max_words)} | ")
        return f"<ul>{self.several(2, 5, lambda: f'<li>{self.link(min_words, max_words)}</li>')}</ul>"

    def prose(self) -> str:
        text = self.words(1, self.draw.choice((6, 40, 80, 80, 200)))
        return (
            f"{text} {self.link(1, 4)} {self.words(4, 20)}"
            if self.chance(0.2)
            else text
        )

    def link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self.words(min_words, max_words)}</a>'

    def words(self, min_words: int, max_words: int) -> str:
        lengths = self.draw.choices(
            range(1, 11), k=self.draw.randint(min_words, max_words)
        )
        return " ".join("x" * length for length in lengths)

    def name(self, hint: str) -> str:
        return self.draw.choice(HINT_WORDS[hint].split())

    def several(self, min_count: int, max_count: int, render: Callable[[], str]) -> str:
        return "".join(render() for _ in range(self.draw.randint(min_count, max_count)))

    def some(self, probability: float, render: Callable[[], str]) -> str:
        return render() if self.chance(probability) else ""

    def chance(self, probability: float) -> bool:
        return self.draw.random() < probability
