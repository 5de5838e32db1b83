"""Built-in training data for the block classifier: synthetic pages assembled from common page components.

The classifier never sees a block's text, so the pages use two placeholder words that encode the label. Each component
is generated in three markup styles: semantic tags, elements with descriptive class names, and bare elements, where
only word counts and link densities distinguish it from the article.
"""

from __future__ import annotations

import random

from fleetlake.llm.html_blocks import extract_block_features, split_blocks

_MAIN, _OTHER = "main", "other"
_SEMANTIC, _CLASSED, _BARE = range(3)


class _SyntheticPage:
    def __init__(self, number: int) -> None:
        self._random = random.Random(number)
        self._style = number % 3

    def _words(self, word: str, min_words: int, max_words: int) -> str:
        return " ".join([word] * self._random.randint(min_words, max_words))

    def _some(self, parts: list[str]) -> str:
        return "".join(
            self._random.sample(parts, len(parts))[
                : self._random.choice((0, 0, 1, 2, len(parts)))
            ]
        )

    def _box(self, tag: str, class_name: str, inner_html: str) -> str:
        if self._style == _SEMANTIC and tag != "div":
            return f"<{tag}>{inner_html}</{tag}>"
        return (
            f"<div>{inner_html}</div>"
            if self._style == _BARE
            else f'<div class="{class_name}">{inner_html}</div>'
        )

    def _links(self, max_words: int) -> str:
        links = [
            f"<a href=/>{self._words(_OTHER, 1, max_words)}</a>"
            for _ in range(self._random.randint(2, 6))
        ]
        return self._random.choice(
            (" | ".join(links), f"<ul><li>{'<li>'.join(links)}</ul>")
        )

    def _line(self, min_words: int, max_words: int) -> str:
        return self._random.choice(("{}", "<p>{}</p>")).format(
            self._words(_OTHER, min_words, max_words)
        )

    def _paragraph(self) -> str:
        text = self._words
        variant_weights = {
            f"<p>{text(_MAIN, 25, 150)}</p>": 8,
            f"<p>{text(_MAIN, 1, 25)}</p>": 5,
            f"<p>{text(_MAIN, 1, 3)}</p>": 2,
            f"<p>{text(_MAIN, 1, 40)} <a href=/>{text(_MAIN, 1, 5)}</a> {text(_MAIN, 1, 20)}</p>": 3,
            f"<p>{text(_MAIN, 1, 3)} <a href=/>{text(_MAIN, 1, 4)}</a></p>": 1,
            f"<h2>{text(_MAIN, 1, 8)}</h2><p>{text(_MAIN, 10, 90)}</p>": 2,
            f"<ul><li>{text(_MAIN, 1, 15)}<li>{text(_MAIN, 1, 15)}</ul>": 1,
            f"<table><tr><td>{text(_MAIN, 1, 4)}<td>{text(_MAIN, 1, 4)}</table>": 1,
            f"<div>{text(_MAIN, 45, 120)}</div>": 1,
        }
        return self._random.choices(
            list(variant_weights), list(variant_weights.values())
        )[0]

    def _furniture(self) -> list[str]:
        return [
            self._box("div", "advert", self._line(2, 18)),
            self._box(
                "div", "cookie-notice", f"{self._line(8, 45)} <a href=/>{_OTHER}</a>"
            ),
            self._box(
                "aside",
                "sidebar",
                f"<h3>{_OTHER}</h3>{self._links(9)}{self._line(0, 20)}",
            ),
            f"<form>{self._line(3, 20)}<input><button>{_OTHER}</button></form>",
        ]

    def _comments(self) -> str:
        max_words = self._random.choice((25, 120))
        replies = (
            f"<div><a href=/>{_OTHER}</a><p>{self._words(_OTHER, 3, max_words)}</p></div>"
            for _ in range(3)
        )
        return self._box("div", "comments", f"<h3>{_OTHER}</h3>{''.join(replies)}")

    def _article(self) -> str:
        num_paragraphs = self._random.choice((1, 2, 3, 5, 9))
        wrapper = (
            "<div>{}</div>"
            if self._random.random() < (0.1 if self._style == _BARE else 0.3)
            else "{}"
        )
        parts = [wrapper.format(self._paragraph()) for _ in range(num_paragraphs)]
        level = self._random.choice((1, 1, 1, 2)) if self._style == _BARE else 1
        headline = f"<h{level}>{self._words(_MAIN, 1, 14)}</h{level}>"
        parts.insert(
            self._random.randint(0, len(parts)),
            self._some([f"<div>{self._links(6)}</div>"]),
        )
        if self._style != _BARE:
            promotion = f'<p class="promo">{self._words(_OTHER, 1, 60)}</p>'
            inset = self._some(
                [
                    *self._furniture(),
                    promotion,
                    self._links(6),
                    f"<div>{self._paragraph()}</div>",
                ]
            )
            parts.insert(self._random.randint(1, len(parts)), inset)
            parts.append(
                self._some(
                    [
                        self._comments(),
                        self._box("footer", "post-footer", self._line(2, 12)),
                    ]
                )
            )
            headline = self._random.choice(
                (
                    headline,
                    self._box("header", "post-header", headline + self._line(2, 8)),
                )
            )
        return self._box("article", "post", headline + "".join(parts))

    def html(self) -> str:
        title = self._random.choice(("<h1>{}</h1>", "<a href=/>{}</a>")).format(
            self._words(_OTHER, 1, 4)
        )
        header = self._box(
            "header", "header", f"{title}<p>{self._words(_OTHER, 0, 10)}</p>"
        )
        bare_div = f"<div>{self._line(2, 60 if self._style == _BARE else 400)}</div>"
        body = self._some([*self._furniture(), bare_div]) + self._article()
        body += self._some([*self._furniture(), self._comments(), bare_div])
        if self._random.random() < 0.5:
            body = self._random.choice(
                (f"<main>{body}</main>", self._box("main", "content", body))
            )
        footer = self._box(
            "footer", "footer", self._line(3, 22) + self._some([self._links(2)])
        )
        menu = self._box("nav", "menu", self._links(2))
        return (
            self._some([header, menu])
            + self._some([menu])
            + body
            + self._some([menu])
            + self._some([footer])
        )


def generate_example_blocks(num_pages: int = 900) -> list[tuple[float | bool, ...]]:
    """Generate one training row per synthetic page block: its features followed by a boolean main-text label."""
    blocks_by_page = (
        split_blocks(_SyntheticPage(seed).html()) for seed in range(num_pages)
    )
    return [
        (*features, block.text.startswith(_MAIN))
        for blocks in blocks_by_page
        for block, features in zip(blocks, extract_block_features(blocks))
    ]
