"""Splits an HTML page into text blocks and computes numeric features for each block and its neighbours.

The word count and link density features follow Kohlschütter et al. (2010). They cannot distinguish a short paragraph
from an advert on their own, so each block also records semantic hints from its enclosing elements. No DOM tree is
built, and parsing takes linear time even on malformed markup.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "in_furniture",
    "in_header",
    "in_article",
    "in_content",
    "beside_content",
    "is_headline",
    "is_heading",
    "is_paragraph",
    "parent_share",
    "story_share",
)

INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rb ruby s
    samp small source span strike strong sub sup time tt u var wbr""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is raw text or is never rendered.
RAW_TAGS = (
    "iframe noembed noframes noscript script style svg template textarea title".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select video".split()
)
PARAGRAPH_TAGS = frozenset("blockquote p pre".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
# Keywords in a class, id or role attribute that indicate an element's purpose.
BOILERPLATE_HINTS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer gdpr
    login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related
    replies reply respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
HEADER_HINTS = frozenset("head header".split())
ARTICLE_HINTS = frozenset("article entry post story".split())
MAIN_HINTS = frozenset("content main".split())

_MIN_CONTENT_FRACTION = 0.1

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Classes such as has-sidebar or tag-cookies describe an element's surroundings or topic, not its purpose.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_]"
)
_HINT_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_CHARREF_PATTERN = re.compile(r"(?<=&#)0*(\d{1,8})\d*")

# Flags for the context bitmask, which records the types of element enclosing a text run.
LINK, HIDDEN, FURNITURE, FORM, HEADER, MAIN, ARTICLE, HEADLINE, HEADING, PARAGRAPH = (
    1 << bit for bit in range(10)
)
_CONTEXT_BY_TAG = {
    **dict.fromkeys(BOILERPLATE_TAGS, FURNITURE),
    **dict.fromkeys(PARAGRAPH_TAGS, PARAGRAPH),
    **dict.fromkeys(HEADING_TAGS, HEADING),
    **{
        "a": LINK,
        "header": HEADER,
        "main": MAIN,
        "article": ARTICLE,
        "h1": HEADLINE | HEADING,
        "form": FORM,
    },
}
_HINTS = (
    (BOILERPLATE_HINTS, FURNITURE),
    (HEADER_HINTS, HEADER),
    (ARTICLE_HINTS, ARTICLE),
    (MAIN_HINTS, MAIN),
)


class Block(NamedTuple):
    """Text between two block-level tags, with the context flags common to all its runs and its container id."""

    text: str
    words: int
    link_density: float
    context: int
    parent: int


@lru_cache(maxsize=1024)
def _infer_context_from_names(names: str) -> int:
    relevant_names = (
        name for name in names.split() if not _DESCRIPTIVE_CLASS_PATTERN.search(name)
    )
    words = {
        word.lower()
        for name in relevant_names
        for word in _HINT_WORD_PATTERN.findall(name)
    }
    return next((context for hints, context in _HINTS if words & hints), 0)


def _infer_element_context(tag: str, attributes: str) -> int:
    context = _CONTEXT_BY_TAG.get(tag, 0)
    if not attributes or tag in ("html", "body"):
        return context
    for name, *values in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role", "itemprop"):
            hint_context = _infer_context_from_names(value)
            context |= (
                hint_context if tag in CONTAINER_TAGS else hint_context & FURNITURE
            )
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            context |= HIDDEN
    return context


class _BlockParser:
    """Tracks the stack of open elements in a page and collects its text blocks."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [("", 0, 0)]
        self._depths: Counter[str] = Counter()
        self._containers = 0
        self._runs: list[tuple[str, int]] = []

    def text(self, run: str) -> None:
        context = self._open[-1][1]
        if not context & HIDDEN:
            self._runs.append(
                (
                    (
                        html.unescape(_NUMERIC_CHARREF_PATTERN.sub(r"\1", run))
                        if "&" in run
                        else run
                    ),
                    context,
                )
            )

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            return self.text(" ")
        context = 0 if tag in VOID_TAGS else _infer_element_context(tag, attributes)
        if tag not in INLINE_TAGS:
            self.end("p")
        elif context & FURNITURE:
            context |= HIDDEN
        if tag == "a" or (
            tag == self._open[-1][0] and tag in ("li", "dd", "dt", "td", "th", "option")
        ):
            self.end(tag)
        if tag not in VOID_TAGS:
            _, inherited_context, parent_id = self._open[-1]
            if tag == "main":
                # Ancestors of <main> are layout wrappers regardless of their names, so inherit only HIDDEN.
                inherited_context &= HIDDEN
            if tag in CONTAINER_TAGS:
                parent_id = self._containers = self._containers + 1
            self._open.append((tag, inherited_context | context, parent_id))
            self._depths[tag] += 1

    def end(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.flush()
        while self._depths[tag]:
            closed_tag = self._open.pop()[0]
            self._depths[closed_tag] -= 1
            if closed_tag == tag:
                break

    def flush(self) -> None:
        if not self._runs:
            return
        runs, self._runs = self._runs, []
        shared_context, link_chars, total_chars = -1, 0, 0
        for run, context in runs:
            if size := len(run.strip()):
                shared_context = shared_context & context
                total_chars = total_chars + size
                link_chars = link_chars + size * (context & LINK)
        if total_chars:
            words = "".join(run for run, _ in runs).split()
            self.blocks.append(
                Block(
                    " ".join(words),
                    len(words),
                    link_chars / total_chars,
                    shared_context,
                    self._open[-1][2],
                )
            )


def split_blocks(page: str) -> list[Block]:
    """Return a page's visible blocks in order, with character references decoded and whitespace collapsed."""
    parser, offset = _BlockParser(), 0
    while markup := _MARKUP_PATTERN.search(page, offset):
        if markup.start() > offset:
            parser.text(page[offset : markup.start()])
        offset, (closing, tag, attributes) = markup.end(), markup.groups("")
        if (tag := tag.lower()) in _RAW_END_TAG_PATTERNS:
            if not closing and not attributes.endswith("/"):
                offset = _RAW_END_TAG_PATTERNS[tag].search(page, offset).end()
        elif closing:
            parser.end(tag)
        elif tag:
            parser.start(tag, attributes)
    parser.text(page[offset:])
    parser.flush()
    return parser.blocks


def extract_block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Compute the ``FEATURES`` values for each block of a page.

    The content region is the page's articles, falling back to its main section. A region qualifies if the markup
    identifies it and it contains the headline or at least ``_MIN_CONTENT_FRACTION`` of the page's non-link words.
    ``parent_share`` is the fraction of those words in the block's container. ``story_share`` is the fraction in the
    headline's container, negated for blocks outside it. Forms count as boilerplate unless they enclose the content
    and every other non-boilerplate block, in which case they are treated as layout wrappers.
    """
    has_form_wrapper = any(
        block.context & FORM and block.context & (HEADLINE | ARTICLE | MAIN)
        for block in blocks
    ) and all(block.context & (FORM | FURNITURE) for block in blocks)
    boilerplate_mask = FURNITURE if has_form_wrapper else FURNITURE | FORM
    prose_blocks = (
        block for block in blocks if not block.context & (boilerplate_mask | HEADER)
    )
    prose_counts = [
        (block, block.words * (1 - block.link_density)) for block in prose_blocks
    ]
    words_by_parent: Counter[int] = Counter()
    for block, words in prose_counts:
        words_by_parent[block.parent] += words
    total_words = words_by_parent.total() or 1

    def is_content_region(flag: int) -> bool:
        has_headline = any(
            block.context & (flag | HEADLINE | LINK | boilerplate_mask)
            == flag | HEADLINE
            for block in blocks
        )
        return (
            has_headline
            or sum(words for block, words in prose_counts if block.context & flag)
            >= _MIN_CONTENT_FRACTION * total_words
        )

    content_flag = next(filter(is_content_region, (ARTICLE, MAIN)), 0)
    headlines = (block for block, _ in prose_counts if block.context & HEADLINE)
    story_words, story_parent_id = max(
        [
            (0, 0),
            *(
                (words_by_parent[block.parent] - block.words, block.parent)
                for block in headlines
            ),
        ]
    )
    sentinel = Block("", 0, 0.0, 0, 0)
    return [
        (
            block.words,
            block.link_density,
            previous_block.words,
            previous_block.link_density,
            next_block.words,
            next_block.link_density,
            bool(block.context & boilerplate_mask),
            bool(block.context & HEADER),
            block.context & (content_flag & ARTICLE | boilerplate_mask | HEADER)
            == ARTICLE,
            bool(block.context & content_flag),
            bool(content_flag and not block.context & content_flag),
            bool(block.context & HEADLINE),
            bool(block.context & HEADING),
            bool(block.context & PARAGRAPH),
            words_by_parent[block.parent] / total_words,
            story_words / total_words * (1 if block.parent == story_parent_id else -1),
        )
        for previous_block, block, next_block in zip(
            [sentinel, *blocks], blocks, [*blocks[1:], sentinel]
        )
    ]
