"""Test main-text extraction on synthetic pages that the classifier was not trained on."""

from __future__ import annotations

import html
import re
import time

import numpy as np
import pytest

from fleetlake.llm import queries
from fleetlake.llm.decision_tree import classify, fit_tree
from fleetlake.llm.html_blocks import FEATURES, extract_block_features, split_blocks
from fleetlake.llm.html_text import (
    extract_main_text,
    extract_page_blocks,
    train_block_classifier,
)
from tests.support import assert_same_rows, frame, collect_sorted_rows

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string", "text": "int"}
LONG_PARAGRAPH = " ".join(
    ["The council met on Tuesday and agreed to widen the old bridge."] * 4
)
ARTICLE_HTML = f"<h1>Bridge to be widened</h1><p>{LONG_PARAGRAPH}<p>Work starts <a href=/may>in May</a>.<h2>Costs</h2><p>{LONG_PARAGRAPH}</p>"
ARTICLE_TEXT = (
    f"Bridge to be widened {LONG_PARAGRAPH} Work starts in May. Costs {LONG_PARAGRAPH}"
)
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>Local news</a><li><a href=/sport>Sport</a></ul>"

LAYOUTS = {
    "semantic": f"""<header><h1>The Daily</h1>{MENU_HTML}</header><main><article>{ARTICLE_HTML}<aside><p>{LONG_PARAGRAPH}</aside>
        <section id=comments><article><p>{LONG_PARAGRAPH}</p></article></section></article></main><footer>All rights reserved""",
    "classes": f"""<body class="has-sidebar"><div id=cookieBanner><p>{LONG_PARAGRAPH}</div><div class="layout with-sidebar">
        <div class="entry-content">{ARTICLE_HTML}<div class="ad-slot">Buy two and save</div></div>
        <div class="comment-list"><div class=content><p>{LONG_PARAGRAPH}</div></div><div class=sidebar>{MENU_HTML}</div></div>""",
    "bare": f"<div>{MENU_HTML}</div><div>Big sale today</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>Copyright The Daily",
    "bare with long comments": f"<div><p>{LONG_PARAGRAPH}</div><div>{ARTICLE_HTML}</div>{f'<div><a href=/>Kim</a><p>{LONG_PARAGRAPH}</div>' * 3}",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>{MENU_HTML}<td>Copyright The Daily</table>",
    "wrapped in a form": f"<form><nav>{MENU_HTML}</nav><div id=main>{ARTICLE_HTML}</div><footer>Contact us</footer></form>",
    "unnamed comments": f"<article>{ARTICLE_HTML}</article><div><p>{LONG_PARAGRAPH}</p><p>{LONG_PARAGRAPH}</p><p>{LONG_PARAGRAPH}</p></div>",
    "teasers": f"<main>{ARTICLE_HTML}</main><div><article><a href=/next>Next story</a><p>Read on</p></article></div>",
    "furniture around all": f"<div class=sidebar-layout><nav>{MENU_HTML}</nav><main>{ARTICLE_HTML}</main></div>",
}


def test_extracts_article_from_every_layout(spark):
    pages_df = frame(
        spark, PAGE_SCHEMA, [(1, name, page) for name, page in LAYOUTS.items()]
    )
    assert dict(
        collect_sorted_rows(extract_main_text(pages_df).select("url", "text"))
    ) == dict.fromkeys(LAYOUTS, ARTICLE_TEXT)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>un<b>broken</b>\n &amp;&nbsp;&#233;&lt;p&gt;<br>next<P>other",
            ["unbroken & é<p> next", "other"],
        ),
        (
            "<title>no</title><script>'</p>'</script >a<!-- <p> -->b<style>p{}</STYLE>",
            ["ab"],
        ),
        (
            '<p title="a > b">1 < 2</p></div></b><p hidden>no<p style="display: none">no',
            ["1 < 2"],
        ),
        ("<p>kept<span class=ad>no</span></p><script>never closed", ["kept"]),
        ("<span><nav>one</span> two</nav>", ["one two"]),
        (f"&#{'9' * 5000};<a href='cut off", ["�"]),
    ],
    ids=[
        "references",
        "raw text",
        "attributes",
        "inline advert",
        "misnested",
        "damaged",
    ],
)
def test_splits_html_into_text_blocks(page, blocks):
    assert [block.text for block in split_blocks(page)] == blocks


def test_block_features_include_adjacent_blocks():
    _, middle_features, _ = extract_block_features(
        split_blocks("<p><a>ab</a> cd<p>one two three<p><a>link</a>")
    )
    assert dict(zip(FEATURES[:6], middle_features)) == dict(
        zip(FEATURES, (3, 0, 2, 0.5, 1, 1))
    )


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<a b='", '<a b="c>', "<!--", "</i>", "<", "<b>x", "<svg>", "&#0"],
)
def test_parses_malformed_markup_in_linear_time(piece):
    start_time = time.process_time()
    extract_block_features(split_blocks(piece * 50_000))
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows_and_empty_table(spark):
    long_html = f"<article>{f'<p>{LONG_PARAGRAPH} 😀</p>' * 5000}</article>"
    long_text = " ".join([f"{LONG_PARAGRAPH} 😀"] * 5000)
    rows = [
        (1, "a", None),
        (1, "a", None),
        (None, None, ""),
        (2, "b", f"<nav>{MENU_HTML}</nav>"),
        (3, "c", long_html),
    ]
    expected = [
        *((*row[:2], "", 0) for row in rows[:-1]),
        (3, "c", long_text, len(long_text)),
    ]
    assert_same_rows(extract_main_text(frame(spark, PAGE_SCHEMA, rows)), expected)
    assert extract_main_text(frame(spark, PAGE_SCHEMA, [])).isEmpty()


def test_decision_tree_learns_xor():
    features = np.random.default_rng(0).random((2000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    assert (
        classify(fit_tree(features[:1500], labels[:1500]), features[1500:])
        == labels[1500:]
    ).mean() > 0.97


def test_extracts_text_with_custom_classifier(spark):
    pages_df = frame(
        spark,
        PAGE_SCHEMA,
        [(page_id, "url", page) for page_id, page in enumerate(LAYOUTS.values())],
    )
    labelled_df = extract_page_blocks(pages_df).selectExpr(
        "*", "IF(position = 1, NULL, link_density = 1) AS is_main"
    )
    result_df = extract_main_text(
        frame(spark, PAGE_SCHEMA, [(1, "url", MENU_HTML + ARTICLE_HTML)]),
        train_block_classifier(labelled_df),
    )
    assert result_df.first().text == "Home Local news Sport"


def test_extracts_articles_from_sample_pages(spark, export):
    def extract_article_text(page: str) -> str:
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )

    pages = collect_sorted_rows(queries.read_table(spark, export, "pages"))
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(queries.html_extraction(spark, export), expected)
