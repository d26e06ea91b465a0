"""Tests for HTML block parsing, BiLSTM gradients, and text extraction on unseen layouts.

All pages are synthetic, and several are deliberately malformed.
"""

import html
import re

import numpy as np
import pytest

from simrec.llm import bilstm, queries
from simrec.llm.html_blocks import extract_text_blocks
from simrec.llm.html_extraction import BlockLabeller
from simrec.llm.html_features import featurize_blocks
from simrec.llm.text_arrays import Ragged
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df

PAGES_SCHEMA = "page_id BIGINT, html STRING"
EXPECTED_BLOCKS = {
    None: [],
    "<p> \n </p><!-- <p>hidden</p> -->": [],
    "<P>a <b>bo</b>ld<br>line<p>next": ["a bold line", "next"],
    "one<br> <BR/>two": ["one", "two"],
    "&lt;p&gt; &amp;amp; &#233;&#xE9;&nbsp;1 < 2": ["<p> &amp; éé 1 < 2"],
    '<script>x = "</p>"</SCRIPT >one<style>p {}</style><hr>two': ["one", "two"],
    '<div title="a > b">in<ul><li>1<li>2</ul>out</span></div></div>': [
        "in",
        "1",
        "2",
        "out",
    ],
    "<title>t</title><p>cut off <a hre": ["cut off"],
    "<svg/>kept<script>never closed": ["kept"],
    "a<i hidden>b<i>c</i>d</i> e<video>Cannot play</video><img hidden> f": ["a e f"],
    "<p>a<b style='display: none'>unclosed<p><b title='a hidden gem'>b</b>": ["a", "b"],
}
FIRST_PARAGRAPH = "The council met on Tuesday, and after a long debate agreed to fund the library again."
SECOND_PARAGRAPH = "Work on the roof starts in spring & should be finished before the school year begins."
ARTICLE_HTML = (
    f"<h1>Library saved</h1><p>{FIRST_PARAGRAPH}</p><h2>Next steps</h2><p>{html.escape(SECOND_PARAGRAPH)}</p>"
    "<ul><li>New roof<li>Longer hours</ul><p>That is all.</p>"
)
EXPECTED_TEXT = "\n\n".join(
    [
        "Library saved",
        FIRST_PARAGRAPH,
        "Next steps",
        SECOND_PARAGRAPH,
        "New roof",
        "Longer hours",
        "That is all.",
    ]
)
NAV_LINKS_HTML = "<ul><li><a href=/a>Front page</a><li><a href=/b>Sport</a><li><a href=/c>Weather</a></ul>"
COMMENT_HTML = "<p>I have used this library for thirty years and am very glad that it stays open.</p>"
LAYOUTS = {
    "semantic": f"<header><h1>Daily</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}"
    f"<aside>Buy shoes</aside><section id=comments><article>{COMMENT_HTML}</article></section></article>"
    "<form><label>Your name</label></form></main><footer>&copy; Daily</footer>",
    "class names": f"<body class=has-sidebar><div class=cookieBanner>{COMMENT_HTML}</div>"
    f"<div class='with-sidebar'><div class=story-body>{ARTICLE_HTML}</div>"
    f"<div id=sidebar>{COMMENT_HTML}</div>",
    "one large form": f"<form><div class=menu>{NAV_LINKS_HTML}</div><div id=content>{ARTICLE_HTML}</div></form>",
    "unmarked": f"<div class=x>{NAV_LINKS_HTML}</div><div class=y>{ARTICLE_HTML}</div><div>&copy; Daily</div>",
    "cells": f"<table><tr><td>Daily<tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>Buy shoes<tr><td>&copy; Daily",
    "loose main": f"<nav>{NAV_LINKS_HTML}</nav><main><div>{ARTICLE_HTML}</div><div><div>Ann{COMMENT_HTML}</div></div>",
    "bare": ARTICLE_HTML,
    "topic classes": f"<article class='tag-social category-ads'>{ARTICLE_HTML}</article>"
    f"<div id=comments>{COMMENT_HTML * 9}</div>",
    "wrapper": f"<div class=has-sidebar><div class=post>{ARTICLE_HTML.replace('h1>', 'h2>')}</div>"
    f"<div class=sidebar>{NAV_LINKS_HTML}{COMMENT_HTML}</div></div>",
    "glued names": f"<div class=topnav>{NAV_LINKS_HTML}</div><div class=maincontent>{ARTICLE_HTML}"
    f"<div class=adbox>{COMMENT_HTML}</div><div class=commentlist>{COMMENT_HTML}</div></div>",
    "heading anchors": f"<article>{ARTICLE_HTML.replace('<h2>', '<h2 id=social-plans>')}</article>",
    "teasers": f"<main><article>{ARTICLE_HTML}</article>"
    f"<article><h3><a href=/d>Pool closed</a></h3>{COMMENT_HTML}</article></main>",
    "rules": f"{NAV_LINKS_HTML}<hr>{ARTICLE_HTML}<hr><p>&copy; Daily, printed in the old town since 1901.</p>",
}


@pytest.fixture(scope="module")
def labeller(spark, small_data):
    return BlockLabeller.fit(queries.read(spark, small_data, "pages"))


@pytest.mark.parametrize("page", EXPECTED_BLOCKS)
def test_blocks_contain_visible_text(page):
    assert [block.text for block in extract_text_blocks(page)] == EXPECTED_BLOCKS[page]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    sequences = Ragged.of_lengths(rng.normal(size=(9, 4)), np.array([3, 0, 5, 1]))
    labels = rng.integers(2, size=9)
    weights = {name: w.astype("f8") for name, w in bilstm.init_weights(4, rng).items()}

    def compute_loss(name: str, delta: np.ndarray) -> float:
        probabilities = bilstm.predict(
            weights | {name: weights[name] + delta}, sequences
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in bilstm.compute_gradients(weights, sequences, labels).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        central_difference = (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2
        assert central_difference == pytest.approx(
            (gradient * delta).sum(), rel=1e-4, abs=1e-14
        )


def test_bilstm_learns_labels_requiring_bidirectional_context():
    rng = np.random.default_rng(2)
    flags = rng.random((600, 12)) < 0.15
    labels = (
        (flags.cumsum(axis=1) > 0) & (flags[:, ::-1].cumsum(axis=1)[:, ::-1] > 0)
    ).ravel()
    sequences = Ragged.of_lengths(flags.reshape(-1, 1).astype("f4"), np.full(600, 12))
    weights = bilstm.train(sequences, labels, steps=150)
    assert np.mean((bilstm.predict(weights, sequences) > 0.5) == labels) > 0.98


def test_handles_empty_duplicate_deeply_nested_and_long_pages(spark, labeller):
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article>{f'<p>{FIRST_PARAGRAPH}' * 15_000}</article><footer>End</footer>"
    expected = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS_HTML}</nav>": "",
        f"<article>{'<div>' * 5_000}{ARTICLE_HTML}": EXPECTED_TEXT,
        long_page: "\n\n".join([FIRST_PARAGRAPH] * 15_000),
    }
    pages_df = with_conflicting_columns(
        make_df(spark, [(None, page) for page in [*expected, ""]], PAGES_SCHEMA), "text"
    )
    rows = labeller.extract(pages_df).collect()
    assert len(rows) == 6 and all(row.text == expected[row.html] for row in rows)


def test_markup_labels_do_not_leak_into_features(spark, monkeypatch):
    train_args = []
    monkeypatch.setattr("simrec.llm.html_extraction.MADE_UP_PAGES", 0)
    monkeypatch.setattr(bilstm, "train", lambda *args: train_args.extend(args))
    BlockLabeller.fit(make_df(spark, [(1, LAYOUTS["semantic"])], PAGES_SCHEMA))
    features, labels, _ = train_args
    blocks = extract_text_blocks(LAYOUTS["semantic"])
    assert labels.tolist() == [block.marked_main for block in blocks] and set(
        labels
    ) == {True, False}
    for block in blocks:
        block.marked_main = None
    assert (features.values == featurize_blocks([blocks]).values).all()


def test_labeller_fitted_on_empty_input_still_extracts_text(spark):
    labeller = BlockLabeller.fit(make_df(spark, [], PAGES_SCHEMA))
    assert labeller.extract(make_df(spark, [], PAGES_SCHEMA)).isEmpty()
    assert labeller.main_texts([LAYOUTS["semantic"]]) == [EXPECTED_TEXT]


def test_query_returns_article_text_for_every_page(spark, medium_data):
    def get_article_text(page: str) -> str:
        inner_html = page.split("<article>")[1].split("</article>")[0]
        parts = re.split("<p>|</h1>", inner_html)
        blocks = (html.unescape(re.sub("<[^>]*>", "", part)) for part in parts)
        return "\n\n".join(" ".join(block.split()) for block in blocks if block.strip())

    pages = sorted(queries.read(spark, medium_data, "pages").collect())
    expected = [
        (*row[:2], get_article_text(row.html), len(get_article_text(row.html)))
        for row in pages
    ]
    assert sorted(queries.main_texts(spark, medium_data).collect()) == expected
