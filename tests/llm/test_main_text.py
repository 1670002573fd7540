"""Test main text extraction on hand-written HTML pages."""

import math
import re
from html import unescape
from statistics import pvariance

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm import main_text as method
from rollcall.llm.main_text import (
    extract_main_text,
    extract_page_text,
    gaussian_smooth,
    two_means_threshold,
)
from tests.llm.corpus import generate_text, table, to_sorted_tuples

FIRST = generate_text(1, 70)
SECOND = generate_text(2, 90)
OTHER = generate_text(3, 120)
ARTICLE = (
    f"<h1>A &amp; B</h1><p>{FIRST}<p>Short <b>one</b>.</p><p>{SECOND}</p><p>End.</p>"
)
EXPECTED = f"A & B\n\n{FIRST}\n\nShort one.\n\n{SECOND}\n\nEnd."
MENU = "<ul>" + "<li><a href='/x'>Some section</a>" * 6 + "</ul>"

LAYOUTS = {
    "semantic": f"<title>T</title><header><h1>Site</h1></header><nav>{MENU}</nav><article>{ARTICLE}"
    f"</article><aside><p>{OTHER}</aside><footer>{OTHER}</footer>",
    "classes": f"<div id='cookieNotice'>{OTHER}</div><div class='page has-sidebar'><div>{ARTICLE}"
    f"</div><div class='user-comments'><p>{OTHER}</p></div></div>",
    "no hints": f"<body><div>{MENU}</div><div>Buy now</div><div>{ARTICLE}</div><div>{MENU}</div>"
    "<div>(c) <a href='/'>Site</a> all rights reserved</div>",
    "no container": f"{MENU}{ARTICLE}{MENU}<p>(c) Site",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>Buy now</table>",
    "furniture inside": f"<main><article>{ARTICLE}<div class=ad>{OTHER}</div><form>Name <input>"
    f"</form><section id=comments><article><p>{OTHER}</article></section></article></main>",
    "unseen": f"<script>a='</p>{OTHER}'</script><style>p{{}}</style><!-- <p>{OTHER} --><ARTICLE>"
    f"{ARTICLE}<p hidden>{OTHER}</p><noscript><p>{OTHER}</p></noscript>",
    "page in a form": f"<form>{MENU}<div>{ARTICLE}</div><footer>{OTHER}</footer></form>",
    "layout class": f"<div class='sidebar-layout'><main>{ARTICLE}</main><div>{OTHER}</div></div>",
    "named wrapper": f"{MENU}<div class='content-sidebar-wrap'><div>{ARTICLE}</div>"
    f"<div class=sidebar><p>{OTHER}</div></div>",
    "named article": f"{MENU}<article class='post comments-open'>{ARTICLE}</article>"
    f"<div id=comments><p>{OTHER}</div>",
    "nested wrappers": f"<div class=nav-open>{MENU}<div class='widget Blog'>{ARTICLE}</div></div>",
    "long titled comments": f"<article>{ARTICLE}</article><div id=comments><h1>Replies</h1>"
    + f"<p>{OTHER}" * 9,
    "titled masthead": f"<div class=masthead><h1>Site</h1><p>{OTHER}</div><div>{ARTICLE}</div>",
    "teaser": f"<div>{ARTICLE}</div><article><p>Read our other story</p></article>",
    "dense teaser first": f"<article><p>{OTHER[:400]}</article>{ARTICLE}",
    "links in main": f"<main>{MENU}{ARTICLE}<p><a href='/shop'>Buy now</a></p></main>",
    "scraps in main": f"<main><div>Buy now</div><div>{ARTICLE}</div><div>(c) Site</div></main>",
    "links in the article": f"<article>{MENU}{ARTICLE}<p><a href='/shop'>Buy now</a></article>",
    "inline advert": f"<article>{ARTICLE}<ins class='ad'>{OTHER}</ins></article>",
    "related posts": f"<article>{ARTICLE}<section id=related-posts><p>{OTHER}</section></article>",
    "doubtful neighbour": f"<div>{ARTICLE}</div><div id='comments-by-fans'><p>{OTHER}</div>",
    "comments as articles": f"<div>{ARTICLE}</div><div id=comments>"
    + f"<article><p>{OTHER}</article>" * 9,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]) == EXPECTED


@pytest.mark.parametrize("tag", ["article", "main", "div"])
@pytest.mark.parametrize("attribute", ["id", "class"])
def test_keeps_sections_with_partial_boilerplate_name_match(tag, attribute):
    sections = {"social-policy": OTHER, "intro": FIRST, "related-work": "None."}
    parts = (
        f"<section {attribute}={name}><h2>{name}</h2><p>{sections[name]}"
        for name in sections
    )
    page = f"<div class=content-sidebar-wrap><{tag}>{'</section>'.join(parts)}</{tag}>"
    texts = extract_page_text(f"{MENU}{page}<aside>{FIRST}</aside></div>").split("\n\n")
    assert texts == [text for section in sections.items() for text in section]


@pytest.mark.parametrize("layout", ["scraps in main", "no hints"])
def test_unlabelled_boilerplate_remains_without_clustering(layout, monkeypatch):
    monkeypatch.setattr(method, "two_means_threshold", lambda _: 0)
    assert "Buy now" in extract_page_text(LAYOUTS[layout])


def test_keeps_both_articles_with_equal_text_density():
    html = "".join(
        f"<article><h2>{title}</h2><p>{FIRST}</article><p><a>More</a></p>"
        for title in "AB"
    )
    assert extract_page_text(html) == f"A\n\n{FIRST}\n\nB\n\n{FIRST}"


def test_extracts_article_blocks_from_sample_pages(data_dir):
    for html in pq.read_table(f"{data_dir}/pages.parquet")["html"].to_pylist():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        stripped_blocks = (
            re.sub("</?b>", "", block).replace("<br>", " ") for block in blocks
        )
        texts = (" ".join(unescape(block).split()) for block in stripped_blocks)
        assert extract_page_text(html) == "\n\n".join(filter(None, texts))


@given(st.lists(st.integers(0, 500), min_size=1, max_size=20))
def test_smoothing_and_threshold_match_brute_force(ratios):
    kernel = {offset: math.exp(-(offset**2) / 2) for offset in range(-3, 4)}
    indices = range(len(ratios))
    expected = [sum(kernel.get(i - j, 0) * ratios[j] for j in indices) for i in indices]
    assert gaussian_smooth(np.array(ratios), 1) * sum(kernel.values()) == pytest.approx(
        expected
    )

    def compute_inertia(threshold):
        clusters = [
            [x for x in [0, *ratios] if (x >= threshold) == is_upper]
            for is_upper in (False, True)
        ]
        return sum(len(cluster) * pvariance(cluster) for cluster in clusters if cluster)

    assert compute_inertia(two_means_threshold(np.array(ratios))) == pytest.approx(
        min(map(compute_inertia, ratios))
    )


@pytest.mark.parametrize(
    "html, expected",
    [
        ("just  text", "just text"),
        ("<article><p>a<br>b\n\t c&nbsp;&#x17E;<i>d</i> &lt;p&gt;", "a b c žd <p>"),
        (
            "<article><header><h1>T</h1><p>By me</p></header><p>x</p></article>",
            "T\n\nx",
        ),
        (
            "<article><p>x</p><p><a href=y>link</a></p><ul><li>1<li>2</ul>",
            "x\n\nlink\n\n1\n\n2",
        ),
        (f"<nav>{MENU}</nav><footer>(c)</footer>", ""),
        (MENU, ""),
    ],
)
def test_small_pages(html, expected):
    assert extract_page_text(html) == expected


def test_smoothing_and_clustering():
    smoothed = gaussian_smooth(np.array([0, 0, 0, 1.0, 0, 0, 0]), sigma=1)
    assert smoothed.sum() == pytest.approx(1) and smoothed[2] / smoothed[
        3
    ] == pytest.approx(np.exp(-0.5))
    assert two_means_threshold(np.array([1, 30, 2, 24, 0.5, 27])) == 24


# Synthetic fragments of malformed HTML.
HTML_FRAGMENTS = "< > </ <p> </p> <div> </div> <![ <![x <!-- <a <svg> <script> & &# x \x00 ' = <li>".split()


@settings(deadline=None)
@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, " ", "9" * 5000]), max_size=30))
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(extract_page_text("".join(fragments)), str)


def test_edge_case_rows(spark):
    long_html = "<article>" + "<div><p>word</span>" * 20_000
    htmls = [None, "", LAYOUTS["semantic"], LAYOUTS["semantic"], long_html]
    texts = ["", "", EXPECTED, EXPECTED, "\n\n".join(["word"] * 20_000)]
    schema = "page_id long, html string, text int, n_chars string"
    pages_df = table(spark, [(None, html, 1, "old") for html in htmls], schema)
    assert to_sorted_tuples(extract_main_text(pages_df)) == to_sorted_tuples(
        (None, text, len(text)) for text in texts
    )
    assert extract_main_text(table(spark, [], schema)).collect() == []
