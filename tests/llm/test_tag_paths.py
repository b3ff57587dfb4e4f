"""Tests for HTML main text extraction. All pages, ads and reader comments are synthetic."""

import pytest
from pyspark.sql.functions import lit

from gridgauge.llm.tag_paths import extract_main_text
from tests.llm.corpus import generate_text

FIRST = generate_text(1, 80)
SECOND = generate_text(2, 60)
REMARK = generate_text(3, 30)
BODY = f"<p>{FIRST}</p><h2>Part</h2><ul><li>one<li>two</ul><p>{SECOND}<p>End."
EXPECTED_TEXT = f"Title {FIRST} Part one two {SECOND} End."
LINKS = "<ul>" + "<li><a href='/x'>Another page</a></li>" * 30 + "</ul>"

CASES = {
    "semantic tags": (
        "<!DOCTYPE html><head><title>Site</title><style>p{}</style></head>"
        "<body class='has-sidebar'>"
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><div id='cookie-notice'>{REMARK}</div>"
        f"<main><article><header><h1>Title</h1></header><div class=ad>{REMARK}</div>{BODY}"
        f"<form><label>Name</label></form></article><section class='comments'>"
        f"<article><p>{generate_text(4, 900)}</p></article></section></main>"
        f"<aside><p>{REMARK}</p></aside><footer>{REMARK}</footer>",
        EXPECTED_TEXT,
    ),
    "meaningless class names": (
        f"<div class='q'>{LINKS}</div><div class='w'><h1>Title</h1><div class='e'>{BODY}</div>"
        f"<div class='r'>Buy now</div></div><div class='t'><h3>More</h3>{LINKS}</div>"
        f"<div class='y'><div class='u'><p>{REMARK}</p></div></div><div class='i'>(c) Site.</div>",
        EXPECTED_TEXT,
    ),
    "unmarked comments that outweigh the article": (
        f"<div class=c1><h1>Title</h1>{BODY}</div><div class=c2>{f'<p>{FIRST}</p>' * 4}</div>",
        EXPECTED_TEXT,
    ),
    "a menu in the same kind of box as the text": (
        f"<div><a href=1>Home</a> <a href=2>News</a></div><div>{FIRST}</div><div>End.</div>",
        f"{FIRST} End.",
    ),
    "a form around the page": (
        f"<form><p>Log in</p><article><h1>Title</h1>{BODY}</article></form>",
        EXPECTED_TEXT,
    ),
    "a menu that is never closed": (
        f"<nav>{LINKS}<article><h1>Title</h1>{BODY}",
        EXPECTED_TEXT,
    ),
    "an article shorter than its advert": (
        f"<div class='ad'>{REMARK}</div><article><h1>Hi</h1><p><b>Of.<br><p>A</article>",
        "Hi Of. A",
    ),
    "references and white space": (
        "<p> a&amp;b &lt;p&gt;\n\t&#x1F600;&eacute; </p>",
        "a&b <p> 😀é",
    ),
    "inline markup": (
        "<P>un<B>broken</B> <a title='a>b' href=x>link</a><br/>1 < 2",
        "unbroken link 1 < 2",
    ),
    "unread parts": (
        "<p>a<script>var t='</p><p>x'</script><!-- <p>y --><span hidden>z</span>b</p>",
        "ab",
    ),
    "stray and crossed tags": (
        "</div><b><p>one</b> two</p></span><p>three",
        "one two three",
    ),
    "a tie": (
        "<div class=a><p>same</p></div><div class=b><p>size</p></div>",
        "same size",
    ),
    "no markup": ("just text", "just text"),
    "only furniture": (f"<nav>{LINKS}</nav><footer>{REMARK}</footer>", ""),
    "a cut-off tag": ("<p>kept</p><a href='", "kept"),
    "deep nesting": ("<div>" * 5000 + "deep", "deep"),
    "many blocks": (
        "<article>" + "<p>word, word.</p>" * 20_000,
        " ".join(["word, word."] * 20_000),
    ),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(name, html) for name, (html, _) in CASES.items()]
    pages_df = spark.createDataFrame(
        [*rows, (None, "twice"), (None, "twice")], "url string, html string"
    )
    return pages_df.withColumns({"text": lit("extra"), "score": lit("extra")})


@pytest.fixture(scope="module")
def extracted(pages):
    return extract_main_text(pages).collect()


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(extracted, name):
    assert [row.text for row in extracted if row.url == name] == [CASES[name][1]]


def test_handles_duplicate_rows_extra_columns_and_empty_input(pages, extracted):
    assert [tuple(row) for row in extracted if row.url is None] == [
        (None, "extra", "twice")
    ] * 2
    assert extract_main_text(pages.limit(0)).collect() == []
