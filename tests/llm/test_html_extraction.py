"""Tests for HTML main text extraction. All pages and URLs are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlab.llm.html_blocks import Page
from meterlab.llm.html_extraction import extract_main_text, find_template_paths
from tests.builders import make_df
from tests.llm.corpora import (
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_colliding_columns,
)

FIRST = generate_text(1, 30)
SECOND = generate_text(2, 25)
NOISE = generate_text(3, 20)
ARTICLE_HTML = f"<p>{FIRST}</p><p>{SECOND}</p>"
COMMENT_HTML = f"<div><p>{NOISE}</div>"
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{n}">section number {n}</a></li>' for n in range(30)
)
TAGS = ("p", "h1", "li", "td", "tr", "b", "nav", "article", "div class=x", "a href=y")
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for slash in ("", "/") for tag in TAGS),
    "text",
    " ",
    "<",
    "&",
]

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article><header>
        <h1>Title</h1>by someone</header>{ARTICLE_HTML}<footer>{NOISE}</footer></article>
        <section id="comments"><article>{NOISE * 9}</article></section></main><aside>{NOISE}""",
    "named": f"""<div class="page has-sidebar"><div id=cookieNotice>{NOISE}</div>
        <div class='post tag-social'><h1>Title</h1><div class="entry-content"><p>{FIRST}</p>
        <div class="ad-slot">{NOISE}</div><p>{SECOND}<form>{NOISE}<input></form></div></div>
        <div class="sidebar">{NOISE * 9}</div></div>""",
    "unnamed": f"""<div><ul>{NAV_LINKS_HTML}</ul></div><div><div><h1>Title</h1>{ARTICLE_HTML}<ul>{NAV_LINKS_HTML}</ul></div>
        <div><div><p>{NOISE}</div><div><p>{NOISE}</div></div></div><div>{NOISE}</div>""",
    "table": f"""<TABLE><TR><TD>{NAV_LINKS_HTML}<TD><H1>Title</H1><FONT>{FIRST}<BR><BR>{SECOND}
        <TR><TD>{NOISE}</TABLE>""",
    "sections": f"""<article><h1>Title</h1><section><div><p>{FIRST}</div></section>
        <div hidden>{NOISE}</div><section><p>{SECOND}</section></article><div>{NOISE}</div>""",
    "interrupted": f"""<div><h1>Title</h1><div class="story-part"><p>{FIRST}</div><div>x</div>
        <div class="story-part"><p>{SECOND}</div></div>""",
    "div paragraphs": f"""<div>{NOISE}</div><div class="content"><h1>Title</h1><div>{FIRST}</div>
        <div>{SECOND}</div></div>""",
    "wrapped": f"""<form><div class="layout sidebar-left"><div class="sidebar"><h1>Site</h1></div>
        <div class="post"><h1>Title</h1>{ARTICLE_HTML}</div></div></form>""",
    "unnamed thread": f"""<main><article><h1>Title</h1>{ARTICLE_HTML}</article>
        <div>{COMMENT_HTML * 6}</div></main>""",
    "broken": f"""<title>a <b> c</title><script>w("</p><p>{NOISE}")</script></div></p>
        <article data-x="a > b"><h1>Title</h1><!-- <p>{NOISE} --><svg/>
        <p><b>{FIRST}<p>{SECOND}<a""",
}


def best_text(html):
    page = Page(html)
    best_container = max(
        page.containers, key=lambda container: container.score, default=None
    )
    return page.text_of(best_container) if best_container else ""


def make_pages_df(spark, rows):
    return with_colliding_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_article_container_has_highest_score(layout):
    assert best_text(LAYOUTS[layout]) == f"Title\n{FIRST}\n{SECOND}"


def test_handles_entities_whitespace_and_inline_markup():
    html = """<article><h2 id="social-policy"> A &amp;amp;\n\tB&nbsp;&#x1F642; </h2><p>&nbsp;</p>
        <p>un<i>broken</i> <a href=x>link</a> 1 < 2 &lt;p&gt;</p><ul><li>one<li>two</ul><p>!"""
    assert best_text(html) == "A &amp; B 🙂\nunbroken link 1 < 2 <p>\none\ntwo\n!"


@pytest.mark.parametrize(
    "unit", ["<div>x", "<b>", "</p>", "<a href='", "<!--", "<", "&#9", "9"]
)
def test_parses_repetitive_markup_in_linear_time(unit):
    assert best_text(f"<article><p>kept</p>&#{unit * 50_000}").startswith("kept")


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_produces_trimmed_blocks(fragments):
    text = best_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_host_template_overrides_highest_scoring_container(
    spark, configure, max_broadcast_rows
):
    configure("spark.meterlab.maxBroadcastRows", max_broadcast_rows)
    configure("spark.meterlab.rowsPerSalt", 5)
    articles = [generate_text(n, 80 if n < 4 else 3) for n in range(20)]
    html_pages = [
        f'<div class="a item-{n}"><p>{article}</div><div class="b"><p>{NOISE}</div>'
        for n, article in enumerate(articles)
    ]
    urls = [
        "https://www.One.example/a",
        "http://user@one.example:80?b",
        "one.example#c",
    ]
    rows = [(n, urls[n % 3], page) for n, page in enumerate(html_pages)]
    rows += [
        (20, urls[0], f"<main>{FIRST}"),
        (21, "https://two.example/", html_pages[-1]),
    ]
    pages_df = make_pages_df(spark, rows)

    assert collect_sorted_rows(find_template_paths(pages_df)) == [
        ("one.example", "body > div.a.item-*", 4, 1)
    ]
    expected = [(n, article, True) for n, article in enumerate(articles)]
    expected += [(20, FIRST, False), (21, NOISE, False)]
    assert (
        collect_sorted_rows(
            extract_main_text(pages_df), "page_id", "text", "by_consensus"
        )
        == expected
    )


def test_handles_edge_case_pages(spark):
    paragraphs = [generate_text(n, 50) for n in range(4000)]
    cases = [
        (1, None, None, ""),
        (2, "", "", ""),
        (3, "https://one.example/", f"<nav>{NAV_LINKS_HTML}</nav><footer>{NOISE}", ""),
        (4, "no address", "﻿plain  text", "plain text"),
        (5, None, "<p>".join(paragraphs), "\n".join(paragraphs)),
        *[(None, "https://one.example/", "<p>twice", "twice")] * 2,
        (6, None, "<main>tie</main><main>TIE</main>", "tie"),
    ]
    result_df = extract_main_text(make_pages_df(spark, [case[:3] for case in cases]))
    expected = sort_rows((page_id, url, text) for page_id, url, _, text in cases)
    assert collect_sorted_rows(result_df, "page_id", "url", "text") == expected


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_pages_df(spark, [])).count() == 0
