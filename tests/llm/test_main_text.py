"""Tests for main text extraction on synthetic pages with known article text."""

import html
import math
import random
import re

import pytest

from quaymart.llm.pages.density import extract_main_text, compute_densities
from quaymart.llm.pages.dom import parse_html
from quaymart.llm.pages.extraction import with_main_text
from quaymart.llm.queries import page_texts, read_table
from tests.comparing import collect_sorted_rows
from tests.llm.texts import generate_text, table

PARAGRAPHS = generate_text(random.Random(9), 6).split("\n")
COMMENTS_HTML = "".join(
    f"<div><p>{line}</p></div>"
    for line in generate_text(random.Random(10), 20).split("\n")
)
LINKS_HTML = "".join(
    f'<li><a href="/{number}">Section number {number}</a>' for number in range(8)
)


def to_html_paragraphs(paragraphs):
    return "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)


ARTICLE_HTML = to_html_paragraphs(PARAGRAPHS)

LAYOUTS = {
    "no hints": f"<div><ul>{LINKS_HTML}</ul></div><div><div>{ARTICLE_HTML}</div><div>Buy now!</div></div><div>© Us</div>",
    "table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{'<br><br>'.join(PARAGRAPHS)}<tr><td>Imprint</table>",
    "long comments": f"<nav>{LINKS_HTML}</nav><div>{ARTICLE_HTML}</div><div id=readerComments>{COMMENTS_HTML}</div>",
    "split": (
        f"<ul>{LINKS_HTML}</ul><div class=part>{to_html_paragraphs(PARAGRAPHS[:5])}</div><div><a href=x>Win a prize</a></div>"
        f"<div class=part>{to_html_paragraphs(PARAGRAPHS[5:])}</div>"
    ),
    "furniture inside": (
        f"<article>{to_html_paragraphs(PARAGRAPHS[:2])}<aside>Aside</aside><div class='ad-slot'>Advert</div><ul>{LINKS_HTML}</ul>"
        f"<section>{to_html_paragraphs(PARAGRAPHS[2:])}</section><form>Name<input></form><p hidden>Unseen</article>"
    ),
    "two articles": (
        f"<ul>{LINKS_HTML}</ul><article>{to_html_paragraphs(PARAGRAPHS[:4])}</article><div class=ad>Advert</div>"
        f"<article>{to_html_paragraphs(PARAGRAPHS[4:])}</article><div id=comments>{COMMENTS_HTML}</div>"
    ),
    "nested articles": (
        f"<ul>{LINKS_HTML}</ul><article><article>{to_html_paragraphs(PARAGRAPHS[:5])}</article>"
        f"<article>{to_html_paragraphs(PARAGRAPHS[5:])}</article></article>"
    ),
    "wrapped in a form": f"<form><ul>{LINKS_HTML}</ul><div class=sidebar-layout><main>{ARTICLE_HTML}</main></div></form>",
    "unclosed": f"<ul>{LINKS_HTML}</ul></span><div class='post has-comments'><p><b>{'<p><i>'.join(PARAGRAPHS)}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<html><head><title>Title</title><script>x = '</p><p>code'</script></head><body>{LAYOUTS[layout]}"
    assert extract_main_text(parse_html(page)).split("\n") == PARAGRAPHS


@pytest.mark.parametrize(
    "page, text",
    [
        ("plain &lt;text&gt;", "plain <text>"),
        (
            "<p>caf&eacute;&#33; un<b>bro</b>ken\n\t <a href=x>link</a> &amp;amp;<!-- x -->",
            "café! unbroken link &amp;",
        ),
        (
            "<header>Site</header><article><header><h1>T</h1></header><p>x</article><div class=ad>Long advert",
            "T\nx",
        ),
        (
            "<nav><a href=x>Home</a></nav><article> </article><footer>All rights reserved</footer>",
            "",
        ),
        (
            f"<ul>{LINKS_HTML}</ul><div><h1>Title</h1> <div>{ARTICLE_HTML}</div></div>",
            "\n".join(["Title", *PARAGRAPHS]),
        ),
        ("<![if odd]><p>a < b<![endif]><p>cut off<a href='", "a < b\ncut off"),
        ("<div>" * 20_000 + "deep down", "deep down"),
    ],
    ids=[
        "no markup",
        "inline",
        "tiny article",
        "no article",
        "title outside",
        "broken",
        "deep",
    ],
)
def test_extracts_text_from_edge_case_pages(page, text):
    assert extract_main_text(parse_html(page)) == text


@pytest.mark.parametrize("story", ["<article>{}</article>", "<div class=body>{}</div>"])
@pytest.mark.parametrize("lead", ["<div class=lead><p>{}</p></div>", "{}"])
@pytest.mark.parametrize(
    "title", ["<h1>Title</h1>", "<div class=title><h1>Title</h1></div>"]
)
def test_keeps_title_and_short_lead_outside_article_body(title, lead, story):
    summary = "A short lead tells the reader in one sentence what the long story below it is about."
    page = f"<nav>{LINKS_HTML}</nav><div>{title}{lead.format(summary)}{story.format(ARTICLE_HTML)}<div>Buy now!</div></div>"
    assert extract_main_text(parse_html(page)).split("\n") == [
        "Title",
        summary,
        *PARAGRAPHS,
    ]


def test_densities_match_hand_computed_values():
    body, div, paragraph, link = nodes = parse_html(
        f"<div><p>{'x' * 90}</p><a>{'y' * 10}</a></div>"
    )
    compute_densities(nodes)
    assert paragraph.density == pytest.approx(
        90 * math.log(90, math.log(1 + 9 + math.e))
    )
    assert div.density == pytest.approx(
        50 * math.log(10 * 2, math.log(100 / 90 * 10 + 10 + math.e))
    )
    assert (link.density, div.density_sum, body.density_sum) == (
        0,
        paragraph.density,
        div.density,
    )


def test_sample_output_matches_article_text(spark, sample):
    def get_article_text(page):
        blocks = re.split(
            "<[^>]+>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = collect_sorted_rows(read_table(spark, sample, "pages"))
    assert collect_sorted_rows(page_texts(spark, sample)) == [
        (*row[:2], get_article_text(row[2]), len(get_article_text(row[2])))
        for row in pages
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    schema = "html string, text int"
    long_html = f"<div>{ARTICLE_HTML * 2000}</div>"
    pages_df = table(
        spark, [(None, 1), ("", 2), ("<p>x", 3), ("<p>x", 3), (long_html, None)], schema
    )
    assert collect_sorted_rows(with_main_text(pages_df), "text") == sorted(
        zip(["", "", "x", "x", "\n".join(PARAGRAPHS * 2000)])
    )
    assert with_main_text(table(spark, [], schema)).isEmpty()
