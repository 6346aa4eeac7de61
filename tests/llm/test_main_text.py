"""Tests for main text extraction on synthetic pages: common layouts, malformed HTML and an exact round trip."""

from __future__ import annotations

import html

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellmart.llm.main_text import extract_main_text, main_text
from tests.llm.made_up import table, with_conflicting_columns
from tests.support.compare import collect_sorted_values

FIRST_PARAGRAPH = "The river rose overnight, flooding the lower town, and by morning the bridge was closed to all traffic."
SECOND_PARAGRAPH = "Engineers said that the piers were sound, though the road, which is older, would need weeks of repair."
BOILERPLATE_TEXT = (
    "Unwanted words, with commas, go on, and on, for longer than the article does, as such words often do. "
    * 3
)
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>No.</p><p>{SECOND_PARAGRAPH}</p>"
)
LINKS_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{n}">Another story, worth reading, number {n}</a>'
        for n in range(8)
    )
    + "</ul>"
)
COMMENTS_HTML = f"<article><p>{BOILERPLATE_TEXT}</p></article>" * 5

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article></main>"
    f"<aside><p>{BOILERPLATE_TEXT}</p></aside><footer><p>{BOILERPLATE_TEXT}</p></footer>",
    "named_divs": f'<div id="cookieNotice"><p>{BOILERPLATE_TEXT}</div><div class="post-body">{ARTICLE_HTML}</div>'
    f'<div class="side-bar"><p>{BOILERPLATE_TEXT}</div><section id="comments">{COMMENTS_HTML}</section>',
    "unnamed_divs": f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>All ours</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>All ours</table>",
    "split_by_an_advert": f'<h1>Flood</h1><div class="x"><p>{FIRST_PARAGRAPH}</p></div><div class="ad"><p>{BOILERPLATE_TEXT}</p></div>'
    f'<div class="x"><p>No.</p></div><div class="y"><p>{SECOND_PARAGRAPH}</p></div><div>{LINKS_HTML}</div>',
    "furniture_inside": f"<article><header><h1>Flood</h1><p>By someone</header><p>{FIRST_PARAGRAPH}<script>a='<p>'</script></p>"
    f'<div class="share">Share</div>{LINKS_HTML}<p>No.<form><p>{BOILERPLATE_TEXT}</p><input></form><p hidden>x</p>'
    f"<p>{SECOND_PARAGRAPH}</article>",
    "wrapped_in_a_form": f'<form><div class="layout sidebar-left"><div id="content">{ARTICLE_HTML}</div>'
    '<div class="sidebar"><p>About us, and more</p></div></div></form>',
    "misleading_wrappers": f'<form><div class="ad-supported"><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div></div></form>',
    "headline_outside": f'<h1>Flood</h1><div><div class="story"><p>{FIRST_PARAGRAPH}<p>No.<p>{SECOND_PARAGRAPH}</div></div>'
    "<div>All ours</div>",
    "sections": f"<article><h1>Flood</h1><section><div><p>{FIRST_PARAGRAPH}</div></section><section><p>No.<p>{SECOND_PARAGRAPH}",
    "line_breaks": f"<div>{LINKS_HTML}</div><div>Flood<br><br>{FIRST_PARAGRAPH}<br> <br/>No.<p>{SECOND_PARAGRAPH.replace(' ', '<br>')}</div>",
    "cut_off": f'<nav>{LINKS_HTML}</nav></div></span><![if x]><!-- <p>{BOILERPLATE_TEXT}</p> --><article>{ARTICLE_HTML}<a href="htt',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_common_layouts(layout):
    page = f"<!DOCTYPE html><html><head><title>A <b> title</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}"
    assert main_text(page).split("\n\n") == [
        "Flood",
        FIRST_PARAGRAPH,
        "No.",
        SECOND_PARAGRAPH,
    ]


def test_preserves_blocks_decodes_entities_and_collapses_whitespace():
    page = (
        f"<div><p>{FIRST_PARAGRAPH}<h2 id=related-work>a&amp;b &#233;&#x1F600;&nbsp;&lt;p&gt;</h2><ul><li>un<b>bro</b>ken<li>two"
        "</ul><blockquote> said\n\t so </blockquote><pre>x  =\n1</pre><table><tr><td>cell</table>"
        f'<p><a href="/">Source</a></p><p>{SECOND_PARAGRAPH} R&D'
    )
    expected_blocks = [
        FIRST_PARAGRAPH,
        "a&b é\U0001f600 <p>",
        "unbroken",
        "two",
        "said so",
        "x = 1",
        "cell",
        "Source",
        f"{SECOND_PARAGRAPH} R&D",
    ]
    assert main_text(page).split("\n\n") == expected_blocks


def test_link_density_outweighs_length_and_ties_select_first_container():
    assert (
        main_text(
            f'<div><p><a href="/">{BOILERPLATE_TEXT}</a></div><div><p>{FIRST_PARAGRAPH}</div>'
        )
        == FIRST_PARAGRAPH
    )
    assert (
        main_text(
            "<div><article><p>one one</article></div><div><article><p>two two</article></div>"
        )
        == "one one"
    )


@settings(deadline=None)
@given(st.lists(st.text(min_size=1).filter(str.strip), min_size=1, max_size=5))
def test_arbitrary_paragraphs_round_trip(paragraphs):
    article = "".join(f"<p>{html.escape(paragraph)}</p>" for paragraph in paragraphs)
    expected = "\n\n".join(" ".join(paragraph.split()) for paragraph in paragraphs)
    assert (
        main_text(
            f"<nav>{LINKS_HTML}</nav><article>{article}</article><footer>{BOILERPLATE_TEXT}</footer>"
        )
        == expected
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            '< > </ /> <! <![ <!-- --> <? & &# x ; 9 " = p li a td div h1 br nav script'.split()
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(main_text("".join(fragments)), str)


def test_handles_edge_case_pages(spark):
    cases = {
        1: (None, ""),
        2: ("", ""),
        3: (f"<nav>{LINKS_HTML}</nav><footer>{BOILERPLATE_TEXT}</footer>", ""),
        4: ("no markup at all", "no markup at all"),
        5: ("<div><b>" * 20_000 + "deep", "deep"),
        6: (f"<p>{FIRST_PARAGRAPH}" * 50_000, "\n\n".join([FIRST_PARAGRAPH] * 50_000)),
        7: ("<p>too large &#" + "9" * 5000 + "; a number", "too large � a number"),
    }
    rows = [(page_id, page, "replaced") for page_id, (page, _) in cases.items()]
    schema = "page_id long, html string, text string"
    extracted_df = extract_main_text(
        with_conflicting_columns(table(spark, [rows[0], *rows], schema))
    )
    assert collect_sorted_values(extracted_df, "page_id", "text") == [
        (1, ""),
        *((page_id, text) for page_id, (_, text) in cases.items()),
    ]
    assert extract_main_text(table(spark, [], schema)).count() == 0
