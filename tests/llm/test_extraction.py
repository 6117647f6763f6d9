"""Tests for main-text extraction: min-cut against brute force, and synthetic HTML pages."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreboard.llm import queries
from scoreboard.llm.extraction import (
    extract_main_text,
    fit_block_weights,
    extract_page_text,
)
from scoreboard.llm.min_cut import solve_min_cut
from tests.helpers import make_df, tuples
from tests.llm.made_up import with_conflicting_columns

FIRST_PARAGRAPH = "The ferry left an hour late because of fog, and the harbour stayed closed until noon."
SECOND_PARAGRAPH = "Passengers waited in the hall & drank tea, which the company had the grace to pay for."
BLOCKS = ["Fog delays the ferry", FIRST_PARAGRAPH, "Why?", SECOND_PARAGRAPH]
ARTICLE_HTML = (
    f"<h1>{BLOCKS[0]}</h1><p>{FIRST_PARAGRAPH.replace('fog', '<a href=x>f<b>o</a>g')}\n<p>Why&#63;"
    f"<p>{SECOND_PARAGRAPH.replace(' & ', '<br>&amp;&nbsp; ')}</p>"
)
DIV_ARTICLE_HTML = "".join(f"<div>{block}</div>" for block in BLOCKS)
MENU_HTML = (
    "<ul><li><a href=a>Home</a><li><a href=b>World news</a><li><a href=c>Sport</a></ul>"
)
COMMENT_BODY_HTML = "<p>I was on that boat and I have never in my life been served a weaker cup of tea.</p>"
COMMENT_HTML = f"<div><b>A reader</b>{COMMENT_BODY_HTML}</div>"
HEAD_HTML = "<!DOCTYPE html><head><title>Site</title><style>p{}</style><script>a='</p><p>x'</script>"
PAGES = {
    "semantic": f"""{HEAD_HTML}<body><header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>
        {ARTICLE_HTML}<aside>{COMMENT_BODY_HTML}</aside></article><section id=comments><article>{COMMENT_BODY_HTML * 9}
        </article></section></main><form>{COMMENT_BODY_HTML}<button>Send</button></form><footer>{COMMENT_BODY_HTML}""",
    "named": f"""{HEAD_HTML}<div class="page sidebar-left"><div id=topNav>{MENU_HTML}</div>
        <div class=post-body>{ARTICLE_HTML}<div class=ad_slot>{COMMENT_BODY_HTML}</div></div>
        <div class=sidebar>{COMMENT_BODY_HTML}</div></div><div class=cookie-bar>{COMMENT_BODY_HTML}</div>""",
    "unmarked": f"""{HEAD_HTML}<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div>
        <div><p>We use cookies to improve this site.</p>{MENU_HTML}<p>&copy; Site</div>""",
    "unnamed comments": f"""<div>{MENU_HTML}</div><div class=x1>{ARTICLE_HTML}</div>
        <div class=x2>{COMMENT_HTML * 4}</div>""",
    "titled comments": f"<main>{ARTICLE_HTML}<div><h3>12 Comments</h3>{COMMENT_BODY_HTML * 12}</div></main>",
    "misleading names": f"""<article class="post comments-open tag-ads">{ARTICLE_HTML}</article>
        <aside>{COMMENT_BODY_HTML * 9}</aside>""",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; Site<td>{MENU_HTML}</table>",
    "divs": f"<div>{MENU_HTML}</div><div>{DIV_ARTICLE_HTML}</div><div>{MENU_HTML}</div>",
    "page-wide form": f"<form><nav>{MENU_HTML}</nav><div>{ARTICLE_HTML}</div></form>",
    "hidden": f"<article>{ARTICLE_HTML}<p hidden>{FIRST_PARAGRAPH}<div style='display: none'>{COMMENT_BODY_HTML}</div>",
    "cut off": f"</div><![if x]><![?<!-- {COMMENT_BODY_HTML} --><article>{ARTICLE_HTML}<a href='unfinished",
}


@given(
    st.lists(st.integers(-6, 6), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 5)), max_size=14
    ),
)
@settings(max_examples=500, deadline=None)
def test_min_cut_matches_brute_force(gains, edges):
    def cost(labels) -> tuple[int, int]:
        unary_cost = sum(
            abs(gain) for gain, label in zip(gains, labels) if label != (gain > 0)
        )
        return unary_cost + sum(w for a, b, w in edges if labels[a] != labels[b]), sum(
            labels
        )

    assert cost(solve_min_cut(gains, edges)) == min(
        map(cost, product([False, True], repeat=7))
    )


@pytest.fixture(scope="module")
def fitted_weights(spark, medium_dir):
    return fit_block_weights(queries.read_table(spark, medium_dir, "pages"))


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_every_layout(fitted_weights, layout):
    assert extract_page_text(PAGES[layout]).split("\n\n") == BLOCKS
    assert extract_page_text(PAGES[layout], fitted_weights).split("\n\n") == BLOCKS


def test_ambiguous_block_gets_label_of_its_neighbours():
    page = f"<div>{MENU_HTML}<p>Why?</p>{MENU_HTML}</div><div>{ARTICLE_HTML}</div>"
    assert extract_page_text(page).split("\n\n") == BLOCKS


def test_handles_edge_case_pages(spark):
    long_html = f"<article>{'<div>' * 5000}{f'<p>{FIRST_PARAGRAPH}' * 20_000}"
    rows = [
        (1, "u", None),
        (2, None, ""),
        (3, "u", f"<nav>{MENU_HTML}"),
        (4, "u", long_html),
    ]
    rows += [
        (5, "u", FIRST_PARAGRAPH),
        (5, "u", FIRST_PARAGRAPH),
        (None, "u", "<article>1 < 2 &amp"),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )
    assert tuples(extract_main_text(pages_df)) == [
        (1, "u", ""),
        (2, None, ""),
        (3, "u", ""),
        (4, "u", "\n\n".join([FIRST_PARAGRAPH] * 20_000)),
        *[(5, "u", FIRST_PARAGRAPH)] * 2,
        (None, "u", "1 < 2 &"),
    ]


def test_extracts_article_text_from_sample_pages(spark, medium_dir):
    article_expr = "regexp_extract(html, '(?s)<article>(.*)</article>')"
    text_expr = rf"trim(regexp_replace({article_expr}, '(<[^>]*>|\\s)+', ' '))"
    expected = f"""replace(replace({text_expr}, '&quot;', '"'), '&amp;', '&')"""
    pages_df = queries.read_table(spark, medium_dir, "pages")
    joined_df = queries.page_texts(spark, medium_dir).join(pages_df, "page_id")
    assert (
        joined_df.filter(rf"replace(text, '\n\n', ' ') = {expected}").count()
        == pages_df.count()
    )
