import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.made_up import collect_by_id, prose
from wellcast.llm.jobs import page_texts
from wellcast.llm.main_text import find_dense_regions, extract_main_text, main_text
from wellcast.operators.frames import create_local_df

PAGE_SCHEMA = "page_id long, url string, html string"

# All pages defined here are synthetic.
ONE, TWO, THREE, NOISE = (prose(seed, 40) for seed in range(4))
MENU = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(9)) + "</ul>"
)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>No.</p><p>{TWO}</p>"
ARTICLE = f"Title\n\n{ONE}\n\nNo.\n\n{TWO}"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{NOISE}</header><nav>{MENU}</nav><main><article>{BODY}</article>"
    f"<aside>{NOISE}</aside></main><footer>{NOISE}</footer>",
    "named boxes": f'<div id="cookieNotice">{NOISE}</div><div>{BODY}</div><div class="user-comments">'
    + f"<p>{NOISE}</p>" * 9,
    "nameless boxes": f"<div><p>We use biscuits.</p><p>Fine?</p></div>{MENU}<div>{BODY}</div><div>{NOISE}</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td><p>Weather</p><p>Sunny</p></table>",
    "interrupted": f'<article><header><h1>Title</h1></header><div><p>{ONE}<p>No.</div><div class="ad">{NOISE}</div>'
    f"<form><label>Mail</label></form><section><p>{TWO}</p></section><footer>Tags</footer></article>",
    "wrapped": f'<body class="has-sidebar"><form><div class="with-sidebar">{BODY}</div></form></body>',
    "headline apart": f"<div><h1>Title</h1><div><p>{ONE}</p><p>No.</p><p>{TWO}</p></div></div>",
    "two parts": f'<div class="part"><h1>Title</h1><p>{ONE}</p></div><div>Buy!</div>'
    f'<div class="part"><p>No.</p><p>{TWO}</p></div>',
    "sections": f"<div><h1>Title</h1><p>{ONE}</p><div><h2>No.</h2><p>{TWO}</p></div></div><div><p>{NOISE}<p>b</div>",
    "teasers": f'<div><div class="post-header"><h1>Title</h1></div><p>{ONE}<p>No.<p>{TWO}</div>'
    f"<article>{NOISE}</article>",
    "nameless comments": f"<div>{BODY}</div><div><div><h3>12 Comments</h3></div>"
    + f"<p>{NOISE}</p>" * 12,
    "comments inside": f"<article>{BODY}<section><h2>Leave a reply</h2><h4>Guest</h4><p>{NOISE}</section></article>",
    "advert label": f"<article><h1>Title</h1><p>{ONE}<p>ADVERTISEMENT<p>No.<p>{TWO}</article>",
    "line breaks": f"<div><h1>Title</h1>{ONE}<br><br>No.<br> <br/>{TWO}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize(
    "page",
    [
        f"<form>{MENU}<div><p>{ONE}<p>{TWO}</div></form>",
        f'<div class="page has-sidebar"><div><p>{ONE}<p>{TWO}</div><div class="sidebar">{NOISE}</div></div>',
        f'<article class="comments-open tag-social"><p>{ONE}<p>{TWO}</article><aside>{NOISE * 5}</aside>',
        f'<div><p>{ONE}<p>{TWO}<p class="no-comments">Nobody has written yet.</div>',
        f"<div><p>{ONE}<p>{TWO}</div><form><p>{NOISE * 5}</form>",
    ],
    ids=[
        "page in a form",
        "layout class",
        "article's states",
        "small state",
        "long form",
    ],
)
def test_distinguishes_wrappers_from_boilerplate_without_headline(page):
    assert main_text(page) == f"{ONE}\n\n{TWO}"


def test_comment_removal_stops_at_next_section_and_ignores_headline():
    page = f"<article><h1>Comments</h1><p>{ONE}<h2>Comments (1)</h2><p>{NOISE}<h2>Update</h2><p>{TWO}</article>"
    assert main_text(page) == f"Comments\n\n{ONE}\n\nUpdate\n\n{TWO}"


def test_extraction_continues_after_nested_block():
    page = f"<div><p>{ONE}</p><div><p>Fig. 1</p><p>A pump</p></div><p>{TWO}</p></div><div><p>{THREE[:90]}<p>x</div>"
    assert main_text(page) == f"{ONE}\n\nFig. 1\n\nA pump\n\n{TWO}"


def test_dense_regions_span_from_density_rise_to_drop():
    lengths = [9, 0, 0, 0, 10, 100, 0, 0, 5, 0, 0, 0, 40, 50]
    assert list(find_dense_regions(lengths, 3, 80)) == [(4, 9), (12, 14)]
    assert list(find_dense_regions([2, 0, 0, 0, 7], 3, 80)) == [(4, 5)]


def test_strips_markup_and_decodes_entities_once():
    page = (
        '<title>T</title><style>p{}</style><script>"</p><p>x"</script><!-- <p>y --><P title="a>b">Fish &amp;amp;'
        " <b>ch</b>ips&nbsp;\n\t&#8364;5 < 6<br><a href=x>now</a><span hidden>z</span>"
    )
    assert main_text(page) == "Fish &amp; chips €5 < 6 now"


def test_selects_first_region_on_tie():
    assert main_text("<div><p>aa<p>bb</div><div><p>cc<p>dd</div>") == "aa\n\nbb"


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "p",
                "div",
                "article",
                "h1",
                "nav",
                " ",
                '="',
                "&#9",
                "<!--",
                "x",
            ]
        )
    )
)
def test_normalises_whitespace_in_malformed_html(fragments):
    assert all(
        block == " ".join(block.split())
        for block in main_text("".join(fragments)).split("\n\n")
    )


def test_handles_edge_case_rows(spark):
    long_html = "<article>" + "<div><b>" * 20_000 + "<p>word \N{GRINNING FACE}" * 20_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{MENU}</nav>"),
        (4, "u", long_html),
        *[(None, "u", "bare")] * 2,
    ]
    pages_df = create_local_df(spark, rows, PAGE_SCHEMA).withColumns(
        {"text": lit(1), "n_chars": lit("x")}
    )
    extracted_df = extract_main_text(pages_df)
    actual = collect_by_id(extracted_df, "page_id")
    assert {(actual[i].text, actual[i].n_chars) for i in (1, 2, 3)} == {("", 0)}
    assert (
        actual[4].n_chars == 8 * 20_000 - 2
        and actual[None].text == "bare"
        and extracted_df.count() == 6
    )
    assert extract_main_text(create_local_df(spark, [], PAGE_SCHEMA)).count() == 0


def test_extracts_article_blocks_from_sample_pages(spark, small):
    actual = collect_by_id(page_texts(spark, small), "page_id")
    for page in spark.read.parquet(f"{small}/pages.parquet").collect():
        html_blocks = re.split(
            "<p>", page.html.partition("<article>")[2].partition("</article>")[0]
        )
        text_blocks = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in html_blocks
        ]
        assert actual[page.page_id].text == "\n\n".join(filter(None, text_blocks))
