"""Test main-text extraction on synthetic pages with known article text."""

import html
import math
import random
import re

import pytest

from formcast.llm import jobs
from formcast.llm.main_text import (
    composite_density,
    extract_main_text,
    extract_page_text,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    generate_text,
    records,
    read_sample_rows,
    with_clashing_columns,
)

TITLE = generate_text("title", 5)
PARAGRAPHS = [generate_text(1, 60), "Yes.", generate_text(2, 45), generate_text(3, 70)]
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
STORY = f"<h1>{TITLE}</h1>{BODY}"
ARTICLE = " ".join([TITLE, *PARAGRAPHS])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 3)}</a>' for n in range(9))
    + "</ul>"
)
NOTE = generate_text("note", 18)
REPLIES = "".join(
    f"<div><b>{generate_text(n, 1)}</b><p>{generate_text(-n, 90)}</p></div>"
    for n in range(1, 7)
)
REPLIES_WITH_AUTHOR_LINKS = REPLIES.replace("<b>", '<a href="/user">').replace(
    "</b>", "</a>"
)
H2_STORY = f"<h2>{TITLE}</h2>{BODY}"
FIRST, SECOND, THIRD, FOURTH = (f"<p>{text}</p>" for text in PARAGRAPHS)
LAYOUTS = {
    "semantic": f"""<header><h1><a href="/">Site</a></h1>{LINKS}</header><main><article>{STORY}
        </article><section id="comments">{REPLIES}</section></main><aside>{NOTE}</aside>
        <footer>{NOTE}</footer>""",
    "no marks": f"<div>{LINKS}</div><div>{NOTE}</div><div>{STORY}</div><div>{NOTE}{LINKS}</div>",
    "opaque classes": f"""<div class="k1">{LINKS}</div><div class="k2"><div class="k3">{STORY}</div>
        <div class="k4"><p>{NOTE}</p>{LINKS}</div></div><div class="k5"><p>{NOTE}</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<td>{NOTE}<tr><td colspan=3>{NOTE}</table>",
    "headline apart": f"<div>{LINKS}</div><div><h1>{TITLE}</h1></div><div class=text>{BODY}</div>",
    "article with a header": f"""<nav>{LINKS}</nav><article><header><h1>{TITLE}</h1></header>
        <div>{BODY}</div><footer>{NOTE}</footer></article>""",
    "interrupted": f"""{LINKS}<div class=part><h1>{TITLE}</h1><p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}
        </div><div class="adSlot">{NOTE}</div><div>{LINKS}</div>
        <div class=part><p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}</div>""",
    "furniture inside": f"""{LINKS}<article>{STORY}<div class="cookie-notice">{NOTE}</div>
        <form><p>{NOTE}</p><textarea><p></textarea></form><div>{LINKS}</div><p hidden>{NOTE}</p>
        <script>document.write("<p>{NOTE}</p>")</script><style>p {{}}</style><!-- {NOTE} -->""",
    "unmarked replies": f"{LINKS}<article>{STORY}</article><div>{REPLIES}{REPLIES}</div>",
    "replies inside": f"""<article class="post has-comments tag-social">{STORY}
        <span class=advert>{NOTE}</span>{REPLIES.replace("div>", "article>")}</article>""",
    "wrapped in a form": f'<form><div class="sidebar-left">{LINKS}<div>{STORY}</div></div></form>',
    "line breaks": f"<div>{LINKS}</div><div>{'<br><br>'.join([TITLE, *PARAGRAPHS])}</div>",
    "capitals": f"<BODY><NAV>{NOTE}</NAV><DIV><H1>{TITLE}</H2><P>{'<P>'.join(PARAGRAPHS)}",
    "h2 in a form": f"<form><div>{LINKS}</div><div>{H2_STORY}</div></form>",
    "h2 in a marked wrapper": f"""<div class="layout-sidebar"><div>{H2_STORY}</div>
        <div class="sidebar"><h2>About</h2>{NOTE}</div></div>""",
    "h2 apart": f"{LINKS}<div><h2>{TITLE}</h2><div class=text>{BODY}</div></div>",
    "h2 and replies inside": f"""<article class="post comments-open">{H2_STORY}
        {REPLIES.replace("div>", "article>")}</article>""",
    "site name as h1": f"<div><h1>Site</h1>{LINKS}</div><div class=k1>{H2_STORY}</div>",
    "h2 of the replies": f"""<div><h3>{TITLE}</h3>{BODY}</div>
        <div id=comments><div><h2>Replies</h2></div>{REPLIES}</div>""",
    "signed replies": f"{LINKS}<div class=k1>{STORY}</div><div>{REPLIES_WITH_AUTHOR_LINKS * 4}</div>",
    "parts of different kinds": f"""{LINKS}<div><h1>{TITLE}</h1>{FIRST}<div class=k1>{SECOND}</div>
        <div class=k2>{THIRD}{FOURTH}</div><div><p>{NOTE}</p>{LINKS}</div></div><p>{NOTE}""",
    "main by role": f"<div role=main>{H2_STORY}</div><div class=k1>{f'<p>{NOTE}' * 40}</div>",
    "marks other than classes": f"""<article>{STORY}<div aria-hidden=true>{NOTE}</div>
        <div aria-label="Advertisement">{NOTE}</div><div itemprop=comment>{NOTE}</div>
        <ins class=adsbygoogle>{NOTE}</ins><div id=disqus_thread>{NOTE}</div></article>""",
    "menu on one line": f"<article>{STORY}<p>{' | '.join(['<a href=x>Share</a>'] * 3)}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        extract_page_text(f"<html><head><title>{NOTE}</title></head>{LAYOUTS[layout]}")
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("bare  text &amp", "bare text &"),
        (
            "<p>un<b>bro</b>ken\n\t <a href=x>link</a>.</p><p>&nbsp;</p>",
            "unbroken link.",
        ),
        ("<p>&lt;b&gt; &#233;&#xE9;&eacute; &amp;amp; 1 < 2", "<b> ééé &amp; 1 < 2"),
        ("<p>one<b><p>two</b>fold</i></div><![x]><p>three<a hre", "one twofold three"),
        ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>", "a b c d"),
        (f"<nav>{LINKS}</nav><script>if (1 < 2)", ""),
    ],
)
def test_decodes_entities_and_normalizes_whitespace(page, text):
    assert extract_page_text(page) == text


def test_prefers_short_article_over_long_replies():
    story = f"<h1>{TITLE}</h1><p>{NOTE}</p>"
    for wrapped in (f"<article>{story}</article>", f"<main>{story}</main>"):
        assert (
            extract_page_text(f"{LINKS}{wrapped}<div>{REPLIES}</div>")
            == f"{TITLE} {NOTE}"
        )


def test_keeps_short_paragraphs_next_to_very_long_paragraph():
    long_text = generate_text("long", 2_000)
    page = f"{LINKS}<div><h1>{TITLE}</h1>{SECOND}<div><p>{long_text}</div><div>{THIRD}</div></div>"
    assert extract_page_text(page) == " ".join(
        [TITLE, PARAGRAPHS[1], long_text, PARAGRAPHS[2]]
    )


@pytest.mark.parametrize("outer", ["article", "div"])
@pytest.mark.parametrize("top", ["header", "div"])
def test_table_rows_starting_with_link_are_not_treated_as_comments(outer, top):
    table = "<table>" + "<tr><td><a href=x>name</a><td>a long value" * 3 + "</table>"
    page = f"<{outer}><{top}><h1>{TITLE}</h1><p>{NOTE}</{top}><div>{BODY}{table}</div></{outer}>"
    assert extract_page_text(page).endswith(
        " ".join([*PARAGRAPHS, *["name a long value"] * 3])
    )


def test_boilerplate_only_page_yields_empty_text():
    assert (
        extract_page_text(f"{LINKS}<div class=sidebar><h2>About</h2>{BODY}</div>") == ""
    )


def test_composite_density_matches_published_formula():
    base = math.log(200 / 170 * 30 + 0.25 * 200 + math.e)
    expected = 200 / 4 * math.log(200 / 30 * 4 / 2) / math.log(base)
    assert composite_density(200, 4, 30, 2, 0.25) == pytest.approx(expected)
    assert (
        composite_density(200, 4, 200, 4, 0.25) == composite_density(0, 0, 0, 0, 0) == 0
    )


def test_handles_malformed_and_deeply_nested_html():
    fragments = [
        *re.findall("<[^>]*>", "".join(LAYOUTS.values())),
        *"<>&!-?[]/\"' x\x00",
        "&#x;",
    ]
    for seed in range(300):
        text = extract_page_text("".join(random.Random(seed).choices(fragments, k=80)))
        assert text == " ".join(text.split())
    assert extract_page_text(
        "<div><span>" * 20_000 + BODY + "</b>" * 20_000
    ) == " ".join(PARAGRAPHS)


def test_job_extracts_every_sample_article(spark, sample_dir):
    pages = {
        row["page_id"]: row["html"] for row in read_sample_rows(sample_dir, "pages")
    }
    actual = records(jobs.page_texts(spark, sample_dir))
    assert len(actual) == len(pages)
    for row in actual:
        article = re.search(
            "<article>(.*)</article>", pages[row["page_id"]], re.DOTALL
        )[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (row["text"], row["n_chars"]) == (expected, len(expected))


def test_edge_case_rows_empty_tables_and_clashing_columns(spark):
    rows = [(1, None), (2, ""), (None, BODY * 3_000), (4, STORY), (4, STORY)]
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, "page_id LONG, html STRING")
    )
    extracted_df = extract_main_text(pages_df.selectExpr("*", "0 AS text"))
    expected = ["", "", " ".join(PARAGRAPHS * 3_000), ARTICLE, ARTICLE]
    assert [row["text"] for row in records(extracted_df)] == expected
    assert_extra_columns_preserved(extracted_df, set())
    assert extract_main_text(pages_df.limit(0)).isEmpty()
