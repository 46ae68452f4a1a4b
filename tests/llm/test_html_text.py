"""Main texts of pages in several layouts. The pages, and their broken markup, are made up for the tests."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm.html_text import main_text, with_main_text
from shelfcast.llm.queries import page_texts
from tests import brute_force as brute
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, make_prose

FIRST, SECOND, OTHER = (make_prose(60, seed) for seed in (1, 2, 3))
MENU_HTML = "<ul>" + "<li><a href='/x'>Home and garden</a>" * 5 + "</ul>"
ARTICLE_HTML = f"<h1>The title</h1><p>{FIRST}<p>Quite so.<p>{SECOND}</p>"
ARTICLE_TEXT = f"The title {FIRST} Quite so. {SECOND}"
FRAGMENTS = [
    *"<>/='\" &",
    "p",
    "<a>",
    "</a>",
    "<p>",
    "</p>",
    "<nav>",
    "<!--",
    "<article>",
    "<td>",
]


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><p>{OTHER}<footer>{OTHER}",
        f"<main><article>{ARTICLE_HTML}<section id=comments><article><p>{OTHER}</article></section></article></main>",
        f"<body class='ad'><div class=cookieBanner>{OTHER}</div><div class='post has-sidebar'>{ARTICLE_HTML}</div>",
        f"<div>{MENU_HTML}</div><div>Log in</div><div>{ARTICLE_HTML}</div><div><h3>Readers say</h3><p>{OTHER}</div>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td class=ads>{OTHER}</table>",
        f"Log in{MENU_HTML}{ARTICLE_HTML}{MENU_HTML}<p>Copyright",
        f"<form><main>{ARTICLE_HTML}<form><label>Your name</label></form><aside>{OTHER}</aside></main></form>",
        f"<div>{ARTICLE_HTML}</div><article>Read on</article>",
        f"<article>{ARTICLE_HTML}<div hidden>{OTHER}</div><p style='display: none'>{OTHER}{MENU_HTML}</article>",
        f"<div class=side-by-side><div class='tag-ads x3ad9'>{ARTICLE_HTML}</div><div class=ad>Buy now</div></div>",
        f"<article>{ARTICLE_HTML}<h2>3 Comments</h2><p>{OTHER}</article>",
        f"<main><header><h1>The title</h1><p>By Kim</header><p>{FIRST}<p>Quite so.<p><a name=end>{SECOND}</main>",
    ],
    ids="tags comments classes divs table flat form teaser hidden frame afterword byline".split(),
)
def test_extracts_article_across_layouts(page):
    assert main_text(page) == ARTICLE_TEXT


def test_short_blocks_are_classified_by_neighbouring_blocks():
    page = f"{MENU_HTML}<p>Dropped{MENU_HTML}<p>{FIRST}<p>Kept<p>Also kept<p>{SECOND}<p>Dropped<p>{'item42 ' * 30}"
    assert main_text(page) == f"{FIRST} Kept Also kept {SECOND}"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "a &amp;amp; b&nbsp;&lt;p&gt;\n\t&#233;&#x1F600; 1 < 2",
            "a &amp; b <p> é😀 1 < 2",
        ),
        ("un<b>bro</b>ken<br>line</b></i><p title='a > b'>next", "unbroken line next"),
        (
            "a<script>if (1 < 2) w('</p><p>x')</SCRIPT ><style>p{}</style><!-- <p>x --> b<script>x",
            "a b",
        ),
        (
            "<p>before<div class=ad>Buy now</div><p>after <span class=share>Share</span>",
            "before after",
        ),
        (
            "<p>See <a href=x>this</a> for more.<ul><li>one<li>two</ul><p class='cut",
            "See this for more. one two",
        ),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        (f"&#{'9' * 5000};", "�"),
    ],
)
def test_converts_article_markup_to_plain_text(markup, text):
    assert main_text(f"<title>Site</title><article>{markup}") == text


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_yields_normalized_text(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<b>x", "</p>", "<a b='", "<", "<!--", "<b><div></b>", "<p><i>x</u>"],
)
def test_pathological_pages_parse_in_linear_time(piece):
    assert len(main_text(f"<article>{piece * 50_000}")) <= 100_000


def test_page_texts_query_returns_article_text(spark, sample_dir):
    expected = []
    for page in brute.table(sample_dir, "pages"):
        article = "".join(
            re.findall("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(page_texts(spark, sample_dir).collect()) == sorted(expected)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    texts = [
        row.text
        for row in with_main_text(
            odd_docs.withColumn("html", odd_docs["text"])
        ).collect()
    ]
    assert len(texts) == len(EDGE_CASE_ROWS) and texts[:5] == [
        "",
        "",
        "",
        "",
        LONG_TEXT,
    ]
    assert main_text(f"<nav>{MENU_HTML}</nav><footer>{OTHER}") == ""
    assert with_main_text(no_docs.withColumnRenamed("text", "html")).isEmpty()
