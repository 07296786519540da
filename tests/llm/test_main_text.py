"""Tests for main text extraction from synthetic HTML pages with various layouts."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapledger.llm.html_tree import Node
from lapledger.llm.main_text import (
    composite_density,
    extract_main_text,
    extract_page_text,
)
from tests.compare import rows
from tests.llm.corpora import make_long_text, generate_prose, with_conflicting_columns

TAG_SOUP = [
    template.format(tag)
    for tag in "a b p li td div section article form h1 nav".split()
    for template in ("<{}>", "</{}>", "<{}/>", "<{} class=ad>", "<{} class=x>")
]
LAYOUTS = {
    "semantic": """<header><h1>Site</h1>{links}</header><nav>{links}</nav><main><article><header><h1>{title}</h1>
        </header><div>{first}<div class="ad">{aside}</div>{rest}</div><footer>{aside}</footer></article>
        <section id="comments"><article>{comments}</article></section></main><aside>{aside}</aside>
        <form><p>{aside}</p><input></form><footer>{aside}</footer>""",
    "named": """<div id=header>{links}</div><div class='cookieNotice'>{aside}</div><div class="page has-sidebar">
        <div class="post"><h1>{title}</h1><div class="text">{first}</div><div class="promo">{aside}</div>
        <div class="text">{rest}</div></div><div class="sidebar">{aside}</div></div>
        <div class="comment-list">{comments}</div><div id="site_footer">{aside}</div>""",
    "bare": """<div>{links}</div><div><div><h1>{title}</h1>{first}{rest}</div><div>{links}<p>{aside}</p></div></div>
        <div>{comments}</div><div>{aside} {links}</div>""",
    "wrapped": """<form action="/"><div>{links}</div><div><h1>{title}</h1><div>{first}{rest}</div>{links}</div>
        <div>{aside}</div></form>""",
    "table": """<table><tr><td colspan=2>{links}<tr><td>{links}<td><h1>{title}</h1>{first}{rest}<td>{aside}
        <tr><td>{aside}</table>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("seed", range(5))
def test_extracts_full_article_without_boilerplate(layout, seed):
    rng = random.Random(seed)
    title, *blocks = (
        generate_prose(rng, size) for size in [4, *rng.sample([90, 2, 60, 45, 120], 5)]
    )
    paragraphs = [
        f"<p>{block.replace(' ', ' <a href=x>', 1).replace(', ', '</a>, ', 1)}</a>"
        for block in blocks
    ]
    body = LAYOUTS[layout].format(
        title=title,
        first="".join(paragraphs[:2]),
        rest="".join(paragraphs[2:]),
        links="<ul>"
        + "".join(f"<li><a href='/{n}'>{generate_prose(rng, 3)}</a>" for n in range(8))
        + "</ul>",
        aside=generate_prose(rng, 25),
        comments="".join(
            f"<div><a href=u>reader</a><p>{generate_prose(rng, 30)}</p><a href=r>Reply</a></div>"
            for _ in "abc"
        ),
    )
    page = f"<!DOCTYPE html><html><head><title>Site</title><script>t='</p>'</script></head><body>{body}"
    assert extract_page_text(page) == " ".join(" ".join([title, *blocks]).split())


@pytest.mark.parametrize(
    "sections",
    [
        "<div>{}</div><div>{}</div>",
        "<div class=lead>{}</div><div class=body>{}</div>",
        "<section>{}</section><div><div class=inner>{}</div></div>",
        "<table><tr><td>{}<td>{}</table>",
    ],
)
def test_keeps_dense_sections_regardless_of_css_class(sections):
    rng = random.Random(1)
    blocks = [generate_prose(rng, size) for size in (70, 60, 90, 80, 100)]
    first, rest = (
        "".join(f"<p>{block}</p>" for block in part)
        for part in (blocks[:2], blocks[2:])
    )
    links = "".join(
        f"<li><a href='/{n}'>{generate_prose(rng, 3)}</a>" for n in range(8)
    )
    page = f"<div><ul>{links}</ul></div><div>{sections.format(first, rest)}<ul>{links}</ul></div>"
    assert extract_page_text(page) == " ".join(" ".join(blocks).split())


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("just  text < 3", "just text < 3"),
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x1F40C;&nbsp;x &amp;amp;",
            "a&b <i> é🐌 x &amp;",
        ),
        ("<p>un<b>bro</b>ken<br>line<p>next<!-- <p>no --></p>", "unbroken line next"),
        (
            "<article><h1>Short</h1><p><b>" + "long " * 99 + "<br></article>",
            "Short " + "long " * 98 + "long",
        ),
        (
            '<p title="a > b" hidden>no<p>yes <span style="display: none">no</span><style>p{}</style>',
            "yes",
        ),
        (
            "<nav>menu</nav><div class=ad>buy</div><div><a>one</a> <a>two</a></div><footer>us</footer>",
            "",
        ),
        ("<b><p>one</b> two</p><p>three</p><a href='cut", "one two three"),
        (
            "<div class=a><p>one<p>twin</div><div class=a><p>two<p>twin</div>",
            "one twin two twin",
        ),
        ("<div>" * 50_000 + "deep", "deep"),
        ("<p>&#" + "9" * 5000 + "; <![odd[ x ]]>", "\ufffd"),
    ],
    ids=range(10),
)
def test_handles_edge_case_markup(html, text):
    assert extract_page_text(html) == text


@settings(max_examples=500)
@given(st.lists(st.sampled_from(TAG_SOUP) | st.just("some words ")))
def test_handles_arbitrary_tag_nesting(fragments):
    assert "<" not in extract_page_text("".join(fragments))


def test_composite_density_matches_manual_calculation():
    body = Node("body", None, chars=400, link_chars=100)
    node = Node("div", None, chars=100, link_chars=20, tags=4, links=2)
    assert composite_density(node, body) == pytest.approx(
        25 * math.log(5 * 2) / math.log(math.log(25 + 25 + math.e))
    )


def test_returns_one_row_per_page(spark):
    text = " ".join(make_long_text().split())
    htmls = [None, "", "<p>🐌 é", "<p>🐌 é", f"<article>{text}</article>"]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(zip(htmls), "html string"), "text", "n_chars"
    )
    assert rows(extract_main_text(pages_df), "n_chars", "text") == [(0, "")] * 2 + [
        (3, "🐌 é")
    ] * 2 + [(len(text), text)]
    assert extract_main_text(pages_df.limit(0)).isEmpty()
