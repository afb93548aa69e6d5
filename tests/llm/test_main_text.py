"""Tests for article extraction. All pages, including the malformed ones, are synthetic."""

import re
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardlens.llm import queries
from cardlens.llm.main_text import article, extract_main_text, select_content_paths
from cardlens.sources.literals import create_literal_df
from tests.llm.corpus import collect_ordered_by_id, generate_prose, words

HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <a </a> <svg> <!-- <![ < > ' = &# x <nav> <h1>".split()
PAGE_TEMPLATE = """<!doctype html><head><title>Site</title><style>p {{}}</style><script>x = "</p><p>no"</script></head>
<body class="nav-open"><div id="cookieBar">We use cookies</div><header><h1>Site</h1><p>Motto</p></header>
<div><a href=/a>Home</a> | <a href=/b>Shop</a> | <a href=/c>About</a></div>
<div class="page has-sidebar">{}<aside><p>Also read this</p></aside>
<section id="comments"><article><p>{}</p></article></section></div><footer>Imprint</footer>"""


@pytest.mark.parametrize(
    ("content", "blocks"),
    [
        (
            "<article><h1>Title</h1><p>One <b>bo</b>ld\n  word<p>Two<br>lines</article>",
            "Title|One bold word|Two lines",
        ),
        (
            "<main><p>&lt;p&gt; &amp;amp; &#233;&#x1F600; &copy&nbsp;x</p></main>",
            "<p> &amp; é😀 © x",
        ),
        (
            '<article><p>One</p><div class="ad-slot">Buy</div><!-- <p>x</p> --><p title="a>b">Two</article>',
            "One|Two",
        ),
        (
            "<article><p>One<button>Like</button></p><form><p>Join</p></form><p hidden>No</p><p>Two</article>",
            "One|Two",
        ),
        (
            "<article><header><h1>Title</h1></header><p>Text</p><footer>Tags</footer></article>",
            "Title|Text",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>f</article>",
            "a|b|c|d|e|f",
        ),
        (
            "<article><p><a href=x>All a link</a></p><p>See <a href=y>me</a>.</article>",
            "All a link|See me.",
        ),
        (
            '<div><h1>Title</h1><div class="entry"><p>Quite some text</div></div>',
            "Title|Quite some text",
        ),
        ("<form><div><h1>Title</h1><p>One</p><p>Two</p></div></form>", "Title|One|Two"),
        (
            '<div class="content-sidebar"><div class="post"><h1>Title</h1><p>One</p></div></div>',
            "Title|One",
        ),
        ("<table><tr><td>One<br>line<br> <br>Two</table>", "One line|Two"),
        ("", ""),
    ],
)
def test_extracts_article_without_boilerplate(content, blocks):
    assert article(PAGE_TEMPLATE.format(content, generate_prose(200, 0)), [])[
        0
    ] == blocks.replace("|", "\n\n")


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    text, _ = article(" ".join(fragments), ["body>div"])
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


@pytest.mark.parametrize(
    "filler", ["<div>", "<b>", "</i>", "<p><span>", "&#" + "9" * 5000 + ";<nav>"]
)
def test_parses_deeply_nested_or_adversarial_html_in_linear_time(filler):
    assert (
        article("<main>Text</main><aside>" + filler * (200_000 // len(filler)), [])[0]
        == "Text"
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_host_content_path_takes_precedence_over_longer_teaser(
    spark, configure, broadcast_limit
):
    def make_page(page_id, article_length, teaser_length):
        return f'<div class="a{page_id} b"><p>{generate_prose(article_length, page_id)}</p></div><div class=c><p>{generate_prose(teaser_length, 9)}</div>'

    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rows = [
        (n, f"https://News.example:8080/{n}", make_page(n, 90, 9)) for n in range(4)
    ] + [
        (4, "http://user@news.example?x=/", make_page(4, 9, 90)),
        (5, "news.example/other", "<main>Another template</main>"),
        (6, "https://elsewhere.example/", make_page(6, 9, 90)),
    ]
    pages = create_literal_df(spark, rows, "page_id long, url string, html string")
    content_paths = select_content_paths(pages)
    assert content_paths.collect() == [("news.example", ["body>div.a*.b"])]
    expected = [
        *(generate_prose(90, n) for n in range(4)),
        generate_prose(9, 4),
        "Another template",
        generate_prose(90, 9),
    ]
    assert (
        collect_ordered_by_id(extract_main_text(pages, content_paths), "text")
        == expected
    )


def test_learns_template_with_non_semantic_class_names(spark):
    def make_page(page_id):
        links = "".join(f'<li><a href="/{word}">{word}</a>' for word in words(6, 0))
        comments = "".join(
            f'<div class="k"><p>{generate_prose(25, 100 * page_id + n)}</p></div>'
            for n in range(3)
        )
        return (
            f'<div class="q"><ul>{links}</ul></div><div class="v">{generate_prose(20, 0)}</div><div class="w">'
            f'<div class="x"><h1>Title</h1><p>{generate_prose(10 * page_id, page_id)}</p></div>'
            f'<div class="y">{comments}</div><div class="z">{generate_prose(30, 1)}</div></div>'
        )

    rows = [
        (page_id, "https://blog.example/", make_page(page_id))
        for page_id in range(1, 21)
    ]
    pages = create_literal_df(spark, rows, "page_id long, url string, html string")
    expected = [
        f"Title\n\n{generate_prose(10 * page_id, page_id)}" for page_id in range(1, 21)
    ]
    assert (
        collect_ordered_by_id(
            extract_main_text(pages, select_content_paths(pages)), "text"
        )
        == expected
    )


def test_sample_page_text_matches_article_element(spark, sample_dir):
    def extract_expected_text(html):
        article_html = html.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(unescape(re.sub("<b>|<br>", "", part)).split())
            for part in re.split("</?(?:p|h1)>", article_html)
        )
        return "\n\n".join(filter(None, blocks))

    pages = (
        pq.read_table(f"{sample_dir}/pages.parquet")
        .sort_by("page_id")["html"]
        .to_pylist()
    )
    assert collect_ordered_by_id(queries.page_texts(spark, sample_dir), "text") == list(
        map(extract_expected_text, pages)
    )
