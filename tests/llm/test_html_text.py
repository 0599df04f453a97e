"""Tests for HTML text extraction. All inline pages are synthetic, and some are deliberately malformed."""

import time
from html.parser import HTMLParser

import pytest
from hypothesis import given
from hypothesis import strategies as st

from caretrail.llm import html_text
from tests.llm.corpora import generate_text, table

PAGES_SCHEMA = "page_id long, url string, html string"
TAGS = [
    f"<{slash}{tag}>"
    for slash in ("", "/")
    for tag in ("p", "li", "ul", "td", "tr", "table", "a", "nav", "h1", "div")
]

BOILERPLATE_HTML = f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style><script>a = "</p><p>x";</script>
<body class="has-sidebar"><header><h1>Site name</h1></header>
<nav><ul><li><a href="/">Home<li><a href="/a">About</ul></nav>
<div id="cookieNotice">We use cookies.</div><!-- <p>hidden</p> --><main>
<article class="post post-17"><header><h1>Fish &amp; chips</h1></header>
<div class="body"><p>One <b>bo</b>ld\n word,<br>a <a title="1 > 0" href=x>link</a><span class="ad">Buy</span>.
<p><i>Caf&eacute; &#128512; &lt;b&gt; &amp;amp;</p><div class="ad-slot">Buy now</div>
<ul><li>first<li>second</ul><table><tr><td>1 < 2<td>b</table><p hidden>unseen</p><form><p>Sign up<input></form>
<ul><li><a href=1>x</a><li><a href=2>y</a><li><a href=3>z</a></ul></div>
<section id="comments"><article><p>{generate_text(1, 500)}</p></article></section></article>
<aside>{generate_text(2, 200)}</aside></main><footer>&copy; Site"""


def test_extracts_article_and_removes_boilerplate():
    blocks = [
        "Fish & chips",
        "One bold word, a link.",
        "Café 😀 <b> &amp;",
        "first",
        "second",
        "1 < 2",
        "b",
    ]
    assert html_text.extract_page_text(BOILERPLATE_HTML) == "\n\n".join(blocks)
    assert html_text.find_best_path(BOILERPLATE_HTML) == "body>main>article.post.post-"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain text", "plain text"),
        ("<nav>menu</nav><footer>end</footer>", ""),
        (
            "<form id=page><div class=sidebar-layout><h1>Title</h1><p>Body text</div></form>",
            "Title\n\nBody text",
        ),
        (
            "<article><h2 id=related-work>Related work</h2><p>Body text</article>",
            "Related work\n\nBody text",
        ),
        ("</div><P>kept<script>never closed", "kept"),
        ("<p>cut <a href='", "cut"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=range(8),
)
def test_handles_markup_edge_cases(html, text):
    assert html_text.extract_page_text(html) == text


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=content-sidebar-wrap><article>{}</article><div class=sidebar>Elsewhere</div></div>",
        "<div class=content-sidebar-wrap>{}</div>",
        "<article class='post social-policy'>{}</article>",
        "<div class='post social-policy'>{}</div>",
        "<div class='widget blog'><div>{}</div></div><div class=widget><h3>Archive</h3>Older</div>",
        "<form><div class=menu>Home</div><div>{}</div></form>",
    ],
)
def test_extracts_article_regardless_of_layout(layout):
    article = f"<h2>Title</h2><p>{generate_text(1, 80)}<div class=ad>Buy</div><ol class=comment-list><li>First!</ol>"
    page = f"<nav>Home</nav><div class=cookie-banner>Cookies</div>{layout.format(article)}<div id=footer>End</div>"
    assert html_text.extract_page_text(page) == f"Title\n\n{generate_text(1, 80)}"


@pytest.mark.parametrize(
    ("part", "blocks"),
    [
        ("<section id=discussion><p>We find</section>", ["We find"]),
        ("<section id=binary-search><p>Halve it</section>", ["Halve it"]),
        ("<table><tr class=header><th>Year<tr><td>1999</table>", ["Year", "1999"]),
        (
            "<pre>x <span class=hljs-comment># a</span> <span class='token comment'># b</span></pre>",
            ["x # a # b"],
        ),
        (
            "<h2>Sources</h2>\n<ul>" + "<li><a href=a>Doe 2001</a>" * 3 + "</ul>",
            ["Sources", *["Doe 2001"] * 3],
        ),
        (
            "<div><ol>" + "<li><a href=a>Doe 2001</a>" * 3 + "</ol></div>",
            ["Doe 2001"] * 3,
        ),
        (
            "<ul>" + f"<li><a href=a>{generate_text(2, 9)}</a>" * 3 + "</ul>",
            [generate_text(2, 9)] * 3,
        ),
    ],
)
def test_preserves_content_that_resembles_boilerplate(part, blocks):
    assert (
        html_text.extract_page_text(
            f"<article><p>{generate_text(1, 30)}</p>{part}</article>"
        ).split("\n\n")[1:]
        == blocks
    )


def test_unclosed_tags_do_not_slow_down_list_item_parsing():
    def time_extraction(tag: str) -> float:
        start_time = time.process_time()
        assert (
            html_text.extract_page_text(
                "<ul><li><ul>" + tag * 10_000 + "<li>x</li>" * 10_000
            ).count("x")
            == 10_000
        )
        return time.process_time() - start_time

    assert time_extraction("<b>") < 10 * time_extraction("<b></b>")


@given(st.lists(st.sampled_from([*TAGS, "x"])))
def test_strips_markup_from_arbitrary_tag_sequences(fragments):
    assert set(html_text.extract_page_text("".join(fragments))) <= {"x", "\n"}


def test_host_template_corrects_extraction_of_short_article(spark):
    def make_page(seed: int, num_words: int) -> str:
        return f'<div class="c{seed}"><p>{generate_text(seed, num_words)}</div><div class="z"><p>{generate_text(0, 30)}</div>'

    rows = [(n, f"https://www.a.example/{n}", make_page(n, 400)) for n in range(1, 6)]
    rows += [
        (n, f"https://a.example/{n}", f"<table><tr><td>{generate_text(n, 50)}</table>")
        for n in range(6, 9)
    ]
    rows += [
        (10, "HTTP://A.example:80/short", make_page(10, 5)),
        (11, "https://b.example/", make_page(10, 5)),
    ]
    rows += [(12, "https://a.example/long", make_page(12, 100_000))]
    texts = {
        row.page_id: row.text
        for row in html_text.extract_main_text(
            table(spark, rows, PAGES_SCHEMA)
        ).collect()
    }
    assert texts[10] == generate_text(10, 5)
    assert texts[11] == generate_text(0, 30)
    assert (texts[1], texts[6], texts[12]) == (
        generate_text(1, 400),
        generate_text(6, 50),
        generate_text(12, 100_000),
    )


def test_returns_one_row_per_input_row_for_edge_cases(spark):
    rows = [(1, None, "<p>a"), (2, "not a url", ""), (None, "http://a.example", None)]
    rows += [(3, "http://a.example", "b")] * 2
    actual = html_text.extract_main_text(table(spark, rows, PAGES_SCHEMA)).collect()
    assert actual == [
        (*row[:2], text) for row, text in zip(rows, ["a", "", "", "b", "b"])
    ]
    assert html_text.extract_main_text(table(spark, [], PAGES_SCHEMA)).isEmpty()


class ArticleTextParser(HTMLParser):
    """Reference extractor for ``<article>`` text, built on the standard library's HTML parser."""

    def __init__(self, html: str):
        super().__init__()
        self.blocks = [""]
        self.feed(html[html.index("<article") : html.rindex("</article>")])
        self.close()

    def handle_starttag(self, tag, attributes=None):
        if tag == "br":
            self.blocks[-1] += " "
        elif tag not in ("a", "b", "i", "em", "strong", "span"):
            self.blocks.append("")

    handle_endtag = handle_starttag

    def handle_data(self, data):
        self.blocks[-1] += data

    def text(self) -> str:
        return "\n\n".join(
            " ".join(block.split()) for block in self.blocks if block.strip()
        )


def test_report_matches_reference_parser_on_sample(spark, sample):
    input_pages = spark.read.parquet(f"{sample}/pages.parquet").collect()
    pages = html_text.page_text_report(spark, sample).collect()
    expected = sorted(
        (page.page_id, ArticleTextParser(page.html).text()) for page in input_pages
    )
    assert sorted((page.page_id, page.text) for page in pages) == expected
    assert all(
        page.n_chars == len(page.text) > 0 and "©" not in page.text for page in pages
    )
