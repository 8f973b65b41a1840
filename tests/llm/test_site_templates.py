"""Test main text extraction on synthetic pages with known article content."""

from __future__ import annotations

from html import escape

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caseloom.llm.html_outline import Outline
from caseloom.llm.site_templates import extract_main_text
from tests.llm.texts import TextGenerator, collect_by_id
from tests.support import frame, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = "<p> </p> <div> </div> <b> </b> <a> </a> <li> <td> <tr> <nav> <article> <svg/> <script>"


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp; b&#33; &copy;\n\t c<p><b>d</b>e<br>f", ["a & b! © c", "de f"]),
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- c -->a",
            ["a"],
        ),
        (
            "<nav>m</nav><header>h</header><p>a</p><aside>s</aside><form>f</form><footer>z",
            ["a"],
        ),
        (
            "<div class='top-ad'>x</div><div id=cookieNotice>y</div><p class='lead shadow'>a",
            ["a"],
        ),
        (
            "<div>x</div><article><h1>t</h1><p><b>a<br><p>b</b>c</p></article>y",
            ["t", "a", "bc"],
        ),
        (
            "<article><header><h1>t</h1>by X</header>a<div id=comments>c</div></article>",
            ["t", "a"],
        ),
        (
            "<main>a</main><section class=comments><article>c c c</article></section>",
            ["a"],
        ),
        ("<form><div class='has-sidebar'><main><p>a</main></div></form>", ["a"]),
        (
            "<article>a long story told</article><article>next</article>",
            ["a long story told", "next"],
        ),
        (
            "<article>a long story told</article><article><a>next</article>",
            ["a long story told"],
        ),
        (
            "<ul><li><a>x</a><li><a>y</a></ul><p>see <a>this</a> as well",
            ["see this as well"],
        ),
        (
            "<p>a<span hidden>x</span><span class=ad>y</span> b<p style='display: none'>z",
            ["a b"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><ul><li>d<ul><li>e</ul>f</ul>",
            [*"abcdef"],
        ),
        ("<![odd[ x ]]><p>a&#" + "9" * 5000 + ";", ["a�"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(15),
)
def test_extracts_text_blocks_from_single_page(html, blocks):
    assert Outline(html).main_text() == "\n\n".join(blocks)


@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS.split(), "<", "<!", "<?", "&#x", " ", "word"])
    )
)
def test_malformed_html_produces_trimmed_blocks(fragments):
    text = Outline("".join(fragments)).main_text()
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


def generate_non_semantic_pages(
    host: str, first_id: int, count: int
) -> tuple[list[tuple], dict[int, str]]:
    """Generate pages without semantic markup. A third of the articles share a final paragraph."""
    generator = TextGenerator(first_id)
    rows = []
    articles = {}
    for n in range(first_id, first_id + count):
        blocks = [
            generator.line(5),
            f"{generator.line(20)} <&>",
            *["A shared ending."] * (n % 3 == 0),
        ]
        article_html = "".join(f"<p>{escape(block)}</p>" for block in blocks)
        html = (
            f"<body><div class=a><p>Welcome to {host}<p>About us</div><div class=b>Offer {n % 4}"
            f"</div><div class=c>{article_html}<p>Thanks for reading.</p></div></body>"
        )
        rows.append((n, f"https://{'WWW.' * (n % 2)}{host}:443/{n}?x=1", html))
        articles[n] = "\n\n".join(blocks)
    return rows, articles


@pytest.mark.usefixtures("any_corpus_size")
def test_removes_boilerplate_by_frequency_alone(spark):
    large_site_rows, large_site_texts = generate_non_semantic_pages("a.test", 0, 60)
    small_site_rows, small_site_texts = generate_non_semantic_pages("b.test", 99, 16)
    duplicates = [(1000 + n, *large_site_rows[1][1:]) for n in range(300)]
    single_page = (2000, "http://c.test/", "<body><div class=b>Offer 1</div></body>")
    pages = frame(
        spark,
        PAGES_SCHEMA,
        [*large_site_rows, *small_site_rows, *duplicates, single_page],
    )
    extracted = collect_by_id(extract_main_text(pages, trust_markup=False), "page_id")
    expected = (
        large_site_texts
        | small_site_texts
        | {n: large_site_texts[1] for n, _, _ in duplicates}
        | {2000: "Offer 1"}
    )
    assert {n: row.text for n, row in extracted.items()} == expected


def test_article_block_is_boilerplate_only_when_repeated_across_large_site(spark):
    def build_page(host: str, n: int) -> str:
        return f"<article><p>story {n} of {host}<p>Sign up today.</article>"

    hosts = ["big.test"] * 12 + ["small.test"] * 4
    rows = [(n, f"http://{host}/", build_page(host, n)) for n, host in enumerate(hosts)]
    extracted = collect_by_id(
        extract_main_text(frame(spark, PAGES_SCHEMA, rows)), "page_id"
    )
    assert extracted[0].text == "story 0 of big.test"
    assert extracted[15].text == "story 15 of small.test\n\nSign up today."


def test_keeps_short_article_unless_repeated_on_same_host(spark):
    generator = TextGenerator(7)
    stories = [generator.line(40) for _ in range(30)]
    posts = [f"Teaser {n % 3}" for n in range(28)] + ["A short post.", "Another one."]
    rows = [
        (n, "http://a.test/", f"<article>{story}</article><article>{post}</article>")
        for n, (story, post) in enumerate(zip(stories, posts))
    ]
    rows.append((30, "http://a.test/", "<article>Teaser 0</article>"))
    extracted = collect_by_id(
        extract_main_text(frame(spark, PAGES_SCHEMA, rows)), "page_id"
    )
    stories_with_posts = [f"{stories[n]}\n\n{posts[n]}" for n in (28, 29)]
    assert [extracted[n].text for n in range(31)] == [
        *stories[:28],
        *stories_with_posts,
        "Teaser 0",
    ]


def test_returns_one_row_per_edge_case_page(spark):
    long_page = "<p>😀 é</p>" * 30_000
    rows = [
        (1, None, "<p>a"),
        (1, None, "<p>a"),
        (None, "no host", "b"),
        (2, "http://x/", None),
    ]
    pages = frame(
        spark, PAGES_SCHEMA, [*rows, (3, "http://x/", long_page), (4, "http://x/", "")]
    )
    result = extract_main_text(pages.withColumns({"text": F.lit(1), "host": F.lit(2)}))
    expected_lengths = [(None, 1), (1, 1), (1, 1), (2, 0), (3, 5 * 30_000 - 2), (4, 0)]
    assert collect_sorted_tuples(result, "page_id", "n_chars") == expected_lengths
    assert result.filter(F.col("text").isNull()).isEmpty()
