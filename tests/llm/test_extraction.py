"""Tests for main-text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.extraction import extract_main_text
from skyledger.llm.markup import Page
from tests.llm.corpus import collect_by_key, prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
ARTICLE_TEXT = "The harbour was calm all morning, and the boats came in early."
LONG_TEXT = "Somebody else had a great deal more to say. " * 30


def extract_single_page_text(markup: str) -> str:
    page = Page(markup)
    return page.text_of(page.at(page.best().path)) if page.best() else ""


def run_extraction(spark, rows):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(2), "host", "text", "paths"
    )
    return extract_main_text(pages_df)


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav>{LONG_TEXT}</nav><aside><p>{LONG_TEXT}</aside><footer>{LONG_TEXT}</footer>",
        f'<div id="comments"><article><p>{LONG_TEXT}</p></article></div>',
        f"<div class='cookieNotice'>{LONG_TEXT}</div><p class=ad-slot>{LONG_TEXT}<div role=dialog>x</div>",
        f"<ol class=commentlist><li>{LONG_TEXT}</ol><div id=topnav>{LONG_TEXT}</div><p class=adbox>x</p>",
        f"<form><label>{LONG_TEXT}</label><textarea></form>x</textarea></form><button>Go</button>",
        f'<script>a="</p><p>{LONG_TEXT}"</script><style>p>b{{}}</style><!-- <p>{LONG_TEXT} -->',
        f'<div hidden>{LONG_TEXT}</div><p style="display: none">{LONG_TEXT}</p><svg/><noscript>x</noscript>',
        '<div><h3>More</h3><ul><li><a href="/a">One</a> | <li><a href="/b">Two</a></ul></div>',
        f"<div class=k3><h3>2 Comments</h3><div><b>Ann</b><p>{LONG_TEXT}</div><div>Yes.</div></div>",
        f"<section> <h2>Kommentare (1)</h2><ol><li><p>{LONG_TEXT}</ol><form>Name</form></section>",
    ],
)
@pytest.mark.parametrize(
    "frame", ["{1}<article>{0}</article>{1}", "<div class=x>{0}{1}</div>"]
)
def test_removes_boilerplate_around_and_inside_article(frame, furniture):
    assert (
        extract_single_page_text(
            frame.format(f"<h1>Title</h1><p>{ARTICLE_TEXT}</p>", furniture)
        )
        == f"Title {ARTICLE_TEXT}"
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a&amp;b &lt;p&gt; &#233;&#x1F600; &amp;lt;&nbsp;c", "a&b <p> é😀 &lt; c"),
        ("<P>in<B>line</B>\n\t <i>x</I><br>y<p><b>z<p>w</b>v", "inline x y z wv"),
        ('<p title="a>b">1 < 2 <a href=/x>and</a> 3<4<img src="cut', "1 < 2 and 3<4"),
        (
            "<main><ul><li>a<li>b</ul><pre>c\n <span class=comment>d</span></pre></main>",
            "a b c d",
        ),
        ("<article>a<table><tr><td>b<td>c<tr><td>d</table>e</article>", "a b c d e"),
        (
            "<header><h1>Site</h1></header><article><header><h2>T</h2></header>x</article>",
            "T x",
        ),
        (
            f"<form><div class=sidebar-layout><main>{ARTICLE_TEXT}</main></div></form>",
            ARTICLE_TEXT,
        ),
        (
            f"<div class=a>{ARTICLE_TEXT}</div><div class=ad>Buy</div><div class=a>End",
            f"{ARTICLE_TEXT} End",
        ),
        (
            f"<div id=header><h1>Site</h1>{LONG_TEXT}</div><div class=c3ad9f>x<p class=ad2>Buy",
            "x",
        ),
        ("<head><title>t</title><body></div>plain &#" + "0" * 5_000 + "65;", "plain A"),
        ("<header><h1>Site</h1></header><article></article><footer>Legal</footer>", ""),
    ],
)
def test_converts_markup_to_plain_text(markup, text):
    assert extract_single_page_text(markup) == text


@given(
    st.lists(
        st.sampled_from([*"<>/='\"!&#9 ", *"p div a li td tr class=- -- svg".split()])
    )
)
@settings(deadline=None, max_examples=300)
def test_handles_arbitrary_malformed_markup(parts):
    assert "  " not in extract_single_page_text("".join(parts))


def test_host_consensus_overrides_misleading_page(spark):
    def make_page(n: int, article_words: int, thread_words: int) -> str:
        return (
            f'<div class="w item-{n}"><div class="k7"><p>{prose(n, article_words)}</p></div>'
            f'<div class="k8"><p>{prose(-1, thread_words)}</p></div></div>'
        )

    rows = [(n, f"https://Big.example/{n}", make_page(n, 200, 20)) for n in range(150)]
    rows += [
        (n, "http://big.example:80", f"<section class=z>Story {n}")
        for n in range(150, 180)
    ]
    misleading_page = make_page(0, 10, 900)
    rows += [
        (200, "//me@big.example?x", misleading_page),
        (201, "http://other.example", misleading_page),
    ]
    rows += [(202, "https://big.example", f"<main>{ARTICLE_TEXT}</main>")]
    results = collect_by_key(run_extraction(spark, rows), "page_id")
    assert all(results[n].text == " ".join(prose(n, 200).split()) for n in range(150))
    assert (results[150].text, results[150].by_consensus) == ("Story 150", True)
    assert results[200].text == " ".join(prose(0, 10).split())
    assert results[200].path == "/body/div.item-*.w/div.k7"
    assert results[201].path.endswith("k8") and not results[201].by_consensus
    assert (results[202].text, results[202].by_consensus) == (ARTICLE_TEXT, False)


def test_handles_multiple_templates_per_host(spark):
    templates = [
        f"<div><h1>Title</h1><p>{ARTICLE_TEXT}</div>",
        f"<div><div>A word from elsewhere.</div><div><h1>Title</h1><p>{ARTICLE_TEXT}</div></div>",
        f"<div></div><section>Title<p>{ARTICLE_TEXT}</section>",
    ]
    assignments = enumerate((0, 0, 0, 0, 1, 1, 2, 2))
    rows = [
        (n, "//a.example", templates[template_id].replace("Title", f"T{n}"))
        for n, template_id in assignments
    ]
    for row in run_extraction(spark, rows).collect():
        assert (row.text, row.by_consensus) == (f"T{row.page_id} {ARTICLE_TEXT}", True)


def test_prefers_article_over_long_sitewide_notice(spark):
    articles = [" ".join(prose(n, 400 if n < 2 else 9).split()) for n in range(30)]
    pages = (
        f"<div class=k1>{LONG_TEXT}</div><div class=k2>{text}</div>"
        for text in articles
    )
    results = collect_by_key(
        run_extraction(spark, [(n, "//a.example", p) for n, p in enumerate(pages)]),
        "page_id",
    )
    assert [results[n].text for n in range(30)] == articles


@pytest.mark.parametrize(
    "frame",
    [
        "<div class=content><div>{}</div><div><h2>{}</h2></div><div>{}</div></div>",
        "<table><tr><td>{}<td><h2>{}</h2>{}<td><a href=/>Home</a></table>",
        "<table><tr><td>{}<tr><td>{}<tr><td>{}</table>",
        "<div><div>{}</div><div>{} {}</div></div><div><div>Another column.</div></div>",
    ],
)
def test_keeps_full_article_split_across_unnamed_containers(frame):
    parts = ["a" * 600, "Later", "b" * 400]
    for ordered_parts in (parts, parts[::-1]):
        assert extract_single_page_text(frame.format(*ordered_parts)) == " ".join(
            ordered_parts
        )


def test_keeps_unnamed_siblings_unless_repeated_across_host(spark):
    def make_article_parts(n: int) -> list[str]:
        return [f"{n} {'a' * 600}", f"{n // 2} {'b' * 400}"]

    def make_page(n: int) -> str:
        first, second = make_article_parts(n)
        blocks = [
            "We count visits.",
            first,
            f"<h3>Offer</h3><div>Brand {n % 4}</div>",
            second,
        ]
        return "<div class=content>" + "".join(
            f"<div>{block}</div>" for block in blocks
        )

    rows = [(n, "//a.example", make_page(n)) for n in [*range(20), *[0] * 10]]
    results = run_extraction(spark, rows).collect()
    assert len(results) == len(rows)
    for row in results:
        assert (row.text, row.by_consensus) == (
            " ".join(make_article_parts(row.page_id)),
            True,
        )


def test_keeps_article_section_about_comments():
    section = (
        "<section><h2>Comments</h2><p>They start with #.<div>Like this.</div></section>"
    )
    text = extract_single_page_text(
        f"<article><h1>Syntax</h1><p>{ARTICLE_TEXT}</p>{section}</article>"
    )
    assert text == f"Syntax {ARTICLE_TEXT} Comments They start with #. Like this."


def test_removes_unlabelled_notices_and_ads_inside_article(spark):
    def make_page(n: int, text: str) -> str:
        notice = "We count <b>every</b> visit."
        ad = f"Buy brand {n % 3} today."
        return (
            f"<article><h1>T{n}</h1><div class=k1>{notice}</div><p>{text}</p>"
            f"<div class=k2><div>{ad}</div></div><div class=k3>Quote {n}</div></article>"
        )

    articles = [" ".join(prose(n, 1 if n == 0 else 60).split()) for n in range(30)]
    rows = [(n, "//a.example", make_page(n, text)) for n, text in enumerate(articles)]
    for row in run_extraction(spark, rows).collect():
        assert row.text == f"T{row.page_id} {articles[row.page_id]} Quote {row.page_id}"


def test_removes_any_number_of_rotating_ads(spark):
    def make_page(n: int) -> str:
        return f"<article><h1>T{n}</h1><p>{ARTICLE_TEXT}</p><div>Buy brand {n % 200}.</div></article>"

    rows = [(n, "//a.example", make_page(n)) for n in range(1_000)]
    rows += [(None, "//a.example", make_page(n)) for n in (1, 1, 2)] + [
        (3, "//b.example", make_page(3))
    ]
    expected = [f"T{n} {ARTICLE_TEXT}" for n in (*range(1_000), 1, 1, 2)] + [
        f"T3 {ARTICLE_TEXT} Buy brand 3."
    ]
    assert sorted(row.text for row in run_extraction(spark, rows).collect()) == sorted(
        expected
    )


def test_keeps_article_with_same_dom_path_as_notice(spark):
    articles = [" ".join(prose(n, 60).split()) for n in range(12)]
    pages = [
        f"<div>{articles[0]}</div>",
        *(f"<p>{a}<div>We count visits." for a in articles[1:]),
    ]
    rows = [
        (n, "//a.example", f"<article><h1>T</h1>{page}") for n, page in enumerate(pages)
    ]
    for row in run_extraction(spark, rows).collect():
        assert row.text == f"T {articles[row.page_id]}"


def test_keeps_content_shared_between_articles(spark):
    unique_texts = [" ".join(prose(n, 60).split()) for n in range(12)]
    templates = {
        "//paragraph": ("<p>{own}<p>{story}", "{own} {story}"),
        "//division": ("<div>{own}</div><div>{story}</div>", "{own} {story}"),
        "//heading": ("<div><h2>Summary</h2></div><p>{own}", "Summary {own}"),
        "//retitled": ("<h1>T{n}</h1><div>{story}</div>", "T{n} {story}"),
        "//copied": ("<p>{story}</p><div>A caption.</div>", "{story} A caption."),
    }
    rows = [
        (n, url, "<article>" + markup.format(n=n, own=text, story=ARTICLE_TEXT))
        for url, (markup, _) in templates.items()
        for n, text in enumerate(unique_texts)
    ]
    for row in run_extraction(spark, rows).collect():
        n = row.page_id
        assert row.text == templates[row.url][1].format(
            n=n, own=unique_texts[n], story=ARTICLE_TEXT
        )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    pages_df = queries.read_corpus_table(spark, sample_dir, "pages")
    rows = (
        queries.html_extraction(spark, sample_dir).join(pages_df, "page_id").collect()
    )
    assert len(rows) == pages_df.count()
    for row in rows:
        article = row.html.partition("<article>")[2].partition("</article>")[0]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_handles_nulls_duplicates_and_large_pages(spark):
    deep_html = "<div>" * 30_000 + "deep 😀"
    wide_html = "<article>" + "<p><b>word" * 100_000
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "no host", deep_html),
        (4, "//a.example", wide_html),
    ]
    results = run_extraction(
        spark, [*rows, *[(None, "//b.example", "<p>twice")] * 2]
    ).collect()
    lengths = [(row.page_id or 0, row.n_chars) for row in results]
    assert sorted(lengths) == [(0, 5), (0, 5), (1, 0), (2, 0), (3, 6), (4, 499_999)]
    assert run_extraction(spark, []).collect() == []
