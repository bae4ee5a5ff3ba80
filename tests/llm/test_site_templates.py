import html
import re

import pytest
from pyspark.sql import functions as F

from chartwatch.llm.main_text import PageLayout
from chartwatch.llm.queries import page_texts
from chartwatch.llm.site_templates import extract_main_text
from chartwatch.llm.tables import read_corpus_table
from tests.compare import assert_same_rows
from tests.llm.corpora import generate_prose, read_stored_rows, table

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


@pytest.mark.parametrize(
    "source, text",
    [
        # Synthetic markup, some of it intentionally malformed.
        (None, ""),
        ("just  text", "just text"),
        ("<p>a &amp;lt; b &#x1F600;&nbsp;c < d</p>", "a &lt; b 😀 c < d"),
        (
            "<P>in<B>line</B>\n <i>tags</i><p><b>open<br><p>next",
            "inline tags\nopen\nnext",
        ),
        (
            '<script>x="</p><p>no"</script><p title="a>b">yes<!-- <p>no --></p><style>p{',
            "yes",
        ),
        (
            "<ul><li>one<li>two<ul><li>three</ul></ul>four</div>five",
            "one\ntwo\nthree\nfour\nfive",
        ),
        (
            "<nav>menu</nav><p>out</p><article><p>in</p><aside>side</aside></article>",
            "in",
        ),
        (
            "<main><p>post</p><div id=comments><article>first!</article></div></main>",
            "post",
        ),
        (
            "<form><div class='has-sidebar'><article><h1>Title</h1></article></div></form>",
            "Title",
        ),
        (
            "<aside><article><h1>Teaser</aside><article><header><h1>Title</header>a",
            "Title\na",
        ),
        ('<p class="ad">buy<p class="headline">news<p hidden>secret', "news"),
        (
            "<div><a>Home</a> | <a>About</a></div><p>Read <a>this</a> today",
            "Read this today",
        ),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000 + "<a href='", "deep"),
    ],
    ids=lambda value: str(value)[:20],
)
def test_extracts_main_text_from_single_page(source, text):
    assert PageLayout(source).main_text(set()) == text


def test_page_texts_returns_full_article_text(spark, large_dir):
    expected = []
    for page_id, url, source in read_stored_rows(
        large_dir, "pages", ("page_id", "url", "html")
    ):
        article = re.search("(?s)<article>(.*)</article>", source)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_texts(spark, large_dir), expected)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_removes_unlabelled_boilerplate_per_host(spark, configure, broadcast_limit):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    motto = "Our motto stands on every page."
    quote = "A quote in a few."
    share_prompt = "Tell a friend."
    pages, expected = [], []

    def add_page(url, source, *expected_blocks):
        expected.append((len(pages), url, "\n".join(filter(None, expected_blocks))))
        pages.append((len(pages), url, source))

    for n in range(12):
        body = generate_prose(n, 20)
        optional_quote = quote * (n < 4)
        unlabelled_html = f"<div class=x{n}><div>{motto}</div></div><div><p>{body}<p>{optional_quote}</div>"
        add_page(
            f"http{'s' * (n % 2)}://Soup.example:80/{n}",
            unlabelled_html,
            body,
            optional_quote,
        )
        article_html = (
            f"<article><p>{body}<p>{optional_quote}<p>{share_prompt}</article>"
        )
        add_page(f"http://news.example/{n}", article_html, body, optional_quote)
        add_page(f"http://mirror.example/{n}", f"<p>{motto}", motto)
        add_page(
            f"http://echo.example/{n}",
            f"<p>Visit {n}</p><article><p>{quote}</article>",
            quote,
        )
        add_page(
            None if n % 2 else "no host", unlabelled_html, motto, body, optional_quote
        )
    assert_same_rows(extract_main_text(table(spark, pages, PAGES_SCHEMA)), expected)


def test_removes_rotating_boilerplate_on_large_host_by_frequency_alone(
    spark, large_dir
):
    pages_df = read_corpus_table(spark, large_dir, "pages")
    host = F.split("url", "/")[2]
    is_largest_host = host == pages_df.select(F.mode(host)).first()[0]
    unlabelled_html = F.regexp_replace(
        "html", "<(na|foo|arti)(v|ter|cle)>", '<div class="$1">'
    )
    unlabelled_html = F.regexp_replace(
        unlabelled_html, "</(nav|footer|article)>", "</div>"
    )
    unlabelled_html = F.regexp_replace(
        unlabelled_html, '(?<=class="a)d|</?a( [^>]*)?>', ""
    )
    actual_df = extract_main_text(
        pages_df.where(is_largest_host).withColumn("html", unlabelled_html)
    )
    assert_same_rows(actual_df, extract_main_text(pages_df.where(is_largest_host)))


def assert_texts(spark, sources, expected_texts):
    pages = [(n, f"http://a.example/{n}", source) for n, source in enumerate(sources)]
    expected = [
        (n, url, text) for (n, url, _), text in zip(pages, expected_texts, strict=True)
    ]
    assert_same_rows(extract_main_text(table(spark, pages, PAGES_SCHEMA)), expected)


@pytest.mark.parametrize("stamp", ["", "Visit {}"])
@pytest.mark.parametrize(
    "layout", ["<div class=c><h1>{}</h1><p>{}</div>", "<h1>{}</h1><p>{}</p>"]
)
def test_keeps_duplicate_unlabelled_articles_and_removes_rotating_ads(
    spark, layout, stamp
):
    # Synthetic data: eight articles paired with each of six ads, plus two that appear only once.
    pairs = [(article_id, ad_id) for article_id in range(8) for ad_id in range(6)] + [
        (8, 0),
        (9, 1),
    ]
    sources, expected_texts = [], []
    for n, (article_id, ad_id) in enumerate(pairs):
        title = f"Story {article_id}"
        body = generate_prose(article_id, 25)
        page_stamp = stamp.format(n)
        sources.append(
            f"<div class=x>Buy {ad_id}</div>{layout.format(title, body)}<div>{page_stamp}"
        )
        expected_texts.append(f"{title}\n{body}\n{page_stamp}".strip())
    assert_texts(spark, sources, expected_texts)


def test_keeps_infrequent_slot_regardless_of_block_count(spark):
    # Synthetic data: three of thirty pages share a list of five steps.
    steps = [f"Step {k}" for k in range(5)]
    page_blocks = [[generate_prose(n, 25), *steps * (n < 3)] for n in range(30)]
    assert_texts(
        spark,
        ["<p>" + "<li>".join(blocks) for blocks in page_blocks],
        map("\n".join, page_blocks),
    )


def test_keeps_article_in_ad_slot(spark):
    # Synthetic data: the last two pages have their article where the others have an ad.
    sources = [
        f"<div class=x>Buy no. {n % 3}</div><p>{generate_prose(n, 25)}"
        for n in range(30)
    ]
    sources += [
        f"<div class=x>{generate_prose(30, 25)}</div><p>By us",
        "<div class=x>Gone</div>",
    ]
    expected_texts = [
        *(generate_prose(n, 25) for n in range(30)),
        f"{generate_prose(30, 25)}\nBy us",
        "Gone",
    ]
    assert_texts(spark, sources, expected_texts)


def test_keeps_unlabelled_article_repeated_on_most_pages_of_host(spark):
    # Synthetic data: one article between every pair of five ads, plus five other articles.
    triples = [(5, a, b) for a in range(5) for b in range(5)] + [
        (n, n, n) for n in range(5)
    ]
    template = "<div class=x>Buy {}</div><p>{}</p><div class=y>Rent {}</div>"
    sources = [
        template.format(a, generate_prose(article_id, 25), b)
        for article_id, a, b in triples
    ]
    assert_texts(
        spark, sources, [generate_prose(article_id, 25) for article_id, _, _ in triples]
    )


def test_handles_null_empty_duplicate_and_large_pages(spark):
    long_text = generate_prose(0, 100_000)
    url = "http://a.example/"
    source = "<p>" + long_text.replace("\n", "<p>")
    pages = [
        (1, url, None),
        (2, url, ""),
        (None, None, "x"),
        (3, url, source),
        (3, url, source),
    ]
    expected = [
        (1, url, ""),
        (2, url, ""),
        (None, None, "x"),
        (3, url, long_text),
        (3, url, long_text),
    ]
    assert_same_rows(extract_main_text(table(spark, pages, PAGES_SCHEMA)), expected)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []
