"""Tests for boilerplate removal. All pages are synthetic; some are intentionally malformed."""

import re
from collections import Counter
from html import unescape

import pyarrow.parquet
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridledger.llm import queries, templates
from gridledger.llm.markup import Page
from gridledger.llm.templates import (
    extract_main_text,
    learn_templates,
    extract_page_text,
    extract_host,
)
from tests.llm.corpora import evaluate_on_texts, prose, table

PAGE_SCHEMA = "page_id long, url string, html string"


def make_nonsemantic_page(page_id: int, article: str) -> str:
    """Build a page with static and per-page boilerplate but no semantic tags or class names."""
    paragraphs = "".join(f"<p>{line}" for line in article.splitlines())
    return f"""<div class=k>{prose(("menu", page_id), 8)}</div><p>{prose("notice", 8)}</p>
        <div><div>{prose(("advert", page_id), 8)}</div><div id=post-{page_id}>{paragraphs}
        <p>{prose("plea", 8)}</div></div><div><p>{prose("terms", 900)}<p>Day {page_id}</div>"""


def make_site_pages(host: str, articles: list[str]) -> list[tuple]:
    return [
        (n, f"http://{host}/{n}", make_nonsemantic_page(n, text))
        for n, text in enumerate(articles)
    ]


def extract_texts(rows: list[tuple], **options) -> list[str]:
    extracted = extract_main_text(
        table(PAGE_SCHEMA, rows).repartition(3), **options
    ).collect()
    texts = {row[:3]: row.text for row in extracted}
    assert len(extracted) == len(rows)
    return [texts[row] for row in rows]


def load_sample_pages(folder) -> list[tuple]:
    """Return each sample page with its article text. The markup is simple enough for regexes."""
    samples = []
    for page in pyarrow.parquet.read_table(folder / "pages.parquet").to_pylist():
        blocks = re.split(r"</?(?:p|h1)>", re.split("</?article>", page["html"])[1])
        lines = (
            " ".join(unescape(re.sub("<br?>", " ", block)).split()) for block in blocks
        )
        samples.append((*page.values(), "\n".join(filter(None, lines))))
    return samples


def test_subtree_frequency_alone_identifies_even_short_articles():
    articles = [prose(n, 200) for n in range(6)] + ["Tiny.", ""]
    rows = make_site_pages("a.example", articles)
    assert extract_texts(rows[:-1]) == articles[:-1]
    assert prose("terms", 8) in extract_page_text(Page(rows[0][2]), {})[0]


def test_templates_are_per_host_and_apply_to_new_pages():
    articles = [prose(n, 200) for n in range(5)]
    templates_df = learn_templates(
        table(PAGE_SCHEMA, make_site_pages("a.example", articles[:4]))
    )
    new_pages = [
        make_site_pages(host, articles)[-1] for host in ("A.example:80", "b.example")
    ]
    known, unknown = extract_texts(new_pages, templates=templates_df)
    assert (
        known == articles[-1]
        and articles[-1] in unknown
        and prose("notice", 8) in unknown
    )


def test_subtree_counts_match_reference_implementation():
    rows = make_site_pages(
        "a.example", [prose(n, 24) + "\n" + prose(n % 3 > 0, 8) for n in range(9)]
    )
    hashes = [
        {h for e in Page(html).elements for h in (e.place, e.content)}
        for *_, html in rows
    ]
    counts = Counter(value for page_hashes in hashes for value in page_hashes)
    [(host, subtrees)] = learn_templates(table(PAGE_SCHEMA, rows * 2)).collect()
    assert host == "a.example" and {3, 6, 9} < set(counts.values())
    assert {s.hash: s.pages for s in subtrees} == {
        h: n for h, n in counts.items() if n >= 4.5
    }


def test_removes_in_article_boilerplate_but_keeps_quotes_duplicates_and_near_duplicates():
    def make_pages(
        host: str, articles: list[str], boilerplate: str = ""
    ) -> list[tuple]:
        bodies = ["<p>".join([*text.splitlines(), boilerplate]) for text in articles]
        htmls = [
            f"<div>Advert {n}</div><article>{body}</article>"
            for n, body in enumerate(bodies)
        ]
        return [(n, f"http://{host}/", html) for n, html in enumerate(htmls)]

    with_quotes = [prose(n) + "\n" + prose(n % 3 > 0, 8) for n in range(12)]
    duplicates = [prose(0)] * 12
    near_duplicates = [f"{prose(0)}\nNumber {n}." for n in range(12)]
    rows = (
        make_pages("a", with_quotes, "Follow us.")
        + make_pages("b", duplicates)
        + make_pages("c", near_duplicates)
    )
    assert extract_texts(rows) == with_quotes + duplicates + near_duplicates


def test_templates_too_large_to_broadcast_give_same_texts_without_partition_skew(
    monkeypatch, configure
):
    monkeypatch.setattr(templates, "BROADCAST_SUBTREES", 0)
    monkeypatch.setattr(templates, "PAGES_PER_LOT", 5)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    articles = [prose(n, 200) for n in range(60)]
    rows = [
        *make_site_pages("hot", articles),
        *make_site_pages("cold", articles[:4]),
        (0, None, "<p>Alone"),
    ]
    result = extract_main_text(table(PAGE_SCHEMA, rows)).selectExpr(
        "text", "spark_partition_id()"
    )
    texts, partition_ids = zip(*result.collect())
    assert Counter(texts) == Counter([*articles, *articles[:4], "Alone"])
    assert max(Counter(partition_ids).values()) < 30


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<P> a \n\t<b>b</b>c&nbsp;<br>d<p><p>e<hr>f</div>g", "a bc d\ne\nfg"),
        (
            "&lt;p&gt; &amp;amp; &#x1F642;&#233; &unknown; 1 < 2",
            "<p> &amp; 🙂é &unknown; 1 < 2",
        ),
        (
            "<title>T</title><script>'</p>'</script ><style>p{}</style>a<!-- <p>b -->c",
            "ac",
        ),
        ("<p title=\"a > b\" x='>'>c<script>never closed", "c"),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            "<header>h</header><nav>n</nav>a<aside>s</aside>b<form>f</form><footer>f",
            "a\nb",
        ),
        (
            "<p>a<span class='x ad'><span>b</span>c</span>d<i hidden>e</i><p class=lead>f",
            "ad\nf",
        ),
        ("x<article><header><h1>T</h1></header>a<div id=comments><article>c", "T\na"),
        (
            "<div class='cookie-notice'>c</div><div class=has-sidebar><main>a</main>b</div>",
            "a",
        ),
        (
            "<form><nav>n</nav><h1>Title</h1><p>All of the text</form>",
            "Title\nAll of the text",
        ),
        (
            "<ul><li><a href=/>Home</a><li><a href=/b>B</a></ul><p><a href=/>Link</a>",
            "Link",
        ),
        (
            "<article class='post tag-menu'>a</article><article>b</article><a href='x",
            "a\nb",
        ),
    ],
)
def test_parses_markup_like_a_browser(html, text):
    assert extract_page_text(Page(html), {}) == (text, 0)


def test_extracts_normalized_host_from_url():
    urls = ["HTTP://u:p@Ex.com:80/a@b", "//[::1]:8/", "http://h?x", "h/a//b", "", None]
    assert evaluate_on_texts(extract_host("text"), *urls) == [
        "ex.com",
        "[::1]",
        "h",
        "",
        "",
        "",
    ]


def test_handles_edge_case_pages_and_preserves_extra_columns():
    long_text = prose(1, 200_000)
    expected = [
        (None, None, ""),
        ("http://h/", "", ""),
        ("http://h/", "<nav>Only a menu</nav>", ""),
        ("nonsense", "Bare text", "Bare text"),
        ("nonsense", "Bare text", "Bare text"),
        ("http://h/", "<div>" * 20_000 + "Deep" + "</p>" * 20_000, "Deep"),
        ("http://h/", "a" + "<a b='" * 50_000, "a"),
        ("http://h/", long_text.replace("\n", "<p>"), long_text),
    ]
    schema = "url string, html string, Text string, host int, row int, subtrees int"
    pages = table(
        schema, [(url, html, "x", n, n, n) for n, (url, html, _) in enumerate(expected)]
    )
    result = extract_main_text(pages)
    assert result.columns == [
        "url",
        "html",
        "host",
        "row",
        "subtrees",
        "text",
        "template_chars",
    ]
    rows = sorted(result.collect(), key=lambda row: row.host)
    assert [(row.url, row.html, row.text) for row in rows] == expected
    assert extract_main_text(table(PAGE_SCHEMA, [])).isEmpty()


def test_page_texts_extracts_article_from_every_sample_page(spark, data_root):
    actual = sorted(queries.page_texts(spark, str(data_root / "sf0.01")).collect())
    samples = sorted(load_sample_pages(data_root / "sf0.01"))
    assert [row[:4] for row in actual] == [
        (n, url, text, len(text)) for n, url, _, text in samples
    ]
    assert sum(row.template_chars > 0 for row in actual) > 0.8 * len(actual)


def test_extracts_same_sample_texts_without_semantic_markup(data_root):
    samples = load_sample_pages(data_root / "sf0.1")
    semantic_tags = re.compile(r'(?<=[</])(?:nav|article|footer|div class="ad")>')
    rows = [
        (n, url, semantic_tags.sub("div>", html).replace("href", "x"))
        for n, url, html, _ in samples
    ]
    assert extract_texts(rows) == [text for *_, text in samples]


def test_decodes_numeric_character_references_of_any_length():
    zeros = "0" * 5000
    references = ["9" * 5000, f"{zeros}65", zeros, "0001114111000", f"x{zeros}42"]
    rows = [
        (n, "http://a.example/", f"<p>a &#{digits};{n}")
        for n, digits in enumerate(references)
    ]
    assert extract_texts(rows) == [
        "a \ufffd0",
        "a A1",
        "a \ufffd2",
        "a \ufffd3",
        "a B4",
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<div>Offer</div><div role=main><p>Body</div><div>Terms</div>", "Body"),
        (
            "<header>Site</header><div role=article><header>Title</header>Body</div>",
            "Title\nBody",
        ),
        (
            "<div ROLE='Article'>Body</div><div class=comment role=article>Reply</div>",
            "Body",
        ),
        ("<p>Lead <span role=main>and</span> body", "Lead and body"),
    ],
)
def test_aria_role_marks_article_like_a_semantic_tag(html, expected):
    assert extract_page_text(Page(html), {})[0] == expected


HTML_FRAGMENTS = "< > </ /> <!-- --> <p <div <li <td <a <article <script div p role=main class=ad = ' & &#9"


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS.split(), " ", "\n", "word"]), max_size=40
    ).map("".join)
)
def test_arbitrary_html_yields_trimmed_lines_even_if_template_matches_everything(html):
    page = Page(html)
    full_template = {
        h: (9, e.chars) for e in page.elements for h in (e.place, e.content)
    }
    for template in {}, full_template:
        lines = extract_page_text(page, template)[0].splitlines()
        assert all(line and line == " ".join(line.split()) for line in lines)
