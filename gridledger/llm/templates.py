"""Extract the main text of web pages by removing site boilerplate.

Each page's element subtrees are hashed, and Spark counts the hashes per host. Hashes that occur on
many of a host's pages form its template (Bar-Yossef and Rajagopalan, "Template detection via data
mining", 2002). The following are then removed from each page:

1. subtrees whose content hash is in the template;
2. layout elements whose position hash is in the template and that sit beside the main column, which
   holds most of the site's text;
3. elements that the page's own markup identifies as outside the article. This covers reader
   comments, and is the only signal for hosts with too few pages.

Learning templates shuffles only hashes. Template size is bounded regardless of a host's page count:
the subtrees found on half of its pages number at most twice those of an average page.
"""

from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.frames import join_salted, restore_input_columns, nest_input_columns
from gridledger.llm.markup import CONTAINERS, ROOT, TEXT_BLOCKS, Element, Page
from gridledger.llm.tasks import ddl_to_arrow_type, map_rows
from gridledger.operators.groups import join_group_values, keep_first_per_group
from gridledger.scratch import materialize, scratch_scope

# Maps each frequent hash to its page count and its mean character count on those pages.
Template = Mapping[int, tuple[int, float]]

# A main column has at least this many times the text of all its siblings combined.
DOMINANCE_RATIO = 2
# Minimum page count and share of the site for content in a declared article to count as template.
ARTICLE_PAGES, ARTICLE_SHARE = 8, 0.8
# Templates are broadcast if they total at most this many subtrees (about 40 MB).
BROADCAST_SUBTREES = 1_000_000
# Otherwise a salted shuffle join is used, splitting large hosts into buckets of this many pages.
PAGES_PER_LOT = 5_000

_EXTRACT_SCHEMA = "struct<text string, template_chars long>"


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without user info or port, or an empty string if missing."""
    host = F.regexp_extract(url, r"^[^/?#]*//(?:[^/?#]*@)?(\[[^/?#\]]*\]|[^/?#:]*)", 1)
    return F.lower(F.coalesce(host, F.lit("")))


def learn_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.5
) -> DataFrame:
    """Find the frequent ``subtrees`` for each ``host`` in ``pages (url, html)``.

    Pages are deduplicated by article, so copies and duplicate rows cannot turn an article into a
    template. Pages without a host or text are skipped, and empty input yields no templates. Long
    pages are not truncated, and other columns are ignored.
    """
    pages_with_host = pages.select(extract_host("url").alias("host"), "html").filter(
        "host != ''"
    )
    hash_schema = (
        "host string, article long, whole long, hashes array<long>, chars array<long>"
    )
    with scratch_scope(pages.sparkSession) as keep:
        page_hashes = map_rows(pages_with_host, _extract_subtree_hashes, hash_schema)
        counts = materialize(
            keep_first_per_group(page_hashes, ["host", "article"], ["whole", "hashes"])
            .selectExpr("host", "inline(arrays_zip(hashes, chars)) AS (hash, chars)")
            .groupBy("host", "hash")
            .agg(F.count("*").alias("pages"), F.expr("sum(chars) / count(*) AS chars"))
            .filter(F.col("pages") >= min_pages)
        )
        site_totals = counts.filter(F.col("hash") == ROOT).selectExpr(
            "host", "pages AS site_pages"
        )
        return keep(
            join_group_values(
                counts,
                site_totals,
                ["host"],
                where=f"pages >= {min_share} * site_pages",
            )
            .groupBy("host")
            .agg(F.expr("collect_list(struct(hash, pages, chars)) AS subtrees"))
        )


def _extract_subtree_hashes(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Yield each page's distinct content and position hashes, with character counts by position."""
    for host, html in rows:
        page, chars_by_hash = Page(html or ""), {}
        for element in page.elements:
            chars_by_hash[element.content] = 0
            chars_by_hash[element.place] = (
                chars_by_hash.get(element.place, 0) + element.chars
            )
        if chars_by_hash:
            article_hash = (
                sum(part.content for part in page.articles() or [page.root]) % 2**63
            )
            yield host, article_hash, page.root.content, list(chars_by_hash), list(
                chars_by_hash.values()
            )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add the main ``text`` to ``pages (url, html)``, learning templates from them by default.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Out-of-range character references become U+FFFD.
    ``template_chars`` is the number of non-whitespace characters removed by the template.

    Null or empty HTML yields empty text. Pages with a null or hostless URL rely on markup alone.
    Long and deeply nested pages are parsed in full. Duplicate rows get the same text, and empty
    input yields empty output. Other columns are preserved unless an added column has the same name.
    """
    templates = learn_templates(pages) if templates is None else templates
    result_type = ddl_to_arrow_type(_EXTRACT_SCHEMA)

    @F.arrow_udf(_EXTRACT_SCHEMA)
    def extract(hosts: pa.Array, htmls: pa.Array, subtrees: pa.Array) -> pa.Array:
        template_cache, results = {}, []
        for host, html, host_subtrees in zip(hosts.to_pylist(), htmls, subtrees):
            if host not in template_cache:
                template_cache[host] = {
                    s["hash"]: (s["pages"], s["chars"])
                    for s in host_subtrees.as_py() or []
                }
            results.append(
                extract_page_text(Page(html.as_py() or ""), template_cache[host])
            )
        return pa.array(results, result_type)

    rows = _with_templates(
        nest_input_columns(pages, host=extract_host("url")), templates
    )
    extracted = rows.select(
        "row", extract("host", "row.html", "subtrees").alias("found")
    )
    return restore_input_columns(
        extracted.select("row", "found.*"), "text", "template_chars"
    )


def _with_templates(rows: DataFrame, templates: DataFrame) -> DataFrame:
    if (templates.agg(F.sum(F.size("subtrees"))).first()[0] or 0) <= BROADCAST_SUBTREES:
        return rows.join(F.broadcast(templates), "host", "left")
    host_counts = rows.groupBy("host").count()
    salt_source = F.struct("row.url", "row.html")
    return join_salted(
        rows,
        templates.hint("merge"),
        "host",
        host_counts,
        salt_source,
        PAGES_PER_LOT,
        "left",
    )


def extract_page_text(page: Page, template: Template) -> tuple[str, int]:
    """Return a page's main text and the number of characters removed by its site's template."""
    articles = page.articles()
    repeated = _find_repeated_elements(page, template, articles)
    template_coverage = _count_covering_elements(
        page, repeated + _find_layout_elements(page, template, articles, repeated)
    )
    boilerplate = [
        e for e in page.elements if page.is_furniture(e) or not articles and _is_menu(e)
    ]
    annotated_texts = zip(
        page.texts,
        template_coverage,
        _count_covering_elements(page, boilerplate),
        _count_covering_elements(page, articles),
    )
    main_texts = (
        text
        for text, in_template, in_boilerplate, in_article in annotated_texts
        if text is None
        or not (in_template or in_boilerplate)
        and (in_article or not articles)
    )
    runs = groupby(main_texts, lambda text: text is not None)
    blocks = (" ".join("".join(run).split()) for is_text, run in runs if is_text)
    removed = "".join(
        text
        for text, in_template in zip(page.texts, template_coverage)
        if text and in_template
    )
    return "\n".join(filter(None, blocks)), sum(map(len, removed.split()))


def _count_covering_elements(page: Page, elements: Iterable[Element]) -> list[int]:
    """Count how many of ``elements`` contain each of the page's text nodes."""
    deltas = [0] * (len(page.texts) + 1)
    for element in elements:
        deltas[element.start] += 1
        deltas[element.stop] -= 1
    return list(accumulate(deltas))


def _is_menu(element: Element) -> bool:
    return element.tag in ("ul", "ol", "div") and element.linked >= 0.9 * element.chars


def _find_maximal_frequent_subtrees(
    roots: Iterable[Element], template: Template, min_pages: float
) -> list[Element]:
    """Return the maximal subtrees of ``roots`` whose content is on at least ``min_pages`` pages."""
    subtrees, stack = [], list(roots)
    while stack:
        element = stack.pop()
        if template.get(element.content, [0])[0] >= min_pages:
            subtrees.append(element)
        else:
            stack += element.children
    return subtrees


def _find_repeated_elements(
    page: Page, template: Template, articles: list[Element]
) -> list[Element]:
    """Find the elements to remove because their content is in the template.

    The threshold is higher inside articles, since many may quote the same passage. An article that
    is mostly repeated content is a near-duplicate and is left intact.
    """
    article_coverage = _count_covering_elements(page, articles)
    candidates = _find_maximal_frequent_subtrees([page.root], template, 1)
    repeated = [e for e in candidates if not any(article_coverage[e.start : e.stop])]
    site_pages = template.get(ROOT, [0])[0]
    for article in articles:
        article_matches = _find_maximal_frequent_subtrees(
            [article], template, max(ARTICLE_PAGES, ARTICLE_SHARE * site_pages)
        )
        if 2 * sum(element.chars for element in article_matches) < article.chars:
            repeated += article_matches
    return repeated


def _find_layout_elements(
    page: Page, template: Template, articles: list[Element], repeated: list[Element]
) -> list[Element]:
    """Walk down the main column and collect its siblings whose position is in the template.

    The main column is the element containing the declared articles. If there are none, it is chosen
    by each position's site-wide text length, so that a very short article does not skew the choice.
    """
    article_containers = set(articles)
    dropped_chars = dict.fromkeys([*page.elements, page.root, None], 0)
    removed = {*repeated, *filter(page.is_furniture, page.elements)}
    for element in page.elements:
        dropped_chars[element] = (
            element.chars if element in removed else dropped_chars[element]
        )
        dropped_chars[element.parent] += dropped_chars[element]
        if element in article_containers:
            article_containers.add(element.parent)

    layout_elements, column = [], page.root
    while column not in articles:
        weights = {}
        for child in column.children:
            mean_chars = template[child.place][1] if child.place in template else 0
            page_chars = 0 if child.place in template else child.chars
            weights[child.place] = max(
                weights.get(child.place, mean_chars)
                + page_chars
                - dropped_chars[child],
                0,
            )
        direct_chars = column.chars - sum(child.chars for child in column.children)
        threshold = (
            DOMINANCE_RATIO
            / (DOMINANCE_RATIO + 1)
            * (direct_chars + sum(weights.values()))
        )
        candidates = [
            child for child in column.children if child in article_containers
        ] or [
            c
            for c in column.children
            if c.tag in CONTAINERS and weights[c.place] > threshold
        ]
        if len(candidates) != 1:
            break
        siblings = (child for child in column.children if child is not candidates[0])
        layout_elements += [
            e
            for e in siblings
            if e.place in template and not _may_be_title_or_lead(e, articles)
        ]
        [column] = candidates
    return layout_elements


def _may_be_title_or_lead(element: Element, articles: list[Element]) -> bool:
    """Return whether a sibling of an inferred main column may be its title or lead paragraph."""
    return not articles and (element.tag in TEXT_BLOCKS or element.has_title)
