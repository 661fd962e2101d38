import math
import re
from collections import Counter, defaultdict

import pytest

from gridledger.llm import queries
from gridledger.llm.urls import (
    ALLOW,
    ALPHABET_SIZE,
    BLOCK,
    Rule,
    filter_urls,
    fit_url_model,
)
from tests.llm.corpora import table, words

# All URLs in this file are synthetic.
PAGE_SCHEMA = "page_id long, url string"


def run_url_filter(urls, rules, model=None) -> list:
    return sorted(
        filter_urls(table(PAGE_SCHEMA, enumerate(urls)), rules, model).collect()
    )


def generate_urls(seed, count: int, language: str, domain: str) -> list[str]:
    names = zip(words(seed, count, language), words(f"{seed} path", count, language))
    return [f"https://{host}.{domain}/{path}/{len(host)}" for host, path in names]


def get_char_ngrams(url: str, order: int) -> list[str]:
    text = " " * order + re.sub(r"\d", "0", url.partition("://")[2]) + " "
    return [text[i : i + order + 1] for i in range(len(text) - order)]


def log_likelihood(url: str, training_urls: list[str], order: int) -> float:
    """Return the mean log-likelihood per character, using standard Witten-Bell smoothing."""
    counts_by_context = defaultdict(Counter)
    for gram in (
        gram for sample in training_urls for gram in get_char_ngrams(sample, order)
    ):
        for start in range(order + 1):
            counts_by_context[gram[start:-1]][gram[-1]] += 1
    total = 0
    for gram in get_char_ngrams(url, order):
        prob = 1 / ALPHABET_SIZE
        for start in range(order, -1, -1):
            if counts := counts_by_context[gram[start:-1]]:
                weight = counts.total() / (counts.total() + len(counts))
                prob = weight * counts[gram[-1]] / counts.total() + (1 - weight) * prob
        total += math.log(prob)
    return total / len(get_char_ngrams(url, order))


def test_parses_host_and_path_and_applies_longest_matching_rule():
    expected = {
        "https://WWW.Example.COM/en/A?x=/#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://awww.example.com/en/1#top": (
            "awww.example.com",
            "/en/1",
            "example.com/en/",
        ),
        "http://anexample.com/en/": ("anexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://com/": ("com", "/", "com/"),
        "http://example.com?to=http://x.net/es/": ("example.com", "", None),
        "http://example.com:80/": ("example.com:80", "/", None),
        "x\n://É.net/fr/\nb://c": ("É.net", "/fr/\nb://c", "net/fr/"),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = run_url_filter(expected, queries.URL_RULES)
    assert {row.url: (row.host, row.path, row.rule) for row in rows} == expected
    verdicts = {rule.host + rule.path: rule.verdict for rule in queries.URL_RULES}
    assert all(
        row.verdict == verdicts.get(row.rule, row.verdict) in (ALLOW, BLOCK)
        for row in rows
    )


@pytest.mark.parametrize("order", [1, 4])
def test_scores_match_reference_markov_model(order):
    good = generate_urls(1, 30, "south", "test")
    bad = generate_urls(1, 10, "east", "test") * 2
    labelled = (
        [(url, True) for url in good]
        + [(url, False) for url in bad]
        + [("x://y", None)]
    )
    model = fit_url_model(
        table("url string, accepted boolean", labelled), order, held_out=0
    )
    for row in run_url_filter(
        [good[0], bad[0], *generate_urls(2, 5, "north", "invalid")], [], model
    ):
        log_ratio = log_likelihood(row.url, good, order) - log_likelihood(
            row.url, bad, order
        )
        assert math.log(row.acceptance / (1 - row.acceptance)) == pytest.approx(
            log_ratio, abs=1e-5
        )


def test_model_classifies_unmatched_urls_without_python_udfs(python_steps):
    matched = generate_urls(1, 400, "south", "a.test") + generate_urls(
        1, 60, "east", "b.test"
    )
    unmatched = generate_urls(2, 50, "south", "invalid") + generate_urls(
        2, 50, "east", "invalid"
    )
    rules = [Rule(ALLOW, "a.test"), Rule(BLOCK, "b.test")]
    result = filter_urls(table(PAGE_SCHEMA, enumerate(unmatched + matched)), rules)
    assert not python_steps(result)
    rows = sorted(result.collect())[:100]
    assert [row.verdict for row in rows] == [ALLOW] * 50 + [BLOCK] * 50
    assert all(row.rule is None and abs(row.acceptance - 0.5) > 0.45 for row in rows)


def test_handles_tied_rules_duplicates_long_urls_and_single_class_labels():
    long_url = "http://other.test/" + "é/x" * 100_000
    rules = [Rule(BLOCK, "a.test"), Rule(ALLOW, "a.test")]
    rows = run_url_filter(["http://a.test", "http://a.test", long_url], rules)
    assert [row.verdict for row in rows] == [BLOCK, BLOCK, ALLOW]
    assert len(rows[2].path) == 300_001


def test_preserves_extra_columns_and_handles_empty_input():
    pages = table(
        "url string, text long, Host string, score string", [("http://a/", 1, "x", "y")]
    )
    assert filter_urls(pages, []).first().asDict() == {
        "url": "http://a/",
        "text": 1,
        "score": "y",
        "host": "a",
        "path": "/",
        "rule": None,
        "verdict": ALLOW,
        "acceptance": 0.5,
    }
    assert run_url_filter([], queries.URL_RULES) == []


def test_url_verdicts_covers_every_sample_page_and_model_agrees_with_rules(
    spark, data_root
):
    folder = str(data_root / "sf0.1")
    rows = queries.url_verdicts(spark, folder).collect()
    assert len(rows) == queries.read_table(spark, folder, "pages").count()
    agreements = [
        (row.acceptance >= 0.5) == (row.verdict == ALLOW) for row in rows if row.rule
    ]
    assert sum(agreements) > 0.9 * len(agreements)
