"""Filtering URLs by rules, and by what the rules' URLs look like wherever none fits.

Accepted and rejected URLs each train a character Markov model, whose orders are blended by
Witten-Bell smoothing: a long context counts only as far as it has been seen. A URL's score is the
difference of its two log-likelihoods per character. Held-out URLs turn that into a probability.

Everything is built-in functions. The models are tables of n-gram counts, and URLs that read alike
are counted and scored once, so a hot host is added up before it is shuffled. Rules become one
expression, which suits up to some hundreds; fit the model on a longer list instead.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.frames import (
    broadcast_if_small,
    restore_input_columns,
    nest_input_columns,
    deterministic_sum,
    uniform,
)
from gridledger.operators.groups import join_group_values
from gridledger.scratch import materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"
# Visible ASCII without capitals and with one digit, and the space that marks both ends.
ALPHABET_SIZE = 60
_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """A verdict for a lower-case host and all its subdomains, where the path starts as given."""

    verdict: str
    host: str
    path: str = ""


class UrlModel(NamedTuple):
    order: int
    # Per ``gram`` of ``order + 1`` characters, how often it was ``accepted`` and ``rejected``.
    counts: DataFrame
    # The log-odds of acceptance are ``slope * (score - midpoint)``.
    midpoint: float
    slope: float


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if the URL is null or lacks ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2)


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel | None = None
) -> DataFrame:
    """Judge the ``url`` of every row: add ``host, path, rule, verdict`` and ``acceptance``.

    The longest rule that fits decides, and of equally long ones the first. Elsewhere a URL is
    allowed if its ``acceptance``, the model's probability, is at least a half. By default the model
    is fitted on the rows that the rules decide; unless they show both verdicts, it allows all.

    A null URL is judged as an empty one, and a long one in full. Repeated rows are all kept, and
    no rows give none. Other columns are kept, unless they bear the name of an added one.
    """
    url = F.col("url")
    rows = nest_input_columns(
        pages, url=url, host=url_host(url), path=url_path(url), text=_normalize_url(url)
    )
    rows = _with_text_key(rows)
    ruled = rows.withColumn("fit", _longest_matching_rule(rules)).select(
        "*", "fit.rule", "fit.verdict"
    )
    with scratch_scope(pages.sparkSession) as keep:
        model = model or fit_url_model(
            ruled.withColumn("accepted", F.col("verdict") == ALLOW)
        )
        scores = keep(_score_texts(model, materialize(rows.select("text").distinct())))
    odds = model.slope * (F.col("score") - model.midpoint)
    judged = join_group_values(ruled, scores, ["key"]).withColumns(
        {
            "verdict": F.coalesce("verdict", F.when(odds >= 0, ALLOW).otherwise(BLOCK)),
            "acceptance": (1 + F.tanh(odds / 2)) / 2,
        }
    )
    return restore_input_columns(
        judged, "host", "path", "rule", "verdict", "acceptance"
    )


def fit_url_model(
    labelled: DataFrame, order: int = 4, held_out: float = 0.2
) -> UrlModel:
    """Fit on all of ``labelled (url, accepted)``; rows with a null label are skipped.

    A share ``held_out`` of the URLs calibrates the scores, and the others are counted. Both classes
    are taken as equally likely beforehand, so that the longer list has no advantage.
    """
    labelled = labelled.filter("accepted IS NOT NULL").select(
        _normalize_url(F.col("url")).alias("text"),
        "accepted",
        (uniform("url") < held_out).alias("held"),
    )
    with scratch_scope(labelled.sparkSession) as keep:
        examples = materialize(labelled.groupBy(*labelled.columns).count())
        counts = keep(
            _explode_ngrams(examples.filter("NOT held"), order)
            .groupBy("gram")
            .agg(
                F.expr("sum(if(accepted, count, 0)) AS accepted"),
                F.expr("sum(if(accepted, 0, count)) AS rejected"),
            )
        )
        if not all(counts.agg(F.sum("accepted"), F.sum("rejected")).first()):
            return UrlModel(order, counts, 0.0, 0.0)
        return _calibrate_model(
            UrlModel(order, counts, 0.0, 1.0), examples.filter("held")
        )


def _calibrate_model(model: UrlModel, examples: DataFrame) -> UrlModel:
    """Fit two normal curves of one width to the scores, if they tell the classes apart at all."""
    scored = _with_text_key(examples).join(
        _score_texts(model, examples.select("text").distinct()), "key"
    )
    means = [
        deterministic_sum(f"count * pow(score, {power})") / F.sum("count")
        for power in (1, 2)
    ]
    classes = sorted(scored.groupBy("accepted").agg(*means).collect())
    if len(classes) < 2 or classes[1][1] <= classes[0][1]:
        return model
    (_, low, low_square), (_, high, high_square) = classes
    variance = max((low_square - low**2 + high_square - high**2) / 2, 1e-6)
    return model._replace(midpoint=(low + high) / 2, slope=(high - low) / variance)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_url(url: Column) -> Column:
    """A URL without its scheme, in the models' alphabet. Serial numbers say nothing, so are 0s."""
    bare = F.regexp_replace(_ascii_lower(F.coalesce(url, F.lit(""))), r"^[a-z]+://", "")
    return F.translate(F.regexp_replace(bare, r"[^!-~]", "*"), "123456789", "0" * 9)


def _with_text_key(texts: DataFrame) -> DataFrame:
    """Add a short ``key``. It stands for a text, however long, in each of that text's grams."""
    return texts.withColumn("key", F.md5("text"))


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    path = F.col("path")
    fits = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*fits, F.lit(None)).cast("struct<rule string, verdict string>")


def _explode_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """A row for each character of a text and for its end, with the ``order`` characters before."""
    padded = f"concat(space({order:d}), text, ' ')"
    grams = f"regexp_extract_all({padded}, '(?=(.{{{order + 1:d}}}))')"
    return texts.selectExpr("*", f"explode({grams}) AS gram")


def _score_texts(model: UrlModel, texts: DataFrame) -> DataFrame:
    """The mean log-likelihood ratio per character of distinct texts: ``key, score``."""
    grams = _explode_ngrams(_with_text_key(texts), model.order)
    ratios = materialize(_compute_log_ratios(model, grams.select("gram").distinct()))
    return (
        grams.join(broadcast_if_small(ratios), "gram")
        .groupBy("key")
        .agg(F.expr("sum(millionths) / count(*) / 1e6 AS score"))
    )


def _compute_log_ratios(model: UrlModel, wanted: DataFrame) -> DataFrame:
    """For each ``gram``, seen or not, the log ratio of the probabilities of its last character.

    Ratios are whole millionths, so that their sums don't depend on the order of adding.
    """
    endings = f"explode(transform(sequence(1, {model.order + 1:d}), n -> right(gram, n))) AS ending"
    grams = model.counts.unionByName(
        wanted.selectExpr("gram", "0L AS accepted", "0L AS rejected")
    )
    context = "OVER (PARTITION BY left(ending, length(ending) - 1))"

    def evidence(side: str) -> str:
        return f"""named_struct('seen', {side}, 'total', sum({side}) {context},
            'kinds', count_if({side} > 0) {context}) AS {side}"""

    def probability(side: str) -> str:
        return f"""aggregate(orders.{side}, double(1 / {ALPHABET_SIZE}), (shorter, this) -> if(
            this.total = 0, shorter, (this.seen + this.kinds * shorter) / (this.total + this.kinds)
        ))"""

    orders = (
        grams.selectExpr(endings, "accepted", "rejected")
        .groupBy("ending")
        .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
        .selectExpr("ending", evidence("accepted"), evidence("rejected"))
    )
    ratio = f"ln({probability('accepted')} / {probability('rejected')})"
    # Very many grams share each short ending, but the alphabet allows fewer than 10,000 of those.
    asked = wanted.selectExpr("gram", endings)
    is_short = F.length("ending") <= 2
    return (
        asked.join(F.broadcast(orders.filter(is_short)), "ending")
        .union(asked.filter(~is_short).join(orders, "ending"))
        .groupBy("gram")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(length(ending), accepted, rejected))) orders"
            )
        )
        .selectExpr("gram", f"bigint(round(1e6 * {ratio})) AS millionths")
    )
