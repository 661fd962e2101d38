"""Nearest-centroid language identification, with multiple centroids per language.

Each text is encoded as an L2-normalized TF-IDF vector of hashed character 1- to 3-grams. It is
assigned the language of the centroid with the highest cosine similarity, and is rejected if that
similarity is far below the mean for texts of that language and length.

Only the centroids are fitted on a sample. Document frequencies and mean similarities are aggregated
over all labelled texts without shuffling them. Model size depends only on the number of languages.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.frames import broadcast_if_small, deterministic_sum, uniform
from gridledger.llm.tasks import map_groups, map_rows, map_texts
from gridledger.operators.groups import top_per_group
from gridledger.scratch import materialize, scratch_scope, temp_table

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
HASH_BITS = 15
DIMENSIONS = 1 << HASH_BITS
KMEANS_ITERATIONS = 8
# IDF smoothing: rarer n-grams get similar weights, so a one-off name or key cannot dominate a text.
RARE_SHARE = 0.05
# Texts are bucketed by log2 of their length and compared within a bucket.
LENGTH_BUCKETS = 33

_OTHER, _MARK, _LETTER = range(3)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    idf: np.ndarray
    # One unit-norm column per centroid; ``languages`` holds the label of each column.
    centroids: np.ndarray
    languages: list[str]
    # Per language and length bucket, the mean cosine similarity to the language's nearest centroid.
    usual: dict[str, np.ndarray]


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    most_centroids: int = 2000,
) -> LanguageModel:
    """Fit a language identification model on ``docs (text, lang)``.

    Each language is clustered on at most ``sample_per_language`` distinct texts, sampled by hash.
    Rows with no language or no letters are skipped. Texts are deduplicated only in the sample.
    Empty input gives a model with no languages. Other columns are ignored.

    Each centroid uses 128 KB in every task, so a ValueError is raised if the labels require more
    than ``most_centroids``.
    """
    labelled_df = docs.filter("lang IS NOT NULL").selectExpr(
        "lang", "coalesce(text, '') AS text"
    )
    kinds = _build_char_class_table()
    idf = _compute_idf(labelled_df, kinds)
    centroids_df = map_groups(
        _sample_per_language(labelled_df, sample_per_language).selectExpr(
            "lang AS lot", "lang", "text"
        ),
        partial(_fit_centroids, kinds, idf, centroids_per_language),
        "lang string, place int, centroid binary",
    )
    with temp_table(centroids_df) as materialized_df:
        if (count := materialized_df.count()) > most_centroids:
            raise ValueError(
                f"The labels call for {count} centroids, more than {most_centroids}"
            )
        centroid_rows = sorted(materialized_df.collect())
    centroids = np.zeros((DIMENSIONS, len(centroid_rows)), np.float32)
    for column, row in enumerate(centroid_rows):
        centroids[:, column] = np.frombuffer(row.centroid, np.float32)
    model = LanguageModel(idf, centroids, [row.lang for row in centroid_rows], {})
    return _calibrate_model(model, labelled_df, kinds) if centroid_rows else model


def identify_language(
    text: Column | str, model: LanguageModel, tolerance: float = 0.6
) -> Column:
    """Classify a full text, returning a struct of ``language``, ``similarity`` and ``rejected``.

    Similarity ranges from 0 to 1. A text is rejected if its similarity is below ``tolerance`` times
    the mean for its language and length. A text that is null or has no letters is labelled ``und``
    with similarity 0 and rejected. A model with no languages labels all other texts ``und`` too,
    but does not reject them. Ties go to the language that sorts first. The result depends on no
    other column or row, so duplicate rows get the same result and empty input stays empty.
    """
    predict = partial(_predict_language, _build_char_class_table(), model, tolerance)
    schema = "struct<language string, similarity double, rejected boolean>"
    return map_texts(text, lambda: predict, schema)


@cache
def _build_char_class_table() -> np.ndarray:
    categories = np.array(
        [unicodedata.category(chr(code))[0] for code in range(sys.maxunicode + 1)]
    )
    return np.select(
        [categories == "L", categories == "M"], [_LETTER, _MARK], _OTHER
    ).astype(np.uint8)


def _count_ngrams(kinds: np.ndarray, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's hashed n-gram indices and counts, both empty if it has no letters."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    char_classes = kinds.take(code_points)
    if char_classes.max() < _LETTER:
        return np.empty(0, int), np.empty(0, int)
    in_word = char_classes != _OTHER
    # Collapse each run of non-word characters into a single space.
    code_points = np.where(in_word, code_points, ord(" "))[
        np.append(True, in_word[1:] | in_word[:-1])
    ]
    hashes = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, MAX_NGRAM_LENGTH):
        prefixes = hashes[-1][:-1]
        hashes.append(
            (prefixes ^ (prefixes >> 15) ^ code_points[offset:]) * _HASH_MULTIPLIER
        )
    return np.unique(np.concatenate(hashes) >> (32 - HASH_BITS), return_counts=True)


def _vectorize(
    kinds: np.ndarray, idf: np.ndarray, text: str
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the indices and weights of a text's unit TF-IDF vector, and its length bucket."""
    indices, counts = _count_ngrams(kinds, text)
    weights = np.sqrt(counts) * idf[indices]
    num_chars = int(counts.sum()) // MAX_NGRAM_LENGTH
    return indices, weights / (np.linalg.norm(weights) or 1), num_chars.bit_length()


def _predict_language(
    kinds: np.ndarray, model: LanguageModel, tolerance: float, text: str
) -> tuple:
    indices, weights, length_bucket = _vectorize(kinds, model.idf, text)
    if not len(indices) or not model.languages:
        return UNDETERMINED, 0.0, not len(indices)
    cosines = weights @ model.centroids.take(indices, axis=0)
    language = model.languages[cosines.argmax()]
    cosine = min(float(cosines.max()), 1.0)
    return (
        language,
        cosine,
        bool(cosine < tolerance * model.usual[language][length_bucket]),
    )


def _compute_idf(labelled_df: DataFrame, kinds: np.ndarray) -> np.ndarray:
    """Compute smoothed IDF weights.

    Languages contribute equally; otherwise the most common one's n-grams would all get low weights.
    """

    def count_doc_frequencies(rows):
        # The extra counter at the end holds the total document count.
        counts_by_language = defaultdict(lambda: np.zeros(DIMENSIONS + 1, np.int64))
        for language, text in rows:
            indices, _ = _count_ngrams(kinds, text)
            counts_by_language[language][indices] += 1
            counts_by_language[language][-1] += len(indices) > 0
        for language, counts in counts_by_language.items():
            yield from (
                (language, index, counts[index]) for index in np.flatnonzero(counts)
            )

    doc_freq_df = (
        map_rows(
            labelled_df, count_doc_frequencies, "lang string, gram long, texts long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("texts").alias("texts"))
        .selectExpr("gram", "texts / max(texts) OVER (PARTITION BY lang) AS share")
        .groupBy("gram")
        .agg(deterministic_sum("share"))
    )
    doc_freqs = np.zeros(DIMENSIONS + 1)
    for index, total in doc_freq_df.collect():
        doc_freqs[index] = total
    return 1 + np.log(
        (1 + RARE_SHARE) / (doc_freqs[:-1] / max(doc_freqs[-1], 1) + RARE_SHARE)
    )


def _sample_per_language(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample each language's distinct texts by lowest hash. Only sampled texts are shuffled."""
    hashed_df = labelled_df.withColumn("draw", uniform("text"))
    with scratch_scope(labelled_df.sparkSession) as keep:
        hashes_df = materialize(hashed_df.select("lang", "draw").distinct())
        counts_df = broadcast_if_small(materialize(hashes_df.groupBy("lang").count()))
        # Prefilter so only about twice the sample size is ranked, however common the language.
        candidates_df = hashes_df.join(counts_df, "lang").filter(
            f"draw * count < {2 * sample_size + 20:d}"
        )
        sampled_df = top_per_group(candidates_df, ["lang"], ["draw"], sample_size)
        cutoffs_df = keep(
            sampled_df.groupBy("lang").agg(F.max("draw").alias("highest"))
        )
    return (
        hashed_df.join(broadcast_if_small(cutoffs_df), "lang")
        .filter("draw <= highest")
        .distinct()
    )


def _fit_centroids(
    kinds: np.ndarray,
    idf: np.ndarray,
    count: int,
    labels: Sequence[str],
    texts: Sequence[str],
) -> Iterator[tuple]:
    """Run spherical k-means on one language's sample, with round-robin initialization."""
    vectors = [_vectorize(kinds, idf, text)[:2] for text in sorted(texts)]
    vectors = [(indices, weights) for indices, weights in vectors if len(indices)]
    assignments = [i % count for i in range(len(vectors))]
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros((DIMENSIONS, count))
        for (indices, weights), cluster in zip(vectors, assignments):
            sums[indices, cluster] += weights
        norms = np.linalg.norm(sums, axis=0)
        centroids = sums[:, norms > 0] / norms[norms > 0]
        assignments = [
            (weights @ centroids[indices]).argmax() for indices, weights in vectors
        ]
    for i, centroid in enumerate(centroids.T):
        yield labels[0], i, centroid.astype(np.float32).tobytes()


def _calibrate_model(
    model: LanguageModel, labelled_df: DataFrame, kinds: np.ndarray
) -> LanguageModel:
    """Compute the mean cosine similarities and drop centroids fitted to mislabelled texts."""
    columns_by_language = {
        lang: np.flatnonzero(np.array(model.languages) == lang)
        for lang in model.languages
    }

    def score_rows(rows):
        for language, text in rows:
            indices, weights, length_bucket = _vectorize(kinds, model.idf, text)
            if len(indices) and language in columns_by_language:
                cosines = weights @ model.centroids.take(indices, axis=0)
                yield language, length_bucket, cosines.argmax(), cosines[
                    columns_by_language[language]
                ].max()

    stats_df = (
        map_rows(
            labelled_df,
            score_rows,
            "lang string, length_class int, nearest long, cosine double",
        )
        .groupBy("lang", "length_class", "nearest")
        .agg(F.count("*"), deterministic_sum("cosine"))
    )
    net_correct = np.zeros(len(model.languages))
    totals = {lang: np.zeros((LENGTH_BUCKETS, 2)) for lang in columns_by_language}
    for language, length_bucket, nearest, doc_count, cosine_sum in sorted(
        stats_df.collect()
    ):
        net_correct[nearest] += (
            doc_count if model.languages[nearest] == language else -doc_count
        )
        totals[language][length_bucket] += doc_count, cosine_sum

    keep_mask, mean_cosines = net_correct > 0, {}
    for lang, columns in columns_by_language.items():
        keep_mask[columns[net_correct[columns].argmax()]] = True
        observed_buckets = np.flatnonzero(totals[lang][:, 0])
        doc_count, cosine_sum = totals[lang][observed_buckets].T
        mean_cosines[lang] = np.interp(
            range(LENGTH_BUCKETS),
            [0, *observed_buckets],
            [0, *(cosine_sum / doc_count)],
        )
    languages = [lang for lang, is_kept in zip(model.languages, keep_mask) if is_kept]
    return LanguageModel(
        model.idf, model.centroids.compress(keep_mask, axis=1), languages, mean_cosines
    )
