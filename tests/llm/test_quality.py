import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gridledger.llm import quality, queries
from gridledger.llm.quality import (
    QualityModel,
    fit_quality_model,
    forward_pass,
    quality_score,
)
from tests.llm.corpora import TEXT_SCHEMA, junk, evaluate_on_texts, prose, table, texts

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    sizes = [(doc_id, 20 + 3 * (doc_id % 50)) for doc_id in range(240)]
    return [
        (n, (prose if n % 4 else junk)(n, size), int(n % 4 > 0)) for n, size in sizes
    ]


@pytest.fixture(scope="module")
def model(corpus):
    docs = table(f"{TEXT_SCHEMA}, quality int", corpus)
    return fit_quality_model(docs, docs, sample_size=200, steps=150)


def test_forward_pass_matches_naive_pairwise_sum():
    rng = np.random.default_rng(1)
    fm = QualityModel(None, None, 0.3, rng.normal(size=30), rng.normal(size=(4, 30)))
    ids = rng.permutation(30)[:13]
    values = rng.normal(size=13)
    logits, _ = forward_pass(fm, ids, values, np.array([0, 1, 6]))
    for logit, row in zip(logits, np.split(np.arange(13), [1, 6])):
        vectors = [fm.factors[:, ids[i]] * values[i] for i in row]
        interactions = sum(left @ right for left, right in combinations(vectors, 2))
        assert logit == pytest.approx(
            0.3 + fm.weights[ids[row]] @ values[row] + interactions
        )


@pytest.mark.parametrize(
    "text", [prose(1), junk(1), junk(2), "A b c 1.\n# É, é?\n A b c 1.\n\nx"]
)
def test_features_match_reference_implementation(text):
    data = text.encode()
    words = data.lower().split()
    lines = [line.strip() for line in data.split(b"\n") if line]
    char_classes = [
        "a-z",
        "A-Z",
        "0-9",
        ".,;:",
        "!?",
        r"#$%&*+<=>@\\^_`{|}~",
        r"\n",
        r"\x80-\xff",
    ]
    four_grams = list(zip(words, words[1:], words[2:], words[3:]))
    statistics = [
        len(words) / (len(words) + 10),
        *(
            len(re.findall(f"[{chars}]".encode(), data)) / len(data)
            for chars in char_classes
        ),
        len(words) / len(data),
        len(lines) / len(words),
        (len(four_grams) - len(set(four_grams))) / len(words),
        (max(map(words.count, words)) - 1) / len(words),
        sum(a == b for a, b in pairwise(words)) / len(words),
        sum(len(line) for n, line in enumerate(lines) if line in lines[:n]) / len(data),
        sum(line[-1] in b'.?!"' for line in lines) / len(lines),
    ]
    buckets = Counter(16 + xxh3_64_intdigest(word) % 4096 for word in words)
    norm = sum(count**0.5 for count in buckets.values())
    expected = dict(enumerate(statistics)) | {
        b: 4 * n**0.5 / norm for b, n in buckets.items()
    }
    ids, values = quality._extract_features(text, [7, 7])
    assert dict(zip(ids.tolist(), values.tolist())) == pytest.approx(
        expected | {16 + 4096 + 7: 1}
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    parameters = [rng.normal(0, 0.3, (*n, quality.NUM_FEATURES)) for n in ([], [3])]
    fm = QualityModel(None, None, np.array([0.2]), *parameters)
    ids = [rng.permutation(6)[:n] for n in (1, 4, 6)]
    targets = np.array([1, 0, 0.5])
    values = [rng.normal(size=len(row_ids)) for row_ids in ids]

    def loss() -> float:
        total = 0
        for row_ids, row_values, target in zip(ids, values, targets):
            vectors = [
                fm.factors[:, feature] * x for feature, x in zip(row_ids, row_values)
            ]
            interactions = sum(left @ right for left, right in combinations(vectors, 2))
            logit = fm.bias[0] + fm.weights[row_ids] @ row_values + interactions
            total += np.logaddexp(0, logit) - target * logit
        return total / len(targets)

    for parameter, grad in zip(
        fm[2:], quality._compute_gradients(fm, ids, values, targets)
    ):
        for index in np.ndindex(parameter[..., :7].shape):
            before = loss()
            parameter[index] += 1e-8
            assert np.atleast_1d(grad)[index] == pytest.approx(
                (loss() - before) / 1e-8, abs=1e-5
            )


def test_separates_unseen_junk_from_prose_at_any_length(model):
    cases = [(seed, size) for seed in (1001, 1002, 1003) for size in (30, 400, 100_000)]
    score = quality_score("text", model)
    assert min(evaluate_on_texts(score, *(prose(*case) for case in cases))) > 0.5
    assert max(evaluate_on_texts(score, *(junk(*case) for case in cases))) < 0.5


def test_score_uses_full_text_not_just_prefix(model):
    assert (
        evaluate_on_texts(
            quality_score("text", model), prose(1, 2_000) + junk(3, 50_000)
        )[0]
        < 0.5
    )


def test_learns_interactions_between_word_and_site():
    """The four cases form an XOR pattern, which a linear model cannot separate."""
    cases = [
        ("sale", "shop", 1),
        ("sale", None, 0),
        ("poem", "shop", 0),
        ("poem", None, 1),
    ]
    rows = [(doc_id, *case) for doc_id, case in enumerate(cases * 10)]
    docs = table(f"{TEXT_SCHEMA}, site string, quality int", rows)
    site = [F.col("site")]
    scored = docs.select(
        "quality", quality_score("text", fit_quality_model(docs, docs, site), site)
    )
    assert all(abs(label - score) < 0.1 for label, score in scored.collect())


def test_scores_null_empty_and_duplicate_texts(model):
    scores = evaluate_on_texts(
        quality_score("text", model), None, "", " \n", "字", prose(5), prose(5)
    )
    assert scores[0] == scores[1] and scores[4] == scores[5]
    assert all(0 <= score <= 1 for score in scores)


def test_fit_ignores_row_order_duplicates_invalid_labels_and_extra_columns(
    corpus, model
):
    rows = [(doc_id, text, "x", "y") for doc_id, text, _ in reversed(corpus)] * 2
    docs = table(
        f"{TEXT_SCHEMA}, target string, buckets string",
        [*rows, (None, "no id", "x", "y")],
    )
    invalid = [(None, 1), (0, None), (1, 7), (9999, 0)]
    labels = table(
        LABEL_SCHEMA, [(doc_id, label) for doc_id, _, label in corpus] * 2 + invalid
    )
    refitted = fit_quality_model(
        docs.repartition(3), labels, sample_size=200, steps=150
    )
    assert all((left == right).all() for left, right in zip(refitted, model))


def test_empty_training_set_scores_every_text_one_half():
    score = quality_score("text", fit_quality_model(texts(), table(LABEL_SCHEMA, [])))
    assert evaluate_on_texts(score, None, "words") == [0.5, 0.5]
    assert texts().select(score).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, data_root):
    folder = str(data_root / "sf0.01")
    docs, labels = (
        queries.read_table(spark, folder, name) for name in ("documents", "labels")
    )
    scored = {
        row.doc_id: row for row in queries.quality_scores(spark, folder).collect()
    }
    ground_truth = labels.filter(queries.held_out()).collect()
    assert (
        np.mean([scored[row.doc_id].predicted == row.quality for row in ground_truth])
        > 0.97
    )

    masked = labels.withColumn(
        "quality", F.when(queries.held_out(), 0).otherwise(labels.quality)
    )
    rescored = docs.select(
        "doc_id", queries.fit_predict_quality(docs, masked)
    ).collect()
    assert dict(rescored) == {doc_id: row.score for doc_id, row in scored.items()}
