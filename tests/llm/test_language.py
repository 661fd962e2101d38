import math
import re
from collections import Counter

import numpy as np
import pytest

from gridledger.llm import queries
from gridledger.llm.language import fit_language_model, identify_language
from tests.llm.corpora import evaluate_on_texts, prose, table, texts

LABELLED_SCHEMA = "lang string, text string"


def make_examples(language: str, count: int, label: str | None = None) -> list[tuple]:
    specs = [(f"{label} {i}", 4 + 7 * (i % 20)) for i in range(count)]
    return [(label or language, prose(seed, size, language)) for seed, size in specs]


@pytest.fixture(scope="module")
def training() -> list[tuple]:
    """Return training rows that include a two-script language and wrong or missing labels."""
    rows = (
        make_examples("north", 60)
        + make_examples("south", 200)
        + make_examples("greek", 60, label="north")
    )
    rows += make_examples("south", 12, label="north")
    return (
        rows
        + [(None, prose(1, 50, "east")), ("south", None), ("digits", "123 456")] * 3
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(table(LABELLED_SCHEMA, training), sample_per_language=100)


def test_identifies_language_of_unseen_texts_in_either_script(model):
    language_by_script = {"north": "north", "south": "south", "greek": "north"}
    cases = [
        (script, size)
        for script in language_by_script
        for size in (5, 40, 300, 100_000)
    ]
    values = [prose("new", size, script) for script, size in cases]
    predictions = evaluate_on_texts(identify_language("text", model), *values)
    assert [row.language for row in predictions] == [
        language_by_script[script] for script, _ in cases
    ]
    assert all(0 < row.similarity <= 1 and not row.rejected for row in predictions)


def test_model_has_multiple_unit_centroids_for_languages_with_letters(model):
    assert (
        set(model.languages) == {"north", "south"}
        and model.languages.count("north") > 1
    )
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)


def count_ngrams(text: str | None) -> Counter:
    """Count hashed character n-grams in plain Python, as a reference implementation."""
    words = re.findall(r"[^\W\d]+", (text or "").lower())
    counts = Counter()
    padded = f" {' '.join(words)} " if words else ""
    for start in range(len(padded)):
        hashed = 0
        for char in padded[start : start + 3]:
            hashed = (hashed ^ hashed >> 15 ^ ord(char)) * 0x9E3779B1 % 2**32
            counts[hashed >> 17] += 1
    return counts


def test_similarity_matches_reference_tf_idf_cosine(training, model):
    doc_freqs = Counter()
    for language in ("north", "south"):
        ngram_counts = [
            count_ngrams(text) for label, text in training if label == language and text
        ]
        for counts in ngram_counts:
            doc_freqs.update(dict.fromkeys(counts, 1 / len(ngram_counts) / 2))
    values = [
        prose(n, n, script) for script in ("north", "greek", "east") for n in (3, 90)
    ]
    for text, prediction in zip(
        values, evaluate_on_texts(identify_language("text", model), *values)
    ):
        vector = {
            ngram: math.sqrt(count) * (1 + math.log(1.05 / (doc_freqs[ngram] + 0.05)))
            for ngram, count in count_ngrams(text).items()
        }
        dot_products = [
            sum(x * float(c[i]) for i, x in vector.items()) for c in model.centroids.T
        ]
        assert prediction.similarity == pytest.approx(
            max(dot_products) / math.hypot(*vector.values())
        )
        assert (
            prediction.language
            == model.languages[dot_products.index(max(dot_products))]
        )


def test_fit_raises_when_centroid_limit_is_exceeded(training):
    with pytest.raises(ValueError, match="more than 3"):
        fit_language_model(table(LABELLED_SCHEMA, training), most_centroids=3)


def test_rejects_unseen_language(model):
    values = prose(2, 100, "east"), "Это выдуманный текст для проверки"
    for row in evaluate_on_texts(identify_language("text", model), *values):
        assert row.rejected and row.language in model.languages


def test_prediction_uses_full_text_not_just_prefix(model):
    text = prose(3, 2_000, "north") + prose(3, 60_000, "south")
    assert (
        evaluate_on_texts(identify_language("text", model), text)[0].language == "south"
    )


def test_texts_without_letters_are_undetermined(model):
    predictions = evaluate_on_texts(
        identify_language("text", model), None, "", " \n", "12 + 3²", "\u0301🙂Ⅳ", "字"
    )
    assert (
        predictions[:-1] == [("und", 0, True)] * 5 and predictions[-1].language != "und"
    )


def test_ignores_case_and_punctuation(model):
    values = "Lane rito maci.", "LANE | RITO!! 42 MACI", "Lane rito maci."
    assert len(set(evaluate_on_texts(identify_language("text", model), *values))) == 1


def test_model_is_independent_of_row_order_partitioning_and_extra_columns(
    training, model
):
    rows = [(*row, "x", 1) for row in reversed(training)]
    docs_df = table(f"{LABELLED_SCHEMA}, draw string, gram long", rows).repartition(3)
    refitted = fit_language_model(docs_df, sample_per_language=100)
    assert (
        refitted.languages == model.languages
        and (refitted.centroids == model.centroids).all()
    )
    assert all(
        (refitted.usual[name] == model.usual[name]).all() for name in model.languages
    )


def test_breaks_ties_by_language_sort_order():
    tied_model = fit_language_model(
        table(LABELLED_SCHEMA, [("b", "lane rito"), ("a", "lane rito")] * 2)
    )
    assert evaluate_on_texts(
        identify_language("text", tied_model)["language"], "lane rito"
    ) == ["a"]


def test_empty_training_set_predicts_undetermined():
    prediction_col = identify_language(
        "text", fit_language_model(table(LABELLED_SCHEMA, []))
    )
    assert evaluate_on_texts(prediction_col, "words", None) == [
        ("und", 0, False),
        ("und", 0, True),
    ]
    assert texts().select(prediction_col).isEmpty()


def test_held_out_sample_documents_are_identified(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs_df = queries.read_table(spark, data_dir, "documents")
    predictions = (
        queries.document_languages(spark, data_dir).join(docs_df, "doc_id").collect()
    )
    held_out_correct = [
        row.lang_pred == row.lang for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == docs_df.count()
        and 0.3 < len(held_out_correct) / len(predictions) < 0.37
    )
    assert (
        np.mean(held_out_correct) > 0.98
        and np.mean([row.rejected for row in predictions]) < 0.02
    )
