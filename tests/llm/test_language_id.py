"""Test language identification on held-out documents and on mixtures of known proportions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    SYLLABLES,
    documents,
    edge_case_documents,
    generate_text,
    run_sql_on_documents,
)
from tests.support import assert_rows_equal
from tunelode.llm import queries
from tunelode.llm.language_id import (
    MIN_SCORE,
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tunelode.session import create_small_dataframe

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (generate_text(seed, 200, lang), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    invalid_rows = [
        (None, "xx"),
        ("123", "yy"),
        (generate_text("unlabelled", 50), None),
    ]
    return fit_language_model(
        create_small_dataframe(spark, rows + invalid_rows, LABELLED_SCHEMA)
    )


def predict_one(model: LanguageModel, text: str) -> dict:
    return model.identify(pa.array([text]))[0].as_py()


@pytest.mark.parametrize(
    "words",
    [{"or": 3}, {"ka": 140, "or": 60}, {"жи": 150, "or": 90, "ka": 60}],
    ids=str,
)
def test_detects_mixture_languages_and_proportions(model, words):
    pred = predict_one(
        model, " ".join(generate_text("new", n, lang) for lang, n in words.items())
    )
    assert pred["lang_pred"] == next(iter(words))
    assert [part["lang"] for part in pred["mixture"]] == list(words)
    proportions = [n / sum(words.values()) for n in words.values()]
    assert [part["proportion"] for part in pred["mixture"]] == pytest.approx(
        proportions, abs=0.02
    )


def test_few_foreign_words_do_not_add_second_language(model):
    pred = predict_one(
        model, f"{generate_text('new', 300)} {generate_text('new', 3, 'or')}"
    )
    assert pred["mixture"] == [{"lang": "ka", "proportion": 1.0}]


def test_unknown_script_scores_below_threshold(model):
    assert predict_one(model, "αβγδ εζηθ ικλμ νξοπ 漢字かな")["score"] < MIN_SCORE


def test_batch_predictions_match_single_row_predictions_on_edge_cases(spark, model):
    assert model.languages == tuple(sorted(SYLLABLES))
    rows = edge_case_documents()
    preds = [predict_one(model, text or "") for _, text in rows]
    for (_, text), pred in zip(rows, preds, strict=True):
        assert (pred["lang_pred"] == "und") != any(map(str.isalpha, text or ""))
    docs = documents(spark, rows)
    expected = [
        (row[0], p["lang_pred"], p["score"]) for row, p in zip(rows, preds, strict=True)
    ]
    assert_rows_equal(
        identify_languages(docs, model).drop("mixture"), expected, tolerance=1e-5
    )

    filtered = filter_by_language_score(docs, model)
    assert filtered.dtypes == docs.dtypes
    expected_filtered = [
        row for row, p in zip(rows, preds, strict=True) if p["score"] >= MIN_SCORE
    ]
    assert_rows_equal(filtered.select("doc_id", "text"), expected_filtered)


def test_untrained_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    untrained = fit_language_model(
        create_small_dataframe(spark, [("some words", None)], LABELLED_SCHEMA)
    )
    docs = documents(spark, [(1, "some words"), (2, "123")])
    assert_rows_equal(
        identify_languages(docs, untrained), [(1, "und", 0.0, []), (2, "und", 0.0, [])]
    )
    assert_rows_equal(
        filter_by_language_score(docs, untrained).select("doc_id"), [(1,)]
    )


def test_training_sample_is_capped_per_language(spark):
    rows = [(letter * 4, "many") for letter in "abcdefghijklmnop"] + [("zzzz", "rare")]
    fitted = fit_language_model(
        create_small_dataframe(spark, rows, LABELLED_SCHEMA), max_documents=3
    )
    many_count, rare_count = np.sum(
        fitted.log_probabilities > fitted.log_probabilities.min(), axis=0
    )
    assert many_count == 3 * rare_count


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = run_sql_on_documents(
        "SELECT doc_id, lang FROM documents", sample_dir
    ).to_pandas()
    result = queries.language_id(spark, sample_dir).toPandas().merge(labels)
    held_out = result[result.held_out]
    assert len(result) == len(labels)
    assert len(held_out) / len(result) == pytest.approx(0.2, abs=0.05)
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert result.score.between(0, 1).all()
