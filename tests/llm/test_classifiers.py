"""Evaluate the language and toxicity classifiers on held-out text."""

from __future__ import annotations

import random

import pytest

from ipanchor.llm.language import (
    LanguageSettings,
    fit_language_model,
    identify_languages,
)
from ipanchor.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.building import make_df
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    generate_words,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic insults.
INSULTS = ["blorfhead", "grubnik", "zwirble", "snarfy", "gloopface"]


def make_multilingual_rows(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [6, 3, 1], k=count)
    return [
        (doc_id, generate_prose(rng, rng.randint(8, 200), lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


def make_toxicity_rows(seed: int, count: int) -> list[tuple]:
    """Return ``(doc_id, text, toxic)`` rows. Every fifth text has about one insult per 50 words."""
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        words = generate_words(rng, rng.randint(30, 250), rng.choice(list(SYLLABLES)))
        for _ in range(2 + len(words) // 80 if doc_id % 5 == 0 else 0):
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
        rows.append((doc_id, " ".join(words), int(doc_id % 5 == 0)))
    return rows


@pytest.fixture(scope="module")
def languages(spark):
    invalid_rows = [*make_edge_case_rows(), (1, None, "dd"), (2, "12 34", "dd")]
    docs_df = make_documents_df(
        spark, make_multilingual_rows(1, 600) + invalid_rows, clashing=True
    )
    return fit_language_model(docs_df, LanguageSettings(sample_per_language=100))


@pytest.fixture(scope="module")
def toxicity(spark):
    rows = make_toxicity_rows(1, 400)
    docs_df = make_documents_df(
        spark, [row[:2] for row in rows] + make_edge_case_rows(), clashing=True
    )
    labels = [(doc_id, toxic) for doc_id, _, toxic in rows]
    labels += [(None, 1), (1, None), (0, 0), (0, 1), (900, 1), (908, 0), (12345, 1)]
    return fit_toxicity_model(
        docs_df, make_df(spark, labels, LABELS_SCHEMA), sample_texts=250
    )


def test_identifies_language_of_held_out_texts(spark, languages):
    assert (
        sorted(set(languages.languages)) == sorted(SYLLABLES)
        and len(languages.languages) > 6
    )
    results = identify_languages(
        make_documents_df(spark, make_multilingual_rows(2, 400)), languages
    ).toPandas()
    assert (results.lang_pred == results.lang).mean() >= 0.99
    assert results.score.between(0, 1).all() and not results.rejected.any()


def test_rejects_unknown_languages_but_predicts_nearest(spark, languages):
    rng = random.Random(3)
    alphabets = ["абвгдежзиклмнопрст", "bcdfgjkpqvwxyz", "0123456789abcdef"]
    texts = ["".join(rng.choices(alphabet + "   ", k=600)) for alphabet in alphabets]
    results = identify_languages(
        make_documents_df(spark, enumerate(texts)), languages
    ).collect()
    assert all(row.rejected and row.lang_pred in SYLLABLES for row in results)


def test_language_identification_handles_edge_cases(spark, languages):
    results = identify_languages(
        make_documents_df(spark, make_edge_case_rows(), clashing=True), languages
    ).collect()
    assert len(results) == len(make_edge_case_rows())
    for row in results:
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
        elif row.doc_id in (None, 905, 908, 909):
            assert (row.lang_pred, row.rejected) == ("aa", False)
        else:
            assert row.lang_pred in SYLLABLES


def test_breaks_centroid_ties_alphabetically(spark):
    docs_df = make_documents_df(
        spark, [(1, "same words", "yy"), (2, "same words", "xx")]
    )
    assert {
        r.lang_pred
        for r in identify_languages(docs_df, fit_language_model(docs_df)).collect()
    } == {"xx"}


def test_empty_language_model_rejects_only_texts_without_letters(spark):
    model = fit_language_model(make_documents_df(spark, []))
    results_df = identify_languages(
        make_documents_df(spark, [(1, "words"), (2, "12")]), model
    )
    assert sorted(results_df.select("doc_id", "lang_pred", "rejected").collect()) == [
        (1, "und", False),
        (2, "und", True),
    ]
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_detects_toxicity_in_held_out_texts(spark, toxicity):
    rows = make_toxicity_rows(2, 400)
    results = score_toxicity(
        make_documents_df(spark, [row[:2] for row in rows]), toxicity
    ).toPandas()
    is_toxic = results.doc_id % 5 == 0
    assert (
        results.predicted[is_toxic].mean() >= 0.95
        and results.predicted[~is_toxic].mean() <= 0.01
    )
    assert results.predicted.equals((results.score >= 0.5).astype("int32"))


def test_toxicity_scoring_handles_edge_cases_and_long_text_with_toxic_suffix(
    spark, toxicity
):
    long_toxic_text = (
        generate_prose(random.Random(1), 20_000)
        + " BLORFHEAD! You grubnik, zwirble gloopface." * 3
    )
    docs_df = make_documents_df(
        spark, [*make_edge_case_rows(), (1, long_toxic_text)], clashing=True
    )
    results = score_toxicity(docs_df, toxicity).collect()
    assert len(results) == len(make_edge_case_rows()) + 1 and all(
        0 <= row.score <= 1 for row in results
    )
    assert [row.doc_id for row in results if row.predicted] == [1]
    assert {row.score for row in results if not row.text} == {0}


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)]
)
def test_predictions_are_constant_with_fewer_than_two_classes(spark, labels, predicted):
    docs_df = make_documents_df(spark, [(1, "some words"), (2, "other words")])
    model = fit_toxicity_model(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    assert [row.predicted for row in score_toxicity(docs_df, model).collect()] == [
        predicted
    ] * 2
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
