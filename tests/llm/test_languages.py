"""Tests that language identification matches kernel ridge regression and classifies held-out texts."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from gaugeline.llm.languages import (
    identify_languages,
    filter_by_language_score,
    presence_kernel,
    normalise_letters,
    hashed_ngram_sets,
    train_language_model,
)
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, frame, generate_prose

LABELLED_SCHEMA = "lang string, text string"


def generate_examples(seed: int, languages: list[str]) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (lang, generate_prose(rng, rng.randrange(4, 150), lang)) for lang in languages
    ]


@pytest.fixture(scope="module")
def model(new_session):
    rows = generate_examples(16, ["aa"] * 600 + ["bb"] * 100 + ["cc"] * 12)
    rows += [
        ("bb", rows[0][1]),
        (None, "unlabelled"),
        ("dd", None),
        ("dd", "123"),
        *[rows[1]] * 300,
    ]
    return train_language_model(
        frame(new_session(), rows, LABELLED_SCHEMA),
        texts_per_language=150,
        landmarks=60,
    )


def test_held_out_accuracy_with_imbalanced_training_data(spark, model):
    predictions = identify_languages(
        frame(spark, generate_examples(17, list(SYLLABLES) * 150), LABELLED_SCHEMA),
        model,
    ).collect()
    assert model.languages == list(SYLLABLES)
    assert (
        np.mean(
            [row.lang == row.lang_pred and 0.5 < row.score <= 1 for row in predictions]
        )
        > 0.99
    )


def test_predicts_majority_language_for_mixed_text(spark, model):
    rng = random.Random(22)
    rows = [
        (
            majority,
            f"{generate_prose(rng, 9000, minority)[:20_000]} {generate_prose(rng, 9000, majority)[:30_000]}",
        )
        for majority, minority in itertools.permutations(SYLLABLES, 2)
    ]
    for row in identify_languages(frame(spark, rows, LABELLED_SCHEMA), model).collect():
        assert row.lang_pred == row.lang and 0.5 < row.score < 0.7


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = ["abab", "Bab, é", "語 ab"]
    normalised_texts = [" abab ", " bab é ", " 語 ab "]
    sets = [
        {text[start : start + n] for n in range(1, 5) for start in range(len(text))}
        for text in normalised_texts
    ]
    ngrams = hashed_ngram_sets(normalise_letters(pa.array(texts)))
    assert np.allclose(
        presence_kernel(ngrams, ngrams),
        [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in sets] for a in sets],
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rows = generate_examples(18, list(SYLLABLES) * 8)
    mixed_texts = [f"{a} {b}" for (_, a), (_, b) in zip(rows, rows[1:])]
    x_train, x_test = (
        hashed_ngram_sets(normalise_letters(pa.array(texts)))
        for texts in ([text for _, text in rows], mixed_texts)
    )
    y_train = np.tile(np.eye(3), (8, 1))
    decision_values = presence_kernel(x_test, x_train) @ np.linalg.solve(
        presence_kernel(x_train, x_train) + 0.1 * np.eye(24), y_train
    )
    exact_model = train_language_model(frame(spark, rows, LABELLED_SCHEMA), ridge=0.1)
    predictions_df = identify_languages(
        frame(spark, enumerate(mixed_texts)), exact_model, passage_length=10**6
    )
    scores = [row.score for row in sorted(predictions_df.collect())]
    assert np.allclose(
        scores, decision_values.max(axis=1) / decision_values.clip(0).sum(axis=1)
    )


def test_handles_edge_cases_long_texts_duplicates_and_column_collisions(spark, model):
    long_text = "1 " * 300_000 + generate_prose(random.Random(19), 500, "bb")
    documents_df = frame(
        spark,
        [(text, "old") for text in [*EDGE_CASE_TEXTS, "12 #", long_text] * 2],
        "text string, score string",
    )
    predictions = identify_languages(documents_df, model).collect()
    assert len(predictions) == 2 * len(set(predictions))
    for row in predictions:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= (row.lang_pred != "und")
        assert row.text != long_text or row.lang_pred == "bb"


def test_filters_out_unknown_languages(spark, model):
    known_rows = generate_examples(20, list(SYLLABLES))
    unknown_rows = [
        ("aa", None),
        ("aa", "42"),
        ("aa", "это выдуманный текст на совсем другом языке"),
    ]
    assert_rows(
        filter_by_language_score(
            frame(spark, known_rows + unknown_rows, "score string, text string"), model
        ),
        known_rows,
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = frame(spark, [], LABELLED_SCHEMA)
    assert identify_languages(empty_df, model).collect() == []
    assert_rows(
        identify_languages(frame(spark, [(1, "ka")]), train_language_model(empty_df)),
        [(1, "ka", "und", 0.0)],
    )
