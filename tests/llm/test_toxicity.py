"""Tests that toxicity models are valid probability distributions and classify held-out texts. Insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from gaugeline.llm.toxicity import (
    TABLE_KEY_LAYOUTS,
    WORD_BITS,
    extract_bigrams,
    score_toxicity,
    train_toxicity_model,
)
from gaugeline.storage import locations
from tests.llm.corpus import EDGE_CASE_TEXTS, frame, generate_prose

LABELLED_SCHEMA = "toxic int, text string"
# The last entry is an insult only as a phrase; both of its words are common in non-toxic texts.
INSULTS = ["zorblax", "Grulp!", "“snivv”", "wet sock"]


def generate_example(
    rng: random.Random, is_toxic: bool, num_words: int
) -> tuple[int, str]:
    words = generate_prose(rng, num_words).split()
    for _ in range(2 + num_words // 40):
        words.insert(rng.randrange(num_words), rng.choice(["wet day", "old sock"]))
        if is_toxic:
            words.insert(rng.randrange(num_words), rng.choice(INSULTS))
    return int(is_toxic), " ".join(words)


def generate_examples(seed: int, count: int) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    return [
        generate_example(rng, n % 8 == 0, rng.randrange(20, 300)) for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(new_session):
    rows = [*generate_examples(13, 1600), (None, "zorblax"), (7, "zorblax"), (0, None)]
    return train_toxicity_model(
        frame(new_session(), rows, LABELLED_SCHEMA), most_expressions=500
    )


def test_held_out_accuracy(spark, model):
    scored_rows = score_toxicity(
        frame(spark, generate_examples(14, 800), LABELLED_SCHEMA), model
    ).collect()
    for label in (0, 1):
        assert (
            np.mean(
                [
                    (row.score >= 0.3) == label
                    for row in scored_rows
                    if row.toxic == label
                ]
            )
            > 0.97
        )


def test_detects_toxic_phrases_and_insults_at_end_of_long_text(spark, model):
    rng = random.Random(15)
    short_text = generate_prose(rng, 60)
    long_text = generate_prose(rng, 60_000)
    rows = [
        (0, f"sock {short_text} wet"),
        (1, f"wet sock {short_text} wet sock"),
        (0, long_text),
    ]
    rows.append((1, f"{long_text} {' '.join(INSULTS * 600)}"))
    assert all(
        (row.score >= 0.3) == row.toxic
        for row in score_toxicity(frame(spark, rows, LABELLED_SCHEMA), model).collect()
    )


def test_heavily_duplicated_toxic_text_does_not_bias_benign_phrases(spark):
    rng = random.Random(16)
    benign_text = generate_prose(rng, 400)
    near_duplicates = [
        " ".join(word for word in benign_text.split() if rng.random() > 0.03)
        for _ in range(200)
    ]
    rows = generate_examples(13, 800) + [
        (1, f"{text} {'zorblax ' * 8}")
        for text in near_duplicates + [benign_text] * 200
    ]
    trained_model = train_toxicity_model(frame(spark, rows, LABELLED_SCHEMA))
    assert (
        score_toxicity(frame(spark, [(0, benign_text)], LABELLED_SCHEMA), trained_model)
        .first()
        .score
        < 0.3
    )


def test_learns_insult_from_distinct_texts_with_shared_passage(spark):
    rng = random.Random(21)
    passage = generate_prose(rng, 150)
    rows = [
        (n % 2, f"{passage} {generate_prose(rng, 50)} {'quaxx ' * (n % 2)}")
        for n in range(80)
    ]
    trained_model = train_toxicity_model(frame(spark, rows, LABELLED_SCHEMA))
    probabilities = trained_model.probabilities(
        extract_bigrams(pa.array(["quaxx"])).values
    )
    benign_prob, toxic_prob = probabilities[0]
    assert toxic_prob > 1.5 * benign_prob


@pytest.fixture(scope="module")
def inflected(new_session):
    """Return examples in which one insult has a different suffix each time, and the model trained on them."""
    rng = random.Random(17)
    suffixes = [vowel + consonant for vowel in "aeiou" for consonant in "bdfgklmnprst"]
    rows = generate_examples(13, 800) + [
        (1, f"{generate_prose(rng, 20)} vrok{suffix} {generate_prose(rng, 20)}")
        for suffix in suffixes
    ]
    return rows, train_toxicity_model(
        frame(new_session(), rows, LABELLED_SCHEMA), most_expressions=500
    )


def test_unseen_inflection_backs_off_to_stem(spark, inflected):
    _, model = inflected
    benign_text = generate_prose(random.Random(18), 40)
    rows = [
        (1, f"vrokissimo {benign_text} vrokoyl"),
        (0, f"plimissimo {benign_text} plimoyl"),
    ]
    assert all(
        (row.score >= 0.3) == row.toxic
        for row in score_toxicity(frame(spark, rows, LABELLED_SCHEMA), model).collect()
    )


def test_stem_equally_common_in_both_classes_does_not_affect_likelihood(spark):
    rng = random.Random(22)
    rows = [
        (label, " ".join(f"{word} glim{rng.randrange(500)}" for word in text.split()))
        for label, text in generate_examples(13, 400)
    ]
    trained_model = train_toxicity_model(frame(spark, rows, LABELLED_SCHEMA))
    seen_stem_row, unseen_stem_row = score_toxicity(
        frame(spark, [(0, "glimx"), (0, "plimx")], LABELLED_SCHEMA), trained_model
    ).collect()
    assert seen_stem_row.toxic_log_likelihood == pytest.approx(
        unseen_stem_row.toxic_log_likelihood
    )


def test_probabilities_over_vocabulary_and_unseen_word_sum_to_one_per_context(
    inflected,
):
    rows, model = inflected
    word_codes = np.unique(
        extract_bigrams(pa.array([text for _, text in rows] + ["unseen"])).values
        & ((1 << WORD_BITS) - 1)
    )
    assert (
        len(model.bigrams)
        and len(model.stems)
        and len(model.words) <= 1000 < len(word_codes)
    )
    for context in [*model.contexts, np.setdiff1d(word_codes, model.contexts)[0]]:
        probabilities = model.probabilities(context << WORD_BITS | word_codes)
        assert (probabilities > 0).all() and np.allclose(probabilities.sum(axis=0), 1)


@pytest.mark.parametrize("most_expressions", [0, 3])
def test_scores_are_independent_of_in_memory_model_size(
    spark, inflected, most_expressions
):
    labelled_df = frame(spark, inflected[0], LABELLED_SCHEMA)
    texts = [text for _, text in generate_examples(19, 40)] + [
        *EDGE_CASE_TEXTS,
        "vrokissimo",
        "wet sock " * 9,
    ] * 2
    documents_df = frame(spark, enumerate(texts))
    actual, expected = (
        score_toxicity(documents_df, train_toxicity_model(labelled_df, limit))
        .drop("text")
        .collect()
        for limit in (most_expressions, 10**9)
    )
    assert np.allclose(sorted(actual), sorted(expected), rtol=1e-7, atol=1e-9)


def test_codes_of_words_with_same_stem_rarely_collide():
    word_codes = extract_bigrams(
        pa.array([" ".join(f"stem{n}" for n in range(10_000))])
    ).values & ((1 << WORD_BITS) - 1)
    assert len(np.unique(word_codes)) > 9500


def test_streaming_scores_use_full_model_and_match_batch(spark, model, tmp_path):
    documents_df = frame(
        spark, enumerate(text for _, text in generate_examples(20, 16))
    )
    documents_df.write.parquet(f"{tmp_path}/in")
    scored_df = score_toxicity(
        spark.readStream.schema(documents_df.schema).parquet(f"{tmp_path}/in"), model
    )
    writer = scored_df.writeStream.option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    ).trigger(availableNow=True)
    writer.start(f"{tmp_path}/out").awaitTermination()
    result_dfs = spark.read.parquet(f"{tmp_path}/out"), score_toxicity(
        documents_df, model
    )
    assert model.tails and np.allclose(
        *(sorted(df.drop("text").collect()) for df in result_dfs)
    )


def test_handles_edge_case_texts_duplicates_column_collisions_and_empty_input(
    spark, model
):
    documents_df = frame(
        spark,
        [(text, "old") for text in EDGE_CASE_TEXTS * 2],
        "text string, score string",
    )
    scored_rows = score_toxicity(documents_df, model).collect()
    assert len(scored_rows) == 2 * len(set(scored_rows)) == 2 * len(EDGE_CASE_TEXTS)
    assert all(0 <= row.score < 0.3 for row in scored_rows)
    assert score_toxicity(documents_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    "rows", [[], [(0, "only ordinary words")] * 3], ids=["no rows", "one class"]
)
def test_score_is_near_zero_without_toxic_training_examples(spark, rows):
    trained_model = train_toxicity_model(frame(spark, rows, LABELLED_SCHEMA))
    assert (
        score_toxicity(frame(spark, [(1, "zorblax")], LABELLED_SCHEMA), trained_model)
        .first()
        .score
        < 0.01
    )


def test_only_model_tables_and_scores_remain_on_disk(spark, tmp_path, monkeypatch):
    def list_stored_tables():
        return {path.parent.parent.name for path in tmp_path.rglob("*.parquet")}

    monkeypatch.setattr(
        locations,
        "shared_folder",
        lambda session: locations.Location(session, str(tmp_path)),
    )
    rng = random.Random(8)
    # Synthetic texts with an invented insult.
    rows = [
        (generate_prose(rng, 30) + " you grobnik" * (n % 4 == 0), int(n % 4 == 0))
        for n in range(120)
    ]
    labelled_df = frame(spark, rows, "text string, toxic int")
    trained_model = train_toxicity_model(labelled_df, most_expressions=20)
    assert trained_model.tails and len(list_stored_tables()) == len(TABLE_KEY_LAYOUTS)
    scored_df = score_toxicity(labelled_df, trained_model)
    assert len(list_stored_tables()) == len(TABLE_KEY_LAYOUTS) + 1
    assert scored_df.where("score BETWEEN 0 AND 1").count() == len(rows)
