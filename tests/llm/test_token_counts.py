"""Tests that token counts match the tokenizers library."""

import json
import random

import pytest
from tokenizers import Tokenizer

from gaugeline.llm.token_counts import count_after_merges, count_tokens
from gaugeline.llm.tokenizing import vocabulary_file
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    generate_noisy_texts,
    generate_prose,
)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_match_reference_tokenizer(spark, name):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_noisy_texts(rng, 2000),
        generate_prose(rng, 100_000, "bb"),
        "ab" * 100_000,
    ]
    tokenizer = Tokenizer.from_file(str(vocabulary_file(name)))
    counts_df = count_tokens(
        frame(spark, enumerate(texts)), vocabulary_file(name)
    ).drop("text")
    non_null_texts = [text or "" for text in texts]
    encodings = tokenizer.encode_batch(non_null_texts, add_special_tokens=False)
    assert_rows(
        counts_df,
        [
            (n, len(text.encode()), len(encodings[n].ids))
            for n, text in enumerate(non_null_texts)
        ],
    )


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert (
        count_after_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2})
        == 2
    )
    assert count_after_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 1
    assert count_after_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 2


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    schema = "doc_id bigint, text string, n_tokens string, `a.b` int"
    documents_df = frame(spark, [(None, "hello world", "old", 7)] * 2, schema)
    vocab_path = vocabulary_file("byte_bpe_50k.json")
    assert_rows(
        count_tokens(documents_df, vocab_path), [(None, "hello world", 2, 7, 11)] * 2
    )
    assert count_tokens(documents_df.limit(0), vocab_path).collect() == []


def test_rejects_tokenizer_that_cannot_be_applied_per_word(spark, tmp_path):
    tokenizer_config = json.loads(vocabulary_file("byte_bpe_50k.json").read_text())
    tokenizer_config["normalizer"] = {
        "type": "Strip",
        "strip_left": True,
        "strip_right": True,
    }
    (tmp_path / "stripping.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="beyond the next space"):
        count_tokens(frame(spark, []), tmp_path / "stripping.json")
