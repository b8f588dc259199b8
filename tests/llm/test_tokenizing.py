"""Tests that batched encoding of uncached words produces the same ids as the tokenizers library."""

import random
from unittest.mock import Mock

import pyarrow as pa

from gaugeline.llm import tokenizing
from gaugeline.llm.tokenizing import (
    Encoder,
    load_tokenizer,
    read_tokenizer_definition,
    vocabulary_file,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_noisy_texts, generate_prose

VOCABULARY_FILE = "word_bpe_49k.json"


def test_uncached_words_are_concatenated_into_few_tokenizer_inputs(monkeypatch):
    definition = read_tokenizer_definition(vocabulary_file(VOCABULARY_FILE))
    encode_spy = Mock(wraps=tokenizing._ids_of)
    monkeypatch.setattr(tokenizing, "_ids_of", encode_spy)
    text = generate_prose(random.Random(1), 5000)
    ids = Encoder(definition).encode(pa.array([text]), 2)
    assert ids.values.tolist() == [
        *load_tokenizer(definition).encode(text, add_special_tokens=False).ids,
        2,
    ]
    assert (
        0
        < sum(len(call.args[1]) for call in encode_spy.call_args_list)
        < len(set(text.split())) / 20
    )


def test_ids_stay_aligned_when_tokenizer_splits_or_recomposes_words():
    definition = read_tokenizer_definition(vocabulary_file(VOCABULARY_FILE))
    rng = random.Random(2)
    # Synthetic words built from letters of all scripts, some of which change under normalisation.
    letters = [letter for letter in map(chr, range(0x20000)) if letter.isalpha()]
    mixed_script_texts = [
        " ".join("".join(rng.choices(letters, k=3)) for _ in range(9))
        for _ in range(300)
    ]
    texts = [
        "an \u0130stanbul \u0958a\nb \u1100\u1161 \u039f\u03a3 end",
        *EDGE_CASE_TEXTS[1:],
        *generate_noisy_texts(rng, 300),
        *mixed_script_texts,
    ]
    expected = load_tokenizer(definition).encode_batch(texts, add_special_tokens=False)
    encoded = Encoder(definition).encode(pa.array(texts), 2)
    assert [ids.tolist() for ids in encoded] == [
        [*encoding.ids, 2] for encoding in expected
    ]
