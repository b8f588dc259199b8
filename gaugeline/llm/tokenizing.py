"""Batch tokenization using the vocabulary file of a public tokenizer.

Token ids are passed between operators as binary values of packed little-endian unsigned 32-bit integers,
which allows zero-copy reads in a data loader.
"""

import itertools
import json
import os
import string
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

from gaugeline.llm.ragged import Ragged
from gaugeline.llm.tasks import MEBIBYTE
from gaugeline.llm.words import (
    LETTERS,
    PUNCTUATION,
    VISIBLE_BYTES,
    WordCache,
    split_into_words,
    build_boundary_table,
)

ID_TYPE = "<u4"
TEXT_BYTES_AT_ONCE = 8 * MEBIBYTE
WORDS_AT_ONCE = 512
# Exclude apostrophes and underscores, which can occur in words, and pipes, which can occur in added tokens.
SYMBOLS = string.punctuation.encode().translate(None, b"'_|")
_ID_LISTS = pa.list_(pa.uint32())

# Covers every kind of character adjacent to a word boundary, plus phrases that might be single vocabulary entries.
_PROBE = (
    "It's one of the  best,  in 2024 \n ways\t - \u00e9 \u0301a \u00a0 \u039f\u0394\u039f\u03a3 \u8a9e . . . 1 000 "
    "e.g. a.com, b;c:d?!\n\nSo.\nNo\n \n"
)


def vocabulary_file(name: str, directory: str | None = None) -> Path:
    """Return the path to a vocabulary file on the driver. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from a JSON string, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_tokenizer_definition(path: str | Path) -> str:
    """Read a tokenizer's JSON file, raising ``ValueError`` if it does not support word-by-word encoding."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    get_word_split_rules(load_tokenizer(tokenizer_json))
    return tokenizer_json


def get_word_split_rules(
    tokenizer: Tokenizer, punctuation: bytes = PUNCTUATION
) -> np.ndarray:
    """Return a boundary table that preserves tokenization, preferring finer splits as they give fewer distinct words."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    space_table = build_boundary_table(VISIBLE_BYTES, b" ")
    for table in (
        space_table
        | build_boundary_table(VISIBLE_BYTES, b"\n")
        | build_boundary_table(LETTERS, punctuation),
        space_table,
    ):
        probe = " ".join(
            [
                _PROBE,
                *(f"a{mark:c}a" for mark in punctuation),
                *(f"{token.content} a" for token in added_tokens),
            ]
        )
        words = split_into_words(pa.array([probe]), table)[0].to_pylist()
        expected_ids, *ids_per_word = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in [probe, *words]
        )
        if expected_ids == [token_id for ids in ids_per_word for token_id in ids]:
            return table
    raise ValueError(
        "this tokenizer's tokens depend on text beyond the next space, which is not supported"
    )


def _word_ends(tokenizer_json: str) -> np.ndarray | None:
    """Return an end-of-word mask indexed by token id, or None if the vocabulary cannot mark every word's end."""
    config = json.loads(tokenizer_json)
    vocabulary = config["model"]["vocab"]
    suffix = config["model"].get("end_of_word_suffix")
    is_byte_level = "ByteLevel" in json.dumps(config.get("pre_tokenizer"))
    if not (
        suffix
        and is_byte_level
        and all(symbol + suffix in vocabulary for symbol in ByteLevel.alphabet())
    ):
        return None
    word_end_ids = [
        token_id for token, token_id in vocabulary.items() if token.endswith(suffix)
    ]
    word_end_ids += [token["id"] for token in config.get("added_tokens", [])]
    return np.bincount(word_end_ids, minlength=max(vocabulary.values()) + 1) > 0


def _get_model_only_tokenizer(tokenizer: Tokenizer) -> Tokenizer | None:
    """Return a model-only tokenizer if preprocessing of ASCII-letter words just lowercases and splits on whitespace."""
    model_only = Tokenizer(tokenizer.model)
    model_only.pre_tokenizer = WhitespaceSplit()
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    words = [
        string.ascii_letters * 8,
        *string.ascii_letters,
        *(word for word in added_tokens if word.strip().isalpha()),
    ]
    probe = " of\nthe " + " ".join(words)
    return (
        model_only
        if model_only.encode(probe.lower()).ids
        == tokenizer.encode(probe, add_special_tokens=False).ids
        else None
    )


def _ids_of(tokenizer: Tokenizer, texts: Sequence[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


class Encoder:
    """Encodes texts with a per-word cache, matching ``tokenizers`` with ``add_special_tokens=False``.

    The library's per-text overhead exceeds the cost of encoding one word. When the vocabulary has end-of-word
    markers, alphabetic words are therefore concatenated and encoded together, and the ids are then split by word.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = load_tokenizer(tokenizer_json)
        self._word_ends = _word_ends(tokenizer_json)
        can_concatenate = self._word_ends is not None
        self._bare = (
            _get_model_only_tokenizer(self._tokenizer) if can_concatenate else None
        )
        self._cuts = get_word_split_rules(
            self._tokenizer, SYMBOLS if can_concatenate else PUNCTUATION
        )
        self._separators = [
            separator for separator in " \n" if self._cuts[ord("a"), ord(separator)]
        ]
        self._cache = WordCache(
            self._encode_in_runs if can_concatenate else self._encode_apart, _ID_LISTS
        )

    def encode(self, texts: pa.Array, end_id: int) -> Ragged:
        """Return the token ids of each text, with ``end_id`` appended."""
        words, text_offsets = split_into_words(texts, self._cuts)
        ids = Ragged.from_lists(self._cache.results_for(words)).joined(text_offsets)
        terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id).astype(
            ID_TYPE, copy=False
        )
        return Ragged.from_lengths(terminated_ids, ids.lengths + 1)

    def _encode_in_runs(self, words: list[str]) -> pa.Array:
        is_alpha = np.array(
            [word[:1] in self._separators and word[1:].isalpha() for word in words],
            bool,
        )
        is_ascii = np.fromiter(map(str.isascii, words), bool, len(words))
        masks = [~is_alpha, is_alpha & is_ascii, is_alpha & ~is_ascii]
        other_words, *alpha_groups = (
            list(itertools.compress(words, mask.tolist())) for mask in masks
        )
        batches = (
            batch
            for group in alpha_groups
            for batch in itertools.batched(group, WORDS_AT_ONCE)
        )
        ids = pa.concat_arrays(
            [self._encode_apart(other_words), *map(self._encode_together, batches)]
        )
        return ids.take(
            np.argsort(np.concatenate([np.flatnonzero(mask) for mask in masks]))
        )

    def _encode_together(self, words: Sequence[str]) -> pa.Array:
        tokenizer, text = self._tokenizer, "".join(words)
        if self._bare is not None and text.isascii():
            tokenizer, text = self._bare, text.lower()
        ids = np.array(_ids_of(tokenizer, [text])[0], np.uint32)
        end_offsets = np.flatnonzero(self._word_ends[ids]) + 1
        # Every word has an end-of-word token. An extra one means the tokenizer split a word, so alignment is ambiguous.
        if len(end_offsets) != len(words):
            return self._encode_apart(words)
        return Ragged(ids, np.append(0, end_offsets)).to_lists()

    def _encode_apart(self, words: Sequence[str]) -> pa.Array:
        return pa.array(_ids_of(self._tokenizer, words), _ID_LISTS)
