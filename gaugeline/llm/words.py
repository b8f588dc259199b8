"""Vectorised word splitting, hashing and caching, so that expensive work runs once per distinct word."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gaugeline.llm.ragged import Ragged
from gaugeline.llm.tasks import MEBIBYTE, iter_batch_slices

VISIBLE_BYTES = bytes(range(0x21, 0x100))
LETTERS = string.ascii_letters.encode()
PUNCTUATION = b".,;:!?"
# The second-to-last UTF-8 bytes of non-ASCII whitespace characters.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each string."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def word_hashes(
    texts: pa.Array, hash_words: Callable[[pa.Array], np.ndarray] = string_hashes
) -> Ragged:
    """Split each text on ASCII whitespace and return its word hashes. Each distinct word is hashed once."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    hashes = hash_words(encoded.dictionary)
    is_non_empty = pc.binary_length(encoded.dictionary).to_numpy() > 0
    indices = encoded.indices.to_numpy()
    return Ragged(hashes[indices], tokens.offsets.to_numpy()).where(
        is_non_empty[indices]
    )


def build_boundary_table(before: bytes, after: bytes) -> np.ndarray:
    """Build a byte-pair lookup table that is true for any byte in ``before`` followed by any byte in ``after``."""
    table = np.zeros((256, 256), bool)
    table[np.ix_(list(before), list(after))] = True
    return table


def split_into_words(
    texts: pa.Array, boundary_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts between the byte pairs in ``boundary_table``, but never after possible non-ASCII whitespace.

    Returns the flattened tokens, which preserve every character, and each text's offsets into them.
    """
    text_bytes = Ragged.from_binary(texts)
    data = text_bytes.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = boundary_table[data[:-1], data[1:]]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], WIDE_SPACE_BYTES)]
    ] = False
    is_boundary[text_bytes.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Ragged(data, boundaries).to_binary().view(pa.string()), np.searchsorted(
        boundaries, text_bytes.offsets
    )


class WordCache:
    """Caches the results of ``compute`` for the first words seen, which include all frequent words.

    Once the cache reaches ``most_bytes``, results for new words are still computed but no longer cached.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], list],
        result_type: pa.DataType,
        most_bytes: int = 64 * MEBIBYTE,
    ):
        self._compute = compute
        self._most_bytes = most_bytes
        self._words = pa.array([], pa.string())
        self._results = pa.array([], result_type)

    def results_for(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary
        matches = pc.index_in(self._words, value_set=distinct_words)
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        new_results = [
            pa.array(
                self._compute(
                    new_words[batch_slice].to_numpy(zero_copy_only=False).tolist()
                ),
                self._results.type,
            )
            for batch_slice in iter_batch_slices(new_words, MEBIBYTE // 4)
        ]
        results = pa.concat_arrays(
            [self._results.filter(matches.is_valid()), *new_results]
        )
        if self._words.nbytes + self._results.nbytes < self._most_bytes:
            self._words = pa.concat_arrays([self._words, new_words])
            self._results = pa.concat_arrays([self._results, *new_results])
        result_indices = np.empty(len(distinct_words), np.int32)
        result_indices[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(distinct_words)
        )
        return results.take(result_indices[encoded.indices.to_numpy()])
