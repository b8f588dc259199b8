"""Tests that packing preserves every token and matches a reference best-fit-decreasing implementation."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugeline.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_best_fit,
)
from gaugeline.llm.tokenizing import vocabulary_file
from gaugeline.llm.words import WordCache
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    decode_token_ids,
    generate_noisy_texts,
    generate_prose,
)


def best_fit_fills(lengths: list[int], capacity: int) -> list[int]:
    fills = []
    for length in sorted(lengths, reverse=True):
        candidates = [fill for fill in fills if fill + length <= capacity]
        if candidates:
            fills[fills.index(max(candidates))] += length
        else:
            fills.append(length)
    return sorted(fills)


def gapless_fills(pieces: list) -> list[int]:
    fills = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == fills[piece.sequence_id]
        fills[piece.sequence_id] += piece.length
    assert sorted(fills) == list(range(len(fills)))
    return sorted(fills.values())


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_plan_matches_reference_best_fit(case):
    capacity, lengths = case
    fills = Counter()
    for step in plan_best_fit(Counter(lengths), capacity):
        for bin_id in range(
            step.first_bin, step.first_bin + step.pieces // step.per_bin
        ):
            assert fills[bin_id] == step.first_offset
            fills[bin_id] += step.per_bin * step.length
    assert sorted(fills.values()) == best_fit_fills(lengths, capacity)


def test_pieces_reconstruct_documents_and_fill_sequences(spark):
    rng = random.Random(2)
    vocab_path = vocabulary_file("byte_bpe_50k.json")
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_noisy_texts(rng, 500),
        *(" a" * n for n in (62, 63, 64, 127)),
        generate_prose(rng, 20_000),
    ]
    packed_df = pack_pieces(
        split_into_pieces(
            frame(spark, enumerate(texts)), vocab_path, end_id=0, capacity=64
        ),
        64,
    )
    pieces = sorted(packed_df.collect())
    ids_by_doc = defaultdict(list)
    for piece in pieces:
        assert (piece.start, piece.piece) == (
            len(ids_by_doc[piece.doc_id]),
            -(-piece.start // 64),
        )
        assert piece.length == len(decode_token_ids(piece.ids)) and (
            piece.piece == 0 or piece.length == 64
        )
        assert piece.ids_crc32 == zlib.crc32(piece.ids)
        ids_by_doc[piece.doc_id] += decode_token_ids(piece.ids)
    tokenizer = Tokenizer.from_file(str(vocab_path))
    assert list(ids_by_doc.values()) == [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]
    assert gapless_fills(pieces) == best_fit_fills(
        [piece.length for piece in pieces], 64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[piece.sequence_id].startswith(piece.ids, 4 * piece.offset)
        for piece in pieces
    )


def test_packs_duplicate_rows_and_preserves_extra_columns(spark):
    schema = "doc_id bigint, length bigint, offset string, row string, share int"
    packed_df = pack_pieces(
        frame(
            spark,
            [(None, 3, "old", "kept", None)] * 200 + [(1, 7, None, None, 5)] * 9,
            schema,
        ),
        10,
    )
    assert gapless_fills(packed_df.collect()) == best_fit_fills([3] * 200 + [7] * 9, 10)
    assert_rows(
        packed_df.groupBy("doc_id", "row", "share").count(),
        [(None, "kept", None, 200), (1, None, 5, 9)],
    )


def test_handles_duplicates_null_ids_and_empty_input(spark):
    documents_df = frame(
        spark,
        [(None, None, 9), (None, None, 9)],
        "doc_id bigint, text string, length int",
    )
    vocab_path = vocabulary_file("byte_bpe_50k.json")
    packed_df = pack_pieces(split_into_pieces(documents_df, vocab_path, 0)).drop(
        "ids", "ids_crc32"
    )
    assert_rows(packed_df, [(None, 0, 0, 1, 0, offset) for offset in (0, 1)])
    assert (
        pack_pieces(split_into_pieces(documents_df.limit(0), vocab_path, 0)).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(frame(spark, [(length,)], "length bigint"), 10)


def test_supports_narrow_id_types_and_rejects_overflow(spark):
    documents_df = frame(spark, [(1, " the")])
    vocab_path = vocabulary_file("byte_bpe_50k.json")
    assert (
        split_into_pieces(documents_df, vocab_path, 3, id_type="<u2").first().ids
        == (262).to_bytes(2, "little") + b"\3\0"
    )
    with pytest.raises(Exception, match="262 does not fit"):
        split_into_pieces(documents_df, vocab_path, 3, id_type="u1").collect()


def test_word_cache_returns_correct_results_when_full():
    cache = WordCache(
        lambda words: [len(word) for word in words], pa.int32(), most_bytes=20
    )
    for words in (["a", "bb", "a", "ccc"], ["dddd", "bb"], ["dddd", "", "a"], []):
        assert cache.results_for(pa.array(words, pa.string())).to_pylist() == [
            len(word) for word in words
        ]
