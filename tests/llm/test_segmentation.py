"""Tests that the n-best segmentations match an exhaustive search and decode to the original text."""

import random
from collections import defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from gaugeline.llm.lattice import Lattice
from gaugeline.llm.segmentation import best_segmentations, decode_pieces
from gaugeline.llm.tokenizing import vocabulary_file
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    decode_token_ids,
    generate_noisy_texts,
    generate_prose,
)


@pytest.fixture(scope="module")
def model():
    return vocabulary_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=str(model))


def best_scores(text: str, piece_scores: dict[str, float], n: int) -> list[float]:
    """Return the n best segmentation scores for the full text, keeping the top n at each position."""
    unknown_score = min(piece_scores.values()) - 10
    prefix_scores = [[0.0]]
    for end in range(1, len(text) + 1):
        edges = [
            (start, piece_scores.get(text[start:end]))
            for start in range(max(0, end - 20), end - 1)
        ]
        edges.append((end - 1, piece_scores.get(text[end - 1], unknown_score)))
        candidates = [
            total + score
            for start, score in edges
            if score is not None
            for total in prefix_scores[start]
        ]
        prefix_scores.append(sorted(candidates, reverse=True)[:n])
    return prefix_scores[-1]


@pytest.mark.parametrize("n", [1, 7])
def test_segmentations_are_optimal_and_round_trip(spark, model, library, n):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_noisy_texts(rng, 150),
        generate_prose(rng, 3000, "cc"),
    ]
    piece_scores = {
        library.id_to_piece(piece_id): library.get_score(piece_id)
        for piece_id in range(259, len(library))
    }
    rows_by_doc = defaultdict(list)
    for row in sorted(
        decode_pieces(
            best_segmentations(frame(spark, enumerate(texts)), model, n), model
        ).collect()
    ):
        rows_by_doc[row.doc_id].append(row)
    for rows, text in zip(
        rows_by_doc.values(), (text or "" for text in texts), strict=True
    ):
        assert [row.score for row in rows] == best_scores(
            library.normalize(text), piece_scores, n
        )
        assert [row.rank for row in rows] == list(
            range(1, len({row.ids for row in rows}) + 1)
        )
        for row in rows:
            ids = decode_token_ids(row.ids)
            assert row.text == text and len(ids) == row.n_pieces
            assert not ids or library.decode(ids) == text
            assert (
                any(map(library.is_byte, ids))
                or sum(map(library.get_score, ids)) == row.score
            )


def test_rank_zero_matches_sentencepiece_and_leaves_other_ranks_unchanged(
    spark, model, library
):
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_noisy_texts(rng, 400),
        generate_prose(rng, 3000, "bb"),
        f"a{' ' * 37}b....... ---------",
    ]
    documents_df = frame(spark, enumerate(texts))
    rows = sorted(
        best_segmentations(documents_df, model, 2, with_merged=True).collect()
    )
    bpe_rows, best_rows = ([row for row in rows if row.rank == rank] for rank in (0, 1))
    assert [decode_token_ids(row.ids) for row in bpe_rows] == library.encode(
        [text or "" for text in texts]
    )
    assert all(
        bpe_row.score <= best_row.score
        for bpe_row, best_row in zip(bpe_rows, best_rows, strict=True)
    )
    assert [row for row in rows if row.rank] == sorted(
        best_segmentations(documents_df, model, 2).collect()
    )


def test_round_trip_verification_flags_literal_whitespace_marker(spark, model):
    verified_df = best_segmentations(
        frame(spark, enumerate([None, " a  語\n", "a\u2581b"])), model, verify=True
    )
    assert_rows(
        verified_df.select("doc_id", "round_trip").distinct(),
        [(0, True), (1, True), (2, False)],
    )


def test_search_yields_each_segmentation_once_and_handles_ties_efficiently():
    lattice = Lattice(
        {"a": (-1.0, (1,)), "aa": (-2.0, (2,))}, byte_ids=[], unknown_id=0
    )
    assert sorted(ids for _, (ids,) in lattice.spellings(["aaa?"])) == [
        [1, 1, 1, 0],
        [1, 2, 0],
        [2, 1, 0],
    ]
    loss, (ids,) = next(lattice.spellings(["a" * 20_000]))
    assert (loss, sum(ids)) == (0, 20_000)


def test_decoding_edge_case_ids_matches_sentencepiece(spark, model, library):
    # Control and unknown ids, a space encoded as a byte token, and an invalid UTF-8 byte.
    sequences = [[1, *library.encode("a b"), 2], [0, 272], [35, 272], [258, 272]]
    rows = [
        (np.array(ids, "<u4").tobytes(), "old") for ids in [*sequences, [10**6]]
    ] + [(None, "old")]
    decoded_df = decode_pieces(
        frame(spark, rows, "ids binary, text string"), model
    ).select("text")
    assert_rows(
        decoded_df, [(library.decode(ids),) for ids in [*sequences, [0]]] + [("",)]
    )


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark, model):
    documents_df = frame(
        spark, [(None, "the", 9)] * 2, "doc_id bigint, text string, rank int"
    )
    assert_rows(
        best_segmentations(documents_df, model, 2).select("doc_id", "rank"),
        [(None, 1), (None, 2)] * 2,
    )
    assert (
        decode_pieces(best_segmentations(documents_df.limit(0), model), model).collect()
        == []
    )
