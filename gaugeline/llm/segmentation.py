"""N-best SentencePiece segmentation of full texts, and decoding of token ids back to text.

A segmentation's score is the sum of its piece scores from the model file. For a unigram model these are log
probabilities. For a BPE model they are negative merge ranks, so the best segmentation has the lowest total
rank. That often differs from the greedy merge path, which is what networks are trained on, so the greedy
path is also available. All segmentations decode to the same text.

Texts are split into words at boundaries that no piece can span, so a text's lattice is a chain of word
lattices. The best path is computed once per distinct word. The n best paths of a text can differ only in the
n - 1 words with the smallest loss (best score minus second-best score), so A* searches only those words.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gaugeline.llm.lattice import Lattice
from gaugeline.llm.ragged import Ragged
from gaugeline.llm.tasks import (
    MEBIBYTE,
    Columns,
    WorkerSingleton,
    map_batches,
    iter_batch_slices,
    sanitise_text,
    with_computed_columns,
)
from gaugeline.llm.tokenizing import ID_TYPE
from gaugeline.llm.words import (
    PUNCTUATION,
    VISIBLE_BYTES,
    WordCache,
    split_into_words,
    build_boundary_table,
)

SPACE_MARKER = "▁"
SEGMENTATIONS_PER_BATCH = 256
CACHE_BYTES = 96 * MEBIBYTE
# Serialised protobuf for normalizer_spec {add_dummy_prefix: false, remove_extra_whitespaces: false}. Appending it
# to a model file overrides only those two settings, so a word encodes the same in isolation as in context.
_PRESERVE_WHITESPACE_PROTO = b"\x1a\x04\x18\x00\x20\x00"
_BEST_PATH_FIELDS = [
    ("score", pa.float64()),
    ("loss", pa.float64()),
    ("ids", pa.list_(pa.uint32())),
]
_MERGED_PATH_FIELDS = [
    ("merged_score", pa.float64()),
    ("merged_ids", pa.list_(pa.uint32())),
]


def best_segmentations(
    documents: DataFrame,
    model_file: str | Path,
    n: int = 4,
    verify: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
    with_merged: bool = False,
) -> DataFrame:
    """Return up to ``n`` of the highest-scoring segmentations for each text, without a shuffle.

    The output columns are ``doc_id``, ``rank`` (1-based), ``score``, ``n_pieces`` and ``ids``. ``verify`` decodes
    each segmentation and adds a ``round_trip`` column indicating whether it matches the input text.
    ``with_merged`` adds a rank 0 row with the greedy merge path, which matches SentencePiece's own output for
    a BPE model with byte fallback.

    A null or empty text has a single segmentation with no pieces. Long texts are not truncated. Ties are broken
    deterministically, based only on the text. Every row is segmented, including duplicates and rows with a
    null id. Empty input produces empty output. Other columns are not read.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    model = Path(model_file).read_bytes()
    worker_state = WorkerSingleton(
        documents.sparkSession, lambda: (Segmenter(model, with_merged), Decoder(model))
    )

    def segment_slice(doc_ids: pa.Array, texts: pa.Array) -> Iterator[Columns]:
        segmenter, decoder = worker_state.get()
        for segmentations in itertools.batched(
            segmenter.segment(texts, n), SEGMENTATIONS_PER_BATCH
        ):
            text_indices, ranks, scores, id_arrays = map(list, zip(*segmentations))
            ids = Ragged.from_arrays(id_arrays)
            checks = (
                [
                    pc.equal(
                        decoder.decode(ids.to_binary()),
                        texts.take(text_indices).cast(pa.binary()),
                    )
                ]
                if verify
                else []
            )
            yield doc_ids.take(
                text_indices
            ), ranks, scores, ids.lengths, ids.to_binary(), *checks

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for doc_ids, texts in (batch.columns for batch in batches):
            for batch_slice in iter_batch_slices(texts, 4 * MEBIBYTE):
                yield from segment_slice(doc_ids[batch_slice], texts[batch_slice])

    input_df = documents.select(
        F.col(doc_id).cast("bigint"), sanitise_text(text).alias("text")
    )
    schema = "doc_id bigint, rank int, score double, n_pieces bigint, ids binary"
    return map_batches(
        input_df, segment_batches, f"{schema}, round_trip boolean" if verify else schema
    )


def decode_pieces(df: DataFrame, model_file: str | Path, ids: str = "ids") -> DataFrame:
    """Decode the binary column ``ids`` into a ``text`` column, replacing any existing column of that name.

    Null or empty ids decode to an empty string. Control ids are skipped, out-of-vocabulary ids are treated as
    unknown, and invalid UTF-8 is replaced with U+FFFD. As in SentencePiece, U+2581 decodes to a space.
    """
    decoder = WorkerSingleton(
        df.sparkSession, partial(Decoder, Path(model_file).read_bytes())
    )
    ids_col = F.coalesce(ids, F.lit(b""))
    decoded_df = with_computed_columns(
        df,
        ids_col,
        lambda batch: [decoder.get().decode(batch)],
        "text binary",
        4 * MEBIBYTE,
    )
    return decoded_df.withColumn("text", sanitise_text("text"))


class Segmenter:
    """N-best lattice search. Model loading, normalisation and greedy merging are delegated to ``sentencepiece``."""

    def __init__(self, model: bytes, with_merged: bool = False):
        self._model = SentencePieceProcessor(model_proto=model)
        special_checks = (
            self._model.is_control,
            self._model.is_unknown,
            self._model.is_unused,
            self._model.is_byte,
        )
        piece_ids = range(len(self._model))
        pieces = {
            self._model.id_to_piece(piece_id).replace(SPACE_MARKER, " "): (
                self._model.get_score(piece_id),
                (piece_id,),
            )
            for piece_id in piece_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        self._cuts = build_boundary_table(VISIBLE_BYTES, b" \n" + PUNCTUATION)
        for byte_pair in {
            pair for piece in pieces for pair in itertools.pairwise(piece.encode())
        }:
            self._cuts[byte_pair] = False
        self.lattice = Lattice(
            pieces, list(filter(self._model.is_byte, piece_ids)), self._model.unk_id()
        )
        self._with_merged = with_merged
        self._merger = SentencePieceProcessor(
            model_proto=model + _PRESERVE_WHITESPACE_PROTO
        )
        self._score_of = self.lattice.scores_by_id().get
        fields = (
            _BEST_PATH_FIELDS + _MERGED_PATH_FIELDS
            if with_merged
            else _BEST_PATH_FIELDS
        )
        self._cache = WordCache(self._paths, pa.struct(fields), CACHE_BYTES)

    def segment(
        self, texts: pa.Array, n: int
    ) -> Iterator[tuple[int, int, float, np.ndarray]]:
        """Yield (text index, rank, score, ids) for any greedy merge paths, then for each text's ``n`` best paths."""
        normalised = [
            self._model.normalize(text).replace(SPACE_MARKER, " ")
            for text in texts.to_pylist()
        ]
        words, text_offsets = split_into_words(
            pa.array(normalised, pa.string()), self._cuts
        )
        scores, losses, id_lists, *merged_fields = self._cache.results_for(
            words
        ).flatten()
        if merged_fields:
            merged_scores = (
                Ragged(merged_fields[0].to_numpy(), text_offsets).sums().tolist()
            )
            merged_ids = Ragged.from_lists(merged_fields[1]).joined(text_offsets)
            yield from zip(
                itertools.count(), itertools.repeat(0), merged_scores, merged_ids
            )
        best_ids = Ragged.from_lists(id_lists)
        best_scores = Ragged(scores.to_numpy(), text_offsets).sums().tolist()
        for text_idx, word_losses in enumerate(Ragged(losses.to_numpy(), text_offsets)):
            candidate_indices = (
                text_offsets[text_idx] + _smallest_loss_indices(word_losses, n - 1)
            ).tolist()
            bounds = [
                text_offsets[text_idx],
                *(bound for i in candidate_indices for bound in (i, i + 1)),
                text_offsets[text_idx + 1],
            ]
            split_offsets = best_ids.offsets[bounds].tolist()
            spans = [
                best_ids.values[start:end]
                for start, end in zip(split_offsets, split_offsets[1:])
            ]
            ranked_paths = self.lattice.spellings(
                [words[i].as_py() for i in candidate_indices]
            )
            for rank, (loss, ids_per_word) in enumerate(
                itertools.islice(ranked_paths, n), 1
            ):
                spans[1::2] = [np.array(ids, ID_TYPE) for ids in ids_per_word]
                yield text_idx, rank, best_scores[text_idx] - loss, np.concatenate(
                    spans
                )

    def _paths(self, words: list[str]) -> list[tuple]:
        best_paths = map(self.lattice.best, words)
        if not self._with_merged:
            return list(best_paths)
        merged_ids = self._merger.encode(words, num_threads=1)
        return [
            (*path, sum(map(self._score_of, ids)), ids)
            for path, ids in zip(best_paths, merged_ids)
        ]


class Decoder:
    """Decodes token ids to UTF-8 bytes with one vectorised table lookup per batch."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        piece_ids = range(len(processor))
        self._spellings = pa.array(
            [self._spell(processor, piece_id) for piece_id in piece_ids], pa.binary()
        )
        self._spells_something = pc.binary_length(self._spellings).to_numpy() > 0
        self._unknown_id = processor.unk_id()
        adds_dummy_prefix = processor.normalize("a").startswith(SPACE_MARKER)
        self._has_added_space = adds_dummy_prefix & np.array(
            [processor.id_to_piece(i)[0] == SPACE_MARKER for i in piece_ids]
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        raw_ids = Ragged.from_binary(packed_ids, ID_TYPE)
        ids = Ragged(
            np.where(
                raw_ids.values < len(self._spellings), raw_ids.values, self._unknown_id
            ),
            raw_ids.offsets,
        )
        if not (has_text := self._spells_something[ids.values]).all():
            ids = ids.where(has_text)
        texts = (
            Ragged.from_binary(self._spellings.take(ids.values))
            .joined(ids.offsets)
            .to_binary()
        )
        needs_trim = ids.lengths > 0
        needs_trim[needs_trim] = self._has_added_space[
            ids.values[ids.offsets[:-1][needs_trim]]
        ]
        return pc.if_else(needs_trim, pc.binary_replace_slice(texts, 0, 1, b""), texts)

    @staticmethod
    def _spell(processor: SentencePieceProcessor, piece_id: int) -> bytes:
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        if processor.is_control(piece_id) or processor.is_unknown(piece_id):
            return processor.decode([piece_id]).encode()
        return piece.replace(SPACE_MARKER, " ").encode()


def _smallest_loss_indices(losses: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted indices of the ``count`` smallest finite losses, breaking ties by lowest index."""
    threshold = np.partition(losses, count)[count] if count < len(losses) else math.inf
    indices = np.flatnonzero((losses <= threshold) & (losses < math.inf))
    return np.sort(indices[np.argsort(losses[indices], kind="stable")[:count]])
