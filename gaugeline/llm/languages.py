"""Language identification with a string kernel.

The kernel counts the distinct character n-grams, of all lengths up to ``MAX_NGRAM_LENGTH``, that two texts
share, normalised so that self-similarity is 1. Kernel ridge regression fits a one-vs-rest decision function
per language. The Nystroem approximation restricts those functions to a few landmark texts, so training
solves one small linear system and scoring a batch takes one matrix multiplication.

N-gram presence indicates which languages occur in a text, but not their proportions. Long texts are therefore
split into passages, whose scores are combined in a length-weighted average.
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.overlaps import CELLS_PER_BLOCK, intersection_sizes, presence_blocks
from gaugeline.llm.ragged import Ragged, run_start_mask
from gaugeline.llm.tasks import (
    MEBIBYTE,
    Columns,
    WorkerSingleton,
    map_batches,
    iter_batch_slices,
    sanitise_text,
    with_computed_columns,
)
from gaugeline.storage.locations import materialize
from gaugeline.storage.tables import as_struct, create_small_df

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NGRAM_HASH_BITS = 20
MAX_LANGUAGES = 512
TEXTS_PER_BATCH = 128
PASSAGES_PER_BATCH = 64
# A typical text has a decision value near 1 for its language. Sums below this threshold count as low confidence.
FULL_CONFIDENCE_THRESHOLD = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier. ``weights[i]`` sums the per-language weights of landmarks containing ``grams[i]``."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray


def train_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 2000,
    landmarks: int = 512,
    ridge: float = 0.1,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Train on a hash-based sample of about ``texts_per_language`` distinct, untruncated texts per language.

    The ``landmarks`` are split evenly across languages. Rows with no label or no letters are dropped, and
    the sample is deduplicated. Returns an empty model if there are no usable rows.
    """
    df = labelled_df.select(
        F.col(lang).cast("string").alias("lang"), sanitise_text(text).alias("text")
    )
    df = df.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    df = df.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    text_counts = dict(
        df.groupBy("lang").agg(F.approx_count_distinct("draw")).take(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang} has more than {MAX_LANGUAGES} values")
    languages = sorted(text_counts)
    if not languages:
        return LanguageModel([], np.zeros(0, np.uint32), np.zeros((0, 0)))

    rates = [
        (name, label, texts_per_language / max(text_counts[name], 1))
        for label, name in enumerate(languages)
    ]
    rates_df = create_small_df(
        labelled_df.sparkSession,
        rates,
        as_struct("lang string, label int, rate double"),
    )
    sample_df = (
        df.join(F.broadcast(rates_df), "lang")
        .where("draw <= rate")
        .select("label", "draw", "text")
        .distinct()
    )
    ngrams_df = with_computed_columns(
        sample_df,
        F.col("text"),
        _serialise_ngrams,
        "grams binary",
        MEBIBYTE // 4,
        TEXTS_PER_BATCH,
    )
    train_df = materialize(ngrams_df.drop("text"))

    smallest_hashes = F.slice(
        F.sort_array(F.collect_list("draw")), 1, max(1, landmarks // len(languages))
    )
    cutoffs_df = train_df.groupBy("label").agg(
        F.array_max(smallest_hashes).alias("last_draw")
    )
    landmarks_df = train_df.join(F.broadcast(cutoffs_df), "label").where(
        "draw <= last_draw"
    )
    landmark_sets = Ragged.from_arrays(
        [np.frombuffer(row.grams, np.uint32) for row in sorted(landmarks_df.collect())]
    )
    coefficients = _solve_ridge(
        landmark_sets, _normal_equations(train_df, landmark_sets, len(languages)), ridge
    )

    vocabulary = np.unique(landmark_sets.values)
    weights = np.zeros((len(vocabulary), len(languages)))
    for landmark, row in zip(landmark_sets, coefficients):
        weights[np.searchsorted(vocabulary, landmark)] += row / np.sqrt(len(landmark))
    return LanguageModel(languages, vocabulary, weights)


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    text: str = "text",
    passage_length: int = 256,
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the predicted language's share of positive decision values across passages.

    Prediction uses only the text column, without truncation. Requires no shuffle and supports streaming.
    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model is empty. Ties
    are broken alphabetically. Each input row produces one output row, including duplicates. Existing
    ``lang_pred`` and ``score`` columns are overwritten; all others pass through.
    """
    scorer = WorkerSingleton(
        documents.sparkSession, lambda: _LanguageScorer(model, passage_length)
    )
    schema = "lang_pred string, score double"
    return with_computed_columns(
        documents, sanitise_text(text), lambda texts: scorer.get()(texts), schema
    )


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    text: str = "text",
) -> DataFrame:
    """Return the original rows for which ``identify_languages`` detects a language scoring at least ``min_score``."""
    scored_df = identify_languages(
        documents.select(F.struct("*").alias("row")), model, f"row.{text}"
    )
    return scored_df.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


def normalise_letters(texts: pa.Array) -> list[str]:
    """Lowercase the texts and replace non-letter characters with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\p{L}\p{M} ][^\p{L}\p{M}]*|  +", " "
    ).to_pylist()


def hashed_ngram_sets(texts: Sequence[str]) -> Ragged:
    """Return the distinct n-gram hashes of each text. Supports at most 4,096 texts per call."""
    padded = [f" {text} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    # Pack the text index into the bits above each hash, so one sort can deduplicate the n-grams of all texts.
    text_prefixes = np.arange(len(padded), dtype=np.uint32) << NGRAM_HASH_BITS
    char_prefixes = np.repeat(text_prefixes, [len(text) for text in padded])
    hashes = np.ones(len(code_points) + 1, np.uint32)
    keys = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[offset:]) * np.uint32(
            0x9E3779B1
        )
        within_text = char_prefixes[: len(hashes)] == char_prefixes[offset:]
        keys.append(
            (char_prefixes[offset:] | (hashes >> (32 - NGRAM_HASH_BITS)))[within_text]
        )
    sorted_keys = np.sort(np.concatenate(keys))
    unique_keys = sorted_keys[run_start_mask(sorted_keys)]
    return Ragged(
        unique_keys & ((1 << NGRAM_HASH_BITS) - 1),
        np.append(np.searchsorted(unique_keys, text_prefixes), len(unique_keys)),
    )


def presence_kernel(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute the normalised presence kernel between two lists of n-gram sets."""
    return intersection_sizes(left, right) / np.sqrt(
        np.outer(left.lengths, right.lengths)
    )


def _serialise_ngrams(texts: pa.Array) -> Columns:
    return [hashed_ngram_sets(normalise_letters(texts)).to_binary()]


def _normal_equations(
    train_df: DataFrame, landmark_sets: Ragged, num_classes: int
) -> np.ndarray:
    """Aggregate [K'K | K'Y] in Spark, where K is the sample-to-landmark kernel and Y holds the one-hot targets."""
    shared_landmarks = WorkerSingleton(train_df.sparkSession, lambda: landmark_sets)
    shape = (len(landmark_sets), len(landmark_sets) + num_classes)

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(shape)
        for labels, ngrams in (batch.columns for batch in batches):
            for batch_slice in iter_batch_slices(ngrams, 4 * MEBIBYTE):
                kernel = presence_kernel(
                    Ragged.from_binary(ngrams[batch_slice], "u4"),
                    shared_landmarks.get(),
                )
                total += kernel.T @ np.hstack(
                    [kernel, np.eye(num_classes)[labels[batch_slice].to_numpy()]]
                )
        if total.any():
            yield np.arange(len(total)), Ragged.from_arrays(list(total)).to_lists()

    partial_sums_df = map_batches(
        train_df.select("label", "grams"),
        aggregate_partition,
        "mark int, sums array<double>",
    )
    zeros = F.array_repeat(F.lit(0.0), shape[1])
    total = F.aggregate(
        F.collect_list("sums"),
        zeros,
        lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b),
    )
    return np.array(
        [
            sums
            for _, sums in sorted(partial_sums_df.groupBy("mark").agg(total).collect())
        ]
    )


def _solve_ridge(
    landmark_sets: Ragged, equations: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve for the landmark coefficients using ridge regression in the basis that whitens the landmark kernel."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        presence_kernel(landmark_sets, landmark_sets)
    )
    above_cutoff = eigenvalues > 1e-8 * eigenvalues[-1]
    whitening = eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
    gram_matrix, rhs = np.hsplit(equations, [len(landmark_sets)])
    return whitening @ np.linalg.solve(
        whitening.T @ gram_matrix @ whitening + ridge * np.eye(above_cutoff.sum()),
        whitening.T @ rhs,
    )


class _LanguageScorer:
    """Scores a batch by multiplying its presence matrix by the model weights, using only the n-grams in the batch."""

    def __init__(self, model: LanguageModel, passage_length: int):
        self._model = model
        self._passage_length = passage_length
        self._row_of = np.full(1 << NGRAM_HASH_BITS, len(model.grams), np.int32)
        self._row_of[model.grams] = np.arange(len(model.grams))

    def __call__(self, texts: pa.Array) -> Columns:
        if not self._model.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        scores = np.zeros((len(texts), len(self._model.languages)))
        for batch in itertools.batched(
            self._passages(normalise_letters(texts)), PASSAGES_PER_BATCH
        ):
            text_indices, weights, passages = zip(*batch)
            positive_values = np.maximum(
                self._decisions(hashed_ngram_sets(passages)), 0
            )
            scale = np.array(weights) / np.maximum(
                positive_values.sum(axis=1), FULL_CONFIDENCE_THRESHOLD
            )
            np.add.at(scores, list(text_indices), positive_values * scale[:, None])
        # Round off floating-point noise: the matrix product's summation order depends on the other texts in the batch.
        scores = scores.round(9)
        predictions = pa.array(self._model.languages).take(scores.argmax(axis=1))
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        return pc.if_else(has_letter, predictions, UNDETERMINED), pc.if_else(
            has_letter, scores.max(axis=1), 0.0
        )

    def _passages(self, texts: list[str]) -> Iterator[tuple[int, float, str]]:
        """Split each text evenly into passages and yield (text index, weight, passage) tuples."""
        for text_index, text in enumerate(texts):
            num_passages = -(-len(text) // self._passage_length)
            for i in range(num_passages):
                yield text_index, 1 / num_passages, text[
                    i * len(text) // num_passages : (i + 1) * len(text) // num_passages
                ]

    def _decisions(self, ngrams: Ragged) -> np.ndarray:
        vocabulary_indices = self._row_of[ngrams.values]
        in_batch = np.zeros(len(self._model.grams) + 1, bool)
        in_batch[vocabulary_indices] = True
        weights = self._model.weights[in_batch[:-1]]
        local_indices = Ragged(
            (np.cumsum(in_batch) - 1)[vocabulary_indices], ngrams.offsets
        )
        decision_values = np.zeros((len(ngrams), len(self._model.languages)))
        for columns, presence in presence_blocks(
            local_indices, len(weights), CELLS_PER_BLOCK // len(ngrams)
        ):
            decision_values += presence @ weights[columns]
        return decision_values / np.sqrt(ngrams.lengths)[:, None]
