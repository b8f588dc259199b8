"""Toxicity scoring with two Kneser-Ney bigram models, trained on toxic and ordinary texts respectively.

In each class, bigrams back off to word continuation counts (distinct preceding words). Words back off to
stem counts (distinct words per stem), and stems back off to continuation counts shared by both classes.
An unseen inflection is therefore scored from other words with the same stem.

Only discriminative n-grams keep class-specific counts. The rest, including all rare ones, pass their probability
mass to the shared level, where sampling noise cannot favour a class. Logistic calibration converts the
difference between the two per-word log-likelihoods into a probability.

Spark counts all deduplicated training rows and stores the model's lookup tables without truncation. The most
frequent entries are broadcast as an optimisation, and the remaining entries are looked up with joins.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.joins import broadcast_if_small
from gaugeline.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from gaugeline.llm.ragged import Ragged, find_sorted, run_start_mask
from gaugeline.llm.tasks import (
    MEBIBYTE,
    Columns,
    WorkerSingleton,
    map_batches,
    iter_batch_slices,
    sanitise_text,
    with_computed_columns,
)
from gaugeline.llm.words import mix64, string_hashes, word_hashes
from gaugeline.storage.locations import materialize, transient

CLASSES = ("ordinary", "toxic")
DISCOUNT = 0.75
# An n-gram is discriminative if its relative frequency ratio between the classes significantly exceeds this value.
MIN_DISCRIMINATIVE_RATIO = 2.0
# Chi-squared critical value at p = 0.01. Bigrams are far more numerous, so their threshold grows with their count.
WORD_SIGNIFICANCE_THRESHOLD = 6.63
CALIBRATION_FRACTION = 0.2
# Codec for the large intermediate tables of texts or bigrams.
COMPRESSION = "zstd"
# Two copies of a text that are each missing one word in thirty still meet this threshold.
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(words=3, percent=70)
# Word hash width, chosen so that a bigram packs into one integer. 0 marks the start and end of a text.
WORD_BITS = 38
# A bigram's first word needs no stem, so its hash is shorter.
CONTEXT_BITS = 24
BOUNDARY = 0
# A stem is a fixed-length word prefix. The stem supplies the high bits of the hash, and the full word the low bits.
STEM_LENGTH = 4
# If a stem exhausted its hash space, its count would saturate in the larger class, biasing it towards the smaller one.
FORM_BITS = 18
# The (shift, mask) that extracts each lookup table's key from a packed bigram.
TABLE_KEY_LAYOUTS = {
    "words": (0, (1 << WORD_BITS) - 1),
    "stems": (FORM_BITS, (1 << WORD_BITS - FORM_BITS) - 1),
    "contexts": (WORD_BITS, (1 << CONTEXT_BITS) - 1),
    "bigrams": (0, (1 << CONTEXT_BITS + WORD_BITS) - 1),
}


@dataclass(frozen=True)
class ToxicityModel:
    """Four lookup tables, each split into an in-memory head and, for large tables, a tail that stays in Spark.

    Head keys are sorted ascending. ``values`` has one row per key, plus a final default row for keys in neither part.
    Per class, ``words`` stores a mass and a share, ``stems`` a lift, ``contexts`` a backoff and ``bigrams`` a mass.
    P(word | context) = bigram mass + backoff * (word mass + share * lift).
    The share not assigned to vocabulary words is split evenly among words counted once and one unseen word.
    """

    words: np.ndarray
    stems: np.ndarray
    contexts: np.ndarray
    bigrams: np.ndarray
    values: Mapping[str, np.ndarray]
    tails: Mapping[str, DataFrame]
    slope: float = 1.0
    intercept: float = 0.0

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return P(word | context) for each bigram and class."""
        if self.tails:
            return self.in_memory().probabilities(bigrams)

        def lookup(table: str, columns: slice = slice(None)) -> np.ndarray:
            return self.values[table][indices[table], columns]

        indices = {table: self._places(table, bigrams) for table in TABLE_KEY_LAYOUTS}
        word_probs = lookup("words", slice(len(CLASSES), None)) * lookup(
            "stems"
        ) + lookup("words", slice(len(CLASSES)))
        return lookup("contexts") * word_probs + lookup("bigrams")

    def log_likelihoods(self, bigrams: Ragged) -> list[np.ndarray]:
        """Sum the log-probabilities of each list of bigrams, per class."""
        return [
            Ragged(column, bigrams.offsets).sums()
            for column in np.log(self.probabilities(bigrams.values)).T
        ]

    def judge(self, texts: pa.Array) -> Columns:
        """Return each text's mean log-likelihood in both classes and its probability of being toxic."""
        bigrams = extract_bigrams(texts)
        ordinary, toxic = (
            sums / bigrams.lengths for sums in self.log_likelihoods(bigrams)
        )
        return (
            ordinary,
            toxic,
            _logistic(self.slope * (toxic - ordinary) + self.intercept),
        )

    def in_heads(self, bigrams: np.ndarray, tables: Iterable[str]) -> np.ndarray:
        """Return a mask of the bigrams whose key is in the head of every table in ``tables``."""
        return np.all(
            [
                self._places(table, bigrams) < len(getattr(self, table))
                for table in tables
            ],
            axis=0,
        )

    def in_memory(self) -> Self:
        """Return a copy of the model with its tails collected into its heads, regardless of size."""
        keys, values = {}, dict(self.values)
        for table, tail_df in self.tails.items():
            tail_keys, tail_values = _collect_table(tail_df, values[table].shape[1])
            indices = np.searchsorted(getattr(self, table), tail_keys)
            keys[table] = np.insert(getattr(self, table), indices, tail_keys)
            values[table] = np.insert(values[table], indices, tail_values, axis=0)
        return replace(self, **keys, values=values, tails={})

    def _places(self, table: str, bigrams: np.ndarray) -> np.ndarray:
        shift, mask = TABLE_KEY_LAYOUTS[table]
        return find_sorted(getattr(self, table), bigrams >> shift & mask)


@dataclass(frozen=True)
class _LookupTable:
    """Materialized rows of ``key``, ``values`` and ``frequency``. ``other`` holds the defaults for missing keys."""

    rows: DataFrame
    other: np.ndarray


def train_toxicity_model(
    labelled_df: DataFrame,
    most_expressions: int = 100_000,
    max_calibration_texts: int = 20_000,
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a model on the rows where ``label_col`` is 0 or 1, ignoring null and other labels.

    Exact and near duplicates are removed within each label; otherwise all their phrases would look discriminative.
    Every remaining text is counted, each bigram once per text, so repetition within a text adds no weight either.
    Logistic calibration is fitted on a 20% holdout, capped at about ``max_calibration_texts`` and scored by a model
    trained without it. Up to ``most_expressions`` of each table's most frequent entries are held in memory, and
    the rest in shared storage; this affects the cost of scoring but not the scores.
    Intermediate tables are deleted after use. Without toxic rows, every text scores near 0.
    """
    rows = labelled_df.select(
        F.col(label_col).cast("int").alias("label"),
        sanitise_text(text_col).alias("text"),
    )
    with transient(_deduplicate_by_label, rows.where("label IN (0, 1)")) as texts:
        holdout_fraction = min(
            CALIBRATION_FRACTION, max_calibration_texts / max(texts.count(), 1)
        )
        is_holdout = F.xxhash64("text") / 2.0**64 + 0.5 < holdout_fraction
        with transient(_bigram_counts, texts, is_holdout) as bigrams:
            with transient(
                _holdout_margins, texts.where(is_holdout), bigrams, most_expressions
            ) as margins_df:
                examples = np.array(sorted(margins_df.collect())).reshape(-1, 2)
            slope, intercept = _fit_logistic(*examples.T)
            return replace(
                _fit_counts(bigrams, most_expressions), slope=slope, intercept=intercept
            )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add per-word ``ordinary_log_likelihood`` and ``toxic_log_likelihood``, and a ``score`` from 0 to 1.

    Scoring uses only the text, without truncation. Null and empty texts are scored as having no words. Each input
    row produces one output row, and identical texts get identical scores. Other columns pass through, but the
    three new columns overwrite any with the same names.

    A model without tails needs no shuffle. With tails, ``documents`` is read twice and must return the same texts
    both times. Streaming loads the whole model into memory; if it is too large, score in ``foreachBatch``.
    """
    if model.tails and not documents.isStreaming:
        return _score_by_joins(documents, model, sanitise_text(text_col))
    full_model = model.in_memory()
    worker_model = WorkerSingleton(documents.sparkSession, lambda: full_model)
    schema = "ordinary_log_likelihood double, toxic_log_likelihood double, score double"
    return with_computed_columns(
        documents,
        sanitise_text(text_col),
        lambda texts: worker_model.get().judge(texts),
        schema,
    )


def extract_bigrams(texts: pa.Array) -> Ragged:
    """Return the hashed bigrams of each lower-cased text, including the start and end boundaries."""
    words = word_hashes(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M}\p{N} ]+", " "),
        _hash_words,
    )
    contexts, next_words = (
        np.insert(words.values, offsets, BOUNDARY)
        for offsets in (words.offsets[:-1], words.offsets[1:])
    )
    contexts = (mix64(contexts.view(np.uint64)) >> (64 - CONTEXT_BITS)).view(np.int64)
    return Ragged.from_lengths(contexts << WORD_BITS | next_words, words.lengths + 1)


def _hash_words(words: pa.Array) -> np.ndarray:
    stems = pc.utf8_slice_codeunits(words, 0, STEM_LENGTH).dictionary_encode()
    stem_hashes = string_hashes(stems.dictionary)[stems.indices.to_numpy()] >> (
        64 - WORD_BITS + FORM_BITS
    )
    return np.maximum(
        stem_hashes << FORM_BITS | string_hashes(words) >> (64 - FORM_BITS), 1
    ).astype(np.int64)


def _score_by_joins(
    documents: DataFrame, model: ToxicityModel, text: Column
) -> DataFrame:
    """Score each distinct text using the in-memory heads, falling back to joins for the remaining bigrams."""
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    with transient(
        _score_by_heads, documents.select(digest, text.alias("text")), model
    ) as texts:
        likelihoods_df = materialize(_mean_log_likelihoods(texts, model))

    logit = model.slope * (F.col("toxic") - F.col("ordinary")) + model.intercept
    row = F.col("row")
    for name in CLASSES:
        row = row.withField(f"{name}_log_likelihood", F.col(name))
    scored_df = documents.select(F.struct("*").alias("row"), digest).join(
        likelihoods_df, "digest", "left"
    )
    return scored_df.select(
        row.withField("score", 1 / (1 + F.exp(-logit))).alias("row")
    ).select("row.*")


def _mean_log_likelihoods(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the bigrams ``_score_by_heads`` left unresolved, then average all bigrams per ``digest`` and class."""
    unresolved_df = texts.select("number", F.inline(F.arrays_zip("bigram", "times")))
    # Run the shuffle joins first, while the rows are still narrow.
    for table in sorted(TABLE_KEY_LAYOUTS, key=lambda table: table not in model.tails):
        unresolved_df = _join_table_values(unresolved_df, model, table)

    def log_likelihood(i: int) -> Column:
        word_prob = f"words[{i}] + words[{len(CLASSES) + i}] * stems[{i}]"
        return F.expr(f"times * ln(bigrams[{i}] + contexts[{i}] * ({word_prob}))")

    tail_sums_df = unresolved_df.groupBy("number").agg(
        *(F.sum(log_likelihood(i)).alias(name) for i, name in enumerate(CLASSES))
    )
    means = (
        F.expr(f"(head_{name} + coalesce({name}, 0)) / length AS {name}")
        for name in CLASSES
    )
    return texts.join(tail_sums_df, "number", "left").select("digest", *means)


def _score_by_heads(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per ``digest``, sum the log-likelihoods found in the heads and list each other ``bigram`` with its ``times``."""
    head_model = replace(model, tails={})
    split_tables = list(model.tails)
    worker_model = WorkerSingleton(texts.sparkSession, lambda: head_model)

    def score_batch(batch: pa.Array) -> Columns:
        bigrams = extract_bigrams(batch)
        is_resolved = worker_model.get().in_heads(bigrams.values, split_tables)
        keys_and_counts = zip(
            *(
                np.unique(keys, return_counts=True)
                for keys in bigrams.where(~is_resolved)
            )
        )
        unresolved = (
            Ragged.from_arrays(list(arrays)).to_lists() for arrays in keys_and_counts
        )
        return (
            *worker_model.get().log_likelihoods(bigrams.where(is_resolved)),
            bigrams.lengths,
            *unresolved,
        )

    schema = "head_ordinary double, head_toxic double, length bigint, bigram array<bigint>, times array<int>"
    distinct_df = (
        with_computed_columns(texts, F.col("text"), score_batch, schema)
        .drop("text")
        .dropDuplicates(["digest"])
    )
    return materialize(
        distinct_df.withColumn("number", F.monotonically_increasing_id()), COMPRESSION
    )


def _join_table_values(rows: DataFrame, model: ToxicityModel, table: str) -> DataFrame:
    """Look up each row's ``bigram`` in ``table`` and add the values as a column named after the table."""
    shift, mask = TABLE_KEY_LAYOUTS[table]
    join_key = F.shiftright("bigram", shift).bitwiseAND(mask)
    values = model.values[table]
    value_lists = Ragged(
        values[:-1].ravel(), np.arange(len(values)) * values.shape[1]
    ).to_lists()
    head_df = rows.sparkSession.createDataFrame(
        pa.table({"key": getattr(model, table), table: value_lists})
    )
    rows = rows.withColumn("key", join_key).join(F.broadcast(head_df), "key", "left")
    if table in model.tails:
        # The head holds the hot keys. To avoid skew, salt them with negative keys that match nothing.
        salted_key = F.xxhash64("number", "bigram").bitwiseOR(-(1 << 63))
        rows = rows.withColumn(
            "key", F.when(F.isnull(table), join_key).otherwise(salted_key)
        )
        rows = rows.join(model.tails[table], "key", "left").withColumn(
            table, F.coalesce(table, "values")
        )
    return rows.withColumn(table, F.coalesce(table, F.lit(values[-1].tolist()))).drop(
        "key", "values"
    )


def _deduplicate_by_label(rows: DataFrame) -> DataFrame:
    """Keep one row per label and near-duplicate group, verified on full shingle sets. Wordless texts form one group."""
    id_columns = {
        "doc_id": F.monotonically_increasing_id(),
        "digest": F.xxhash64("text"),
    }
    indexed_df = materialize(rows.withColumns(id_columns), COMPRESSION)
    with transient(
        find_near_duplicates, indexed_df, NEAR_DUPLICATE_SIMILARITY
    ) as components:
        members = components.join(indexed_df.drop("text"), "doc_id")
        group_key = F.when(F.col("n_shingles") > 0, F.col("component_id"))
        # Generated ids depend on the partitioning, so select by digest for a deterministic result.
        representatives_df = members.groupBy("label", group_key).agg(
            F.min_by("doc_id", "digest").alias("doc_id")
        )
        duplicates_df = materialize(
            indexed_df.select("doc_id").join(representatives_df, "doc_id", "left_anti")
        )
    return indexed_df.join(
        broadcast_if_small(duplicates_df), "doc_id", "left_anti"
    ).select(*rows.columns)


def _bigram_counts(rows: DataFrame, set_aside: Column) -> DataFrame:
    """Compute each bigram's document frequency per class, both overall and in the ``set_aside`` holdout."""
    schema = "key bigint, ordinary int, toxic int"
    holdout_df, train_df = (
        map_batches(rows.where(set_aside == flag), _count_bigrams, schema).withColumn(
            "aside", F.lit(int(flag))
        )
        for flag in (True, False)
    )
    totals = (F.sum(name).alias(name) for name in CLASSES)
    holdout_totals = (
        F.sum(F.col(name) * F.col("aside")).alias(f"{name}_aside") for name in CLASSES
    )
    counts = train_df.union(holdout_df).groupBy("key").agg(*totals, *holdout_totals)
    # Sorted keys share their high bytes, so they compress better.
    return materialize(counts.sortWithinPartitions("key"), COMPRESSION)


def _holdout_margins(rows: DataFrame, bigrams: DataFrame, most: int) -> DataFrame:
    """Return each holdout row's toxic-class margin and label, using a model fitted without the holdout counts."""
    train_df = bigrams.select(
        "key", *((F.col(name) - F.col(f"{name}_aside")).alias(name) for name in CLASSES)
    )
    model = _fit_counts(train_df.where("ordinary + toxic > 0"), most)
    margin = F.col("toxic_log_likelihood") - F.col("ordinary_log_likelihood")
    return score_toxicity(rows, model).select(margin, "label")


def _count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for labels, texts in (batch.columns for batch in batches):
        for batch_slice in iter_batch_slices(texts, 4 * MEBIBYTE):
            bigrams = extract_bigrams(texts[batch_slice]).distinct()
            labelled_keys = np.sort(
                bigrams.values * 2 + labels[batch_slice].to_numpy()[bigrams.owners()]
            )
            starts = np.flatnonzero(run_start_mask(labelled_keys >> 1))
            labels_by_key = Ragged(
                labelled_keys & 1, np.append(starts, len(labelled_keys))
            )
            toxic_counts = labels_by_key.sums()
            yield labelled_keys[
                starts
            ] >> 1, labels_by_key.lengths - toxic_counts, toxic_counts


def _fit_counts(bigrams: DataFrame, most: int) -> ToxicityModel:
    keys, values, tails = {}, {}, {}
    for name, table in zip(
        TABLE_KEY_LAYOUTS,
        (*_fit_backoff_levels(bigrams), *_fit_bigram_level(bigrams)),
        strict=True,
    ):
        head_df, tail_df = _split_by_frequency(table.rows, most)
        keys[name], head_values = _collect_table(head_df, len(table.other))
        values[name] = np.vstack([head_values, table.other])
        if tail_df is not None:
            tails[name] = tail_df.select("key", "values")
    return ToxicityModel(**keys, values=values, tails=tails)


def _continuation_counts(
    counts: DataFrame, key: Column, *extra_aggs: Column
) -> DataFrame:
    """Count the distinct n-grams in ``counts`` per ``key`` and class, and compute any ``extra_aggs``."""
    class_counts = (F.count_if(F.col(name) > 0).alias(name) for name in CLASSES)
    return materialize(counts.groupBy(key.alias("key")).agg(*class_counts, *extra_aggs))


def _fit_backoff_levels(bigrams: DataFrame) -> tuple[_LookupTable, _LookupTable]:
    """Fit the word table (retained mass and share of the backoff mass) and the stem table (lift on that share)."""
    words = _continuation_counts(bigrams, F.col("key").bitwiseAND((1 << WORD_BITS) - 1))
    n_words, totals = _compute_totals(words)
    is_discriminative = _is_discriminative(totals, WORD_SIGNIFICANCE_THRESHOLD)
    pooled_count = F.col("ordinary") + F.col("toxic")
    masses, backoffs = _probability_masses(words, is_discriminative, totals)

    in_vocab = is_discriminative | (pooled_count > 1)
    total = max(int(totals.sum()), 1)
    vocab_size, vocab_totals = _compute_totals(words.where(in_vocab))
    oov_prob = float(1 - (vocab_totals.sum() - DISCOUNT * vocab_size) / total) / (
        n_words - vocab_size + 1
    )
    words = words.withColumn(
        "shared",
        F.when(in_vocab, (pooled_count - DISCOUNT) / total).otherwise(oov_prob),
    )
    values = [*masses, *(F.col("shared") * backoff for backoff in backoffs)]
    defaults = [0.0] * len(CLASSES) + [oov_prob * backoff for backoff in backoffs]
    return _table(words.where(in_vocab), values, defaults), _fit_stem_level(
        words, totals
    )


def _fit_stem_level(words: DataFrame, word_totals: np.ndarray) -> _LookupTable:
    """Compute each discriminative stem's lift: its class probability over its words' total ``shared`` probability.

    The significance test uses the summed counts of a stem's words. The distinct word count grows more slowly than
    the class size, so testing on it would bias every common stem towards the smaller class.
    """
    class_sums = {f"{name}_summed": F.sum(name) for name in CLASSES}
    sums = (
        column.alias(name)
        for name, column in {**class_sums, "shared": F.sum("shared")}.items()
    )
    stems = _continuation_counts(words, F.shiftright("key", FORM_BITS), *sums)
    _, totals = _compute_totals(stems)
    is_discriminative = _is_discriminative(
        word_totals, WORD_SIGNIFICANCE_THRESHOLD, class_sums
    )
    masses, backoffs = _probability_masses(stems, is_discriminative, totals)
    return _table(
        stems.where(is_discriminative),
        [mass / F.col("shared") + backoff for mass, backoff in zip(masses, backoffs)],
        backoffs,
    )


def _fit_bigram_level(bigrams: DataFrame) -> tuple[_LookupTable, _LookupTable]:
    """Fit the context table (backoff mass passed to the word level) and the bigram table (retained mass)."""
    n_bigrams, totals = _compute_totals(bigrams)
    is_discriminative = _is_discriminative(totals, 2 * math.log(n_bigrams + 1))
    flagged_df = bigrams.select(
        "key",
        *CLASSES,
        F.shiftright("key", WORD_BITS).alias("context"),
        is_discriminative.alias("tells"),
    )
    sums = (F.sum(name).alias(name) for name in CLASSES)
    discounted_sums = (
        F.sum(_discounted_count(name, F.col("tells"))).alias(f"{name}_kept")
        for name in CLASSES
    )
    contexts = flagged_df.groupBy(F.col("context").alias("key")).agg(
        *sums, *discounted_sums
    )
    contexts = materialize(contexts.where("ordinary_kept + toxic_kept > 0"))
    backoffs = [F.expr(f"1 - {name}_kept / greatest({name}, 1)") for name in CLASSES]

    context_totals_df = contexts.selectExpr(
        "key AS context", *(f"greatest({name}, 1) AS {name}_total" for name in CLASSES)
    )
    discriminative_df = materialize(
        flagged_df.where("tells").join(broadcast_if_small(context_totals_df), "context")
    )
    masses = [
        _discounted_count(name, F.col("tells")) / F.col(f"{name}_total")
        for name in CLASSES
    ]
    return _table(contexts, backoffs, [1.0] * len(CLASSES)), _table(
        discriminative_df, masses, [0.0] * len(CLASSES)
    )


def _discounted_count(class_name: str, is_discriminative: Column) -> Column:
    return F.when(
        is_discriminative & (F.col(class_name) > 0), F.col(class_name) - DISCOUNT
    ).otherwise(0.0)


def _probability_masses(
    counts: DataFrame, is_discriminative: Column, totals: np.ndarray
) -> tuple[list[Column], list[float]]:
    """Return, per class, each row's retained probability mass and the total backoff mass for the next level."""
    discounted_counts = [_discounted_count(name, is_discriminative) for name in CLASSES]
    divisors = np.maximum(totals, 1).tolist()
    sums = counts.agg(*map(F.sum, discounted_counts)).first()
    backoffs = [
        1 - (retained or 0) / divisor for retained, divisor in zip(sums, divisors)
    ]
    return [
        count / divisor for count, divisor in zip(discounted_counts, divisors)
    ], backoffs


def _table(
    counts: DataFrame, values: list[Column], defaults: list[float]
) -> _LookupTable:
    frequency = F.col("ordinary") + F.col("toxic")
    return _LookupTable(
        counts.select(
            "key", F.array(*values).alias("values"), frequency.alias("frequency")
        ),
        np.array(defaults),
    )


def _compute_totals(counts: DataFrame) -> tuple[int, np.ndarray]:
    n_rows, *totals = counts.agg(
        F.count("*"), *(F.sum(name) for name in CLASSES)
    ).first()
    return n_rows, np.array([total or 0 for total in totals])


def _is_discriminative(
    totals: np.ndarray, critical_value: float, count_cols: Iterable[str] = CLASSES
) -> Column:
    """Check by likelihood-ratio test whether a row's counts favour one class beyond ``MIN_DISCRIMINATIVE_RATIO``."""
    if not totals.all():
        return F.lit(False)

    def exceeds_odds(observed: Column, other: Column, odds: float) -> Column:
        expected = (observed + other) * (odds / (1 + odds))
        other_term = F.when(
            other > 0, other * F.log(other / (observed + other - expected))
        ).otherwise(0.0)
        return (observed > expected) & (
            2 * (observed * F.log(observed / expected) + other_term) >= critical_value
        )

    ordinary, toxic = map(F.col, count_cols)
    toxic_odds = float(totals[1] / totals[0])
    return exceeds_odds(
        toxic, ordinary, MIN_DISCRIMINATIVE_RATIO * toxic_odds
    ) | exceeds_odds(ordinary, toxic, MIN_DISCRIMINATIVE_RATIO / toxic_odds)


def _split_by_frequency(
    rows: DataFrame, most: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split into a head of up to ``most`` frequent rows and a tail, if any, using a log-scale frequency histogram."""
    bucket = F.floor(8 * F.log("frequency"))
    cumulative_count = 0
    for bucket_id, count in sorted(
        rows.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count > most:
            return rows.where(bucket > bucket_id), rows.where(bucket <= bucket_id)
    return rows, None


def _collect_table(rows: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    table = (
        rows.select("key", *(F.col("values")[i] for i in range(width)))
        .toArrow()
        .sort_by("key")
    )
    keys, *values = (column.to_numpy() for column in table.columns)
    return keys, np.column_stack(values)


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_logistic(
    margins: np.ndarray, labels: np.ndarray, ridge: float = 1e-6
) -> tuple[float, float]:
    """Fit the slope and intercept of a logistic regression using damped Newton steps.

    Two pseudo-observations, an ordinary text with zero margin and a toxic text with a large margin, keep the curve
    well defined and increasing when there are few real examples.
    """
    features = np.column_stack(
        [np.append(margins, [0.0, 1.0]), np.ones(len(margins) + 2)]
    )
    targets = np.append(labels, [0.0, 1.0])

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * targets) * (features @ weights)).sum()
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(2)
    for _ in range(50):
        predicted = _logistic(features @ weights)
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (targets - predicted) - ridge * weights
        )
        weights = min((weights + step / 4**damping for damping in range(4)), key=loss)
    return float(weights[0]), float(weights[1])
