"""Run the corpus operators with standard settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``pages`` (page_id,
url, html) and ``embeddings`` (vec_id, embedding). Vocabulary files are read from ``$TOKENIZER_DIR``. Token ids
are reported as checksums here; the operators themselves return the ids.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.extraction import extract_main_text
from gaugeline.llm.joins import broadcast_if_small
from gaugeline.llm.languages import identify_languages, train_language_model
from gaugeline.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from gaugeline.llm.neighbours import (
    build_index,
    nearest_neighbours,
    select_valid_vectors,
)
from gaugeline.llm.packing import split_into_pieces, pack_pieces
from gaugeline.llm.quality import evaluate_quality
from gaugeline.llm.segmentation import best_segmentations
from gaugeline.llm.token_counts import count_tokens
from gaugeline.llm.token_files import read_token_files, write_token_files
from gaugeline.llm.tokenizing import vocabulary_file
from gaugeline.llm.toxicity import score_toxicity, train_toxicity_model
from gaugeline.storage.locations import create_work_folder

BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

SEQUENCE_LENGTH = 2048
TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.3
QUERY_SAMPLE_INTERVAL = 20


def table(spark: SparkSession, tables: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the 25% of documents excluded from training for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def sequence_pieces(documents: DataFrame) -> DataFrame:
    """Split documents into pieces for sequence packing. The vocabulary is small enough for 16-bit ids."""
    return split_into_pieces(
        documents,
        vocabulary_file(BYTE_VOCABULARY_FILE),
        0,
        SEQUENCE_LENGTH,
        id_type="<u2",
    )


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document piece a training sequence and offset using best-fit decreasing."""
    return pack_pieces(
        sequence_pieces(table(spark, tables)).drop("ids"), SEQUENCE_LENGTH
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's toxicity probability. A document with several labels is toxic if any is positive."""
    documents = table(spark, tables).select("doc_id", "text")
    labels = (
        table(spark, tables, "labels")
        .where(~is_held_out())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    model = train_toxicity_model(documents.join(broadcast_if_small(labels), "doc_id"))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    counts = count_tokens(table(spark, tables), vocabulary_file(BYTE_VOCABULARY_FILE))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(table(spark, tables, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's statistics, and whether it passes the quality rules for its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(table(spark, tables)).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def stored_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Write all token ids to binary files, then read back each document's offset, token count and checksum."""
    output_dir = f"{create_work_folder(spark)}/tokens"
    write_token_files(
        table(spark, tables),
        output_dir,
        vocabulary_file(WORD_VOCABULARY_FILE),
        end_id=2,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with at least 85% Jaccard similarity on three-word shingles."""
    return find_near_duplicates(
        table(spark, tables), SimilarityConfig(words=3, percent=85)
    )


NEAR_DUPLICATE_GROUPS_SQL = rf"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, array_to_string(words[place:place + 2], ' ') AS shingle
        FROM (SELECT *, unnest(range(1, greatest(len(words) - 1, 2))) AS place FROM split WHERE len(words) > 0)),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    links AS (
        SELECT a, b
        FROM (
            SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
            FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
        JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)),
    reached AS (SELECT doc_id, doc_id AS other FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
    SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours of every 20th ``vec_id``."""
    index = build_index(select_valid_vectors(table(spark, tables, "embeddings")))
    return nearest_neighbours(
        index,
        index.entries.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0).drop("cell"),
        k=20,
    )


def piece_segmentations(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's default encoding (rank 0) and four best segmentations, with a round-trip check."""
    model = vocabulary_file(SENTENCEPIECE_MODEL_FILE)
    segmented = best_segmentations(
        table(spark, tables), model, n=4, verify=True, with_merged=True
    )
    return segmented.select(
        "doc_id",
        "rank",
        "score",
        "n_pieces",
        F.crc32("ids").alias("ids_crc32"),
        "round_trip",
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language with a model trained on the labelled documents outside the holdout set."""
    documents = table(spark, tables)
    predictions = identify_languages(
        documents, train_language_model(documents.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
