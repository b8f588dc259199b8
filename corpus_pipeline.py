"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

Each stage consumes the full output of the previous stage. Its result is materialized as Parquet in the
shared folder, so losing an executor never forces earlier stages to be recomputed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from gaugeline.llm.languages import filter_by_language_score, train_language_model
from gaugeline.llm.near_duplicates import drop_near_duplicates
from gaugeline.llm.packing import pack_pieces
from gaugeline.llm.quality import filter_by_quality
from gaugeline.llm.queries import SEQUENCE_LENGTH, is_held_out, sequence_pieces, table
from gaugeline.session import build_session
from gaugeline.storage.locations import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the languages labelled in ``docs``.

    Filtering uses the model's score, not the document's own label, which may be null. If no document is
    labelled, the result is empty.
    """
    return filter_by_language_score(
        docs, train_language_model(docs.where(~is_held_out()))
    )


def keep_sound_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or an outlier for its language and source."""
    return filter_by_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80 percent of their five-word shingles, keeping one row with the smallest id.

    Rows with no id or no words are always kept.
    """
    return drop_near_duplicates(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, treating null text as empty, and assign each piece a position in a sequence.

    ``ids`` holds a piece's tokens as little-endian 16-bit integers; ``assemble_sequences`` concatenates them.
    """
    return pack_pieces(sequence_pieces(docs), SEQUENCE_LENGTH)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_sound_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``.

    The filter stages leave retained rows unchanged, including any extra columns. Long texts are not
    truncated, and an empty table produces an empty result.
    """
    docs = table(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
