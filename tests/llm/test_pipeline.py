"""Tests that each pipeline stage drops the expected rows and the built-in queries run on full tables."""

import random
import zlib

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gaugeline.llm import queries
from gaugeline.storage.locations import materialize
from tests.compare import assert_rows, to_sorted_rows
from tests.llm.corpus import LABELLED_DOCUMENT_SCHEMA, frame, generate_prose

# The extra column names collide with columns that the stages use internally.
COLUMNS = f"{LABELLED_DOCUMENT_SCHEMA}, score int, kept int, row int, length int"


def test_each_stage_drops_only_expected_rows(spark):
    rng = random.Random(21)
    clean = [
        (n, generate_prose(rng, 300, lang), lang, "web")
        for n, lang in enumerate(["aa", "bb"] * 40)
    ]
    clean += [
        (80, generate_prose(rng, 9000), None, None),
        (None, generate_prose(rng, 300), "aa", "web"),
    ]
    duplicates = [
        clean[0],
        (90, *clean[1][1:]),
        (91, clean[2][1] + " Ka ti.", "aa", "web"),
    ]
    # Synthetic low-quality texts: too short, corrupted with symbols, and a single repeated word.
    low_quality = [
        (92, "Kati mura."),
        (93, generate_prose(rng, 300).replace(" ", "### ")),
        (94, "kati " * 90),
    ]
    no_words = [(95, None), (96, ""), (97, "1 2 3")]
    low_quality, no_words = (
        [(*row, "aa", "web") for row in rows] for rows in (low_quality, no_words)
    )

    def add_extra_columns(rows):
        return [(*row, 1, None, 3, 4) for row in rows]

    documents_df = frame(
        spark, add_extra_columns(clean + duplicates + low_quality + no_words), COLUMNS
    )
    *filter_stages, (_, pack) = corpus_pipeline.PIPELINE_STAGES
    for (_, stage), expected in zip(
        filter_stages,
        (clean + duplicates + low_quality, clean + duplicates, clean),
        strict=True,
    ):
        documents_df = materialize(stage(spark, documents_df, "unused"))
        assert_rows(documents_df, add_extra_columns(expected))
    assert_rows(
        pack(spark, documents_df, "unused").where("piece = 0").select("doc_id"),
        [row[:1] for row in clean],
    )


def test_empty_input(spark, tmp_path):
    frame(spark, [], COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_packs_most_documents_and_excludes_those_labelled_low_quality(
    spark, small_tables
):
    packed_df = corpus_pipeline.run(spark, small_tables).where("piece = 0")
    assert packed_df.count() > 0.6 * queries.table(spark, small_tables).count()
    assert (
        packed_df.join(queries.table(spark, small_tables, "labels"), "doc_id")
        .where("quality = 0")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_sequences,
        queries.token_counts,
        queries.quality_verdicts,
        queries.stored_token_ids,
        queries.near_duplicate_groups,
        queries.piece_segmentations,
    ],
)
def test_queries_cover_every_document(spark, small_tables, query):
    returned_ids = {row.doc_id for row in query(spark, small_tables).collect()}
    assert returned_ids == {
        row.doc_id
        for row in queries.table(spark, small_tables).select("doc_id").collect()
    }


def test_near_duplicate_groups_match_reference_sql(spark, small_tables):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_tables}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.NEAR_DUPLICATE_GROUPS_SQL).to_arrow_table()
    assert_rows(
        queries.near_duplicate_groups(spark, small_tables), to_sorted_rows(expected)
    )


def test_queries_cover_every_page_and_every_query_vector(spark, small_tables):
    pages_df, vectors_df = (
        queries.table(spark, small_tables, name) for name in ("pages", "embeddings")
    )
    assert (
        queries.page_texts(spark, small_tables).where("n_chars > 0").count()
        == pages_df.count()
    )
    assert (
        queries.embedding_neighbours(spark, small_tables).count()
        == 20 * vectors_df.where("vec_id % 20 = 0").count()
    )


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.document_languages])
def test_held_out_labels_do_not_leak_into_predictions(
    spark, small_tables, tmp_path, query
):
    for table_name, label_col, replacement in [
        ("documents", "lang", F.lit("zz")),
        ("labels", "toxic", 1 - F.col("toxic")),
    ]:
        modified_label = F.when(queries.is_held_out(), replacement).otherwise(
            F.col(label_col)
        )
        queries.table(spark, small_tables, table_name).withColumn(
            label_col, modified_label
        ).write.parquet(f"{tmp_path}/{table_name}.parquet")
    predictions = to_sorted_rows(query(spark, small_tables))
    assert len(predictions) == queries.table(spark, small_tables).count()
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, *_ in predictions
    )
    assert_rows(query(spark, str(tmp_path)), predictions)
