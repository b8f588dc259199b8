"""Tests for running corpus queries from the CLI and row-wise operators on a stream."""

import random

from gaugeline.llm import queries
from gaugeline.llm.__main__ import main
from gaugeline.llm.extraction import extract_main_text
from gaugeline.llm.languages import identify_languages, train_language_model
from gaugeline.llm.token_counts import count_tokens
from gaugeline.llm.tokenizing import vocabulary_file
from gaugeline.llm.toxicity import score_toxicity, train_toxicity_model
from tests.compare import assert_rows, to_sorted_rows
from tests.llm.corpus import SYLLABLES, frame, generate_prose


def test_cli_writes_query_result(spark, small_tables, tmp_path):
    main(
        ["token-counts", "--tables", small_tables, "--output", str(tmp_path / "counts")]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "counts")),
        to_sorted_rows(queries.token_counts(spark, small_tables)),
    )


def test_scoring_avoids_shuffle_and_streaming_matches_batch(spark, tmp_path, capsys):
    rng = random.Random(23)
    rows = [(lang, 0, generate_prose(rng, 50, lang)) for lang in SYLLABLES]
    labelled_df = frame(spark, rows, "lang string, toxic int, text string")
    language_model = train_language_model(labelled_df)
    toxicity_model = train_toxicity_model(labelled_df)

    def score_pages(pages_df):
        token_counts_df = count_tokens(
            extract_main_text(pages_df), vocabulary_file("byte_bpe_50k.json")
        )
        return score_toxicity(
            identify_languages(token_counts_df, language_model), toxicity_model
        )

    source = str(tmp_path / "pages")
    output = str(tmp_path / "output")
    labelled_df.selectExpr("concat('<p>', text) AS html").write.parquet(source)
    writer = score_pages(
        spark.readStream.schema("html string").parquet(source)
    ).writeStream.trigger(availableNow=True)
    writer.start(
        output, "parquet", checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    batch_df = score_pages(spark.read.parquet(source))
    assert_rows(spark.read.parquet(output), to_sorted_rows(batch_df))
    batch_df.explain()
    assert "Exchange" not in capsys.readouterr().out
