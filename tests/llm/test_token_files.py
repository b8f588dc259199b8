"""Tests that token files round-trip exactly, for both sequential reads and random access."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugeline.llm import direct_codes
from gaugeline.llm.token_files import (
    TokenFile,
    read_manifest,
    read_token_files,
    tokens_at,
    write_token_files,
)
from gaugeline.llm.tokenizing import vocabulary_file
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    decode_token_ids,
    generate_noisy_texts,
    generate_prose,
)


@pytest.fixture
def store(spark, tmp_path):
    def write_and_read(documents_df, **options):
        write_token_files(
            documents_df,
            str(tmp_path),
            vocabulary_file("word_bpe_49k.json"),
            end_id=2,
            **options,
        )
        return read_token_files(spark, str(tmp_path))

    return write_and_read


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([0, 255, 256, 4095, 4096, 65536])
    ),
    st.integers(1, 200),
)
def test_codes_round_trip_with_full_decode_and_random_access(values, repeats):
    numbers = np.array(values * repeats, np.uint32)
    levels = direct_codes.encode(numbers)
    positions = np.random.default_rng(0).permutation(len(numbers))
    assert np.array_equal(direct_codes.decode(levels), numbers)
    assert np.array_equal(direct_codes.decode_at(levels, positions), numbers[positions])


def test_stored_ids_match_reference_tokenizer_in_document_order(spark, store, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_noisy_texts(rng, 800),
        generate_prose(rng, 50_000, "cc"),
        *(generate_prose(rng, 90) for _ in range(60)),
    ]
    rows = [(7 * n - 50, text) for n, text in enumerate(texts)]
    stored_rows = sorted(
        store(frame(spark, rng.sample(rows, len(rows))), file_tokens=3000).collect()
    )
    tokenizer = Tokenizer.from_file(str(vocabulary_file("word_bpe_49k.json")))
    all_ids = []
    for row, (doc_id, text) in zip(stored_rows, rows, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens, decode_token_ids(row.ids)) == (
            doc_id,
            len(all_ids),
            len(ids),
            ids,
        )
        all_ids += ids

    manifest = read_manifest(spark, str(tmp_path)).collect()
    assert len(manifest) > len({entry.part for entry in manifest}) > 1
    for entry in manifest:
        token_file = TokenFile.open(tmp_path / "files" / entry.file)
        positions = [
            0,
            len(token_file) - 1,
            *rng.choices(range(len(token_file)), k=100),
        ]
        assert token_file.tokens_at(positions).tolist() == [
            all_ids[entry.start + position] for position in positions
        ]
        with pytest.raises(IndexError):
            token_file.tokens_at([len(token_file)])
    global_positions = rng.choices(range(len(all_ids)), k=5000)
    assert tokens_at(tmp_path, global_positions).tolist() == [
        all_ids[position] for position in global_positions
    ]
    assert sum(
        (tmp_path / "files" / entry.file).stat().st_size for entry in manifest
    ) < 2 * len(all_ids)


def test_sorts_null_ids_first_and_preserves_duplicate_rows(spark, store):
    rows = [(5, "a b", "x"), (None, "a", "x"), (5, "a b", "x"), (0, None, None)]
    stored_df = store(frame(spark, rows, "doc_id bigint, text string, tie string"))
    assert_rows(stored_df.drop("ids"), [(None, 0, 2), (0, 2, 1), (5, 3, 3), (5, 6, 3)])


def test_empty_input_creates_empty_store_that_is_not_overwritten(spark, store):
    assert store(frame(spark, [])).collect() == []
    with pytest.raises(Exception, match="already exists"):
        store(frame(spark, [(1, "a")]))
