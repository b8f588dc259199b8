"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest

from gaugeline.llm import verification
from gaugeline.llm.components import connected_components
from gaugeline.llm.joins import MAX_BROADCAST_ROWS_SETTING
from gaugeline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from gaugeline.llm.ragged import Ragged
from gaugeline.llm.sketches import EMPTY_BIN, fast_sketches
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, frame, generate_prose


def compare_all_pairs(
    texts: list[str | None], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    groups = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [
        (n, len(shingle_sets[n]), group, group == n) for n, group in enumerate(groups)
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def build_edge_case_corpus() -> list[str | None]:
    """Build a corpus with copies above and below the threshold, an edit chain, a shared passage and a long pair."""
    rng = random.Random(9)
    original = generate_prose(rng, 120)
    passage = generate_prose(rng, 150)
    long_text = generate_prose(rng, 30_000)
    edit_chain = itertools.accumulate(
        range(40),
        lambda text, _: apply_random_edits(rng, text, 2),
        initial=generate_prose(rng, 110),
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É b",
        "é B",
        long_text,
        apply_random_edits(rng, long_text, 300),
        long_text[: len(long_text) // 2],
    ]
    texts += [
        *edit_chain,
        *(apply_random_edits(rng, original, rng.randrange(8)) for _ in range(150)),
    ]
    texts += [
        f"{passage} {generate_prose(rng, rng.randrange(5, 60))}" for _ in range(80)
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "width, percent, block_size", [(3, 85, 512), (3, 85, 8), (5, 80, 16)]
)
def test_groups_match_brute_force(new_session, width, percent, block_size):
    spark = new_session(slice_rows=40 if block_size == 16 else None)
    spark.conf.set(MAX_BROADCAST_ROWS_SETTING, block_size)
    texts = build_edge_case_corpus()
    groups_df = find_near_duplicates(
        frame(spark, enumerate(texts)),
        SimilarityConfig(width, percent, block_size=block_size),
    )
    assert_rows(groups_df, compare_all_pairs(texts, width, percent))


def test_verification_is_linear_when_first_cluster_member_matches_nothing(
    spark, monkeypatch
):
    shingle_sets = [range(70), *([*range(100), 1000 + n] for n in range(1, 300))]
    rows = [
        (0, 30, n, len(shingles), np.array(shingles, np.uint64).tobytes())
        for n, shingles in enumerate(shingle_sets)
    ]
    members_df = frame(
        spark,
        rows,
        "cluster bigint, blocks bigint, doc_id bigint, n_shingles bigint, shingles binary",
    )
    original_tiles = verification._tiles
    tile_row_counts = []

    def spy_on_tiles(*args):
        tiles_df = original_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(verification, "_tiles", spy_on_tiles)
    edges_df = verification.verified_links(members_df, 85, 10)
    assert sum(tile_row_counts) <= 2 * len(shingle_sets)
    assert_rows(connected_components(edges_df), [(n, 1) for n in range(2, 300)])


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size + 2))
        for prefix, size in zip("aabb", (100, 85, 100, 84))
    ]
    groups_df = find_near_duplicates(
        frame(spark, enumerate(texts)), SimilarityConfig(3, 85)
    )
    assert_rows(
        groups_df,
        [(0, 100, 0, True), (1, 85, 0, False), (2, 100, 2, True), (3, 84, 3, True)],
    )


def test_keeps_one_row_per_group_and_preserves_extra_columns(spark):
    rows = [
        (2, "a b", 1),
        (2, "a b", 1),
        (3, "A  b", 2),
        (None, "a b", 3),
        (4, None, 4),
        (5, None, 5),
        (6, "c", None),
    ]
    documents_df = frame(spark, rows, "doc_id bigint, text string, kept int")
    assert_rows(drop_near_duplicates(documents_df), [rows[0], *rows[3:]])


def test_empty_input(spark):
    assert drop_near_duplicates(frame(spark, [])).collect() == []


@pytest.mark.parametrize("size", [1, 10, 3000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    elements = (
        np.random.default_rng(size)
        .integers(0, 2**63, (100, 3 * size))
        .astype(np.uint64)
    )
    subsets = (
        elements[:, :size],
        elements[:, : 2 * size],
        elements[:, size:],
        elements,
    )
    small, left, right, union = (
        fast_sketches(Ragged.from_arrays(list(subset)), 128) for subset in subsets
    )
    similarity = (left == right).mean(axis=1)
    assert (small != EMPTY_BIN).all()
    assert np.array_equal(np.minimum(left, right), union)
    assert (
        similarity.mean() == pytest.approx(1 / 3, abs=0.015) and similarity.std() < 0.05
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(10).sample(range(60), 60)
    edges = [
        *itertools.pairwise(path),
        *((999, leaf) for leaf in range(100, 200)),
        (500, 500),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 200), 999]
    ]
    assert_rows(
        connected_components(frame(spark, edges, "a bigint, b bigint")), expected
    )
