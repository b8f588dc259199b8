"""Tests that multi-index search reaches at least 90% recall, with exact scores and deterministic ordering."""

import math
from collections import defaultdict

import numpy as np
import pytest

from gaugeline.llm.multi_index import Codebooks
from gaugeline.llm.neighbours import (
    build_index,
    measure_recall,
    nearest_neighbours,
    select_valid_vectors,
)
from tests.compare import assert_rows
from tests.llm.corpus import frame

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def generate_vectors(kind: str) -> np.ndarray:
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(3000, 24))
    if kind == "clustered":
        vectors += 3 * rng.normal(size=(30, 24))[rng.integers(30, size=3000)]
    if kind == "uneven lengths":
        vectors *= rng.lognormal(size=(3000, 1))
    if kind == "a third equal":
        vectors[::3] = vectors[0]
    return vectors.astype(np.float32).astype(float)


@pytest.mark.parametrize(
    "kind", ["even", "clustered", "uneven lengths", "a third equal"]
)
def test_recall_against_brute_force(spark, kind):
    vectors = generate_vectors(kind)
    index = build_index(
        select_valid_vectors(frame(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)),
        1000,
        shard_size=300,
    )
    queries_df = index.entries.where("vec_id % 20 = 0").drop("cell")
    neighbours_df = nearest_neighbours(
        index, queries_df, k=10, trial_queries=80, block_size=64
    )
    rows_by_query, hits = defaultdict(list), 0
    for row in sorted(neighbours_df.collect()):
        rows_by_query[row.query_id].append(row)
    for query_id, rows in rows_by_query.items():
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        exact_ranking = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ]
        returned_ids = {row.vec_id for row in rows}
        ranked_ids = [n for n in exact_ranking if n in returned_ids]
        assert [row[1:] for row in rows] == [
            (rank + 1, ranked_ids[rank], scores[ranked_ids[rank]]) for rank in range(10)
        ]
        hits += len(returned_ids.intersection(exact_ranking[:10]))
    assert index.layout.sizes.sum() == 3000 and len(rows_by_query) == 150
    assert measure_recall(index, queries_df, neighbours_df, k=10) == hits / 1500 >= 0.9


def test_cells_are_traversed_by_summed_distance():
    rng = np.random.default_rng(12)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 3)))
    query = rng.normal(size=6)
    distances = -np.add.outer(codebooks.first @ query[:3], codebooks.second @ query[3:])
    assert list(codebooks.traverse(query)) == np.argsort(distances.ravel()).tolist()


def test_excludes_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0, 0.0]),
        (0, [1.0, 2.0, 0.0]),
        (1, [-1.0]),
        (3, [2.0, 0.0, 5.0]),
        (2, [0.0, 1.0, 1.0]),
    ]
    rows += [(None, [1.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = select_valid_vectors(
        frame(spark, [(*row, "x") for row in rows], f"{VECTOR_SCHEMA}, vector string")
    )
    neighbours_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.where("vec_id = 0 OR vec_id > 9")
    )
    assert_rows(neighbours_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)])


@pytest.mark.parametrize("entries, queries", [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_no_candidates_or_no_queries(spark, entries, queries):
    single_vector_df = select_valid_vectors(
        frame(spark, [(0, [1.0, 2.0])], VECTOR_SCHEMA)
    )
    assert (
        nearest_neighbours(
            build_index(single_vector_df.limit(entries)),
            single_vector_df.limit(queries),
        ).collect()
        == []
    )
