"""The arithmetic of an inverted multi-index (Babenko and Lempitsky, 2012), as it runs inside tasks."""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from typing import Self

import numpy as np

from gaugeline.llm.ragged import ragged_arange

KMEANS_ITERATIONS = 12
ROWS_PER_CHUNK = 2048


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and for the second half of a vector. A cell is a pair of one of each."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: int) -> Self:
        return cls(*(_k_means(half, centroids) for half in np.hsplit(sample, 2)))

    @property
    def cells(self) -> int:
        return len(self.first) * len(self.second)

    def cell_of(self, vectors: np.ndarray) -> np.ndarray:
        first, second = np.hsplit(vectors, 2)
        return _nearest_centroids(first, self.first) * len(
            self.second
        ) + _nearest_centroids(second, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """All cells by the sum of both halves' distances, which here are negated inner products.

        With each half's centroids sorted, a heap holds the next pair of every row that was begun, so a search
        pays only for the cells that it visits.
        """
        distances = [
            -(centroids @ half)
            for centroids, half in zip((self.first, self.second), np.split(query, 2))
        ]
        rows, columns = (np.argsort(values, kind="stable") for values in distances)
        row_distance = distances[0][rows].tolist()
        column_distance = distances[1][columns].tolist()
        row_cell = (rows * len(columns)).tolist()
        column_cell = columns.tolist()
        heap = [(row_distance[0] + column_distance[0], 0, 0)]
        while heap:
            _, row, column = heappop(heap)
            yield row_cell[row] + column_cell[column]
            if column + 1 < len(column_cell):
                heappush(
                    heap,
                    (row_distance[row] + column_distance[column + 1], row, column + 1),
                )
            if column == 0 and row + 1 < len(row_cell):
                heappush(heap, (row_distance[row + 1] + column_distance[0], row + 1, 0))


def top_k_entries(
    scores: np.ndarray,
    queries: np.ndarray,
    entries: np.ndarray,
    entry_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and exact score of each row's ``k`` best; ``scores`` is -inf where there is no candidate.

    A matrix product rounds differently from place to place. So everything within rounding of the k-th best
    is added up again in one fixed order, which gives equal vectors equal scores. Ties go to the smaller id.
    """
    place = max(scores.shape[1] - k, 0)
    slack = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(entries).max()
    bounds = np.partition(scores, place, axis=1)[:, place] - slack
    rows, columns = np.nonzero(
        scores >= np.maximum(bounds, np.finfo(float).min)[:, None]
    )
    exact = np.zeros(len(rows))
    for query_part, entry_part in zip(queries.T, entries.T):
        exact += query_part[rows] * entry_part[columns]
    order = np.lexsort((entry_ids[columns], -exact, rows))
    best = order[ragged_arange(np.bincount(rows)).values < k]
    return rows[best], columns[best], exact[best]


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_norms = (centroids**2).sum(axis=1) / 2
    starts = range(0, len(points), ROWS_PER_CHUNK)
    return np.concatenate(
        [
            (points[at : at + ROWS_PER_CHUNK] @ centroids.T - half_norms).argmax(axis=1)
            for at in starts
        ]
    )


def _k_means(points: np.ndarray, count: int) -> np.ndarray:
    points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(points)[:count]
    for _ in range(KMEANS_ITERATIONS):
        nearest = _nearest_centroids(points, centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(nearest, column, len(centroids)) for column in points.T]
        )
        centroids = np.where(
            sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids
        )
    return centroids
