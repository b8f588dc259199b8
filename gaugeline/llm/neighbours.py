"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Each vector is assigned to a cell: the pair of centroids nearest to its two halves. Consecutive cells are grouped
into shards of bounded size, and oversized cells are split across shards. A query traverses the cells nearest
first until it has enough candidates, then is routed to the shards that hold them for exact scoring.

The required search depth depends on the data, so it is calibrated: a sample of queries is answered by brute
force, and the depth is set to reach the target recall on that sample.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.llm.multi_index import Codebooks, top_k_entries
from gaugeline.llm.ragged import Ragged, ragged_arange, run_start_mask
from gaugeline.llm.tasks import Columns, WorkerSingleton, map_batches
from gaugeline.storage.locations import materialize

ENTRIES_PER_CELL = 32
MAX_CENTROIDS = 1024
MIN_SHARD_SIZE = 512
SCORES_PER_BATCH = 1 << 22
PROBES_PER_BATCH = 256
_NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class IndexLayout:
    """The codebooks, plus each cell's entry count (``sizes``), ``first_shard`` and shard count (``shards``)."""

    codebooks: Codebooks
    sizes: np.ndarray
    first_shard: np.ndarray
    shards: np.ndarray

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return _to_matrix(vectors, 2 * self.codebooks.first.shape[1])

    def walk(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield non-empty cells nearest first, each with the total entry count of the preceding cells."""
        get_cell_size, entries_seen = self.sizes.item, 0
        for cell in self.codebooks.traverse(query):
            if size := get_cell_size(cell):
                yield cell, entries_seen
                entries_seen += size

    def route(self, query: np.ndarray, depth: int) -> tuple[np.ndarray, Ragged]:
        """Return the shards holding the query's first ``depth`` candidates, and the cells to probe in each."""
        probed_cells = []
        for cell, entries_seen in self.walk(query):
            if entries_seen >= depth:
                break
            probed_cells.append(cell)
        shard_offsets = ragged_arange(self.shards[probed_cells])
        cells = np.array(probed_cells, np.int32)[shard_offsets.owners()]
        return _group_by_key(self.first_shard[cells] + shard_offsets.values, cells)


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index. ``entries`` is a materialized table of ``vec_id``, ``vector`` and ``cell``."""

    entries: DataFrame
    layout: IndexLayout


def select_valid_vectors(
    df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for the rows that are valid as index entries or queries.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or has a null or non-finite
    component. Duplicate ids keep the lexicographically smallest vector. Other columns are not read.
    """
    vectors = df.select(
        F.col(vec_id).cast("bigint").alias("vec_id"), F.col(vector).alias("vector")
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    valid_vectors = vectors.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def build_index(
    vectors: DataFrame, sample_size: int = 30_000, shard_size: int = 8192
) -> MultiIndex:
    """Index the output of ``select_valid_vectors``, fitting the centroids on about ``sample_size`` rows.

    Shorter vectors are zero-padded. A shard holds about ``shard_size`` entries, and at most three times that.
    Small indexes use smaller shards to spread work across all partitions; this does not affect the results.
    """
    vectors = materialize(vectors)
    num_vectors, max_length = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    dimensions = 2 * math.ceil((max_length or 1) / 2)
    sample = _to_matrix(
        _sample_vectors(vectors, sample_size, num_vectors)["vector"], dimensions
    )
    num_centroids = min(MAX_CENTROIDS, 1 + math.isqrt(num_vectors // ENTRIES_PER_CELL))
    codebooks = Codebooks.fit(
        sample if len(sample) else np.zeros((1, dimensions)), num_centroids
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            [*batch.columns, codebooks.cell_of(_to_matrix(batch["vector"], dimensions))]
            for batch in batches
        )

    entries = materialize(
        map_batches(vectors, assign_cells, f"{vectors.schema.toDDL()}, cell int")
    )
    counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(codebooks.cells, np.int64)
    sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    num_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_size = min(shard_size, max(MIN_SHARD_SIZE, num_vectors // num_partitions))
    first_shard = (np.cumsum(sizes) - sizes) // shard_size
    return MultiIndex(
        entries,
        IndexLayout(codebooks, sizes, first_shard, np.maximum(sizes // shard_size, 1)),
    )


def nearest_neighbours(
    index: MultiIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    trial_queries: int = 256,
    block_size: int = 1024,
) -> DataFrame:
    """Return each query's top ``k`` neighbours as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    ``queries`` is the output of ``select_valid_vectors``. Each query gets the ``k`` largest inner products found,
    or all candidates if there are fewer, excluding the entry with its own id. Scores are exact in double
    precision, and ties go to the smaller id. The search depth is calibrated to reach ``recall`` on about
    ``trial_queries`` sampled queries. Each scoring call handles about ``block_size`` queries against one shard.
    The result is empty if there are no entries or no queries.
    """
    queries = materialize(queries)
    num_queries = queries.count()
    depth = max(
        k + 1,
        _estimate_search_depth(
            index, _sample_vectors(queries, trial_queries, num_queries), k, recall
        ),
    )
    layout = WorkerSingleton(queries.sparkSession, lambda layout=index.layout: layout)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), PROBES_PER_BATCH):
                chunk = batch.slice(start, PROBES_PER_BATCH)
                routes = [
                    layout.get().route(query, depth)
                    for query in layout.get().matrix(chunk["vector"])
                ]
                shards = Ragged.from_arrays([shards for shards, _ in routes])
                cells = pa.concat_arrays([cells.to_lists() for _, cells in routes])
                yield *chunk.take(shards.owners()).columns, shards.values, cells

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for *columns, hashes in (batch.columns for batch in batches):
            cells = columns[-1].to_numpy()
            yield *columns, layout.get().first_shard[
                cells
            ] + hashes.to_numpy() % layout.get().shards[cells]

    probes = materialize(
        map_batches(
            queries,
            route_queries,
            f"{queries.schema.toDDL()}, shard bigint, cells array<int>",
        )
    )
    hashed_entries = index.entries.withColumn("draw", F.xxhash64("vec_id"))
    entries = map_batches(
        hashed_entries, assign_shards, f"{index.entries.schema.toDDL()}, shard bigint"
    )
    # Replicate hot shards once per block of queries to limit skew.
    block_counts = materialize(
        probes.groupBy("shard").agg(F.ceil(F.count("*") / block_size).alias("blocks"))
    )
    salted_probes = probes.join(block_counts, "shard").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), "blocks")
    )
    replicated_entries = entries.join(block_counts.toDF("shard", "copies"), "shard")
    replicated_entries = replicated_entries.withColumn(
        "block", F.explode(F.expr("sequence(0, copies - 1)"))
    )
    cogrouped = salted_probes.groupBy("shard", "block").cogroup(
        replicated_entries.groupBy("shard", "block")
    )
    return _rank_top_k(
        cogrouped.applyInArrow(
            lambda block, shard: _rerank(layout.get(), block, shard, k),
            _NEIGHBOURS_SCHEMA,
        ),
        k,
    )


def measure_recall(
    index: MultiIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int = 20,
    sample_size: int = 256,
) -> float:
    """Return the recall@k of ``results``, measured against brute-force search on a fresh sample of queries."""
    ground_truth = materialize(
        _brute_force_search(
            index, _sample_vectors(queries, sample_size, queries.count(), seed=1), k
        )
    )
    total = ground_truth.count()
    return (
        ground_truth.join(results, ["query_id", "vec_id"], "left_semi").count() / total
        if total
        else 1.0
    )


def _sample_vectors(
    vectors: DataFrame, sample_size: int, num_vectors: int, seed: int = 0
) -> pa.Table:
    uniform_hash = F.xxhash64("vec_id", F.lit(seed)) / 2.0**64 + 0.5
    return (
        vectors.where(uniform_hash <= sample_size / max(num_vectors, 1))
        .toArrow()
        .sort_by("vec_id")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padded or truncated to ``dimensions`` columns."""
    lists = Ragged.from_lists(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(lists), lists.lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lists.lengths[:, None]] = lists.values
    return matrix[:, :dimensions]


def _group_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, Ragged]:
    """Return the distinct keys in ascending order, and the values for each key."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(run_start_mask(keys[order]))
    return keys[order[starts]], Ragged(values[order], np.append(starts, len(keys)))


def _rank_top_k(candidates: DataFrame, k: int, *extra_cols: str | Column) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", *extra_cols
    ).where(F.col("rank") <= k)


def _rerank(layout: IndexLayout, probes: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Score each cell of a shard against the queries that probe it, and keep the top ``k`` per query."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(shard):
        shard = shard.sort_by("cell")
        vec_ids = shard["vec_id"].to_numpy()
        cells = shard["cell"].to_numpy()
        entries = layout.matrix(shard["vector"])
        for batch in probes.combine_chunks().to_batches(
            max(1, SCORES_PER_BATCH // len(shard))
        ):
            query_ids = batch["vec_id"].to_numpy()
            queries = layout.matrix(batch["vector"])
            cells_by_query = Ragged.from_lists(batch["cells"])
            probed_cells, query_rows_by_cell = _group_by_key(
                cells_by_query.values, cells_by_query.owners()
            )
            starts, ends = (
                np.searchsorted(cells, probed_cells, side).tolist()
                for side in ("left", "right")
            )
            scores = np.full((len(queries), len(entries)), -np.inf)
            for start, end, rows in zip(starts, ends, query_rows_by_cell):
                scores[rows, start:end] = queries[rows] @ entries[start:end].T
            scores[query_ids[:, None] == vec_ids] = -np.inf
            rows, columns, exact_scores = top_k_entries(
                scores, queries, entries, vec_ids, k
            )
            results.append((query_ids[rows], vec_ids[columns], exact_scores))
    return pa.table(
        [np.concatenate(parts) for parts in zip(*results)],
        names=["query_id", "vec_id", "score"],
    )


def _brute_force_search(index: MultiIndex, query_sample: pa.Table, k: int) -> DataFrame:
    """Return the exact neighbours of a small query sample, with their cells, in one scan of the index."""
    query_ids = query_sample["vec_id"].to_numpy()
    queries = index.layout.matrix(query_sample["vector"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            vec_ids = batch["vec_id"].to_numpy()
            entries = _to_matrix(batch["vector"], queries.shape[1])
            scores = np.where(
                query_ids[:, None] == vec_ids, -np.inf, queries @ entries.T
            )
            rows, columns, exact_scores = top_k_entries(
                scores, queries, entries, vec_ids, k
            )
            yield query_ids[rows], vec_ids[columns], exact_scores, batch["cell"].take(
                columns
            )

    return _rank_top_k(
        map_batches(index.entries, search, f"{_NEIGHBOURS_SCHEMA}, cell int"), k, "cell"
    )


def _estimate_search_depth(
    index: MultiIndex, query_sample: pa.Table, k: int, recall: float
) -> int:
    """Estimate how many candidates each query must scan to reach the target ``recall`` on ``query_sample``."""
    true_cells = dict(
        _brute_force_search(index, query_sample, k)
        .groupBy("query_id")
        .agg(F.collect_list("cell"))
        .collect()
    )
    depths = []
    for query_id, query in zip(
        query_sample["vec_id"].to_pylist(), index.layout.matrix(query_sample["vector"])
    ):
        cells = true_cells.get(query_id, [])
        remaining_cells = set(cells)
        for cell, entries_seen in index.layout.walk(query):
            if not remaining_cells:
                break
            if cell in remaining_cells:
                remaining_cells.remove(cell)
                depths += [entries_seen + 1] * cells.count(cell)
    return int(np.quantile(depths, recall, method="higher")) if depths else 0
