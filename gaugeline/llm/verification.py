"""Exact similarity verification within candidate clusters, using bounded blocks instead of enumerating pairs.

Each task compares the full shingle sets of one or two blocks by matrix multiplication. It returns only a spanning
forest, so there are never more edges than sets. Most clusters fit in one block. Larger ones take three steps:

1. Verify each block independently, together with the cluster's hub: the highest-degree set in one block,
   which is a random sample of the cluster. Sets connected to the hub need not be compared with each other,
   which resolves the largest near-duplicate group in linear time.
2. Prune the sets that cannot match because too many of their shingles are unique within the cluster.
   This resolves documents that share only a passage or a template, also in linear time.
3. Compare the remaining sets with all blocks, so that no edge is missed.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.overlaps import intersection_sizes
from gaugeline.llm.ragged import Ragged, run_start_mask
from gaugeline.llm.tasks import map_groups
from gaugeline.storage.locations import materialize

# Shingles per unit of block capacity. Every set uses at least one unit.
SHINGLES_PER_UNIT = 512
# Maximum number of blocks to which a single task replicates a cluster's hub.
COPIES_PER_TASK = 1024
_LINKS = "doc_id bigint, root bigint"
_BLOCK_LINKS = f"{_LINKS}, settled boolean"

Member = tuple[int, bytes]


def block_count(n_shingles_col: str, block_size: int) -> Column:
    """Return an aggregate for the number of blocks a group of sets needs, capped at the number of sets."""
    units = (
        F.sum(F.greatest(F.col(n_shingles_col), F.lit(SHINGLES_PER_UNIT)))
        / SHINGLES_PER_UNIT
    )
    return F.least(F.count("*"), F.ceil(units / block_size))


def verified_links(members: DataFrame, percent: int, block_size: int) -> DataFrame:
    """Return edges with the same connected components as all in-cluster pairs at least ``percent`` similar.

    ``members`` is a materialized table with ``cluster`` (its smallest id), the cluster's number of ``blocks``,
    ``doc_id``, ``n_shingles`` and ``shingles``.
    """
    members = members.withColumn("variant", F.xxhash64("shingles"))
    large_clusters_df = members.where("blocks > 1")
    blocks_df = members.selectExpr(
        "cluster",
        "pmod(variant, blocks) AS block",
        "false AS is_hub",
        "doc_id",
        "shingles",
    )
    if has_large_clusters := not large_clusters_df.isEmpty():
        hubs_df = _replicate_to_blocks(_select_cluster_hubs(large_clusters_df, percent))
        blocks_df = blocks_df.union(
            hubs_df.withColumn("is_hub", F.lit(True)).select(*blocks_df.columns)
        )
    block_edges_df = materialize(
        map_groups(
            blocks_df,
            ["cluster", "block"],
            partial(_find_block_edges, percent),
            _BLOCK_LINKS,
        )
    )
    edges_df = block_edges_df.drop("settled")
    if not has_large_clusters:
        return edges_df
    resolved_df = block_edges_df.where("settled").select("doc_id", "settled").distinct()
    candidates_df = (
        _filter_by_shingle_overlap(large_clusters_df, percent)
        .join(resolved_df, "doc_id", "left")
        .fillna(False, "settled")
    )
    tiles_df = _tiles(materialize(candidates_df), block_size)
    return edges_df.union(
        map_groups(
            tiles_df,
            ["cluster", "low", "high"],
            partial(_find_tile_edges, percent),
            _LINKS,
        )
    )


def find_spanning_edges(
    percent: int, left: Iterable[Member], right: Iterable[Member] | None = None
) -> Iterator[tuple]:
    """Yield each non-root id with its component's smallest id, matching ``left`` against ``right`` or itself."""
    sides = [list(side) for side in (left, right) if side is not None]
    if not all(sides):
        return
    rows, columns = np.nonzero(
        _meets_jaccard_threshold(percent, *map(_decode_shingle_sets, sides))
    )
    doc_ids, nodes = np.unique(
        [doc_id for side in sides for doc_id, _ in side], return_inverse=True
    )
    endpoints = nodes[rows], nodes[-len(sides[-1]) :][columns]
    roots = np.arange(len(doc_ids))
    while len(endpoints[0]):
        np.minimum.at(roots, np.maximum(*endpoints), np.minimum(*endpoints))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[endpoints[0]] != roots[endpoints[1]]
        endpoints = roots[endpoints[0][is_unmerged]], roots[endpoints[1][is_unmerged]]
    yield from (
        (doc_id, root)
        for doc_id, root in zip(doc_ids.tolist(), doc_ids[roots].tolist())
        if doc_id != root
    )


def _decode_shingle_sets(members: Iterable[tuple]) -> Ragged:
    return Ragged.from_arrays(
        [np.frombuffer(member[-1], np.uint64) for member in members]
    )


def _meets_jaccard_threshold(percent: int, *sides: Ragged) -> np.ndarray:
    intersection = intersection_sizes(*sides).astype(np.int64)
    # Equivalent to 100 * intersection >= percent * union, where union = |A| + |B| - intersection.
    return (100 + percent) * intersection >= percent * np.add.outer(
        sides[0].lengths, sides[-1].lengths
    )


def _select_cluster_hubs(members: DataFrame, percent: int) -> DataFrame:
    """Select the highest-degree set in each cluster's first block, breaking ties by smallest id."""

    def select_hub(key: tuple, rows: Iterator[Member]) -> Iterator[tuple]:
        sample = sorted(set(rows))
        yield *key, *sample[
            _meets_jaccard_threshold(percent, _decode_shingle_sets(sample))
            .sum(axis=1)
            .argmax()
        ]

    # Always include the cluster's first document, because a block may be empty when texts are very long.
    sample_df = members.where("pmod(variant, blocks) = 0 OR doc_id = cluster")
    sample_df = sample_df.select("cluster", "blocks", "doc_id", "shingles")
    return materialize(
        map_groups(
            sample_df, ["cluster", "blocks"], select_hub, sample_df.schema.toDDL()
        )
    )


def _replicate_to_blocks(members: DataFrame) -> DataFrame:
    range_starts_df = members.withColumn(
        "block", F.explode(F.expr(f"sequence(0, blocks - 1, {COPIES_PER_TASK})"))
    )
    block_ids = F.explode(
        F.expr(f"sequence(block, least(block + {COPIES_PER_TASK}, blocks) - 1)")
    )
    return range_starts_df.repartition("cluster", "block").withColumn(
        "block", block_ids
    )


def _find_block_edges(percent: int, _: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Return the block's edges, flagging those in the hub's component. That component's root gets a self-loop."""
    distinct_rows = set(rows)
    roots = dict(
        find_spanning_edges(
            percent, {(doc_id, shingles) for _, doc_id, shingles in distinct_rows}
        )
    )
    hub_roots = {
        roots.get(doc_id, doc_id) for is_hub, doc_id, _ in distinct_rows if is_hub
    }
    roots |= {root: root for root in hub_roots}
    return ((doc_id, root, root in hub_roots) for doc_id, root in roots.items())


def _find_tile_edges(
    percent: int, key: tuple, rows: Iterator[tuple]
) -> Iterator[tuple]:
    _, low, high = key
    sides: dict[int, set[Member]] = {low: set(), high: set()}
    for block, doc_id, shingles in rows:
        sides[block].add((doc_id, shingles))
    return find_spanning_edges(percent, *sides.values())


def _filter_by_shingle_overlap(members: DataFrame, percent: int) -> DataFrame:
    """Keep the sets that share at least ``percent`` of their shingles with the rest of their cluster.

    To find unshared shingles, each cluster's hash space is range-partitioned into as many stripes as it has blocks.
    """
    keys = ["doc_id", "variant"]
    sets_df = members.select(*keys, "cluster", "blocks", "shingles")
    schema = (
        "cluster bigint, stripe bigint, doc_id bigint, variant bigint, shingles binary"
    )
    stripes_df = map_groups(sets_df, keys, _split_into_hash_ranges, schema)
    counts_df = map_groups(
        stripes_df,
        ["cluster", "stripe"],
        _count_shared_shingles,
        "doc_id bigint, variant bigint, shared bigint",
    )
    overlap_df = counts_df.groupBy(*keys).agg(F.sum("shared").alias("shared"))
    return members.join(overlap_df, keys).where(
        100 * F.col("shared") >= percent * F.col("n_shingles")
    )


def _split_into_hash_ranges(key: tuple, copies: Iterator[tuple]) -> Iterator[tuple]:
    cluster, n_blocks, shingles = next(copies)
    hashes = np.frombuffer(shingles, np.uint64)
    stripes = (hashes >> 32) * n_blocks >> 32
    starts = np.flatnonzero(run_start_mask(stripes))
    for stripe, stripe_hashes in zip(
        stripes[starts].tolist(), np.split(hashes, starts[1:])
    ):
        yield cluster, stripe, *key, stripe_hashes.tobytes()


def _count_shared_shingles(_: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
    stripe_rows = list(rows)
    sets = _decode_shingle_sets(stripe_rows)
    _, inverse, counts = np.unique(sets.values, return_inverse=True, return_counts=True)
    shared_counts = sets.where(counts[inverse] > 1).lengths.tolist()
    return (
        (doc_id, variant, count)
        for (doc_id, variant, _), count in zip(stripe_rows, shared_counts)
        if count
    )


def _tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Assign sets to new blocks, unresolved sets first, and pair each unresolved block with every block."""
    counts_df = members.groupBy("cluster", "settled").agg(
        block_count("n_shingles", block_size).alias("count")
    )
    n_unresolved = F.sum(F.when(~F.col("settled"), F.col("count"))).alias("unsettled")
    layout_df = materialize(
        counts_df.groupBy("cluster")
        .agg(n_unresolved, F.sum("count").alias("total"))
        .where("unsettled > 0")
    )
    block = F.expr(
        "if(settled, unsettled + pmod(variant, total - unsettled), pmod(variant, unsettled))"
    )
    other_block = F.explode(F.expr("sequence(0, if(settled, unsettled, total) - 1)"))
    paired_df = (
        members.join(layout_df, "cluster")
        .withColumn("block", block)
        .withColumn("partner", other_block)
    )
    return paired_df.selectExpr(
        "cluster",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "block",
        "doc_id",
        "shingles",
    )
