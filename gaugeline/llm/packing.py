"""Pack tokenised documents into training sequences using best-fit decreasing bin packing.

Pieces of equal length are interchangeable in best-fit decreasing, so the packing depends only on the histogram
of piece lengths. The plan is built from that histogram, whose size is bounded by the capacity, and Spark then
assigns each piece its position. The result matches a single sequential pass over the whole corpus at any
scale: no space is wasted at partition boundaries.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.llm.ragged import Ragged, ragged_arange
from gaugeline.llm.tasks import (
    Columns,
    WorkerSingleton,
    map_batches,
    iter_batch_slices,
    sanitise_text,
)
from gaugeline.llm.tokenizing import (
    ID_TYPE,
    TEXT_BYTES_AT_ONCE,
    Encoder,
    read_tokenizer_definition,
)
from gaugeline.storage.locations import materialize
from gaugeline.storage.tables import as_struct, create_small_df

SHARES_PER_PARTITION = 8


class Placement(NamedTuple):
    """Assigns ``pieces`` equal-length pieces, starting at ``first_rank``, to consecutive bins, ``per_bin`` to each."""

    length: int
    first_rank: int
    pieces: int
    first_bin: int
    per_bin: int
    first_offset: int


class CapacityTree:
    """A segment tree over remaining capacities. A node is true if an open bin's free space falls in its range."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._any = [False] * (2 * self._leaves)

    def mark(self, free_space: int, present: bool) -> None:
        node = self._leaves + free_space
        self._any[node] = present
        while node := node // 2:
            self._any[node] = self._any[2 * node] or self._any[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """Return the smallest marked capacity of at least ``length``, or None. Runs in logarithmic time."""
        node = self._leaves + length
        while not self._any[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._any[2 * node] else 2 * node + 1
        return node - self._leaves


def plan_best_fit(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield the best-fit decreasing placements for a histogram of piece lengths.

    The best-fit bin stays the best fit as long as pieces of the same length fit, so one lookup fills a whole
    run of identical bins. Each length adds at most two runs and a bin holds fewer than sqrt(2 * capacity)
    distinct lengths, so the number of placements is bounded by a function of the capacity alone.
    """
    tree = CapacityTree(capacity)
    open_bins: dict[int, list[range]] = defaultdict(list)
    open_bins[capacity].append(range(sum(length_counts.values())))
    tree.mark(capacity, True)
    for length, count in sorted(length_counts.items(), reverse=True):
        placed = 0
        while placed < count:
            free_space = tree.tightest(length)
            bins = open_bins[free_space].pop()
            per_bin = min(free_space // length, count - placed)
            used_bins = bins[: (count - placed) // per_bin]
            yield Placement(
                length,
                placed,
                len(used_bins) * per_bin,
                used_bins.start,
                per_bin,
                capacity - free_space,
            )
            placed += len(used_bins) * per_bin
            if remaining_bins := bins[len(used_bins) :]:
                open_bins[free_space].append(remaining_bins)
            tree.mark(free_space, bool(open_bins[free_space]))
            open_bins[free_space - per_bin * length].append(used_bins)
            tree.mark(free_space - per_bin * length, True)


def split_into_pieces(
    documents: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    capacity: int = 2048,
    id_type: str = ID_TYPE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise documents and split them into pieces of ``capacity`` tokens; only the first piece may be shorter.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``, ``ids`` in
    the NumPy dtype ``id_type``, and ``ids_crc32``, the checksum of the ids as 32-bit integers regardless of dtype.

    Null or empty text encodes to just ``end_id``. Every row is treated as a document, including duplicates and
    rows with a null id. Other columns are not read.
    """
    encoder = WorkerSingleton(
        documents.sparkSession,
        partial(Encoder, read_tokenizer_definition(tokenizer_file)),
    )

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for doc_ids, texts in (batch.columns for batch in batches):
            for batch_slice in iter_batch_slices(texts, TEXT_BYTES_AT_ONCE):
                ids = encoder.get().encode(texts[batch_slice], end_id)
                pieces = ragged_arange(-(-ids.lengths // capacity))
                doc_indices = pieces.owners()
                is_first = pieces.values == 0
                first_length = ((ids.lengths - 1) % capacity + 1)[doc_indices]
                lengths = np.where(is_first, first_length, capacity)
                starts = np.where(
                    is_first, 0, first_length + (pieces.values - 1) * capacity
                )
                checksums = [
                    zlib.crc32(piece)
                    for piece in Ragged.from_lengths(ids.values, lengths)
                ]
                if ids.values.max() > np.iinfo(id_type).max:
                    raise ValueError(
                        f"token id {ids.values.max()} does not fit {id_type}"
                    )
                id_bytes = Ragged.from_lengths(
                    ids.values.astype(id_type, copy=False), lengths
                ).to_binary()
                yield doc_ids[batch_slice].take(
                    doc_indices
                ), pieces.values, starts, lengths, checksums, id_bytes

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"
    return map_batches(
        documents.select(
            F.col(doc_id).cast("bigint"), sanitise_text(text).alias("text")
        ),
        encode_and_split,
        schema,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, length: str = "length"
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence; both start at 0 and leave no gaps.

    Every row is placed, including duplicates, and empty input gives empty output. Pieces of equal length are
    ordered by a hash of their columns. Raises ``ValueError`` if a length is null or not between 1 and
    ``capacity``. Existing ``sequence_id`` and ``offset`` columns are replaced; other columns pass through.
    """
    spark = pieces.sparkSession
    # Many pieces have the same length, so rank each length within hash buckets to avoid skew.
    num_buckets = SHARES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    nested = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), F.col(length).alias("length")
    )
    bucketed = materialize(nested.withColumn("order", F.xxhash64("row"))).withColumn(
        "share", F.pmod("order", num_buckets)
    )

    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(bucketed.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length between 1 and {capacity}"
        )
    plan_schema = as_struct(", ".join(f"{name} bigint" for name in Placement._fields))
    plan = create_small_df(spark, plan_best_fit(length_counts, capacity), plan_schema)

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - F.col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "share")
        .count()
        .select("length", "share", rank_offset.alias("before"))
    )
    ranked = bucketed.withColumn(
        "place",
        F.row_number().over(Window.partitionBy("length", "share").orderBy("order")),
    )
    return (
        ranked.join(bucket_offsets, ["length", "share"])
        .join(F.broadcast(plan), "length")
        .withColumn("turn", F.expr("before + place - 1 - first_rank"))
        .where("turn >= 0 AND turn < pieces")
        .selectExpr(
            "row.*",
            "first_bin + turn DIV per_bin AS sequence_id",
            "first_offset + turn % per_bin * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
