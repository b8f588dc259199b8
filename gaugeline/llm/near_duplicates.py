"""Near-duplicate detection: generate candidates with LSH, then verify them against full shingle sets.

Documents with identical shingle sets are deduplicated to one representative. Representatives that share a sketch
band are linked to the smallest ID in that band's bucket, rather than pairwise, and these edges form candidate
clusters. Only documents in those clusters are re-read for exact verification.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.llm.components import connected_components
from gaugeline.llm.joins import broadcast_if_small
from gaugeline.llm.ragged import Ragged
from gaugeline.llm.sketches import band_keys, band_width, fast_sketches, shingle_sets
from gaugeline.llm.tasks import Columns, sanitise_text, with_computed_columns
from gaugeline.llm.verification import block_count, verified_links
from gaugeline.operators.running import Totals, with_running_aggregate
from gaugeline.operators.slicing import skew_aware_join
from gaugeline.storage.locations import materialize

SKETCHES_PER_BATCH = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose ``words``-word shingles have Jaccard similarity of at least ``percent``%.

    Sketches have ``bins`` values, banded so that the false negative rate is at most ``miss_rate`` at the threshold
    and much lower for more similar pairs. Each task verifies up to two blocks of about ``block_size`` sets.
    """

    words: int = 5
    percent: int = 80
    bins: int = 384
    miss_rate: float = 1e-5
    block_size: int = 512

    def describe(self, texts: pa.Array) -> Columns:
        """Compute each text's shingle count, a 128-bit digest of its full shingle set, and its LSH band keys."""
        sets = shingle_sets(texts, self.words)
        keys = band_keys(
            fast_sketches(sets, self.bins),
            band_width(self.bins, self.percent / 100, self.miss_rate),
        )
        bands = Ragged(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])
        return (
            sets.lengths,
            [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            bands.to_lists(),
        )

    def full_sets(self, texts: pa.Array) -> Columns:
        sets = shingle_sets(texts, self.words)
        return sets.lengths, sets.to_binary()


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest ID in the connected component, and that document is kept. Texts are split on
    ASCII whitespace, with A-Z lowercased; a text shorter than the shingle size forms one shingle. Long texts
    are not truncated, and the similarity threshold is inclusive.

    Null and blank texts never match. Neither do rows with a null ID, which are kept with a null component.
    Rows sharing an ID count as one document that can match on any of their texts, and each produces an output
    row. Empty input produces empty output. Other columns are not read.
    """
    texts_df = documents.select(
        F.col(doc_id).cast("bigint").alias("doc_id"), sanitise_text(text).alias("text")
    )
    schema = "n_shingles bigint, digest binary, bands array<bigint>"
    signatures_df = with_computed_columns(
        texts_df,
        F.col("text"),
        similarity.describe,
        schema,
        most_rows=SKETCHES_PER_BATCH,
    )
    signatures_df = materialize(signatures_df.drop("text"))

    valid_df = signatures_df.where("n_shingles > 0 AND doc_id IS NOT NULL")
    duplicates_df = _find_duplicate_digests(valid_df.select("doc_id", "digest"))
    deduped_df = valid_df.join(
        broadcast_if_small(duplicates_df), ["doc_id", "digest"], "left_anti"
    )
    members_df = _cluster_members(
        connected_components(_find_band_candidates(deduped_df)),
        deduped_df,
        similarity.block_size,
    )

    candidates_df = texts_df.join(broadcast_if_small(members_df), "doc_id")
    shingles_df = with_computed_columns(
        candidates_df,
        F.col("text"),
        similarity.full_sets,
        "n_shingles bigint, shingles binary",
    )
    edges_df = verified_links(
        materialize(shingles_df.drop("text")), similarity.percent, similarity.block_size
    )
    components_df = connected_components(
        edges_df.union(duplicates_df.select("doc_id", "first"))
    ).toDF("doc_id", "root")
    return signatures_df.join(components_df, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one original row per component from ``find_near_duplicates``, plus all rows with a null ID.

    If multiple rows share the retained ID, a hash of their columns breaks the tie. Only those rows are ranked.
    """
    components_df = find_near_duplicates(documents, similarity, doc_id, text).where(
        "doc_id IS NOT NULL"
    )
    affected_df = materialize(
        components_df.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )
    keyed_df = documents.select(
        F.struct("*").alias("row"), F.col(doc_id).cast("bigint").alias("doc_id")
    )
    unaffected_df = keyed_df.join(
        broadcast_if_small(affected_df.select("doc_id")), "doc_id", "left_anti"
    ).select("row.*")
    duplicate_ids_df = affected_df.where("kept").select("doc_id")
    if duplicate_ids_df.isEmpty():
        return unaffected_df
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.md5(F.to_json("row")))
    )
    ranked_df = keyed_df.join(
        broadcast_if_small(duplicate_ids_df), "doc_id", "left_semi"
    ).withColumn("place", row_number)
    return unaffected_df.union(ranked_df.where("place = 1").select("row.*"))


def _find_duplicate_digests(digests_df: DataFrame) -> DataFrame:
    """Return rows that share a ``digest`` with a smaller ``doc_id``, adding the smallest such ID as ``first``."""
    id_ranges_df = digests_df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    representatives_df = materialize(id_ranges_df.where("first < last").drop("last"))
    return materialize(
        skew_aware_join(digests_df, representatives_df, ["digest"]).where(
            "doc_id > first"
        )
    )


def _find_band_candidates(signatures_df: DataFrame) -> DataFrame:
    """Pair documents with the smallest ID (``first``) in each LSH bucket, in one shuffle that splits skewed buckets."""
    bands_df = signatures_df.select("doc_id", F.explode("bands").alias("band"))
    pairs_df = with_running_aggregate(
        bands_df, ["band"], ["doc_id"], Totals(first=(F.min, F.col("doc_id")))
    )
    return pairs_df.where("doc_id > first").select("doc_id", "first")


def _cluster_members(
    components_df: DataFrame, signatures_df: DataFrame, block_size: int
) -> DataFrame:
    """Return each candidate ``doc_id`` with its ``cluster`` and that cluster's number of ``blocks``."""
    clusters_df = (
        components_df.select(F.explode(F.array("node", "root")), "root")
        .toDF("doc_id", "cluster")
        .distinct()
    )
    shingle_counts_df = materialize(
        clusters_df.join(
            signatures_df.select("doc_id", "n_shingles"), "doc_id"
        ).distinct()
    )
    block_counts_df = materialize(
        shingle_counts_df.groupBy("cluster").agg(
            block_count("n_shingles", block_size).alias("blocks")
        )
    )
    return materialize(
        shingle_counts_df.join(block_counts_df, "cluster")
        .select("doc_id", "cluster", "blocks")
        .distinct()
    )
