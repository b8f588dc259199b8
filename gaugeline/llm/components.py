"""Connected components of a graph with integer node IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.storage.locations import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each non-root ``node`` to ``root``, the smallest node in its component.

    Edges point from the larger node to the smaller. Each iteration links a node's other parents to its smallest
    parent, then points the node at that parent's own smallest parent, if any (pointer jumping). This halves
    path lengths, so few iterations are needed. Minima are partially aggregated before the shuffle, and both
    joins use materialised tables, which lets Spark split a skewed node's edges across tasks. Each iteration is
    written to the shared directory to truncate the lineage.
    """
    node_cols = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    ).where("node <> root")
    edges_df = materialize(edges_df.distinct())
    while True:
        min_parent_df = materialize(
            edges_df.groupBy("node").agg(F.min("root").alias("smallest"))
        )
        joined_df = edges_df.join(min_parent_df, "node").join(
            min_parent_df.toDF("root", "above"), "root", "left"
        )
        relinked_df = joined_df.selectExpr(
            "if(root = smallest, node, root) AS node",
            "if(root = smallest, coalesce(above, root), smallest) AS root",
            "root <> smallest OR above IS NOT NULL AS moved",
        )
        next_edges_df = materialize(
            relinked_df.groupBy("node", "root").agg(F.max("moved").alias("moved"))
        )
        edges_df = next_edges_df.drop("moved")
        if next_edges_df.where("moved").isEmpty():
            return edges_df
