"""Connected components, computed by label propagation within a task and by star contraction across a cluster.

The distributed algorithm follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when

from airward.llm.frames import with_group_aggregates
from airward.session import Materializer


def find_local_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to n_nodes - 1 with the smallest node in their component, given undirected edges (src, dst)."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def find_connected_components(
    edges_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Map each non-root node to `root`, the smallest node in its component.

    Input edges are (node, root) pairs with root < node. Each iteration links nodes to the smallest of
    their neighbours' neighbours, and the iteration count is logarithmic in the longest path length.
    Only minima are aggregated per node, so the cost of a high-degree node is linear in its edge count.
    """
    node = col("node")
    root = col("root")
    min_neighbor = col("least")
    while True:
        symmetric_edges_df = edges_df.union(edges_df.select(root, node))
        bounds_df = symmetric_edges_df.groupBy("node").agg(
            F.min("root").alias("least"), F.max("root").alias("greatest")
        )
        convergence = Observation()
        bounds_df = bounds_df.observe(
            convergence,
            count_if((min_neighbor < node) & (min_neighbor != col("greatest"))).alias(
                "unsettled"
            ),
        )
        parents_df = materialize(
            bounds_df.where(min_neighbor < node).select("node", "least")
        )
        if not convergence.get.get("unsettled"):
            return parents_df.withColumnRenamed("least", "root")
        grandparents_df = edges_df.join(
            parents_df.withColumnRenamed("node", "root"), "root", "left"
        )
        large_star_df = materialize(
            grandparents_df.select(
                "node", coalesce(min_neighbor, root).alias("root")
            ).distinct()
        )
        with_min_root_df = with_group_aggregates(
            large_star_df, "node", [F.min("root").alias("least")], materialize
        )
        edges_df = materialize(
            with_min_root_df.select(
                when(root == min_neighbor, node).otherwise(root).alias("node"),
                min_neighbor.alias("root"),
            )
        )
