"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.rows import MaterializeFn, lookup


def connected_components(
    node_pairs: DataFrame, materialize_temp: MaterializeFn
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``node_pairs`` is a two-column edge list. Each iteration makes a node's smallest neighbor its
    parent. The parent edge is redirected to the grandparent, and all other edges to the parents of
    their endpoints, halving path lengths (Liu and Tarjan, "Simple Concurrent Labeling Algorithms",
    2019).
    """
    while True:
        src, dst = node_pairs.columns
        edges = materialize_temp(
            node_pairs.filter(F.col(src) != F.col(dst))
            .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root"))
            .distinct()
        )
        n_edges = edges.count()
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        root_parents = parents.toDF("root", "above")
        joined = lookup(edges, parents, "node", spread="root", table_rows=n_edges)
        joined = lookup(joined, root_parents, "root", spread="node", table_rows=n_edges)
        is_parent_edge = F.col("root") == F.col("parent")
        if not joined.filter(~is_parent_edge | F.col("above").isNotNull()).count():
            return edges
        node_pairs = joined.select(
            F.when(is_parent_edge, F.col("node"))
            .otherwise(F.col("parent"))
            .alias("one"),
            F.coalesce("above", "root").alias("other"),
        )
