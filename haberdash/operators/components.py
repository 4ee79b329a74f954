"""Connected components for graphs of any diameter.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014): the number of iterations is polylogarithmic and the edge list never
grows. Each step is an aggregation and a join, so no task has to hold all neighbours of a
high-degree node. Between iterations, each task also merges components within its own partition,
which eliminates most iterations in practice.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from haberdash.operators.joins import lookup_join
from haberdash.sources.storage import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node of a two-column bigint edge list with its component's minimum node ID.

    Returns (node, root). The root nodes themselves are omitted.
    """
    src, dst = (col(name) for name in edges_df.columns)
    directed_df = edges_df.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    while True:
        directed_df = materialize(_merge_local_components(directed_df.distinct()))
        if _is_star_forest(directed_df):
            return directed_df
        directed_df = _small_star(materialize(_large_star(directed_df)))


def _min_root_per_node(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Repoint each edge from its root to that root's own minimum root, if it has one."""
    parents_df = _min_root_per_node(edges_df).withColumnRenamed("node", "root")
    return lookup_join(edges_df, parents_df, "root").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all of its roots to the minimum of those roots."""
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    with_min_root_df = lookup_join(edges_df, _min_root_per_node(edges_df), "node")
    return with_min_root_df.select(new_node.alias("node"), col("lowest").alias("root"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node with a root has exactly one and is not itself a root."""
    endpoints_df = edges_df.select(
        posexplode(array("node", "root")).alias("side", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return degrees_df.filter((col("side") == 0) & (col("links") > 1)).isEmpty()


def _merge_local_components(edges_df: DataFrame) -> DataFrame:
    """Run union-find on each Arrow batch, replacing its edges with one star per component."""

    def merge_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes, endpoint_indices = np.unique(
                batch.to_numpy().ravel(), return_inverse=True
            )
            roots = np.arange(len(nodes))
            edges = endpoint_indices.reshape(-1, 2)
            while (edges[:, 0] != edges[:, 1]).any():
                np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
                while (roots[roots] != roots).any():
                    roots = roots[roots]
                edges = roots[edges]
            stars_pdf = pd.DataFrame({"node": nodes, "root": nodes[roots]})
            yield stars_pdf[stars_pdf["node"] != stars_pdf["root"]]

    return edges_df.mapInPandas(merge_batches, "node bigint, root bigint")
