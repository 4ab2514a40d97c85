"""Connected components by randomised contraction.

Each iteration replaces every node with the member of its neighbourhood that has the minimum hash. This
keeps components separate and shrinks each by a constant factor, so a chain of n nodes takes O(log n)
iterations and the number of edges never grows (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.scale.joins import salted_join
from duewatch.scale.skew import find_heavy_keys
from duewatch.sources.workspace import materialize, materialized


@materialized
def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of an undirected graph whose `edges` have columns `node` and `other`.

    Returns `node` and `component`, the id of a representative node in the same component. Nodes without
    an edge to another node are excluded. Every join is salted to handle skew from high-degree nodes.
    """
    mappings = []
    edges = materialize(_simplify_edges(edges))
    while not edges.isEmpty():
        mappings.append(materialize(_select_representatives(edges, seed=len(mappings))))
        heavy_keys_by_endpoint = {
            endpoint: find_heavy_keys(endpoint, edges) for endpoint in edges.columns
        }
        for endpoint, heavy in heavy_keys_by_endpoint.items():
            edges = _relabel_nodes(edges, endpoint, mappings[-1], heavy)
        edges = materialize(_simplify_edges(edges))

    labels_df = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping_df in reversed(mappings):
        labels_df = _relabel_nodes(
            mapping_df, "component", labels_df, find_heavy_keys("component", mapping_df)
        )
    return labels_df


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the minimum hash among itself and its neighbours."""
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), column).alias("hash"), F.col(column).alias("id")
        )
        for column in edges.columns
    ]
    candidates_df = edges.select(
        F.explode(F.array(*edges.columns)).alias("node"),
        F.least(*endpoints).alias("offer"),
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def _relabel_nodes(
    df: DataFrame, column: str, labels_df: DataFrame, heavy: Sequence
) -> DataFrame:
    """Replace the node ids in `column` with their labels, leaving unlabelled nodes unchanged."""
    joined_df = salted_join(df, labels_df.toDF(column, "_label"), column, "left", heavy)
    return joined_df.withColumn(column, F.coalesce("_label", column)).select(
        *df.columns
    )
