"""Distributed connected components using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import lookup
from shelfcast.runtime import materialize


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` of a ``left``/``right`` edge list to its smallest reachable node, ``root``.

    Root nodes are omitted. Each iteration makes a node's smallest neighbour its parent, redirects
    the edge between them to the grandparent, and moves all other edges to their endpoints' parents
    (Liu and Tarjan, 2019). The iteration count is logarithmic in the graph diameter. Each iteration
    is materialized, so losing an executor recomputes at most one.
    """
    edges = links.selectExpr(
        "greatest(left, right) AS high", "least(left, right) AS low"
    )
    edges = edges.filter("high != low")
    while True:
        parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
        grandparents = parents.selectExpr("high AS low", "parent AS above")
        updated_edges = lookup(
            lookup(edges, parents, "high"), grandparents, "low", "left"
        ).selectExpr(
            "if(low = parent, high, parent) AS one",
            "coalesce(above, low) AS other",
            "low != parent OR above IS NOT NULL AS moved",
        )
        endpoints = F.greatest("one", "other").alias("high"), F.least(
            "one", "other"
        ).alias("low")
        deduped_edges = (
            updated_edges.filter("one != other")
            .groupBy(*endpoints)
            .agg(F.max("moved").alias("moved"))
        )
        edges = materialize(deduped_edges, "links")
        if edges.filter("moved").count() == 0:
            return edges.selectExpr("high AS node", "low AS root")


def with_component_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the component root of ``node_col``, defaulting to the node itself."""
    joined_df = lookup(df, roots.toDF(node_col, "_root"), node_col, "left")
    return joined_df.withColumn(output_col, F.coalesce("_root", node_col)).drop("_root")
