"""Compute the connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from cellframe.operators.skew import MeasuredLookup
from cellframe.sources.storage import checkpoint, checkpoint_and_measure


def connected_components(edges: DataFrame) -> MeasuredLookup:
    """Map each node of the ``doc_id, other`` edge list to the smallest id in its component.

    The root node, whose id is the ``component_id``, has no output row. In each iteration, every
    node picks its smallest neighbour as its parent. Parent edges are redirected to the grandparent
    and all other edges to the parents of their endpoints, until every component is a star (Liu and
    Tarjan, "Simple concurrent labeling algorithms for connected components", 2019). The edge count
    never grows, path lengths halve in each iteration, and the root of a very large star is salted
    like any other skewed key.
    """
    endpoint_cols = ["high", "low"]
    ordered_endpoints = greatest(*endpoint_cols).alias("high"), least(
        *endpoint_cols
    ).alias("low")
    edges = checkpoint(edges.select("doc_id", "other").toDF(*endpoint_cols))
    while True:
        edges = edges.where("high != low").select(*ordered_endpoints)
        parents = MeasuredLookup.of(edges.groupBy("high").agg(F.min("low")))
        joined = parents.renamed("high", "high_parent").joined_to(
            edges, ["high"], endpoint_cols
        )
        joined = parents.renamed("low", "low_parent").joined_to(
            joined, ["low"], endpoint_cols, "left"
        )
        updated_edges = joined.selectExpr(
            "if(low = high_parent, high, high_parent) AS high",
            "coalesce(low_parent, low) AS low",
            "low != high_parent OR low_parent IS NOT NULL AS moved",
        )
        edges, (n_changed,) = checkpoint_and_measure(updated_edges, "count_if(moved)")
        if not n_changed:
            return parents.renamed("doc_id", "component_id")
