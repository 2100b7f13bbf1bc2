"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and long chains collapse in a polylogarithmic number of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesight.functions.columns import explode_records, alias_columns
from gatesight.operators.lookup import lookup
from gatesight.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest node in its component.

    Root nodes have no row of their own. Each step is materialized, and `lookup` handles join skew
    from high-degree nodes, so no task ever holds a whole component.
    """
    endpoints = alias_columns(
        node=F.greatest(*edge_list.columns), root=F.least(*edge_list.columns)
    )
    edges = materialize(
        edge_list.select(*endpoints).filter("node != root").distinct(), "links"
    )
    while not _has_converged(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "links")), "links"
        )
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup(edges, min_neighbours, ["root"], "left", spread_by="node")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _find_min_neighbours(edges), ["node"], spread_by="root")
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(*alias_columns(node=new_node, root=F.col("lowest"))).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        explode_records(
            [
                {"end": F.col("node"), "upper": True},
                {"end": F.col("root"), "upper": False},
            ]
        )
    )
    is_unconverged = (F.bool_or("upper") & (F.count("*") > 1)).alias("tangled")
    return endpoints.groupBy("end").agg(is_unconverged).filter("tangled").count() == 0
