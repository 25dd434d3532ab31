"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import lookup_join
from blotter.runtime.workspace import Store


def _min_smaller_neighbour(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_column, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = lookup_join(edges, _min_smaller_neighbour(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_smaller_neighbour(edges, "high"), "high")
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    unconverged = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        not endpoints.groupBy("node")
        .agg(unconverged.alias("unsettled"))
        .filter("unsettled")
        .count()
    )


def connected_components(edge_list: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node of its component.

    Root nodes get no row of their own. Adjacency lists are never collected, so node degree is
    unlimited, and the number of iterations is logarithmic in component size.
    """
    high = F.greatest(*edge_list.columns)
    low = F.least(*edge_list.columns)
    edges = store(
        edge_list.select(high.alias("high"), low.alias("low")).filter("high != low")
    )
    while True:
        edges = store(_small_star(store(_large_star(edges))))
        if _is_star_forest(edges):
            return edges.toDF("node", "root")
