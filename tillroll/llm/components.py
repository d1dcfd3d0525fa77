"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_skewed_lookup
from tillroll.workspace import pin


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each node's ``id`` and ``component``, the smallest ID in its connected component.

    The smallest node of each component is omitted from the result.

    Each edge has a ``high`` ID and a smaller ``low`` ID. The number of iterations is logarithmic
    in component size. Neighbours are aggregated rather than collected into lists, and the joins
    tolerate skew such as a single node incident to a third of all edges.
    """
    edges_df = pin(edges_df.distinct())
    while True:
        # Large-star: replace each edge's low endpoint with its minimum neighbour, if smaller.
        large_star_df = join_skewed_lookup(
            edges_df, _find_min_neighbours(edges_df, "low"), "low", "high"
        )
        edges_df = pin(
            large_star_df.groupBy("high", F.coalesce("least", "low").alias("low")).agg(
                F.bool_or(F.isnotnull("least")).alias("moved")
            )
        )
        nodes_df = edges_df.groupBy("high").agg(
            (F.bool_or("moved") | (F.count("*") > 1)).alias("open")
        )
        if nodes_df.filter("open").count() == 0:
            return edges_df.select(
                F.col("high").alias("id"), F.col("low").alias("component")
            )

        # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
        small_star_df = join_skewed_lookup(
            edges_df, _find_min_neighbours(edges_df, "high"), "high", "low"
        )
        endpoint = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
            F.col("low")
        )
        edges_df = small_star_df.select(
            endpoint.alias("high"), F.col("least").alias("low")
        )


def _find_min_neighbours(edges_df: DataFrame, node_col: str) -> DataFrame:
    return edges_df.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("least")
    )
