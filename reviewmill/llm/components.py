"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmill.llm.frames import checkpoint
from reviewmill.operators.joins import prepare_lookup


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum id in its component. Roots get no row.

    Neighbours are aggregated with min and never collected, so high-degree nodes are safe. The number of iterations
    for a path graph is logarithmic in its length, and each iteration is checkpointed.
    """
    id_cols = pairs.columns
    edges = pairs.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    ).filter("node != root")
    edges = checkpoint(edges.distinct())
    # Neither step adds edges, so the initial count is an upper bound.
    max_edges = edges.count()

    def get_min_neighbours(df: DataFrame, join_key: str) -> DataFrame:
        return prepare_lookup(
            df.groupBy(F.col("node").alias("key"))
            .agg(F.min("root"))
            .toDF(join_key, "smallest"),
            max_edges,
        )

    while max_edges and not _is_star_forest(edges):
        large_star = edges.join(get_min_neighbours(edges, "root"), "root", "left")
        large_star = large_star.select(
            "node", F.coalesce("smallest", "root").alias("root")
        )
        source_node = F.when(
            F.col("root") == F.col("smallest"), F.col("node")
        ).otherwise(F.col("root"))
        small_star = large_star.join(
            get_min_neighbours(large_star, "node"), "node"
        ).select(source_node, "smallest")
        edges = checkpoint(small_star.toDF("node", "root").distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller id has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").count() == 0
