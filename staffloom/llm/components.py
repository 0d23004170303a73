"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffloom.operators.joins import lookup_join
from staffloom.sources.scratch import stored


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes are omitted.

    ``input_edges`` has two columns of node IDs. The edge count never grows, each step is materialized to shared
    storage, and high-degree nodes are handled with partial aggregation and salted joins.
    """
    src, dst = input_edges.columns
    high = F.col("high")
    low = F.col("low")
    min_neighbor = F.col("least")
    oriented = input_edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = stored(oriented.filter(high != low))
    while True:
        by_node = edges.union(edges.select(low, F.lit(None))).groupBy(
            high.alias("node")
        )
        non_roots = stored(
            by_node.agg(F.min(low).alias("least"), F.count("*").alias("degree")).filter(
                min_neighbor.isNotNull()
            )
        )
        unconverged = non_roots.filter(F.col("degree") > 1)
        if unconverged.isEmpty():
            return non_roots.select("node", min_neighbor.alias("root"))
        # Large-star: connect each node's larger neighbors to its minimum neighbor.
        large_star = lookup_join(
            edges, unconverged.select(F.col("node").alias("low"), min_neighbor), "low"
        )
        edges = stored(
            large_star.select(high, F.coalesce(min_neighbor, low).alias("low"))
        )
        # Small-star: connect each node and its smaller neighbors to its minimum neighbor.
        small_star = lookup_join(
            edges, edges.groupBy(high).agg(F.min(low).alias("least")), "high"
        )
        edges = stored(
            small_star.select(
                F.when(low == min_neighbor, high).otherwise(low).alias("high"),
                min_neighbor.alias("low"),
            ).distinct()
        )


def with_root(
    df: DataFrame, components: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    """Add ``root_col`` by looking up ``node_col`` in ``components``, defaulting to the node itself."""
    roots = components.select(
        F.col("node").alias(node_col), F.col("root").alias(root_col)
    )
    return lookup_join(df, roots, node_col).withColumn(
        root_col, F.coalesce(root_col, node_col)
    )
