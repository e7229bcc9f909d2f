"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and a path of n nodes converges in O(log n) steps.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, when

from clickloom import storage
from clickloom.llm.joins import GROUP_SIZE, salted_join


def connected_components(links: DataFrame) -> DataFrame:
    """Compute (node, component) from a two-column edge list.

    Each component is labelled with its smallest node id, and that node is omitted from the output.
    Self-loops and edges with a null endpoint are ignored.
    """
    links = _stage_edges(links)
    for step in cycle((_large_star, _small_star)):
        nodes = storage.stage(_aggregate_neighbours(links))
        non_root_df = nodes.filter(col("lowest") < col("node"))
        if non_root_df.filter(col("highest") != col("lowest")).isEmpty():
            return non_root_df.select("node", col("lowest").alias("component"))
        links = _stage_edges(step(links, nodes))


def _stage_edges(links: DataFrame) -> DataFrame:
    edges_df = links.toDF("a", "b").filter(col("a") != col("b"))
    oriented_df = edges_df.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    return storage.stage(oriented_df)


def _aggregate_neighbours(links: DataFrame) -> DataFrame:
    """Compute each node's minimum neighbour (including itself), maximum neighbour and degree."""
    endpoints_df = links.withColumn("node", explode(array("high", "low")))
    neighbour = when(col("node") == col("low"), col("high")).otherwise(col("low"))
    return endpoints_df.groupBy("node").agg(
        F.min("low").alias("lowest"),
        F.max(neighbour).alias("highest"),
        count("*").alias(GROUP_SIZE),
    )


def _large_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour, which may be itself."""
    low_nodes_df = nodes.withColumnRenamed("node", "low")
    return salted_join(links, low_nodes_df, ["low"], "high").select("high", "lowest")


def _small_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    high_nodes_df = nodes.withColumnRenamed("node", "high")
    source = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return salted_join(links, high_nodes_df, ["high"], "low").select(source, "lowest")
