"""Graph analytics jobs over the item neighbour index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.operators import graph
from shelfrank.plans.indexing import build_item_index


def item_graph_components(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find the connected components of the mutual top-10 neighbour graph."""
    index = build_item_index(spark, data_dir, work_dir)
    vertices = index.filter(col("neighbor_rank") == 1)
    return graph.connected_components(vertices, graph.find_mutual_links(index))


def item_graph_pagerank(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute PageRank over the index to find the hub items that dominate retrieval."""
    return graph.pagerank(build_item_index(spark, data_dir, work_dir))


def multi_hop_neighbors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Expand sparse neighbour lists by traversing the highest-weight edges for up to three hops."""
    return graph.find_multi_hop_neighbors(build_item_index(spark, data_dir, work_dir))
