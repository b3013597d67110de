"""Tests for graph jobs, including topologies that the marketplace dataset does not cover."""

import random

import numpy as np
import pandas as pd

from shelfrank.operators import graph
from shelfrank.plans import indexing_sql
from shelfrank.plans.graph import item_graph_pagerank
from tests.support import rows, query_as_pandas

INDEX_SCHEMA = "item_id long, neighbor_id long, similarity double, neighbor_rank int"


def assert_stationary_distribution(actual: pd.DataFrame, index: pd.DataFrame) -> None:
    """Assert that PageRank matches the random walk's stationary distribution, solved directly."""
    items = pd.Index(sorted(set(index.item_id)))
    transitions = np.zeros((len(items), len(items)))
    transitions[
        items.get_indexer(index.item_id), items.get_indexer(index.neighbor_id)
    ] = index.similarity
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(items), 0.15 / len(items))
    expected = np.linalg.solve(np.eye(len(items)) - 0.85 * transitions.T, teleport)
    actual_sorted = actual.sort_values("item_id")
    assert actual_sorted.item_id.tolist() == items.tolist()
    np.testing.assert_allclose(actual_sorted.pagerank, expected, rtol=1e-3)


def test_pagerank_matches_stationary_distribution(spark, market, market_work):
    actual = item_graph_pagerank(spark, market, market_work).toPandas()
    assert_stationary_distribution(
        actual, query_as_pandas(market, indexing_sql.ITEM_INDEX)
    )


def test_pagerank_handles_star_graph_with_dangling_and_source_nodes(spark):
    star_edges = [(0, leaf, 0.1 * leaf, leaf) for leaf in (1, 2, 3)] + [
        (1, 0, 0.5, 1),
        (2, 0, 0.2, 1),
    ]
    index = spark.createDataFrame(
        star_edges + [(3, 0, 0.0, 1), (4, 0, 0.3, 1)], INDEX_SCHEMA
    )
    assert_stationary_distribution(graph.pagerank(index).toPandas(), index.toPandas())


def test_pagerank_of_empty_index_is_empty(spark):
    assert graph.pagerank(spark.createDataFrame([], INDEX_SCHEMA)).isEmpty()


def test_connected_components_merges_long_chain_and_ignores_one_way_edges(spark):
    chain = random.Random(1).sample(range(2000), 2000)
    edges = [(src, dst, 0.5, 1) for src, dst in zip(chain, chain[1:])]
    edges += [(dst, src, 0.5, 10) for src, dst, _, _ in edges]
    index = spark.createDataFrame(
        edges + [(-1, 0, 0.5, 1), (0, -1, 0.5, 11)], INDEX_SCHEMA
    )
    items = index.select("item_id").distinct()
    components = graph.connected_components(items, graph.find_mutual_links(index))
    assert rows(components) == [(-1, -1, 1)] + [
        (item_id, 0, 2000) for item_id in range(2000)
    ]


def test_multi_hop_neighbors_break_ties_by_fewest_hops(spark):
    edges = [
        (1, 2, 0.5, 1),
        (2, 3, 0.5, 1),
        (1, 3, 0.25, 2),
        (3, 4, 0.8, 1),
        (1, 4, 0.1, 3),
    ]
    index = spark.createDataFrame(
        edges + [(2, 1, 0.4, 2), (1, 5, 0.0, 4), (1, 6, 0.1, 11)], INDEX_SCHEMA
    )
    assert rows(graph.find_multi_hop_neighbors(index).where("item_id = 1")) == [
        (1, 2, 0.5, 1, 1),
        (1, 3, 0.25, 1, 2),
        (1, 4, 0.2, 2, 3),
    ]
