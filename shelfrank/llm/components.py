"""Connected components for similarity graphs, which consist of many small, dense clusters."""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
)

from shelfrank.llm.arrays import hash_multipliers
from shelfrank.llm.groups import SaltedGroups
from shelfrank.llm.tasks import Batches, partition_by_row_count, map_batches
from shelfrank.sources.scratch import materialize, releases_scratch

EDGES_PER_CHUNK = 1 << 19


@releases_scratch
def connected_components(
    links: DataFrame, chunk_links: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``(node, component)`` for each node in the edge list ``links``.

    ``links`` must have two non-null integer columns. Each component is labelled with the id of an
    arbitrary member.

    Each iteration contracts chunks of about ``chunk_links`` edges into stars. A node assigned to
    several centres produces edges between those centres for the next iteration. Only these
    assignments need to be grouped in a single task, and a node has at most one per chunk
    regardless of its degree. Centres are re-randomized in each iteration, so even a path graph
    shrinks geometrically.
    """
    links, iterations = materialize(links), []
    while (num_edges := links.count()) or not iterations:
        partitioned_df = partition_by_row_count(
            links.repartitionByRange(*links.columns), num_edges, chunk_links
        )
        contract_fn = partial(
            _contract_partition, chunk_links=chunk_links, seed=len(iterations)
        )
        stars_df = map_batches(
            partitioned_df.sortWithinPartitions(*links.columns),
            contract_fn,
            "centre long, node long",
        )
        nodes_df = stars_df.groupBy("node").agg(collect_set("centre").alias("centres"))
        nodes_df = nodes_df.withColumn("component", array_min("centres"))
        nodes_df = materialize(partition_by_row_count(nodes_df, num_edges))
        iterations.append((nodes_df.drop("centres"), num_edges))
        links = nodes_df.select(
            "component", explode(array_remove("centres", col("component")))
        )

    (labels_df, _), *earlier_iterations = reversed(iterations)
    for iteration_df, num_edges in earlier_iterations:
        groups = SaltedGroups(iteration_df, "component", spread_by="node")
        remap_df = groups.summary().join(
            labels_df.toDF("component", "merged_into"), "component"
        )
        component_col = coalesce("merged_into", "component").alias("component")
        labels_df = partition_by_row_count(
            groups.attach(remap_df, "left").select("node", component_col), num_edges
        )
    return labels_df


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Contract the edges to one ``(centre, node)`` row per node, preserving connectivity."""
    multiplier = hash_multipliers(1, f"centres {seed}")
    endpoints = np.concatenate([src, dst])
    _, first_idx, ranks = np.unique(
        (endpoints.view(np.uint64) * multiplier).byteswap() * multiplier,
        return_index=True,
        return_inverse=True,
    )
    nodes = endpoints[first_idx]
    parent = np.arange(len(first_idx))
    edges = ranks.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
    return nodes[parent], nodes


def _contract_partition(
    batches: Batches, chunk_links: int, seed: int
) -> Iterator[tuple]:
    edge_buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        edge_buffer = np.hstack(
            [edge_buffer, [column.to_numpy() for column in batch.columns]]
        )
        while edge_buffer.shape[1] >= chunk_links:
            yield contract_to_stars(*edge_buffer[:, :chunk_links], seed)
            edge_buffer = edge_buffer[:, chunk_links:]
    yield contract_to_stars(*edge_buffer, seed)
