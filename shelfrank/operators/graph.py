"""Graph algorithms that treat the neighbour index as a directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    least,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from shelfrank.operators.index import SIMILARITY_DECIMALS, similarity_as_scaled_int
from shelfrank.operators.skew import (
    lookup_join,
    repartition_for_fanout,
    top_k_per_group,
    union_all,
)
from shelfrank.sources.scratch import materialize, releases_scratch

STRONG_LINK_MAX_RANK = 10
MAX_HOPS = 3
MAX_MULTI_HOP_NEIGHBORS = 50
DAMPING_FACTOR = 0.85
PAGERANK_TOLERANCE = 1e-3

_CONVERGENCE_CHECK_INTERVAL = 8


def find_mutual_links(
    index: DataFrame, max_rank: int = STRONG_LINK_MAX_RANK
) -> DataFrame:
    """Return links, in both directions, between items that are each other's top neighbours."""
    strong_links = index.filter(col("neighbor_rank") <= max_rank).select(
        "item_id", "neighbor_id"
    )
    return strong_links.join(
        strong_links.toDF("neighbor_id", "item_id"), strong_links.columns, "left_semi"
    )


@releases_scratch
def connected_components(items: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(item_id, component_id, component_size)`` for ``items``, given symmetric ``links``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each item merges into the node
    with the smallest hash in its neighbourhood. The graph shrinks by a constant factor per
    iteration, so a long chain takes O(log n) iterations where label propagation would take O(n).
    """
    links = materialize(links)
    mappings = [items.select("item_id", col("item_id").alias("leader"))]
    while not links.isEmpty():
        src_key, dst_key = (
            struct(
                xxhash64(endpoint, lit(len(mappings))).alias("hash"),
                col(endpoint).alias("id"),
            )
            for endpoint in ("item_id", "neighbor_id")
        )
        leader = F.min(least(src_key, dst_key))["id"].alias("leader")
        mappings.append(materialize(links.groupBy("item_id").agg(leader)))
        relabeled = _relabel_nodes(
            _relabel_nodes(links, "item_id", mappings[-1]), "neighbor_id", mappings[-1]
        )
        links = materialize(
            relabeled.filter(col("item_id") != col("neighbor_id")).distinct()
        )

    # Later mappings are smaller, so composing them in reverse order keeps the joins small.
    labels, *earlier_mappings = reversed(mappings)
    for mapping in earlier_mappings:
        labels = _relabel_nodes(mapping, "leader", labels)
    labels = materialize(labels)
    components = labels.groupBy("leader").agg(
        F.min("item_id").alias("component_id"), count("*").alias("component_size")
    )
    return lookup_join(labels, components, "leader").drop("leader")


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each id in ``column`` with its leader from ``mapping``, if it has one."""
    joined = lookup_join(df, mapping.toDF(column, "merged_into"), column)
    return joined.withColumn(column, coalesce("merged_into", column)).drop(
        "merged_into"
    )


@releases_scratch
def pagerank(index: DataFrame, relative_error: float = PAGERANK_TOLERANCE) -> DataFrame:
    """Return ``(item_id, pagerank)``, with transition probabilities proportional to similarity.

    Iterates ``visits = 1 + 0.85 * inflow``. Teleportation is uniform, including from dangling
    nodes, so it only scales the solution and the final normalization accounts for it. Once no
    value changes by more than ``e`` in an iteration, each has a relative error of at most ``e``.
    """
    out_weights = index.groupBy("item_id").agg(F.sum("similarity").alias("total"))
    transition_prob = DAMPING_FACTOR * col("similarity") / col("total")
    weighted_links = lookup_join(
        index.filter(col("similarity") > 0), out_weights, "item_id"
    )
    # Zero-weight self-loops retain items that have no incoming links.
    self_loops = out_weights.select(
        "item_id", col("item_id").alias("neighbor_id"), lit(0.0)
    )
    links = materialize(
        weighted_links.select(
            "item_id", "neighbor_id", transition_prob.alias("chance")
        ).union(self_loops)
    )

    def run_iteration(ranks: DataFrame) -> DataFrame:
        previous_visits = when(col("item_id") == col("neighbor_id"), col("visits"))
        return (
            ranks.join(links, "item_id")
            .groupBy(col("neighbor_id").alias("item_id"))
            .agg(
                (1 + F.sum(col("visits") * col("chance"))).alias("visits"),
                F.max(previous_visits).alias("before"),
            )
        )

    ranks = out_weights.select("item_id", lit(1 / (1 - DAMPING_FACTOR)).alias("visits"))
    while True:
        for _ in range(_CONVERGENCE_CHECK_INTERVAL):
            ranks = run_iteration(ranks)
        ranks = materialize(ranks)
        max_delta_expr = F.max(F.abs(col("visits") - col("before")))
        max_delta, total = ranks.agg(max_delta_expr, F.sum("visits")).first()
        if max_delta is None or max_delta < relative_error / 2:
            return ranks.select(
                "item_id", (col("visits") / lit(total)).alias("pagerank")
            )


def find_multi_hop_neighbors(
    index: DataFrame, k: int = MAX_MULTI_HOP_NEIGHBORS
) -> DataFrame:
    """Return each item's top ``k`` neighbours over paths of up to three strong links.

    A path's score is the product of its similarities. These are below 1, so a cycle only lowers
    the score and the best path never revisits an item. Only the best path of each length between
    two items needs to be extended.
    """
    scale = 10**SIMILARITY_DECIMALS
    is_strong = (col("neighbor_rank") <= STRONG_LINK_MAX_RANK) & (col("similarity") > 0)
    links = index.filter(is_strong).select(
        "item_id", "neighbor_id", similarity_as_scaled_int()
    )
    next_hops = links.toDF("neighbor_id", "next_id", "next_strength")
    paths_by_hop = [
        repartition_for_fanout(
            links.toDF("item_id", "neighbor_id", "strength"), "item_id"
        )
    ]
    while len(paths_by_hop) < MAX_HOPS:
        paths_by_hop.append(
            lookup_join(paths_by_hop[-1], next_hops, "neighbor_id")
            .filter(col("next_id") != col("item_id"))
            .groupBy("item_id", col("next_id").alias("neighbor_id"))
            .agg(F.max(col("strength") * col("next_strength")).alias("strength"))
        )
    all_paths = union_all(
        paths.withColumns(
            {
                "strength": col("strength") * scale ** (MAX_HOPS - hops),
                "hops": lit(hops),
            }
        )
        for hops, paths in enumerate(paths_by_hop, 1)
    )
    best_paths = all_paths.groupBy("item_id", "neighbor_id").agg(
        (F.max("strength") / scale**MAX_HOPS).alias("score"),
        max_by("hops", col("strength") * (MAX_HOPS + 1) - col("hops")).alias("hops"),
    )
    return top_k_per_group(
        best_paths, "item_id", [desc("score"), "neighbor_id"], k, "neighbor_rank"
    )
