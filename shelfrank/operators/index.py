"""The neighbour index: for each item, the items it co-occurs with most in user histories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from shelfrank.functions.numbers import to_fixed_point, divide_half_up
from shelfrank.operators.skew import lookup_join, top_k_per_group

MAX_NEIGHBORS = 500
CO_WEIGHT_DECIMALS = 3
SIMILARITY_DECIMALS = 4


def round_co_weights(pairs: DataFrame) -> DataFrame:
    """Round ``co_weight`` to its published precision."""
    scaled_weight = to_fixed_point(col("co_weight"), CO_WEIGHT_DECIMALS)
    return pairs.withColumn("co_weight", scaled_weight / 10**CO_WEIGHT_DECIMALS)


def similarity_as_scaled_int() -> Column:
    """Return the stored ``similarity`` as a fixed-point integer, for exact multiplication."""
    return to_fixed_point(col("similarity"), SIMILARITY_DECIMALS)


def get_top_neighbors(links: DataFrame, k: int = MAX_NEIGHBORS) -> DataFrame:
    """Return each item's top ``k`` directed links by rounded weight, breaking ties by id."""
    order_by = [
        to_fixed_point(col("co_weight"), CO_WEIGHT_DECIMALS).desc(),
        "neighbor_id",
    ]
    return top_k_per_group(links, "item_id", order_by, k, "neighbor_rank")


def add_item_similarity(links: DataFrame, popularity: DataFrame) -> DataFrame:
    """Add ``similarity``: the rounded weight divided by the popularity of ``item_id``.

    It can be interpreted as the confidence of the association rule ``item_id -> neighbor_id``,
    and is asymmetric.
    """
    scaled_weight = to_fixed_point(col("co_weight"), CO_WEIGHT_DECIMALS)
    scaled_similarity = divide_half_up(
        scaled_weight * 10 ** (SIMILARITY_DECIMALS - CO_WEIGHT_DECIMALS),
        col("popularity"),
    )
    with_popularity = lookup_join(links, popularity, "item_id")
    return with_popularity.withColumn(
        "similarity", scaled_similarity / 10**SIMILARITY_DECIMALS
    )


def build_neighbor_index(
    links: DataFrame, popularity: DataFrame, k: int = MAX_NEIGHBORS
) -> DataFrame:
    """Build ``(item_id, neighbor_id, similarity, neighbor_rank)`` from directed, weighted links."""
    ranked = add_item_similarity(get_top_neighbors(links, k), popularity)
    return ranked.select("item_id", "neighbor_id", "similarity", "neighbor_rank")


def diff_indexes(old_index: DataFrame, new_index: DataFrame) -> DataFrame:
    """Compare two indexes, marking each link as added, removed, changed or unchanged."""
    join_keys = ["item_id", "neighbor_id"]
    joined = old_index.toDF(*join_keys, "old_similarity", "old_rank").join(
        new_index.toDF(*join_keys, "new_similarity", "new_rank"), join_keys, "full"
    )
    outcome = (
        when(isnull("old_rank"), "added")
        .when(isnull("new_rank"), "removed")
        .when(
            expr("old_similarity = new_similarity AND old_rank = new_rank"), "unchanged"
        )
        .otherwise("changed")
    )
    return joined.select(
        *join_keys,
        "old_similarity",
        "new_similarity",
        "old_rank",
        "new_rank",
        outcome.alias("outcome")
    )
