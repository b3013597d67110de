"""Offline evaluation metrics for recommendation lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
)

from shelfrank.functions.clock import HOURS_PER_DAY
from shelfrank.operators.lists import collect_user_arrays
from shelfrank.operators.skew import list_join, lookup_join
from shelfrank.sources.schemas import USER_ITEM_KEY


def get_novel_ground_truth(ground_truth_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return the distinct ground-truth pairs not in ``seen_df``, with a per-user ``has_history`` flag.

    ``seen_df`` holds the distinct ``(user_id, item_id)`` pairs of the history.
    """
    novel_df = (
        ground_truth_df.select(*USER_ITEM_KEY)
        .distinct()
        .join(seen_df, USER_ITEM_KEY, "left_anti")
    )
    returning_users_df = (
        seen_df.select("user_id").distinct().withColumn("has_history", lit(True))
    )
    return lookup_join(novel_df, returning_users_df, "user_id").fillna(
        {"has_history": False}
    )


def count_hits_per_user(
    lists_df: DataFrame, wanted: DataFrame, cutoffs: Sequence[int] = ()
) -> DataFrame:
    """Count ``list_length``, relevant items (``wanted``) and ``hits`` for each user in either input.

    ``hits_at_<cutoff>`` counts only the top ``cutoff`` positions. Users without a list are kept
    with zero hits, since dropping them would overstate recall.
    """
    flagged_df = list_join(
        lists_df, wanted.select(*USER_ITEM_KEY, lit(True).alias("hit")), *USER_ITEM_KEY
    )
    hit_counts_df = flagged_df.groupBy("user_id").agg(
        count("*").alias("list_length"),
        count("hit").alias("hits"),
        *(
            count_if(col("hit") & (col("position") <= cutoff)).alias(
                f"hits_at_{cutoff}"
            )
            for cutoff in cutoffs
        ),
    )
    relevant_counts_df = wanted.groupBy("user_id").agg(count("*").alias("wanted"))
    return hit_counts_df.join(relevant_counts_df, "user_id", "full").fillna(0)


def compute_list_positions(
    entries_df: DataFrame, lists_df: DataFrame, score_columns: Sequence[str]
) -> DataFrame:
    """Replace each score of a small set of entries with its rank in the user's top-k list.

    Ties are broken by ascending item id. An entry's rank is the number of rows ranked at or above
    it, so one pass over the lists covers all ``score_columns`` without sorting by any of them.
    """

    def build_sort_key(table_alias: str, score_column: str) -> Column:
        tie_break = bitwise_not(f"{table_alias}.item_id").alias("tie_break")
        return struct(col(f"{table_alias}.{score_column}").alias("score"), tie_break)

    pairs_df = entries_df.alias("own").join(lists_df.alias("rival"), "user_id")
    return pairs_df.groupBy("user_id", "own.item_id").agg(
        *(
            count_if(
                build_sort_key("rival", name) >= build_sort_key("own", name)
            ).alias(name)
            for name in score_columns
        )
    )


def scored_users() -> Column:
    """Count the users with at least one relevant item in :func:`count_hits_per_user` output."""
    return count_if(col("wanted") > 0)


def mean_recall(hits_column: str = "hits") -> Column:
    """Average per-user recall over :func:`count_hits_per_user` output.

    Users without relevant items are excluded. The result is 0 if no users remain.
    """
    return coalesce(avg(try_divide(hits_column, "wanted")), lit(0.0))


def total(column: str) -> Column:
    """Sum ``column``, returning 0 instead of null for empty input."""
    return coalesce(F.sum(column), lit(0))


def compute_retrieval_metrics(
    candidates_df: DataFrame, wanted: DataFrame, cutoff: int
) -> DataFrame:
    """Return a single row with candidate counts, recall at ``cutoff`` and overall recall."""
    return count_hits_per_user(candidates_df, wanted, [cutoff]).agg(
        count_if(col("list_length") > 0).alias("candidate_users"),
        total("list_length").alias("candidate_rows"),
        scored_users().alias("scored_users"),
        mean_recall(f"hits_at_{cutoff}").alias(f"recall_at_{cutoff}"),
        mean_recall().alias("candidate_recall"),
    )


def compute_recall_curve(
    candidates_df: DataFrame, wanted: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Compute recall per cutoff from the positions of the distinct ``wanted`` items in the top-k lists."""
    points = [
        struct(
            lit(cutoff).alias("cutoff"),
            scored_users().alias("scored_users"),
            count_if(col(f"hits_at_{cutoff}") > 0).alias("hit_users"),
            total(f"hits_at_{cutoff}").alias("hits"),
            mean_recall(f"hits_at_{cutoff}").alias("recall"),
        )
        for cutoff in cutoffs
    ]
    lists_df = collect_user_arrays(candidates_df, "item_id", "position").toDF(
        "user_id", "items", "positions"
    )
    item_index = array_position("items", col("item_id")).cast("int")
    positions_df = wanted.join(lists_df, "user_id").select(
        *USER_ITEM_KEY, get("positions", item_index - 1).alias("position")
    )
    curve_df = count_hits_per_user(positions_df.dropna(), wanted, cutoffs).agg(
        array(*points).alias("points")
    )
    return curve_df.select(inline("points"))


def compute_hourly_recall(pairs_df: DataFrame) -> DataFrame:
    """Compute cumulative metrics for each hour of a day from novel pairs with ``hour`` and ``hit``."""
    user_window = Window.partitionBy("user_id").orderBy("hour")
    running_totals_df = (
        pairs_df.groupBy("user_id", "hour")
        .agg(count("*").alias("pairs"), count_if("hit").alias("hits"))
        .select(
            F.sum("pairs").over(user_window).alias("pairs"),
            F.sum("hits").over(user_window).alias("hits"),
            col("hour").alias("since"),
            lead("hour", default=HOURS_PER_DAY).over(user_window).alias("until"),
        )
        .withColumn("hour", explode(sequence("since", col("until") - 1)))
    )
    metrics_df = running_totals_df.groupBy("hour").agg(
        count("*").alias("scored_users"),
        F.sum("pairs").alias("novel_pairs"),
        F.sum("hits").alias("hits"),
        avg(col("hits") / col("pairs")).alias("recall"),
    )
    hours_df = pairs_df.sparkSession.range(HOURS_PER_DAY).select(
        col("id").cast("int").alias("hour")
    )
    return hours_df.join(metrics_df, "hour", "left").fillna(0)
