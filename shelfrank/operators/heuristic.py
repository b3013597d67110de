"""Heuristic recommender: a user's top items, backfilled with popular items for their sex."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    flatten,
    lit,
    sort_array,
    struct,
    when,
)

from shelfrank.functions.weights import FULL_RAMP, INTEREST_WEIGHTS
from shelfrank.operators.lists import LIST_LENGTH, build_backfill_rows
from shelfrank.operators.skew import lookup_join, top_k_per_group

MAX_USER_TOP_ITEMS = 28
MAX_SEGMENT_TOP_ITEMS = 500

MALE, FEMALE = 0, 1


def compute_user_item_interest(events: DataFrame) -> DataFrame:
    """Sum event ``points`` per user and item, with purchases weighted highest."""
    points = F.sum(FULL_RAMP.points(INTEREST_WEIGHTS)).alias("points")
    return events.groupBy("user_id", "item_id").agg(points)


def get_user_top_items(interest: DataFrame, n: int = MAX_USER_TOP_ITEMS) -> DataFrame:
    """Return each user's top ``n`` items as ``(user_id, position, item_id, interest)``."""
    top_items = top_k_per_group(interest, "user_id", [desc("points"), "item_id"], n)
    weight = FULL_RAMP.weight(col("points"))
    return top_items.select("user_id", "position", "item_id", weight.alias("interest"))


def compute_segment_popularity(
    interest: DataFrame, users: DataFrame, items: DataFrame
) -> DataFrame:
    """Sum ``points`` per catalog item and sex, defaulting to 0. Ignores users of unknown sex."""
    user_segments = users.filter(col("sex").isin(MALE, FEMALE)).select("user_id", "sex")
    segment_points = (
        lookup_join(interest, user_segments, "user_id", how="inner")
        .groupBy("item_id", "sex")
        .agg(F.sum("points").alias("points"))
    )
    item_segments = items.select("item_id", explode(lit([MALE, FEMALE])).alias("sex"))
    return item_segments.join(segment_points, ["item_id", "sex"], "left").fillna(
        {"points": 0}
    )


def get_segment_top_items(
    popularity: DataFrame, n: int = MAX_SEGMENT_TOP_ITEMS
) -> DataFrame:
    """Return the ``n`` most popular items per sex as ``(sex, position, item_id, score)``."""
    top_items = top_k_per_group(popularity, "sex", [desc("points"), "item_id"], n)
    weight = FULL_RAMP.weight(col("points"))
    return top_items.select("sex", "position", "item_id", weight.alias("score"))


def backfill_with_segment_items(
    user_top: DataFrame,
    segment_top: DataFrame,
    interest: DataFrame,
    users: DataFrame,
    items: DataFrame,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Build a list for each of ``users`` from ``user_top``, backfilled from ``segment_top``.

    For novelty, the backfill excludes items already listed and categories the user has interacted
    with. Users not known to be male get the female segment's list. Category exclusions are only
    collected for items in ``segment_top``, so per-user group size is bounded by its two short
    lists plus the user's top items.
    """
    segment_items = segment_top.join(items.select("item_id", "category"), "item_id")
    items_by_category = segment_items.groupBy("category").agg(
        collect_set("item_id").alias("skipped")
    )
    category_exclusions = (
        lookup_join(interest, items, "item_id", how="inner")
        .join(broadcast(items_by_category), "category", "left_semi")
        .select("user_id", "category")
        .distinct()
        .join(broadcast(items_by_category), "category")
        .select("user_id", lit(0).alias("position"), "skipped")
    )
    exclusions = (
        user_top.select("user_id", "position", array("item_id").alias("skipped"))
        .unionByName(category_exclusions)
        .groupBy("user_id")
        .agg(
            F.max("position").alias("length"),
            flatten(collect_list("skipped")).alias("skip"),
        )
    )
    sorted_item_ids = sort_array(collect_list(struct("position", "item_id")))["item_id"]
    segment_lists = segment_top.groupBy("sex").agg(sorted_item_ids.alias("offers"))
    target_users = (
        users.select(
            "user_id", when(col("sex") == MALE, MALE).otherwise(FEMALE).alias("sex")
        )
        .join(exclusions, "user_id", "left")
        .fillna({"length": 0})
        .join(broadcast(segment_lists), "sex")
    )
    backfill = build_backfill_rows(
        target_users, array_except("offers", coalesce("skip", array())), n
    )
    columns = ["user_id", "position", "item_id"]
    return user_top.select(*columns, lit("own").alias("source")).unionByName(
        backfill.select(*columns, lit("segment").alias("source"))
    )
