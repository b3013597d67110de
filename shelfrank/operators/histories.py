"""Per-user interaction histories.

Most jobs start from *interactions*: the log aggregated to one row per user and item. Repeat events
are combined map-side before the first shuffle, which removes most of the user and item skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    get,
    lit,
    sort_array,
    struct,
)

from shelfrank.functions import clock
from shelfrank.functions.weights import BEHAVIORS
from shelfrank.operators.skew import lookup_join


def interactions(
    events: DataFrame, points: Column | None = None, **extra_columns: Column
) -> DataFrame:
    """Per user and item, count events and take the max of ``points`` and each extra column."""
    columns = extra_columns if points is None else {"points": points, **extra_columns}
    max_aggregates = (F.max(column).alias(name) for name, column in columns.items())
    return events.groupBy("user_id", "item_id").agg(
        count("*").alias("events"), *max_aggregates
    )


def get_distinct_user_item_pairs(events: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, item_id)`` pairs."""
    return events.select("user_id", "item_id").distinct()


def user_activity(user_items: DataFrame) -> DataFrame:
    """Aggregate interactions to each user's event count (``activity``) and items (``width``)."""
    return user_items.groupBy("user_id").agg(
        F.sum("events").alias("activity"), count("*").alias("width")
    )


def item_popularity(user_items: DataFrame) -> DataFrame:
    """Aggregate interactions to each item's event count (``popularity``), including repeats."""
    return user_items.groupBy("item_id").agg(F.sum("events").alias("popularity"))


def latest_interactions(events: DataFrame) -> DataFrame:
    """Return the latest valid event per user and item. Ties go to the first behaviour by name."""
    # Pack timestamp and behaviour into one integer so the max is a hash aggregate with no sort.
    behaviors_desc = lit(sorted(BEHAVIORS, reverse=True))
    num_behaviors = len(BEHAVIORS)
    recency = (
        col("ts") * num_behaviors + array_position(behaviors_desc, col("behavior")) - 1
    )
    latest = events.groupBy("user_id", "item_id").agg(F.max(recency).alias("recency"))
    return latest.select(
        "user_id",
        "item_id",
        get(behaviors_desc, (col("recency") % num_behaviors).cast("int")).alias(
            "behavior"
        ),
        floor(col("recency") / num_behaviors).alias("ts"),
    )


def build_sequence_steps(events: DataFrame) -> DataFrame:
    """Return the ``last_hour`` per user and item. Sequences are sorted by it, then by item id."""
    return events.groupBy("user_id", "item_id").agg(
        F.max(clock.log_hour()).alias("last_hour")
    )


def collect_user_sequences(events: DataFrame) -> DataFrame:
    """Collect each user's distinct items into a chronologically sorted array.

    This is an export format. Row size grows with the user's distinct items, not repeat events.
    Index building and embeddings use the long format and do not depend on this output.
    """
    sorted_item_ids = sort_array(collect_list(struct("last_hour", "item_id")))[
        "item_id"
    ]
    return (
        build_sequence_steps(events)
        .groupBy("user_id")
        .agg(sorted_item_ids.alias("item_ids"), count("*").alias("item_count"))
    )


def collect_user_history_sets(events: DataFrame, items: DataFrame) -> DataFrame:
    """Collect each user's distinct items and categories into sorted arrays for export."""
    with_category = lookup_join(get_distinct_user_item_pairs(events), items, "item_id")
    return with_category.groupBy("user_id").agg(
        sort_array(collect_list("item_id")).alias("item_ids"),
        sort_array(collect_set("category")).alias("categories"),
    )
