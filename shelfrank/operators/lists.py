"""Final recommendation lists with schema ``(user_id, position, item_id, source)``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    count,
    desc,
    lit,
    posexplode,
    row_number,
    when,
)

from shelfrank.operators.skew import top_k_per_group

LIST_LENGTH = 50
NUM_POPULAR_ITEMS = 100


def get_top_recommendations(
    scored_df: DataFrame, score: Column | str, n: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top ``n`` rows by ``score``, breaking ties by ascending item id."""
    return top_k_per_group(scored_df, "user_id", [desc(score), "item_id"], n)


def collect_user_arrays(lists_df: DataFrame, *columns: str) -> DataFrame:
    """Collect each of the non-null ``columns`` into an array per user, aligned by index.

    Materialized lists shuffle in this format at about half the size of rows or structs.
    """
    return lists_df.groupBy("user_id").agg(
        *(collect_list(name).alias(name) for name in columns)
    )


def get_popular_items(events_df: DataFrame, n: int = NUM_POPULAR_ITEMS) -> DataFrame:
    """Return the ``n`` items with the most events as ``(position, item_id, event_count)``."""
    sort_order = [desc("event_count"), "item_id"]
    counts_df = events_df.groupBy("item_id").agg(count("*").alias("event_count"))
    # The unpartitioned window only sees the n rows left by the distributed top-n.
    position = row_number().over(Window.orderBy(*sort_order)).alias("position")
    return (
        counts_df.orderBy(*sort_order)
        .limit(n)
        .select(position, "item_id", "event_count")
    )


def get_popular_item_ids(events_df: DataFrame, n: int = NUM_POPULAR_ITEMS) -> list[int]:
    """Return the item ids from :func:`get_popular_items`, most popular first."""
    return [row.item_id for row in sorted(get_popular_items(events_df, n).collect())]


def build_backfill_rows(
    users_df: DataFrame, fallback_items: Column, n: int
) -> DataFrame:
    """Build rows that pad each user's list from ``length`` to ``n`` using the ``fallback_items`` array."""
    backfill_items = F.slice(fallback_items, 1, (n - col("length")).cast("int"))
    short_lists_df = users_df.filter(col("length") < n)
    backfill_df = short_lists_df.select(
        "*", posexplode(backfill_items).alias("offset", "item_id")
    )
    return backfill_df.withColumn(
        "position", (col("length") + col("offset") + 1).cast("int")
    )


def backfill_with_popular_items(
    lists_df: DataFrame,
    history_df: DataFrame,
    n: int = LIST_LENGTH,
    n_popular: int = NUM_POPULAR_ITEMS,
) -> DataFrame:
    """Return a list for every user in ``history_df``, backfilled with its most popular items.

    A short list is padded with popular items that are in neither the list nor the user's history
    (source ``fill``), and stays short if they run out. A user without a list gets the popular
    items unfiltered (source ``cold``). The ``n_popular`` ids are inlined as a literal to avoid a join.
    """
    popular_ids = get_popular_item_ids(history_df, n_popular)
    popular_array = lit(popular_ids).cast("array<long>")
    user_items_df = history_df.select(
        "user_id", "item_id", lit(0).alias("position")
    ).unionByName(lists_df.select("user_id", "item_id", "position"))
    popular_item = when(col("item_id").isin(popular_ids), col("item_id")).alias(
        "hot_item"
    )
    users_df = (
        user_items_df.groupBy("user_id", popular_item)
        .agg(F.max("position").alias("position"))
        .groupBy("user_id")
        .agg(F.max("position").alias("length"), collect_list("hot_item").alias("taken"))
    )
    is_cold_start = col("length") == 0
    backfill_df = build_backfill_rows(
        users_df,
        when(is_cold_start, popular_array).otherwise(
            array_except(popular_array, "taken")
        ),
        n,
    )
    source = when(is_cold_start, "cold").otherwise("fill").alias("source")
    return lists_df.unionByName(
        backfill_df.select("user_id", "position", "item_id", source),
        allowMissingColumns=True,
    )
