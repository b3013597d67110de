"""Ranking features of items and of their shops, categories and brands.

Weight statistics come from a *histogram* of event counts per item and distinct weight. There are
only about a thousand distinct weights (three base weights times the hours in the log), so exact
medians and moments never require a large group, however skewed the item or category.

Most items have too few events per file to benefit from map-side aggregation. Their events are
repartitioned by item into partitions of bounded size and aggregated after the shuffle. Only hot
items are pre-aggregated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    explode,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from shelfrank.functions import clock
from shelfrank.functions.numbers import snap_to_zero
from shelfrank.functions.weights import DecayRamp
from shelfrank.operators.events import bucketize_age, day_ends, explode_entities
from shelfrank.operators.skew import (
    lookup_join,
    add_row_numbers,
    estimate_salt_counts,
    salted_join,
    repartition_for_fanout,
    union_all,
)
from shelfrank.sources.schemas import USER_ATTRIBUTES


def weight_histogram(
    history: DataFrame, items: DataFrame, ramp: DecayRamp
) -> DataFrame:
    """Count ``events`` per item and ``points`` value, and join the item's catalog attributes."""
    weighted = history.select("item_id", ramp.points().alias("points"))
    is_hot = _is_hot_item(history)
    regular_events = repartition_for_fanout(
        weighted.filter(~is_hot), "item_id", groups=history.count()
    )
    regular_counts, hot_counts = (
        events.groupBy("item_id", "points").agg(count("*").alias("events"))
        for events in (regular_events, weighted.filter(is_hot))
    )
    hot_histogram = lookup_join(hot_counts, items.filter(is_hot), "item_id")
    return regular_counts.join(items, "item_id", "left").unionByName(hot_histogram)


def _is_hot_item(history: DataFrame) -> Column:
    """Flag items with a significant share of the events. Affects performance, not results."""
    return estimate_salt_counts(history, "item_id") > 1


def compute_entity_totals(histogram: DataFrame, key: str, ramp: DecayRamp) -> DataFrame:
    """Compute the event count and weight sum per non-null value of ``key``."""
    return (
        histogram.filter(isnotnull(key))
        .groupBy(key)
        .agg(*_build_total_aggregates(key, ramp))
    )


def _build_total_aggregates(key: str, ramp: DecayRamp) -> list[Column]:
    entity = key.removesuffix("_id")
    return [
        F.sum("events").alias(f"{entity}_count"),
        ramp.weight(F.sum(col("events") * col("points"))).alias(f"{entity}_sum"),
    ]


def compute_entity_moments(
    histogram: DataFrame, key: str, ramp: DecayRamp
) -> DataFrame:
    """Compute totals, median, sample standard deviation and bias-corrected skewness of weights."""
    entity = key.removesuffix("_id")
    events, points = col("events"), col("points")
    window = Window.partitionBy(key)
    if key == "item_id":
        # Each item has only a few bins, already aggregated, so shuffle them directly by item.
        histogram = repartition_for_fanout(histogram, key, groups=histogram.count())
    bins = (
        histogram.filter(isnotnull(key))
        .groupBy(key, "points")
        .agg(F.sum("events").alias("events"))
        .withColumns(
            {
                "size": F.sum(events).over(window),
                "mean": F.sum(events * points).over(window)
                / F.sum(events).over(window),
                "so_far": F.sum(events).over(window.orderBy("points")),
            }
        )
    )
    lower_median = F.min(when(2 * col("so_far") >= col("size"), points))
    upper_median = F.min(when(2 * col("so_far") > col("size"), points))
    n = F.sum(events).cast("double")
    sum_squares, sum_cubes = (
        F.sum(events * (points - col("mean")) ** power) for power in (2, 3)
    )
    stddev = sqrt(try_divide(sum_squares, n - 1))
    skewness = coalesce(
        try_divide(n * sum_cubes, (n - 1) * (n - 2) * stddev**3), lit(0.0)
    )
    return bins.groupBy(key).agg(
        *_build_total_aggregates(key, ramp),
        ramp.weight((lower_median + upper_median) / 2).alias(f"{entity}_median"),
        snap_to_zero(ramp.weight(stddev)).alias(f"{entity}_std"),
        when(n >= 3, snap_to_zero(skewness)).alias(f"{entity}_skew"),
    )


def compute_category_cardinalities(items: DataFrame) -> DataFrame:
    """Count distinct items, brands and shops per category. A null brand or shop counts once."""

    def count_distinct_with_null(column: str) -> Column:
        return count_distinct(column) + F.max(isnull(column).cast("int"))

    return (
        items.filter(isnotnull("category"))
        .groupBy("category")
        .agg(
            count("*").alias("itemnum_undercat"),
            count_distinct_with_null("brand").alias("brandnum_undercat"),
            count_distinct_with_null("shop").alias("shopnum_undercat"),
        )
    )


def rank_items_in_category(items: DataFrame, item_counts: DataFrame) -> DataFrame:
    """Rank catalog items within their category by ``item_count``. Items with no events go last."""
    categorized = items.filter(isnotnull("category")).select("item_id", "category")
    with_counts = categorized.join(
        item_counts.select("item_id", "item_count"), "item_id", "left"
    )
    order_by = [desc_nulls_last("item_count"), "item_id"]
    ranked = add_row_numbers(with_counts, order_by, "place", by=["category"])
    category_sizes = categorized.groupBy("category").agg(count("*").alias("size"))
    rank = col("place") + 1
    return lookup_join(ranked, category_sizes, "category").select(
        "item_id",
        rank.alias("category_rank"),
        (rank / col("size")).alias("rank_percent"),
    )


def item_demographics(history: DataFrame, users: DataFrame) -> DataFrame:
    """Count events per item and non-null user sex, age bucket or purchasing power."""
    enriched = salted_join(history, "inner", user_id=bucketize_age(users))
    is_hot = _is_hot_item(history)
    regular_events = repartition_for_fanout(
        enriched.filter(~is_hot), "item_id", groups=history.count()
    )
    # Unlike an unpivot, inlining these structs preserves the partitioning by item.
    attribute_structs = [
        struct(lit(name).alias("attribute"), col(name).alias("attribute_value"))
        for name in USER_ATTRIBUTES
    ]
    return union_all(
        events.select("item_id", inline(array(*attribute_structs)))
        .filter(isnotnull("attribute_value"))
        .groupBy("item_id", "attribute", "attribute_value")
        .agg(count("*").alias("event_count"))
        for events in (regular_events, enriched.filter(is_hot))
    )


def compute_entity_recency(history: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the seconds from the last event to the end of ``history`` for each entity.

    Covers items, shops, categories and brands. ``last_time_hour`` is that interval in whole
    hours, modulo 24.
    """
    latest_per_item = history.groupBy("item_id").agg(F.max("ts").alias("ts"))
    latest_per_entity = (
        explode_entities(latest_per_item.join(items, "item_id", "left"))
        .groupBy("entity", "entity_id")
        .agg(F.max("ts").alias("last_ts"))
    )
    elapsed = latest_per_item.agg(F.max("ts")).scalar() - col("last_ts")
    return latest_per_entity.select(
        "entity", "entity_id", elapsed.alias("last_time")
    ).withColumn("last_time_hour", clock.hour_of_day("last_time"))


def item_snapshots(events: DataFrame, target_days: Sequence[int]) -> DataFrame:
    """Compute point-in-time item count, weight sum and recency as of the start of each target day.

    The log is aggregated to one row per item and day, and running totals over those rows serve all
    target days. Each day's weights use the decay ramp of its own history to avoid data leakage.
    """
    max_ts_by_day = day_ends(events)
    ramp = DecayRamp.over(max_ts_by_day)
    daily_totals = events.groupBy("item_id", "day").agg(
        count("*").alias("events"),
        F.sum(ramp.points()).alias("points"),
        F.max("ts").alias("last_ts"),
    )
    window = Window.partitionBy("item_id").orderBy("day")
    running_totals = daily_totals.select(
        "item_id",
        "day",
        "last_ts",
        F.sum("events").over(window).alias("item_count"),
        F.sum("points").over(window).alias("points"),
        lead("day", default=max(clock.SERVING_DAY, *target_days))
        .over(window)
        .alias("until"),
    )
    effective_days = explode(sequence(col("day") + 1, "until")).alias("target_day")
    snapshots = running_totals.select("*", effective_days).filter(
        col("target_day").isin(*target_days)
    )

    item_sum = lit(None).cast("double")
    history_end = lit(None).cast("long")
    for day, max_ts in sorted(max_ts_by_day.items()):
        is_before_target = col("target_day") > day
        weight = DecayRamp(ramp.first_day, day).weight(col("points"))
        item_sum = when(is_before_target, weight).otherwise(item_sum)
        history_end = when(is_before_target, max_ts).otherwise(history_end)
    return snapshots.select(
        "target_day",
        "item_id",
        "item_count",
        item_sum.alias("item_sum"),
        (history_end - col("last_ts")).alias("item_last_time"),
    )
