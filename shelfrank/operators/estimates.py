"""Approximate aggregations that trade a known error bound for lower cost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from shelfrank.functions.weights import DecayRamp
from shelfrank.operators.cooccurrence import (
    approximate_supported_pairs,
    supported_pairs,
)
from shelfrank.operators.events import filter_by_items, explode_entities
from shelfrank.operators.skew import lookup_join, salted_join
from shelfrank.sources.scratch import materialize

# A reach sketch keeps 2**13 hashes: exact below that, about 1.1% standard error above.
REACH_PRECISION = 13
# The approximate median has a relative rank error of at most 1 / 1000.
MEDIAN_ACCURACY = 1000
MIN_FREQUENT_ITEM_SHARE = 0.001
MIN_AUDIENCE = 10
MIN_JACCARD = 0.25
# Pairs with at least STRONG_WEIGHT are estimated to within a relative error of STRONG_PAIR_ERROR.
STRONG_WEIGHT, STRONG_PAIR_ERROR = 5.0, 0.25
VERY_ACTIVE_WIDTH = 128

_SKETCH_MERGE_PARTITIONS = 256


def build_daily_reach_sketches(events: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``event_count`` and a mergeable theta ``sketch`` of users per entity and day."""
    item_sketches = events.groupBy("item_id", "day").agg(
        count("*").alias("event_count"),
        theta_sketch_agg("user_id", REACH_PRECISION).alias("sketch"),
    )
    return (
        explode_entities(item_sketches.join(items, "item_id", "left"))
        .groupBy("entity", "entity_id", "day")
        .agg(
            F.sum("event_count").alias("event_count"),
            theta_union_agg("sketch", REACH_PRECISION).alias("sketch"),
        )
    )


def estimate_entity_reach(sketches: DataFrame, **periods: tuple[int, int]) -> DataFrame:
    """Per entity, sum events and estimate distinct users in each ``name=(first_day, last_day)``."""
    estimates = [
        theta_sketch_estimate(
            theta_union_agg(
                when(col("day").between(*days), col("sketch")), REACH_PRECISION
            )
        ).alias(name)
        for name, days in periods.items()
    ]
    return sketches.groupBy("entity", "entity_id").agg(
        F.sum("event_count").alias("event_count"), *estimates
    )


def estimate_median_weights(
    events: DataFrame, items: DataFrame, ramp: DecayRamp
) -> DataFrame:
    """Estimate the median weight per item and category using mergeable quantile summaries."""
    enriched = salted_join(events.withColumn("points", ramp.points()), item_id=items)
    median = ramp.weight(percentile_approx("points", 0.5, MEDIAN_ACCURACY))
    return (
        explode_entities(enriched, ["item", "category"])
        .groupBy("entity", "entity_id")
        .agg(count("*").alias("event_count"), median.alias("weight_median"))
    )


def find_frequent_items(
    events: DataFrame, min_share: float = MIN_FREQUENT_ITEM_SHARE
) -> DataFrame:
    """Find all items with at least ``min_share`` of the events in a single pass.

    The frequent-items sketch is sized for an error below a quarter of ``min_share`` and the
    reporting threshold is three quarters of it, so no item below half of it is returned.
    Sketches are merged in two stages so that no task reads one from every input partition.
    """
    max_tracked = round(16 / min_share)
    merge_bucket = pmod(spark_partition_id(), lit(_SKETCH_MERGE_PARTITIONS))
    partial_sketches = (
        events.withColumn("merger", merge_bucket)
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(item_id, {max_tracked})").alias("sketch"),
            count("*").alias("events"),
        )
    )
    # Group by an always-true key: without a key, Spark fails to combine an empty partition.
    merged = partial_sketches.groupBy(col("merger") >= 0).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("events").alias("total_events"),
    )
    top_items = inline(expr(f"approx_top_k_estimate(sketch, {round(2 / min_share)})"))
    estimates = merged.select(
        top_items.alias("item_id", "estimated_count"), "total_events"
    )
    return estimates.filter(
        col("estimated_count") >= 0.75 * min_share * col("total_events")
    )


def estimate_cooccurrence(interactions: DataFrame) -> DataFrame:
    """Return item pairs whose ``estimated_weight`` exceeds the support threshold.

    Users with the most distinct items dominate the cost of pair generation. For each item, they
    are skipped as long as their combined weight stays within a quarter of ``STRONG_WEIGHT``.
    Weights are never overestimated, and strong pairs are underestimated by less than 25%.
    Sampling could only meet this bound probabilistically.
    """
    pairs = approximate_supported_pairs(
        interactions, STRONG_WEIGHT * STRONG_PAIR_ERROR, VERY_ACTIVE_WIDTH
    )
    return pairs.select(
        "item_id", "neighbor_id", F.round("co_weight", 9).alias("estimated_weight")
    )


def compute_audience_overlap(
    user_items: DataFrame,
    min_audience: int = MIN_AUDIENCE,
    min_jaccard: float = MIN_JACCARD,
) -> DataFrame:
    """Return item pairs whose audiences have a Jaccard similarity of at least ``min_jaccard``.

    ``user_items`` holds distinct user-item pairs. The two thresholds imply a minimum number of
    shared users, so this reduces to support-pruned co-occurrence with unit weights. That is exact
    and costs no more than MinHash, which would need about 100 hashes at such a low similarity.
    """
    audiences = user_items.groupBy("item_id").agg(count("*").alias("audience"))
    audiences = materialize(audiences.filter(col("audience") >= min_audience))
    eligible = filter_by_items(user_items.select("user_id", "item_id"), audiences)
    user_stats = eligible.groupBy("user_id").agg(
        lit(1.0).alias("weight"), count("*").alias("width")
    )
    min_shared_users = 2 * min_audience * min_jaccard / (1 + min_jaccard)
    overlaps = supported_pairs(
        lookup_join(eligible, user_stats, "user_id"), min_shared_users - 0.5
    )
    with_audiences = lookup_join(
        lookup_join(overlaps, audiences, "item_id"),
        audiences.toDF("neighbor_id", "neighbor_audience"),
        "neighbor_id",
    )
    union_size = col("audience") + col("neighbor_audience") - col("co_weight")
    return with_audiences.select(
        "item_id",
        "neighbor_id",
        col("co_weight").cast("long").alias("shared_users"),
        (col("co_weight") / union_size).alias("jaccard"),
    ).filter(col("jaccard") >= min_jaccard)
