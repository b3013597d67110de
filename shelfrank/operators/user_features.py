"""Ranking features for a user's affinity to categories, shops and brands."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfrank.functions.weights import BEHAVIORS, DecayRamp
from shelfrank.operators.events import explode_entities
from shelfrank.operators.skew import (
    FAN_OUT_ROWS,
    find_skewed_keys,
    salted_join,
    repartition_for_fanout,
    union_all,
)
from shelfrank.sources.schemas import ITEM_ATTRIBUTES

# First and last day of the recent lookback window, in days before the target day.
RECENT_DAYS = (4, 1)


def build_behavior_counts(
    suffix: str = "", period_filter: Column | None = None
) -> list[Column]:
    """Build one count per behavior. All are null if ``period_filter`` is given and matches no events."""
    counts = []
    for behavior in BEHAVIORS:
        indicator = (col("behavior") == behavior).cast("long")
        filtered_indicator = (
            indicator if period_filter is None else when(period_filter, indicator)
        )
        counts.append(F.sum(filtered_indicator).alias(f"count_{behavior}{suffix}"))
    return counts


def compute_user_affinity(
    history_df: DataFrame,
    items_df: DataFrame,
    decay: DecayRamp,
    target_day: int,
    history_end: int,
    recent_days: tuple[int, int] = RECENT_DAYS,
) -> DataFrame:
    """Compute activity and recency features per user, ``dimension`` and ``dimension_id``.

    A single aggregation covers all three dimensions and all periods: full history, yesterday and
    recent days. ``lasttime`` is the seconds from the group's last event to ``history_end``.

    Events are partitioned by user into tasks of bounded size, so the wide aggregate rows are never
    shuffled. Only users with too many events for one task are aggregated across the cluster.
    """
    days_ago = target_day - col("day")
    period_filters = {
        "_yestday": days_ago == 1,
        "_5days": days_ago.between(recent_days[1], recent_days[0]),
    }
    period_counts = [
        count
        for suffix, period_filter in period_filters.items()
        for count in (
            F.sum(when(period_filter, 1)).alias(f"count{suffix}"),
            *build_behavior_counts(suffix, period_filter),
        )
    ]
    aggregations = [
        F.count("*").alias("event_count"),
        decay.weight(F.sum(decay.points())).alias("weight_sum"),
        *build_behavior_counts(),
        *period_counts,
        (history_end - F.max("ts")).alias("lasttime"),
        F.max("day").alias("lastday"),
    ]
    enriched_df = salted_join(history_df, "inner", item_id=items_df)
    row_count = history_df.count()
    if skewed_user_ids := find_skewed_keys(history_df, "user_id", FAN_OUT_ROWS):
        is_skewed_user = col("user_id").isin(skewed_user_ids)
        branch_dfs = [
            repartition_for_fanout(
                enriched_df.filter(~is_skewed_user), "user_id", rows=row_count
            ),
            enriched_df.filter(is_skewed_user),
        ]
    else:
        branch_dfs = [repartition_for_fanout(enriched_df, "user_id", rows=row_count)]
    group_keys = (
        "user_id",
        col("entity").alias("dimension"),
        col("entity_id").alias("dimension_id"),
    )
    return union_all(
        explode_entities(events_df, ITEM_ATTRIBUTES)
        .groupBy(*group_keys)
        .agg(*aggregations)
        for events_df in branch_dfs
    )
