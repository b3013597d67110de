"""Approximate analytics jobs that accept a documented error to reduce state or compute."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.clock import LOG_DAYS, SERVING_DAY
from shelfrank.operators import estimates
from shelfrank.operators.cooccurrence import build_weighted_touches
from shelfrank.plans.workspace import Workspace


def approx_entity_reach(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    recent_from: int = 12,
) -> DataFrame:
    """Estimate distinct users per item, shop, category and brand from persisted daily sketches."""
    workspace = Workspace(spark, data_dir, work_dir)
    training = workspace.training
    last_day = LOG_DAYS - 1
    sketches = workspace.stage(
        "reach_sketches",
        lambda: estimates.build_daily_reach_sketches(training.events, training.items),
    )
    return estimates.estimate_entity_reach(
        sketches, users_all=(0, last_day), users_recent=(recent_from, last_day)
    )


def approx_weight_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median event weight per item and category in a single aggregation."""
    training = Workspace(spark, data_dir).training
    return estimates.estimate_median_weights(
        training.events, training.items, training.ramp
    )


def approx_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (items with at least 0.1% of all events) without counting every item."""
    return estimates.find_frequent_items(Workspace(spark, data_dir).training.events)


def approx_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate high-weight co-occurrences, skipping most item pairs from very active users."""
    training = Workspace(spark, data_dir).training
    weighted_interactions = build_weighted_touches(
        training.interactions(SERVING_DAY), training.users
    )
    return estimates.estimate_cooccurrence(weighted_interactions)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs with high audience overlap, a similarity measure without popularity bias."""
    return estimates.compute_audience_overlap(
        Workspace(spark, data_dir).training.interactions(SERVING_DAY)
    )
