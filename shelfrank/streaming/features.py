"""Streaming jobs that incrementally update ranking features.

Running totals are kept in the state store, so each micro-batch upserts only the changed rows
without reading the table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, sequence

from shelfrank.functions.clock import SERVING_DAY
from shelfrank.functions.weights import FULL_RAMP
from shelfrank.operators.events import explode_entities
from shelfrank.operators.user_features import build_behavior_counts
from shelfrank.plans.workspace import Workspace
from shelfrank.streaming.feed import (
    consume_micro_batches,
    read_deduplicated_feed,
    join_catalog,
)


def stream_entity_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain event counts, weight sums and recency for items, shops, categories and brands.

    The table stores each entity's latest ``ts``. Recency is relative to the latest event overall
    and changes for every entity with each micro-batch, so it is computed at read time.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    table = workspace.table(
        "live/entity_features/features", key=["entity", "entity_id"]
    )
    totals_df = (
        explode_entities(join_catalog(workspace, read_deduplicated_feed(workspace)))
        .groupBy(*table.key)
        .agg(
            count("*").alias("event_count"),
            F.sum(FULL_RAMP.points()).alias("points"),
            F.max("ts").alias("last_ts"),
        )
    )
    consume_micro_batches(workspace, "entity_features", totals_df, table.upsert, every)
    max_ts = table.read().agg(F.max("last_ts")).scalar()
    return table.read().select(
        *table.key,
        "event_count",
        FULL_RAMP.weight(col("points")).alias("weight_sum"),
        (max_ts - col("last_ts")).alias("last_time"),
    )


def stream_affinity_windows(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain event counts per user and category in the four-day window before each target day."""
    workspace = Workspace(spark, data_dir, work_dir)
    key = ["target_day", "user_id", "category"]
    table = workspace.table("live/affinity_windows/counts", key=key)
    max_lag_days, min_lag_days = workspace.settings.recent_days
    target_days = explode(
        sequence(col("day") + min_lag_days, col("day") + max_lag_days)
    )
    counts_df = (
        join_catalog(workspace, read_deduplicated_feed(workspace))
        .withColumn("target_day", target_days)
        .filter(isnotnull("category") & (col("target_day") <= SERVING_DAY))
        .groupBy(*key)
        .agg(count("*").alias("event_count"), *build_behavior_counts())
    )
    consume_micro_batches(workspace, "affinity_windows", counts_df, table.upsert, every)
    return table.read()
