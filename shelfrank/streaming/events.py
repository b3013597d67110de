"""Streaming jobs that ingest feed events and monitor traffic.

Each job processes the available feed data and returns its output table; see
:func:`shelfrank.streaming.feed.consume_micro_batches` for ``every`` and restart behaviour.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from shelfrank.functions import clock
from shelfrank.operators.events import (
    enrich_with_attributes,
    filter_invalid_events,
    filter_valid_events,
)
from shelfrank.operators.histories import latest_interactions
from shelfrank.operators.lists import NUM_POPULAR_ITEMS
from shelfrank.operators.merging import filter_by_batch_keys
from shelfrank.operators.skew import top_k_per_group
from shelfrank.plans.workspace import Workspace
from shelfrank.sources.schemas import USER_ITEM_KEY
from shelfrank.streaming.feed import (
    consume_micro_batches,
    read_deduplicated_feed,
    read_feed,
    read_initial_state_stream,
    read_valid_feed,
)

LATE_AFTER_SECONDS = 3600


def stream_ingest_feed(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest the feed into an enriched event table exactly once, quarantining invalid events."""
    workspace = Workspace(spark, data_dir, work_dir)
    all_users_df = workspace.training.users
    catalog_df = workspace.training.items
    table = workspace.table("live/ingest/events", partition_by=["day"])
    quarantine_table = workspace.table("live/ingest/quarantine")

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        quarantine_table.append(filter_invalid_events(batch_df), tag)
        users_df = filter_by_batch_keys(all_users_df, batch_df, "user_id")
        items_df = filter_by_batch_keys(catalog_df, batch_df, "item_id")
        table.append(
            enrich_with_attributes(
                filter_valid_events(batch_df).drop("received_ts"), users_df, items_df
            ),
            tag,
        )

    consume_micro_batches(
        workspace,
        "ingest",
        read_feed(workspace).dropDuplicates(["event_id"]),
        write_batch,
        every,
    )
    return table.read()


def stream_latest_interactions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest event per user and item. Late events never overwrite newer ones."""
    workspace = Workspace(spark, data_dir, work_dir)
    table = workspace.table("live/latest_interactions/latest", key=USER_ITEM_KEY)
    initial_state_df = read_initial_state_stream(
        workspace,
        "latest_interactions",
        lambda: latest_interactions(workspace.training.events),
    )
    updates_df = latest_interactions(
        initial_state_df.unionByName(
            read_valid_feed(workspace).select(*initial_state_df.columns)
        )
    )
    consume_micro_batches(
        workspace, "latest_interactions", updates_df, table.upsert, every
    )
    return table.read()


def stream_daily_hot_items(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each day's top 100 items by event count, as an up-to-date fallback list.

    Counts only increase, so the new top list can contain only items from the previous list and
    items updated in this micro-batch. All other counts stay in the state store and are not read.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    key = ["day", "item_id"]
    table = workspace.table("live/daily_hot_items/lists")
    counts_df = (
        read_deduplicated_feed(workspace)
        .groupBy(*key)
        .agg(count("*").alias("event_count"))
    )

    def write_batch(updates_df: DataFrame, tag: str) -> None:
        if table.exists():
            combined_df = updates_df.unionByName(table.read().drop("position"))
            updates_df = combined_df.groupBy(*key).agg(
                F.max("event_count").alias("event_count")
            )
        top_items_df = top_k_per_group(
            updates_df, "day", [desc("event_count"), "item_id"], NUM_POPULAR_ITEMS
        )
        table.replace(
            top_items_df.select("day", "position", "item_id", "event_count"), tag
        )

    consume_micro_batches(workspace, "daily_hot_items", counts_df, write_batch, every)
    return table.read()


def stream_hourly_traffic(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate traffic by event hour and behaviour, counting events over an hour late separately.

    Streaming aggregations do not support distinct counts, so one deduplicated row per user, hour
    and behaviour is unioned with the events, with a null delay, and those rows are counted.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    key = ["log_hour", "behavior"]
    table = workspace.table("live/hourly_traffic/hours", key=key)
    feed_df = read_valid_feed(workspace).withColumn("log_hour", clock.log_hour())
    events_df = feed_df.select(
        *key, "event_id", (col("received_ts") - col("ts")).alias("delay")
    )
    distinct_users_df = feed_df.select(*key, "user_id").dropDuplicates()
    totals_df = (
        events_df.dropDuplicates(["event_id"])
        .unionByName(distinct_users_df, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            count_if(col("delay") <= LATE_AFTER_SECONDS).alias("on_time_events"),
            count_if(col("delay") > LATE_AFTER_SECONDS).alias("late_events"),
            count("user_id").alias("user_count"),
            F.max("delay").alias("max_delay"),
        )
    )
    consume_micro_batches(workspace, "hourly_traffic", totals_df, table.upsert, every)
    return table.read()
