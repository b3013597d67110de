"""Streaming jobs that maintain user profiles, co-occurrence, recommendations and recall metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    current_timestamp,
    equal_null,
    isnotnull,
    lit,
    struct,
    when,
)

from shelfrank.functions import clock
from shelfrank.functions.clock import HOLDOUT_DAY, SERVING_DAY
from shelfrank.functions.numbers import share
from shelfrank.functions.weights import FULL_RAMP
from shelfrank.operators import retrieval
from shelfrank.operators.events import filter_day_range
from shelfrank.operators.index import round_co_weights
from shelfrank.operators.lists import LIST_LENGTH
from shelfrank.operators.merging import filter_by_batch_keys
from shelfrank.operators.metrics import compute_hourly_recall
from shelfrank.operators.skew import repartition_for_fanout
from shelfrank.plans.indexing import CooccurrenceState, item_index
from shelfrank.plans.retrieval import known_items
from shelfrank.plans.workspace import Workspace
from shelfrank.sources.schemas import USER_ITEM_KEY
from shelfrank.sources.scratch import materialize
from shelfrank.streaming.feed import (
    consume_micro_batches,
    read_deduplicated_feed,
    get_item_bucket,
    read_initial_state_stream,
    read_valid_feed,
    accumulate_user_histories,
)


def _stream_active_user_histories(workspace: Workspace) -> DataFrame:
    weighted_df = read_valid_feed(workspace).select(
        *USER_ITEM_KEY, FULL_RAMP.points().alias("points")
    )
    return accumulate_user_histories(weighted_df)


def _build_profiles(events_df: DataFrame, items_df: DataFrame) -> DataFrame:
    max_points_df = materialize(
        events_df.groupBy(*USER_ITEM_KEY).agg(F.max("points").alias("points"))
    )
    return retrieval.user_profiles(
        max_points_df,
        materialize(filter_by_batch_keys(items_df, max_points_df, "item_id")),
    )


def stream_user_profiles(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each user's peak weights and normalised item preferences."""
    workspace = Workspace(spark, data_dir, work_dir)
    catalog_df = workspace.training.items.select("item_id")
    profiles_table = workspace.table("live/user_profiles/profiles", key=["user_id"])

    def upsert_batch(events_df: DataFrame, tag: str) -> None:
        profiles_table.upsert(_build_profiles(events_df, catalog_df), tag)

    consume_micro_batches(
        workspace,
        "user_profiles",
        _stream_active_user_histories(workspace),
        upsert_batch,
        every,
    )
    peak_weight = FULL_RAMP.weight(col("points")).alias("peak_weight")
    return retrieval.compute_preferences(profiles_table.read()).select(
        *USER_ITEM_KEY, peak_weight, "preference"
    )


def stream_recommendations(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Refresh the top 50 unseen items from the stored index for each user with new events."""
    workspace = Workspace(spark, data_dir, work_dir)
    index_df = item_index(workspace, SERVING_DAY)
    items_df = known_items(workspace)
    lists_table = workspace.table("live/recommendations/lists", key=["user_id"])

    def upsert_batch(events_df: DataFrame, tag: str) -> None:
        profiles_df = materialize(_build_profiles(events_df, items_df))
        pruned_index_df = filter_by_batch_keys(index_df, profiles_df, "item_id")
        top_k_df = retrieval.retrieve_top_candidates(
            profiles_df, pruned_index_df, LIST_LENGTH
        )
        active_users_df = events_df.select("user_id").distinct()
        lists_table.upsert(
            top_k_df.select("user_id", "position", "item_id", "score"),
            tag,
            clear=active_users_df,
        )

    consume_micro_batches(
        workspace,
        "recommendations",
        _stream_active_user_histories(workspace),
        upsert_batch,
        every,
    )
    return lists_table.read()


def stream_cooccurrence(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update item pairs that meet minimum support as live events extend the training log."""
    workspace = Workspace(spark, data_dir, work_dir)
    state = CooccurrenceState(workspace, "live/cooccurrence")
    state.start(workspace.training.events)
    events_df = read_deduplicated_feed(workspace).select(*USER_ITEM_KEY)
    consume_micro_batches(workspace, "cooccurrence", events_df, state.fold_in, every)
    return round_co_weights(state.pairs.read())


def stream_recall_monitor(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the novel-item recall of precomputed recommendations for each hour of the holdout day.

    The state store is initialised with user histories and recommendations. Each batch subtracts
    its users' previous contribution from the stored sums and adds their updated contribution.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    metrics_table = workspace.table("live/recall_monitor/figures", key=["hour"])
    count_cols = ("scored_users", "novel_pairs", "hits")

    def build_initial_state() -> DataFrame:
        history_df = workspace.training.interactions(HOLDOUT_DAY)
        profiles_df = materialize(
            retrieval.user_profiles(history_df, known_items(workspace))
        )
        top_k_df = retrieval.retrieve_top_candidates(
            profiles_df, item_index(workspace, HOLDOUT_DAY), LIST_LENGTH
        )
        known_pairs_df = history_df.select(*USER_ITEM_KEY, lit(True).alias("is_known"))
        return known_pairs_df.unionByName(
            top_k_df.drop("score"), allowMissingColumns=True
        )

    def compute_signed_sums(pairs_df: DataFrame, sign: int) -> DataFrame:
        sums = {name: col(name) for name in count_cols}
        sums["recall_sum"] = col("recall") * col("scored_users")
        signed_cols = ((sign * value).alias(name) for name, value in sums.items())
        return compute_hourly_recall(pairs_df).select("hour", *signed_cols)

    def update_metrics(entries_df: DataFrame, tag: str) -> None:
        current_df, previous_df = _compute_novel_pairs(entries_df)
        deltas_df = compute_signed_sums(current_df, 1).union(
            compute_signed_sums(previous_df, -1)
        )
        metrics_table.accumulate(
            deltas_df, tag, **dict.fromkeys((*count_cols, "recall_sum"), F.sum)
        )

    # In a streaming query, current_timestamp() is the batch timestamp and is stable across replays.
    events_df = filter_day_range(
        read_valid_feed(workspace), HOLDOUT_DAY, HOLDOUT_DAY
    ).select(
        *USER_ITEM_KEY,
        clock.hour_of_day().alias("hour"),
        current_timestamp().alias("batch"),
    )
    initial_df = read_initial_state_stream(
        workspace, f"day_{HOLDOUT_DAY}/histories_and_lists", build_initial_state
    )
    entries_df = accumulate_user_histories(
        events_df.unionByName(initial_df, allowMissingColumns=True)
    )
    is_earlier = ~equal_null("batch", current_timestamp())
    consume_micro_batches(
        workspace,
        "recall_monitor",
        entries_df.withColumn("is_earlier", is_earlier),
        update_metrics,
        every,
    )
    recall = share(col("recall_sum"), col("scored_users"))
    return metrics_table.read().select("hour", *count_cols, recall.alias("recall"))


def _compute_novel_pairs(entries_df: DataFrame) -> list[DataFrame]:
    """Return user-item pairs absent from the user's history, with their first ``hour`` and a ``hit`` flag.

    Users without a history are excluded. A single aggregation produces two snapshots: the current
    pairs and the pairs as of the previous batch.
    """
    snapshot_filters = {"now": lit(True), "earlier": col("is_earlier")}

    def aggregate_novel_pair(in_snapshot: Column) -> Column:
        hour = F.min(when(in_snapshot, col("hour")))
        hit, is_known = (
            bool_or(in_snapshot & isnotnull(col_name))
            for col_name in ("position", "is_known")
        )
        return when(
            hour.isNotNull() & ~is_known, struct(hour.alias("hour"), hit.alias("hit"))
        )

    # A bucket's rows are contiguous. Co-locating them keeps compression effective even with many tasks.
    bucketed_df = entries_df.withColumn("lane", get_item_bucket())
    repartitioned_df = repartition_for_fanout(
        bucketed_df, "user_id", "lane", groups=entries_df.count()
    )
    pairs_df = repartitioned_df.groupBy(*USER_ITEM_KEY, "lane").agg(
        *(
            aggregate_novel_pair(in_snapshot).alias(name)
            for name, in_snapshot in snapshot_filters.items()
        )
    )
    novel_df = materialize(pairs_df.filter(isnotnull("now") | isnotnull("earlier")))
    return [
        filter_by_batch_keys(
            novel_df.filter(isnotnull(name)).select(*USER_ITEM_KEY, f"{name}.*"),
            entries_df.filter(in_snapshot & col("is_known")),
            "user_id",
        )
        for name, in_snapshot in snapshot_filters.items()
    ]
