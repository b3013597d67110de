"""Jobs that compute item co-occurrence and maintain the neighbour index."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from shelfrank.concurrency import run_concurrently
from shelfrank.functions.clock import HOLDOUT_DAY, LOG_DAYS, SERVING_DAY
from shelfrank.operators import cooccurrence as co
from shelfrank.operators.cooccurrence_updates import (
    get_active_user_touches,
    compute_changed_pairs,
)
from shelfrank.operators.events import filter_by_items
from shelfrank.operators.histories import interactions, item_popularity
from shelfrank.operators.index import (
    diff_indexes,
    build_neighbor_index,
    round_co_weights,
)
from shelfrank.operators.merging import get_changed_rows, filter_by_batch_keys
from shelfrank.operators.sieve import BloomFilter
from shelfrank.operators.skew import union_all
from shelfrank.plans.workspace import Workspace
from shelfrank.sources.schemas import ITEM_PAIR_KEY, USER_ITEM_KEY
from shelfrank.sources.scratch import materialize, eager_shuffle_cleanup

NUM_USER_GROUPS = 8


def item_index(workspace: Workspace, target_day: int) -> DataFrame:
    """Stage: build the neighbour index from the training history before ``target_day``."""

    def build_index() -> DataFrame:
        history = workspace.training.interactions(target_day)
        settings = workspace.settings
        touches = co.build_weighted_touches(history, workspace.training.users)
        directed_pairs = co.symmetrize_pairs(
            co.supported_pairs(touches, settings.min_support)
        )
        return build_neighbor_index(
            directed_pairs, item_popularity(history), settings.neighbor_cap
        )

    return workspace.stage(f"day_{target_day}/index", build_index)


def build_item_index(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    target_day: int = SERVING_DAY,
) -> DataFrame:
    """Store each item's top 500 neighbours with their directed similarity scores."""
    return item_index(Workspace(spark, data_dir, work_dir), target_day)


def get_or_build_partial_cooccurrence(workspace: Workspace) -> list[DataFrame]:
    """Stages: build an unpruned co-occurrence table per user group, skipping existing ones."""

    def build_grouped_touches() -> DataFrame:
        training = workspace.training
        touches = co.build_weighted_touches(
            training.interactions(SERVING_DAY), training.users
        )
        return touches.withColumn("user_group", pmod("user_id", lit(NUM_USER_GROUPS)))

    grouped_touches = workspace.stage(
        "cooccurrence/touches", build_grouped_touches, partition_by=["user_group"]
    )

    def build_group(group_id: int) -> DataFrame:
        group_df = grouped_touches.filter(col("user_group") == group_id)
        return workspace.stage(
            f"cooccurrence/parts/{group_id}", lambda: co.cooccurrence(group_df)
        )

    tasks = [partial(build_group, group_id) for group_id in range(NUM_USER_GROUPS)]
    with eager_shuffle_cleanup(workspace.spark):
        return run_concurrently(workspace.spark, tasks)


def build_partial_cooccurrence(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store all co-occurring pairs per user group, so an interrupted run keeps completed groups.

    This is the full, unpruned matrix, for analyses that need low-support pairs. The index does
    not depend on it: :func:`build_item_index` prunes during aggregation, which is far cheaper.
    """
    group_dfs = get_or_build_partial_cooccurrence(Workspace(spark, data_dir, work_dir))
    return union_all(
        df.select(lit(group_id).alias("user_group"), "*")
        for group_id, df in enumerate(group_dfs)
    )


def merge_and_prune_cooccurrence(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sum the per-group tables and keep pairs above the support threshold, in both directions."""
    workspace = Workspace(spark, data_dir, work_dir)

    def merge_groups() -> DataFrame:
        return co.merge_cooccurrence(
            get_or_build_partial_cooccurrence(workspace), are_stored=True
        )

    with eager_shuffle_cleanup(spark):
        merged_df = workspace.stage("cooccurrence/merged", merge_groups)
    pruned_df = co.prune_cooccurrence(merged_df, workspace.settings.min_support)
    return workspace.stage(
        "cooccurrence/pruned", lambda: co.symmetrize_pairs(round_co_weights(pruned_df))
    )


class CooccurrenceState:
    """Pairs above the support threshold, stored with their interactions for incremental updates.

    See :mod:`shelfrank.operators.cooccurrence_updates` for how a batch is applied.
    """

    def __init__(self, workspace: Workspace, name: str):
        self._users = workspace.training.users
        self._min_support = workspace.settings.min_support
        self.interactions = workspace.table(f"{name}/interactions", key=USER_ITEM_KEY)
        self.pairs = workspace.table(f"{name}/pairs", key=ITEM_PAIR_KEY)

    def start(self, events: DataFrame, tag: str = "initial") -> None:
        """Initialize the state from ``events`` if it does not already exist."""
        self.interactions.replace(interactions(events), tag)
        if not self.pairs.exists():
            touches = co.build_weighted_touches(self.interactions.read(), self._users)
            self.pairs.replace(co.supported_pairs(touches, self._min_support))

    def affected_items(self, events: DataFrame) -> DataFrame:
        """Return items whose pairs or popularity ``events`` changed. Call after :meth:`fold_in`."""
        histories = filter_by_batch_keys(self.interactions.read(), events, "user_id")
        return materialize(histories.select("item_id").distinct())

    def fold_in(self, events: DataFrame, tag: str) -> None:
        """Apply ``events`` to the state. A retry with the same ``tag`` skips completed steps."""
        if self.pairs.holds(tag):
            return
        new_interactions = materialize(interactions(events))
        all_interactions = self.interactions.accumulate(
            new_interactions, tag, events=F.sum
        ).read()
        active_touches = get_active_user_touches(
            all_interactions, new_interactions, self._users
        )
        # Bloom filter scans avoid a join. False positives only add the complete histories of a
        # few extra users, which does not affect the result.
        related_interactions = BloomFilter(active_touches, "item_id").passing(
            all_interactions
        )
        related_histories = BloomFilter(related_interactions, "user_id").passing(
            all_interactions
        )
        touches = co.build_weighted_touches(materialize(related_histories), self._users)
        changed_pairs = materialize(
            compute_changed_pairs(
                self.pairs.read(), active_touches, touches, self._min_support
            )
        )
        self.pairs.upsert(
            co.prune_cooccurrence(changed_pairs, self._min_support),
            tag,
            clear=changed_pairs,
        )


def refresh_item_index(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    new_day: int = HOLDOUT_DAY,
) -> DataFrame:
    """Incrementally add a day to the stored co-occurrence and index, and return a row-level diff.

    The first call also initializes the state from the preceding days, and later calls backfill
    any skipped days first. Each day is read only once, so wait for its late-arriving events
    before processing it. Only changed index rows are written.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    state = CooccurrenceState(workspace, "rolling")
    index_table = workspace.table("rolling/index", key=ITEM_PAIR_KEY)

    def build_current_index(source_items: DataFrame | None = None) -> DataFrame:
        pairs = co.symmetrize_pairs(state.pairs.read())
        pairs = pairs if source_items is None else filter_by_items(pairs, source_items)
        popularity = item_popularity(state.interactions.read())
        return build_neighbor_index(pairs, popularity, workspace.settings.neighbor_cap)

    start_days = (
        day for day in range(LOG_DAYS) if state.interactions.holds(f"before-{day}")
    )
    first_day = next(start_days, new_day)
    if new_day < first_day:
        raise ValueError(f"day {new_day} was already part of the first stored state")
    state.start(workspace.training.history(first_day), f"before-{first_day}")
    index_table.replace(build_current_index(), "initial")

    for day in range(first_day, new_day + 1):
        tag = f"day-{day}"
        day_events = workspace.training.truth(day)
        if index_table.holds(tag):
            continue
        state.fold_in(day_events, tag)
        affected_items = state.affected_items(day_events)
        old_df = filter_by_items(index_table.read(), affected_items)
        new_df = materialize(build_current_index(affected_items))
        removed_df = old_df.join(new_df, ITEM_PAIR_KEY, "left_anti")
        index_table.upsert(
            get_changed_rows(old_df, new_df, ITEM_PAIR_KEY), tag, clear=removed_df
        )
    return diff_indexes(
        *(index_table.read(before=f"day-{day}") for day in (new_day, new_day + 1))
    )
