"""Jobs that summarise user interaction histories and build the related lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfrank.concurrency import run_concurrently
from shelfrank.functions.clock import SERVING_DAY
from shelfrank.operators import codes, histories, retrieval
from shelfrank.operators.events import filter_by_users
from shelfrank.operators.skew import union_all
from shelfrank.plans.workspace import Workspace
from shelfrank.sources import folders


def sequences(workspace: Workspace) -> DataFrame:
    """Stage a chronological sequence of distinct items for each user in the users table."""
    training = workspace.training
    return workspace.stage(
        "sequences",
        lambda: filter_by_users(
            histories.collect_user_sequences(training.events), training.users
        ),
    )


def item_codes(workspace: Workspace) -> DataFrame:
    """Stage a dense integer code for each item in the training catalog."""
    return workspace.stage(
        "lookups/item_code", lambda: codes.build_item_codes(workspace.training.items)
    )


def build_lookups(workspace: Workspace) -> DataFrame:
    """Stage user and item event counts and item codes, and union them as ``(lookup, id, value)``."""

    def stage_event_counts(name: str, key: str) -> DataFrame:
        return workspace.stage(
            f"lookups/{name}", workspace.training.events.groupBy(key).count
        )

    builders = {
        "user_activity": lambda: stage_event_counts("user_activity", "user_id"),
        "item_popularity": lambda: stage_event_counts("item_popularity", "item_id"),
        "item_code": lambda: item_codes(workspace),
    }
    return union_all(
        lookup_df.toDF("id", "value").select(lit(name).alias("lookup"), "*")
        for name, lookup_df in zip(
            builders, run_concurrently(workspace.spark, builders.values())
        )
    )


def build_user_sequences(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Persist each known user's distinct items, ordered by the hour of each item's latest event."""
    return sequences(Workspace(spark, data_dir, work_dir))


def build_lookup_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Persist event counts per user and per item, and a dense integer code per catalog item."""
    return build_lookups(Workspace(spark, data_dir, work_dir))


def extend_item_codes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Assign codes to new items in the serving catalog, keeping existing codes unchanged."""
    workspace = Workspace(spark, data_dir, work_dir)
    table = workspace.table("lookups/extended_item_code")
    table.append(item_codes(workspace).withColumn("is_new", lit(False)), "initial")
    catalog_fingerprint = folders.fingerprint(spark, workspace.serving.items_path)
    if not table.holds(catalog_fingerprint):
        new_codes = codes.assign_new_item_codes(table.read(), workspace.serving.items)
        table.append(new_codes.withColumn("is_new", lit(True)), catalog_fingerprint)
    return table.read()


def encode_user_sequences(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Encode the persisted sequences as dense item codes and decode them back to item IDs."""
    workspace = Workspace(spark, data_dir, work_dir)
    staged_dfs = run_concurrently(
        spark, [lambda: sequences(workspace), lambda: item_codes(workspace)]
    )
    return codes.encode_sequences(*staged_dfs)


def user_history_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the items and categories each user has interacted with, for recommenders to exclude."""
    training = Workspace(spark, data_dir).training
    return histories.collect_user_history_sets(training.events, training.items)


def latest_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event for each user-item pair."""
    return histories.latest_interactions(Workspace(spark, data_dir).training.events)


def user_preference_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum event weight per user and catalog item, and its share of the user's total."""
    training = Workspace(spark, data_dir).training
    profiles = retrieval.user_profiles(
        training.interactions(SERVING_DAY), training.items
    )
    peak_weight = training.ramp.weight(col("points")).alias("peak_weight")
    return retrieval.compute_preferences(profiles).select(
        "user_id", "item_id", peak_weight, "preference"
    )
