"""Jobs that compute ranking features and join them onto candidates.

Item-side features always come from the training dataset, and user-side features from the
dataset whose users are being ranked. Both use only days before the target day.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfrank.concurrency import run_concurrently
from shelfrank.functions.clock import HOLDOUT_DAY, SERVING_DAY
from shelfrank.operators import item_features
from shelfrank.operators.events import ENTITY_COLUMNS
from shelfrank.operators.feature_matrix import (
    MAIN_FEATURES,
    PRODUCTION_FEATURES,
    STATIC_FEATURES,
    ItemFeatureTables,
    assemble_features,
)
from shelfrank.operators.retrieval import binarize_labels, distinct_candidates
from shelfrank.operators.sampling import downsample_negatives
from shelfrank.operators.skew import salted_join, union_all
from shelfrank.operators.user_features import compute_user_affinity
from shelfrank.plans.retrieval import (
    get_or_export_candidates,
    labelled_candidates,
    serving_candidates,
    training_candidates,
)
from shelfrank.plans.workspace import PreparedDataset, Workspace
from shelfrank.sources.datasets import read_candidate_shards
from shelfrank.sources.exports import export
from shelfrank.sources.schemas import ITEM_ATTRIBUTES, USER_ATTRIBUTES
from shelfrank.sources.scratch import materialize


def static_features(workspace: Workspace, target_day: int) -> dict[str, DataFrame]:
    """Stage one table of aggregate statistics per entity type: item, shop, category and brand."""
    training = workspace.training
    histogram = workspace.stage(
        f"day_{target_day}/weight_histogram",
        lambda: item_features.weight_histogram(
            training.history(target_day), training.items, training.ramp
        ),
    )

    def build_item_stats() -> DataFrame:
        moments = materialize(
            item_features.compute_entity_moments(histogram, "item_id", training.ramp)
        )
        ranks = item_features.rank_items_in_category(training.items, moments)
        return moments.join(ranks, "item_id", "full")

    def build_category_stats() -> DataFrame:
        moments = item_features.compute_entity_moments(
            histogram, "category", training.ramp
        )
        cardinalities = item_features.compute_category_cardinalities(training.items)
        return cardinalities.join(moments, "category", "left")

    builders = {
        "item": build_item_stats,
        "category": build_category_stats,
        "shop": lambda: item_features.compute_entity_totals(
            histogram, "shop", training.ramp
        ),
        "brand": lambda: item_features.compute_entity_totals(
            histogram, "brand", training.ramp
        ),
    }
    stages = [
        partial(workspace.stage, f"day_{target_day}/features/{entity}", build)
        for entity, build in builders.items()
    ]
    return dict(zip(builders, run_concurrently(workspace.spark, stages)))


def recency_features(workspace: Workspace, target_day: int) -> DataFrame:
    """Stage the time since each entity's latest event, partitioned by entity type."""
    training = workspace.training
    return workspace.stage(
        f"day_{target_day}/features/recency",
        lambda: item_features.compute_entity_recency(
            training.history(target_day), training.items
        ),
        partition_by=["entity"],
    )


def demographic_features(workspace: Workspace, target_day: int) -> DataFrame:
    """Stage each item's event counts by user demographic, partitioned by attribute."""
    training = workspace.training
    return workspace.stage(
        f"day_{target_day}/features/demographics",
        lambda: item_features.item_demographics(
            training.history(target_day), training.users
        ),
        partition_by=["attribute"],
    )


def affinity_features(workspace: Workspace, target_day: int) -> DataFrame:
    """Stage the training users' affinity features, partitioned by dimension."""
    return workspace.stage(
        f"day_{target_day}/features/affinity",
        lambda: _build_affinity_features(workspace, workspace.training, target_day),
        partition_by=["dimension"],
    )


def _build_affinity_features(
    workspace: Workspace, dataset: PreparedDataset, target_day: int
) -> DataFrame:
    history = dataset.history(target_day)
    history_end = dataset.history_end(target_day)
    recent_days = workspace.settings.recent_days
    return compute_user_affinity(
        history, dataset.items, dataset.ramp, target_day, history_end, recent_days
    )


def _build_item_feature_tables(
    workspace: Workspace, target_day: int
) -> ItemFeatureTables:
    stages = [
        partial(stage, workspace, target_day)
        for stage in (static_features, recency_features, demographic_features)
    ]
    return ItemFeatureTables(*run_concurrently(workspace.spark, stages))


def add_training_features(
    workspace: Workspace, build_candidates: Callable[[], DataFrame], target_day: int
) -> DataFrame:
    """Build the training users' candidates and feature tables concurrently, then join them."""
    candidates, item_tables, affinity = run_concurrently(
        workspace.spark,
        [
            build_candidates,
            lambda: _build_item_feature_tables(workspace, target_day),
            lambda: affinity_features(workspace, target_day),
        ],
    )
    per_item_features = materialize(
        item_tables.per_item(workspace.training.items, candidates)
    )
    return assemble_features(
        candidates, workspace.training.users, per_item_features, affinity
    )


def _add_serving_features(
    workspace: Workspace,
    build_candidates: Callable[[], DataFrame],
    target_day: int,
    features: Sequence[str],
) -> DataFrame:
    serving = workspace.serving
    candidates, item_tables, affinity = run_concurrently(
        workspace.spark,
        [
            lambda: materialize(build_candidates()),
            lambda: _build_item_feature_tables(workspace, target_day),
            lambda: materialize(
                _build_affinity_features(workspace, serving, target_day)
            ),
        ],
    )
    per_item_features = materialize(item_tables.per_item(serving.items, candidates))
    return assemble_features(
        candidates, serving.users, per_item_features, affinity, features
    )


def _build_training_rows(
    workspace: Workspace, build_candidates: Callable[[], DataFrame], target_day: int
) -> DataFrame:
    """Downsample negatives first, so that features are joined only to the sampled candidates."""
    feature_matrix = add_training_features(
        workspace,
        lambda: materialize(downsample_negatives(build_candidates())),
        target_day,
    )
    return feature_matrix.select(
        "user_id", "item_id", "label", "copies", *MAIN_FEATURES
    )


def training_set(workspace: Workspace, target_day: int = HOLDOUT_DAY) -> DataFrame:
    """Stage all positive candidates and ten sampled negatives per positive, with ranking features."""
    build_candidates = partial(training_candidates, workspace, target_day)
    return workspace.stage(
        f"day_{target_day}/training_set",
        lambda: _build_training_rows(workspace, build_candidates, target_day),
    )


def build_holdout_rows(
    workspace: Workspace,
    features: Sequence[str] = MAIN_FEATURES,
    target_day: int = HOLDOUT_DAY,
) -> DataFrame:
    """Return the serving dataset's labelled candidates for a holdout day, with ``features``."""
    build_candidates = partial(
        labelled_candidates, workspace, workspace.serving, target_day
    )
    return _add_serving_features(workspace, build_candidates, target_day, features)


def serving_rows(
    workspace: Workspace, features: Sequence[str] = MAIN_FEATURES
) -> DataFrame:
    """Return the serving dataset's candidates for the day after its log ends, with ``features``."""
    build_candidates = partial(serving_candidates, workspace)
    return _add_serving_features(workspace, build_candidates, SERVING_DAY, features)


def static_feature_rows(workspace: Workspace, target_day: int) -> DataFrame:
    """Join the four static feature tables into one row per item in the catalog or event history."""
    tables = static_features(workspace, target_day)
    dimension_tables = {entity: tables[entity] for entity in ITEM_ATTRIBUTES}
    enriched_items = salted_join(workspace.training.items, **dimension_tables)
    return (
        tables["item"]
        .join(enriched_items, "item_id", "full")
        .select("item_id", *STATIC_FEATURES)
    )


def build_static_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    target_day: int = SERVING_DAY,
) -> DataFrame:
    """Persist event totals, weight statistics, category sizes and each item's category rank."""
    return static_feature_rows(Workspace(spark, data_dir, work_dir), target_day)


def build_affinity_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    target_day: int = HOLDOUT_DAY,
) -> DataFrame:
    """Persist each user's overall and recent activity, and recency, per category, shop and brand."""
    return affinity_features(Workspace(spark, data_dir, work_dir), target_day)


def build_recency_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    target_day: int = HOLDOUT_DAY,
) -> DataFrame:
    """Persist the time since the latest event for each item, shop, category and brand."""
    return recency_features(Workspace(spark, data_dir, work_dir), target_day)


def item_demographics(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    target_day: int = SERVING_DAY,
) -> DataFrame:
    """Persist each item's event counts by user sex, age bucket and purchasing power."""
    return demographic_features(Workspace(spark, data_dir, work_dir), target_day)


def export_feature_tables(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    output_dir: str | None = None,
    target_day: int = SERVING_DAY,
) -> DataFrame:
    """Export the item-side feature tables as CSV with a header and return them in long format.

    Writes one subdirectory per entity type (item, shop, category and brand), plus one per user
    attribute for the items' demographic event counts. A rerun overwrites the previous export.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    export_dir = output_dir or f"{workspace.root}/results/features"
    item_tables = _build_item_feature_tables(workspace, target_day)

    def export_and_unpivot(
        name: str, entity: str, df: DataFrame, attribute: str = ""
    ) -> DataFrame:
        exported_df = export(df, f"{export_dir}/{name}", "csv")
        key = ENTITY_COLUMNS[entity]
        feature_columns = [
            column for column in exported_df.columns if column not in (key, attribute)
        ]
        wide_df = exported_df.select(
            lit(entity).alias("entity"),
            col(key).alias("entity_id"),
            (col(attribute) if attribute else lit(0)).alias("attribute_value"),
            *(col(feature).cast("double") for feature in feature_columns),
        )
        return wide_df.unpivot(wide_df.columns[:3], feature_columns, "feature", "value")

    export_specs = [
        (entity, entity, item_tables.of(entity)) for entity in ENTITY_COLUMNS
    ]
    export_specs += [
        (f"item_by_{name}", "item", item_tables.audience(name), name)
        for name in USER_ATTRIBUTES
    ]
    long_df = union_all(
        run_concurrently(
            spark, [partial(export_and_unpivot, *spec) for spec in export_specs]
        )
    )
    return long_df.dropna().select(
        "entity", "entity_id", "feature", "attribute_value", "value"
    )


def backfill_item_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first_target_day: int = 1,
    last_target_day: int = SERVING_DAY,
) -> DataFrame:
    """Backfill point-in-time item features for each target day, to avoid leakage in training.

    A run overwrites only the partitions for the requested target days.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    table = workspace.table(
        "item_snapshots", key=["target_day"], partition_by=["target_day"]
    )
    days = range(first_target_day, last_target_day + 1)
    days_to_overwrite = spark.range(days.start, days.stop).select(
        col("id").cast("int").alias("target_day")
    )
    snapshots = item_features.item_snapshots(workspace.training.events, days)
    return table.upsert(snapshots, clear=days_to_overwrite).read()


def build_training_set(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    target_day: int = HOLDOUT_DAY,
) -> DataFrame:
    """Persist the rankers' training set: sampled, labelled candidates with their 64 features."""
    return training_set(Workspace(spark, data_dir, work_dir), target_day)


def training_set_from_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    candidate_files: str | None = None,
    target_day: int = HOLDOUT_DAY,
) -> DataFrame:
    """Build a training set from files of labelled candidates.

    ``candidate_files`` is a directory or glob of CSV files with user, item, score and label
    columns, and defaults to the files exported by ``retrieve_candidates``. Any non-empty,
    non-zero label is treated as positive, and candidates are deduplicated.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    input_path = (
        candidate_files or get_or_export_candidates(workspace, target_day).location()
    )
    candidates = binarize_labels(read_candidate_shards(spark, input_path))
    return _build_training_rows(
        workspace, partial(distinct_candidates, candidates), target_day
    )


def holdout_candidate_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the rankers' test set from the serving dataset's holdout candidates."""
    feature_matrix = build_holdout_rows(Workspace(spark, data_dir, work_dir))
    return feature_matrix.select("user_id", "item_id", "label", *MAIN_FEATURES)


def serving_candidate_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the rankers' production scoring input: 64 features per serving candidate."""
    feature_matrix = serving_rows(Workspace(spark, data_dir, work_dir))
    return feature_matrix.select("user_id", "item_id", *MAIN_FEATURES)


def production_candidate_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build all 74 features for every serving candidate, for scoring by an external model."""
    feature_matrix = serving_rows(
        Workspace(spark, data_dir, work_dir), PRODUCTION_FEATURES
    )
    return feature_matrix.select("user_id", "item_id", *PRODUCTION_FEATURES)
