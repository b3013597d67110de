"""Jobs that retrieve candidates using the stored neighbour index."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.concurrency import run_concurrently
from shelfrank.functions.clock import HOLDOUT_DAY, SERVING_DAY
from shelfrank.operators import retrieval
from shelfrank.operators.lists import LIST_LENGTH
from shelfrank.operators.merging import filter_by_batch_keys
from shelfrank.operators.retrieval import (
    SERVING_CANDIDATES_PER_USER,
    TRAINING_CANDIDATES_PER_USER,
)
from shelfrank.plans.indexing import item_index
from shelfrank.plans.workspace import PreparedDataset, Workspace
from shelfrank.sources.scratch import materialize
from shelfrank.sources.tables import Table


def known_items(workspace: Workspace) -> DataFrame:
    """Stage: select the training catalog's item ids. Only these items get a preference score."""
    return workspace.stage(
        "known_items", lambda: workspace.training.items.select("item_id")
    )


def filter_target_cohort(
    df: DataFrame, dataset: PreparedDataset, target_day: int
) -> DataFrame:
    """Filter to users active on ``target_day`` if it is a holdout day; otherwise keep all rows."""
    if target_day >= SERVING_DAY:
        return df
    return filter_by_batch_keys(df, dataset.truth(target_day), "user_id")


def build_cohort_profiles(
    workspace: Workspace, dataset: PreparedDataset, target_day: int
) -> DataFrame:
    """Build user profiles for a dataset's target cohort from its history before ``target_day``."""
    history = filter_target_cohort(
        dataset.interactions(target_day), dataset, target_day
    )
    return materialize(retrieval.user_profiles(history, known_items(workspace)))


def get_profiles_and_index(
    workspace: Workspace, dataset: PreparedDataset, target_day: int
) -> list[DataFrame]:
    """Return the retrieval inputs: user profiles from ``dataset`` and the training item index."""
    return run_concurrently(
        workspace.spark,
        [
            lambda: build_cohort_profiles(workspace, dataset, target_day),
            lambda: item_index(workspace, target_day),
        ],
    )


def labelled_candidates(
    workspace: Workspace,
    dataset: PreparedDataset,
    target_day: int,
    k: int = TRAINING_CANDIDATES_PER_USER,
) -> DataFrame:
    """Retrieve candidates for a dataset's holdout day and label them with its ground truth."""
    candidates = retrieval.retrieve_top_candidates(
        *get_profiles_and_index(workspace, dataset, target_day), k
    )
    return retrieval.label_candidates(candidates, dataset.truth(target_day))


def training_candidates(
    workspace: Workspace,
    target_day: int = HOLDOUT_DAY,
    k: int = TRAINING_CANDIDATES_PER_USER,
) -> DataFrame:
    """Stage: retrieve and label candidates for the training dataset."""
    return workspace.stage(
        f"day_{target_day}/candidates_{k}",
        lambda: labelled_candidates(workspace, workspace.training, target_day, k),
    )


def get_or_export_candidates(
    workspace: Workspace, target_day: int, k: int = TRAINING_CANDIDATES_PER_USER
) -> Table:
    """Stage: export the labelled training candidates as CSV files with a header."""
    stage_name = f"day_{target_day}/candidates_{k}_csv"
    workspace.stage(
        stage_name,
        lambda: training_candidates(workspace, target_day, k),
        file_format="csv",
    )
    return workspace.table(stage_name)


def serving_candidates(
    workspace: Workspace,
    k: int = SERVING_CANDIDATES_PER_USER,
    target_day: int = SERVING_DAY,
) -> DataFrame:
    """Retrieve the top ``k`` candidates for each user in the serving dataset."""
    profiles, index = get_profiles_and_index(workspace, workspace.serving, target_day)
    return retrieval.retrieve_top_candidates(profiles, index, k)


def retrieve_candidates(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    target_day: int = HOLDOUT_DAY,
    list_length: int = TRAINING_CANDIDATES_PER_USER,
) -> DataFrame:
    """Retrieve and label unseen items for users active on a holdout day, and export them as CSV."""
    return get_or_export_candidates(
        Workspace(spark, data_dir, work_dir), target_day, list_length
    ).read()


def retrieve_serving_candidates(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    list_length: int = SERVING_CANDIDATES_PER_USER,
) -> DataFrame:
    """Retrieve unseen items from the training index for every user in the serving dataset."""
    return serving_candidates(Workspace(spark, data_dir, work_dir), list_length)


def flatten_candidate_lists(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the candidates as one array per user, then explode them into rows with their rank."""
    workspace = Workspace(spark, data_dir, work_dir)
    nested_df = workspace.stage(
        f"day_{HOLDOUT_DAY}/candidate_lists",
        lambda: retrieval.nest_candidates(training_candidates(workspace)),
    )
    return retrieval.flatten_candidates(nested_df)


def explain_candidates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each serving user's top 50 candidates with the history item that set each score."""
    workspace = Workspace(spark, data_dir, work_dir)
    profiles, index = get_profiles_and_index(workspace, workspace.serving, SERVING_DAY)
    return retrieval.retrieve_top_candidates(
        profiles, index, LIST_LENGTH, explain=True
    ).select(
        "user_id",
        "item_id",
        "position",
        "source_item_id",
        "preference",
        "similarity",
        "path_count",
    )
