"""Entry point for the offline pipeline, from the raw log to the training table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shelfrank.functions.clock import HOLDOUT_DAY
from shelfrank.operators.metrics import total
from shelfrank.operators.skew import union_all
from shelfrank.plans import features, histories, indexing, ingestion, retrieval
from shelfrank.plans.workspace import Workspace

# In execution order. Each stage takes the workspace and target day and returns its stored output.
STAGES: dict[str, Callable[[Workspace, int], DataFrame]] = {
    "prepare_event_log": lambda workspace, _: ingestion.get_or_build_prepared_events(
        workspace
    ),
    "build_user_sequences": lambda workspace, _: histories.sequences(workspace),
    "build_lookup_tables": lambda workspace, _: histories.build_lookups(workspace),
    "build_item_index": indexing.item_index,
    "retrieve_candidates": retrieval.training_candidates,
    "build_static_features": features.static_feature_rows,
    "item_demographics": features.demographic_features,
    "build_affinity_features": features.affinity_features,
    "build_recency_features": features.recency_features,
    "build_training_set": features.training_set,
}


def run_stages(
    workspace: Workspace, target_day: int, until: str | None = None
) -> dict[str, DataFrame]:
    """Run and store the stages through ``until`` (all by default), skipping completed ones."""
    if until is not None and until not in STAGES:
        raise ValueError(f"no stage is called {until}; there are {', '.join(STAGES)}")
    outputs = {}
    for name, stage in STAGES.items():
        outputs[name] = stage(workspace, target_day)
        if name == until:
            break
    return outputs


def run_offline_stages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    target_day: int = HOLDOUT_DAY,
    restart_after: str = "build_item_index",
) -> DataFrame:
    """Run and store the ten offline stages, and return the row count of each.

    The run stops after ``restart_after`` and resumes from the work directory alone, as it would
    after a crash. This exercises recovery on every run without building any stage twice.
    """
    initial_workspace = Workspace(spark, data_dir, work_dir)
    run_stages(initial_workspace, target_day, until=restart_after)
    outputs = run_stages(Workspace(spark, data_dir, initial_workspace.root), target_day)
    return union_all(
        df.agg(
            lit(name).alias("stage"),
            lit(stage_number).alias("stage_number"),
            (total("copies") if "copies" in df.columns else count("*")).alias(
                "row_count"
            ),
        )
        for stage_number, (name, df) in enumerate(outputs.items(), 1)
    )
