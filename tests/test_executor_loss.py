"""Tests that jobs produce the same results when an executor's data is lost mid-run."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from shelfrank.operators.feature_matrix import MAIN_FEATURES
from shelfrank.operators.rankers import BoostingConfig, fit_ranker
from shelfrank.plans import features
from tests.support import assert_tables_equal


@contextmanager
def losing_the_executor(spark) -> Iterator[None]:
    """Simulate executor loss by dropping all shuffle output and cached blocks until a stage is retried."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stop_event = threading.Event()
    spark_env = sc._jsc.sc().env()
    status_tracker = sc.statusTracker()

    def has_retried_stage(max_jobs: int | None = None) -> bool:
        latest_job_ids = sorted(
            status_tracker.getJobIdsForGroup(job_group), reverse=True
        )[:max_jobs]
        jobs = filter(None, map(status_tracker.getJobInfo, latest_job_ids))
        stages = (
            status_tracker.getStageInfo(stage_id)
            for job in jobs
            for stage_id in job.stageIds
        )
        return any(stage and stage.currentAttemptId for stage in stages)

    def drop_executor_data() -> None:
        while not stop_event.wait(0.05) and not has_retried_stage(max_jobs=8):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in sc._jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    fault_injector = threading.Thread(target=drop_executor_data)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert has_retried_stage()


def test_training_is_deterministic_under_executor_loss(spark, market, market_work):
    train_df = features.build_training_set(spark, market, market_work)
    config = BoostingConfig(rounds=25)
    with losing_the_executor(spark):
        recovered_ranker = fit_ranker(train_df, MAIN_FEATURES, config)
    assert_tables_equal(
        recovered_ranker.score(train_df),
        fit_ranker(train_df, MAIN_FEATURES, config).score(train_df),
    )
