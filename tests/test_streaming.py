"""Test that streaming output is independent of event order, batch boundaries and restarts."""

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfrank.sources.schemas import SchemaMismatch
from shelfrank.sources.tables import Table
from shelfrank.streaming import events, features, feed, recommending
from tests.definitions import STREAMING_JOBS
from tests.support import (
    assert_tables_equal,
    at,
    rows,
    query_as_arrow,
    stop_before_commit,
    write_tables,
)


class StreamingTestDataset:
    """A copy of a data directory whose feed starts empty and receives files incrementally."""

    def __init__(self, source_dir: str, folder: Path):
        shutil.copytree(
            source_dir, folder, ignore=shutil.ignore_patterns(feed.FEED_TABLE)
        )
        self.data_dir = str(folder)
        self._inbox = folder / feed.FEED_TABLE
        self._inbox.mkdir()
        self._events = pq.read_table(Path(source_dir, feed.FEED_TABLE))

    def shuffled_parts(self, num_batches: int) -> list[list[int]]:
        row_indices = random.Random(5).sample(
            range(len(self._events)), len(self._events)
        )
        return [row_indices[offset::num_batches] for offset in range(num_batches)]

    def deliver(self, row_indices: list[int]) -> None:
        staging_path = self._inbox / ".arriving"
        pq.write_table(self._events.take(row_indices), staging_path)
        staging_path.rename(self._inbox / f"from-{row_indices[0]}.parquet")


# The last table each job writes in a micro-batch. Once it commits, no writes are left to retry.
LAST_OUTPUT_BY_STREAM = {
    events.stream_ingest_feed: "ingest/events",
    events.stream_hourly_traffic: "hours",
    recommending.stream_recommendations: "lists",
    recommending.stream_cooccurrence: "pairs",
    recommending.stream_recall_monitor: "figures",
}


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.__name__)
def test_output_matches_sql_after_out_of_order_events_and_crash(
    spark, awkward, tmp_path, job
):
    dataset = StreamingTestDataset(awkward, tmp_path / "data")
    work_dir = str(tmp_path / "work")
    first_batch, second_batch, third_batch = dataset.shuffled_parts(3)

    dataset.deliver(first_batch)
    job(spark, dataset.data_dir, work_dir)
    dataset.deliver(second_batch)
    simulated_crash = stop_before_commit(
        f"{LAST_OUTPUT_BY_STREAM.get(job, '')}/commit=", "batch-1"
    )
    with pytest.raises(StreamingQueryException, match="Stopped"), simulated_crash:
        job(spark, dataset.data_dir, work_dir)
    dataset.deliver(third_batch)

    assert_tables_equal(
        job(spark, dataset.data_dir, work_dir),
        query_as_arrow(awkward, STREAMING_JOBS[job]),
    )


@pytest.mark.parametrize(
    "job",
    [
        events.stream_latest_interactions,
        events.stream_hourly_traffic,
        features.stream_entity_features,
        features.stream_affinity_windows,
        recommending.stream_user_profiles,
        recommending.stream_recommendations,
        recommending.stream_recall_monitor,
    ],
    ids=lambda job: job.__name__,
)
def test_micro_batch_does_not_read_previous_batch_output(spark, awkward, tmp_path, job):
    dataset = StreamingTestDataset(awkward, tmp_path / "data")
    work_dir = tmp_path / "work"
    first_batch, second_batch = dataset.shuffled_parts(2)
    dataset.deliver(first_batch)
    job(spark, dataset.data_dir, str(work_dir))

    # Exempt the index, catalog IDs and 24 hourly aggregates, which do not grow with the feed.
    bounded_tables = {"index", "known_items", "figures"}
    part_files = (
        path
        for path in work_dir.rglob("part-*.parquet")
        if bounded_tables.isdisjoint(path.parts)
    )
    original_contents = {path: path.read_bytes() for path in part_files}
    for path in original_contents:
        path.write_text("made unreadable for this test")
    dataset.deliver(second_batch)
    job(spark, dataset.data_dir, str(work_dir))
    for path, content in original_contents.items():
        path.write_bytes(content)

    actual_df = job(spark, dataset.data_dir, str(work_dir))
    assert original_contents
    assert_tables_equal(actual_df, query_as_arrow(awkward, STREAMING_JOBS[job]))


def test_backlog_is_processed_in_bounded_batches(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(feed, "BATCH_BYTES_PER_CORE", 1)
    dataset = StreamingTestDataset(awkward, tmp_path / "data")
    work_dir = tmp_path / "work"
    job = events.stream_daily_hot_items
    assert job(spark, dataset.data_dir, str(work_dir)).isEmpty()
    for batch in dataset.shuffled_parts(4):
        dataset.deliver(batch)
    actual_df = job(spark, dataset.data_dir, str(work_dir))
    assert_tables_equal(actual_df, query_as_arrow(awkward, STREAMING_JOBS[job]))
    assert len(list(work_dir.glob("live/*/lists/*batch-*"))) == 4


def test_running_stream_picks_up_new_files(spark, awkward, tmp_path):
    dataset = StreamingTestDataset(awkward, tmp_path / "data")
    work_dir = tmp_path / "work"
    job = events.stream_hourly_traffic
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job, spark, dataset.data_dir, str(work_dir), every="200 milliseconds"
        )
        deadline = time.monotonic() + 120
        for batch_id, batch in enumerate(dataset.shuffled_parts(2)):
            dataset.deliver(batch)
            commit_path = work_dir / f"live/hourly_traffic/progress/commits/{batch_id}"
            while not (
                commit_path.exists() or future.done() or time.monotonic() > deadline
            ):
                time.sleep(0.1)
        for query in spark.streams.active:
            query.stop()
    assert_tables_equal(future.result(), query_as_arrow(awkward, STREAMING_JOBS[job]))


@pytest.mark.parametrize(
    "job",
    [
        events.stream_ingest_feed,
        features.stream_entity_features,
        recommending.stream_user_profiles,
    ],
)
def test_csv_tables_remain_readable_after_first_batch(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(feed, "BATCH_BYTES_PER_CORE", 1)
    source_dir = write_tables(
        tmp_path / "source",
        shoppers=[(7, 1, 30, 2)],
        item_catalog=[(10, 1, 2, 3)],
        behavior_feed=[
            (1, 7, 10, "pv", at(2), at(2)),
            (2, 7, 10, "cart", at(3), at(3)),
        ],
    )
    dataset = StreamingTestDataset(source_dir, tmp_path / "data")
    csv_files = {
        "user.csv": "7,1,30,2",
        "item.csv": "10,1,2,3",
        "user_behavior.csv": "",
    }
    for filename, content in csv_files.items():
        Path(dataset.data_dir, filename).write_text(content)
    dataset.deliver([0])
    dataset.deliver([1])
    assert_tables_equal(
        job(spark, dataset.data_dir), query_as_arrow(source_dir, STREAMING_JOBS[job])
    )


def test_missing_feed_or_schema_mismatch_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        events.stream_daily_hot_items(spark, str(tmp_path))
    spark.range(1).toDF("event_id").write.parquet(str(tmp_path / feed.FEED_TABLE))
    with pytest.raises(SchemaMismatch, match="received_ts"):
        events.stream_daily_hot_items(spark, str(tmp_path))


def test_invalid_events_are_quarantined_once(spark, awkward, tmp_path):
    valid_df = events.stream_ingest_feed(spark, awkward, str(tmp_path))
    quarantined_df = Table(spark, f"{tmp_path}/live/ingest/quarantine").read()
    expected_ids = query_as_arrow(
        awkward, "SELECT DISTINCT event_id FROM behavior_feed"
    )
    assert_tables_equal(
        valid_df.select("event_id").union(quarantined_df.select("event_id")),
        expected_ids,
    )


def test_recommendation_list_is_removed_after_user_interacts_with_last_item(
    spark, tmp_path
):
    source_dir = write_tables(
        tmp_path / "source",
        behavior_log=[
            (user, item, "pv", at(1)) for user in (1, 2) for item in (10, 20)
        ],
        shoppers=[(1,), (2,)],
        item_catalog=[(10,), (20,)],
        behavior_feed=[(1, 7, 10, "pv", at(2), at(2)), (2, 7, 20, "pv", at(3), at(3))],
    )
    dataset = StreamingTestDataset(source_dir, tmp_path / "data")
    work_dir = str(tmp_path / "work")
    dataset.deliver([0])
    assert rows(
        recommending.stream_recommendations(spark, dataset.data_dir, work_dir)
    ) == [(7, 1, 20, 0.91)]
    dataset.deliver([1])
    assert recommending.stream_recommendations(
        spark, dataset.data_dir, work_dir
    ).isEmpty()


def test_stream_restores_session_config_and_leaves_no_active_queries(spark, awkward):
    original_conf = spark.conf.getAll
    events.stream_daily_hot_items(spark, awkward)
    assert spark.conf.getAll == original_conf and not spark.streams.active
