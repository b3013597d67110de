"""Read the live feed and apply its micro-batches to stored tables exactly once."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    inline,
    lit,
    pmod,
    struct,
    when,
)

from shelfrank.operators.events import filter_valid_events
from shelfrank.operators.skew import salted_join
from shelfrank.plans.workspace import Workspace
from shelfrank.session import default_settings
from shelfrank.sources import folders, schemas
from shelfrank.sources.datasets import read_table
from shelfrank.sources.scratch import materialize, scratch_scope

FEED_TABLE = "behavior_feed.parquet"

# Limit micro-batch input per core so that a backlog is processed in bounded batches.
BATCH_BYTES_PER_CORE = 32 * 2**20

# Split each user's history across this many state rows to limit skew from crawlers.
NUM_HISTORY_BUCKETS = 8

# Arbitrarily late events are accepted, so state cannot expire and must be kept off-heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = Lock()


def read_feed(workspace: Workspace) -> DataFrame:
    """Read the raw feed as a stream, including duplicate and invalid events."""
    spark = workspace.spark
    path = f"{workspace.data_dir}/{FEED_TABLE}"
    if not folders.exists(spark, path):
        raise FileNotFoundError(path)
    if any(
        not name.startswith((".", "_")) for name in folders.list_directory(spark, path)
    ):
        # Validate the schema first: a stream reads a missing column as nulls, invalidating every event.
        read_table(spark, path, schemas.FEED_SCHEMA)
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(schemas.FEED_SCHEMA).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # A glob pattern matches either a single file or a directory of incoming files.
    return reader.parquet(f"{workspace.data_dir}/{{{FEED_TABLE}}}")


def read_valid_feed(workspace: Workspace) -> DataFrame:
    """Stream valid events, including duplicates. Stateless, and sufficient for min/max aggregates."""
    return filter_valid_events(read_feed(workspace))


def read_deduplicated_feed(workspace: Workspace) -> DataFrame:
    """Stream valid events, deduplicated by ``event_id``."""
    return read_valid_feed(workspace).dropDuplicates(["event_id"])


def join_catalog(workspace: Workspace, events: DataFrame) -> DataFrame:
    """Join streaming events with item attributes, salting the hot keys in the current feed snapshot."""
    snapshot_df = workspace.spark.read.schema(schemas.FEED_SCHEMA).parquet(
        f"{workspace.data_dir}/{FEED_TABLE}"
    )
    event_keys_df = snapshot_df.select("event_id", "item_id")
    return salted_join(events, origin=event_keys_df, item_id=workspace.training.items)


def read_initial_state_stream(
    workspace: Workspace, name: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read a stage as a stream that emits all rows in the first batch, to initialise state."""
    schema = workspace.stage(name, build).schema
    return workspace.spark.readStream.schema(schema).parquet(
        workspace.table(name).location()
    )


def get_item_bucket() -> Column:
    """Return the hash bucket of ``item_id`` within a user's history."""
    return pmod(F.hash("item_id"), lit(NUM_HISTORY_BUCKETS))


def accumulate_user_histories(entries_df: DataFrame) -> DataFrame:
    """Emit all distinct entries seen so far for each user with a new entry in the micro-batch.

    ``entries_df`` must have ``user_id`` and ``item_id`` columns. State is looked up by key, so a
    batch never reads other users' histories. Each entry is stored in one bucket but triggers an
    update of all the user's buckets, so that the full history is emitted.
    """
    buckets = explode(lit(list(range(NUM_HISTORY_BUCKETS))))
    is_item_bucket = col("lane") == get_item_bucket()
    entry_set = collect_set(
        when(is_item_bucket, struct(*entries_df.drop("user_id").columns))
    )
    bucketed_df = (
        entries_df.withColumn("lane", buckets)
        .groupBy("user_id", "lane")
        .agg(entry_set.alias("kept"))
    )
    return bucketed_df.select("user_id", inline("kept"))


def consume_micro_batches(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    every: str | None = None,
) -> None:
    """Call ``process_batch(batch_df, tag)`` with the new or updated rows of each micro-batch.

    Progress is checkpointed in the work directory. On restart, Spark replays the unfinished batch
    with the same tag, and tables skip writes they have already committed. Returns once all
    available input is processed, unless ``every`` sets a trigger interval such as ``"1 minute"``.

    Scratch data created by ``process_batch`` is deleted after each batch, so load inputs beforehand.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch commits its state even if ``process_batch`` is a no-op, and
        # moves it out of the streaming session, where adaptive query execution is disabled.
        with scratch_scope():
            process_batch(
                materialize(batch_df, into=workspace.spark), f"batch-{batch_id}"
            )

    checkpoint_dir = f"{workspace.root}/live/{name}/progress"
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(handle_batch)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _query_start_lock, default_settings(workspace.spark, STATE_STORE_CONF):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not folders.list_directory(workspace.spark, f"{checkpoint_dir}/commits"):
        # No input has arrived yet. Process an empty batch so the output tables exist for readers.
        process_batch(workspace.spark.createDataFrame([], stream_df.schema), "no-batch")
