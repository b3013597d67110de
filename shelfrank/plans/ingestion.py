"""Jobs that load, validate and merge the input tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit
from pyspark.sql.types import StructType

from shelfrank.concurrency import run_concurrently
from shelfrank.functions import clock
from shelfrank.operators import events as log
from shelfrank.operators.merging import get_changed_rows, classify_upserts
from shelfrank.operators.skew import add_row_numbers
from shelfrank.plans.workspace import PreparedDataset, Workspace
from shelfrank.sources import delivery, folders, schemas
from shelfrank.sources.datasets import read_table
from shelfrank.sources.scratch import materialize
from shelfrank.sources.tables import Table, compute_content_hash


def _land_raw_file(
    workspace: Workspace, file_name: str, ordered: bool
) -> tuple[DataFrame, str]:
    """Write a raw file to the landing zone and return its lines and a content-hash tag.

    If ``ordered`` is true, the hash also covers the line order.
    """
    spark = workspace.spark
    path = f"{workspace.data_dir}/csv_lines.parquet"
    raw_df = read_table(spark, path, schemas.DELIVERY_LINES_SCHEMA)
    file_df = raw_df.filter(col("file_name") == file_name)
    tag = compute_content_hash(
        (add_row_numbers(file_df, ["line_id"], "place") if ordered else file_df).drop(
            "line_id"
        )
    )
    lines = delivery.select_file_lines(raw_df, file_name, ordered)
    landing_table = workspace.table(
        f"landing/{tag}/{file_name}", file_format="text"
    ).replace(lines, tag)
    return delivery.read_lines(spark, landing_table.location()), tag


def ingest_behavior_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load a raw behaviour file into the typed event table, quarantining invalid lines.

    Every line is written to exactly one of the two tables. Reloading the same file is a no-op.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    lines, tag = _land_raw_file(workspace, delivery.EVENT_FILE, ordered=False)
    parsed_df = delivery.parse_lines(lines.drop("place"), schemas.EVENTS_SCHEMA)
    checked_df = parsed_df.withColumn(
        "fault", coalesce("fault", log.get_first_error_reason())
    )
    valid_df = checked_df.filter(isnull("fault")).select(*schemas.EVENTS_SCHEMA.names)
    events_table = workspace.table("ingested/events", partition_by=["day"])
    quarantine_table = workspace.table(f"quarantine/{delivery.EVENT_FILE}")
    run_concurrently(
        spark,
        [
            lambda: events_table.append(valid_df.withColumn("day", clock.day()), tag),
            lambda: quarantine_table.append(
                delivery.get_rejected_lines(checked_df), tag
            ),
        ],
    )
    return events_table.read()


def _ingest_records(
    workspace: Workspace, kind: str, file_name: str, schema: StructType
) -> DataFrame:
    key_col = schema.names[0]
    lines, tag = _land_raw_file(workspace, file_name, ordered=True)
    parsed_df = delivery.parse_records(lines, schema)
    workspace.table(f"quarantine/{file_name}").append(
        delivery.get_rejected_lines(parsed_df), tag
    )
    table = workspace.table(f"ingested/{kind}s", key=[key_col])
    stored_df = table.upsert(delivery.get_latest_records(parsed_df, schema), tag).read()
    return stored_df.withColumnRenamed(key_col, "id").select(
        lit(kind).alias("kind"), "*"
    )


def ingest_user_and_item_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load raw user and item files into tables, keeping the last valid record for each id."""
    workspace = Workspace(spark, data_dir, work_dir)
    users, items = run_concurrently(
        spark,
        [
            partial(
                _ingest_records,
                workspace,
                "user",
                delivery.USER_FILE,
                schemas.USERS_SCHEMA,
            ),
            partial(
                _ingest_records,
                workspace,
                "item",
                delivery.ITEM_FILE,
                schemas.ITEMS_SCHEMA,
            ),
        ],
    )
    return users.unionByName(items, allowMissingColumns=True)


def get_or_build_prepared_events(workspace: Workspace) -> DataFrame:
    """Stage: validate, weight and enrich the training events for downstream stages to read."""
    training = workspace.training
    raw_events, users, items = training.check()

    def prepare_events() -> DataFrame:
        encoded_df = log.one_hot_encode_behavior(log.add_time_buckets(training.events))
        return log.enrich_with_attributes(
            log.add_time_decay_weights(encoded_df, training.ramp), users, items
        ).drop("points")

    prepared_df, _ = run_concurrently(
        workspace.spark,
        [
            lambda: workspace.stage("events", prepare_events, partition_by=["day"]),
            lambda: workspace.stage(
                "quarantine/events", lambda: log.filter_invalid_events(raw_events)
            ),
        ],
    )
    training.read_events_from(prepared_df)
    return prepared_df


def prepare_event_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the validated, time-weighted and enriched training log; quarantine invalid rows."""
    return get_or_build_prepared_events(Workspace(spark, data_dir, work_dir))


def merge_catalogs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the serving catalog into the stored catalog and report each item's merge outcome.

    Only new and changed rows are written. Items missing from the serving catalog are retained.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    key = ["item_id"]
    incoming_df = workspace.serving.items
    table = workspace.table("merged/items", key=key).replace(
        workspace.training.items, "initial"
    )
    tag = folders.fingerprint(spark, workspace.serving.items_path)
    outcomes_df = materialize(
        classify_upserts(table.read(before=tag), incoming_df, key)
    )
    table.upsert(outcomes_df.filter(col("outcome") != "unchanged").drop("outcome"), tag)
    merged_df = table.read().join(outcomes_df.select(*key, "outcome"), key, "left")
    return merged_df.fillna({"outcome": "retained"})


def merge_shoppers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the serving users into the stored user table, marking them as ``is_target``."""
    workspace = Workspace(spark, data_dir, work_dir)
    key = ["user_id"]
    table = workspace.table("merged/users", key=key)
    table.replace(
        workspace.training.users.withColumn("is_target", lit(False)), "initial"
    )
    incoming_df = workspace.serving.users.withColumn("is_target", lit(True))
    tag = folders.fingerprint(spark, workspace.serving.users_path)
    return table.upsert(get_changed_rows(table.read(), incoming_df, key), tag).read()


def append_log(table: Table, dataset_name: str, dataset: PreparedDataset) -> None:
    """Append a dataset's valid events, unless an identical log was already appended."""
    events_df = dataset.events.select(lit(dataset_name).alias("dataset"), "*")
    table.append(events_df, f"{dataset_name}-{compute_content_hash(events_df)}")


def append_logs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append both logs to one event table exactly once, preserving duplicate events.

    Both logs are validated against the same schema. The second append is submitted twice to
    simulate a scheduler retry; the retry finds its tag in the table and writes nothing.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    table = workspace.table("merged/events", partition_by=["day"])
    append_log(table, "training", workspace.training)
    append_log(table, "serving", workspace.serving)
    reopened_table = Table(spark, table.path, partition_by=["day"])
    append_log(reopened_table, "serving", workspace.serving)
    return reopened_table.read()
