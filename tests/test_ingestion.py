"""Tests for quarantining, schema validation, CSV datasets and idempotent loads."""

import os
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfrank.plans import histories, ingestion
from shelfrank.plans.workspace import Workspace
from shelfrank.sources import delivery, folders, schemas
from shelfrank.sources.tables import Table
from tests import samples
from tests.support import assert_tables_equal, rows, write_tables


def list_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*"))


def test_every_input_line_is_accepted_or_quarantined(spark, awkward, tmp_path):
    accepted = ingestion.ingest_behavior_files(spark, awkward, str(tmp_path))
    rejected = rows(Table(spark, f"{tmp_path}/quarantine/user_behavior.csv").read())
    input_lines = [
        line
        for line in samples.make_edge_case_dataset()["csv_lines"]
        if "behavior" in line[1]
    ]
    assert accepted.count() + len(rejected) == len(input_lines)
    assert {
        ("", "field_count"),
        ("user_id,item_id,behavior,ts", "malformed_user_id"),
        ("1,2,pv,3.0", "malformed_ts"),
        ("1,,pv,3", "null_field"),
        ("1,2,PV,3", "bad_behavior"),
        ("1,2,pv,-1", "bad_ts"),
    } <= set(rejected)


def test_every_log_row_is_prepared_or_quarantined(spark, awkward, tmp_path):
    prepared = ingestion.prepare_event_log(spark, awkward, str(tmp_path))
    rejected = Table(spark, f"{tmp_path}/quarantine/events").read()
    assert prepared.count() + rejected.count() == len(
        samples.make_edge_case_dataset()["behavior_log"]
    )


@pytest.mark.parametrize(
    "job",
    [
        ingestion.ingest_behavior_files,
        ingestion.ingest_user_and_item_files,
        ingestion.merge_catalogs,
        ingestion.merge_shoppers,
        ingestion.append_logs,
        histories.extend_item_codes,
    ],
)
def test_rerun_is_idempotent_and_writes_no_files(spark, awkward, tmp_path, job):
    first_run = job(spark, awkward, str(tmp_path)).toArrow()
    files_before = list_files(tmp_path)
    assert_tables_equal(job(spark, awkward, str(tmp_path)), first_run)
    assert list_files(tmp_path) == files_before


@pytest.mark.parametrize(
    "job", [ingestion.ingest_behavior_files, ingestion.append_logs]
)
def test_duplicate_delivery_adds_no_rows(spark, awkward, tmp_path, job):
    duplicate_dir = shutil.copytree(awkward, tmp_path / "sent-again")
    first_run = job(spark, awkward, str(tmp_path / "work")).toArrow()
    assert_tables_equal(
        job(spark, str(duplicate_dir), str(tmp_path / "work")), first_run
    )


def test_later_delivery_appends_events_and_upserts_users(spark, tmp_path):
    work_dir = str(tmp_path / "work")
    page_view = ("user_behavior.csv", "1,2,pv,3")
    deliveries = {
        "monday": [page_view, ("user.csv", "1,0,20,1"), ("user.csv", "2,,,")],
        "tuesday": [
            page_view,
            ("user_behavior.csv", "1,2,buy,4"),
            ("user.csv", "1,1,,2"),
        ],
    }
    for name, lines in deliveries.items():
        numbered_lines = [
            (line_number, *line) for line_number, line in enumerate(lines)
        ]
        data_dir = write_tables(tmp_path / name, csv_lines=numbered_lines)
        events = ingestion.ingest_behavior_files(spark, data_dir, work_dir)
        records = ingestion.ingest_user_and_item_files(spark, data_dir, work_dir)
    assert rows(events) == [(1, 2, "buy", 4, 0), (1, 2, "pv", 3, 0), (1, 2, "pv", 3, 0)]
    assert rows(records, "id", "sex", "age", "ability") == [
        (1, 1, None, 2),
        (2, None, None, None),
    ]


def test_each_delivered_file_is_deduplicated_by_its_own_content(spark, tmp_path):
    work_dir = str(tmp_path / "work")
    page_views = [("user_behavior.csv", "1,2,pv,3")] * 2
    user_age_20 = ("user.csv", "1,0,20,1")
    user_age_70 = ("user.csv", "1,0,70,1")
    deliveries = {
        "first": [*page_views, user_age_20, user_age_70],
        "corrected": [user_age_70, user_age_20, *page_views],
    }
    for name, lines in deliveries.items():
        numbered_lines = [
            (line_number, *line) for line_number, line in enumerate(lines)
        ]
        data_dir = write_tables(tmp_path / name, csv_lines=numbered_lines)
        events = ingestion.ingest_behavior_files(spark, data_dir, work_dir)
        records = ingestion.ingest_user_and_item_files(spark, data_dir, work_dir)
    assert rows(events) == [(1, 2, "pv", 3, 0)] * 2
    assert rows(records, "id", "age") == [(1, 20)]


def test_wrong_column_type_raises_schema_mismatch(spark, tmp_path):
    data_dir = write_tables(tmp_path, **samples.small_shop())
    pq.write_table(pa.table({"user_id": ["1"]}), tmp_path / "shoppers.parquet")
    with pytest.raises(
        schemas.SchemaMismatch, match="user_id should be bigint but is string"
    ):
        ingestion.prepare_event_log(spark, data_dir)


def write_csv_dataset(folder: Path, *tables: list[tuple]) -> str:
    folder.mkdir()
    for file_name, table in zip(
        (delivery.EVENT_FILE, delivery.USER_FILE, delivery.ITEM_FILE), tables
    ):
        lines = [",".join(map(str, row)).replace("None", "") for row in table]
        (folder / file_name).write_text("\r\n".join([*lines, "a stray line"]))
    return str(folder)


def test_csv_dataset_matches_parquet_dataset(spark, small_shop, tmp_path):
    write_csv_dataset(tmp_path / "training", *samples.small_shop().values())
    assert_tables_equal(
        ingestion.prepare_event_log(spark, str(tmp_path)),
        ingestion.prepare_event_log(spark, small_shop),
    )


def test_directory_fingerprint_changes_only_when_files_change(spark, tmp_path):
    part_file = tmp_path / "day=1" / "part-0"
    part_file.parent.mkdir()
    part_file.write_text("first")
    initial_fingerprint = folders.fingerprint(spark, str(tmp_path))
    os.utime(tmp_path, (0, 0))
    assert folders.fingerprint(spark, str(tmp_path)) == initial_fingerprint
    part_file.write_text("second")
    assert folders.fingerprint(spark, str(tmp_path)) != initial_fingerprint


def test_keeps_latest_record_when_file_is_split_across_partitions(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4KB"})
    (tmp_path / "user.csv").write_text(
        "\n".join(f"{n % 3},0,{n},1" for n in range(3000))
    )
    lines = delivery.read_lines(spark, str(tmp_path / "user.csv"))
    assert lines.select("place.block").distinct().count() > 3
    users = delivery.get_latest_records(
        delivery.parse_records(lines, schemas.USERS_SCHEMA), schemas.USERS_SCHEMA
    )
    assert rows(users, "user_id", "age") == [(0, 2997), (1, 2998), (2, 2999)]


def test_downstream_stages_read_prepared_events(spark, small_shop):
    workspace = Workspace(spark, small_shop)
    ingestion.get_or_build_prepared_events(workspace)
    assert all(
        "/events/" in path for path in workspace.training.history(15).inputFiles()
    )
