"""Helpers for writing small datasets and comparing results."""

import inspect
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfrank.sources import folders, schemas

TABLE_SCHEMAS = {
    "behavior_log": schemas.EVENTS_SCHEMA,
    "shoppers": schemas.USERS_SCHEMA,
    "item_catalog": schemas.ITEMS_SCHEMA,
    "serving_log": schemas.EVENTS_SCHEMA,
    "serving_shoppers": schemas.USERS_SCHEMA,
    "serving_catalog": schemas.ITEMS_SCHEMA,
    "behavior_feed": schemas.FEED_SCHEMA,
    "csv_lines": schemas.DELIVERY_LINES_SCHEMA,
}


def get_shared_data_dir(scale_factor: str) -> str:
    """Return the directory of the shared test tables for the given scale factor."""
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(folder, scale_factor)


def at(day: int, hour: int = 0) -> int:
    """Return the ``ts`` value, in seconds, for the given day and hour."""
    return day * 86400 + hour * 3600


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in rows.get(name, [])]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_job(
    job: Callable, spark: SparkSession, data_dir: str, work_dir: Path | str
) -> DataFrame:
    """Run a job, passing ``work_dir`` only if the job accepts it."""
    accepts_work_dir = "work_dir" in inspect.signature(job).parameters
    return (
        job(spark, data_dir, str(work_dir))
        if accepts_work_dir
        else job(spark, data_dir)
    )


class Stopped(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stop_before_commit(*path_parts: str) -> Iterator[None]:
    """Simulate a crash after the data is written but before the commit marker is.

    Only writes whose path contains all of ``path_parts`` are affected.
    """
    original_write_text = folders.write_text

    def write_text_or_fail(spark: SparkSession, path: str, text: str = "") -> None:
        if path.endswith("_COMMITTED") and all(part in path for part in path_parts):
            raise Stopped(path)
        original_write_text(spark, path, text)

    with patch.object(folders, "write_text", write_text_or_fail):
        yield


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by the jobs that ``action`` runs in a local session."""
    metric_sources = (
        spark.sparkContext._jsc.sc().env().metricsSystem().getSourcesByName("executor")
    )
    counter = metric_sources.head().metricRegistry().counter("shuffleBytesWritten")
    bytes_before = counter.getCount()
    action()
    return counter.getCount() - bytes_before


def compute_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute the area under the ROC curve from the ranks of the positive examples."""
    num_positives = (labels == 1).sum()
    num_negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].mean() - (num_positives + 1) / 2) / num_negatives


def query_as_arrow(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def query_as_pandas(data_dir: str, query: str) -> pd.DataFrame:
    """Return the result of :func:`query_as_arrow` as a pandas DataFrame."""
    return query_as_arrow(data_dir, query).to_pandas()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as a sorted list of tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    records = [tuple(row) for row in selected_df.collect()]
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def group_items_by_user(df: DataFrame) -> dict[int, list[int]]:
    """Return each user's items in position order, asserting positions are consecutive from 1."""
    items_by_user: dict[int, list[int]] = {}
    for user, position, item in rows(df, "user_id", "position", "item_id"):
        items_by_user.setdefault(user, []).append(item)
        assert position == len(items_by_user[user])
    return items_by_user


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order.

    Floating-point columns are compared with a relative tolerance of 1e-9.
    """
    actual, expected = (
        _sort_table(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.type == expected_col.type or pa.types.is_list(
            actual_col.type
        ), name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            assert (
                next((pair for pair in pairs if pair[0] != pair[1]), None) is None
            ), name


def _sort_table(table: pa.Table) -> pa.Table:
    excluded_type_checks = (pa.types.is_floating, pa.types.is_list)
    sort_keys = [
        field.name
        for field in table.schema
        if not any(check(field.type) for check in excluded_type_checks)
    ]
    return (
        table.sort_by([(key, "ascending") for key in sort_keys]) if sort_keys else table
    )
