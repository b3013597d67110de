"""Helpers for running this package's Python code in Spark tasks on size-bounded Arrow batches."""

import io
import pickle
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from importlib import resources
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.concurrency import get_path_lock
from shelfrank.llm.arrays import slice_by_weight
from shelfrank.sources import folders
from shelfrank.sources.scratch import create_session_dir

Batches = Iterator[pa.RecordBatch]

MAX_BROADCAST_BYTES = 512 << 20
SLICE_BYTES = 2 << 20
ROWS_PER_TASK = 10_000

_PACKAGE_NAME = __name__.partition(".")[0]
_ARCHIVE_NAME = f"{_PACKAGE_NAME}-sources.zip"


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Iterable]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield the columns of ``schema``, batch by batch."""
    with get_path_lock(_ARCHIVE_NAME):
        _ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in map(list, func(batch for batch in batches if batch.num_rows)):
            if columns:
                yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def filter_batches(
    df: DataFrame, column: Column, predicate: Callable[[pa.Array], Iterable[bool]]
) -> DataFrame:
    """Keep the rows whose ``column`` satisfies ``predicate``. No other column leaves the JVM."""
    with get_path_lock(_ARCHIVE_NAME):
        _ship_library(df.sparkSession)

    @arrow_udf("boolean")
    def is_accepted(values: pa.Array) -> pa.Array:
        return pa.array(predicate(values), pa.bool_())

    return df.where(is_accepted(column))


def partition_by_row_count(
    df: DataFrame, row_count: int, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Coalesce ``df`` to about one partition per ``rows_per_task`` rows to limit task overhead.

    The session's partition count is sized for the corpus; edge and collision data is far smaller.
    """
    return df.coalesce(1 + row_count // rows_per_task)


def slice_batches(
    batches: Batches, column: str, max_bytes: int = SLICE_BYTES
) -> Batches:
    """Slice batches to about ``max_bytes`` of a string or binary column. Values are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in slice_by_weight(sizes, max_bytes):
            yield batch[row_slice]


def tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of a batch as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns))


def broadcast_with_size_check(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a model or vocabulary, raising if its pickled size exceeds the limit."""
    if (size := len(pickle.dumps(value))) > MAX_BROADCAST_BYTES:
        raise ValueError(f"{size} bytes are too many to send to every executor")
    return spark.sparkContext.broadcast(value)


@cache
def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed."""
    if any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        pending = [(_PACKAGE_NAME, resources.files(_PACKAGE_NAME))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = folders.qualify_path(
        spark, f"{create_session_dir(spark).path}/{_ARCHIVE_NAME}"
    )
    folders.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
