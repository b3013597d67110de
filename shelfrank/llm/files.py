"""Task-side file output to a shared folder, for formats that Spark has no writer for.

Each task attempt writes uniquely named files and reports them as rows. Spark commits those rows as
the folder's manifest, so files from failed or speculative attempts are never read.
"""

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, lit

from shelfrank.sources import folders

_MANIFEST_FILE = "manifest.parquet"
_BUFFER_BYTES = 1 << 20
_BYTES_PER_TASK = 16 << 20


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a file in a fully qualified ``folder`` and return its name and output stream."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    name = f"{uuid.uuid4().hex}{suffix}"
    return name, filesystem.open_output_stream(f"{path}/{name}", None, _BUFFER_BYTES)


def open_file(location: str) -> pa.NativeFile:
    """Open the file at a fully qualified ``location`` for random-access reads."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def commit(manifest: DataFrame, folder: str) -> None:
    """Write ``manifest``, which triggers the tasks that write the files it lists.

    ``manifest`` must have ``file`` and ``file_bytes`` columns. If the folder is already committed,
    this fails before any task runs.
    """
    manifest.write.parquet(f"{folder}/{_MANIFEST_FILE}")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of ``folder`` and add each file's fully qualified ``location``."""
    location = concat(lit(f"{folders.qualify_path(spark, folder)}/"), "file")
    return spark.read.parquet(f"{folder}/{_MANIFEST_FILE}").withColumn(
        "location", location
    )


def repartition_by_file_size(listing: DataFrame) -> DataFrame:
    """Repartition a file listing based on its total ``file_bytes``, not its own small size."""
    num_files, total_bytes = listing.agg(count("*"), F.sum("file_bytes")).first()
    parallelism = listing.sparkSession.sparkContext.defaultParallelism
    return listing.repartition(
        max(1, min(num_files, max(parallelism, (total_bytes or 0) // _BYTES_PER_TASK)))
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    # Hadoop's S3 connector uses the s3a:// scheme, while PyArrow expects s3://.
    return fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )
