"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so paths may be on HDFS, an object store or a shared mount.
"""

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that it resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file. Fails if the file already exists."""
    write_bytes(spark, path, text.encode())


def move_and_overwrite(spark: SparkSession, file: str, path: str) -> None:
    """Rename a fully written ``file`` to ``path``, overwriting any existing file."""
    fs, target_path = _resolve_hadoop_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(
        hadoop.Path(qualify_path(spark, file)), fs.makeQualified(target_path), options
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file, such as settings or a model, as bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    return read_bytes(spark, path).decode(errors="replace")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a short hash of a file's or directory's metadata, without reading its contents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    metadata = [status.getPath().toString()]
    if status.isFile():
        metadata += [status.getLen(), status.getModificationTime()]
    else:
        # Directory modification times are unreliable on object stores, so use per-file metadata.
        files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        metadata += files_df.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
    return hashlib.sha256(repr(metadata).encode()).hexdigest()[:16]


class ManagedDirectory:
    """A directory created by this process and therefore safe to delete. Deleted on Spark exit."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _resolve_hadoop_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)
