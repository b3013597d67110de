"""Scratch storage for intermediate results, on shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from shelfrank.session import default_settings
from shelfrank.sources.folders import ManagedDirectory

_active_scratch_dirs: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory configured by ``spark.checkpoint.dir``.

    Only local mode may omit it, falling back to a temporary directory deleted when Python exits.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="shelfrank-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def create_session_dir(spark: SparkSession) -> ManagedDirectory:
    """Create a directory that is deleted when Spark exits."""
    return ManagedDirectory(
        spark, f"{get_checkpoint_root(spark).rstrip('/')}/shelfrank-{uuid.uuid4().hex}"
    )


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory deleted when Spark exits or the enclosing :func:`scratch_scope` ends."""
    scratch_dir = create_session_dir(spark)
    if (scope_dirs := _active_scratch_dirs.get()) is not None:
        scope_dirs.append(scratch_dir)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block, so long streams do not accumulate them."""
    created_dirs: list[ManagedDirectory] = []
    token = _active_scratch_dirs.set(created_dirs)
    try:
        yield
    finally:
        _active_scratch_dirs.reset(token)
        for scratch_dir in created_dirs:
            scratch_dir.remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes a step's shuffle files once its result is written.

    Otherwise they remain until garbage collection, and a job needs disk for all its steps at once.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    return default_settings(spark, cleanup_conf)


def materialize(df: DataFrame, into: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet on shared storage and return a DataFrame that reads it back.

    Besides truncating the lineage, this gives downstream joins accurate size statistics and
    enables column pruning, neither of which an RDD checkpoint does. Pass ``into`` to read the
    result in another session.
    """
    spark = into or df.sparkSession
    return _stored(df, create_scratch_dir(spark), spark)


def releases_scratch(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``step`` to materialize its result and then delete its intermediate scratch data.

    The first argument of ``step`` must be a DataFrame.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        output_dir = create_scratch_dir(df.sparkSession)
        with scratch_scope():
            return _stored(step(df, *args, **kwargs), output_dir, df.sparkSession)

    return wrapper


def iterate_with_cleanup(
    step: Callable[..., tuple], state: tuple, num_iterations: int
) -> tuple:
    """Apply ``step`` iteratively, deleting each iteration's scratch data once the next completes.

    ``step`` must materialize everything it returns.
    """
    outer_scope_dirs = _active_scratch_dirs.get()
    previous_dirs = []
    for _ in range(num_iterations):
        created_dirs: list[ManagedDirectory] = []
        token = _active_scratch_dirs.set(created_dirs)
        try:
            state = step(*state)
        finally:
            _active_scratch_dirs.reset(token)
            if outer_scope_dirs is not None:
                outer_scope_dirs.extend(created_dirs)
        for scratch_dir in previous_dirs:
            scratch_dir.remove()
        previous_dirs = created_dirs
    return state


def _stored(df: DataFrame, folder: str, spark: SparkSession) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")
