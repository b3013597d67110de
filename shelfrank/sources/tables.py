"""Versioned tables on plain files, with atomic overwrite, append and upsert.

Every write goes to a new subdirectory, ``commit=<number>.<kind>.<tag>``, and is committed only
once its marker file exists. An interrupted job therefore leaves the table unchanged, and a job
can read a table while writing its next version. Writes with a ``tag`` are idempotent, which
makes retries and replayed micro-batches safe. Nothing is ever deleted, and a table supports only
one writer at a time.
"""

import json
import logging
import time
from collections.abc import Callable, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, xxhash64
from pyspark.sql.types import StructType

from shelfrank.sources import folders
from shelfrank.sources.schemas import enforce_schema
from shelfrank.sources.scratch import materialize

_logger = logging.getLogger(__name__)

# Upserts are merged on read. At this interval they are compacted into a new snapshot if their size
# has reached this fraction of the last one, keeping rewrite cost proportional to the changes.
UPSERTS_PER_VERSION = 16
_COMPACTION_RATIO = 0.25

_COMMIT_MARKER = "_COMMITTED"
_LAYOUT_FILE = "_layout.json"
_FORMAT_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "csv": {"header": True},
    "text": {},
}


def compute_content_hash(rows: DataFrame) -> str:
    """Return a content-based commit tag, so a duplicate delivery is detected even if renamed."""
    row_hash = xxhash64(*rows.columns).cast("decimal(38, 0)")
    row_count, hash_sum = rows.agg(count("*"), F.sum(row_hash)).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"


class _Commit(NamedTuple):
    number: int
    kind: str
    tag: str

    @classmethod
    def of_folder(cls, dir_name: str) -> "_Commit":
        number, kind, tag = dir_name.removeprefix("commit=").split(".", 2)
        return cls(int(number), kind, tag)

    @property
    def folder(self) -> str:
        return f"commit={self.number:08d}.{self.kind}.{self.tag}"


class _TableLayout(NamedTuple):
    schema: StructType
    key: list[str]
    file_format: str


class Table:
    """A versioned table stored in the directory ``path``.

    ``key`` lists the columns that :meth:`upsert` matches rows on. Each commit stores the schema,
    key and format, so readers need only the path and new rows are validated against the schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._partition_by = list(partition_by)
        self._format = file_format
        commit_dirs = [
            name
            for name in folders.list_directory(spark, path)
            if name.startswith("commit=")
        ]
        self._attempts = sorted(_Commit.of_folder(name) for name in commit_dirs)
        self._has_marker: dict[_Commit, bool] = {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._newest() is not None

    def holds(self, tag: str | None) -> bool:
        """Return whether a write with this tag has been committed."""
        return any(
            self._is_finished(attempt)
            for attempt in self._attempts
            if attempt.tag == tag
        )

    def location(self) -> str:
        """Return the directory of the latest commit."""
        return f"{self.path}/{self._current()[-1].folder}"

    def replace(self, df: DataFrame, tag: str | None = None) -> "Table":
        """Overwrite the table with ``df``."""
        return self._store("full", df, df.schema, tag)

    def replace_files(self, write_fn: Callable[[str], None]) -> "Table":
        """Overwrite with the files, such as a model, that ``write_fn`` saves to the given path."""
        return self._commit("full", write_fn, None)

    def append(self, df: DataFrame, tag: str) -> "Table":
        """Append the rows of ``df``."""
        if self.key:
            raise ValueError(f"{self.path} has a key; upsert into it")
        if not self.exists():
            return self.replace(df, tag)
        schema = self._layout(self._newest()).schema
        return self._store("append", enforce_schema(df, schema, self.path), schema, tag)

    def upsert(
        self, df: DataFrame, tag: str | None = None, clear: DataFrame | None = None
    ) -> "Table":
        """Replace all rows for each key in ``df``, and delete keys that appear only in ``clear``.

        Only the changes are written, so the cost scales with their size rather than the table's.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        if not self.exists():
            return self.replace(df, tag)
        schema = self._layout(self._newest()).schema
        changes_df = enforce_schema(df, schema, self.path).withColumn(
            "_live", lit(True)
        )
        if clear is not None:
            tombstones_df = clear.select(*self.key, lit(False).alias("_live"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._store("upsert", changes_df, schema, tag)
        base_dir, *upsert_dirs = (
            f"{self.path}/{commit.folder}" for commit in self._current()
        )
        if upsert_dirs and len(upsert_dirs) % UPSERTS_PER_VERSION == 0:
            changed_bytes = sum(
                folders.size(self.spark, upsert_dir) for upsert_dir in upsert_dirs
            )
            if changed_bytes >= _COMPACTION_RATIO * folders.size(self.spark, base_dir):
                self.replace(self.read())
        return self

    def accumulate(
        self, rows: DataFrame, tag: str, **agg_fns: Callable[[str], Column]
    ) -> "Table":
        """Aggregate ``rows`` with existing rows by key, using per-column functions, and upsert."""
        if self.holds(tag):
            return self
        agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()]
        totals_df = rows.groupBy(*self.key).agg(*agg_exprs)
        if self.exists():
            incoming_df = materialize(totals_df)
            existing_df = self.read().join(incoming_df, self.key, "left_semi")
            totals_df = (
                incoming_df.unionByName(existing_df).groupBy(*self.key).agg(*agg_exprs)
            )
        return self.upsert(totals_df, tag)

    def read(self, before: str | None = None) -> DataFrame:
        """Read the latest version of the table, or the one before the commit tagged ``before``."""
        active_commits = self._current(before)
        upsert_commits = [
            commit for commit in active_commits if commit.kind == "upsert"
        ]
        schema, key, file_format = self._layout(active_commits[-1])

        def read_commits(commits: list[_Commit], read_schema: StructType) -> DataFrame:
            paths = [f"{self.path}/{commit.folder}" for commit in commits]
            options = {"basePath": self.path, **_FORMAT_OPTIONS[file_format]}
            return self.spark.read.load(paths, file_format, read_schema, **options)

        base_df = read_commits(
            [commit for commit in active_commits if commit not in upsert_commits],
            schema,
        )
        if not upsert_commits:
            return base_df.select(*schema.names)
        changes_df = read_commits(
            upsert_commits, StructType(list(schema)).add("_live", "boolean")
        )
        latest_commits_df = changes_df.groupBy(*key).agg(
            F.max("commit").alias("commit")
        )
        if len(upsert_commits) > 1:
            changes_df = changes_df.join(
                latest_commits_df, [*key, "commit"], "left_semi"
            )
        unchanged_df = base_df.join(latest_commits_df, key, "left_anti").select(
            *schema.names
        )
        return unchanged_df.unionByName(
            changes_df.filter("_live").select(*schema.names)
        )

    def superseded(self) -> list[str]:
        """Return commit directories with obsolete data. Their markers still ensure idempotency."""
        older_attempts = self._attempts[: self._attempts.index(self._current()[0])]
        return [
            f"{self.path}/{commit.folder}"
            for commit in filter(self._is_finished, older_attempts)
        ]

    def _is_finished(self, attempt: _Commit) -> bool:
        """Check the commit marker lazily, so a long history costs only a directory listing."""
        if attempt not in self._has_marker:
            marker_path = f"{self.path}/{attempt.folder}/{_COMMIT_MARKER}"
            self._has_marker[attempt] = folders.exists(self.spark, marker_path)
        return self._has_marker[attempt]

    def _newest(self) -> _Commit | None:
        return next(filter(self._is_finished, reversed(self._attempts)), None)

    def _current(self, before: str | None = None) -> list[_Commit]:
        """Return the latest full snapshot and the commits after it, oldest first."""
        prior_attempts = takewhile(
            lambda attempt: attempt.tag != before or not self._is_finished(attempt),
            self._attempts,
        )
        newest_first = []
        for commit in filter(self._is_finished, reversed(list(prior_attempts))):
            newest_first.append(commit)
            if commit.kind == "full":
                break
        if not newest_first:
            raise FileNotFoundError(f"no finished write in {self.path}")
        return newest_first[::-1]

    def _layout(self, commit: _Commit) -> _TableLayout:
        path = f"{self.path}/{commit.folder}/{_LAYOUT_FILE}"
        layout = json.loads(folders.read_text(self.spark, path))
        return _TableLayout(
            StructType.fromJson(layout["schema"]), layout["key"], layout["format"]
        )

    def _store(
        self, kind: str, df: DataFrame, schema: StructType, tag: str | None
    ) -> "Table":
        def write_files(commit_dir: str) -> None:
            options = _FORMAT_OPTIONS[self._format]
            df.write.save(
                commit_dir, self._format, partitionBy=self._partition_by, **options
            )
            layout = {
                "schema": schema.jsonValue(),
                "key": self.key,
                "format": self._format,
            }
            folders.write_text(
                self.spark, f"{commit_dir}/{_LAYOUT_FILE}", json.dumps(layout)
            )

        return self._commit(kind, write_files, tag)

    def _commit(
        self, kind: str, write_fn: Callable[[str], None], tag: str | None
    ) -> "Table":
        if self.holds(tag):
            _logger.info("%s already holds %s", self.path, tag)
            return self
        commit_number = self._attempts[-1].number + 1 if self._attempts else 1
        commit = _Commit(commit_number, kind, tag or "untagged")
        self._has_marker[commit] = False
        self._attempts.append(commit)
        commit_dir = f"{self.path}/{commit.folder}"
        start_time = time.monotonic()
        write_fn(commit_dir)
        folders.write_text(self.spark, f"{commit_dir}/{_COMMIT_MARKER}")
        self._has_marker[commit] = True
        _logger.info("wrote %s in %.1f s", commit_dir, time.monotonic() - start_time)
        return self
