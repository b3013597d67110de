"""Exact deduplication against a persistent index of text digests, in DataFrame operations only."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    isnull,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from shelfrank.llm.corpus import doc_id, select_documents, text_hash, text_or_empty
from shelfrank.llm.groups import SaltedGroups
from shelfrank.operators.skew import compute_partition_count
from shelfrank.sources import folders
from shelfrank.sources.scratch import materialize

# Matches every run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*"


def text_digest() -> Column:
    """Return the SHA-256 of ``text`` with each run of ASCII whitespace collapsed to one space."""
    normalised = regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " ")
    return unhex(sha2(normalised, 256)).alias("digest")


class DigestIndex:
    """A persistent index at ``path`` that maps each text digest to its retained document.

    The table is bucketed and sorted by digest. Each incoming batch is shuffled into the same
    buckets and sort-merge joined, so the index is never shuffled or rewritten as it grows.
    ``buckets`` is fixed at creation and defaults to the session's shuffle partition count.
    Only one application may write to an index at a time.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._spark = spark
        self._path = folders.qualify_path(spark, path)
        bucket_count_path = f"{self._path}/_BUCKETS"
        if not folders.exists(spark, bucket_count_path):
            folders.write_text(
                spark, bucket_count_path, str(buckets or compute_partition_count(spark))
            )
        self.buckets = int(folders.read_text(spark, bucket_count_path))

    def add(self, docs: DataFrame) -> DataFrame:
        """Append new digests from ``docs`` and return the deduplication result for each row.

        Returns ``(doc_id, text_hash, digest, keep_id, group_size, kept)``. Among duplicates, the
        smallest ``doc_id`` of the earliest batch is kept; ``group_size`` counts only the rows in
        this batch. The call is idempotent: replaying a batch, for example after a crash, returns
        the same results.

        Null text is treated as empty, and empty and long texts get no special handling. Exactly one
        of several identical rows is kept. A row with a null ``doc_id`` is kept only if none of its
        duplicates has an id. Empty input returns an empty result. Other columns are ignored.
        """
        row_id = monotonically_increasing_id().alias("serial")
        rows = materialize(docs.select(doc_id(), text_hash(), text_digest(), row_id))
        digest_groups = SaltedGroups(rows, "digest", spread_by="serial")
        sort_key = struct(isnull("doc_id"), "doc_id", "serial")
        group_stats = materialize(
            digest_groups.summary(group_size=count("*"), first=F.min(sort_key))
        )

        with self.registered() as table:
            candidates = group_stats.select(
                "digest", col("first.doc_id").alias("keep_id")
            )
            self.merged_with(table, candidates, "left_anti").write.insertInto(table)
            resolved_groups = materialize(self.merged_with(table, group_stats, "inner"))

        is_kept = (col("serial") == col("first.serial")) & equal_null(
            "doc_id", "keep_id"
        )
        return digest_groups.attach(resolved_groups).select(
            "doc_id",
            "text_hash",
            "digest",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
        )

    def merged_with(self, table: str, digests: DataFrame, how: str) -> DataFrame:
        """Sort-merge join distinct ``digests`` to the registered index, bucket by bucket."""
        index_df = self._spark.table(table).hint("merge")
        return digests.repartition(self.buckets, "digest").join(index_df, "digest", how)

    @contextmanager
    def registered(self) -> Iterator[str]:
        """Temporarily register the index as a catalog table and yield the table name.

        This is needed because Spark reads bucketing metadata from the catalog.
        """
        table = f"digest_index_{uuid.uuid4().hex}"
        location = self._path.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE EXTERNAL TABLE {table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            yield table
        finally:
            # The table is external, so this drops the catalog entry but not the data files.
            self._spark.sql(f"DROP TABLE {table}")


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Return the rows of ``docs`` that :meth:`DigestIndex.add` keeps, with all their columns."""
    return select_documents(docs, index.add(docs).filter("kept"))
