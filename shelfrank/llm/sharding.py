"""Partition documents into size-bounded shards using extendible hashing (Fagin et al., 1979).

A bucket holds the documents whose hash starts with its ``prefix`` of ``depth`` bits. Starting from
a single bucket, only buckets over the byte limit are split on their next bit. As a corpus grows,
each document therefore either stays in its shard or moves to a shard split from it.
"""

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from shelfrank.llm.corpus import doc_id, text_or_empty
from shelfrank.operators.skew import lookup_join, union_all
from shelfrank.sources.scratch import materialize, releases_scratch

SHARD_BYTES = 32 << 20
HASH_BITS = 62

# Extra hash bits examined per pass, beyond what uniformly distributed bytes would require.
_SPARE_BITS = 8
_DIRECTORY_SLOTS_PER_BUCKET = 4


def document_hash() -> Column:
    """Return the hash of ``doc_id``, falling back to the text when the id is null."""
    full_hash = when(isnull("doc_id"), xxhash64(text_or_empty())).otherwise(
        xxhash64(doc_id())
    )
    return shiftrightunsigned(full_hash, 64 - HASH_BITS).alias("hash")


@releases_scratch
def split_buckets(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return ``(shard_id, depth, prefix, shard_docs, shard_bytes, oversized)`` per non-empty bucket.

    Sizes are UTF-8 bytes of text; null and empty texts count as zero. ``shard_id`` is the prefix
    with a leading 1 bit. A bucket remains ``oversized`` only if no hash bit can split it: it holds
    a single very long text, or rows with the same ``doc_id``. Empty input yields no buckets.

    Each pass evaluates several split levels at once and only rescans buckets still over the limit.
    """
    text_bytes = octet_length(text_or_empty()).alias("bytes")
    pending = materialize(docs.select(document_hash(), text_bytes))
    largest_bytes = pending.agg(F.sum("bytes")).first()[0] or 0
    resolved_depth = -1
    buckets = []
    while largest_bytes is not None:
        target_depth = min(
            HASH_BITS,
            resolved_depth + (largest_bytes // max_bytes).bit_length() + _SPARE_BITS,
        )
        reachable = materialize(
            _find_reachable_buckets(
                pending, resolved_depth + 1, target_depth, max_bytes
            )
        )
        buckets.append(reachable.filter(~col("splits")))
        unresolved = reachable.filter(col("splits") & (col("depth") == target_depth))
        if (
            largest_bytes := unresolved.agg(F.max("shard_bytes")).first()[0]
        ) is not None:
            with_prefix = pending.withColumn(
                "prefix", _hash_prefix("hash", lit(target_depth))
            )
            pending = lookup_join(
                with_prefix, unresolved, "prefix", how="left_semi"
            ).drop("prefix")
            pending = materialize(pending)
            resolved_depth = target_depth
    return union_all(buckets).select(
        expr("shiftleft(1L, depth) | prefix").alias("shard_id"),
        "depth",
        "prefix",
        "shard_docs",
        "shard_bytes",
        (col("shard_bytes") > max_bytes).alias("oversized"),
    )


def assign_shards(docs: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return ``(shard_id, document)`` per row, where ``document`` is a struct of all its columns.

    The directory has one slot per prefix at the global depth, so a shallower bucket spans several
    slots. The global depth is capped at a few slots per bucket to stop one very deep bucket from
    inflating the directory; deeper buckets share a slot and are matched on their remaining bits.
    """
    num_buckets, max_depth = buckets.agg(count("*"), F.max("depth")).first()
    global_depth = min(
        max_depth or 0,
        math.ceil(math.log2(1 + num_buckets * _DIRECTORY_SLOTS_PER_BUCKET)),
    )
    first_slot, last_slot = (
        _hash_prefix(expr(boundary_hash), lit(global_depth))
        for boundary_hash in (
            f"shiftleft(prefix, {HASH_BITS} - depth)",
            f"shiftleft(prefix + 1, {HASH_BITS} - depth) - 1",
        )
    )
    directory = buckets.withColumn("slot", explode(sequence(first_slot, last_slot)))
    hashed_docs = docs.select(document_hash(), struct("*").alias("document"))
    in_slot = _hash_prefix("hash", lit(global_depth)) == col("slot")
    in_bucket = _hash_prefix("hash", col("depth")) == col("prefix")
    return hashed_docs.join(directory, in_slot & in_bucket).select(
        "shard_id", "document"
    )


def write_shards(docs: DataFrame, folder: str, max_bytes: int = SHARD_BYTES) -> None:
    """Write every row of ``docs`` to a new ``folder`` as Parquet, partitioned by shard.

    Duplicate rows are preserved, as are all columns regardless of name. See :func:`split_buckets`
    for the handling of null, empty and very long texts. The bucket table is written last, so its
    presence marks the output as complete.
    """
    buckets = split_buckets(docs, max_bytes)
    assigned = assign_shards(docs, buckets)
    assigned.limit(0).write.parquet(f"{folder}/schema")
    assigned.hint("rebalance", "shard_id").write.parquet(
        f"{folder}/shards", partitionBy="shard_id"
    )
    buckets.write.parquet(f"{folder}/buckets")


def read_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored bucket table, as produced by :func:`split_buckets`."""
    return spark.read.parquet(f"{folder}/buckets")


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read all stored rows as ``(shard_id, document)``."""
    schema = spark.read.parquet(f"{folder}/schema").schema
    return (
        spark.read.schema(schema)
        .parquet(f"{folder}/shards")
        .select("shard_id", "document")
    )


def find_documents(
    spark: SparkSession, folder: str, doc_ids: Collection[int]
) -> DataFrame:
    """Look up stored rows by id, reading only the shards that the ids map to."""
    lookup_keys = spark.createDataFrame(
        [(key, None) for key in doc_ids], "doc_id long, text string"
    )
    shard_ids = (
        assign_shards(lookup_keys, read_buckets(spark, folder))
        .select("shard_id")
        .distinct()
    )
    partition_filter = col("shard_id").isin(
        [row.shard_id for row in shard_ids.collect()]
    )
    candidates = (
        read_shards(spark, folder).filter(partition_filter).select("document.*")
    )
    return candidates.filter(col("doc_id").isin(list(doc_ids)))


def _hash_prefix(hash_col: Column | str, depth: Column) -> Column:
    return call_function("shiftright", hash_col, HASH_BITS - depth)


def _find_reachable_buckets(
    rows: DataFrame, first: int, last: int, max_bytes: int
) -> DataFrame:
    """Return buckets at depths ``first`` to ``last`` whose parent splits, with a ``splits`` flag."""
    leaf_stats = rows.groupBy(_hash_prefix("hash", lit(last))).agg(
        count("*").alias("docs"),
        F.sum("bytes").alias("bytes"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    node_stats = (
        leaf_stats.withColumn("depth", explode(sequence(lit(first), lit(last))))
        .groupBy("depth", _hash_prefix("low", col("depth")).alias("prefix"))
        .agg(
            F.sum("docs").alias("shard_docs"),
            F.sum("bytes").alias("shard_bytes"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    sibling_window = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_splits = (F.sum("shard_bytes").over(sibling_window) > max_bytes) & (
        F.min("low").over(sibling_window) < F.max("high").over(sibling_window)
    )
    flagged = node_stats.withColumns(
        {
            "is_reached": (col("depth") == 0) | parent_splits,
            "splits": (col("shard_bytes") > max_bytes) & (col("low") < col("high")),
        }
    )
    return flagged.filter("is_reached")
