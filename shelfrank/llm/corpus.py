"""Helpers for reading corpus tables and selecting documents from them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from shelfrank.sources import folders

_MIN_SCAN_BYTES_PER_CORE = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name``, repartitioning it if the scan would not use all cores."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = folders.size(spark, path) < num_cores * _MIN_SCAN_BYTES_PER_CORE
    return (
        df.repartition(num_cores)
        if is_small and len(df.inputFiles()) < num_cores
        else df
    )


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_hash() -> Column:
    """Return a hash of the text, used to distinguish different texts with the same ``doc_id``."""
    return xxhash64(text_or_empty()).alias("text_hash")


def deduplicate_by_key(docs: DataFrame, *key_cols: Column) -> DataFrame:
    """Keep one row of ``docs`` per distinct key and return it as ``(identity, row)``.

    Both columns are structs: ``identity`` holds the key and makes joins on it null-safe, and
    ``row`` prevents name collisions between the caller's columns and an operator's own.
    """
    keyed_df = docs.select(
        struct(*key_cols).alias("identity"), struct("*").alias("row")
    )
    # Make every key field nullable; otherwise a join would cast the key and add another shuffle.
    nullable_key = col("identity").cast(
        keyed_df.schema["identity"].dataType.simpleString()
    )
    return keyed_df.withColumn("identity", nullable_key).dropDuplicates(["identity"])


def select_documents(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` per ``(doc_id, text_hash)`` in ``selected_df``."""
    keys_df = selected_df.select(struct("doc_id", "text_hash").alias("identity"))
    deduplicated_df = deduplicate_by_key(docs, doc_id(), text_hash())
    return deduplicated_df.join(keys_df, "identity", "left_semi").select("row.*")
