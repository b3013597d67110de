"""Dense item codes for consumers that index arrays by item."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    isnotnull,
    isnull,
    posexplode,
    sort_array,
    struct,
    when,
)

from shelfrank.operators.skew import lookup_join, add_row_numbers


def build_item_codes(items: DataFrame) -> DataFrame:
    """Return ``(item_id, item_code)``, with codes assigned from 0 in ``item_id`` order."""
    return add_row_numbers(items.select("item_id"), ["item_id"], "item_code")


def assign_new_item_codes(codes: DataFrame, items: DataFrame) -> DataFrame:
    """Return codes for the items missing from ``codes``, continuing its numbering."""
    new_codes = build_item_codes(items.join(codes, "item_id", "left_anti"))
    return new_codes.withColumn("item_code", col("item_code") + codes.count())


def encode_items(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace ``item_id`` with ``item_code``, which is null for unknown items."""
    return lookup_join(df, codes.select("item_id", "item_code"), "item_id").drop(
        "item_id"
    )


def decode_items(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the ``item_id`` for each ``item_code``."""
    return lookup_join(df, codes.select("item_code", "item_id"), "item_code")


def encode_sequences(sequences: DataFrame, codes: DataFrame) -> DataFrame:
    """Return each sequence's item codes, their decoded ids and the count of unknown items."""
    exploded = sequences.select(
        "user_id", posexplode("item_ids").alias("step", "item_id")
    )
    decoded = decode_items(encode_items(exploded, codes), codes)
    known_item = when(isnotnull("item_code"), struct("step", "item_code", "item_id"))
    per_user = decoded.groupBy("user_id").agg(
        sort_array(collect_list(known_item)).alias("known"),
        count_if(isnull("item_code")).alias("unknown_items"),
    )
    return per_user.select(
        "user_id",
        col("known.item_code").alias("item_codes"),
        col("known.item_id").alias("decoded_ids"),
        "unknown_items",
    )
