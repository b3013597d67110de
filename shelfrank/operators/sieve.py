"""Bloom filter for pre-filtering a large table by the keys of another without shuffling it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from shelfrank.sources.scratch import materialize

# Maximum number of rows that a Bloom filter broadcasts (about 20 MB). Affects performance only.
BLOOM_FILTER_WORDS = 2**19


class BloomFilter:
    """A Bloom filter on the integer column ``key`` of ``rows``, stored as a broadcast table of bitmasks.

    There are no false negatives, even for a null key. The false positive rate rises as the filter
    fills up. Rows with the same key always get the same result.
    """

    def __init__(self, rows: DataFrame, key: str):
        key_sql = f"bigint(`{key}`)"
        word_index = expr(f"pmod(xxhash64({key_sql}), {BLOOM_FILTER_WORDS})")
        key_bits = expr(
            " | ".join(
                f"shiftleft(1L, hash({key_sql}, {seed}) & 63)" for seed in (1, 2)
            )
        )
        masks_df = rows.groupBy(word_index.alias("_word")).agg(
            bit_or(key_bits).alias("_mask")
        )
        self._masks = broadcast(materialize(masks_df))
        self._passes = (word_index == col("_word")) & (
            col("_mask").bitwiseAND(key_bits) == key_bits
        )

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return rows.join(self._masks, self._passes, "left_semi")

    def stopped(self, rows: DataFrame) -> DataFrame:
        """Return the remaining rows, whose key is definitely not in the filter."""
        return rows.join(self._masks, self._passes, "left_anti")
