"""Skew-tolerant joins, top-k ranking and row numbering.

Behavior logs are heavily skewed: a promoted item, a crawler or one large category can account for
a third of all rows. Map-side combining handles this for aggregations. These helpers cover the
other cases.
"""

import math
import zlib
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from shelfrank.sources.scratch import materialize

# Only the most frequent keys in a sample are salted. Any other key has under 1 / 256 of the rows.
MAX_SALTED_KEYS = 256
_SAMPLED_SHARE = 0.01
_SALTS_PER_PARTITION = 16

# Maximum input rows for a task with a fan-out of about 100x.
FAN_OUT_ROWS = 500_000
# A task can aggregate and sort this many narrow rows in about half a gigabyte, without spilling.
GROUPS_PER_TASK = 2_500_000


def salted_join(
    rows: DataFrame,
    how: str = "left",
    *,
    origin: DataFrame | None = None,
    tasks: int | None = None,
    **tables: DataFrame,
) -> DataFrame:
    """Join each of ``tables`` on the integer column named by its keyword, salting hot keys.

    A table within the session's broadcast threshold is broadcast. Otherwise rows with hot keys are
    salted across many partitions, and only the table's rows for those keys are replicated.
    Detecting hot keys scans one column, so use this when ``rows`` is read directly from files, or
    only adds columns to such an ``origin``. Otherwise use :func:`lookup_join`.

    ``tasks`` fixes the number of partitions. Adaptive query execution (AQE) sizes them by
    compressed bytes instead, and can give a task more wide rows than it can sort in memory.
    """
    joined_df = rows
    origin = rows if origin is None else origin
    for key, lookup_df in tables.items():
        if can_broadcast(lookup_df):
            joined_df = joined_df.join(broadcast(lookup_df), key, how)
            continue
        salt_count = estimate_salt_counts(origin, key)
        salted_df = joined_df.withColumn(
            "_salt", pmod(F.hash(*origin.columns), salt_count)
        )
        replicated_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), salt_count - 1))
        )
        if tasks:
            salted_df = salted_df.repartition(tasks, key, "_salt")
            replicated_df = replicated_df.repartition(tasks, key, "_salt")
        joined_df = salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
    return _move_left_columns_first(joined_df, rows)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, which is negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate is within the broadcast threshold."""
    threshold = get_broadcast_threshold(df.sparkSession)
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def estimate_salt_counts(rows: DataFrame, key: str) -> Column:
    """Return the salt count per ``key`` value: at least 1, proportional to its sampled frequency."""
    counts_df = (
        rows.select(key).sample(_SAMPLED_SHARE, seed=0).rollup(key).agg(F.count("*"))
    )
    hot_keys_df = (
        counts_df.toDF("key", "size")
        .orderBy(desc("size"), "key")
        .limit(MAX_SALTED_KEYS + 1)
    )
    # The rollup's grand total is the largest count, so it comes first.
    (_, sample_size), *key_counts = hot_keys_df.collect() or [(None, 0)]
    total_salts = _SALTS_PER_PARTITION * compute_partition_count(rows.sparkSession)
    salt_counts = {
        value: math.ceil(total_salts * count / sample_size)
        for value, count in key_counts
    }
    null_salt_count = salt_counts.pop(None, 1)
    salt_count_map = create_map(
        *(lit(number) for entry in salt_counts.items() for number in entry)
    )
    hot_key_salt_count = salt_count_map.cast("map<long, int>")[col(key)]
    return (
        when(isnull(key), null_salt_count)
        .when(col(key).isin(*salt_counts), hot_key_salt_count)
        .otherwise(1)
    )


def find_skewed_keys(rows: DataFrame, key: str, limit: int) -> list:
    """Return the non-null values of ``key`` that occur in more than ``limit`` rows.

    Set ``limit`` to a task's row capacity so that few keys are collected to the driver.
    """
    counts_df = rows.filter(isnotnull(key)).groupBy(key).count()
    return [value for value, _ in counts_df.filter(col("count") > limit).collect()]


def _move_left_columns_first(joined_df: DataFrame, rows: DataFrame) -> DataFrame:
    left_columns = rows.columns
    return joined_df.select(
        *left_columns, *(name for name in joined_df.columns if name not in left_columns)
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, *join_keys: str, how: str = "left"
) -> DataFrame:
    """Join on ``join_keys`` with a plan that is eligible for AQE skew join optimization.

    Spark splits a skewed join only if both sides come directly from the join's own shuffles and no
    downstream operator relies on its partitioning. Joining rows to their own aggregate, or grouping
    by the key afterwards, silently disables that. XORing the first key, which must be an integer,
    with a mask gives an equivalent join whose partitioning no adjacent operator shares. The XOR is
    applied in the join condition, so it does not widen the shuffled rows. The result keeps the key
    columns of ``rows``. Spark's size check still decides whether to broadcast ``lookup_df`` instead.
    """
    first_key, *other_keys = join_keys
    mask = zlib.crc32(repr((rows.columns, lookup_df.columns, how)).encode())
    key_aliases = {key: f"_key_{key}" for key in join_keys}
    conditions = [
        col(first_key).bitwiseXOR(mask) == col(key_aliases[first_key]).bitwiseXOR(mask)
    ]
    conditions += [col(key) == col(key_aliases[key]) for key in other_keys]
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def list_join(
    lists_df: DataFrame, lookup_df: DataFrame, partition_key: str, item_key: str
) -> DataFrame:
    """Left join on both keys, for lists of at most a few hundred rows per ``partition_key``.

    Ranked lists are already partitioned by ``partition_key``, but Spark would reshuffle them for
    an equi-join on two keys. Expressing ``item_key`` as a range condition avoids that shuffle.
    """
    renamed_df = lookup_df.withColumnsRenamed(
        {partition_key: "_owner", item_key: "_entry"}
    )
    is_same_item = col(item_key).between(col("_entry"), col("_entry"))
    joined_df = lists_df.join(
        renamed_df, (col(partition_key) == col("_owner")) & is_same_item, "left"
    )
    return joined_df.select(
        partition_key,
        item_key,
        *joined_df.drop(partition_key, item_key, "_owner", "_entry").columns,
    )


def compute_partition_count(spark: SparkSession, rows: int = 0, groups: int = 0) -> int:
    """Return the shuffle partition count, raised to cover every core and fit ``rows`` and ``groups``."""
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    required_partitions = math.ceil(max(rows / FAN_OUT_ROWS, groups / GROUPS_PER_TASK))
    return max(
        configured_partitions,
        spark.sparkContext.defaultParallelism,
        required_partitions,
    )


def repartition_for_fanout(
    df: DataFrame, *keys: str, rows: int = 0, groups: int = 0
) -> DataFrame:
    """Hash-partition ``df`` across all cores before a step that multiplies its rows.

    AQE sizes tasks by input bytes, and would coalesce a small input that is about to fan out into
    a few long-running tasks. An explicit partition count prevents that. It scales with the number
    of input ``rows`` or output ``groups``, if the caller provides them.
    """
    return df.repartition(compute_partition_count(df.sparkSession, rows, groups), *keys)


def top_k_per_group(
    df: DataFrame,
    by: str,
    order_by: Sequence[Column | str],
    k: int,
    output_column: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``output_column``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark first applies
    the limit within each input partition, so no task receives an entire skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(by).orderBy(*order_by))
    return df.withColumn(output_column, row_number).filter(col(output_column) <= k)


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Number rows from 0 by the total ordering ``order_by``, within the non-null groups ``by`` if given.

    A window would sort each group in a single task. Rows are range-partitioned instead, so a large
    group spans many partitions, each offset by the group's row count in the preceding ones. The
    only window runs over one row per partition and group.
    """
    sort_keys = [*by, *order_by]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    # Range boundaries are sampled, so materialize to keep the partitioning stable across both reads.
    partitioned_df = materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats_df = partitioned_df.groupBy("_slice", *by).agg(
        F.count("*").alias("rows"), F.min("_serial").alias("first_serial")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy(*by).orderBy("_slice")
    ) - col("rows")
    offsets_df = partition_stats_df.select(
        "_slice", *by, (preceding_rows - col("first_serial")).alias("_shift")
    )
    joined_df = lookup_join(partitioned_df, offsets_df, "_slice", *by)
    return joined_df.select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_column)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
