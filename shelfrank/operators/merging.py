"""Change detection and upserts between two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from shelfrank.operators.skew import lookup_join


def filter_by_batch_keys(
    table_df: DataFrame, batch_df: DataFrame, *key_columns: str
) -> DataFrame:
    """Return the rows of ``table_df`` whose key occurs in ``batch_df``.

    The semi join lets Spark broadcast a small batch, so a large table is only scanned. A left or
    anti join from the batch would shuffle the whole table.
    """
    return lookup_join(
        table_df,
        batch_df.select(*key_columns).distinct(),
        *key_columns,
        how="left_semi"
    )


def upsert_rows(target_df: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Upsert ``source_df`` into ``target_df``, replacing the entire row when ``key`` matches."""
    return source_df.unionByName(target_df.join(source_df, key, "left_anti"))


def classify_upserts(
    target_df: DataFrame, source_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Add the upsert ``outcome`` to each row of ``source_df``: inserted, updated or unchanged."""
    values = struct(*(name for name in source_df.columns if name not in key_columns))
    joined_df = source_df.join(
        target_df.select(*key_columns, values.alias("_stored")),
        list(key_columns),
        "left",
    )
    outcome = (
        when(isnull("_stored"), "inserted")
        .when(col("_stored").eqNullSafe(values), "unchanged")
        .otherwise("updated")
    )
    return joined_df.select(*source_df.columns, outcome.alias("outcome"))


def get_changed_rows(
    target_df: DataFrame, source_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the rows of ``source_df`` that an upsert would insert or update."""
    classified_df = classify_upserts(target_df, source_df, key_columns)
    return classified_df.filter(col("outcome") != "unchanged").drop("outcome")
