"""Strict parsing of delivered CSV files, which are headerless, unquoted and may be malformed.

Spark's CSV reader skips blank lines and is lenient about decimals, signs and quotes. Every line
must be accounted for, so files are read as text and each field is validated against the schema.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from shelfrank.sources import schemas
from shelfrank.sources.scratch import materialize

EVENT_FILE = "user_behavior.csv"
USER_FILE = "user.csv"
ITEM_FILE = "item.csv"

_TRIM_CHARS = " \t\r"
_BYTE_ORDER_MARK = "\ufeff"
_MONOTONIC_IDS_PER_PARTITION = 2**33
# Maximum number of digits guaranteed not to overflow each integer type.
_MAX_DIGITS = {"bigint": 18, "int": 9}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory of part files as ``line_text``, with a ``place`` line-order key.

    Only a line feed terminates a line. Files are still split across tasks.
    """
    line_position = struct(
        col("_metadata.file_name").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
    )
    lines_df = spark.read.schema(schemas.TEXT_LINES_SCHEMA).text(path, lineSep="\n")
    return lines_df.select(line_position.alias("place"), "line_text")


def select_file_lines(
    delivery_df: DataFrame, file_name: str, ordered: bool
) -> DataFrame:
    """Select one file's lines from a delivery table, ready to be written as text."""
    lines_df = delivery_df.filter(col("file_name") == file_name)
    lines_df = lines_df.orderBy("line_id") if ordered else lines_df
    # Readers strip a file's leading BOM, so duplicate it if a partition's first line has one.
    is_first_row = monotonically_increasing_id() % _MONOTONIC_IDS_PER_PARTITION == 0
    extra_bom = when(
        is_first_row & col("line_text").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    return lines_df.select(concat_ws("", extra_bom, "line_text").alias("line_text"))


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Add the typed columns of ``schema`` and a ``fault`` column, null for well-formed lines.

    Empty fields and all fields of a malformed line are null. The result is materialized because
    predicate pushdown of a downstream filter would otherwise split each line dozens of times.
    """
    split_df = lines_df.withColumn("_fields", split("line_text", ","))
    raw_values = [
        btrim(get("_fields", index), lit(_TRIM_CHARS)) for index in range(len(schema))
    ]
    raw_fields = list(zip(schema, raw_values))
    parse_error = coalesce(
        when(size("_fields") != len(schema), "field_count"),
        *(
            when(_is_malformed(field, raw), f"malformed_{field.name}")
            for field, raw in raw_fields
        ),
    )
    typed_columns = {
        field.name: when(isnull("fault") & (raw != ""), raw).try_cast(field.dataType)
        for field, raw in raw_fields
    }
    return materialize(
        split_df.withColumn("fault", parse_error)
        .withColumns(typed_columns)
        .drop("_fields")
    )


def _is_malformed(field: StructField, raw_value: Column) -> Column:
    max_digits = _MAX_DIGITS.get(field.dataType.simpleString())
    return (
        ~raw_value.rlike(rf"\A(-?[0-9]{{1,{max_digits}}})?\z")
        if max_digits
        else lit(False)
    )


def parse_records(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse a user or item file with :func:`parse_lines`, requiring the first field (the id)."""
    missing_id_error = when(isnull(schema.names[0]), "missing_id")
    return parse_lines(lines_df, schema).withColumn(
        "fault", coalesce("fault", missing_id_error)
    )


def get_latest_records(parsed_df: DataFrame, schema: StructType) -> DataFrame:
    """Deduplicate by id, keeping the entire last well-formed record, including its nulls."""
    key, *attributes = schema.names
    latest_record = max_by(struct(*attributes), "place").alias("record")
    return (
        parsed_df.filter(isnull("fault"))
        .groupBy(key)
        .agg(latest_record)
        .select(key, "record.*")
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, each with its rejection ``reason``."""
    return parsed_df.filter(isnotnull("fault")).select(
        "line_text", col("fault").alias("reason")
    )
