"""Input schema definitions and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_STRING = StringType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


EVENTS_SCHEMA = _build_schema(user_id=_LONG, item_id=_LONG, behavior=_STRING, ts=_LONG)
USERS_SCHEMA = _build_schema(user_id=_LONG, sex=_INT, age=_INT, ability=_INT)
ITEMS_SCHEMA = _build_schema(item_id=_LONG, category=_LONG, shop=_LONG, brand=_LONG)
FEED_SCHEMA = _build_schema(
    event_id=_LONG,
    user_id=_LONG,
    item_id=_LONG,
    behavior=_STRING,
    ts=_LONG,
    received_ts=_LONG,
)
DELIVERY_LINES_SCHEMA = _build_schema(
    line_id=_LONG, file_name=_STRING, line_text=_STRING
)
TEXT_LINES_SCHEMA = _build_schema(line_text=_STRING)
CANDIDATE_SHARD_SCHEMA = _build_schema(
    user_id=_LONG, item_id=_LONG, score=_DOUBLE, label=_DOUBLE
)

USER_ATTRIBUTES = ("sex", "age", "ability")
ITEM_ATTRIBUTES = ("category", "shop", "brand")

# Composite keys used by most derived tables.
USER_ITEM_KEY = ["user_id", "item_id"]
ITEM_PAIR_KEY = ["item_id", "neighbor_id"]


class SchemaMismatch(ValueError):
    """A required column is missing or has the wrong data type."""


def enforce_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Validate ``df`` and select the columns of ``schema`` in order, dropping any extra columns."""
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{source}: {'; '.join(mismatches)}")
    return df.select(*schema.names)
