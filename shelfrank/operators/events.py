"""Validation, splitting, weighting and enrichment of the behaviour log."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    dayofmonth,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    weekday,
    when,
)

from shelfrank.functions import clock
from shelfrank.functions.weights import BEHAVIORS, RETRIEVAL_WEIGHTS, DecayRamp
from shelfrank.operators.skew import lookup_join, salted_join
from shelfrank.sources import schemas

AGE_BUCKET_YEARS = 10

# Maps each entity type that events are aggregated by to its id column.
ENTITY_COLUMNS = {
    "item": "item_id",
    "shop": "shop",
    "category": "category",
    "brand": "brand",
}


def get_event_error_conditions() -> dict[str, Column]:
    """Return the validation error conditions by reason. A row may match several."""
    return {
        "null_field": greatest(*map(isnull, schemas.EVENTS_SCHEMA.names)),
        "bad_behavior": ~col("behavior").isin(*BEHAVIORS),
        "bad_ts": ~clock.within_days(0, clock.LOG_DAYS - 1),
    }


def get_first_error_reason() -> Column:
    """Return the name of a row's first validation error, or null for a valid row."""
    return coalesce(
        *(
            when(condition, name)
            for name, condition in get_event_error_conditions().items()
        )
    )


def filter_valid_events(raw_events: DataFrame) -> DataFrame:
    """Keep valid rows and add ``day``. All four predicates are pushed down to the file scan."""
    return raw_events.filter(
        isnotnull("user_id")
        & isnotnull("item_id")
        & col("behavior").isin(*BEHAVIORS)
        & clock.within_days(0, clock.LOG_DAYS - 1)
    ).withColumn("day", clock.day())


def filter_invalid_events(raw_events: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`filter_valid_events`, each with its ``reason``."""
    return raw_events.withColumn("reason", get_first_error_reason()).filter(
        isnotnull("reason")
    )


def filter_day_range(events: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """Filter to an inclusive day range. ``ts`` prunes row groups and ``day`` prunes partitions."""
    return events.filter(
        clock.within_days(first_day, last_day) & col("day").between(first_day, last_day)
    )


def split_by_target_day(
    events: DataFrame, target_day: int
) -> tuple[DataFrame, DataFrame]:
    """Split events into the history before ``target_day`` and the events on that day."""
    return filter_day_range(events, 0, target_day - 1), filter_day_range(
        events, target_day, target_day
    )


def add_time_buckets(events: DataFrame) -> DataFrame:
    """Add the ``day`` of the log and the ``hour`` of that day."""
    return events.withColumns({"day": clock.day(), "hour": clock.hour_of_day()})


def add_calendar_columns(
    events: DataFrame, origin: date = clock.LOG_START
) -> DataFrame:
    """Add date, hour, day of month and weekday (Monday is 1), regardless of session time zone."""
    event_date = date_add(lit(origin.isoformat()).cast("date"), clock.day())
    return events.withColumns(
        {
            "event_date": event_date,
            "hour": clock.hour_of_day(),
            "day_of_month": dayofmonth(event_date),
            "weekday": weekday(event_date) + 1,
        }
    )


def one_hot_encode_behavior(events: DataFrame) -> DataFrame:
    """Add a 0/1 column for each behaviour."""
    return events.withColumns(
        {name: (col("behavior") == name).cast("int") for name in BEHAVIORS}
    )


def day_ends(events: DataFrame) -> dict[int, int]:
    """Collect the maximum ``ts`` per day. Valid events yield at most one entry per log day."""
    return dict(events.groupBy("day").agg(F.max("ts")).collect())


def add_time_decay_weights(
    events: DataFrame, ramp: DecayRamp, weights: Mapping[str, int] = RETRIEVAL_WEIGHTS
) -> DataFrame:
    """Add each event's time-decayed ``weight`` and the exact integer ``points`` it derives from."""
    with_points = events.withColumn("points", ramp.points(weights))
    return with_points.withColumn("weight", ramp.weight(col("points")))


def bucketize_age(users: DataFrame, bucket_width: int = AGE_BUCKET_YEARS) -> DataFrame:
    """Replace ``age`` in years with its bucket index."""
    return users.withColumn("age", floor(col("age") / bucket_width).cast("int"))


def enrich_with_attributes(
    df: DataFrame, users: DataFrame, items: DataFrame
) -> DataFrame:
    """Left-join item and user attributes. Unmatched rows get null attributes."""
    user_attributes = bucketize_age(users).withColumnRenamed("age", "age_bucket")
    return salted_join(df, item_id=items, user_id=user_attributes)


def filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Keep the rows whose ``user_id`` is in ``users``."""
    return lookup_join(df, users.select("user_id"), "user_id", how="left_semi")


def filter_by_items(df: DataFrame, items: DataFrame) -> DataFrame:
    """Keep the rows whose ``item_id`` is in ``items``."""
    return lookup_join(df, items.select("item_id"), "item_id", how="left_semi")


def explode_entities(
    df: DataFrame, entities: Sequence[str] = tuple(ENTITY_COLUMNS)
) -> DataFrame:
    """Explode each row into one row per ``(entity, entity_id)``, dropping null ids."""
    entity_structs = [
        struct(
            lit(entity).alias("entity"), col(ENTITY_COLUMNS[entity]).alias("entity_id")
        )
        for entity in entities
    ]
    return df.select(inline(array(*entity_structs)), "*").filter(isnotnull("entity_id"))
