"""Tests that per-item counts shuffle events only once, as narrow rows."""

import pytest
from pyspark.sql.functions import broadcast, count

from shelfrank.functions.weights import FULL_RAMP
from shelfrank.operators.events import bucketize_age, filter_valid_events
from shelfrank.operators.item_features import item_demographics, weight_histogram
from shelfrank.sources.schemas import USER_ATTRIBUTES
from tests.support import assert_tables_equal, measure_shuffle_bytes


@pytest.fixture
def history(spark):
    """Return skewed events: item 0 has a third, and every other item has a few, widely spaced."""
    events = spark.range(0, 60_000, 1, 8).selectExpr(
        "id % 101 AS user_id",
        "if(id % 3 = 0, 0, xxhash64(id % 7499)) AS item_id",
        "'pv' AS behavior",
        "20 * id AS ts",
    )
    return filter_valid_events(events)


def test_histogram_joins_catalog_without_extra_shuffle(spark, history, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    items = spark.range(2000).selectExpr(
        "if(id = 0, 0, xxhash64(id)) AS item_id", "id % 9 AS shop"
    )
    bins = history.groupBy("item_id", FULL_RAMP.points().alias("points"))
    baseline = bins.agg(count("*").alias("events")).join(items, "item_id", "left")
    actual = weight_histogram(history, items, FULL_RAMP)
    assert measure_shuffle_bytes(spark, actual.toArrow) < 0.7 * measure_shuffle_bytes(
        spark, baseline.toArrow
    )
    assert_tables_equal(actual, baseline)


def test_demographics_shuffle_each_event_once_for_all_user_attributes(spark, history):
    users = spark.range(100).selectExpr(
        "id AS user_id",
        "int(nullif(id % 3, 2)) AS sex",
        "int(id) AS age",
        "int(id % 9) AS ability",
    )
    baseline = (
        history.join(broadcast(bucketize_age(users)), "user_id")
        .unpivot("item_id", list(USER_ATTRIBUTES), "attribute", "attribute_value")
        .dropna()
        .groupBy("item_id", "attribute", "attribute_value")
        .agg(count("*").alias("event_count"))
    )
    actual = item_demographics(history, users)
    assert measure_shuffle_bytes(spark, actual.toArrow) < 0.7 * measure_shuffle_bytes(
        spark, baseline.toArrow
    )
    assert_tables_equal(actual, baseline)
