"""Tests that each estimate stays within its stated error bound."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, lit

from shelfrank.operators import estimates as sketches
from shelfrank.plans import estimates, estimates_sql
from shelfrank.sources import schemas
from tests.support import rows, get_shared_data_dir, query_as_pandas

ENTITY_KEYS = ["entity", "entity_id"]


@pytest.fixture(params=["large", "awkward"])
def data(request, awkward) -> str:
    return get_shared_data_dir("sf0.1") if request.param == "large" else awkward


def test_approx_reach_is_within_error_bound(spark, data):
    exact = (
        query_as_pandas(data, estimates_sql.EXACT_REACH)
        .set_index(ENTITY_KEYS)
        .sort_index()
    )
    estimated = (
        estimates.approx_entity_reach(spark, data)
        .toPandas()
        .set_index(ENTITY_KEYS)
        .sort_index()
    )
    assert estimated.event_count.equals(exact.event_count)
    for period in ("users_all", "users_recent"):
        assert ((estimated[period] - exact[period]).abs() <= 0.05 * exact[period]).all()


def test_reach_sketch_has_bounded_size_and_ignores_duplicates(spark):
    events = spark.range(300_000).selectExpr(
        "id AS user_id", "1L AS item_id", "int(id % 4) AS day"
    )
    empty_items = spark.createDataFrame([], schemas.ITEMS_SCHEMA)

    def estimate_reach(events_df) -> int:
        daily_sketches = sketches.build_daily_reach_sketches(events_df, empty_items)
        assert daily_sketches.agg(F.max(length("sketch"))).first()[0] < 2**17
        return (
            sketches.estimate_entity_reach(daily_sketches, users=(0, 2)).first().users
        )

    assert estimate_reach(events) == estimate_reach(events.union(events).repartition(5))
    assert estimate_reach(events) == pytest.approx(225_000, rel=0.05)


def test_approx_medians_are_within_error_bound(spark, data):
    bounds = query_as_pandas(data, estimates_sql.MEDIAN_BOUNDS)
    estimated = estimates.approx_weight_medians(spark, data).toPandas()
    merged = estimated.merge(bounds, on=[*ENTITY_KEYS, "event_count"])
    assert len(merged) == len(estimated) == len(bounds)
    assert merged.weight_median.between(merged.lowest, merged.highest).all()


def test_approx_hot_items_are_within_error_bound(spark, data):
    exact = (
        query_as_pandas(data, estimates_sql.EXACT_ITEM_COUNTS)
        .set_index("item_id")
        .true_count
    )
    estimated = estimates.approx_hot_items(spark, data).toPandas().set_index("item_id")
    total_events = exact.sum()
    assert set(estimated.total_events) == {total_events}
    assert set(exact.index[exact >= 0.001 * total_events]) <= set(estimated.index)
    assert exact[estimated.index].min() >= 0.0005 * total_events
    assert (
        np.abs(estimated.estimated_count - exact[estimated.index]).max()
        <= 0.0005 * total_events
    )


def test_approx_cooccurrence_is_within_error_bound(spark, data):
    exact = query_as_pandas(
        data, f"FROM ({estimates_sql.EXACT_COOCCURRENCE}) WHERE true_weight >= 0.5"
    )
    estimated = estimates.approx_cooccurrence(spark, data).toPandas()
    assert len(estimated.merge(exact)) == len(estimated)
    strong_pairs = exact[exact.true_weight >= 5].merge(estimated, how="left")
    assert (
        (strong_pairs.estimated_weight / strong_pairs.true_weight - 1).abs() <= 0.3
    ).mean() >= 0.95


def create_identical_interactions(
    spark, num_users: int, num_items: int, first_user: int = 0
):
    """Create interactions in which every user has one event on each of the same items."""
    return spark.range(num_users * num_items).select(
        (first_user + col("id") % num_users).alias("user_id"),
        floor(col("id") / num_users).alias("item_id"),
        lit(1 / np.log1p(num_items)).alias("weight"),
        lit(num_items).cast("long").alias("width"),
    )


@pytest.mark.parametrize(("users", "items"), [(36, 400), (40, 1000)])
def test_strong_pairs_of_high_activity_users_are_within_error_bound(
    spark, users, items
):
    ratio_to_exact = col("estimated_weight") / (users / np.log1p(items))
    estimated = sketches.estimate_cooccurrence(
        create_identical_interactions(spark, users, items)
    )
    assert (
        estimated.where(ratio_to_exact.between(0.75, 1)).count()
        == items * (items - 1) // 2
    )


def test_full_catalog_crawler_generates_no_pairs(spark):
    interactions = create_identical_interactions(spark, 6, 2).union(
        create_identical_interactions(spark, 1, 300_000, first_user=6)
    )
    assert rows(sketches.estimate_cooccurrence(interactions)) == [
        pytest.approx((0, 1, 6 / np.log(3)))
    ]


def test_approx_cooccurrence_is_deterministic(spark, market, configure):
    first_run = rows(estimates.approx_cooccurrence(spark, market))
    configure({"spark.sql.shuffle.partitions": "13"})
    assert rows(estimates.approx_cooccurrence(spark, market)) == first_run


@pytest.mark.parametrize(
    "job",
    [
        estimates.approx_entity_reach,
        estimates.approx_weight_medians,
        estimates.approx_hot_items,
        estimates.approx_cooccurrence,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).isEmpty()
