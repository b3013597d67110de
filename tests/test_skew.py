"""Tests for query plans that mitigate data skew from hot keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfrank.operators import retrieval, skew, user_features
from shelfrank.operators.skew import (
    FAN_OUT_ROWS,
    lookup_join,
    add_row_numbers,
    salted_join,
    repartition_for_fanout,
    top_k_per_group,
)
from shelfrank.plans import features
from shelfrank.plans.retrieval import get_profiles_and_index
from shelfrank.plans.workspace import Workspace
from tests.support import assert_tables_equal, rows

# Lower the thresholds so that a few megabytes trigger the same skew handling as terabytes do by default.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
}


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    return spark.range(0, 60_000, 1, 8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_balances_partitions_without_aqe(spark, lopsided, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    lookup_df = spark.range(900).selectExpr("id AS key", "-id AS attribute")
    joined = salted_join(lopsided, how, key=lookup_df)
    assert_tables_equal(joined, lopsided.join(lookup_df, "key", how))
    partition_sizes = [
        size for _, size in rows(joined.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / len(partition_sizes)


@pytest.mark.parametrize("size", [0, 3, 3000])
def test_salted_join_preserves_rows_with_null_and_extreme_keys(spark, configure, size):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys = (None, -(2**63), 7)
    left = spark.createDataFrame(
        [(n, keys[n % 3]) for n in range(size)], "number int, key long"
    )
    lookup_df = spark.createDataFrame(
        [(key, 1) for key in keys], "key long, attribute int"
    )
    expected = [(n, keys[n % 3], 1 if n % 3 else None) for n in range(size)]
    assert rows(salted_join(left, key=lookup_df)) == expected


def test_salted_join_broadcasts_only_tables_within_threshold(
    spark, lopsided, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10KB"})
    small_df, large_df = (spark.range(size).toDF("key") for size in (1000, 100_000))
    assert "_salt" not in get_final_plan(salted_join(lopsided, key=small_df))
    assert "Broadcast" not in get_final_plan(salted_join(lopsided, key=large_df))


def test_lookup_join_splits_hot_key_between_aggregations_on_join_key(
    lopsided, configure
):
    configure(LOW_SKEW_THRESHOLD_CONF)
    key_counts = lopsided.groupBy("key").count()

    def aggregate_by_key(joined):
        return joined.groupBy("key").agg(F.max(col("value") % col("count")))

    assert "skew=true" not in get_final_plan(
        aggregate_by_key(lopsided.join(key_counts, "key", "left"))
    )
    assert "skew=true" in get_final_plan(
        aggregate_by_key(lookup_join(lopsided, key_counts, "key"))
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, how):
    keys = [(-(2**63),), (2**63 - 1,), (0,), (-1,), (None,)]
    left = spark.createDataFrame(keys + [(5,)], "key long")
    right = spark.createDataFrame(keys, "key long").withColumn("copy", col("key"))
    assert rows(lookup_join(left, right, "key", how=how)) == rows(
        left.join(right, "key", how)
    )


def test_top_k_applies_partial_limit_before_shuffle(lopsided):
    plan = get_final_plan(top_k_per_group(lopsided, "key", ["value"], 500))
    assert plan.index("Final") < plan.index("Exchange") < plan.index("500, Partial")


@pytest.mark.parametrize("by", [[], ["key"]], ids=["whole", "grouped"])
def test_add_row_numbers_matches_window_function(lopsided, configure, by):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    row_index = row_number().over(Window.partitionBy(*by).orderBy(desc("value"))) - 1
    assert_tables_equal(
        add_row_numbers(lopsided, [desc("value")], "place", by),
        lopsided.withColumn("place", row_index.cast("long")),
    )


def test_exploded_neighbors_of_typical_users_are_not_shuffled(
    spark, market, market_work, configure
):
    workspace = Workspace(spark, market, market_work)
    profiles, index = get_profiles_and_index(workspace, workspace.serving, 16)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_final_plan(retrieval.retrieve_top_candidates(profiles, index, 5))
    assert plan.index("Generate posexplode") < plan.index("Exchange")


@pytest.mark.parametrize("local_width", [retrieval.MAX_LOCAL_PROFILE_SIZE, 20])
def test_top_candidates_are_labelled_without_extra_shuffle(
    spark, market, market_work, configure, local_width
):
    workspace = Workspace(spark, market, market_work)
    inputs = get_profiles_and_index(workspace, workspace.serving, 15)
    ground_truth = workspace.serving.truth(15)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    candidates = retrieval.retrieve_top_candidates(*inputs, 20, local_width=local_width)
    labelled = retrieval.label_candidates(candidates, ground_truth)
    plan = get_final_plan(labelled)
    assert plan.index("Generate posexplode") < plan.index("Exchange")
    positive_pairs = set(rows(ground_truth, "user_id", "item_id"))
    assert rows(labelled) == [
        (*row, int(row[:2] in positive_pairs)) for row in rows(candidates)
    ]


def test_feature_assembly_shuffles_candidates_three_times(
    spark, awkward, awkward_work, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assembled = features.serving_rows(Workspace(spark, awkward, awkward_work))

    def count_candidate_shuffles(node) -> int:
        is_candidate_shuffle = node.nodeName() == "Exchange" and "score" in list(
            node.schema().fieldNames()
        )
        children = (node.children().apply(i) for i in range(node.children().size()))
        return is_candidate_shuffle + sum(map(count_candidate_shuffles, children))

    assert (
        count_candidate_shuffles(
            assembled._jdf.queryExecution().executedPlan().initialPlan()
        )
        == 3
    )
    assert "count_fav" not in get_final_plan(assembled)


def test_fanout_partitions_scale_with_row_count(lopsided):
    assert (
        repartition_for_fanout(
            lopsided, "key", rows=1000 * FAN_OUT_ROWS
        ).rdd.getNumPartitions()
        == 1000
    )


def test_affinity_partitions_scale_with_event_count(spark, market, monkeypatch):
    training = Workspace(spark, market).training
    history = training.history(15)
    inputs = history, training.items, training.ramp, 15, training.history_end(15)
    expected = user_features.compute_user_affinity(*inputs)
    hot_user_threshold = (
        max(count for _, count in rows(history.groupBy("user_id").count())) - 1
    )
    monkeypatch.setattr(user_features, "FAN_OUT_ROWS", hot_user_threshold)
    monkeypatch.setattr(skew, "FAN_OUT_ROWS", history.count() // 30)
    actual = user_features.compute_user_affinity(*inputs)
    assert actual.rdd.getNumPartitions() >= 30
    assert_tables_equal(actual, expected)


def test_validity_and_day_filters_are_pushed_down(spark, market, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_final_plan(Workspace(spark, market).training.truth(15))
    pushed_filters = plan.split("PushedFilters")[1]
    assert (
        "In(behavior" in pushed_filters
        and "GreaterThanOrEqual(ts,1296000)" in pushed_filters
    )


@pytest.mark.parametrize("build", [features.serving_rows])
def test_serving_plans_have_no_cross_joins_or_python_udfs(
    spark, market, market_work, build
):
    plan = get_final_plan(build(Workspace(spark, market, market_work)).limit(1))
    assert not [
        operator
        for operator in ("Cartesian", "NestedLoop", "Python", "Arrow")
        if operator in plan
    ]
