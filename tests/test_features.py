"""Tests for feature windows, target leakage and training row sampling."""

from functools import partial

import pandas as pd
import pytest
from pyspark.sql.functions import col

from shelfrank.functions.weights import FULL_RAMP
from shelfrank.operators import feature_matrix
from shelfrank.operators.events import filter_valid_events
from shelfrank.operators.feature_matrix import (
    MAIN_FEATURES,
    PRODUCTION_FEATURES,
    SECOND_FEATURES,
)
from shelfrank.operators.item_features import compute_entity_moments
from shelfrank.operators.user_features import compute_user_affinity
from shelfrank.plans import features_sql, retrieval_sql
from shelfrank.plans.features import (
    export_feature_tables,
    holdout_candidate_features,
    training_set_from_files,
)
from shelfrank.sources import schemas
from tests import samples
from tests.support import (
    assert_tables_equal,
    at,
    rows,
    query_as_pandas,
    query_as_arrow,
    write_tables,
)


def create_labelled_df(spark, num_positives: int, num_negatives: int):
    return spark.range(num_positives + num_negatives).select(
        (col("id") % 7).alias("user_id"),
        col("id").alias("item_id"),
        (col("id") < num_positives).cast("int").alias("label"),
    )


def test_feature_lists_have_expected_columns():
    assert len(set(MAIN_FEATURES)) == len(MAIN_FEATURES) == 64
    assert len(set(PRODUCTION_FEATURES)) == len(PRODUCTION_FEATURES) == 74
    expected_second_features = """
        score age ability category_rank rank_percent item_count item_sum item_last_time shop_count
        shop_sum brand_count category_count category_sum category_median category_std category_skew
        user_to_age_count user_to_sex_count user_to_brand_count_pv user_to_brand_count_pv_5days
        user_to_category_count_yestday user_to_category_count_5days user_to_category_count
        user_to_category_sum user_to_category_count_pv user_to_category_count_buy
        user_to_category_count_pv_yestday user_to_category_count_pv_5days user_to_category_lasttime
        user_to_shop_count user_to_shop_sum user_to_shop_count_pv user_to_shop_count_buy
        user_to_shop_count_pv_yestday user_to_shop_count_pv_5days user_to_shop_lasttime
    """
    assert sorted(SECOND_FEATURES) == sorted(expected_second_features.split())
    assert len(set(SECOND_FEATURES) & set(MAIN_FEATURES)) == 36


@pytest.mark.parametrize(
    ("recent_days", "count"), [((4, 1), 2 + 4 + 8 + 16), ((5, 2), 1 + 2 + 4 + 8)]
)
def test_recent_window_covers_only_configured_days(spark, recent_days, count):
    events = [(1, 1, "pv", at(10 + day)) for day in range(5) for _ in range(2**day)]
    history = filter_valid_events(spark.createDataFrame(events, schemas.EVENTS_SCHEMA))
    items = spark.createDataFrame([(1, 5, None, None)], schemas.ITEMS_SCHEMA)
    affinity = compute_user_affinity(history, items, FULL_RAMP, 15, at(14), recent_days)
    assert rows(affinity, "event_count", "count_yestday", "count_5days") == [
        (31, 16, count)
    ]


def test_moments_of_constant_symmetric_skewed_and_large_groups(spark):
    bins = [(1, 7, 3), (2, 1, 1), (2, 2, 1), (2, 3, 1), (3, 1, 1), (3, 2, 1), (3, 6, 1)]
    bins += [(4, 1, 10**12), (4, 3, 10**12)]
    histogram = spark.createDataFrame(bins, "item_id long, points long, events long")
    scaled_histogram = histogram.withColumn("points", col("points") * 408)
    moments = compute_entity_moments(scaled_histogram, "item_id", FULL_RAMP)
    assert rows(moments, "item_id", "item_median", "item_std", "item_skew") == [
        (1, 7.0, 0.0, 0.0),
        (2, 2.0, 1.0, 0.0),
        pytest.approx((3, 2.0, 2.645751, 1.457863)),
        pytest.approx((4, 2.0, 1.0, 0.0)),
    ]


def test_target_day_events_do_not_leak_into_features(
    spark, awkward, awkward_work, tmp_path
):
    def perturb_target_day_event(event: tuple) -> tuple:
        user_id, _, behavior, ts = event
        is_target_day = None not in event and at(15) <= ts < at(16)
        return (user_id, 101, behavior, at(15, 5)) if is_target_day else event

    tables = samples.make_edge_case_dataset()
    for name in ("behavior_log", "serving_log"):
        tables[name] = [perturb_target_day_event(event) for event in tables[name]]
    assert_tables_equal(
        holdout_candidate_features(spark, write_tables(tmp_path, **tables)).drop(
            "label"
        ),
        holdout_candidate_features(spark, awkward, awkward_work).drop("label"),
    )


def test_external_candidate_files_produce_same_training_set(
    spark, awkward, awkward_work, tmp_path
):
    candidates = query_as_pandas(awkward, retrieval_sql.TRAINING_CANDIDATES).drop(
        columns="position"
    )
    candidates["label"] = candidates.label.map({1: 2.5})
    for i, shard in enumerate([candidates[::2], candidates[1::2], candidates.dropna()]):
        shard.to_csv(tmp_path / f"shard-{i}.csv", index=False, header=list("abcd"))
    actual = training_set_from_files(
        spark, awkward, awkward_work, f"{tmp_path}/shard-*.csv"
    )
    assert_tables_equal(actual, query_as_arrow(awkward, features_sql.TRAINING_SET))


def test_pruning_crawler_affinities_does_not_change_features(
    spark, awkward, awkward_work, monkeypatch
):
    assemble_with_low_limit = partial(feature_matrix.assemble_features, max_ties=6)
    monkeypatch.setattr(
        "shelfrank.plans.features.assemble_features", assemble_with_low_limit
    )
    actual = holdout_candidate_features(spark, awkward, awkward_work)
    assert_tables_equal(actual, query_as_arrow(awkward, features_sql.HOLDOUT_FEATURES))


def test_exported_tables_are_plain_csv_with_unique_keys(
    spark, awkward, small_shop, tmp_path
):
    for data_dir in (awkward, small_shop):
        export_feature_tables(spark, data_dir, output_dir=str(tmp_path))
    shops = pd.concat(map(pd.read_csv, tmp_path.glob("shop/*.csv"))).sort_values("shop")
    assert list(shops.columns[:2]) == ["shop", "shop_count"]
    assert shops.iloc[:, :2].to_numpy().tolist() == [[100, 9], [101, 4], [102, 3]]
    assert any(
        "\n60,,,,,,1,1.0,,\n" in part_file.read_text()
        for part_file in tmp_path.glob("item/*.csv")
    )


def test_feature_join_partitions_scale_with_candidate_count(
    spark, awkward, awkward_work, configure, monkeypatch
):
    expected = query_as_arrow(awkward, features_sql.HOLDOUT_FEATURES)

    def assemble_with_small_partitions(*args):
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr(
            "shelfrank.operators.skew.GROUPS_PER_TASK", expected.num_rows // 10
        )
        return feature_matrix.assemble_features(*args)

    monkeypatch.setattr(
        "shelfrank.plans.features.assemble_features", assemble_with_small_partitions
    )
    actual = holdout_candidate_features(spark, awkward, awkward_work)
    assert actual.rdd.getNumPartitions() >= 30
    assert_tables_equal(actual, expected)
