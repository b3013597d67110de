"""Tests against hand-computed results, to catch logic errors shared by a job and its SQL."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pytest import approx

from shelfrank.operators import heuristic, retrieval
from shelfrank.operators.cooccurrence import (
    symmetrize_pairs,
    build_weighted_touches,
    supported_pairs,
)
from shelfrank.operators.histories import item_popularity
from shelfrank.operators.index import build_neighbor_index
from shelfrank.operators.lists import backfill_with_popular_items, get_popular_item_ids
from shelfrank.plans import features
from shelfrank.plans.retrieval import build_cohort_profiles
from shelfrank.plans.workspace import Workspace
from shelfrank.sources.scratch import materialize
from tests.support import group_items_by_user, rows

DAY = 15


def close(*expected: tuple) -> list:
    return [approx(row, abs=1e-6) for row in expected]


@pytest.fixture(scope="module")
def shop(spark, small_shop):
    return Workspace(spark, small_shop)


@pytest.fixture(scope="module")
def index(shop):
    history = shop.training.interactions(DAY)
    pairs = supported_pairs(
        build_weighted_touches(history, shop.training.users), min_support=0.5
    )
    return materialize(
        build_neighbor_index(symmetrize_pairs(pairs), item_popularity(history))
    )


@pytest.fixture(scope="module")
def profiles(shop):
    return build_cohort_profiles(shop, shop.training, DAY)


@pytest.fixture(scope="module")
def candidates(profiles, index):
    return materialize(retrieval.retrieve_top_candidates(profiles, index, 301))


def test_similarity_is_asymmetric_and_ties_break_by_smaller_id(index):
    assert rows(index, "item_id", "neighbor_rank", "neighbor_id", "similarity") == [
        (10, 1, 20, 0.4810),
        (10, 2, 30, 0.2403),
        (20, 1, 10, 0.4810),
        (20, 2, 30, 0.4810),
        (20, 3, 40, 0.2403),
        (30, 1, 20, 0.7215),
        (30, 2, 10, 0.3605),
        (30, 3, 40, 0.3605),
        (40, 1, 20, 0.7210),
        (40, 2, 30, 0.7210),
    ]


def test_profiles_use_max_weight_for_target_day_users(profiles):
    assert rows(
        retrieval.compute_preferences(profiles), "user_id", "item_id", "preference"
    ) == close(
        (1, 10, 0.553846),
        (1, 20, 0.446154),
        (2, 10, 0.291971),
        (2, 20, 0.321168),
        (2, 30, 0.386861),
        (4, 50, 1.0),
    )


def test_candidates_use_max_path_score_and_are_labelled_once(shop, candidates):
    labelled = retrieval.label_candidates(candidates, shop.training.truth(DAY))
    assert rows(labelled, "user_id", "position", "item_id", "score", "label") == close(
        (1, 1, 30, 0.214600, 1), (1, 2, 40, 0.107211, 0), (2, 1, 40, 0.139464, 0)
    )


def test_item_statistics(shop):
    columns = (
        "item_id",
        "item_count",
        "item_sum",
        "item_median",
        "item_std",
        "item_skew",
    )
    assert rows(features.static_feature_rows(shop, DAY), *columns) == close(
        (10, 3, 2.705882, 0.588235, 1.093126, 1.185115),
        (20, 3, 2.647059, 0.647059, 0.734706, 1.293343),
        (30, 2, 3.25, 1.625, 1.195842, None),
        (40, 1, 0.867647, 0.867647, None, None),
        (50, 1, 0.529412, 0.529412, None, None),
        (60, None, None, None, None, None),
    )


def test_category_ranks_and_sizes(shop):
    size_columns = ("itemnum_undercat", "brandnum_undercat", "shopnum_undercat")
    features_df = features.static_feature_rows(shop, DAY)
    assert rows(
        features_df, "item_id", "category_rank", "rank_percent", *size_columns
    ) == close(
        (10, 1, 1 / 3, 3, 2, 2),
        (20, 2, 2 / 3, 3, 2, 2),
        (30, 3, 1.0, 3, 2, 2),
        (40, 1, 0.5, 2, 2, 1),
        (50, 2, 1.0, 2, 2, 1),
        (60, 1, 1.0, 1, 1, 1),
    )


def test_recency_is_measured_from_the_end_of_history(shop):
    item_recency_df = (
        features.recency_features(shop, DAY).filter("entity = 'item'").drop("entity")
    )
    assert rows(item_recency_df) == [
        (10, 237600, 18),
        (20, 21600, 6),
        (30, 64800, 18),
        (40, 0, 0),
        (50, 496800, 18),
    ]


def test_affinity_is_null_for_a_period_without_events(shop):
    affinity_df = features.affinity_features(shop, DAY).filter(
        "user_id = 2 AND dimension = 'category' AND dimension_id = 1"
    )
    columns = (
        "event_count",
        "weight_sum",
        "count_pv",
        "count_buy",
        "count_yestday",
        "count_5days",
    )
    assert rows(
        affinity_df, *columns, "count_fav_5days", "lasttime", "lastday"
    ) == close((3, 2.014706, 2, 1, None, 2, 0, 129600, 13))


def test_short_lists_are_backfilled_and_cold_users_get_unfiltered_popular_items(
    shop, candidates
):
    history = shop.training.history(DAY)
    assert get_popular_item_ids(history) == [10, 20, 30, 40, 50]
    assert group_items_by_user(
        backfill_with_popular_items(candidates, history, n=3)
    ) == {
        1: [30, 40, 50],
        2: [40, 50],
        3: [10, 20, 30],
        4: [10, 20, 30],
    }


def test_heuristic_backfill_excludes_seen_categories(shop):
    users = shop.training.users
    items = shop.training.items
    interest = heuristic.compute_user_item_interest(shop.training.events)
    segment_top = heuristic.get_segment_top_items(
        heuristic.compute_segment_popularity(interest, users, items)
    )
    user_top = heuristic.get_user_top_items(interest, n=2)
    recommendations = heuristic.backfill_with_segment_items(
        user_top, segment_top, interest, users, items, n=4
    )
    assert group_items_by_user(recommendations) == {
        1: [30, 10, 60],
        2: [30, 20, 50, 40],
        3: [30, 40, 60],
        4: [10, 50, 60],
        5: [30, 20, 10, 50],
    }


def test_flatten_drops_empty_candidate_arrays(candidates):
    nested_df = retrieval.nest_candidates(candidates)
    sliced_candidates = F.slice(
        "candidates", 1, when(col("user_id") == 1, 2).otherwise(0)
    )
    flattened_df = retrieval.flatten_candidates(
        nested_df.withColumn("candidates", sliced_candidates)
    )
    assert rows(flattened_df, "user_id", "item_id", "list_rank", "list_fraction") == [
        (1, 30, 0, 0.0),
        (1, 40, 1, 0.5),
    ]
