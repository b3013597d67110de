"""Test that tiling, salting and deferred crawler handling do not change co-occurrence results."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from pytest import approx

from shelfrank.operators import cooccurrence as co
from shelfrank.operators import skew
from shelfrank.operators.index import build_neighbor_index, round_co_weights
from shelfrank.plans.indexing import CooccurrenceState
from shelfrank.plans.workspace import Workspace
from tests.support import rows, write_tables

INTERACTIONS_SCHEMA = "user_id long, item_id long, weight double, width long"
PAIRS_SCHEMA = "item_id long, neighbor_id long, co_weight double"


def weight(history: set[int]) -> float:
    return 1 / math.log(1 + len(history))


def create_interactions_df(spark, histories: list[set[int]]):
    records = [
        (user, item, weight(history), len(history))
        for user, history in enumerate(histories)
        for item in history
    ]
    return spark.createDataFrame(records, INTERACTIONS_SCHEMA)


def brute_force_cooccurrence(
    histories: list[set[int]], min_support: float = 0.0
) -> dict:
    totals = Counter()
    for history in histories:
        for pair in combinations(sorted(history), 2):
            totals[pair] += weight(history)
    return {pair: total for pair, total in totals.items() if total > min_support}


def pairs_to_dict(pairs_df) -> dict:
    pairs = pairs_df.collect()
    weights = {(pair.item_id, pair.neighbor_id): pair.co_weight for pair in pairs}
    assert len(weights) == len(pairs)
    return weights


@pytest.fixture(scope="module")
def crawled_histories() -> list[set[int]]:
    """Return histories for 60 shoppers and enough crawlers to support some pairs on their own."""
    rng = random.Random(3)
    shopper_histories = [
        {int(rng.random() ** 2 * 30) - 5 for _ in range(6)} for _ in range(60)
    ]
    return shopper_histories + [
        set(rng.sample(range(-5, 45), rng.randint(20, 45))) for _ in range(12)
    ]


@pytest.mark.parametrize(
    "shape",
    [
        {},
        {"tile_items": 4},
        {"min_lane_users": 3},
        {"crawler_width": 10, "tile_items": 7},
    ],
    ids=["plain", "tiles", "lanes", "crawlers"],
)
def test_supported_pairs_match_brute_force(spark, crawled_histories, shape):
    expected = brute_force_cooccurrence(crawled_histories, 1.5)
    assert any(neighbor >= 25 for _, neighbor in expected)
    actual_df = co.supported_pairs(
        create_interactions_df(spark, crawled_histories), **shape
    )
    assert pairs_to_dict(actual_df) == approx(expected)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    histories=st.lists(
        st.sets(st.integers(-3, 9), min_size=1), min_size=5, max_size=25
    ),
    min_support=st.sampled_from([0.0, 0.5, 1.5, 3.0]),
    limit=st.integers(1, 6),
)
def test_supported_pairs_are_independent_of_skew_settings(
    spark, histories, min_support, limit
):
    skew_settings = {
        "tile_items": limit,
        "min_lane_users": limit,
        "crawler_width": limit,
    }
    actual_df = co.supported_pairs(
        create_interactions_df(spark, histories), min_support, **skew_settings
    )
    assert pairs_to_dict(actual_df) == approx(
        brute_force_cooccurrence(histories, min_support)
    )


def test_full_catalog_crawler_adds_weight_without_pair_expansion(spark):
    catalog_size = 300_000
    crawler_df = spark.range(catalog_size).select(
        lit(-1), "id", lit(0.08), lit(catalog_size)
    )
    shoppers_df = create_interactions_df(spark, [{1, 2, 3}, {1, 2, 4}])
    actual_df = co.supported_pairs(shoppers_df.union(crawler_df))
    assert pairs_to_dict(actual_df) == approx({(1, 2): 2 / math.log(4) + 0.08})


def test_crawler_lowers_pruning_threshold_only_for_its_own_items(spark, monkeypatch):
    looked_up_pairs = []
    original_lookup = co._held_back_weights

    def lookup_spy(candidates_df, *crawler_args):
        looked_up_pairs.extend(rows(candidates_df, "item_id", "neighbor_id"))
        return original_lookup(candidates_df, *crawler_args)

    monkeypatch.setattr(co, "_held_back_weights", lookup_spy)
    histories = [{1, 2}, {1, 3}, {2, 3}, {7, 8, 20}, {7, 8, 21}, set(range(7, 19))]
    actual_df = co.supported_pairs(
        create_interactions_df(spark, histories), crawler_width=10
    )
    assert pairs_to_dict(actual_df) == approx(
        brute_force_cooccurrence(histories, 1.5)
    ) and looked_up_pairs == [(7, 8)]


@pytest.mark.parametrize("acting_users", [3, 300], ids=["small", "large"])
def test_incremental_update_matches_full_rebuild(
    spark, tmp_path, monkeypatch, acting_users
):
    rng = random.Random(4)
    before = [set(rng.sample(range(60), 8)) for _ in range(300)]
    after = [set(history) for history in before] + [{1, 2}]
    for history in after[:acting_users]:
        history.update(rng.sample(range(60), 3))
    data_dir = write_tables(tmp_path, shoppers=list(zip(range(len(after)))))
    before_df, after_df = (
        create_interactions_df(spark, histories).drop("weight", "width")
        for histories in (before, after)
    )
    state = CooccurrenceState(Workspace(spark, data_dir), "state")
    state.start(before_df)
    if acting_users == 3:
        # Rule out a full recompute: only users active in the batch may generate pairs.
        monkeypatch.delattr(co, "supported_pairs")
    state.fold_in(after_df.subtract(before_df), "batch")
    old_pairs = brute_force_cooccurrence(before, 1.5)
    new_pairs = brute_force_cooccurrence(after, 1.5)
    assert (
        pairs_to_dict(state.pairs.read()) == approx(new_pairs)
        and new_pairs.keys() - old_pairs.keys()
    )
    if acting_users == 3:
        active_user_pairs = brute_force_cooccurrence([*after[:3], after[-1]])
        written_df = spark.read.parquet(state.pairs.location())
        assert (
            set(rows(written_df, "item_id", "neighbor_id")) <= active_user_pairs.keys()
        )


def test_merged_user_partitions_match_full_computation(spark, crawled_histories):
    interactions_df = create_interactions_df(spark, crawled_histories)
    partial_dfs = [
        co.cooccurrence(interactions_df.filter(f"user_id % 3 = {n}"), tile_items=8)
        for n in range(3)
    ]
    assert pairs_to_dict(co.merge_cooccurrence(partial_dfs)) == approx(
        brute_force_cooccurrence(crawled_histories)
    )


def test_count_and_merge_partitions_scale_with_pair_count(
    spark, monkeypatch, crawled_histories
):
    monkeypatch.setattr(skew, "GROUPS_PER_TASK", 100)
    expected = brute_force_cooccurrence(crawled_histories)
    pairs_df = co.cooccurrence(create_interactions_df(spark, crawled_histories))
    assert pairs_df.rdd.getNumPartitions() >= len(expected) / 100
    partial_df = spark.createDataFrame(pairs_df.collect(), PAIRS_SCHEMA)
    merged_df = co.merge_cooccurrence([partial_df, partial_df], are_stored=True)
    assert merged_df.rdd.getNumPartitions() >= 2 * len(expected) / 100
    assert pairs_to_dict(merged_df) == approx(
        {pair: 2 * total for pair, total in expected.items()}
    )


def test_hot_items_keep_all_pairs(spark):
    histories = [{0, 1, 2 + user % 20, 30 + user % 23} for user in range(60)]
    actual_df = co.cooccurrence(
        create_interactions_df(spark, histories), min_lane_users=5
    )
    assert pairs_to_dict(actual_df) == approx(brute_force_cooccurrence(histories))


def test_min_support_is_exclusive_and_applied_before_rounding(spark):
    pairs_df = spark.createDataFrame(
        [(1, 2, 1.5), (1, 3, 1.5004), (1, 4, 1.4996)], PAIRS_SCHEMA
    )
    supported_df = co.symmetrize_pairs(
        round_co_weights(co.prune_cooccurrence(pairs_df))
    )
    assert rows(supported_df) == [(1, 3, 1.5), (3, 1, 1.5)]


def test_neighbors_rank_by_rounded_weight_with_half_up_rounding(spark):
    pairs_df = spark.createDataFrame(
        [(1, 9, 2.0004), (1, 8, 2.0001), (1, 7, 1.6), (2, 1, 1.6)], PAIRS_SCHEMA
    )
    popularity_df = spark.createDataFrame(
        [(1, 8000), (2, 10**6)], "item_id long, popularity long"
    )
    assert rows(build_neighbor_index(pairs_df, popularity_df, k=2)) == [
        (1, 8, 0.0003, 1),
        (1, 9, 0.0003, 2),
        (2, 1, 0.0, 1),
    ]
