"""Test the choice between incremental lookups and a full recompute for a batch of new events."""

import pytest

from shelfrank.operators import cooccurrence as co
from shelfrank.operators import cooccurrence_updates as updates
from shelfrank.sources.scratch import materialize
from tests.support import assert_tables_equal


def test_full_recompute_is_chosen_without_enumerating_all_batch_pairs(
    spark, monkeypatch
):
    events_df = spark.range(6000).selectExpr(
        "id DIV 20 AS user_id", "pmod(xxhash64(id), 400) item_id"
    )
    current_df = materialize(events_df.distinct().selectExpr("*", "1L AS events"))
    batch_df = current_df.filter("pmod(hash(user_id, item_id), 16) = 0")
    users_df = spark.range(300).toDF("user_id")
    stored_pairs_df = materialize(
        co.supported_pairs(
            co.build_weighted_touches(current_df.exceptAll(batch_df), users_df)
        )
    )
    active_interactions_df = updates.get_active_user_touches(
        current_df, batch_df, users_df
    )
    interactions_df = co.build_weighted_touches(current_df, users_df)
    pair_counts = []
    enumerate_pairs = co.pairs_with_a_new_touch

    def enumerate_pairs_spy(df):
        pair_counts.append(enumerate_pairs(df).count())
        return enumerate_pairs(df)

    monkeypatch.setattr(co, "pairs_with_a_new_touch", enumerate_pairs_spy)
    monkeypatch.setattr(updates, "_TRIAL_PAIRS", 300)
    changed_df = updates.compute_changed_pairs(
        stored_pairs_df, active_interactions_df, interactions_df, co.MIN_SUPPORT
    )
    assert 0 < sum(pair_counts) < enumerate_pairs(active_interactions_df).count() / 5
    upserted_df = stored_pairs_df.join(
        changed_df, ["item_id", "neighbor_id"], "left_anti"
    ).unionByName(changed_df)
    assert_tables_equal(
        co.prune_cooccurrence(upserted_df), co.supported_pairs(interactions_df)
    )
