"""Tests that item features are built only for candidate items."""

from shelfrank.operators.feature_matrix import assemble_features
from shelfrank.plans import features, features_sql
from tests.support import assert_tables_equal, rows, query_as_arrow


def test_non_candidate_items_are_not_joined(spark, market, market_work, monkeypatch):
    joined_item_ids = []

    def assemble_features_spy(candidates, users, item_features, *args):
        joined_item_ids.extend(item_id for (item_id,) in rows(item_features, "item_id"))
        return assemble_features(candidates, users, item_features, *args)

    monkeypatch.setattr(features, "assemble_features", assemble_features_spy)
    actual = features.serving_candidate_features(spark, market, market_work)
    expected = query_as_arrow(market, features_sql.SERVING_FEATURES)
    assert sorted(joined_item_ids) == sorted(expected["item_id"].unique().to_pylist())
    assert_tables_equal(actual, expected)
