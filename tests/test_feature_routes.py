"""Tests that candidates for popular items are joined to features without a shuffle by item."""

import pytest

from shelfrank.operators import feature_matrix
from shelfrank.plans import features_sql
from shelfrank.plans.features import holdout_candidate_features
from tests.support import assert_tables_equal, query_as_arrow


def count_shuffles_per_scan(node) -> list[int]:
    """Return the number of shuffles above each scan of the candidates in a plan."""
    if "score" not in list(node.schema().fieldNames()):
        return []
    children = [node.children().apply(i) for i in range(node.children().size())]
    child_counts = [
        count for child in children for count in count_shuffles_per_scan(child)
    ] or [0]
    return [count + (node.nodeName() == "Exchange") for count in child_counts]


@pytest.mark.parametrize(
    ("share", "shuffles"), [(1, [1]), (0.5, [1, 3])], ids=["all", "half"]
)
def test_only_items_over_broadcast_limit_use_shuffle_join(
    spark, awkward, awkward_work, configure, monkeypatch, share, shuffles
):
    expected = query_as_arrow(awkward, features_sql.HOLDOUT_FEATURES)
    broadcast_limit = int(share * len(expected["item_id"].unique()))
    monkeypatch.setattr(feature_matrix, "BROADCAST_ITEMS", broadcast_limit)

    def assemble_with_low_broadcast_threshold(*args):
        configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
        return feature_matrix.assemble_features(*args)

    monkeypatch.setattr(
        "shelfrank.plans.features.assemble_features",
        assemble_with_low_broadcast_threshold,
    )
    actual = holdout_candidate_features(spark, awkward, awkward_work)
    assert (
        count_shuffles_per_scan(
            actual._jdf.queryExecution().executedPlan().initialPlan()
        )
        == shuffles
    )
    assert_tables_equal(actual, expected)
