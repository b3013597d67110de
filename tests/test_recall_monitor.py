"""Tests for the novel user-item pairs that the recall monitor computes per micro-batch."""

from shelfrank.streaming.recommending import _compute_novel_pairs
from tests.support import rows

ENTRIES_SCHEMA = "user_id long, item_id long, hour int, position int, is_known boolean, is_earlier boolean"


def test_computes_novel_pairs_before_and_after_batch(spark):
    static_rows = [(1, 10, None, None, True, True), (1, 11, None, 1, None, True)]
    previous_rows = [(1, 10, 2, None, None, True), (1, 11, 9, None, None, True)]
    batch_rows = [
        (user_id, item_id, 4, None, None, False)
        for user_id, item_id in [(1, 11), (1, 12), (2, 12)]
    ]
    current_pairs, previous_pairs = _compute_novel_pairs(
        spark.createDataFrame(static_rows + previous_rows + batch_rows, ENTRIES_SCHEMA)
    )
    assert rows(current_pairs) == [(1, 11, 4, True), (1, 12, 4, False)]
    assert rows(previous_pairs) == [(1, 11, 9, True)]
