"""Tests for evaluating multiple rankings of the same candidates without sorting."""

from pytest import approx

from shelfrank.operators.lists import get_top_recommendations
from shelfrank.operators.metrics import compute_list_positions
from tests.support import rows


def test_computed_positions_match_sorted_lists(spark):
    candidates = spark.range(600).selectExpr(
        "id % 5 AS user_id",
        "xxhash64(id) AS item_id",
        "hash(id) % 7 / 10 AS tied",
        "array(NULL, double('nan'), -0.0D, 0.0D, 1.0D, -1.0D)[id % 6] AS odd",
    )
    positions = compute_list_positions(
        candidates.filter("item_id % 3 = 0"), candidates, ["tied", "odd"]
    )
    for score_col in ("tied", "odd"):
        ranked = get_top_recommendations(candidates, score_col, 600).filter(
            "item_id % 3 = 0"
        )
        assert rows(positions, "item_id", score_col) == rows(
            ranked, "item_id", "position"
        )
