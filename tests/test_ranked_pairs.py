"""Tests for generating item pairs by rank instead of item ID."""

import pytest

from shelfrank.operators import cooccurrence as co
from shelfrank.sources.scratch import materialize
from tests.support import assert_tables_equal, measure_shuffle_bytes


@pytest.mark.parametrize(
    "crawler_width", [co.CRAWLER_WIDTH, 300], ids=["plain", "crawler"]
)
def test_rank_encoding_produces_same_pairs_with_fewer_shuffle_bytes(
    spark, monkeypatch, crawler_width
):
    events = spark.range(-400, 30_000).selectExpr(
        "greatest(id, 0) DIV 150 AS user_id",
        "xxhash64(pmod(xxhash64(id), 1500)) AS item_id",
    )
    history = events.distinct().selectExpr("*", "1L AS events")
    interactions = materialize(
        co.build_weighted_touches(history, spark.range(200).toDF("user_id"))
    )
    results = []

    def measure_shuffle_cost(min_ranked_pairs: float) -> int:
        monkeypatch.setattr(co, "MIN_RANKED_PAIRS", min_ranked_pairs)

        def collect_pairs() -> None:
            results.append(
                co.supported_pairs(interactions, crawler_width=crawler_width).toArrow()
            )

        return measure_shuffle_bytes(spark, collect_pairs)

    assert measure_shuffle_cost(0) < 0.5 * measure_shuffle_cost(float("inf"))
    assert results[0].num_rows > 0
    assert_tables_equal(*results)
