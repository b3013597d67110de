"""Tests for the shuffle cost of lookup joins."""

from shelfrank.operators.skew import lookup_join
from tests.support import assert_tables_equal, measure_shuffle_bytes


def test_lookup_join_shuffles_no_more_than_plain_join(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    facts = spark.range(50_000).selectExpr(
        "if(id > 0, xxhash64(id), NULL) AS key", "id"
    )
    lookup_df = spark.range(100).selectExpr("xxhash64(id) AS key", "id AS value")
    actual = lookup_join(facts, lookup_df, "key")
    baseline = facts.join(lookup_df, "key", "left")
    assert (
        0
        < measure_shuffle_bytes(spark, actual.toArrow)
        < 1.05 * measure_shuffle_bytes(spark, baseline.toArrow)
    )
    assert_tables_equal(actual, baseline)
