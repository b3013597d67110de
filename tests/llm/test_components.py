"""Test connected components and salted groups."""

import random

from pyspark.sql.functions import count, spark_partition_id

from shelfrank.llm.components import connected_components
from shelfrank.llm.groups import SaltedGroups
from tests.llm.samples import LONG_MAX, LONG_MIN, brute_force_components
from tests.support import rows


def test_components_match_brute_force_across_many_chunks(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(300)] + [
        (-5, 1000 + leaf) for leaf in range(200)
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    edges += [(LONG_MIN, LONG_MAX), (LONG_MIN, LONG_MAX), (9000, 9000)]
    rng.shuffle(edges)
    actual = rows(
        connected_components(spark.createDataFrame(edges, "a long, b long"), 100)
    )
    nodes = {node for edge in edges for node in edge}
    assert len(actual) == len(nodes)
    expected = brute_force_components(nodes, edges)
    assert {node: expected[component] for node, component in actual} == expected
    assert len({component for _, component in actual}) == len(set(expected.values()))


def test_salting_spreads_skewed_group_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 > 0, id, 0) AS key")
    groups = SaltedGroups(skewed_df, "key", spread_by="id")
    with_size_df = groups.attach(groups.summary(size=count("*")))
    assert rows(with_size_df.groupBy("size").count()) == [(1, 20_000), (10_000, 10_000)]
    partition_sizes = [
        size for _, size in rows(with_size_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / len(partition_sizes)
