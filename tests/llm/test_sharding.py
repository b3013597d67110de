"""Test bucket splitting against a recursive reference, and shard stability as a corpus grows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl, octet_length

from shelfrank.llm import sharding
from tests.llm.samples import LONG_MIN, documents
from tests.support import rows

SHARD_SIZE_LIMIT = 2000
SHARD_SIZE_COLUMNS = ("shard_docs", "shard_bytes")


def compute_expected_buckets(
    members: list[tuple[int, int]], depth: int = 0, prefix: int = 0
) -> list[tuple]:
    total_bytes = sum(doc_bytes for _, doc_bytes in members)
    if (
        total_bytes <= SHARD_SIZE_LIMIT
        or len({doc_hash for doc_hash, _ in members}) == 1
    ):
        return [(depth, prefix, len(members), total_bytes)] if members else []
    shift = sharding.HASH_BITS - depth - 1
    return [
        bucket
        for child_prefix in (2 * prefix, 2 * prefix + 1)
        for bucket in compute_expected_buckets(
            [m for m in members if m[0] >> shift == child_prefix],
            depth + 1,
            child_prefix,
        )
    ]


def ordinary(count: int) -> list[tuple]:
    return [(n, "é" * (n * 37 % 200)) for n in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    edge_cases = [
        (-1, None),
        (None, "a"),
        (None, "b"),
        (LONG_MIN, "x" * 100_000),
        *[(-2, "y" * 900)] * 3,
    ]
    return documents(spark, ordinary(300) + edge_cases)


@pytest.mark.parametrize("spare_bits", [8, 0], ids=["one-pass", "several-passes"])
def test_splits_only_oversized_buckets(docs, monkeypatch, spare_bits):
    monkeypatch.setattr(sharding, "_SPARE_BITS", spare_bits)
    members = rows(
        docs.select(sharding.document_hash(), nvl(octet_length("text"), lit(0)))
    )
    buckets_df = sharding.split_buckets(docs, SHARD_SIZE_LIMIT)
    assert rows(buckets_df, "depth", "prefix", *SHARD_SIZE_COLUMNS) == sorted(
        compute_expected_buckets(members)
    )
    assert rows(buckets_df.filter("oversized"), *SHARD_SIZE_COLUMNS) == [
        (1, 100_000),
        (3, 2700),
    ]


def test_shards_round_trip_and_support_lookup_by_id(spark, docs, tmp_path):
    sharding.write_shards(docs, str(tmp_path), 5 * SHARD_SIZE_LIMIT)
    shards_df = sharding.read_shards(spark, str(tmp_path))
    assert rows(shards_df.select("document.*")) == rows(docs)
    total_bytes = nvl(F.sum(octet_length("document.text")), lit(0))
    expected_sizes = rows(
        sharding.read_buckets(spark, str(tmp_path)), "shard_id", *SHARD_SIZE_COLUMNS
    )
    assert (
        rows(shards_df.groupBy("shard_id").agg(F.count("*"), total_bytes))
        == expected_sizes
    )
    matched_df = sharding.find_documents(spark, str(tmp_path), [7, LONG_MIN, 12345])
    assert rows(matched_df) == rows(docs.filter(col("doc_id").isin(7, LONG_MIN)))


def test_corpus_growth_moves_documents_only_to_descendant_shards(spark):
    def get_shard_assignments(count: int) -> dict[int, str]:
        corpus_df = documents(spark, ordinary(count))
        assigned_df = sharding.assign_shards(
            corpus_df, sharding.split_buckets(corpus_df, SHARD_SIZE_LIMIT)
        )
        return {
            doc_id: f"{shard:b}"
            for doc_id, shard in rows(assigned_df, "document.doc_id", "shard_id")
        }

    before = get_shard_assignments(200)
    after = get_shard_assignments(260)
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert 0 < sum(after[doc_id] != shard for doc_id, shard in before.items()) < 100


def test_handles_empty_input(spark, tmp_path):
    sharding.write_shards(documents(spark, []), str(tmp_path))
    assert sharding.read_shards(spark, str(tmp_path)).isEmpty()
    assert sharding.read_buckets(spark, str(tmp_path)).isEmpty()
