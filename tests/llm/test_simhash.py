"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from shelfrank.llm import simhash
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    brute_force_components,
)
from tests.support import rows


def plain_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingle_starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + 3]).encode(), 42)
        for n in shingle_starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_near_duplicate_groups_match_brute_force(spark):
    base_text = generate_text(0, 600)
    texts = [
        *EDGE_CASE_TEXTS,
        "Two words",
        "two\nWORDS",
        generate_text(1, 40_000),
        base_text,
    ]
    texts += [
        replace_words(base_text, *range(0, 30 * num_edits, 30))
        for num_edits in range(1, 15)
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    pairs = combinations(range(len(texts)), 2)
    similar_pairs = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    components = brute_force_components(range(len(texts)), similar_pairs)
    assert len(set(components.values())) < len(set(fingerprints))

    docs_df = documents(spark, [*enumerate(texts), (3, texts[3]), (None, texts[3])])
    expected = [
        (n, to_signed_int64(fingerprints[n]), components[n], n == components[n])
        for n in components
    ]
    expected += [
        (doc_id, to_signed_int64(fingerprints[3]), 3, False) for doc_id in (None, 3)
    ]
    actual = rows(
        simhash.near_copy_groups(docs_df),
        "doc_id",
        "fingerprint",
        "component_id",
        "kept",
    )
    assert len(actual) == len(expected) and set(actual) == set(expected)


@pytest.mark.parametrize(
    ("distance", "shard_members"), [(2, 512), (2, 3), (3, 8), (1, 2)]
)
def test_oversized_shards_preserve_connected_components(spark, distance, shard_members):
    rng = random.Random(distance)
    cluster_centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    bit_masks = [1 << bit for bit in (*range(10), 17, 26, 35, 44, 53, 62, 63)]
    fingerprints = {
        c ^ sum(rng.sample(bit_masks, rng.randint(2, 6)))
        for c in cluster_centers
        for _ in range(120)
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]

    fingerprints_df = spark.createDataFrame(
        [(to_signed_int64(fp),) for fp in fingerprints], "fingerprint long"
    )
    signed_edges = rows(
        simhash.link_similar_fingerprints(fingerprints_df, distance, shard_members)
    )
    edges = [(src % 2**64, dst % 2**64) for src, dst in signed_edges]
    assert similar_pairs and brute_force_components(
        fingerprints, edges
    ) == brute_force_components(fingerprints, similar_pairs)


def test_handles_empty_input_and_rejects_out_of_range_distance(spark):
    empty_df = documents(spark, [])
    deduplicated_df = simhash.drop_near_duplicates(empty_df)
    assert deduplicated_df.isEmpty() and deduplicated_df.columns == empty_df.columns
    with pytest.raises(ValueError, match="0 to 3 bits"):
        simhash.link_similar_fingerprints(empty_df, 4)
