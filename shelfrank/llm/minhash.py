"""MinHash LSH banding with exact Jaccard verification of candidate pairs."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from shelfrank.llm.arrays import hash_multipliers, owners
from shelfrank.llm.components import contract_to_stars
from shelfrank.llm.groups import SaltedGroups
from shelfrank.llm.tasks import Batches, map_batches
from shelfrank.operators.skew import repartition_for_fanout
from shelfrank.sources.scratch import materialize

MAX_BLOCK_MEMBERS = 1024

_MAX_BLOCK_SHINGLES = 1 << 17
_SHINGLES_PER_CHUNK = 2048
# Ensures that a similarity equal to the threshold passes despite floating-point rounding.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Banding:
    """LSH parameters: two sets collide if all ``rows`` MinHashes match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int = 128) -> "Banding":
        """Return the most selective banding that achieves ``recall`` at ``threshold``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot give a recall of {recall} at {threshold}"
        )

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def buckets(
        self, shingles: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return one bucket per band for each ascending, non-empty range of shingle hashes."""
        hashes32 = np.append(shingles >> 32, 0).astype(np.uint32)
        bounds = np.c_[starts, stops].ravel()
        num_hashes = self.bands * self.rows
        permutations = hash_multipliers(num_hashes, "min-hash permutations").astype(
            np.uint32
        )
        min_hashes = [
            np.minimum.reduceat(hashes32 * factor, bounds)[::2]
            for factor in permutations
        ]
        weighted = np.stack(min_hashes, axis=1) * hash_multipliers(
            num_hashes, "min-hash bands"
        )
        return weighted.reshape(-1, self.bands, self.rows).sum(axis=2).view(np.int64)


def find_bucket_collisions(signatures: DataFrame) -> DataFrame:
    """Return ``(unit, buckets, company)`` for each unit that shares a bucket with another unit.

    ``signatures`` must contain distinct ``(unit, buckets)`` rows. In the result, ``buckets`` lists
    only the shared buckets, and ``company`` is the sum of their sizes.
    """
    postings = signatures.select("unit", explode("buckets").alias("bucket"))
    bucket_groups = SaltedGroups(postings, "bucket", spread_by="unit")
    shared = bucket_groups.attach(
        materialize(bucket_groups.summary(size=count("*")).filter("size > 1"))
    )
    return shared.groupBy("unit").agg(
        collect_list("bucket").alias("buckets"), F.sum("size").alias("company")
    )


def find_verified_edges(
    candidates: DataFrame, threshold: float, block_members: int = MAX_BLOCK_MEMBERS
) -> DataFrame:
    """Return edges between colliding units whose Jaccard similarity is at least ``threshold``.

    The edges produce the same connected components as the full set of such pairs.

    ``candidates`` is the materialized output of :func:`find_bucket_collisions`, with each unit's
    distinct ``shingles`` added. Bucket members are first compared with the bucket's pivot, the
    member with the highest total bucket size (``company``). This resolves a near-duplicate cluster
    of any size with one comparison per member. Only outliers (``is_stray``), which are not similar
    to the pivot, are also compared with the other members, unless they have too many unique
    shingles to match any of them.
    """
    postings = candidates.select("unit", "company", explode("buckets").alias("bucket"))
    bucket_groups = SaltedGroups(postings, "bucket", spread_by="unit")
    with_pivot = bucket_groups.attach(
        bucket_groups.summary(pivot=F.max(struct("company", "unit"))["unit"])
    )
    pairs = with_pivot.filter(col("unit") != col("pivot")).groupBy("unit", "pivot")
    pairs = materialize(pairs.agg(collect_list("bucket").alias("buckets")))

    shingle_sets = candidates.select("unit", "shingles")
    pivot_groups = SaltedGroups(pairs, "pivot", spread_by="unit")
    pivots = pivot_groups.summary().join(
        shingle_sets.toDF("pivot", "pivot_shingles"), "pivot"
    )
    symmetric_diff = concat(
        array_except("shingles", "pivot_shingles"),
        array_except("pivot_shingles", "shingles"),
    )
    compared = materialize(
        pivot_groups.attach(pivots)
        .join(shingle_sets, "unit")
        .withColumns({"size": size("shingles"), "difference": symmetric_diff})
        .withColumn("both_sizes", col("size") + size("pivot_shingles"))
        .withColumn(
            "is_stray",
            ~_meets_jaccard_threshold(col("both_sizes"), size("difference"), threshold),
        )
        .select("unit", "pivot", "buckets", "size", "difference", "is_stray")
    )
    outlier_edges = map_batches(
        _stray_tiles(
            _prune_dissimilar_members(compared, threshold, block_members), block_members
        ),
        partial(_find_edges_in_batches, threshold=threshold),
        "pivot long, unit long",
    )
    return (
        compared.filter(~col("is_stray"))
        .select("pivot", "unit")
        .unionByName(outlier_edges)
    )


def _meets_jaccard_threshold(
    size_sum: Column | np.ndarray, diff_size: Column | np.ndarray, threshold: float
) -> Column | np.ndarray:
    """Check the Jaccard threshold from two sets' summed sizes and symmetric difference size."""
    return size_sum - diff_size >= (size_sum + diff_size) * (threshold - _TOLERANCE)


def _num_blocks(condition: Column, block_members: int) -> Column:
    """Return how many size-bounded blocks a group needs for the members matching ``condition``."""
    num_members = count_if(condition)
    num_shingles = F.sum(when(condition, size("difference")))
    required_blocks = greatest(
        num_members / block_members, num_shingles / _MAX_BLOCK_SHINGLES
    )
    return least(num_members, ceil(required_blocks))


def _prune_dissimilar_members(
    compared: DataFrame, threshold: float, block_members: int
) -> DataFrame:
    """Drop outliers that provably cannot match any other member with the same pivot.

    Texts that share boilerplate produce millions of false-positive collisions. If only one member
    differs from the pivot in a shingle, it also differs from every other member in that shingle,
    and such shingles can be counted in linear time. A member's ``slack`` is its contribution to the
    Jaccard inequality when only those shingles are counted, so two members can match only if their
    slacks sum to at least zero. Groups whose outliers fit in one block are not pruned, since
    comparing one block with the rest is also linear.
    """
    pivot_groups = SaltedGroups(compared, "pivot", spread_by="unit")
    pair_key = ["pivot", "unit"]
    large_groups = pivot_groups.summary(
        blocks=_num_blocks(col("is_stray"), block_members)
    )
    if (large_groups := materialize(large_groups.filter("blocks > 1"))).isEmpty():
        return compared
    large_group_members = pivot_groups.attach(large_groups)
    unique_counts = (
        large_group_members.select(*pair_key, explode("difference").alias("shingle"))
        .groupBy("pivot", "shingle")
        .agg(count("*").alias("holders"), F.min("unit").alias("unit"))
        .filter("holders = 1")
        .groupBy(*pair_key)
        .agg(count("*").alias("lone"))
    )
    min_similarity = threshold - _TOLERANCE
    diff_budget = (1 - min_similarity) * col("size")
    slack = (diff_budget - (1 + min_similarity) * coalesce("lone", lit(0))).alias(
        "slack"
    )
    with_slack = large_group_members.join(unique_counts, pair_key, "left").select(
        *pair_key, "size", "is_stray", slack
    )
    slack_groups = SaltedGroups(materialize(with_slack), "pivot", spread_by="unit")
    # A matching set is at most 1 / min_similarity times as large, which also bounds its slack.
    max_partner_slack = least("most_slack", diff_budget / min_similarity)
    prunable = slack_groups.attach(
        slack_groups.summary(most_slack=F.max("slack"))
    ).filter(col("is_stray") & (col("slack") + max_partner_slack < 0))
    return materialize(compared.join(prunable, pair_key, "left_anti"))


def _stray_tiles(compared: DataFrame, block_members: int) -> DataFrame:
    """Hash-partition buckets with outliers into blocks; pair each outlier block with all blocks."""
    members = compared.withColumn("bucket", explode("buckets")).drop("buckets", "pivot")
    bucket_groups = SaltedGroups(members, "bucket", spread_by="unit")
    is_outlier = col("is_stray")
    block_counts = bucket_groups.summary(
        members=count("*"),
        stray_blocks=_num_blocks(is_outlier, block_members),
        other_blocks=_num_blocks(~is_outlier, block_members),
    )
    outlier_blocks = col("stray_blocks")
    other_blocks = col("other_blocks")
    unit_hash = F.hash("unit")
    block = when(is_outlier, pmod(unit_hash, outlier_blocks)).otherwise(
        outlier_blocks + pmod(unit_hash, other_blocks)
    )
    partner_blocks = sequence(
        lit(0),
        when(is_outlier, outlier_blocks + other_blocks).otherwise(outlier_blocks) - 1,
    )
    assignments = (
        bucket_groups.attach(
            block_counts.filter((outlier_blocks > 0) & (col("members") > 1))
        )
        .withColumn("block", block)
        .withColumn("partner", explode_outer(partner_blocks))
        .withColumn("tile", sort_array(array("block", "partner")))
    )
    member = struct("unit", "size", "difference", "block")
    tiles = repartition_for_fanout(
        assignments.select("bucket", "tile", member.alias("member")), "bucket", "tile"
    )
    return tiles.groupBy("bucket", "tile").agg(collect_list("member").alias("members"))


def _find_edges_in_batches(batches: Batches, threshold: float) -> Iterator[tuple]:
    for batch in batches:
        tiles = zip(batch["members"], batch["tile"].to_pylist())
        edges = [
            _find_tile_edges(members.values, *blocks, threshold)
            for members, blocks in tiles
        ]
        yield tuple(np.hstack(edges))


def _find_tile_edges(
    members: pa.StructArray, left_block: int, right_block: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find the matching pairs between two blocks and return them contracted to star edges.

    Only the differences from the pivot are needed: two members differ in a shingle if and only if
    exactly one of them differs from the pivot in it.
    """
    units, sizes, blocks = (
        members.field(name).to_numpy() for name in ("unit", "size", "block")
    )
    left = np.flatnonzero(blocks == left_block)
    right = np.flatnonzero(blocks == right_block)
    differences = members.field("difference")
    offsets = differences.offsets.to_numpy()
    _, shingle_ids, shingle_counts = np.unique(
        differences.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = shingle_counts[shingle_ids] > 1
    row = owners(offsets)[is_shared]
    column = np.cumsum(shingle_counts > 1)[shingle_ids[is_shared]] - 1

    diff_sizes = np.add.outer(np.diff(offsets)[left], np.diff(offsets)[right])
    for start in range(
        0, (num_shared := np.sum(shingle_counts > 1)), _SHINGLES_PER_CHUNK
    ):
        incidence = np.zeros(
            (len(units), min(num_shared - start, _SHINGLES_PER_CHUNK)), np.float32
        )
        in_chunk = (start <= column) & (column < start + _SHINGLES_PER_CHUNK)
        incidence[row[in_chunk], column[in_chunk] - start] = 1
        diff_sizes -= 2 * (incidence[left] @ incidence[right].T).astype(np.int32)
    size_sums = np.add.outer(sizes[left], sizes[right])
    src, dst = np.nonzero(_meets_jaccard_threshold(size_sums, diff_sizes, threshold))
    src, dst = units[left[src]], units[right[dst]]
    return contract_to_stars(src[src != dst], dst[src != dst])
