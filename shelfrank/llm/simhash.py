"""Near-duplicate detection with SimHash (Charikar, 2002) and an inverted index of positional bytes.

Fingerprints within Hamming distance ``d`` share at least ``8 - d`` of their eight bytes. The index
keys each fingerprint by (position, byte), counts the posting lists each pair shares, keeps the
pairs that reach that threshold, and verifies their exact Hamming distance.

A single byte's posting list would hold 1/256 of the corpus, so the index is sharded. Fingerprints
in a shard agree on its *anchor* bytes, which count towards every pair's matches, and the anchors
are chosen so that any pair reaching the threshold shares at least one shard. An oversized shard is
split by anchoring one more byte, until the anchors alone reach the threshold and only verification
remains.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
)

from shelfrank.llm.arrays import owners, slice_by_weight
from shelfrank.llm.components import connected_components, contract_to_stars
from shelfrank.llm.corpus import doc_id, select_documents, text_hash, text_or_empty
from shelfrank.llm.groups import SaltedGroups
from shelfrank.llm.tasks import (
    Batches,
    partition_by_row_count,
    map_batches,
    slice_batches,
)
from shelfrank.operators.skew import union_all
from shelfrank.sources.scratch import materialize, releases_scratch

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
MAX_SHARD_MEMBERS = 512

_HASH_SEED = 42
_FINGERPRINT_BYTES = 8
_HASHES_PER_CHUNK = 1 << 15
_PAIRS_PER_CHUNK = 1 << 19


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash of a text: the bitwise majority of its shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text shorter than a shingle is
    treated as a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    hashes = np.fromiter(digests, np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


@releases_scratch
def near_copy_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, text_hash, fingerprint, component_id, component_size, kept)`` per row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and exactly one row with
    that id is marked ``kept``.

    Null and empty texts have fingerprint zero and are matched like any other; long texts are not
    truncated. Duplicate rows belong to the same component. A null ``doc_id`` sorts last. Empty
    input yields empty output. Other columns are ignored.
    """
    fingerprinted = map_batches(
        docs.select(
            doc_id(), text_hash(), text_or_empty().cast("binary").alias("text")
        ),
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "doc_id long, text_hash long, fingerprint long",
    )
    rows = materialize(
        fingerprinted.withColumn("serial", monotonically_increasing_id())
    )
    by_fingerprint = SaltedGroups(rows, "fingerprint", spread_by="serial")
    sort_key = struct(isnull("doc_id"), "doc_id", "text_hash", "serial")
    distinct_fingerprints = materialize(
        by_fingerprint.summary(size=count("*"), senior=F.min(sort_key))
    )

    components = connected_components(
        link_similar_fingerprints(distinct_fingerprints, max_distance)
    )
    labelled = distinct_fingerprints.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "fingerprint"))
    by_component = SaltedGroups(labelled, "component", spread_by="fingerprint")
    with_component_stats = by_component.attach(
        by_component.summary(component_size=F.sum("size"), first=F.min("senior"))
    )
    return by_fingerprint.attach(with_component_stats).select(
        "doc_id",
        "text_hash",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "component_size",
        (col("serial") == col("first.serial")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs`` to the rows kept by :func:`near_copy_groups`, with all columns."""
    return select_documents(
        docs, near_copy_groups(docs, shingle_words, max_distance).filter("kept")
    )


def link_similar_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    shard_members: int = MAX_SHARD_MEMBERS,
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance`` bits."""
    if not 0 <= max_distance <= 3:
        raise ValueError("the index supports distances of 0 to 3 bits")
    # A matching pair differs in at most max_distance of the four two-byte blocks.
    matching_blocks = combinations(range(4), 4 - max_distance)
    anchor_masks = [
        _mask([b for b in range(_FINGERPRINT_BYTES) if b // 2 in blocks])
        for blocks in matching_blocks
    ]
    members = distinct_fingerprints.select(
        "fingerprint", explode(_long_array(anchor_masks)).alias("anchors")
    )

    levels, total_rows = [], 0
    for missing_matches in range(max_distance, -1, -1):
        members = members.withColumn(
            "shard", col("fingerprint").bitwiseAND(col("anchors"))
        )
        by_shard = SaltedGroups(members, ["anchors", "shard"], spread_by="fingerprint")
        candidates = materialize(
            by_shard.attach(by_shard.summary(size=count("*")).filter("size > 1"))
        )
        # Once only max_distance free bytes remain, their possible values bound the shard size.
        is_oversized = (col("size") > shard_members) & lit(missing_matches > 0)
        ready_rows, oversized_rows = candidates.agg(
            count_if(~is_oversized), count_if(is_oversized)
        ).first()
        levels.append(candidates.filter(~is_oversized))
        total_rows += ready_rows
        if not oversized_rows:
            break
        refined = candidates.filter(is_oversized).select(
            "fingerprint", _refine_anchors(max_distance)
        )
        members = partition_by_row_count(refined.distinct(), oversized_rows)

    grouped = union_all(levels).groupBy("anchors", "shard")
    shards = grouped.agg(collect_list("fingerprint").alias("members"))
    search = partial(_search_shards, max_distance=max_distance)
    return map_batches(
        partition_by_row_count(shards, total_rows),
        search,
        "centre long, fingerprint long",
    )


def _mask(positions: list[int]) -> int:
    return int.from_bytes(
        [0xFF * (b in positions) for b in range(_FINGERPRINT_BYTES)],
        "little",
        signed=True,
    )


def _long_array(values: list[int]) -> Column:
    return array(*(lit(value).cast("long") for value in values))


def _refine_anchors(max_distance: int) -> Column:
    """Anchor each of ``max_distance + 1`` free bytes in turn; a matching pair must share one."""
    byte_masks = _long_array(
        [_mask([position]) for position in range(_FINGERPRINT_BYTES)]
    )
    free_masks = F.filter(byte_masks, lambda mask: mask.bitwiseAND(col("anchors")) == 0)
    candidate_masks = F.slice(free_masks, 1, max_distance + 1)
    return explode(
        transform(candidate_masks, lambda mask: mask.bitwiseOR(col("anchors")))
    ).alias("anchors")


def _compute_fingerprints(batches: Batches, shingle_words: int) -> Iterator[tuple]:
    for batch in slice_batches(batches, "text"):
        fingerprints = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        yield batch["doc_id"], batch["text_hash"], fingerprints


def _search_shards(batches: Batches, max_distance: int) -> Iterator[tuple]:
    for batch in batches:
        anchor_masks = batch["anchors"].to_numpy()
        for mask in np.unique(anchor_masks).tolist():
            free_positions = [
                position
                for position in range(_FINGERPRINT_BYTES)
                if not mask & _mask([position])
            ]
            shards = batch["members"].filter(anchor_masks == mask)
            sizes = shards.value_lengths().to_numpy().astype(np.int64)
            for chunk in slice_by_weight(sizes**2, _PAIRS_PER_CHUNK):
                fingerprints = shards[chunk].flatten().to_numpy()
                if len(free_positions) > max_distance:
                    shard_indices = owners(shards[chunk].offsets.to_numpy())
                    left, right = _count_filter(
                        fingerprints,
                        shard_indices,
                        free_positions,
                        len(free_positions) - max_distance,
                    )
                else:
                    left, right = _probe_neighbours(
                        fingerprints, free_positions, max_distance
                    )
                is_match = (
                    np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
                )
                yield contract_to_stars(left[is_match], right[is_match])


def _count_filter(
    fingerprints: np.ndarray,
    shard_indices: np.ndarray,
    free_positions: list[int],
    min_matches: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs within each shard that share at least ``min_matches`` free bytes."""
    positions = np.array(free_positions)
    byte_values = fingerprints[:, None] >> 8 * positions & 0xFF
    posting_keys = (
        shard_indices.astype(np.int64)[:, None] << 11 | positions << 8 | byte_values
    ).ravel()
    order = np.argsort(posting_keys, kind="stable")
    sorted_keys = np.append(posting_keys[order], -1)
    row_indices = order // len(free_positions)

    cooccurrences = [order[:0]]
    active = np.arange(len(order))
    gap = 1
    while len(active := active[sorted_keys[active] == sorted_keys[active + gap]]):
        cooccurrences.append(
            row_indices[active] * len(fingerprints) + row_indices[active + gap]
        )
        gap += 1
    pairs, match_counts = np.unique(np.concatenate(cooccurrences), return_counts=True)
    left, right = np.divmod(pairs[match_counts >= min_matches], len(fingerprints))
    return fingerprints[left], fingerprints[right]


def _probe_neighbours(
    fingerprints: np.ndarray, free_positions: list[int], max_distance: int
) -> np.ndarray:
    """Find pairs by probing bit-flipped values, for when every pair would pass the count filter."""
    sorted_fingerprints = np.sort(fingerprints.view(np.uint64))
    bit_masks = [
        1 << 8 * position + bit for position in free_positions for bit in range(8)
    ]
    pairs = [np.empty((2, 0), np.uint64)]
    for distance in range(1, max_distance + 1):
        for flipped_bits in combinations(bit_masks, distance):
            probes = sorted_fingerprints ^ np.uint64(sum(flipped_bits))
            is_hit = (
                sorted_fingerprints.take(
                    np.searchsorted(sorted_fingerprints, probes), mode="clip"
                )
                == probes
            )
            pairs.append(
                np.stack([sorted_fingerprints, probes])[
                    :, is_hit & (sorted_fingerprints < probes)
                ]
            )
    return np.hstack(pairs).view(np.int64)
