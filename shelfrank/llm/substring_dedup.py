"""Substring deduplication: remove repeated passages from documents, keeping the first occurrence.

A *paragraph* is a line of any length. Paragraphs are bucketed with MinHash LSH, candidate pairs are
verified by the exact Jaccard similarity of their shingles, and each connected component is a
*cluster*. A paragraph shorter than a shingle matches only exact duplicates. A *chain* of adjacent
paragraphs totalling ``min_words`` words is removed if the same cluster sequence occurred earlier.

Paragraph matching misses a passage that is embedded in a longer line or has different line breaks,
because it shares no paragraphs with its source. The same passes therefore also find every *run*
(n-gram of ``min_words`` words) that appears verbatim in another document. Consecutive runs with the
same minimizer (the ``anchor`` column) form a *segment* (hashed in the ``stretch`` column). Segments
are compared whole, and individual runs only where segments with the same minimizer differ.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    floor,
    inline,
    isnotnull,
    sort_array,
    struct,
)

from shelfrank.llm import minhash
from shelfrank.llm.arrays import build_struct_lists, offsets_of, concat_ranges
from shelfrank.llm.components import connected_components
from shelfrank.llm.corpus import doc_id, text_or_empty
from shelfrank.llm.groups import SaltedGroups
from shelfrank.llm.shingles import Words, compute_minimizers, hash_shingles, hash_spans
from shelfrank.llm.tasks import Batches, map_batches, slice_batches
from shelfrank.operators.skew import union_all
from shelfrank.session import default_settings
from shelfrank.sources.scratch import materialize, releases_scratch

# The key includes a short hash of the text, in case several texts share a doc_id.
_DOCUMENT_KEY = ["doc_id", "version"]
_SPAN_SCHEMA = "struct<start: int, stop: int>"
# A short line's bucket hashes are larger than its text, so limit the bands shuffled per pass.
_BANDS_PER_PASS = 6
# The largest buckets in a sample skip the shuffle. Any other holds a small share of the postings.
_MAX_HOT_BUCKETS = 4096
_SAMPLED_SHARE = 0.01
_SPARK_CONF = {
    # Each step is materialized, so its shuffle files can be deleted without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Use a shuffled hash join to avoid sorting the postings when the build side is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


@dataclass(frozen=True)
class DedupConfig:
    """Deduplication thresholds. ``recall`` is a similar pair's minimum collision probability."""

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999

    def __post_init__(self):
        if not 1 <= self.shingle_words < self.min_words:
            raise ValueError("a passage must be longer than a shingle")

    @cached_property
    def banding(self) -> minhash.Banding:
        """The LSH banding tuned for the configured similarity and recall."""
        return minhash.Banding.tuned(self.similarity, self.recall)


def remove_duplicate_passages(
    docs: DataFrame, rules: DedupConfig = DedupConfig()
) -> DataFrame:
    """Remove duplicate passages from each document, keeping the first occurrence.

    Returns ``(doc_id, n_words, repeated_words, removed_words, removed_spans, text)`` for every row.
    ``repeated_words`` counts the words in passages that also occur elsewhere. They are removed
    except in the first occurrence, ordered by ``doc_id`` and then position. ``removed_spans`` are
    zero-based, half-open ranges of the original words, and ``text`` is the remaining text. Words
    are compared by 64-bit hashes, ignoring ASCII case.

    Null text is treated as empty, and long text is not truncated. Duplicate rows count as one
    document and get the same result. Rows with a null ``doc_id`` keep their text unchanged. Empty
    input produces empty output. Other columns are ignored.
    """
    text = text_or_empty().cast("binary")
    texts = docs.select(doc_id(), F.hash(text).alias("version"), text.alias("text"))
    with default_settings(docs.sparkSession, _SPARK_CONF):
        annotated = texts.join(
            _find_duplicates_by_document(texts, rules), _DOCUMENT_KEY, "left"
        )
    return map_batches(
        annotated.drop("version"),
        _cut,
        "doc_id long, n_words long, repeated_words long, removed_words long, "
        f"removed_spans array<{_SPAN_SCHEMA}>, text string",
    )


@releases_scratch
def _find_duplicates_by_document(texts: DataFrame, rules: DedupConfig) -> DataFrame:
    """Return each affected document's ``repeats``: word ranges, flagged if they occur earlier."""
    sketches = materialize(
        map_batches(
            texts.filter(isnotnull("doc_id")),
            partial(_sketch_documents, rules=rules),
            "doc_id long, version int, "
            "paragraphs array<struct<start: int, stop: int, unit: long, buckets: array<long>>>, "
            "stretches array<struct<start: int, stop: int, anchor: long, stretch: long>>",
        )
    )
    paragraphs = sketches.select(*_DOCUMENT_KEY, inline("paragraphs"))
    segments = _find_shared_segments(
        sketches.select(*_DOCUMENT_KEY, inline("stretches"))
    )
    candidate_segments = segments.filter("is_varied AND doc_id = first").groupBy(
        *_DOCUMENT_KEY
    )
    candidates = _find_colliding_paragraphs(paragraphs, rules).join(
        candidate_segments.agg(collect_set(struct("start", "stop")).alias("stretches")),
        _DOCUMENT_KEY,
        "full",
    )
    candidate_hashes = materialize(
        map_batches(
            texts.join(materialize(candidates), _DOCUMENT_KEY).dropDuplicates(
                _DOCUMENT_KEY
            ),
            partial(_extract_candidate_hashes, rules=rules),
            "doc_id long, version int, runs array<struct<start: int, run: long>>, colliding "
            "array<struct<unit: long, buckets: array<long>, company: long, shingles: array<long>>>",
        )
    )
    clusters = _cluster_paragraphs(candidate_hashes.select(inline("colliding")), rules)
    duplicates = union_all(
        [
            _find_duplicate_chains(
                _find_matched_paragraphs(paragraphs.drop("buckets"), clusters), rules
            ),
            segments.filter("first < last").select(
                *_DOCUMENT_KEY, "start", "stop", _is_later_occurrence()
            ),
            _find_duplicate_runs(
                candidate_hashes.select(*_DOCUMENT_KEY, inline("runs")), rules
            ),
        ]
    )
    duplicate_spans = collect_set(struct("start", "stop", "is_later"))
    return duplicates.groupBy(*_DOCUMENT_KEY).agg(duplicate_spans.alias("repeats"))


@releases_scratch
def _find_colliding_paragraphs(paragraphs: DataFrame, rules: DedupConfig) -> DataFrame:
    """Return the paragraphs with LSH collisions, grouped by the document to read them from.

    Exact duplicates share a content hash (``unit``) and are read only once.
    """
    shared_buckets = union_all(
        _find_shared_buckets(
            paragraphs.withColumn("buckets", F.slice("buckets", band, _BANDS_PER_PASS))
        )
        for band in range(1, rules.banding.bands + 1, _BANDS_PER_PASS)
    )
    signatures = materialize(
        shared_buckets.groupBy("unit").agg(collect_set("bucket").alias("buckets"))
    )
    unique_paragraphs = paragraphs.drop("buckets").dropDuplicates(["unit"])
    colliding = minhash.find_bucket_collisions(signatures).join(
        unique_paragraphs, "unit"
    )
    candidate = struct("start", "stop", "unit", "buckets", "company")
    return colliding.groupBy(*_DOCUMENT_KEY).agg(
        collect_list(candidate).alias("paragraphs")
    )


@releases_scratch
def _find_shared_buckets(paragraphs: DataFrame) -> DataFrame:
    """Return ``(unit, bucket)`` for buckets that contain more than one distinct unit.

    Postings are shuffled once, except for hot buckets, which use a broadcast join. The sample
    provides one ``known`` member of each hot bucket, so any other member shows that it is shared.
    """

    def explode_buckets(df: DataFrame) -> DataFrame:
        return df.select("unit", explode("buckets").alias("bucket"))

    sampled = explode_buckets(paragraphs.sample(_SAMPLED_SHARE, seed=0)).groupBy(
        "bucket"
    )
    bucket_sizes = sampled.agg(
        count("*").alias("size"), F.min("unit").alias("known")
    ).filter("size > 1")
    largest_buckets = (
        bucket_sizes.orderBy(desc("size"), "bucket")
        .limit(_MAX_HOT_BUCKETS)
        .drop("size")
    )
    hot_buckets = broadcast(materialize(largest_buckets))
    hot_pairs = (
        explode_buckets(paragraphs).join(hot_buckets, "bucket").filter("unit != known")
    )
    hot_shared = hot_pairs.select(
        explode(array("unit", "known")).alias("unit"), "bucket"
    )

    bucket_window = Window.partitionBy("bucket")
    is_shared = F.min("unit").over(bucket_window) != F.max("unit").over(bucket_window)
    cold_postings = explode_buckets(paragraphs).join(hot_buckets, "bucket", "left_anti")
    cold_shared = (
        cold_postings.withColumn("is_shared", is_shared)
        .filter("is_shared")
        .drop("is_shared")
    )
    return hot_shared.unionByName(cold_shared).distinct()


@releases_scratch
def _find_shared_segments(stretches: DataFrame) -> DataFrame:
    """Return the segments whose minimizer occurs more than once.

    ``is_varied`` is true if the segments with that minimizer are not all identical. ``first`` and
    ``last`` are the smallest and largest ``doc_id`` that contain the exact segment.
    """
    by_minimizer = SaltedGroups(stretches, "anchor", spread_by="doc_id")
    minimizer_stats = by_minimizer.summary(
        size=count("*"), is_varied=F.min("stretch") != F.max("stretch")
    )
    shared = by_minimizer.attach(
        materialize(minimizer_stats.filter("size > 1").drop("size"))
    ).drop("anchor")
    by_segment = SaltedGroups(materialize(shared), "stretch", spread_by="doc_id")
    doc_id_bounds = by_segment.summary(first=F.min("doc_id"), last=F.max("doc_id"))
    return by_segment.attach(doc_id_bounds).drop("stretch")


@releases_scratch
def _cluster_paragraphs(colliding: DataFrame, rules: DedupConfig) -> DataFrame:
    shingle_sets = colliding.withColumn("shingles", array_distinct("shingles"))
    edges = minhash.find_verified_edges(shingle_sets, rules.similarity)
    return connected_components(edges).toDF("unit", "cluster")


@releases_scratch
def _find_matched_paragraphs(paragraphs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return each document's duplicated paragraphs, with their cluster's min and max length."""
    by_unit = SaltedGroups(paragraphs, "unit", spread_by="doc_id")
    units = by_unit.summary(size=count("*"), words=F.max(col("stop") - col("start")))
    units = units.join(clusters, "unit", "left")
    is_duplicate = isnotnull("cluster") | (col("size") > 1)
    units = units.filter(is_duplicate).withColumn(
        "cluster", coalesce("cluster", "unit")
    )
    by_cluster = SaltedGroups(materialize(units), "cluster", spread_by="unit")
    length_bounds = by_cluster.summary(shortest=F.min("words"), longest=F.max("words"))
    occurrences = by_unit.attach(materialize(by_cluster.attach(length_bounds)))
    matched = collect_set(struct("start", "stop", "cluster", "shortest", "longest"))
    return occurrences.groupBy(*_DOCUMENT_KEY).agg(
        sort_array(matched).alias("paragraphs")
    )


@releases_scratch
def _find_duplicate_chains(matched: DataFrame, rules: DedupConfig) -> DataFrame:
    """Return chains of at least ``min_words`` words whose clusters recur without overlapping."""
    chains = map_batches(
        matched,
        partial(_generate_chains, min_words=rules.min_words),
        "doc_id long, version int, start int, stop int, chain long",
    )
    by_chain = SaltedGroups(materialize(chains), "chain", spread_by="doc_id")
    start, stop = (
        struct(*_DOCUMENT_KEY, col(bound).alias("word")) for bound in ("start", "stop")
    )
    chain_bounds = by_chain.summary(first_stop=F.min(stop), last_start=F.max(start))
    shared = by_chain.attach(
        materialize(chain_bounds.filter("first_stop <= last_start"))
    )
    is_later = start >= col("first_stop")
    is_earlier = stop <= col("last_start")
    has_min_words = col("stop") - col("start") >= rules.min_words
    passages = shared.filter(has_min_words & (is_later | is_earlier))
    return passages.select(*_DOCUMENT_KEY, "start", "stop", is_later.alias("is_later"))


def _find_duplicate_runs(postings: DataFrame, rules: DedupConfig) -> DataFrame:
    by_run = SaltedGroups(postings, "run", spread_by="doc_id")
    doc_id_bounds = by_run.summary(first=F.min("doc_id"), last=F.max("doc_id"))
    shared = by_run.attach(
        materialize(doc_id_bounds.filter("first < last").drop("last"))
    )
    # Runs that start in the same block of min_words words overlap, so merge them into one range.
    section = floor(col("start") / rules.min_words).alias("section")
    merged = shared.groupBy(*_DOCUMENT_KEY, _is_later_occurrence(), section).agg(
        F.min("start").alias("start"), (F.max("start") + rules.min_words).alias("stop")
    )
    return merged.drop("section")


def _is_later_occurrence() -> Column:
    return (col("doc_id") > col("first")).alias("is_later")


def _group_ranges_by_text(
    words: Words, start: np.ndarray, stop: np.ndarray | None, **fields
) -> pa.Array:
    """Group sorted word ranges into one list per text, with offsets relative to that text."""
    text_indices = words.text_of(start)
    bounds = {"start": start} if stop is None else {"start": start, "stop": stop}
    relative_bounds = {
        name: (bound - words.offsets[text_indices]).astype(np.int32)
        for name, bound in bounds.items()
    }
    return build_struct_lists(
        text_indices, len(words.offsets) - 1, **relative_bounds, **fields
    )


def _flatten_ranges(
    words: Words, range_lists: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.StructArray]:
    """Invert :func:`_group_ranges_by_text`, returning batch-level starts, stops and the entries."""
    entries = range_lists.flatten()
    text_offsets = words.offsets[range_lists.value_parent_indices().to_numpy()]
    start, stop = (
        text_offsets + entries.field(bound).to_numpy() for bound in ("start", "stop")
    )
    return start, stop, entries


def _sketch_documents(batches: Batches, rules: DedupConfig) -> Iterator[tuple]:
    for batch in slice_batches(batches, "text"):
        words = Words(batch["text"])
        yield *batch.columns[:2], _compute_paragraph_buckets(
            words, rules
        ), _compute_segments(words, rules)


def _compute_paragraph_buckets(words: Words, rules: DedupConfig) -> pa.Array:
    line_offsets = words.line_offsets()
    start = line_offsets[:-1]
    stop = line_offsets[1:]
    has_shingle = np.diff(line_offsets) >= rules.shingle_words
    shingles = hash_shingles(words.hashes, rules.shingle_words)
    shingle_stop = stop - rules.shingle_words + 1
    buckets = rules.banding.buckets(
        shingles, start[has_shingle], shingle_stop[has_shingle]
    )
    bucket_lists = pa.ListArray.from_arrays(
        offsets_of(has_shingle * buckets.shape[1]), buckets.ravel()
    )
    return _group_ranges_by_text(
        words,
        start,
        stop,
        unit=hash_spans(words.hashes, start, stop),
        buckets=bucket_lists,
    )


def _compute_segments(words: Words, rules: DedupConfig) -> pa.Array:
    text_starts = words.offsets[:-1]
    minimizers = compute_minimizers(words.hashes, rules.min_words)
    run_starts = concat_ranges(
        text_starts, np.maximum(text_starts, words.offsets[1:] - rules.min_words + 1)
    )
    is_boundary = np.ones(len(run_starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(run_starts) > 1) | (
        np.diff(minimizers[run_starts]) != 0
    )
    start = run_starts[is_boundary[:-1]]
    stop = run_starts[is_boundary[1:]] + rules.min_words
    hashes = hash_spans(words.hashes, start, stop)
    return _group_ranges_by_text(
        words, start, stop, anchor=minimizers[start], stretch=hashes
    )


def _extract_candidate_hashes(batches: Batches, rules: DedupConfig) -> Iterator[tuple]:
    """Yield each document's run hashes for candidate segments and shingles for LSH candidates."""
    for batch in slice_batches(batches, "text"):
        words = Words(batch["text"])
        start, stop, _ = _flatten_ranges(words, batch["stretches"])
        run_starts = concat_ranges(start, stop - rules.min_words + 1)
        runs = _group_ranges_by_text(
            words,
            run_starts,
            None,
            run=hash_shingles(words.hashes, rules.min_words)[run_starts],
        )

        start, stop, paragraphs = _flatten_ranges(words, batch["paragraphs"])
        stop = stop - rules.shingle_words + 1
        shingles = hash_shingles(words.hashes, rules.shingle_words)[
            concat_ranges(start, stop)
        ]
        colliding = build_struct_lists(
            words.text_of(start),
            batch.num_rows,
            **{name: paragraphs.field(name) for name in ("unit", "buckets", "company")},
            shingles=pa.ListArray.from_arrays(offsets_of(stop - start), shingles),
        )
        yield *batch.columns[:2], runs, colliding


def _generate_chains(batches: Batches, min_words: int) -> Iterator[tuple]:
    """Yield the minimal chains of ``min_words`` words, forwards and backwards from each paragraph.

    Together they cover every longer chain. Near-duplicate paragraphs differ in length, so a chain
    is emitted if it is minimal for any combination of members of its clusters.
    """
    for batch in batches:
        paragraph_lists = batch["paragraphs"]
        row_indices = paragraph_lists.value_parent_indices().to_numpy()
        start, stop, cluster, *lengths = (
            field.to_numpy() for field in paragraph_lists.flatten().flatten()
        )
        is_gap = (np.diff(row_indices) > 0) | (start[1:] != stop[:-1])
        forward_ranges = _find_min_length_ranges(min_words, is_gap, *lengths)
        backward_ranges = _find_min_length_ranges(
            min_words, is_gap[::-1], *(length[::-1] for length in lengths)
        )
        chain_start, chain_stop = np.unique(
            np.hstack([forward_ranges, len(row_indices) - backward_ranges[::-1]]),
            axis=1,
        )
        key_columns = (
            batch[name].take(row_indices[chain_start]) for name in _DOCUMENT_KEY
        )
        yield *key_columns, start[chain_start], stop[chain_stop - 1], hash_spans(
            cluster, chain_start, chain_stop
        )


def _find_min_length_ranges(
    min_words: int, is_gap: np.ndarray, shortest: np.ndarray, longest: np.ndarray
) -> np.ndarray:
    """Return starts and stops of contiguous ranges that can first reach ``min_words`` at their end."""
    starts = np.arange(len(shortest))
    gaps = np.flatnonzero(np.append(is_gap, True)) + 1
    min_stop, max_stop = (
        np.searchsorted(word_offsets, word_offsets[:-1] + min_words)
        for word_offsets in map(offsets_of, (longest, shortest))
    )
    next_gap = gaps[np.searchsorted(gaps, starts, side="right")]
    stop_limit = np.maximum(min_stop, np.minimum(max_stop, next_gap) + 1)
    return np.stack(
        [np.repeat(starts, stop_limit - min_stop), concat_ranges(min_stop, stop_limit)]
    )


def _cut(batches: Batches) -> Iterator[tuple]:
    for batch in slice_batches(batches, "text"):
        words = Words(batch["text"])
        start, stop, duplicates = _flatten_ranges(words, batch["repeats"])
        is_later = duplicates.field("is_later").to_numpy(zero_copy_only=False)
        repeated = _merge_ranges(words, start, stop)
        removed = _merge_ranges(words, start[is_later], stop[is_later])
        word_counts = (
            np.bincount(
                words.text_of(span_start), span_stop - span_start, batch.num_rows
            ).astype(np.int64)
            for span_start, span_stop in (repeated, removed)
        )
        texts = remove_word_ranges(words, *removed)
        yield batch["doc_id"], np.diff(
            words.offsets
        ), *word_counts, _group_ranges_by_text(words, *removed), texts


def _merge_ranges(
    words: Words, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each text."""
    start, stop = np.sort(start), np.sort(stop)
    is_boundary = np.ones(len(start) + 1, bool)
    is_boundary[1:-1] = (stop[:-1] < start[1:]) | (np.diff(words.text_of(start)) > 0)
    return start[is_boundary[:-1]], stop[is_boundary[1:]]


def remove_word_ranges(words: Words, start: np.ndarray, stop: np.ndarray) -> list[str]:
    """Return the texts with the given sorted, disjoint word ranges removed.

    Of the whitespace on either side of a range, the side with more line breaks is kept. At the
    start or end of a text, the leading or trailing whitespace is kept instead.
    """
    content = words.content.tobytes()
    byte_offsets = words.byte_offsets.tolist()
    chunks_by_text = [[] for _ in byte_offsets[1:]]
    cursors = byte_offsets[:-1]
    for text_index, span_start, span_stop in zip(
        words.text_of(start).tolist(), start.tolist(), stop.tolist()
    ):
        left = words.starts[span_start]
        right = words.stops[span_stop - 1]
        separators = []
        if span_start > words.offsets[text_index]:
            separators.append(content[words.stops[span_start - 1] : left])
            left -= len(separators[-1])
        if span_stop < words.offsets[text_index + 1]:
            separators.append(content[right : words.starts[span_stop]])
            right += len(separators[-1])
        separator = (
            max(separators, key=lambda whitespace: whitespace.count(b"\n"))
            if len(separators) == 2
            else b""
        )
        chunks_by_text[text_index] += [content[cursors[text_index] : left], separator]
        cursors[text_index] = right
    return [
        b"".join([*chunks, content[cursor:text_end]]).decode(errors="replace")
        for chunks, cursor, text_end in zip(chunks_by_text, cursors, byte_offsets[1:])
    ]
