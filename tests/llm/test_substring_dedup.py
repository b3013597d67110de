"""Test duplicate passage removal against a brute-force reference."""

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import minhash, substring_dedup
from shelfrank.llm.shingles import Words
from shelfrank.llm.substring_dedup import (
    DedupConfig,
    remove_duplicate_passages,
    remove_word_ranges,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    brute_force_components,
)
from tests.support import rows


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def get_ngrams(words: list[bytes], length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def compute_expected_removals(texts: list[str | None]) -> dict[int, set[int]]:
    removed = {}
    first_doc_by_ngram = {}
    paragraphs = {}
    for doc_id, text in enumerate((text or "").encode().lower() for text in texts):
        removed[doc_id], start = set(), 0
        for position, ngram in enumerate(get_ngrams(text.split(), 50)):
            if first_doc_by_ngram.setdefault(ngram, doc_id) < doc_id:
                removed[doc_id].update(range(position, position + 50))
        for words in map(bytes.split, text.splitlines()):
            if len(words) >= 50:
                paragraphs[doc_id, start, start + len(words)] = set(
                    get_ngrams(words, 5)
                )
            start += len(words)
    similar_pairs = (
        p
        for p in combinations(paragraphs, 2)
        if jaccard(*map(paragraphs.get, p)) >= 0.8
    )
    for paragraph, canonical in brute_force_components(
        paragraphs, similar_pairs
    ).items():
        if paragraph != canonical:
            removed[paragraph[0]].update(range(*paragraph[1:]))
    return removed


def assert_components_match_brute_force(
    spark, shingle_sets: list[set], threshold: float, block_size: int
):
    records = [
        (unit, [7], unit % 5, list(shingles))
        for unit, shingles in enumerate(shingle_sets)
    ]
    schema = "unit long, buckets array<long>, company long, shingles array<long>"
    candidates_df = spark.createDataFrame(records, schema)
    units = range(len(shingle_sets))
    similar_pairs = [
        p
        for p in combinations(units, 2)
        if jaccard(shingle_sets[p[0]], shingle_sets[p[1]]) >= threshold
    ]
    edges = rows(minhash.find_verified_edges(candidates_df, threshold, block_size))
    assert brute_force_components(units, edges) == brute_force_components(
        units, similar_pairs
    )


def test_exact_and_near_duplicate_removal_matches_brute_force(spark):
    paragraph = generate_text("p", 100)
    shared_passage = generate_text("q", 51)
    too_short = generate_text("r", 49)
    texts = [
        f"{generate_text(0, 20)}\n{paragraph}\n{generate_text(1, 70)} {shared_passage}\n{too_short}",
        f"{paragraph.upper()}\n{generate_text(2, 10)}",
        f"{generate_text(3, 9)}\n{replace_words(paragraph, 30, 70)}\n\n{generate_text(4, 9)}",
        replace_words(paragraph, 10, 30, 50, 70),
        replace_words(paragraph, *range(0, 100, 9)),
        f"{generate_text(5, 200)} {shared_passage} {generate_text(6, 200)}",
        shared_passage.replace("a ", "a\n"),
        f"{too_short}\n{generate_text(7, 300)}",
        f"{generate_text(8, 60)}\n{generate_text(8, 60)}",
        f"{generate_text(9, 30_000)} {shared_passage}",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(
        spark, [*enumerate(texts), (7, texts[7]), (1, texts[1]), (None, paragraph)]
    )
    actual = remove_duplicate_passages(docs_df).collect()
    rows_by_id = {row.doc_id: row for row in actual}
    assert len(actual) == len(texts) + 3 and all(
        row == rows_by_id[row.doc_id] for row in actual
    )
    assert rows_by_id.pop(None).text == paragraph

    expected = compute_expected_removals(texts)
    assert [len(expected[doc_id]) for doc_id in range(10)] == [
        0,
        100,
        100,
        100,
        0,
        51,
        51,
        0,
        60,
        51,
    ]
    for doc_id, row in rows_by_id.items():
        words = (texts[doc_id] or "").encode().split()
        assert {n for span in row.removed_spans for n in range(*span)} == expected[
            doc_id
        ]
        assert (row.n_words, row.removed_words) == (len(words), len(expected[doc_id]))
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in expected[doc_id]
        ]
        assert row.text.encode().split() == remaining_words
        assert expected[doc_id] or row.text == (texts[doc_id] or "")
    assert [rows_by_id[doc_id].repeated_words for doc_id in (0, 4, 7, 8)] == [
        151,
        0,
        0,
        120,
    ]
    assert rows_by_id[2].text == f"{generate_text(3, 9)}\n\n{generate_text(4, 9)}"


def test_removes_near_duplicates_spanning_short_paragraphs_but_keeps_isolated_ones(
    spark,
):
    # All texts and their edits are synthetic.
    a = generate_text("a", 31)
    b = generate_text("b", 26)
    c = generate_text("c", 10)
    heading = generate_text("h", 2)
    d = generate_text("d", 23)
    e = generate_text("e", 24)
    f = generate_text("f", 8)
    repeated_line = generate_text("r", 10)
    cases = [
        ([a, b, c], []),
        (
            [generate_text(1, 7), replace_words(a, 30), b, c, generate_text(2, 7)],
            [(7, 74)],
        ),
        ([a, generate_text(3, 30), b, c], []),
        ([b, a], []),
        ([d, heading, e, f], []),
        ([d, heading, e], []),
        ([f"{d} more", heading, e], [(0, 50)]),
        ([replace_words(d, 22), heading, e, f], [(0, 57)]),
        ([a, e], []),
        ([repeated_line] * 6, []),
        ([generate_text("s", 10)] * 11, [(50, 110)]),
    ]
    docs_df = documents(
        spark, [(doc_id, "\n".join(lines)) for doc_id, (lines, _) in enumerate(cases)]
    )
    actual = sorted(remove_duplicate_passages(docs_df).collect())
    assert [list(map(tuple, row.removed_spans)) for row in actual] == [
        spans for _, spans in cases
    ]
    assert (
        actual[0].repeated_words == 67
        and actual[1].text == f"{generate_text(1, 7)}\n{generate_text(2, 7)}"
    )


@pytest.mark.parametrize(("threshold", "block_members"), [(0.8, 1024), (0.9, 7)])
def test_preserves_connected_components_near_similarity_threshold(
    spark, threshold, block_members
):
    rng = random.Random(5)
    shingle_sets = [
        set(range(40)) ^ set(rng.sample(range(30, 50), rng.randint(3, 16)))
        for _ in range(90)
    ]
    shingle_sets += [set(range(100, 105)), set(range(100, 104)), set(range(100, 103))]
    assert_components_match_brute_force(spark, shingle_sets, threshold, block_members)


def test_skips_pairwise_comparison_of_sets_sharing_only_boilerplate(spark):
    def with_boilerplate(start: int, count: int) -> set[int]:
        return {*range(60), *range(start, start + count)}

    overlapping_pair = [with_boilerplate(100, 30), with_boilerplate(110, 30)]
    subset_pair = [with_boilerplate(200, 40), with_boilerplate(200, 20)]
    assert jaccard(*overlapping_pair) == jaccard(*subset_pair) == 0.8
    unrelated_sets = [with_boilerplate(1000 + 100 * n, 30 + n % 20) for n in range(300)]
    with patch.object(
        minhash, "_stray_tiles", wraps=minhash._stray_tiles
    ) as tiling_spy:
        assert_components_match_brute_force(
            spark, overlapping_pair + subset_pair + unrelated_sets, 0.8, 16
        )
    assert rows(tiling_spy.call_args.args[0], "unit") == [(0,), (1,), (2,), (3,)]


def test_lsh_banding_has_high_recall_and_low_false_positive_rate():
    banding = DedupConfig().banding
    rng = np.random.default_rng(0)
    assert banding.collision_chance(0.8) >= 0.999 > 0.05 > banding.collision_chance(0.3)

    def measure_collision_rate(num_unshared: int) -> float:
        hashes = rng.integers(-(2**63), 2**63, 300_000)
        starts = np.arange(0, 300_000, 100)
        left_buckets = banding.buckets(hashes, starts + num_unshared, starts + 100)
        return (
            (
                left_buckets
                == banding.buckets(hashes, starts, starts + 100 - num_unshared)
            )
            .any(axis=1)
            .mean()
        )

    assert measure_collision_rate(10) >= 0.997 and measure_collision_rate(35) < 0.06


def test_remove_word_ranges_preserves_line_breaks():
    words = Words(pa.array([" a b\nc d  e\n", "f g", "", "h i j"]))
    start, stop = np.transpose([(1, 2), (3, 4), (5, 7), (7, 8), (9, 10)])
    assert remove_word_ranges(words, start, stop) == [" a\nc e\n", "", "", "i"]


def test_word_hashes_are_case_insensitive_and_collision_free():
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join("a" * n + suffix for n in range(80) for suffix in "bBc\0"),
    ]
    words = [word for text in texts for word in (text or "").encode().lower().split()]
    hashes = Words(pa.array(texts)).hashes.tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_handles_empty_input(spark):
    assert remove_duplicate_passages(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("share", [0.0, 0.01, 1.0])
def test_shared_buckets_are_independent_of_hot_bucket_sampling(
    spark, monkeypatch, share
):
    monkeypatch.setattr(substring_dedup, "_SAMPLED_SHARE", share)
    duplicate_rows = [(1, [10, 11])] * 900
    hot_bucket_rows = [(unit, [20, -unit]) for unit in range(100, 900)]
    records = [*duplicate_rows, (2, [11, 12]), (3, [12, 13]), (4, []), *hot_bucket_rows]
    paragraphs_df = spark.createDataFrame(records, "unit long, buckets array<long>")
    expected = [
        (1, 11),
        (2, 11),
        (2, 12),
        (3, 12),
        *((unit, 20) for unit, _ in hot_bucket_rows),
    ]
    assert rows(substring_dedup._find_shared_buckets(paragraphs_df)) == expected
