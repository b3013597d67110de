"""Test byte-level BPE encoding against tiktoken and verify lossless round trips."""

import base64
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import byte_bpe, jobs
from shelfrank.llm.words import WordCache
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import rows


@pytest.fixture(scope="module")
def rank_file() -> str:
    return jobs.resolve_tokenizer_file(jobs.BYTE_BPE_RANK_FILE)


@pytest.fixture(scope="module")
def codec(rank_file) -> byte_bpe.ByteBpe:
    return byte_bpe.ByteBpe.parse(Path(rank_file).read_text())


@pytest.fixture(scope="module")
def expected_ids(rank_file):
    entries = map(str.split, Path(rank_file).read_text().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def test_edge_case_documents_match_tiktoken_and_round_trip(
    spark, rank_file, expected_ids
):
    records = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), *[(50, "twice")] * 2]
    records += [(51, generate_text(0, 400_000))]
    docs_df = documents(spark, records)
    expected = [
        (doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in records
    ]
    assert rows(byte_bpe.encode_and_decode(docs_df, rank_file)) == expected
    decoded_df = byte_bpe.decode_documents(
        byte_bpe.encode_documents(docs_df, rank_file), rank_file
    )
    assert rows(decoded_df) == [(doc_id, text) for doc_id, _, text in expected]


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("abs'lt9.(×\n\t  é\u00a0\u2003\u0085\x1c🙂"), min_size=1, max_size=6
    )
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(ids) == [text.encode() for text in texts]


def test_long_words_match_tiktoken(codec, expected_ids):
    words = [
        generate_text(1, 60).replace(" ", ""),
        "x" + "a" * 200_001,
        "-=" * 70 + "-" * 333,
        "0" * 1001,
    ]
    assert codec.encode(pa.array(words)).to_pylist() == list(map(expected_ids, words))


@pytest.mark.parametrize("alphabet", ["0123456789", "etaoinshr", "ACGT"])
def test_long_random_word_is_merged_in_small_chunks(codec, expected_ids, alphabet):
    word = "".join(np.random.default_rng(0).choice(list(alphabet), 300_000))
    with patch.object(codec, "_merge", wraps=codec._merge) as merge_spy:
        assert codec.encode(pa.array([word])).to_pylist() == [expected_ids(word)]
    assert max(np.diff(call.args[1]).max() for call in merge_spy.call_args_list) < 1000


@pytest.mark.parametrize("piece_bytes", [1, 2, 3, 7, 64])
def test_token_ids_are_independent_of_chunk_size(
    rank_file, expected_ids, monkeypatch, piece_bytes
):
    monkeypatch.setattr(byte_bpe, "LONG_WORD_BYTES", piece_bytes)
    rng = np.random.default_rng(piece_bytes)
    texts = [generate_text(2, 300), generate_text(3, 300).replace(" ", "")]
    for alphabet in ("ab", "01", "-=", "-_*.#", "the", " \n") * 20:
        runs = np.repeat(
            rng.choice(list(alphabet), 40), rng.geometric(rng.uniform(0.05, 1), 40)
        )
        texts.append("".join(runs))
    fresh_codec = byte_bpe.ByteBpe.parse(Path(rank_file).read_text())
    assert fresh_codec.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_scripts_without_spaces_match_tiktoken(codec, expected_ids):
    # Random sequences of Chinese, Japanese, Thai and Cyrillic characters.
    code_point_ranges = [
        (0x4E00, 0x9FA5),
        (0x3041, 0x30FA),
        (0xE01, 0xE2E),
        (0x430, 0x450),
    ]
    rng = np.random.default_rng(0)
    texts = [
        "".join(map(chr, rng.integers(*bounds, 30_000))) for bounds in code_point_ranges
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_every_vocabulary_token_matches_tiktoken(codec, expected_ids):
    tokens = codec.decode(
        pa.array([np.uint32(token_id).tobytes() for token_id in range(50_256)])
    )
    words = [token.decode(errors="ignore") for token in tokens]
    assert codec.encode(pa.array(words)).to_pylist() == list(map(expected_ids, words))


def test_merge_ties_prefer_leftmost_pair():
    codec = byte_bpe.ByteBpe(
        {bytes([byte]): byte for byte in range(256)} | {b"aa": 256}
    )
    assert np.frombuffer(
        codec.encode(pa.array(["aaa"]))[0].as_py(), "<u4"
    ).tolist() == [256, 97]


def test_handles_unknown_ids_null_ids_and_empty_input(spark, rank_file):
    unknown_ids = np.array([64, 4_000_000_000], "<u4").tobytes()
    encoded_df = spark.createDataFrame(
        [(1, unknown_ids), (2, None)], "doc_id long, ids binary"
    )
    assert rows(byte_bpe.decode_documents(encoded_df, rank_file)) == [
        (1, None),
        (2, b""),
    ]
    assert byte_bpe.encode_and_decode(documents(spark, []), rank_file).isEmpty()


def test_word_cache_is_cleared_when_full():
    cache_misses = []
    cache = WordCache(lambda words: cache_misses.extend(words) or words, max_bytes=400)
    for text in ("a b", "a b", "c d e", "a b"):
        assert cache.encode(pa.array([text])).to_pylist() == [text.encode()]
    assert cache_misses == [b"a", b" b", b"c", b" d", b" e", b"a", b" b"]
