"""Byte-level BPE implemented as SQL queries that DuckDB runs inside each Spark task.

A word starts as one row per byte. A recursive query joins adjacent tokens to the merge table and
merges each word's leftmost lowest-rank pair until no remaining pair matches the table.
Decoding joins ids to the vocabulary and concatenates their bytes by position.
"""

import base64
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from shelfrank.llm.arrays import (
    build_binary_array,
    to_bytes_list,
    flatten_bytes,
    offsets_of,
    owners,
    concat_ranges,
    slice_by_weight,
)
from shelfrank.llm.corpus import doc_id, text_or_empty
from shelfrank.llm.tasks import (
    Batches,
    broadcast_with_size_check,
    map_batches,
    slice_batches,
)
from shelfrank.llm.words import TOKEN_ID_DTYPE, WordCache
from shelfrank.sources import folders

# Pre-tokenization pattern that common byte-level vocabularies use to split text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

LONG_WORD_BYTES = 64
_ROWS_PER_QUERY = 1 << 18

# Each row is a token covering bytes [start, stop), along with the id of the next token. The right
# token of the best pair is extended over the left token's bytes. A word with no mergeable pair is
# emitted once more with `settled` set to true.
_MERGE_PAIRS_SQL = """
WITH RECURSIVE state(word, start, stop, token, following, settled) AS (
    SELECT word, start, start + 1, token, following, false FROM symbols
    UNION ALL
    SELECT
        s.word,
        CASE WHEN s.start = best.stop THEN best.start ELSE s.start END,
        s.stop,
        CASE WHEN s.start = best.stop THEN best.merged ELSE s.token END,
        CASE WHEN s.stop = best.start THEN best.merged ELSE s.following END,
        best.word IS NULL
    FROM state s LEFT JOIN (
        SELECT word, min(merged) AS merged, arg_min(start, turn) AS start,
            arg_min(stop, turn) AS stop
        FROM (
            SELECT word, start, stop, merged, (merged::BIGINT << 32) + start AS turn
            FROM state JOIN merges USING (token, following)
        )
        GROUP BY word
    ) best USING (word)
    WHERE NOT s.settled AND s.start IS DISTINCT FROM best.start
)
SELECT start, token FROM state WHERE settled
"""

# Merging one pair per iteration is quadratic in word length. This query also merges all later
# occurrences of the leftmost best pair, which would otherwise take one iteration each. Where
# occurrences overlap, as in "aaaa", every second one is merged.
_MERGE_REPEATED_PAIRS_SQL = """
WITH RECURSIVE state(word, start, token, settled) AS (
    SELECT word, start, token, false FROM symbols
    UNION ALL
    SELECT word, start, CASE WHEN run % 2 = 1 THEN merged ELSE token END, best IS NULL
    FROM (
        SELECT *, place - coalesce(max(CASE WHEN merged = best THEN NULL ELSE place END)
            OVER (PARTITION BY word ORDER BY start), 0) AS run
        FROM (
            SELECT word, start, place, token, merged, min(merged) OVER (PARTITION BY word) AS best
            FROM (
                SELECT word, start, token, lead(token) OVER in_word AS following,
                    row_number() OVER in_word AS place
                FROM state WHERE NOT settled WINDOW in_word AS (PARTITION BY word ORDER BY start)
            ) LEFT JOIN merges USING (token, following)
        )
    )
    QUALIFY lag(run, 1, 0) OVER (PARTITION BY word ORDER BY start) % 2 = 0
)
SELECT start, token FROM state WHERE settled
"""

_CONCAT_TOKENS_SQL = """
SELECT owner, unhex(string_agg(hex, '' ORDER BY position)), count(*) = count(hex)
FROM sequence LEFT JOIN vocabulary USING (token)
GROUP BY owner
"""


class ByteBpe:
    """A byte-level BPE tokenizer for Arrow arrays. A token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    @classmethod
    def parse(cls, rank_text: str) -> "ByteBpe":
        """Parse the contents of a rank file: one base64-encoded token and its rank per line."""
        entries = (line.split() for line in rank_text.splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        return self._cache.encode(texts)

    def decode(self, packed_ids: pa.Array) -> list[bytes | None]:
        """Decode each packed sequence to bytes, or to None if it has an out-of-vocabulary id."""
        content, offsets = flatten_bytes(packed_ids)
        tokens = content.view(TOKEN_ID_DTYPE)
        token_table = pa.table(
            [
                owners(offsets // TOKEN_ID_DTYPE.itemsize),
                np.arange(len(tokens), dtype=np.int32),
                tokens,
            ],
            ["owner", "position", "token"],
        )
        chunks_by_row = [[] for _ in range(len(packed_ids))]
        for start in range(0, len(tokens), _ROWS_PER_QUERY):
            self._database.register(
                "sequence", token_table.slice(start, _ROWS_PER_QUERY)
            )
            for row_idx, chunk, is_valid in self._database.execute(
                _CONCAT_TOKENS_SQL
            ).fetchall():
                chunks_by_row[row_idx].append(chunk if is_valid else None)
        return [
            None if None in chunks else b"".join(chunks) for chunks in chunks_by_row
        ]

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_fragments)

    @cached_property
    def _is_seam(self) -> np.ndarray:
        """A 256x256 lookup table that is true for byte pairs that are adjacent in no token."""
        is_boundary = np.ones((256, 256), bool)
        for pair in set(chain.from_iterable(map(pairwise, self._ranks))):
            is_boundary[pair] = False
        return is_boundary

    @cached_property
    def _database(self):
        # Import lazily so that the other corpus jobs can run without DuckDB installed.
        import duckdb

        ranks = self._ranks
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        merge_columns = list(np.array(merges, np.int32).reshape(-1, 3).T)
        vocab_columns = [
            np.array(list(ranks.values()), TOKEN_ID_DTYPE),
            [token.hex() for token in ranks],
        ]
        conn = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        conn.from_arrow(
            pa.table(merge_columns, ["token", "following", "merged"])
        ).create("merges")
        conn.from_arrow(pa.table(vocab_columns, ["token", "hex"])).create("vocabulary")
        return conn

    def _encode_fragments(self, fragments: list[bytes]) -> list[bytes]:
        """Encode text fragments as packed ids, applying BPE to each regex match independently."""
        matches = [
            self._pattern.findall(text.decode(errors="replace")) for text in fragments
        ]
        words = pa.array(list(chain.from_iterable(matches)), pa.large_string())
        content, word_offsets = flatten_bytes(words)
        token_at = self._merge_in_pieces(
            content, self._cut_at_seams(content, word_offsets)
        )
        token_starts = np.flatnonzero(token_at >= 0)
        fragment_offsets = np.searchsorted(
            token_starts, word_offsets[offsets_of(list(map(len, matches)))]
        )
        ids = token_at[token_starts].astype(TOKEN_ID_DTYPE)
        return to_bytes_list(
            build_binary_array(ids, fragment_offsets * TOKEN_ID_DTYPE.itemsize)
        )

    def _cut_at_seams(
        self, content: np.ndarray, word_offsets: np.ndarray
    ) -> np.ndarray:
        """Split words at boundaries that no merge can cross, and return the new offsets.

        The shorter segments converge in far fewer iterations.
        """
        is_start = np.zeros(len(content) + 1, bool)
        is_start[1:-1] = self._is_seam[content[:-1], content[1:]]
        is_start[word_offsets] = True
        return np.flatnonzero(is_start)

    def _merge_in_pieces(
        self, content: np.ndarray, word_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the same result as :meth:`_merge`, avoiding one iteration per rank on long words.

        A token sequence is a word's encoding if and only if every adjacent pair is the encoding of
        its own bytes. Long words are therefore merged in chunks, and a window of tokens around each
        split point is then re-merged. If that changes a token at the edge of the window, the edge
        becomes a new split point and is re-merged with twice the radius.
        """
        pos_in_word = np.arange(len(content)) - word_offsets[owners(word_offsets)]
        split_points = np.flatnonzero(
            (pos_in_word > 0) & (pos_in_word % LONG_WORD_BYTES == 0)
        )
        radius = 2
        token_at = self._merge(content, np.sort(np.append(word_offsets, split_points)))
        while len(split_points):
            token_offsets = np.append(np.flatnonzero(token_at >= 0), len(content))
            starts, stops = _ranges_around_cuts(
                split_points, radius, token_offsets, word_offsets
            )
            edge_idx = np.append(
                starts, token_offsets[np.searchsorted(token_offsets, stops) - 1]
            )
            old_edge_tokens = token_at[edge_idx]
            window_idx = concat_ranges(starts, stops)
            token_at[window_idx] = self._merge(
                content[window_idx], offsets_of(stops - starts)
            )
            changed_edges = np.append(starts, stops)[
                token_at[edge_idx] != old_edge_tokens
            ]
            split_points = np.setdiff1d(changed_edges, word_offsets)
            radius = 2 * radius
        return token_at

    def _merge(self, content: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Apply BPE merges and return the id of the token starting at each byte, or -1 if none."""
        tokens = self._byte_ids[content]
        lengths = np.diff(word_offsets)
        next_tokens = np.roll(tokens, -1)
        next_tokens[word_offsets[1:] - 1] = -1
        symbols = pa.table(
            [
                owners(word_offsets),
                np.arange(len(tokens), dtype=np.int32),
                tokens,
                next_tokens,
            ],
            ["word", "start", "token", "following"],
        )
        is_long = np.repeat(lengths > LONG_WORD_BYTES, lengths)
        token_at = np.full(len(tokens), -1, np.int32)
        for word_slice in slice_by_weight(lengths, _ROWS_PER_QUERY):
            row_slice = slice(
                word_offsets[word_slice.start], word_offsets[word_slice.stop]
            )
            for query, mask in (
                (_MERGE_PAIRS_SQL, ~is_long[row_slice]),
                (_MERGE_REPEATED_PAIRS_SQL, is_long[row_slice]),
            ):
                if mask.any():
                    self._database.register("symbols", symbols[row_slice].filter(mask))
                    merged = self._database.execute(query).fetchnumpy()
                    token_at[merged["start"]] = merged["token"]
        return token_at


def _ranges_around_cuts(
    split_points: np.ndarray,
    radius: int,
    token_offsets: np.ndarray,
    word_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte ranges covering ``radius`` tokens on each side of every split point.

    Ranges are clipped to word boundaries, and overlapping ranges are merged.
    """
    token_idx = np.searchsorted(token_offsets, split_points)
    word_idx = np.searchsorted(word_offsets, split_points)
    starts = np.maximum(
        token_offsets.take(token_idx - radius, mode="clip"), word_offsets[word_idx - 1]
    )
    stops = np.minimum(
        token_offsets.take(token_idx + radius, mode="clip"), word_offsets[word_idx]
    )
    is_disjoint = stops[:-1] <= starts[1:]
    return starts[np.append(True, is_disjoint)], stops[np.append(is_disjoint, True)]


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """Return ``(doc_id, ids)`` per row, with ids packed as little-endian unsigned 32-bit integers.

    No special tokens are added. Null or empty text produces no ids, and long text is not truncated.
    Rows are encoded independently, so null and duplicate ``doc_id`` values pass through and empty
    input produces empty output. Other columns are ignored.
    """
    encode_fn = partial(_encode_batches, codec=_broadcast_codec(docs, rank_file))
    return map_batches(
        docs.select(doc_id(), text_or_empty()), encode_fn, "doc_id long, ids binary"
    )


def decode_documents(encoded_df: DataFrame, rank_file: str) -> DataFrame:
    """Decode each row's packed ``ids`` to bytes and return ``(doc_id, decoded)``.

    Null ``ids`` decode to empty bytes. An out-of-vocabulary id makes the row's result null.
    """
    decode_fn = partial(_decode_batches, codec=_broadcast_codec(encoded_df, rank_file))
    return map_batches(
        encoded_df.select(doc_id(), "ids"), decode_fn, "doc_id long, decoded binary"
    )


def encode_and_decode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Return ``(doc_id, ids, decoded)``: :func:`encode_documents` and its inverse in one pass."""
    round_trip_fn = partial(
        _encode_and_decode_batches, codec=_broadcast_codec(docs, rank_file)
    )
    texts_df = docs.select(doc_id(), text_or_empty())
    return map_batches(
        texts_df, round_trip_fn, "doc_id long, ids binary, decoded binary"
    )


def _broadcast_codec(df: DataFrame, rank_file: str) -> Broadcast:
    spark = df.sparkSession
    return broadcast_with_size_check(
        spark, ByteBpe.parse(folders.read_text(spark, rank_file))
    )


def _encode_batches(batches: Batches, codec: Broadcast) -> Iterator[tuple]:
    for batch in slice_batches(batches, "text"):
        yield batch["doc_id"], codec.value.encode(batch["text"])


def _decode_batches(batches: Batches, codec: Broadcast) -> Iterator[tuple]:
    for batch in slice_batches(batches, "ids"):
        yield batch["doc_id"], codec.value.decode(batch["ids"])


def _encode_and_decode_batches(batches: Batches, codec: Broadcast) -> Iterator[tuple]:
    for doc_ids, ids in _encode_batches(batches, codec):
        yield doc_ids, ids, codec.value.decode(ids)
