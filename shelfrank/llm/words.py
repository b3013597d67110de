"""Tokenization with a per-word cache, since nearly all words in a corpus are duplicates."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from shelfrank.llm.arrays import build_binary_array, to_bytes_list, flatten_bytes

# Token ids are stored in binary columns, packed as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

CACHE_BYTES = 128 << 20
_BYTES_PER_ENTRY = 130


def _byte_lookup_table(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode("latin-1")))


_IS_ALPHANUMERIC = _byte_lookup_table(string.ascii_letters + string.digits)
_IS_PUNCTUATION = _byte_lookup_table(string.punctuation)
_IS_WORD_TERMINATOR = _byte_lookup_table(',.!?;:"()*&%$#\n')
# ASCII whitespace and control characters, plus the UTF-8 lead bytes of all other whitespace.
_IS_WHITESPACE_LEAD_BYTE = _byte_lookup_table(
    "".join(map(chr, range(33))) + "\xc2\xe1\xe2\xe3"
)


def find_word_boundaries(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets in UTF-8 ``content`` that no token of a word-based tokenizer can span.

    These are the text boundaries, each space before a visible character, each punctuation mark
    or newline after a Latin letter or digit, and each newline after punctuation.
    """
    is_start = np.zeros(len(content) + 1, bool)
    space_offsets = np.flatnonzero(content[:-1] == ord(" "))
    is_start[space_offsets[~_IS_WHITESPACE_LEAD_BYTE[content[space_offsets + 1]]]] = (
        True
    )
    terminator_offsets = np.flatnonzero(_IS_WORD_TERMINATOR.take(content[2:])) + 2
    prev_bytes = content[terminator_offsets - 1]
    # All characters with lead byte 0xC3 are letters, except U+00D7 and U+00F7.
    is_accented = (
        (content[terminator_offsets - 2] == 0xC3)
        & (prev_bytes != 0x97)
        & (prev_bytes != 0xB7)
    )
    ends_line = (content[terminator_offsets] == ord("\n")) & _IS_PUNCTUATION[prev_bytes]
    is_start[
        terminator_offsets[_IS_ALPHANUMERIC[prev_bytes] | is_accented | ends_line]
    ] = True
    is_start[text_offsets] = True
    return np.flatnonzero(is_start)


class WordCache:
    """Text encoder that calls ``encode_words`` only on cache misses.

    ``encode_words`` maps UTF-8 words to their packed token ids. The cache is cleared once it
    exceeds roughly ``max_bytes``, which affects performance but not results.
    """

    def __init__(
        self,
        encode_words: Callable[[list[bytes]], list[bytes]],
        max_bytes: int = CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        content, text_offsets = flatten_bytes(texts)
        word_starts = find_word_boundaries(content, text_offsets)
        words = build_binary_array(content, word_starts).dictionary_encode()
        dictionary_ids = pa.array(
            self._look_up(to_bytes_list(words.dictionary)), pa.large_binary()
        )
        ids, word_offsets = flatten_bytes(dictionary_ids.take(words.indices))
        return build_binary_array(
            ids, word_offsets[np.searchsorted(word_starts, text_offsets)]
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if self._bytes > self._max_bytes:
            self._known, self._bytes = {}, 0
        token_ids = list(map(self._known.get, words))
        if miss_indices := [
            index for index, ids in enumerate(token_ids) if ids is None
        ]:
            new_words = [words[index] for index in miss_indices]
            encoded = self._encode_words(new_words)
            self._known.update(zip(new_words, encoded, strict=True))
            self._bytes += sum(map(len, new_words + encoded)) + _BYTES_PER_ENTRY * len(
                new_words
            )
            for index, ids in zip(miss_indices, encoded):
                token_ids[index] = ids
        return token_ids
