"""Tokenize a batch of texts into a flat array of word hashes and hash its shingles (n-grams)."""

from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import xxhash

from shelfrank.llm.arrays import flatten_bytes, hash_multipliers

_HASH_MULTIPLIER = hash_multipliers(1, "words")
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 64


class Words:
    """A batch of texts tokenized on ASCII whitespace.

    Word ``i`` is ``content[starts[i]:stops[i]]``, and text ``t`` spans the words from
    ``offsets[t]`` to ``offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        self.content, self.byte_offsets = flatten_bytes(texts)
        is_word_byte = (self.content != ord(" ")) & (self.content - np.uint8(9) > 4)
        prev_in_word = np.append(False, is_word_byte)
        next_in_word = np.append(is_word_byte, False)
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.byte_offsets] = True
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.stops = np.flatnonzero(is_boundary & prev_in_word)
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def line_offsets(self) -> np.ndarray:
        """Return the word offsets of non-blank lines, in the same format as ``offsets``."""
        line_breaks = np.flatnonzero(
            (self.content == ord("\n")) | (self.content == ord("\r"))
        )
        return np.union1d(self.offsets, np.searchsorted(self.starts, line_breaks))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each ASCII-lowercased word, computed eight bytes at a time."""
        lowercased = self.content.tobytes().lower() + bytes(8)
        lengths = self.stops - self.starts
        uint64_windows = np.ndarray(len(self.content), "<u8", lowercased, strides=1)
        hashes = lengths.view(np.uint64) * _HASH_MULTIPLIER
        pending = np.arange(len(lengths))
        for offset in range(0, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = uint64_windows[
                self.starts[pending] + offset
            ] & _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")
            hashes[pending] = _mix_bits(_mix_bits(hashes[pending] ^ chunk))
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                lowercased[self.starts[index] : self.stops[index]]
            )
        return hashes


def hash_shingles(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a signed 64-bit hash of every shingle of ``length`` consecutive words."""
    if len(word_hashes) < length:
        return np.empty(0, np.int64)
    return np.correlate(word_hashes, _position_multipliers(length)).view(np.int64)


def compute_minimizers(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum hash of the shorter shingles within each shingle of ``length`` words.

    Identical shingles share a minimizer, as do most adjacent shingles (Schleimer et al., 2003). A
    text's few distinct minimizers can therefore represent all of its shingles.
    """
    covered_length = inner_length = (length + 1) // 2
    minimizers = hash_shingles(word_hashes, inner_length)
    while step := min(covered_length - inner_length + 1, length - covered_length):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered_length = covered_length + step
    return minimizers


def hash_spans(
    word_hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a signed 64-bit hash of each ``[start, stop)`` span of words."""
    view = memoryview(word_hashes)
    spans = zip(starts.tolist(), stops.tolist())
    span_hashes = (xxhash.xxh3_64_intdigest(view[start:stop]) for start, stop in spans)
    return np.fromiter(span_hashes, np.uint64, len(starts)).view(np.int64)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ values >> 32


@cache
def _position_multipliers(length: int) -> np.ndarray:
    return hash_multipliers(length, "runs of words")
