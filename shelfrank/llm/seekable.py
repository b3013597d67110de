"""Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

Any Zstandard tool can read these files sequentially. The seek table also allows random access to
individual frames.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from shelfrank.llm.arrays import offsets_of

# Constants defined by the seekable format specification.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_TABLE_HEADER = struct.Struct("<II")
_TABLE_ENTRY = struct.Struct("<III")
_TABLE_FOOTER = struct.Struct("<IBI")


class CorruptFileError(ValueError):
    """Raised when a file is truncated or fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends compressed frames to a stream."""

    def __init__(self, stream: BinaryIO, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()

    def add(self, content: bytes) -> None:
        """Compress ``content`` and write it as an independent frame."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries += _TABLE_ENTRY.pack(len(frame), len(content), _checksum(content))

    def finish(self) -> None:
        """Write the seek table."""
        num_frames = len(self._entries) // _TABLE_ENTRY.size
        table = self._entries + _TABLE_FOOTER.pack(
            num_frames, _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        self._stream.write(_TABLE_HEADER.pack(_SEEK_TABLE_MAGIC, len(table)) + table)


class FrameReader:
    """Provides random access to a file's frames by index, reading each on demand."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.seek(0, 2) - _TABLE_FOOTER.size
        num_frames, flags, magic = _TABLE_FOOTER.unpack(
            self._read(footer_offset, _TABLE_FOOTER.size)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC):
            raise CorruptFileError(
                "the file does not end in a seek table with checksums"
            )
        table = self._read(
            footer_offset - num_frames * _TABLE_ENTRY.size,
            num_frames * _TABLE_ENTRY.size,
        )
        self._entries = np.frombuffer(table, "<u4").reshape(num_frames, 3)
        self._starts = offsets_of(self._entries[:, 0])[:-1]

    def __getitem__(self, index: int) -> bytes:
        compressed_size, decompressed_size, checksum = self._entries[index].tolist()
        frame = self._read(int(self._starts[index]), compressed_size)
        try:
            content = self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {index} cannot be decompressed") from error
        if (len(content), _checksum(content)) != (decompressed_size, checksum):
            raise CorruptFileError(f"frame {index} does not match its checksum")
        return content

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("the file is too short for its seek table")
        self._file.seek(offset)
        return self._file.read(size)
