"""Read and write the Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

Any Zstandard tool can decompress the whole file. The seek table allows random access to individual frames.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers and struct layouts from version 0.1.0 of the format specification.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _HEADER_BYTES = "<II", 8
_ENTRY, _ENTRY_BYTES = "<III", 12
_FOOTER, _FOOTER_BYTES = "<IBI", 9


class CorruptFileError(ValueError):
    """Raised when a file has no seek table or a frame does not match its seek table entry."""


class FrameWriter:
    """Writes frames to a stream incrementally. Only the seek table is buffered in memory until ``finish``."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream, self._entries = stream, bytearray()
        self._compressor = zstandard.ZstdCompressor(level=level)

    def add(self, content: bytes) -> None:
        """Append a frame."""
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Finalise the file by writing the metadata in a skippable frame, followed by the seek table."""
        self._write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(metadata)) + metadata, b""
        )
        num_frames = len(self._entries) // _ENTRY_BYTES
        seek_table = self._entries + struct.pack(
            _FOOTER, num_frames, _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_HEADER, _SEEK_TABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )


class FrameReader:
    """Reads individual frames from a ``FrameWriter`` file. Exposes decompressed ``sizes`` and metadata (``note``)."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = stream.seek(0, 2) - _FOOTER_BYTES
        num_frames, flags, magic = (
            struct.unpack(_FOOTER, self._read(footer_offset, _FOOTER_BYTES))
            if footer_offset > 0
            else (0, 0, 0)
        )
        if (flags, magic) != (
            _HAS_CHECKSUMS,
            _SEEKABLE_MAGIC,
        ) or not 0 < num_frames * _ENTRY_BYTES < footer_offset:
            raise CorruptFileError(
                "the file does not end in a seek table with checksums"
            )
        entries = np.frombuffer(
            self._read(
                footer_offset - num_frames * _ENTRY_BYTES, num_frames * _ENTRY_BYTES
            ),
            "<u4",
        )
        self._stored, sizes, self._checksums = (
            entries.reshape(num_frames, 3).astype(np.int64).T
        )
        self._starts = self._stored.cumsum() - self._stored
        self.sizes = sizes[:-1]
        self.note = self._read(self._starts[-1], self._stored[-1])[_HEADER_BYTES:]

    def read(self, frame_index: int) -> bytes:
        """Return a frame's decompressed content after verifying its checksum."""
        try:
            content = self._decompressor.decompress(
                self._read(self._starts[frame_index], self._stored[frame_index])
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"frame {frame_index} cannot be decompressed"
            ) from error
        if (len(content), _checksum(content)) != (
            self.sizes[frame_index],
            self._checksums[frame_index],
        ):
            raise CorruptFileError(f"frame {frame_index} does not match its checksum")
        return content

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(int(offset))
        return self._stream.read(int(size))


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
