"""The Zstandard seekable format: independent frames, then a seek table of sizes and checksums.

The seek table is stored in a skippable frame, so ``zstd -d`` reads the file as a regular stream.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

from watchfloor.llm.kernels.arrays import lengths_to_offsets

# Struct layouts and magic numbers defined by the format specification.
TABLE_HEADER_FORMAT = "<II"
TABLE_ENTRY_FORMAT = "<III"
TABLE_FOOTER_FORMAT = "<IBI"
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80


class FrameWriter:
    """Appends frames to an open file, holding only the seek table (12 bytes/frame) in memory."""

    def __init__(self, sink: BinaryIO, level: int) -> None:
        self._sink = sink
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()

    def __len__(self) -> int:
        return len(self._entries) // struct.calcsize(TABLE_ENTRY_FORMAT)

    def write(self, content: bytes) -> None:
        """Compress ``content`` into the next frame."""
        frame = self._compressor.compress(content)
        self._sink.write(frame)
        self._entries += struct.pack(
            TABLE_ENTRY_FORMAT, len(frame), len(content), _checksum(content)
        )

    def finish(self) -> None:
        """Finalize the file by writing the seek table."""
        table = self._entries + struct.pack(
            TABLE_FOOTER_FORMAT, len(self), CHECKSUM_FLAG, SEEKABLE_MAGIC
        )
        self._sink.write(
            struct.pack(TABLE_HEADER_FORMAT, SKIPPABLE_MAGIC, len(table)) + table
        )


class FrameReader:
    """Reads individual frames from an open file.

    Raises ValueError if the seek table or a requested frame is corrupt. ``content_offsets`` holds
    the start offset of each frame's content in the decompressed stream.
    """

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, content_sizes, self._checksums = _read_seek_table(source).T
        self._offsets = lengths_to_offsets(compressed_sizes).tolist()
        self.content_offsets = lengths_to_offsets(content_sizes)

    def read(self, frame_index: int) -> bytes:
        """Decompress one frame and verify its checksum, without reading any other frame."""
        start, end = self._offsets[frame_index : frame_index + 2]
        self._source.seek(start)
        try:
            content = self._decompressor.decompress(self._source.read(end - start))
        except zstandard.ZstdError as error:
            raise ValueError(f"Frame {frame_index} is damaged: {error}") from error
        if _checksum(content) != self._checksums[frame_index]:
            raise ValueError(f"Frame {frame_index} is damaged: its checksum is wrong.")
        return content


def _read_seek_table(source: BinaryIO) -> np.ndarray:
    header_size, entry_size, footer_size = map(
        struct.calcsize, (TABLE_HEADER_FORMAT, TABLE_ENTRY_FORMAT, TABLE_FOOTER_FORMAT)
    )
    file_size = source.seek(0, 2)
    source.seek(max(0, file_size - footer_size))
    num_frames, flags, magic = struct.unpack(
        TABLE_FOOTER_FORMAT, source.read(footer_size).rjust(footer_size)
    )
    table_start = file_size - footer_size - num_frames * entry_size - header_size
    if (flags, magic) != (CHECKSUM_FLAG, SEEKABLE_MAGIC) or table_start < 0:
        raise ValueError("The file does not end with a seek table that has checksums.")
    source.seek(table_start + header_size)
    table = (
        np.frombuffer(source.read(num_frames * entry_size), "<u4")
        .reshape(num_frames, 3)
        .astype(np.int64)
    )
    if table[:, 0].sum() != table_start:
        raise ValueError("The seek table does not match the size of the file.")
    return table


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
