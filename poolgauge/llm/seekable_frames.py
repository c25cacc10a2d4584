"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table is a skippable frame, so any zstd tool can decompress the whole file. Each entry
holds a frame's compressed size, its decompressed size, and the low 32 bits of the XXH64 hash of
its decompressed bytes.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from poolgauge.llm.arrays import lengths_to_offsets, iter_row_ranges

# Magic numbers for a generic skippable frame, the seek table frame, and the seek table footer.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")

_READ_BYTES = 4 << 20


class CorruptFile(ValueError):
    """Raised when a seek table or frame fails validation."""


class FrameWriter:
    """Appends frames to a new file."""

    def __init__(self, file: pa.NativeFile, level: int):
        self._file, self._table = file, bytearray()
        self._compressor = zstandard.ZstdCompressor(level)

    def append(self, content: bytes) -> None:
        """Compress `content` and append it as one frame."""
        self._add(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write `metadata` in a final skippable frame, followed by the seek table."""
        metadata_frame = zstandard.ZstdCompressor(write_checksum=True).compress(
            metadata
        )
        self._add(_pack_skippable_frame(_SKIPPABLE_MAGIC, metadata_frame), b"")
        footer = _FOOTER.pack(
            len(self._table) // _ENTRY.size, _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._file.write(_pack_skippable_frame(_SEEK_TABLE_MAGIC, self._table + footer))

    def _add(self, frame: bytes, content: bytes) -> None:
        self._file.write(frame)
        self._table += _ENTRY.pack(len(frame), len(content), _checksum(content))


class FrameReader:
    """Random-access reader that fetches only the seek table and the requested frames."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        table_end = file.size() - _FOOTER.size
        if table_end < 0:
            raise CorruptFile("the file is too short for a seek table")
        num_frames, flags, magic = _FOOTER.unpack(file.read_at(_FOOTER.size, table_end))
        table_start = table_end - num_frames * _ENTRY.size
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC) or table_start < 0:
            raise CorruptFile("the file does not end in a seek table")
        table = np.frombuffer(file.read_at(table_end - table_start, table_start), "<u4")
        compressed_sizes, raw_sizes, self._checksums = table.reshape(num_frames, 3).T
        self._offsets = lengths_to_offsets(compressed_sizes)
        self.plain_offsets = lengths_to_offsets(raw_sizes)
        if self._offsets[-1] + _SKIPPABLE_HEADER.size != table_start:
            raise CorruptFile("the seek table does not fit the length of the file")

    def note(self) -> bytes:
        """Return the metadata that was passed to `FrameWriter.finish`."""
        start, stop = self._offsets[-2:].tolist()
        return _decompress_frame(
            self._file.read_at(stop - start, start)[_SKIPPABLE_HEADER.size :]
        )

    def read(self, indices: np.ndarray) -> Iterator[bytes]:
        """Decompress, verify and yield the frames at `indices`, which must be ascending."""
        decompressor = zstandard.ZstdDecompressor()
        for index, frame in zip(indices, self._stored(indices)):
            content = _decompress_frame(frame, decompressor)
            expected_size = self.plain_offsets[index + 1] - self.plain_offsets[index]
            if (len(content), _checksum(content)) != (
                expected_size,
                self._checksums[index],
            ):
                raise CorruptFile(f"frame {index} fails its checksum")
            yield content

    def _stored(self, indices: np.ndarray) -> Iterator[bytes]:
        """Yield compressed frames, coalescing adjacent reads because remote reads are slow."""
        for run in np.split(indices, np.flatnonzero(np.diff(indices) != 1) + 1):
            offsets = self._offsets[run[0] : run[-1] + 2]
            for first, stop in iter_row_ranges(offsets, _READ_BYTES):
                data = self._file.read_at(
                    offsets[stop] - offsets[first], offsets[first]
                )
                bounds = (offsets[first : stop + 1] - offsets[first]).tolist()
                yield from (data[start:end] for start, end in zip(bounds, bounds[1:]))


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _decompress_frame(
    frame: bytes, decompressor: zstandard.ZstdDecompressor | None = None
) -> bytes:
    try:
        return (decompressor or zstandard.ZstdDecompressor()).decompress(frame)
    except zstandard.ZstdError as error:
        raise CorruptFile(f"a frame cannot be decompressed: {error}") from error
