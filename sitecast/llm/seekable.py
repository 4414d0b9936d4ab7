"""Read and write the Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard tool can still decompress the file sequentially.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from sitecast.errors import SitecastError
from sitecast.llm.batches import sizes_to_offsets

# Magic numbers and the checksum flag that the format defines for its seek table.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_FRAME_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


class CorruptArchiveError(SitecastError):
    """Raised when an archive fails structural or checksum validation."""


class SeekableWriter:
    """Builds a seekable file in memory. Frames are flushed on reaching ``frame_bytes``; records never span frames."""

    def __init__(self, frame_bytes: int, level: int) -> None:
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._open_frame = bytearray()
        self._frames: list[bytes] = []
        self._table = bytearray()
        self.bytes_added = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the uncompressed frame."""
        location = len(self._frames), len(self._open_frame)
        self._open_frame += record
        self.bytes_added += len(record)
        if len(self._open_frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> list[bytes]:
        """Flush any open frame and return the file as byte chunks, ending with the seek table."""
        if self._open_frame:
            self._end_frame()
        seek_table = bytes(self._table) + _FOOTER.pack(
            len(self._frames), 0, _SEEKABLE_MAGIC
        )
        return [
            *self._frames,
            _FRAME_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)),
            seek_table,
        ]

    def _end_frame(self) -> None:
        self._frames.append(self._compressor.compress(self._open_frame))
        self._table += _ENTRY.pack(len(self._frames[-1]), len(self._open_frame))
        self._open_frame = bytearray()


class SeekableReader:
    """Reads individual frames from an open file using its seek table."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        table_end = file.size() - _FOOTER.size
        n_frames, flags, magic = (
            _FOOTER.unpack(file.read_at(_FOOTER.size, table_end))
            if table_end > 0
            else (0, 0, 0)
        )
        n_fields = 3 if flags & _HAS_CHECKSUMS else 2
        table_bytes = 4 * n_fields * n_frames
        if magic != _SEEKABLE_MAGIC or table_bytes > table_end:
            raise CorruptArchiveError("The file does not end in a seek table")
        entries = np.frombuffer(
            file.read_at(table_bytes, table_end - table_bytes), "<u4"
        ).reshape(n_frames, n_fields)
        self._starts = sizes_to_offsets(entries[:, 0]).tolist()
        self._content_sizes = entries[:, 1].tolist()
        if self._starts[-1] != table_end - table_bytes - _FRAME_HEADER.size:
            raise CorruptArchiveError(
                "The seek table does not match the size of the file"
            )

    def __len__(self) -> int:
        return len(self._content_sizes)

    def frame(self, index: int) -> bytes:
        start, end = self._starts[index : index + 2]
        try:
            return zstandard.decompress(
                self._file.read_at(end - start, start), self._content_sizes[index]
            )
        except zstandard.ZstdError as error:
            raise CorruptArchiveError(f"Frame {index} is damaged: {error}") from error
