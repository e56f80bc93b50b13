"""Encode and decode a shard of token ids in the Zstandard seekable format.

    frame per document | skippable frame: id width, document ids | skippable frame: seek table

The seek table lists each preceding frame's compressed size, decompressed size and checksum (the low
32 bits of the XXH64 of its decompressed bytes). It ends with the frame count, a flag byte and a
magic number. ``zstd -d`` ignores both skippable frames and outputs the raw token ids.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from tripyard.llm.ragged import lengths_to_offsets

# Constants defined by the format. The index uses an unassigned skippable frame magic number.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_FRAME_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_ENTRY_BYTES = 12

_INDEX_ROW = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


class DamagedShard(ValueError):
    """Raised when a shard is truncated or corrupt."""


def checksum(plain: bytes) -> int:
    """Return the seek table checksum of a frame's uncompressed bytes."""
    return xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF


def build_trailer(doc_ids: pa.Array, id_width: int, entries: np.ndarray) -> bytes:
    """Build the index and seek table that follow the document frames.

    ``entries`` has one row per frame: compressed size, decompressed size and checksum.
    """
    rows = np.zeros(len(doc_ids), _INDEX_ROW)
    rows["doc_id"], rows["is_null"] = doc_ids.fill_null(0), doc_ids.is_null()
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    index = _build_skippable_frame(
        _INDEX_MAGIC, compressor.compress(bytes([id_width]) + rows.tobytes())
    )
    seek_table = np.vstack([entries, [len(index), 0, checksum(b"")]]).astype("<u4")
    footer = _FOOTER.pack(len(seek_table), _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
    return index + _build_skippable_frame(
        _SEEK_TABLE_MAGIC, seek_table.tobytes() + footer
    )


class ShardReader:
    """Random-access reader that loads the trailer eagerly and document frames on demand.

    ``doc_ids`` lists the documents in stored order, and ``token_offsets`` holds each document's
    starting token offset.
    """

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        seek_table = self._seek_table()
        self._frame_offsets = lengths_to_offsets(seek_table[:, 0])
        self._checksums = seek_table[:, 2]
        index = self._plain(self._frame(len(seek_table) - 1)[_FRAME_HEADER.size :])
        rows = np.frombuffer(index, _INDEX_ROW, offset=1)
        self._id_type = np.dtype(f"<u{index[0]}")
        self.doc_ids = pa.array(rows["doc_id"].copy(), mask=rows["is_null"].copy())
        self.token_offsets = lengths_to_offsets(seek_table[:-1, 1] // index[0])

    def read(self, positions: Sequence[int]) -> np.ndarray:
        """Return flat token ids for the documents at ``positions``, coalescing adjacent reads."""
        payloads = []
        for run in np.split(positions, np.flatnonzero(np.diff(positions) != 1) + 1):
            bounds = self._frame_offsets[run[0] : run[-1] + 2]
            compressed = memoryview(
                self._file.read_at(bounds[-1] - bounds[0], bounds[0])
            )
            for position, start, end in zip(
                run, bounds - bounds[0], bounds[1:] - bounds[0]
            ):
                payloads.append(self._plain(compressed[start:end]))
                if checksum(payloads[-1]) != self._checksums[position]:
                    raise DamagedShard(f"frame {position} does not match its checksum")
        return np.frombuffer(b"".join(payloads), self._id_type).astype("<u4")

    def _seek_table(self) -> np.ndarray:
        table_end = self._file.size() - _FOOTER.size
        footer = (
            self._file.read_at(_FOOTER.size, table_end)
            if table_end > 0
            else bytes(_FOOTER.size)
        )
        num_frames, flags, magic = _FOOTER.unpack(footer)
        table_size = num_frames * _ENTRY_BYTES
        if (flags, magic) != (
            _HAS_CHECKSUMS,
            _SEEKABLE_MAGIC,
        ) or not 0 < table_size <= table_end:
            raise DamagedShard("the file does not end with a seek table")
        seek_table = np.frombuffer(
            self._file.read_at(table_size, table_end - table_size), "<u4"
        ).reshape(num_frames, 3)
        if (
            seek_table[:, 0].sum(dtype=np.int64) + _FRAME_HEADER.size + table_size
            != table_end
        ):
            raise DamagedShard("the seek table does not add up to the size of the file")
        return seek_table

    def _frame(self, position: int) -> bytes:
        start, end = self._frame_offsets[position : position + 2]
        return self._file.read_at(end - start, start)

    def _plain(self, frame: bytes | memoryview) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise DamagedShard(f"a frame cannot be decompressed: {error}") from error


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _FRAME_HEADER.pack(magic, len(content)) + content
