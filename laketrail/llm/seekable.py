"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table stores the frame sizes in a skippable frame, so any Zstandard tool can read the file
as a single stream.
"""

import hashlib
import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80

_HEADER_FORMAT = "<II"  # magic, payload size
_ENTRY_FORMAT = "<III"  # compressed size, decompressed size, checksum
_FOOTER_FORMAT = "<IBI"  # number of frames, flags, magic


class FrameWriter:
    """Appends frames to an open file. ``size`` counts the bytes written so far."""

    def __init__(self, file: BinaryIO, level: int):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = []
        self._digest = hashlib.sha256()
        self.size = 0

    def append(self, content: bytes) -> int:
        """Write one frame and return its index."""
        frame = self._compressor.compress(content)
        self._entries.append(
            struct.pack(_ENTRY_FORMAT, len(frame), len(content), _checksum(content))
        )
        self._write(frame)
        return len(self._entries) - 1

    def finish(self) -> str:
        """Write the seek table and return the SHA-256 of the whole file."""
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._entries), CHECKSUM_FLAG, SEEKABLE_MAGIC
        )
        seek_table = b"".join(self._entries) + footer
        self._write(
            struct.pack(_HEADER_FORMAT, SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )
        return self._digest.hexdigest()

    def _write(self, data: bytes) -> None:
        self._file.write(data)
        self._digest.update(data)
        self.size += len(data)


class FrameReader:
    """Reads individual frames using an open file's seek table. Raises ``ValueError`` if corrupt."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer_offset = file.seek(0, 2) - footer_size
        n_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, self._read(footer_offset, footer_size)
        )
        if (flags, magic) != (CHECKSUM_FLAG, SEEKABLE_MAGIC):
            raise ValueError("the file doesn't end in a seek table with checksums")
        table_size = n_frames * struct.calcsize(_ENTRY_FORMAT)
        self._entries = list(
            struct.iter_unpack(
                _ENTRY_FORMAT, self._read(footer_offset - table_size, table_size)
            )
        )
        self._starts = [0, *accumulate(entry[0] for entry in self._entries)]

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of one frame without reading any others."""
        compressed_size, size, checksum = self._entries[index]
        try:
            content = self._decompressor.decompress(
                self._read(self._starts[index], compressed_size), size
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} is damaged") from error
        if (len(content), _checksum(content)) != (size, checksum):
            raise ValueError(f"frame {index} is damaged")
        return content

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise ValueError("the file is too short for its seek table")
        self._file.seek(offset)
        return self._file.read(size)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
