"""Read and write token id files in the seekable Zstandard format, with one independent frame per document::

    frames      one per document: its token ids as little-endian integers of two or four bytes
    directory   a skippable frame: the file number, the token id width and the document ids
    seek table  a skippable frame: each frame's compressed size, uncompressed size and checksum, then a footer

Any Zstandard tool can decompress a file to raw token ids. :class:`TokenFile` locates documents via the seek table.
"""

from __future__ import annotations

import io
from struct import calcsize, pack, unpack, unpack_from
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from marketmood.llm.frames import lengths_to_offsets

# Magic numbers and checksum flag of the seekable Zstandard format. The directory uses the first skippable frame magic.
SEEKABLE_MAGIC = (0x8F92EAB1).to_bytes(4, "little")
_SEEK_TABLE_MAGIC = 0x184D2A5E
_DIRECTORY_MAGIC = 0x184D2A50
_CHECKSUM_FLAG = 0x80

_SKIPPABLE_HEADER_FORMAT = "<II"
_FOOTER_FORMAT = "<IB4s"
_SEEK_ENTRY_DTYPE = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
# File number, bytes per token id, and number of leading documents with a null id.
_DIRECTORY_FORMAT = "<qII"
_CHECKSUM_FORMAT = "<I"


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return pack(_SKIPPABLE_HEADER_FORMAT, magic, len(content)) + content


class TokenFileBuilder:
    """Buffers the frames of one token file. Documents with a null id must be added first."""

    def __init__(self, number: int, id_bytes: int, level: int = 3) -> None:
        self.number = number
        self.size = 0
        self._id_bytes = id_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._frames: list[bytes] = []
        self._entries: list[tuple[int, int, int]] = []
        self._doc_ids: list[int] = []

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Compress a document's token ids and append them as a new frame."""
        uncompressed = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        frame = self._compressor.compress(uncompressed)
        self._frames.append(frame)
        self._entries.append((len(frame), len(uncompressed), _checksum(uncompressed)))
        if doc_id is not None:
            self._doc_ids.append(doc_id)
        self.size += len(frame) + _SEEK_ENTRY_DTYPE.itemsize + 8

    def content(self) -> bytes:
        """Serialize the frames, directory and seek table into a complete file."""
        entries = np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes()
        metadata = pack(
            _DIRECTORY_FORMAT,
            self.number,
            self._id_bytes,
            len(self._frames) - len(self._doc_ids),
        )
        metadata += np.array(self._doc_ids, "<i8").tobytes()
        directory = _build_skippable_frame(
            _DIRECTORY_MAGIC,
            metadata + pack(_CHECKSUM_FORMAT, _checksum(metadata + entries)),
        )
        entries += np.array(
            [(len(directory), 0, _checksum(b""))], _SEEK_ENTRY_DTYPE
        ).tobytes()
        footer = pack(
            _FOOTER_FORMAT, len(self._frames) + 1, _CHECKSUM_FLAG, SEEKABLE_MAGIC
        )
        return b"".join(
            [
                *self._frames,
                directory,
                _build_skippable_frame(_SEEK_TABLE_MAGIC, entries + footer),
            ]
        )


class TokenFile:
    """Random-access reader for a binary stream. Loads only the trailing metadata; :meth:`read` fetches one frame.

    Frame ``i`` contains document ``doc_ids[i]``, which spans token offsets ``starts[i]`` to ``starts[i + 1]``.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        footer_offset = stream.seek(0, io.SEEK_END) - calcsize(_FOOTER_FORMAT)
        n_frames, flags, magic = unpack(
            _FOOTER_FORMAT, self._bytes(footer_offset, calcsize(_FOOTER_FORMAT))
        )
        if (flags, magic) != (_CHECKSUM_FLAG, SEEKABLE_MAGIC) or not n_frames:
            raise CorruptTokenFileError("The file does not end in a seek table.")
        entries_offset = footer_offset - n_frames * _SEEK_ENTRY_DTYPE.itemsize
        entries = np.frombuffer(
            self._bytes(entries_offset, n_frames * _SEEK_ENTRY_DTYPE.itemsize),
            _SEEK_ENTRY_DTYPE,
        )
        self._entries = entries[:-1]
        self._places = lengths_to_offsets(entries["packed"]).tolist()
        if self._places[-1] != entries_offset - calcsize(_SKIPPABLE_HEADER_FORMAT):
            raise CorruptTokenFileError(
                "The frames do not add up to the size of the file."
            )

        directory = self._frame(n_frames - 1)
        metadata = directory[
            calcsize(_SKIPPABLE_HEADER_FORMAT) : -calcsize(_CHECKSUM_FORMAT)
        ]
        checksum = directory[-calcsize(_CHECKSUM_FORMAT) :]
        if checksum != pack(
            _CHECKSUM_FORMAT, _checksum(metadata + self._entries.tobytes())
        ):
            raise CorruptTokenFileError(
                "The directory and seek table do not match their checksum."
            )
        self.number, self._id_bytes, n_null_ids = unpack_from(
            _DIRECTORY_FORMAT, metadata
        )
        self.doc_ids = [None] * n_null_ids + np.frombuffer(
            metadata[calcsize(_DIRECTORY_FORMAT) :], "<i8"
        ).tolist()
        self.starts = lengths_to_offsets(self._entries["plain"] // self._id_bytes)

    def read(self, frame_idx: int) -> np.ndarray:
        """Decompress one frame, verify its checksum and return its token ids."""
        _, size, checksum = self._entries[frame_idx].item()
        try:
            uncompressed = (
                zstandard.ZstdDecompressor()
                .stream_reader(self._frame(frame_idx))
                .read(size + 1)
            )
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError(
                f"Document {self.doc_ids[frame_idx]} cannot be decompressed."
            ) from error
        if (len(uncompressed), _checksum(uncompressed)) != (size, checksum):
            raise CorruptTokenFileError(
                f"Document {self.doc_ids[frame_idx]} does not match its checksum."
            )
        return np.frombuffer(uncompressed, f"<u{self._id_bytes}")

    def _frame(self, frame_idx: int) -> bytes:
        return self._bytes(
            self._places[frame_idx],
            self._places[frame_idx + 1] - self._places[frame_idx],
        )

    def _bytes(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptTokenFileError("The file is too short for its seek table.")
        self._stream.seek(offset)
        return self._stream.read(size)
