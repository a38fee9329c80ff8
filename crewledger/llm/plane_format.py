"""A token id file format that transposes blocks into separately compressed bit or byte planes.

Frequent tokens have small ids, so a block's high bits have much lower entropy than its low bits.
Separating the planes gives each its own entropy code, which compresses better than the raw ids.

A file consists of ``MAGIC``, the chunks, the footer, the 8-byte footer size and ``MAGIC`` again.
Each chunk stores ``block_ids`` ids (the last may have fewer) as one Zstandard frame per plane, least
significant first. The footer is compressed JSON containing the layout, the frame sizes (which serve
as the chunk index), and each document's id and length. Numbers are little-endian.
"""

import dataclasses
import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard

from crewledger.llm import ragged

MAGIC = b"PLANES01"
SUFFIX = ".planes"
_TRAILER_BYTES = 8 + len(MAGIC)


@dataclasses.dataclass(frozen=True)
class PlaneLayout:
    """Block encoding settings. ``plane_bits`` is 8 for byte planes and 1 for bit planes."""

    plane_bits: int = 8
    block_ids: int = 1 << 16
    level: int = 3

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError(
                "planes are 1 or 8 bits wide, and a block holds at least one id"
            )

    def to_planes(self, ids: np.ndarray) -> list[bytes]:
        """Split a block into planes, omitting the all-zero planes above its largest id."""
        shifts = range(0, int(ids.max()).bit_length(), self.plane_bits)
        planes = ((ids >> shift).astype(np.uint8) for shift in shifts)
        if self.plane_bits == 1:
            planes = (np.packbits(plane & 1) for plane in planes)
        return [plane.tobytes() for plane in planes]

    def from_planes(self, planes: Sequence[bytes], count: int) -> np.ndarray:
        """Reconstruct a block of ``count`` ids from its planes."""
        ids = np.zeros(count, "<u4")
        for plane_idx, packed in enumerate(planes):
            plane = np.frombuffer(packed, np.uint8)
            if self.plane_bits == 1:
                plane = np.unpackbits(plane, count=count)
            ids |= plane.astype("<u4") << (plane_idx * self.plane_bits)
        return ids


class PlaneWriter:
    """Appends documents to a stream, buffering less than one block of ids between calls."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneLayout):
        self._stream, self._layout = stream, layout
        self._compress = zstandard.ZstdCompressor(
            layout.level, write_checksum=True
        ).compress
        self._waiting = np.empty(0, "<u4")
        self._chunks: list[list[int]] = []
        self.doc_ids: list[int | None] = []
        self.lengths: list[int] = []
        stream.write(MAGIC)

    def _write_chunk(self, ids: np.ndarray) -> None:
        frames = [self._compress(plane) for plane in self._layout.to_planes(ids)]
        self._stream.write(b"".join(frames))
        self._chunks.append([len(frame) for frame in frames])

    def append(
        self, doc_ids: Sequence[int | None], ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents whose token ids are concatenated in ``ids``."""
        self.doc_ids += doc_ids
        self.lengths += lengths.tolist()
        self._waiting = np.concatenate([self._waiting, ids.astype("<u4")])
        while len(self._waiting) >= self._layout.block_ids:
            block, self._waiting = np.split(self._waiting, [self._layout.block_ids])
            self._write_chunk(block)

    def finish(self) -> None:
        """Flush any buffered ids and write the footer."""
        if len(self._waiting):
            self._write_chunk(self._waiting)
        index = {
            "layout": vars(self._layout),
            "chunks": self._chunks,
            "doc_ids": self.doc_ids,
            "lengths": self.lengths,
        }
        footer = self._compress(json.dumps(index).encode())
        self._stream.write(footer + len(footer).to_bytes(8, "little") + MAGIC)


class PlaneReader:
    """Random-access reader for one file. ``offsets`` holds each document's starting token offset."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompress = zstandard.ZstdDecompressor().decompress
        trailer = file.read_at(_TRAILER_BYTES, max(0, file.size() - _TRAILER_BYTES))
        if trailer[8:] != MAGIC:
            raise ValueError("not a complete file of token planes")
        size = int.from_bytes(trailer[:8], "little")
        index = json.loads(
            self._decompress(file.read_at(size, file.size() - len(trailer) - size))
        )
        self._layout = PlaneLayout(**index["layout"])
        self._chunks = index["chunks"]
        self._chunk_starts = len(MAGIC) + ragged.lengths_to_offsets(
            list(map(sum, self._chunks))
        )
        self.doc_ids = index["doc_ids"]
        self.offsets = ragged.lengths_to_offsets(index["lengths"])

    def _block(self, block_idx: int) -> np.ndarray:
        frame_offsets = ragged.lengths_to_offsets(self._chunks[block_idx])
        chunk = self._file.read_at(frame_offsets[-1], self._chunk_starts[block_idx])
        planes = [
            self._decompress(frame) for frame in ragged.split(chunk, frame_offsets)
        ]
        block_size = self._layout.block_ids
        return self._layout.from_planes(
            planes, min(block_size, self.offsets[-1] - block_idx * block_size)
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the ids at positions ``[start, stop)``, fetching only the chunks that contain them."""
        if not 0 <= start < stop <= self.offsets[-1]:
            raise IndexError(f"the file has no ids from {start} to {stop}")
        block_size = self._layout.block_ids
        blocks = [
            self._block(i)
            for i in range(start // block_size, (stop - 1) // block_size + 1)
        ]
        return np.concatenate(blocks)[start % block_size :][: stop - start]
