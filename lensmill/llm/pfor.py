"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block of 128 values has its minimum subtracted and is bit-packed at the width needed for a given percentile.
The positions and high bits of the few values that exceed that width are stored in an exception list.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from math import ceil

import numpy as np

from lensmill.llm.arrays import lengths_to_offsets, offsets_to_row_indices

BLOCK_SIZE = 128
PERCENTILE = 95

_PLANE_BYTES = BLOCK_SIZE // 8

# Header fields: the value count and the byte width of each exception's high bits.
_HEADER = struct.Struct("<QB")


@dataclass(frozen=True)
class PackedInts:
    """Bit-packed integers with a block index, so that any range can be decoded independently.

    A block of bit width w is stored as w bit planes of 16 bytes, least significant first. ``plane_starts`` and
    ``exception_starts`` hold each block's start offset, followed by the total count. ``to_bytes`` writes the
    header and then the arrays in the order below, little-endian.
    """

    size: int
    minima: np.ndarray
    plane_starts: np.ndarray
    exception_starts: np.ndarray
    planes: np.ndarray
    exception_places: np.ndarray
    exception_highs: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray, percentile: float = PERCENTILE) -> PackedInts:
        if not 0 < percentile <= 100:
            raise ValueError("The percentile must be above 0 and at most 100.")
        n_blocks = -(-len(values) // BLOCK_SIZE)
        blocks = np.empty(n_blocks * BLOCK_SIZE, np.uint32)
        blocks[: len(values)] = values
        # Pad the last block with its minimum, which needs no extra bits.
        blocks[len(values) :] = values[(n_blocks - 1) * BLOCK_SIZE :].min(
            initial=2**32 - 1
        )
        blocks = blocks.reshape(n_blocks, BLOCK_SIZE)
        minima = blocks.min(axis=1)
        blocks -= minima[:, None]

        _, bit_widths = np.frexp(
            np.sort(blocks, axis=1)[:, ceil(BLOCK_SIZE * percentile / 100) - 1]
        )
        plane_starts = lengths_to_offsets(bit_widths)
        planes = np.empty((plane_starts[-1], _PLANE_BYTES), np.uint8)
        for bit in range(bit_widths.max(initial=0)):
            if bit % 8 == 0:
                low_bytes = (blocks >> bit).astype(np.uint8)
            active_blocks = np.flatnonzero(bit_widths > bit)
            planes[plane_starts[active_blocks] + bit] = _pack_bit_plane(
                low_bytes & (1 << bit % 8)
            )[active_blocks]

        high_bits = blocks >> bit_widths.astype(np.uint32)[:, None]
        block_ids, positions = np.divmod(np.flatnonzero(high_bits > 0), BLOCK_SIZE)
        exception_starts = np.searchsorted(block_ids, np.arange(n_blocks + 1))
        high_bits = high_bits[block_ids, positions]
        high_bits = high_bits.astype(np.min_scalar_type(high_bits.max(initial=0)))
        return cls(
            len(values),
            minima,
            plane_starts,
            exception_starts,
            planes,
            positions.astype(np.uint8),
            high_bits,
        )

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the values in ``[start, stop)``, unpacking only the blocks that contain them."""
        stop = self.size if stop is None else min(stop, self.size)
        if start >= stop:
            return np.zeros(0, np.uint32)
        start_block = start // BLOCK_SIZE
        stop_block = -(-stop // BLOCK_SIZE)
        plane_starts = self.plane_starts[start_block : stop_block + 1].astype(np.int64)
        bit_widths = np.diff(plane_starts)
        byte_planes = np.zeros((4, stop_block - start_block, BLOCK_SIZE), np.uint8)
        for bit in range(bit_widths.max()):
            active_blocks = np.flatnonzero(bit_widths > bit)
            plane = np.zeros((stop_block - start_block, _PLANE_BYTES), np.uint8)
            plane[active_blocks] = self.planes[plane_starts[active_blocks] + bit]
            byte_planes[bit // 8] |= np.unpackbits(plane, bitorder="little").reshape(
                -1, BLOCK_SIZE
            ) * (1 << bit % 8)
        blocks = np.stack(byte_planes, axis=-1).view("<u4")[:, :, 0]

        exception_starts = self.exception_starts[start_block : stop_block + 1].astype(
            np.int64
        )
        block_ids = offsets_to_row_indices(exception_starts)
        exception_slice = slice(exception_starts[0], exception_starts[-1])
        high_bits = self.exception_highs[exception_slice].astype(
            np.uint32
        ) << bit_widths[block_ids].astype(np.uint32)
        blocks[block_ids, self.exception_places[exception_slice]] |= high_bits
        blocks += self.minima[start_block:stop_block, None]
        return blocks.ravel()[
            start - start_block * BLOCK_SIZE : stop - start_block * BLOCK_SIZE
        ]

    def to_bytes(self) -> bytes:
        high_bytes = self.exception_highs.itemsize
        index = [
            part.astype("<u4")
            for part in (self.minima, self.plane_starts, self.exception_starts)
        ]
        parts = [
            *index,
            self.planes,
            self.exception_places,
            self.exception_highs.astype(f"<u{high_bytes}"),
        ]
        return b"".join(
            [_HEADER.pack(self.size, high_bytes), *(part.tobytes() for part in parts)]
        )

    @classmethod
    def from_bytes(cls, buffer: bytes | memoryview) -> PackedInts:
        size, high_bytes = _HEADER.unpack_from(buffer)
        n_blocks, offset = -(-size // BLOCK_SIZE), _HEADER.size

        def read_array(dtype: str, count: int) -> np.ndarray:
            nonlocal offset
            part = np.frombuffer(buffer, dtype, count, offset)
            offset += part.nbytes
            return part

        minima, plane_starts, exception_starts = (
            read_array("<u4", n_blocks + extra) for extra in (0, 1, 1)
        )
        planes = read_array("u1", int(plane_starts[-1]) * _PLANE_BYTES).reshape(
            -1, _PLANE_BYTES
        )
        positions, high_bits = (
            read_array(dtype, int(exception_starts[-1]))
            for dtype in ("u1", f"<u{high_bytes}")
        )
        return cls(
            size, minima, plane_starts, exception_starts, planes, positions, high_bits
        )


def _pack_bit_plane(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little").reshape(-1, _PLANE_BYTES)
