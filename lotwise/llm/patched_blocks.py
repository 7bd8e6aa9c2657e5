"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

Based on Zukowski, Heman, Nes and Boncz, "Super-scalar RAM-CPU cache compression", 2006. Each block stores 128 values
as offsets from its minimum, bit-packed at the width needed for a chosen percentile of them. Wider offsets are stored
as exceptions. The last block is padded with its last value. The block layout is little-endian:

====================  ===========================================================
4                     minimum value
1, 1, 1               bit width, exception count, bytes per exception
16 x width            low bit planes: bit 0 of all 128 offsets, then bit 1, etc.
per exception         position in the block, then the high bits above the width
====================  ===========================================================
"""

from __future__ import annotations

import math

import numpy as np

from lotwise.llm.arrays import counts_to_offsets, indices_within_groups

VALUES_PER_BLOCK = 128

_HEADER_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)
_BIT_PLANE_BYTES = VALUES_PER_BLOCK // 8
_PATCH_DTYPE = np.dtype([("place", "u1"), ("high", "<u4")])


def pack(values: np.ndarray, percentile: float = 90) -> tuple[bytes, np.ndarray]:
    """Encode a non-empty array as PFOR blocks and return the encoded bytes and each block's byte offset."""
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % VALUES_PER_BLOCK), "edge"
    ).reshape(-1, VALUES_PER_BLOCK)
    sorted_blocks = np.sort(blocks, axis=1)
    offsets = blocks - sorted_blocks[:, :1]
    percentile_offsets = (
        sorted_blocks[:, max(math.ceil(VALUES_PER_BLOCK * percentile / 100), 1) - 1]
        - sorted_blocks[:, 0]
    )

    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"], headers["width"] = sorted_blocks[:, 0], _bit_length(
        percentile_offsets
    )
    high_bits = offsets >> headers["width"][:, None]
    block_idx, positions = np.divmod(np.flatnonzero(high_bits != 0), VALUES_PER_BLOCK)
    headers["exceptions"] = np.bincount(block_idx, minlength=len(blocks))
    headers["exception_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    records, byte_mask = _build_block_layout(headers)
    for bit in range(headers["width"].max()):
        records["planes"][:, bit] = np.packbits(
            offsets & np.uint32(1 << bit) != 0, axis=1, bitorder="little"
        )
    patch_idx = indices_within_groups(headers["exceptions"])
    (
        records["patches"]["place"][block_idx, patch_idx],
        records["patches"]["high"][block_idx, patch_idx],
    ) = (positions, high_bits[block_idx, positions])
    return (
        records.view(np.uint8)[byte_mask.ravel()].tobytes(),
        counts_to_offsets(byte_mask.sum(axis=1))[:-1],
    )


def unpack(data: bytes, block_starts: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Return the values in the index range ``[start, stop)``, decoding only the blocks that contain them."""
    first_block = start // VALUES_PER_BLOCK
    last_block = (stop - 1) // VALUES_PER_BLOCK
    buffer = np.frombuffer(data, np.uint8)
    bounds = np.append(block_starts, len(data))[first_block : last_block + 2]
    headers = (
        buffer[bounds[:-1, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    records, byte_mask = _build_block_layout(headers)
    records.view(np.uint8)[byte_mask.ravel()] = buffer[bounds[0] : bounds[-1]]

    offsets = np.zeros((len(headers), VALUES_PER_BLOCK), np.uint32)
    for bit in reversed(range(headers["width"].max())):
        offsets += offsets
        offsets += np.unpackbits(records["planes"][:, bit], axis=1, bitorder="little")
    block_idx = np.repeat(np.arange(len(headers)), headers["exceptions"])
    patches = records["patches"][
        block_idx, indices_within_groups(headers["exceptions"])
    ]
    offsets[block_idx, patches["place"]] |= (
        patches["high"] << headers["width"][block_idx]
    )
    return (offsets + headers["minimum"][:, None]).ravel()[
        start - first_block * VALUES_PER_BLOCK : stop - first_block * VALUES_PER_BLOCK
    ]


def _build_block_layout(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one fixed-size record per block, with its header filled in, and a mask of the bytes to serialize."""
    max_width = int(headers["width"].max())
    max_exceptions = int(headers["exceptions"].max())
    record_dtype = [
        ("header", _HEADER_DTYPE),
        ("planes", "u1", (max_width, _BIT_PLANE_BYTES)),
        ("patches", _PATCH_DTYPE, (max_exceptions,)),
    ]
    records = np.zeros(len(headers), record_dtype)
    records["header"] = headers
    patch_idx, byte_idx = np.divmod(
        np.arange(max_exceptions * _PATCH_DTYPE.itemsize), _PATCH_DTYPE.itemsize
    )
    byte_masks = [
        np.ones((len(headers), _HEADER_DTYPE.itemsize), bool),
        np.repeat(
            np.arange(max_width) < headers["width"][:, None], _BIT_PLANE_BYTES, axis=1
        ),
        (patch_idx < headers["exceptions"][:, None])
        & (byte_idx <= headers["exception_bytes"][:, None]),
    ]
    return records, np.hstack(byte_masks)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]
