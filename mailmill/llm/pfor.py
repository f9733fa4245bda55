"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of 256; the last block is padded with its final value. Block layout:

    base        4 bytes   block minimum, little-endian, subtracted from every value
    width       1 byte    bit width of the delta at the chosen percentile
    exceptions  1 byte    number of deltas that exceed `width` bits
    high size   1 byte    bytes needed for the largest exception's bits above `width`
    low bits    32 * width bytes, least significant bit first
    positions   1 byte per exception
    high bits   `high size` bytes per exception, little-endian
"""

import numpy as np

from mailmill.llm.arrays import bounds, range_parent_indices, concat_ranges

BLOCK = 256
_HEADER = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_size", "u1")]
)
_ROW_BYTES = BLOCK // 8


def encode(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values`, returning the concatenated block bytes and the size of each block."""
    blocks = (
        np.append(values, np.repeat(values[-1:], -len(values) % BLOCK))
        .astype("<u4")
        .reshape(-1, BLOCK)
    )
    headers = np.zeros(len(blocks), _HEADER)
    headers["base"] = blocks.min(axis=1)
    deltas = blocks - headers["base"][:, None]
    rank = int(np.clip(np.ceil(BLOCK * percentile / 100) - 1, 0, BLOCK - 1))
    headers["width"] = _bit_widths(np.partition(deltas, rank, axis=1)[:, rank])
    # NumPy defines a shift by the full 32 bits to return zero.
    high_bits = deltas >> headers["width"][:, None]
    block_idx, exception_pos = np.nonzero(high_bits)
    headers["exceptions"] = np.bincount(block_idx, minlength=len(blocks))
    headers["high_size"] = (_bit_widths(high_bits.max(axis=1)) + 7) // 8

    width, n_exceptions, high_size = _fields(headers)
    offsets = bounds(
        _HEADER.itemsize + _ROW_BYTES * width + n_exceptions * (1 + high_size)
    )
    low_offsets, pos_offsets, high_offsets = _section_offsets(offsets[:-1], headers)
    out = np.empty(offsets[-1], np.uint8)
    out[offsets[:-1, None] + np.arange(_HEADER.itemsize)] = headers.view(
        np.uint8
    ).reshape(-1, _HEADER.itemsize)
    for n_bits in np.unique(width[width > 0]):
        selected = np.flatnonzero(width == n_bits)
        low_bits = np.unpackbits(
            deltas[selected].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)[:, :n_bits]
        out[
            concat_ranges(
                low_offsets[selected], np.full(len(selected), _ROW_BYTES * n_bits)
            )
        ] = np.packbits(low_bits, bitorder="little")
    out[concat_ranges(pos_offsets, n_exceptions)] = exception_pos
    high_bytes = high_bits[block_idx, exception_pos].view(np.uint8).reshape(-1, 4)
    out[concat_ranges(high_offsets, n_exceptions * high_size)] = high_bytes[
        np.arange(4) < high_size[block_idx, None]
    ]
    return out, np.diff(offsets)


def decode(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks at `block_offsets`, which may be any subset of the encoded blocks."""
    headers = (
        data[block_offsets[:, None] + np.arange(_HEADER.itemsize)].view(_HEADER).ravel()
    )
    width, n_exceptions, high_size = _fields(headers)
    low_offsets, pos_offsets, high_offsets = _section_offsets(block_offsets, headers)
    deltas = np.zeros((len(block_offsets), BLOCK), "<u4")
    for n_bits in np.unique(width[width > 0]):
        selected = np.flatnonzero(width == n_bits)
        packed = data[
            concat_ranges(
                low_offsets[selected], np.full(len(selected), _ROW_BYTES * n_bits)
            )
        ]
        low_bits = np.zeros((len(selected) * BLOCK, 32), np.uint8)
        low_bits[:, :n_bits] = np.unpackbits(packed, bitorder="little").reshape(
            -1, n_bits
        )
        deltas[selected] = (
            np.packbits(low_bits, bitorder="little").view("<u4").reshape(-1, BLOCK)
        )
    block_idx = range_parent_indices(n_exceptions)
    high_bytes = np.zeros((len(block_idx), 4), np.uint8)
    high_bytes[np.arange(4) < high_size[block_idx, None]] = data[
        concat_ranges(high_offsets, n_exceptions * high_size)
    ]
    deltas[block_idx, data[concat_ranges(pos_offsets, n_exceptions)]] |= (
        high_bytes.view("<u4").ravel() << headers["width"][block_idx]
    )
    return (deltas + headers["base"][:, None]).ravel()


def _bit_widths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(float))[1]


def _fields(headers: np.ndarray) -> list[np.ndarray]:
    return [
        headers[name].astype(np.int64) for name in ("width", "exceptions", "high_size")
    ]


def _section_offsets(
    block_offsets: np.ndarray, headers: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte offsets of each block's low bits, exception positions and high bits."""
    width, n_exceptions, _ = _fields(headers)
    pos_offsets = block_offsets + _HEADER.itemsize + _ROW_BYTES * width
    return block_offsets + _HEADER.itemsize, pos_offsets, pos_offsets + n_exceptions
