"""Vectorized NumPy helpers for flattened batches of text, which avoid per-character Python loops."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# The 64-bit golden ratio constant. It is odd, so multiplying by it or its powers is invertible modulo 2 ** 64.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to offsets: the start of each item, followed by the end of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into one array."""
    offsets = bounds(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def range_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the range that each element of `concat_ranges` belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    return np.concatenate(
        (np.ones(min(len(values), 1), bool), values[1:] != values[:-1])
    )


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most `max_weight`. An oversized item gets its own slice."""
    cumulative, start = bounds(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(cumulative, cumulative[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return their sorted starts and ends."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > max_ends[:-1]
    return np.concatenate((starts[:1], starts[1:][has_gap])), np.concatenate(
        (max_ends[:-1][has_gap], max_ends[-1:])
    )


def doubling_steps(length: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to `length` values, at most doubling it per step."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        covered += step
        yield step


def ngram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of `length` values. Only the high bits are well mixed."""
    hashes = values.astype(np.uint64)
    multiplier = HASH_MULTIPLIER
    for step in doubling_steps(length):
        combined = hashes[:-step] * np.uint64(multiplier)
        combined += hashes[step:]
        hashes = combined
        multiplier = (multiplier * HASH_MULTIPLIER + 2 * step) % 2**64
    hashes *= np.uint64(multiplier)
    return hashes


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_struct_lists(
    row_indices: np.ndarray, n_rows: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group entries into one list of structs per row. Entries must be sorted by row index."""
    entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), entries
    )


def build_byte_class_table(separators: bytes, punctuation: bytes = b"") -> bytes:
    """Build a lookup table for `TokenizedTexts`: separators are skipped, and each punctuation run is a token."""
    return bytes(
        0 if byte in separators else 2 if byte in punctuation else 1
        for byte in range(256)
    )


class TokenizedTexts:
    """Word tokens of a batch of texts, indexed across the whole batch. `fold_case` lowercases A-Z only."""

    def __init__(
        self,
        texts: pa.Array,
        byte_classes: bytes = build_byte_class_table(WHITE_SPACE),
        fold_case: bool = False,
    ):
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), empty, newline
        )
        data, self.text_bounds = flatten_bytes(terminated)
        self.raw = data.tobytes().lower() if fold_case else data.tobytes()
        self.data = np.frombuffer(self.raw, np.uint8)
        self.kinds = np.frombuffer(self.raw.translate(byte_classes), np.uint8)
        run_starts = np.flatnonzero(run_start_mask(self.kinds))
        token_runs = np.flatnonzero(self.kinds[run_starts])
        self.starts = run_starts[token_runs]
        self.ends = run_starts[token_runs + 1]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        self.owner = range_parent_indices(self.counts)

    def strings(self) -> pa.Array:
        return binary_array(self.data[self.kinds > 0], bounds(self.ends - self.starts))

    def count_bytes(self, target_bytes: bytes) -> np.ndarray:
        """Count the bytes of each text that are in `target_bytes`, including the appended newline."""
        is_match = np.frombuffer(
            self.raw.translate(bytes(byte in target_bytes for byte in range(256))), bool
        )
        return np.diff(np.searchsorted(np.flatnonzero(is_match), self.text_bounds))
