"""Suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan, 2009), and longest common prefix (LCP) arrays.

An induction pass normally handles one suffix at a time. However, all suffixes before the first unfilled slot
are final, and the suffixes they induce are placed after them, so long runs are handled in one vectorised step.
"""

import numpy as np

from mailmill.llm.arrays import concat_ranges

# Below this many suffixes, a Python loop is faster than a vectorised step.
_VECTORISE_THRESHOLD = 200


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of the suffixes of the byte array `data`, in lexicographic suffix order."""
    return _sort_suffixes(_append_sentinel(data))[1:]


def permuted_common_prefixes(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the permuted LCP array: for each position, its suffix's LCP length with the preceding one in `suffixes`.

    If both suffixes are preceded by the same byte, the value is one less than at the previous position
    (Kärkkäinen, Manzini and Puglisi, 2009), so only the remaining, irreducible positions are compared.
    """
    symbols = _append_sentinel(data)
    positions = np.arange(len(data), dtype=np.int32)
    previous = np.empty(len(data), np.int32)
    previous[suffixes] = np.append(len(data), suffixes)[:-1]
    irreducible = positions[symbols[positions - 1] != symbols[previous - 1]]
    lcp_ends = np.zeros(len(data), np.int32)
    lcp_ends[irreducible] = irreducible + _common_prefix_lengths(
        symbols, irreducible, previous[irreducible], len(data)
    )
    return np.maximum.accumulate(lcp_ends) - positions


def _append_sentinel(data: np.ndarray) -> np.ndarray:
    return np.append(data.astype(np.int32) + 1, np.int32(0))


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of `symbols`, which must end with a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    initial_order = _induced_sort(symbols, is_s_type, lms_positions)
    sorted_lms = initial_order[is_lms[initial_order]]
    ranks = _rank_lms_substrings(symbols, lms_positions, sorted_lms)
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms_positions[_sort_suffixes(ranks)]
    return _induced_sort(symbols, is_s_type, sorted_lms)


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes, those smaller than the next. A run of equal symbols takes the type of its last position."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    return np.append(
        np.repeat(
            symbols[run_ends] < symbols[run_ends + 1], np.diff(run_ends, prepend=-1)
        ),
        True,
    )


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the reduced string: the dense rank of each LMS substring, in text order."""
    by_position = np.zeros(len(symbols), np.int32)
    by_position[lms_positions] = np.diff(lms_positions, append=lms_positions[-1]) + 1
    lengths = by_position[sorted_lms]
    pairs = np.flatnonzero(lengths[1:] == lengths[:-1])
    is_new = np.ones(len(sorted_lms), bool)
    is_new[pairs + 1] = (
        _common_prefix_lengths(
            symbols, sorted_lms[pairs], sorted_lms[pairs + 1], lengths[pairs]
        )
        < lengths[pairs]
    )
    by_position[sorted_lms] = np.cumsum(is_new) - 1
    return by_position[lms_positions]


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
) -> np.ndarray:
    """Return the LCP length for each pair of distinct positions, capped at `limit`."""
    lengths = np.zeros(len(left), np.int32)
    limit = np.broadcast_to(limit, len(left))
    pairs = np.arange(len(left), dtype=np.int32)
    depth = 0
    while len(pairs):
        pairs = pairs[symbols[left[pairs] + depth] == symbols[right[pairs] + depth]]
        depth += 1
        lengths[pairs] = depth
        pairs = pairs[limit[pairs] > depth]
    return lengths


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the LMS suffixes: L-type left to right, then S-type right to left."""
    sizes = np.bincount(symbols)
    tails = np.cumsum(sizes)
    n_l_type = np.bincount(symbols[~is_s_type], minlength=len(sizes))
    order = np.zeros(len(symbols), np.int32)
    slots = concat_ranges(
        tails - sizes + n_l_type,
        np.bincount(symbols[lms_positions], minlength=len(sizes)),
    )
    order[slots] = lms_positions[np.argsort(symbols[lms_positions], kind="stable")]
    _induce_pass(order, np.where(is_s_type, -1, symbols), tails - sizes, n_l_type)
    # The sentinel is already in place, and no suffix induces it.
    _induce_pass(
        order[::-1],
        np.where(is_s_type, symbols, -1),
        len(symbols) - tails,
        np.append(0, (sizes - n_l_type)[1:]),
    )
    return order


def _induce_pass(
    order: np.ndarray, buckets: np.ndarray, heads: np.ndarray, n_pending: np.ndarray
) -> None:
    """Scan `order`, writing each suffix's predecessor to the next free slot of its bucket, unless the bucket is -1."""
    pending = bytearray(len(order))
    is_pending = np.frombuffer(pending, bool)
    is_pending[concat_ranges(heads, n_pending)] = True
    predecessor_buckets = np.append(np.int32(-1), buckets[:-1])
    start = 0
    order_view = memoryview(order)
    bucket_view = memoryview(predecessor_buckets)
    heads_view = memoryview(heads)
    while (stop := pending.find(1, start)) >= 0:
        if stop - start < _VECTORISE_THRESHOLD:
            stop = start + _VECTORISE_THRESHOLD
            for suffix in order_view[start:stop]:
                if (bucket := bucket_view[suffix]) >= 0:
                    slot = heads_view[bucket]
                    order_view[slot], pending[slot], heads_view[bucket] = (
                        suffix - 1,
                        False,
                        slot + 1,
                    )
        else:
            bucket_ids = predecessor_buckets[order[start:stop]]
            offsets = np.flatnonzero(bucket_ids >= 0)
            packed_keys = np.sort(bucket_ids[offsets].astype(np.int64) << 32 | offsets)
            bucket_ids = packed_keys >> 32
            slots = (
                heads[bucket_ids]
                + np.arange(len(bucket_ids))
                - np.searchsorted(bucket_ids, bucket_ids)
            )
            order[slots], is_pending[slots] = (
                order[start + (packed_keys & 0xFFFFFFFF)] - 1,
                False,
            )
            np.maximum.at(heads, bucket_ids, slots + 1)
        start = stop
