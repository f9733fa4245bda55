"""Re-Pair grammar compression (Larsson and Moffat, 1999): replace each repeated symbol pair with a rule.

The original algorithm replaces the most frequent pair and then recounts. This version replaces, in one
pass, every pair that is more frequent than both overlapping neighbours, since the original would reach
those first. A few dozen vectorised passes can therefore compress many texts at once.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

from mailmill.llm.arrays import HASH_MULTIPLIER, run_start_mask

# Monotonically decreasing frequencies along a text allow only one replacement per pass. After this many
# passes, frequencies are compared with decreasing precision to keep the number of passes logarithmic.
_EXACT_PASSES = 48


class Grammar(NamedTuple):
    """A Re-Pair grammar. Rule r has the symbol `first_rule + r` and expands to `left[r]`, then `right[r]`.

    A rule derives `length` terminals, `split` of them from its left symbol. `used_rule` and `used_at` list
    the start offset of every rule occurrence, sorted by rule. `top` is the compressed sequence, in which
    no pair repeats, and `top_at` holds the start offset of each of its symbols.
    """

    first_rule: int
    left: np.ndarray
    right: np.ndarray
    split: np.ndarray
    length: np.ndarray
    used_rule: np.ndarray
    used_at: np.ndarray
    top: np.ndarray
    top_at: np.ndarray


def re_pair(terminals: np.ndarray) -> Grammar:
    """Build a grammar from zero-based symbol ids. A terminal that occurs once is never part of a rule."""
    first_rule = next_rule = int(terminals.max(initial=-1)) + 1
    symbols = terminals.astype(np.int64)
    ends = np.arange(1, len(terminals) + 1)
    is_top = np.ones(len(terminals), bool)
    rules = [np.empty((4, 0), np.int64)]
    uses = [np.empty((2, 0), np.int64)]

    # Track the start offsets of pairs that may still repeat. A unique pair stays unique as its symbols are merged.
    is_repeated_terminal = np.bincount(terminals)[terminals] > 1
    offsets = np.flatnonzero(is_repeated_terminal[:-1] & is_repeated_terminal[1:])
    for pass_idx in count():
        pairs = symbols[offsets] * next_rule + symbols[ends[offsets]]
        _, pair_ids, pair_counts = np.unique(
            pairs, return_inverse=True, return_counts=True
        )
        is_repeated = pair_counts[pair_ids] > 1
        offsets = offsets[is_repeated]
        pairs = pairs[is_repeated]
        frequency = pair_counts[pair_ids[is_repeated]]
        if not len(offsets):
            break
        overlaps_previous = np.append(False, ends[offsets[:-1]] == offsets[1:])
        selected = _non_overlapping_pair_mask(
            pairs, frequency >> max(pass_idx - _EXACT_PASSES, 0), overlaps_previous
        )

        start = offsets[selected]
        middle = ends[start]
        _, first_idx, rule_ids = np.unique(
            pairs[selected], return_index=True, return_inverse=True
        )
        rules.append(
            np.stack(
                (symbols[start], symbols[middle], middle - start, ends[middle] - start)
            )[:, first_idx]
        )
        uses.append(np.stack((rule_ids + next_rule - first_rule, start)))
        symbols[start], ends[start], is_top[middle] = (
            rule_ids + next_rule,
            ends[middle],
            False,
        )
        next_rule += len(first_idx)

        selected_with_next = np.flatnonzero(selected[:-1] & overlaps_previous[1:])
        offsets[selected_with_next + 1] = offsets[selected_with_next]
        offsets = offsets[~selected]

    used = np.hstack(uses)
    top_at = np.flatnonzero(is_top)
    return Grammar(
        first_rule,
        *np.hstack(rules),
        *used[:, np.argsort(used[0], kind="stable")],
        symbols[top_at],
        top_at
    )


def _non_overlapping_pair_mask(
    pairs: np.ndarray, frequency: np.ndarray, overlaps_previous: np.ndarray
) -> np.ndarray:
    """Return a mask of pairs that outrank both overlapping neighbours. A position-independent hash breaks ties."""
    rank = (frequency + 1) << 24 | (
        pairs.view(np.uint64) * np.uint64(HASH_MULTIPLIER) >> np.uint64(40)
    ).view(np.int64)
    # In a run of identical symbols, only every other pair can be replaced.
    indices = np.arange(len(pairs))
    run_start = np.maximum.accumulate(
        np.where(run_start_mask(pairs) | ~overlaps_previous, indices, 0)
    )
    rank[(indices - run_start) % 2 == 1] = 0
    previous_rank = np.where(overlaps_previous, np.roll(rank, 1), 0)
    next_rank = np.roll(np.where(overlaps_previous, rank, 0), -1)
    return (rank > previous_rank) & (rank >= next_rank)
