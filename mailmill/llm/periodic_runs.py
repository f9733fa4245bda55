"""Detect and collapse consecutive repetition in text, such as a repeated phrase or page.

A run is a maximal span of words that repeats its first `period` words at least twice. Each text's
words are compressed into a grammar. Every run is fully contained in one lowest rule and crosses the
boundary between that rule's two children, so each rule's boundary is checked only once, regardless
of how often the rule is used (Main and Lorentz, 1984; I et al., 2015). The matches are then
shifted to every occurrence of the rule, and fragments of the same run are merged.

Words and spans are compared exactly, never by hash. Documents are not shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from mailmill.llm.arrays import (
    TokenizedTexts,
    binary_array,
    bounds,
    run_start_mask,
    merge_spans,
    range_parent_indices,
    concat_ranges,
    slice_by_weight,
    build_struct_lists,
)
from mailmill.llm.grammar import Grammar, re_pair
from mailmill.llm.tasks import struct_excluding, apply_text_kernel, with_struct_fields

_MAX_CANDIDATES = 1 << 18
_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def find_periodic_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Add `n_words`, `runs` (sorted by start, then period) and the `collapsed` text.

    Words are split on ASCII whitespace, case-sensitive and zero-indexed. Each run is reported with its
    smallest period and spans at least `min_words` words and two periods. Runs may overlap and nest.
    Collapsing removes every word after the first period of any run, along with its preceding
    whitespace; the rest of the text is unchanged.

    Null or empty text has no runs and collapses to an empty string. Rows are processed independently,
    so null ids and duplicate rows are allowed; empty input returns an empty DataFrame. Other columns
    are preserved unless they share a name with an output column. A task holds each text fully in
    memory, using up to 300 bytes per word.
    """
    if min_words < 2:
        raise ValueError("a run has at least two words")
    return with_struct_fields(
        docs,
        apply_text_kernel(partial(_find_and_collapse_runs, min_words), _RESULT_SCHEMA),
    )


def collapse_periodic_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Collapse the runs in each row's text. Other columns and texts without runs, including nulls, are unchanged."""
    runs_df = find_periodic_runs(
        docs.select("text", struct_excluding(docs).alias("row")), min_words
    )
    text = when(F.size("runs") > 0, col("collapsed")).otherwise(col("text"))
    return runs_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _find_and_collapse_runs(min_words: int, texts: pa.Array) -> dict:
    words = TokenizedTexts(texts)
    encoded_words = words.strings().dictionary_encode()
    # Give each text a disjoint range of word ids so that matches cannot span texts.
    ids = words.owner * len(encoded_words.dictionary) + encoded_words.indices.to_numpy()
    start, end, period = maximal_runs(ids, words.bounds, min_words)
    text_idx = words.owner[start]
    runs = build_struct_lists(
        text_idx,
        len(texts),
        start=start - words.bounds[text_idx],
        length=end - start,
        period=period,
    )
    return {
        "n_words": words.counts,
        "runs": runs,
        "collapsed": _remove_word_ranges(words, *merge_spans(start + period, end)),
    }


def _remove_word_ranges(
    words: TokenizedTexts, first: np.ndarray, stop: np.ndarray
) -> pa.Array:
    """Return the texts with the given word ranges removed. No range may start at a text's first word."""
    byte_starts = words.ends[first - 1]
    byte_lengths = words.ends[stop - 1] - words.ends[first - 1]
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(byte_starts, byte_lengths)] = keep_mask[
        words.text_bounds[1:] - 1
    ] = False
    sizes = np.diff(words.text_bounds) - 1
    np.subtract.at(sizes, words.owner[first], byte_lengths)
    return binary_array(words.data[keep_mask], bounds(sizes)).cast(pa.string())


def maximal_runs(
    ids: np.ndarray, text_bounds: np.ndarray, min_words: int
) -> np.ndarray:
    """Return the (start, end, period) arrays of all runs. Texts must not share word ids."""
    lce_index = _Stretches(ids)
    grammar = re_pair(lce_index.words)
    n_uses = np.bincount(grammar.used_rule, minlength=len(grammar.length))
    first_use = bounds(n_uses)[:-1]
    rule_starts = grammar.used_at[first_use]

    fragments = [np.empty((3, 0), np.int64)]
    rule_spans = rule_starts, rule_starts + grammar.split, rule_starts + grammar.length
    for rule, start, end, period in _crossing_runs(lce_index, *rule_spans, min_words):
        run_idx = range_parent_indices(n_uses[rule])
        shift = (
            grammar.used_at[concat_ranges(first_use[rule], n_uses[rule])]
            - rule_starts[rule][run_idx]
        )
        fragments.append(
            _merged(start[run_idx] + shift, end[run_idx] + shift, period[run_idx])
        )
    fragments += [
        batch[1:]
        for batch in _crossing_runs(
            lce_index, *_start_rules(grammar, text_bounds), min_words
        )
    ]
    runs = _merged(*np.hstack(fragments))
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _start_rules(
    grammar: Grammar, text_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (start, boundary, end) of the single-use rules forming a balanced tree over each text's top-level symbols."""
    top_bounds = np.searchsorted(grammar.top_at, text_bounds)
    text_idx = range_parent_indices(np.diff(top_bounds))
    symbol_idx = np.arange(len(text_idx))
    local_idx = symbol_idx - top_bounds[text_idx]
    half_width = local_idx & -local_idx
    offsets = np.append(grammar.top_at, text_bounds[-1])
    return (
        offsets[symbol_idx - half_width],
        grammar.top_at,
        offsets[np.minimum(symbol_idx + half_width, top_bounds[text_idx + 1])],
    )


def _crossing_runs(
    lce_index: "_Stretches",
    starts: np.ndarray,
    boundaries: np.ndarray,
    ends: np.ndarray,
    min_words: int,
) -> Iterator[np.ndarray]:
    """Yield (rule, start, end, smallest period) batches of runs crossing a rule's boundary, clipped to that rule.

    A run spans at least two periods, so the word after the boundary recurs one period earlier or later.
    """
    rules = np.flatnonzero(ends - starts >= min_words)
    first, n_occurrences = lce_index.places_of_word(
        boundaries[rules], starts[rules], ends[rules]
    )
    for batch in slice_by_weight(n_occurrences, _MAX_CANDIDATES):
        rule = np.repeat(rules[batch], n_occurrences[batch])
        match_pos = lce_index.by_word[concat_ranges(first[batch], n_occurrences[batch])]
        period = np.abs(match_pos - boundaries[rule])
        is_valid = (period > 0) & (2 * period <= ends[rule] - starts[rule])
        rule, period, anchor = (
            rule[is_valid],
            period[is_valid],
            np.minimum(match_pos, boundaries[rule])[is_valid],
        )

        start = np.maximum(
            anchor - lce_index.common_before(anchor, anchor + period), starts[rule]
        )
        end = np.minimum(
            anchor + period + lce_index.common_from(anchor, anchor + period), ends[rule]
        )
        is_run = (end - start >= np.maximum(2 * period, min_words)) & (
            start < boundaries[rule]
        )
        runs = np.stack((rule, start, end, period))[:, is_run]
        runs = runs[:, np.lexsort(runs[::-1])]
        # Deduplicate: multiples of a period produce the same span.
        yield runs[
            :,
            run_start_mask(runs[0]) | run_start_mask(runs[1]) | run_start_mask(runs[2]),
        ]


def _merged(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Merge same-period fragments that overlap by at least one period, which distinct runs never do."""
    stride = int(end.max(initial=0)) + 1
    start_keys, end_keys = merge_spans(
        period * stride + start, period * stride + end - period
    )
    return np.stack(
        (
            start_keys % stride,
            end_keys % stride + start_keys // stride,
            start_keys // stride,
        )
    )


class _Stretches:
    """Index for longest common extension (LCE) queries in logarithmic time (Karp, Miller and Rosenberg, 1972).

    Level k assigns an id to each span of 2^k words: equal spans share an id, and unique spans get -1.
    """

    def __init__(self, ids: np.ndarray):
        self.by_word = np.argsort(ids, kind="stable")
        dense_ids = np.cumsum(run_start_mask(ids[self.by_word])) - 1
        self.words = np.empty(len(ids), np.int64)
        self.words[self.by_word] = dense_ids
        self._word_and_place = dense_ids * len(ids) + self.by_word

        self._levels = []
        positions = np.arange(len(ids))
        span_ids = self.words
        size = 1
        while (is_repeated := np.bincount(span_ids)[span_ids] > 1).any():
            positions = positions[is_repeated]
            level = np.full(len(ids) + 1, -1, np.int32)
            level[positions] = span_ids[is_repeated]
            self._levels.append((size, level))
            positions = positions[level[positions + size] >= 0]
            _, span_ids = np.unique(
                level[positions].astype(np.int64) << 32 | level[positions + size],
                return_inverse=True,
            )
            size *= 2

    def places_of_word(
        self, at: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset into `by_word` and the count of each word's occurrences within its range."""
        word_key = self.words[at] * len(self.words)
        first = np.searchsorted(self._word_and_place, word_key + starts)
        return first, np.searchsorted(self._word_and_place, word_key + ends) - first

    def common_from(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        match_len = np.zeros(len(left), np.int64)
        for size, level in reversed(self._levels):
            left_id = level[left + match_len]
            match_len += size * ((left_id >= 0) & (left_id == level[right + match_len]))
        return match_len

    def common_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        match_len = np.zeros(len(left), np.int64)
        for size, level in reversed(self._levels):
            left_id, right_id = (
                level[np.maximum(pos - match_len - size, -1)] for pos in (left, right)
            )
            match_len += size * ((left_id >= 0) & (left_id == right_id))
        return match_len
