"""Detect benchmark contamination using approximate string matching with a q-gram filter.

By the q-gram lemma, a passage of m characters and a text within k edits of it share at least
m + 1 - q(k + 1) q-grams, which lie on k + 1 adjacent diagonals. Each q-gram of an item is indexed once.
Shared q-grams are counted in overlapping diagonal bands, using a sliding window over the item
(Rasmussen, Stoye and Myers, 2006), and only windows that meet the threshold are aligned. Passages are
therefore found at any offset in an item, and the filter has no false negatives.

A single common phrase can meet the threshold, and large benchmarks contain many. To prune these before
alignment, a second filter applies the lemma with much shorter q-grams, most of which a match must share.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
)

from mailmill.functions.text import UNSPACED_LETTER
from mailmill.llm.arrays import (
    bounds,
    run_start_mask,
    doubling_steps,
    flatten_bytes,
    ngram_hashes,
    merge_spans,
    concat_ranges,
    slice_by_weight,
    build_struct_lists,
)
from mailmill.llm.tasks import (
    struct_excluding,
    apply_text_kernel,
    sanitised_text,
    with_struct_fields,
)
from mailmill.llm.tokens import character_offsets
from mailmill.operators.joins import Lookup
from mailmill.sources.scratch import Workspace, stage

_SPACE = ord(" ")
_SHORT_Q = 3
_MAX_HITS = 1 << 19
_MAX_ALIGNMENTS = 1 << 13
# Code point, position, q-gram hash, postings offset, and up to 16 filter slots.
_INDEX_BYTES_PER_CHAR = 4 + 4 + 8 + 4 + 16
_MATCHES_SCHEMA = "found array<struct<item_id: long, edits: int, is_short: boolean, is_evidence: boolean>>"


@dataclass(frozen=True)
class MatchTolerance:
    """Match thresholds, applied to lowercased text with a single space between words.

    A passage is any `passage_chars` consecutive characters of an item, or the whole item if it is shorter.
    It matches a document that contains it with at most `error_rate` edits per character.

    Items under `min_chars` are short and only match exactly, in full and at word boundaries. Short items
    under `evidence_bytes` of UTF-8, such as "yes", are reported but do not flag a document as contaminated.
    """

    passage_chars: int = 64
    error_rate: float = 0.08
    q: int = 9
    min_chars: int = 32
    evidence_bytes: int = 20

    def __post_init__(self):
        if not (1 <= self.min_chars <= self.passage_chars and self.q >= 1):
            raise ValueError(
                "q and min_chars must be positive, and min_chars at most passage_chars"
            )
        if self.min_shared(np.arange(self.min_chars, self.passage_chars + 1)).min() < 1:
            raise ValueError(
                "q is too long for this error rate: a match could share no q-gram"
            )

    def max_edits(self, length: np.ndarray | int) -> np.ndarray:
        return np.floor(length * self.error_rate + 1e-9).astype(np.int64)

    def min_shared(self, length: np.ndarray) -> np.ndarray:
        return length + 1 - self.q * (self.max_edits(length) + 1)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    index_bytes: int = 256 << 20,
) -> DataFrame:
    """Add `matches` (each matching item with its minimum edit distance), `short_matches` and `contaminated`.

    `benchmark` needs `item_id` and `text`. Both match lists are sorted by item ID. Documents and items with
    null text or no alphanumeric characters never match. Items with the same ID, including null, are reported
    as one. Duplicate rows get the same result, an empty benchmark flags nothing, and empty input produces
    empty output. Each text is processed whole and can use up to 40 times its size in task memory.

    The benchmark index is shipped to the tasks for a single pass over the documents. The default
    `index_bytes` fits seven million characters, and each additional block of that size costs another pass.
    Matches are joined back on a digest of the text, so the documents are only shuffled if there are too
    many matches to broadcast.
    """
    digest = sha2(sanitised_text(), 256).alias("digest")
    is_short = col("is_short")
    with Workspace(docs.sparkSession) as workspace:
        block_matches = []
        for index in _build_block_indexes(benchmark, tolerance, index_bytes, workspace):
            matched_docs = with_struct_fields(
                docs.select("text"), apply_text_kernel(index.search, _MATCHES_SCHEMA)
            ).filter("size(found) > 0")
            block_matches.append(
                workspace.stage(matched_docs.select(digest, inline("found")))
            )
        best_matches = reduce(DataFrame.union, block_matches).groupBy(
            "digest", "item_id", "is_short"
        )
        best_matches = best_matches.agg(
            F.min("edits").alias("edits"), F.max("is_evidence").alias("is_evidence")
        )
        matches_by_digest = best_matches.groupBy("digest").agg(
            sort_array(collect_list(when(~is_short, struct("item_id", "edits")))).alias(
                "matches"
            ),
            sort_array(collect_list(when(is_short, struct("item_id"))))[
                "item_id"
            ].alias("short_matches"),
            F.max("is_evidence").alias("contaminated"),
        )
        match_lookup = Lookup(stage(matches_by_digest), "digest")
    defaults = {
        "matches": array(),
        "short_matches": array(),
        "contaminated": lit(False),
    }
    keyed_docs = docs.select(
        struct_excluding(docs, *defaults).alias("row"), "doc_id", digest
    )
    result = struct(
        *(coalesce(name, value).alias(name) for name, value in defaults.items())
    ).alias("verdict")
    return (
        match_lookup.join(keyed_docs, "left", spread_by=["doc_id"])
        .select("row", result)
        .select("row.*", "verdict.*")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, leaving the rest unchanged."""
    wrapped = docs.select("doc_id", "text", struct_excluding(docs).alias("original"))
    return (
        find_contamination(wrapped, benchmark, **options)
        .filter("not contaminated")
        .select("original.*")
    )


def _build_block_indexes(
    benchmark: DataFrame,
    tolerance: MatchTolerance,
    index_bytes: int,
    workspace: Workspace,
) -> Iterator["PassageIndex"]:
    items = workspace.stage(
        benchmark.select(
            col("item_id").cast("long"), sanitised_text().alias("text")
        ).distinct()
    )
    n_chars = items.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    n_blocks = max(1, -(-n_chars * _INDEX_BYTES_PER_CHAR // index_bytes))
    for block in range(n_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        ).toArrow()
        yield PassageIndex(
            block_items["item_id"].combine_chunks(),
            block_items["text"].combine_chunks(),
            tolerance,
        )


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and text offsets, keeping only alphanumeric runs, each followed by one space."""
    lowercased = pc.utf8_lower(texts.cast(pa.large_string()))
    empty, space = (pa.scalar(value, pa.large_string()) for value in ("", " "))
    data, offsets = flatten_bytes(pc.binary_join_element_wise(lowercased, empty, space))
    chars = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    is_alnum = _alphanumeric_table(int(chars.max(initial=0)).bit_length())[chars]
    keep_mask = is_alnum.copy()
    keep_mask[1:] |= is_alnum[:-1]
    offsets = character_offsets(data, offsets)
    return np.where(is_alnum, chars, np.uint32(_SPACE))[
        keep_mask
    ], offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)


def _alphanumeric_table(bits: int) -> np.ndarray:
    return np.strings.isalnum(
        np.arange(min(1 << bits, 0x110000), dtype="<u4").view("<U1")
    )


def _decode_code_points(chars: np.ndarray) -> str:
    return chars.tobytes().decode("utf-32-le")


class PassageIndex:
    """An inverted index of q-gram positions in benchmark items, plus an Aho-Corasick automaton for short items."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, tolerance: MatchTolerance):
        self.item_ids = item_ids
        self.tolerance = tolerance
        self.chars, self.starts = normalise(texts)
        self.sizes = np.maximum(np.diff(self.starts) - 1, 0)
        self.lengths = np.minimum(self.sizes, tolerance.passage_chars)
        self.is_short = self.sizes < tolerance.min_chars

        positions = concat_ranges(
            self.starts[:-1], np.where(self.is_short, 0, self.sizes - tolerance.q + 1)
        ).astype(np.int32)
        hashes = ngram_hashes(self.chars, tolerance.q)[positions]
        order = np.argsort(hashes)
        self.places = positions[order]
        hashes = hashes[order]
        run_starts = np.flatnonzero(run_start_mask(hashes))
        self.grams = hashes[run_starts]
        self.postings = np.append(run_starts, len(order)).astype(np.int32)
        self.filter_bits = max(22, len(self.grams).bit_length() + 3)
        self.maybe_known = np.zeros(1 << self.filter_bits, bool)
        self.maybe_known[self._filter_slots(self.grams)] = True
        # A match spans at most this many adjacent diagonals, so it fits within two cells of this width.
        self.cell = int(tolerance.max_edits(tolerance.passage_chars)) + 1

        self.is_evidence = ~self.is_short
        self.short_items = ahocorasick.Automaton()
        for item in np.flatnonzero(self.is_short & (self.sizes > 0)).tolist():
            text = _decode_code_points(
                self.chars[self.starts[item] : self.starts[item + 1] - 1]
            )
            self.is_evidence[item] = len(text.encode()) >= tolerance.evidence_bytes
            # In scripts written without spaces, a word boundary can follow any letter.
            prefix, suffix = (
                "" if re.match(UNSPACED_LETTER, char) else " "
                for char in (text[0], text[-1])
            )
            self.short_items.add_word(
                prefix + text + suffix,
                [*self.short_items.get(prefix + text + suffix, ()), item],
            )
        self.short_items.make_automaton()

    def search(self, texts: pa.Array) -> dict:
        chars, offsets = normalise(texts)
        matches = [
            self._whole_matches(chars, offsets),
            *self._passage_matches(chars, offsets),
        ]
        docs, items, edits = np.unique(np.hstack(matches), axis=1)
        docs, items, edits = np.stack((docs, items, edits))[
            :, run_start_mask(docs) | run_start_mask(items)
        ]
        fields = {"item_id": self.item_ids.take(items), "edits": edits.astype(np.int32)}
        flags = {
            "is_short": self.is_short[items],
            "is_evidence": self.is_evidence[items],
        }
        return {"found": build_struct_lists(docs, len(texts), **fields, **flags)}

    def _whole_matches(self, chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the document index, item index and edit distance (always 0) of exact matches of short items."""
        matches = set()
        for doc in range(len(offsets) - 1) if len(self.short_items) else ():
            for _, items in self.short_items.iter(
                " " + _decode_code_points(chars[offsets[doc] : offsets[doc + 1]])
            ):
                matches.update((doc, item, 0) for item in items)
        return np.array(list(matches), np.int64).reshape(-1, 3).T

    def _passage_matches(
        self, chars: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of (document, item, edit distance) matches, including the best for each document-item pair."""
        # Padding between texts keeps windows and alignments from crossing document boundaries.
        padding = self.tolerance.passage_chars + 4 * self.cell
        for passage_starts, diagonals in self._candidates(chars, offsets, padding):
            docs = (
                np.searchsorted(
                    offsets + padding * np.arange(len(offsets)),
                    passage_starts + diagonals,
                    "right",
                )
                - 1
            )
            items, band_starts = self._item_at(
                passage_starts
            ), passage_starts + diagonals - padding * (docs + 1)
            lower_bounds = self._fewest_edits(
                chars, passage_starts, self.lengths[items], band_starts
            )
            viable = np.flatnonzero(
                lower_bounds <= self.tolerance.max_edits(self.lengths[items])
            )
            docs, items, passage_starts, band_starts, lower_bounds = (
                arr[viable]
                for arr in (docs, items, passage_starts, band_starts, lower_bounds)
            )
            lengths = self.lengths[items]
            edits = self.tolerance.max_edits(lengths) + 1
            candidates = np.stack(
                (
                    passage_starts,
                    lengths,
                    band_starts,
                    offsets[docs],
                    offsets[docs + 1] - 1,
                )
            )

            # For each document-item pair, align the most promising candidate, then only those that could improve on it.
            order = np.lexsort((lower_bounds, items, docs))
            is_group_start = run_start_mask(docs[order]) | run_start_mask(items[order])
            top_ranked = order[is_group_start]
            edits[top_ranked] = np.minimum(
                edits[top_ranked], self._align(chars, candidates[:, top_ranked])
            )
            upper_bounds = edits[top_ranked][np.cumsum(is_group_start) - 1]
            remaining = order[~is_group_start & (lower_bounds[order] < upper_bounds)]
            edits[remaining] = self._align(chars, candidates[:, remaining])
            yield np.unique(
                np.stack((docs, items, edits))[
                    :, edits <= self.tolerance.max_edits(lengths)
                ],
                axis=1,
            )

    def _candidates(
        self, chars: np.ndarray, offsets: np.ndarray, padding: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidate passage starts, each with the first diagonal of a band that has enough shared q-grams."""
        hashes = ngram_hashes(chars, self.tolerance.q)
        positions = np.flatnonzero(self.maybe_known[self._filter_slots(hashes)])
        gram_ids = np.minimum(
            np.searchsorted(self.grams, hashes[positions]), len(self.grams) - 1
        )
        is_indexed = self.grams[gram_ids] == hashes[positions]
        positions = positions[is_indexed]
        gram_ids = gram_ids[is_indexed]
        positions += padding * np.searchsorted(offsets, positions, "right")
        posting_starts = self.postings[gram_ids]
        n_hits = self.postings[gram_ids + 1] - self.postings[gram_ids]

        for batch in slice_by_weight(n_hits, _MAX_HITS):
            # Overlap the next batch so that a match starting in this one has all of its hits.
            batch = slice(
                batch.start,
                np.searchsorted(positions, positions[batch.stop - 1] + padding),
            )
            item_positions = self.places[
                concat_ranges(posting_starts[batch], n_hits[batch])
            ]
            cells = (
                np.repeat(positions[batch], n_hits[batch]) - item_positions
            ) // self.cell
            # Bands are two cells wide, so each hit belongs to its own cell's band and the previous one.
            yield self._slide(
                np.sort(
                    np.concatenate(
                        (
                            (cells - 1 << 32) + item_positions,
                            (cells << 32) + item_positions,
                        )
                    )
                )
            )

    def _slide(self, hits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Find candidates with a sliding window over sorted hits, packed as band (high 32 bits) and position (low 32)."""
        q = self.tolerance.q
        min_hits = self.tolerance.min_shared(self.lengths[~self.is_short]).min()
        # Prune early: nearly all hits are too isolated to meet any item's threshold.
        spans = hits[min_hits - 1 :] - hits[: max(len(hits) - min_hits + 1, 0)]
        first = np.flatnonzero(spans <= self.tolerance.passage_chars - q)
        items = self._item_at(hits[first] & 0xFFFFFFFF)
        last = first + self.tolerance.min_shared(self.lengths[items]) - 1
        first, last, items = np.stack((first, last, items))[:, last < len(hits)]

        item_starts = (hits[first] >> 32 << 32) + self.starts[items]
        lengths = self.lengths[items]
        earliest = np.maximum(hits[last] + q - lengths, item_starts)
        latest = np.minimum(hits[first], item_starts + self.sizes[items] - lengths)
        starts, ends = merge_spans(
            earliest[earliest <= latest], latest[earliest <= latest] + 1
        )
        windows = concat_ranges(starts, ends - starts)
        return windows & 0xFFFFFFFF, (windows >> 32) * self.cell

    def _fewest_edits(self, chars, passage_starts, lengths, band_starts) -> np.ndarray:
        """Return a lower bound on each passage's edit distance within its band, based on shared short q-grams.

        Consecutive passages in the same band are compared with the text as a single span.
        """
        indices = np.arange(len(passage_starts))
        width = 2 * self.cell
        run_starts = np.flatnonzero(
            run_start_mask(passage_starts - indices)
            | run_start_mask(band_starts - indices)
        )
        n_passages = np.diff(run_starts, append=len(passage_starts))
        sizes = n_passages + lengths[run_starts] + width
        item_hashes = ngram_hashes(
            self.chars.take(
                concat_ranges(passage_starts[run_starts], sizes), mode="clip"
            ),
            _SHORT_Q,
        )
        text_hashes = ngram_hashes(
            chars.take(concat_ranges(band_starts[run_starts], sizes), mode="clip"),
            _SHORT_Q,
        )
        is_shared = item_hashes == text_hashes
        for diagonal in range(1, width):
            is_shared[:-diagonal] |= item_hashes[:-diagonal] == text_hashes[diagonal:]

        prefix_sums = bounds(is_shared)
        starts = concat_ranges(bounds(sizes)[:-1], n_passages)
        n_shared = (
            prefix_sums[starts + np.maximum(lengths + 1 - _SHORT_Q, 0)]
            - prefix_sums[starts]
        )
        return (lengths - n_shared) // _SHORT_Q

    def _align(self, chars: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        batches = np.split(
            candidates,
            range(_MAX_ALIGNMENTS, candidates.shape[1], _MAX_ALIGNMENTS),
            axis=1,
        )
        return np.concatenate([self._banded_edits(chars, *batch) for batch in batches])

    def _banded_edits(
        self, chars, passage_starts, lengths, band_starts, text_starts, text_ends
    ) -> np.ndarray:
        """Return the minimum edit distance from each passage to a substring of its text, searching near its band."""
        margin = self.cell - 1
        max_length = lengths.max(initial=0)
        width = 2 * self.cell + 2 * margin
        columns = band_starts - margin + np.arange(max_length + width)[:, None]
        in_bounds = (columns >= text_starts) & (columns < text_ends)
        text = np.where(in_bounds, chars.take(columns, mode="clip"), 0)
        pattern = self.chars.take(
            passage_starts + np.arange(max_length)[:, None], mode="clip"
        )

        costs = np.zeros((width, len(passage_starts)), np.int16)
        edits = np.zeros(len(passage_starts), np.int64)
        for row in range(max_length):
            deletion_costs = costs[1:] + 1
            costs = costs + (text[row : row + width] != pattern[row])
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            for n_inserted in doubling_steps(width):
                np.minimum(
                    costs[n_inserted:],
                    costs[:-n_inserted] + n_inserted,
                    out=costs[n_inserted:],
                )
            if (is_last_row := lengths == row + 1).any():
                edits[is_last_row] = costs[:, is_last_row].min(axis=0)
        return edits

    def _item_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1

    def _filter_slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.filter_bits)).view(np.int64)
