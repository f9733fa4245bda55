"""Word, symbol and repetition counts per text, and the derived ratios used by quality rules."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, lit

from mailmill.llm.arrays import (
    TokenizedTexts,
    bounds,
    run_start_mask,
    range_parent_indices,
)
from mailmill.llm.tasks import apply_text_kernel

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_stutters",
    "n_capitals",
    "n_digits",
    "n_marks",
)

# Maps each statistic to its (numerator, denominator) count columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_marks", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
}


def text_counts() -> Column:
    """Return a struct of the `COUNTS` for `text`. All counts are zero for a null or empty text.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_lines` the non-blank
    lines, and `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts the words in
    5-grams that occur at least twice, and `n_stutters` the words equal to the previous word.
    """
    return apply_text_kernel(
        _compute_counts, ", ".join(f"{name} long" for name in COUNTS)
    )


def statistics() -> dict[str, Column]:
    """Return the `RATIOS` of the `COUNTS` columns, plus the word count. A ratio with a zero denominator is 0."""
    ratios = {
        name: col(count) / greatest(total, lit(1))
        for name, (count, total) in RATIOS.items()
    }
    return ratios | {"n_words": col("n_words").cast("double")}


def _compute_counts(texts: pa.Array) -> dict:
    words = TokenizedTexts(texts)
    word_ids = words.strings().dictionary_encode().indices.to_numpy().astype(np.int64)

    def count_per_doc(
        doc_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(doc_indices, weights, len(texts)).astype(np.int64)

    line_docs, distinct_line_docs = _find_non_blank_lines(texts, words)
    counts = {
        "n_words": words.counts,
        "word_chars": count_per_doc(words.owner, words.ends - words.starts)
        - words.count_bytes(bytes(range(0x80, 0xC0))),
        "n_symbols": words.count_bytes(SYMBOLS),
        "n_dup_lines": count_per_doc(line_docs) - count_per_doc(distinct_line_docs),
        "n_repeat_words": count_per_doc(
            words.owner[_repeated_ngram_mask(words, word_ids)]
        ),
        "n_lines": count_per_doc(line_docs),
        "n_distinct_words": count_per_doc(
            _distinct_pair_parents(words.owner, word_ids)
        ),
        "n_stutters": count_per_doc(
            words.owner[~run_start_mask(word_ids) & ~run_start_mask(words.owner)]
        ),
        "n_capitals": words.count_bytes(string.ascii_uppercase.encode()),
        "n_digits": words.count_bytes(string.digits.encode()),
        "n_marks": words.count_bytes(string.punctuation.encode()),
    }
    return {name: counts[name] for name in COUNTS}


def _distinct_pair_parents(parent_indices: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the parent index of each distinct (parent index, id) pair."""
    pairs = np.sort(parent_indices << 32 | ids)
    return pairs[run_start_mask(pairs)] >> 32


def _find_non_blank_lines(
    texts: pa.Array, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index of each non-blank line, before and after deduplicating within each document."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    doc_indices = range_parent_indices(line_lists.value_lengths().to_numpy())
    has_word = (
        np.diff(
            np.searchsorted(
                words.starts, bounds(pc.binary_length(lines).to_numpy() + 1)
            )
        )
        > 0
    )
    return doc_indices[has_word], _distinct_pair_parents(
        doc_indices[has_word], lines.dictionary_encode().indices.to_numpy()[has_word]
    )


def _repeated_ngram_mask(words: TokenizedTexts, word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within its text.

    N-grams are matched exactly, one word at a time. A candidate is pruned as soon as its prefix is unique in its text.
    """
    starts = np.flatnonzero(
        np.arange(len(word_ids)) + REPEAT_WORDS <= words.bounds[words.owner + 1]
    )
    prefix_ids = words.owner[starts]
    for offset in range(REPEAT_WORDS):
        prefix_ids = (
            pa.array(prefix_ids << 32 | word_ids[starts + offset])
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WORDS)] = True
    return is_covered
