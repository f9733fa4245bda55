"""Per-section token counts, computed from character offsets after encoding the full document once.

Encoding each section separately would produce different tokens at its boundaries, so the counts
wouldn't add up to what a model is trained on.
"""

from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    lit,
    struct,
)

from mailmill.llm.arrays import (
    flatten_bytes,
    range_parent_indices,
    concat_ranges,
    build_struct_lists,
)
from mailmill.llm.tasks import apply_text_kernel, with_struct_fields
from mailmill.llm.tokens import (
    ENCODING_BYTES,
    Encoder,
    character_offsets,
    broadcast_encoder,
)

# The fraction of a boundary-crossing token attributed to a section, given the token span [start, end)
# and its overlap with the section [low, high).
ATTRIBUTION_RULES = {
    "first": lambda start, end, low, high: low == start,
    "last": lambda start, end, low, high: high == end,
    "middle": lambda start, end, low, high: (low <= (start + end - 1) // 2)
    & ((start + end - 1) // 2 < high),
    "proportional": lambda start, end, low, high: (high - low) / (end - start),
}

_SECTIONS_SCHEMA = "array<struct<name: string, start: long, end: long>>"
_COUNTS_SCHEMA = "n_tokens long, sections array<struct<name: string, start: long, end: long, tokens: double, crossing: long>>"


def count_tokens(
    docs: DataFrame,
    sections: Column,
    rule: str = "middle",
    tokenizer: str | None = None,
) -> DataFrame:
    """Add `n_tokens` and `sections`, with each section's count of `tokens` and of tokens `crossing` its boundaries.

    `sections` is an array of `(name, start, end)` with zero-based, end-exclusive code point offsets. Sections
    may leave gaps, overlap or nest. A token that crosses a boundary is attributed to the section containing
    its "first", "last" or "middle" character (the earlier one on a tie), or is split by character overlap
    with "proportional". Under any `rule`, the counts of sections that partition a text sum to `n_tokens`.

    A null text has no tokens and a null array has no sections. Bounds are clipped to the text, null bounds
    default to its start or end, and a section that ends before it starts is empty. Empty input returns an
    empty DataFrame. A task processes each text in full, using up to 40 times its size in memory.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    kernel = partial(
        _count_section_tokens,
        broadcast_encoder(docs.sparkSession, tokenizer, with_offsets=True),
        ATTRIBUTION_RULES[rule],
    )
    sections = array_compact(sections.cast(_SECTIONS_SCHEMA)).alias("sections")
    return with_struct_fields(
        docs,
        apply_text_kernel(kernel, _COUNTS_SCHEMA, sections, chunk_bytes=ENCODING_BYTES),
    )


def consecutive_sections(lengths: Mapping[str, Column]) -> Column:
    """Build an array of contiguous named sections with the given lengths, starting at offset 0."""
    sections, start = [], lit(0).cast("long")
    for name, length in lengths.items():
        end = start + coalesce(length, lit(0))
        sections.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end
    return array(*sections)


def count_field_tokens(
    docs: DataFrame, fields: list[str], separator: str = "\n\n", **options
) -> DataFrame:
    """Concatenate `fields` into `text`, each followed by `separator`, and run `count_tokens` with a section per field."""
    parts = [concat(coalesce(col(name), lit("")), lit(separator)) for name in fields]
    sections = consecutive_sections(
        {name: F.length(part) for name, part in zip(fields, parts)}
    )
    concatenated_df = docs.withColumns({"sections": sections, "text": concat(*parts)})
    return count_tokens(concatenated_df, col("sections"), **options)


def _count_section_tokens(
    encoder: Callable[[], Encoder], rule: Callable, texts: pa.Array, sections: pa.Array
) -> dict:
    tokens = encoder().encode(texts)
    starts = tokens.starts
    ends = np.maximum(tokens.ends, tokens.starts + 1)
    text_offsets = character_offsets(*flatten_bytes(texts))

    doc_indices = range_parent_indices(sections.value_lengths().fill_null(0).to_numpy())
    flat_sections = sections.flatten()
    doc_start = text_offsets[doc_indices]
    doc_length = np.diff(text_offsets)[doc_indices]
    low = doc_start + np.clip(
        flat_sections.field("start").fill_null(0).to_numpy(), 0, doc_length
    )
    high = doc_start + np.clip(
        flat_sections.field("end").fill_null(np.iinfo(np.int64).max).to_numpy(),
        low - doc_start,
        doc_length,
    )

    # Tokens are sorted by offset, so a section's overlapping and fully contained tokens each form a contiguous range.
    first = np.searchsorted(ends, low, "right")
    last = np.where(high > low, np.maximum(np.searchsorted(starts, high), first), first)
    first_inside = np.clip(np.searchsorted(starts, low), first, last)
    last_inside = np.clip(np.searchsorted(ends, high, "right"), first_inside, last)

    n_before = first_inside - first
    n_after = last - last_inside
    token_indices = np.concatenate(
        (concat_ranges(first, n_before), concat_ranges(last_inside, n_after))
    )
    section_indices = np.concatenate(
        (range_parent_indices(n_before), range_parent_indices(n_after))
    )
    overlap = np.maximum(starts[token_indices], low[section_indices]), np.minimum(
        ends[token_indices], high[section_indices]
    )
    attributed = np.bincount(
        section_indices,
        rule(starts[token_indices], ends[token_indices], *overlap),
        minlength=len(doc_indices),
    )

    counts = {
        "tokens": (last_inside - first_inside + attributed).astype(float),
        "crossing": n_before + n_after,
    }
    section_lists = build_struct_lists(
        doc_indices,
        len(texts),
        name=flat_sections.field("name"),
        start=low - doc_start,
        end=high - doc_start,
        **counts,
    )
    return {"n_tokens": np.diff(tokens.bounds), "sections": section_lists}
