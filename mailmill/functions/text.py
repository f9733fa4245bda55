"""Cleaning and tokenising text."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    substring,
    translate,
    when,
)

# All Unicode whitespace characters; the highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# The only non-ASCII characters whose lowercase form contains an ASCII letter.
_LOWERED_INTO_ASCII = ("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}", "\N{KELVIN SIGN}")

# Thai, Lao, kana and Han are written without spaces, so each character is treated as a word.
UNSPACED_LETTER = r"[\u0E00-\u0EFF\u3040-\u9FFF]"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's `trim` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def truncate_text(text: Column, max_chars: int | None) -> Column:
    """Truncate the text to `max_chars` code points, or return it unchanged if `max_chars` is None."""
    return text if max_chars is None else substring(text, 1, max_chars)


def clean_body(text: Column, unicode: bool = False) -> Column:
    """Replace each run of non-word characters with a single space, without trimming or changing case.

    The store uses the ASCII form by default. `unicode=True` also preserves accents and other scripts.
    """
    return regexp_replace(text, r"[^\p{L}\p{M}\p{N}_]+" if unicode else r"\W+", " ")


def count_non_ascii_letters(text: Column) -> Column:
    """Count the letters that ASCII cleaning would remove, in code points."""
    return regexp_count(text, lit(r"[^\x00-\x7F\P{L}]"))


def words(text: Column) -> Column:
    """Extract maximal runs of ASCII letters, digits and underscores, preserving order and case."""
    return regexp_extract_all(text, lit(r"\w+"), 0)


def tokens(text: Column) -> Column:
    """Return the lowercased `words`. Raw text and its cleaned body produce the same tokens."""
    for letter in _LOWERED_INTO_ASCII:
        text = replace(text, lit(letter), lit(" "))
    return words(lower(text))


def natural_words(text: Column) -> Column:
    """Extract lowercased runs of letters in any script, excluding numbers and punctuation."""
    is_ascii = length(text) == octet_length(text)
    segmented_text = when(is_ascii, text).otherwise(
        regexp_replace(text, UNSPACED_LETTER, " $0 ")
    )
    return regexp_extract_all(lower(segmented_text), lit(r"\p{L}[\p{L}\p{M}]*+"), 0)


def has_token(text: Column) -> Column:
    """Return whether the text contains at least one token; false for null."""
    return coalesce(text.rlike(r"\w"), lit(False))


def has_letter(text: Column) -> Column:
    """Return whether the text contains a letter in any script; false for null."""
    return coalesce(text.rlike(r"\p{L}"), lit(False))


def base_subject(subject: Column) -> Column:
    """Normalize a subject for threading: lowercase ASCII, collapse whitespace and strip reply/forward prefixes."""
    lowercased = translate(subject, string.ascii_uppercase, string.ascii_lowercase)
    return rtrim(
        regexp_replace(
            regexp_replace(lowercased, r"\s+", " "), r"\A(?:re:|fwd?:| )++", ""
        )
    )


def is_reply(subject: Column) -> Column:
    """Return whether the subject starts with a 'Re:' prefix, ignoring case."""
    return subject.rlike(r"\A\s*+[Rr][Ee]:")
