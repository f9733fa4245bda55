"""Hash expressions for bucketing keys and fingerprinting texts and rows."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    md5,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)


def split_bucket(key: Column, seed: int = 42) -> Column:
    """Return a deterministic hash bucket from 0 to 99, based only on the key and seed."""
    digest = md5(concat(lit(f"{seed}:"), key.cast("string")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text, or null for null input."""
    return unhex(sha2(text, 256))


def digest(*cols: Column) -> Column:
    """Return a SHA-256 digest of several columns, so rows can be grouped without shuffling their text.

    The digest is sensitive to nulls, empty strings and array order. Pass timestamps as `unix_micros`,
    because JSON serialization truncates them.
    """
    aliased_cols = (col.alias(str(position)) for position, col in enumerate(cols))
    return unhex(sha2(to_json(struct(*aliased_cols)), 256))
