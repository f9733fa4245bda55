"""Parse top-level message headers in the JVM to avoid serializing message bodies to Python workers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    instr,
    lit,
    lower,
    regexp_extract_all,
    replace,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
)

from mailmill.functions.text import strip

# Maps each stored header to its column in the emails table.
STORED_HEADERS = {
    "date": "sent_at",
    "from": "sender",
    "to": "to_addrs",
    "cc": "cc_addrs",
    "bcc": "bcc_addrs",
    "subject": "subject",
    "mime-version": "mime_version",
    "x-filename": "x_filename",
}

# These headers describe transport or encoding rather than the message. KEPT_NAMES lists the exceptions.
DROPPED_PREFIXES = ("x-", "content-")
DROPPED_NAMES = ("message-id",)
KEPT_NAMES = ("x-filename",)

# \G anchors each match to the end of the previous one, so matching stops at the first non-header line.
# Possessive quantifiers prevent Java's regex engine from recursing once per line of a long folded value.
_NEXT_HEADER = r"\G([!-9;-~]++:[^\n]*+(?:\n[ \t][^\n]*+)*+)\n?"


def parse_headers(content: Column) -> Column:
    """Parse message headers into `(name, position, value)` structs with lowercased names and raw values."""
    return transform(
        regexp_extract_all(content.cast("string"), lit(_NEXT_HEADER), 1),
        lambda line, position: struct(
            lower(substring_index(line, ":", 1)).alias("name"),
            position.alias("position"),
            substr(line, instr(line, ":") + 1).alias("value"),
        ),
    )


def unfold(value: Column) -> Column:
    """Remove line breaks and surrounding whitespace from a header value."""
    return strip(replace(replace(value, lit("\r\n")), lit("\n")))


def get_last_header(headers: Column, name: str) -> Column:
    """Return the unfolded value of the last header matching the lowercase `name`, or null if there is none."""
    return unfold(
        try_element_at(
            F.filter(headers, lambda header: header["name"] == name), lit(-1)
        )["value"]
    )
