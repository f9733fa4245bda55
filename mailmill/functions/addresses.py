"""Parse email addresses and recipient lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_substr,
    split,
    substring_index,
    transform,
)

from mailmill.functions.arrays import coalesce_to_empty_array
from mailmill.functions.text import strip
from mailmill.schemas import RECIPIENT_COLUMNS

# The lookbehind and possessive quantifiers keep matching time linear on long values without an '@'.
_ADDRESS_PATTERN = r"(?<![A-Za-z0-9._+-])[A-Za-z0-9._+-]++@[A-Za-z0-9.-]++"
_RECIPIENT_ENTRY_PATTERN = r',((?:[^,"]++|"[^"]*+"?+)*+)'


def address_of(value: Column) -> Column:
    """Return the first address in a sender or recipient entry, lowercased, or null if there is none."""
    return lower(regexp_substr(value, lit(_ADDRESS_PATTERN)))


def extract_domain(address: Column) -> Column:
    """Return the domain part of an email address."""
    return substring_index(address, "@", -1)


def extract_addresses(recipients: Column) -> Column:
    """Return the distinct addresses in a recipient list, or an empty array if the list is null."""
    return array_distinct(
        array_compact(transform(coalesce_to_empty_array(recipients), address_of))
    )


def recipient_addresses() -> Column:
    """Return the distinct addresses across an email's To, Cc and Bcc lists."""
    return extract_addresses(
        concat(
            *(coalesce_to_empty_array(col(name)) for name in RECIPIENT_COLUMNS.values())
        )
    )


def split_recipients(header: Column, quote_aware: bool = False) -> Column:
    """Split an address header into trimmed entries, preserving order, duplicates and empty entries.

    The store splits on every comma by default. With `quote_aware`, commas inside double quotes are not
    delimiters, and an unclosed quote extends to the end of the header.
    """
    if quote_aware:
        entries = regexp_extract_all(
            concat(lit(","), header), lit(_RECIPIENT_ENTRY_PATTERN), 1
        )
    else:
        entries = split(header, ",")
    return transform(entries, strip)
