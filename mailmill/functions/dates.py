"""Parse Date headers and derive calendar periods, independently of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lower,
    regexp_replace,
    split,
    substring_index,
    timestamp_micros,
    translate,
    try_element_at,
    try_make_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

from mailmill.functions.arrays import bind

# RFC 5322 month and time zone names. Each zone has a fixed UTC offset in hours, regardless of season.
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
ZONE_OFFSET_HOURS = {
    "ut": 0,
    "utc": 0,
    "gmt": 0,
    "est": -5,
    "edt": -4,
    "cst": -6,
    "cdt": -5,
    "mst": -7,
    "mdt": -6,
    "pst": -8,
    "pdt": -7,
}

SECONDS_PER_DAY = 86_400

_WEEKDAY = r"(?i)\A\s*+(?:(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*+\s*+{comma}\s*+)?"
_COMMENT = r"\s*+(?:\((?s:.*)\)\s*+)?\z"
_MAIL_TIME = (
    rf"(\d\d?)\s++({'|'.join(MONTHS)})\s++(\d{{1,4}})\s++(\d\d?):(\d\d)(?::(\d\d))?"
)
_MAIL_ZONE = rf"\s*+([+-]\d\d)([0-5]\d)|\s++({'|'.join(ZONE_OFFSET_HOURS)})"
_ISO_DAY = r"(\d{4})-(\d\d)-(\d\d)"
_ISO_ZONE = r"(?:Z|([+-]\d\d)(?::?([0-5]\d))?)?"
# Digits beyond microsecond precision are matched but not captured.
_FRACTIONAL_SECONDS = r"(?::(\d\d(?:[.,]\d{1,6}+)?+)(?:(?<=\d{6})\d++)?)?"

_STRICT_PATTERNS = (
    _WEEKDAY.format(comma=",") + rf"{_MAIL_TIME}(?:{_MAIL_ZONE})?{_COMMENT}",
    _WEEKDAY.format(comma=",")
    + rf"{_ISO_DAY}T(\d\d):(\d\d):(\d\d){_ISO_ZONE}{_COMMENT}",
)
_LENIENT_PATTERNS = (
    _WEEKDAY.format(comma=",?") + rf"{_MAIL_TIME}(?:{_MAIL_ZONE}|\s*+Z)?{_COMMENT}",
    _WEEKDAY.format(comma=",?")
    + rf"{_ISO_DAY}[T ](\d\d):(\d\d){_FRACTIONAL_SECONDS} ?{_ISO_ZONE}{_COMMENT}",
)


def parse_date(header: Column, lenient: bool = False) -> Column:
    """Parse an RFC 5322 or ISO 8601 Date header into a timestamp, returning null for any other input.

    A missing time zone defaults to UTC. Years 0 to 49 map to 20xx and 50 to 99 to 19xx, zero-padded or
    not. Spark's datetime patterns are avoided because they parse '99' as 2099 and treat 'PST' as a
    region with daylight saving time.

    `lenient` also accepts common mail client variants: a weekday without a comma, the Z time zone, and
    ISO timestamps with a space separator, no seconds or fractional seconds.
    """
    rfc_regex, iso_regex = _LENIENT_PATTERNS if lenient else _STRICT_PATTERNS

    def extract_fields(text: Column) -> Column:
        rfc_fields = when(
            text.rlike(rfc_regex),
            regexp_replace(text, rfc_regex, "$3|$2|$1|$4|$5|$6|$7|$8|$9"),
        )
        fields = rfc_fields.when(
            text.rlike(iso_regex),
            regexp_replace(text, iso_regex, "$1|$2|$3|$4|$5|$6|$7|$8|"),
        )
        return split(lower(fields), r"\|")

    return bind(bind(header, extract_fields), _build_timestamp)


def _build_timestamp(fields: Column) -> Column:
    year, month, day, hour, minute, second, zone_hours, zone_minutes, zone_name = (
        fields[i] for i in range(9)
    )
    year = _to_int_or_zero(year)
    local_ts = try_make_timestamp(
        year + when(year < 50, 2000).when(year < 100, 1900).otherwise(0),
        coalesce(
            _look_up({name: i for i, name in enumerate(MONTHS, 1)}, month),
            _to_int_or_zero(month),
        ),
        _to_int_or_zero(day),
        _to_int_or_zero(hour),
        _to_int_or_zero(minute),
        concat(lit("0"), translate(second, ",", ".")).cast("decimal(16, 6)"),
        lit("UTC"),
    )
    offset_hours = coalesce(
        _look_up(ZONE_OFFSET_HOURS, zone_name), _to_int_or_zero(zone_hours)
    )
    offset_minutes = when(zone_hours.startswith("-"), -1).otherwise(
        1
    ) * _to_int_or_zero(zone_minutes)
    return timestamp_micros(
        unix_micros(local_ts)
        - (offset_hours * 60 + offset_minutes).cast("long") * 60_000_000
    )


def _to_int_or_zero(digits: Column) -> Column:
    return when(digits == "", 0).otherwise(digits.cast("int"))


def _look_up(mapping: dict[str, int], name: Column) -> Column:
    entries = ", ".join(f"'{key}', {value}" for key, value in mapping.items())
    return try_element_at(expr(f"map({entries})"), name)


def utc_date(instant: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column) -> Column:
    """Return the UTC month as 'yyyy-MM', or 'unknown' for a null timestamp."""
    return coalesce(
        substring_index(utc_date(instant).cast("string"), "-", 2), lit("unknown")
    )
