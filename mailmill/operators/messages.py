"""Parsing of raw `(filepath, content)` mail files into typed emails and views of their parts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    inline,
    lit,
    lower,
    octet_length,
    posexplode,
    replace,
    size,
    when,
)

from mailmill.functions import mime
from mailmill.functions.addresses import address_of, split_recipients
from mailmill.functions.arrays import mark_last
from mailmill.functions.dates import parse_date
from mailmill.functions.headers import (
    DROPPED_NAMES,
    DROPPED_PREFIXES,
    KEPT_NAMES,
    STORED_HEADERS,
    parse_headers,
    get_last_header,
    unfold,
)
from mailmill.functions.paths import is_hidden
from mailmill.functions.text import clean_body, count_non_ascii_letters
from mailmill.operators.ordering import number_rows
from mailmill.schemas import RECIPIENT_COLUMNS


def filter_mail_files(files: DataFrame) -> DataFrame:
    """Filter out empty and hidden files, which are not emails."""
    return files.filter((octet_length("content") > 0) & ~is_hidden(col("filepath")))


def headers_to_columns(
    files: DataFrame,
    names: Sequence[str],
    pass_filters: bool = False,
    **extra_cols: Column
) -> DataFrame:
    """Add one column per lower-case header name with its last value decoded, or null if absent.

    Also adds `n_headers` and any `extra_cols`, which share a single Python UDF round trip.
    """
    fields = col("_fields")
    decoded = {
        name: mime.decode_header(get_last_header(fields, name), pass_filters)
        for name in names
    }
    return (
        files.withColumn("_fields", parse_headers(col("content")))
        .withColumns({**decoded, **extra_cols, "n_headers": size(fields)})
        .drop("_fields")
    )


def rejection_reason() -> Column:
    """Return a file's rejection reason based on its `from` and `n_headers` columns, or null if it is valid."""
    return (
        when(col("n_headers") == 0, "no_headers")
        .when(col("from").isNull(), "no_sender")
        .when(col("from") == "", "blank_sender")
    )


def _rejection_columns() -> list[Column]:
    reason = rejection_reason()
    return [
        reason.alias("reason"),
        when(reason.isNotNull(), col("content")).alias("content"),
    ]


def validate_messages(files: DataFrame) -> DataFrame:
    """Return `(filepath, reason, content)` per file, as in `parse_messages`, but parse only the headers."""
    return headers_to_columns(files, ["from"]).select("filepath", *_rejection_columns())


def parse_messages(
    files: DataFrame,
    unicode: bool = False,
    quote_aware: bool = False,
    pass_filters: bool = False,
) -> DataFrame:
    """Parse each file into a row of the emails table, without `id`. Malformed files never raise an error.

    A file without a sender has a `reason` and keeps its `content`; both are null for valid files.
    `unicode` preserves accents and non-Latin scripts in bodies; `quote_aware` avoids splitting quoted recipients.
    `pass_filters` enables predicate pushdown, so downstream filters on `filepath` run before parsing.
    """
    parsed = headers_to_columns(
        files, list(STORED_HEADERS), pass_filters, body=mime.decode_body(col("content"))
    )
    return parsed.select(
        parse_date(col("date"), lenient=True).alias("sent_at"),
        col("from").alias("sender"),
        *(
            split_recipients(col(header), quote_aware).alias(name)
            for header, name in RECIPIENT_COLUMNS.items()
        ),
        "subject",
        clean_body(col("body.text"), unicode).alias("body"),
        "filepath",
        col("mime-version").alias("mime_version"),
        col("x-filename").alias("x_filename"),
        *_rejection_columns(),
    )


def assign_ids(emails: DataFrame, last_id: int = 0) -> DataFrame:
    """Assign sequential ids after `last_id` in byte order of `filepath`, so the ids are deterministic."""
    return number_rows(emails, ["filepath"], "id", last_id + 1)


def original_bodies(files: DataFrame) -> DataFrame:
    """Return `(filepath, content_type, n_headers, body_raw)` for files with a sender, without cleaning the body."""
    parsed = headers_to_columns(files, ["from"], body=mime.decode_body(col("content")))
    body_raw = replace("body.text", lit("\r\n"), lit("\n")).alias("body_raw")
    return parsed.filter(rejection_reason().isNull()).select(
        "filepath", "body.content_type", "n_headers", body_raw
    )


def compare_cleaning_modes(bodies: DataFrame) -> DataFrame:
    """Clean each `body_raw` in both Unicode and ASCII mode, and count the letters that ASCII mode drops."""
    body_raw = col("body_raw")
    return bodies.select(
        "filepath",
        clean_body(body_raw, unicode=True).alias("body_unicode"),
        clean_body(body_raw).alias("body_ascii"),
        count_non_ascii_letters(body_raw).alias("lost_letters"),
    )


def list_headers(files: DataFrame) -> DataFrame:
    """Return one `(filepath, name, value, is_last)` row per header. Values are unfolded but not decoded."""
    headers = mark_last(parse_headers(col("content")), key=lambda field: field["name"])
    exploded = files.select("filepath", inline(headers))
    return exploded.select(
        "filepath", "item.name", unfold(col("item.value")).alias("value"), "is_last"
    )


def filter_headers(
    files: DataFrame,
    drop_prefixes: Sequence[str] = DROPPED_PREFIXES,
    drop: Sequence[str] = DROPPED_NAMES,
    keep: Sequence[str] = KEPT_NAMES,
) -> DataFrame:
    """Return one decoded `(filepath, name, value)` row per retained header name. `keep` overrides the drop lists."""
    name = col("name")
    is_excluded = name.isin(*drop)
    for prefix in drop_prefixes:
        is_excluded |= name.startswith(prefix)
    filtered = list_headers(files).filter(
        col("is_last") & (name.isin(*keep) | ~is_excluded)
    )
    return filtered.select(
        "filepath", "name", mime.decode_header(col("value")).alias("value")
    )


def header_census(files: DataFrame) -> DataFrame:
    """Count files, occurrences and blank values per header name, and flag whether the header is stored."""
    counts = (
        list_headers(files)
        .groupBy("name")
        .agg(
            count_if("is_last").alias("n_files"),
            count("*").alias("n_lines"),
            count_if(col("value") == "").alias("n_blank"),
        )
    )
    return counts.withColumn("is_stored", col("name").isin(*STORED_HEADERS))


def parse_dates(files: DataFrame) -> DataFrame:
    """Return each file's Date header as `date_text` and its parsed timestamp as `sent_at`."""
    dates = files.select(
        "filepath",
        get_last_header(parse_headers(col("content")), "date").alias("date_text"),
    )
    return dates.withColumn("sent_at", parse_date(col("date_text")))


def list_recipients(files: DataFrame, quote_aware: bool = True) -> DataFrame:
    """Return one `(filepath, field, pos, recipient, address)` row per entry in the To, Cc and Bcc headers."""
    headers = headers_to_columns(files, list(RECIPIENT_COLUMNS)).unpivot(
        "filepath", list(RECIPIENT_COLUMNS), "field", "header"
    )
    recipients = posexplode(split_recipients(col("header"), quote_aware)).alias(
        "pos", "recipient"
    )
    return headers.select("filepath", "field", recipients).withColumn(
        "address", address_of(col("recipient"))
    )


def list_attachments(files: DataFrame) -> DataFrame:
    """Return one row per attachment, with its part number, type, name, decoded size and MD5."""
    content_type = get_last_header(parse_headers(col("content")), "content-type")
    # Only multipart messages need to be serialised to the Python UDF.
    multipart = when(lower(content_type).startswith("multipart/"), col("content"))
    return files.select("filepath", inline(mime.attachments(multipart)))


def message_ids(files: DataFrame, *extra_headers: str) -> DataFrame:
    """Return files that have a Message-ID, with a `message_id` column and one for each of `extra_headers`."""
    headers = headers_to_columns(files, ["message-id", *extra_headers]).drop(
        "content", "n_headers"
    )
    return headers.withColumnRenamed("message-id", "message_id").filter(
        col("message_id") != ""
    )
