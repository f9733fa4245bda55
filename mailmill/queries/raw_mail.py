"""Parsing and inspection of raw mail files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, md5, min_by

from mailmill.operators import messages
from mailmill.operators.graphs import find_thread_roots
from mailmill.queries._inputs import mail_files, unpack_mail
from mailmill.sources.files import scan_maildir
from mailmill.sources.mail_directory import mail_directory


def scan_mail_directory(spark: SparkSession, archive: str) -> DataFrame:
    """Scan the mail directory recursively and return each mail file's path, size and checksum.

    Use the checksums to verify a copy of an archive before deleting the original.
    """
    files = scan_maildir(spark, unpack_mail(spark, archive))
    return files.select(
        "filepath",
        length("content").cast("bigint").alias("n_bytes"),
        md5("content").alias("md5"),
    )


FILE_CHECKSUMS_SQL = """
SELECT filepath, octet_length(content) AS n_bytes, md5(content) AS md5
FROM mail_files
WHERE octet_length(content) > 0 AND string_split(filepath, '/')[-1][1] NOT IN ('.', '_')
"""


def query_mail_directory(
    spark: SparkSession, archive: str, mailbox: str = "quoddrin-y"
) -> DataFrame:
    """Parse one mailbox's messages directly from the raw directory, without opening any other files."""
    return mail_directory(spark, unpack_mail(spark, archive)).filter(
        col("filepath").startswith(f"{mailbox}/")
    )


def parse_messages(spark: SparkSession, archive: str) -> DataFrame:
    """Return each mail file's parsed fields or rejection reason, as a dry run of ingestion."""
    return messages.parse_messages(
        messages.filter_mail_files(mail_files(spark, archive))
    ).drop("content")


def parse_mime_bodies(spark: SparkSession, archive: str) -> DataFrame:
    """Decode each message's original body, handling charsets, transfer encodings and multipart structure.

    The store keeps only cleaned bodies, so use this to recover the original text.
    """
    return messages.original_bodies(mail_files(spark, archive))


def clean_bodies_unicode(spark: SparkSession, archive: str) -> DataFrame:
    """Return each body after Unicode-preserving cleaning, alongside the ASCII form that is stored.

    `lost_letters` indicates whether an archive should be ingested with Unicode cleaning.
    """
    return messages.compare_cleaning_modes(parse_mime_bodies(spark, archive))


def filter_mail_headers(spark: SparkSession, archive: str) -> DataFrame:
    """Return one row per decoded header, excluding encoding and transport headers.

    If a header is repeated, its last value is used.
    """
    return messages.filter_headers(mail_files(spark, archive))


def header_census(spark: SparkSession, archive: str) -> DataFrame:
    """Report which headers appear in the raw mail files and which of them the emails table retains.

    Run this on a new source to check whether ingestion would drop useful headers.
    """
    return messages.header_census(mail_files(spark, archive))


def parse_date_headers(spark: SparkSession, archive: str) -> DataFrame:
    """Parse each file's Date header into a timestamp, or null if it is missing or invalid.

    The raw header is returned alongside the timestamp to help identify unsupported formats.
    """
    return messages.parse_dates(mail_files(spark, archive))


def split_recipients_quote_aware(spark: SparkSession, archive: str) -> DataFrame:
    """Return one row per recipient, without splitting quoted display names such as "Doe, Jo"."""
    return messages.list_recipients(mail_files(spark, archive))


def attachment_inventory(spark: SparkSession, archive: str) -> DataFrame:
    """List the attachments that ingestion drops, with their content type, filename and size.

    Matching checksums identify duplicate attachments sent under different filenames.
    """
    return messages.list_attachments(mail_files(spark, archive))


def reply_chain_roots(spark: SparkSession, archive: str) -> DataFrame:
    """Resolve each message's parent, thread root and depth from its In-Reply-To header.

    More accurate than threading by subject, but requires the raw files.
    """
    reply_headers = messages.message_ids(mail_files(spark, archive), "in-reply-to")
    return find_thread_roots(
        reply_headers.groupBy("message_id").agg(min_by("in-reply-to", "filepath"))
    )
