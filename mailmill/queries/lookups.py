"""Views, searches and summary reports over stored emails."""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailmill.models.language import PREFIX_CHARS
from mailmill.operators import archive_reports, views
from mailmill.plans.analyses import publish_views
from mailmill.plans.catalog import publish_bucketed
from mailmill.plans.ingest import ingest_files
from mailmill.plans.sender_index import SenderIndex
from mailmill.queries import _sql_terms as sql
from mailmill.queries._inputs import create_store_from_archive
from mailmill.sources.archive import read_table, read_tables

STORE_TABLES = ("emails", "email_language", "email_spam", "email_entities")

EXAMPLE_SENDERS = (
    "ysmerel.quoddrin@tessivane.example",
    "gudrealma.vadevulk@tessivane.example",
    "nobody@tessivane.example",
)
INDEXED_SENDERS = (*EXAMPLE_SENDERS, "Mail Delivery System")
EXAMPLE_SEARCH = {
    "any_word": ("contract", "invoice", "budget"),
    "sent_from": datetime(2021, 1, 1, tzinfo=UTC),
    "sent_before": datetime(2023, 1, 1, tzinfo=UTC),
    "lang": "en",
    "organisation": "Tessivane Works",
}

# Spark SQL. The grand total is a separate UNION ALL branch because ROLLUP returns no rows for empty input.
EXAMPLE_QUERY = """
WITH years AS (
    SELECT coalesce(lang, 'none') AS lang,
           coalesce(date_format(date_from_unix_date(int(floor(unix_seconds(sent_at) / 86400))), 'yyyy'),
                    'unknown') AS sent_year,
           count(*) AS n_emails,
           count_if(is_spam) AS n_spam
    FROM emails
    LEFT JOIN (SELECT id, any_value(lang) AS lang FROM email_language GROUP BY id) USING (id)
    LEFT JOIN (SELECT id, bool_or(is_spam) AS is_spam FROM email_spam GROUP BY id) USING (id)
    GROUP BY 1, 2
), levels AS (
    SELECT 'year' AS level, * FROM years
    UNION ALL SELECT 'lang', lang, '*', sum(n_emails), sum(n_spam) FROM years GROUP BY lang
    UNION ALL SELECT 'all', '*', '*', coalesce(sum(n_emails), 0), coalesce(sum(n_spam), 0) FROM years
)
SELECT *, try_divide(n_spam, n_emails) AS ratio FROM levels
"""


def enriched_email_view(spark: SparkSession, archive: str) -> DataFrame:
    """Publish and return the `enriched_emails` view: every email with its language, spam flag and entities.

    Analyses run at different times, so a null may just mean that the email hasn't been processed yet.
    """
    return publish_views(create_store_from_archive(spark, archive))


ENRICHED_EMAILS_SQL = f"""
SELECT * FROM emails
LEFT JOIN {sql.LANGUAGE} USING (id) LEFT JOIN {sql.SPAM} USING (id) LEFT JOIN {sql.ENTITIES} USING (id)
"""


def bucketed_email_view(spark: SparkSession, archive: str) -> DataFrame:
    """Return the enriched view over copies of the tables, bucketed by id so they join without a shuffle."""
    return publish_bucketed(
        create_store_from_archive(spark, archive), f"enriched_{uuid.uuid4().hex[:8]}"
    )


def emails_with_language(spark: SparkSession, archive: str) -> DataFrame:
    """Return the emails processed by language detection, with their language code."""
    emails, language = read_tables(spark, archive, "emails", "email_language")
    return views.enriched_emails(emails, [language], "inner")


EMAILS_WITH_LANGUAGE_SQL = f"SELECT * FROM emails JOIN {sql.LANGUAGE} USING (id)"


def emails_by_sender(
    spark: SparkSession, archive: str, senders: Sequence[str] = EXAMPLE_SENDERS
) -> DataFrame:
    """Return the emails from the given senders, with their timestamp, recipients and subject.

    Senders are matched exactly, including case and display name, which allows predicate pushdown.
    """
    sender_emails = views.filter_by_sender(
        read_table(spark, archive, "emails"), senders
    )
    return sender_emails.select(
        "id", "sender", "sent_at", "to_addrs", "cc_addrs", "subject", "filepath"
    )


EMAILS_BY_SENDER_SQL = f"""
SELECT id, sender, sent_at, to_addrs, cc_addrs, subject, filepath FROM emails WHERE sender IN {EXAMPLE_SENDERS}
"""


def maintain_sender_index(
    spark: SparkSession, archive: str, senders: Sequence[str] = INDEXED_SENDERS
) -> DataFrame:
    """Ingest new files, update the sender index and use it to look up the given senders' emails.

    A lookup reads only a few index files and no email bodies. `is_new` flags the newly ingested emails.
    """
    store = create_store_from_archive(spark, archive)
    index = SenderIndex(store)
    last_id = store.last_id()
    index.update()
    ingest_files(store, read_table(spark, archive, "mail_files"))
    index.update()
    return index.look_up(senders).withColumn("is_new", col("id") > last_id)


def search_enriched_emails(spark: SparkSession, archive: str, **criteria) -> DataFrame:
    """Search emails by keyword, date, language, spam flag and entity; `criteria` override `EXAMPLE_SEARCH`."""
    return views.search_emails(
        *read_tables(spark, archive, *STORE_TABLES), **{**EXAMPLE_SEARCH, **criteria}
    )


SEARCH_HITS_SQL = f"""
SELECT * FROM (
    SELECT id, sent_at, sender, subject,
           len([t FOR t IN {sql.tokens("concat(subject, ' ', body)")}
                IF t IN ('contract', 'invoice', 'budget')])::INT AS n_hits,
           per
    FROM ({ENRICHED_EMAILS_SQL})
    WHERE year({sql.utc("sent_at")}) IN (2021, 2022) AND lang = 'en' AND is_spam IS NOT TRUE
      AND list_contains(org, 'Tessivane Works'))
WHERE n_hits > 0
"""


def sql_over_views(
    spark: SparkSession, archive: str, question: str = EXAMPLE_QUERY
) -> DataFrame:
    """Run the SQL in `question` against the store's tables; defaults to spam ratios by language and year."""
    return views.query_views(
        spark,
        question,
        {name: read_table(spark, archive, name) for name in STORE_TABLES},
    )


SPAM_BY_LANGUAGE_AND_YEAR_SQL = f"""
SELECT CASE grouping(lang, sent_year) WHEN 0 THEN 'year' WHEN 1 THEN 'lang' ELSE 'all' END AS level,
       coalesce(lang, '*') AS lang, coalesce(sent_year, '*') AS sent_year,
       count(*) AS n_emails, count(*) FILTER (is_spam) AS n_spam,
       count(*) FILTER (is_spam) / nullif(count(*), 0) AS ratio
FROM (SELECT coalesce(lang, 'none') AS lang,
             coalesce(strftime({sql.utc("sent_at")}, '%Y'), 'unknown') AS sent_year, is_spam
      FROM ({ENRICHED_EMAILS_SQL})) mail
GROUP BY ROLLUP (mail.lang, mail.sent_year)
"""


def analysis_coverage(spark: SparkSession, archive: str) -> DataFrame:
    """Count the emails covered by each analysis per month.

    Use this to find the months that need a backfill.
    """
    return archive_reports.analysis_coverage(
        *read_tables(spark, archive, *STORE_TABLES)
    )


COVERAGE_BY_MONTH_SQL = f"""
SELECT {sql.MONTH} AS sent_month, count(*) AS n_emails, count(lang) AS n_language, count(is_spam) AS n_flagged,
       count(n.id) AS n_entities, count(*) FILTER (coalesce(l.id, s.id, n.id) IS NULL) AS n_untouched
FROM emails e
LEFT JOIN {sql.LANGUAGE} l ON l.id = e.id
LEFT JOIN {sql.SPAM} s ON s.id = e.id
LEFT JOIN {sql.ENTITIES} n ON n.id = e.id
GROUP BY 1
"""


def mailbox_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Summarise the archive's size by mailbox and folder, with subtotals."""
    return archive_reports.mailbox_summary(
        *read_tables(spark, archive, "emails", "email_spam")
    )


MAILBOX_TOTALS_SQL = f"""
SELECT CASE grouping(mailbox, folder) WHEN 0 THEN 'folder' WHEN 1 THEN 'mailbox' ELSE 'all' END AS level,
       coalesce(mailbox, '*') AS mailbox, coalesce(folder, '*') AS folder,
       count(*) AS n_emails, count(DISTINCT filepath) AS n_files,
       coalesce(sum(length(body)), 0)::BIGINT AS body_chars, count(*) FILTER (is_spam) AS n_spam
FROM (SELECT *, CASE WHEN len(pieces) > 1 THEN pieces[1] ELSE '' END AS mailbox,
             coalesce(array_to_string(pieces[2:-2], '/'), '') AS folder
      FROM (SELECT *, string_split(filepath, '/') AS pieces FROM emails LEFT JOIN {sql.SPAM} USING (id))) mail
GROUP BY ROLLUP (mail.mailbox, mail.folder)
"""


def message_custodians(spark: SparkSession, archive: str) -> DataFrame:
    """Return each distinct message with the mailboxes that contain a copy.

    The store has one row per copy; this report deduplicates them so each message is counted once.
    """
    return archive_reports.message_custodians(read_table(spark, archive, "emails"))


CUSTODIANS_SQL = """
SELECT min(id) AS id, count(*) AS n_rows, count(DISTINCT filepath) AS n_files,
       coalesce(list_sort(list(DISTINCT split_part(filepath, '/', 1)) FILTER (contains(filepath, '/'))),
                []) AS mailboxes
FROM emails
GROUP BY sender, sent_at, subject, body
"""


def approx_body_length_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate body length quantiles per language and count the bodies that exceed the detector's input limit."""
    emails, language = read_tables(spark, archive, "emails", "email_language")
    return archive_reports.body_length_quantiles(emails, language, PREFIX_CHARS)
