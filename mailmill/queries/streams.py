"""Streaming queries that run until all available files in the archive's tables are processed."""

from pyspark.sql import DataFrame, SparkSession

from mailmill import schemas
from mailmill.models.language import PREFIX_CHARS
from mailmill.plans.analyses import publish_views
from mailmill.queries import _sql_terms as sql
from mailmill.queries._inputs import (
    deployed_model,
    gazetteer,
    create_scratch_store,
    sample_detector,
)
from mailmill.sources.archive import stream_table
from mailmill.sources.scratch import scratch_path
from mailmill.sources.tables import Table
from mailmill.streaming import live_tables, mail


def stream_ingest_mail(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest mail files as they arrive and return the emails table."""
    store = create_scratch_store(spark)
    mail.stream_ingest(
        stream_table(spark, archive, "mail_files"), store
    ).awaitTermination()
    return store.emails.read()


def stream_enrich_mail(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest and analyze mail files in micro-batches and return the enriched view."""
    store = create_scratch_store(spark)
    models = (
        sample_detector(spark, archive),
        gazetteer(spark, archive),
        deployed_model(spark, archive),
    )
    mail.stream_chain(
        stream_table(spark, archive, "mail_files"), store, *models
    ).awaitTermination()
    return publish_views(store)


def stream_flag_spam(spark: SparkSession, archive: str) -> DataFrame:
    """Score and flag incoming emails with the deployed spam model."""
    scores = Table(spark, scratch_path(spark, "scores"), schemas.SPAM_SCORES)
    emails = stream_table(spark, archive, "emails")
    mail.stream_spam_scores(
        emails, scores, deployed_model(spark, archive)
    ).awaitTermination()
    return scores.read()


DEPLOYED_SCORES_SQL = f"SELECT id, score, score > 0 AS is_spam FROM {sql.SCORED_EMAILS}"


def stream_detect_language(spark: SparkSession, archive: str) -> DataFrame:
    """Detect each incoming email's language from a text prefix, using a detector pretrained on the samples."""
    languages = Table(spark, scratch_path(spark, "language"), schemas.EMAIL_LANGUAGE)
    emails = stream_table(spark, archive, "emails")
    mail.stream_language(
        emails, languages, lambda: sample_detector(spark, archive, PREFIX_CHARS)
    ).awaitTermination()
    return languages.read()


def stream_daily_spam_ratio(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the spam ratio by sent date, including late-arriving emails."""
    daily_ratios = live_tables.DailySpamRatio(spark, scratch_path(spark, "days"))
    daily_ratios.start(
        stream_table(spark, archive, "emails"), deployed_model(spark, archive)
    ).awaitTermination()
    return daily_ratios.read()


SPAM_BY_DAY_SQL = f"""
SELECT {sql.utc("sent_at")}::DATE AS sent_day, count(*) AS n_emails, count(*) FILTER (score > 0) AS n_spam,
       n_spam / n_emails AS ratio
FROM {sql.SCORED_EMAILS}
WHERE sent_at IS NOT NULL
GROUP BY 1
"""


def stream_entity_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Compute running counts per entity from incoming NER annotations."""
    counts = live_tables.EntityCounts(spark, scratch_path(spark, "names"))
    counts.start(stream_table(spark, archive, "entity_annotations")).awaitTermination()
    return counts.read()


ANNOTATED_NAME_COUNTS_SQL = f"""
SELECT entity_type, chunk, count(*) AS n_mentions, count(DISTINCT id) AS n_emails, max(id) AS last_id
FROM {sql.ANNOTATED_MENTIONS}
GROUP BY ALL
"""


def stream_first_deliveries(spark: SparkSession, archive: str) -> DataFrame:
    """Track the first delivery and later duplicates of each Message-ID.

    The first delivery is the file with the earliest modification time, regardless of processing order.
    """
    deliveries = live_tables.FirstDeliveries(spark, scratch_path(spark, "deliveries"))
    deliveries.start(stream_table(spark, archive, "mail_files")).awaitTermination()
    return deliveries.read()


def stream_sender_bursts(spark: SparkSession, archive: str) -> DataFrame:
    """Sessionize emails by sender to detect bursts such as spam campaigns.

    A gap of more than ten minutes ends a burst. Bursts whose emails all share one timestamp are excluded.
    """
    bursts = live_tables.SenderBursts(spark, scratch_path(spark, "bursts"))
    bursts.start(stream_table(spark, archive, "emails")).awaitTermination()
    return bursts.read()


SENDER_BURSTS_SQL = f"""
WITH opened AS (
    SELECT *, epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER in_order > 600e6 AS opens
    FROM {sql.SENDERS}
    WHERE address IS NOT NULL AND sent_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY address ORDER BY sent_at, id)
)
SELECT address, min(sent_at) AS burst_start, max(sent_at) AS burst_end, count(*) AS n_emails
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY address ORDER BY sent_at, id) AS burst FROM opened)
GROUP BY address, burst
HAVING burst_start < burst_end
"""


def stream_join_analyses(spark: SparkSession, archive: str) -> DataFrame:
    """Maintain the enriched view from independent streams of emails and analysis results."""
    view = live_tables.EnrichedView(spark, scratch_path(spark, "view"))
    table_names = ("emails", "email_language", "email_spam", "email_entities")
    view.start(
        *(stream_table(spark, archive, name) for name in table_names)
    ).awaitTermination()
    return view.read()


ENRICHED_HEADERS_SQL = f"""
SELECT id, sent_at, sender, subject, lang, is_spam, loc, org, per
FROM emails LEFT JOIN {sql.LANGUAGE} USING (id) LEFT JOIN {sql.SPAM} USING (id) LEFT JOIN {sql.ENTITIES} USING (id)
"""
