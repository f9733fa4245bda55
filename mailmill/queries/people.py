"""Sender and recipient reports, and analytics on the correspondent graph."""

from pyspark.sql import DataFrame, SparkSession

from mailmill.operators import correspondents, graphs
from mailmill.operators.pagerank import pagerank
from mailmill.operators.views import without_spam
from mailmill.queries import _sql_terms as sql
from mailmill.sources.archive import read_table, read_tables

EXAMPLE_START_ADDRESS = "ysmerel.quoddrin@tessivane.example"


def sender_profiles(spark: SparkSession, archive: str) -> DataFrame:
    """Return each sender's email count, active period, distinct recipient count, spam count and main language."""
    return correspondents.sender_profiles(
        *read_tables(spark, archive, "emails", "email_language", "email_spam")
    )


SENDER_PROFILES_SQL = f"""
WITH reach AS (
    SELECT address, count(DISTINCT recipient) AS n FROM {sql.SENDERS} JOIN {sql.RECIPIENTS} USING (id) GROUP BY address
), main AS (
    SELECT address, lang AS main_lang FROM {sql.SENDERS} JOIN {sql.LANGUAGE} USING (id)
    WHERE lang IS NOT NULL
    GROUP BY address, lang
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY count(*) DESC, lang) = 1
)
SELECT address, count(*) AS n_emails, min(sent_at) AS first_sent, max(sent_at) AS last_sent,
       coalesce(n, 0) AS n_recipients, count(*) FILTER (is_spam) AS n_spam, main_lang
FROM {sql.SENDERS} LEFT JOIN {sql.SPAM} USING (id) LEFT JOIN reach USING (address) LEFT JOIN main USING (address)
WHERE address IS NOT NULL
GROUP BY address, n, main_lang
"""


def correspondent_edges(spark: SparkSession, archive: str) -> DataFrame:
    """Return sender-recipient edges with total and To/Cc/Bcc email counts, flagging reciprocal edges."""
    return correspondents.correspondent_edges(read_table(spark, archive, "emails"))


SENDER_RECIPIENT_PAIRS_SQL = f"""
WITH pairs AS (
    SELECT address AS sender, recipient, count(DISTINCT id) AS n_emails,
           count(DISTINCT id) FILTER (field = 'to') AS n_to, count(DISTINCT id) FILTER (field = 'cc') AS n_cc,
           count(DISTINCT id) FILTER (field = 'bcc') AS n_bcc, max(sent_at) AS last_sent
    FROM {sql.SENDERS} JOIN {sql.RECIPIENTS} USING (id)
    WHERE address IS NOT NULL
    GROUP BY ALL
)
SELECT *, EXISTS (SELECT 1 FROM pairs back WHERE back.sender = p.recipient AND back.recipient = p.sender) AS mutual
FROM pairs p
"""


def approx_distinct_correspondents(spark: SparkSession, archive: str) -> DataFrame:
    """Return approximate distinct counts of senders and recipients, per month and overall."""
    return correspondents.distinct_correspondents(read_table(spark, archive, "emails"))


def correspondent_pagerank(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the PageRank of each address in the correspondent graph.

    Emails from highly ranked addresses carry more weight; high outgoing volume alone doesn't raise a rank.
    """
    return pagerank(
        correspondents.build_weighted_edges(read_table(spark, archive, "emails"))
    )


def correspondent_components(spark: SparkSession, archive: str) -> DataFrame:
    """Return all connected components of the correspondent graph, excluding spam."""
    non_spam_emails = without_spam(*read_tables(spark, archive, "emails", "email_spam"))
    return graphs.connected_components(correspondents.deliveries(non_spam_emails))


def hops_from_sender(
    spark: SparkSession, archive: str, start: str = EXAMPLE_START_ADDRESS
) -> DataFrame:
    """Return the hop distance from the `start` address to every reachable address."""
    return graphs.compute_hop_distances(
        correspondents.build_weighted_edges(read_table(spark, archive, "emails")), start
    )
