"""Spam classification with the deployed model, and reports on the spam flags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mailmill.models.inference import flag_spam
from mailmill.operators import spam_reports
from mailmill.operators.views import enriched_emails
from mailmill.plans import analyses
from mailmill.queries import _sql_terms as sql
from mailmill.queries._inputs import (
    create_store_from_archive,
    deployed_model,
    read_email_texts,
)
from mailmill.sources.archive import read_table, read_tables


def add_spam_flag(spark: SparkSession, archive: str) -> DataFrame:
    """Classify every email with the saved model and return the spam table.

    Bodies with no tokens get a null flag. Logs the spam ratio as a sanity check on the model.
    """
    store = create_store_from_archive(spark, archive)
    analyses.add_spam_flags(store, deployed_model(spark, archive))
    return store.spam.read()


DEPLOYED_FLAGS_SQL = f"SELECT id, score > 0 AS is_spam FROM {sql.SCORED_EMAILS}"


def backfill_spam_flags(spark: SparkSession, archive: str) -> DataFrame:
    """Backfill missing spam flags and return the spam table with each flag's origin.

    This is much cheaper than rescoring every email, and preserves flags that users may have acted on.
    """
    store = create_store_from_archive(spark, archive)
    already_classified = (
        store.spam.read().dropna().select("id", lit("stored").alias("origin"))
    )
    analyses.backfill_spam_flags(store, deployed_model(spark, archive))
    return enriched_emails(store.spam.read(), [already_classified]).fillna(
        {"origin": "scored"}
    )


BACKFILLED_FLAGS_SQL = f"""
SELECT id, coalesce(is_spam, score > 0) AS is_spam,
       CASE WHEN s.is_spam IS NULL THEN 'scored' ELSE 'stored' END AS origin
FROM {sql.SCORED_EMAILS} LEFT JOIN {sql.SPAM} s USING (id)
"""


def spam_flag_changes(spark: SparkSession, archive: str) -> DataFrame:
    """Compare the deployed model's predictions with the stored spam flags.

    Review this before overwriting the flags. `first_id` gives an example email for each old/new flag pair.
    """
    new_flags = flag_spam(
        read_email_texts(spark, archive), deployed_model(spark, archive)
    )
    return spam_reports.count_flag_changes(
        read_table(spark, archive, "email_spam"), new_flags
    )


FLAG_CHANGES_SQL = f"""
SELECT CASE WHEN s.id IS NULL THEN 'missing'
            WHEN is_spam THEN 'spam' WHEN NOT is_spam THEN 'ham' ELSE 'unknown' END AS old_flag,
       CASE WHEN score > 0 THEN 'spam' WHEN score <= 0 THEN 'ham' ELSE 'unknown' END AS new_flag,
       count(*) AS n_emails, min(e.id) AS first_id
FROM {sql.SCORED_EMAILS} e LEFT JOIN {sql.SPAM} s ON s.id = e.id
GROUP BY 1, 2
"""


def spam_ratio(spark: SparkSession, archive: str) -> DataFrame:
    """Return the fraction of analysed emails flagged as spam."""
    return spam_reports.spam_ratio(read_table(spark, archive, "email_spam"))


SPAM_SHARE_SQL = f"""
SELECT count(*) AS n_emails, count(*) FILTER (is_spam) AS n_spam, count(*) - count(is_spam) AS n_unknown,
       count(*) FILTER (is_spam) / nullif(count(*), 0) AS ratio
FROM {sql.SPAM}
"""


def spam_ratio_by_sender_domain(spark: SparkSession, archive: str) -> DataFrame:
    """Return the spam count and ratio for each sender domain."""
    return spam_reports.spam_ratio_by_domain(
        *read_tables(spark, archive, "emails", "email_spam")
    )


SPAM_BY_DOMAIN_SQL = f"""
SELECT coalesce(split_part(address, '@', 2), '') AS sender_domain, count(*) AS n_emails,
       count(DISTINCT address) AS n_senders, count(*) FILTER (is_spam) AS n_spam, n_spam / n_emails AS ratio
FROM {sql.SENDERS} LEFT JOIN {sql.SPAM} USING (id)
GROUP BY 1
"""


def recipient_spam_exposure(spark: SparkSession, archive: str) -> DataFrame:
    """Return each recipient's email count, spam count, spam ratio and number of distinct spam senders."""
    return spam_reports.recipient_exposure(
        *read_tables(spark, archive, "emails", "email_spam")
    )


SPAM_BY_RECIPIENT_SQL = f"""
SELECT recipient AS address, count(*) AS n_emails, count(*) FILTER (is_spam) AS n_spam, n_spam / n_emails AS ratio,
       count(DISTINCT s.address) FILTER (is_spam) AS n_spam_senders
FROM (SELECT DISTINCT id, recipient FROM {sql.RECIPIENTS})
JOIN {sql.SENDERS} s USING (id) LEFT JOIN {sql.SPAM} USING (id)
GROUP BY recipient
"""
