"""Ingestion of mail files into a store."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, length

from mailmill.models.language import PREFIX_CHARS
from mailmill.plans import ingest
from mailmill.plans.chain import run_chain
from mailmill.queries._inputs import (
    create_store_from_archive,
    deployed_model,
    gazetteer,
    create_scratch_store,
    sample_detector,
    unpack_mail,
)
from mailmill.sources.archive import read_table


def ingest_mail_directory(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest the mail directory into an empty store and return the emails table.

    Millions of small files are slow to list and read, so they are parsed once and downstream jobs read
    the table. Copies of a message in different folders are stored as separate emails.
    """
    store = create_scratch_store(spark)
    ingest.ingest_directory(store, unpack_mail(spark, archive))
    return store.emails.read()


def append_new_mail(spark: SparkSession, archive: str) -> DataFrame:
    """Append new mail files and return the emails table, with `is_new` flagging the appended rows.

    This is the routine incremental load. Previously ingested paths are skipped even if the file has
    changed, so existing rows and their analysis results stay valid.
    """
    store = create_store_from_archive(spark, archive)
    last_id = store.last_id()
    ingest.ingest_files(store, read_table(spark, archive, "mail_files"))
    return store.emails.read().withColumn("is_new", col("id") > last_id)


def upsert_rewritten_mail(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert mail files by path and return each email with its merge action and remaining analysis count.

    Use this when source files can be modified. An updated email keeps its id, but its stale analysis
    results are deleted; a backfill recomputes them.
    """
    store = create_store_from_archive(spark, archive)
    actions = ingest.merge_files(store, read_table(spark, archive, "mail_files"))
    analysed_ids = reduce(
        DataFrame.union,
        (table.read().select("id").distinct() for table in store.analyses.values()),
    )
    analysis_counts = analysed_ids.groupBy("id").agg(
        count("*").cast("int").alias("n_analyses")
    )
    merged = (
        store.emails.read()
        .join(actions, "id", "left")
        .join(analysis_counts, "id", "left")
    )
    return merged.fillna({"action": "kept", "n_analyses": 0}).select(
        "id", "action", "filepath", "sent_at", "sender", "subject", "body", "n_analyses"
    )


def quarantine_bad_mail(spark: SparkSession, archive: str) -> DataFrame:
    """Quarantine mail files with no sender and return their path, rejection reason and size.

    Run this check before ingestion. The raw bytes are retained so rejected files can be inspected and fixed.
    """
    store = create_scratch_store(spark)
    ingest.quarantine_bad_mail(store, read_table(spark, archive, "mail_files"))
    return store.quarantine.read().select(
        "filepath", "reason", length("content").cast("bigint").alias("n_bytes")
    )


def mail_directory_to_enriched_view(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest raw files, run the language, entity and spam analyses, and return the enriched view.

    This is the end-to-end pipeline from a raw mailbox dump to a queryable dataset.
    """
    view = run_chain(
        create_scratch_store(spark),
        unpack_mail(spark, archive),
        detector=sample_detector(spark, archive, PREFIX_CHARS),
        tagger=gazetteer(spark, archive),
        spam_model=deployed_model(spark, archive),
    )
    return view.select(
        "filepath",
        "id",
        "sent_at",
        "sender",
        "subject",
        "body",
        "lang",
        "is_spam",
        "loc",
        "org",
        "per",
    )
