"""Streaming email ingestion and analysis."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from mailmill.models.inference import (
    Classifier,
    Tagger,
    detect_language,
    find_mentions,
    flag_spam,
)
from mailmill.models.linear import LinearSpamModel
from mailmill.models.persistence import has_model, load_model, save_model
from mailmill.operators.entities import pivot_entities
from mailmill.operators.views import text_input
from mailmill.plans.ingest import ingest_files
from mailmill.sources.store import MailStore
from mailmill.sources.tables import Table
from mailmill.streaming.sinks import append_batches, write_batches


def stream_ingest(
    files: DataFrame, store: MailStore, every: str | None = None
) -> StreamingQuery:
    """Ingest a stream of `(filepath, content)` rows, skipping paths that are already stored."""
    return write_batches(
        files, store.create().emails, partial(ingest_files, store), "ingest", every
    )


def stream_chain(
    files: DataFrame,
    store: MailStore,
    detector: Classifier,
    tagger: Tagger,
    spam_model: Classifier,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest incoming files and append language, entity and spam results for only the new emails.

    Each table tracks its committed batches, so a restart resumes at the first table missing the batch.
    """
    analyses = (
        (store.language, lambda texts: detect_language(texts, detector)),
        (store.entities, lambda texts: pivot_entities(find_mentions(texts, tagger))),
        (store.spam, lambda texts: flag_spam(texts, spam_model)),
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if not store.emails.has_written(label):
            ingest_files(store, batch_df, label)
        texts = text_input(store.emails.read_appended(label))
        for table, analyse in analyses:
            if not table.has_written(label):
                table.append(analyse(texts), label)

    # The spam table is written last, so its commit marks the batch as complete.
    return write_batches(files, store.create().spam, process_batch, "chain", every)


def get_or_create_pinned_model(
    table: Table, model_factory: Callable[[], Classifier]
) -> Classifier:
    """Load the model pinned to `table`, calling `model_factory` to create it only on the stream's first run."""
    path = f"{table.folder}/_model"
    if not has_model(table.spark, path):
        save_model(table.spark, model_factory(), path)
    return load_model(table.spark, path)


def stream_language(
    emails: DataFrame,
    table: Table,
    detector_factory: Callable[[], Classifier],
    every: str | None = None,
) -> StreamingQuery:
    """Append `(id, lang)` for each incoming email, using the same detector across restarts."""
    detector = get_or_create_pinned_model(table, detector_factory)
    return append_batches(
        text_input(emails),
        table,
        lambda texts: detect_language(texts, detector),
        "language",
        every,
    )


def stream_spam_flags(
    emails: DataFrame, table: Table, model: Classifier, every: str | None = None
) -> StreamingQuery:
    """Append `(id, is_spam)` for each incoming email, using any spam classifier."""
    return append_batches(
        text_input(emails), table, lambda texts: flag_spam(texts, model), "spam", every
    )


def stream_spam_scores(
    emails: DataFrame, table: Table, model: LinearSpamModel, every: str | None = None
) -> StreamingQuery:
    """Append each incoming email's spam score and flag to a table with schema `schemas.SPAM_SCORES`."""

    def score_batch(texts: DataFrame) -> DataFrame:
        return model.score(texts).withColumn("is_spam", col("score") > 0)

    return append_batches(text_input(emails), table, score_batch, "scores", every)
