"""Analysis jobs for stored emails. Each writes its own table, so they can run independently."""

import logging
from collections.abc import Callable

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, collect_list, inline, struct

from mailmill.models.inference import (
    Classifier,
    Encoder,
    Tagger,
    detect_language,
    find_mentions,
    flag_spam,
)
from mailmill.operators.entities import (
    annotations_to_entities,
    explode_entities,
    pivot_entities,
)
from mailmill.operators.spam_reports import spam_ratio
from mailmill.operators.views import (
    enriched_emails,
    deduplicate_by_id,
    register_views,
    text_input,
)
from mailmill.plans.incremental import BODIES_PER_COMMIT, InferenceCache, DerivedTable
from mailmill.sources.scratch import Workspace
from mailmill.sources.store import MailStore
from mailmill.sources.tables import Table

log = logging.getLogger(__name__)

ENRICHED_VIEW = "enriched_emails"


def add_language(store: MailStore, detector: Classifier) -> None:
    """Detect the language of every email and overwrite the language table."""
    store.language.replace(detect_language(text_input(store.emails.read()), detector))


def add_spam_flags(store: MailStore, model: Classifier) -> Row:
    """Classify every email, overwrite the spam table and return its spam ratio report."""
    return _replace_flags(store, flag_spam(text_input(store.emails.read()), model))


def flag_stored_vectors(store: MailStore, encoder: Encoder, model: Transformer) -> Row:
    """Flag spam like `add_spam_flags`, using a transformer that maps the encoder's `embedding` to a `prediction`.

    Stored embeddings are refreshed and reused, so a new model can classify the archive without re-embedding it.
    """
    add_embeddings(store, encoder)
    is_spam = (col("prediction") == "spam").alias("is_spam")
    return _replace_flags(
        store, model.transform(store.embeddings.read()).select("id", is_spam)
    )


def _replace_flags(store: MailStore, flags: DataFrame) -> Row:
    store.spam.replace(flags)
    report = spam_ratio(store.spam.read()).first()
    log.info(
        "flagged %s of %s emails as spam, a ratio of %s",
        report.n_spam,
        report.n_emails,
        report.ratio,
    )
    return report


def add_entities(
    store: MailStore, tagger: Tagger, bodies_per_commit: int = BODIES_PER_COMMIT
) -> int:
    """Incrementally refresh the staged mentions from the emails, then the entities table from the mentions.

    Tagging is expensive, so the tagger only runs on uncached bodies, and an interruption loses at most
    `bodies_per_commit` results. Returns the number of bodies tagged.
    """

    def tag(texts: DataFrame) -> DataFrame:
        mention = struct("pos", "chunk", "entity_type")
        return (
            find_mentions(texts, tagger)
            .groupBy("id")
            .agg(collect_list(mention).alias("mentions"))
        )

    cache = InferenceCache(
        store.mentions_by_body, tagger.identity, tag, bodies_per_commit
    )
    n_tagged = _refresh_table(store, store.mentions, cache, inline("mentions"))
    DerivedTable(store.mentions, store.entities).catch_up(pivot_entities)
    return n_tagged


def add_embeddings(
    store: MailStore, encoder: Encoder, bodies_per_commit: int = BODIES_PER_COMMIT
) -> int:
    """Incrementally refresh the per-email embeddings table, caching results by body as in `add_entities`."""

    def embed(texts: DataFrame) -> DataFrame:
        return encoder.embed(texts).select("id", "embedding")

    cache = InferenceCache(
        store.embeddings_by_body, encoder.identity, embed, bodies_per_commit
    )
    return _refresh_table(store, store.embeddings, cache, col("embedding"))


def refresh(
    store: MailStore,
    tagger: Tagger,
    encoder: Encoder,
    bodies_per_commit: int = BODIES_PER_COMMIT,
) -> dict[str, int]:
    """Refresh entities and embeddings for new or rewritten emails and return how many bodies each model processed."""
    return {
        "tagged": add_entities(store, tagger, bodies_per_commit),
        "embedded": add_embeddings(store, encoder, bodies_per_commit),
    }


def _refresh_table(
    store: MailStore, table: Table, cache: InferenceCache, columns: Column
) -> int:
    with Workspace(store.spark) as workspace:
        derived_table = DerivedTable(store.emails, table, cache.identity)
        derived_table.catch_up(
            lambda emails: cache.answers(text_input(emails), workspace).select(
                "id", columns
            )
        )
    log.info("analysed %d unseen bodies for %s", cache.n_analysed, table.name)
    return cache.n_analysed


def _backfill(
    store: MailStore,
    table: Table,
    column: str,
    analyse: Callable[[DataFrame], DataFrame],
) -> None:
    """Analyse only the emails where `column` is null or missing, and rewrite the table with one row per email."""
    emails = store.emails.read()
    with Workspace(store.spark) as workspace:
        # Staging gives the planner the size of the missing ids, so it can broadcast a small set
        # instead of shuffling the bodies.
        existing = workspace.stage(enriched_emails(emails.select("id"), [table.read()]))
        missing_ids = workspace.stage(
            existing.filter(col(column).isNull()).select("id")
        )
        backfilled = analyse(text_input(emails).join(missing_ids, "id", "left_semi"))
        table.replace(existing.dropna().unionByName(backfilled))


def backfill_spam_flags(store: MailStore, model: Classifier) -> None:
    """Classify the emails that have no spam flag yet, preserving existing flags."""
    _backfill(store, store.spam, "is_spam", lambda texts: flag_spam(texts, model))


def backfill_language(store: MailStore, detector: Classifier) -> None:
    """Detect the language of the emails that have no language code yet, preserving existing codes."""
    _backfill(
        store, store.language, "lang", lambda texts: detect_language(texts, detector)
    )


def stage_annotations(store: MailStore, annotations: DataFrame) -> None:
    """Overwrite the staged mentions with those from an external tagger's raw output."""
    store.mentions.replace(explode_entities(annotations))


def merge_annotations(store: MailStore, annotations: DataFrame) -> None:
    """Upsert entities from an external tagger's raw output, keyed by email id.

    If the tagger found no entities in an email, that email's existing row is deleted.
    """
    unchanged = deduplicate_by_id(store.entities.read()).join(
        annotations, "id", "left_anti"
    )
    store.entities.replace(unchanged.unionByName(annotations_to_entities(annotations)))


def publish_views(store: MailStore) -> DataFrame:
    """Register the current snapshots of the store's tables, and their join, as temporary views.

    Returns the view `enriched_emails`: every email with its language, spam flag and entities.
    """
    dataframes = {name: table.read() for name, table in store.tables.items()}
    enriched = enriched_emails(
        dataframes["emails"], (dataframes[name] for name in store.analyses)
    )
    register_views({**dataframes, ENRICHED_VIEW: enriched})
    return store.spark.table(ENRICHED_VIEW)
