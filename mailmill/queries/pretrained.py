"""Analyses that use caller-supplied pretrained ONNX models.

`model` is a model directory on shared storage (see `models.onnx`) and defaults to the model in the archive's
`model_files` table. Bodies are processed without truncation, in windows that fit the model's input length.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mailmill.functions.hashing import text_digest
from mailmill.models.crf import CrfTagger
from mailmill.models.onnx import OnnxEncoder, OnnxTagger, onnx_detector
from mailmill.operators.joins import join_skewed
from mailmill.plans import analyses, ingest, training
from mailmill.queries._inputs import (
    create_store_from_archive,
    read_email_texts,
    unpack_model,
)
from mailmill.sources.archive import read_table
from mailmill.sources.scratch import scratch_path


def tag_entities_pretrained(
    spark: SparkSession, archive: str, model: str | None = None
) -> DataFrame:
    """Return each person, organisation and location found by a pretrained tagger, with its position in the body."""
    return OnnxTagger(spark, model or unpack_model(spark, archive, "tagger")).tag(
        read_email_texts(spark, archive)
    )


def adapt_pretrained_tagger(
    spark: SparkSession, archive: str, model: str | None = None
) -> DataFrame:
    """Adapt a pretrained tagger to the stored entities and return the spans it predicts in held-out emails.

    A CRF layer trained on the tagger's scores decodes all tags in a body jointly. Both are saved as one
    model, and the reloaded model's precision and recall are logged per entity type.
    """
    fit_tagger = partial(
        CrfTagger.fit,
        base=OnnxTagger(spark, model or unpack_model(spark, archive, "tagger")),
    )
    return training.train_entity_tagger(
        create_store_from_archive(spark, archive),
        scratch_path(spark, "model"),
        fit_tagger,
    ).held_out


def embed_emails_pretrained(
    spark: SparkSession, archive: str, model: str | None = None
) -> DataFrame:
    """Embed each email with a sentence encoder, mean-pooling over its windows, and return the embeddings table."""
    store = create_store_from_archive(spark, archive)
    analyses.add_embeddings(
        store, OnnxEncoder(spark, model or unpack_model(spark, archive, "encoder"))
    )
    return store.embeddings.read()


def refresh_changed_mail(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert mail files into an analysed store, refresh it and return each email's entities and embedding.

    The refresh is incremental: inference runs only on previously unseen bodies, flagged by `new_body`.
    """
    store = create_store_from_archive(spark, archive)
    tagger = OnnxTagger(spark, unpack_model(spark, archive, "tagger"))
    encoder = OnnxEncoder(spark, unpack_model(spark, archive, "encoder"))
    analyses.refresh(store, tagger, encoder)
    cache = store.embeddings_by_body
    version = store.embeddings_by_body.version
    ingest.merge_files(store, read_table(spark, archive, "mail_files"))
    analyses.refresh(store, tagger, encoder)

    new_digests = cache.read(cache.snapshot().appended_since(version)).select(
        "digest", lit(True).alias("new_body")
    )
    body_digests = store.emails.read().select(
        "id", text_digest(col("body")).alias("digest")
    )
    new_body_flags = (
        join_skewed(body_digests, new_digests, ["digest"], "left", spread_by=["id"])
        .drop("digest")
        .fillna(False)
    )
    return new_body_flags.join(store.entities.read(), "id", "left").join(
        store.embeddings.read(), "id", "left"
    )


def detect_language_pretrained(
    spark: SparkSession, archive: str, model: str | None = None
) -> DataFrame:
    """Run a pretrained multilingual detector and return the language table.

    Each email is assigned the most common language among the words in its body.
    """
    store = create_store_from_archive(spark, archive)
    analyses.add_language(
        store, onnx_detector(spark, model or unpack_model(spark, archive, "detector"))
    )
    return store.language.read()
