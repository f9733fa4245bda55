"""Shared helpers that load the data, stores and models used by the queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailmill.models.embedding import WordVectors
from mailmill.models.gazetteer import Gazetteer
from mailmill.models.language import LanguageDetector
from mailmill.models.linear import LinearSpamModel
from mailmill.operators.partitioning import repartition_if_small
from mailmill.operators.views import text_input
from mailmill.sources.archive import read_table
from mailmill.sources.files import write_files
from mailmill.sources.scratch import scratch_path
from mailmill.sources.store import MailStore


def create_scratch_store(spark: SparkSession) -> MailStore:
    return MailStore(spark, scratch_path(spark, "store"))


def create_store_from_archive(spark: SparkSession, archive: str) -> MailStore:
    """Create a scratch store initialised from the archive's four tables. Writes don't affect the archive."""
    return create_scratch_store(spark).create(base=archive)


def read_email_texts(spark: SparkSession, archive: str) -> DataFrame:
    return text_input(read_table(spark, archive, "emails"))


def mail_files(spark: SparkSession, archive: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, archive, "mail_files").select("filepath", "content"),
        "filepath",
    )


def unpack_mail(spark: SparkSession, archive: str) -> str:
    """Extract the archive's mail directory to scratch storage, and return its root."""
    root = scratch_path(spark, "maildir")
    write_files(mail_files(spark, archive), root)
    return root


def unpack_corpus(spark: SparkSession, archive: str) -> dict[str, str]:
    """Extract the labelled training files to scratch storage, and return the folder for each label."""
    root = scratch_path(spark, "corpus")
    files = read_table(spark, archive, "spam_corpus").withColumnRenamed(
        "text", "content"
    )
    write_files(repartition_if_small(files, "filepath"), root)
    return {label: f"{root}/{label}" for label in ("ham", "spam")}


def deployed_model(spark: SparkSession, archive: str) -> LinearSpamModel:
    return LinearSpamModel(
        read_table(spark, archive, "spam_weights"), "deployed_weight"
    )


def load_baseline_model(spark: SparkSession, archive: str) -> LinearSpamModel:
    return LinearSpamModel(
        read_table(spark, archive, "spam_weights"), "baseline_weight"
    )


def load_word_vectors(spark: SparkSession, archive: str) -> WordVectors:
    return WordVectors(read_table(spark, archive, "token_vectors"))


def gazetteer(spark: SparkSession, archive: str) -> Gazetteer:
    return Gazetteer(read_table(spark, archive, "gazetteer"))


def sample_detector(
    spark: SparkSession, archive: str, max_chars: int | None = None
) -> LanguageDetector:
    """Train a detector on all of the archive's language samples."""
    samples = read_table(spark, archive, "language_samples").withColumnRenamed(
        "lang", "label"
    )
    return LanguageDetector.fit(samples, max_chars=max_chars)


def unpack_model(spark: SparkSession, archive: str, name: str) -> str:
    """Extract one of the archive's pretrained models to scratch storage, and return its folder."""
    root = scratch_path(spark, "models")
    write_files(
        read_table(spark, archive, "model_files").filter(
            col("filepath").startswith(f"{name}/")
        ),
        root,
    )
    return f"{root}/{name}"
