"""Language detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailmill.models.inference import detect_language
from mailmill.models.language import PREFIX_CHARS
from mailmill.operators import archive_reports
from mailmill.operators.evaluation import is_held_out
from mailmill.operators.views import enriched_emails, text_input
from mailmill.plans import analyses, training
from mailmill.queries import _sql_terms as sql
from mailmill.queries._inputs import create_store_from_archive, sample_detector
from mailmill.sources.archive import read_table
from mailmill.sources.scratch import scratch_path


def add_language(spark: SparkSession, archive: str) -> DataFrame:
    """Detect each email's language with a detector trained on the samples and return the language table.

    Detection uses the first 4,097 characters and yields 'und' if they contain no in-vocabulary words.
    The existing table is replaced only once the new one is complete.
    """
    store = create_store_from_archive(spark, archive)
    analyses.add_language(store, sample_detector(spark, archive, PREFIX_CHARS))
    return store.language.read()


def backfill_language(spark: SparkSession, archive: str) -> DataFrame:
    """Backfill the language table using a detector trained on its existing language codes.

    `detected` is returned for every email, so accuracy can be measured on the `held_out` rows.
    """
    store = create_store_from_archive(spark, archive)
    stored = store.language.read().withColumnRenamed("lang", "stored_lang")
    detector = training.train_on_stored_languages(store, PREFIX_CHARS)
    analyses.backfill_language(store, detector)
    detected = detect_language(
        text_input(store.emails.read()), detector
    ).withColumnRenamed("lang", "detected")
    merged = enriched_emails(detected, [stored, store.language.read()])
    return merged.select(
        "id", is_held_out("id").alias("held_out"), "stored_lang", "detected", "lang"
    )


def train_language_detector(spark: SparkSession, archive: str) -> DataFrame:
    """Train, save and reload a language detector, then return its predictions on the held-out samples.

    Logs recall per language, which shows where more samples are needed.
    """
    samples = read_table(spark, archive, "language_samples")
    result = training.train_language_detector(
        samples, scratch_path(spark, "model"), PREFIX_CHARS
    )
    return result.held_out.select("sample_id", col("label").alias("lang"), "prediction")


def reject_unknown_languages(spark: SparkSession, archive: str) -> DataFrame:
    """Return held-out predictions from a leave-one-language-out evaluation.

    Shows whether emails in an unseen language would be labelled 'und' or misclassified as a known language.
    """
    samples = read_table(spark, archive, "language_samples")
    result = training.train_open_set_detector(
        samples, scratch_path(spark, "model"), max_chars=PREFIX_CHARS
    )
    return result.held_out.select(
        "left_out", "sample_id", col("label").alias("lang"), "prediction"
    )


def language_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Count emails per detected language, ranked by descending count."""
    return archive_reports.language_counts(read_table(spark, archive, "email_language"))


LANGUAGE_RANKING_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, lang NULLS LAST)::INT AS position, lang, count(*) AS n_emails
FROM {sql.LANGUAGE}
GROUP BY lang
"""
