"""Language detection trained on labelled samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from mailmill.functions.text import clean_body, truncate_text, strip
from mailmill.models.features import key_columns
from mailmill.models.naive_bayes import NaiveBayes

UNDETERMINED = "und"

# For callers that classify only a message's prefix, since replies quote other senders further down.
PREFIX_CHARS = 4097


class LanguageDetector:
    """Naive Bayes over words or character trigrams. Scores the full text, or its first `max_chars` if set."""

    def __init__(self, classifier: NaiveBayes, max_chars: int | None = None):
        self.classifier = classifier
        self.max_chars = max_chars

    @classmethod
    def fit(
        cls,
        samples: DataFrame,
        preparation: str = "words",
        max_chars: int | None = None,
        also_cleaned: bool = True,
    ) -> "LanguageDetector":
        """Train on the full `text` of all labelled, non-blank samples.

        There is no frequency cutoff, so underrepresented languages keep their vocabulary.
        Stored message bodies have their accents stripped, so `also_cleaned` trains on both the raw
        and the cleaned form of each sample.
        """
        text = col("text")
        train_df = samples.filter(col("label").isNotNull() & (strip(text) != ""))
        if also_cleaned:
            train_df = train_df.withColumn(
                "text", concat_ws(" ", text, clean_body(text))
            )
        return cls(NaiveBayes.fit(train_df, preparation, min_files=1), max_chars)

    def predict(self, texts: DataFrame) -> DataFrame:
        """Add `prediction`, which is 'und' for texts with no in-vocabulary tokens."""
        scored_df = self.classifier.predict(
            texts.withColumn("text", truncate_text(col("text"), self.max_chars))
        )
        language_code = when(col("n_known") > 0, col("prediction")).otherwise(
            UNDETERMINED
        )
        return scored_df.select(*key_columns(texts), language_code.alias("prediction"))

    def write(self, folder: str) -> dict:
        return {**self.classifier.write(folder), "max_chars": self.max_chars}

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, max_chars: int | None, **settings
    ) -> "LanguageDetector":
        return cls(NaiveBayes.read(spark, folder, **settings), max_chars)
