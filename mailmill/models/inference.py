"""Model interfaces and inference helpers used by the analyses."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from mailmill.functions.text import has_token
from mailmill.models.constant import ConstantModel
from mailmill.models.features import key_columns
from mailmill.models.labels import TooFewLabelsError


class Classifier(Protocol):
    def predict(self, texts: DataFrame) -> DataFrame:
        """Return one row per text with its key columns and a `prediction`."""


class Encoder(Protocol):
    """Text encoder. `identity` identifies the model and version; None disables reuse of its embeddings."""

    identity: str | None

    def embed(self, texts: DataFrame) -> DataFrame:
        """Return one row per text with its key columns and an `embedding`."""


class Tagger(Protocol):
    """Entity tagger. `identity` identifies the model and version; None disables reuse of its mentions."""

    identity: str | None

    def tag(self, texts: DataFrame) -> DataFrame:
        """Return one `(id, start_word, n_words, chunk, entity_type)` row per mention."""


def flag_spam(
    texts: DataFrame, model: Classifier, positive_label: str = "spam"
) -> DataFrame:
    """Replace `text` with `is_spam`, which is null for texts with no tokens."""
    if isinstance(model, ConstantModel):
        raise TooFewLabelsError(
            "this model was trained on one label at most, and would flag all mail alike"
        )
    predictions_df = model.predict(
        texts.withColumn("has_token", has_token(col("text")))
    )
    is_spam = when(col("has_token"), col("prediction").eqNullSafe(positive_label))
    return predictions_df.select(*key_columns(texts), is_spam.alias("is_spam"))


def detect_language(texts: DataFrame, detector: Classifier) -> DataFrame:
    """Replace `text` with its language code `lang`."""
    return detector.predict(texts).select(
        *key_columns(texts), col("prediction").alias("lang")
    )


def find_mentions(texts: DataFrame, tagger: Tagger) -> DataFrame:
    """Return entity mentions in the staging schema `(id, pos, chunk, entity_type)`."""
    return tagger.tag(texts).select(
        "id", col("start_word").alias("pos"), "chunk", "entity_type"
    )
