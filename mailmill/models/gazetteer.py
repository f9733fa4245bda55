"""Dictionary-based named entity recognition."""

from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    size,
    split,
)

from mailmill.functions.text import words
from mailmill.models.mentions import (
    content_fingerprint,
    drop_overlapped,
    lookahead_phrase,
    phrase_starts,
)
from mailmill.operators.joins import Lookup, estimate_broadcast_bytes
from mailmill.schemas import ENTITY_TYPES, GAZETTEER


class Gazetteer:
    """Finds exact, case-sensitive matches of `(phrase, entity_type)` entries, preferring the longest.

    Phrases with the same word sequence are deduplicated, keeping the entity type that sorts first.
    """

    def __init__(self, entries: DataFrame):
        self._entries = entries.select(*GAZETTEER.names).filter(
            col("entity_type").isin(*ENTITY_TYPES)
        )
        tokenized_df = self._entries.withColumn("words", words(col("phrase"))).filter(
            size("words") > 0
        )
        by_phrase = tokenized_df.groupBy(array_join("words", " ").alias("chunk"))
        by_first_word = tokenized_df.groupBy(col("words")[0].alias("head"))
        self._phrases = by_phrase.agg(F.min("entity_type").alias("entity_type"))
        self._heads = by_first_word.agg(collect_set(size("words")).alias("lengths"))

    @cached_property
    def _summary(self) -> Row:
        """The phrase table's fingerprint, maximum phrase length and broadcast size, computed in one job."""
        max_words = coalesce(F.max(size(split("chunk", " "))), lit(1))
        agg_exprs = {
            "content": content_fingerprint(self._phrases),
            "longest": max_words,
            "n_bytes": estimate_broadcast_bytes(),
        }
        return self._phrases.agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        ).first()

    @property
    def identity(self) -> str:
        """A content-based identifier, equal for gazetteers that find the same mentions."""
        return f"gazetteer-{self._summary.content}"

    def tag(self, texts: DataFrame) -> DataFrame:
        """Return the entity mentions in `(id, text)` rows.

        Candidates are generated only at words that start a phrase, and only for those phrases' lengths.
        If the gazetteer is small enough to broadcast, only the matches are shuffled.
        """
        _, max_words, n_bytes = self._summary
        # The first-word lookup is no larger than the phrase lookup, so they share a size estimate.
        first_word_lookup = Lookup(self._heads, "head", n_bytes)
        phrase_lookup = Lookup(self._phrases, "chunk", n_bytes)
        position_cols = ["id", "start_word"]
        starts_df = first_word_lookup.join(
            phrase_starts(texts, max_words), spread_by=position_cols
        )
        candidates_df = starts_df.select(
            *position_cols, "ahead", explode("lengths").alias("n_words")
        )
        matches_df = phrase_lookup.join(
            candidates_df.select(
                *position_cols, "n_words", lookahead_phrase().alias("chunk")
            ),
            spread_by=position_cols,
        )
        return drop_overlapped(matches_df, max_words)

    def write(self, folder: str) -> dict:
        self._entries.write.parquet(f"{folder}/entries")
        return {}

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Gazetteer":
        return cls(spark.read.schema(GAZETTEER).parquet(f"{folder}/entries"))
