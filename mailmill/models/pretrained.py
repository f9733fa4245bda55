"""Batch inference with a user-supplied tagger, encoder or language detector on texts of any length.

Spark splits the texts into windows that fit the model, repartitions them evenly, and aggregates the
outputs per text. The caller supplies only `load`, which is called once per task and returns
a function that maps a batch of windows, each a list of words, to one output per window.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    arrow_udf,
    col,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from mailmill.functions.arrays import collect_in_order
from mailmill.functions.text import has_letter
from mailmill.models.features import key_columns, word_windows
from mailmill.models.language import UNDETERMINED
from mailmill.models.mentions import merge_tags
from mailmill.operators.partitioning import get_shuffle_parallelism

ModelLoader = Callable[[], Callable[[list[list[str]]], Sequence]]


@dataclass(frozen=True)
class _WindowedModel:
    load: ModelLoader
    window_words: int = 192
    batch_size: int = 32

    def _answers(
        self, texts: DataFrame, output_type: pa.DataType, margin: int = 0
    ) -> DataFrame:
        """Return each window's `start`, `offset`, `n_words`, text (`passage`) and model output (`answer`)."""
        load = self.load
        batch_size = self.batch_size
        keys = key_columns(texts)

        @arrow_udf(from_arrow_type(output_type))
        def infer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = load()
            for passages in batches:
                outputs = []
                for i in range(0, len(passages), batch_size):
                    outputs.extend(
                        model(
                            [
                                text.split(" ")
                                for text in passages.slice(i, batch_size).to_pylist()
                            ]
                        )
                    )
                yield pa.array(outputs, output_type)

        tokens = regexp_extract_all("text", lit(r"\S+"), 0)
        windows = word_windows(
            texts, tokens, self.window_words - 2 * margin, margin
        ).select(
            *keys,
            "start",
            "offset",
            size("words").alias("n_words"),
            array_join("words", " ").alias("passage")
        )
        # Repartition to avoid skew from long texts; the shuffle is cheap compared with inference.
        repartitioned = windows.repartition(
            get_shuffle_parallelism(texts.sparkSession), *keys, "start"
        )
        return repartitioned.withColumn("answer", infer("passage"))


@dataclass(frozen=True)
class PretrainedTagger(_WindowedModel):
    """Wraps a model that predicts a BIO tag for each word, such as O, B-PER or I-PER.

    Windows overlap, and each word takes its tag from the window in which it has `margin` words of
    context on both sides, so entities are not split at window boundaries. `identity` identifies the
    model and its version; a restarted job reuses the mentions staged under it.
    """

    margin: int = 16
    identity: str | None = None

    def __post_init__(self):
        if self.window_words <= 2 * self.margin:
            raise ValueError("a window must be longer than its two margins")

    def tag(self, texts: DataFrame) -> DataFrame:
        outputs = self._answers(texts, pa.list_(pa.string()), self.margin)
        word_tags = arrays_zip(
            split("passage", " ").alias("word"), col("answer").alias("tag")
        )
        without_margins = F.slice(
            word_tags,
            col("start") - col("offset") + 1,
            self.window_words - 2 * self.margin,
        )
        tagged = outputs.select("id", "start", posexplode(without_margins))
        return merge_tags(
            tagged.select("id", (col("start") + col("pos")).alias("pos"), "col.*")
        )


@dataclass(frozen=True)
class PretrainedEncoder(_WindowedModel):
    """Wraps a model that embeds each window, and mean-pools the vectors per text, weighted by word count.

    `identity` identifies the model and its version; embeddings already computed under it are reused.
    """

    identity: str | None = None

    def embed(self, texts: DataFrame) -> DataFrame:
        """Add `embedding`, which is null for a text without words."""
        keys = key_columns(texts)
        outputs = self._answers(texts, pa.list_(pa.float64()))
        components = outputs.select(*keys, "n_words", posexplode_outer("answer"))
        weighted_mean = F.sum(col("n_words") * col("col")) / F.sum("n_words")
        means = components.groupBy(*keys, "pos").agg(weighted_mean.alias("mean"))
        embeddings = means.groupBy(*keys).agg(
            collect_in_order("mean", "pos").alias("embedding")
        )
        return texts.select(*keys).join(embeddings, keys, "left")


@dataclass(frozen=True)
class PretrainedDetector(_WindowedModel):
    """Combines per-window `(code, confidence)` predictions by a vote weighted by confidence and word count."""

    def predict(self, texts: DataFrame) -> DataFrame:
        """Add `prediction`, which is 'und' for a text with no letters or no window with positive confidence."""
        keys = key_columns(texts)
        output_type = pa.struct({"code": pa.string(), "confidence": pa.float64()})
        outputs = self._answers(texts.where(has_letter(col("text"))), output_type)
        weighted_votes = F.sum(col("n_words") * col("answer.confidence"))
        votes = outputs.groupBy(*keys, "answer.code").agg(weighted_votes.alias("votes"))
        top_language = F.min(when(col("votes") > 0, struct(-col("votes"), "code")))[
            "code"
        ]
        predictions = votes.groupBy(*keys).agg(top_language.alias("prediction"))
        return (
            texts.select(*keys)
            .join(predictions, keys, "left")
            .fillna({"prediction": UNDETERMINED})
        )
