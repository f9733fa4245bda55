"""Naive Bayes over the distinct tokens of a text. Training aggregates token counts into a weights table."""

import math
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, ln, posexplode

from mailmill.models.features import explode_tokens
from mailmill.models.labels import count_labels, label_name, lookup_by_label
from mailmill.models.scoring import (
    predict_best_label,
    build_weight_lookup,
    estimate_weight_lookup_bytes,
)
from mailmill.operators.joins import Lookup
from mailmill.sources.scratch import stage

WEIGHTS_SCHEMA = (
    "label string, token string, n_files bigint, log_prob double, log_prior double"
)


def count_tokens(rows: DataFrame, labels: list[str], min_count: int) -> DataFrame:
    """Stage `(token, counts)`, with one count per label, for tokens in at least `min_count` labelled rows."""
    counts_by_label = array(
        *(count_if(col("label") == label) for label in labels)
    ).cast("array<bigint>")
    counts_df = rows.groupBy("token").agg(
        counts_by_label.alias("counts"), F.count("label").alias("n")
    )
    return stage(
        counts_df.filter(col("token").isNotNull() & (col("n") >= min_count)).drop("n")
    )


class NaiveBayes:
    """Naive Bayes classifier with add-one smoothing. `weights` has one row per label and vocabulary token.

    `lookup_bytes` is an upper bound on the broadcast size of `weights`. It is computed during training
    to avoid an extra Spark job when scoring.
    """

    def __init__(
        self,
        weights: DataFrame,
        log_priors: Mapping[str, float],
        preparation: str = "tokens",
        lookup_bytes: int | None = None,
    ):
        self.weights = weights
        self.log_priors = dict(log_priors)
        self.preparation = preparation
        self.lookup_bytes = lookup_bytes

    @classmethod
    def fit(
        cls, examples: DataFrame, preparation: str = "tokens", min_files: int = 5
    ) -> "NaiveBayes":
        """Train on `label` and `text`, keeping tokens with a document frequency of at least `min_files`."""
        label_counts = count_labels(examples)
        labels = list(label_counts)
        n_texts = sum(label_counts.values())
        log_priors = {
            label: math.log(count / n_texts) for label, count in label_counts.items()
        }
        tokens_df = explode_tokens(examples, preparation)
        counts_df = count_tokens(tokens_df, labels, min_files)
        sum_exprs = (F.sum(col("counts")[i]) for i in range(len(labels)))
        vocab_size, lookup_bytes, *token_totals = counts_df.agg(
            F.count("*"), estimate_weight_lookup_bytes(len(labels)), *sum_exprs
        ).first()

        index = col("index")
        denominator = lookup_by_label(
            index, [(total or 0) + vocab_size for total in token_totals]
        )
        weights_df = counts_df.select(
            "token", posexplode("counts").alias("index", "n_files")
        ).select(
            label_name(index, labels).alias("label"),
            "token",
            "n_files",
            ln((col("n_files") + 1) / denominator).alias("log_prob"),
            lookup_by_label(index, log_priors.values()).alias("log_prior"),
        )
        return cls(weights_df, log_priors, preparation, lookup_bytes)

    @cached_property
    def _lookup(self) -> Lookup:
        weights_df = self.weights.withColumnRenamed("log_prob", "weight")
        return build_weight_lookup(weights_df, list(self.log_priors), self.lookup_bytes)

    def predict(self, texts: DataFrame) -> DataFrame:
        """Add `prediction`, its score `best_total` and `n_known`. Texts with no known tokens fall back to the priors."""
        return predict_best_label(
            explode_tokens(texts, self.preparation), self._lookup, self.log_priors
        )

    def write(self, folder: str) -> dict:
        self.weights.write.parquet(f"{folder}/weights")
        return {
            "log_priors": self.log_priors,
            "preparation": self.preparation,
            "lookup_bytes": self.lookup_bytes,
        }

    @classmethod
    def read(cls, spark: SparkSession, folder: str, **settings) -> "NaiveBayes":
        return cls(
            spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{folder}/weights"), **settings
        )
