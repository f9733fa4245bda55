"""A quality classifier: logistic regression over hashed word n-grams, trained with FTRL-Proximal.

The optimizer is Follow-the-Regularized-Leader with per-feature learning rates (McMahan et al.,
2013). L1 regularization keeps most weights at exactly zero.
"""

import json
import string
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from xxhash import xxh64_intdigest

from mailmill.llm.arrays import (
    HASH_MULTIPLIER,
    WHITE_SPACE,
    TokenizedTexts,
    binary_array,
    build_byte_class_table,
)
from mailmill.llm.tasks import (
    sample_labelled_docs,
    apply_text_kernel,
    with_struct_fields,
)
from mailmill.sources.filesystem import SharedPath
from mailmill.sources.scratch import Workspace

_WORD_AND_PUNCTUATION_CLASSES = build_byte_class_table(
    WHITE_SPACE, string.punctuation.encode()
)
_REPEATED_WORD_HASH = np.uint64(xxh64_intdigest(b"<ditto>"))
_FEATURE_DTYPE = np.dtype([("bucket", "<i4"), ("value", "<f4")])


@dataclass(frozen=True)
class HashedNgrams:
    """N-grams of 1 to `max_words` tokens, hashed into 2 ** `bits` buckets.

    A-Z is lowercased, and each punctuation run is a token. A word that repeats the previous word is
    replaced with a sentinel token, so repetition maps to one feature rather than one per word. Feature
    values are the square roots of the buckets' relative frequencies, so each vector has unit L2 norm.
    """

    max_words: int = 2
    bits: int = 20

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, bucket and value of each non-zero feature, sorted by row."""
        tokens = TokenizedTexts(texts, _WORD_AND_PUNCTUATION_CLASSES, fold_case=True)
        encoded = tokens.strings().dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxh64_intdigest, encoded.dictionary.to_pylist()), np.uint64
        )
        hashes = vocab_hashes[encoded.indices.to_numpy()]
        word_indices = np.flatnonzero(tokens.kinds[tokens.starts] == 1)
        prev, curr = word_indices[:-1], word_indices[1:]
        hashes[
            curr[
                (hashes[curr] == hashes[prev])
                & (tokens.owner[curr] == tokens.owner[prev])
            ]
        ] = _REPEATED_WORD_HASH

        keys = []
        ngrams = np.zeros(len(hashes) + 1, np.uint64)
        for offset in range(self.max_words):
            ngrams = (ngrams[:-1] ^ ngrams[:-1] >> np.uint64(29)) * np.uint64(
                HASH_MULTIPLIER
            ) + hashes[offset:]
            end_rows = tokens.owner[offset:]
            buckets = (
                ngrams * np.uint64(HASH_MULTIPLIER) >> np.uint64(64 - self.bits)
            ).astype(np.int64)
            keys.append(
                (end_rows << self.bits | buckets)[
                    tokens.owner[: len(end_rows)] == end_rows
                ]
            )
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        row_indices = keys >> self.bits
        return (
            row_indices,
            keys & (2**self.bits - 1),
            np.sqrt(counts / np.bincount(row_indices, counts)[row_indices]),
        )


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters. The per-feature learning rate is alpha / (beta + sqrt(sum of squared gradients)).

    The default rate is high because unit-norm vectors have small values, so useful weights are large.
    """

    alpha: float = 8.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def update(
        self,
        z: np.ndarray,
        n: np.ndarray,
        buckets: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update in place from one example. `n` sums squared gradients; `z` sums gradients minus the proximal term."""
        old_n = n[buckets]
        weights = self.weights(z[buckets], old_n)
        gradient = (_sigmoid(weights @ values) - label) * values
        n[buckets] = new_n = old_n + gradient**2
        z[buckets] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A sparse model that stores non-zero weights by bucket. The bias follows the last feature bucket."""

    features: HashedNgrams
    buckets: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        features: HashedNgrams = HashedNgrams(),
        optimizer: FtrlParams = FtrlParams(),
    ) -> "QualityClassifier":
        """Fit `labels` (`doc_id`, `label`) on the full text of up to `max_examples` rows from `sample_labelled_docs`.

        Features are hashed in parallel and staged. Updates are inherently sequential, so a single task streams
        the sample in a fixed order with only the model in memory. The result is the same on any cluster.
        """
        n_weights = 2**features.bits + 1

        def vectorize(texts: pa.Array) -> dict:
            row_indices, buckets, values = features.of(texts)
            offsets = (
                np.searchsorted(row_indices, np.arange(len(texts) + 1))
                * _FEATURE_DTYPE.itemsize
            )
            return {
                "vector": binary_array(
                    np.rec.fromarrays((buckets, values), _FEATURE_DTYPE), offsets
                ).cast(pa.binary())
            }

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            z, n = np.zeros(n_weights), np.zeros(n_weights)
            for batch in batches:
                for vector, label in zip(batch["vector"], batch["label"].to_pylist()):
                    entries = np.frombuffer(vector.as_py(), _FEATURE_DTYPE)
                    buckets = np.append(entries["bucket"], n_weights - 1)
                    values = np.append(entries["value"], 1.0)
                    optimizer.update(z, n, buckets, values, label)
            weights = optimizer.weights(z, n)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(weights), "weight": weights[weights != 0]}
            )

        examples = with_struct_fields(
            sample_labelled_docs(docs, labels, max_examples),
            apply_text_kernel(vectorize, "vector binary"),
        )
        ordered = (
            examples.drop("text")
            .repartition(1)
            .sortWithinPartitions(xxhash64("doc_id", lit(1)), "doc_id")
        )
        with Workspace(docs.sparkSession) as workspace:
            epochs = reduce(
                DataFrame.union,
                [workspace.stage(ordered).select("vector", "label")] * optimizer.epochs,
            )
            model = (
                epochs.coalesce(1)
                .mapInArrow(train, "bucket long, weight double")
                .toArrow()
            )
        return cls(features, model["bucket"].to_numpy(), model["weight"].to_numpy())

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. The feature config is written last, so a partial save can't be loaded."""
        weights = pa.table({"bucket": self.buckets, "weight": self.weights})
        spark.createDataFrame(weights).write.parquet(f"{path}/weights")
        SharedPath(spark, f"{path}/features.json").create_text(
            json.dumps(asdict(self.features))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        features = HashedNgrams(
            **json.loads(
                SharedPath(spark, f"{path}/features.json").require().read_text()
            )
        )
        model = spark.read.parquet(f"{path}/weights").toArrow().sort_by("bucket")
        return cls(features, model["bucket"].to_numpy(), model["weight"].to_numpy())

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add `score` (the probability of label 1) and `predicted` (1 if `score` is at least `threshold`).

        Only `text` is used. Null text and text with no tokens have no useful content and score 0. A model
        fitted on no examples scores all other text 0.5. Empty input produces empty output.
        Each text is processed whole and can use up to 40 times its size in task memory.
        """
        features = self.features
        dense_weights = np.zeros(2**self.features.bits + 1, np.float32)
        dense_weights[self.buckets] = self.weights

        def score_batch(texts: pa.Array) -> dict:
            row_indices, buckets, values = features.of(texts)
            margins = np.bincount(
                row_indices, dense_weights[buckets] * values, len(texts)
            ) + float(dense_weights[-1])
            return {
                "score": _sigmoid(margins)
                * (np.bincount(row_indices, minlength=len(texts)) > 0)
            }

        scored = with_struct_fields(
            docs, apply_text_kernel(score_batch, "score double")
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
