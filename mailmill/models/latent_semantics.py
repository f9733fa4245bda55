"""Latent semantic analysis (LSA): text embeddings from a truncated SVD of the corpus's TF-IDF matrix.

The matrix A has a row per text and a column per token, with no frequency cutoff. Neither A nor any
vocabulary-sized data is collected to the driver. Randomised subspace iteration (Halko, Martinsson and
Tropp, 2011) starts from random linear combinations of the rows and multiplies them by A'A until
convergence. Each multiplication takes two joins and two aggregations; only square matrices of the
subspace dimension are collected from the executors.
"""

import logging
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode_outer,
    lit,
    ln,
    rint,
    sqrt,
    transform,
    when,
    xxhash64,
)

from mailmill.functions.text import tokens
from mailmill.functions.vectors import as_matrix
from mailmill.models.features import key_columns
from mailmill.models.mentions import content_fingerprint
from mailmill.operators.joins import Lookup, estimate_broadcast_bytes
from mailmill.operators.partitioning import (
    held_by_key,
    get_shuffle_parallelism,
    estimate_text_partitions,
)
from mailmill.operators.totals import tree_total
from mailmill.sources.scratch import Workspace, stage

log = logging.getLogger(__name__)

_DIRECTIONS_SCHEMA = "token string, idf double, direction array<double>"
# Coordinates are summed in fixed point (units of 1 / _SCALE), so embeddings don't depend on token order.
_SCALE = 2.0**32
# Singular values at or below this fraction of the largest are treated as rounding error.
_NEGLIGIBLE = 1e-6
# Target task sizes for counting and sorting. Larger inputs increase the task count, not the task size.
_BYTES_PER_TASK = 8 << 20
_ENTRIES_PER_TASK = 1 << 22


class LatentSemantics:
    """LSA encoder. `directions` holds each token's `idf` and its loading on each orthonormal component.

    A token's TF-IDF weight is its count in the text times its IDF, 1 + ln(n_texts / document frequency).
    A text's embedding is its L2-normalised TF-IDF vector projected onto the components.
    """

    def __init__(
        self, directions: DataFrame, n_texts: int, singular_values: list[float]
    ):
        self.directions = directions
        self.n_texts = n_texts
        self.singular_values = singular_values

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        dimensions: int = 16,
        tolerance: float = 0.02,
        max_passes: int = 30,
        seed: int = 42,
    ) -> "LatentSemantics":
        """Fit on all texts with at least one token, including duplicates.

        Iterates on a subspace of size `2 * dimensions` until the relative gain in energy captured by the top
        components is at most `tolerance`. If the matrix rank is below `dimensions`, trailing components are zero.
        """
        spark = texts.sparkSession
        width = 2 * dimensions
        keys = key_columns(texts)
        with Workspace(spark) as workspace:
            counts_df = workspace.stage(_token_counts(texts).dropna(subset="token"))
            n_texts = counts_df.select(*keys).distinct().count()
            vocab_df = workspace.stage(
                counts_df.groupBy("token").agg(
                    (1 + ln(n_texts / count("*"))).alias("idf")
                )
            )
            n_bytes = vocab_df.agg(
                estimate_broadcast_bytes() + count("*") * 8 * (width + 4)
            ).first()[0]
            n_tasks = max(
                get_shuffle_parallelism(spark),
                -(-counts_df.count() // _ENTRIES_PER_TASK),
            )
            terms_df = (
                Lookup(vocab_df, "token", n_bytes)
                .join(counts_df, spread_by=keys)
                .repartition(n_tasks, *keys)
            )
            tfidf = col("count") * col("idf")
            normalised_tfidf = (
                tfidf / sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy(*keys)))
            ).alias("weight")

            with held_by_key(
                terms_df.select(*keys, "token", normalised_tfidf),
                *keys,
                n_tasks=n_tasks,
            ) as entries_df:
                matrix = _WeightMatrix(entries_df, keys, width, n_bytes)
                basis_df = _leading_subspace(
                    matrix, dimensions, tolerance, max_passes, seed, workspace
                )
                # Orthonormalise again to remove the rounding error left by the first orthonormalisation.
                ortho_transform, _ = _orthonormaliser(_gram_matrix(basis_df, width))
                eigvals, eigvecs = np.linalg.eigh(
                    ortho_transform.T
                    @ _gram_matrix(matrix.times(basis_df), width)
                    @ ortho_transform
                )
            components_df = _transform_vectors(
                basis_df, ortho_transform @ eigvecs[:, ::-1][:, :dimensions]
            ).withColumnRenamed("vector", "direction")
            directions_df = stage(vocab_df.join(components_df, "token"))
        return cls(
            directions_df, n_texts, np.sqrt(eigvals[::-1][:dimensions].clip(0)).tolist()
        )

    @property
    def dimensions(self) -> int:
        return len(self.singular_values)

    @cached_property
    def identity(self) -> str:
        return f"semantics-{self.directions.agg(content_fingerprint(self.directions)).first()[0]}"

    @cached_property
    def _lookup(self) -> Lookup:
        fixed_point_vector = transform(
            "direction", lambda x: rint(x * col("idf") * _SCALE).cast("bigint")
        )
        return Lookup(
            self.directions.select("token", "idf", fixed_point_vector.alias("steps")),
            "token",
        )

    def embed(self, texts: DataFrame) -> DataFrame:
        """Add the distinct token count `n_distinct` and the `embedding`, which is null if the count is 0.

        Out-of-vocabulary tokens contribute a zero vector, but count towards the text's norm with the maximum IDF.
        """
        keys = key_columns(texts)
        terms_df = self._lookup.join(_token_counts(texts), "left", spread_by=keys)
        tfidf = col("count") * coalesce("idf", 1 + ln(lit(max(self.n_texts, 1))))
        totals_df = terms_df.groupBy(*keys).agg(
            count("token").cast("int").alias("n_distinct"),
            sqrt(F.sum((tfidf * tfidf).cast("decimal(38, 12)"))).alias("length"),
            array(
                *(F.sum(col("count") * col("steps")[i]) for i in range(self.dimensions))
            ).alias("steps"),
        )
        embedding = transform(
            "steps", lambda total: coalesce(total, lit(0)) / _SCALE / col("length")
        )
        return totals_df.select(
            *keys,
            "n_distinct",
            when(col("n_distinct") > 0, embedding).alias("embedding"),
        )

    def write(self, folder: str) -> dict:
        self.directions.write.parquet(f"{folder}/directions")
        return {"n_texts": self.n_texts, "singular_values": self.singular_values}

    @classmethod
    def read(cls, spark: SparkSession, folder: str, **settings) -> "LatentSemantics":
        return cls(
            spark.read.schema(_DIRECTIONS_SCHEMA).parquet(f"{folder}/directions"),
            **settings,
        )


def _token_counts(texts: DataFrame) -> DataFrame:
    """Count occurrences per text and `token`. A text with no tokens yields one row with a null token."""
    keys = key_columns(texts)
    repartitioned_df = texts.repartition(
        estimate_text_partitions(texts, _BYTES_PER_TASK), *keys
    )
    return (
        repartitioned_df.select(
            *keys, explode_outer(tokens(col("text"))).alias("token")
        )
        .groupBy(*keys, "token")
        .count()
    )


class _WeightMatrix:
    """The sparse TF-IDF matrix A, stored as `(keys, token, weight)` entries partitioned by text.

    Its multiplication methods take a DataFrame with one `vector` of length `width` per token or per text.
    """

    def __init__(self, entries: DataFrame, keys: list[str], width: int, n_bytes: int):
        self._entries = entries
        self._keys = keys
        self.width = width
        self._n_bytes = n_bytes

    def times(self, token_vectors: DataFrame) -> DataFrame:
        joined_df = Lookup(token_vectors, "token", self._n_bytes).join(
            self._entries, spread_by=self._keys
        )
        return joined_df.groupBy(*self._keys).agg(self._weighted_sum())

    def transposed_times(self, text_vectors: DataFrame) -> DataFrame:
        """Multiply A' by `text_vectors`. Partial aggregation shuffles even a frequent token as one row per task."""
        return (
            self._entries.join(text_vectors.hint("merge"), self._keys)
            .groupBy("token")
            .agg(self._weighted_sum())
        )

    def random_rows(self, seed: int) -> DataFrame:
        random_values = (
            xxhash64(*self._keys, lit(seed), lit(i)) / 2.0**63
            for i in range(self.width)
        )
        return (
            self._entries.select(*self._keys)
            .distinct()
            .withColumn("vector", array(*random_values))
        )

    def _weighted_sum(self) -> Column:
        return array(
            *(F.sum(col("weight") * col("vector")[i]) for i in range(self.width))
        ).alias("vector")


def _leading_subspace(
    matrix: _WeightMatrix,
    dimensions: int,
    tolerance: float,
    max_passes: int,
    seed: int,
    workspace: Workspace,
) -> DataFrame:
    """Return an orthonormal basis, one row per token, that approximately spans the top right singular vectors."""
    text_vectors_df = matrix.random_rows(seed)
    energy = 0.0
    for n_passes in range(max_passes + 1):
        product_df = workspace.stage(matrix.transposed_times(text_vectors_df))
        ortho_transform, singular_values = _orthonormaliser(
            _gram_matrix(product_df, matrix.width)
        )
        basis_df = _transform_vectors(product_df, ortho_transform)
        if n_passes:
            # The eigenvalues of A'A are A's squared singular values, so the product's singular values estimate those.
            previous_energy = energy
            energy = singular_values[-dimensions:].sum()
            log.info("after pass %d the directions capture %.6g", n_passes, energy)
            if energy <= previous_energy * (1 + tolerance):
                break
        text_vectors_df = matrix.times(basis_df)
    return basis_df


def _gram_matrix(rows: DataFrame, width: int) -> np.ndarray:
    """Compute the Gram matrix M'M, where the `vector` column holds the rows of M."""

    def compute_batch_gram(batch: pa.RecordBatch) -> np.ndarray:
        vectors = as_matrix(batch["vector"])
        return vectors.T @ vectors

    return tree_total(
        rows.select("vector"),
        compute_batch_gram,
        np.zeros((width, width)),
        get_shuffle_parallelism(rows.sparkSession),
    )


def _orthonormaliser(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given M'M, return U such that MU has orthonormal or zero columns, and M's singular values in ascending order."""
    eigvals, eigvecs = np.linalg.eigh(gram)
    singular_values = np.sqrt(eigvals.clip(0))
    return (
        eigvecs
        / np.where(
            singular_values > _NEGLIGIBLE * singular_values[-1], singular_values, np.inf
        ),
        singular_values,
    )


def _transform_vectors(rows: DataFrame, matrix: np.ndarray) -> DataFrame:
    @arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * matrix.shape[1]
        return pa.ListArray.from_arrays(offsets, (as_matrix(vectors) @ matrix).ravel())

    return rows.withColumn("vector", multiply("vector"))
