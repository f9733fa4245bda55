"""PCA whitening: centre embeddings, project them onto their principal components and scale to unit variance.

A few directions dominate most embedding spaces and make all vectors look similar; after whitening, every retained
component contributes equally to distances. Spark aggregates the mean and covariance in two passes without shuffling
any vectors. Only these aggregates, whose size is independent of the row count, are collected to the driver.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, arrow_udf, col, posexplode, when

from mailmill.functions.vectors import is_finite
from mailmill.llm.arrays import range_parent_indices, concat_ranges
from mailmill.llm.spectrum import leading_eigenpairs
from mailmill.sources.filesystem import SharedPath

# A covariance matrix with this many dimensions takes 128 MiB.
MAX_DIMENSIONS = 4096


class Moments(NamedTuple):
    """The count, sum and population covariance (divisor `n`) of a set of vectors."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    @classmethod
    def of(cls, rows: DataFrame, column: str = "embedding") -> "Moments":
        """Compute the moments of the valid vectors, centring them first to avoid precision loss from a large mean."""
        vectors = rows.select(col(column).cast("array<double>").alias("vector")).filter(
            is_finite(col("vector"))
        )
        entries = vectors.select(posexplode(array_prepend("vector", 1.0)))
        totals = sorted(entries.groupBy("pos").sum("col").take(MAX_DIMENSIONS + 2))
        if len(totals) > MAX_DIMENSIONS + 1:
            raise ValueError(f"a vector has more than {MAX_DIMENSIONS} dimensions")
        n, *sums = [total for _, total in totals] or [0]
        covariance = (
            _compute_scatter_matrix(vectors, np.array(sums) / n) / n
            if sums
            else np.empty((0, 0))
        )
        return cls(int(n), np.array(sums), (covariance + covariance.T) / 2)

    def merged(self, other: "Moments") -> "Moments":
        """Return the combined moments of both sets of vectors (Chan, Golub and LeVeque, 1983)."""
        n_dims = max(len(self.sums), len(other.sums))
        n = self.n + other.n
        first = self._widened(n_dims)
        second = other._widened(n_dims)
        weight = other.n / max(n, 1)
        delta = second.mean - first.mean
        within_cov = (1 - weight) * first.covariance + weight * second.covariance
        return Moments(
            n,
            first.sums + second.sums,
            within_cov + weight * (1 - weight) * np.outer(delta, delta),
        )

    def _widened(self, n_dims: int) -> "Moments":
        padding = 0, n_dims - len(self.sums)
        return Moments(
            self.n, np.pad(self.sums, padding), np.pad(self.covariance, padding)
        )


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted from `moments`. `components` are unit row vectors, ordered by descending `variances`."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def fit(
        cls, rows: DataFrame, n_components: int, column: str = "embedding"
    ) -> "Whitening":
        """Fit the model on all rows. Duplicates count each time they occur, so deduplicate first to avoid that.

        Null vectors and vectors with a null or non-finite entry are skipped. Vectors shorter than the
        longest, including empty ones, are zero-padded. Zero-variance directions are dropped, so empty
        input or a single vector yields no components. Tied variances get an arbitrary orthogonal
        basis of their shared eigenspace. `rows` is scanned twice.
        """
        moments = Moments.of(rows, column)
        return cls(moments, *leading_eigenpairs(moments.covariance, n_components))

    def refit(
        self, new_rows: DataFrame, n_components: int, column: str = "embedding"
    ) -> "Whitening":
        """Refit incrementally. Equivalent to `fit` on the previous rows plus `new_rows`, but scans only `new_rows`."""
        moments = self.moments.merged(Moments.of(new_rows, column))
        return Whitening(moments, *leading_eigenpairs(moments.covariance, n_components))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory. The metadata is written last, so an incomplete save can't be loaded."""
        rows = np.vstack((self.moments.sums, self.moments.covariance, self.components))
        table = pa.table(
            {
                "row": np.arange(len(rows)),
                "entries": pa.array(list(rows), pa.list_(pa.float64())),
            }
        )
        spark.createDataFrame(table).write.parquet(f"{path}/rows")
        metadata = {
            "n": self.moments.n,
            "width": rows.shape[1],
            "variances": self.variances.tolist(),
        }
        SharedPath(spark, f"{path}/sizes.json").create_text(json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a saved model bit for bit, so that vectors whitened by different jobs are comparable."""
        metadata = json.loads(
            SharedPath(spark, f"{path}/sizes.json").require().read_text()
        )
        entries = (
            spark.read.parquet(f"{path}/rows")
            .toArrow()
            .sort_by("row")["entries"]
            .combine_chunks()
        )
        (sums,), covariance, components = np.split(
            _pad_vectors(entries, metadata["width"]), [1, 1 + metadata["width"]]
        )
        return cls(
            Moments(metadata["n"], sums, covariance),
            np.array(metadata["variances"]),
            components,
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def transform(self, rows: DataFrame, column: str = "embedding") -> DataFrame:
        """Add or replace the `whitened` column: one value per component, or null for vectors that `fit` would skip.

        Other columns are preserved. Entries beyond the fitted dimensions are ignored.
        """
        mean = self.moments.mean
        projection = self.components.T / np.sqrt(self.variances)

        @arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            whitened = (_pad_vectors(vectors, len(mean)) - mean) @ projection
            offsets = np.arange(len(vectors) + 1, dtype=np.int32) * projection.shape[1]
            return pa.ListArray.from_arrays(
                offsets, whitened.ravel(), mask=vectors.is_null()
            )

        vector = col(column).cast("array<double>")
        return rows.withColumn("whitened", whiten(when(is_finite(vector), vector)))

    def identity_error(self, rows: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened rows' covariance and the identity matrix.

        On the training data this reflects only rounding error; on new data it measures drift.
        """
        covariance = Moments.of(
            self.transform(rows.select(column), column), "whitened"
        ).covariance
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _pad_vectors(vectors: pa.Array, n_dims: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    if (lengths == n_dims).all():
        return values.reshape(len(vectors), n_dims)
    matrix = np.zeros((len(vectors), n_dims))
    col_indices = concat_ranges(np.zeros_like(lengths), lengths)
    matrix[
        range_parent_indices(lengths)[col_indices < n_dims],
        col_indices[col_indices < n_dims],
    ] = values[col_indices < n_dims]
    return matrix


def _compute_scatter_matrix(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum the outer products of the centred vectors. Each task computes a partial sum, which Spark aggregates by cell."""
    n_dims = len(mean)

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros((n_dims, n_dims))
        for batch in batches:
            centred = _pad_vectors(batch["vector"], n_dims) - mean
            partial_sum += centred.T @ centred
        cells = np.flatnonzero(partial_sum)
        yield pa.record_batch({"cell": cells, "product": partial_sum.ravel()[cells]})

    partial_sums = vectors.mapInArrow(
        compute_partial_scatter, "cell long, product double"
    )
    totals = (
        partial_sums.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    scatter = np.zeros(n_dims * n_dims)
    scatter[totals["cell"].to_numpy()] = totals["product"].to_numpy()
    return scatter.reshape(n_dims, n_dims)
