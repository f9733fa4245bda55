"""A small neural network that classifies vectors, with data-parallel training across the cluster.

MLlib's perceptron supports neither mini-batches nor dropout. Here, in each step, every task computes the
gradient for its partition of the step's rows, the gradients are tree-aggregated, and Adam applies one update.
Rows are not shuffled between steps, and the number of tasks is independent of the batch size.

Matrix multiplication operands are first quantized to a fixed-point grid on which products and sums are
exact. Summation order therefore has no effect: the model is bit-identical for any row order or
partitioning, and identical vectors get identical predictions.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from mailmill.functions.vectors import as_matrix, is_finite, apply_to_non_null
from mailmill.models.labels import label_index, require_labels
from mailmill.models.progress import Checkpoints, Epoch, Progress, Validation
from mailmill.operators.totals import tree_total
from mailmill.sources.filesystem import SharedPath
from mailmill.sources.scratch import Workspace

log = logging.getLogger(__name__)

_GRID, _LIMIT = 2.0**12, 2.0**6
# A quantized product has at most 36 bits, so these row counts sum exactly in a double and a long, respectively.
_ROWS_PER_PRODUCT = 1 << 12
_ROWS_PER_STEP = 1 << 26
_NUMBERS_PER_TASK = 1 << 23
# Below this many values per task and step, task startup and gradient transfer outweigh the computation.
_NUMBERS_PER_SHARE = 1 << 17
# Added to the variances before whitening to avoid amplifying low-variance directions.
_SHRINKAGE = 0.25
_MAX_RATE_FACTOR = 4
# Sentinel step for rows held out for validation.
_NO_STEP = -1


@dataclass(frozen=True)
class Training:
    """Hyperparameters that, together with the training data, fully determine the model.

    Each step is a Spark job, so it processes `batches_per_step` batches at once, or more if an epoch would
    otherwise exceed `max_steps`. As is usual for Adam, the learning rate scales with the square root of
    that number, up to a factor of four. One batch per step is plain mini-batch training.
    """

    batch_size: int = 64
    epochs: int = 10
    learning_rate: float = 0.005
    dropout: float = 0.5
    hidden_units: int = 128
    seed: int = 42
    batches_per_step: int = 64
    max_steps: int = 32

    def __post_init__(self):
        if (
            min(
                self.batch_size,
                self.epochs,
                self.hidden_units,
                self.batches_per_step,
                self.max_steps,
            )
            < 1
        ):
            raise ValueError("sizes and counts must be positive")
        if not 0 <= self.dropout < 1:
            raise ValueError("dropout must be at least 0 and below 1")

    def steps_per_epoch(self, n_rows: int) -> int:
        target_steps = min(
            round(n_rows / (self.batch_size * self.batches_per_step)), self.max_steps
        )
        return max(target_steps, math.ceil(n_rows / _ROWS_PER_STEP))

    def step_size(self, n_rows: int) -> float:
        n_batches = n_rows / self.steps_per_epoch(n_rows) / self.batch_size
        return self.learning_rate * min(max(n_batches, 1) ** 0.5, _MAX_RATE_FACTOR)


class Network:
    """A classifier with whitened inputs, one ReLU hidden layer and one output score per label.

    `history` has one entry per epoch when training uses validation.
    """

    def __init__(
        self,
        labels: list[str],
        training: Training,
        scaling: list,
        parameters: list,
        history: Sequence = (),
    ):
        self.labels = labels
        self.training = training
        self.parameters = np.array(parameters)
        self.history = [Epoch(*epoch) for epoch in history]
        self._scaling = _Scaling(*map(np.array, scaling))
        self._layers = Layers(
            len(self._scaling.means), training.hidden_units, len(labels)
        )

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        training: Training = Training(),
        n_tasks: int | None = None,
        validation: Validation | None = None,
        start: "Network | None" = None,
        checkpoint_path: str | None = None,
    ) -> "Network":
        """Train on the rows that have a `label` and a finite `embedding`, using balanced class weights.

        By default, a step uses one task per core it can keep busy, or enough tasks to keep partitions small.
        If `n_tasks` is set, each epoch uses at least that many tasks and no step uses more. Passing `start`
        warm-starts from a copy of that network's weights, architecture and scaling; the rows may then contain
        only its labels.

        With a shared `checkpoint_path`, a run with the same rows and settings resumes after the last completed
        epoch and produces the same model as an uninterrupted run. A resumed run may increase the epoch count.
        """
        spark = examples.sparkSession
        training = (
            replace(training, hidden_units=start.training.hidden_units)
            if start
            else training
        )
        with Workspace(spark) as workspace:
            rows = workspace.stage(
                examples.select("label", col("embedding").cast("array<float>"))
            )
            rows = rows.filter(col("label").isNotNull() & is_finite(col("embedding")))
            is_train = ~_is_validation_row(validation, training.seed)
            label_counts = require_labels(rows.filter(is_train), at_least=2)
            bounds = _min_max_bounds(rows.filter(is_train))
            n_rows = sum(label_counts.values())
            n_inputs = bounds.shape[1]
            n_steps = training.steps_per_epoch(n_rows)
            n_tasks = _tasks_per_step(
                n_rows * n_inputs,
                n_steps,
                spark.sparkContext.defaultParallelism,
                n_tasks,
            )
            labels = (
                start._labels_for(list(label_counts), n_inputs)
                if start
                else list(label_counts)
            )

            row_hash = xxhash64("label", "embedding", lit(training.seed))
            step = when(is_train, pmod(row_hash, lit(n_steps))).otherwise(_NO_STEP)
            rows = rows.withColumns(
                {
                    "label": label_index(col("label"), labels),
                    "draw": row_hash,
                    "step": step,
                }
            )
            # Sort by step so that scans of the cache can skip the rows of other steps.
            cached_rows = (
                rows.filter("label >= 0")
                .repartition(n_tasks)
                .sortWithinPartitions("step")
                .persist()
            )
            try:
                if start:
                    network = cls(labels, training, start._scaling, start.parameters)
                else:
                    train_rows = cached_rows.filter(col("step") != _NO_STEP)
                    scaling = _Scaling.fit(
                        train_rows, bounds, n_tasks, math.ceil(n_rows / _ROWS_PER_STEP)
                    )
                    parameters = Layers(
                        n_inputs, training.hidden_units, len(labels)
                    ).initial(training.seed)
                    network = cls(labels, training, scaling, parameters)
                checkpoints = (
                    network._checkpoints(cached_rows, validation, checkpoint_path)
                    if checkpoint_path
                    else None
                )
                network._descend(
                    cached_rows,
                    np.array([label_counts.get(label, 0) for label in labels]),
                    n_tasks,
                    validation,
                    checkpoints,
                )
            finally:
                cached_rows.unpersist()
        return network

    def _labels_for(self, labels: list[str], n_inputs: int) -> list[str]:
        if n_inputs != self._layers.n_inputs or not set(labels) <= set(self.labels):
            raise ValueError(
                f"this network takes {self._layers.n_inputs} numbers and the labels {self.labels}"
            )
        return self.labels

    def _checkpoints(
        self, rows: DataFrame, validation: Validation | None, path: str
    ) -> Checkpoints:
        checksum = rows.agg(
            F.sum(col("draw").cast("decimal(38, 0)")).cast("string")
        ).first()[0]
        run_config = {
            **self.settings(),
            "rows": checksum,
            "validation": validation and asdict(validation),
        }
        del run_config["training"]["epochs"]
        return Checkpoints(SharedPath(rows.sparkSession, path), run_config)

    def _descend(
        self,
        rows: DataFrame,
        label_counts: np.ndarray,
        n_tasks: int,
        validation: Validation | None,
        checkpoints: Checkpoints | None,
    ) -> None:
        training = self.training
        n_rows = int(label_counts.sum())
        rng = np.random.default_rng(self.training.seed)
        n_steps = training.steps_per_epoch(n_rows)
        label_weights = (
            n_rows / np.count_nonzero(label_counts) / np.maximum(label_counts, 1)
        )
        zero = np.zeros(len(self.parameters), np.int64)
        progress = (
            checkpoints and checkpoints.latest(training.epochs)
        ) or Progress.starting_at(self.parameters)
        for epoch in range(training.epochs):
            # Advance the RNG for completed epochs too, so that a resumed run matches an uninterrupted one.
            salts = rng.integers(
                2**64, size=training.hidden_units, dtype=np.uint64
            ) | np.uint64(1)
            steps = rng.permutation(n_steps).tolist()
            if validation and validation.ends(progress.history):
                break
            if epoch < progress.n_epochs:
                continue
            for step in steps:
                context = _StepContext(
                    self._layers,
                    self._scaling,
                    progress.parameters,
                    label_weights,
                    training.dropout,
                    salts,
                )
                gradient_sum = tree_total(
                    rows.filter(col("step") == step),
                    context.gradient,
                    zero,
                    n_tasks,
                    collect_one=True,
                )
                progress.step(
                    gradient_sum / _GRID**2 * n_steps / n_rows,
                    training.step_size(n_rows),
                )
            progress.end_epoch(
                self._measure(rows, progress.parameters, n_tasks)
                if validation
                else None
            )
            if checkpoints:
                checkpoints.save(progress)
        self.parameters, self.history = progress.kept, progress.history

    def _measure(self, rows: DataFrame, parameters: np.ndarray, n_tasks: int) -> Epoch:
        """Compute training and validation metrics in one pass. Integer sums make them independent of partitioning."""
        layers, scaling = self._layers, self._scaling
        zero = np.zeros((2, layers.n_labels, 3), np.int64)

        def sum_metrics(batch: pa.RecordBatch) -> np.ndarray:
            total = zero.copy()
            for chunk in _split_batch(batch):
                _, scores = layers.forward(
                    parameters, scaling.apply(as_matrix(chunk["embedding"]))
                )
                labels = chunk["label"].to_numpy()
                split_ids = (chunk["step"].to_numpy() == _NO_STEP).astype(int)
                losses = -_log_softmax(scores)[np.arange(len(chunk)), labels]
                row_metrics = np.column_stack(
                    (np.ones(len(chunk)), losses, scores.argmax(axis=1) == labels)
                )
                np.add.at(
                    total,
                    (split_ids, labels),
                    (_on_grid(row_metrics) * _GRID).astype(np.int64),
                )
            return total

        split_totals = [
            totals[totals[:, 0] > 0]
            for totals in tree_total(rows, sum_metrics, zero, n_tasks)
        ]
        if not len(split_totals[1]):
            raise ValueError("no row was set aside for validation; raise its share")
        epoch = Epoch(
            *np.concatenate(
                [
                    (totals[:, 1:] / totals[:, :1]).mean(axis=0)
                    for totals in split_totals
                ]
            ).tolist()
        )
        log.info("%s", epoch)
        return epoch

    def classify(self, vector: Column) -> Column:
        """Predict each vector's label, breaking ties by label order. Return null for null or non-finite vectors."""
        layers = self._layers
        scaling = self._scaling
        parameters = self.parameters
        labels = self.labels

        def predict_labels(vectors: pa.Array) -> pa.Array:
            _, scores = layers.forward(parameters, scaling.apply(as_matrix(vectors)))
            return pa.array(labels, pa.string()).take(scores.argmax(axis=1))

        @arrow_udf("string")
        def classify(vectors: pa.Array) -> pa.Array:
            return apply_to_non_null(vectors, predict_labels, pa.string())

        float_vector = vector.cast("array<float>")
        return classify(when(is_finite(float_vector), float_vector))

    def probabilities(self, vector: Column) -> Column:
        """Return a map from label to probability, or null for null or non-finite vectors.

        Training uses balanced class weights, so the probabilities assume a uniform class prior.
        """
        layers = self._layers
        scaling = self._scaling
        parameters = self.parameters

        def softmax(vectors: pa.Array) -> pa.Array:
            _, scores = layers.forward(parameters, scaling.apply(as_matrix(vectors)))
            offsets = np.arange(len(vectors) + 1, dtype=np.int32) * layers.n_labels
            return pa.ListArray.from_arrays(
                offsets, np.exp(_log_softmax(scores)).ravel()
            )

        @arrow_udf("array<double>")
        def probabilities(vectors: pa.Array) -> pa.Array:
            return apply_to_non_null(vectors, softmax, pa.list_(pa.float64()))

        float_vector = vector.cast("array<float>")
        return map_from_arrays(
            lit(self.labels), probabilities(when(is_finite(float_vector), float_vector))
        )

    def settings(self) -> dict:
        """Serialize the whole model to plain Python values."""
        fitted_state = {
            "scaling": [array.tolist() for array in self._scaling],
            "parameters": self.parameters.tolist(),
        }
        history = [list(epoch) for epoch in self.history]
        return {
            "labels": self.labels,
            "training": asdict(self.training),
            **fitted_state,
            "history": history,
        }

    @classmethod
    def from_settings(cls, training: dict, **settings) -> "Network":
        return cls(training=Training(**training), **settings)


@dataclass(frozen=True)
class Layers:
    """Layer sizes and the forward and backward passes. Parameters are one flat vector to simplify aggregation."""

    n_inputs: int
    n_hidden: int
    n_labels: int

    def weights(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden and output weight matrices. The last row of each is its bias."""
        hidden_weights, output_weights = np.split(
            _on_grid(parameters), [(self.n_inputs + 1) * self.n_hidden]
        )
        return hidden_weights.reshape(-1, self.n_hidden), output_weights.reshape(
            -1, self.n_labels
        )

    def initial(self, seed: int) -> np.ndarray:
        """Initialize hidden units in opposite-sign pairs. Each pair is linear, so even the first steps are effective."""
        base_weights = np.random.default_rng(seed).normal(
            0, (2 / self.n_inputs) ** 0.5, (self.n_inputs, self.n_hidden)
        )
        hidden_weights = np.stack((base_weights, -base_weights), axis=2).reshape(
            self.n_inputs, -1
        )[:, : self.n_hidden]
        return np.concatenate(
            [
                hidden_weights.ravel(),
                np.zeros(self.n_hidden + (self.n_hidden + 1) * self.n_labels),
            ]
        )

    def forward(
        self, parameters: np.ndarray, inputs: np.ndarray, mask=1.0
    ) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, output_weights = self.weights(parameters)
        hidden = _on_grid(
            np.maximum(inputs @ hidden_weights[:-1] + hidden_weights[-1], 0) * mask
        )
        return hidden, hidden @ output_weights[:-1] + output_weights[-1]

    def gradient(
        self,
        parameters: np.ndarray,
        inputs: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        mask: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the weighted sum of cross-entropy losses, with `mask` applied to the hidden units."""
        hidden, scores = self.forward(parameters, inputs, mask)
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        output_grad = _on_grid(
            (
                exp_scores / exp_scores.sum(axis=1, keepdims=True)
                - np.eye(self.n_labels)[labels]
            )
            * weights[:, None]
        )
        hidden_grad = _on_grid(
            output_grad @ self.weights(parameters)[1][:-1].T * mask * (hidden > 0)
        )
        gradients = (
            inputs.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            hidden.T @ output_grad,
            output_grad.sum(axis=0),
        )
        return np.concatenate([grad.ravel() for grad in gradients])


class _Scaling(NamedTuple):
    """Standardizes and whitens the inputs so that training converges in few steps."""

    means: np.ndarray
    deviations: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(
        cls, rows: DataFrame, bounds: np.ndarray, n_tasks: int, n_shards: int
    ) -> "_Scaling":
        midpoint = bounds.mean(axis=0)
        scale = np.where(bounds[1] > bounds[0], bounds[1] - bounds[0], 1) / _LIMIT
        zero = np.zeros((len(midpoint) + 1,) * 2, np.int64)

        def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
            points = (
                _on_grid((as_matrix(chunk["embedding"]) - midpoint) / scale)
                for chunk in _split_batch(batch)
            )
            return sum(
                (
                    _to_fixed_point(chunk.T @ chunk)
                    for chunk in map(_append_bias_column, points)
                ),
                zero,
            )

        shards = (
            rows.filter(col("step") % n_shards == shard_id)
            for shard_id in range(n_shards)
        )
        moments = sum(
            tree_total(shard, compute_gram_matrix, zero, n_tasks).astype(float)
            for shard in shards
        )
        means = moments[-1, :-1] / moments[-1, -1]
        covariance = moments[:-1, :-1] / moments[-1, -1] - np.outer(means, means)
        stddevs = np.sqrt(
            np.where(covariance.diagonal() > 0, covariance.diagonal(), _LIMIT**2)
        )
        eigvals, eigvecs = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
        return cls(
            midpoint + scale * means,
            scale * stddevs,
            _on_grid(eigvecs / np.sqrt(eigvals + _SHRINKAGE) @ eigvecs.T),
        )

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return _on_grid(
            _on_grid((vectors - self.means) / self.deviations) @ self.rotation
        )


class _StepContext(NamedTuple):
    """The state a task needs to compute its partial gradient for one step. `salts` has one value per hidden unit."""

    layers: Layers
    scaling: _Scaling
    parameters: np.ndarray
    label_weights: np.ndarray
    dropout: float
    salts: np.ndarray

    def gradient(self, rows: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(len(self.parameters), np.int64)
        for chunk in _split_batch(rows):
            # Derive the dropout mask from the row hash so that it is independent of partitioning.
            random_values = (
                chunk["draw"].to_numpy().view(np.uint64)[:, None] * self.salts / 2.0**64
            )
            mask = (random_values >= self.dropout) / (1 - self.dropout)
            inputs = self.scaling.apply(as_matrix(chunk["embedding"]))
            labels = chunk["label"].to_numpy()
            total += _to_fixed_point(
                self.layers.gradient(
                    self.parameters, inputs, labels, self.label_weights[labels], mask
                )
            )
        return total


def _tasks_per_step(
    n_values: int, n_steps: int, n_cores: int, n_tasks: int | None
) -> int:
    """Return the task count per step. A step reads a fraction of the epoch's rows, so it needs a fraction of `n_tasks`."""
    n_usable_cores = min(n_cores, math.ceil(n_values / n_steps / _NUMBERS_PER_SHARE))
    default_tasks = max(n_usable_cores, n_values // _NUMBERS_PER_TASK)
    return (
        min(n_tasks, max(default_tasks, math.ceil(n_tasks / n_steps)))
        if n_tasks
        else default_tasks
    )


def _is_validation_row(validation: Validation | None, seed: int) -> Column:
    normalized_hash = xxhash64("embedding", lit(seed)) / 2.0**64 + 0.5
    return normalized_hash < validation.share if validation else lit(False)


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    return scores - np.logaddexp.reduce(scores, axis=1, keepdims=True)


def _min_max_bounds(rows: DataFrame) -> np.ndarray:
    """Return the minimum and maximum of each dimension as a two-row array."""
    by_dimension = rows.select(posexplode("embedding")).groupBy("pos")
    stats = np.array(
        sorted(by_dimension.agg(count("*"), F.min("col"), F.max("col")).collect()),
        ndmin=2,
    ).T
    if not stats.size or stats[1].min() < stats[1].max():
        raise ValueError("all vectors must have the same length, of at least 1")
    return stats[2:]


def _split_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    return [
        batch.slice(start, _ROWS_PER_PRODUCT)
        for start in range(0, len(batch), _ROWS_PER_PRODUCT)
    ]


def _on_grid(values: np.ndarray) -> np.ndarray:
    return np.rint(np.clip(values, -_LIMIT, _LIMIT) * _GRID) / _GRID


def _to_fixed_point(products: np.ndarray) -> np.ndarray:
    return (products * _GRID**2).astype(np.int64)


def _append_bias_column(points: np.ndarray) -> np.ndarray:
    return np.column_stack((points, np.ones(len(points))))
