"""A conditional random field (CRF; Lafferty et al., 2001) that adapts a pretrained tagger to a mail archive.

A transformer labels each word independently, so it may truncate an entity or switch its type mid-span. The
CRF layer learns emission weights over the transformer's outputs for each word and its neighbours, plus
transition scores between tags. Viterbi decoding then assigns all tags in a text jointly, across the
transformer's window boundaries.

The transformer is frozen and scores each training text once. Each training pass aggregates a gradient of a
few hundred values over the stored scores, using any number of tasks.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    lit,
    struct,
)

from mailmill.functions.text import words
from mailmill.functions.vectors import as_matrix
from mailmill.models.descent import minimise
from mailmill.models.mentions import OUTSIDE_TAG, merge_tags
from mailmill.models.onnx import OnnxTagger
from mailmill.models.sequence_tagger import viterbi_decode
from mailmill.models.word_tagger import derive_word_tags
from mailmill.operators.partitioning import (
    get_shuffle_parallelism,
    estimate_text_partitions,
)
from mailmill.operators.totals import tree_total
from mailmill.schemas import ENTITY_TYPES
from mailmill.sources.scratch import Workspace

# Word shapes: capitalised, all caps, and leading digit.
_WORD_SHAPE_PATTERNS = (r"^\p{Lu}", r"^\p{Lu}\P{Ll}*$", r"^\p{Nd}")
# Initial emission weight from a label's probability to its matching tag.
_INITIAL_SCORE_WEIGHT = 5.0
_WORDS_PER_WINDOW = 64
_WORDS_AT_ONCE = 1 << 15
_BYTES_PER_TASK = 16 << 20


class Layer(NamedTuple):
    """CRF weights: `mixing[a, b]` weights feature a for tag b, and `transitions[a, b]` scores tag b after tag a.

    The first tag is O, which is also the start state. Invalid transitions score negative infinity.
    """

    mixing: np.ndarray
    transitions: np.ndarray

    @classmethod
    def neutral(cls, labels: list[str], tags: list[str]) -> "Layer":
        """Build an untrained layer whose only constraint is to forbid invalid transitions into I- tags.

        Each tag is scored by its matching label, falling back to a label of the same entity type.
        """
        label_by_type = {label[2:]: label for label in labels}
        label_indices = [
            labels.index(tag if tag in labels else label_by_type[tag[2:]])
            for tag in tags
        ]
        n_features = 3 * (len(labels) + len(_WORD_SHAPE_PATTERNS)) + len(labels)
        is_invalid = [
            [tag.startswith("I-") and tag[2:] != prev_tag[2:] for tag in tags]
            for prev_tag in tags
        ]
        return cls(
            _INITIAL_SCORE_WEIGHT * np.eye(n_features)[:, label_indices],
            np.where(is_invalid, -np.inf, 0.0),
        )

    def moved(self, delta: np.ndarray) -> "Layer":
        """Return a new layer with the flattened `delta` added element-wise to both matrices."""
        mixing_delta, transitions_delta = np.split(
            delta.reshape(-1, len(self.transitions)), [len(self.mixing)]
        )
        return Layer(self.mixing + mixing_delta, self.transitions + transitions_delta)


class CrfTagger:
    """A `base` tagger with a CRF `Layer` on top, `Layer.neutral` by default. Tags the entity types `base` supports."""

    def __init__(self, base: OnnxTagger, layer: Layer | None = None):
        labels = base.folder.labels
        if OUTSIDE_TAG not in labels:
            raise ValueError(f"the tagger's labels must include {OUTSIDE_TAG}")
        entity_types = [
            entity_type
            for entity_type in ENTITY_TYPES
            if any(label[2:] == entity_type for label in labels)
        ]
        self.base = base
        self.tags = [
            OUTSIDE_TAG,
            *(
                f"{prefix}-{entity_type}"
                for entity_type in entity_types
                for prefix in "BI"
            ),
        ]
        self.layer = layer or Layer.neutral(labels, self.tags)

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        base: OnnxTagger,
        entity_bias: float = 1.0,
        penalty: float = 1.0,
        max_passes: int = 30,
    ) -> "CrfTagger":
        """Train on one `(id, text, loc, org, per)` row per email, with an L2 `penalty` towards the neutral layer.

        Entity lists generated by an older model are incomplete, and a maximum-likelihood fit learns to miss
        the same entities. To compensate, `entity_bias` (in log odds) is added for every entity word after
        training. Set it to 0 if the lists are complete.
        """
        untrained = cls(base)
        n_tasks = get_shuffle_parallelism(examples.sparkSession)
        initial_layer = untrained.layer
        n_labels = len(base.folder.labels)
        zeros = np.zeros(initial_layer.mixing.size + initial_layer.transitions.size)
        with Workspace(examples.sparkSession) as workspace:
            texts = workspace.stage(untrained._packed_texts(examples, workspace))

            def compute_loss_and_gradient(
                delta: np.ndarray,
            ) -> tuple[float, np.ndarray]:
                batch_loss = partial(
                    _sum_over_batches,
                    partial(
                        Stretches.loss_and_gradient, layer=initial_layer.moved(delta)
                    ),
                    n_labels,
                )
                total = tree_total(texts, batch_loss, np.append(0.0, zeros), n_tasks)
                return (
                    total[0] + penalty / 2 * (delta @ delta),
                    total[1:] + penalty * delta,
                )

            batch_curvature = partial(
                _sum_over_batches,
                partial(Stretches.squared_features, n_tags=len(untrained.tags)),
                n_labels,
            )
            curvature = tree_total(texts, batch_curvature, zeros, n_tasks) + penalty
            fitted_layer = initial_layer.moved(
                minimise(compute_loss_and_gradient, zeros, curvature, max_passes)
            )
        fitted_layer.transitions[:, 1:] += entity_bias
        return cls(base, fitted_layer)

    def _packed_texts(self, examples: DataFrame, workspace: Workspace) -> DataFrame:
        """Serialise the `word_records` of each text that has words. They are computed once and reused in every pass."""
        # Normalise whitespace so word positions match between the entity annotations and the transformer.
        examples = workspace.stage(
            examples.withColumn("text", array_join(words(col("text")), " "))
        )
        tag_id = (array_position(lit(self.tags), col("tag")) - 1).alias("tag")
        word_tags = derive_word_tags(examples).where(col("tag").isin(self.tags))
        annotations = word_tags.groupBy("id").agg(
            collect_list(struct("pos", tag_id)).alias("named")
        )
        texts = examples.select("id", "text")
        repartitioned = texts.repartition(
            estimate_text_partitions(texts, _BYTES_PER_TASK), "id"
        )
        labelled = workspace.stage(repartitioned.join(annotations, "id", "left"))
        return self.base.text_scores(labelled).mapInArrow(
            _pack_word_records, "records binary"
        )

    @cached_property
    def identity(self) -> str:
        return f"crf-{hashlib.sha256(self.base.identity.encode() + np.vstack(self.layer).tobytes()).hexdigest()[:32]}"

    def tag(self, texts: DataFrame) -> DataFrame:
        """Extract entity mentions from `(id, text)` rows. Tasks hold whole texts in memory, at about 1 KB per word."""
        tags, (mixing, transitions) = pa.array(self.tags), self.layer

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (
                part
                for batch in batches
                for part in _split_batch(batch, _word_counts(batch))
            ):
                tag_ids = viterbi_decode(
                    word_features(chunk) @ mixing,
                    _word_counts(chunk),
                    transitions[0],
                    transitions,
                )
                ids = chunk["id"].take(pc.list_parent_indices(chunk["places"]))
                columns = {
                    "pos": chunk["places"].flatten(),
                    "word": chunk["words"].flatten(),
                    "tag": tags.take(tag_ids),
                }
                yield pa.record_batch({"id": ids, **columns}).filter(tag_ids > 0)

        scored = self.base.text_scores(texts.select(col("id").cast("bigint"), "text"))
        return merge_tags(
            scored.mapInArrow(decode, "id bigint, pos int, word string, tag string")
        )

    def write(self, folder: str) -> dict:
        transitions = np.where(
            np.isinf(self.layer.transitions), None, self.layer.transitions
        )
        return {
            **self.base.write(folder),
            "mixing": self.layer.mixing.tolist(),
            "transitions": transitions.tolist(),
        }

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        mixing: list,
        transitions: list,
        **settings,
    ) -> "CrfTagger":
        transition_matrix = np.array(
            [
                [-np.inf if score is None else score for score in row]
                for row in transitions
            ]
        )
        return cls(
            OnnxTagger.read(spark, folder, **settings),
            Layer(np.array(mixing), transition_matrix),
        )


def _record_dtype(n_labels: int, score_dtype: type = np.float32) -> np.dtype:
    return np.dtype(
        [
            ("scores", score_dtype, (n_labels,)),
            ("shapes", "?", (len(_WORD_SHAPE_PATTERNS),)),
            ("tag", "u1"),
        ]
    )


def word_records(texts: pa.RecordBatch) -> np.ndarray:
    """Build one `(scores, shapes, tag)` record per word from a batch with `words` and `scores` columns.

    `tag` is only populated if the batch has a `named` column.
    """
    scores = as_matrix(texts["scores"].flatten())
    flat_words = texts["words"].flatten()
    score_dtype = texts["scores"].type.value_type.value_type.to_pandas_dtype()
    records = np.zeros(len(scores), _record_dtype(scores.shape[1], score_dtype))
    records["scores"] = scores
    records["shapes"] = np.column_stack(
        [
            pc.match_substring_regex(flat_words, pattern)
            for pattern in _WORD_SHAPE_PATTERNS
        ]
    )

    def build_join_keys(lists: pa.Array, positions: pa.Array) -> pa.Array:
        return pc.add(pc.shift_left(pc.list_parent_indices(lists), 32), positions)

    if "named" in texts.column_names:
        positions, tag_ids = texts["named"].flatten().flatten()
        indices = pc.index_in(
            build_join_keys(texts["places"], texts["places"].flatten()),
            build_join_keys(texts["named"], positions),
        )
        records["tag"] = tag_ids.take(indices).fill_null(0)
    return records


def word_features(texts: pa.RecordBatch) -> np.ndarray:
    """Build a feature matrix with one row per word from a batch with `words` and `scores` columns.

    Each row holds the label probabilities and shapes of the current, previous and next word, followed by
    the current word's mean-centred scores. Probabilities are bounded, which makes them more robust to
    annotation errors than the scores alone.
    """
    return _build_feature_matrix(word_records(texts), _word_counts(texts))


def _build_feature_matrix(records: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build the feature matrix in column-major order, since NumPy is slow along the short per-word rows."""
    n_labels = records["scores"].shape[1]
    ends = np.cumsum(lengths)
    width = n_labels + len(_WORD_SHAPE_PATTERNS)
    features = np.empty((3 * width + n_labels, len(records)))
    current_features, prev_features, next_features, scores = np.split(
        features, [width, 2 * width, 3 * width]
    )
    scores[:], current_features[n_labels:] = records["scores"].T, records["shapes"].T
    probs = np.subtract(scores, scores.max(axis=0), out=current_features[:n_labels])
    np.exp(probs, out=probs)
    probs /= probs.sum(axis=0)
    scores -= scores.mean(axis=0)
    prev_features[:, 1:], next_features[:, :-1] = (
        current_features[:, :-1],
        current_features[:, 1:],
    )
    prev_features[:, ends - lengths] = next_features[:, ends - 1] = 0
    return features.T


class Stretches(NamedTuple):
    """Concatenated windows of labelled text, with per-word `features`, gold `tags` and previous tags (`before`).

    Each window is conditioned on the tag preceding it, so long texts need no more time steps than short ones.
    """

    features: np.ndarray
    tags: np.ndarray
    before: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.RecordBatch) -> "Stretches":
        return cls.of_records(word_records(texts), _word_counts(texts))

    @classmethod
    def of_records(cls, records: np.ndarray, lengths: np.ndarray) -> "Stretches":
        tags = records["tag"].astype(np.intp)
        positions = np.arange(len(tags)) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        window_sizes = np.diff(
            np.flatnonzero(positions % _WORDS_PER_WINDOW == 0), append=len(tags)
        )
        return cls(
            _build_feature_matrix(records, lengths),
            tags,
            np.where(positions > 0, np.roll(tags, 1), 0),
            window_sizes,
        )

    def loss_and_gradient(self, layer: Layer) -> np.ndarray:
        """Return the negative log-likelihood of the gold tags followed by its gradient, using forward-backward."""
        n_tags = len(layer.transitions)
        exp_transitions = np.exp(layer.transitions)
        word_indices = np.arange(len(self.tags))
        emissions = layer.mixing.T @ self.features.T
        emissions -= emissions.max(axis=0)
        longest_first = np.argsort(-self.lengths)
        starts = (np.cumsum(self.lengths) - self.lengths)[longest_first]
        batch_sizes = np.searchsorted(
            -self.lengths[longest_first], -np.arange(self.lengths.max())
        ).tolist()
        # Pack the windows in time-major order so that each time step operates on one contiguous slice.
        order = np.concatenate(
            [starts[:n] + position for position, n in enumerate(batch_sizes)]
        )
        steps = [
            (slice(end - n, end), n)
            for n, end in zip(batch_sizes, accumulate(batch_sizes))
        ]
        exp_emissions = emissions.take(order, axis=1)
        np.maximum(np.exp(exp_emissions, out=exp_emissions), 1e-100, out=exp_emissions)

        # Per word, `forward` is the distribution of the previous tag given the preceding words, and
        # `backward` is each tag's scaled likelihood from this word onwards.
        forward = np.empty_like(exp_emissions)
        backward = np.empty_like(exp_emissions)
        scales = np.empty(len(order))
        state = np.eye(n_tags)[:, self.before[starts]]
        for step, n in steps:
            forward[:, step] = state[:, :n]
            state = exp_transitions.T @ state[:, :n]
            state *= exp_emissions[:, step]
            state /= np.add.reduce(state, out=scales[step])
        exp_emissions /= scales
        state = np.ones((n_tags, len(starts)))
        for step, n in reversed(steps):
            state[:, :n] = exp_transitions @ np.multiply(
                state[:, :n], exp_emissions[:, step], out=backward[:, step]
            )

        inverse_order = np.empty_like(order)
        inverse_order[order] = word_indices
        errors = np.multiply(
            exp_transitions.T @ forward, backward, out=exp_emissions
        ).take(inverse_order, axis=1)
        errors[self.tags, word_indices] -= 1
        gold_counts = np.bincount(
            self.before * n_tags + self.tags, minlength=exp_transitions.size
        ).reshape(exp_transitions.shape)
        gold_counts *= exp_transitions > 0
        gold_score = (
            emissions[self.tags, word_indices].sum()
            + gold_counts[exp_transitions > 0] @ layer.transitions[exp_transitions > 0]
        )
        mixing_grad = self.features.T @ errors.T
        transitions_grad = forward @ backward.T * exp_transitions - gold_counts
        return np.concatenate(
            (
                [np.log(scales).sum() - gold_score],
                mixing_grad.ravel(),
                transitions_grad.ravel(),
            )
        )

    def squared_features(self, n_tags: int) -> np.ndarray:
        """Sum the squared features per gold tag, as a curvature estimate that scales each parameter's step size."""
        one_hot = np.eye(n_tags)
        return (
            np.hstack((self.features**2, one_hot[self.before])).T @ one_hot[self.tags]
        ).ravel()


def _pack_word_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        part for batch in batches for part in _split_batch(batch, _word_counts(batch))
    ):
        records_by_text = np.split(
            word_records(chunk), np.cumsum(_word_counts(chunk))[:-1]
        )
        yield pa.record_batch(
            {
                "records": pa.array(
                    [records.tobytes() for records in records_by_text], pa.binary()
                )
            }
        )


def _sum_over_batches(
    measure: Callable[[Stretches], np.ndarray], n_labels: int, texts: pa.RecordBatch
) -> np.ndarray:
    dtype = _record_dtype(n_labels)

    def count_words(chunk: pa.RecordBatch) -> np.ndarray:
        return pc.binary_length(chunk["records"]).to_numpy() // dtype.itemsize

    def unpack(chunk: pa.RecordBatch) -> Stretches:
        return Stretches.of_records(
            np.frombuffer(b"".join(chunk["records"].to_pylist()), dtype),
            count_words(chunk),
        )

    return sum(
        measure(unpack(chunk)) for chunk in _split_batch(texts, count_words(texts))
    )


def _word_counts(texts: pa.RecordBatch) -> np.ndarray:
    return pc.list_value_length(texts["words"]).to_numpy()


def _split_batch(
    texts: pa.RecordBatch, lengths: np.ndarray
) -> Iterator[pa.RecordBatch]:
    _, starts, sizes = np.unique(
        np.cumsum(lengths) // _WORDS_AT_ONCE, return_index=True, return_counts=True
    )
    return map(texts.slice, starts.tolist(), sizes.tolist())
