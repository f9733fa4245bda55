"""ONNX transformer models for entity tagging, embedding and language detection on texts of any length.

`path` is a model directory in the layout described in `onnx_runtime`; `max_tokens` overrides its `max_pieces`.
A saved tagger or encoder includes a copy of that directory.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    flatten,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from mailmill.models.features import key_columns
from mailmill.models.language import UNDETERMINED
from mailmill.models.mentions import OUTSIDE_TAG, merge_tags
from mailmill.models.onnx_runtime import ModelFolder, Runtime
from mailmill.models.pretrained import PretrainedDetector
from mailmill.operators.partitioning import (
    repartition_if_small,
    get_shuffle_parallelism,
)

BATCH_SIZE = 32
# Maximum number of texts or windows a task converts to Python objects at a time.
_MAX_ROWS_PER_BATCH = 512
# Texts larger than this have their windows repartitioned across tasks.
_LONG_TEXT_BYTES = 1 << 16
_INT_LIST_TYPE = pa.list_(pa.int32())
_WINDOW_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "pieces": _INT_LIST_TYPE,
        "firsts": _INT_LIST_TYPE,
        "places": _INT_LIST_TYPE,
        "words": pa.list_(pa.string()),
    }
)

_BatchTransform = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class OnnxTagger:
    """A token classifier that splits texts on whitespace and assigns each word the tag of its first subword token.

    Each window overlaps the previous one by `overlap` tokens (a quarter of `max_pieces` by default). The
    earlier window tags the first half of the overlap and the later one the rest, so every word has context
    on both sides. Tags are merged over the full text, so window boundaries never split or duplicate a mention.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_tokens: int | None = None,
        overlap: int | None = None,
        batch_size: int = BATCH_SIZE,
    ):
        self.folder = ModelFolder(spark, path, max_tokens)
        self._batch_size = batch_size
        self._overlap = self.folder.max_pieces // 4 if overlap is None else overlap
        if not 0 <= 2 * self._overlap <= self.folder.max_pieces:
            raise ValueError("windows can share at most half of their pieces")

    @cached_property
    def identity(self) -> str:
        return self.folder.identity(self._overlap)

    def tag(self, texts: DataFrame) -> DataFrame:
        """Extract entity mentions from `(id, text)` rows."""
        extract_entities = partial(_extract_entity_words, self.folder.labels)
        return merge_tags(
            self._run(
                texts, extract_entities, "id bigint, pos int, word string, tag string"
            )
        )

    def text_scores(self, texts: DataFrame) -> DataFrame:
        """Replace `text` with word positions (`places`), `words` and label `scores`, dropping texts with no words."""
        cut, infer = self._steps(_attach_window_scores)
        short_df, long_df = _split_by_length(texts)
        score_schema = StructType.fromDDL(
            "places array<int>, words array<string>, scores array<array<float>>"
        )

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(batches):
                if windows := list(
                    infer(
                        cut(
                            [
                                pa.record_batch(
                                    {
                                        "id": np.arange(len(batch)),
                                        "words": batch["words"],
                                    }
                                )
                            ]
                        )
                    )
                ):
                    yield _merge_windows(
                        batch.drop_columns("words"), pa.concat_batches(windows)
                    )

        short_scores_df = short_df.mapInArrow(
            score_batches, StructType([*short_df.drop("words").schema, *score_schema])
        )
        windows_df = _dealt_windows(long_df, cut).mapInArrow(
            infer, StructType([StructField("id", LongType()), *score_schema])
        )
        merged_df = windows_df.groupBy("id").agg(
            sort_array(collect_list(struct(*score_schema.names))).alias("windows")
        )
        merged_df = merged_df.select(
            "id",
            *(flatten(f"windows.{name}").alias(name) for name in score_schema.names),
        )
        return short_scores_df.unionByName(
            long_df.drop("words").join(merged_df.hint("merge"), "id")
        )

    def _run(
        self, texts: DataFrame, postprocess: Callable[..., pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Run inference and return the rows of `postprocess(windows, scores)`; `scores` has one row per tagged word."""
        cut, infer = self._steps(postprocess)
        short_df, long_df = _split_by_length(texts.select("id", "text"))
        short_results_df = short_df.mapInArrow(
            lambda batches: infer(cut(batches)), schema
        )
        return short_results_df.union(
            _dealt_windows(long_df, cut).mapInArrow(infer, schema)
        )

    def _steps(
        self, postprocess: Callable[..., pa.RecordBatch]
    ) -> tuple[_BatchTransform, _BatchTransform]:
        """Build two batch transforms: one splits `words` into windows, the other runs inference and `postprocess`."""
        runtime = self.folder.runtime(self._batch_size)
        overlap = self._overlap

        def split_into_windows(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for row in zip(batch["id"].to_pylist(), batch["words"])
            )
            windows = (
                (text_id, *window)
                for text_id, words in rows
                for window in _iter_windows(runtime, words.as_py(), overlap)
            )
            for window_batch in batched(windows, _MAX_ROWS_PER_BATCH):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(window_batch, pa.struct(_WINDOW_SCHEMA))
                )

        def infer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                postprocess(batch, _score_words(runtime, batch))
                for batch in _slice_batches(batches)
            )

        return split_into_windows, infer

    def write(self, folder: str) -> dict:
        return {
            **self.folder.write(folder),
            "overlap": self._overlap,
            "batch_size": self._batch_size,
        }

    @classmethod
    def read(cls, spark: SparkSession, folder: str, **settings) -> "OnnxTagger":
        return cls(spark, folder, **settings)


def _split_by_length(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the texts into short and long DataFrames, replacing `text` with `words`."""
    is_long = octet_length("text") > _LONG_TEXT_BYTES
    words = regexp_extract_all("text", lit(r"\P{IsWhite_Space}+"), 0).alias("words")
    return tuple(
        repartition_if_small(texts.where(predicate), "id").select(
            *key_columns(texts), words
        )
        for predicate in (~is_long, is_long)
    )


def _dealt_windows(texts: DataFrame, cut: _BatchTransform) -> DataFrame:
    """Split the texts into windows with `cut` and repartition the windows across tasks.

    Windows are several times larger than their source text, but the shuffle keeps a long text from causing task skew.
    """
    windows_df = texts.select("id", "words").mapInArrow(
        cut, from_arrow_schema(_WINDOW_SCHEMA)
    )
    return windows_df.repartition(
        get_shuffle_parallelism(texts.sparkSession), "id", col("places")[0]
    )


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _MAX_ROWS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _MAX_ROWS_PER_BATCH)
    )


def _iter_windows(runtime: Runtime, words: list[str], overlap: int) -> Iterator[tuple]:
    """Yield each window's token IDs, plus the first-token offsets, text positions and strings of the words it tags."""
    encoding = runtime.split(words)
    window_size = runtime.window_pieces
    token_ids, (word_positions, first_token_offsets) = encoding.ids, np.unique(
        np.array(encoding.word_ids, np.int32), return_index=True
    )
    starts = np.arange(0, max(len(token_ids) - overlap, 1), window_size - overlap)
    boundaries = [
        0,
        *np.searchsorted(first_token_offsets, starts[1:] + overlap // 2),
        len(first_token_offsets),
    ]
    for start, low, high in zip(starts, boundaries, boundaries[1:]):
        if low < high:
            positions = word_positions[low:high]
            yield token_ids[start : start + window_size], np.int32(
                first_token_offsets[low:high] - start
            ), positions, [words[i] for i in positions]


def _score_words(runtime: Runtime, windows: pa.RecordBatch) -> np.ndarray:
    scores = runtime.run(windows["pieces"].to_pylist(), pooled=False)
    return np.concatenate(
        [
            window_scores[offsets.values.to_numpy()]
            for window_scores, offsets in zip(scores, windows["firsts"])
        ]
    )


def _attach_window_scores(
    windows: pa.RecordBatch, scores: np.ndarray
) -> pa.RecordBatch:
    word_scores = pa.ListArray.from_arrays(
        np.arange(len(scores) + 1) * scores.shape[1], np.float32(scores).ravel()
    )
    window_scores = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(pc.list_value_length(windows["places"]))), word_scores
    )
    return windows.select(["id", "places", "words"]).append_column(
        "scores", window_scores
    )


def _merge_windows(texts: pa.RecordBatch, windows: pa.RecordBatch) -> pa.RecordBatch:
    """Append each text's concatenated window arrays, dropping texts with no windows.

    A window's `id` is the row index of its text in `texts`.
    """
    row_indices, first_window_indices = np.unique(
        windows["id"].to_numpy(), return_index=True
    )
    offsets = np.append(0, np.cumsum(pc.list_value_length(windows["places"])))[
        np.append(first_window_indices, len(windows))
    ]
    texts = texts.take(row_indices)
    for name in ("places", "words", "scores"):
        texts = texts.append_column(
            name, pa.ListArray.from_arrays(offsets, windows[name].flatten())
        )
    return texts


def _extract_entity_words(
    labels: list[str], windows: pa.RecordBatch, scores: np.ndarray
) -> pa.RecordBatch:
    """Return `(id, pos, word, tag)` for each word in the windows that is part of a named entity."""
    tags = pa.array(labels).take(scores.argmax(axis=1))
    ids = windows["id"].take(pc.list_parent_indices(windows["places"]))
    columns = {
        "id": ids,
        "pos": windows["places"].flatten(),
        "word": windows["words"].flatten(),
        "tag": tags,
    }
    return pa.record_batch(columns).filter(pc.not_equal(tags, OUTSIDE_TAG))


class OnnxEncoder:
    """A sentence encoder that splits a text's tokens into consecutive windows of the model's maximum input length.

    The embedding is the mean of the window vectors, weighted by token count; per-token outputs are mean-pooled first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_tokens: int | None = None,
        batch_size: int = BATCH_SIZE,
    ):
        self.folder = ModelFolder(spark, path, max_tokens)
        self._batch_size = batch_size

    @cached_property
    def identity(self) -> str:
        return self.folder.identity()

    def vector(self, text: Column) -> Column:
        """Compute each text's embedding without a shuffle, returning null for a text with no tokens."""
        runtime = self.folder.runtime(self._batch_size)

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for start in range(0, len(texts), _MAX_ROWS_PER_BATCH):
                    vectors = runtime.mean_outputs(
                        texts.slice(start, _MAX_ROWS_PER_BATCH).to_pylist()
                    )
                    yield pa.array(vectors, pa.list_(pa.float64()))

        # Mark the UDF nondeterministic so a downstream filter on the vector doesn't make the optimiser rerun the model.
        return arrow_udf(encode, "array<double>").asNondeterministic()(
            make_valid_utf8(text)
        )

    def embed(self, texts: DataFrame) -> DataFrame:
        """Replace the `text` column with its `embedding`."""
        keys = key_columns(texts)
        return repartition_if_small(texts, *keys).select(
            *keys, self.vector(col("text")).alias("embedding")
        )

    def write(self, folder: str) -> dict:
        return {**self.folder.write(folder), "batch_size": self._batch_size}

    @classmethod
    def read(cls, spark: SparkSession, folder: str, **settings) -> "OnnxEncoder":
        return cls(spark, folder, **settings)


def onnx_detector(
    spark: SparkSession, path: str, max_tokens: int | None = None, **options
) -> PretrainedDetector:
    """Build a language detector from a sequence classifier whose labels are language codes."""
    folder = ModelFolder(spark, path, max_tokens)
    runtime = folder.runtime(BATCH_SIZE)
    language_codes = folder.labels

    def detect(windows: list[list[str]]) -> Iterator[tuple[str, float]]:
        for scores in runtime.mean_outputs([" ".join(words) for words in windows]):
            if scores is None:
                yield UNDETERMINED, 0.0
            else:
                yield language_codes[scores.argmax()], float(
                    1 / np.exp(scores - scores.max()).sum()
                )

    return PretrainedDetector(lambda: detect, **options)
