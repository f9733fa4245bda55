"""An entity tagger trained on emails annotated with lists of entity names.

The listed names are matched against their email's text to give each word a BIO tag (beginning,
inside or outside of an entity). The model counts those tags by spelling, shape and context features,
so it generalises to unseen names.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from functools import cached_property
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    array_repeat,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    flatten,
    get,
    inline,
    lit,
    ln,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from mailmill.functions.text import words
from mailmill.models.labels import label_index, label_name, lookup_by_label
from mailmill.models.mentions import (
    OUTSIDE_TAG,
    content_fingerprint,
    drop_overlapped,
    merge_tags,
)
from mailmill.models.scoring import SCALE, build_weight_lookup
from mailmill.operators.entities import list_mentions
from mailmill.operators.joins import Lookup
from mailmill.operators.partitioning import (
    repartition_if_small,
    estimate_text_partitions,
)
from mailmill.schemas import ENTITY_TYPES
from mailmill.sources.scratch import Workspace, stage

# Pseudocount that smooths a feature's tag distribution towards its shape's, so rare features get little weight.
_SMOOTHING = 0.5
# Features are correlated, so their evidence is weighted by template: one shape, two spelling, seven context.
_FEATURE_WEIGHTS = (1.0, *[1.0] * 2, *[0.5] * 7)
# Text bytes per task for feature counting, and for tagging, which holds the features and weights in memory.
_BYTES_PER_COUNT = 16 << 20
_BYTES_PER_BLOCK = 4 << 20


class WordFeatureCounts(NamedTuple):
    """The `count` of training words by `shape`, tag (`label`), feature template (`kind`) and feature hash (`token`).

    Every word has exactly one feature of kind 0, which is also grouped by the `previous` word's tag.
    """

    counts: DataFrame
    common_words: DataFrame
    near_capitals: bool

    def words_by(self, first: str, second: str) -> dict[tuple[str, str], int]:
        """Return word counts grouped by two columns, such as shape and tag."""
        pair_counts = (
            self.counts.filter(col("kind") == 0).groupBy(first, second).sum("count")
        )
        return {(left, right): n for left, right, n in pair_counts.collect()}


class WordTagger:
    """Per-word tagger. `weights` has a row per tag and hashed feature; `common_words` are those seen in lower case.

    All words are scored by default. With `near_capitals`, only capitalised words and their neighbours are,
    which skips most of the work and suits data where names are never written in lower case.
    """

    def __init__(
        self,
        weights: DataFrame,
        common_words: DataFrame,
        log_priors: Mapping[str, float],
        near_capitals: bool = False,
    ):
        self.weights = weights
        self.near_capitals = near_capitals
        self.log_priors = dict(log_priors)
        self._common = _build_common_word_lookup(common_words)

    @classmethod
    def fit(
        cls, examples: DataFrame, near_capitals: bool = False, min_count: int = 1
    ) -> "WordTagger":
        """Fit on one `(id, text, loc, org, per)` row per email, keeping features seen at least `min_count` times."""
        with Workspace(examples.sparkSession) as workspace:
            return cls.from_labelled(
                count_word_features(examples, workspace, near_capitals), min_count
            )

    @classmethod
    def from_labelled(
        cls, feature_counts: WordFeatureCounts, min_count: int
    ) -> "WordTagger":
        """Fit log-ratio weights: shape against the tag priors, other features against the shape's tag distribution.

        Without conditioning on shape, every feature of a capitalised word would count the capitalisation again.
        """
        pair_counts = feature_counts.words_by("shape", "label")
        shapes, tags = (sorted({pair[axis] for pair in pair_counts}) for axis in (0, 1))
        crosstab = np.array(
            [pair_counts.get(pair, 0) for pair in product(shapes, tags)]
        ).reshape(len(shapes), len(tags))
        priors = dict(zip(tags, (crosstab.sum(axis=0) / crosstab.sum()).tolist()))
        shape_priors = (crosstab + list(priors.values())) / (
            crosstab.sum(axis=1, keepdims=True) + 1
        )

        tag_counts = array(
            *(
                F.sum(when(col("label") == tag, col("count")).otherwise(0))
                for tag in tags
            )
        )
        by_feature = feature_counts.counts.groupBy("shape", "kind", "token")
        counts = by_feature.agg(
            tag_counts.cast("array<bigint>").alias("counts"), F.sum("count").alias("n")
        )
        counts = stage(counts.filter(col("n") >= min_count))
        index, kind = col("index"), col("kind")
        shape_prior = lookup_by_label(
            label_index(col("shape"), shapes) * len(tags) + index, shape_priors.ravel()
        )
        tag_prob = (col("count") + _SMOOTHING * shape_prior) / (col("n") + _SMOOTHING)
        log_ratio = ln(
            tag_prob
            / when(kind == 0, lookup_by_label(index, priors.values())).otherwise(
                shape_prior
            )
        )
        weights = counts.select(
            "*", posexplode("counts").alias("index", "count")
        ).select(
            label_name(index, tags).alias("label"),
            "token",
            (lookup_by_label(kind, _FEATURE_WEIGHTS) * log_ratio).alias("weight"),
        )
        log_priors = {label: math.log(prior) for label, prior in priors.items()}
        return cls(
            weights,
            feature_counts.common_words,
            log_priors,
            feature_counts.near_capitals,
        )

    @property
    def tags(self) -> list[str]:
        return sorted(self.log_priors)

    @cached_property
    def identity(self) -> str:
        return f"words-{self.weights.agg(content_fingerprint(self.weights)).first()[0]}"

    def tag(self, texts: DataFrame) -> DataFrame:
        """Extract entity mentions from `(id, text)` rows."""
        scores = (
            col("totals")[i] + int(self.log_priors[tag] * SCALE)
            for i, tag in enumerate(self.tags)
        )
        scored = self.tag_scores(texts).withColumn(
            "totals", array(*scores).cast("array<bigint>")
        )
        best_tag = label_name(
            array_position("totals", array_max("totals")) - 1, self.tags
        )
        return merge_tags(
            scored.select("id", "pos", "word", best_tag.alias("tag")), mixed_types=True
        )

    def tag_scores(self, texts: DataFrame) -> DataFrame:
        """Return `(id, pos, word, totals)` with each word's summed feature weights per tag, excluding priors."""
        return self.text_scores(texts).select(
            "id", inline(arrays_zip("pos", "word", "totals"))
        )

    def text_scores(self, texts: DataFrame) -> DataFrame:
        """Return `tag_scores` as one row of arrays per text.

        Texts are hash-partitioned into one block per task, and each block is cogrouped with the weights of its
        distinct features. This avoids broadcasting the model or shuffling individual words, at any model size.
        """
        texts = texts.select("id", "text")
        n_blocks = estimate_text_partitions(texts, _BYTES_PER_BLOCK)
        common_flags = _collect_by_position(
            _find_common_word_positions(
                repartition_if_small(texts, "id"), self._common
            ),
            "is_common",
        )
        blocks = texts.join(common_flags, "id", "left").withColumn(
            "block", pmod(F.hash("id"), lit(n_blocks))
        )
        features = _extract_word_features(
            blocks.repartitionById(n_blocks, "block").distinct(), self.near_capitals
        ).drop("shape")
        block_tokens = features.select(
            col("block").alias("reader"), explode_outer("clues").alias("token")
        ).distinct()
        weights = block_tokens.join(
            build_weight_lookup(self.weights, self.tags).table.drop("is_known"), "token"
        )
        cogrouped = features.groupBy("block").cogroup(
            weights.repartitionById(n_blocks, "reader").groupBy("reader")
        )
        array_fields = "pos array<int>, word array<string>, totals array<array<bigint>>"
        return cogrouped.applyInArrow(
            _sum_feature_weights,
            f"id {texts.schema['id'].dataType.simpleString()}, {array_fields}",
        )

    def write(self, folder: str) -> dict:
        self.weights.write.parquet(f"{folder}/weights")
        self._common.table.write.parquet(f"{folder}/common_words")
        return {"log_priors": self.log_priors, "near_capitals": self.near_capitals}

    @classmethod
    def read(cls, spark: SparkSession, folder: str, **settings) -> "WordTagger":
        weights = spark.read.schema(
            "label string, token bigint, weight double"
        ).parquet(f"{folder}/weights")
        return cls(
            weights,
            spark.read.schema("lowered string").parquet(f"{folder}/common_words"),
            **settings,
        )


def _sum_feature_weights(rows: pa.Table, weights: pa.Table) -> pa.Table:
    """Sum the feature weights of a block's words, and return each text's words in order with their `totals`."""
    weight_columns = weights.drop_columns(["reader", "token"]).columns
    # The extra all-zero row is for features not seen in training.
    matrix = np.zeros((len(weights) + 1, len(weight_columns)), np.int64)
    for tag_index, column in enumerate(weight_columns):
        matrix[:-1, tag_index] = column.fill_null(0)
    weight_indices = pc.index_in(
        pc.list_flatten(rows["clues"]), weights["token"].combine_chunks()
    ).fill_null(len(weights))

    indexed = pa.table({"id": rows["id"], "row": np.arange(len(rows))}).take(
        pc.sort_indices(rows["pos"])
    )
    texts = indexed.group_by("id", use_threads=False).aggregate([("row", "list")])
    rows_by_text = texts["row_list"].combine_chunks()
    order = rows_by_text.flatten().to_numpy()
    scores = sum(
        matrix[indices]
        for indices in weight_indices.to_numpy().reshape(len(rows), -1)[order].T
    )
    columns = {
        name: rows[name].combine_chunks().take(order) for name in ("pos", "word")
    }
    columns["totals"] = pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * len(weight_columns), scores.ravel()
    )
    arrays = {
        name: pa.ListArray.from_arrays(rows_by_text.offsets, values)
        for name, values in columns.items()
    }
    return pa.table({"id": texts["id"], **arrays})


def count_word_features(
    examples: DataFrame, workspace: Workspace, near_capitals: bool = False
) -> WordFeatureCounts:
    """Tag each email's listed names and count word features. Features are staged in `workspace` only as counts."""
    examples = workspace.stage(repartition_if_small(examples, "id"))
    texts = examples.select("id", "text")
    vocabulary = _explode_words(texts).select(col("word").alias("lowered")).distinct()
    common_words = _build_common_word_lookup(
        stage(vocabulary.filter(col("lowered").rlike("^[a-z]")))
    )
    n_partitions = estimate_text_partitions(texts, _BYTES_PER_COUNT)
    # Co-partition all join inputs, or the joins would reshuffle the texts using the session's partition count.
    tagged = texts.repartition(n_partitions, "id")
    for name, positions in (
        ("is_common", _find_common_word_positions(texts, common_words)),
        ("tag", derive_word_tags(examples)),
    ):
        tagged = tagged.join(
            _collect_by_position(positions.repartition(n_partitions, "id"), name),
            "id",
            "left",
        )
    labelled = _extract_word_features(
        tagged, near_capitals, label=col("tag"), previous=_shift_array(col("tag"), -1)
    ).fillna(OUTSIDE_TAG)
    # Use an outer explode: an inner one makes the optimiser add a non-empty filter that hashes every feature again.
    features = labelled.select(
        "label", "previous", "shape", posexplode_outer("clues").alias("kind", "token")
    )
    features = features.withColumn("previous", when(col("kind") == 0, col("previous")))
    return WordFeatureCounts(
        workspace.stage(features.groupBy(*features.columns).count()),
        common_words.table,
        near_capitals,
    )


def _explode_words(texts: DataFrame) -> DataFrame:
    return texts.select("id", posexplode(words(col("text"))).alias("pos", "word"))


def _build_common_word_lookup(common_words: DataFrame) -> Lookup:
    return Lookup(
        common_words.select("lowered", lit(True).alias("is_common")), "lowered"
    )


def derive_word_tags(examples: DataFrame) -> DataFrame:
    """Return `(id, pos, tag)` for the words that are part of one of their email's listed names.

    Each row holds both an email's text and its names, so only the matched spans are shuffled.
    """

    def normalise_text(text: Column) -> Column:
        return array_join(words(text), " ")

    @arrow_udf(
        "array<struct<start_word: int, n_words: int, chunk: string, entity_type: string>>"
    )
    def find_spans(texts: pa.Array, names: pa.Array) -> pa.Array:
        fields = {
            "start_word": pa.int32(),
            "n_words": pa.int32(),
            "chunk": pa.string(),
            "entity_type": pa.string(),
        }
        return pa.array(
            map(_find_mention_spans, texts.to_pylist(), names.to_pylist()),
            pa.list_(pa.struct(fields)),
        )

    max_words = (
        list_mentions(examples.drop("text"))
        .agg(F.max(size(words(col("chunk")))))
        .first()[0]
        or 1
    )
    names = struct(
        *(
            transform(entity_type.lower(), normalise_text).alias(entity_type)
            for entity_type in ENTITY_TYPES
        )
    )
    matches = examples.select(
        "id", inline(find_spans(normalise_text(col("text")), names))
    )
    word_offset = explode(sequence(lit(0), col("n_words") - 1))
    mention_words = drop_overlapped(matches, max_words).withColumn("step", word_offset)
    tag = concat(when(col("step") == 0, "B-").otherwise("I-"), "entity_type")
    return mention_words.select(
        "id", (col("start_word") + col("step")).alias("pos"), tag.alias("tag")
    )


def _find_mention_spans(
    text: str | None, names: Mapping[str, list[str | None] | None]
) -> list[tuple[int, int, str, str]]:
    """Find all mentions of `names` (keyed by type), including overlaps. Text and names must be single-spaced.

    A name listed under several entity types gets the first type alphabetically.
    """
    type_by_name = {
        name: entity_type
        for entity_type in sorted(names, reverse=True)
        for name in names[entity_type] or ()
        if name
    }
    lengths_by_first_word = defaultdict(set)
    for name in type_by_name:
        lengths_by_first_word[name.partition(" ")[0]].add(name.count(" ") + 1)
    tokens = (text or "").split()
    return [
        (start, n_words, chunk, type_by_name[chunk])
        for start, first_word in enumerate(tokens)
        if first_word in lengths_by_first_word
        for n_words in lengths_by_first_word[first_word]
        if start + n_words <= len(tokens)
        and (chunk := " ".join(tokens[start : start + n_words])) in type_by_name
    ]


def _collect_by_position(rows: DataFrame, name: str) -> DataFrame:
    """Collect column `name` into one array per `id`, indexed by `pos`, with gaps filled by nulls."""
    typed_null = lit(None).cast(rows.schema[name].dataType)

    def pad_entry(entry: Column, index: Column) -> Column:
        gap = entry["pos"] - coalesce(get("entries", index - 1)["pos"], lit(-1)) - 1
        return concat(
            array_repeat(typed_null, gap),
            array_repeat(entry[name], (gap >= 0).cast("int")),
        )

    collected = rows.groupBy("id").agg(
        sort_array(collect_list(struct("pos", name))).alias("entries")
    )
    return collected.select("id", flatten(transform("entries", pad_entry)).alias(name))


def _shift_array(items: Column, offset: int) -> Column:
    """Shift an array so that index i holds `items[i + offset]`. Any negative offset is treated as -1."""
    return (
        concat(array(lit(None)), items)
        if offset < 0
        else F.slice(items, offset + 1, size(items))
    )


def _is_capitalised(word: Column) -> Column:
    return F.ascii(word).between(ord("A"), ord("Z"))


def _find_common_word_positions(texts: DataFrame, common_words: Lookup) -> DataFrame:
    """Return `(id, pos, is_common)` for the capitalised words that were also seen in lower case."""
    capitalised = (
        _explode_words(texts)
        .filter(_is_capitalised(col("word")))
        .withColumn("lowered", lower("word"))
    )
    return common_words.join(capitalised, spread_by=["id", "pos"]).select(
        "id", "pos", "is_common"
    )


def _word_shape(word: Column, is_common: Column) -> Column:
    return (
        when(word.isNull(), "edge")
        .when(
            ~_is_capitalised(word),
            when(F.ascii(word) <= ord("9"), "digits").otherwise("lower"),
        )
        .when(F.length(word) == 1, "Initial")
        .when(is_common, "Common")
        .when(word == upper(word), "Upper")
        .otherwise("Rare")
    )


def _extract_word_features(
    texts: DataFrame, near_capitals: bool, **others: Column
) -> DataFrame:
    """Return one row per word with its `pos`, `word`, `shape` and hashed features (`clues`).

    With `near_capitals`, only capitalised words and their neighbours are returned. `texts` must have `is_common`.
    Each word also gets its text's non-array columns and the element at its position in each array in `others`.
    Neighbours come from shifted arrays, which avoids a shuffle or sort.
    """
    keys = [
        name
        for name, dtype in texts.dtypes
        if name != "text" and not dtype.startswith("array")
    ]
    tokenised = texts.withColumn("word", words(col("text")))
    tokenised = tokenised.withColumn(
        "shape", zip_with("word", coalesce("is_common", array()), _word_shape)
    )
    arrays = {
        "word": col("word"),
        "shape": col("shape"),
        "word_beyond": _shift_array(col("word"), 2),
        **others,
    }
    for name, (side, offset) in product(
        ("word", "shape"), (("before", -1), ("after", 1))
    ):
        arrays[f"{name}_{side}"] = _shift_array(col(name), offset)
    zipped = arrays_zip(
        *(coalesce(items, array()).alias(name) for name, items in arrays.items())
    )
    rows = (
        tokenised.select(*keys, posexplode(zipped))
        .select(*keys, "pos", "col.*")
        .filter(col("word").isNotNull())
    )
    context = rows.fillna("$", ["word_before", "word_after", "word_beyond"])
    context = context.fillna("edge", ["shape_before", "shape_after"])

    def suffix(name: str, length: int) -> Column:
        return F.right(name, lit(length))

    templates = (
        ("shape",),
        ("word",),
        ("shape", suffix("word", 3)),
        ("shape", "word_before"),
        ("shape", "word_after"),
        ("shape_before", "shape", "shape_after"),
        ("shape", "shape_before", suffix("word_before", 2)),
        ("shape", "shape_after", suffix("word_after", 2)),
        ("shape", "shape_after", "word_beyond"),
        ("shape_before", "shape", "shape_after", suffix("word", 2)),
    )
    features = array(
        *(xxhash64(lit(index), *template) for index, template in enumerate(templates))
    )
    is_candidate = lit(not near_capitals)
    for name in ("shape_before", "shape", "shape_after"):
        is_candidate |= col(name).isin("Initial", "Common", "Upper", "Rare")
    return context.filter(is_candidate).select(
        *keys, *others, "pos", "word", "shape", features.alias("clues")
    )
