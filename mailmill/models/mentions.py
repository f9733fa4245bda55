"""Shared helpers for entity taggers. Every tagger returns `(id, start_word, n_words, chunk, entity_type)`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    format_string,
    lag,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    substr,
    when,
    xxhash64,
)

from mailmill.functions.arrays import collect_in_order
from mailmill.functions.text import words
from mailmill.models.features import word_windows
from mailmill.schemas import ENTITY_TYPES

MENTION_COLUMNS = ("id", "start_word", "n_words", "chunk", "entity_type")
OUTSIDE_TAG = "O"

_WORDS_PER_WINDOW = 512


def phrase_starts(texts: DataFrame, max_words: int) -> DataFrame:
    """Return one row per word (`head`), with its index (`start_word`) and up to `max_words` words from it (`ahead`)."""
    windows_df = word_windows(
        texts, words(col("text")), _WORDS_PER_WINDOW, max_words - 1
    )
    words_without_context = F.slice(
        "words", col("start") - col("offset") + 1, _WORDS_PER_WINDOW
    )
    starts_df = windows_df.select(
        "*", posexplode(words_without_context).alias("pos", "head")
    )
    start_word = col("start") + col("pos")
    lookahead = F.slice("words", start_word - col("offset") + 1, max_words)
    return starts_df.select(
        "id", start_word.alias("start_word"), "head", lookahead.alias("ahead")
    )


def lookahead_phrase() -> Column:
    """Concatenate the first `n_words` of `ahead` into a phrase, or return null if too few words remain."""
    return when(
        size("ahead") >= col("n_words"), array_join(F.slice("ahead", 1, "n_words"), " ")
    )


def drop_overlapped(matches: DataFrame, max_words: int) -> DataFrame:
    """Drop matches that overlap a longer match or an earlier match of the same length."""
    start = col("start_word")
    length = col("n_words")

    def takes_precedence(other: Column) -> Column:
        overlaps = (other["start_word"] < start + length) & (
            start < other["start_word"] + other["n_words"]
        )
        return overlaps & (
            (other["n_words"] > length)
            | ((other["n_words"] == length) & (other["start_word"] < start))
        )

    overlap_window = (
        Window.partitionBy("id")
        .orderBy("start_word")
        .rangeBetween(1 - max_words, max_words - 1)
    )
    candidates_df = matches.withColumn(
        "rivals", collect_list(struct("start_word", "n_words")).over(overlap_window)
    )
    return candidates_df.filter(~exists("rivals", takes_precedence)).select(
        *MENTION_COLUMNS
    )


def merge_tags(tagged_words: DataFrame, mixed_types: bool = False) -> DataFrame:
    """Merge `(id, pos, word, tag)` rows with BIO tags, such as B-PER and I-PER, into mentions.

    An I- tag extends a mention of the same type that ends at the previous word; otherwise it starts a new one.
    With `mixed_types`, it extends a mention of any type and the last word determines the entity type:
    "Ada Marsh Bank" takes the type of "Bank".
    """
    entity_words_df = tagged_words.withColumn(
        "entity_type", substr("tag", lit(3))
    ).filter(col("entity_type").isin(*ENTITY_TYPES))
    position_window = Window.partitionBy("id").orderBy("pos")
    is_continuation = col("tag").startswith("I-") & (
        lag("pos").over(position_window) == col("pos") - 1
    )
    if not mixed_types:
        is_continuation &= lag("entity_type").over(position_window) == col(
            "entity_type"
        )
    return (
        entity_words_df.withColumn(
            "beginning", when(is_continuation, None).otherwise(col("pos"))
        )
        .withColumn("start_word", F.max("beginning").over(position_window))
        .groupBy("id", "start_word")
        .agg(
            count("*").cast("int").alias("n_words"),
            array_join(collect_in_order("word", "pos"), " ").alias("chunk"),
            max_by("entity_type", "pos").alias("entity_type"),
        )
    )


def content_fingerprint(table: DataFrame) -> Column:
    """Return an aggregate expression that hashes a model table's content, independent of row order."""
    return format_string(
        "%dx%016x", count("*"), coalesce(bit_xor(xxhash64(*table.columns)), lit(0))
    )
