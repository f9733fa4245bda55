"""Text feature extraction. Saved models record their preprocessor to keep training and inference consistent."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    explode_outer,
    flatten,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
)

from mailmill.functions.arrays import bind
from mailmill.functions.text import natural_words, tokens
from mailmill.operators.partitioning import repartition_if_small


def _trigrams(text: Column) -> Column:
    def extract_word_trigrams(word: Column) -> Column:
        padded = concat(lit(" "), word, lit(" "))
        return regexp_extract_all(padded, lit("(?=(...))"), 1)

    return flatten(
        transform(array_distinct(natural_words(text)), extract_word_trigrams)
    )


PREPROCESSORS: dict[str, Callable[[Column], Column]] = {
    "tokens": tokens,
    "words": natural_words,
    "trigrams": _trigrams,
}


def key_columns(texts: DataFrame) -> list[str]:
    """Return all columns except `text`. They identify a text and pass through a model unchanged."""
    return [name for name in texts.columns if name != "text"]


def assemble_documents(texts: DataFrame) -> DataFrame:
    """Replace `text` with `tokens` and token counts, using the same tokenizer as the word-based models."""
    keys = key_columns(texts)
    documents_df = repartition_if_small(texts, *keys).select(
        *keys, tokens(coalesce("text", lit(""))).alias("tokens")
    )
    return documents_df.withColumns(
        {"n_tokens": F.size("tokens"), "n_distinct": F.size(array_distinct("tokens"))}
    )


def explode_tokens(
    texts: DataFrame, preparation: str = "tokens", distinct: bool = True
) -> DataFrame:
    """Return one row per text and `token`. A text with no tokens yields one row with a null token."""
    keys = key_columns(texts)
    token_array = PREPROCESSORS[preparation](col("text"))
    token = explode_outer(
        array_distinct(token_array) if distinct else token_array
    ).alias("token")
    return repartition_if_small(texts, *keys).select(*keys, token)


def word_windows(
    texts: DataFrame, words: Column, size: int, context_size: int = 0
) -> DataFrame:
    """Split each text's `words` into windows of `size`, plus `context_size` context words on each side.

    `start` is the index in the text of the window's first word, excluding context. `offset` is the index
    of the first element of the output `words`, including context. Context aside, every word belongs to
    exactly one window. Texts with no words produce no rows.
    """

    def build_windows(all_words: Column) -> Column:
        def build_window(start: Column) -> Column:
            offset = greatest(start - context_size, lit(0))
            window_words = F.slice(
                all_words, offset + 1, start + size + context_size - offset
            )
            return struct(
                start.alias("start"),
                offset.alias("offset"),
                window_words.alias("words"),
            )

        return when(
            F.size(all_words) > 0,
            transform(sequence(lit(0), F.size(all_words) - 1, lit(size)), build_window),
        )

    keys = key_columns(texts)
    return repartition_if_small(texts, *keys).select(
        *keys, inline(bind(words, build_windows))
    )
