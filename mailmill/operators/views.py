"""Joins, filters and SQL views over emails and their analysis tables."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    exists,
    lit,
    lower,
    size,
)

from mailmill.functions.arrays import bind
from mailmill.functions.text import truncate_text, tokens


def deduplicate_by_id(analysis: DataFrame) -> DataFrame:
    """Keep one row per id. Retried writes can duplicate an analysis row, but the duplicates are identical."""
    return analysis.dropDuplicates(["id"])


def enriched_emails(
    emails: DataFrame, analyses: Iterable[DataFrame], how: str = "left"
) -> DataFrame:
    """Join emails to each analysis table. A left join leaves nulls for emails not yet analysed.

    Every join key is `id`, so the emails are shuffled once regardless of the number of analyses.
    """
    for analysis in analyses:
        emails = emails.join(deduplicate_by_id(analysis), "id", how)
    return emails


def spam_ids(flags: DataFrame) -> DataFrame:
    """Return one row per id flagged as spam, usually a small fraction of the flag table."""
    return deduplicate_by_id(flags.filter("is_spam"))


def with_spam_flag(emails: DataFrame, flags: DataFrame) -> DataFrame:
    """Add `is_spam`, defaulting to false when the flag is null or missing."""
    return emails.join(spam_ids(flags), "id", "left").fillna({"is_spam": False})


def without_spam(emails: DataFrame, flags: DataFrame) -> DataFrame:
    """Filter out emails flagged as spam, keeping those with a null or missing flag."""
    return emails.join(spam_ids(flags), "id", "left_anti")


def text_input(emails: DataFrame, max_chars: int | None = None) -> DataFrame:
    """Return the `(id, text)` input for all analyses, where `text` is the body, optionally truncated to `max_chars`."""
    return emails.select("id", truncate_text(col("body"), max_chars).alias("text"))


def filter_by_sender(emails: DataFrame, senders: Sequence[str]) -> DataFrame:
    """Return the emails whose sender exactly matches one of `senders`.

    The predicate is pushed down to the Parquet scan, so a store compacted by sender skips most of its data.
    """
    return emails.filter(col("sender").isin(list(senders)))


def search_emails(
    emails: DataFrame,
    language: DataFrame,
    flags: DataFrame,
    entities: DataFrame,
    *,
    any_word: Sequence[str],
    sent_from: datetime,
    sent_before: datetime,
    lang: str,
    organisation: str,
) -> DataFrame:
    """Find non-spam emails in a date range and language that mention `organisation` and contain any keyword.

    `n_hits` counts keyword occurrences in the subject and body. Every table is filtered before it is
    joined, and bodies are dropped before the first shuffle.
    """
    keywords = [word.lower() for word in any_word]
    text = concat_ws(" ", "subject", "body")
    n_hits = size(F.filter(tokens(text), lambda token: token.isin(keywords)))
    hits = (
        emails.filter((col("sent_at") >= sent_from) & (col("sent_at") < sent_before))
        .filter(_contains_any(lower(text), keywords))
        .select("id", "sent_at", "sender", "subject", n_hits.alias("n_hits"))
        .filter(col("n_hits") > 0)
    )
    org_matches = deduplicate_by_id(
        entities.filter(array_contains("org", organisation)).select("id", "per")
    )
    lang_matches = deduplicate_by_id(language.filter(col("lang") == lang))
    return without_spam(
        hits.join(org_matches, "id").join(lang_matches, "id", "left_semi"), flags
    )


def _contains_any(text: Column, substrings: Sequence[str]) -> Column:
    """Check whether `text` contains any substring. This cheap prefilter avoids tokenising most texts."""
    return bind(text, lambda value: exists(lit(list(substrings)), value.contains))


def register_views(dataframes: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view named after its key."""
    for name, df in dataframes.items():
        df.createOrReplaceTempView(name)


def query_views(
    spark: SparkSession, query: str, dataframes: Mapping[str, DataFrame]
) -> DataFrame:
    """Register the DataFrames as temporary views and run a Spark SQL `query` against them."""
    register_views(dataframes)
    return spark.sql(query)
