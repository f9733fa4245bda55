"""Reports on archive contents and analysis coverage."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    grouping_id,
    inline,
    length,
    lit,
    percentile_approx,
    row_number,
    sort_array,
    struct,
    unix_micros,
)

from mailmill.functions.dates import utc_month
from mailmill.functions.hashing import digest
from mailmill.functions.paths import folder_of, mailbox_of
from mailmill.operators.views import enriched_emails, deduplicate_by_id, with_spam_flag

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of each table, with its position, data type, row count and null count."""

    def describe(name: str, table: DataFrame) -> DataFrame:
        column_stats = (
            struct(
                lit(name).alias("table_name"),
                lit(field.name).alias("column_name"),
                lit(position).alias("position"),
                lit(field.dataType.simpleString()).alias("data_type"),
                count("*").alias("n_rows"),
                (count("*") - count(field.name)).alias("n_nulls"),
            )
            for position, field in enumerate(table.schema, 1)
        )
        return table.agg(array(*column_stats).alias("columns")).select(
            inline("columns")
        )

    return reduce(
        DataFrame.union, (describe(name, table) for name, table in tables.items())
    )


def language_counts(language: DataFrame) -> DataFrame:
    """Count emails per language code, ranked by descending count."""
    counts = (
        deduplicate_by_id(language).groupBy("lang").agg(count("*").alias("n_emails"))
    )
    # An unpartitioned window is safe here: there is only one row per language code.
    position = row_number().over(
        Window.orderBy(desc("n_emails"), asc_nulls_last("lang"))
    )
    return counts.select(position.alias("position"), "lang", "n_emails").orderBy(
        "position"
    )


def analysis_coverage(
    emails: DataFrame, language: DataFrame, flags: DataFrame, entities: DataFrame
) -> DataFrame:
    """Count emails per UTC month: in total, with a result from each analysis, and not processed by any."""
    coverage_flags = [
        language.select("id", col("lang").isNotNull().alias("has_lang")),
        flags.select("id", col("is_spam").isNotNull().alias("has_flag")),
        entities.select("id", lit(True).alias("has_entities")),
    ]
    return (
        enriched_emails(emails.select("id", "sent_at"), coverage_flags)
        .groupBy(utc_month(col("sent_at")).alias("sent_month"))
        .agg(
            count("*").alias("n_emails"),
            count_if("has_lang").alias("n_language"),
            count_if("has_flag").alias("n_flagged"),
            count_if("has_entities").alias("n_entities"),
            count_if(coalesce("has_lang", "has_flag", "has_entities").isNull()).alias(
                "n_untouched"
            ),
        )
    )


def body_length_quantiles(
    emails: DataFrame, language: DataFrame, length_threshold: int
) -> DataFrame:
    """Return approximate body length percentiles per language, and the exact count above `length_threshold`."""
    lengths = emails.filter(col("body").isNotNull()).select(
        "id", length("body").alias("length")
    )
    percentiles = percentile_approx("length", list(QUANTILES.values()))
    return (
        enriched_emails(lengths, [language])
        .groupBy(coalesce("lang", lit("none")).alias("lang"))
        .agg(
            count("*").alias("n_emails"),
            count_if(col("length") > length_threshold).alias("n_cut"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def mailbox_summary(emails: DataFrame, flags: DataFrame) -> DataFrame:
    """Count emails, files, body characters and spam per folder, with mailbox subtotals and a grand total."""
    measures = ("n_emails", "n_files", "body_chars", "n_spam")

    def sum_measures() -> list[Column]:
        return [coalesce(F.sum(name), lit(0)).alias(name) for name in measures]

    email_stats = with_spam_flag(
        emails.select("id", "filepath", length("body").alias("length")), flags
    )
    # Each path belongs to one folder, so pre-aggregating by path makes the distinct file count additive.
    file_stats = email_stats.groupBy("filepath").agg(
        count("*").alias("n_emails"),
        col("filepath").isNotNull().cast("bigint").alias("n_files"),
        F.sum("length").alias("body_chars"),
        count_if("is_spam").alias("n_spam"),
    )
    path = col("filepath")
    with_folders = file_stats.withColumns(
        {"mailbox": coalesce(mailbox_of(path), lit("")), "folder": folder_of(path)}
    )
    # A rollup of empty input has no grand total, so add a zero-count row that survives only in that total.
    zero_row = emails.sparkSession.range(1, numPartitions=1).select(
        lit(0).cast("bigint").alias("n_emails")
    )
    levels = array(*map(lit, ("folder", "mailbox", None, "all")))
    return (
        with_folders.unionByName(zero_row, allowMissingColumns=True)
        .rollup("mailbox", "folder")
        .agg(levels[grouping_id()].alias("level"), *sum_measures())
        .filter((col("n_emails") > 0) | (col("level") == "all"))
        .fillna({"mailbox": "*", "folder": "*"})
        .select("level", "mailbox", "folder", *measures)
    )


def message_custodians(emails: DataFrame) -> DataFrame:
    """Return one row per distinct message, with its minimum id and the mailboxes that hold a copy.

    Messages are deduplicated by content hash. Copies are pre-aggregated per file to limit skew, so
    the task that handles a mass mailing receives a list of mailboxes rather than every email.
    """
    message_hash = digest(
        col("sender"), unix_micros("sent_at"), col("subject"), col("body")
    )
    copies_per_file = (
        emails.select("id", "filepath", message_hash.alias("message"))
        .groupBy("message", "filepath")
        .agg(F.min("id").alias("id"), count("*").alias("n_rows"))
    )
    return (
        copies_per_file.groupBy("message")
        .agg(
            F.min("id").alias("id"),
            F.sum("n_rows").alias("n_rows"),
            count("filepath").alias("n_files"),
            sort_array(collect_set(mailbox_of(col("filepath")))).alias("mailboxes"),
        )
        .drop("message")
    )
