"""Aggregate reports on spam flags. Ratio denominators include both classified and unclassified emails."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    try_divide,
    when,
)

from mailmill.functions.addresses import address_of, extract_domain, recipient_addresses
from mailmill.operators.views import deduplicate_by_id, with_spam_flag


def _spam_ratio() -> Column:
    return try_divide("n_spam", "n_emails").alias("ratio")


def spam_ratio(flags: DataFrame) -> DataFrame:
    """Return one row with the counts of analysed, spam and unclassified emails, and the spam ratio."""
    counts = deduplicate_by_id(flags).agg(
        count("*").alias("n_emails"),
        count_if("is_spam").alias("n_spam"),
        count_if(col("is_spam").isNull()).alias("n_unknown"),
    )
    return counts.select("*", _spam_ratio())


def spam_ratio_by_domain(emails: DataFrame, flags: DataFrame) -> DataFrame:
    """Return email, sender and spam counts and the spam ratio per sender domain.

    Senders without an address are grouped under the domain ''.
    """
    by_sender = (
        with_spam_flag(emails.select("id", "sender"), flags)
        .groupBy(address_of(col("sender")).alias("address"))
        .agg(count("*").alias("n_emails"), count_if("is_spam").alias("n_spam"))
    )
    by_domain = by_sender.groupBy(
        coalesce(extract_domain(col("address")), lit("")).alias("sender_domain")
    ).agg(
        F.sum("n_emails").alias("n_emails"),
        count("address").alias("n_senders"),
        F.sum("n_spam").alias("n_spam"),
    )
    return by_domain.select("*", _spam_ratio())


def recipient_exposure(emails: DataFrame, flags: DataFrame) -> DataFrame:
    """Return email and spam counts, the spam ratio and the number of distinct spam senders per recipient."""
    parsed = emails.select(
        "id",
        address_of(col("sender")).alias("sender"),
        recipient_addresses().alias("recipients"),
    )
    spammer = when(col("is_spam"), col("sender")).alias("spammer")
    deliveries = with_spam_flag(parsed, flags).select(
        explode_outer("recipients").alias("address"), "is_spam", spammer
    )
    by_spammer = (
        deliveries.filter(col("address").isNotNull())
        .groupBy("address", "spammer")
        .agg(count("*").alias("n_emails"), count_if("is_spam").alias("n_spam"))
    )
    totals = by_spammer.groupBy("address").agg(
        F.sum("n_emails").alias("n_emails"),
        F.sum("n_spam").alias("n_spam"),
        count("spammer").alias("n_spam_senders"),
    )
    return totals.select(
        "address", "n_emails", "n_spam", _spam_ratio(), "n_spam_senders"
    )


def count_flag_changes(old_flags: DataFrame, new_flags: DataFrame) -> DataFrame:
    """Count emails per `(old_flag, new_flag)` pair, with the smallest id as an example."""

    def to_labels(flags: DataFrame, output_col: str) -> DataFrame:
        label = (
            when(col("is_spam"), "spam")
            .when(~col("is_spam"), "ham")
            .otherwise("unknown")
        )
        return flags.select("id", label.alias(output_col))

    joined = to_labels(new_flags, "new_flag").join(
        to_labels(deduplicate_by_id(old_flags), "old_flag"), "id", "left"
    )
    return (
        joined.fillna({"old_flag": "missing"})
        .groupBy("old_flag", "new_flag")
        .agg(count("*").alias("n_emails"), F.min("id").alias("first_id"))
    )
