"""Sender and recipient aggregations. Both are compared by address, ignoring case and display name."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode_outer,
    flatten,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
)

from mailmill.functions.addresses import (
    address_of,
    extract_addresses,
    recipient_addresses,
)
from mailmill.functions.arrays import bind
from mailmill.functions.dates import utc_month
from mailmill.operators.views import enriched_emails, with_spam_flag
from mailmill.schemas import RECIPIENT_COLUMNS

# 2^14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def _sender_address() -> Column:
    return address_of(col("sender"))


def deliveries(emails: DataFrame) -> DataFrame:
    """Return one `(sender, recipient)` row per email and distinct recipient, with null for a missing address."""
    senders = emails.withColumn("sender", _sender_address())
    return senders.select(
        "sender", explode_outer(recipient_addresses()).alias("recipient")
    )


def build_weighted_edges(emails: DataFrame) -> DataFrame:
    """Return `(source, target, weight)` edges weighted by email count, excluding self-loops."""
    is_not_self_loop = col("sender") != col("recipient")
    # Counting before the filter keeps Spark from evaluating each address twice.
    pairs = (
        deliveries(emails)
        .groupBy("sender", "recipient")
        .agg(count_if(is_not_self_loop).alias("weight"))
    )
    return pairs.filter(col("weight") > 0).toDF("source", "target", "weight")


def correspondent_edges(emails: DataFrame) -> DataFrame:
    """Return total and To/Cc/Bcc email counts, last sent time and a `mutual` flag per sender and recipient."""

    def tag_recipients(addresses: Column, field: str) -> Column:
        return transform(
            addresses,
            lambda address: struct(
                address.alias("recipient"), lit(field).alias("field")
            ),
        )

    def build_entries(address_lists: Column) -> Column:
        field_entries = (
            tag_recipients(address_lists[index], field)
            for index, field in enumerate(RECIPIENT_COLUMNS)
        )
        return concat(
            tag_recipients(array_distinct(flatten(address_lists)), "any"),
            *field_entries,
        )

    address_lists = array(
        *(extract_addresses(col(name)) for name in RECIPIENT_COLUMNS.values())
    )
    edges = (
        emails.withColumn("sender", _sender_address())
        .filter(col("sender").isNotNull())
        .select("sender", "sent_at", inline(bind(address_lists, build_entries)))
        .groupBy("sender", "recipient")
        .agg(
            count_if(col("field") == "any").alias("n_emails"),
            *(
                count_if(col("field") == field).alias(f"n_{field}")
                for field in RECIPIENT_COLUMNS
            ),
            F.max("sent_at").alias("last_sent"),
        )
    )
    pair_window = Window.partitionBy(
        least("sender", "recipient"), greatest("sender", "recipient")
    )
    return edges.withColumn(
        "mutual",
        (count("*").over(pair_window) == 2) | (col("sender") == col("recipient")),
    )


def sender_profiles(
    emails: DataFrame, language: DataFrame, flags: DataFrame
) -> DataFrame:
    """Return email, distinct recipient and spam counts, active period and main language per sender address."""
    sent = emails.select("id", "sent_at", _sender_address().alias("address")).filter(
        col("address").isNotNull()
    )
    by_language = (
        with_spam_flag(enriched_emails(sent, [language]), flags)
        .groupBy("address", "lang")
        .agg(
            count("*").alias("n_emails"),
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
            count_if("is_spam").alias("n_spam"),
        )
    )
    language_sort_key = when(col("lang").isNotNull(), struct(-col("n_emails"), "lang"))
    profiles = by_language.groupBy("address").agg(
        F.sum("n_emails").alias("n_emails"),
        F.min("first_sent").alias("first_sent"),
        F.max("last_sent").alias("last_sent"),
        F.sum("n_spam").alias("n_spam"),
        F.min(language_sort_key)["lang"].alias("main_lang"),
    )
    by_sender = deliveries(emails).groupBy(col("sender").alias("address"))
    recipient_counts = by_sender.agg(count_distinct("recipient").alias("n_recipients"))
    return profiles.join(recipient_counts, "address").select(
        "address",
        "n_emails",
        "first_sent",
        "last_sent",
        "n_recipients",
        "n_spam",
        "main_lang",
    )


def distinct_correspondents(emails: DataFrame) -> DataFrame:
    """Estimate distinct senders and recipients per UTC month, with an 'all' row for the whole table.

    Each task shuffles one HyperLogLog sketch per month, and the monthly sketches are merged for the total.
    """
    mail = emails.withColumns(
        {"sent_month": utc_month(col("sent_at")), "sender": _sender_address()}
    )
    exploded = mail.select(
        "sent_month",
        "sender",
        posexplode_outer(recipient_addresses()).alias("pos", "recipient"),
    )
    is_first = coalesce("pos", lit(0)) == 0
    monthly = exploded.groupBy("sent_month").agg(
        count_if(is_first).alias("n_emails"),
        hll_sketch_agg(when(is_first, col("sender")), HLL_LG_CONFIG_K).alias("senders"),
        hll_sketch_agg("recipient", HLL_LG_CONFIG_K).alias("recipients"),
    )
    overall = monthly.agg(
        lit("all").alias("sent_month"),
        coalesce(F.sum("n_emails"), lit(0)).alias("n_emails"),
        hll_union_agg("senders").alias("senders"),
        hll_union_agg("recipients").alias("recipients"),
    )
    estimates = (
        hll_sketch_estimate(name).alias(f"n_{name}")
        for name in ("senders", "recipients")
    )
    return monthly.union(overall).select("sent_month", "n_emails", *estimates)
