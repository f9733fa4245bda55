"""Email threading, reply matching and burst detection that tolerate skewed subjects and senders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bitwise_not,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from mailmill.functions.addresses import address_of, extract_addresses
from mailmill.functions.arrays import bind
from mailmill.functions.dates import SECONDS_PER_DAY
from mailmill.functions.hashing import digest
from mailmill.functions.text import base_subject, is_reply
from mailmill.operators.ordering import number_rows, running
from mailmill.operators.partitioning import get_shuffle_parallelism

THREAD_GAP_SECONDS = 14 * SECONDS_PER_DAY
BURST_GAP_SECONDS = 600
PERIOD_SECONDS = 7 * SECONDS_PER_DAY
ROWS_PER_BLOCK = 1000
_MICROS_PER_SECOND = 1_000_000


def _with_topic_and_time(emails: DataFrame) -> DataFrame:
    """Add `topic`, a hash of the base subject (null if empty), and `time`, in epoch microseconds."""
    topic = bind(
        base_subject(col("subject")),
        lambda subject: when(subject != "", digest(subject)),
    )
    return emails.withColumns({"topic": topic, "time": unix_micros("sent_at")})


def _time_bucket(micros_col: str, bucket_seconds: int) -> Column:
    """Round a microsecond timestamp down to a multiple of `bucket_seconds`."""
    width = bucket_seconds * _MICROS_PER_SECOND
    return col(micros_col) - pmod(micros_col, lit(width))


def _sessionise(
    spans: DataFrame, keys: list[str], order_col: str, gap_seconds: int
) -> DataFrame:
    """Add a `session` number that increments when `start` is more than `gap_seconds` after every earlier `end`."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_session = col("start") - last_end > gap_seconds * _MICROS_PER_SECOND
    return (
        spans.withColumn("opens", is_new_session)
        .withColumn("session", count_if("opens").over(window))
        .drop("opens")
    )


def subject_threads(
    emails: DataFrame,
    gap_seconds: int = THREAD_GAP_SECONDS,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Group emails into threads by base subject, starting a new thread after a gap over `gap_seconds`.

    Emails are ranked globally and pre-aggregated into time buckets too short to contain such a gap.
    Window functions run on these aggregates rather than on individual emails, which avoids skew when
    many emails share a subject or timestamp. An email without a date or subject forms its own thread.
    """
    ranked = number_rows(
        _with_topic_and_time(emails).select("topic", "time", "id"),
        ["topic", "time", "id"],
        "rank",
    )
    can_thread = col("topic").isNotNull() & col("time").isNotNull()
    singletons = ranked.filter(~can_thread).select("id", col("id"), lit(1), lit(1))

    bucket_keys = ["topic", "slice", "block"]
    # Salt by blocks of consecutive ranks to spread a hot time bucket across tasks.
    salt = floor(col("rank") / rows_per_block) % get_shuffle_parallelism(
        emails.sparkSession
    )
    bucketed = ranked.filter(can_thread).withColumns(
        {"slice": _time_bucket("time", gap_seconds), "block": salt}
    )
    bucket_stats = bucketed.groupBy(*bucket_keys).agg(
        F.min("rank").alias("first_rank"),
        min_by("id", "rank").alias("first_id"),
        count("*").alias("size"),
        F.min("time").alias("start"),
        F.max("time").alias("end"),
    )
    thread_window = Window.partitionBy("topic", "session")
    threads = _sessionise(bucket_stats, ["topic"], "first_rank", gap_seconds).select(
        *bucket_keys,
        min_by("first_id", "first_rank").over(thread_window).alias("thread_id"),
        F.min("first_rank").over(thread_window).alias("thread_rank"),
        F.sum("size").over(thread_window).alias("thread_size"),
    )
    position = (col("rank") - col("thread_rank") + 1).alias("position")
    return (
        bucketed.join(threads, bucket_keys)
        .select("id", "thread_id", position, "thread_size")
        .union(singletons)
    )


def reply_times(emails: DataFrame) -> DataFrame:
    """Match each reply to the latest earlier email with the same base subject sent by one of its recipients.

    This is an as-of join: emails and replies are sorted together by subject, address and time, and each
    reply takes the last email before it. Sorting avoids the quadratic number of pairs in a self-join.
    """
    sent_event = struct(
        address_of(col("sender")).alias("address"), lit(True).alias("is_sent")
    )
    reply_events = transform(
        # Append a placeholder so that a reply with no recipients still produces a row.
        array_append(extract_addresses(col("to_addrs")), ""),
        lambda address: struct(address.alias("address"), lit(False).alias("is_sent")),
    )
    event_array = when(
        is_reply(col("subject")), array_append(reply_events, sent_event)
    ).otherwise(array(sent_event))
    events = _with_topic_and_time(emails).select(
        "id", "topic", "time", inline(event_array)
    )

    has_join_keys = (
        col("address").isNotNull() & col("topic").isNotNull() & col("time").isNotNull()
    )
    # Invert the id so that max() breaks timestamp ties by smallest id. Bitwise NOT cannot overflow.
    candidate_parent = struct(
        "topic", "address", "time", bitwise_not("id").alias("inverted_id")
    )
    events = events.withColumn(
        "parent", when(col("is_sent") & has_join_keys, candidate_parent)
    )
    replies = running(
        events, ["topic", "address", "time", "is_sent", "id"], parent=F.max
    ).filter(~col("is_sent"))

    is_match = (col("parent.topic") == col("topic")) & (
        col("parent.address") == col("address")
    )
    delay = col("time") - col("parent.time")
    latest_parent = F.min(
        when(
            is_match,
            struct(delay.alias("wait"), bitwise_not("parent.inverted_id").alias("id")),
        )
    )
    return (
        replies.groupBy("id")
        .agg(latest_parent.alias("parent"))
        .select(
            "id",
            col("parent.id").alias("parent_id"),
            expr(f"parent.wait div {_MICROS_PER_SECOND}").alias("wait_seconds"),
        )
    )


def to_singleton_bursts(emails: DataFrame) -> DataFrame:
    """Convert each email with a sender address and a date to a single-email burst for `merge_bursts`."""
    return emails.select(
        address_of(col("sender")).alias("address"),
        col("sent_at").alias("burst_start"),
        col("sent_at").alias("burst_end"),
        lit(1).cast("bigint").alias("n_emails"),
    ).dropna()


def merge_bursts(
    bursts: DataFrame,
    gap_seconds: int = BURST_GAP_SECONDS,
    period_seconds: int = PERIOD_SECONDS,
) -> DataFrame:
    """Merge each address's bursts that are at most `gap_seconds` apart. Incremental merging gives the same result.

    To avoid sending all rows of a hot address to one task, bursts are merged in three passes: within
    a gap-sized time bucket, within a period, and across periods for only those near a period boundary.
    """
    gap = gap_seconds * _MICROS_PER_SECOND
    period = period_seconds * _MICROS_PER_SECOND
    start = col("start")
    end = col("end")
    period_start = col("period")
    spans = bursts.withColumns(
        {"start": unix_micros("burst_start"), "end": unix_micros("burst_end")}
    )
    # Split bursts at period boundaries. Only the first segment keeps the count, to avoid double counting.
    periods = sequence(
        _time_bucket("start", period_seconds),
        _time_bucket("end", period_seconds),
        lit(period),
    )
    spans = spans.withColumn("period", explode(periods)).withColumns(
        {
            "start": greatest(start, period_start),
            "end": least(end, period_start + period),
            "n_emails": when(start >= period_start, col("n_emails")).otherwise(0),
        }
    )
    spans = _merge_session_spans(
        spans.withColumn("session", _time_bucket("start", gap_seconds)), "period"
    )
    spans = _merge_session_spans(
        _sessionise(spans, ["address", "period"], "start", gap_seconds), "period"
    )
    # An address's bursts near a period boundary share a null grouping key; all others get a unique key.
    spans = spans.withColumn(
        "own",
        when((start - period_start > gap) & (period_start + period - end > gap), start),
    )
    spans = _merge_session_spans(
        _sessionise(spans, ["address", "own"], "start", gap_seconds), "own"
    )
    bounds = timestamp_micros(start).alias("burst_start"), timestamp_micros(end).alias(
        "burst_end"
    )
    return spans.select("address", *bounds, "n_emails")


def _merge_session_spans(spans: DataFrame, group_col: str) -> DataFrame:
    return spans.groupBy("address", group_col, "session").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("n_emails").alias("n_emails"),
    )
