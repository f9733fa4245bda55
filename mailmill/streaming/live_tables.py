"""Incrementally maintained reports. `start` launches the streaming query; `read` returns the current result."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, first, lit, struct
from pyspark.sql.streaming import StreamingQuery

from mailmill.functions.dates import utc_date
from mailmill.models.inference import Classifier, flag_spam
from mailmill.operators.entities import annotations_to_entities, count_mentions
from mailmill.operators.messages import message_ids
from mailmill.operators.partitioning import repartition_if_small
from mailmill.operators.threads import merge_bursts, to_singleton_bursts
from mailmill.schemas import DATE, BOOLEAN, TIMESTAMP, LONG, TEXT, TEXT_ARRAY, schema
from mailmill.streaming.sinks import IncrementalTable


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


class DailySpamRatio(IncrementalTable):
    """Email count, spam count and spam ratio per UTC send date."""

    SCHEMA = schema(sent_day=DATE, n_emails=LONG, n_spam=LONG)

    def start(
        self, emails: DataFrame, model: Classifier, every: str | None = None
    ) -> StreamingQuery:
        dated_emails = emails.filter(col("sent_at").isNotNull())
        texts = dated_emails.select(
            "id", utc_date(col("sent_at")).alias("sent_day"), col("body").alias("text")
        )

        def aggregate_batch(batch_df: DataFrame) -> DataFrame:
            by_day = flag_spam(batch_df, model).groupBy("sent_day")
            return by_day.agg(
                count("*").alias("n_emails"), count_if("is_spam").alias("n_spam")
            )

        return self.follow(texts, every, aggregate_batch)

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("sent_day").agg(*_sum_columns("n_emails", "n_spam"))

    def read(self) -> DataFrame:
        return super().read().withColumn("ratio", col("n_spam") / col("n_emails"))


class EntityCounts(IncrementalTable):
    """Mention count, email count and highest email id per entity in a tagger's raw annotations."""

    SCHEMA = schema(
        entity_type=TEXT, chunk=TEXT, n_mentions=LONG, n_emails=LONG, last_id=LONG
    )

    def start(self, annotations: DataFrame, every: str | None = None) -> StreamingQuery:
        entities = annotations_to_entities(annotations)
        return self.follow(
            entities,
            every,
            lambda batch_df: count_mentions(batch_df, last_id=F.max("id")),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        last_id = F.max("last_id").alias("last_id")
        return df.groupBy("entity_type", "chunk").agg(
            *_sum_columns("n_mentions", "n_emails"), last_id
        )


class FirstDeliveries(IncrementalTable):
    """Earliest file, first and last arrival times, and file count per Message-ID."""

    SCHEMA = schema(
        message_id=TEXT,
        filepath=TEXT,
        first_seen=TIMESTAMP,
        last_seen=TIMESTAMP,
        n_files=LONG,
    )

    def start(self, files: DataFrame, every: str | None = None) -> StreamingQuery:
        def extract_deliveries(batch_df: DataFrame) -> DataFrame:
            timestamp_cols = (
                col("modified_at").alias(name) for name in ("first_seen", "last_seen")
            )
            files_with_ids = message_ids(repartition_if_small(batch_df, "filepath"))
            return files_with_ids.select(
                "message_id", "filepath", *timestamp_cols, lit(1).alias("n_files")
            )

        return self.follow(
            files.select("filepath", "modified_at", "content"),
            every,
            extract_deliveries,
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("message_id").agg(
            F.min(struct("first_seen", "filepath"))["filepath"].alias("filepath"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            *_sum_columns("n_files"),
        )


class SenderBursts(IncrementalTable):
    """Each sender's emails, sessionised into bursts by inactivity gap. A late email may merge two bursts."""

    SCHEMA = schema(
        address=TEXT, burst_start=TIMESTAMP, burst_end=TIMESTAMP, n_emails=LONG
    )

    def start(self, emails: DataFrame, every: str | None = None) -> StreamingQuery:
        return self.follow(to_singleton_bursts(emails), every)

    def merge(self, df: DataFrame) -> DataFrame:
        return merge_bursts(df)

    def read(self) -> DataFrame:
        """Return bursts of non-zero duration. The rest stay in the table, as later emails may extend them."""
        return super().read().filter(col("burst_start") < col("burst_end"))


class EnrichedView(IncrementalTable):
    """Emails joined with their analysis results, regardless of arrival order or delay.

    A stream-stream outer join would require a watermark and drop late data. Instead, every input
    row is treated as a partial row of the view, and partial rows are merged by id.
    """

    SCHEMA = schema(
        id=LONG,
        sent_at=TIMESTAMP,
        sender=TEXT,
        subject=TEXT,
        lang=TEXT,
        is_spam=BOOLEAN,
        loc=TEXT_ARRAY,
        org=TEXT_ARRAY,
        per=TEXT_ARRAY,
        has_email=BOOLEAN,
    )

    def start(
        self,
        emails: DataFrame,
        language: DataFrame,
        flags: DataFrame,
        entities: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        combined_df = emails.select(
            "id", "sent_at", "sender", "subject", lit(True).alias("has_email")
        )
        for analysis_df in (language, flags, entities):
            combined_df = combined_df.unionByName(analysis_df, allowMissingColumns=True)
        return self.follow(combined_df, every)

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("id").agg(
            *(
                first(name, ignorenulls=True).alias(name)
                for name in self.SCHEMA.names[1:]
            )
        )

    def read(self) -> DataFrame:
        """Return the enriched emails. Unmatched analysis rows stay stored but are excluded until their email arrives."""
        return super().read().filter("has_email").drop("has_email")
