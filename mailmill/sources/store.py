"""The mail store: the emails table and one table per analysis, all keyed by email id."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when
from pyspark.sql.types import StructType

from mailmill import schemas
from mailmill.sources.filesystem import SharedPath
from mailmill.sources.tables import Table


class ConstraintError(ValueError):
    """Raised when rows violate a constraint on the emails table."""


class MailStore:
    """The tables under one storage location. Concurrent writes to the same table are not supported.

    `emails` holds the messages. `language`, `spam` and `entities` each hold at most one result per
    email and may lag behind `emails`, since each analysis runs when its model is ready. The other
    tables exist only after the job that populates them has run.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = SharedPath(spark, location)
        self.emails = self.table("emails", schemas.EMAILS)
        self.language = self.table("email_language", schemas.EMAIL_LANGUAGE)
        self.spam = self.table("email_spam", schemas.EMAIL_SPAM)
        self.entities = self.table("email_entities", schemas.EMAIL_ENTITIES)
        self.analyses = {
            "email_language": self.language,
            "email_spam": self.spam,
            "email_entities": self.entities,
        }
        self.tables = {"emails": self.emails, **self.analyses}
        self.embeddings = self.table("email_embeddings", schemas.EMBEDDINGS)
        self.mentions = self.table("entity_mentions", schemas.MENTIONS)
        self.sender_index = self.table("sender_index", schemas.SENDER_INDEX)
        self.emails_by_month = Table(
            spark,
            f"{self.folder}/emails_by_month",
            schemas.EMAILS_BY_MONTH,
            ["sent_month"],
        )
        self.mentions_by_body = self.table("mentions_by_body", schemas.MENTIONS_BY_BODY)
        self.embeddings_by_body = self.table(
            "embeddings_by_body", schemas.EMBEDDINGS_BY_BODY
        )
        self.answer_caches = (self.mentions_by_body, self.embeddings_by_body)

    def results(self) -> dict[str, Table]:
        """Return the existing tables that hold model output per email id.

        Their rows must be invalidated when the email's body is changed or deleted.
        """
        return self.analyses | {
            table.name: table
            for table in (self.embeddings, self.mentions)
            if table.exists()
        }

    def table(self, name: str, schema: StructType) -> Table:
        """Return a handle to a table in the store, such as a job's staging table or log."""
        return Table(self.spark, f"{self.folder}/{name}", schema)

    @property
    def quarantine(self) -> Table:
        """The table of rejected files, with their raw content and rejection reason."""
        return self.table("quarantine", schemas.QUARANTINE).create()

    def create(self, base: str | None = None) -> "MailStore":
        """Create the four core tables if they don't exist.

        With `base`, each new table starts as a copy-on-write view of `<base>/<name>.parquet` if that
        exists, so an archive of any size is available immediately and is never modified.
        """
        base_entries = SharedPath(self.spark, base).require().names() if base else []
        for name, table in self.tables.items():
            table.create(
                f"{base}/{name}.parquet" if f"{name}.parquet" in base_entries else None
            )
        return self

    def last_id(self) -> int:
        """Return the maximum email id, or 0 if the store is empty. Scans the table only if no value is cached."""
        if (cache_path := self._last_id_note()).exists():
            return int(cache_path.read_text())
        return self.emails.read().agg(F.max("id")).first()[0] or 0

    def note_last_id(self, last_id: int) -> None:
        """Cache the maximum id for the current version of the emails table. Any later write invalidates it."""
        self._last_id_note().create_text(str(last_id))

    def _last_id_note(self) -> SharedPath:
        return self.folder / f"_last_ids/{self.emails.version}"

    def drop_analyses_above(self, last_id: int) -> None:
        """Delete orphaned analysis results with ids above `last_id` before those ids are reused.

        Usually there are none, and Parquet statistics let Spark confirm that without scanning rows.
        """
        is_orphaned = col("id") > last_id
        tables = self.results()
        orphan_dfs = (
            table.read().filter(is_orphaned).select(lit(name))
            for name, table in tables.items()
        )
        for (name,) in reduce(DataFrame.union, orphan_dfs).distinct().collect():
            tables[name].replace(tables[name].read().filter(~is_orphaned))

    def add_emails(self, emails: DataFrame) -> None:
        """Append emails with preassigned ids, rejecting the whole batch if any row violates a constraint."""
        incoming = emails.select(
            "id", lit(True).alias("is_new"), col("sender").isNull().alias("no_sender")
        )
        existing = self.emails.read().select(
            "id", lit(False).alias("is_new"), lit(False).alias("no_sender")
        )
        reason = (
            when(col("id").isNull(), "a null id")
            .when(count("*") > 1, "a repeated id")
            .when(bool_or("no_sender"), "a null sender")
        )
        checks_by_id = (
            incoming.union(existing)
            .groupBy("id")
            .agg(when(bool_or("is_new"), reason).alias("problem"))
        )
        if violation := checks_by_id.filter(col("problem").isNotNull()).first():
            raise ConstraintError(f"email {violation.id} has {violation.problem}")
        self.emails.append(emails)
