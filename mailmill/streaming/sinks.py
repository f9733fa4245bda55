"""Sinks that write micro-batches to tables exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from mailmill.operators.partitioning import estimated_bytes
from mailmill.sources.tables import Table

Transform = Callable[[DataFrame], DataFrame]


def write_batches(
    stream: DataFrame,
    table: Table,
    write_fn: Callable[[DataFrame, str], object],
    name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call `write_fn(batch_df, label)` for each micro-batch whose label is not yet committed to `table`.

    Spark replays the in-flight batch after a restart; checking the label makes the write idempotent.
    """

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        label = f"{name}-{batch_id}"
        if not table.has_written(label):
            write_fn(batch_df, label)

    return (
        stream.writeStream.foreachBatch(write_if_uncommitted)
        .option("checkpointLocation", f"{table.create().folder}/_stream-{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


def append_batches(
    stream: DataFrame,
    table: Table,
    transform: Transform,
    name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Apply `transform` to each micro-batch and append the result to `table` exactly once."""
    return write_batches(
        stream, table, lambda df, label: table.append(transform(df), label), name, every
    )


class IncrementalTable:
    """A merge-on-read table maintained incrementally from each micro-batch's partial result.

    Subclasses define `SCHEMA` and an associative, commutative `merge` that combines related rows.
    Write cost then depends only on batch size: each partial result is appended, and merged at read
    time. Executors hold no state, so no watermark is needed and arbitrarily late data is still
    merged correctly.

    Every `fold_after` batches the parts are compacted into one, but only if the newer parts total at
    least 10% of the oldest part's size. This avoids rewriting a large table for a few rows.
    """

    SCHEMA: StructType

    def __init__(self, spark: SparkSession, path: str, fold_after: int = 32):
        self.table = Table(spark, path, self.SCHEMA).create()
        self._fold_after = fold_after

    def merge(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError

    def add(self, df: DataFrame, label: str) -> None:
        if self._is_time_to_fold():
            self.table.replace(self.merge(self.table.read().unionByName(df)), label)
        else:
            self.table.append(self.merge(df), label)

    def _is_time_to_fold(self) -> bool:
        parts = self.table.parts()
        if not parts or len(parts) % self._fold_after:
            return False
        return 10 * estimated_bytes(self.table.read(parts[:-1])) >= estimated_bytes(
            self.table.read(parts[-1:])
        )

    def read(self) -> DataFrame:
        """Return the merged result as of the last committed batch."""
        parts = self.table.parts()
        df = self.table.read(parts)
        return self.merge(df) if len(parts) > 1 else df

    def follow(
        self, stream: DataFrame, every: str | None, transform: Transform = lambda df: df
    ) -> StreamingQuery:
        """Start a query that applies `transform` to each micro-batch and adds the result to the table."""
        return write_batches(
            stream,
            self.table,
            lambda df, label: self.add(transform(df), label),
            "batch",
            every,
        )
