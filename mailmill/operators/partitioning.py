"""Helpers for sizing partitions and repartitioning DataFrames."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

# Half the default Parquet row group size. With less input per core, a scan leaves cores idle.
_BYTES_PER_CORE = 64 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate without running a job. For a plain scan, this is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    shuffle_partitions = (
        spark._jsparkSession.sessionState().conf().numShufflePartitions()
    )
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_text_partitions(texts: DataFrame, bytes_per_task: int) -> int:
    """Return a partition count that gives each task about `bytes_per_task` of `text`, with at least one per core.

    Scans a batch input to measure its size.
    """
    n_bytes = (
        0
        if texts.isStreaming
        else texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    )
    return max(
        texts.sparkSession.sparkContext.defaultParallelism,
        -(-n_bytes // bytes_per_task),
    )


def repartition_if_small(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition a small input across all cores before expensive text processing.

    A large input already has enough partitions and is returned without a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or estimated_bytes(df) >= n_cores * _BYTES_PER_CORE:
        return df
    return df.repartition(n_cores, *keys)


def rebalance(
    df: DataFrame,
    n_partitions: int | None = None,
    keys: tuple[str, ...] = (),
    shuffle: bool = True,
) -> DataFrame:
    """Redistribute rows across partitions.

    With `n_partitions`, repartition to that count, or coalesce if `shuffle=False`. Otherwise, adaptive
    query execution sizes the partitions at runtime, coalescing small ones and splitting skewed ones.
    """
    if not shuffle:
        if n_partitions is None or keys:
            raise ValueError(
                "merging without a shuffle takes a partition count and no keys"
            )
        return df.coalesce(n_partitions)
    return (
        df.hint("rebalance", *keys)
        if n_partitions is None
        else df.repartition(n_partitions, *keys)
    )


@contextmanager
def held_by_key(
    staged: DataFrame, *keys: str, n_tasks: int | None = None
) -> Iterator[DataFrame]:
    """Yield a cached DataFrame, partitioned and sorted by `keys`, for repeated joins on those keys.

    It is unpersisted on exit. Lost partitions are recomputed from `staged`, a materialised table.
    """
    cached = (
        staged.repartition(
            n_tasks or get_shuffle_parallelism(staged.sparkSession), *keys
        )
        .sortWithinPartitions(*keys)
        .persist()
    )
    try:
        # The planner only knows a cached table's partitioning once the cache is materialised.
        cached.count()
        yield cached
    finally:
        cached.unpersist()
