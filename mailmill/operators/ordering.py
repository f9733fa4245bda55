"""Global row numbers and running aggregates without a single-partition window over the whole table.

Rows are range-partitioned by sort order, and only one summary per partition is exchanged.
Spark resamples the range boundaries for every action, so the partitioned rows are staged once and
everything else is derived from that copy.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from mailmill.operators.partitioning import get_shuffle_parallelism
from mailmill.sources.scratch import stage

# monotonically_increasing_id() stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def add_partition_positions(partitioned: DataFrame, *order_by: str) -> DataFrame:
    """Sort range-partitioned rows and record partition id and row offset in `_mark`. Callers must stage the result."""
    return partitioned.sortWithinPartitions(*order_by).withColumn(
        "_mark", monotonically_increasing_id()
    )


def positions_to_row_numbers(
    df: DataFrame, output_col: str, start: int = 1
) -> DataFrame:
    """Convert staged positions from `add_partition_positions` to consecutive row numbers without shuffling the rows.

    The input may have been filtered, as long as only trailing rows were removed from each partition.
    """
    df = df.withColumn("_range", shiftright("_mark", _ROW_OFFSET_BITS))
    # Collects only one row per partition, regardless of table size.
    sizes = dict(sorted(df.groupBy("_range").count().collect()))
    partition_starts = list(accumulate(sizes.values(), initial=start))[:-1]
    offsets = pa.table(
        {
            "_range": pa.array(sizes, pa.int64()),
            "_first": pa.array(partition_starts, pa.int64()),
        }
    )
    joined = df.join(broadcast(df.sparkSession.createDataFrame(offsets)), "_range")
    row_offset = col("_mark").bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    return joined.withColumn(output_col, col("_first") + row_offset).drop(
        "_range", "_mark", "_first"
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add a global row number ordered by `order_by`, which must not have ties."""
    return positions_to_row_numbers(
        stage(add_partition_positions(df.repartitionByRange(*order_by), *order_by)),
        output_col,
        start,
    )


def running(
    df: DataFrame,
    order_by: Sequence[str | Column],
    **aggregates: Callable[[str], Column]
) -> DataFrame:
    """Replace each named column with its running aggregate in `order_by` order, including the current row.

    Each aggregate must be able to merge its own partial results, as `sum`, `min` and `max` can.
    """
    partitioned = stage(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )

    def aggregate_over(window: Window) -> dict[str, Column]:
        return {
            name: aggregate(name).over(window) for name, aggregate in aggregates.items()
        }

    totals = partitioned.groupBy("_range").agg(
        *(aggregate(name).alias(name) for name, aggregate in aggregates.items())
    )
    # This unpartitioned window processes only one row per range partition.
    prefix_totals = totals.withColumns(
        aggregate_over(
            Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    # Seed each partition with an extra first row holding the aggregate of all preceding partitions.
    seeded = partitioned.withColumn("_is_row", lit(True)).unionByName(
        prefix_totals, allowMissingColumns=True
    )
    seeded = seeded.repartitionById(get_shuffle_parallelism(df.sparkSession), "_range")
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_is_row", *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        seeded.withColumns(aggregate_over(running_window))
        .filter("_is_row")
        .drop("_range", "_is_row")
    )
