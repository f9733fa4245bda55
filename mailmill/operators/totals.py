"""Tree aggregation for summing arrays, such as gradients, over any number of partitions."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list
from pyspark.sql.pandas.types import from_arrow_schema

FAN_IN = 16
_VECTOR_SUM_EXPR = "aggregate(slice(parts, 2, size(parts)), parts[0], (a, b) -> zip_with(a, b, (x, y) -> x + y)) AS total"


def tree_total(
    rows: DataFrame,
    share: Callable[[pa.RecordBatch], np.ndarray],
    zero: np.ndarray,
    n_tasks: int,
    fan_in: int = FAN_IN,
    collect_one: bool = False,
) -> np.ndarray:
    """Sum `share(batch)`, an array with the shape and dtype of `zero`, over all batches of `rows`.

    Each task computes a partial sum. These are reduced in a tree, `fan_in` at a time, so with `n_tasks`
    partitions no process receives more than `fan_in` arrays. With `collect_one`, the final reduction
    also runs on an executor, which cuts traffic to the driver in iterative algorithms.
    """
    schema = pa.schema(
        {"node": pa.int64(), "total": pa.list_(pa.from_numpy_dtype(zero.dtype))}
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(share, batches), zero)
        yield pa.record_batch(
            [[TaskContext.get().partitionId()], [total.ravel()]], schema=schema
        )

    nodes = rows.mapInArrow(sum_partition, from_arrow_schema(schema))
    n_nodes = n_tasks
    while n_nodes > (1 if collect_one else fan_in):
        n_nodes = -(-n_nodes // fan_in)
        children = nodes.selectExpr(f"node % {n_nodes} AS node", "total").repartition(
            n_nodes, "node"
        )
        nodes = (
            children.groupBy("node")
            .agg(collect_list("total").alias("parts"))
            .selectExpr("node", _VECTOR_SUM_EXPR)
        )
    partial_sums = nodes.toArrow()["total"]
    return sum(
        (
            partial_sum.values.to_numpy().reshape(zero.shape)
            for partial_sum in partial_sums
        ),
        zero,
    )
