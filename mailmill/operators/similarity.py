"""Clustering and nearest neighbour search over text embeddings."""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
)
from pyspark.sql.pandas.types import from_arrow_schema

from mailmill.functions.vectors import as_matrix, squared_distance, unit_vector
from mailmill.sources.scratch import Workspace, stage

# Caps both the centres shipped to every task and the per-centre counts collected on the driver.
# The nearest neighbour search only reaches this limit above a billion examples.
MAX_CENTRES = 65_536
ROWS_PER_BLOCK = 4096
_ROWS_PER_MATMUL = 256
_EPSILON = 1e-6

_PROBE_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "floor": pa.float64(),
        "cells": pa.list_(pa.int32()),
    }
)
_NEIGHBOUR_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "filepath": pa.string(),
        "label": pa.string(),
        "similarity": pa.float64(),
    }
)


def _fit_centres(vectors: DataFrame, k: int, **kmeans_params) -> np.ndarray:
    features = vectors.select(array_to_vector("embedding").alias("features"))
    return np.array(KMeans(k=k, **kmeans_params).fit(features).clusterCenters())


def _score_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return -0.5 * the squared distance to each centre, up to a per-vector constant. Higher is closer."""
    return vectors @ centres.T - (centres**2).sum(axis=1) / 2


def _nearest_centre(centres: np.ndarray, names: np.ndarray | None = None) -> Column:
    """Return the index of the centre closest to `embedding`, or its id from `names` if given."""

    @arrow_udf("int")
    def nearest(embeddings: pa.Array) -> pa.Array:
        batches = np.array_split(
            as_matrix(embeddings), math.ceil(len(embeddings) / _ROWS_PER_MATMUL)
        )
        indices = np.concatenate(
            [_score_centres(batch, centres).argmax(axis=1) for batch in batches]
        )
        return pa.array(indices if names is None else names[indices], pa.int32())

    return nearest("embedding")


def cluster_embeddings(embeddings: DataFrame, k: int = 8, seed: int = 42) -> DataFrame:
    """Run k-means and return `(id, cluster, distance)`, where `distance` is measured to the cluster mean.

    Rows with a null embedding are dropped. Empty clusters are reseeded as long as another cluster can be split.
    """
    if not 2 <= k <= MAX_CENTRES:
        raise ValueError(f"k must lie between 2 and {MAX_CENTRES}")
    spark = embeddings.sparkSession
    with Workspace(spark) as workspace:
        points = workspace.stage(embeddings.select("id", "embedding")).dropna()
        if points.isEmpty():
            return stage(
                points.select("id", lit(0).alias("cluster"), lit(0.0).alias("distance"))
            )
        centres = _fit_centres(points, k, seed=seed, maxIter=100, tol=1e-4)
        mean = array(*(avg(col("embedding")[i]) for i in range(centres.shape[1])))
        distance = sqrt(squared_distance(col("embedding"), col("mean")))
        for _ in range(2 * k):
            assigned = workspace.stage(
                points.withColumn("cluster", _nearest_centre(centres))
            )
            means = assigned.groupBy("cluster").agg(mean.alias("mean")).toArrow()
            distances = assigned.join(
                broadcast(spark.createDataFrame(means)), "cluster"
            )
            distances = distances.withColumn("distance", distance)
            farthest = (
                distances.orderBy(desc("distance"), "id").first()
                if len(means) < k
                else None
            )
            if farthest is None or farthest.distance < 1e-12:
                break
            centres = np.array([*means["mean"].to_pylist(), farthest.embedding])
        return stage(distances.select("id", "cluster", "distance"))


def nearest_examples(
    queries: DataFrame,
    examples: DataFrame,
    k: int = 3,
    reach: float = 1.0,
    rows_per_block: int = ROWS_PER_BLOCK,
    max_cells: int = MAX_CENTRES,
) -> DataFrame:
    """Find the top `k` `(filepath, label, embedding)` examples by cosine similarity for each `(id, embedding)`.

    Uses an inverted file (IVF) index that partitions the examples into cells around k-means centres.
    Each query first searches its own cell to get an upper bound on the distance to its k-th neighbour,
    then probes only the cells whose boundary is within that distance. The search is exact by default.
    A `reach` below 1 skips the outer cells: at 0.3, a query scans about 2 * sqrt(n) of n examples, with
    a recall of 0.96 on averaged word vectors. Null and zero embeddings are dropped.

    The index has 2 * sqrt(n) cells, capped at `max_cells` because every task holds all the centres. Every
    example is indexed regardless of the cap, so it only affects which neighbours a `reach` below 1 misses.
    """
    spark = queries.sparkSession
    normalised = unit_vector(col("embedding")).alias("embedding")
    with Workspace(spark) as workspace:
        # Keep at most k examples per distinct embedding, since further duplicates can never rank in the top k.
        duplicate_rank = row_number().over(
            Window.partitionBy("embedding").orderBy("filepath")
        )
        examples = examples.select("filepath", "label", normalised).withColumn(
            "twin_no", duplicate_rank
        )
        examples = workspace.stage(
            examples.where(col("twin_no") <= k).drop("twin_no")
        ).dropna(subset="embedding")
        if n_examples := examples.count():
            n_cells = min(max(2 * math.isqrt(n_examples), 2), max_cells)
            centres = _fit_centres(
                examples, n_cells, seed=42, initMode="random", maxIter=4
            )
            centres = _filter_centres_by_size(examples, centres, k)
            index = _CellIndex(
                workspace.stage(examples.withColumn("cell", _nearest_centre(centres))),
                centres,
                rows_per_block,
            )
            queries = workspace.stage(queries.select("id", normalised)).dropna()
            assigned_queries = workspace.stage(
                queries.withColumn("cell", _nearest_centre(index.centres, index.names))
            )
            plan_probes = partial(
                _plan_probes, centres=index.centres, names=index.names, k=k, reach=reach
            )
            probes = workspace.stage(
                index.meet(assigned_queries, plan_probes, _PROBE_SCHEMA, one_block=True)
            )
            probes = probes.select(
                "id", "embedding", "floor", explode("cells").alias("cell")
            )
            candidates = index.meet(
                probes, partial(_search_block, k=k), _NEIGHBOUR_SCHEMA
            )
        else:
            candidates = spark.createDataFrame(_NEIGHBOUR_SCHEMA.empty_table())
        position = row_number().over(
            Window.partitionBy("id").orderBy(desc("similarity"), "filepath")
        )
        ranked = candidates.select(
            "id", position.alias("position"), "filepath", "label", "similarity"
        )
        return stage(ranked.where(col("position") <= k))


def _filter_centres_by_size(
    examples: DataFrame, centres: np.ndarray, k: int
) -> np.ndarray:
    """Keep the centres with at least k examples, so that a query's own cell can supply k neighbours.

    Falls back to the centre of the largest cell if none qualifies.
    """
    sizes = dict(examples.groupBy(_nearest_centre(centres)).count().collect())
    return centres[
        sorted(cell for cell, size in sizes.items() if size >= k)
        or [max(sizes, key=sizes.get)]
    ]


def _find_top_k(
    queries: pa.Table, examples: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and similarities of each query's top k examples, padding similarities with -inf."""
    rows = np.arange(len(queries))
    indices = np.zeros((len(rows), k), np.int64)
    scores = np.full((len(rows), k), -np.inf)
    if len(examples) == 0:
        return indices, scores
    similarity = as_matrix(queries["embedding"]) @ as_matrix(examples["embedding"]).T
    for rank in range(min(k, len(examples))):
        indices[:, rank] = similarity.argmax(axis=1)
        scores[:, rank] = similarity[rows, indices[:, rank]]
        similarity[rows, indices[:, rank]] = -np.inf
    return indices, scores


def _plan_probes(
    queries: pa.Table,
    home: pa.Table,
    centres: np.ndarray,
    names: np.ndarray,
    k: int,
    reach: float,
) -> list[pa.Array]:
    """Return each query with a lower bound on its top-k similarities and the cells to probe."""
    min_similarity = np.maximum(_find_top_k(queries, home, k)[1][:, -1], -1) - _EPSILON
    cell_idx = np.searchsorted(names, queries["cell"][0].as_py())
    centre_scores = _score_centres(as_matrix(queries["embedding"]), centres)
    # The distance to a cell boundary is the score difference divided by the distance between the two centres.
    max_gap = (
        reach
        * np.sqrt(2 - 2 * min_similarity)[:, None]
        * np.linalg.norm(centres - centres[cell_idx], axis=1)
    )
    probe_mask = centre_scores[:, [cell_idx]] - centre_scores <= max_gap
    cells = pa.ListArray.from_arrays(
        np.append(0, probe_mask.sum(axis=1).cumsum()), names[probe_mask.nonzero()[1]]
    )
    return [queries["id"], queries["embedding"], pa.array(min_similarity), cells]


def _search_block(queries: pa.Table, examples: pa.Table, k: int) -> list[pa.Array]:
    indices, scores = _find_top_k(queries, examples, k)
    mask = scores >= queries["floor"].to_numpy()[:, None]
    matches = examples.select(["filepath", "label"]).take(indices[mask])
    return [
        queries["id"].take(mask.nonzero()[0]),
        matches["filepath"],
        matches["label"],
        pa.array(scores[mask]),
    ]


class _CellIndex:
    """An index of examples by cell. Cells are searched in blocks to bound the memory used per task."""

    def __init__(self, examples: DataFrame, centres: np.ndarray, rows_per_block: int):
        self._examples = examples
        self._rows_per_block = rows_per_block
        self._blocks = self._count_blocks(examples)
        self.names = np.array(sorted(self._blocks))
        self.centres = centres[self.names]

    def _count_blocks(self, df: DataFrame) -> dict[int, int]:
        return {
            cell: math.ceil(n / self._rows_per_block)
            for cell, n in df.groupBy("cell").count().collect()
        }

    def meet(
        self,
        queries: DataFrame,
        func: Callable,
        schema: pa.Schema,
        one_block: bool = False,
    ) -> DataFrame:
        """Cogroup queries and examples by cell and apply `func(queries, examples)` to each pair of blocks.

        With `one_block`, only the first example block of each cell is used.
        """
        query_blocks = self._count_blocks(queries)
        counts = {
            "cell": list(query_blocks),
            "across": list(query_blocks.values()),
            "down": [self._blocks[c] for c in query_blocks],
        }
        layout = pa.table(
            {name: pa.array(values, pa.int32()) for name, values in counts.items()}
        )
        layout = broadcast(queries.sparkSession.createDataFrame(layout))

        def explode_block_ids(count_col: str) -> Column:
            return explode(sequence(lit(0), col(count_col) - 1))

        left = queries.join(layout, "cell").withColumn(
            "x", pmod(F.hash("id"), col("across"))
        )
        left = left.withColumn("y", lit(0) if one_block else explode_block_ids("down"))
        right = self._examples.join(layout, "cell").withColumn(
            "y", pmod(F.hash("filepath"), col("down"))
        )
        right = (right.where(col("y") == 0) if one_block else right).withColumn(
            "x", explode_block_ids("across")
        )

        def process_block_pair(
            query_block: pa.Table, example_block: pa.Table
        ) -> pa.Table:
            example_block, offsets = example_block.combine_chunks(), range(
                0, len(query_block), _ROWS_PER_MATMUL
            )
            results = (
                pa.table(
                    func(query_block.slice(offset, _ROWS_PER_MATMUL), example_block),
                    schema=schema,
                )
                for offset in offsets
            )
            return pa.concat_tables([schema.empty_table(), *results]).combine_chunks()

        left, right = (
            side.drop("across", "down").groupBy("cell", "x", "y")
            for side in (left, right)
        )
        return left.cogroup(right).applyInArrow(
            process_block_pair, from_arrow_schema(schema)
        )
