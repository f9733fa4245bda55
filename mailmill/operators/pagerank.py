"""PageRank with a guaranteed error bound.

The scores solve y = 1 + damping * P'y, normalised to sum to 1. This is equivalent to redistributing
the score of dangling nodes uniformly, but needs no global sum per iteration. Each cycle runs several
iterations in one job and then applies reduced rank extrapolation to their residuals, which converges
in far fewer iterations than plain power iteration. The edges are partitioned once, so an iteration
shuffles only the vertex state. The state is staged after each cycle, so losing an executor means
recomputing at most one cycle.
"""

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
)

from mailmill.operators.graphs import EDGES_PER_PARTITION
from mailmill.operators.joins import join_skewed
from mailmill.operators.partitioning import held_by_key
from mailmill.sources.scratch import Workspace, stage

ITERATIONS_PER_CYCLE = 6


class _Estimate(NamedTuple):
    """Per-vertex `y` and residual `r0` in `state`, with the sum of `y` and the L1 norm of `r0`."""

    state: DataFrame
    total: float
    residual: float


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    links_per_part: int = EDGES_PER_PARTITION,
) -> DataFrame:
    """Return `(address, score)` for `(source, target, weight)` edges, with an L1 error below `tolerance`."""
    if not (0 < damping < 1 and tolerance > 0):
        raise ValueError("damping must lie between 0 and 1, and tolerance above 0")
    with Workspace(edges.sparkSession) as workspace:
        edges = workspace.stage(edges)
        vertices = workspace.stage(_build_vertices(edges, links_per_part))
        state = vertices.select(
            "vertex", "n_parts", lit(0.0).alias("y"), lit(1.0).alias("r0")
        )
        with held_by_key(
            workspace.stage(_build_transition_lists(edges, vertices, damping)),
            "vertex",
            "part",
        ) as transitions:
            while True:
                for step in range(ITERATIONS_PER_CYCLE):
                    state = _push_residual(state, transitions, step)
                state, total, residual = _extrapolate(workspace.stage(state))
                if 2 * residual <= tolerance * (1 - damping) * total:
                    break
        return stage(
            vertices.join(state, "vertex").select(
                "address", (col("y") / total).alias("score")
            )
        )


def _build_vertices(edges: DataFrame, links_per_part: int) -> DataFrame:
    """Return each address with its vertex id, total outgoing weight and number of adjacency list parts."""
    endpoints = array(
        struct(col("source").alias("address"), "weight"),
        struct(col("target").alias("address"), lit(None).alias("weight")),
    )
    n_parts = (
        greatest(ceil(count("weight") / links_per_part), lit(1))
        .cast("int")
        .alias("n_parts")
    )
    vertices = (
        edges.select(inline(endpoints))
        .groupBy("address")
        .agg(F.sum("weight").alias("total"), n_parts)
    )
    return vertices.withColumn("vertex", monotonically_increasing_id())


def _build_transition_lists(
    edges: DataFrame, vertices: DataFrame, damping: float
) -> DataFrame:
    """Build one `(to, share)` adjacency list per vertex and part, splitting high-degree vertices across tasks.

    Each vertex also gets a self-loop with a null share that carries its state forward. An iteration
    therefore reads the state only once, and the query plan grows linearly with the iterations.
    """
    targets = vertices.select(col("address").alias("target"), col("vertex").alias("to"))
    indexed = join_skewed(edges, targets, ["target"], spread_by=["source"])
    indexed = join_skewed(
        indexed,
        vertices.withColumnRenamed("address", "source"),
        ["source"],
        spread_by=["target"],
    )
    part = pmod(F.hash("to"), col("n_parts"))
    share = damping * col("weight") / col("total")
    weighted_edges = indexed.select(
        "vertex", part.alias("part"), "to", share.alias("share")
    )
    transitions = weighted_edges.union(
        vertices.select("vertex", lit(0), "vertex", lit(None))
    )
    return transitions.groupBy("vertex", "part").agg(
        collect_list(struct("to", "share")).alias("flows")
    )


def _push_residual(state: DataFrame, transitions: DataFrame, step: int) -> DataFrame:
    """Propagate the latest residual along the edges and add the result as the next residual column."""
    state_cols = (
        expr(f"max(if(share IS NULL, {name}, NULL)) AS {name}")
        for name in state.columns[1:]
    )
    next_residual = expr(f"coalesce(sum(share * r{step}), 0) AS r{step + 1}")
    replicated_state = state.withColumn(
        "part", expr("explode(sequence(0, n_parts - 1))")
    )
    messages = transitions.join(replicated_state, ["vertex", "part"]).select(
        *state.columns[1:], inline("flows")
    )
    return messages.groupBy(col("to").alias("vertex")).agg(*state_cols, next_residual)


def _extrapolate(history: DataFrame) -> _Estimate:
    """Return the cycle's last iterate or the extrapolated estimate, whichever has the smaller residual.

    Falling back to the last iterate ensures that extrapolation never makes the result worse.
    """

    def combine_residuals(weights: np.ndarray) -> Column:
        return expr(
            " + ".join(
                f"{float(weight)!r}D * r{step}" for step, weight in enumerate(weights)
            )
        )

    # The k-th iterate is y + r0 + ... + r(k-1), and its residual is rk.
    candidates = [
        (
            col("y") + combine_residuals(1 - np.cumsum(coefficients)[:-1]),
            combine_residuals(coefficients),
        )
        for coefficients in (
            np.eye(ITERATIONS_PER_CYCLE + 1)[-1],
            *_solve_min_residual_coefficients(history),
        )
    ]
    sums = history.agg(
        *(array(F.sum(y), F.sum(F.abs(residual))) for y, residual in candidates)
    ).first()
    estimates = (
        _Estimate(
            history.select("vertex", "n_parts", y.alias("y"), residual.alias("r0")),
            total or 1.0,
            norm or 0.0,
        )
        for (y, residual), (total, norm) in zip(candidates, sums, strict=True)
    )
    return min(estimates, key=lambda estimate: estimate.residual)


def _solve_min_residual_coefficients(history: DataFrame) -> list[np.ndarray]:
    """Solve for coefficients that sum to 1 and minimise the L2 norm of the combined residual.

    Returns a single-element list, or an empty list if the last residual is already zero.
    """
    size = ITERATIONS_PER_CYCLE + 1
    pairs = list(combinations_with_replacement(range(size), 2))
    dot_products = history.selectExpr(
        *(f"coalesce(sum(r{i} * r{j}), 0)" for i, j in pairs)
    ).first()
    gram = np.zeros((size, size))
    for (i, j), dot_product in zip(pairs, dot_products, strict=True):
        gram[i, j] = gram[j, i] = dot_product
    if gram[-1, -1] == 0:
        return []
    scale = 1 / np.sqrt(np.diag(gram))
    coefficients = scale * np.linalg.solve(
        gram * np.outer(scale, scale) + 1e-13 * np.eye(size), scale
    )
    return [coefficients / coefficients.sum()]
