"""Label prediction by summing per-token weights, using a join and a single aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    lit,
    rint,
    when,
)

from mailmill.models.labels import label_name
from mailmill.operators.joins import Lookup, estimate_broadcast_bytes

# Weights are summed as fixed-point integers, so scores don't depend on row order or partitioning.
SCALE = 10**10
# Upper bound on the bytes that one weight lookup column adds to a row's broadcast size.
_COLUMN_BYTES = 32


def estimate_weight_lookup_bytes(n_labels: int) -> Column:
    """Return an aggregate over one row per token that gives an upper bound on the weight lookup's size."""
    return estimate_broadcast_bytes() + count("*") * (n_labels + 1) * _COLUMN_BYTES


def build_weight_lookup(
    weights: DataFrame, labels: Sequence[str], n_bytes: int | None = None
) -> Lookup:
    """Pivot `(label, token, weight)` rows into one row per token, with a column per label."""
    scaled = rint(col("weight") * SCALE).cast("bigint")
    columns = (
        F.max(when(col("label") == label, scaled)).alias(f"w{i}")
        for i, label in enumerate(sorted(labels))
    )
    return Lookup(
        weights.groupBy("token").agg(lit(True).alias("is_known"), *columns),
        "token",
        n_bytes,
    )


def compute_label_scores(
    tokens: DataFrame, weights: Lookup, priors: Mapping[str, float], *extra_aggs: Column
) -> DataFrame:
    """Aggregate `tokens` (key columns and `token`) into each text's label scores (`totals`) and any `extra_aggs`.

    A label's score is its prior plus the sum of its weights, scaled by `SCALE`. Scores are in sorted label order.
    """
    keys = [name for name in tokens.columns if name != "token"]
    labels = sorted(priors)

    def score_label(index: int) -> Column:
        return coalesce(F.sum(f"w{index}"), lit(0)) + int(priors[labels[index]] * SCALE)

    scores = (
        array(*map(score_label, range(len(labels))))
        .cast("array<bigint>")
        .alias("totals")
    )
    return (
        weights.join(tokens, "left", spread_by=keys)
        .groupBy(*keys)
        .agg(scores, *extra_aggs)
    )


def predict_best_label(
    tokens: DataFrame, weights: Lookup, priors: Mapping[str, float]
) -> DataFrame:
    """Predict each text's highest-scoring label according to `compute_label_scores`.

    Returns `prediction` (ties go to the first label in sorted order), `best_total` and the known token count `n_known`.
    """
    keys = [name for name in tokens.columns if name != "token"]
    max_score = array_max("totals")
    scored = compute_label_scores(
        tokens, weights, priors, count("is_known").alias("n_known")
    )
    prediction = label_name(array_position("totals", max_score) - 1, sorted(priors))
    return scored.select(
        *keys,
        prediction.alias("prediction"),
        (max_score / SCALE).alias("best_total"),
        "n_known",
    )
