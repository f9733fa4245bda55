"""Label error detection using confident learning (Northcutt, Jiang and Chuang, 2021).

A model reproduces the label errors in its training data, so the texts are split into folds and each fold
is scored by a network trained on the others.
"""

from functools import reduce
from itertools import chain

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    create_map,
    lit,
    map_entries,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from mailmill.ml.classifiers import NetworkClassifier, training_params
from mailmill.ml.pipelines import encoder_stages
from mailmill.models.features import key_columns
from mailmill.models.network import Training
from mailmill.operators.partitioning import repartition_if_small
from mailmill.sources.scratch import Workspace, stage


def audit_on_encoder(
    examples: DataFrame,
    encoder_path: str,
    training: Training = Training(),
    n_folds: int = 3,
) -> DataFrame:
    """Return the examples without `text`, plus the `flag_suspect_labels` columns. Each text is embedded once."""
    keys = key_columns(examples)
    texts = repartition_if_small(examples, *keys).select(
        struct(*keys).alias("keys"), "label", "text"
    )
    network = NetworkClassifier(
        **training_params(training), probabilityCol="probability"
    )
    with Workspace(examples.sparkSession) as workspace:
        embedded = PipelineModel(encoder_stages(encoder_path)).transform(texts)
        predictions = predict_out_of_fold(
            workspace.stage(embedded.select("keys", "label", "embedding")),
            network,
            n_folds,
        )
        scored = stage(predictions.select("keys", "label", "probability"))
    return flag_suspect_labels(scored).select(
        "keys.*", "label_probability", "suggested", "is_suspect"
    )


def predict_out_of_fold(
    vectors: DataFrame, estimator: Estimator, n_folds: int = 3
) -> DataFrame:
    """Return out-of-fold predictions. Rows with the same `embedding` share a fold to prevent leakage."""
    if n_folds < 2:
        raise ValueError("a model needs another fold to learn from")
    fold = pmod(xxhash64("embedding"), lit(n_folds))
    predictions = (
        estimator.fit(vectors.filter(fold != i)).transform(vectors.filter(fold == i))
        for i in range(n_folds)
    )
    return reduce(DataFrame.unionByName, predictions)


def flag_suspect_labels(scored: DataFrame) -> DataFrame:
    """Add `label_probability`, `suggested` and `is_suspect` to rows with a `label` and a `probability` map.

    Each label's threshold is its mean probability over the rows with that label. `suggested` is the most
    probable label that meets its threshold, or null if none does. Ties go to the first label in sort order.
    A row is suspect if `suggested` differs from its label. Rows with a null label or null probabilities are
    never flagged. `scored` is read twice.
    """
    label = col("label").cast("string")
    label_probability = col("probability")[label]
    # Collects only one row per label known to the model.
    means = dict(
        scored.filter(label_probability.isNotNull())
        .groupBy(label)
        .agg(avg(label_probability))
        .collect()
    )
    thresholds = create_map(*map(lit, chain.from_iterable(means.items()))).cast(
        "map<string, double>"
    )

    def to_sort_key(entry: Column) -> Column:
        return when(
            entry.value >= thresholds[entry.key],
            struct(-entry.value, entry.key.alias("label")),
        )

    suggested = array_min(transform(map_entries("probability"), to_sort_key))["label"]
    with_suggestions = scored.withColumns(
        {"label_probability": label_probability, "suggested": suggested}
    )
    return with_suggestions.withColumn(
        "is_suspect", coalesce(col("suggested") != label, lit(False))
    )
