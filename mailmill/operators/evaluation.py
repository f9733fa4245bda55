"""Train/test splitting of labelled texts and model evaluation on the held-out set."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, try_divide, when

from mailmill.functions.hashing import split_bucket
from mailmill.operators.ordering import running
from mailmill.sources.scratch import stage

TRAIN_PERCENT = 80
SPLIT_SEED = 42


def is_held_out(
    key: str, train_percent: int = TRAIN_PERCENT, seed: int = SPLIT_SEED
) -> Column:
    """Return whether a row is in the test set. Rows with equal keys are always in the same split."""
    return split_bucket(col(key), seed) >= train_percent


def split_train_test(
    examples: DataFrame,
    key: str = "text",
    train_percent: int = TRAIN_PERCENT,
    seed: int = SPLIT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into training and test sets by hashing `key`.

    Unlike `randomSplit`, the assignment is stable when the data is repartitioned or rows are added.
    """
    is_test = is_held_out(key, train_percent, seed)
    return examples.filter(~is_test), examples.filter(is_test)


def with_split(examples: DataFrame, key: str = "text") -> DataFrame:
    """Add the `bucket` and `side` that `split_train_test` assigns to each row."""
    bucketed = examples.withColumn("bucket", split_bucket(col(key), SPLIT_SEED))
    return bucketed.withColumn(
        "side", when(col("bucket") < TRAIN_PERCENT, "train").otherwise("test")
    )


def recall_by_label(predictions: DataFrame) -> DataFrame:
    """Compute recall per true `label`. A null `prediction` counts as incorrect."""
    n_correct = count_if(col("prediction") == col("label"))
    return predictions.groupBy("label").agg(
        count("*").alias("n_files"), (n_correct / count("*")).alias("recall")
    )


def compare_models(test_set: DataFrame, old_model, new_model) -> DataFrame:
    """Return two classifiers' recall per label on the same test set, as `ratio_old` and `ratio_new`."""
    old_recall = recall_by_label(old_model.predict(test_set)).withColumnRenamed(
        "recall", "ratio_old"
    )
    new_recall = recall_by_label(new_model.predict(test_set)).select(
        "label", col("recall").alias("ratio_new")
    )
    return old_recall.join(new_recall, "label")


def threshold_curve(scored: DataFrame, positive_label: str = "spam") -> DataFrame:
    """Compute the precision-recall curve of labelled rows, using each distinct `score` as an inclusive threshold."""
    is_positive = col("label") == positive_label
    counts = count_if(is_positive).alias("true_pos"), count_if(~is_positive).alias(
        "false_pos"
    )
    by_threshold = stage(scored.groupBy(col("score").alias("threshold")).agg(*counts))
    n_positive = by_threshold.agg(F.sum("true_pos")).scalar()
    return running(
        by_threshold, [desc("threshold")], true_pos=F.sum, false_pos=F.sum
    ).withColumns(
        {
            "spam_precision": col("true_pos") / (col("true_pos") + col("false_pos")),
            "spam_recall": try_divide("true_pos", n_positive),
        }
    )


def precision_and_recall(
    predicted: DataFrame, expected: DataFrame, group_col: str
) -> DataFrame:
    """Compute precision and recall over distinct rows, per `group_col`. Both inputs must have the same columns."""
    combined = predicted.withColumn("is_found", lit(True)).unionByName(
        expected.withColumn("is_found", lit(False))
    )
    items = combined.groupBy(*predicted.columns).agg(
        F.max("is_found").alias("found"), (~F.min("is_found")).alias("expected")
    )
    true_positives = count_if(col("found") & col("expected"))
    return items.groupBy(group_col).agg(
        try_divide(true_positives, count_if("found")).alias("precision"),
        try_divide(true_positives, count_if("expected")).alias("recall"),
    )
