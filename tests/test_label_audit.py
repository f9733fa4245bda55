"""Tests for label error detection. Rows that don't come from the archive are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when, xxhash64

from mailmill.ml.classifiers import NearestCentroid
from mailmill.ml.label_audit import (
    audit_on_encoder,
    predict_out_of_fold,
    flag_suspect_labels,
)
from mailmill.sources.archive import read_table
from tests.support import make_df, records, stored, words


def test_flags_row_when_another_label_meets_its_confidence_threshold(spark):
    cases = [
        ("a", 1.0),
        ("a", 1.0),
        ("a", 0.25),
        ("b", 0.25),
        ("b", 0.625),
        ("b", 0.625),
        (None, 0.875),
        ("a", None),
    ]
    rows = [
        (label, None if prob_a is None else {"a": prob_a, "b": 1 - prob_a})
        for label, prob_a in cases
    ]
    scored_df = spark.createDataFrame(
        rows, "label string, probability map<string, double>"
    )
    # The per-class confidence thresholds are 0.75 for a and 0.5 for b.
    actual = flag_suspect_labels(scored_df).collect()
    assert [row.label_probability for row in actual] == [
        1,
        1,
        0.25,
        0.75,
        0.375,
        0.375,
        None,
        None,
    ]
    assert [row.suggested for row in actual] == [
        "a",
        "a",
        "b",
        "b",
        None,
        None,
        "a",
        None,
    ]
    assert [row.is_suspect for row in actual] == [n == 2 for n in range(len(cases))]
    assert flag_suspect_labels(scored_df.limit(0)).collect() == []


def test_out_of_fold_prediction_excludes_row_and_its_duplicates_from_training(spark):
    vectors_df = make_df(
        spark,
        [(str(n), [float(n)]) for n in range(12)] * 2,
        "label string, embedding array<double>",
    )
    predictions = predict_out_of_fold(
        vectors_df, NearestCentroid(), n_folds=2
    ).collect()
    assert len(predictions) == 24 and not any(
        row.label in row.distances for row in predictions
    )
    with pytest.raises(ValueError, match="another fold"):
        predict_out_of_fold(vectors_df, NearestCentroid(), n_folds=1)


def test_audit_detects_mislabeled_files(spark, large_archive, model_folders):
    # Inject label noise by flipping about 5% of the labels.
    corpus_df = read_table(spark, large_archive, "spam_corpus").withColumn(
        "moved", xxhash64("filepath") % 20 == 0
    )
    noisy_label = when((col("label") == "spam") != col("moved"), "spam").otherwise(
        "ham"
    )
    rows = records(
        audit_on_encoder(
            corpus_df.withColumn("label", noisy_label), model_folders["encoder"]
        )
    )
    is_blank = {
        row["filepath"]: not words(row["text"])
        for row in stored(large_archive, "spam_corpus")
    }
    assert len(rows) == len(is_blank)
    assert all(
        (row["label_probability"] is None) == is_blank[row["filepath"]] for row in rows
    )
    recall, fpr = (
        np.mean([row["is_suspect"] for row in rows if row["moved"] == flipped])
        for flipped in (True, False)
    )
    assert recall > 0.6 and fpr < 0.03
