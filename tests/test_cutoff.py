"""Tests for limiting the false positive rate. Scores not taken from the archive are synthetic."""

import numpy as np
import pytest

from mailmill.ml.cutoff import CutOff, FalsePositiveRateLimit
from mailmill.queries import pipelines
from tests.support import stored, collect_sorted_tuples

PREDICTIONS_SCHEMA = "label string, probability map<string, double>"


def scored(spark, pairs):
    rows = [
        (label, None if score is None else {"ham": 1 - score, "spam": score})
        for label, score in pairs
    ]
    return spark.createDataFrame(rows, PREDICTIONS_SCHEMA)


@pytest.mark.parametrize(
    "percent, n_ham", [(1, 99), (1, 98), (29, 99), (10, 500), (99, 3), (5, 0)]
)
def test_selects_lowest_threshold_within_false_positive_limit(spark, percent, n_ham):
    ham = np.random.default_rng(n_ham).random(n_ham).round(2).tolist()
    df = scored(
        spark,
        [
            *(("ham", score) for score in ham),
            ("spam", 0.995),
            (None, 0.999),
            ("ham", None),
        ],
    )
    # Finite-sample correction: count the next unseen row as one extra false positive.
    valid_thresholds = [
        t
        for t in ham
        if 100 * (sum(score > t for score in ham) + 1) <= percent * (n_ham + 1)
    ]
    assert FalsePositiveRateLimit(rate=percent / 100).fit(df).getOrDefault(
        "threshold"
    ) == min(valid_thresholds, default=1.0)


def test_predicts_most_likely_negative_label_at_or_below_threshold(spark, tmp_path):
    CutOff(threshold=0.5, positiveLabel="c").save(str(tmp_path / "saved"))
    probs = [(0.2, 0.2, 0.6), (0.2, 0.3, 0.5), (0.3, 0.3, 0.4)]
    df = spark.createDataFrame(
        [*((None, dict(zip("abc", row))) for row in probs), (None, None)],
        PREDICTIONS_SCHEMA,
    )
    predictions = CutOff.load(str(tmp_path / "saved")).transform(df).collect()
    assert [row.prediction for row in predictions] == ["c", "b", "a", None]
    with pytest.raises(ValueError, match="between 0 and 1"):
        FalsePositiveRateLimit(rate=5).fit(df)


def test_deployed_model_meets_false_positive_and_recall_targets_on_held_out_data(
    spark, large_archive
):
    rows = collect_sorted_tuples(
        pipelines.flag_spam_with_few_false_alarms(spark, large_archive, rate=0.02)
    )
    ham, spam = (
        [pred == "spam" for _, _, label, pred in rows if label == target]
        for target in ("ham", "spam")
    )
    # Double the variance: the threshold and the measured rate both come from samples of about this size.
    assert (
        np.mean(ham) <= 0.02 + 2 * np.sqrt(2 * 0.02 / len(ham)) and np.mean(spam) >= 0.7
    )
    assert sum(row[0] == "mail" for row in rows) == len(stored(large_archive, "emails"))
