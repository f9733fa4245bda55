"""Cross-validation tests for the neural spam classifier. Rows not read from the archive are synthetic."""

import pytest

from mailmill.ml.pipelines import fit_on_encoder
from mailmill.ml.tuning import DEFAULT_CANDIDATES, MeanRecall, tune_on_encoder
from mailmill.models.labels import TooFewLabelsError
from mailmill.operators.evaluation import split_train_test
from mailmill.queries import pipelines
from mailmill.sources.archive import read_table
from tests.support import make_df, records


def test_mean_recall_is_macro_averaged_and_counts_null_predictions_as_incorrect(
    spark, tmp_path
):
    rows = [("ham", "ham")] * 9 + [
        ("ham", None),
        ("spam", "spam"),
        ("spam", "ham"),
        (None, "spam"),
    ]
    predictions_df = make_df(spark, rows, "truth string, prediction string")
    MeanRecall(labelCol="truth").save(str(tmp_path / "saved"))
    evaluator = MeanRecall.load(str(tmp_path / "saved"))
    assert evaluator.evaluate(predictions_df) == pytest.approx((0.9 + 0.5) / 2)
    assert evaluator.evaluate(predictions_df.limit(0)) == 0


def test_saved_model_is_best_candidate_refit_on_full_training_set(
    spark, archive, model_folders
):
    report = records(pipelines.tune_spam_on_encoder(spark, archive))
    (best_row,) = (row for row in report if row["chosen"])
    assert len(report) == len(DEFAULT_CANDIDATES)
    assert best_row["mean_recall"] == max(row["mean_recall"] for row in report) > 0.75
    assert all((row["held_out_recall"] is not None) == row["chosen"] for row in report)

    (best_params,) = (
        params
        for params in DEFAULT_CANDIDATES
        if params.learning_rate == best_row["learning_rate"]
    )
    train_df, test_df = split_train_test(read_table(spark, archive, "spam_corpus"))
    reference_model = fit_on_encoder(train_df, model_folders["encoder"], best_params)
    assert best_row["held_out_recall"] == pytest.approx(
        MeanRecall().evaluate(reference_model.predict(test_df))
    )


def test_tuning_rejects_single_class_input(spark, model_folders):
    examples_df = make_df(
        spark,
        [("1", "ham", "plan"), ("2", None, "win")],
        "filepath string, label string, text string",
    )
    with pytest.raises(TooFewLabelsError):
        tune_on_encoder(examples_df, model_folders["encoder"])
