"""Tests for Spark ML stages and spam pipelines. Texts that don't come from the archive are synthetic."""

import shutil

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer, StringIndexer, Tokenizer

from mailmill.ml.classifiers import NearestCentroid, NetworkClassifier
from mailmill.ml.pipelines import PipelineClassifier
from mailmill.ml.text import SentenceEncoder, TextCleaner
from mailmill.models.persistence import load_model, save_model
from mailmill.plans import analyses
from mailmill.queries import pipelines
from tests.plain_models import ReferenceModel
from tests.support import (
    assert_same_rows,
    make_emails_df,
    make_df,
    held_out,
    collect_as_dict,
    get_physical_plan,
    stored,
    make_texts_df,
    collect_sorted_tuples,
    words,
)
from tests.test_models import corpus
from tests.test_pretrained import export_onnx_model
from tests.test_training import per_class_recall

WORDPIECE_VECTORS = {
    "[UNK]": [0, 0],
    "WIN": [1, 0],
    "free": [1, 0.2],
    "plan": [0, 1],
    "budget": [0.1, 1],
    "Budget": [0, 0.8],
}


def test_saved_pipeline_bundles_encoder_and_is_portable(spark, tmp_path):
    encoder = SentenceEncoder(
        modelPath=export_onnx_model(tmp_path, WORDPIECE_VECTORS, []),
        inputCol="document",
        outputCol="vector",
    )
    network = NetworkClassifier(
        featuresCol="vector", predictionCol="verdict", maxEpochs=3, numTasks=2
    )
    model = Pipeline(stages=[TextCleaner(), encoder, network]).fit(corpus(spark))
    texts_df = make_texts_df(spark, "free, WIN!", "plan…budget", "", "é", None)
    expected = collect_sorted_tuples(model.transform(texts_df))
    assert [row[-1] for row in expected] == ["spam", "ham", None, None, None]
    assert "Exchange" not in get_physical_plan(model.transform(texts_df))

    model.save(str(tmp_path / "saved"))
    shutil.copytree(tmp_path / "saved", tmp_path / "copied")
    for file in (tmp_path / "model.onnx", *(tmp_path / "saved").rglob("model.onnx")):
        file.write_text("deliberately ruined, for the test")
    assert (
        collect_sorted_tuples(
            PipelineModel.load(str(tmp_path / "copied")).transform(texts_df)
        )
        == expected
    )


def test_unfitted_pipeline_persists_params_and_works_with_mllib_stages(spark, tmp_path):
    network = NetworkClassifier(
        featuresCol="counts", maxEpochs=9, dropout=0.25, numTasks=2
    )
    hashing_tf = HashingTF(inputCol="words", outputCol="counts", numFeatures=32)
    Pipeline(
        stages=[Tokenizer(inputCol="text", outputCol="words"), hashing_tf, network]
    ).save(str(tmp_path / "recipe"))
    pipeline = Pipeline.load(str(tmp_path / "recipe"))
    model = pipeline.fit(corpus(spark), {pipeline.getStages()[-1].maxEpochs: 2})
    params = model.stages[-1].getOrDefault("network")["training"]
    assert (params["epochs"], params["dropout"], params["batch_size"]) == (2, 0.25, 64)
    save_model(spark, model, str(tmp_path / "model"))
    predictions_df = load_model(spark, str(tmp_path / "model")).predict(
        make_texts_df(spark, "win free money!", "budget")
    )
    assert collect_sorted_tuples(predictions_df) == [(0, "spam"), (1, "ham")]


def test_param_set_to_none_uses_default_after_save_and_load(spark, tmp_path):
    NetworkClassifier(numTasks=None, maxEpochs=3).setParams(maxEpochs=None).save(
        str(tmp_path / "stage")
    )
    loaded = NetworkClassifier.load(str(tmp_path / "stage"))
    assert (loaded.getOrDefault("numTasks"), loaded.getOrDefault("maxEpochs")) == (
        None,
        10,
    )


def test_predicts_nearest_centroid_and_breaks_ties_by_label_order(spark):
    rows = [
        ("b", [4.0, 0.0]),
        ("b", [2.0, 0.0]),
        ("a", [-3.0, 0.0]),
        ("a", None),
        (None, [0.0, 4.0]),
    ]
    examples_df = make_df(spark, rows, "label string, embedding array<double>")
    scored_rows = NearestCentroid().fit(examples_df).transform(examples_df).collect()
    assert [row.prediction for row in scored_rows] == ["b", "b", "a", None, "a"]
    assert [row.distances for row in scored_rows[3:]] == [None, {"a": 5, "b": 5}]
    for predicate in ("label = 'b'", "false"):
        predictions_df = (
            NearestCentroid().fit(examples_df.filter(predicate)).transform(examples_df)
        )
        assert set(
            collect_sorted_tuples(predictions_df.select("distances", "prediction"))
        ) == {(None, None)}


def test_add_spam_flags_accepts_native_mllib_pipeline(spark, store, tmp_path):
    stages = [
        Tokenizer(inputCol="text", outputCol="id"),
        HashingTF(inputCol="id", outputCol="features", numFeatures=64),
        StringIndexer(inputCol="label", outputCol="class"),
        LogisticRegression(labelCol="class", maxIter=3),
    ]
    Pipeline(stages=stages).fit(corpus(spark)).save(path := str(tmp_path / "model"))
    store.add_emails(
        make_emails_df(
            spark, *({"body": body} for body in ("win free", "the budget", " ", None))
        )
    )
    with pytest.raises(ValueError, match="holds numbers"):
        analyses.add_spam_flags(store, load_model(spark, path))
    report = analyses.add_spam_flags(
        store, load_model(spark, path, labels=["ham", "spam"])
    )
    assert (
        collect_sorted_tuples(store.spam.read())
        == [(1, True), (2, False), (3, None), (4, None)]
        and report.ratio == 0.25
    )


def test_pipeline_classifier_uses_first_annotation_as_label(spark):
    def make_classifier(columns: str) -> PipelineClassifier:
        annotations_expr = "transform(array_remove(split(text, ' '), ''), word -> named_struct('result', word)) AS category"
        stage = SQLTransformer(
            statement=f"SELECT {columns}, {annotations_expr} FROM __THIS__"
        )
        return PipelineClassifier(PipelineModel([stage]), "category.result")

    assert collect_sorted_tuples(
        make_classifier("*").predict(make_texts_df(spark, "spam ham", None))
    ) == [(0, "spam"), (1, None)]
    with pytest.raises(ValueError, match="drops the columns"):
        make_classifier("text").predict(make_texts_df(spark, "spam"))


@pytest.mark.parametrize(
    "name, least_recall",
    [("archive", 0.75), ("large_archive", 0.85), ("odd_archive", 0)],
)
def test_encoder_classifier_meets_min_recall_on_held_out_files_and_emails(
    spark, request, name, least_recall
):
    archive = request.getfixturevalue(name)
    rows = collect_sorted_tuples(pipelines.train_spam_on_encoder(spark, archive))
    texts = {("mail", str(row["id"])): row["body"] for row in stored(archive, "emails")}
    held_out_files = (
        row for row in stored(archive, "spam_corpus") if held_out(row["text"])
    )
    texts |= {("corpus", row["filepath"]): row["text"] for row in held_out_files}
    predictions = {row[:2]: row[3] for row in rows}
    prediction_by_text = {}
    assert len(rows) == len(texts)
    for key, text in texts.items():
        assert (predictions[key] is None) == (not words(text)) and predictions[
            key
        ] == prediction_by_text.setdefault(text, predictions[key])
    assert (
        min(per_class_recall(row[2:] for row in rows if row[0] == "corpus"))
        >= least_recall
    )
    label_pairs = (
        (row["is_spam"], predictions.get(("mail", str(row["id"]))))
        for row in stored(archive, "email_spam")
    )
    recalls = per_class_recall(
        (flag, prediction == "spam")
        for flag, prediction in label_pairs
        if flag is not None and prediction
    )
    assert np.mean(recalls) >= min(least_recall, 0.7)


def test_trains_on_stored_embeddings_and_spam_flags(spark, archive):
    rows = collect_sorted_tuples(pipelines.train_spam_on_stored_vectors(spark, archive))
    flags = {row["id"]: row["is_spam"] for row in stored(archive, "email_spam")}
    assert (
        all((label == "spam") == flags[email_id] for email_id, label, _ in rows)
        and 0.1 < len(rows) / len(flags) < 0.3
    )
    assert np.mean(per_class_recall(row[1:] for row in rows)) >= 0.7


@pytest.mark.parametrize("name", ["archive", "odd_archive", "empty_archive"])
def test_encoder_baseline_matches_reference_centroid_distances(spark, request, name):
    archive = request.getfixturevalue(name)
    encoder = ReferenceModel(archive, "encoder")
    weights = stored(archive, "spam_weights")
    expected = []
    tokens_by_class = (
        [row["token"] for row in weights if (row["baseline_weight"] or 0) * sign > 0]
        for sign in (-1, 1)
    )
    centroids = [
        np.mean(list(map(encoder.vector, tokens)), axis=0)
        for tokens in tokens_by_class
        if tokens
    ]
    for row in stored(archive, "spam_corpus"):
        if held_out(row["text"]):
            result = None, None, None
            if (vector := encoder.vector(row["text"])) and len(centroids) == 2:
                ham_distance, spam_distance = (
                    float(np.linalg.norm(vector - centroid)) for centroid in centroids
                )
                result = (
                    ham_distance,
                    spam_distance,
                    "spam" if spam_distance < ham_distance else "ham",
                )
            expected.append((row["filepath"], row["label"], *result))
    assert_same_rows(pipelines.score_encoder_baseline(spark, archive), expected)


def test_encoder_udf_runs_once_when_output_is_filtered(spark, tmp_path):
    embedded_df = SentenceEncoder(
        modelPath=export_onnx_model(tmp_path, WORDPIECE_VECTORS, [])
    ).transform(make_texts_df(spark, "WIN plan", ""))
    non_null_df = embedded_df.filter("embedding is not null")
    assert get_physical_plan(non_null_df).count(
        "ArrowEvalPython"
    ) == 1 and collect_as_dict(non_null_df, "id", "embedding") == {0: [0.5, 0.5]}
