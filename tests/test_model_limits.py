"""Tests that models retain rare or long inputs and are independent of cluster configuration. All texts are synthetic."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import lit

from mailmill.models.labels import TooFewLabelsError
from mailmill.models.language import PREFIX_CHARS, LanguageDetector
from mailmill.models.naive_bayes import NaiveBayes
from mailmill.models.network import Training
from mailmill.models.neural import NeuralClassifier
from mailmill.models.persistence import has_model, load_model, save_model
from mailmill.models.tfidf import TfidfBayes
from mailmill.models.word_tagger import WordTagger
from mailmill.operators.evaluation import recall_by_label, split_train_test
from mailmill.operators.joins import estimate_broadcast_bytes
from mailmill.plans import analyses, training
from mailmill.queries._inputs import load_word_vectors
from mailmill.schemas import EMAIL_ENTITIES
from mailmill.sources.archive import read_table
from tests.conftest import configured
from tests.support import (
    make_emails_df,
    make_df,
    collect_as_dict,
    make_texts_df,
    collect_sorted_tuples,
)

ENTITY_LISTS_SCHEMA = (
    "id bigint, text string, loc array<string>, org array<string>, per array<string>"
)


def test_detects_minority_language_despite_class_imbalance(spark):
    majority_df = spark.range(120_000).select(
        lit("en").alias("label"), lit("the and of").alias("text")
    )
    minority_df = make_df(
        spark, [("cy", "mae hi yn braf heddiw")], "label string, text string"
    )
    predictions_df = LanguageDetector.fit(majority_df.union(minority_df)).predict(
        make_texts_df(spark, "mae hi yn braf", "the")
    )
    assert collect_as_dict(predictions_df, "id", "prediction") == {0: "cy", 1: "en"}


@pytest.mark.parametrize(
    "max_chars, expected", [(None, ["de", "de"]), (PREFIX_CHARS, ["de", "und"])]
)
def test_detector_truncates_text_only_when_max_chars_is_set(spark, max_chars, expected):
    detector = LanguageDetector.fit(
        make_df(spark, [("de", "und")], "label string, text string"),
        max_chars=max_chars,
    )
    predictions_df = detector.predict(
        make_texts_df(spark, " " * 4094 + "und", " " * 4095 + "und")
    )
    assert collect_as_dict(predictions_df, "id", "prediction") == dict(
        enumerate(expected)
    )


@pytest.mark.parametrize(
    "name, near_capitals",
    [
        ("Royal Society For The Study Of Very Long And Winding River Names", True),
        ("von der heide", False),
    ],
)
def test_tagger_learns_long_and_lowercase_entity_names(spark, name, near_capitals):
    train_df = make_df(
        spark,
        [(n, f"we wrote to {name} about item {n}", [], [name], []) for n in range(20)],
        ENTITY_LISTS_SCHEMA,
    )
    mentions_df = WordTagger.fit(train_df, near_capitals).tag(
        make_texts_df(spark, f"we wrote to {name} about it")
    )
    assert collect_sorted_tuples(mentions_df) == [
        (0, 3, len(name.split()), name, "ORG")
    ]


def test_training_job_includes_lowercase_words_and_singleton_features(
    spark, store, tmp_path
):
    bodies = [f"we wrote to von der heide about item{n}" for n in range(40)]
    store.add_emails(make_emails_df(spark, *({"body": body} for body in bodies)))
    store.entities.append(
        make_df(
            spark,
            [(n, [], ["von der heide"], []) for n in range(1, 41)],
            EMAIL_ENTITIES,
        )
    )
    trained = training.train_entity_tagger(store, str(tmp_path / "all"))
    assert trained.report == [("ORG", 1.0, 1.0)]
    pruned = training.train_entity_tagger(
        store, str(tmp_path / "common"), partial(WordTagger.fit, min_count=2)
    )
    assert pruned.model.weights.count() < trained.model.weights.count()


def test_spam_flagging_rejects_saved_single_class_model(spark, store, tmp_path):
    corpus_df = make_df(
        spark,
        [(n, "spam", f"free {n}") for n in range(20)],
        "n int, label string, text string",
    )
    trained = training.train_classifier(
        corpus_df,
        training.with_constant_fallback(TfidfBayes.fit),
        str(tmp_path / "model"),
    )
    assert [(row.label, row.recall) for row in trained.report] == [("spam", 1.0)]
    with pytest.raises(TooFewLabelsError):
        analyses.add_spam_flags(store, load_model(spark, str(tmp_path / "model")))


def test_single_class_model_is_neither_saved_nor_deployed(spark, store, tmp_path):
    corpus_df = make_df(
        spark, [("spam", f"free {n}") for n in range(20)], "label string, text string"
    )
    with pytest.raises(TooFewLabelsError):
        training.train_and_deploy(
            store,
            corpus_df,
            str(tmp_path / "model"),
            training.with_constant_fallback(TfidfBayes.fit),
        )
    assert store.spam.version == 0 and not has_model(spark, str(tmp_path / "model"))


def test_lookup_bytes_bounds_broadcast_size_and_is_persisted(spark, tmp_path):
    train_df = make_df(
        spark,
        [(f"label{n % 12}", f"word{n} common") for n in range(60)],
        "label string, text string",
    )
    model = NaiveBayes.fit(train_df, min_files=1)
    assert (
        0
        < model._lookup.table.agg(estimate_broadcast_bytes()).first()[0]
        <= model.lookup_bytes
    )
    save_model(spark, model, str(tmp_path / "model"))
    assert load_model(spark, str(tmp_path / "model")).lookup_bytes == model.lookup_bytes


def test_network_is_independent_of_shuffle_partitions_and_persists_training_config(
    spark, archive, tmp_path
):
    corpus_df = read_table(spark, archive, "spam_corpus")
    config = Training(epochs=2)
    models = []
    for n_partitions in ("4", "200"):
        with configured(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            models.append(
                NeuralClassifier.fit(
                    corpus_df, load_word_vectors(spark, archive), config
                )
            )
    assert np.array_equal(models[0].network.parameters, models[1].network.parameters)
    save_model(spark, models[0], str(tmp_path / "model"))
    assert load_model(spark, str(tmp_path / "model")).network.training == config


def test_recall_stays_high_when_task_count_exceeds_batch_size(spark, large_archive):
    train_df, test_df = split_train_test(
        read_table(spark, large_archive, "spam_corpus")
    )
    model = NeuralClassifier.fit(
        train_df, load_word_vectors(spark, large_archive), n_tasks=72
    )
    assert (
        min(
            collect_as_dict(
                recall_by_label(model.predict(test_df)), "label", "recall"
            ).values()
        )
        >= 0.85
    )
