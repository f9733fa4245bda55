"""Tests for the models on small synthetic texts."""

import pytest

from mailmill import schemas
from mailmill.models import neural
from mailmill.models.embedding import WordVectors
from mailmill.models.gazetteer import Gazetteer
from mailmill.models.inference import flag_spam
from mailmill.models.labels import TooFewLabelsError
from mailmill.models.language import LanguageDetector
from mailmill.models.linear import LinearSpamModel
from mailmill.models.logistic import EmbeddingLogistic
from mailmill.models.naive_bayes import NaiveBayes
from mailmill.models.persistence import has_model, load_model, save_model
from mailmill.models.tfidf import TfidfBayes
from mailmill.models.word_tagger import WordTagger
from mailmill.sources.filesystem import SharedPath
from tests.support import (
    make_df,
    collect_as_dict,
    stopping_at,
    make_texts_df,
    collect_sorted_tuples,
)

LABELED_SCHEMA = "n int, label string, text string"


def make_labeled_df(spark, pairs):
    return make_df(spark, [(n, *pair) for n, pair in enumerate(pairs)], LABELED_SCHEMA)


def corpus(spark):
    return make_labeled_df(
        spark,
        [
            ("spam", "WIN free money!"),
            ("ham", "the plan, the budget"),
            ("ham", "Budget"),
        ]
        * 60,
    )


def vectors(spark):
    rows = [
        ("win", [1.0, 0.0]),
        ("free", [0.8, 0.1]),
        ("plan", [0.0, 1.0]),
        ("budget", [0.1, 0.7]),
    ]
    return WordVectors(make_df(spark, rows, schemas.TOKEN_VECTORS))


SPAM_MODELS = {
    "weights": lambda spark: LinearSpamModel(
        make_df(spark, [("win", 2), ("plan", -1)], "token string, weight bigint")
    ),
    "naive_bayes": lambda spark: NaiveBayes.fit(corpus(spark)),
    "neural": lambda spark: neural.NeuralClassifier.fit(corpus(spark), vectors(spark)),
    "logistic": lambda spark: EmbeddingLogistic.fit(corpus(spark), vectors(spark)),
    "tfidf": lambda spark: TfidfBayes.fit(corpus(spark)),
}


@pytest.mark.parametrize("kind", SPAM_MODELS)
def test_spam_flags_are_unchanged_after_model_save_and_load(spark, tmp_path, kind):
    fitted_model = SPAM_MODELS[kind](spark)
    save_model(spark, fitted_model, str(tmp_path))
    texts_df = make_texts_df(
        spark, "free win", "Win: FREE…", "plan budget", "", "é", None
    )
    for model in (fitted_model, load_model(spark, str(tmp_path))):
        flags = collect_as_dict(flag_spam(texts_df, model), "id", "is_spam")
        assert flags == {0: True, 1: True, 2: False, 3: None, 4: None, 5: None}


def test_load_model_ignores_partially_saved_model(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        load_model(spark, path)
    save_model(spark, SPAM_MODELS["weights"](spark), path)
    with stopping_at(SharedPath, "touch"):
        save_model(spark, vectors(spark), path)
    assert has_model(spark, path) and isinstance(
        load_model(spark, path), LinearSpamModel
    )


def test_naive_bayes_breaks_ties_by_label_order_and_falls_back_to_priors(spark):
    balanced_model = NaiveBayes.fit(
        make_labeled_df(spark, [("spam", "a x"), ("ham", "a y")]), min_files=1
    )
    assert set(
        collect_as_dict(
            balanced_model.predict(make_texts_df(spark, "a", "x y", None)),
            "id",
            "prediction",
        ).values()
    ) == {"ham"}
    no_vocab_model = NaiveBayes.fit(
        make_labeled_df(spark, [("spam", "a"), ("spam", ""), ("ham", "b")])
    )
    assert collect_sorted_tuples(
        no_vocab_model.predict(make_texts_df(spark, "b")).select(
            "prediction", "n_known"
        )
    ) == [("spam", 0)]


def test_fit_requires_at_least_two_labels(spark):
    with pytest.raises(TooFewLabelsError):
        TfidfBayes.fit(make_labeled_df(spark, [("ham", "a"), (None, "b")]))


@pytest.mark.parametrize("preparation", ["words", "trigrams"])
def test_detector_handles_raw_and_cleaned_text_and_falls_back_to_undetermined(
    spark, tmp_path, preparation
):
    samples = [
        ("de", "Schöne Grüße"),
        ("en", "kind regards"),
        ("ru", "Добрый день"),
        (None, "xyz"),
        ("fr", " "),
    ]
    save_model(
        spark,
        LanguageDetector.fit(
            make_labeled_df(spark, samples), preparation, max_chars=20
        ),
        str(tmp_path),
    )
    texts = [
        "GRÜßE",
        "Sch ne Gr e",
        "день 1",
        "regards" + " " * 13 + "Schöne Grüße",
        "xyz",
        "12 _",
        "",
        None,
    ]
    predictions = collect_as_dict(
        load_model(spark, str(tmp_path)).predict(make_texts_df(spark, *texts)),
        "id",
        "prediction",
    )
    assert [predictions[n] for n in range(len(texts))] == [
        "de",
        "de",
        "ru",
        "en",
        "und",
        "und",
        "und",
        "und",
    ]


def test_detector_without_training_samples_predicts_undetermined(spark):
    assert collect_sorted_tuples(
        LanguageDetector.fit(make_labeled_df(spark, [])).predict(
            make_texts_df(spark, "word")
        )
    ) == [(0, "und")]


def test_suppressed_gazetteer_match_still_suppresses_lower_priority_overlaps(
    spark, tmp_path
):
    entries = [
        ("a b c", "ORG"),
        ("c d", "LOC"),
        ("d", "PER"),
        ("x y", "PER"),
        ("x, y", "LOC"),
        ("y z", "ORG"),
    ]
    save_model(
        spark, Gazetteer(make_df(spark, entries, schemas.GAZETTEER)), str(tmp_path)
    )
    mentions_df = load_model(spark, str(tmp_path)).tag(
        make_texts_df(spark, "a b c d", "x y z d", "A b", "a b", None)
    )
    assert collect_sorted_tuples(mentions_df) == [
        (0, 0, 3, "a b c", "ORG"),
        (1, 0, 2, "x y", "LOC"),
        (1, 3, 1, "d", "PER"),
    ]


def test_word_tagger_generalizes_to_unseen_names(spark, either_size):
    def make_sentence(person: str, bank: str) -> str:
        return f"The plan is from {person} for you and {bank} today"

    surnames = ["Marsh", "Quill", "Stone", "Brook"]
    names = [
        (f"{first} {last}", f"{last}son Bank")
        for first in ("Ada", "Jon", "Eva", "Tom", "Uma")
        for last in surnames
    ]
    rows = [
        (n, make_sentence(person, bank), None, [bank], [person])
        for n, (person, bank) in enumerate(names)
    ]
    rows.append((-1, None, ["Lost"], [None], ["", "Absent Name"]))
    train_df = make_df(
        spark,
        rows,
        "id bigint, text string, loc array<string>, org array<string>, per array<string>",
    )
    mentions_df = WordTagger.fit(train_df).tag(
        make_texts_df(spark, make_sentence("Kim Vale", "Reedson Bank"), None)
    )
    assert collect_sorted_tuples(mentions_df) == [
        (0, 4, 2, "Kim Vale", "PER"),
        (0, 9, 2, "Reedson Bank", "ORG"),
    ]
