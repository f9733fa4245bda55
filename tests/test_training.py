"""Accuracy tests for trained models on held-out rows of the archive."""

from collections import defaultdict

import numpy as np
import pytest

from mailmill.models.naive_bayes import NaiveBayes
from mailmill.models.labels import TooFewLabelsError
from mailmill.plans import training
from mailmill.queries import entities, language, spam_training, streams
from mailmill.schemas import ENTITY_TYPES
from mailmill.sources.archive import read_table
from tests.support import (
    make_emails_df,
    held_out,
    collect_as_dict,
    records,
    stopping_at,
    stored,
    tokens,
    collect_sorted_tuples,
    words,
)


@pytest.fixture(params=["archive", "large_archive"])
def sized(request) -> tuple[str, bool]:
    """Return an archive path and whether the archive is large enough for the stricter accuracy thresholds."""
    return request.getfixturevalue(request.param), request.param == "large_archive"


def per_class_recall(pairs) -> list[float]:
    hits_by_label = defaultdict(list)
    for label, prediction in pairs:
        hits_by_label[label].append(label == prediction)
    return [np.mean(hits) for hits in hits_by_label.values()]


def test_neural_model_outperforms_baseline(spark, sized):
    archive, is_large = sized
    labels, counts, baseline_recalls, recalls = zip(
        *collect_sorted_tuples(spam_training.train_spam_classifier(spark, archive))
    )
    test_labels = [
        row["label"]
        for row in stored(archive, "spam_corpus")
        if row["text"] and held_out(row["text"])
    ]
    assert labels == ("ham", "spam") and counts == (
        test_labels.count("ham"),
        test_labels.count("spam"),
    )
    assert np.mean(recalls) > max(np.mean(baseline_recalls), 0.75) and (
        min(recalls) >= 0.85 or not is_large
    )


def test_logistic_regression_matches_newtons_method(spark, archive):
    embeddings = {
        row["token"]: row["embedding"] for row in stored(archive, "token_vectors")
    }
    corpus = stored(archive, "spam_corpus")
    vectors_per_doc = (
        [embeddings[token] for token in tokens(row["text"]) if token in embeddings]
        for row in corpus
    )
    features = np.array(
        [[*np.mean(vectors or [[0.0] * 16], axis=0), 1] for vectors in vectors_per_doc]
    )
    test_mask = np.array([held_out(row["text"]) for row in corpus])
    x = features[~test_mask]
    y = np.array([row["label"] == "spam" for row in corpus])[~test_mask]
    weights = np.zeros(17)
    penalty = np.diag([0.001] * 16 + [0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - y) / len(x) + penalty @ weights
        hessian = x.T * (p * (1 - p)) @ x / len(x) + penalty
        weights -= np.linalg.solve(hessian, gradient)
    probabilities = 1 / (1 + np.exp(-features @ weights))
    expected = {
        row["filepath"]: p
        for row, p, is_test in zip(corpus, probabilities, test_mask)
        if is_test
    }
    actual = collect_as_dict(
        spam_training.train_spam_logistic(spark, archive), "filepath", "p_spam"
    )
    assert actual == pytest.approx(expected, abs=1e-6)


def test_logistic_regression_returns_no_rows_without_both_labels(spark, empty_archive):
    assert spam_training.train_spam_logistic(spark, empty_archive).isEmpty()


def test_deployed_model_agrees_with_stored_flags(spark, sized):
    archive, is_large = sized
    predicted_flags = collect_as_dict(
        spam_training.train_and_deploy_spam_model(spark, archive), "id", "is_spam"
    )
    assert {email_id: flag is None for email_id, flag in predicted_flags.items()} == {
        row["id"]: not tokens(row["body"]) for row in stored(archive, "emails")
    }
    stored_flags = {
        row["id"]: row["is_spam"]
        for row in stored(archive, "email_spam")
        if row["is_spam"] is not None
    }
    pairs = (
        (flag, predicted_flags[email_id])
        for email_id, flag in stored_flags.items()
        if predicted_flags.get(email_id) is not None
    )
    assert np.mean(per_class_recall(pairs)) >= (0.7 if is_large else 0.6)


def test_restart_after_model_save_skips_retraining(spark, store, odd_archive, tmp_path):
    store.add_emails(make_emails_df(spark, {"body": "free win"}))
    corpus_df = read_table(spark, odd_archive, "spam_corpus")
    model_path = str(tmp_path / "model")
    fit_calls = []

    def fit_model(examples_df):
        fit_calls.append(examples_df)
        return NaiveBayes.fit(examples_df)

    with stopping_at(training, "add_spam_flags"):
        training.train_and_deploy(store, corpus_df, model_path, fit_model)
    report = training.train_and_deploy(store, corpus_df, model_path, fit_model).report
    assert (
        len(fit_calls) == 1
        and [row.label for row in report] == ["ham", "spam"]
        and store.spam.read().count() == 1
    )


def test_model_learns_from_imbalanced_noisy_flags(spark, sized):
    archive, is_large = sized
    rows = collect_sorted_tuples(spam_training.retrain_spam_from_flags(spark, archive))
    flags = {
        row["id"]: row["is_spam"]
        for row in stored(archive, "email_spam")
        if row["is_spam"] is not None
    }
    labeled_emails = (
        row
        for row in stored(archive, "emails")
        if tokens(row["body"]) and row["id"] in flags
    )
    assert {row[:2] for row in rows} == {
        (row["id"], flags[row["id"]]) for row in labeled_emails if held_out(row["body"])
    }
    assert np.mean(per_class_recall(row[1:] for row in rows)) >= (
        0.7 if is_large else 0.6
    )


def test_language_detector_accuracy_on_held_out_samples(spark, sized):
    archive, is_large = sized
    rows = collect_sorted_tuples(language.train_language_detector(spark, archive))
    samples = stored(archive, "language_samples")
    valid_samples = (
        row
        for row in samples
        if row["lang"] and any(map(str.isalpha, row["text"] or ""))
    )
    assert sorted(row[0] for row in rows) == sorted(
        row["sample_id"] for row in valid_samples if held_out(row["text"])
    )
    assert np.mean([row[1] == row[2] for row in rows]) >= 0.85
    assert min(per_class_recall(row[1:] for row in rows)) >= 0.9 or not is_large


@pytest.mark.parametrize(
    "query", [language.add_language, streams.stream_detect_language]
)
def test_detected_language_has_highest_vocabulary_overlap(spark, archive, query):
    vocab_by_lang = defaultdict(set)
    for row in stored(archive, "language_samples"):
        if row["lang"]:
            vocab_by_lang[row["lang"]].update(tokens(row["text"]))
    detected_langs = collect_as_dict(query(spark, archive), "id", "lang")
    emails = stored(archive, "emails")
    hits = []
    assert len(detected_langs) == len(emails) and set(detected_langs.values()) <= {
        *vocab_by_lang,
        "und",
    }
    for row in emails:
        body_prefix = (row["body"] or "")[:4097]
        overlap_by_lang = {
            lang: len(vocab.intersection(tokens(body_prefix)))
            for lang, vocab in vocab_by_lang.items()
        }
        assert any(map(str.isalpha, body_prefix)) or detected_langs[row["id"]] == "und"
        if len(body_prefix) >= 200:
            hits.append(
                overlap_by_lang.get(detected_langs[row["id"]])
                == max(overlap_by_lang.values())
            )
    assert np.mean(hits) >= 0.9


def test_language_backfill_preserves_stored_codes_and_matches_held_out_labels(
    spark, sized
):
    archive, _ = sized
    stored_langs = {row["id"]: row["lang"] for row in stored(archive, "email_language")}
    body_lengths = {
        row["id"]: len(row["body"] or "") for row in stored(archive, "emails")
    }
    rows = collect_sorted_tuples(language.backfill_language(spark, archive))
    assert sorted(row[0] for row in rows) == sorted(body_lengths)
    for email_id, is_held_out, stored_lang, detected, merged in rows:
        assert (is_held_out, stored_lang, merged) == (
            held_out(email_id),
            stored_langs.get(email_id),
            stored_lang or detected,
        ) and detected
    assert (
        np.mean(
            [
                row[2] == row[3]
                for row in rows
                if row[1] and row[2] and body_lengths[row[0]] >= 200
            ]
        )
        >= 0.8
    )


def test_entity_tagger_f1_on_held_out_emails(spark, sized):
    archive, is_large = sized
    bodies = {
        row["id"]: f" {' '.join(words(row['body']))} "
        for row in stored(archive, "emails")
    }
    test_rows = (
        row
        for row in stored(archive, "email_entities")
        if row["id"] in bodies and held_out(row["id"])
    )
    expected = {
        (row["id"], entity_type, name)
        for row in test_rows
        for entity_type in ENTITY_TYPES
        for name in row[entity_type.lower()] or ()
    }
    actual = collect_sorted_tuples(entities.train_entity_tagger(spark, archive))
    assert len(set(actual)) == len(actual) and all(
        held_out(email_id) and f" {chunk} " in bodies[email_id]
        for email_id, _, chunk in actual
    )
    assert 2 * len(expected.intersection(actual)) / (len(expected) + len(actual)) >= (
        0.65 if is_large else 0.5
    )


@pytest.mark.parametrize(
    "query",
    [
        entities.train_entity_tagger,
        entities.train_sequence_tagger,
        language.add_language,
        language.backfill_language,
        language.reject_unknown_languages,
        language.train_language_detector,
        spam_training.retrain_spam_from_flags,
        spam_training.train_spam_classifier,
    ],
    ids=lambda query: query.__name__,
)
@pytest.mark.parametrize("name", ["odd_archive", "empty_archive"])
def test_training_handles_edge_case_rows_and_empty_input(
    spark, request, as_if_huge, query, name
):
    rows = records(query(spark, request.getfixturevalue(name)))
    # Entities in odd_archive are unrelated to its email bodies, so a tagger may legitimately return no rows.
    assert (
        not rows
        if name == "empty_archive"
        else rows or query.__module__ == entities.__name__
    )


def test_deployment_handles_edge_case_rows_and_rejects_empty_corpus(
    spark, odd_archive, empty_archive, as_if_huge
):
    assert records(spam_training.train_and_deploy_spam_model(spark, odd_archive))
    with pytest.raises(TooFewLabelsError):
        spam_training.train_and_deploy_spam_model(spark, empty_archive)
