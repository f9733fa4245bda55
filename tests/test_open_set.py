"""Tests for open-set language detection. Texts that don't come from the archive are synthetic."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from mailmill.models.open_set import OpenSetDetector
from mailmill.operators.evaluation import split_train_test
from mailmill.plans.training import to_language_examples
from mailmill.queries import language
from mailmill.sources.archive import read_table
from tests.support import (
    make_df,
    held_out,
    collect_as_dict,
    stored,
    make_texts_df,
    collect_sorted_tuples,
)


def chars_with_contexts(text, order):
    """Yield each character to predict with its n-gram contexts, from shortest to longest."""
    for word in (f"<{word}>" for word in set(text.lower().split())):
        for pos in range(1, len(word)):
            yield word[pos], [
                word[pos - size : pos] for size in range(min(order, pos + 1))
            ]


def witten_bell_log_likelihood(training, text, order):
    counts_by_context = defaultdict(Counter)
    for char, contexts in (
        pair for sample in training for pair in chars_with_contexts(sample, order)
    ):
        for context in contexts:
            counts_by_context[context][char] += 1
    log_probs = []
    for char, contexts in chars_with_contexts(text, order):
        prob = 1 / 65_536
        for counts in filter(None, map(counts_by_context.get, contexts)):
            prob = (counts[char] + len(counts) * prob) / (counts.total() + len(counts))
        log_probs.append(math.log(prob))
    return np.mean(log_probs)


@pytest.mark.parametrize("order", [1, 4])
def test_scores_match_witten_bell_log_likelihood(spark, as_if_huge, order):
    samples = [
        ("de", "Schöne Grüße und schöne Tage"),
        ("de", "und die Tage"),
        ("de", "sehr schön"),
        ("de", "die See"),
    ]
    samples += [
        ("en", "the sea and the sun"),
        ("en", "a season"),
        ("en", "these reasons"),
        ("en", "then and there"),
    ]
    samples_df = make_df(
        spark,
        [*samples, (None, "xyz"), ("fr", "12"), ("fr", None)],
        "label string, text string",
    )
    detector = OpenSetDetector.fit(samples_df, order)
    train_rows = collect_sorted_tuples(split_train_test(samples_df, "text", 75, 7)[0])
    texts = ["the seasons", "SCHÖN und grün", "день", "a"]
    scores = collect_as_dict(
        detector.fits(make_texts_df(spark, *texts, "4 2", None)), "id", "fits"
    )
    texts_by_language = [
        [text for label, text in train_rows if label == code] for code in ("de", "en")
    ]
    for text_id, text in enumerate(texts):
        assert scores[text_id] == pytest.approx(
            [
                witten_bell_log_likelihood(training, text, order)
                for training in texts_by_language
            ]
        )
    assert scores[4] == scores[5] == [None, None]
    assert collect_sorted_tuples(
        detector.predict(make_texts_df(spark, "4 2", None))
    ) == [(0, "und"), (1, "und")]


def test_leaving_out_language_matches_training_without_it(spark, archive):
    train_df, test_df = split_train_test(
        to_language_examples(read_table(spark, archive, "language_samples"))
    )
    expected_df = OpenSetDetector.fit(
        train_df.filter("label <> 'fr'"), max_chars=4097
    ).predict(test_df)
    actual_df = language.reject_unknown_languages(spark, archive).filter(
        "left_out = 'fr'"
    )
    assert collect_as_dict(actual_df, "sample_id", "prediction") == collect_as_dict(
        expected_df, "sample_id", "prediction"
    )


def test_rejects_left_out_language_and_detects_known_languages(spark, large_archive):
    samples = [
        row
        for row in stored(large_archive, "language_samples")
        if row["lang"] and row["text"]
    ]
    text_lengths = {row["sample_id"]: len(row["text"]) for row in samples}
    test_ids = [
        row["sample_id"]
        for row in samples
        if held_out(row["text"]) and any(map(str.isalpha, row["text"]))
    ]
    rows = collect_sorted_tuples(
        language.reject_unknown_languages(spark, large_archive)
    )
    for left_out in {row["lang"] for row in samples}:
        fold_rows = [row[1:] for row in rows if row[0] == left_out]
        assert sorted(row[0] for row in fold_rows) == sorted(test_ids) and all(
            row[2] not in (left_out, None) for row in fold_rows
        )
        long_text_results = [
            (lang, prediction)
            for sample_id, lang, prediction in fold_rows
            if text_lengths[sample_id] >= 200
        ]
        assert (
            np.mean(
                [
                    prediction == "und"
                    for lang, prediction in long_text_results
                    if lang == left_out
                ]
            )
            >= 0.9
        )
        assert (
            np.mean(
                [
                    prediction == lang
                    for lang, prediction in long_text_results
                    if lang != left_out
                ]
            )
            >= 0.9
        )


def test_detector_fit_on_empty_data_predicts_undetermined(spark):
    detector = OpenSetDetector.fit(make_df(spark, [], "label string, text string"))
    assert collect_sorted_tuples(detector.predict(make_texts_df(spark, "word"))) == [
        (0, "und")
    ]
