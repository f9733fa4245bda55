"""Tests for the CRF layer on a pretrained tagger. Sentences and models not taken from the archive are synthetic."""

import shutil
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from mailmill.models import crf, onnx
from mailmill.models.crf import CrfTagger, Layer, Stretches, word_features
from mailmill.models.descent import minimise
from mailmill.models.onnx import OnnxEncoder, OnnxTagger
from mailmill.models.persistence import load_model, save_model
from mailmill.plans import analyses
from mailmill.queries import pretrained
from mailmill.schemas import ENTITY_TYPES
from tests.support import (
    make_emails_df,
    make_df,
    held_out,
    collect_as_dict,
    stored,
    make_texts_df,
    collect_sorted_tuples,
    words,
)
from tests.test_pretrained import export_onnx_model
from tests.test_sequence_tagger import ENTITY_LISTS_SCHEMA, brute_force_decode

LABELS = ["B-PER", "I-PER", "O", "B-ORG", "I-ORG"]
# Per-word argmax splits "Ada Marsh Bank" into a PER entity followed by an ORG entity.
WORDPIECE_LOGITS = {
    "[UNK]": [0, 0, 4, 0, 0],
    "Ada": [3, 0, 0, 2, 0],
    "Marsh": [0, 3, 0, 0, 2],
    "Bank": [0, 0, 0, 2, 3],
}


def random_layer(rng, tags):
    neutral = Layer.neutral(LABELS, tags)
    return neutral.moved(rng.normal(size=np.vstack(neutral).size))


def plain_features(text, scores):
    shapes = [
        (word[0].isupper(), word[0].isupper() and word.isupper(), word[0].isdigit())
        for word in text
    ]
    padded = [
        [0] * 8,
        *(
            [*np.exp(row) / np.exp(row).sum(), *shape]
            for row, shape in zip(scores, shapes)
        ),
        [0] * 8,
    ]
    return np.array(
        [
            [*padded[n + 1], *padded[n], *padded[n + 2], *row - np.mean(row)]
            for n, row in enumerate(scores)
        ]
    )


def test_features_and_segments_do_not_cross_text_boundaries():
    texts = [["x"], ["Émile", "B2", "3M"], ["go"], ["to", "Ada"] * 35]
    rng = np.random.default_rng(0)
    scores = [rng.normal(size=(len(text), len(LABELS))) for text in texts]
    gold_tags = [
        [{"pos": 0, "tag": 3}],
        [{"pos": 7, "tag": 1}],
        None,
        [{"pos": 63, "tag": 1}, {"pos": 64, "tag": 2}],
    ]
    columns = {
        "words": texts,
        "scores": [logits.tolist() for logits in scores],
        "named": gold_tags,
    }
    batch = pa.record_batch(
        {**columns, "places": [[0], [0, 1, 7], [0], list(range(70))]}
    ).slice(1)
    assert word_features(batch) == pytest.approx(
        np.vstack(list(map(plain_features, texts[1:], scores[1:])))
    )
    segments = Stretches.of(batch)
    assert segments.lengths.tolist() == [3, 1, 64, 6]
    assert np.flatnonzero(segments.tags).tolist() == [2, 67, 68]
    assert np.flatnonzero(segments.before).tolist() == [68, 69]


@pytest.mark.parametrize("seed", range(3))
def test_loss_matches_brute_force_and_gradient_matches_finite_differences(seed):
    rng = np.random.default_rng(seed)
    layer = random_layer(rng, ["O", "B-PER", "I-PER"])
    # The first element of each path is the tag preceding the segment.
    paths = [[0, 1], [1, 2, 2, 0, 1], [0, 0, 1, 2], [2, 1, 1, 2, 0, 0]]
    features = [rng.normal(size=(len(path) - 1, len(layer.mixing))) for path in paths]

    def score_path(path, rows):
        return sum(
            layer.transitions[pair] + row @ layer.mixing[:, pair[1]]
            for pair, row in zip(pairwise(path), rows)
        )

    def negative_log_likelihood(path, rows):
        path_scores = [
            score_path((path[0], *candidate), rows)
            for candidate in product(range(3), repeat=len(rows))
        ]
        return np.logaddexp.reduce(path_scores) - score_path(path, rows)

    tags, prev_tags = (
        np.concatenate([path[part] for path in paths])
        for part in (slice(1, None), slice(-1))
    )
    segments = Stretches(
        np.vstack(features), tags, prev_tags, np.array(list(map(len, features)))
    )
    loss, *gradient = segments.loss_and_gradient(layer)
    assert loss == pytest.approx(sum(map(negative_log_likelihood, paths, features)))
    perturbed_losses = [
        segments.loss_and_gradient(layer.moved(step))[0]
        for step in 1e-7 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-7, abs=1e-4
    )


def test_minimise_converges_on_ill_conditioned_quadratic():
    factor = np.random.default_rng(0).normal(size=(30, 8)) * 3.0 ** np.arange(8)
    hessian = factor.T @ factor
    optimum = np.arange(8.0)

    def loss_and_gradient(point):
        return 1 + (point - optimum) @ hessian @ (point - optimum) / 2, hessian @ (
            point - optimum
        )

    assert minimise(
        loss_and_gradient, np.zeros(8), hessian.diagonal() / 50, 40, 1e-14
    ) == pytest.approx(optimum, abs=1e-5)


def test_decodes_best_sequence_across_window_boundaries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(crf, "_WORDS_AT_ONCE", 7)
    rng = np.random.default_rng(1)
    logits = {word: rng.normal(size=5).astype("f4") for word in ("[UNK]", *"abcdef")}
    base = OnnxTagger(spark, export_onnx_model(tmp_path, logits, LABELS), max_tokens=2)
    tags = CrfTagger(base).tags
    emission_weights, transitions = layer = random_layer(rng, tags)
    # Bias transitions towards I- tags to produce entities longer than one window.
    transitions[:, 2::2] += 5
    texts = [
        rng.choice(list("abcdef"), 1 + n % 5, replace=False).tolist() for n in range(30)
    ]
    spans = collect_sorted_tuples(
        CrfTagger(base, layer).tag(
            make_texts_df(spark, *map(" ".join, texts), "", " ", None)
        )
    )

    predictions = [["O"] * len(text) for text in texts]
    for n, start, length, _, entity_type in spans:
        predictions[n][start : start + length] = [f"B-{entity_type}"] + [
            f"I-{entity_type}"
        ] * (length - 1)
    for text, predicted_tags in zip(texts, predictions):
        emissions = (
            plain_features(text, [logits[word] for word in text]) @ emission_weights
        )
        assert predicted_tags == [
            tags[tag_id]
            for tag_id in brute_force_decode(emissions, transitions[0], transitions)
        ]
    assert max(length for _, _, length, _, _ in spans) > 2


def test_training_fixes_split_entity_and_saved_model_tags_store(spark, store, tmp_path):
    base = OnnxTagger(
        spark, export_onnx_model(tmp_path, WORDPIECE_LOGITS, LABELS), max_tokens=8
    )
    rows = [
        ("ask Ada Marsh now", [], [], ["Ada Marsh"]),
        ("ask Ada Marsh Bank, now", [], ["Ada Marsh Bank"], []),
    ] * 20
    rows += [(None, ["Lost"], None, [None]), ("in Rome " * 200, ["Rome"], [], [])]
    adapted = CrfTagger.fit(
        make_df(spark, [(n, *row) for n, row in enumerate(rows)], ENTITY_LISTS_SCHEMA),
        base,
    )
    save_model(spark, adapted, str(tmp_path / "saved"))
    loaded = load_model(spark, str(tmp_path / "saved"))
    assert loaded.identity == adapted.identity != CrfTagger(base).identity

    store.add_emails(
        make_emails_df(
            spark, {"body": "see Ada Marsh at Ada Marsh Bank " * 500}, {"body": None}
        )
    )
    analyses.add_entities(store, base)
    assert collect_as_dict(store.entities.read(), "id", "org") == {1: ["Bank"] * 500}
    analyses.add_entities(store, loaded)
    assert collect_sorted_tuples(store.entities.read()) == [
        (1, [], ["Ada Marsh Bank"] * 500, ["Ada Marsh"] * 500)
    ]


def test_fit_on_empty_data_matches_base_model_without_b_tags(spark, tmp_path):
    logits = {"[UNK]": [2, 0, 0], "Ada": [0, 2, 0], "Latin": [2, 0, 2.5]}
    base = OnnxTagger(
        spark, export_onnx_model(tmp_path, logits, ["O", "I-PER", "I-MISC"])
    )
    tagger = CrfTagger.fit(make_df(spark, [], ENTITY_LISTS_SCHEMA), base)
    assert collect_sorted_tuples(
        tagger.tag(make_texts_df(spark, "Ada reads Latin"))
    ) == [(0, 0, 1, "Ada", "PER")]
    assert tagger.tag(make_texts_df(spark)).isEmpty()


@pytest.mark.parametrize("kind, method", [(OnnxTagger, "tag"), (OnnxEncoder, "embed")])
def test_saved_onnx_model_is_self_contained(spark, tmp_path, kind, method):
    model = kind(
        spark, export_onnx_model(tmp_path, WORDPIECE_LOGITS, LABELS), max_tokens=4
    )
    texts_df = make_texts_df(spark, "to Ada Marsh " * 3)
    expected = sorted(collect_sorted_tuples(getattr(model, method)(texts_df)))
    identity = model.identity
    save_model(spark, model, str(tmp_path / "saved"))
    shutil.copytree(tmp_path / "saved", tmp_path / "copied")
    for file in (tmp_path / "model.onnx", *(tmp_path / "saved").rglob("model.onnx")):
        file.write_text("deliberately ruined, for the test")
    loaded = load_model(spark, str(tmp_path / "copied"))
    assert (
        sorted(collect_sorted_tuples(getattr(loaded, method)(texts_df))),
        loaded.identity,
    ) == (expected, identity)


def test_adapted_tagger_outperforms_pretrained_on_held_out_mail(spark, archive):
    bodies = {row["id"]: words(row["body"]) for row in stored(archive, "emails")}
    gold = {row["id"]: row for row in stored(archive, "email_entities")}
    gold = {n: row for n, row in gold.items() if n in bodies and held_out(n)}
    expected = {
        (n, label, name)
        for n in gold
        for label in ENTITY_TYPES
        for name in gold[n][label.lower()] or ()
    }

    def f1(rows):
        predicted = {(n, label, chunk) for n, _, _, chunk, label in rows if n in gold}
        return 2 * len(expected & predicted) / (len(expected) + len(predicted))

    rows = sorted(
        collect_sorted_tuples(pretrained.adapt_pretrained_tagger(spark, archive))
    )
    assert all(
        n in gold and bodies[n][start : start + length] == chunk.split()
        for n, start, length, chunk, _ in rows
    )
    assert all(
        left[0] < right[0] or left[1] + left[2] <= right[1]
        for left, right in pairwise(rows)
    )
    assert f1(rows) > f1(
        collect_sorted_tuples(pretrained.tag_entities_pretrained(spark, archive))
    )


@pytest.mark.parametrize("name", ["odd_archive", "empty_archive"])
def test_query_handles_edge_case_and_empty_archives(spark, request, name):
    rows = collect_sorted_tuples(
        pretrained.adapt_pretrained_tagger(spark, request.getfixturevalue(name))
    )
    assert all(held_out(email_id) for email_id, *_ in rows)


def test_training_passes_reuse_preprocessed_records_for_short_and_long_texts(
    spark, tmp_path, monkeypatch
):
    base = OnnxTagger(
        spark, export_onnx_model(tmp_path, WORDPIECE_LOGITS, LABELS), max_tokens=8
    )
    rows = [
        (n, "ask Ada Marsh Bank " * n, [], ["Ada Marsh Bank"], []) for n in range(12)
    ]
    train_df = make_df(spark, rows, ENTITY_LISTS_SCHEMA)
    input_dtypes = []
    original = crf.tree_total
    monkeypatch.setattr(
        crf,
        "tree_total",
        lambda df, *args: input_dtypes.append(df.dtypes) or original(df, *args),
    )
    short_text_tagger = CrfTagger.fit(train_df, base, max_passes=3)
    monkeypatch.setattr(onnx, "_LONG_TEXT_BYTES", 100)
    long_text_tagger = CrfTagger.fit(train_df, base, max_passes=3)
    assert np.vstack(long_text_tagger.layer) == pytest.approx(
        np.vstack(short_text_tagger.layer)
    )
    assert input_dtypes and all(
        dtypes == [("records", "binary")] for dtypes in input_dtypes
    )
