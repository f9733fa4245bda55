"""Tests for Viterbi decoding and the sequence tagger. Sentences that don't come from the archive are synthetic."""

from itertools import pairwise, product

import numpy as np
import pytest

from mailmill.models.persistence import load_model, save_model
from mailmill.models.scoring import SCALE
from mailmill.models.sequence_tagger import SequenceTagger, viterbi_decode
from mailmill.queries import entities
from mailmill.schemas import ENTITY_TYPES
from tests.support import (
    make_df,
    held_out,
    stored,
    make_texts_df,
    collect_sorted_tuples,
    words,
)

ENTITY_LISTS_SCHEMA = (
    "id bigint, text string, loc array<string>, org array<string>, per array<string>"
)


def brute_force_decode(emissions, start_scores, transitions):
    def score_sequence(tags):
        transition_score = sum(
            transitions[prev_tag][tag] for prev_tag, tag in pairwise(tags)
        )
        return (
            sum(start_scores[tag] for tag in tags[:1])
            + transition_score
            + sum(row[tag] for row, tag in zip(emissions, tags))
        )

    return list(
        max(
            product(range(len(start_scores)), repeat=len(emissions)), key=score_sequence
        )
    )


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(0, 6, 12)
    start_scores = rng.normal(size=4)
    transitions = rng.normal(size=(4, 4))
    start_scores[3] = transitions[:2, 3] = -np.inf
    emissions = rng.normal(size=(lengths.sum(), 4))
    emissions_by_text = np.split(emissions, np.cumsum(lengths)[:-1])
    expected = [
        tag
        for text_emissions in emissions_by_text
        for tag in brute_force_decode(text_emissions, start_scores, transitions)
    ]
    assert (
        viterbi_decode(emissions, lengths, start_scores, transitions).tolist()
        == expected
    )


def test_loaded_tagger_predicts_highest_scoring_valid_sequence(
    spark, either_size, tmp_path
):
    people = [
        f"{first} {last}"
        for first in ("Ada", "Jon", "Eva")
        for last in ("Marsh", "Quill", "Stone")
    ]
    rows = [(f"ask {name} today", [], [], [name]) for name in people * 3]
    rows += [(f"ask {name} Bank today", [], [f"{name} Bank"], []) for name in people]
    examples_df = make_df(
        spark,
        [
            (text_id, *row)
            for text_id, row in enumerate([*rows, (None, ["Lost"], None, [None])])
        ],
        ENTITY_LISTS_SCHEMA,
    )
    save_model(spark, SequenceTagger.fit(examples_df), str(tmp_path))
    tagger = load_model(spark, str(tmp_path))
    assert "I-ORG" not in {*tagger.transitions["O"], *tagger.transitions["B-PER"]}

    texts = [
        "ask Ada Marsh today",
        "ask Ada Marsh Bank",
        "Bank",
        "Stone Bank Eva Quill today",
        "today",
    ]
    mentions = collect_sorted_tuples(
        tagger.tag(
            make_texts_df(spark, *texts, "…", None, "ask Jon Quill today " * 3000)
        )
    )
    assert mentions[:2] == [
        (0, 1, 2, "Ada Marsh", "PER"),
        (1, 1, 3, "Ada Marsh Bank", "ORG"),
    ]
    assert sorted(row[1] for row in mentions if row[0] >= len(texts)) == list(
        range(1, 12_000, 4)
    )

    tags = tagger.words.tags
    scored_rows = sorted(
        collect_sorted_tuples(tagger.words.tag_scores(make_texts_df(spark, *texts)))
    )
    start_scores, *transitions = (
        [tagger.transitions[prev_tag].get(tag, -np.inf) for tag in tags]
        for prev_tag in ("O", *tags)
    )
    for text_id, text in enumerate(texts):
        predicted_tags = ["O"] * len(text.split())
        for _, start, size, _, entity_type in (
            row for row in mentions if row[0] == text_id
        ):
            predicted_tags[start : start + size] = [f"B-{entity_type}"] + [
                f"I-{entity_type}"
            ] * (size - 1)
        emissions = (
            np.array([row[-1] for row in scored_rows if row[0] == text_id]) / SCALE
        )
        assert predicted_tags == [
            tags[tag_index]
            for tag_index in brute_force_decode(emissions, start_scores, transitions)
        ]


@pytest.mark.parametrize("name, least_f1", [("archive", 0.7), ("large_archive", 0.76)])
def test_held_out_mentions_have_valid_spans_and_meet_min_f1(
    spark, request, name, least_f1
):
    archive = request.getfixturevalue(name)
    tokens_by_id = {row["id"]: words(row["body"]) for row in stored(archive, "emails")}
    held_out_rows = [
        row
        for row in stored(archive, "email_entities")
        if row["id"] in tokens_by_id and held_out(row["id"])
    ]
    expected = {
        (row["id"], entity_type, chunk)
        for row in held_out_rows
        for entity_type in ENTITY_TYPES
        for chunk in row[entity_type.lower()] or ()
    }
    mentions = sorted(
        collect_sorted_tuples(entities.train_sequence_tagger(spark, archive))
    )
    assert all(
        held_out(email_id)
        and tokens_by_id[email_id][start : start + size] == chunk.split()
        for email_id, start, size, chunk, _ in mentions
    )
    assert all(
        left[0] < right[0] or left[1] + left[2] <= right[1]
        for left, right in pairwise(mentions)
    )
    predicted = {
        (email_id, entity_type, chunk)
        for email_id, _, _, chunk, entity_type in mentions
    }
    assert 2 * len(expected & predicted) / (len(expected) + len(predicted)) >= least_f1


def test_tagger_fit_on_empty_data_returns_no_mentions(spark):
    assert (
        SequenceTagger.fit(make_df(spark, [], ENTITY_LISTS_SCHEMA))
        .tag(make_texts_df(spark, "Ada Marsh"))
        .isEmpty()
    )
