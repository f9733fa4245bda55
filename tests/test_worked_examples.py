"""Check reports on six synthetic emails against hand-computed results.

The tables include nulls, a re-ingested email, duplicate analysis rows, an orphaned id (99), and ties.
"""

from datetime import UTC, datetime
from math import log

import pytest

from mailmill.operators.evaluation import compare_models
from mailmill.queries import entities, language, lookups, people, spam, spam_training
from mailmill.queries._inputs import load_baseline_model, deployed_model
from mailmill.sources.archive import read_table
from tests.odd_archive import write_archive
from tests.support import assert_same_rows, held_out, collect_sorted_tuples

JAN, FEB, APR = (datetime(2022, month, 1, tzinfo=UTC) for month in (1, 2, 4))
ANN = "ann@x.example"
BOB = "bob@x.example"
CY = "cy@y.example"
ORG_NAME = "Tessivane Works"


def email(email_id, sent_at, sender, to, body, filepath, cc=None):
    return dict(
        id=email_id,
        sent_at=sent_at,
        sender=sender,
        to_addrs=to,
        cc_addrs=cc,
        body=body,
        filepath=filepath,
    )


TABLES = {
    "emails": [
        email(
            1,
            JAN,
            f"Ann <{ANN.upper()}>",
            [BOB, BOB],
            "budget budget",
            "a/in/1",
            cc=[BOB, CY],
        ),
        email(2, FEB, ANN, [BOB], "free", "a/in/2"),
        email(3, FEB, ANN, [BOB], "free", "b/in/2"),
        email(4, APR, BOB, [ANN], "invoice", "b/out/4"),
        email(5, None, "no address", [CY], None, None),
        email(6, APR, BOB, [ANN], "invoice", "b/out/4"),
    ],
    "email_language": [
        (1, "en"),
        (1, "en"),
        (2, "de"),
        (4, None),
        (99, "de"),
        (6, "en"),
    ],
    "email_spam": [(1, False), (2, True), (2, True), (3, None), (5, True), (99, True)],
    "email_entities": [
        (1, None, [ORG_NAME, ORG_NAME], ["Ada"]),
        (1, None, [ORG_NAME, ORG_NAME], ["Ada"]),
        (2, [], [ORG_NAME], None),
        (4, [], [ORG_NAME], ["Abe", None]),
        (99, ["Oslo"], [], []),
    ],
    "spam_corpus": [
        ("ham/1", "ham", "budget"),
        ("ham/2", "ham", "free budget"),
        ("spam/1", "spam", "FREE free"),
        ("spam/2", "spam", "free"),
        ("spam/3", "spam", ""),
    ],
    "spam_weights": [("free", None, 5), ("budget", 1, -3)],
}

EXPECTED = {
    spam.spam_ratio: [(5, 3, 1, 3 / 5)],
    spam.spam_ratio_by_sender_domain: [
        ("x.example", 5, 2, 1, 1 / 5),
        ("", 1, 0, 1, 1.0),
    ],
    spam.recipient_spam_exposure: [
        (BOB, 3, 1, 1 / 3, 1),
        (CY, 2, 1, 1 / 2, 0),
        (ANN, 2, 0, 0.0, 0),
    ],
    spam_training.spam_threshold_curve: [
        (5, 2, 0, 1.0, 2 / 3),
        (2, 2, 1, 2 / 3, 2 / 3),
        (0, 3, 1, 3 / 4, 1.0),
        (-3, 3, 2, 3 / 5, 1.0),
    ],
    language.language_counts: [(1, "de", 2), (2, "en", 2), (3, None, 1)],
    people.sender_profiles: [
        (ANN, 3, JAN, FEB, 2, 1, "de"),
        (BOB, 2, APR, APR, 1, 0, "en"),
    ],
    people.correspondent_edges: [
        (ANN, BOB, 3, 3, 1, 0, FEB, True),
        (ANN, CY, 1, 0, 1, 0, JAN, False),
        (BOB, ANN, 2, 2, 0, 0, APR, True),
    ],
    entities.top_entities: [
        ("ORG", 1, ORG_NAME, 2, 3),
        ("PER", 1, "Abe", 1, 1),
        ("PER", 2, "Ada", 1, 1),
    ],
    entities.entity_timeline: [
        ("ORG", ORG_NAME, "2022-01", 1, 2, 0, 1),
        ("ORG", ORG_NAME, "2022-02", 1, 1, 1, 2),
        ("ORG", ORG_NAME, "2022-04", 1, 1, 0, 3),
        ("PER", "Ada", "2022-01", 1, 1, 0, 1),
        ("PER", "Abe", "2022-04", 1, 1, 0, 1),
    ],
    lookups.mailbox_summary: [
        ("folder", "a", "in", 2, 2, 17, 1),
        ("folder", "b", "in", 1, 1, 4, 0),
        ("folder", "b", "out", 2, 1, 14, 0),
        ("folder", "", "", 1, 0, 0, 1),
        ("mailbox", "a", "*", 2, 2, 17, 1),
        ("mailbox", "b", "*", 3, 2, 18, 0),
        ("mailbox", "", "*", 1, 0, 0, 1),
        ("all", "*", "*", 6, 4, 35, 2),
    ],
    lookups.message_custodians: [
        (1, 1, 1, ["a"]),
        (2, 2, 2, ["a", "b"]),
        (4, 2, 1, ["b"]),
        (5, 1, 0, []),
    ],
    lookups.analysis_coverage: [
        ("2022-01", 1, 1, 1, 1, 0),
        ("2022-02", 2, 1, 1, 1, 0),
        ("2022-04", 2, 1, 0, 1, 0),
        ("unknown", 1, 0, 1, 0, 0),
    ],
    lookups.search_enriched_emails: [
        (1, JAN, f"Ann <{ANN.upper()}>", None, 2, ["Ada"])
    ],
    spam.spam_flag_changes: [
        ("ham", "ham", 1, 1),
        ("spam", "spam", 1, 2),
        ("unknown", "spam", 1, 3),
        ("missing", "ham", 2, 4),
        ("spam", "unknown", 1, 5),
    ],
    lookups.sql_over_views: [
        ("year", "en", "2022", 2, 0, 0.0),
        ("year", "de", "2022", 1, 1, 1.0),
        ("year", "none", "2022", 2, 0, 0.0),
        ("year", "none", "unknown", 1, 1, 1.0),
        ("lang", "en", "*", 2, 0, 0.0),
        ("lang", "de", "*", 1, 1, 1.0),
        ("lang", "none", "*", 3, 1, 1 / 3),
        ("all", "*", "*", 6, 2, 1 / 3),
    ],
    spam_training.assemble_documents: [
        ("corpus", "ham/1", ["budget"], 1, 1),
        ("corpus", "ham/2", ["free", "budget"], 2, 2),
        ("corpus", "spam/1", ["free", "free"], 2, 1),
        ("corpus", "spam/2", ["free"], 1, 1),
        ("corpus", "spam/3", [], 0, 0),
        ("mail", "1", ["budget", "budget"], 2, 1),
        ("mail", "2", ["free"], 1, 1),
        ("mail", "3", ["free"], 1, 1),
        ("mail", "4", ["invoice"], 1, 1),
        ("mail", "5", [], 0, 0),
        ("mail", "6", ["invoice"], 1, 1),
    ],
}


@pytest.fixture(scope="module")
def worked(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_matches_expected_rows(spark, worked, query):
    assert_same_rows(query(spark, worked), EXPECTED[query])


def test_compare_models_reports_per_class_recall(spark, worked):
    corpus_df = read_table(spark, worked, "spam_corpus")
    comparison_df = compare_models(
        corpus_df, load_baseline_model(spark, worked), deployed_model(spark, worked)
    )
    assert_same_rows(comparison_df, [("ham", 2, 0.0, 1 / 2), ("spam", 3, 0.0, 2 / 3)])


def test_emails_with_language(spark, worked):
    actual_df = lookups.emails_with_language(spark, worked).select("id", "body", "lang")
    assert collect_sorted_tuples(actual_df) == [
        (1, "budget budget", "en"),
        (2, "free", "de"),
        (4, "invoice", None),
        (6, "invoice", "en"),
    ]


def test_naive_bayes_weights_and_predictions(spark, tmp_path):
    def force_into_split(text: str, is_test: bool) -> str:
        """Append "!" until the text hashes into the requested split. Punctuation adds no tokens."""
        return (
            text if held_out(text) == is_test else force_into_split(f"{text}!", is_test)
        )

    train_rows = (
        [("spam", "free free win")] * 4 + [("ham", "Free plan")] + [("ham", "plan")] * 5
    )
    corpus_rows = [
        (f"{label}/{i}", label, force_into_split(text, False))
        for i, (label, text) in enumerate(train_rows)
    ]
    corpus_rows += [
        ("ham/a", "ham", force_into_split("free win", True)),
        ("spam/b", "spam", force_into_split("win", True)),
    ]
    archive = write_archive(tmp_path, {"spam_corpus": corpus_rows})
    weights = [("ham", "free", 1, 2 / 9, 0.6), ("ham", "plan", 6, 7 / 9, 0.6)]
    weights += [("spam", "free", 4, 5 / 6, 0.4), ("spam", "plan", 0, 1 / 6, 0.4)]
    expected_weights = [(*row[:3], *map(log, row[3:])) for row in weights]
    assert_same_rows(
        spam_training.train_naive_bayes_weights(spark, archive), expected_weights
    )
    expected_predictions = [
        ("ham/a", "ham", "spam", log(0.4 * 5 / 6)),
        ("spam/b", "spam", "ham", log(0.6)),
    ]
    assert_same_rows(
        spam_training.classify_held_out_files(spark, archive), expected_predictions
    )
