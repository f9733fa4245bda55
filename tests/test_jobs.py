"""Tests for the analysis, pipeline and maintenance jobs: their output and recovery after an interruption."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from mailmill import schemas
from mailmill.models.gazetteer import Gazetteer
from mailmill.models.language import LanguageDetector
from mailmill.models.linear import LinearSpamModel
from mailmill.plans import analyses, chain, maintenance
from mailmill.queries import loading
from mailmill.sources.filesystem import SharedPath
from mailmill.sources.store import ConstraintError, MailStore
from mailmill.sources.tables import Table
from tests import stdlib_mail
from tests.support import (
    after,
    make_emails_df,
    make_df,
    collect_as_dict,
    message,
    records,
    stopping_at,
    stored,
    tokens,
    collect_sorted_tuples,
    write_tree,
)

BODIES = ["win money with Ada Marsh", "der Plan ist gut", None, " "]


@pytest.fixture
def spam_model(spark):
    return LinearSpamModel(
        make_df(spark, [("win", 2), ("plan", -1)], "token string, weight bigint")
    )


@pytest.fixture
def tagger(spark):
    return Gazetteer(make_df(spark, [("Ada Marsh", "PER")], schemas.GAZETTEER))


@pytest.fixture(scope="module")
def detector(spark):
    samples = [("en", "win with money"), ("de", "der ist gut")]
    return LanguageDetector.fit(make_df(spark, samples, "label string, text string"))


@pytest.fixture
def filled(spark, store):
    store.add_emails(make_emails_df(spark, *({"body": body} for body in BODIES)))
    return store


def test_interrupted_analysis_preserves_table_and_rerun_overwrites_it(
    spark, filled, spam_model
):
    filled.spam.append(make_df(spark, [(2, True), (2, True)], schemas.EMAIL_SPAM))
    with stopping_at(SharedPath, "touch"):
        analyses.add_spam_flags(filled, spam_model)
    assert collect_sorted_tuples(filled.spam.read()) == [(2, True), (2, True)]
    for _ in range(2):
        assert tuple(analyses.add_spam_flags(filled, spam_model)) == (4, 1, 2, 0.25)
    assert collect_as_dict(filled.spam.read(), "id", "is_spam") == {
        1: True,
        2: False,
        3: None,
        4: None,
    }


def test_backfills_process_only_emails_with_missing_results(
    spark, filled, spam_model, detector
):
    filled.spam.append(
        make_df(spark, [(1, None), (2, True), (2, True), (9, True)], schemas.EMAIL_SPAM)
    )
    filled.language.append(
        make_df(spark, [(1, "xx"), (2, None)], schemas.EMAIL_LANGUAGE)
    )
    ids_per_call = []

    class SpyModel:
        def predict(self, texts_df):
            ids_per_call.append(sorted(collect_as_dict(texts_df, "id", "text")))
            return spam_model.predict(texts_df)

    for _ in range(2):
        analyses.backfill_spam_flags(filled, SpyModel())
        analyses.backfill_language(filled, detector)
        assert collect_as_dict(filled.spam.read(), "id", "is_spam") == {
            1: True,
            2: True,
            3: None,
            4: None,
        }
        assert collect_as_dict(filled.language.read(), "id", "lang") == {
            1: "xx",
            2: "de",
            3: "und",
            4: "und",
        }
    assert ids_per_call == [[1, 3, 4], [3, 4]]


def test_restart_reuses_staged_mentions(spark, filled, tagger):
    with stopping_at(Table, "replace", lambda table, *_: table is filled.entities):
        analyses.add_entities(filled, tagger)
    staged_version = filled.mentions.version
    analyses.add_entities(filled, tagger)
    assert filled.mentions.version == staged_version
    assert collect_sorted_tuples(filled.entities.read()) == [(1, [], [], ["Ada Marsh"])]


def test_entities_are_recomputed_when_emails_or_tagger_change(spark, filled, tagger):
    analyses.add_entities(filled, tagger)
    filled.add_emails(make_emails_df(spark, {"id": 5, "body": "Ada Marsh"}))
    analyses.add_entities(filled, tagger)
    assert sorted(collect_as_dict(filled.entities.read(), "id", "per")) == [1, 5]
    analyses.add_entities(
        filled, Gazetteer(make_df(spark, [("Plan", "ORG")], schemas.GAZETTEER))
    )
    assert collect_sorted_tuples(filled.entities.read()) == [(2, [], ["Plan"], [])]


def test_merge_annotations_is_idempotent(spark, store):
    store.entities.append(
        make_df(
            spark,
            [(n, None, ["Old"], []) for n in (1, 2, 3, 3)],
            schemas.EMAIL_ENTITIES,
        )
    )
    batch_df = make_df(
        spark,
        [(1, ["New"], [("entity", "LOC")]), (2, [], [])],
        schemas.ENTITY_ANNOTATIONS,
    )
    for _ in range(2):
        analyses.merge_annotations(store, batch_df)
        assert collect_sorted_tuples(store.entities.read()) == [
            (1, ["New"], [], []),
            (3, None, ["Old"], []),
        ]


class TestChain:
    @pytest.fixture
    def run(self, store, tmp_path, detector, tagger, spam_model):
        source = write_tree(
            tmp_path / "mail",
            {"a/1": message(BODIES[0]), "a/2": message(BODIES[1]), "a/3": b"junk"},
        )
        return lambda only=None: chain.run_chain(
            store, source, detector, tagger, spam_model, only
        )

    EXPECTED = [(1, "en", True, ["Ada Marsh"]), (2, "de", False, None)]

    def test_restart_skips_completed_stages_and_next_run_recomputes_them(
        self, spark, store, run
    ):
        with stopping_at(chain, "add_spam_flags"):
            run()
        versions = store.emails.version, store.language.version, store.entities.version
        assert (
            collect_sorted_tuples(run().select("id", "lang", "is_spam", "per"))
            == self.EXPECTED
        )
        assert (
            store.emails.version,
            store.language.version,
            store.entities.version,
        ) == versions
        assert spark.sql("SELECT count(*) FROM enriched_emails").first()[0] == 2
        run()
        assert store.language.version == versions[1] + 1

    def test_runs_only_the_selected_stage(self, store, run):
        assert collect_sorted_tuples(run("ingest").select("id", "lang")) == [
            (1, None),
            (2, None),
        ]
        assert collect_sorted_tuples(run("spam").select("is_spam", "lang")) == [
            (False, None),
            (True, None),
        ]
        with pytest.raises(ValueError, match="unknown stage"):
            run("typo")

    def test_orphaned_analysis_row_fails_constraint_check(self, spark, store, run):
        store.spam.append(make_df(spark, [(9, True)], schemas.EMAIL_SPAM))
        with pytest.raises(ConstraintError, match="email_spam: 1 x unknown_id"):
            run("check")

    def test_enriched_view_matches_reference_on_archive(self, spark, archive):
        weights = {
            row["token"]: row["deployed_weight"] or 0
            for row in stored(archive, "spam_weights")
        }
        expected_emails = stdlib_mail.assign_ids(
            stdlib_mail.parse_valid_emails(stored(archive, "mail_files"))
        )
        rows_by_id = {
            row["id"]: row
            for row in records(loading.mail_directory_to_enriched_view(spark, archive))
        }
        assert len(rows_by_id) == len(expected_emails)
        for email in expected_emails:
            row, body_tokens = rows_by_id[email["id"]], set(tokens(email["body"]))
            assert all(
                row[name] == email[name]
                for name in ("filepath", "sent_at", "sender", "subject", "body")
            )
            assert row["is_spam"] == (
                sum(weights.get(token, 0) for token in body_tokens) > 0
                if body_tokens
                else None
            )
            assert row["lang"] and all(name in row["body"] for name in row["per"] or ())
        assert any(row["per"] for row in rows_by_id.values())


def test_check_constraints_writes_violating_ids(spark, store):
    store.emails.append(
        make_emails_df(
            spark, {"id": 1}, {"id": 1, "sender": None}, {"id": 2, "sender": ""}
        )
    )
    store.spam.append(
        make_df(spark, [(2, True), (9, True), (9, True)], schemas.EMAIL_SPAM)
    )
    summary_df = maintenance.check_constraints(store)
    assert summary_df.count() == 8 and summary_df.filter("violations > 0").count() == 4
    assert collect_sorted_tuples(
        store.table("violations", schemas.VIOLATIONS).read()
    ) == [
        ("email_spam", "repeated_id", 9, 1),
        ("email_spam", "unknown_id", 9, 2),
        ("emails", "null_sender", 1, 1),
        ("emails", "repeated_id", 1, 1),
    ]


def test_deduplication_resumes_after_interruption_and_is_idempotent(spark, store):
    base_email = {"filepath": "a/1", "sent_at": after(0), "to_addrs": ["x", "y"]}
    variants = [
        {},
        {},
        {"to_addrs": ["y", "x"]},
        {"sent_at": after(0.000001)},
        {"filepath": None},
        {"filepath": None},
    ]
    store.add_emails(
        make_emails_df(spark, *(base_email | variant for variant in variants))
    )
    store.spam.append(
        make_df(spark, [(1, True), (2, True), (2, True)], schemas.EMAIL_SPAM)
    )
    with stopping_at(Table, "replace", lambda table, *_: table is store.emails):
        maintenance.remove_reloaded_emails(store)
    assert collect_sorted_tuples(maintenance.remove_reloaded_emails(store)) == [
        (2, 1, 2)
    ]
    assert sorted(collect_as_dict(store.emails.read(), "id", "filepath")) == [
        1,
        3,
        4,
        5,
        6,
    ]
    assert collect_sorted_tuples(store.spam.read()) == [(1, True)]
    assert maintenance.remove_reloaded_emails(store).isEmpty()


def test_compaction_writes_balanced_files_partitioned_by_month_and_sorted_by_sender(
    spark, store
):
    rows = (
        {
            "sender": "hot" if n % 3 else f"s{n % 50}",
            "sent_at": after(0) if n % 10 else None,
        }
        for n in range(3000)
    )
    store.add_emails(make_emails_df(spark, *rows))
    for _ in range(2):
        compacted_table = maintenance.compact_emails(store, n_files=5)
    files = [Path(urlparse(uri).path) for uri in compacted_table.read().inputFiles()]
    assert {file.parent.name for file in files} == {
        "sent_month=2022-03",
        "sent_month=unknown",
    }
    senders_per_file = [
        pq.ParquetFile(file).read(["sender"])["sender"].to_pylist() for file in files
    ]
    assert all(senders == sorted(senders) for senders in senders_per_file)
    assert (
        sum(map(len, senders_per_file)) == 3000
        and max(map(len, senders_per_file)) < 800
        and len(files) <= 6
    )


def test_merge_small_files_preserves_rows_and_marks_old_parts_superseded(spark, store):
    for n in range(3):
        store.spam.append(make_df(spark, [(n, True)], schemas.EMAIL_SPAM), f"batch-{n}")
    old_parts = store.spam.parts()
    assert store.spam.superseded() == []
    maintenance.merge_small_files(store.spam)
    assert len(store.spam.read().inputFiles()) == 1 and store.spam.read().count() == 3
    assert store.spam.superseded() == old_parts and store.spam.label == "batch-2"


def test_missing_store_raises_file_not_found(spark, tmp_path, spam_model):
    with pytest.raises(FileNotFoundError, match="no table"):
        analyses.add_spam_flags(MailStore(spark, str(tmp_path / "typo")), spam_model)
