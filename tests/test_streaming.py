"""Streaming results match batch results across shuffled micro-batches, crashes and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from mailmill import schemas
from mailmill.models.language import LanguageDetector
from mailmill.models.linear import LinearSpamModel
from mailmill.plans.analyses import publish_views
from mailmill.queries import _inputs, loading, streams
from mailmill.sources.archive import ARCHIVE_TABLES, read_table, stream_table
from mailmill.sources.filesystem import SharedPath
from mailmill.sources.tables import Table
from mailmill.streaming import live_tables, mail
from tests import stdlib_mail
from tests.support import (
    after,
    make_arrow_table,
    assert_same_rows,
    make_df,
    collect_as_dict,
    records,
    stopping_at,
    stored,
    collect_sorted_tuples,
)

N_BATCHES = 3


class FileStreamFeeder:
    """Feeds a file stream by writing a table's rows to a landing directory in batches."""

    def __init__(self, spark, folder: Path, name: str, rows: list):
        self._schema = ARCHIVE_TABLES[name]
        self._folder = folder / f"landing-{name}"
        self._n_sent = 0
        self._rows = random.Random(name).sample(rows, len(rows))
        self._folder.mkdir()
        self.stream = spark.readStream.schema(self._schema).parquet(str(self._folder))

    def deliver(self, rows: list | None = None) -> None:
        rows = self._rows[self._n_sent :: N_BATCHES] if rows is None else rows
        pq.write_table(
            make_arrow_table(rows, self._schema),
            self._folder / f"{self._n_sent}.parquet",
        )
        self._n_sent += 1


def run_with_crashes(start_query, *feeders: FileStreamFeeder) -> None:
    """Run three batches, crashing and restarting before the second commits and just after the third commits."""
    commit = SharedPath.touch

    def commit_then_crash(path):
        commit(path)
        return True

    for crash_hook in (None, lambda path: True, commit_then_crash):
        for feeder in feeders:
            feeder.deliver()
        if crash_hook:
            with stopping_at(
                SharedPath,
                "touch",
                lambda path: "quarantine" not in str(path) and crash_hook(path),
            ):
                start_query().awaitTermination()
        start_query().awaitTermination()


@pytest.fixture
def feed(spark, tmp_path, odd_archive):
    return lambda name, archive=odd_archive: FileStreamFeeder(
        spark, tmp_path, name, stored(archive, name)
    )


@pytest.fixture
def model(spark, odd_archive):
    return LinearSpamModel(
        read_table(spark, odd_archive, "spam_weights"), "deployed_weight"
    )


@pytest.fixture(params=[2, 32], ids=["folding", "appending"])
def live(request, spark, tmp_path):
    return lambda table_cls: table_cls(
        spark, str(tmp_path / "table"), fold_after=request.param
    )


def test_ingest_loads_each_file_exactly_once_with_stable_ids(
    spark, store, feed, archive
):
    file_feeder = feed("mail_files", archive)
    id_snapshots = []

    def start_query():
        id_snapshots.append(collect_as_dict(store.emails.read(), "filepath", "id"))
        return mail.stream_ingest(file_feeder.stream, store)

    run_with_crashes(start_query, file_feeder)
    file_feeder.deliver(stored(archive, "mail_files"))
    start_query().awaitTermination()
    expected = stdlib_mail.parse_valid_emails(stored(archive, "mail_files"))
    assert_same_rows(store.emails.read().drop("id"), expected)
    assert all(
        snapshot.items() <= id_snapshots[-1].items() for snapshot in id_snapshots
    )
    assert sorted(id_snapshots[-1].values()) == list(range(1, len(expected) + 1))
    assert len(collect_as_dict(store.quarantine.read(), "filepath", "reason")) > 0
    assert_same_rows(streams.stream_ingest_mail(spark, archive).drop("id"), expected)


def test_streaming_pipeline_recovers_between_table_writes_and_matches_batch(
    spark, store, feed, archive
):
    file_feeder = feed("mail_files", archive)
    models = [
        factory(spark, archive)
        for factory in (
            _inputs.sample_detector,
            _inputs.gazetteer,
            _inputs.deployed_model,
        )
    ]
    for table in (store.language, store.entities, store.spam):
        file_feeder.deliver()
        with stopping_at(
            Table,
            "append",
            lambda target, *_, failing_table=table: target is failing_table,
        ):
            mail.stream_chain(file_feeder.stream, store, *models).awaitTermination()
    mail.stream_chain(file_feeder.stream, store, *models).awaitTermination()
    assert (
        store.language.read().count()
        == store.spam.read().count()
        == store.emails.read().count()
    )
    expected_df = loading.mail_directory_to_enriched_view(spark, archive).drop("id")
    for view_df in (publish_views(store), streams.stream_enrich_mail(spark, archive)):
        assert collect_sorted_tuples(
            view_df.select(*expected_df.columns)
        ) == collect_sorted_tuples(expected_df)


def test_spam_scores_and_flags(spark, tmp_path, store, feed, model, odd_archive):
    email_feeder = feed("emails")
    scores = Table(spark, str(tmp_path / "scores"), schemas.SPAM_SCORES)
    run_with_crashes(
        lambda: mail.stream_spam_scores(email_feeder.stream, scores, model),
        email_feeder,
    )
    assert collect_sorted_tuples(scores.read()) == collect_sorted_tuples(
        streams.stream_flag_spam(spark, odd_archive)
    )
    mail.stream_spam_flags(email_feeder.stream, store.spam, model).awaitTermination()
    assert collect_sorted_tuples(store.spam.read()) == collect_sorted_tuples(
        scores.read().drop("score")
    )


def test_restart_reuses_original_language_detector(spark, store, feed):
    email_feeder = feed("emails")
    for email_id, lang in enumerate(["first", "second"]):
        email_feeder.deliver([{"id": email_id, "body": "word"}])
        samples_df = make_df(spark, [(lang, "word")], "label string, text string")
        mail.stream_language(
            email_feeder.stream,
            store.language,
            lambda: LanguageDetector.fit(samples_df),
        ).awaitTermination()
    assert collect_sorted_tuples(store.language.read()) == [(0, "first"), (1, "first")]


def test_daily_spam_ratio(spark, feed, live, model, odd_archive):
    email_feeder = feed("emails")
    daily_ratios = live(live_tables.DailySpamRatio)
    run_with_crashes(
        lambda: daily_ratios.start(email_feeder.stream, model), email_feeder
    )
    assert collect_sorted_tuples(daily_ratios.read()) == collect_sorted_tuples(
        streams.stream_daily_spam_ratio(spark, odd_archive)
    )


def test_entity_counts(spark, feed, live, odd_archive):
    annotation_feeder = feed("entity_annotations")
    counts = live(live_tables.EntityCounts)
    run_with_crashes(lambda: counts.start(annotation_feeder.stream), annotation_feeder)
    assert collect_sorted_tuples(counts.read()) == collect_sorted_tuples(
        streams.stream_entity_counts(spark, odd_archive)
    )


def test_sender_bursts(spark, feed, live, odd_archive):
    email_feeder = feed("emails")
    bursts = live(live_tables.SenderBursts)
    run_with_crashes(lambda: bursts.start(email_feeder.stream), email_feeder)
    assert collect_sorted_tuples(bursts.read()) == collect_sorted_tuples(
        streams.stream_sender_bursts(spark, odd_archive)
    )


def test_late_arriving_email_merges_two_bursts(feed, live):
    email_feeder = feed("emails")
    bursts = live(live_tables.SenderBursts)
    for time_offsets, expected_sizes in (
        ([0, 100, 1300, 1400, 5000, 5000], [2, 2]),
        ([700], [5]),
    ):
        email_feeder.deliver(
            [
                {"id": offset, "sender": "a@x.example", "sent_at": after(offset)}
                for offset in time_offsets
            ]
        )
        bursts.start(email_feeder.stream).awaitTermination()
        assert [row["n_emails"] for row in records(bursts.read())] == expected_sizes


def test_enriched_view_joins_four_independent_streams(spark, feed, live, odd_archive):
    feeders = [
        feed(name)
        for name in ("emails", "email_language", "email_spam", "email_entities")
    ]
    view = live(live_tables.EnrichedView)
    run_with_crashes(
        lambda: view.start(*(feeder.stream for feeder in feeders)), *feeders
    )
    assert collect_sorted_tuples(view.read()) == collect_sorted_tuples(
        streams.stream_join_analyses(spark, odd_archive)
    )


def test_first_deliveries_deduplicates_by_message_id(spark, feed, live, archive):
    copies_by_id = {}
    for file in stored(archive, "mail_files"):
        if message_id := stdlib_mail.headers(file["content"]).get("message-id"):
            copies_by_id.setdefault(message_id, []).append(
                (file["modified_at"], file["filepath"])
            )
    expected = [
        (msg_id, min(copies)[1], min(copies)[0], max(copies)[0], len(copies))
        for msg_id, copies in copies_by_id.items()
    ]
    file_feeder = feed("mail_files", archive)
    deliveries = live(live_tables.FirstDeliveries)
    run_with_crashes(lambda: deliveries.start(file_feeder.stream), file_feeder)
    assert_same_rows(deliveries.read(), expected)
    assert_same_rows(streams.stream_first_deliveries(spark, archive), expected)


def test_table_is_compacted_only_when_new_parts_are_large_enough(spark, tmp_path):
    counts = live_tables.EntityCounts(spark, str(tmp_path), fold_after=2)
    part_counts = []
    for batch_id, batch_size in enumerate([50_000, 1, 1, 50_000, 1]):
        batch_df = (
            spark.range(batch_size)
            .selectExpr("'PER'", "string(id)", "1L", "1L", "id")
            .toDF(*counts.SCHEMA.names)
        )
        counts.add(batch_df, f"batch-{batch_id}")
        part_counts.append(len(counts.table.parts()))
    assert part_counts == [1, 2, 3, 4, 1]
    assert collect_sorted_tuples(
        counts.read().filter("chunk IN ('0', '1')").select("n_emails")
    ) == [(2,), (5,)]


def test_file_backlog_is_split_into_micro_batches(spark, tmp_path, odd_archive):
    read_table(spark, odd_archive, "emails").repartition(3).write.parquet(
        str(tmp_path / "emails.parquet")
    )
    bursts = live_tables.SenderBursts(spark, str(tmp_path / "bursts"))
    bursts.start(
        stream_table(spark, str(tmp_path), "emails", batch_bytes=1)
    ).awaitTermination()
    assert len(bursts.table.parts()) == 3
    assert collect_sorted_tuples(bursts.read()) == collect_sorted_tuples(
        streams.stream_sender_bursts(spark, odd_archive)
    )


def test_query_with_trigger_interval_keeps_running(spark, tmp_path, feed, model):
    email_feeder = feed("emails")
    flags = Table(spark, str(tmp_path / "flags"), schemas.EMAIL_SPAM)
    query = mail.stream_spam_flags(
        email_feeder.stream, flags, model, every="100 milliseconds"
    )
    try:
        for n in (1, 2):
            email_feeder.deliver([{"id": n, "body": "free"}])
            query.processAllAvailable()
            assert flags.read().count() == n
    finally:
        query.stop()
