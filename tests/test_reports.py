"""Tests for reports that split large groups or use approximate aggregations."""

import random
from collections import Counter, defaultdict
from functools import partial

import pytest
from pyspark.sql.functions import array, col, concat, lit, when

from mailmill.operators import correspondents, entities, entity_reports, threads
from mailmill.queries import entities as entity_queries
from mailmill.queries import lookups, people
from mailmill.sources.archive import read_table
from tests.support import (
    address,
    after,
    assert_same_rows,
    make_emails_df,
    recipients,
    records,
    stored,
    collect_sorted_tuples,
)

ARCHIVES = ["large_archive", "odd_archive", "empty_archive"]


def test_subject_threads_are_independent_of_block_size(spark, odd_archive):
    emails_df = read_table(spark, odd_archive, "emails")
    assert collect_sorted_tuples(
        threads.subject_threads(emails_df, rows_per_block=3)
    ) == collect_sorted_tuples(threads.subject_threads(emails_df))


def test_thread_gap_limit_is_inclusive(spark):
    times = [0, threads.THREAD_GAP_SECONDS, 2 * threads.THREAD_GAP_SECONDS + 0.001]
    emails_df = make_emails_df(
        spark, *({"subject": "Plan", "sent_at": after(time)} for time in times)
    )
    assert collect_sorted_tuples(threads.subject_threads(emails_df)) == [
        (1, 1, 1, 2),
        (2, 1, 2, 2),
        (3, 3, 1, 1),
    ]


def test_reply_matches_latest_prior_email_from_any_addressee(spark):
    emails_df = make_emails_df(
        spark,
        {"subject": "Plan", "sender": "a@x", "sent_at": after(0)},
        {"subject": "plan", "sender": "B <b@x>", "sent_at": after(5)},
        {"subject": "Plan", "sender": "b@x", "sent_at": after(5)},
        {"subject": "Plan", "sender": "a@x", "sent_at": after(7.9)},
        {
            "subject": "Re: Plan",
            "sender": "c@x",
            "sent_at": after(7.9),
            "to_addrs": ["a@x", "b@x"],
        },
        {
            "subject": "Re: Plan",
            "sender": "c@x",
            "sent_at": after(9),
            "cc_addrs": ["a@x"],
        },
    )
    assert collect_sorted_tuples(threads.reply_times(emails_df)) == [
        (5, 2, 2),
        (6, None, None),
    ]


def test_long_subject_is_not_duplicated_per_recipient(spark):
    subject = "x" * 1_000_000
    to_addrs = [f"p{n}@x" for n in range(50_000)]
    emails_df = make_emails_df(
        spark,
        {"subject": subject, "sender": "p7@x", "sent_at": after(0)},
        {"subject": f"Re: {subject}", "sent_at": after(1), "to_addrs": to_addrs},
    )
    assert collect_sorted_tuples(threads.reply_times(emails_df)) == [(2, 1, 1)]


@pytest.mark.parametrize("period_seconds", [3, 25, 10_000])
def test_bursts_merge_incrementally_across_period_boundaries(spark, period_seconds):
    rng = random.Random(period_seconds)
    times = sorted(rng.choices(range(-1000, 1000), k=300))
    expected_bursts = []
    for time in times:
        if expected_bursts and time - expected_bursts[-1][-1] <= 10:
            expected_bursts[-1].append(time)
        else:
            expected_bursts.append([time])
    merge = partial(threads.merge_bursts, gap_seconds=10, period_seconds=period_seconds)
    rng.shuffle(times)
    initial_df, incremental_df = (
        threads.to_singleton_bursts(
            make_emails_df(spark, *({"sent_at": after(time)} for time in batch))
        )
        for batch in (times[:250], times[250:])
    )
    expected_rows = [
        ("a@x.example", after(burst[0]), after(burst[-1]), len(burst))
        for burst in expected_bursts
    ]
    assert_same_rows(merge(merge(initial_df).union(incremental_df)), expected_rows)


def test_entity_cooccurrence_is_independent_of_block_size(spark, odd_archive):
    entities_df = read_table(spark, odd_archive, "email_entities")
    actual_df, expected_df = (
        entity_reports.entity_cooccurrence(entities_df, block_size)
        for block_size in (2, 100)
    )
    assert_same_rows(actual_df, records(expected_df))


def test_annotations_round_trip_through_mentions(spark, odd_archive):
    annotations_df = read_table(spark, odd_archive, "entity_annotations")
    mentions_df = entities.explode_entities(annotations_df)
    assert collect_sorted_tuples(
        entities.explode_entities(entities.mentions_to_annotations(mentions_df))
    ) == collect_sorted_tuples(mentions_df)
    assert collect_sorted_tuples(
        entities.pivot_entities(mentions_df)
    ) == collect_sorted_tuples(entities.annotations_to_entities(annotations_df))


def assert_approx_equal(estimate: int, exact: int):
    assert abs(estimate - exact) <= max(0.05 * exact, 2 if exact else 0)


@pytest.mark.parametrize("name", ARCHIVES)
def test_approx_distinct_correspondents_are_within_tolerance(spark, request, name):
    archive = request.getfixturevalue(name)
    rows_by_month = defaultdict(list, all=[])
    for row in stored(archive, "emails"):
        for month in (
            "all",
            row["sent_at"].strftime("%Y-%m") if row["sent_at"] else "unknown",
        ):
            rows_by_month[month].append(row)
    actual = collect_sorted_tuples(
        people.approx_distinct_correspondents(spark, archive)
    )
    assert [row[:2] for row in actual] == sorted(
        (month, len(rows)) for month, rows in rows_by_month.items()
    )
    for month, _, n_senders, n_recipients in actual:
        assert_approx_equal(
            n_senders,
            len({address(row["sender"]) for row in rows_by_month[month]} - {None}),
        )
        assert_approx_equal(
            n_recipients, len(set().union(*map(recipients, rows_by_month[month])))
        )


def test_distinct_estimate_stays_accurate_beyond_sketch_capacity(spark):
    sender_col = concat(lit("p"), "id", lit("@x.example"))
    recipient_cols = (
        array(sender_col).alias(name) for name in ("to_addrs", "cc_addrs", "bcc_addrs")
    )
    emails_df = spark.range(300_000).select(
        sender_col.alias("sender"),
        lit(None).cast("timestamp").alias("sent_at"),
        *recipient_cols,
    )
    for _, _, n_senders, n_recipients in collect_sorted_tuples(
        correspondents.distinct_correspondents(emails_df)
    ):
        assert_approx_equal(n_senders, 300_000)
        assert_approx_equal(n_recipients, 300_000)


@pytest.mark.parametrize("name", ARCHIVES)
def test_approx_body_length_quantiles_are_within_rank_tolerance(spark, request, name):
    archive = request.getfixturevalue(name)
    lang_by_id = {
        row["id"]: row["lang"]
        for row in stored(archive, "email_language")
        if row["lang"] is not None
    }
    lengths_by_lang = defaultdict(list)
    for row in stored(archive, "emails"):
        if row["body"] is not None:
            lengths_by_lang[lang_by_id.get(row["id"], "none")].append(len(row["body"]))
    actual = collect_sorted_tuples(lookups.approx_body_length_quantiles(spark, archive))
    assert {row[0] for row in actual} == set(lengths_by_lang)
    for lang, n_emails, n_truncated, *estimates in actual:
        sorted_lengths = sorted(lengths_by_lang[lang])
        assert (n_emails, n_truncated) == (
            len(sorted_lengths),
            sum(length > 4097 for length in sorted_lengths),
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = (
                rank
                for rank, length in enumerate(sorted_lengths, 1)
                if length == estimate
            )
            assert any(
                abs(rank - quantile * n_emails) <= 0.005 * n_emails + 1
                for rank in ranks
            )


@pytest.mark.parametrize("name", ARCHIVES)
def test_approx_frequent_entities_includes_all_frequent_and_excludes_rare(
    spark, request, name
):
    archive = request.getfixturevalue(name)
    rows = {row["id"]: row for row in stored(archive, "email_entities")}.values()
    mentions = (
        (entity_type, chunk)
        for row in rows
        for entity_type in ("LOC", "ORG", "PER")
        for chunk in row[entity_type.lower()] or ()
    )
    exact_counts = Counter(entity for entity in mentions if entity[1] is not None)
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            entity_queries.approx_frequent_entities(spark, archive)
        )
    }
    total = exact_counts.total()
    assert {
        entity for entity, count in exact_counts.items() if count >= 0.005 * total
    } <= set(actual)
    for entity, (estimate, reported_total) in actual.items():
        assert (
            reported_total == total
            and exact_counts[entity] >= 0.003 * total
            and abs(estimate - exact_counts[entity]) <= max(0.001 * total, 1)
        )


def test_frequent_entities_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    name_col = when(col("id") % 200 == 0, "often").otherwise(col("id").cast("string"))
    null_array = lit(None).cast("array<string>")
    entities_df = spark.range(400_000).select(
        "id",
        null_array.alias("loc"),
        null_array.alias("org"),
        array(name_col).alias("per"),
    )
    [(entity_type, chunk, estimate, total)] = collect_sorted_tuples(
        entity_reports.frequent_entities(entities_df)
    )
    assert (entity_type, chunk, total) == ("PER", "often", 400_000) and abs(
        estimate - 2000
    ) <= 400
