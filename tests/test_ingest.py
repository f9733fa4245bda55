from datetime import UTC, datetime

import pytest

from mailmill import schemas
from mailmill.plans import ingest
from mailmill.queries import loading, raw_mail
from mailmill.sources.tables import Table
from tests import stdlib_mail
from tests.support import (
    assert_same_rows,
    make_emails_df,
    make_files_df,
    make_df,
    collect_as_dict,
    message,
    stopping_at,
    stored,
    collect_sorted_tuples,
    write_tree,
)

# Synthetic files. Paths sort in byte order: uppercase, '_', lowercase, then accented characters.
FILES = {
    "a/é": message(),
    "a/b": message(),
    "a/_sent/1": message(),
    "a/Z": message(),
    "a/refused": b"To: b@x.example\n\nno sender",
    "a/.tmp": message(),
}
IDS = {"a/Z": 1, "a/_sent/1": 2, "a/b": 3, "a/é": 4}


def ids(store):
    return collect_as_dict(store.emails.read(), "filepath", "id")


def test_rerun_loads_only_new_files_and_preserves_ids(
    spark, store, tmp_path, either_size
):
    source = write_tree(tmp_path / "mail", FILES)
    assert ingest.ingest_directory(store, source) == (4, 1)
    version = store.emails.version
    assert ingest.ingest_directory(store, source) == (0, 1)
    assert (ids(store), store.emails.version) == (IDS, version)
    assert collect_sorted_tuples(store.quarantine.read()) == [
        ("a/refused", "no_sender", FILES["a/refused"])
    ]

    write_tree(tmp_path / "mail", {"0": message(), "a/refused": message()})
    assert ingest.ingest_directory(store, source) == (2, 0)
    assert ids(store) == {**IDS, "0": 5, "a/refused": 6}


def test_restart_ingests_each_file_exactly_once(spark, store):
    with stopping_at(Table, "append", lambda table, *_: table is store.emails):
        ingest.ingest_files(store, make_files_df(spark, FILES))
    ingest.ingest_files(store, make_files_df(spark, FILES))
    assert ids(store) == IDS and store.quarantine.read().count() == 1


def test_batched_load_resumes_with_same_ids(store, tmp_path):
    source = write_tree(tmp_path / "mail", FILES)
    with stopping_at(
        Table, "append", lambda table, *_: table is store.emails and table.version > 0
    ):
        ingest.ingest_directory(store, source, files_per_append=2)
    assert len(ids(store)) == 2
    assert ingest.ingest_directory(store, source, files_per_append=2) == (2, 1)
    assert ids(store) == IDS


def test_deduplicates_files_within_batch(spark, store, either_size):
    files_df = make_files_df(spark, FILES)
    ingest.ingest_files(store, files_df.union(files_df))
    assert ids(store) == IDS


def test_ingest_options_preserve_unicode_and_quoted_names(spark, store):
    files_df = make_files_df(
        spark, {"1": message("Grüße, Привет!", To='"Doe, Jo" <jo@x.example>')}
    )
    ingest.ingest_files(store, files_df, unicode=True, quote_aware=True)
    assert collect_sorted_tuples(store.emails.read().select("body", "to_addrs")) == [
        ("Grüße Привет ", ['"Doe, Jo" <jo@x.example>'])
    ]


def test_extreme_dates_are_stored_unchanged(spark, store):
    dates = {"1": "2 Jan 124 10:00", "2": "10 Oct 1582 10:00", "3": "30 Dec 9999 10:00"}
    ingest.ingest_files(
        store,
        make_files_df(
            spark, {path: message(Date=date) for path, date in dates.items()}
        ),
    )
    actual = collect_as_dict(
        store.emails.read().selectExpr("id", "unix_seconds(sent_at) AS second"),
        "id",
        "second",
    )
    expected_dates = {1: (124, 1, 2), 2: (1582, 10, 10), 3: (9999, 12, 30)}
    assert actual == {
        email_id: datetime(*day, 10, tzinfo=UTC).timestamp()
        for email_id, day in expected_dates.items()
    }


def test_empty_directory_loads_nothing_and_missing_directory_raises(store, tmp_path):
    (tmp_path / "empty").mkdir()
    assert ingest.ingest_directory(store, str(tmp_path / "empty")) == (0, 0)
    with pytest.raises(FileNotFoundError):
        ingest.ingest_directory(store, str(tmp_path / "missing"))


@pytest.mark.parametrize("stop_at", [None, "email_spam", "emails"])
def test_merge_upserts_by_path_and_recovers_from_crash(spark, store, stop_at):
    existing_rows = (
        {"filepath": path, "subject": "old"} for path in ("same", "same", "other", None)
    )
    store.add_emails(make_emails_df(spark, *existing_rows))
    store.spam.append(
        make_df(
            spark, [(1, True), (1, True), (3, False), (5, True)], schemas.EMAIL_SPAM
        )
    )
    files_df = make_files_df(
        spark,
        {
            "same": message(Subject="new"),
            "added": message(Subject="new"),
            "other": b"refused",
        },
    )
    if stop_at:
        with stopping_at(
            Table, "replace", lambda table, *_: table is store.tables[stop_at]
        ):
            ingest.merge_files(store, files_df)
    assert collect_sorted_tuples(ingest.merge_files(store, files_df)) == [
        (1, "updated"),
        (2, "updated"),
        (5, "inserted"),
    ]
    ingest.merge_files(store, files_df)
    assert collect_as_dict(store.emails.read(), "id", "subject") == {
        1: "new",
        2: "new",
        3: "old",
        4: "old",
        5: "new",
    }
    assert collect_sorted_tuples(store.spam.read()) == [(3, False)]


@pytest.fixture(params=["archive", "odd_archive", "empty_archive"])
def any_archive(request):
    if request.param == "odd_archive":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(request.param)


def test_directory_ingest_matches_stdlib_parser(spark, any_archive):
    expected = stdlib_mail.assign_ids(
        stdlib_mail.parse_valid_emails(stored(any_archive, "mail_files"))
    )
    assert_same_rows(loading.ingest_mail_directory(spark, any_archive), expected)


def test_dry_run_matches_stdlib_parser(spark, any_archive):
    valid_df = (
        raw_mail.parse_messages(spark, any_archive)
        .filter("reason IS NULL")
        .drop("reason")
    )
    assert_same_rows(
        valid_df, stdlib_mail.parse_valid_emails(stored(any_archive, "mail_files"))
    )


def expected_new_emails(archive):
    emails = stored(archive, "emails")
    loaded_paths = {row["filepath"] for row in emails}
    new_emails = [
        row
        for row in stdlib_mail.parse_valid_emails(stored(archive, "mail_files"))
        if row["filepath"] not in loaded_paths
    ]
    return stdlib_mail.assign_ids(
        new_emails, max((row["id"] for row in emails), default=0)
    )


def test_append_preserves_existing_rows(spark, any_archive):
    expected = [{**row, "is_new": False} for row in stored(any_archive, "emails")]
    expected += [{**row, "is_new": True} for row in expected_new_emails(any_archive)]
    assert_same_rows(loading.append_new_mail(spark, any_archive), expected)


def test_archive_upsert_inserts_updates_and_keeps_rows(spark, any_archive):
    incoming = {
        row["filepath"]: row
        for row in stdlib_mail.parse_valid_emails(stored(any_archive, "mail_files"))
    }
    tables = ("email_language", "email_spam", "email_entities")
    analysed_ids = [{row["id"] for row in stored(any_archive, name)} for name in tables]

    def make_row(email_id, action, row, n_analyses=0):
        return (
            email_id,
            action,
            *(row[col] for col in ("filepath", "sent_at", "sender", "subject", "body")),
            n_analyses,
        )

    expected = [
        make_row(row["id"], "inserted", row) for row in expected_new_emails(any_archive)
    ]
    for row in stored(any_archive, "emails"):
        if row["filepath"] in incoming:
            expected.append(make_row(row["id"], "updated", incoming[row["filepath"]]))
        else:
            expected.append(
                make_row(
                    row["id"],
                    "kept",
                    row,
                    sum(row["id"] in table_ids for table_ids in analysed_ids),
                )
            )
    assert_same_rows(loading.upsert_rewritten_mail(spark, any_archive), expected)


def test_quarantines_all_invalid_mail_files(spark, any_archive):
    expected = []
    for file in filter(stdlib_mail.is_mail, stored(any_archive, "mail_files")):
        headers = stdlib_mail.headers(file["content"])
        if not headers.get("from"):
            reason = (
                "blank_sender"
                if "from" in headers
                else "no_sender" if headers else "no_headers"
            )
            expected.append((file["filepath"], reason, len(file["content"])))
    assert_same_rows(loading.quarantine_bad_mail(spark, any_archive), expected)
