"""Tests for querying a raw mail directory as a table. Mail that doesn't come from the archive is synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from mailmill.queries import raw_mail
from mailmill.sources import files
from mailmill.sources.mail_directory import mail_directory
from mailmill.sources.scratch import stage
from tests.support import message, get_physical_plan, collect_sorted_tuples, write_tree

MAIL_PATHS = ["a/1", "a/_sent/deep/er/100% é", "a/x y", "A/1", "ab/1", "b/1", "top"]
NON_MAIL_FILES = {
    "a/.hidden": message(),
    "a/_draft": message(),
    "a/empty": b"",
    "a/junk": b"no sender",
}


@pytest.fixture
def root(tmp_path):
    return write_tree(
        tmp_path / "mail",
        {path: message(Subject=path) for path in MAIL_PATHS} | NON_MAIL_FILES,
    )


@pytest.fixture
def opened(monkeypatch, root, tmp_path):
    """Return a function that lists the files opened by tasks since its previous call."""
    log_path = str(tmp_path / "opened")
    read_file = files.read_file

    def read_file_spy(filesystem, path):
        with open(log_path, "a") as log_file:
            log_file.write(path.removeprefix(f"{root}/") + "\n")
        return read_file(filesystem, path)

    def read_and_clear_log():
        paths = sorted(Path(log_path).read_text().splitlines())
        Path(log_path).write_text("")
        return paths

    Path(log_path).touch()
    monkeypatch.setattr(files, "read_file", read_file_spy)
    return read_and_clear_log


def collect_subjects(df):
    return sorted(subject for (subject,) in collect_sorted_tuples(df.select("subject")))


def test_path_predicate_prunes_files_and_reads_each_match_once(spark, root, opened):
    mail_df = mail_directory(spark, root)
    for predicate, expected in {
        "startswith(filepath, 'a/')": [*MAIL_PATHS[:3], "a/junk"],
        "startswith(filepath, 'nobody/')": [],
        "filepath = 'top' or lower(filepath) rlike '^./1'": [
            "a/1",
            "A/1",
            "b/1",
            "top",
        ],
        "true": [*MAIL_PATHS, "a/junk"],
    }.items():
        rows = collect_sorted_tuples(mail_df.filter(predicate))
        assert sorted(row[0] for row in rows) == sorted(
            set(expected) - set(NON_MAIL_FILES)
        ) and opened() == sorted(expected)


def test_supports_non_path_predicates_and_dataframe_reuse(spark, root, opened):
    mail_df = mail_directory(spark, root)
    assert collect_subjects(
        mail_df.filter("filepath like '_/1' and subject like 'a%' and body = 'Hello'")
    ) == ["a/1"]
    assert opened() == ["A/1", "a/1", "b/1"]
    union_df = mail_df.filter("filepath = 'top'").union(
        mail_df.filter("filepath = 'b/1'")
    )
    assert collect_subjects(union_df) == opened() == ["b/1", "top"]
    write_tree(Path(root), {"b/later": message(Subject="later")})
    assert collect_subjects(mail_df.filter("filepath like 'b/%'")) == ["b/1", "later"]


def test_predicate_is_pushed_down_to_manifest_scan(spark, root):
    manifest_df = stage(files.list_files(spark, root))
    mailbox_df = mail_directory(spark, root, manifest_df).filter(
        col("filepath").startswith("b/")
    )
    scan = (
        mailbox_df._jdf.queryExecution().sparkPlan().collectLeaves().head().metadata()
    )
    assert "StringStartsWith(filepath,b/)" in scan.apply(
        "PushedFilters"
    ) and "MapInArrow" not in get_physical_plan(mailbox_df)
    assert collect_subjects(mailbox_df) == ["b/1"]


@pytest.mark.parametrize(
    "name, mailbox",
    [("archive", "quoddrin-y"), ("odd_archive", "a"), ("empty_archive", "a")],
)
def test_query_matches_full_parse_then_filter(spark, request, name, mailbox):
    archive = request.getfixturevalue(name)
    actual_df = raw_mail.query_mail_directory(spark, archive, mailbox)
    parsed_df = (
        raw_mail.parse_messages(spark, archive)
        .filter("reason is null")
        .select(actual_df.columns)
    )
    assert collect_sorted_tuples(actual_df) == [
        row
        for row in collect_sorted_tuples(parsed_df)
        if row[0].startswith(f"{mailbox}/")
    ]
