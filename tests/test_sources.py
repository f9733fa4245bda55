from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyarrow import fs
from pyspark.sql.functions import col, raise_error, when

from mailmill import schemas
from mailmill.sources import files, scratch
from mailmill.sources.files import list_files, scan_labeled, scan_maildir, write_files
from mailmill.sources.filesystem import SharedPath
from mailmill.sources.store import ConstraintError, MailStore
from mailmill.sources.tables import Table
from tests.support import (
    make_emails_df,
    make_files_df,
    make_df,
    collect_as_dict,
    stopping_at,
    stored,
    collect_sorted_tuples,
    write_tree,
)

FILES = {
    "root.": b"in the root",
    "a/_sent_mail/_deep/.deeper/1.": b"\x00\xff\r\n",
    "a/plans 2/100% é [x]*{y}:z.gz": b"not compressed",
    "b/inbox/1.": b"copy",
    "b/inbox/2.": b"copy",
}
NON_MAIL_FILES = {"a/empty": b"", "a/.hidden": b"x", "_index": b"x"}


def test_scan_maildir_reads_all_mail_files_recursively(spark, tmp_path):
    root = write_tree(tmp_path / "mail 50% é", FILES | NON_MAIL_FILES)
    assert collect_as_dict(scan_maildir(spark, root), "filepath", "content") == FILES


def test_list_files_defers_unvisited_directories_to_later_passes(spark, tmp_path):
    root = write_tree(tmp_path, FILES | NON_MAIL_FILES)
    listing_df = list_files(spark, root, entries_per_walk=1)
    assert collect_as_dict(listing_df, "filepath", "n_bytes") == {
        path: len(content) for path, content in FILES.items()
    }


def test_local_and_non_local_filesystem_listings_match(tmp_path):
    root = write_tree(tmp_path, FILES | NON_MAIL_FILES)
    (tmp_path / "a/dangling").symlink_to(tmp_path / "nowhere")
    subtree_fs = fs.SubTreeFileSystem(root, fs.LocalFileSystem())
    local_entries, subtree_entries = (
        set(files._entries(*location))
        for location in ((fs.LocalFileSystem(), f"{root}/a"), (subtree_fs, "a"))
    )
    assert (
        local_entries - {("dangling", 0, False)} == subtree_entries
        and ("_sent_mail", 0, True) in subtree_entries
    )


def test_write_files_rejects_existing_directory_and_path_traversal(spark, tmp_path):
    write_files(make_files_df(spark, FILES), str(tmp_path / "out"))
    assert {path: (tmp_path / "out" / path).read_bytes() for path in FILES} == FILES
    with pytest.raises(FileExistsError):
        write_files(make_files_df(spark, FILES), str(tmp_path / "out"))
    with pytest.raises(Exception, match="not a path inside the tree"):
        write_files(
            make_files_df(spark, {"a/../../escape": b"x"}), str(tmp_path / "other")
        )


def test_texts_are_labelled_by_folder(spark, tmp_path):
    write_tree(
        tmp_path,
        {"good/1.txt": "é\r\n\n".encode(), "good/2.txt": b" \xff", "good/3.txt": b""},
    )
    corpus_df = scan_labeled(
        spark, {"ham": str(tmp_path / "good"), "spam": str(tmp_path / "missing")}
    )
    assert collect_sorted_tuples(corpus_df) == [
        ("ham/1.txt", "ham", "é\r\n\n"),
        ("ham/2.txt", "ham", " �"),
    ]


class TestTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return Table(spark, str(tmp_path / "flags"), schemas.EMAIL_SPAM).create()

    @staticmethod
    def flags(spark, *ids):
        return make_df(
            spark, [(email_id, True) for email_id in ids], schemas.EMAIL_SPAM
        )

    def test_append_builds_on_latest_overwrite(self, spark, table):
        assert (table.read().count(), table.version) == (0, 0)
        table.append(self.flags(spark, 1))
        table.replace(self.flags(spark, 2), "second")
        snapshot_df = table.read()
        table.append(self.flags(spark, 3))
        table.replace(table.read().withColumn("id", col("id") * 10))
        assert collect_sorted_tuples(table.read().select("id")) == [(20,), (30,)]
        assert collect_sorted_tuples(snapshot_df.select("id")) == [(2,)]
        assert table.has_written("second") and table.label == "" and table.version == 4

    def test_failed_or_uncommitted_write_is_not_visible(self, spark, table):
        table.append(self.flags(spark, 1))
        failing_df = spark.range(100).select(
            "id", when(col("id") == 99, raise_error("lost")).alias("is_spam")
        )
        with pytest.raises(Exception, match="lost"):
            table.replace(failing_df.withColumn("is_spam", col("is_spam").isNull()))
        with stopping_at(SharedPath, "touch"):
            table.append(self.flags(spark, 2), "stopped")
        assert collect_sorted_tuples(table.read().select("id")) == [
            (1,)
        ] and not table.has_written("stopped")
        table.append(self.flags(spark, 3))
        assert collect_sorted_tuples(table.read().select("id")) == [(1,), (3,)]

    def test_missing_table_or_schema_mismatch_raises(self, spark, table, tmp_path):
        with pytest.raises(FileNotFoundError):
            Table(spark, str(tmp_path / "typo"), schemas.EMAIL_SPAM).read()
        with pytest.raises(ValueError, match="holds"):
            Table(spark, str(table.folder), schemas.EMAIL_LANGUAGE).create()


def test_store_extends_base_archive_without_modifying_it(spark, odd_archive, tmp_path):
    original_rows = stored(odd_archive, "emails")
    MailStore(spark, str(tmp_path)).create(base=odd_archive).add_emails(
        make_emails_df(spark, {"id": 5000})
    )
    reopened_store = MailStore(spark, str(tmp_path)).create()
    assert (reopened_store.emails.read().count(), reopened_store.last_id()) == (
        len(original_rows) + 1,
        5000,
    )
    assert stored(odd_archive, "emails") == original_rows


@pytest.mark.parametrize(
    "rows, problem",
    [
        ([{"id": 2, "sender": None}], "null sender"),
        ([{"id": None}], "null id"),
        ([{"id": 2}, {"id": 2}], "repeated id"),
        ([{"id": 1}], "repeated id"),
    ],
)
def test_store_rejects_emails_that_violate_constraints(spark, store, rows, problem):
    store.add_emails(make_emails_df(spark, {"id": 1, "sender": ""}))
    with pytest.raises(ConstraintError, match=problem):
        store.add_emails(make_emails_df(spark, {"id": 7}, *rows))
    assert store.emails.read().count() == 1


def test_scratch_tables_are_written_to_shared_directory_and_cleaned_up(spark):
    with scratch.Workspace(spark) as workspace:
        [file_uri] = workspace.stage(spark.range(3, numPartitions=1)).inputFiles()
        path = Path(urlparse(file_uri).path)
        assert path.exists() and path.is_relative_to(
            urlparse(scratch._shared_folder(spark)).path
        )
    assert not path.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_directory(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch._shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
