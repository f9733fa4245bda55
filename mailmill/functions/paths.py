"""Parse mail file paths of the form mailbox/folder/name, relative to the archive root."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    substring,
    substring_index,
    when,
)


def is_hidden(filepath: Column) -> Column:
    """Return whether the basename starts with '.' or '_'. Parent folders such as `_sent_mail` are not checked."""
    return substring(substring_index(filepath, "/", -1), 1, 1).isin(".", "_")


def mailbox_of(filepath: Column) -> Column:
    """Return the top-level folder, or null for a root-level file or a null path."""
    return when(filepath.contains("/"), substring_index(filepath, "/", 1))


def folder_of(filepath: Column) -> Column:
    """Return the folder path between the mailbox and the file name, or an empty string if there is none."""
    return regexp_extract(coalesce(filepath, lit("")), r"(?s)\A[^/]*+/(.*)/", 1)
