"""Jobs that ingest mail files into the emails table. Each forwards `**parsing` to `parse_messages`."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from mailmill.operators.joins import join_skewed, anti_join_ids
from mailmill.operators.messages import (
    assign_ids,
    filter_mail_files,
    parse_messages,
    validate_messages,
)
from mailmill.operators.ordering import (
    add_partition_positions,
    positions_to_row_numbers,
    number_rows,
)
from mailmill.operators.partitioning import estimated_bytes, repartition_if_small
from mailmill.sources.files import list_files, filter_mail_entries, read_files
from mailmill.sources.scratch import Workspace, stage
from mailmill.sources.store import MailStore

log = logging.getLogger(__name__)

FILES_PER_APPEND = 200_000_000
# Up to this size, parsing a batch is faster than repartitioning it.
_SINGLE_TASK_BYTES = 1 << 20


class FileCounts(NamedTuple):
    accepted: int
    refused: int


def ingest_directory(
    store: MailStore,
    source: str,
    files_per_append: int = FILES_PER_APPEND,
    manifest: DataFrame | None = None,
    **parsing,
) -> FileCounts:
    """Ingest the files under `source`, skipping already stored paths without opening them.

    Only paths are shuffled: each task reads a range of paths, and path order is also id order.
    Very large loads are appended in batches in the same order, so a failure loses at most one batch.
    If given, a `manifest` of `(filepath, n_bytes)` rows replaces the directory listing.
    """
    with Workspace(store.spark) as work:
        listing = (
            list_files(store.spark, source)
            if manifest is None
            else filter_mail_entries(manifest).distinct()
        )
        listing = _filter_new_files(listing, store, work)
        counts = [
            _load_messages(
                store, parse_messages(read_files(files, source), **parsing), label=""
            )
            for files in _split_into_batches(listing, files_per_append)
        ]
    return FileCounts(*map(sum, zip(*counts)))


def _split_into_batches(listing: DataFrame, size: int) -> list[DataFrame]:
    n_files = listing.count()
    if n_files <= size:
        return [listing]
    numbered = number_rows(listing, ["filepath"], "n", start=0)
    return [
        numbered.filter(col("n").between(offset, offset + size - 1))
        for offset in range(0, n_files, size)
    ]


def ingest_files(
    store: MailStore, files: DataFrame, label: str = "", **parsing
) -> FileCounts:
    """Ingest the `(filepath, content)` rows whose path isn't stored yet, deduplicated by path.

    Files are parsed before range partitioning, so that shuffle carries only stored fields and no attachments.
    """
    with Workspace(store.spark) as work:
        new_files = filter_mail_files(
            _filter_new_files(files.select("filepath", "content"), store, work)
        )
        if estimated_bytes(files) > _SINGLE_TASK_BYTES:
            new_files = repartition_if_small(new_files, "filepath")
        parsed = work.stage(parse_messages(new_files, **parsing))
        return _load_messages(
            store,
            parsed.repartitionByRange("filepath").dropDuplicates(["filepath"]),
            label,
        )


def _filter_new_files(files: DataFrame, store: MailStore, work: Workspace) -> DataFrame:
    """Return the files whose path isn't in the emails table.

    Paths are joined separately and staged so that Spark has size statistics. A small batch is then broadcast
    against a scan of the stored paths in its range, which avoids shuffling stored paths or file content.
    """
    if not store.create().emails.parts():
        return files
    incoming_paths = work.stage(files.select("filepath"))
    min_path, max_path = incoming_paths.agg(
        F.min("filepath"), F.max("filepath")
    ).first()
    stored_paths = (
        store.emails.read()
        .select("filepath")
        .filter(col("filepath").between(min_path, max_path))
    )
    matched_paths = stored_paths.join(
        incoming_paths, "filepath", "left_semi"
    ).distinct()
    return files.join(work.stage(matched_paths), "filepath", "left_anti")


def _load_messages(store: MailStore, messages: DataFrame, label: str) -> FileCounts:
    """Quarantine the parsed files that have no sender, and append the rest with the next sequential ids.

    `messages` must be range-partitioned by `filepath`. The append is atomic and every step before it
    is idempotent, so a retry assigns each file the same id.
    """
    with Workspace(store.spark) as work:
        # Accepted files have a null reason, so they sort before the rejected ones in each partition.
        parsed = work.stage(add_partition_positions(messages, "reason", "filepath"))
        counts = _set_aside(store, parsed)
        if counts.accepted:
            last_id = store.last_id()
            store.drop_analyses_above(last_id)
            store.emails.append(
                positions_to_row_numbers(
                    parsed.filter(col("reason").isNull()), "id", last_id + 1
                ),
                label,
            )
            store.note_last_id(last_id + counts.accepted)
    return counts


def _set_aside(store: MailStore, validated: DataFrame) -> FileCounts:
    n_files, n_rejected = validated.agg(count("*"), count("reason")).first()
    if n_rejected:
        quarantine = store.quarantine
        rejected = validated.filter(col("reason").isNotNull())
        existing = quarantine.read().select("filepath", "reason")
        quarantine.append(rejected.join(existing, ["filepath", "reason"], "left_anti"))
    log.info("accepted %d files and refused %d", n_files - n_rejected, n_rejected)
    return FileCounts(n_files - n_rejected, n_rejected)


def quarantine_bad_mail(store: MailStore, files: DataFrame) -> FileCounts:
    """Validate files without ingesting them, and write those that have no sender to the quarantine table."""
    with Workspace(store.spark) as work:
        mail = repartition_if_small(
            filter_mail_files(files.select("filepath", "content")), "filepath"
        )
        return _set_aside(store, work.stage(validate_messages(mail)))


def merge_files(store: MailStore, files: DataFrame, **parsing) -> DataFrame:
    """Upsert `files` into the emails table by path, and delete stale analyses and embeddings.

    Returns `(id, action)` for the emails that were 'updated' or 'inserted'. The emails table is written
    last: until then, a retry detects the same changes and repeats only the deletes.
    """
    with Workspace(store.spark) as work:
        mail = repartition_if_small(
            filter_mail_files(files.select("filepath", "content")), "filepath"
        )
        parsed = work.stage(parse_messages(mail, **parsing))
        _set_aside(store, parsed)
        valid = parsed.filter(col("reason").isNull()).drop("reason", "content")
        existing = store.create().emails.read()
        updated = join_skewed(
            existing.select("id", "filepath"), valid, ["filepath"], spread_by=["id"]
        )
        inserted = assign_ids(_filter_new_files(valid, store, work), store.last_id())
        changes = stage(
            _with_action(updated, "updated").unionByName(
                _with_action(inserted, "inserted")
            )
        )
    # Clear inserted ids too, so that a new email can't inherit an orphaned result with the same id.
    for table in store.results().values():
        table.replace(anti_join_ids(table.read(), changes))
    store.emails.replace(
        anti_join_ids(existing, changes).unionByName(changes.drop("action"))
    )
    return changes.select("id", "action")


def _with_action(emails: DataFrame, action: str) -> DataFrame:
    return emails.withColumn("action", lit(action))
