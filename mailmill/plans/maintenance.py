"""Store maintenance: integrity checks, repairs and compaction."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from mailmill import schemas
from mailmill.functions.dates import utc_month
from mailmill.operators.integrity import (
    find_duplicate_loads,
    find_violations,
    compute_row_digests,
    summarise_violations,
)
from mailmill.operators.joins import anti_join_ids
from mailmill.operators.partitioning import (
    estimated_bytes,
    rebalance,
    repartition_if_small,
)
from mailmill.operators.views import deduplicate_by_id
from mailmill.sources.scratch import Workspace, stage
from mailmill.sources.store import MailStore
from mailmill.sources.tables import Table

FILE_BYTES = 256 << 20


def check_constraints(store: MailStore) -> DataFrame:
    """Write the offending ids to the `violations` table, and return the counts per table and rule."""
    tables = {name: table.read() for name, table in store.tables.items()}
    violations = store.table("violations", schemas.VIOLATIONS)
    violations.replace(
        find_violations(
            tables["emails"], {name: tables[name] for name in store.analyses}
        )
    )
    return summarise_violations(violations.read(), tables)


def remove_reloaded_emails(store: MailStore) -> DataFrame:
    """Delete emails that duplicate an earlier load of the same file, along with their analyses and embeddings.

    Returns `(id, kept_id, n_analyses)` per deleted email. This audit log is written before any delete
    and the emails are deleted last, so a retry completes the same repair.
    """
    audit_log = store.table("reloaded_emails", schemas.RELOADED_EMAILS).create()
    label = f"emails-{store.emails.version}"
    if audit_log.label != label:
        with Workspace(store.spark) as work:
            duplicates = find_duplicate_loads(
                work.stage(
                    compute_row_digests(repartition_if_small(store.emails.read(), "id"))
                )
            )
            analysis_ids = reduce(
                DataFrame.union,
                (table.read().select("id") for table in store.analyses.values()),
            )
            analysis_counts = analysis_ids.groupBy("id").agg(
                count("*").alias("n_analyses")
            )
            audit_log.replace(
                duplicates.join(analysis_counts, "id", "left").fillna(
                    {"n_analyses": 0}
                ),
                label,
            )
    removed = audit_log.read()
    if not removed.isEmpty():
        for table in (*store.results().values(), store.emails):
            table.replace(anti_join_ids(table.read(), removed))
    return removed


def repair_analyses(store: MailStore) -> DataFrame:
    """Deduplicate the analysis tables and any stored embeddings by id, and remove orphaned rows.

    Rows with no matching email, duplicates included, are copied to `<name>_set_aside` before they are deleted.
    This happens once per table version, so a retry neither loses nor duplicates them. Valid tables
    aren't rewritten. Returns `(table_name, id, n_before, n_after, n_set_aside)` per id originally in each table.
    """
    email_ids = store.emails.read().select("id")
    reports = []
    for name, table in store.results().items():
        if table is store.mentions:
            continue
        rows = table.read()
        label = f"version-{table.version}"
        counts = rows.groupBy("id").agg(count("*").alias("n_before"))
        counts = stage(
            counts.join(email_ids.withColumn("is_known", lit(True)), "id", "left")
        )
        n_orphaned, n_duplicated = counts.agg(
            *map(count_if, (isnull("is_known"), col("n_before") > 1))
        ).first()
        quarantine = store.table(f"{name}_set_aside", table.schema).create()
        if n_orphaned and not quarantine.has_written(label):
            quarantine.append(anti_join_ids(rows, email_ids), label)
        if n_orphaned or n_duplicated:
            table.replace(deduplicate_by_id(rows).join(email_ids, "id", "left_semi"))
        counts_after = table.read().groupBy("id").agg(count("*").alias("n_after"))
        n_set_aside = (
            when(isnull("is_known"), col("n_before")).otherwise(0).alias("n_set_aside")
        )
        report = counts.join(counts_after, "id", "left").fillna({"n_after": 0})
        reports.append(
            report.select(
                lit(name).alias("table_name"), "id", "n_before", "n_after", n_set_aside
            )
        )
    return reduce(DataFrame.union, reports)


def merge_small_files(table: Table) -> None:
    """Compact a table fragmented by many appends into a single part with rebalanced file sizes."""
    table.replace(rebalance(table.read()), table.label or "")


def tidy(store: MailStore) -> list[str]:
    """Compact the tables that have no required sort order, and return all superseded folders."""
    unordered = [
        table
        for table in (store.emails, *store.results().values(), *store.answer_caches)
        if table.exists()
    ]
    for table in unordered:
        if len(table.parts()) > 1:
            merge_small_files(table)
    tables = (*unordered, store.sender_index, store.emails_by_month)
    return [folder for table in tables for folder in table.superseded()]


def compact_emails(
    store: MailStore, file_bytes: int = FILE_BYTES, n_files: int | None = None
) -> Table:
    """Rewrite the emails to the `emails_by_month` table, partitioned by UTC month and sorted by sender.

    Rows are range-partitioned into `n_files` equal partitions, by default enough to stay under
    `file_bytes`. A high-volume month or sender therefore spans several files, and a range that crosses
    a month boundary adds a file. Lookups by month or sender benefit from partition pruning and data skipping.
    """
    emails = store.emails.read()
    parallelism = store.spark.sparkContext.defaultParallelism
    n_ranges = n_files or max(
        math.ceil(estimated_bytes(emails) / file_bytes), parallelism
    )
    sort_cols = ("sent_month", "sender", "id")
    partitioned = emails.withColumn(
        "sent_month", utc_month(col("sent_at"))
    ).repartitionByRange(n_ranges, *sort_cols)
    store.emails_by_month.replace(partitioned.sortWithinPartitions(*sort_cols))
    return store.emails_by_month
