"""Data retention: delete expired emails and all data derived from them."""

import logging
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from mailmill.functions.hashing import text_digest
from mailmill.operators.joins import anti_join_ids
from mailmill.plans.sender_index import SenderIndex
from mailmill.sources.scratch import Workspace
from mailmill.sources.store import MailStore

log = logging.getLogger(__name__)


def delete_expired_mail(store: MailStore, sent_before: datetime) -> int:
    """Delete the emails sent strictly before `sent_before`, and return their count. Undated emails are retained.

    The delete cascades to their analyses, mentions, embeddings, index entries and compacted copies, and to
    cached inference results for bodies that no retained email has. The emails are deleted last, so a failure
    never leaves orphaned rows, and a retry completes the same deletion.

    Deleted rows remain on disk in the tables' superseded folders until the owner removes those folders.
    A later load re-ingests any source files that are still in the mail directory.
    """
    if sent_before.tzinfo is None:
        raise ValueError("the instant needs a time zone")
    is_expired = col("sent_at") < lit(sent_before)
    is_retained = ~is_expired | col("sent_at").isNull()
    index = SenderIndex(store) if store.sender_index.exists() else None
    if index:
        index.update()
    emails = store.emails.read()
    with Workspace(store.spark) as work:
        expired_ids = work.stage(emails.filter(is_expired).select("id"))
        if n_expired := expired_ids.count():
            for table in store.results().values():
                table.replace(anti_join_ids(table.read(), expired_ids))
            _prune_inference_caches(store, is_retained, work)
            # These tables have `sent_at`, so filtering them directly avoids a join and preserves row order.
            for table in (store.sender_index, store.emails_by_month, store.emails):
                if table.exists():
                    table.replace(table.read().filter(is_retained))
            if index:
                index.confirm()
    log.info("deleted %d emails sent before %s", n_expired, sent_before)
    return n_expired


def _prune_inference_caches(
    store: MailStore, is_retained: Column, work: Workspace
) -> None:
    if caches := [table for table in store.answer_caches if table.exists()]:
        retained = (
            store.emails.read()
            .filter(is_retained)
            .select(text_digest(col("body")).alias("digest"))
        )
        digests = work.stage(retained.distinct())
        for table in caches:
            table.replace(table.read().join(digests, "digest", "left_semi"))
