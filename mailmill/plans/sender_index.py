"""An incrementally maintained index of a store's emails by sender."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mailmill.operators.views import filter_by_sender
from mailmill.plans.incremental import DerivedTable
from mailmill.sources.store import MailStore


class SenderIndex:
    """A covering index of the lookup columns, excluding bodies, range-partitioned by sender.

    Parquet statistics let a lookup skip all other ranges, and a high-volume sender spans several files.
    The index tracks which version of the emails it reflects, so it can be updated and queried during
    ingestion. `merge_small_files` would lose the sort order; use `rebuild` to compact after many updates.
    """

    def __init__(self, store: MailStore):
        self._emails = store.create().emails
        self.table = store.sender_index
        self._derivation = DerivedTable(self._emails, self.table)

    def update(self) -> None:
        """Index the emails appended since the last update, or rebuild if the emails table was overwritten."""
        self._derivation.catch_up(self._arranged)

    def rebuild(self) -> None:
        self._derivation.catch_up(self._arranged, anew=True)

    def confirm(self) -> None:
        """Mark the index as up to date. Call this after applying the same change to the index and the emails."""
        self.table.append(
            self.table.read([]), self._derivation.label(self._emails.snapshot())
        )

    def look_up(self, senders: Sequence[str]) -> DataFrame:
        """Return the current emails whose sender exactly matches one of `senders`, even if the index is stale."""
        # Snapshot the index first, so it may lag behind the emails snapshot but is never ahead of it.
        index = self.table.snapshot()
        emails = self._emails.snapshot()
        pending_parts = self._derivation.lacking(emails, index)
        indexed_parts, unindexed_parts = (
            ([], emails.parts)
            if pending_parts is None
            else (index.parts, pending_parts)
        )
        unindexed_rows = self._emails.read(unindexed_parts).select(
            *self.table.schema.names
        )
        return filter_by_sender(
            self.table.read(indexed_parts).union(unindexed_rows), senders
        )

    def _arranged(self, emails: DataFrame) -> DataFrame:
        return (
            emails.select(*self.table.schema.names)
            .repartitionByRange("sender", "id")
            .sortWithinPartitions("sender")
        )
