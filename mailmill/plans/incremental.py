"""Incremental updates of derived tables and caching of model inference results."""

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx

from mailmill.functions.hashing import text_digest
from mailmill.operators.joins import join_skewed, semi_join_ids
from mailmill.sources.scratch import Workspace, scratch_path
from mailmill.sources.tables import Snapshot, Table

BODIES_PER_COMMIT = 20_000_000
# A digest with at least this many rows is a hot key, and is salted when joined to its cached result.
_MANY_COPIES = 1000


class DerivedTable:
    """A `target` table whose rows for each id are derived from the `source` table's rows for that id.

    Each write to the target is labelled with the source version it reflects and with the `recipe`,
    such as a model's identity. Any other write to the target, an overwrite of the source or a change
    of recipe triggers a full refresh on the next update.
    """

    def __init__(self, source: Table, target: Table, recipe: str = ""):
        self.source, self.target = source, target.create()
        self._prefix = f"{source.name}-{recipe}-" if recipe else f"{source.name}-"

    def label(self, source: Snapshot) -> str:
        return f"{self._prefix}{source.version}"

    def lacking(self, source: Snapshot, target: Snapshot) -> list[str] | None:
        """Return the unprocessed source parts, or None if the target needs a full refresh."""
        prefix, _, version = (target.label or "").rpartition("-")
        return (
            source.appended_since(int(version))
            if f"{prefix}-" == self._prefix and version.isdigit()
            else None
        )

    def catch_up(
        self, transform: Callable[[DataFrame], DataFrame], anew: bool = False
    ) -> None:
        """Update the target from a source snapshot. Rows appended concurrently are processed by the next call."""
        source = self.source.snapshot()
        pending_parts = None if anew else self.lacking(source, self.target.snapshot())
        if pending_parts is None:
            self.target.replace(
                transform(self.source.read(source.parts)), self.label(source)
            )
        elif pending_parts:
            self.target.append(
                transform(self.source.read(pending_parts)), self.label(source)
            )


class InferenceCache:
    """A cache of one model's results, keyed by text digest, so that inference runs once per distinct text.

    `table` has `model`, `digest` and one result column, which `analyse` computes from `(id, text)` rows;
    texts missing from its output get a null result. Duplicates, reloaded files and unchanged mail need no
    inference. New texts are committed in batches of about `texts_per_commit`, so a failure loses at most one batch.
    A model without an `identity` can't be matched across runs, so its results go to a temporary table.
    """

    def __init__(
        self,
        table: Table,
        identity: str | None,
        analyse: Callable[[DataFrame], DataFrame],
        texts_per_commit: int = BODIES_PER_COMMIT,
    ):
        if texts_per_commit < 1:
            raise ValueError("a commit takes at least one text")
        if not identity:
            identity = f"unnamed-{uuid.uuid4().hex}"
            table = Table(
                table.spark, scratch_path(table.spark, "answers"), table.schema
            )
        self._table = table.create()
        self._analyse = analyse
        self._texts_per_commit = texts_per_commit
        self.identity = identity
        self.n_analysed = 0

    def answers(self, texts: DataFrame, work: Workspace) -> DataFrame:
        """Return `id` and the result for every row (null for a null text). Valid only while `work` is open."""
        digests = work.stage(
            texts.select("id", text_digest(col("text")).alias("digest"))
        )
        counts = work.stage(
            digests.dropna()
            .groupBy("digest")
            .agg(F.min("id").alias("id"), count("*").alias("n"))
        )
        distinct = counts.drop("n")
        is_first_run = not self._table.parts()
        misses = (
            distinct
            if is_first_run
            else work.stage(distinct.join(self._known(distinct), "digest", "left_anti"))
        )
        n_misses = misses.count()
        # Stored ids increase in load order, so an id range filter skips the files outside that range.
        for in_range in _id_ranges(misses, -(-n_misses // self._texts_per_commit)):
            batch = misses.filter(in_range)
            results = self._analyse(semi_join_ids(texts.filter(in_range), batch))
            self._table.append(
                batch.join(results, "id", "left").withColumn(
                    "model", lit(self.identity)
                )
            )
        self.n_analysed += n_misses
        return self._for_all_copies(digests, counts, work).drop("digest")

    def _for_all_copies(
        self, digests: DataFrame, counts: DataFrame, work: Workspace
    ) -> DataFrame:
        """Join cached results to every row. Only hot keys are salted, as salting shuffles results a second time."""
        rows, hot_keys = digests.filter(col("digest").isNotNull()), counts.filter(
            col("n") >= _MANY_COPIES
        )
        if hot_keys.isEmpty():
            results = rows.join(self._known(counts), "digest", "left")
        else:
            hot_keys = work.stage(hot_keys.select("digest"))
            regular_rows, skewed_rows = (
                rows.join(hot_keys, "digest", how) for how in ("left_anti", "left_semi")
            )
            salted = join_skewed(
                skewed_rows, self._known(hot_keys), ["digest"], "left", spread_by=["id"]
            )
            results = regular_rows.join(
                self._known(counts), "digest", "left"
            ).unionByName(salted)
        return results.unionByName(
            digests.filter(col("digest").isNull()), allowMissingColumns=True
        )

    def _known(self, digests: DataFrame) -> DataFrame:
        """Look up cached results. `digests` is staged, so a small set is broadcast and the cache isn't shuffled."""
        cached = self._table.read().filter(col("model") == self.identity).drop("model")
        return cached.join(digests, "digest", "left_semi")


def _id_ranges(rows: DataFrame, n_ranges: int) -> Iterator[Column]:
    """Yield predicates that split `rows` into up to `n_ranges` ascending `id` ranges of roughly equal size."""
    quantiles = [n / n_ranges for n in range(1, n_ranges)]
    boundaries = (
        rows.agg(percentile_approx("id", quantiles, 100 * n_ranges)).first()[0]
        if quantiles
        else []
    )
    above_lower_bound = lit(True)
    for boundary in sorted(set(boundaries)):
        yield above_lower_bound & (col("id") <= boundary)
        above_lower_bound = col("id") > boundary
    if n_ranges:
        yield above_lower_bound
