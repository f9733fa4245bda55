"""Joins that handle skewed join keys."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from mailmill.operators.partitioning import estimated_bytes, get_shuffle_parallelism

MAX_BROADCAST_SETTING = "spark.mailmill.model.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 128 << 20
_HASH_ENTRY_BYTES = 64


def _is_auto_broadcastable(table: DataFrame) -> bool:
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(table) <= sql_conf.autoBroadcastJoinThreshold()


def join_skewed(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join `df`, which may be skewed on any key, to a `table` with few rows per key.

    `df` is salted by `spread_by`, columns that vary within a join key. `table` is first joined to the
    distinct salted keys, so only rows for hot keys are replicated across many tasks. `df` is read
    twice. Salting is skipped if `table` is within Spark's auto-broadcast threshold.
    """
    if _is_auto_broadcastable(table):
        return df.join(table, list(on), how)
    salted = df.withColumn(
        "_salt",
        pmod(xxhash64(*spread_by), lit(get_shuffle_parallelism(df.sparkSession))),
    )
    salted_lookup = salted.select(*on, "_salt").distinct().join(table, list(on))
    return salted.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def _try_bitmap_join(df: DataFrame, ids: DataFrame, how: str) -> DataFrame | None:
    """Semi or anti join without shuffling `df`, or return None if there are too many ids to broadcast.

    The ids are broadcast as a bitmap of 64-bit words, so millions fit unless they are sparse.
    """
    word_index = shiftright("id", 6)
    mask = expr("shiftleft(1L, int(id & 63))")
    bitmap = ids.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    if not Lookup(bitmap, "_word").fits_broadcast:
        return None
    return df.join(
        broadcast(bitmap),
        (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) != 0),
        how,
    )


def semi_join_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return rows whose `id` is in `ids`. Wide rows, such as email bodies, are shuffled only as a last resort."""
    ids = ids.select("id")
    if (
        not _is_auto_broadcastable(ids)
        and (matched := _try_bitmap_join(df, ids, "left_semi")) is not None
    ):
        return matched
    return df.join(ids, "id", "left_semi")


def anti_join_ids(
    df: DataFrame, ids: DataFrame, hot_key_threshold: int = 1000
) -> DataFrame:
    """Return rows whose `id` is not in `ids`, preserving duplicates.

    Identical rows have no column to salt by. When a shuffle is needed, the most frequent ids (at most
    one per task) are therefore resolved on the driver and their rows bypass the shuffle.
    """
    ids, hot_ids = ids.select("id"), []
    if not _is_auto_broadcastable(ids):
        if (unmatched := _try_bitmap_join(df, ids, "left_anti")) is not None:
            return unmatched
        hot_id_counts = (
            df.groupBy("id")
            .count()
            .filter(col("count") >= hot_key_threshold)
            .orderBy(desc("count"))
        )
        hot_ids = [
            row.id
            for row in hot_id_counts.take(get_shuffle_parallelism(df.sparkSession))
        ]
    if not hot_ids:
        return df.join(ids, "id", "left_anti")
    is_hot = col("id").isin(hot_ids)
    unmatched_hot_ids = set(hot_ids) - {
        row.id for row in ids.filter(is_hot).distinct().collect()
    }
    return (
        df.filter(~is_hot)
        .join(ids, "id", "left_anti")
        .unionByName(df.filter(col("id").isin(*unmatched_hot_ids)))
    )


def estimate_broadcast_bytes() -> Column:
    """Return an aggregate expression that estimates a table's size in bytes as a broadcast hash table."""
    return coalesce(
        F.sum(octet_length(to_json(struct("*"))) + _HASH_ENTRY_BYTES), lit(0)
    )


class Lookup:
    """A lookup table with one row per key, such as a model table joined to every token of every text.

    Its size is estimated once. If it fits within `spark.mailmill.model.maxBroadcastBytes`, it is
    broadcast to avoid shuffling the other side of the join; otherwise a salted join is used.
    """

    def __init__(self, table: DataFrame, key: str, n_bytes: int | None = None):
        """`n_bytes` is the table's precomputed `estimate_broadcast_bytes`, or a bound on it, if available."""
        self.table = table
        self.key = key
        self._n_bytes = n_bytes

    @cached_property
    def fits_broadcast(self) -> bool:
        limit = int(
            self.table.sparkSession.conf.get(
                MAX_BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)
            )
        )
        return (
            self.table.agg(estimate_broadcast_bytes()).first()[0]
            if self._n_bytes is None
            else self._n_bytes
        ) <= limit

    def join(
        self, df: DataFrame, how: str = "inner", *, spread_by: Sequence[str]
    ) -> DataFrame:
        if not self.fits_broadcast:
            return join_skewed(df, self.table, [self.key], how, spread_by=spread_by)
        # An executor's tasks share one broadcast table and contend for it unless the join key is
        # numeric, so join on a hash. `between` rules out collisions without becoming a second join key.
        key, lookup_key = col(self.key), col("_entry")
        condition = (xxhash64(key) == xxhash64(lookup_key)) & key.between(
            lookup_key, lookup_key
        )
        return df.join(
            broadcast(self.table.withColumnRenamed(self.key, "_entry")), condition, how
        ).drop("_entry")
