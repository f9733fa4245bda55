"""Reports on the stored entities. Name matching is exact and case-sensitive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    call_function,
    concat,
    count,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lit,
    month,
    row_number,
    sequence,
    size,
    substr,
    substring,
    transform,
    when,
    year,
)

from mailmill.functions.arrays import coalesce_to_empty_array
from mailmill.functions.dates import utc_date, utc_month
from mailmill.operators.entities import count_mentions, list_mentions
from mailmill.operators.joins import join_skewed
from mailmill.operators.partitioning import get_shuffle_parallelism
from mailmill.operators.views import deduplicate_by_id, without_spam
from mailmill.sources.scratch import stage

COOCCURRENCE_BLOCK_SIZE = 256
SKETCH_SIZE = 10_000


def top_entities(
    emails: DataFrame, entities: DataFrame, flags: DataFrame, k: int = 20
) -> DataFrame:
    """Return the top `k` entities of each type by email count, excluding spam."""
    non_spam = deduplicate_by_id(entities).join(
        without_spam(emails.select("id"), flags), "id", "left_semi"
    )
    # Spark pushes the rank limit down, so each task shuffles only its top k rows per type.
    rank_window = Window.partitionBy("entity_type").orderBy(
        desc("n_emails"), desc("n_mentions"), "chunk"
    )
    ranked = count_mentions(non_spam).withColumn(
        "position", row_number().over(rank_window)
    )
    return ranked.filter(F.col("position") <= k).select(
        "entity_type", "position", "chunk", "n_emails", "n_mentions"
    )


def entity_timeline(emails: DataFrame, entities: DataFrame) -> DataFrame:
    """Return counts per entity and UTC month, with the previous month's email count and a running total."""
    day = utc_date(F.col("sent_at"))
    months = emails.filter(F.col("sent_at").isNotNull()).select(
        "id",
        utc_month(F.col("sent_at")).alias("sent_month"),
        (year(day) * 12 + month(day)).alias("month_no"),
    )
    monthly = count_mentions(
        deduplicate_by_id(entities).join(months, "id"), "sent_month", "month_no"
    )
    entity_window = Window.partitionBy("entity_type", "chunk").orderBy("month_no")
    is_consecutive = lag("month_no").over(entity_window) == F.col("month_no") - 1
    return monthly.select(
        "entity_type",
        "chunk",
        "sent_month",
        "n_emails",
        "n_mentions",
        when(is_consecutive, lag("n_emails").over(entity_window))
        .otherwise(0)
        .alias("prev_emails"),
        F.sum("n_emails").over(entity_window).alias("total_emails"),
    )


def entity_cooccurrence(
    entities: DataFrame, block_size: int = COOCCURRENCE_BLOCK_SIZE
) -> DataFrame:
    """Count the emails in which each person and organisation co-occur, and compute the pair's lift.

    To avoid skew, emails with long entity arrays are split into tiles of `block_size` by `block_size`
    names and repartitioned. Every pair is still counted, but no single task generates them all.
    """
    entity_cols = {"person": "per", "organisation": "org"}
    names = (
        array_distinct(array_compact(coalesce_to_empty_array(F.col(source)))).alias(col)
        for col, source in entity_cols.items()
    )
    arrays = stage(deduplicate_by_id(entities).select("id", *names))

    is_oversized = greatest(*map(size, entity_cols)) > block_size
    tiles = arrays.filter(is_oversized)
    for col in entity_cols:
        starts = sequence(lit(1), greatest(size(col), lit(1)), lit(block_size))
        tiles = tiles.withColumn(
            col,
            explode(transform(starts, lambda start: F.slice(col, start, block_size))),
        )
        tiles = tiles.repartition(
            get_shuffle_parallelism(entities.sparkSession), "id", *entity_cols
        )
    pairs = arrays.filter(~is_oversized).union(tiles)
    for col in entity_cols:
        pairs = pairs.withColumn(col, explode(col))

    pair_counts = stage(pairs.groupBy(*entity_cols).agg(count("*").alias("n_emails")))
    for col in entity_cols:
        frequency = (
            arrays.select(explode(col).alias(col))
            .groupBy(col)
            .agg(count("*").alias(f"n_{col}"))
        )
        pair_counts = join_skewed(
            pair_counts, frequency, [col], spread_by=list(entity_cols)
        )
    expected = (
        F.col("n_person").cast("double")
        * F.col("n_organisation")
        / arrays.agg(count("*")).scalar()
    )
    return pair_counts.select(
        *entity_cols, "n_emails", (F.col("n_emails") / expected).alias("lift")
    )


def frequent_entities(entities: DataFrame, min_support: float = 0.004) -> DataFrame:
    """Find entities whose fraction of all mentions is at least `min_support`, using a frequent-items sketch.

    Rare names are never shuffled. The error in each count is at most 3.5 / 16,384 of `total_mentions`.
    """
    if min_support < 10 / SKETCH_SIZE:
        raise ValueError(
            "the sketch is too coarse for so small a share; use count_mentions"
        )
    names = list_mentions(deduplicate_by_id(entities)).select(
        concat("entity_type", "chunk").alias("name")
    )
    sketch = call_function(
        "approx_top_k", F.col("name"), lit(int(2 / min_support)), lit(SKETCH_SIZE)
    )
    summary = names.agg(sketch.alias("top"), count("*").alias("total_mentions"))
    top = summary.select(inline("top"), "total_mentions").filter(
        F.col("count") >= min_support * F.col("total_mentions")
    )
    return top.select(
        substring("item", 1, 3).alias("entity_type"),
        substr("item", lit(4)).alias("chunk"),
        F.col("count").alias("n_mentions"),
        "total_mentions",
    )
