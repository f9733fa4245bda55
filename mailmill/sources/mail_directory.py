"""Expose a raw mail directory as a DataFrame for ad hoc queries without ingesting it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct, when

from mailmill.operators.messages import parse_messages
from mailmill.operators.partitioning import get_shuffle_parallelism
from mailmill.sources.files import file_content, filter_mail_entries, walk_files


def mail_directory(
    spark: SparkSession, root: str, manifest: DataFrame | None = None, **parse_options
) -> DataFrame:
    """Parse each mail file under `root` that has a sender into the emails schema, without `id`.

    Nothing is materialized, so each action reads the current files. Predicates on `filepath` are pushed
    down to the listing, so only matching files are opened, once each. With a `manifest` of
    `(filepath, n_bytes)` rows, predicates are pushed down to its scan and directory listing is skipped.
    """
    listing = (
        walk_files(spark, root)
        if manifest is None
        else filter_mail_entries(manifest).distinct()
    )
    # Spread reads of a large directory across all tasks. Only the paths are shuffled.
    repartitioned = listing.repartition(get_shuffle_parallelism(spark), "filepath")
    parsed = parse_messages(
        repartitioned.withColumn("content", file_content(spark, root)),
        pass_filters=True,
        **parse_options
    )
    message = struct(*parsed.drop("filepath", "reason", "content").columns)
    # Filter with a generator; Spark would duplicate the read and parse expressions in a regular filter.
    return parsed.select(
        "filepath", inline(when(col("reason").isNull(), array(message)))
    )
