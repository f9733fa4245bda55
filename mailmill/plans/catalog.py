"""Publish the store to the Spark catalog as bucketed tables, so the enriched view needs no shuffle."""

import uuid

from pyspark.sql import DataFrame

from mailmill.operators.partitioning import get_shuffle_parallelism
from mailmill.operators.views import deduplicate_by_id
from mailmill.sources.store import MailStore


def publish_bucketed(
    store: MailStore, view_name: str, n_buckets: int | None = None
) -> DataFrame:
    """Copy the four tables, bucketed and sorted by id, and create a permanent view over their join.

    Bucketing on the join key shuffles the emails once at write time, so reading the view needs no
    shuffle. Every call writes new tables and replaces the view last, so readers see the previous
    version until then. Old versions are not dropped automatically.
    """
    n_buckets = n_buckets or get_shuffle_parallelism(store.spark)
    version_id = uuid.uuid4().hex[:12]
    table_names = []
    for name, table in store.tables.items():
        table_names.append(f"{view_name}_{version_id}_{name}")
        df = table.read() if table is store.emails else deduplicate_by_id(table.read())
        # Repartition to match the bucketing, so each bucket is written as one file.
        writer = (
            df.repartition(n_buckets, "id").write.bucketBy(n_buckets, "id").sortBy("id")
        )
        writer.saveAsTable(
            table_names[-1],
            format="parquet",
            path=f"{store.folder}/bucketed/{version_id}/{name}",
        )
    joins = "".join(f" LEFT JOIN {analysis} USING (id)" for analysis in table_names[1:])
    store.spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM {table_names[0]}{joins}"
    )
    return store.spark.table(view_name)
