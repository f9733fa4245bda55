"""Tests for skew handling and global ordering operators, and the query plans that rely on them."""

import os
import random
import threading
from contextlib import contextmanager
from itertools import accumulate

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, udf, when

from mailmill.operators.joins import Lookup, join_skewed, anti_join_ids
from mailmill.operators.ordering import number_rows, running
from mailmill.operators.partitioning import rebalance, repartition_if_small
from mailmill.queries import conversations, entities, loading, lookups, raw_mail, spam
from mailmill.sources.scratch import stage
from tests.support import (
    make_df,
    collect_as_dict,
    get_physical_plan,
    collect_sorted_tuples,
)


def max_partition_fraction(df) -> float:
    partition_sizes = collect_as_dict(
        df.groupBy(spark_partition_id().alias("task")).count(), "task", "count"
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_join_matches_regular_join_and_distributes_hot_key(
    spark, as_if_huge, how
):
    join_key = when(col("id") % 2 == 0, 0).when(col("id") % 7 > 0, col("id"))
    skewed_df = spark.range(6000).withColumn("key", join_key)
    lookup_df = spark.range(4000).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    joined_df = join_skewed(skewed_df, lookup_df, ["key"], how, spread_by=["id"])
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", how)
    )
    assert (
        max_partition_fraction(joined_df)
        < 0.4
        < max_partition_fraction(skewed_df.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize("hot_is_unwanted", [False, True])
def test_anti_join_handles_hot_id_without_partition_skew(
    spark, as_if_huge, hot_is_unwanted
):
    skewed_df = spark.range(8000).select(
        when(col("id") % 2 == 0, 1).otherwise(col("id") % 3000).alias("id")
    )
    excluded_ids_df = spark.range(1 if hot_is_unwanted else 2, 500)
    remaining_df = anti_join_ids(skewed_df, excluded_ids_df)
    assert collect_sorted_tuples(remaining_df) == collect_sorted_tuples(
        skewed_df.join(excluded_ids_df, "id", "left_anti")
    )
    assert max_partition_fraction(remaining_df) < 0.25


def test_lookup_is_broadcast_only_within_size_limit(spark, request):
    def get_join_plan():
        return get_physical_plan(
            Lookup(spark.range(5), "id").join(
                spark.range(9).withColumn("n", col("id")), spread_by=["n"]
            )
        )

    assert "BroadcastHashJoin" in get_join_plan()
    request.getfixturevalue("as_if_huge")
    assert "Broadcast" not in get_join_plan()


def test_row_numbers_and_running_aggregates_span_partitions(spark, as_if_huge):
    rng = random.Random(1)
    keys = sorted(rng.sample(range(10**6), 2000))
    values = [rng.randint(-9, 9) for _ in keys]
    df = make_df(
        spark,
        rng.sample(list(zip(keys, values, values)), len(keys)),
        "key int, total bigint, peak bigint",
    )
    assert collect_as_dict(number_rows(df, ["key"], "n", start=10), "key", "n") == {
        key: n for n, key in enumerate(keys, 10)
    }
    expected = zip(keys, accumulate(values), accumulate(values, max))
    assert sorted(
        collect_sorted_tuples(running(df, ["key"], total=F.sum, peak=F.max))
    ) == list(expected)


def test_row_numbers_stay_consecutive_when_tasks_are_retried(spark, as_if_huge):
    @udf("bigint")
    def crash_on_first_attempt(value):
        if TaskContext.get().attemptNumber() == 0 and value % 500 == 250:
            os._exit(1)
        return value

    numbered_df = number_rows(
        spark.range(2000).select(crash_on_first_attempt("id").alias("key")),
        ["key"],
        "n",
        start=0,
    )
    assert collect_as_dict(numbered_df, "key", "n") == {n: n for n in range(2000)}


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by repeatedly unregistering shuffle map outputs."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def unregister_map_outputs():
        while not stop_event.wait(random.uniform(0.1, 0.6)):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=unregister_map_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query", [loading.append_new_mail, conversations.subject_threads]
)
def test_results_are_unchanged_after_executor_loss(spark, archive, as_if_huge, query):
    expected = collect_sorted_tuples(query(spark, archive))
    with losing_shuffle_output(spark):
        assert collect_sorted_tuples(query(spark, archive)) == expected


def test_only_small_inputs_are_repartitioned(spark):
    small_df = stage(spark.range(100, numPartitions=1))
    large_df = spark.range(10**12)
    assert max_partition_fraction(repartition_if_small(small_df, "id")) < 0.5
    assert repartition_if_small(large_df, "id") is large_df


def test_rebalance_changes_partition_count_and_preserves_rows(spark):
    df = spark.range(100, numPartitions=10)
    for rebalanced_df, n_partitions in (
        (rebalance(df, 3, shuffle=False), 3),
        (rebalance(df, 4, ("id",)), 4),
        (rebalance(df), 1),
    ):
        assert (
            collect_sorted_tuples(rebalanced_df) == collect_sorted_tuples(df)
            and rebalanced_df.rdd.getNumPartitions() == n_partitions
        )
    with pytest.raises(ValueError):
        rebalance(df, shuffle=False)


def test_sender_lookup_uses_predicate_pushdown_and_column_pruning(spark, archive):
    scan_metadata = (
        lookups.emails_by_sender(spark, archive)
        ._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
        .metadata()
    )
    assert "In(sender" in scan_metadata.apply(
        "PushedFilters"
    ) and "body" not in scan_metadata.apply("ReadSchema")


def test_pivoting_annotations_does_not_shuffle(spark, archive):
    assert "Exchange" not in get_physical_plan(
        entities.pivot_entity_annotations(spark, archive)
    )


def test_bucketed_view_joins_without_shuffle(spark, archive, as_if_huge):
    plan = get_physical_plan(lookups.bucketed_email_view(spark, archive))
    assert plan.count("SortMergeJoin") == 3 and "Exchange" not in plan


def test_mime_parsing_uses_single_arrow_udf_pass(spark, archive):
    plan = get_physical_plan(raw_mail.parse_mime_bodies(spark, archive))
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan
