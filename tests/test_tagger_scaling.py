"""Trained taggers shuffle and stage texts and counts, never one row per word. All sentences are synthetic."""

import pytest
from pyspark.sql.functions import spark_partition_id

from mailmill.models import word_tagger
from mailmill.models.sequence_tagger import SequenceTagger
from mailmill.models.word_tagger import (
    WordTagger,
    count_word_features,
    derive_word_tags,
)
from mailmill.sources.scratch import Workspace
from tests.conftest import configured
from tests.support import (
    make_df,
    get_physical_plan,
    make_texts_df,
    collect_sorted_tuples,
)
from tests.test_sequence_tagger import ENTITY_LISTS_SCHEMA


@pytest.fixture
def examples(spark):
    return make_df(
        spark,
        [
            (n, "please ask Ada Marsh today " * 50, [], [], ["Ada Marsh"])
            for n in range(20)
        ],
        ENTITY_LISTS_SCHEMA,
    )


def test_training_stages_fewer_rows_than_words(examples, monkeypatch):
    row_counts, original_stage = [], Workspace.stage

    def stage_and_count(workspace, df):
        row_counts.append((staged_df := original_stage(workspace, df)).count())
        return staged_df

    monkeypatch.setattr(Workspace, "stage", stage_and_count)
    assert SequenceTagger.fit(examples).words.tags == ["B-PER", "I-PER", "O"]
    assert 0 < max(row_counts) < 250


def test_large_model_scores_by_block_without_shuffling_word_rows(
    spark, examples, as_if_huge, monkeypatch
):
    tagger = WordTagger.fit(examples)
    texts_df = make_texts_df(
        spark, *("today " * n + "ask Ada Marsh today" for n in range(12)), "", None
    )
    expected = sorted(collect_sorted_tuples(tagger.tag_scores(texts_df)))
    monkeypatch.setattr(word_tagger, "_BYTES_PER_BLOCK", 40)
    assert sorted(collect_sorted_tuples(tagger.tag_scores(texts_df))) == expected
    assert sorted(collect_sorted_tuples(tagger.tag(texts_df))) == [
        (n, n + 1, 2, "Ada Marsh", "PER") for n in range(12)
    ]
    shuffles = [
        line
        for line in get_physical_plan(tagger.tag_scores(texts_df)).splitlines()
        if "Exchange" in line
    ]
    assert not any(
        "pos#" in line or ("token#" in line and "_salt" in line) for line in shuffles
    )


def get_shuffle_stats(spark, df) -> list[tuple[list[str], int, int]]:
    """Execute `df` and return the columns, partition count and row count of each shuffle."""

    def iter_shuffle_stats(node):
        if node.nodeName() == "Exchange":
            n_rows = node.metrics().apply("shuffleRecordsWritten").value()
            yield list(
                node.schema().fieldNames()
            ), node.outputPartitioning().numPartitions(), n_rows
        for i in range(node.children().size()):
            yield from iter_shuffle_stats(node.children().apply(i))

    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        (replanned_df := df.select("*")).collect()
        return list(
            iter_shuffle_stats(replanned_df._jdf.queryExecution().executedPlan())
        )


def test_entities_from_other_emails_add_no_shuffle_rows(spark, either_size):
    rows = [
        (n, "please ask them today " * 50 + "Ada Marsh", [], [], ["Ada Marsh"])
        for n in range(20)
    ]
    rows.append((20, "", ["please go", "ask us"], ["them all"], ["today only"]))
    tags_df = derive_word_tags(make_df(spark, rows, ENTITY_LISTS_SCHEMA))
    assert sorted(collect_sorted_tuples(tags_df)) == [
        (n, *tag) for n in range(20) for tag in ((200, "B-PER"), (201, "I-PER"))
    ]
    assert sum(n_rows for _, _, n_rows in get_shuffle_stats(spark, tags_df)) == 20


def test_each_position_matches_longest_entity_from_same_email(spark):
    rows = [
        (
            0,
            "Ada Marsh Bank, Ada-Marsh; ada marsh, Ada",
            None,
            ["Ada Marsh Bank"],
            ["Ada  Marsh!", None, "", "…"],
        ),
        (
            1,
            "Vale Vale Vale Ada Marsh",
            ["Vale Vale", "Vale Vale"],
            ["Vale Vale"],
            ["Marsh Quill"],
        ),
        (2, "Ada Marsh Ada", [], ["Ada Marsh"], ["Ada"]),
        (3, None, ["Lost"], None, None),
    ]
    expected = [
        (0, 0, "B-ORG"),
        (0, 1, "I-ORG"),
        (0, 2, "I-ORG"),
        (0, 3, "B-PER"),
        (0, 4, "I-PER"),
    ]
    expected += [
        (1, 0, "B-LOC"),
        (1, 1, "I-LOC"),
        (2, 0, "B-ORG"),
        (2, 1, "I-ORG"),
        (2, 2, "B-PER"),
    ]
    assert (
        sorted(
            collect_sorted_tuples(
                derive_word_tags(make_df(spark, rows, ENTITY_LISTS_SCHEMA))
            )
        )
        == expected
    )


def test_feature_counting_shuffles_texts_once_into_size_based_partitions(
    spark, examples, as_if_huge, monkeypatch
):
    staged_dfs, original_stage = [], Workspace.stage
    monkeypatch.setattr(
        Workspace,
        "stage",
        lambda workspace, df: staged_dfs.append(df) or original_stage(workspace, df),
    )
    monkeypatch.setattr(word_tagger, "_BYTES_PER_COUNT", 1000)
    with Workspace(spark) as workspace:
        count_word_features(examples, workspace)
        shuffles = get_shuffle_stats(spark, staged_dfs[-1])
    assert [
        (n_partitions, n_rows)
        for columns, n_partitions, n_rows in shuffles
        if "text" in columns
    ] == [(27, 20)]


def test_each_task_scores_at_most_one_block(spark, examples, as_if_huge, monkeypatch):
    monkeypatch.setattr(word_tagger, "_BYTES_PER_BLOCK", 260)
    scored_df = WordTagger.fit(examples).text_scores(
        make_texts_df(spark, *["ask Ada Marsh"] * 400)
    )
    assert (
        scored_df.rdd.getNumPartitions()
        == scored_df.select(spark_partition_id()).distinct().count()
        == 20
    )
    assert not any(
        "clues" in columns for columns, _, _ in get_shuffle_stats(spark, scored_df)
    )
