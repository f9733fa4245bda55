"""Tests that a refresh avoids shuffling email bodies and their windows. All texts and models are synthetic."""

from pyspark.sql.functions import array, length

from mailmill import schemas
from mailmill.models import onnx
from mailmill.models.onnx import OnnxTagger
from mailmill.operators.joins import semi_join_ids, anti_join_ids
from mailmill.plans import incremental
from mailmill.sources.scratch import Workspace
from tests.conftest import configured
from tests.support import (
    make_df,
    collect_as_dict,
    get_physical_plan,
    make_texts_df,
    collect_sorted_tuples,
)
from tests.test_crf import LABELS, WORDPIECE_LOGITS
from tests.test_pretrained import export_onnx_model


def test_only_long_text_windows_are_shuffled(spark, tmp_path, monkeypatch):
    tagger = OnnxTagger(
        spark, export_onnx_model(tmp_path, WORDPIECE_LOGITS, LABELS), max_tokens=8
    )
    texts_df = make_texts_df(spark, "to Ada Marsh", "to Ada Marsh " * 20, "", None)
    expected = sorted(collect_sorted_tuples(tagger.tag(texts_df)))
    shuffled_ids = set()
    shuffle_windows = onnx._dealt_windows

    def spy_shuffle_windows(long_texts_df, split_windows):
        shuffled_ids.update(row.id for row in long_texts_df.collect())
        return shuffle_windows(long_texts_df, split_windows)

    monkeypatch.setattr(onnx, "_dealt_windows", spy_shuffle_windows)
    monkeypatch.setattr(onnx, "_LONG_TEXT_BYTES", 100)
    assert (
        sorted(collect_sorted_tuples(tagger.tag(texts_df))) == expected
        and len(expected) == 21
        and shuffled_ids == {1}
    )


def test_semi_and_anti_joins_by_id_avoid_shuffling_rows(spark):
    matched_ids = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
    unmatched_ids = [-64, -2, 1, 62, 127, None]
    df, ids_df = (
        make_df(spark, [(n,) for n in ids], "id bigint")
        for ids in (matched_ids + unmatched_ids, [*matched_ids, 0, None])
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for actual_df, expected in (
            (semi_join_ids(df, ids_df), matched_ids),
            (anti_join_ids(df, ids_df), unmatched_ids),
        ):
            assert "SortMergeJoin" not in get_physical_plan(actual_df)
            assert sorted((row.id for row in actual_df.collect()), key=str) == sorted(
                expected, key=str
            )


def test_inference_cache_salts_only_hot_keys_and_returns_all_results(
    spark, store, as_if_huge, monkeypatch
):
    def embed_length(df):
        return df.select("id", array(length("text").cast("double")).alias("embedding"))

    cache = incremental.InferenceCache(
        store.table("answers", schemas.EMBEDDINGS_BY_BODY), "length", embed_length
    )
    texts_df = make_texts_df(spark, "a", "a", "a", "bb", "bb", None)
    for threshold in (4, 3):
        monkeypatch.setattr(incremental, "_MANY_COPIES", threshold)
        with Workspace(spark) as workspace:
            embeddings_df = cache.answers(texts_df, workspace)
            assert ("_salt" in get_physical_plan(embeddings_df)) == (
                threshold == 3
            ) and embeddings_df.count() == 6
            assert collect_as_dict(embeddings_df, "id", "embedding") == dict(
                enumerate([[1.0]] * 3 + [[2.0]] * 2 + [None])
            )
