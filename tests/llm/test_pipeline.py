"""Test the pipeline on a corpus with a case injected for each stage. All texts are synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    encode_texts,
    make_df,
    edge_case_rows,
    generate_text,
    split_words,
    with_conflicting_columns,
)

PASSAGE = generate_text(70, 900)
ITEM = generate_text(25, 901)
CLEAN_DOCS = {doc_id: generate_text(150, doc_id) for doc_id in range(100, 140)}
LOW_QUALITY_DOCS = {
    doc_id: " | ".join(split_words(generate_text(80, doc_id)))
    for doc_id in range(200, 210)
}
INJECTED_DOCS = {
    300: CLEAN_DOCS[100],
    301: CLEAN_DOCS[101].replace(" the ", " THE  "),
    302: f"{generate_text(100, 302)} {PASSAGE}",
    303: f"{generate_text(100, 303)}#{PASSAGE}",
    304: f"{generate_text(100, 304)} {ITEM}",
    305: "too short",
}


def write_corpus(spark, folder, rows):
    docs = make_df(spark, rows).selectExpr("*", "CAST(length(text) AS long) AS n_chars")
    with_conflicting_columns(docs, "fingerprint", "kept", "block").write.parquet(
        f"{folder}/documents.parquet"
    )
    labels = [(doc_id, 1) for doc_id in CLEAN_DOCS] + [
        (doc_id, 0) for doc_id in list(LOW_QUALITY_DOCS)[:8]
    ]
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    make_df(spark, [(0, ITEM)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path):
    corpus = write_corpus(
        spark, tmp_path, (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
    )
    docs, expected = (
        spark.read.parquet(f"{corpus}/documents.parquet"),
        CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS,
    )
    changes = [
        dict.fromkeys([*LOW_QUALITY_DOCS, 305]),
        {300: None, 301: None},
        {303: f"{generate_text(100, 303)}#"},
        {304: None},
    ]
    for (name, run_stage), change in zip(corpus_pipeline.STAGES, changes):
        run_stage(spark, docs, corpus).write.parquet(f"{corpus}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{corpus}/{name}")
        expected = {
            doc_id: text
            for doc_id, text in (expected | change).items()
            if text is not None
        }
        assert docs.schema == input_docs.schema
        assert {row.doc_id: (row.text, row.n_chars) for row in docs.collect()} == {
            doc_id: (text, len(text)) for doc_id, text in expected.items()
        }

    packed = {doc_id: [] for doc_id in expected}
    for piece in corpus_pipeline.run(spark, corpus).orderBy("start").collect():
        packed[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert packed == {
        doc_id: [*encoding.ids, 1]
        for doc_id, encoding in zip(expected, encode_texts(expected.values()))
    }


@pytest.mark.parametrize(
    "rows, survivors", [(edge_case_rows(), {-5, 10, 20, 21, 22, None}), ([], set())]
)
def test_handles_edge_case_and_empty_corpora(spark, tmp_path, rows, survivors):
    pieces = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows)).collect()
    assert {piece.doc_id for piece in pieces} == survivors


def test_downstream_stages_handle_unfiltered_input(spark, tmp_path):
    corpus = write_corpus(
        spark,
        tmp_path,
        [(1, None), (2, ""), (3, CLEAN_DOCS[100]), (3, CLEAN_DOCS[100]), (None, ITEM)],
    )
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    for name, expected_ids in {
        "simhash_near_dedup": [1, 3, None],
        "suffix_array_dedup": [1, 2, 3, None],
        "benchmark_decontamination": [1, 2, 3, 3],
        "packing": [1, 2, 3, 3, None],
    }.items():
        result_df = stages[name](spark, docs, corpus).filter(
            "start = 0" if name == "packing" else "true"
        )
        assert (
            sorted((row.doc_id for row in result_df.collect()), key=str) == expected_ids
        ), name
