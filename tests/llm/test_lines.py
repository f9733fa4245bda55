import random
import shutil
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from mailmill.llm import queries
from mailmill.llm.lines import LineIndex, drop_common_lines
from mailmill.sources.tables import Table
from tests.llm.corpus import (
    fold,
    make_df,
    edge_case_rows,
    sort_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, stopping_at

RESULT_COLUMNS = "doc_id", "n_lines", "n_dropped", "kept_text"


def key(line):
    return fold(line).strip(" \t\n\x0b\x0c\r")


def reference_line_dedup(rows, min_docs, min_chars=1):
    doc_counts = Counter(
        line_key
        for _, text in rows
        for line_key in set(map(key, (text or "").split("\n")))
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(key(line)) < min_chars or doc_counts[key(line)] < min_docs
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def pages(n_pages, seed=0):
    """Generate pages whose lines range in document frequency from a single page to most pages."""
    rng = random.Random(seed)
    lines = [
        "Home",
        " HOME\t\r",
        "",
        "\x0b",
        "École",
        "école",
        "ÉCOLE",
        " home",
        "é",
        "K",
        "k",
    ]
    lines += [f"Line {n}" for n in range(150)]
    weights = [1 / (n + 3) for n in range(len(lines))]
    return [
        (100 + n, "\n".join(rng.choices(lines, weights, k=rng.randint(1, 9))))
        for n in range(n_pages)
    ]


@pytest.mark.parametrize("min_docs, min_chars, n_batches", [(2, 1, 1), (6, 2, 5)])
def test_drops_common_lines_from_every_document(
    spark, either_size, min_docs, min_chars, n_batches
):
    rows = [
        *edge_case_rows(),
        *pages(120),
        (None, "Home\nmine"),
        (None, "ours\nhome"),
        (40, "home\nlong\n" * 30_000),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows),
        "n_lines",
        "kept_text",
        "document",
        "content",
        "lines",
        "dropped",
        "high",
    )
    cleaned = drop_common_lines(docs, min_docs, min_chars, n_batches)
    assert set(cleaned.columns) == {*docs.columns, "n_dropped"}
    assert sort_rows(cleaned.select(*RESULT_COLUMNS).collect()) == sort_rows(
        reference_line_dedup(rows, min_docs, min_chars)
    )


def test_handles_empty_input_and_empty_index(spark, tmp_path):
    assert drop_common_lines(make_df(spark, [])).collect() == []
    cleaned = LineIndex(spark, str(tmp_path)).clean(make_df(spark, [(1, "a\nb")]))
    assert cleaned.select(*RESULT_COLUMNS).collect() == [(1, 2, 0, "a\nb")]


def test_runs_are_sorted_and_compacted_by_level(spark, tmp_path):
    rows, levels = pages(70), []
    for batch_id in range(7):
        index = LineIndex(
            spark, str(tmp_path / "it's here"), min_docs=5, fan_in=2, n_buckets=3
        )
        index.add(make_df(spark, rows[batch_id::7]), f"crawl-{batch_id}")
        levels.append([run.level for run in index.runs()])
    assert levels == [[0], [1], [0, 1], [2], [0, 2], [1, 2], [0, 1, 2]]
    for run in index.runs():
        files = list(Path(tmp_path, "it's here", run.name).glob("*.parquet"))
        hashes = [pq.read_table(file)["high"].to_pylist() for file in files]
        assert 0 < len(files) <= 3 and hashes == list(map(sorted, hashes))
    assert sort_rows(
        index.clean(make_df(spark, rows)).select(*RESULT_COLUMNS).collect()
    ) == sort_rows(reference_line_dedup(rows, 5))
    assert not spark.catalog.listTables(pattern="line_run_*")
    with pytest.raises(ValueError, match="was built with"):
        LineIndex(spark, str(tmp_path / "it's here"), min_docs=9)


def test_add_writes_only_new_lines_without_shuffling_existing_runs(
    spark, tmp_path, monkeypatch
):
    index = LineIndex(spark, str(tmp_path), min_docs=1)
    plans = []
    original_write = LineIndex._write
    monkeypatch.setattr(
        LineIndex,
        "_write",
        lambda *args: (plans.append(get_physical_plan(args[1])), original_write(*args)),
    )
    for name, text, expected_text in [
        ("a", "one\ntwo", "one\ntwo"),
        ("b", "Two\nthree", "three"),
        ("c", "one\n4\nthree", "4"),
    ]:
        batch_df = spark.createDataFrame([(1, text)], "doc_id long, text string")
        assert index.clean(batch_df).first().kept_text == expected_text
        index.add(batch_df, name)
    assert [pq.read_table(tmp_path / run.name).num_rows for run in index.runs()] == [
        1,
        1,
        2,
    ]
    assert (
        plans[-1].count("SortMergeJoin") == plans[-1].count("LeftAnti") == 2
        and plans[-1].count("Exchange") == 1
    )


def test_preview_lists_lines_that_clean_would_drop(spark, tmp_path, either_size):
    rows = [*edge_case_rows(), *pages(40) * 2]
    index = LineIndex(spark, str(tmp_path), min_docs=3)
    docs = with_conflicting_columns(
        make_df(spark, rows), "line", "wanted", "document", "n_docs"
    )
    assert index.preview(docs).collect() == []
    index.add(docs, "all")
    keys_per_doc = [list(map(key, (text or "").split("\n"))) for _, text in rows]
    n_docs, n_lines = (
        Counter(line for keys in keys_per_doc for line in container(keys))
        for container in (set, list)
    )
    expected = [
        (line, n, n_lines[line]) for line, n in n_docs.items() if line and n >= 3
    ]
    assert expected and sort_rows(index.preview(docs).collect()) == sort_rows(expected)


def test_index_works_without_superseded_directories(spark, tmp_path):
    index = LineIndex(spark, f"{tmp_path}/index", min_docs=3, fan_in=2)
    for name, text in [("a", "thrice\ntwice"), ("b", "thrice"), ("c", "thrice\ntwice")]:
        index.add(make_df(spark, [(1, text)]), name)
    superseded = [Path(folder).name for folder in index.superseded()]
    assert superseded == ["000002-batch-b", "000001-batch-a"]
    shutil.copytree(
        tmp_path / "index",
        tmp_path / "lean",
        ignore=shutil.ignore_patterns(*superseded),
    )
    pruned_index = LineIndex.open(spark, f"{tmp_path}/lean")
    batch_df = make_df(spark, [(1, "thrice\ntwice")])
    pruned_index.add(batch_df, "a")
    assert (
        pruned_index.clean(batch_df).first().kept_text == "twice"
        and not pruned_index.superseded()
    )
    with pytest.raises(FileNotFoundError):
        LineIndex.open(spark, f"{tmp_path}/typo")


def test_add_is_idempotent_after_interrupted_compaction(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), min_docs=3, fan_in=2)
    batch_df = make_df(spark, [(1, "twice")])
    index.add(batch_df, "first")
    with stopping_at(
        LineIndex, "_write", lambda index, counts, kind, label: kind == "level"
    ):
        index.add(batch_df, "second")
    index.add(batch_df, "second")
    index.add(batch_df, "first")
    assert [run.level for run in index.runs()] == [1] and index.common_lines().isEmpty()


def test_query_matches_reference_sql(spark, archive):
    conn = duckdb.connect()
    conn.read_parquet(f"{archive}/documents.parquet").create_view("documents")
    expected = conn.sql(queries.UNCOMMON_LINES_SQL).fetchall()
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert sort_rows(
        queries.common_line_removal(spark, archive).collect()
    ) == sort_rows(expected)


def test_stream_uses_cumulative_counts_and_indexes_each_batch_once_across_restart(
    spark, tmp_path
):
    index = LineIndex(spark, f"{tmp_path}/index", min_docs=4, fan_in=2)
    landing_dir = f"{tmp_path}/landing"
    rows = [*edge_case_rows(), *pages(60)]
    expected = []

    def run_stream():
        stream = spark.readStream.schema("doc_id long, text string").parquet(
            landing_dir
        )
        query, table = index.follow(stream, f"{tmp_path}/clean", "crawl")
        query.awaitTermination()
        return table

    for start, stop in [(0, 30), (30, 50), (50, len(rows))]:
        make_df(spark, rows[start:stop]).write.mode("append").parquet(landing_dir)
        expected += list(reference_line_dedup(rows[:stop], 4))[start:]
        if start == 30:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                Exception, match="division by zero"
            ):
                patch.setattr(Table, "append", lambda *_: 1 / 0)
                run_stream()
        assert sort_rows(
            run_stream().read().select(*RESULT_COLUMNS).collect()
        ) == sort_rows(expected)
    assert [run.level for run in index.runs()] == [0, 1]
