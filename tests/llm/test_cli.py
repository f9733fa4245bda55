"""End-to-end tests for the corpus CLI commands on Parquet data. All texts and vectors are synthetic."""

import numpy as np
import pytest

from mailmill.llm import cli
from mailmill.llm.token_files import read_token_files
from tests.llm.corpus import make_df, sort_rows, generate_text, with_conflicting_columns


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr("mailmill.cli.build_session", lambda master: spark)

    def run_command(name: str, /, **options) -> str:
        cli.main(
            [
                name,
                *(
                    f"--{option.replace('_', '-')}={value}"
                    for option, value in options.items()
                ),
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_collapse_loops_then_drop_lines_preserves_other_columns(spark, run, tmp_path):
    raw, index, collapsed, clean = (
        str(tmp_path / name) for name in ("raw", "index", "collapsed", "clean")
    )
    rows = [(1, "Menu\nbuy" + " it now" * 20), (2, " menu\nplain  text"), (None, None)]
    docs = with_conflicting_columns(
        make_df(spark, rows), "runs", "collapsed", "kept_text", "n_lines"
    )
    docs.write.parquet(raw)
    run("collapse-loops", docs=raw, output=collapsed)
    run("index-lines", docs=collapsed, index=index, batch="first", min_docs=2)
    assert "|menu|     2|      2|" in run("preview-lines", docs=collapsed, index=index)
    run("drop-lines", docs=collapsed, index=index, output=clean)

    expected_by_path = {
        collapsed: [(1, "Menu\nbuy it now"), *rows[1:]],
        clean: [(1, "buy it now"), (2, "plain  text"), (None, "")],
    }
    for path, expected_rows in expected_by_path.items():
        output_df = spark.read.parquet(path)
        assert output_df.columns == docs.columns
        assert sort_rows(output_df.collect()) == sort_rows(
            (*row, *["extra"] * 6) for row in expected_rows
        )


def test_deduplicates_decontaminates_and_writes_token_files(spark, run, tmp_path):
    raw, benchmark, doc_deduped, span_deduped, clean, tokens = (
        str(tmp_path / name) for name in "abcdef"
    )
    make_df(
        spark,
        [
            (1, generate_text(60, 1)),
            (2, generate_text(60, 1)),
            (3, generate_text(60, 3)),
            (4, generate_text(60, 4)),
        ],
    ).write.parquet(raw)
    make_df(
        spark, [(1, generate_text(60, 3))], "item_id long, text string"
    ).write.parquet(benchmark)
    run("drop-near-duplicates", docs=raw, output=doc_deduped)
    run("drop-repeats", docs=doc_deduped, output=span_deduped)
    run("drop-contaminated", docs=span_deduped, benchmark=benchmark, output=clean)
    run("write-tokens", docs=clean, folder=tokens)
    assert sorted(row.doc_id for row in read_token_files(spark, tokens).collect()) == [
        1,
        4,
    ]


def test_incrementally_fitted_model_whitens_both_batches(spark, run, tmp_path):
    vectors = (
        np.random.default_rng(0).normal(size=(80, 3))
        @ [[3, 1, 0], [0, 2, 1], [0, 0, 1]]
        + 7
    )
    for name, batch in zip("ab", np.split(vectors, [30])):
        batch_df = make_df(
            spark, enumerate(batch.tolist()), "vec_id long, embedding array<double>"
        )
        batch_df.write.parquet(f"{tmp_path}/vectors/batch={name}")
    initial_model = f"{tmp_path}/first"
    updated_model = f"{tmp_path}/second"
    run(
        "fit-whitening",
        vectors=f"{tmp_path}/vectors/batch=a",
        model=initial_model,
        components=2,
    )
    report = run(
        "fit-whitening",
        vectors=f"{tmp_path}/vectors/batch=b",
        model=updated_model,
        components=2,
        earlier=initial_model,
    )
    run(
        "whiten",
        vectors=f"{tmp_path}/vectors",
        model=updated_model,
        output=f"{tmp_path}/white",
    )
    whitened = np.array(
        [row.whitened for row in spark.read.parquet(f"{tmp_path}/white").collect()]
    )
    assert "80 vectors" in report and np.cov(whitened.T, bias=True) == pytest.approx(
        np.eye(2), abs=1e-9
    )
