"""Test the queries against extreme texts, unusual column types and shuffle output loss. All texts are synthetic."""

import pytest
from pyspark.sql.functions import expr

from mailmill.llm import queries
from mailmill.llm.periodic_runs import find_periodic_runs
from mailmill.llm.repeats import drop_repeats
from tests.llm.corpus import make_df, sort_rows, generate_text
from tests.test_scaling import losing_shuffle_output

QUERIES = [
    queries.simhash_groups,
    queries.tokens_by_section,
    queries.repeated_bytes,
    queries.packing_layout,
    queries.token_file_contents,
    queries.quality_scores,
    queries.benchmark_leaks,
    queries.license_mentions,
    queries.quality_verdicts,
    queries.common_line_removal,
]
parametrize_queries = pytest.mark.parametrize(
    "query", QUERIES, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def extreme(spark, tmp_path_factory) -> str:
    """Write a corpus with invalid UTF-8 and texts larger than any chunk or block, and return its path."""
    folder = tmp_path_factory.mktemp("extreme")
    texts = [
        "a" * 1_200_000,
        "cc by " * 400_000,
        "\n" * 1_200_000,
        generate_text(20_000, 1) * 35,
    ]
    invalid_utf8_df = spark.sql(
        "SELECT 4L AS doc_id, CAST(X'61FF20C328' AS string) AS text"
    )
    make_df(spark, enumerate(texts)).union(invalid_utf8_df).write.parquet(
        f"{folder}/documents.parquet"
    )
    make_df(
        spark, [(n, n % 2) for n in range(5)], "doc_id long, quality int"
    ).write.parquet(f"{folder}/labels.parquet")
    make_df(
        spark, [(0, generate_text(30, 1))], "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@parametrize_queries
def test_output_includes_every_extreme_text(spark, extreme, query):
    assert {row.doc_id for row in query(spark, extreme).collect()} == set(range(5))


def test_extreme_texts_are_not_truncated(spark, extreme):
    def collect_ordered(df, *columns):
        return [
            tuple(row)
            for row in df.filter("doc_id < 3")
            .orderBy("doc_id")
            .select(*columns)
            .collect()
        ]

    runs_df = find_periodic_runs(queries.read_documents(spark, extreme))
    assert collect_ordered(runs_df, "runs") == [([],), ([(0, 800_000, 2)],), ([],)]
    assert collect_ordered(
        queries.license_mentions(spark, extreme), "n_base", "last_word"
    )[1] == (400_000, 799_998)
    assert collect_ordered(queries.repeated_bytes(spark, extreme), "n_removed") == [
        (1_199_999,),
        (2_399_994,),
        (1_199_999,),
    ]


def test_drop_repeats_preserves_timestamp_map_and_null_columns(spark):
    extra_columns = {
        "at": "timestamp'2024-03-10 02:30:00.5Z'",
        "tags": "map('k', array(1.5))",
        "nothing": "NULL",
    }
    docs = make_df(spark, [(1, generate_text(50, 1)), (2, "x")]).withColumns(
        {name: expr(sql) for name, sql in extra_columns.items()}
    )
    assert sort_rows(drop_repeats(docs).collect()) == sort_rows(docs.collect())


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_groups,
        queries.repeated_bytes,
        queries.packing_layout,
        queries.token_file_contents,
        queries.common_line_removal,
    ],
    ids=lambda query: query.__name__,
)
def test_results_are_unchanged_after_executor_loss(
    spark, data_folder, as_if_huge, query
):
    expected = sort_rows(query(spark, f"{data_folder}/sf0.001").collect())
    with losing_shuffle_output(spark):
        assert sort_rows(query(spark, f"{data_folder}/sf0.001").collect()) == expected
