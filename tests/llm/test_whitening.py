import math

import numpy as np
import pytest

from mailmill.llm import queries
from mailmill.llm.spectrum import EigenvalueCounter, leading_eigenpairs
from mailmill.llm.whitening import Whitening
from tests.llm.corpus import make_df, stored, with_conflicting_columns
from tests.support import get_physical_plan

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [1.0, None, 0.0],
    [math.nan, 0.0, 0.0],
    [0.0, math.inf, 0.0],
    [0.0, 0.0, -math.inf],
]


def make_matrix_with_eigenvalues(values, seed=0):
    basis, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(values), len(values)))
    )
    matrix = basis * values @ basis.T
    return (matrix + matrix.T) / 2


def test_pivot_signs_count_eigenvalues_above_shift():
    values = np.random.default_rng(1).normal(size=40)
    counter = EigenvalueCounter(make_matrix_with_eigenvalues(values))
    assert all(
        counter.count_above(shift) == (values > shift).sum()
        for shift in np.linspace(-3, 3, 200)
    )
    assert EigenvalueCounter(np.array([[0.0, 1.0], [1.0, 0.0]])).count_above(0) == 1


@pytest.mark.parametrize(
    "values",
    [
        [3.0],
        [2.0] * 9,
        [5, 5, 5, 1, 1, 0.5],
        [1 + 1e-9, 1, 1 - 1e-15, 1 - 1e-13, 0.3],
        [7, 2, 0, 0, 0],
        10.0 ** -np.arange(10),
        1e200 * np.linspace(2, 1, 64),
    ],
)
def test_leading_eigenpairs_handles_clustered_repeated_and_zero_eigenvalues(values):
    positive = np.array([value for value in values if value > 0], float)
    for matrix in [
        np.diag(np.array(values, float)),
        *(make_matrix_with_eigenvalues(values, seed) for seed in range(20)),
    ]:
        eigenvalues, eigenvectors = leading_eigenpairs(matrix, len(values))
        assert eigenvalues / positive[0] == pytest.approx(
            positive / positive[0], abs=1e-13
        )
        assert eigenvectors @ eigenvectors.T == pytest.approx(
            np.eye(len(eigenvalues)), abs=1e-13
        )
        assert (
            np.abs(eigenvectors @ matrix - eigenvalues[:, None] * eigenvectors).max()
            < 1e-13 * positive[0]
        )


def test_whitening_matches_numpy_with_invalid_rows_and_large_mean(spark):
    points = (
        np.random.default_rng(2).normal(size=(200, 3))
        @ make_matrix_with_eigenvalues([5, 2, 0.5])
        + 1e7
    )
    points = np.vstack((points, points[:20]))
    rows = [
        *enumerate(points.tolist()),
        *((None, vector) for vector in INVALID_VECTORS),
    ]
    df = with_conflicting_columns(
        make_df(spark, rows, VECTORS_SCHEMA), "whitened", "vector", "pos", "col"
    )
    whitening = Whitening.fit(df, n_components=2)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(points.T, bias=True))
    assert whitening.explained == pytest.approx(
        eigenvalues[:0:-1] / eigenvalues.sum(), rel=1e-9
    )
    assert whitening.identity_error(df) < 1e-9

    whitened_df = whitening.transform(df)
    assert whitened_df.columns == df.columns
    assert [row.whitened for row in whitened_df.filter("vec_id is null").collect()] == [
        None
    ] * len(INVALID_VECTORS)
    actual = np.array(
        [
            row.whitened
            for row in whitened_df.filter("vec_id is not null")
            .orderBy("vec_id")
            .collect()
        ]
    )
    expected = (
        (points - points.mean(axis=0))
        @ eigenvectors[:, :0:-1]
        / np.sqrt(eigenvalues[:0:-1])
    )
    assert actual == pytest.approx(
        expected * np.sign(actual[0] * expected[0]), abs=1e-7
    )


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [[]], [[1.0, 2.0]] * 3])
def test_zero_variance_input_has_no_components(spark, tmp_path, vectors):
    df = make_df(spark, enumerate(vectors), VECTORS_SCHEMA)
    whitening = Whitening.fit(df, 4)
    assert len(whitening.explained) == 0 and whitening.identity_error(df) == 0
    assert [bool(row.whitened) for row in whitening.transform(df).collect()] == [
        False
    ] * len(vectors)
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_whitening_pads_short_vectors_and_handles_tied_variances(spark):
    df = make_df(
        spark,
        enumerate([[1.0], [-1.0], [0.0, 1.0, 0.0], [0.0, -1.0], []]),
        VECTORS_SCHEMA,
    )
    whitening = Whitening.fit(df, 4)
    assert (
        whitening.variances == pytest.approx([0.4, 0.4])
        and whitening.identity_error(df) < 1e-12
    )
    long_vector_df = whitening.transform(
        make_df(spark, [(0, [0.0, 0.0, 0.0, 9.0])], VECTORS_SCHEMA)
    )
    assert long_vector_df.first().whitened == [0, 0]


def test_incremental_refit_of_saved_model_matches_full_fit(spark, tmp_path):
    rng = np.random.default_rng(3)
    batch_2d = rng.normal(size=(40, 2)) * [3, 1] + 1e6
    batch_3d = rng.normal(size=(25, 3)) + [1e6 + 4, 1e6, 2]
    whitening = Whitening.fit(make_df(spark, [], VECTORS_SCHEMA), 2)
    for n, vectors in enumerate(
        [batch_2d.tolist(), INVALID_VECTORS, batch_3d.tolist()]
    ):
        whitening.save(spark, f"{tmp_path}/{n}")
        loaded = Whitening.load(spark, f"{tmp_path}/{n}")
        for attr in ("components", "variances"):
            assert np.array_equal(getattr(loaded, attr), getattr(whitening, attr))
        whitening = loaded.refit(make_df(spark, enumerate(vectors), VECTORS_SCHEMA), 2)

    points = np.vstack((np.pad(batch_2d, ((0, 0), (0, 1))), batch_3d))
    assert whitening.moments.n == 65 and whitening.moments.mean == pytest.approx(
        points.mean(axis=0), rel=1e-12
    )
    assert whitening.moments.covariance == pytest.approx(
        np.cov(points.T, bias=True), abs=1e-8
    )
    assert (
        whitening.identity_error(
            make_df(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
        )
        < 1e-8
    )


def test_query_fits_on_distinct_vectors_and_returns_all_valid_rows(
    spark, archive, tmp_path
):
    vectors = [row["embedding"] for row in stored(archive, "embeddings")]
    vectors += [vectors[0]] * 250
    make_df(spark, enumerate(vectors + INVALID_VECTORS), VECTORS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    quantized = np.floor(256 * np.array(vectors)).astype(np.int64)
    distinct = np.unique(quantized, axis=0)
    eigenvalues, components = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (
        (quantized - distinct.mean(axis=0))
        @ components[:, :-5:-1]
        / np.sqrt(eigenvalues[:-5:-1])
    )

    result_df = queries.whitened_embeddings(spark, str(tmp_path))
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    table = result_df.orderBy("vec_id", "component").toArrow()
    actual = {
        name: table[name].to_numpy().reshape(len(vectors), 4)
        for name in table.column_names
    }
    assert (actual["component"] == [1, 2, 3, 4]).all() and (
        actual["n"] == len(distinct)
    ).all()
    assert (
        actual["deviation"].T
        == ((len(distinct) * quantized - distinct.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert actual["whitened"] == pytest.approx(
        expected * np.sign(actual["whitened"][0] * expected[0]), abs=1e-11
    )
    assert actual["explained"][0] == pytest.approx(
        eigenvalues[:-5:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and actual["identity_error"].max() < 1e-12
    )
