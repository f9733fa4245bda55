"""Tests for latent semantic analysis against NumPy's SVD. Texts that don't come from the archive are synthetic."""

from collections import Counter

import numpy as np
import pytest

from mailmill.models import latent_semantics
from mailmill.models.latent_semantics import LatentSemantics
from mailmill.models.persistence import load_model, save_model
from tests.support import collect_as_dict, make_texts_df, tokens, collect_sorted_tuples


def weight_matrix(texts):
    term_counts = [Counter(tokens(text)) for text in texts]
    token_index = {
        token: n for n, token in enumerate(sorted(set().union(*term_counts)))
    }
    matrix = np.zeros((len(texts), len(token_index)))
    for row, counts in zip(matrix, term_counts):
        row[[token_index[token] for token in counts]] = list(counts.values())
    matrix *= 1 + np.log(len(texts) / np.count_nonzero(matrix, axis=0))
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_low_rank_corpus_matches_numpy_svd_with_zero_padding(
    spark, either_size, tmp_path
):
    texts = ["plan the budget", "Budget, THE plan", "win win free", "free plan", "rare"]
    save_model(
        spark,
        LatentSemantics.fit(make_texts_df(spark, *texts, "…", None), dimensions=6),
        str(tmp_path),
    )
    model = load_model(spark, str(tmp_path))
    weights = weight_matrix(texts)
    _, singular_values, vt = np.linalg.svd(weights)
    components = np.array(
        [vector for _, _, vector in sorted(collect_sorted_tuples(model.directions))]
    )
    assert model.singular_values == pytest.approx(
        [*singular_values[:4], 0, 0], abs=1e-7
    )
    assert np.abs(vt[:4] @ components) == pytest.approx(np.eye(4, 6), abs=1e-7)

    embeddings = collect_as_dict(
        model.embed(make_texts_df(spark, *texts, "unseen", "", None)), "id", "embedding"
    )
    assert np.array([embeddings[n] for n in range(5)]) == pytest.approx(
        weights @ components, abs=1e-8
    )
    assert embeddings[0] == embeddings[1] and [embeddings[n] for n in (5, 6, 7)] == [
        [0] * 6,
        None,
        None,
    ]


def test_partition_count_scales_with_input_without_changing_singular_values(
    spark, monkeypatch
):
    texts_df = make_texts_df(
        spark, *(f"plan {n % 3} budget {n % 5}x" for n in range(30))
    )
    partition_counts = []
    expected = LatentSemantics.fit(texts_df, dimensions=2).singular_values
    matrix_cls = latent_semantics._WeightMatrix

    def weight_matrix_spy(entries_df, *args):
        partition_counts.append(entries_df.rdd.getNumPartitions())
        return matrix_cls(entries_df, *args)

    monkeypatch.setattr(latent_semantics, "_WeightMatrix", weight_matrix_spy)
    monkeypatch.setattr(latent_semantics, "_BYTES_PER_TASK", 32)
    monkeypatch.setattr(latent_semantics, "_ENTRIES_PER_TASK", 10)
    assert LatentSemantics.fit(texts_df, dimensions=2).singular_values == pytest.approx(
        expected
    )
    assert (
        partition_counts == [12]
        and latent_semantics._token_counts(texts_df).rdd.getNumPartitions() == 15
    )
