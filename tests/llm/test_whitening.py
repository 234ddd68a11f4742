"""Whitening tests, checked against a singular value decomposition (SVD) of the full matrix."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from boletim.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm.corpus import CONFLICTING_COLUMNS, with_conflicting_columns
from tests.support import create_df, collect_records


def create_embeddings_df(spark, rows, element_type: str = "double"):
    rows = rows.tolist() if isinstance(rows, np.ndarray) else rows
    return create_df(
        spark, f"vec_id bigint, embedding array<{element_type}>", list(enumerate(rows))
    ).repartition(3)


def collect_whitened_vectors(df, model) -> list:
    return [
        row["whitened"]
        for row in sorted(
            collect_records(whiten(df, model)), key=lambda row: row["vec_id"]
        )
    ]


def build_matrix_with_spectrum(
    singular_values: np.ndarray, n_rows: int = 400
) -> np.ndarray:
    rng = np.random.default_rng(0)
    n_dims = len(singular_values)
    noise = rng.normal(size=(n_rows, n_dims))
    left = np.linalg.qr(noise - noise.mean(axis=0))[0]
    right = np.linalg.qr(rng.normal(size=(n_dims, n_dims)))[0]
    return left * singular_values @ right


def test_components_and_projections_match_numpy_svd(spark):
    rows = build_matrix_with_spectrum(np.linspace(9, 1, 12)) + 3
    rows = np.vstack([rows, rows[:50]])
    df = create_embeddings_df(spark, rows)
    model = fit_whitening(df, n_components=5)

    left, singular, right = np.linalg.svd(rows - rows.mean(axis=0), full_matrices=False)
    signs = np.sign(np.sum(right[:5] * model.components, axis=1))
    np.testing.assert_allclose(model.components, right[:5] * signs[:, None], atol=1e-12)
    np.testing.assert_allclose(
        model.variances, singular[:5] ** 2 / len(rows), rtol=1e-12
    )
    np.testing.assert_allclose(
        model.explained, singular[:5] ** 2 / np.sum(singular**2), rtol=1e-12
    )
    np.testing.assert_allclose(
        collect_whitened_vectors(df, model),
        left[:, :5] * signs * math.sqrt(len(rows)),
        atol=1e-10,
    )
    assert model.passes == 2 and identity_error(df, model) < 1e-13


def test_recovers_small_components_of_ill_conditioned_input(spark):
    spectrum = np.logspace(0, -11, 12)
    df = create_embeddings_df(spark, build_matrix_with_spectrum(spectrum))
    model = fit_whitening(df)
    np.testing.assert_allclose(np.sqrt(model.variances * 400), spectrum, rtol=1e-4)
    assert model.passes > 2 and identity_error(df, model) < 1e-4


def test_large_integer_offset_does_not_lose_precision(spark):
    base_rows = np.random.default_rng(1).integers(-3, 4, (300, 6))
    results = []
    for rows in (base_rows, base_rows + 10**15):
        df = create_embeddings_df(spark, rows, "bigint")
        model = fit_whitening(df)
        assert model.centre.sums == tuple(rows.sum(axis=0))
        results.append(collect_whitened_vectors(df, model))
    np.testing.assert_allclose(*results, atol=1e-11)


@pytest.mark.parametrize("n_rows, rank", [(200, 3), (3, 2)])
def test_drops_zero_variance_components(spark, n_rows, rank):
    base = np.random.default_rng(2).integers(-50, 50, (n_rows, 3))
    df = create_embeddings_df(
        spark,
        np.column_stack(
            [base, base[:, 0] - 2 * base[:, 1], np.full(n_rows, 7), base[:, 2]]
        ),
        "bigint",
    )
    model = fit_whitening(df, n_components=16)
    assert len(model.variances) == rank and model.explained.sum() == pytest.approx(1)
    assert identity_error(df, model) < 1e-12


def test_whitens_components_with_equal_variances(spark):
    df = create_embeddings_df(spark, np.vstack([np.eye(4), -np.eye(4)]), "float")
    whitened = np.array(collect_whitened_vectors(df, fit_whitening(df)))
    np.testing.assert_allclose(whitened.T @ whitened / 8, np.eye(4), atol=1e-14)


def test_identity_error_is_computed_on_evaluation_data(spark):
    rows = build_matrix_with_spectrum(np.array([3.0, 2.0, 1.0]))
    assert identity_error(
        create_embeddings_df(spark, 2 * rows + 1),
        fit_whitening(create_embeddings_df(spark, rows)),
    ) == pytest.approx(3)


def test_invalid_vectors_are_excluded_from_fit_and_whiten_to_null(spark):
    valid = [[0.0, 1.0], [2.0, 0.0], [5.0, 4.0], [0.0, 0.0]]
    invalid = [
        None,
        [],
        [],
        [],
        [],
        [],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0],
        [0.5] * 100_000,
    ]
    df = with_conflicting_columns(
        create_embeddings_df(spark, valid + invalid)
    ).withColumns({"vector": F.lit(1), "whitened": F.lit("own")})
    model = fit_whitening(df)
    assert whiten(df, model).columns == [
        "vec_id",
        "embedding",
        *CONFLICTING_COLUMNS,
        "vector",
        "whitened",
    ]
    actual = collect_whitened_vectors(df, model)
    np.testing.assert_allclose(
        actual[:4],
        collect_whitened_vectors(
            create_embeddings_df(spark, valid),
            fit_whitening(create_embeddings_df(spark, valid)),
        ),
    )
    assert model.centre.count == 4 and actual[4:] == [None] * len(invalid)
    with pytest.raises(ValueError, match="too wide"):
        fit_whitening(df, max_width=1)


@pytest.mark.parametrize(
    "rows, expected",
    [([], []), ([None, []], [None, None]), ([[1.0, 2.0]] * 3, [[]] * 3)],
)
def test_too_few_distinct_vectors_yield_no_components(spark, rows, expected):
    df = create_embeddings_df(spark, rows)
    model = fit_whitening(df)
    assert (
        collect_whitened_vectors(df, model) == expected
        and identity_error(df, model) == 0
    )
