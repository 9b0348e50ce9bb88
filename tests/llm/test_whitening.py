"""Test the Jacobi-Davidson solver and whitening against a dense eigendecomposition."""

import math

import numpy as np
import pytest

from docviews.llm.jacobi_davidson import leading_eigenpairs, minres
from docviews.llm.whitening import fit_whitening, build_whitening_report
from tests.support.compare import assert_same_rows
from tests.support.folders import make_df

SPECTRA = {
    "decaying": 1 / np.arange(1, 401),
    "nearly flat": np.linspace(1.05, 1, 300),
    "tied across the cut": np.repeat([5.0, 3, 1], [10, 50, 140]),
    "of low rank": np.append(np.arange(1.0, 8), np.zeros(150)),
    "over twelve orders": np.logspace(0, -12, 50),
    "smaller than a block": np.array([2.0, 1, 1]),
}


def make_matrix_with_spectrum(spectrum):
    rotation = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(spectrum),) * 2)
    )[0]
    return rotation * spectrum @ rotation.T


def vectors(spark, rows, dtype="bigint"):
    return make_df(spark, f"vec_id bigint, embedding array<{dtype}>", rows).selectExpr(
        "*", "0 AS n", "0 AS whitened"
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_converge_to_double_precision_with_bounded_block_width(name):
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    widths = []
    eigvals, eigvecs = leading_eigenpairs(
        lambda block: widths.append(block.shape[1]) or matrix @ block, len(matrix), 32
    )
    assert eigvals == pytest.approx(
        np.sort(SPECTRA[name])[::-1][:32], rel=0, abs=1e-13 * eigvals[0]
    )
    assert (
        np.linalg.norm(matrix @ eigvecs - eigvecs * eigvals, axis=0).max()
        < 1e-13 * eigvals[0]
    )
    assert np.abs(eigvecs.T @ eigvecs - np.eye(len(eigvals))).max() < 1e-13
    assert max(widths) <= 36 and len(widths) < 150


def test_minres_solves_indefinite_systems_per_column_and_handles_zero_rhs():
    matrix = make_matrix_with_spectrum(np.arange(1.0, 13))
    shifts = np.array([0, 4.5, 20])
    rhs = np.random.default_rng(2).standard_normal((12, 3)) * [1, 1, 0]
    solution = minres(
        lambda block: matrix @ block - block * shifts, rhs, 40, reduction=1e-12
    )
    assert matrix @ solution - solution * shifts == pytest.approx(rhs, abs=1e-10)


def test_eigensolver_raises_on_non_convergence():
    with pytest.raises(ArithmeticError, match="0 of 2"):
        leading_eigenpairs(
            make_matrix_with_spectrum(SPECTRA["nearly flat"]).dot,
            300,
            2,
            max_iterations=2,
        )


def test_report_is_accurate_with_large_offset_and_invalid_rows(cluster_like):
    samples = (
        np.random.default_rng(3).standard_normal((200, 20)) * np.linspace(50, 5, 20)
    ).astype(int)
    samples[1:60] = samples[0]
    rows = [(vec_id, (row + 10**15).tolist()) for vec_id, row in enumerate(samples)]
    invalid_rows = [(500, None), (501, []), (502, [None] * 20)]
    report_df = build_whitening_report(
        vectors(cluster_like, rows + invalid_rows).repartition(5), n_components=4
    )
    actual = (
        report_df.toArrow()
        .sort_by([("vec_id", "ascending"), ("component", "ascending")])
        .to_pydict()
    )

    centered = samples - samples.mean(axis=0)
    eigvals, eigvecs = (
        array[..., ::-1] for array in np.linalg.eigh(centered.T @ centered / 200)
    )
    expected = centered @ eigvecs[:, :4] / np.sqrt(eigvals[:4])
    whitened = np.reshape(actual["whitened"], (200, 4))
    assert whitened * np.sign(whitened[0] * expected[0]) == pytest.approx(
        expected, abs=1e-11
    )
    assert actual["explained"] == pytest.approx(
        np.tile(eigvals[:4] / eigvals.sum(), 200), rel=1e-13
    )
    assert (
        actual["deviation"][::4]
        == np.square(200 * samples - samples.sum(axis=0)).sum(axis=1).tolist()
    )
    assert actual["component"] == [1, 2, 3, 4] * 200 and set(actual["n"]) == {200}
    assert max(actual["identity_error"]) < 1e-12


def test_fit_drops_zero_variance_components_and_uses_all_valid_rows(spark):
    collinear_rows = [
        (None, [0.0, 0, 1]),
        (1, [0.0, 0, 1]),
        (1, [6.0, -8, 1]),
        (1, [6.0, -8, 1]),
    ]
    df = vectors(
        spark, [*collinear_rows, (2, [math.nan, 0, 0]), (3, [math.inf, 0, 0])], "float"
    )
    whitening = fit_whitening(df)
    assert whitening.variances == pytest.approx([25]) and whitening.components.T[
        0
    ] == pytest.approx([-0.6, 0.8, 0])
    assert_same_rows(
        whitening.whiten(df), [(None, [1.0]), (1, [1.0]), (1, [-1.0]), (1, [-1.0])]
    )


@pytest.mark.parametrize("rows", [[], [(1, [7, 7])] * 3], ids=["empty", "equal"])
def test_zero_variance_input_returns_empty_report(spark, rows):
    assert build_whitening_report(vectors(spark, rows)).isEmpty()


def test_mismatched_vector_lengths_raise_with_counts(spark):
    with pytest.raises(ValueError, match="1 of length 1, 2 of length 2"):
        fit_whitening(vectors(spark, [(1, [1]), (2, [1, 2]), (3, [2, 1])]))
