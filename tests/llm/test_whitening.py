"""Tests for embedding whitening against a decomposition of the full matrix."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martwright.llm import queries
from martwright.llm.whitening import (
    fit_whitening,
    identity_error,
    solve_triangular,
    whiten,
    scaled_squared_distance,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import frame, rows

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 1.0],
    [np.nan, 0.0, 0.0],
    [0.0, -np.inf, 0.0],
    [1.0, 2.0],
]


def embeddings(spark, vectors):
    return with_conflicting_columns(
        frame(
            spark, "vec_id long, embedding array<double>", enumerate(vectors)
        ).coalesce(3)
    )


def make_vectors_with_stddevs(stddevs, n=400):
    """Return zero-mean vectors with exactly the given standard deviations along random axes, and those axes."""
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(n, len(stddevs)))
    axes = np.linalg.qr(rng.normal(size=(len(stddevs),) * 2)).Q
    return (
        np.linalg.qr(noise - noise.mean(axis=0)).Q * np.sqrt(n) * stddevs @ axes,
        axes,
    )


def test_solves_upper_triangular_system():
    rng = np.random.default_rng(1)
    upper = np.triu(rng.normal(size=(13, 13))) + 5 * np.eye(13)
    solution = rng.normal(size=(7, 13))
    assert solve_triangular(solution @ upper, upper) == pytest.approx(solution)


def test_recovers_components_when_covariance_is_ill_conditioned(spark):
    stddevs = np.logspace(0, -11, 12)
    matrix, axes = make_vectors_with_stddevs(stddevs)
    assert np.linalg.eigvalsh(matrix.T @ matrix / len(matrix))[0] != pytest.approx(
        stddevs[-1] ** 2, rel=0.5, abs=0
    )
    df = embeddings(spark, matrix.tolist())
    model = fit_whitening(df)
    assert model.variances == pytest.approx(stddevs**2, rel=1e-4, abs=0)
    assert np.abs(model.components @ axes.T) == pytest.approx(np.eye(12), abs=1e-4)
    assert 2 < model.passes <= 4
    assert identity_error(df, model) < 1e-4


def test_collinear_and_constant_columns_add_no_components(spark):
    matrix, _ = make_vectors_with_stddevs([3, 2, 1])
    matrix = (
        np.column_stack(
            [
                matrix,
                matrix[:, 0] - matrix[:, 1],
                np.full(len(matrix), 0.1),
                0 * matrix[:, 0],
            ]
        )
        + 1e6
    )
    df = embeddings(spark, matrix.tolist())
    model = fit_whitening(df)
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[:2:-1], rel=1e-9
    )
    assert model.explained.sum() == pytest.approx(1)
    assert identity_error(df, model) < 1e-9


def test_ignores_invalid_vectors_and_keeps_duplicates_and_tied_components(spark):
    valid_vectors = [
        [1.0, 0.0, 5.0],
        [-1.0, 0.0, 5.0],
        [0.0, 1.0, 5.0],
        [0.0, -1.0, 5.0],
    ]
    df = embeddings(spark, valid_vectors + INVALID_VECTORS)
    df = df.union(df)
    model = fit_whitening(df)
    assert (model.n, model.variances.tolist()) == (8, pytest.approx([0.5, 0.5]))
    whitened_df = whiten(df, model)
    assert whitened_df.columns == [*df.columns, "whitened"]
    norms = rows(
        whitened_df.distinct(),
        "vec_id",
        "round(aggregate(whitened, 0D, (total, x) -> total + x * x), 9)",
    )
    assert [norm for _, norm in norms] == [2] * 4 + [None] * len(INVALID_VECTORS)
    assert identity_error(
        embeddings(spark, (2 * np.array(valid_vectors)).tolist()), model
    ) == pytest.approx(3)


@pytest.mark.parametrize(
    "vectors", [[], INVALID_VECTORS[:-1], [[1.0, 2.0]], [[0.1, 0.7]] * 7], ids=range(4)
)
def test_degenerate_input_yields_no_components(spark, vectors):
    df = embeddings(spark, vectors)
    model = fit_whitening(df)
    assert (len(model.components), identity_error(df, model)) == (0, 0)
    assert not any(
        coordinates for (coordinates,) in rows(whiten(df, model), "whitened")
    )


def test_sums_and_deviations_are_exact_beyond_double_precision_and_null_on_overflow(
    spark,
):
    # The third offset is the largest for which (9 * offset) ** 2 fits in a long.
    offsets = [0, 5, 337_444_499, 337_444_500, 2**40]
    int_vectors = [
        [2**61 + offset, -7]
        for offset in sorted({*offsets, *(-offset for offset in offsets)})
    ]
    int_vectors[4][1] += 1
    df = frame(
        spark,
        "vec_id long, embedding array<long>",
        enumerate([*int_vectors, None, [1], [1, None]]),
    ).coalesce(3)
    model = fit_whitening(df)
    assert (model.n, model.sums) == (9, [9 * 2**61, -62])
    exact = [
        sum((9 * x - total) ** 2 for x, total in zip(vector, model.sums, strict=True))
        for vector in int_vectors
    ]
    expected = [value if value < 2**63 else None for value in exact]
    assert expected.count(None) == 4
    actual = rows(df.select("vec_id", scaled_squared_distance(model)))
    assert [value for _, value in actual] == [*expected, None, None, None]


def test_fits_smaller_dimension_when_vector_lengths_are_equally_common(spark):
    vectors = [
        [1.0, 2.0, 3.0],
        [1.0, 2.0],
        [4.0, 5.0, 6.0],
        [3.0, 5.0],
        [np.nan, 0.0, 0.0],
    ]
    model = fit_whitening(embeddings(spark, vectors))
    assert (model.n, model.sums) == (2, [4, 7])


@pytest.mark.parametrize(("n", "components"), [(300, 32), (5, 4)])
def test_query_matches_eigendecomposition_of_quantized_embeddings(
    spark, tmp_path, n, components
):
    floats = np.random.default_rng(2).normal(0, 0.2, (n, 40)).astype(np.float32)
    column = pa.array(
        [*floats.tolist(), None, [np.inf] * 40, [None] * 40, [1e30] * 40],
        pa.list_(pa.float32()),
    )
    pq.write_table(
        pa.table({"vec_id": range(len(column)), "embedding": column}),
        tmp_path / "embeddings.parquet",
    )
    result = queries.whitened_embeddings(spark, str(tmp_path)).toArrow()
    result = result.sort_by([("vec_id", "ascending"), ("component", "ascending")])
    actual = {
        name: result[name].to_numpy().reshape(n, components)
        for name in result.column_names
    }

    quantized = np.floor(64 * floats.astype(float)).astype(np.int64) + 1_000_000
    scaled_deviations = n * quantized - quantized.sum(axis=0)
    variances, axes = np.linalg.eigh(scaled_deviations.T @ scaled_deviations / n**3)
    top_variances = variances[::-1][:components]
    expected = (
        scaled_deviations / n @ axes[:, ::-1][:, :components] / np.sqrt(top_variances)
    )
    assert (actual["n"] == n).all() and (
        actual["component"] == np.arange(1, components + 1)
    ).all()
    assert (
        actual["deviation"] == (scaled_deviations**2).sum(axis=1, keepdims=True)
    ).all()
    assert actual["whitened"] == pytest.approx(
        expected * np.sign(expected[0] * actual["whitened"][0]), abs=1e-8
    )
    assert actual["explained"][-1] == pytest.approx(
        top_variances / variances.sum(), rel=1e-10
    )
    assert actual["identity_error"].max() < 1e-12
