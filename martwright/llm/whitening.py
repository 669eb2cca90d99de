"""Whiten embeddings by shifted CholeskyQR (Fukaya, Kannan, Nakatsukasa, Yamamoto and Yanagisawa, 2020).

Eigendecomposition of a covariance matrix loses half the significant digits in the low-variance directions, which are
the ones whitening amplifies. The centred rows X are therefore QR-factorised instead, without being shuffled:

1. The first pass computes the Gram matrix of the rows. Its Cholesky factor is an initial R, and a small diagonal shift
   prevents the factorisation from breaking down.
2. The next pass solves each row against the previous factors, which makes the matrix nearly orthonormal, and factorises
   the resulting Gram matrix. This repeats until no shift is needed and the matrix is orthonormal.
3. The factors are multiplied into a single R, which has the same singular values and right singular vectors as X.

Well-conditioned data takes two passes. For vectors of dimension d, tasks output only d-by-d matrices.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, expr
from pyspark.sql.types import IntegralType

from martwright.llm.arrays import lengths_to_offsets
from martwright.llm.runtime import prepare
from martwright.llm.vectors import extract_valid_vectors

UNIT_ROUNDOFF = np.finfo(float).eps / 2


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """A PCA whitening model fitted to `n` vectors, with their per-dimension `sums` (exact for integers).

    `components` has one unit vector per row in descending order of variance, each with its largest-magnitude element
    positive. `variances` and `total_variance` are population variances (divisor n). `passes` is the number of Gram
    matrix passes the fit required.
    """

    n: int
    sums: Sequence[int | float]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    passes: int

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(self, vectors: np.ndarray) -> np.ndarray:
        """Centre vectors, project them onto the components, and scale each coordinate to unit variance."""
        return (
            (vectors - _mean(self.sums, self.n))
            @ self.components.T
            / np.sqrt(self.variances)
        )


def _mean(sums: Sequence[int | float], n: int) -> np.ndarray:
    return np.array([total / n for total in sums])


def solve_triangular(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Solve `Q @ upper == rows` for Q by recursive block substitution, so most of the work is matrix multiplication."""
    if len(upper) == 1:
        return rows / upper
    half = len(upper) // 2
    left = solve_triangular(rows[:, :half], upper[:half, :half])
    right = solve_triangular(
        rows[:, half:] - left @ upper[:half, half:], upper[half:, half:]
    )
    return np.hstack([left, right])


def _select_vectors(rows: DataFrame, column: str) -> DataFrame:
    prepare(rows.sparkSession)
    return rows.select(col(column).alias("vector"))


def _exact_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum integer columns into Python integers, adding the high and low 32 bits separately to avoid overflow."""
    high, low = np.divmod(matrix.astype(np.int64), 1 << 32)
    return (high.sum(axis=0).astype(object) << 32) + low.sum(axis=0).astype(object)


def _count_and_sums(vectors: DataFrame) -> tuple[int, list[int | float]]:
    """Count and sum the finite vectors of the most common length (the shortest on a tie) in a single pass."""
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    spark_type, arrow_type = (
        ("decimal(38,0)", pa.decimal128(38))
        if is_integral
        else ("double", pa.float64())
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts, sums = {}, {}
        for batch in batches:
            for length in (
                batch["vector"].value_lengths().drop_null().unique().to_pylist()
            ):
                _, matrix = extract_valid_vectors(batch["vector"], length)
                if len(matrix):
                    batch_sums = (
                        _exact_sums(matrix)
                        if is_integral
                        else matrix.sum(axis=0, dtype=float)
                    )
                    counts[length], sums[length] = (
                        counts.get(length, 0) + len(matrix),
                        sums.get(length, 0) + batch_sums,
                    )
        for length, n in counts.items():
            columns = {
                "length": np.full(length, length),
                "pos": np.arange(length),
                "n": np.full(length, n),
            }
            yield pa.record_batch(
                columns | {"total": pa.array(sums[length].tolist(), arrow_type)}
            )

    partial_sums = vectors.mapInArrow(
        compute_partial_sums, f"length long, pos long, n long, total {spark_type}"
    )
    totals = partial_sums.groupBy("length", "pos").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    by_length = totals.groupBy("length", "n").agg(
        expr("sort_array(collect_list(struct(pos, total))).total AS sums")
    )
    most_common = by_length.orderBy(desc("n"), "length").first()
    return (
        (most_common.n, list(map(int if is_integral else float, most_common.sums)))
        if most_common
        else (0, [])
    )


def _compute_gram_matrix(
    vectors: DataFrame,
    length: int,
    transform: Callable[[np.ndarray], np.ndarray],
    width: int,
) -> np.ndarray:
    """Compute the Gram matrix of the valid vectors in a single pass, after `transform` maps them to `width` columns.

    Each partition produces a partial matrix, and Spark sums them.
    """
    upper_indices = np.triu_indices(width)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((width, width))
        for batch in batches:
            matrix = transform(extract_valid_vectors(batch["vector"], length)[1])
            partial_gram += matrix.T @ matrix
        yield pa.record_batch(
            {
                "cell": np.arange(len(upper_indices[0])),
                "value": partial_gram[upper_indices],
            }
        )

    cells = (
        vectors.mapInArrow(compute_partial_gram, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    gram = np.zeros((width, width))
    indices = tuple(axis[cells[0].to_numpy()] for axis in upper_indices)
    gram[indices] = gram.T[indices] = cells[1].to_numpy()
    return gram


def _factor(vectors: DataFrame, n: int, mean: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the triangular factor R of the centred vectors and the number of passes taken.

    Linearly dependent columns never become orthonormal. Shifted passes give `R'R = scale * X'X + ridge * I`, so
    iteration stops once the ridge term falls below rounding error, and the scale is divided out.
    """
    length = len(mean)
    factors = []
    scale = 0.0
    ridge = 1.0
    r_factor = np.eye(length)
    while True:
        gram = _compute_gram_matrix(
            vectors,
            length,
            lambda rows: reduce(solve_triangular, factors, rows - mean),
            length,
        )
        if not np.isfinite(gram).all() or not gram.any():
            return np.zeros_like(gram), len(factors) + 1
        min_eigenvalue, max_eigenvalue = np.linalg.eigvalsh(gram)[[0, -1]]
        # Rounding error in a sum of n terms typically grows as sqrt(n), rather than the worst-case n.
        shift = 11 * (np.sqrt(n) + length + 1) * length * UNIT_ROUNDOFF * max_eigenvalue
        if factors and min_eigenvalue > shift:
            shift = 0.0
        factors.append(np.linalg.cholesky(gram + shift * np.eye(length), upper=True))
        r_factor = factors[-1] @ r_factor
        scale = 1 + shift * scale
        ridge = shift * ridge
        if (
            ridge < (UNIT_ROUNDOFF * np.linalg.norm(r_factor)) ** 2
            if shift
            else min_eigenvalue > max_eigenvalue / 2
        ):
            return r_factor / np.sqrt(scale), len(factors)


def fit_whitening(
    rows: DataFrame, column: str = "embedding", n_components: int | None = None
) -> WhiteningModel:
    """Fit the top `n_components` principal components (default: all) to a column's valid vectors, including duplicates.

    Vectors are ignored if they are null or empty, contain a null or non-finite element, or differ from the most common
    length. Directions that vary only within rounding error cannot be whitened and are dropped, so an empty table, a
    single row or identical rows yield no components; neither do vectors whose squares overflow. Components with equal
    variance form an arbitrary basis of their subspace.
    """
    vectors = _select_vectors(rows, column)
    n, sums = _count_and_sums(vectors)
    if not n:
        return WhiteningModel(0, (), np.zeros((0, 0)), np.zeros(0), 0.0, 0)
    mean = _mean(sums, n)
    r_factor, passes = _factor(vectors, n, mean)
    _, stddevs, components = np.linalg.svd(r_factor / np.sqrt(n))
    components *= np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
        )
    )
    tolerance = 8 * len(mean) * UNIT_ROUNDOFF * (stddevs[0] + np.abs(mean).max())
    selected = np.flatnonzero(stddevs > tolerance)[:n_components]
    return WhiteningModel(
        n,
        sums,
        components[selected],
        stddevs[selected] ** 2,
        float(stddevs @ stddevs),
        passes,
    )


def whiten(
    rows: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add a `whitened` column with each vector transformed by the model, or null if the vector is invalid."""
    prepare(rows.sparkSession)
    length = len(model.sums)

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        is_valid, matrix = extract_valid_vectors(vectors, length)
        offsets = pa.array(
            lengths_to_offsets(is_valid * len(model.variances)), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, model.transform(matrix).ravel(), mask=pa.array(~is_valid)
        )

    return rows.withColumn("whitened", project(column))


def scaled_squared_distance(model: WhiteningModel, column: str = "embedding") -> Column:
    """Return each vector's squared distance from the mean, multiplied by n squared.

    The result is an exact integer for integers below 2**62. It is null if the vector is invalid or the result
    overflows a long.
    """
    means, remainders = (
        np.array([divmod(total, model.n) for total in model.sums], np.int64)
        .reshape(-1, 2)
        .T
    )

    @arrow_udf("long")
    def compute_distance(vectors: pa.Array) -> pa.Array:
        is_valid, matrix = extract_valid_vectors(vectors, len(means))
        exact = np.zeros(len(vectors), np.int64)
        estimate = np.full(len(vectors), np.inf)
        exact[is_valid] = np.square(model.n * (matrix - means) - remainders).sum(axis=1)
        estimate[is_valid] = np.square(
            float(model.n) * (matrix - means) - remainders
        ).sum(axis=1)
        # A sum that overflows once becomes negative; the floating-point estimate detects larger overflows.
        return pa.array(exact, mask=(exact < 0) | (estimate > 1.5 * 2**63))

    return compute_distance(column)


def identity_error(
    rows: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the covariance of the whitened vectors and the identity matrix.

    This measures fit accuracy on the training data and drift on later data. Returns 0 if there are no valid vectors.
    """
    length = len(model.sums)
    width = len(model.variances)

    def whiten_with_intercept(vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(vectors)), model.transform(vectors)])

    gram = _compute_gram_matrix(
        _select_vectors(rows, column), length, whiten_with_intercept, 1 + width
    )
    if not gram[0, 0]:
        return 0.0
    moments = gram / gram[0, 0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(width)).max(initial=0))
