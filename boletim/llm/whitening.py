"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

Forming a covariance matrix squares the condition number and loses low-variance components. Shifted CholeskyQR
(Fukaya et al., 2020) avoids that. In each pass, tasks solve their centred rows against the triangular
factors found so far and accumulate the Gram matrix of the result, whose Cholesky factor is the next factor. A
small diagonal shift keeps that factorisation from breaking down until the data is nearly
orthogonal. The product of the factors is the R of a QR decomposition, and its SVD gives the components.

Rows are never shuffled or collected, and Q is never materialized: only width-by-width matrices are transferred.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from boletim.functions import quoted
from boletim.llm.gram import as_matrix, gram_matrix
from boletim.llm.texts import limit_arrow_batch_size, lengths_to_offsets

MAX_WIDTH = 8192

_MACHINE_EPSILON = np.finfo(np.float64).eps
# Each shifted pass reduces the condition number by a factor of about 1e6; anything left after three is rounding error.
_MAX_SHIFTED_PASSES = 3
# A Gram matrix this close to the identity has a Cholesky factor that is accurate to machine precision.
_ORTHOGONALITY_TOLERANCE = 0.1


@dataclass(frozen=True)
class CentringStats:
    """Vector ``count`` and per-dimension ``sums`` for mean centring. The sums are exact for integer input."""

    count: int
    sums: tuple[int | float, ...]

    def subtract_from(self, rows: np.ndarray) -> np.ndarray:
        """Subtract the rounded mean and then its residual, so a large common offset causes no precision loss."""
        means = [Fraction(total) / self.count for total in self.sums]
        rounded_means = np.array([float(mean) for mean in means])
        return (
            rows
            - rounded_means
            - np.array(
                [
                    float(mean - Fraction(rounded))
                    for mean, rounded in zip(means, rounded_means)
                ]
            )
        )


@dataclass(frozen=True)
class WhiteningModel:
    """Fitted unit-norm ``components``, one per row, by descending ``variances``. Each dominant entry is positive.

    ``explained`` holds the explained variance ratios, and ``passes`` the number of Gram matrices computed.
    """

    centre: CentringStats
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    passes: int

    @property
    def width(self) -> int:
        return len(self.centre.sums)

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (
            self.centre.subtract_from(rows)
            @ self.components.T
            / np.sqrt(self.variances)
        )


def is_finite(column: str) -> Column:
    """Check that a vector is non-null and all its elements are finite numbers."""
    return F.expr(
        f"forall({quoted(column)}, x -> abs(double(x)) < double('inf')) <=> true"
    )


def fit_whitening(
    vectors: DataFrame,
    n_components: int | None = None,
    column: str = "embedding",
    max_width: int = MAX_WIDTH,
) -> WhiteningModel:
    """Fit a whitening model with the top ``n_components`` (default: all), using population variance.

    Rows are not deduplicated. Vectors that are null or empty, contain a null or non-finite element, or differ
    from the most common length (the shortest on ties) are excluded. Raises ValueError if that length exceeds
    ``max_width``. Zero-variance directions are dropped, so empty input or a single distinct vector yields
    no components. Components with equal variance form an arbitrary basis of their subspace.
    """
    finite_df = vectors.filter(is_finite(column)).select(
        F.col(quoted(column)).alias("vector")
    )
    width_counts_df = (
        finite_df.groupBy(F.size("vector").alias("width")).count().filter("width > 0")
    )
    width, count = width_counts_df.orderBy(F.desc("count"), "width").first() or (0, 0)
    if width > max_width:
        raise ValueError(
            f"Vectors of {width} entries are too wide; raise max_width if tasks can hold its square."
        )
    if not count:
        return WhiteningModel(
            CentringStats(0, ()), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0
        )

    valid_df = finite_df.filter(F.size("vector") == width)
    centre = CentringStats(count, _sum_by_dimension(valid_df))
    factors = _triangular_factors(valid_df, centre)
    _, singular_values, components = np.linalg.svd(reduce(np.matmul, factors[::-1]))
    rank = np.count_nonzero(
        singular_values > singular_values[0] * _MACHINE_EPSILON * 16 * width
    )
    components = components[:rank][:n_components]
    eigenvalues = singular_values[:rank][:n_components] ** 2
    signs = np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
        )
    )
    return WhiteningModel(
        centre,
        components * signs,
        eigenvalues / count,
        eigenvalues / np.sum(singular_values**2),
        len(factors),
    )


def whiten(
    vectors: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add or replace the ``whitened`` column, which holds each row's whitened vector.

    It is null for invalid vectors (see :func:`fit_whitening`). Duplicates are kept, and empty input gives empty output.
    """

    def project(values: pa.Array) -> pa.Array:
        is_null = values.is_null()
        lengths = np.where(
            is_null.to_numpy(zero_copy_only=False), 0, len(model.variances)
        )
        coordinates = model.apply(as_matrix(values.drop_null(), model.width)).ravel()
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), coordinates, mask=is_null
        )

    limit_arrow_batch_size(vectors.sparkSession)
    vector = F.col(quoted(column))
    valid_vector = F.when(
        is_finite(column) & (F.size(vector) == model.width) & (F.size(vector) > 0),
        vector,
    )
    return vectors.withColumn(
        "whitened", F.arrow_udf(project, "array<double>")(valid_vector)
    )


def identity_error(
    vectors: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity, in a separate pass."""
    n_components = len(model.variances)
    if not n_components:
        return 0.0
    finite_df = vectors.filter(is_finite(column)).select(
        F.col(quoted(column)).alias("vector")
    )

    def whiten_and_append_ones(block: pa.Array) -> np.ndarray:
        return np.vstack(
            [model.apply(as_matrix(block, model.width)).T, np.ones(len(block))]
        )

    moments = gram_matrix(
        finite_df.filter(F.size("vector") == model.width),
        whiten_and_append_ones,
        n_components + 1,
    )
    moments /= max(moments[-1, -1], 1)
    return float(
        np.abs(
            moments[:-1, :-1]
            - np.outer(moments[-1, :-1], moments[-1, :-1])
            - np.eye(n_components)
        ).max()
    )


def _sum_by_dimension(df: DataFrame) -> tuple[int | float, ...]:
    is_integral = isinstance(df.schema["vector"].dataType.elementType, IntegralType)
    element = F.col("col").cast("decimal(20, 0)" if is_integral else "double")
    sums = sorted(
        df.select(F.posexplode("vector")).groupBy("pos").agg(F.sum(element)).collect()
    )
    return tuple(int(total) if is_integral else total for _, total in sums)


def _triangular_factors(df: DataFrame, centre: CentringStats) -> list[np.ndarray]:
    """Return the upper triangular factors that orthonormalise the centred data, in the order they are applied."""
    width = len(centre.sums)
    factors = []
    n_shifted = 0
    identity = np.eye(width)
    while True:
        gram = gram_matrix(df, partial(_orthogonalise, centre, tuple(factors)), width)
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        # The shift exceeds the rounding error of the Gram matrix and of its factorisation.
        shift = (
            11 * (np.sqrt(centre.count) + width + 1) * _MACHINE_EPSILON * np.trace(gram)
        )
        if factors and eigenvalues[0] > shift:
            factors.append(np.linalg.cholesky(gram).T)
            if np.abs(eigenvalues - 1).max() < _ORTHOGONALITY_TOLERANCE:
                return factors
        elif shift > 0 and n_shifted < _MAX_SHIFTED_PASSES:
            factors.append(np.linalg.cholesky(gram + shift * identity).T)
            n_shifted += 1
        else:
            # The data is rank-deficient, so the last factor is singular. It is never used in a triangular solve.
            gram_root = (
                np.sqrt(np.where(eigenvalues > shift, eigenvalues, 0))[:, None]
                * eigenvectors.T
            )
            return [*factors, np.linalg.qr(gram_root, mode="r")]


def _orthogonalise(
    centre: CentringStats, factors: Sequence[np.ndarray], block: pa.Array
) -> np.ndarray:
    columns = np.ascontiguousarray(
        centre.subtract_from(as_matrix(block, len(centre.sums))).T
    )
    for factor in factors:
        _forward_substitute(columns, factor)
    return columns


def _forward_substitute(rhs: np.ndarray, factor: np.ndarray) -> None:
    """Solve ``factor.T @ x = rhs`` in place, using recursive blocking so most of the work is matrix multiplication."""
    if half := len(factor) // 2:
        _forward_substitute(rhs[:half], factor[:half, :half])
        rhs[half:] -= factor[:half, half:].T @ rhs[:half]
        _forward_substitute(rhs[half:], factor[half:, half:])
    else:
        rhs /= factor
