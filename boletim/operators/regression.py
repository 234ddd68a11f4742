"""Grouped least-squares regression.

A fit needs only sums of products, which Spark aggregates in one pass without collecting any group's
rows on a single node. Each group then requires solving one small linear system.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.functions import quoted
from boletim.functions.moments import has_variation
from boletim.layout import FLAGS
from boletim.operators.skew import with_yearly_aggregates
from boletim.workspace import stage

INTERCEPT = "intercept"

# Eigenvalues of the feature covariance below this fraction of the largest are treated as zero.
_RANK_TOLERANCE = 1e-11


def least_squares(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Fit a linear model per group, returning the number of complete rows ``n`` and the ``coefficients``.

    The intercept comes first, followed by ``features`` in order. If features are constant or collinear,
    ``is_unique`` is false and the coefficients are the minimum-norm solution, which still predicts well.
    """
    terms = ["1D", *(f"double({quoted(name)})" for name in (*features, target))]
    weight_sql = "1D" if weight is None else f"double({quoted(weight)})"
    sums_sql = ", ".join(
        f"sum({weight_sql} * {a} * {b})"
        for a, b in combinations_with_replacement(terms, 2)
    )
    num_terms, tolerance = len(terms), _RANK_TOLERANCE

    @F.pandas_udf("coefficients array<double>, is_unique boolean")
    def solve(upper_triangles: pd.Series) -> pd.DataFrame:
        fits = []
        for triangle in upper_triangles:
            gram_matrix = np.zeros((num_terms, num_terms))
            gram_matrix[np.triu_indices(num_terms)] = triangle
            gram_matrix = np.triu(gram_matrix, 1).T + gram_matrix
            means = gram_matrix[0, 1:] / gram_matrix[0, 0]
            covariance = gram_matrix[1:, 1:] / gram_matrix[0, 0] - np.outer(
                means, means
            )
            eigenvalues, eigenvectors = np.linalg.eigh(covariance[:-1, :-1])
            is_nonzero = eigenvalues > tolerance * max(
                eigenvalues.max(), np.square(means[:-1]).max()
            )
            slopes = eigenvectors[:, is_nonzero] @ (
                eigenvectors[:, is_nonzero].T
                @ covariance[:-1, -1]
                / eigenvalues[is_nonzero]
            )
            fits.append(
                ([means[-1] - slopes @ means[:-1], *slopes], bool(is_nonzero.all()))
            )
        return pd.DataFrame(fits, columns=["coefficients", "is_unique"])

    moments = (
        df.dropna(subset=[*features, target])
        .groupBy(*by)
        .agg(F.count("*").alias("n"), F.expr(f"array({sums_sql})").alias("products"))
    )
    return (
        moments.where(F.col("n") > 0)
        .select(*by, "n", solve("products").alias("fit"))
        .select(*by, "n", "fit.*")
    )


def fit_coefficients(
    df: DataFrame, features: Sequence[str], target: str, weight: str | None = None
) -> dict[str, float]:
    """Fit one model on all of ``df`` and return its coefficients by name; empty if no row is complete.

    Coefficients are rounded so that predictions do not depend on Spark's summation order.
    """
    solution = least_squares(df, features, target, weight=weight).collect()
    coefficients = solution[0].coefficients if solution else ()
    return {
        name: round(value, 7)
        for name, value in zip((INTERCEPT, *features), coefficients)
    }


def predict(coefficients: Mapping[str, float]) -> Column:
    """Return an expression for each row's fitted value. Null features contribute zero."""
    terms = (
        (
            f"{value!r}D"
            if name == INTERCEPT
            else f"coalesce({quoted(name)} * {value!r}D, 0)"
        )
        for name, value in coefficients.items()
    )
    return F.expr(" + ".join(terms))


def socio_trend(table: DataFrame, score_col: str = "nota_media") -> DataFrame:
    """Return each school's ``score_col`` and socio-economic index, with the year's fitted trend line."""
    points = stage(table.select("ano", "co_escola", "socio_index", score_col).dropna())
    y, x = score_col, "socio_index"
    with_trend = with_yearly_aggregates(
        points,
        F.when(has_variation(x), F.regr_slope(y, x)).alias("slope"),
        F.when(has_variation(x), F.regr_intercept(y, x)).alias("intercept"),
        F.when(has_variation(x) & has_variation(y), F.regr_r2(y, x)).alias("r2"),
    )
    fitted = F.col("intercept") + F.col("slope") * F.col(x)
    return with_trend.withColumns({"fitted": fitted, "residual": F.col(y) - fitted})


def infra_effects(table: DataFrame, score_col: str = "avg_mt") -> DataFrame:
    """Regress each year's school scores jointly on socio-economic index and facilities to separate their effects.

    The coefficients are null in a year whose fit has no unique solution.
    """
    features = ["socio_index", *FLAGS]
    return (
        least_squares(table, features, score_col, by=["ano"])
        .select(
            "*", F.posexplode(F.lit([INTERCEPT, *features])).alias("position", "term")
        )
        .select(
            "ano",
            "term",
            F.col("n").alias("n_schools"),
            F.when(F.col("is_unique"), F.get("coefficients", F.col("position"))).alias(
                "coefficient"
            ),
        )
    )
