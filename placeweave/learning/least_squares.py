"""Linear regression fitted with a single aggregation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearFit:
    """A linear model fitted to ``n`` rows, with an intercept and one slope per feature column."""

    n: int
    intercept: float
    slopes: Mapping[str, float]

    def predict(self) -> Column:
        terms = (F.col(name) * slope for name, slope in self.slopes.items())
        return sum(terms, F.lit(self.intercept))


def fit_least_squares(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    ridge: float = 0.0,
    default: float = 0.0,
) -> LinearFit:
    """Regress ``target`` on ``features`` using their means and covariances. Nulls are not allowed.

    Unlike an iterative solver, this stays exact when features are constant or collinear. ``ridge``
    is the L2 regularization strength, equivalent to adding that many uninformative rows. If the
    input is empty, the model predicts ``default``.
    """
    columns = [*features, target]
    row_indices, col_indices = np.triu_indices(len(columns))
    n, means, covariances = df.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({name})' for name in columns)})",
        f"array({', '.join(f'covar_pop({columns[i]}, {columns[j]})' for i, j in zip(row_indices, col_indices))})",
    ).first()
    if n == 0:
        return LinearFit(0, default, dict.fromkeys(features, 0.0))

    cov_matrix = np.zeros((len(columns), len(columns)))
    cov_matrix[row_indices, col_indices] = cov_matrix[col_indices, row_indices] = (
        covariances
    )
    std = np.sqrt(np.diag(cov_matrix)[:-1].clip(min=0))
    has_variance = std > 1e-12 * np.abs(means[:-1])
    inv_std = np.divide(1, std, out=np.zeros_like(std), where=has_variance)
    correlations = (
        cov_matrix[:-1, :-1] * np.outer(inv_std, inv_std)
        + np.eye(len(features)) * ridge / n
    )
    slopes = (
        np.linalg.lstsq(correlations, cov_matrix[:-1, -1] * inv_std, rcond=1e-12)[0]
        * inv_std
    )
    intercept = float(means[-1] - slopes @ means[:-1])
    return LinearFit(n, intercept, dict(zip(features, slopes.tolist())))
