"""Least squares within groups, from sums that Spark computes where the rows are."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Deviations below this come from rounding: logarithms of counts differ by far more.
_ROUNDING = 1e-12


def fit_within_groups(rows: DataFrame, group: str, response: str, predictors: list[str]) -> tuple[list[float] | None, float | None, int]:
    """How predictors move the response inside groups: coefficients, R squared and the rows used.

    All columns enter as deviations from their mean over the group's used
    rows, so lasting differences between groups do not count. Rows with a null
    are left out. The coefficients (and R squared) are None when predictors
    depend on each other linearly; R squared also when the response never
    deviates.

    One aggregate gives each group's means and a second one the cross-products
    of deviations, so what reaches this process does not grow with the rows.
    """
    names = [response, *predictors]
    used = rows.select(group, *names).dropna(subset=names)
    means = used.groupBy(group).agg(*(F.avg(c).alias(f"{c}_mean") for c in names))
    joined = used.join(means, used[group].eqNullSafe(means[group]))
    centred = joined.select(*((F.col(c) - F.col(f"{c}_mean")).alias(f"d{i}") for i, c in enumerate(names)))
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    row = centred.agg(F.count(F.lit(1)), *(F.sum(F.col(f"d{i}") * F.col(f"d{j}")) for i, j in pairs)).first()
    products = np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, row[1:]):
        products[i, j] = products[j, i] = value or 0.0
    return *_solve(products, row[0]), row[0]


def _solve(products: np.ndarray, rows: int) -> tuple[list[float] | None, float | None]:
    """Coefficients and R squared from the cross-products of the response (first) and the predictors."""
    least = rows * _ROUNDING**2
    spread = np.sqrt(np.diag(products)[1:])
    if not rows or (spread**2 <= least).any():
        return None, None
    scaled = products[1:, 1:] / np.outer(spread, spread)
    if np.linalg.eigvalsh(scaled)[0] < 1e-10:
        return None, None
    coefficients = np.linalg.solve(scaled, products[1:, 0] / spread) / spread
    total = products[0, 0]
    explained = coefficients @ products[1:, 0]
    return coefficients.tolist(), None if total <= least else float(explained / total)
