"""Local regression (LOESS) trend of daily arrival counts.

For each day the fit is a weighted quadratic over the ``span`` share of days
nearest to it, with tricube weights (Cleveland 1979); the fitted value at that
day is returned. A series is one release group and array over one season, at
most 366 days, so each series is fitted in one task with numpy through
``applyInPandas``; series are spread over tasks by the grouping shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def loess_weights(x: np.ndarray, span: float = 0.75, degree: int = 2) -> np.ndarray:
    """The matrix that turns observed values at ``x`` into the fitted ones: row i holds the part of each value in fit i."""
    n = len(x)
    weights = np.zeros((n, n))
    q = min(max(int(np.floor(n * span)), min(degree + 1, n)), n)
    for i, x0 in enumerate(x):
        d = np.abs(x - x0)
        h = np.sort(d)[q - 1]
        if h <= 0:
            weights[i, d == 0] = 1 / (d == 0).sum()
            continue
        w = np.clip(1.0 - (d / h) ** 3, 0.0, None) ** 3
        keep = np.flatnonzero(w)
        root = np.sqrt(w[keep])
        design = np.vander(x[keep] - x0, min(degree, keep.size - 1) + 1, increasing=True)
        weights[i, keep] = np.linalg.pinv(design * root[:, None])[0] * root
    return weights


def loess_fit(x: np.ndarray, y: np.ndarray, span: float = 0.75, degree: int = 2) -> np.ndarray:
    """Fitted values of a local polynomial regression at every ``x``."""
    return loess_weights(x, span, degree) @ y


def t_quantile(p: float, df: float) -> float:
    """Student's t quantile from the normal one, by its expansion in 1 / df; within 0.5 percent from 5 degrees of freedom."""
    z = NormalDist().inv_cdf(p)
    return z + (z**3 + z) / (4 * df) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * df**2) + (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / (384 * df**3)


def loess_band(x: np.ndarray, y: np.ndarray, span: float = 0.75, degree: int = 2, level: float = 0.95) -> tuple[np.ndarray, ...]:
    """Fitted values, their standard errors and the bounds of their confidence band.

    A fitted value is a weighted sum of the observed ones, so its error follows from their common variance. That is
    estimated from the residuals, whose expected sum of squares is the trace ``one`` times the variance. Without residual
    degrees of freedom the errors and bounds are not a number.
    """
    weights = loess_weights(x, span, degree)
    fitted = weights @ y
    rest = np.eye(len(x)) - weights
    spread = rest @ rest.T
    one, two = np.trace(spread), (spread**2).sum()
    if one < 1e-9:
        unknown = np.full(len(x), np.nan)
        return fitted, unknown, unknown, unknown
    error = np.sqrt(((y - fitted) ** 2).sum() / one) * np.sqrt((weights**2).sum(1))
    reach = t_quantile((1 + level) / 2, one**2 / two) * error
    return fitted, error, fitted - reach, fitted + reach


def smooth_daily_counts(grid: DataFrame, series: Sequence[str] = ("rel_group", "node"),
                        span: float = 0.75, degree: int = 2, level: float = 0.95) -> DataFrame:
    """Add ``fitted``, the LOESS trend of ``n`` over ``julian`` per series, with its standard error and confidence band.

    ``std_error``, ``lower`` and ``upper`` are null for series too short to tell the trend's error.
    """
    series = list(series)
    added = ["fitted", "std_error", "lower", "upper"]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_x")
        band = loess_band(pdf["_x"].to_numpy(dtype=float), pdf["n"].to_numpy(dtype=float), span, degree, level)
        return pdf.assign(**dict(zip(added, band, strict=True)))[[*series, "julian", "n", *added]]

    schema = ", ".join([*(f"{c} string" for c in series), "julian date", "n bigint", *(f"{c} double" for c in added)])
    fits = (grid.select(*series, "julian", F.col("n").cast("long").alias("n"), F.unix_date("julian").alias("_x"))
            .groupBy(*series).applyInPandas(fit, schema))
    return fits.replace(float("nan"), None, added)
