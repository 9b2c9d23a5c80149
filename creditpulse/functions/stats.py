"""Distribution tail functions for drift p-values.

Spark SQL has no ``erf`` or incomplete gamma function, and SciPy is not a
dependency, so the three tails used by the drift tests are written here from
their textbook definitions and exposed as Arrow-batched pandas UDFs. They are
applied to per-feature summary rows (one row per tested column), never to
raw data.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def normal_two_sided_p(z: float) -> float:
    """``2 (1 - Phi(|z|))`` for a standard normal ``Phi``."""
    if z is None or math.isnan(z):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))


def kolmogorov_p(z: float) -> float:
    """Asymptotic two-sided Kolmogorov p-value ``Q(z) = 2 sum (-1)^(k-1) exp(-2 k^2 z^2)``.

    For small ``z`` the alternating series converges slowly, so the
    equivalent theta-function form ``1 - sqrt(2 pi)/z sum exp(-(2k-1)^2 pi^2 / (8 z^2))``
    is used there. The result is clipped to ``[0, 1]``; ``z = 0`` gives 1.
    """
    if z is None or math.isnan(z):
        return float("nan")
    if z <= 0:
        return 1.0
    if z < 1.18:
        total = 0.0
        for k in range(1, 200):
            term = math.exp(-((2 * k - 1) ** 2) * math.pi ** 2 / (8 * z * z))
            total += term
            if term < 1e-18:
                break
        p = 1.0 - math.sqrt(2 * math.pi) / z * total
    else:
        p = 0.0
        for k in range(1, 200):
            term = math.exp(-2.0 * k * k * z * z)
            p += term if k % 2 == 1 else -term
            if term < 1e-18:
                break
        p *= 2.0
    return min(1.0, max(0.0, p))


def upper_gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma ``Q(a, x)``.

    Series expansion of ``P`` for ``x < a + 1``, Lentz continued fraction of
    ``Q`` otherwise.
    """
    if a is None or x is None or math.isnan(a) or math.isnan(x):
        return float("nan")
    if math.isinf(x):
        return 0.0
    if x <= 0:
        return 1.0
    log_prefix = a * math.log(x) - x - math.lgamma(a)
    if x < a + 1.0:
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(10_000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, min(1.0, 1.0 - total * math.exp(log_prefix)))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return max(0.0, min(1.0, math.exp(log_prefix) * h))


def chi_square_p(statistic: float, dof: float) -> float:
    """Upper tail of a chi-square distribution: ``Q(dof/2, statistic/2)``."""
    if dof is None or statistic is None:
        return float("nan")
    if dof <= 0:
        return 1.0
    return upper_gamma_q(dof / 2.0, statistic / 2.0)


def _vectorise(fn, *series: pd.Series) -> pd.Series:
    values = [fn(*[None if pd.isna(v) else float(v) for v in row]) for row in zip(*series)]
    out = pd.Series(values, dtype="float64")
    return out.replace({np.nan: None}).astype("float64")


@pandas_udf(DoubleType())
def normal_two_sided_p_udf(z: pd.Series) -> pd.Series:
    return _vectorise(normal_two_sided_p, z)


@pandas_udf(DoubleType())
def kolmogorov_p_udf(z: pd.Series) -> pd.Series:
    return _vectorise(kolmogorov_p, z)


@pandas_udf(DoubleType())
def chi_square_p_udf(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    return _vectorise(chi_square_p, statistic, dof)
