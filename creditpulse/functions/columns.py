"""Column-expression helpers with the null and infinity rules of the features.

Everything here returns a ``Column`` built from built-in functions, so it
stays inside whole-stage codegen and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")

# The source files use this day offset for "no date" / "not employed".
DAYS_SENTINEL = 365243


def col(name: str) -> Column:
    """Reference a column whose name may hold dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_double(c: Column | str) -> Column:
    c = col(c) if isinstance(c, str) else c
    return c.cast("double")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``a / b`` with IEEE semantics for a zero divisor, null-safe.

    ``x / 0`` is infinite with the sign of ``x``; ``0 / 0`` and a null
    operand give null. Spark's ANSI division would raise on a zero divisor
    and ``try_divide`` would give null, so both cases are spelled out.
    """
    a = as_double(numerator)
    b = as_double(denominator)
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(b != 0, a / b)
        .when(a > 0, F.lit(POS_INF))
        .when(a < 0, F.lit(NEG_INF))
        .otherwise(F.lit(None).cast("double"))
    )


def sentinel_to_null(c: Column | str, sentinel: float = DAYS_SENTINEL) -> Column:
    """Null out a sentinel value, keeping every other value (nulls included)."""
    c = col(c) if isinstance(c, str) else c
    return F.when(c == F.lit(sentinel), F.lit(None)).otherwise(c)


def positive_or_zero(c: Column) -> Column:
    """``x`` when it is positive, else 0 (null counts as not positive)."""
    return F.when(c > 0, c.cast("double")).otherwise(F.lit(0.0))


def nan_to_null(c: Column) -> Column:
    """Turn a NaN (for example ``inf - inf`` inside an aggregate) into null."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def finite_or_null(c: Column) -> Column:
    """Null for NaN and both infinities, the value otherwise."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(POS_INF)), F.lit(None).cast("double")).otherwise(c)


def clip(c: Column, lower: float, upper: float) -> Column:
    """Clip to ``[lower, upper]``, leaving nulls null.

    ``least(greatest(x, lo), hi)`` would turn a null into ``lo``; the
    ``when`` chain keeps it.
    """
    return (F.when(c.isNull(), F.lit(None).cast("double"))
            .when(c < F.lit(lower), F.lit(float(lower)))
            .when(c > F.lit(upper), F.lit(float(upper)))
            .otherwise(c))


def is_true(c: Column) -> Column:
    """Null-safe truth test: a null condition counts as false."""
    return F.coalesce(c, F.lit(False))
