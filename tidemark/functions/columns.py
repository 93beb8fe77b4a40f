"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c) -> Column:
    """True when the value is non-null, not NaN and not infinite."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def present(c) -> Column:
    """True when the value is non-null and not NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def all_present(*cols) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & present(c)
    return out


def nan_to_null(c) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def non_finite_to_null(c) -> Column:
    c = col(c)
    return F.when(finite(c), c)


def div(a, b) -> Column:
    """a / b, NULL when b is 0 or NULL (never raises under ANSI mode)."""
    return F.try_divide(col(a), col(b))


def div_or(a, b, default: float) -> Column:
    return F.coalesce(div(a, b), F.lit(default))


def plus_zero(c) -> Column:
    """Clear negative zero so results hash the same in every engine."""
    return col(c) + F.lit(0.0)
