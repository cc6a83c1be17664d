"""Small column helpers shared by the operators.

All of them build native Catalyst expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div0(a: str | Column, b: str | Column) -> Column:
    """a / b, or 0 when the division is undefined (b is 0 or either is null)."""
    return F.coalesce(F.try_divide(col_or(a), col_or(b)), F.lit(0.0))


def is_finite(c: str | Column) -> Column:
    c = col_or(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or_null(c: str | Column) -> Column:
    """The value when it is a finite number, else null."""
    c = col_or(c)
    return F.when(is_finite(c), c)


def floor_finite(c: str | Column, default: Column | None = None) -> Column:
    """floor(x) as BIGINT when x is finite, else ``default`` (null unless given)."""
    c = col_or(c).cast("double")
    out = F.when(is_finite(c), F.floor(c).cast("bigint"))
    return out if default is None else F.coalesce(out, default)


def round_half_up(c: str | Column) -> Column:
    """Nearest integer with halves rounded upwards, as BIGINT: floor(x + 0.5)."""
    return F.floor(col_or(c) + F.lit(0.5)).cast("bigint")


def clip(c: Column, low: float, high: float) -> Column:
    """Clamp into [low, high]; callers clean NaN and null first."""
    return F.least(F.greatest(c, F.lit(low)), F.lit(high))
