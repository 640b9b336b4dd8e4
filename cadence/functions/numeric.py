"""Numeric coercion of text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadence.functions.lists import strip_ws


def finite_or_null(c: Column) -> Column:
    """NaN and +/- infinity become null."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def parse_number(c) -> Column:
    """Trimmed text read as a finite double, else null (junk, NaN, infinity)."""
    c = F.col(c) if isinstance(c, str) else c
    return finite_or_null(strip_ws(c.cast("string")).try_cast("double"))


def log1p_nonneg(c: Column) -> Column:
    """ln(1 + x) for x >= 0, else null."""
    return F.when(c >= 0, F.log1p(c))


def log_one_plus(c) -> Column:
    """ln(1 + x) as plain arithmetic: -inf at x = -1, NaN below, null for null.

    Spark's ``log1p`` returns null at and below -1; this keeps the
    mathematical value so that later steps can see and neutralize it.
    """
    c = F.col(c) if isinstance(c, str) else c
    return (F.when(c.isNull(), F.lit(None).cast("double"))
            .when(c == -1, F.lit(float("-inf")))
            .when(c < -1, F.lit(float("nan")))
            .otherwise(F.log1p(c)))
