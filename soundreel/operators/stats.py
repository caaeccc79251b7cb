"""Correlation and least-squares aggregates that never raise.

Spark's ``corr`` divides by zero on a constant column under ANSI mode, even inside a
``CASE``. These use ``regr_*`` sums with ``try_divide`` and return null whenever a
side is constant (exact ``min == max``) or fewer than two points exist.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fit_aggregates(x: Column, y: Column, prefix: str = "_fit") -> list[Column]:
    """Aggregates over rows where both ``x`` and ``y`` are non-null."""
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x)
    ys = F.when(both, y)
    return [
        F.count(xs).alias(f"{prefix}_n"),
        F.regr_sxx(y, x).alias(f"{prefix}_sxx"),
        F.regr_syy(y, x).alias(f"{prefix}_syy"),
        F.regr_sxy(y, x).alias(f"{prefix}_sxy"),
        F.regr_avgx(y, x).alias(f"{prefix}_mx"),
        F.regr_avgy(y, x).alias(f"{prefix}_my"),
        F.min(xs).alias(f"{prefix}_x_lo"),
        F.max(xs).alias(f"{prefix}_x_hi"),
        F.min(ys).alias(f"{prefix}_y_lo"),
        F.max(ys).alias(f"{prefix}_y_hi"),
    ]


def _varies(prefix: str, side: str) -> Column:
    return F.col(f"{prefix}_{side}_lo") < F.col(f"{prefix}_{side}_hi")


def pearson(prefix: str = "_fit") -> Column:
    """Sample Pearson r from :func:`fit_aggregates`; null for n < 2 or a constant side."""
    ok = (F.col(f"{prefix}_n") >= 2) & _varies(prefix, "x") & _varies(prefix, "y")
    r = F.try_divide(
        F.col(f"{prefix}_sxy"), F.sqrt(F.col(f"{prefix}_sxx") * F.col(f"{prefix}_syy"))
    )
    return F.when(ok, _clamp(r))


def slope(prefix: str = "_fit") -> Column:
    """Least-squares slope of y on x; null for n < 2 or constant x."""
    ok = (F.col(f"{prefix}_n") >= 2) & _varies(prefix, "x")
    return F.when(ok, F.try_divide(F.col(f"{prefix}_sxy"), F.col(f"{prefix}_sxx")))


def intercept(prefix: str = "_fit") -> Column:
    """Least-squares intercept: mean(y) - slope * mean(x)."""
    return F.col(f"{prefix}_my") - slope(prefix) * F.col(f"{prefix}_mx")


def pearson_from_centred(n: Column, sxx: Column, syy: Column, sxy: Column,
                         x_varies: Column, y_varies: Column) -> Column:
    """Pearson r from sums of squares and products about the means, for statistics
    assembled from pre-aggregated groups; null for n < 2 or a constant side."""
    r = F.try_divide(sxy, F.sqrt(sxx) * F.sqrt(syy))
    return F.when((n >= 2) & x_varies & y_varies, _clamp(r))


def _clamp(r: Column) -> Column:
    """Clamp the last-bit overshoot of floating-point sums to [-1, 1]; NaN becomes null."""
    return F.when(~F.isnan(r), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
