"""Per-group top-k and first-row selection.

``top_k`` filters a ``row_number`` window on ``<= k``; Spark plans that as a
``WindowGroupLimit`` on both sides of the shuffle, so each map task sends at most k
rows per group and a hot group never reaches one task whole.
``first_per_group`` is an aggregate (``min_by``), which combines on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (make it total to break ties),
    numbered 1..k in ``rank_col``. With no group, a global top-k."""
    w = Window.partitionBy(*group).orderBy(*_cols(order)) if group else Window.orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def first_per_group(df: DataFrame, group: Sequence[str], order_key: Column) -> DataFrame:
    """One row per group: the row with the smallest ``order_key`` (a struct of sort
    keys, compared field by field). Keeps ``df``'s columns."""
    payload = [c for c in df.columns if c not in group]
    picked = F.min_by(F.struct(*payload), order_key).alias("_first")
    return df.groupBy(*group).agg(picked).select(*group, "_first.*")
