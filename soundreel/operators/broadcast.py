"""Broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Largest lookup side, in rows, that a join ships whole to every task.
DEFAULT_BROADCAST_ROWS = 100_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows
