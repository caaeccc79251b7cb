"""Numeric expressions: rounding, coercion and display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_or_zero(value: Column | str, digits: int = 2) -> Column:
    """Round half up to ``digits`` decimals; null becomes 0.0."""
    col = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.round(col, digits), F.lit(0.0))


def coerce_numeric(value: Column | str) -> Column:
    """Convert to double; text that is not a number becomes null instead of failing."""
    col = F.col(value) if isinstance(value, str) else value
    return col.try_cast("double")


def fixed_text(value: Column | str, digits: int, suffix: str = "") -> Column:
    """A number as plain text with ``digits`` decimals, rounded half up, '.' as the
    decimal mark and no thousands separator; null stays null."""
    col = F.col(value) if isinstance(value, str) else value
    return F.when(col.isNotNull(), F.format_string(f"%.{digits}f{suffix}", col.cast("double")))
