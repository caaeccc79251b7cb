"""Date expressions. Release dates are stored as text and read strictly."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def strict_date(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` strictly: four-digit year, two-digit month and day, a real
    calendar date. Anything else (empty, year only, unpadded, impossible) is null.

    Works the same with ANSI mode on or off.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))


def release_year(text: Column | str) -> Column:
    """Year of a strictly parsed release date, or null."""
    return F.year(strict_date(text))


def is_valid_iso_date(text: str) -> bool:
    """Driver-side check of a job parameter: a zero-padded ``yyyy-MM-dd`` calendar date."""
    if not isinstance(text, str) or not _ISO_DATE.fullmatch(text):
        return False
    try:
        _dt.date.fromisoformat(text)
    except ValueError:
        return False
    return True


def require_iso_date(name: str, text: str) -> str:
    """Return ``text`` if it is a valid bound, else raise ``ValueError`` naming it."""
    if not is_valid_iso_date(text):
        raise ValueError(f"{name} must be a zero-padded yyyy-MM-dd date, got {text!r}")
    return text
