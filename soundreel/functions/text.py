"""Text expressions: title keys, search strings and credit splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the search step appends to a title, with no space before it.
SEARCH_SUFFIX = "Movie Sound Track"


def title_key(title: Column | str) -> Column:
    """Join key of a title: Unicode default lower-casing, no trimming or accent folding.

    Null stays null, so a missing title never matches anything.
    """
    return F.lower(F.col(title) if isinstance(title, str) else title)


def search_query(title: Column | str, suffix: str = SEARCH_SUFFIX) -> Column:
    """The search string of a title: the title followed directly by ``suffix``."""
    return F.concat(F.col(title) if isinstance(title, str) else title, F.lit(suffix))


def credit_pieces(artists: Column | str) -> Column:
    """Split an artist string at every comma and strip U+0020 spaces from each piece.

    Every piece is one credit, the empty string included, so ``"Cy Dunn, Jr."`` gives
    two credits and ``""`` gives one. A null string gives null (no credits).
    """
    col = F.col(artists) if isinstance(artists, str) else artists
    return F.transform(F.split(col, ",", -1), lambda piece: F.trim(piece, F.lit(" ")))


def blank(text: Column | str) -> Column:
    """True when text is null, empty, or only spaces, tabs and newlines."""
    col = F.col(text) if isinstance(text, str) else text
    return col.isNull() | col.rlike("^[ \\t\\n]*\\z")
