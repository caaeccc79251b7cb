"""Soundtrack cleaning: flatten every stored album into one soundtrack row.

Every run writes a complete new soundtracks table (a rerun never appends to an
earlier one), and downstream figures read the written table rather than
recomputing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from soundreel.plans import sqlparts as q
from soundreel.plans.relations import soundtrack_rows
from soundreel.sources import write_new_table


def soundtrack_clean(albums: DataFrame) -> DataFrame:
    """``album_id, movie_title, soundtrack_popularity, total_tracks,
    total_soundtrack_duration_ms, artists`` for every stored album.

    Popularity and duration come from the album details, the track count and the
    artists from the search result; names are joined with ``", "`` untrimmed, so a
    name holding a comma stays whole here."""
    return soundtrack_rows(albums)


def write_soundtracks(albums: DataFrame, path: str) -> DataFrame:
    """Clean ``albums`` into a new soundtracks table at ``path`` and return it."""
    return write_new_table(soundtrack_clean(albums), path)


SOUNDTRACK_CLEAN_SQL = q.with_ctes(q.SOUNDTRACKS) + "SELECT * FROM soundtracks_"
