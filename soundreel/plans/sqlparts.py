"""Shared pieces of the DuckDB reference SQL that tests compare the jobs against.

Each query module defines its own ``<NAME>_SQL`` constant from these. The SQL reads
the source tables as views named after them (``genres``, ``movies``, ``albums``…).
"""

from __future__ import annotations


def ulower(expr: str) -> str:
    """DuckDB text for Unicode default lower-casing of ``expr``.

    DuckDB's ``lower`` maps capital I with dot to a bare ``i`` and never produces a
    final sigma; this applies both rules of the default mapping first.
    """
    return (
        "lower(replace(regexp_replace(" + expr + r", '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), "
        "'İ', 'i̇'))"
    )


# Distinct genre ids of the genre documents.
GENRE_IDS = "genre_ids_ AS (SELECT DISTINCT g.id AS genre_id FROM (SELECT unnest(genres) AS g FROM genres) WHERE g.id IS NOT NULL)"

# Genre entries in document order.
GENRE_ENTRIES = (
    "genre_entries_ AS (SELECT doc_id, pos, g.id AS genre_id, g.name AS genre_name FROM "
    "(SELECT doc_id, unnest(genres) AS g, generate_subscripts(genres, 1) AS pos FROM genres))"
)

# One row per (movie, genre) for the genre ids listed in the genre documents.
MOVIE_GENRES = (
    "movie_genres_ AS (SELECT mg.* FROM (SELECT *, unnest(list_distinct(genre_ids)) AS genre_id "
    "FROM movies) mg JOIN genre_ids_ USING (genre_id))"
)

# Soundtrack rows: one flattened row per stored album.
SOUNDTRACKS = (
    "soundtracks_ AS (SELECT album_info.album_id AS album_id, movie_title, "
    "album_details.popularity AS soundtrack_popularity, album_info.total_tracks AS total_tracks, "
    "coalesce(list_sum(list_transform(album_details.tracks.items, lambda t: coalesce(t.duration_ms, 0))), 0)::BIGINT "
    "AS total_soundtrack_duration_ms, "
    "coalesce(array_to_string(list_filter(album_info.artists, lambda a: a IS NOT NULL AND a <> ''), ', '), '') AS artists "
    "FROM albums)"
)

# Movies paired with the soundtrack rows whose lower-cased titles equal theirs.
PAIRS = (
    "pairs_ AS (SELECT m.*, s.album_id, s.movie_title, s.soundtrack_popularity, s.total_tracks, "
    "s.total_soundtrack_duration_ms, s.artists FROM movie_genres_ m JOIN soundtracks_ s ON "
    + ulower("m.title") + " = " + ulower("s.movie_title") + ")"
)

# Credits of the pairs: one row per comma-separated piece of the artist string.
CREDITS = (
    "credits_ AS (SELECT genre_id, trim(unnest(string_split(artists, ',')), ' ') AS composer FROM pairs_)"
)

# A strictly parsed yyyy-MM-dd year, or null.
def strict_year(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN year(try_strptime({expr}, '%Y-%m-%d')) END"
    )


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
