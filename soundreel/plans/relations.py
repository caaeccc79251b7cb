"""Relations every genre query is built from.

* a movie is in genre g when g occurs in its ``genre_ids`` (a repeated id counts once,
  a null list is in no genre), and only ids listed in the genre documents count;
* a soundtrack row is one flattened stored album;
* a movie matches a soundtrack row when their lower-cased titles are equal.

Matches are many-to-many: m movies and n soundtracks sharing a title give m x n
pairs, and a title may be shared by hundreds of movies. Figures over pairs are
therefore assembled from per-title aggregates of each side (counts and sums), which
Spark combines on the map side, instead of from the pairs themselves.
"""

from __future__ import annotations

import weakref

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundreel.functions import (
    artist_string,
    listed_tracks,
    title_key,
    total_duration,
)
from soundreel.operators import row_count_at_most

# The genre dimension is a lookup table; beyond this many ids it is joined by shuffle.
GENRE_BROADCAST_ROWS = 100_000


def genre_entries(genres: DataFrame) -> DataFrame:
    """``doc_id, pos, genre_id, genre_name``: every entry of every genre document."""
    return genres.select(
        "doc_id", F.posexplode("genres").alias("pos", "g")
    ).select(
        "doc_id", "pos", F.col("g.id").alias("genre_id"), F.col("g.name").alias("genre_name")
    )


def of_genre(movies: DataFrame, genres: DataFrame, genre_id: int | None) -> tuple[DataFrame, DataFrame]:
    """Movies and genre documents cut down to one genre; unchanged for ``None``.

    Every per-genre figure over the result is that genre's row of the full figure."""
    if genre_id is None:
        return movies, genres
    return (movies.filter(F.array_contains("genre_ids", F.lit(genre_id))),
            genres.withColumn("genres", F.filter("genres", lambda g: g["id"] == genre_id)))


def genre_ids(genres: DataFrame) -> DataFrame:
    """``genre_id``: the distinct ids of the genre documents."""
    return (
        genres.select(F.explode("genres.id").alias("genre_id"))
        .filter(F.col("genre_id").isNotNull())
        .distinct()
    )


# Proven genre-count bounds, remembered per genres DataFrame so that one plan checks
# the size of its genre dimension once, however many of its parts join it.
_GENRE_BOUNDS: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def genre_count_at_most(genres: DataFrame, limit: int) -> bool:
    """Whether the genre documents list at most ``limit`` distinct ids."""
    bounds = _GENRE_BOUNDS.setdefault(genres, {})
    if limit not in bounds:
        bounds[limit] = row_count_at_most(genre_ids(genres), limit)
    return bounds[limit]


def genre_dimension(genres: DataFrame) -> DataFrame:
    """Genre ids as a join side: broadcast when small enough (checked), else shuffled."""
    ids = genre_ids(genres)
    return F.broadcast(ids) if genre_count_at_most(genres, GENRE_BROADCAST_ROWS) else ids


def movie_genres(movies: DataFrame, genres: DataFrame, *columns: str) -> DataFrame:
    """``genre_id`` plus ``columns`` of ``movies``: one row per (movie, listed genre)."""
    exploded = movies.select(
        *columns, F.explode(F.array_distinct("genre_ids")).alias("genre_id")
    )
    return exploded.join(genre_dimension(genres), "genre_id")


def soundtrack_rows(albums: DataFrame, *more: Column) -> DataFrame:
    """One flattened soundtrack row per stored album.

    Popularity and duration come from the album details, the track count and artists
    from the search result, so duration and count may disagree. ``more`` columns come last.
    """
    return albums.select(
        F.col("album_info.album_id").alias("album_id"),
        F.col("movie_title"),
        F.col("album_details.popularity").alias("soundtrack_popularity"),
        F.col("album_info.total_tracks").alias("total_tracks"),
        total_duration("album_details.tracks.items").alias("total_soundtrack_duration_ms"),
        artist_string("album_info.artists").alias("artists"),
        *more,
    )


def genre_title_counts(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """``genre_id, title_key, movies``: movies per genre and lower-cased title."""
    return (
        movie_genres(movies, genres, "title")
        .filter(F.col("title").isNotNull())
        .groupBy("genre_id", title_key("title").alias("title_key"))
        .agg(F.count(F.lit(1)).alias("movies"))
    )


def keyed_soundtracks(soundtracks: DataFrame) -> DataFrame:
    """Soundtrack rows with their ``title_key``."""
    return soundtracks.withColumn("title_key", title_key("movie_title"))


def all_genres(genres: DataFrame) -> DataFrame:
    """One row per genre id, the left side of every per-genre report."""
    return genre_ids(genres)
