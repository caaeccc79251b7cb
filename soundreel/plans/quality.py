"""Validation on read: rules per row, a quarantine table of (key, reason), valid rows
passed on unchanged.

Each rule is a column expression; a row's broken rules are gathered into an array in
one pass, exploded into (key, reason) rows and de-duplicated, so identical landed
copies give one quarantine row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundreel.functions import SEARCH_SUFFIX, blank, listed_tracks, strict_date
from soundreel.plans.relations import genre_dimension


def _broken(rules: Sequence[tuple[str, Column]]) -> Column:
    """Array of the reasons whose rule holds for the row."""
    return F.filter(
        F.array(*[F.when(rule, F.lit(reason)) for reason, rule in rules]),
        lambda r: r.isNotNull(),
    )


def quarantine(df: DataFrame, key: str, rules: Sequence[tuple[str, Column]],
               key_alias: str | None = None) -> DataFrame:
    """``key, reason`` for every rule a row breaks, distinct."""
    return (
        df.select(F.col(key).alias(key_alias or key), F.explode(_broken(rules)).alias("reason"))
        .distinct()
    )


def passing(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """The rows that break no rule, unchanged."""
    return df.filter(F.size(_broken(rules)) == 0)


def search_response_rules(suffix: str = SEARCH_SUFFIX) -> list[tuple[str, Column]]:
    return [
        ("error and albums", F.col("error").isNotNull() & F.col("albums").isNotNull()),
        ("no outcome", F.col("error").isNull() & F.col("albums").isNull()),
        ("item without id", F.coalesce(F.exists("albums.items", lambda i: i["id"].isNull()), F.lit(False))),
        ("bad query", ~F.col("query").endswith(F.lit(suffix))),
    ]


def validate_search_responses(search_responses: DataFrame) -> DataFrame:
    """``query, reason`` for landed search answers that break a landing rule."""
    return quarantine(search_responses, "query", search_response_rules())


def album_response_rules() -> list[tuple[str, Column]]:
    items = F.col("tracks.items")
    return [
        ("bad popularity", (F.col("popularity") < 0) | (F.col("popularity") > 100)),
        ("bad duration", F.coalesce(F.exists(items, lambda t: t["duration_ms"] < 0), F.lit(False))),
        ("too few tracks", F.col("total_tracks") < F.size(items)),
        ("no tracks", F.col("tracks").isNull() | items.isNull()),
    ]


def validate_album_responses(album_responses: DataFrame) -> DataFrame:
    """``id, reason`` for landed album details holding impossible values."""
    return quarantine(album_responses, "id", album_response_rules())


def movie_input_quality(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """``movie_id, reason`` for every catalogue rule a movie breaks.

    'unknown genre' needs the genre dimension: the movie's ids are exploded and
    anti-joined to it (broadcast when its checked size allows)."""
    rules = [
        ("no title", blank("title")),
        ("bad date", F.col("release_date").isNotNull() & strict_date("release_date").isNull()),
        ("no date", F.col("release_date").isNull()),
        ("no genre", F.col("genre_ids").isNull() | (F.size("genre_ids") == 0)),
        ("bad rating", (F.col("vote_average") < 0) | (F.col("vote_average") > 10)),
    ]
    per_row = quarantine(movies, "movie_id", rules)
    unknown = (
        movies.select("movie_id", F.explode("genre_ids").alias("genre_id"))
        .join(genre_dimension(genres), "genre_id", "left_anti")
        .select("movie_id", F.lit("unknown genre").alias("reason"))
        .distinct()
    )
    return per_row.unionByName(unknown)


def search_outcomes(search_responses: DataFrame) -> DataFrame:
    """``outcome, queries``: distinct landed queries by outcome."""
    n = F.size("albums.items")
    outcome = (
        F.when(F.col("error").isNotNull(), F.lit("error"))
        .when(F.col("albums.items").isNull() | (n == 0), F.lit("empty"))
        .when(n == 1, F.lit("one"))
        .otherwise(F.lit("several"))
    )
    return search_responses.groupBy(outcome.alias("outcome")).agg(
        F.countDistinct("query").alias("queries")
    )


def album_track_count_mismatch(albums: DataFrame) -> DataFrame:
    """Albums whose search count, details count and listed tracks are not all equal
    (a null count is a mismatch)."""
    s = F.col("album_info.total_tracks")
    d = F.col("album_details.total_tracks")
    n = listed_tracks("album_details.tracks.items")
    same = F.coalesce((s == d) & (d == n), F.lit(False))
    return albums.filter(~same).select(
        F.col("album_info.album_id").alias("album_id"),
        s.alias("search_tracks"),
        d.alias("detail_tracks"),
        n.alias("listed_tracks"),
    )


VALIDATE_SEARCH_RESPONSES_SQL = (
    "SELECT DISTINCT query, reason FROM (SELECT query, unnest([CASE WHEN error IS NOT NULL AND albums IS NOT NULL "
    "THEN 'error and albums' END, CASE WHEN error IS NULL AND albums IS NULL THEN 'no outcome' END, "
    "CASE WHEN coalesce(list_bool_or(list_transform(albums.items, lambda i: i.id IS NULL)), false) THEN 'item without id' END, "
    f"CASE WHEN NOT ends_with(query, '{SEARCH_SUFFIX}') THEN 'bad query' END]) AS reason FROM search_responses) "
    "WHERE reason IS NOT NULL"
)

VALIDATE_ALBUM_RESPONSES_SQL = (
    "SELECT DISTINCT id, reason FROM (SELECT id, unnest([CASE WHEN popularity < 0 OR popularity > 100 THEN "
    "'bad popularity' END, CASE WHEN coalesce(list_bool_or(list_transform(tracks.items, lambda t: t.duration_ms < 0)), false) "
    "THEN 'bad duration' END, CASE WHEN total_tracks < len(tracks.items) THEN 'too few tracks' END, "
    "CASE WHEN tracks IS NULL OR tracks.items IS NULL THEN 'no tracks' END]) AS reason FROM album_responses) "
    "WHERE reason IS NOT NULL"
)

MOVIE_INPUT_QUALITY_SQL = (
    "WITH ids_ AS (SELECT DISTINCT g.id FROM (SELECT unnest(genres) AS g FROM genres)) "
    "SELECT DISTINCT movie_id, reason FROM (SELECT movie_id, unnest([CASE WHEN title IS NULL OR "
    "regexp_full_match(title, '[ \\t\\n]*') THEN 'no title' END, CASE WHEN release_date IS NOT NULL AND "
    "try_strptime(CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN release_date END, "
    "'%Y-%m-%d') IS NULL THEN 'bad date' END, CASE WHEN release_date IS NULL THEN 'no date' END, "
    "CASE WHEN genre_ids IS NULL OR len(genre_ids) = 0 THEN 'no genre' END, "
    "CASE WHEN vote_average < 0 OR vote_average > 10 THEN 'bad rating' END]) AS reason FROM movies "
    "UNION ALL SELECT movie_id, 'unknown genre' FROM (SELECT movie_id, unnest(genre_ids) AS gid FROM movies) "
    "WHERE gid IS NULL OR gid NOT IN (SELECT id FROM ids_ WHERE id IS NOT NULL)) WHERE reason IS NOT NULL"
)

SEARCH_OUTCOMES_SQL = (
    "SELECT outcome, count(DISTINCT query) AS queries FROM (SELECT query, CASE WHEN error IS NOT NULL THEN 'error' "
    "WHEN albums.items IS NULL OR len(albums.items) = 0 THEN 'empty' WHEN len(albums.items) = 1 THEN 'one' "
    "ELSE 'several' END AS outcome FROM search_responses) GROUP BY outcome"
)

ALBUM_TRACK_COUNT_MISMATCH_SQL = (
    "SELECT album_id, search_tracks, detail_tracks, listed_tracks FROM (SELECT album_info.album_id AS album_id, "
    "album_info.total_tracks AS search_tracks, album_details.total_tracks AS detail_tracks, "
    "coalesce(len(album_details.tracks.items), 0)::INT AS listed_tracks FROM albums) "
    "WHERE NOT coalesce(search_tracks = detail_tracks AND detail_tracks = listed_tracks, false)"
)
