"""Queries over the genre documents: lookup, names, conflicts and co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundreel.plans import sqlparts as q
from soundreel.plans.relations import genre_entries, movie_genres

DEFAULT_GENRE_NAME = "Adventure"


def genre_lookup(genres: DataFrame, name: str = DEFAULT_GENRE_NAME) -> DataFrame:
    """``genre_id`` of the first entry, in document then list order, whose lower-cased
    name equals ``name`` lower-cased; no row when nothing matches. No trimming."""
    hits = genre_entries(genres).filter(F.lower("genre_name") == F.lower(F.lit(name)))
    first = hits.agg(F.min_by("genre_id", F.struct("doc_id", "pos")).alias("genre_id"),
                     F.count(F.lit(1)).alias("_hits"))
    return first.filter(F.col("_hits") > 0).select(F.col("genre_id").cast("int"))


def genre_names(genres: DataFrame) -> DataFrame:
    """Distinct names, exact (case and spaces count), ascending by code point, null first."""
    return (
        genre_entries(genres).select("genre_name").distinct()
        .orderBy(F.col("genre_name").asc_nulls_first())
    )


def genre_display_names(genres: DataFrame) -> DataFrame:
    """``genre_id, genre_name``: the first non-null name of each id in document order."""
    entries = genre_entries(genres).filter(F.col("genre_id").isNotNull())
    return entries.groupBy("genre_id").agg(
        F.min_by("genre_name", F.struct(F.col("genre_name").isNull(), "doc_id", "pos"))
        .alias("genre_name")
    )


def genre_name_conflicts(genres: DataFrame) -> DataFrame:
    """Ids listed under two or more distinct non-null names (exact comparison)."""
    entries = genre_entries(genres).filter(F.col("genre_id").isNotNull())
    return (
        entries.groupBy("genre_id")
        .agg(
            F.array_sort(F.collect_set("genre_name")).alias("names"),
            F.countDistinct("doc_id").alias("n_docs"),
        )
        .filter(F.size("names") >= 2)
    )


def genre_cooccurrence(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Pairs of listed genres g1 < g2 sharing movies: ``movies`` and ``share`` of g1.

    Movies are first reduced to their set of listed genres and counted per distinct
    set, so pairs are expanded once per genre combination, not once per movie.
    """
    per_movie = (
        movie_genres(movies, genres, "movie_id")
        .groupBy("movie_id")
        .agg(F.array_sort(F.collect_set("genre_id")).alias("combo"))
    )
    combos = per_movie.groupBy("combo").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        combos.select("n", F.posexplode("combo").alias("i", "genre_id_1"), "combo")
        .select("n", "genre_id_1", F.explode(F.slice("combo", F.col("i") + 2, F.size("combo"))).alias("genre_id_2"))
        .groupBy("genre_id_1", "genre_id_2")
        .agg(F.sum("n").alias("movies"))
    )
    singles = (
        combos.select("n", F.explode("combo").alias("genre_id_1"))
        .groupBy("genre_id_1").agg(F.sum("n").alias("g1_movies"))
    )
    return pairs.join(singles, "genre_id_1").select(
        "genre_id_1", "genre_id_2", F.col("movies").cast("bigint"),
        (F.col("movies") / F.col("g1_movies")).alias("share"),
    )


GENRE_LOOKUP_SQL = (
    q.with_ctes(q.GENRE_ENTRIES)
    + f"SELECT genre_id FROM genre_entries_ WHERE lower(genre_name) = lower('{DEFAULT_GENRE_NAME}') "
    "ORDER BY doc_id, pos LIMIT 1"
)

GENRE_NAMES_SQL = (
    q.with_ctes(q.GENRE_ENTRIES)
    + "SELECT DISTINCT genre_name FROM genre_entries_ ORDER BY genre_name COLLATE \"binary\" NULLS FIRST"
)

GENRE_NAME_CONFLICTS_SQL = (
    q.with_ctes(q.GENRE_ENTRIES)
    + "SELECT genre_id, list_sort(list(DISTINCT genre_name) FILTER (WHERE genre_name IS NOT NULL)) AS names, "
    "count(DISTINCT doc_id) AS n_docs FROM genre_entries_ WHERE genre_id IS NOT NULL GROUP BY genre_id "
    "HAVING count(DISTINCT genre_name) >= 2"
)

GENRE_COOCCURRENCE_SQL = (
    q.with_ctes(q.GENRE_IDS, q.MOVIE_GENRES,
                "per_genre_ AS (SELECT genre_id, count(DISTINCT movie_id) AS n FROM movie_genres_ GROUP BY genre_id)")
    + "SELECT a.genre_id AS genre_id_1, b.genre_id AS genre_id_2, count(*) AS movies, "
    "count(*) / any_value(p.n) AS share FROM movie_genres_ a JOIN movie_genres_ b "
    "ON a.movie_id = b.movie_id AND a.genre_id < b.genre_id JOIN per_genre_ p ON p.genre_id = a.genre_id "
    "GROUP BY 1, 2"
)
