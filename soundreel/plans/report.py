"""The genre report: every dashboard figure of every genre, one row per genre.

Everything here joins small per-genre tables (one row per genre) built by
``analytics``, so the report costs the scans and shuffles of its parts and nothing
more; the parts share one read of each source table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundreel.functions import fixed_text, round_or_zero, title_key
from soundreel.plans import analytics as a
from soundreel.plans import sqlparts as q
from soundreel.plans.genres import genre_display_names
from soundreel.plans.relations import all_genres, movie_genres

REPORT_COLUMNS = [
    "genre_id", "genre_name", "movie_avg_rating", "total_movie_counts", "avg_tracks", "r",
    "slope", "intercept",
]


def genre_title_stats(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre and lower-cased title (null for untitled movies): the movie count and
    the sums and counts of rating, votes and popularity, from which the genre means
    and the pair figures are both built."""
    return movie_genres(movies, genres, "title", "vote_average", "vote_count", "popularity").groupBy(
        "genre_id", title_key("title").alias("title_key")
    ).agg(
        F.count(F.lit(1)).alias("movies"),
        F.sum("vote_average").alias("rating_sum"), F.count("vote_average").alias("rating_n"),
        F.sum("vote_count").alias("votes_sum"), F.count("vote_count").alias("votes_n"),
        F.sum("popularity").alias("movie_popularity_sum"), F.count("popularity").alias("movie_popularity_n"),
    )


def _mean(total: str, n: str):
    return F.try_divide(F.sum(total).cast("double"), F.sum(n).cast("double"))


def genre_figures(movies: DataFrame, genres: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """Per genre, the means, the movie count and the mean track count over pairs, from
    one pass: the per-title aggregate is left-joined to the soundtrack side's per-title
    figures (untitled and unmatched movies keep their row) and summed per genre."""
    m = F.col("movies")
    return (
        genre_title_stats(movies, genres)
        .join(a.title_figures(soundtracks), "title_key", "left")
        .groupBy("genre_id")
        .agg(
            _mean("rating_sum", "rating_n").alias("movie_avg_rating"),
            _mean("votes_sum", "votes_n").alias("movie_avg_votecount"),
            _mean("movie_popularity_sum", "movie_popularity_n").alias("movie_avg_popularity"),
            F.sum("movies").cast("bigint").alias("total_movie_counts"),
            F.sum(m * F.col("tracks_sum")).alias("pair_tracks_sum"),
            F.sum(m * F.col("tracks_n")).alias("pair_tracks_n"),
        )
        .withColumn("avg_tracks", round_or_zero(F.try_divide(
            F.col("pair_tracks_sum").cast("double"), F.col("pair_tracks_n").cast("double")), 2))
    )


def genre_report(movies: DataFrame, genres: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """Per genre: display name (first non-null name in document order), mean rating,
    movie count, mean track count over pairs, and correlation and regression of
    soundtrack popularity on rating over the top movies."""
    figures = genre_figures(movies, genres, soundtracks)
    fit = a.top_movie_fit(a.top_movies(movies, genres, soundtracks), genres)
    return (
        all_genres(genres)
        .join(genre_display_names(genres), "genre_id", "left")
        .join(figures, "genre_id", "left")
        .join(fit, "genre_id", "left")
        .select(
            "genre_id", "genre_name", "movie_avg_rating",
            F.coalesce("total_movie_counts", F.lit(0)).cast("bigint").alias("total_movie_counts"),
            F.coalesce("avg_tracks", F.lit(0.0)).alias("avg_tracks"), "r", "slope", "intercept",
        )
    )


def genre_has_data(movies: DataFrame, genres: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """Per genre, whether each dashboard section has anything to show."""
    dated = (
        movie_genres(movies, genres, "release_date")
        .filter(F.col("release_date").isNotNull())
        .groupBy("genre_id").agg(F.count(F.lit(1)).alias("dated"))
    )
    pairs = a.genre_pair_figures(movies, genres, soundtracks).select(
        "genre_id", "pairs", (F.try_divide(F.col("tracks_sum").cast("double"), F.col("tracks_n").cast("double")))
        .alias("mean_tracks")
    )
    tops = a.top_movies(movies, genres, soundtracks).groupBy("genre_id").agg(F.count(F.lit(1)).alias("tops"))
    return (
        all_genres(genres)
        .join(dated, "genre_id", "left")
        .join(tops, "genre_id", "left")
        .join(pairs, "genre_id", "left")
        .select(
            "genre_id",
            F.coalesce(F.col("dated") > 0, F.lit(False)).alias("has_timeline"),
            F.coalesce(F.col("tops") > 0, F.lit(False)).alias("has_top_movies"),
            F.coalesce(F.col("pairs") > 0, F.lit(False)).alias("has_composers"),
            (F.coalesce(F.round("mean_tracks", 2), F.lit(0.0)) != F.lit(0.0)).alias("has_tracks"),
        )
    )


def formatted_genre_tiles(movies: DataFrame, genres: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """Headline figures as display text: rating and popularity to two decimals, votes
    to none, tracks to two decimals with ' tracks', r to three; half up, no separators."""
    figures = genre_figures(movies, genres, soundtracks)
    fit = a.top_movie_fit(a.top_movies(movies, genres, soundtracks), genres)
    return (
        all_genres(genres)
        .join(figures, "genre_id", "left")
        .join(fit, "genre_id", "left")
        .select(
            "genre_id",
            fixed_text("movie_avg_rating", 2).alias("rating_text"),
            fixed_text("movie_avg_votecount", 0).alias("votes_text"),
            fixed_text("movie_avg_popularity", 2).alias("popularity_text"),
            fixed_text(F.coalesce("avg_tracks", F.lit(0.0)), 2, " tracks").alias("tracks_text"),
            fixed_text("r", 3).alias("r_text"),
        )
    )


_REPORT_CTES = (
    *a._TOP_MOVIES_CTES,
    "fit_ AS (" + a._FIT_SQL + ")",
    q.PAIRS,
    "tracks_ AS (SELECT g.genre_id, coalesce(round(avg(p.total_tracks), 2), 0.0) AS avg_tracks "
    "FROM genre_ids_ g LEFT JOIN pairs_ p USING (genre_id) GROUP BY g.genre_id)",
    "stats_ AS (SELECT g.genre_id, avg(vote_average) AS movie_avg_rating, avg(vote_count) AS movie_avg_votecount, "
    "avg(popularity) AS movie_avg_popularity, count(m.movie_id) AS total_movie_counts "
    "FROM genre_ids_ g LEFT JOIN movie_genres_ m USING (genre_id) GROUP BY g.genre_id)",
    q.GENRE_ENTRIES,
    "names_ AS (SELECT genre_id, arg_min(genre_name, (genre_name IS NULL, doc_id, pos)) AS genre_name "
    "FROM genre_entries_ WHERE genre_id IS NOT NULL GROUP BY genre_id)",
)

GENRE_REPORT_SQL = (
    q.with_ctes(*_REPORT_CTES)
    + "SELECT g.genre_id, n.genre_name, s.movie_avg_rating, s.total_movie_counts, t.avg_tracks, f.r, "
    "f.slope, f.intercept FROM genre_ids_ g LEFT JOIN names_ n USING (genre_id) LEFT JOIN stats_ s "
    "USING (genre_id) LEFT JOIN tracks_ t USING (genre_id) LEFT JOIN fit_ f USING (genre_id)"
)


def _fmt(expr: str, digits: int, suffix: str = "") -> str:
    return f"printf('%.{digits}f{suffix}', round({expr}, {digits}))"


FORMATTED_GENRE_TILES_SQL = (
    q.with_ctes(*_REPORT_CTES)
    + f"SELECT g.genre_id, {_fmt('s.movie_avg_rating', 2)} AS rating_text, "
    f"{_fmt('s.movie_avg_votecount', 0)} AS votes_text, {_fmt('s.movie_avg_popularity', 2)} AS popularity_text, "
    f"{_fmt('t.avg_tracks', 2, ' tracks')} AS tracks_text, {_fmt('f.r', 3)} AS r_text "
    "FROM genre_ids_ g LEFT JOIN stats_ s USING (genre_id) LEFT JOIN tracks_ t USING (genre_id) "
    "LEFT JOIN fit_ f USING (genre_id)"
)

GENRE_HAS_DATA_SQL = (
    q.with_ctes(*_REPORT_CTES)
    + "SELECT g.genre_id, "
    "EXISTS (SELECT 1 FROM movie_genres_ m WHERE m.genre_id = g.genre_id AND m.release_date IS NOT NULL) AS has_timeline, "
    "EXISTS (SELECT 1 FROM top_ x WHERE x.genre_id = g.genre_id) AS has_top_movies, "
    "EXISTS (SELECT 1 FROM pairs_ p WHERE p.genre_id = g.genre_id) AS has_composers, "
    "t.avg_tracks <> 0.0 AS has_tracks FROM genre_ids_ g JOIN tracks_ t USING (genre_id)"
)
