"""Per-genre dashboard figures, for every genre at once.

Figures over title-matched (movie, soundtrack) pairs are computed from per-title
aggregates: if a genre has m movies with title key t and the soundtrack rows with
key t hold s tracks in total, those m x n pairs contribute m * s tracks. Each side is
reduced by key with map-side combining before the join, so a title shared by
hundreds of movies, or a composer on a third of all albums, costs one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundreel.functions import credit_pieces, release_year, round_or_zero, title_key
from soundreel.operators import first_per_group, fit_aggregates, intercept, pearson, slope, top_k
from soundreel.operators.broadcast import DEFAULT_BROADCAST_ROWS
from soundreel.plans import sqlparts as q
from soundreel.plans.relations import (
    all_genres,
    genre_count_at_most,
    genre_title_counts,
    keyed_soundtracks,
    movie_genres,
)

MIN_VOTES = 10_000      # a top movie needs strictly more votes than this
TOP_CANDIDATES = 25     # best-rated well-voted movies considered per genre, before matching
TOP_MOVIES = 10         # movies kept per genre after matching
TOP_COMPOSERS = 3       # composers kept per genre


def genre_stats(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Mean rating, vote count and popularity (each skipping its nulls) and the number
    of movies per genre; a genre without movies has null means and count 0."""
    per_genre = (
        movie_genres(movies, genres, "vote_average", "vote_count", "popularity")
        .groupBy("genre_id")
        .agg(
            F.avg("vote_average").alias("movie_avg_rating"),
            F.avg("vote_count").alias("movie_avg_votecount"),
            F.avg("popularity").alias("movie_avg_popularity"),
            F.count(F.lit(1)).alias("total_movie_counts"),
        )
    )
    return all_genres(genres).join(per_genre, "genre_id", "left").select(
        "genre_id",
        "movie_avg_rating",
        "movie_avg_votecount",
        "movie_avg_popularity",
        F.coalesce("total_movie_counts", F.lit(0)).cast("bigint").alias("total_movie_counts"),
    )


def genre_timeline(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre and strict release year: mean rating and popularity, movie count.

    Movies without a release date are left out; unparseable dates form the null-year
    group. Years without movies are not filled."""
    return (
        movie_genres(movies, genres, "vote_average", "popularity", "release_date")
        .filter(F.col("release_date").isNotNull())
        .groupBy("genre_id", release_year("release_date").alias("release_year"))
        .agg(
            F.avg("vote_average").alias("movie_avg_rating"),
            F.avg("popularity").alias("movie_avg_popularity"),
            F.count(F.lit(1)).alias("total_movie_counts"),
        )
    )


def _bounded_per_genre(df: DataFrame, genres: DataFrame, per_genre: int) -> DataFrame:
    """Broadcast a table of at most ``per_genre`` rows per genre when the genre count
    proves it small; otherwise leave the join to the planner."""
    if genre_count_at_most(genres, max(1, DEFAULT_BROADCAST_ROWS // per_genre)):
        return F.broadcast(df)
    return df


def top_movie_candidates(movies: DataFrame, genres: DataFrame, min_votes: int = MIN_VOTES,
                         candidates: int = TOP_CANDIDATES) -> DataFrame:
    """Per genre, the first ``candidates`` movies with more than ``min_votes`` votes by
    rating (nulls last), then movie id. Taken before matching: a candidate without a
    soundtrack leaves a gap that no later movie fills."""
    well_voted = movie_genres(
        movies, genres, "movie_id", "title", "vote_average", "vote_count"
    ).filter(F.col("vote_count") > min_votes)
    order = [F.col("vote_average").desc_nulls_last(), F.col("movie_id").asc()]
    return top_k(well_voted, ["genre_id"], order, candidates, "candidate_rank")


TOP_MOVIE_COLUMNS = [
    "genre_id", "rank", "movie_id", "vote_average", "vote_count", "movie_title", "album_id",
    "soundtrack_popularity", "total_tracks", "total_soundtrack_duration_ms", "artists",
]


SOUNDTRACK_FIELDS = ["album_id", "movie_title", "soundtrack_popularity", "total_tracks",
                     "total_soundtrack_duration_ms", "artists"]


def candidate_pairs(cands: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """Each candidate with every soundtrack row of its lower-cased title."""
    return keyed_soundtracks(soundtracks).join(cands.withColumn("title_key", title_key("title")), "title_key")


def complete_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs without a null rating, vote count or soundtrack field."""
    return pairs.dropna(subset=["vote_average", "vote_count", *SOUNDTRACK_FIELDS])


def first_pair_per_title(pairs: DataFrame) -> DataFrame:
    """Per genre and exact (case-sensitive) title, the first pair by rating
    (descending), movie id and album id: an aggregate, not a sort."""
    return first_per_group(
        pairs.select("genre_id", "title", "movie_id", "vote_average", "vote_count", *SOUNDTRACK_FIELDS),
        ["genre_id", "title"],
        F.struct((-F.col("vote_average")).alias("a"), F.col("movie_id"), F.col("album_id")),
    )


def top_movies(movies: DataFrame, genres: DataFrame, soundtracks: DataFrame,
               min_votes: int = MIN_VOTES, candidates: int = TOP_CANDIDATES,
               k: int = TOP_MOVIES) -> DataFrame:
    """Per genre, up to ``k`` best-rated candidates with a complete soundtrack record.

    Candidates pair with every soundtrack row of their lower-cased title; pairs with a
    null rating, vote count or soundtrack field are dropped; per exact title the first
    pair by rating, movie id and album id is kept; the rest are ranked by rating and
    movie id. ``movie_title`` is the soundtrack's spelling.
    """
    cands = _bounded_per_genre(top_movie_candidates(movies, genres, min_votes, candidates), genres, candidates)
    first = first_pair_per_title(complete_pairs(candidate_pairs(cands, soundtracks)))
    order = [F.col("vote_average").desc(), F.col("movie_id").asc()]
    return top_k(first, ["genre_id"], order, k, "rank").select(
        *[F.col(c).cast("int") if c == "rank" else F.col(c) for c in TOP_MOVIE_COLUMNS]
    )


def top_movie_fit(top: DataFrame, genres: DataFrame) -> DataFrame:
    """Correlation and least-squares line of soundtrack popularity on rating over
    each genre's top movies: ``genre_id, n_top, r, slope, intercept``."""
    fit = top.groupBy("genre_id").agg(
        *fit_aggregates(F.col("vote_average"), F.col("soundtrack_popularity").cast("double"))
    )
    return all_genres(genres).join(fit, "genre_id", "left").select(
        "genre_id",
        F.coalesce(F.col("_fit_n"), F.lit(0)).cast("bigint").alias("n_top"),
        pearson().alias("r"),
        slope().alias("slope"),
        intercept().alias("intercept"),
    )


def rating_correlation(movies: DataFrame, genres: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """``genre_id, n_top, r``: Pearson r of rating and soundtrack popularity over the
    genre's top movies; null with fewer than two rows or a constant side."""
    return top_movie_fit(top_movies(movies, genres, soundtracks), genres).select("genre_id", "n_top", "r")


def rating_regression(movies: DataFrame, genres: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """``genre_id, n_top, slope, intercept`` of popularity on rating over the top movies."""
    return top_movie_fit(top_movies(movies, genres, soundtracks), genres).select(
        "genre_id", "n_top", "slope", "intercept"
    )


def title_figures(soundtracks: DataFrame) -> DataFrame:
    """Per lower-cased soundtrack title: row count and sums and counts of the numeric
    soundtrack fields, the soundtrack side of every pair figure."""
    return keyed_soundtracks(soundtracks).groupBy("title_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("total_tracks").alias("tracks_sum"),
        F.count("total_tracks").alias("tracks_n"),
        F.sum("total_soundtrack_duration_ms").alias("duration_sum"),
        F.count("total_soundtrack_duration_ms").alias("duration_n"),
        F.max("total_soundtrack_duration_ms").alias("duration_max"),
        F.sum("soundtrack_popularity").alias("popularity_sum"),
        F.count("soundtrack_popularity").alias("popularity_n"),
    )


def genre_pair_figures(movies: DataFrame, genres: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """Per genre, sums over all its title-matched pairs: ``pairs``, track and duration
    sums and counts, longest duration. Genres without pairs have no row."""
    m = F.col("movies")
    return (
        genre_title_counts(movies, genres)
        .join(title_figures(soundtracks), "title_key")
        .groupBy("genre_id")
        .agg(
            F.sum(m * F.col("rows")).alias("pairs"),
            F.sum(m * F.col("tracks_sum")).alias("tracks_sum"),
            F.sum(m * F.col("tracks_n")).alias("tracks_n"),
            F.sum(m * F.col("duration_sum")).alias("duration_sum"),
            F.sum(m * F.col("duration_n")).alias("duration_n"),
            F.max("duration_max").alias("duration_max"),
        )
    )


def _avg_tracks(figures: Column, count: Column) -> Column:
    return round_or_zero(F.try_divide(figures.cast("double"), count.cast("double")), 2)


def avg_track_count(movies: DataFrame, genres: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """``genre_id, avg_tracks``: mean search-result track count over the genre's
    title-matched pairs (no vote threshold, no de-duplication), two decimals, 0.0 when
    there is no pair."""
    figures = genre_pair_figures(movies, genres, soundtracks)
    return all_genres(genres).join(figures, "genre_id", "left").select(
        "genre_id", _avg_tracks(F.col("tracks_sum"), F.col("tracks_n")).alias("avg_tracks")
    )


def soundtrack_duration_by_genre(movies: DataFrame, genres: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """``genre_id, pairs, mean_duration_ms, max_duration_ms`` over title-matched pairs."""
    figures = genre_pair_figures(movies, genres, soundtracks)
    return all_genres(genres).join(figures, "genre_id", "left").select(
        "genre_id",
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        F.try_divide(F.col("duration_sum").cast("double"), F.col("duration_n").cast("double"))
        .alias("mean_duration_ms"),
        F.col("duration_max").cast("bigint").alias("max_duration_ms"),
    )


def title_credits(soundtracks: DataFrame) -> DataFrame:
    """``title_key, composer, credits``: credits per lower-cased title and composer."""
    return (
        keyed_soundtracks(soundtracks)
        .select("title_key", F.explode(credit_pieces("artists")).alias("composer"))
        .groupBy("title_key", "composer")
        .agg(F.count(F.lit(1)).alias("credits"))
    )


def composer_genre_credits(movies: DataFrame, genres: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """``genre_id, composer, credit_count`` over every title-matched pair: an artist
    string is split at each comma and stripped of spaces, every piece (empty too) is
    a credit, and a pair counts once per credit."""
    return (
        genre_title_counts(movies, genres)
        .join(title_credits(soundtracks), "title_key")
        .groupBy("genre_id", "composer")
        .agg(F.sum(F.col("movies") * F.col("credits")).cast("bigint").alias("credit_count"))
    )


def top_composers(movies: DataFrame, genres: DataFrame, soundtracks: DataFrame,
                  k: int = TOP_COMPOSERS) -> DataFrame:
    """Per genre, the ``k`` composers with the most credits, ties by code point."""
    credits = composer_genre_credits(movies, genres, soundtracks)
    order = [F.col("credit_count").desc(), F.col("composer").asc()]
    return top_k(credits, ["genre_id"], order, k, "rank").select(
        "genre_id", F.col("rank").cast("int"), "composer", "credit_count"
    )


def timeline_series(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """The timeline in long form for charting: complete years only, one row per
    (genre, year, metric) with the value as a double."""
    complete = genre_timeline(movies, genres).dropna()
    return complete.select(
        "genre_id",
        "release_year",
        F.col("movie_avg_rating").cast("double"),
        F.col("movie_avg_popularity").cast("double"),
        F.col("total_movie_counts").cast("double"),
    ).unpivot(
        ["genre_id", "release_year"],
        ["movie_avg_rating", "movie_avg_popularity", "total_movie_counts"],
        "metric",
        "value",
    )


GENRE_STATS_SQL = (
    q.with_ctes(q.GENRE_IDS, q.MOVIE_GENRES)
    + "SELECT g.genre_id, avg(vote_average) AS movie_avg_rating, avg(vote_count) AS movie_avg_votecount, "
    "avg(popularity) AS movie_avg_popularity, count(m.movie_id) AS total_movie_counts "
    "FROM genre_ids_ g LEFT JOIN movie_genres_ m USING (genre_id) GROUP BY g.genre_id"
)

GENRE_TIMELINE_SQL = (
    q.with_ctes(q.GENRE_IDS, q.MOVIE_GENRES)
    + f"SELECT genre_id, {q.strict_year('release_date')}::INT AS release_year, "
    "avg(vote_average) AS movie_avg_rating, avg(popularity) AS movie_avg_popularity, "
    "count(*) AS total_movie_counts FROM movie_genres_ WHERE release_date IS NOT NULL GROUP BY 1, 2"
)

_TOP_MOVIES_CTES = (
    q.GENRE_IDS,
    q.MOVIE_GENRES,
    q.SOUNDTRACKS,
    f"cands_ AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY genre_id ORDER BY "
    f"vote_average DESC NULLS LAST, movie_id) AS cr FROM movie_genres_ WHERE vote_count > {MIN_VOTES}) "
    f"WHERE cr <= {TOP_CANDIDATES})",
    "tpairs_ AS (SELECT c.genre_id, c.title, c.movie_id, c.vote_average, c.vote_count, s.* FROM cands_ c "
    f"JOIN soundtracks_ s ON {q.ulower('c.title')} = {q.ulower('s.movie_title')} "
    "WHERE c.vote_average IS NOT NULL AND c.vote_count IS NOT NULL AND s.album_id IS NOT NULL "
    "AND s.movie_title IS NOT NULL AND s.soundtrack_popularity IS NOT NULL AND s.total_tracks IS NOT NULL "
    "AND s.total_soundtrack_duration_ms IS NOT NULL AND s.artists IS NOT NULL)",
    "tfirst_ AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY genre_id, title ORDER BY "
    "vote_average DESC, movie_id, album_id) AS fr FROM tpairs_) WHERE fr = 1)",
    f"top_ AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY genre_id ORDER BY vote_average DESC, "
    f"movie_id)::INT AS rank FROM tfirst_) WHERE rank <= {TOP_MOVIES})",
)

TOP_MOVIES_SQL = q.with_ctes(*_TOP_MOVIES_CTES) + "SELECT " + ", ".join(TOP_MOVIE_COLUMNS) + " FROM top_"

_FIT_SQL = (
    "SELECT g.genre_id, count(t.movie_id) AS n_top, "
    "CASE WHEN count(t.movie_id) >= 2 AND min(vote_average) < max(vote_average) AND "
    "min(soundtrack_popularity) < max(soundtrack_popularity) THEN corr(soundtrack_popularity::DOUBLE, vote_average) END AS r, "
    "CASE WHEN count(t.movie_id) >= 2 AND min(vote_average) < max(vote_average) THEN "
    "regr_slope(soundtrack_popularity::DOUBLE, vote_average) END AS slope, "
    "CASE WHEN count(t.movie_id) >= 2 AND min(vote_average) < max(vote_average) THEN "
    "regr_intercept(soundtrack_popularity::DOUBLE, vote_average) END AS intercept "
    "FROM genre_ids_ g LEFT JOIN top_ t USING (genre_id) GROUP BY g.genre_id"
)

RATING_CORRELATION_SQL = (
    q.with_ctes(*_TOP_MOVIES_CTES, "fit_ AS (" + _FIT_SQL + ")") + "SELECT genre_id, n_top, r FROM fit_"
)

RATING_REGRESSION_SQL = (
    q.with_ctes(*_TOP_MOVIES_CTES, "fit_ AS (" + _FIT_SQL + ")")
    + "SELECT genre_id, n_top, slope, intercept FROM fit_"
)

_PAIRS_CTES = (q.GENRE_IDS, q.MOVIE_GENRES, q.SOUNDTRACKS, q.PAIRS)

AVG_TRACK_COUNT_SQL = (
    q.with_ctes(*_PAIRS_CTES)
    + "SELECT g.genre_id, coalesce(round(avg(p.total_tracks), 2), 0.0) AS avg_tracks "
    "FROM genre_ids_ g LEFT JOIN pairs_ p USING (genre_id) GROUP BY g.genre_id"
)

SOUNDTRACK_DURATION_BY_GENRE_SQL = (
    q.with_ctes(*_PAIRS_CTES)
    + "SELECT g.genre_id, count(p.album_id) AS pairs, avg(p.total_soundtrack_duration_ms) AS mean_duration_ms, "
    "max(p.total_soundtrack_duration_ms) AS max_duration_ms FROM genre_ids_ g LEFT JOIN pairs_ p "
    "USING (genre_id) GROUP BY g.genre_id"
)

COMPOSER_GENRE_CREDITS_SQL = (
    q.with_ctes(*_PAIRS_CTES, q.CREDITS)
    + "SELECT genre_id, composer, count(*) AS credit_count FROM credits_ GROUP BY 1, 2"
)

TOP_COMPOSERS_SQL = (
    q.with_ctes(*_PAIRS_CTES, q.CREDITS,
                "cc_ AS (SELECT genre_id, composer, count(*) AS credit_count FROM credits_ GROUP BY 1, 2)")
    + "SELECT genre_id, rank, composer, credit_count FROM (SELECT *, row_number() OVER (PARTITION BY genre_id "
    "ORDER BY credit_count DESC, composer COLLATE \"binary\")::INT AS rank FROM cc_) "
    f"WHERE rank <= {TOP_COMPOSERS}"
)

TIMELINE_SERIES_SQL = (
    "WITH t_ AS (" + GENRE_TIMELINE_SQL + ") "
    "SELECT genre_id, release_year, metric, value FROM ("
    "SELECT genre_id, release_year, 'movie_avg_rating' AS metric, movie_avg_rating::DOUBLE AS value, "
    "movie_avg_popularity, total_movie_counts FROM t_ UNION ALL "
    "SELECT genre_id, release_year, 'movie_avg_popularity', movie_avg_popularity::DOUBLE, movie_avg_rating, "
    "total_movie_counts FROM t_ UNION ALL "
    "SELECT genre_id, release_year, 'total_movie_counts', total_movie_counts::DOUBLE, movie_avg_rating, "
    "movie_avg_popularity FROM t_) "
    "WHERE release_year IS NOT NULL AND value IS NOT NULL AND movie_avg_popularity IS NOT NULL "
    "AND total_movie_counts IS NOT NULL"
)
