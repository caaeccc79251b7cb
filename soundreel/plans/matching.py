"""The title match between movies and soundtrack rows, and figures built on it.

Only ``movie_soundtrack_matches`` lists the pairs themselves (they are its result).
Every other figure reduces each side by lower-cased title first and joins the
per-title aggregates, which keeps a title shared by hundreds of movies to one row
per side and turns skewed keys into map-side combines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundreel.functions import credit_pieces, release_year, strict_date, title_key
from soundreel.operators import pearson_from_centred, split_hot_join, top_k
from soundreel.plans import sqlparts as q
from soundreel.plans.relations import (
    all_genres,
    genre_title_counts,
    keyed_soundtracks,
    movie_genres,
)

TOP_SOUNDTRACKS = 10
TOP_GENRE_ALBUMS = 5


def movie_soundtrack_matches(movies: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """Every (movie, soundtrack row) whose lower-cased titles are equal.

    The pairs are the result, so they are listed; a title held by a large share of
    the catalogue is joined map-side (see ``split_hot_join``) instead of landing in
    one task."""
    left = movies.select("movie_id", "title", "vote_average", title_key("title").alias("title_key")) \
        .filter(F.col("title_key").isNotNull())
    right = keyed_soundtracks(soundtracks).select(
        "album_id", "movie_title", "soundtrack_popularity", "total_tracks", "title_key"
    )
    return split_hot_join(left, right, "title_key", salt_from=["movie_id"]).select(
        "movie_id", "album_id", "title", "movie_title", "vote_average", "soundtrack_popularity",
        "total_tracks",
    )


def catalogue_title_keys(movies: DataFrame) -> DataFrame:
    """Distinct lower-cased non-null catalogue titles."""
    return movies.select(title_key("title").alias("title_key")).filter(
        F.col("title_key").isNotNull()).distinct()


def orphan_soundtracks(movies: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """Soundtrack rows whose title matches no catalogue movie."""
    return (
        keyed_soundtracks(soundtracks)
        .join(catalogue_title_keys(movies), "title_key", "left_anti")
        .select("album_id", "movie_title")
    )


def unmatched_movies(movies: DataFrame, genres: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """Per genre: movies, movies without any soundtrack match (null and empty titles
    included), and their share (null for a genre without movies)."""
    per_key = movie_genres(movies, genres, "title").groupBy(
        "genre_id", title_key("title").alias("title_key")
    ).agg(F.count(F.lit(1)).alias("n"))
    matched_keys = keyed_soundtracks(soundtracks).select("title_key").distinct() \
        .withColumn("matched", F.lit(True))
    per_genre = per_key.join(matched_keys, "title_key", "left").groupBy("genre_id").agg(
        F.sum("n").alias("movies"),
        F.sum(F.when(F.col("matched").isNull(), F.col("n")).otherwise(F.lit(0))).alias("unmatched"),
    )
    return all_genres(genres).join(per_genre, "genre_id", "left").select(
        "genre_id",
        F.coalesce("movies", F.lit(0)).cast("bigint").alias("movies"),
        F.coalesce("unmatched", F.lit(0)).cast("bigint").alias("unmatched"),
        F.try_divide(F.col("unmatched").cast("double"), F.col("movies").cast("double")).alias("unmatched_share"),
    )


def titles_multi_album(soundtracks: DataFrame) -> DataFrame:
    """Lower-cased soundtrack titles carried by two or more soundtrack rows."""
    return (
        keyed_soundtracks(soundtracks)
        .groupBy("title_key")
        .agg(F.count(F.lit(1)).alias("n_albums"), F.countDistinct("movie_title").alias("n_spellings"))
        .filter(F.col("n_albums") >= 2)
    )


def title_case_variants(movies: DataFrame) -> DataFrame:
    """Lower-cased catalogue titles spelled two or more ways: the spellings sorted by
    code point and the number of movies. Spellings are de-duplicated before they are
    gathered, so a title held by many movies contributes one entry per spelling."""
    spellings = movies.filter(F.col("title").isNotNull()).groupBy(
        title_key("title").alias("title_key"), "title"
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        spellings.groupBy("title_key")
        .agg(F.array_sort(F.collect_list("title")).alias("spellings"), F.sum("n").alias("movies"))
        .filter(F.size("spellings") >= 2)
        .select("title_key", "spellings", F.col("movies").cast("bigint"))
    )


def _genre_soundtracks(movies: DataFrame, genres: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """``genre_id, album_id, movie_title, soundtrack_popularity, matched_movies``: each
    soundtrack row matched by at least one movie of the genre."""
    return genre_title_counts(movies, genres).join(
        keyed_soundtracks(soundtracks), "title_key"
    ).select("genre_id", "album_id", "movie_title", "soundtrack_popularity",
             F.col("movies").alias("matched_movies"))


def top_soundtracks(movies: DataFrame, genres: DataFrame, soundtracks: DataFrame,
                    k: int = TOP_SOUNDTRACKS) -> DataFrame:
    """Per genre, the ``k`` most popular matched soundtrack rows (popularity known),
    ties by album id, with the number of the genre's movies each matches."""
    rows = _genre_soundtracks(movies, genres, soundtracks).filter(F.col("soundtrack_popularity").isNotNull())
    ranked = top_k(rows, ["genre_id"], [F.col("soundtrack_popularity").desc(), F.col("album_id").asc()], k)
    return ranked.select("genre_id", F.col("rank").cast("int"), "album_id", "movie_title",
                         "soundtrack_popularity", "matched_movies")


def genre_top_albums(movies: DataFrame, genres: DataFrame, soundtracks: DataFrame,
                     k: int = TOP_GENRE_ALBUMS) -> DataFrame:
    """Per genre, the ``k`` soundtrack albums matched to the most of its movies.

    An album stored under several titles matches the movies of each distinct title
    key; its ``movie_title`` is the smallest of its stored titles that match."""
    album_keys = keyed_soundtracks(soundtracks).select("album_id", "title_key", "movie_title").groupBy(
        "album_id", "title_key").agg(F.min("movie_title").alias("movie_title"))
    rows = genre_title_counts(movies, genres).join(album_keys, "title_key").groupBy("genre_id", "album_id").agg(
        F.min("movie_title").alias("movie_title"), F.sum("movies").cast("bigint").alias("matched_movies"))
    ranked = top_k(rows, ["genre_id"], [F.col("matched_movies").desc(), F.col("album_id").asc()], k)
    return ranked.select("genre_id", F.col("rank").cast("int"), "album_id", "movie_title", "matched_movies")


def yearly_soundtrack_trends(movies: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """Per strict release year of the movie: pairs, mean soundtrack popularity and
    mean track count over all title-matched pairs."""
    per_key = movies.filter(F.col("title").isNotNull()).groupBy(
        title_key("title").alias("title_key"), release_year("release_date").alias("release_year")
    ).agg(F.count(F.lit(1)).alias("m"))
    side = keyed_soundtracks(soundtracks).groupBy("title_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("soundtrack_popularity").alias("pop_sum"), F.count("soundtrack_popularity").alias("pop_n"),
        F.sum("total_tracks").alias("tracks_sum"), F.count("total_tracks").alias("tracks_n"),
    )
    m = F.col("m")
    return (
        per_key.join(side, "title_key")
        .groupBy("release_year")
        .agg(
            F.sum(m * F.col("rows")).alias("pairs"),
            F.sum(m * F.col("pop_sum")).alias("pop_sum"), F.sum(m * F.col("pop_n")).alias("pop_n"),
            F.sum(m * F.col("tracks_sum")).alias("tracks_sum"), F.sum(m * F.col("tracks_n")).alias("tracks_n"),
        )
        .select(
            "release_year",
            F.col("pairs").cast("bigint"),
            F.try_divide(F.col("pop_sum").cast("double"), F.col("pop_n").cast("double")).alias("mean_popularity"),
            F.try_divide(F.col("tracks_sum").cast("double"), F.col("tracks_n").cast("double")).alias("mean_tracks"),
        )
    )


def pair_rating_correlation(movies: DataFrame, genres: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """Per genre: ``n`` pairs with both rating and soundtrack popularity known, and the
    sample Pearson r of the two over them (null for n < 2 or a constant side).

    Each title key gives its number, mean and spread on either side. Sums about the
    genre's means follow from them without listing pairs, and without subtracting large
    sums from each other."""
    x, y = F.col("vote_average"), F.col("soundtrack_popularity").cast("double")
    side = lambda v, s: [F.count(v).alias(f"c{s}"), F.avg(v).alias(f"m{s}"), F.var_pop(v).alias(f"v{s}"),
                         F.min(v).alias(f"{s}_lo"), F.max(v).alias(f"{s}_hi")]
    left = (
        movie_genres(movies, genres, "title", "vote_average")
        .filter(F.col("title").isNotNull() & x.isNotNull())
        .groupBy("genre_id", title_key("title").alias("title_key")).agg(*side(x, "x"))
    )
    right = keyed_soundtracks(soundtracks).filter(y.isNotNull()).groupBy("title_key").agg(*side(y, "y"))
    titles = left.join(right, "title_key").withColumn("w", F.col("cx") * F.col("cy"))
    means = titles.groupBy("genre_id").agg(
        F.sum("w").alias("n"),
        (F.sum(F.col("w") * F.col("mx")) / F.sum("w")).alias("gx"),
        (F.sum(F.col("w") * F.col("my")) / F.sum("w")).alias("gy"),
    )
    dx, dy = F.col("mx") - F.col("gx"), F.col("my") - F.col("gy")
    per_genre = titles.join(means, "genre_id").groupBy("genre_id").agg(
        F.max("n").alias("n"),
        F.sum(F.col("w") * (F.col("vx") + dx * dx)).alias("sxx"),
        F.sum(F.col("w") * (F.col("vy") + dy * dy)).alias("syy"),
        F.sum(F.col("w") * dx * dy).alias("sxy"),
        F.min("x_lo").alias("x_lo"), F.max("x_hi").alias("x_hi"),
        F.min("y_lo").alias("y_lo"), F.max("y_hi").alias("y_hi"),
    )
    r = pearson_from_centred(F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy"),
                             F.col("x_lo") < F.col("x_hi"), F.col("y_lo") < F.col("y_hi"))
    return all_genres(genres).join(per_genre.select("genre_id", "n", r.alias("r")), "genre_id", "left") \
        .select("genre_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "r")


def soundtrack_credits(soundtracks: DataFrame) -> DataFrame:
    """``composer``: one row per credit of every soundtrack row."""
    return soundtracks.select(F.explode(credit_pieces("artists")).alias("composer"))


def composer_profiles(soundtracks: DataFrame) -> DataFrame:
    """Per composer over all soundtrack rows: rows crediting them, credits, mean
    popularity of those rows and distinct lower-cased titles among them."""
    # Repeats within a row are counted in its list, so only the final aggregate shuffles.
    times = F.transform(F.array_distinct("pieces"), lambda c: F.struct(
        c.alias("composer"), F.size(F.filter("pieces", lambda p: p == c)).alias("credits")))
    per_row = (
        keyed_soundtracks(soundtracks)
        .select("title_key", "soundtrack_popularity", credit_pieces("artists").alias("pieces"))
        .select("title_key", "soundtrack_popularity", F.inline(times))
    )
    return per_row.groupBy("composer").agg(
        F.count(F.lit(1)).alias("n_albums"),
        F.sum("credits").cast("bigint").alias("credits"),
        F.avg("soundtrack_popularity").alias("mean_popularity"),
        F.countDistinct("title_key").alias("n_titles"),
    )


def approx_top_composers(soundtracks: DataFrame, keep_share: float = 0.005) -> DataFrame:
    """Heavy hitters among credited composers: every composer holding at least
    ``keep_share`` of all credits, with its credit count.

    Counts are exact (a map-side combined aggregate), so the answer sits inside any
    error budget; the cut at ``keep_share`` keeps everything at 1% and above and
    nothing under 0.25% of all credits."""
    counts = soundtrack_credits(soundtracks).groupBy("composer").agg(F.count(F.lit(1)).alias("approx_credits"))
    total = counts.select(F.sum("approx_credits")).scalar()
    return counts.filter(F.col("approx_credits") >= total * F.lit(keep_share))


def approx_distinct_titles(movies: DataFrame, genres: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per genre, a HyperLogLog++ estimate of distinct lower-cased non-null titles."""
    est = movie_genres(movies, genres, "title").filter(F.col("title").isNotNull()).groupBy("genre_id").agg(
        F.approx_count_distinct(title_key("title"), rsd).alias("approx_titles")
    )
    return all_genres(genres).join(est, "genre_id", "left").select(
        "genre_id", F.coalesce("approx_titles", F.lit(0)).cast("bigint").alias("approx_titles")
    )


def approx_rating_quantiles(movies: DataFrame, genres: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per genre with ratings, approximate quartiles of the rating (rank error at most
    n / ``accuracy``)."""
    qs = F.percentile_approx("vote_average", [0.25, 0.5, 0.75], accuracy)
    return (
        movie_genres(movies, genres, "vote_average")
        .filter(F.col("vote_average").isNotNull())
        .groupBy("genre_id").agg(qs.alias("q"))
        .select("genre_id", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
    )


_ST = (q.SOUNDTRACKS,)

MOVIE_SOUNDTRACK_MATCHES_SQL = (
    q.with_ctes(*_ST)
    + "SELECT m.movie_id, s.album_id, m.title, s.movie_title, m.vote_average, s.soundtrack_popularity, "
    f"s.total_tracks FROM movies m JOIN soundtracks_ s ON {q.ulower('m.title')} = {q.ulower('s.movie_title')}"
)

ORPHAN_SOUNDTRACKS_SQL = (
    q.with_ctes(*_ST)
    + "SELECT album_id, movie_title FROM soundtracks_ s WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE "
    f"{q.ulower('m.title')} = {q.ulower('s.movie_title')})"
)

UNMATCHED_MOVIES_SQL = (
    q.with_ctes(q.GENRE_IDS, q.MOVIE_GENRES, *_ST,
                f"keys_ AS (SELECT DISTINCT {q.ulower('movie_title')} AS k FROM soundtracks_)")
    + "SELECT g.genre_id, count(m.movie_id) AS movies, count(m.movie_id) FILTER (WHERE "
    f"{q.ulower('m.title')} IS NULL OR {q.ulower('m.title')} NOT IN (SELECT k FROM keys_)) AS unmatched, "
    "CASE WHEN count(m.movie_id) > 0 THEN (count(m.movie_id) FILTER (WHERE "
    f"{q.ulower('m.title')} IS NULL OR {q.ulower('m.title')} NOT IN (SELECT k FROM keys_)))::DOUBLE / count(m.movie_id) END "
    "AS unmatched_share FROM genre_ids_ g LEFT JOIN movie_genres_ m USING (genre_id) GROUP BY g.genre_id"
)

TITLES_MULTI_ALBUM_SQL = (
    q.with_ctes(*_ST)
    + f"SELECT {q.ulower('movie_title')} AS title_key, count(*) AS n_albums, count(DISTINCT movie_title) AS n_spellings "
    "FROM soundtracks_ GROUP BY 1 HAVING count(*) >= 2"
)

TITLE_CASE_VARIANTS_SQL = (
    f"SELECT {q.ulower('title')} AS title_key, list_sort(list(DISTINCT title)) AS spellings, count(*) AS movies "
    "FROM movies WHERE title IS NOT NULL GROUP BY 1 HAVING count(DISTINCT title) >= 2"
)

_GENRE_SOUNDTRACK_CTES = (
    q.GENRE_IDS, q.MOVIE_GENRES, *_ST,
    f"gk_ AS (SELECT genre_id, {q.ulower('title')} AS k, count(*) AS matched_movies FROM movie_genres_ "
    "WHERE title IS NOT NULL GROUP BY 1, 2)",
    f"gs_ AS (SELECT gk_.genre_id, s.album_id, s.movie_title, s.soundtrack_popularity, gk_.matched_movies "
    f"FROM gk_ JOIN soundtracks_ s ON gk_.k = {q.ulower('s.movie_title')})",
)

TOP_SOUNDTRACKS_SQL = (
    q.with_ctes(*_GENRE_SOUNDTRACK_CTES)
    + "SELECT genre_id, rank, album_id, movie_title, soundtrack_popularity, matched_movies FROM (SELECT *, "
    "row_number() OVER (PARTITION BY genre_id ORDER BY soundtrack_popularity DESC, album_id COLLATE \"binary\")::INT AS rank "
    f"FROM gs_ WHERE soundtrack_popularity IS NOT NULL) WHERE rank <= {TOP_SOUNDTRACKS}"
)

GENRE_TOP_ALBUMS_SQL = (
    q.with_ctes(q.GENRE_IDS, q.MOVIE_GENRES, *_ST,
                f"ak_ AS (SELECT DISTINCT album_id, {q.ulower('movie_title')} AS k, movie_title FROM soundtracks_)",
                f"ga_ AS (SELECT m.genre_id, ak_.album_id, min(ak_.movie_title) AS movie_title, "
                f"count(DISTINCT m.movie_id) AS matched_movies FROM movie_genres_ m JOIN ak_ "
                f"ON {q.ulower('m.title')} = ak_.k GROUP BY 1, 2)")
    + "SELECT genre_id, rank, album_id, movie_title, matched_movies FROM (SELECT *, "
    "row_number() OVER (PARTITION BY genre_id ORDER BY matched_movies DESC, album_id COLLATE \"binary\")::INT AS rank "
    f"FROM ga_) WHERE rank <= {TOP_GENRE_ALBUMS}"
)

YEARLY_SOUNDTRACK_TRENDS_SQL = (
    q.with_ctes(*_ST)
    + f"SELECT {q.strict_year('m.release_date')}::INT AS release_year, count(*) AS pairs, "
    "avg(s.soundtrack_popularity) AS mean_popularity, avg(s.total_tracks) AS mean_tracks FROM movies m "
    f"JOIN soundtracks_ s ON {q.ulower('m.title')} = {q.ulower('s.movie_title')} GROUP BY 1"
)

PAIR_RATING_CORRELATION_SQL = (
    q.with_ctes(q.GENRE_IDS, q.MOVIE_GENRES, *_ST, q.PAIRS)
    + "SELECT g.genre_id, count(p.movie_id) AS n, CASE WHEN count(p.movie_id) >= 2 AND min(p.vote_average) < "
    "max(p.vote_average) AND min(p.soundtrack_popularity) < max(p.soundtrack_popularity) THEN "
    "corr(p.vote_average, p.soundtrack_popularity::DOUBLE) END AS r FROM genre_ids_ g LEFT JOIN "
    "(SELECT * FROM pairs_ WHERE vote_average IS NOT NULL AND soundtrack_popularity IS NOT NULL) p "
    "USING (genre_id) GROUP BY g.genre_id"
)

COMPOSER_PROFILES_SQL = (
    q.with_ctes(*_ST, "c_ AS (SELECT rid, movie_title, soundtrack_popularity, "
                "trim(unnest(string_split(artists, ',')), ' ') AS composer FROM "
                "(SELECT *, row_number() OVER () AS rid FROM soundtracks_))",
                "r_ AS (SELECT composer, rid, count(*) AS credits, any_value(soundtrack_popularity) AS pop, "
                f"any_value({q.ulower('movie_title')}) AS k FROM c_ GROUP BY 1, 2)")
    + "SELECT composer, count(*) AS n_albums, sum(credits)::BIGINT AS credits, avg(pop) AS mean_popularity, "
    "count(DISTINCT k) AS n_titles FROM r_ GROUP BY composer"
)


def _pairs_by_album_field(movies: DataFrame, genres: DataFrame, albums: DataFrame, field: str,
                          name: str) -> DataFrame:
    """``genre_id, <name>, pairs``: title-matched (movie, albums row) pairs per genre
    and value of an album-details field, from per-title counts of each side."""
    side = albums.select(title_key("movie_title").alias("title_key"),
                         F.col(f"album_details.{field}").alias(name)).groupBy("title_key", name).agg(
        F.count(F.lit(1)).alias("rows"))
    return (
        genre_title_counts(movies, genres).join(side, "title_key")
        .groupBy("genre_id", name)
        .agg(F.sum(F.col("movies") * F.col("rows")).cast("bigint").alias("pairs"))
    )


def album_type_mix(movies: DataFrame, genres: DataFrame, albums: DataFrame) -> DataFrame:
    """Per genre and album type (album, single, compilation…), the number of
    title-matched movie and album pairs."""
    return _pairs_by_album_field(movies, genres, albums, "type", "album_type")


def label_share_by_genre(movies: DataFrame, genres: DataFrame, albums: DataFrame) -> DataFrame:
    """Per genre and record label, the title-matched pairs and their share of the
    genre's pairs (a null label is its own group)."""
    per_label = _pairs_by_album_field(movies, genres, albums, "label", "label")
    totals = per_label.groupBy("genre_id").agg(F.sum("pairs").alias("genre_pairs"))
    return per_label.join(totals, "genre_id").select(
        "genre_id", "label", "pairs", (F.col("pairs") / F.col("genre_pairs")).alias("share"))


_ALBUM_PAIRS_CTES = (
    q.GENRE_IDS, q.MOVIE_GENRES,
    f"ap_ AS (SELECT m.genre_id, a.album_details.type AS album_type, a.album_details.label AS label "
    f"FROM movie_genres_ m JOIN albums a ON {q.ulower('m.title')} = {q.ulower('a.movie_title')})",
)

ALBUM_TYPE_MIX_SQL = (
    q.with_ctes(*_ALBUM_PAIRS_CTES)
    + "SELECT genre_id, album_type, count(*) AS pairs FROM ap_ GROUP BY 1, 2"
)

LABEL_SHARE_BY_GENRE_SQL = (
    q.with_ctes(*_ALBUM_PAIRS_CTES)
    + "SELECT genre_id, label, count(*) AS pairs, count(*) / sum(count(*)) OVER (PARTITION BY genre_id) AS share "
    "FROM ap_ GROUP BY 1, 2"
)


def soundtrack_release_lag(movies: DataFrame, genres: DataFrame, albums: DataFrame) -> DataFrame:
    """Per genre, over title-matched (movie, albums row) pairs whose movie and album
    release dates both parse strictly: ``pairs`` and the mean, smallest and largest
    number of days from the movie's release to the album's.

    Each side is reduced per title key to counts, day sums and extremes: over a key's
    m x n pairs the lags sum to m * sum(album days) - n * sum(movie days), the smallest
    lag is min(album) - max(movie) and the largest max(album) - min(movie)."""
    epoch = F.lit("1970-01-01").cast("date")
    mday = F.datediff(strict_date("release_date"), epoch)
    left = (
        movie_genres(movies, genres, "title", "release_date")
        .filter(F.col("title").isNotNull())
        .withColumn("d", mday).filter(F.col("d").isNotNull())
        .groupBy("genre_id", title_key("title").alias("title_key"))
        .agg(F.count(F.lit(1)).alias("m"), F.sum("d").alias("m_sum"), F.min("d").alias("m_lo"), F.max("d").alias("m_hi"))
    )
    aday = F.datediff(strict_date("album_details.release_date"), epoch)
    right = (
        albums.select(title_key("movie_title").alias("title_key"), aday.alias("d"))
        .filter(F.col("d").isNotNull())
        .groupBy("title_key")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("d").alias("a_sum"), F.min("d").alias("a_lo"), F.max("d").alias("a_hi"))
    )
    per_genre = left.join(right, "title_key").groupBy("genre_id").agg(
        F.sum(F.col("m") * F.col("n")).alias("pairs"),
        F.sum(F.col("m") * F.col("a_sum") - F.col("n") * F.col("m_sum")).alias("lag_sum"),
        F.min(F.col("a_lo") - F.col("m_hi")).alias("min_lag_days"),
        F.max(F.col("a_hi") - F.col("m_lo")).alias("max_lag_days"),
    )
    return all_genres(genres).join(per_genre, "genre_id", "left").select(
        "genre_id",
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        F.try_divide(F.col("lag_sum").cast("double"), F.col("pairs").cast("double")).alias("mean_lag_days"),
        F.col("min_lag_days").cast("int"),
        F.col("max_lag_days").cast("int"),
    )


def _strict_days(expr: str) -> str:
    return (f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({expr}, '%Y-%m-%d')::DATE END)")


SOUNDTRACK_RELEASE_LAG_SQL = (
    q.with_ctes(q.GENRE_IDS, q.MOVIE_GENRES,
                f"lag_ AS (SELECT m.genre_id, {_strict_days('a.album_details.release_date')} - "
                f"{_strict_days('m.release_date')} AS lag FROM movie_genres_ m JOIN albums a "
                f"ON {q.ulower('m.title')} = {q.ulower('a.movie_title')} "
                f"WHERE {_strict_days('a.album_details.release_date')} IS NOT NULL "
                f"AND {_strict_days('m.release_date')} IS NOT NULL)")
    + "SELECT g.genre_id, count(l.lag) AS pairs, avg(l.lag) AS mean_lag_days, min(l.lag)::INT AS min_lag_days, "
    "max(l.lag)::INT AS max_lag_days FROM genre_ids_ g LEFT JOIN lag_ l USING (genre_id) GROUP BY g.genre_id"
)
