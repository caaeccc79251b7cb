"""The building blocks of the queries, each runnable on its own over whole tables.

Every function takes ``(spark, root)`` like the jobs in ``soundreel.jobs`` and runs one
scan, predicate, join, aggregate, ordering or column function exactly as the queries
use it, so a step can be inspected, timed or tested in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundreel.functions import (
    artist_list,
    artist_names_json,
    coerce_numeric,
    credit_pieces,
    release_year,
    search_query,
    title_key,
    total_duration,
    with_default,
)
from soundreel.plans import analytics, genres, ingest, sqlparts
from soundreel.plans.relations import genre_entries, keyed_soundtracks, movie_genres, soundtrack_rows
from soundreel.sources import Catalog, append_rows, new_run_dir, read_published, scan_projected, table_path

# The default enrichment slice: positions 10,000 to 12,999 of the hit id list.
SLICE_START = 10_000
SLICE_STOP = 13_000


def _cat(spark: SparkSession, root: str) -> Catalog:
    return Catalog(spark, root)


# Scans and sinks.

def scan_collection_inferred(spark: SparkSession, root: str) -> DataFrame:
    """The current albums read without a declared schema: the source infers it."""
    return read_published(spark, table_path(root, "albums"))


def scan_projected_titles(spark: SparkSession, root: str) -> DataFrame:
    """Movies in the default date range, projected to title and release date; both
    the predicate and the projection reach the Parquet reader."""
    predicate = F.col("release_date").between(F.lit(ingest.DEFAULT_START), F.lit(ingest.DEFAULT_END))
    return scan_projected(_cat(spark, root).movies, predicate, include=["title", "release_date"])


def sink_append(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the soundtrack rows to a table and return the table; appending the
    same rows again would store them twice."""
    target = out or f"{new_run_dir(spark, 'sink_append')}/soundtracks"
    rows = soundtrack_rows(_cat(spark, root).albums)
    append_rows(rows, target)
    return spark.read.schema(rows.schema).parquet(target)


# Projections and predicates.

def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """The columns the top-movie candidates carry, with the join key derived."""
    m = _cat(spark, root).movies
    return m.select("movie_id", "title", "vote_average", "vote_count", title_key("title").alias("title_key"))


def filter_genre(spark: SparkSession, root: str) -> DataFrame:
    """``movie_id, genre_id``: membership, a repeated id counted once, a null list in no genre."""
    c = _cat(spark, root)
    return movie_genres(c.movies, c.genres, "movie_id")


def filter_name(spark: SparkSession, root: str, name: str = genres.DEFAULT_GENRE_NAME) -> DataFrame:
    """Genre entries whose name equals ``name`` ignoring case."""
    return genre_entries(_cat(spark, root).genres).filter(F.lower("genre_name") == F.lower(F.lit(name)))


def filter_votes(spark: SparkSession, root: str, min_votes: int = analytics.MIN_VOTES) -> DataFrame:
    """Movie-genre rows with strictly more than ``min_votes`` votes."""
    c = _cat(spark, root)
    return movie_genres(c.movies, c.genres, "movie_id", "vote_count").filter(F.col("vote_count") > min_votes)


def filter_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Movies with a release date, the timeline's input."""
    return _cat(spark, root).movies.filter(F.col("release_date").isNotNull()).select("movie_id", "release_date")


def filter_has_title(spark: SparkSession, root: str) -> DataFrame:
    """Movies whose title is neither null nor empty (whitespace stays)."""
    return _cat(spark, root).movies.filter(F.col("title") != F.lit("")).select("movie_id", "title")


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Candidate-soundtrack pairs with no null rating, vote count or soundtrack field."""
    c = _cat(spark, root)
    cands = analytics.top_movie_candidates(c.movies, c.genres)
    return analytics.complete_pairs(analytics.candidate_pairs(cands, soundtrack_rows(c.albums)))


def album_info(spark: SparkSession, root: str) -> DataFrame:
    """Every hit's search result reshaped to the stored album summary."""
    hits = _cat(spark, root).album_hits
    return hits.select("hit_id", ingest.album_info(F.col("raw_data")).alias("album_info"))


# Joins.

def join_title_left(spark: SparkSession, root: str) -> DataFrame:
    """Top-movie candidates with their soundtrack rows, unmatched candidates kept."""
    c = _cat(spark, root)
    cands = analytics.top_movie_candidates(c.movies, c.genres).withColumn("title_key", title_key("title"))
    return cands.join(keyed_soundtracks(soundtrack_rows(c.albums)), "title_key", "left")


def join_title_semi(spark: SparkSession, root: str) -> DataFrame:
    """Soundtrack rows whose title is among some genre's top-movie candidates."""
    c = _cat(spark, root)
    keys = analytics.top_movie_candidates(c.movies, c.genres).select(title_key("title").alias("title_key"))
    return keyed_soundtracks(soundtrack_rows(c.albums)).join(keys, "title_key", "left_semi")


def join_first_hit(spark: SparkSession, root: str) -> DataFrame:
    """Each album id with its first stored hit by batch and sequence."""
    return ingest.first_hits(_cat(spark, root).album_hits)


def join_missing_ids(spark: SparkSession, root: str) -> DataFrame:
    """Album ids with landed details that no stored hit has: requested ids the
    enrichment would skip and report."""
    c = _cat(spark, root)
    requested = c.album_responses.select(F.col("id").alias("album_id")).distinct()
    return requested.join(ingest.first_hits(c.album_hits), "album_id", "left_anti")


def join_search(spark: SparkSession, root: str) -> DataFrame:
    """Every title with its landed search answer, if any."""
    c = _cat(spark, root)
    titles = scan_projected(c.movies, F.col("title") != "", ["movie_id", "title", "release_date"]).withColumn("query", search_query("title"))
    answers = c.search_responses.groupBy("query").agg(
        F.any_value("error").alias("error"), F.any_value(F.size("albums.items")).alias("items")
    )
    return titles.join(answers, "query", "left")


def join_details(spark: SparkSession, root: str) -> DataFrame:
    """Each first hit with whether landed details exist for its album."""
    c = _cat(spark, root)
    details = ingest.unique_details(c.album_responses).select(F.col("id").alias("album_id"), F.lit(True).alias("landed"))
    return ingest.first_hits(c.album_hits).select("album_id", "search_term").join(details, "album_id", "left") \
        .withColumn("landed", F.coalesce("landed", F.lit(False)))


# Aggregates.

def agg_global(spark: SparkSession, root: str) -> DataFrame:
    """One row: mean rating, vote count and popularity, and the number of movies."""
    m = _cat(spark, root).movies
    return m.agg(F.avg("vote_average").alias("movie_avg_rating"), F.avg("vote_count").alias("movie_avg_votecount"),
                 F.avg("popularity").alias("movie_avg_popularity"), F.count(F.lit(1)).alias("total_movie_counts"))


def agg_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Means and counts per strict release year over the whole catalogue."""
    m = _cat(spark, root).movies.filter(F.col("release_date").isNotNull())
    return m.groupBy(release_year("release_date").alias("release_year")).agg(
        F.avg("vote_average").alias("movie_avg_rating"), F.avg("popularity").alias("movie_avg_popularity"),
        F.count(F.lit(1)).alias("total_movie_counts"))


def agg_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Credits per composer over all soundtrack rows."""
    rows = soundtrack_rows(_cat(spark, root).albums)
    return rows.select(F.explode(credit_pieces("artists")).alias("composer")).groupBy("composer").count()


def agg_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct genre names, exact comparison."""
    return genre_entries(_cat(spark, root).genres).select("genre_name").distinct()


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """Per genre and exact title, the first complete candidate pair."""
    c = _cat(spark, root)
    cands = analytics.top_movie_candidates(c.movies, c.genres)
    pairs = analytics.complete_pairs(analytics.candidate_pairs(cands, soundtrack_rows(c.albums)))
    return analytics.first_pair_per_title(pairs)


def variance_guard(spark: SparkSession, root: str) -> DataFrame:
    """Per genre over the top movies: sample deviations of rating and soundtrack
    popularity, and whether both sides vary (the condition for reporting r)."""
    c = _cat(spark, root)
    top = analytics.top_movies(c.movies, c.genres, soundtrack_rows(c.albums))
    y = F.col("soundtrack_popularity").cast("double")
    return top.groupBy("genre_id").agg(
        F.stddev_samp("vote_average").alias("rating_sd"), F.stddev_samp(y).alias("popularity_sd"),
        ((F.min("vote_average") < F.max("vote_average")) & (F.min(y) < F.max(y))).alias("varies"))


# Orderings and limits.

def sort_ascending(spark: SparkSession, root: str) -> DataFrame:
    """The genre timeline ordered by genre and year, the null year first."""
    c = _cat(spark, root)
    return analytics.genre_timeline(c.movies, c.genres).orderBy(F.col("genre_id"), F.col("release_year").asc_nulls_first())


def top_k_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Per genre, the 25 best-rated movies with more than 10,000 votes."""
    c = _cat(spark, root)
    return analytics.top_movie_candidates(c.movies, c.genres)


def slice_batch(spark: SparkSession, root: str, start: int = SLICE_START, stop: int = SLICE_STOP) -> DataFrame:
    """Hit album ids at positions ``[start, stop)`` of the insertion-ordered list."""
    return ingest.album_id_slice(_cat(spark, root).album_hits, start, stop)


def first_match(spark: SparkSession, root: str) -> DataFrame:
    """The first item of every successful landed search answer."""
    return ingest.landed_first_albums(_cat(spark, root).search_responses).select(
        "query", F.col("album.id").alias("album_id"))


# Column functions.

def title_key_of_titles(spark: SparkSession, root: str) -> DataFrame:
    return _cat(spark, root).movies.select("movie_id", "title", title_key("title").alias("title_key"))


def split_credits(spark: SparkSession, root: str) -> DataFrame:
    rows = soundtrack_rows(_cat(spark, root).albums)
    return rows.select("album_id", F.explode(credit_pieces("artists")).alias("composer"))


def explode_genres(spark: SparkSession, root: str) -> DataFrame:
    return genre_entries(_cat(spark, root).genres)


def release_year_of_movies(spark: SparkSession, root: str) -> DataFrame:
    m = _cat(spark, root).movies
    return m.select("movie_id", "release_date", release_year("release_date").alias("release_year"))


def search_query_of_titles(spark: SparkSession, root: str) -> DataFrame:
    return _cat(spark, root).movies.filter(F.col("title") != "").select("movie_id", search_query("title").alias("query"))


def artist_list_of_hits(spark: SparkSession, root: str) -> DataFrame:
    return _cat(spark, root).album_hits.select("hit_id", artist_list("raw_data.artists").alias("artists"))


def total_duration_of_albums(spark: SparkSession, root: str) -> DataFrame:
    a = _cat(spark, root).albums
    return a.select(F.col("album_info.album_id").alias("album_id"),
                    total_duration("album_details.tracks.items").alias("total_duration_ms"))


def artist_names_of_details(spark: SparkSession, root: str) -> DataFrame:
    """The details' artist list serialized to JSON and read back through the untyped
    path, as a collection with mixed artist shapes would be."""
    a = _cat(spark, root).albums
    return a.select(F.col("album_info.album_id").alias("album_id"),
                    artist_names_json(F.to_json("album_details.artists")).alias("artists"))


def nested_defaults(spark: SparkSession, root: str) -> DataFrame:
    h = _cat(spark, root).album_hits
    return h.select("hit_id", with_default("search_term", ingest.UNKNOWN_TITLE).alias("movie_title"),
                    F.try_element_at("raw_data.external_urls", F.lit("spotify")).alias("spotify_url"))


def coerce_numeric_years(spark: SparkSession, root: str) -> DataFrame:
    c = _cat(spark, root)
    t = analytics.genre_timeline(c.movies, c.genres)
    return t.select("genre_id", coerce_numeric(F.col("release_year").cast("string")).alias("year"),
                    "movie_avg_rating")


# DuckDB reference SQL of the steps whose result it can state, over the same tables.

FILTER_GENRE_SQL = (
    "WITH ids AS (SELECT DISTINCT g.id AS genre_id FROM (SELECT unnest(genres) AS g FROM genres)) "
    "SELECT m.genre_id, m.movie_id FROM (SELECT movie_id, unnest(list_distinct(genre_ids)) AS genre_id FROM movies) m "
    "JOIN ids USING (genre_id)"
)

FILTER_VOTES_SQL = (
    "WITH ids AS (SELECT DISTINCT g.id AS genre_id FROM (SELECT unnest(genres) AS g FROM genres)) "
    "SELECT m.genre_id, m.movie_id, m.vote_count FROM (SELECT movie_id, vote_count, "
    "unnest(list_distinct(genre_ids)) AS genre_id FROM movies) m JOIN ids USING (genre_id) "
    f"WHERE m.vote_count > {analytics.MIN_VOTES}"
)

FILTER_NOT_NULL_SQL = "SELECT movie_id, release_date FROM movies WHERE release_date IS NOT NULL"

FILTER_HAS_TITLE_SQL = "SELECT movie_id, title FROM movies WHERE title <> ''"

AGG_GLOBAL_SQL = (
    "SELECT avg(vote_average) AS movie_avg_rating, avg(vote_count) AS movie_avg_votecount, "
    "avg(popularity) AS movie_avg_popularity, count(*) AS total_movie_counts FROM movies"
)

AGG_BY_YEAR_SQL = (
    "SELECT CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN "
    "year(try_strptime(release_date, '%Y-%m-%d')) END::INT AS release_year, avg(vote_average) AS movie_avg_rating, "
    "avg(popularity) AS movie_avg_popularity, count(*) AS total_movie_counts FROM movies "
    "WHERE release_date IS NOT NULL GROUP BY 1"
)

AGG_DISTINCT_SQL = "SELECT DISTINCT g.name AS genre_name FROM (SELECT unnest(genres) AS g FROM genres)"

EXPLODE_GENRES_SQL = (
    "SELECT doc_id, (pos - 1)::INT AS pos, g.id AS genre_id, g.name AS genre_name FROM "
    "(SELECT doc_id, unnest(genres) AS g, generate_subscripts(genres, 1) AS pos FROM genres)"
)

RELEASE_YEAR_SQL = (
    "SELECT movie_id, release_date, CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN year(try_strptime(release_date, '%Y-%m-%d')) END::INT AS release_year FROM movies"
)

SEARCH_QUERY_SQL = (
    "SELECT movie_id, title || 'Movie Sound Track' AS query FROM movies WHERE title <> ''"
)

TOTAL_DURATION_SQL = (
    "SELECT album_info.album_id AS album_id, coalesce(list_sum(list_transform(album_details.tracks.items, "
    "lambda t: coalesce(t.duration_ms, 0))), 0)::BIGINT AS total_duration_ms FROM albums"
)

FIRST_MATCH_SQL = (
    "SELECT DISTINCT query, albums.items[1].id AS album_id FROM search_responses "
    "WHERE error IS NULL AND len(albums.items) > 0"
)

JOIN_MISSING_IDS_SQL = (
    "SELECT DISTINCT id AS album_id FROM album_responses WHERE id NOT IN (SELECT raw_data.id FROM album_hits)"
)

SLICE_BATCH_SQL = (
    "SELECT * FROM (SELECT (row_number() OVER (ORDER BY batch_id, hit_seq) - 1)::BIGINT AS position, batch_id, "
    "hit_seq, raw_data.id AS album_id FROM album_hits) "
    f"WHERE position >= {SLICE_START} AND position < {SLICE_STOP}"
)

TOP_K_SQL = (
    "WITH ids AS (SELECT DISTINCT g.id AS genre_id FROM (SELECT unnest(genres) AS g FROM genres)), "
    "mg AS (SELECT m.* FROM (SELECT movie_id, title, vote_average, vote_count, "
    "unnest(list_distinct(genre_ids)) AS genre_id FROM movies) m JOIN ids USING (genre_id)) "
    "SELECT genre_id, movie_id, title, vote_average, vote_count, candidate_rank FROM (SELECT *, row_number() OVER "
    "(PARTITION BY genre_id ORDER BY vote_average DESC NULLS LAST, movie_id)::INT AS candidate_rank FROM mg "
    f"WHERE vote_count > {analytics.MIN_VOTES}) WHERE candidate_rank <= {analytics.TOP_CANDIDATES}"
)

AGG_FREQUENCY_SQL = (
    sqlparts.with_ctes(sqlparts.SOUNDTRACKS)
    + "SELECT composer, count(*) AS count FROM (SELECT trim(unnest(string_split(artists, ',')), ' ') AS composer "
    "FROM soundtracks_) GROUP BY composer"
)

SPLIT_CREDITS_SQL = (
    sqlparts.with_ctes(sqlparts.SOUNDTRACKS)
    + "SELECT album_id, trim(unnest(string_split(artists, ',')), ' ') AS composer FROM soundtracks_"
)

_CANDIDATES = analytics._TOP_MOVIES_CTES

VARIANCE_GUARD_SQL = (
    sqlparts.with_ctes(*_CANDIDATES)
    + "SELECT genre_id, stddev_samp(vote_average) AS rating_sd, stddev_samp(soundtrack_popularity::DOUBLE) AS "
    "popularity_sd, (min(vote_average) < max(vote_average) AND min(soundtrack_popularity) < "
    "max(soundtrack_popularity)) AS varies FROM top_ GROUP BY genre_id"
)

JOIN_TITLE_SEMI_SQL = (
    sqlparts.with_ctes(*_CANDIDATES)
    + f"SELECT {sqlparts.ulower('movie_title')} AS title_key, album_id, movie_title, soundtrack_popularity, "
    "total_tracks, total_soundtrack_duration_ms, artists FROM soundtracks_ "
    f"WHERE {sqlparts.ulower('movie_title')} IN (SELECT {sqlparts.ulower('title')} FROM cands_)"
)

JOIN_TITLE_LEFT_SQL = (
    sqlparts.with_ctes(*_CANDIDATES)
    + f"SELECT {sqlparts.ulower('c.title')} AS title_key, c.genre_id, c.movie_id, c.title, c.vote_average, "
    "c.vote_count, c.cr::INT AS candidate_rank, s.album_id, s.movie_title, s.soundtrack_popularity, s.total_tracks, "
    "s.total_soundtrack_duration_ms, s.artists FROM cands_ c LEFT JOIN soundtracks_ s "
    f"ON {sqlparts.ulower('c.title')} = {sqlparts.ulower('s.movie_title')}"
)

DEDUP_KEEP_FIRST_SQL = (
    sqlparts.with_ctes(*_CANDIDATES)
    + "SELECT genre_id, title, movie_id, vote_average, vote_count, album_id, movie_title, soundtrack_popularity, "
    "total_tracks, total_soundtrack_duration_ms, artists FROM tfirst_"
)

PROJECT_COLUMNS_SQL = (
    f"SELECT movie_id, title, vote_average, vote_count, {sqlparts.ulower('title')} AS title_key FROM movies"
)

TITLE_KEY_SQL = f"SELECT movie_id, title, {sqlparts.ulower('title')} AS title_key FROM movies"

FILTER_NAME_SQL = (
    "SELECT doc_id, (pos - 1)::INT AS pos, g.id AS genre_id, g.name AS genre_name FROM "
    "(SELECT doc_id, unnest(genres) AS g, generate_subscripts(genres, 1) AS pos FROM genres) "
    f"WHERE lower(g.name) = lower('{genres.DEFAULT_GENRE_NAME}')"
)

SORT_ASCENDING_SQL = analytics.GENRE_TIMELINE_SQL + " ORDER BY genre_id, release_year NULLS FIRST"
