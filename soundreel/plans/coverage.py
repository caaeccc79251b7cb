"""Where each movie stands on its way to a soundtrack, and which movie an album belongs to.

A title may be shared by hundreds of movies and carry many albums. Both answers are built
from one row per title, so the pairs of movies and albums are never listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundreel.functions import SEARCH_SUFFIX, release_year, title_key
from soundreel.operators import split_hot_join
from soundreel.plans import sqlparts as q

YEAR_ALONE = "^[0-9]{4}$"


def soundtrack_movie_choice(movies: DataFrame, albums: DataFrame) -> DataFrame:
    """``album_id, movie_title, movie_id, year_gap, candidates``: for each stored album with
    a movie of its title (ignoring case), the one released closest to it.

    ``year_gap`` is the album's year minus the movie's, null when either is unknown. Movies
    without a known gap come last and ties go to the smallest id; ``candidates`` counts the
    movies of the title. A title's movies are first reduced to one per release year, so a
    title holds as many entries as there are calendar years, however many movies share it.
    """
    per_year = (
        movies.filter(F.col("title").isNotNull())
        .groupBy(title_key("title").alias("title_key"), release_year("release_date").alias("year"))
        .agg(F.min("movie_id").alias("movie_id"), F.count(F.lit(1)).alias("movies"))
    )
    by_title = per_year.groupBy("title_key").agg(
        F.collect_list(F.when(F.col("year").isNotNull(), F.struct("year", "movie_id"))).alias("years"),
        F.min("movie_id").alias("first_id"),
        F.sum("movies").alias("candidates"),
    )
    released = F.col("album_info.release_date")
    stored = albums.select(
        F.col("album_info.album_id").alias("album_id"), "movie_title", title_key("movie_title").alias("title_key"),
        F.when(released.rlike(YEAR_ALONE), released.cast("int")).otherwise(release_year(released)).alias("album_year"),
    )
    gaps = F.transform("years", lambda m: F.struct(
        F.abs(F.col("album_year") - m["year"]).alias("apart"), m["movie_id"].alias("movie_id"),
        (F.col("album_year") - m["year"]).alias("year_gap")))
    nearest = F.when(F.col("album_year").isNotNull(), F.array_min(gaps))
    return stored.join(by_title, "title_key").withColumn("nearest", nearest).select(
        "album_id", "movie_title", F.coalesce("nearest.movie_id", "first_id").alias("movie_id"),
        F.col("nearest.year_gap").alias("year_gap"), F.col("candidates").cast("bigint").alias("candidates"))


# What became of a title, by the furthest step that its search or its albums reached.
FOUND_STATUS = {2: "other title", 1: "not enriched", 0: "no details"}
ANSWER_STATUS = {3: "not ingested", 2: "no album", 1: "failed"}


def _title_progress(search_responses: DataFrame, album_hits: DataFrame, album_responses: DataFrame,
                    albums: DataFrame) -> DataFrame:
    """``title, found, answer``: keys of the two status tables for each exact title searched."""
    stored = albums.select(F.col("album_info.album_id").alias("album_id"), F.lit(2).alias("found"))
    landed = album_responses.select(F.col("id").alias("album_id"), F.lit(1).alias("found"))
    known = stored.unionByName(landed).groupBy("album_id").agg(F.max("found").alias("found"))
    hits = album_hits.select(F.col("search_term").alias("title"), F.col("raw_data.id").alias("album_id"))
    # One album can be the hit of a large share of all searches.
    reached = split_hot_join(hits, known, "album_id", salt_from=["title"]).select("title", "found")
    searched = hits.select("title", F.lit(0).alias("found")).unionByName(reached)
    answer = (F.when(F.col("error").isNotNull(), F.lit(1))
              .when(F.coalesce(F.size("albums.items"), F.lit(0)) <= 0, F.lit(2)).otherwise(F.lit(3)))
    answers = search_responses.filter(F.endswith("query", F.lit(SEARCH_SUFFIX))).select(
        F.expr(f"left(query, length(query) - {len(SEARCH_SUFFIX)})").alias("title"), answer.alias("answer"))
    return searched.unionByName(answers, allowMissingColumns=True).groupBy("title").agg(
        F.max("found").alias("found"), F.max("answer").alias("answer"))


def _status_text(column: str, names: dict[int, str]):
    return F.element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), F.col(column))


def movie_soundtrack_status(movies: DataFrame, search_responses: DataFrame, album_hits: DataFrame,
                            album_responses: DataFrame, albums: DataFrame) -> DataFrame:
    """``movie_id, status``: 'matched' if a stored soundtrack has the movie's title (ignoring
    case), or else the step at which search and enrichment lost it.

    'no title' (null or empty), then for the exact title: 'other title' (its hits' albums are
    stored under another title), 'not enriched' (details landed, album not stored), 'no
    details' (hits, no details), 'not landed', 'failed', 'no album' and 'not ingested' (an
    answer with an album that never became a hit). Worked out once for each exact title.
    """
    matched = albums.select(title_key("movie_title").alias("title_key")).distinct().withColumn("matched", F.lit(True))
    titles = movies.filter(F.col("title").isNotNull()).select("title").distinct()
    progress = _title_progress(search_responses, album_hits, album_responses, albums)
    status = (
        titles.join(progress, "title", "left").withColumn("title_key", title_key("title"))
        .join(matched, "title_key", "left")
        .select("title", F.when(F.col("matched"), F.lit("matched"))
                .when(F.col("title") == "", F.lit("no title"))
                .otherwise(F.coalesce(_status_text("found", FOUND_STATUS), _status_text("answer", ANSWER_STATUS),
                                      F.lit("not landed"))).alias("status"))
    )
    # Untitled movies stay out of the join, where they would all meet in one task.
    untitled = movies.filter(F.col("title").isNull()).select("movie_id", F.lit("no title").alias("status"))
    return movies.select("movie_id", "title").join(status, "title").select("movie_id", "status").unionByName(untitled)


SOUNDTRACK_MOVIE_CHOICE_SQL = (
    f"WITH m_ AS (SELECT movie_id, {q.ulower('title')} AS k, {q.strict_year('release_date')} AS y FROM movies), "
    f"a_ AS (SELECT row_number() OVER () AS n, album_info.album_id AS album_id, movie_title, {q.ulower('movie_title')} AS k, "
    "CASE WHEN regexp_full_match(album_info.release_date, '[0-9]{4}') THEN TRY_CAST(album_info.release_date AS INT) "
    f"ELSE {q.strict_year('album_info.release_date')} END AS y FROM albums) "
    "SELECT album_id, movie_title, movie_id, (a_.y - m_.y)::INT AS year_gap, count(*) OVER (PARTITION BY n) AS candidates "
    "FROM a_ JOIN m_ USING (k) "
    "QUALIFY row_number() OVER (PARTITION BY n ORDER BY abs(a_.y - m_.y) NULLS LAST, movie_id) = 1"
)

MOVIE_SOUNDTRACK_STATUS_SQL = (
    "WITH h_ AS (SELECT search_term, bool_or(raw_data.id IN (SELECT album_info.album_id FROM albums)) AS stored, "
    "bool_or(raw_data.id IN (SELECT id FROM album_responses)) AS landed FROM album_hits GROUP BY 1), "
    "r_ AS (SELECT DISTINCT query, error, coalesce(len(albums.items), 0) AS n FROM search_responses) "
    f"SELECT movie_id, CASE WHEN {q.ulower('title')} IN (SELECT {q.ulower('movie_title')} FROM albums) THEN 'matched' "
    "WHEN title IS NULL OR title = '' THEN 'no title' WHEN stored THEN 'other title' WHEN landed THEN 'not enriched' "
    "WHEN search_term IS NOT NULL THEN 'no details' WHEN query IS NULL THEN 'not landed' WHEN error IS NOT NULL THEN "
    "'failed' WHEN n = 0 THEN 'no album' ELSE 'not ingested' END AS status FROM movies "
    f"LEFT JOIN h_ ON search_term = title LEFT JOIN r_ ON query = title || '{SEARCH_SUFFIX}'"
)
