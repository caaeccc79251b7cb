"""Ingest: choose titles, turn landed search answers into hits, enrich and upsert albums.

The search and album-details calls are not made here; their answers are landed as
tables (``search_responses``, ``album_responses``) and every step is a join against
them. Each step is set-based: one plan per step, no per-row calls, nothing collected.

* ``titles_by_date``     movies released in a text range, bounds validated first
* ``search_hits``        first album of each in-range title's successful search
* ``album_ids``          every hit's album id with its position in insertion order
* ``enrichment_records`` one merged record per album id, credited to its first hit
* ``upsert_albums``      keyed upsert of the records into the stored albums
* ``ingest_rejects``     what the two ingest steps skipped, and why
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soundreel.functions import (
    SEARCH_SUFFIX,
    artist_list,
    normalized,
    require_iso_date,
    search_query,
    url_of,
    with_default,
)
from soundreel.operators import with_positions
from soundreel.sources import upsert_by_key

# By default a run searches the titles released on these two days.
DEFAULT_START = "2025-01-01"
DEFAULT_END = "2025-01-02"

# Search term credited when a hit has none.
UNKNOWN_TITLE = "UNKNOWN TITLE"


def validate_range(start_date: str, end_date: str) -> tuple[str, str]:
    """Both bounds must be zero-padded ``yyyy-MM-dd`` calendar dates."""
    return require_iso_date("start_date", start_date), require_iso_date("end_date", end_date)


def titles_by_date(movies: DataFrame, start_date: str = DEFAULT_START,
                   end_date: str = DEFAULT_END) -> DataFrame:
    """``movie_id, title, release_date`` of movies whose stored release date text lies
    in ``[start_date, end_date]`` and whose title is neither null nor empty.

    The comparison is on the text, so an impossible date that sorts inside the range
    passes; whitespace-only titles are kept; repeated titles give one row per movie.
    The range filter reaches the Parquet scan.
    """
    start_date, end_date = validate_range(start_date, end_date)
    return (
        movies.filter(F.col("release_date").between(F.lit(start_date), F.lit(end_date)))
        .filter(F.col("title") != F.lit(""))
        .select("movie_id", "title", "release_date")
    )


def landed_first_albums(search_responses: DataFrame) -> DataFrame:
    """``query, album``: the first item of every successful, non-empty landed answer.
    Copies of one answer are identical, so one row per query remains."""
    ok = search_responses.filter(
        F.col("error").isNull() & (F.size("albums.items") > 0)
    ).select("query", F.get(F.col("albums.items"), 0).alias("album"))
    return ok.groupBy("query").agg(F.any_value("album").alias("album"))


def next_batch_id(album_hits: DataFrame) -> DataFrame:
    """One row, ``batch_id``: one more than the largest stored batch id (0 if none)."""
    return album_hits.agg((F.coalesce(F.max("batch_id"), F.lit(-1)) + 1).alias("batch_id"))


def search_hits(titles: DataFrame, search_responses: DataFrame, batch_id: int,
                run_time: _dt.datetime, suffix: str = SEARCH_SUFFIX) -> DataFrame:
    """New hits of one search run: for every title whose query (title + ``suffix``) has
    a successful non-empty landed answer, its first album, unchanged.

    ``hit_seq`` is the 1-based rank of the movie id among the new hits; ``hit_id`` is
    24 hex digits: 8 for the run's second, 6 for the batch and 10 for the sequence, so
    ids stay unique for up to 2^24 batches of 2^40 hits; a larger batch id is refused. Nothing checks that the album belongs to the movie.
    """
    if not 0 <= batch_id < 1 << 24:
        raise ValueError(f"batch id {batch_id} does not fit a hit id")
    found = titles.withColumn("query", search_query("title", suffix)).join(
        landed_first_albums(search_responses), "query"
    )
    numbered = with_positions(found, ["movie_id"], name="hit_seq", start=1)
    second = int(run_time.replace(tzinfo=_dt.timezone.utc).timestamp()) if run_time.tzinfo is None \
        else int(run_time.timestamp())
    return numbered.select(
        F.concat(
            F.lpad(F.lower(F.hex(F.lit(second))), 8, "0"),
            F.lit(f"{batch_id:06x}"),
            F.lpad(F.lower(F.hex("hit_seq")), 10, "0"),
        ).alias("hit_id"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.col("hit_seq").cast("bigint"),
        F.lit(run_time).cast("timestamp").alias("inserted_at"),
        F.col("title").alias("search_term"),
        F.col("album").alias("raw_data"),
    )


def album_ids(album_hits: DataFrame) -> DataFrame:
    """``position, batch_id, hit_seq, album_id``: every hit's album id, duplicates kept,
    with its 0-based position in insertion order (batch, then sequence)."""
    return with_positions(
        album_hits.select("batch_id", "hit_seq", F.col("raw_data.id").alias("album_id")),
        ["batch_id", "hit_seq"],
    ).select("position", "batch_id", "hit_seq", "album_id")


def album_id_slice(album_hits: DataFrame, start: int | None = None, stop: int | None = None) -> DataFrame:
    """The rows of :func:`album_ids` at positions ``[start, stop)``.

    Row counts per batch tell which batches the slice lies in; only their hits are read
    and put in order. The counts are one row per run, so one task can add them up."""
    start, stop = max(start or 0, 0), (1 << 62) if stop is None else stop
    before = F.sum("rows").over(Window.orderBy(F.col("batch_id").asc_nulls_first()))
    ends = album_hits.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("end", before)
    inside = ends.filter((F.col("end") > start) & (F.col("end") - F.col("rows") < stop))
    part = inside.agg(F.min("batch_id").alias("first"), F.max("batch_id").alias("last"),
                      F.min(F.col("end") - F.col("rows")).alias("skipped")).first()
    batches = F.col("batch_id").between(part["first"], part["last"])
    ids = album_ids(album_hits.filter(batches)).withColumn("position", F.col("position") + F.lit(part["skipped"] or 0))
    return ids.filter((F.col("position") >= start) & (F.col("position") < stop))


def count_album_ids(album_hits: DataFrame) -> DataFrame:
    """One row: number of hit album ids (duplicates included) and of distinct ones."""
    return album_hits.agg(
        F.count(F.lit(1)).alias("album_id_count"),
        F.countDistinct("raw_data.id").alias("distinct_album_ids"),
    )


def enrichment_slice(album_hits: DataFrame, start: int | None = None,
                     stop: int | None = None) -> DataFrame:
    """``album_id``: distinct album ids at positions ``[start, stop)`` of the id list;
    without bounds every id (no positions are computed)."""
    if start is None and stop is None:
        return album_hits.select(F.col("raw_data.id").alias("album_id")).distinct()
    return album_id_slice(album_hits, start, stop).select("album_id").distinct()


def first_hits(album_hits: DataFrame) -> DataFrame:
    """``album_id, search_term, raw_data`` of each album's first hit over all hits, by
    batch then sequence. An aggregate, so the hot album combines on the map side."""
    narrow = album_hits.select(F.col("raw_data.id").alias("album_id"), "batch_id", "hit_seq")
    firsts = narrow.groupBy("album_id").agg(F.min(F.struct("batch_id", "hit_seq")).alias("first"))
    # Only the chosen hits' records are fetched; position and album together name one hit.
    chosen = firsts.select("album_id", "first.batch_id", "first.hit_seq")
    return (
        album_hits.withColumn("album_id", F.col("raw_data.id"))
        .join(chosen, ["album_id", "batch_id", "hit_seq"])
        .groupBy("album_id").agg(F.any_value(F.struct("search_term", "raw_data")).alias("hit"))
        .select("album_id", "hit.search_term", "hit.raw_data")
    )


def unique_details(album_responses: DataFrame) -> DataFrame:
    """One landed details row per album id (copies are identical)."""
    return album_responses.groupBy("id").agg(
        *[F.any_value(c).alias(c) for c in album_responses.columns if c != "id"]
    )


def album_info(raw: Column) -> Column:
    """The stored summary of a search result: id, name, release date, track count,
    the ``spotify`` URL (null when absent) and the artist names (empty if none)."""
    return F.struct(
        raw["id"].alias("album_id"),
        raw["name"].alias("album_name"),
        raw["release_date"].alias("release_date"),
        raw["total_tracks"].alias("total_tracks"),
        url_of(raw["external_urls"]).alias("spotify_url"),
        artist_list(raw["artists"]).alias("artists"),
    )


def album_record(first: DataFrame, details: DataFrame) -> DataFrame:
    """``movie_title, album_info, album_details`` from a first hit and landed details."""
    joined = first.join(details, first["album_id"] == details["id"])
    return joined.select(
        with_default("search_term", UNKNOWN_TITLE).alias("movie_title"),
        album_info(F.col("raw_data")).alias("album_info"),
        F.struct(
            F.col("id"),
            F.col("name"),
            F.col("release_date"),
            F.col("total_tracks"),
            F.col("album_type").alias("type"),
            F.col("uri"),
            F.col("artists"),
            F.col("tracks"),
            F.col("popularity"),
            F.col("label"),
            F.col("copyrights"),
        ).alias("album_details"),
    )


def enrichment_records(album_hits: DataFrame, album_responses: DataFrame,
                       start: int | None = None, stop: int | None = None) -> DataFrame:
    """One merged record per album id of the slice that has landed details.

    The album is credited to the first search term that found it, looked up across
    all hits, not only the slice; other titles lose that album."""
    wanted = enrichment_slice(album_hits, start, stop)
    first = first_hits(album_hits).join(wanted, "album_id", "left_semi")
    return album_record(first, unique_details(album_responses))


def upsert_albums(albums: DataFrame, records: DataFrame) -> DataFrame:
    """The stored albums after the keyed upsert of ``records`` (one per album id): an
    existing album's three fields are replaced whole, a new album is inserted, and
    albums without a record stay as they were."""
    return upsert_by_key(albums, records, F.col("album_info.album_id"), F.col("album_info.album_id"))


def _comparable(df: DataFrame) -> DataFrame:
    return df.select(*[normalized(c, df.schema[c].dataType).alias(c) for c in df.columns])


def upsert_changes(albums: DataFrame, records: DataFrame) -> DataFrame:
    """``album_id, change``: 'insert' (new id), 'update' (stored and different in any
    field, nulls compared as values), 'same' (stored and equal) or 'kept' (stored,
    no record)."""
    # An album id may be stored more than once: each stored copy is compared with the
    # record on its own row, and the id is 'same' only when every copy equals it.
    stored = _comparable(albums).select(
        F.col("album_info.album_id").alias("album_id"), F.struct(*albums.columns).alias("old")
    )
    incoming = _comparable(records).select(
        F.col("album_info.album_id").alias("album_id"), F.struct(*records.columns).alias("new")
    )
    per_id = stored.join(incoming, "album_id", "full_outer").groupBy("album_id").agg(
        F.count("old").alias("copies"),
        F.count("new").alias("records"),
        F.count(F.when(F.col("old").eqNullSafe(F.col("new")), F.lit(1))).alias("equal"),
    )
    return per_id.select(
        "album_id",
        F.when(F.col("copies") == 0, F.lit("insert"))
        .when(F.col("records") == 0, F.lit("kept"))
        .when(F.col("equal") == F.col("copies"), F.lit("same"))
        .otherwise(F.lit("update")).alias("change"),
    )


def album_popularity_changes(albums: DataFrame, album_responses: DataFrame) -> DataFrame:
    """Albums whose stored popularity differs from the landed details (a null on one
    side counts): ``album_id, old_popularity, new_popularity, delta``."""
    latest = album_responses.groupBy("id").agg(F.any_value("popularity").alias("new_popularity"))
    stored = albums.select(
        F.col("album_info.album_id").alias("id"),
        F.col("album_details.popularity").alias("old_popularity"),
    )
    return (
        stored.join(latest, "id")
        .filter(~F.col("old_popularity").eqNullSafe(F.col("new_popularity")))
        .select(
            F.col("id").alias("album_id"),
            "old_popularity",
            "new_popularity",
            (F.col("new_popularity") - F.col("old_popularity")).alias("delta"),
        )
        .distinct()
    )


def search_rejects(titles: DataFrame, search_responses: DataFrame, suffix: str = SEARCH_SUFFIX) -> DataFrame:
    """``stage, key, reason`` for each distinct title whose query has no landed answer
    ('not landed') or a failed one (the error text); an empty result is not a reject."""
    answers = search_responses.groupBy("query").agg(F.any_value("error").alias("error"),
                                                    F.count(F.lit(1)).alias("_landed"))
    searched = titles.select("title").distinct().withColumn("query", search_query("title", suffix))
    return (
        searched.join(answers, "query", "left")
        .select(
            F.lit("search").alias("stage"),
            F.col("title").alias("key"),
            F.when(F.col("_landed").isNull(), F.lit("not landed")).otherwise(F.col("error")).alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )


def ingest_rejects(titles: DataFrame, search_responses: DataFrame, album_hits: DataFrame,
                   album_responses: DataFrame, start: int | None = None, stop: int | None = None,
                   suffix: str = SEARCH_SUFFIX) -> DataFrame:
    """``stage, key, reason`` for every item the ingest skipped.

    Search: see :func:`search_rejects`. Enrich: each distinct album id of the slice
    without landed details ('no details').
    """
    enrich = (
        enrichment_slice(album_hits, start, stop)
        .join(album_responses.select(F.col("id").alias("album_id")), "album_id", "left_anti")
        .select(F.lit("enrich").alias("stage"), F.col("album_id").alias("key"),
                F.lit("no details").alias("reason"))
    )
    return search_rejects(titles, search_responses, suffix).unionByName(enrich)


TITLES_BY_DATE_SQL = (
    "SELECT movie_id, title, release_date FROM movies WHERE release_date >= "
    f"'{DEFAULT_START}' AND release_date <= '{DEFAULT_END}' AND title IS NOT NULL AND title <> ''"
)

ALBUM_IDS_SQL = (
    "SELECT (row_number() OVER (ORDER BY batch_id, hit_seq) - 1)::BIGINT AS position, batch_id, hit_seq, "
    "raw_data.id AS album_id FROM album_hits"
)

COUNT_ALBUM_IDS_SQL = (
    "SELECT count(*) AS album_id_count, count(DISTINCT raw_data.id) AS distinct_album_ids FROM album_hits"
)

ALBUM_POPULARITY_CHANGES_SQL = (
    "WITH r_ AS (SELECT id, any_value(popularity) AS new_popularity FROM album_responses GROUP BY id) "
    "SELECT DISTINCT a.album_info.album_id AS album_id, a.album_details.popularity AS old_popularity, r_.new_popularity, "
    "(r_.new_popularity - a.album_details.popularity)::INT AS delta FROM albums a JOIN r_ "
    "ON a.album_info.album_id = r_.id WHERE a.album_details.popularity IS DISTINCT FROM r_.new_popularity"
)

INGEST_REJECTS_SQL = (
    "WITH t_ AS (" + TITLES_BY_DATE_SQL + "), "
    "a_ AS (SELECT query, any_value(error) AS error FROM search_responses GROUP BY query) "
    "SELECT DISTINCT 'search' AS stage, t_.title AS key, CASE WHEN a_.query IS NULL THEN 'not landed' "
    f"ELSE a_.error END AS reason FROM t_ LEFT JOIN a_ ON a_.query = t_.title || '{SEARCH_SUFFIX}' "
    "WHERE a_.query IS NULL OR a_.error IS NOT NULL "
    "UNION ALL SELECT DISTINCT 'enrich', h.raw_data.id, 'no details' FROM album_hits h "
    "WHERE NOT EXISTS (SELECT 1 FROM album_responses x WHERE x.id = h.raw_data.id)"
)
