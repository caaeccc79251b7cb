"""Structured Streaming versions of the ingest and monitoring jobs.

Each job reads landed tables as file streams, keeps its state in the checkpoint
folder it is given, writes its output table, and returns that table as a batch
DataFrame once every available file is processed (``availableNow``). Rerunning a
job with the same folder resumes from the checkpoint: nothing is lost or repeated.

* ``search_hits``     stream-stream join of landed answers and catalogue movies
* ``hit_dedup``       earliest hit per (search term, album), whatever the arrival order
* ``hourly_hits``     hits, albums and terms per UTC hour, with a three-day watermark
* ``search_errors``   distinct failed queries per error text
* ``soundtrack_refresh`` soundtrack rows kept current as album records arrive
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundreel.functions import SEARCH_SUFFIX, search_query
from soundreel.plans.relations import soundtrack_rows
from soundreel.sources.schemas import SOUNDTRACKS
from soundreel.streaming.tables import arrival, changelog_writer, current_rows, run_to_end, stream_table

# Late rows arrive up to three days after newer ones; state is kept that long.
LATE_ROWS = "3 days"


def search_hits(spark: SparkSession, root: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``movie_id, search_term, album_id`` for every movie whose title's search
    found an album, appended to ``folder/hits`` as hits form.

    Landed answers are de-duplicated by query (copies are identical) and joined to
    the movie stream on the query string; both sides keep join state, so an answer
    arriving before or after its movie gives the same hit."""
    answers = (
        stream_table(spark, root, "search_responses", max_files_per_trigger)
        .filter(F.col("error").isNull() & (F.size("albums.items") > 0))
        .select("query", F.get(F.col("albums.items"), 0)["id"].alias("album_id"))
        .dropDuplicates(["query"])
    )
    movies = (
        stream_table(spark, root, "movies", max_files_per_trigger)
        .filter(F.col("title").isNotNull() & (F.col("title") != F.lit("")))
        .select("movie_id", F.col("title").alias("search_term"),
                search_query("title", SEARCH_SUFFIX).alias("query"))
    )
    hits = movies.join(answers, "query").select("movie_id", "search_term", "album_id")
    out = f"{folder}/hits"
    run_to_end(hits.writeStream.format("parquet").option("path", out).outputMode("append"),
               f"{folder}/checkpoint")
    return spark.read.schema("movie_id bigint, search_term string, album_id string").parquet(out)


def hit_dedup(spark: SparkSession, root: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per distinct (search term, album): the earliest hit by (batch, sequence) and
    the number of hits. A streaming aggregate in update mode; each micro-batch's
    changed pairs go to a changelog, read back as the current table."""
    first = F.min_by(F.struct("hit_id", "batch_id", "hit_seq", "inserted_at"),
                     F.struct("batch_id", "hit_seq"))
    pairs = (
        stream_table(spark, root, "album_hits", max_files_per_trigger)
        .groupBy("search_term", F.col("raw_data.id").alias("album_id"))
        .agg(first.alias("first"), F.count(F.lit(1)).alias("hits"))
        .select("search_term", "album_id", "first.*", "hits")
    )
    out = f"{folder}/pairs"
    run_to_end(pairs.writeStream.outputMode("update").foreachBatch(changelog_writer(out)),
               f"{folder}/checkpoint")
    schema = ("search_term string, album_id string, hit_id string, batch_id bigint, hit_seq bigint, "
              "inserted_at timestamp, hits bigint")
    return current_rows(spark, out, ["search_term", "album_id"], schema).select(
        "search_term", "album_id", "hit_id", "batch_id", "hit_seq", "inserted_at", "hits")


def hourly_hits(spark: SparkSession, root: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``window_start, window_end, hits, albums, terms`` per UTC hour of insert time.

    The stream keeps one count per (hour, album, term) with a three-day watermark,
    so a row inserted up to three days before rows that arrived earlier still lands
    in its hour; the per-hour figures are sums and distinct counts over that state."""
    cells = (
        stream_table(spark, root, "album_hits", max_files_per_trigger)
        .withWatermark("inserted_at", LATE_ROWS)
        .groupBy(F.window("inserted_at", "1 hour").alias("w"), F.col("raw_data.id").alias("album_id"),
                 "search_term")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "album_id", "search_term", "n")
    )
    out = f"{folder}/cells"
    run_to_end(cells.writeStream.outputMode("update").foreachBatch(changelog_writer(out)),
               f"{folder}/checkpoint")
    schema = "window_start timestamp, window_end timestamp, album_id string, search_term string, n bigint"
    state = current_rows(spark, out, ["window_start", "album_id", "search_term"], schema)
    return state.groupBy("window_start").agg(
        F.first("window_end").alias("window_end"),
        F.sum("n").alias("hits"),
        F.countDistinct("album_id").alias("albums"),
        F.countDistinct("search_term").alias("terms"),
    )


def search_errors(spark: SparkSession, root: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``error, queries``: distinct failed queries per error text, copies counted once."""
    counts = (
        stream_table(spark, root, "search_responses", max_files_per_trigger)
        .filter(F.col("error").isNotNull())
        .dropDuplicates(["query"])
        .groupBy("error")
        .agg(F.count(F.lit(1)).alias("queries"))
    )
    out = f"{folder}/errors"
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(changelog_writer(out)),
               f"{folder}/checkpoint")
    return current_rows(spark, out, ["error"], "error string, queries bigint")


def soundtrack_refresh(spark: SparkSession, root: str, folder: str, albums_path: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Soundtrack rows kept current as merged album records stream in: each record's
    row replaces the album's earlier row, so the table equals the cleaning of the
    final albums, one row per album id."""
    rows = soundtrack_rows(stream_table(spark, root, "albums", max_files_per_trigger, path=albums_path), arrival())
    out = f"{folder}/soundtracks"
    run_to_end(rows.writeStream.outputMode("append").foreachBatch(changelog_writer(out)),
               f"{folder}/checkpoint")
    return current_rows(spark, out, ["album_id"], SOUNDTRACKS,
                        "arrival struct<file_modification_time: timestamp, file_path: string, row_index: bigint>")


STREAM_SEARCH_HITS_SQL = (
    "SELECT m.movie_id, m.title AS search_term, r.albums.items[1].id AS album_id FROM movies m JOIN "
    "(SELECT DISTINCT query, albums FROM search_responses WHERE error IS NULL AND len(albums.items) > 0) r "
    f"ON r.query = m.title || '{SEARCH_SUFFIX}' WHERE m.title <> ''"
)

STREAM_HIT_DEDUP_SQL = (
    "SELECT search_term, raw_data.id AS album_id, arg_min(hit_id, (batch_id, hit_seq)) AS hit_id, "
    "min(batch_id) AS batch_id, arg_min(hit_seq, (batch_id, hit_seq)) AS hit_seq, "
    "arg_min(inserted_at, (batch_id, hit_seq)) AS inserted_at, count(*) AS hits FROM album_hits GROUP BY 1, 2"
)

STREAM_HOURLY_HITS_SQL = (
    "SELECT time_bucket(INTERVAL 1 HOUR, inserted_at) AS window_start, "
    "time_bucket(INTERVAL 1 HOUR, inserted_at) + INTERVAL 1 HOUR AS window_end, count(*) AS hits, "
    "count(DISTINCT raw_data.id) AS albums, count(DISTINCT search_term) AS terms FROM album_hits GROUP BY 1"
)

STREAM_SEARCH_ERRORS_SQL = (
    "SELECT error, count(DISTINCT query) AS queries FROM search_responses WHERE error IS NOT NULL GROUP BY 1"
)
