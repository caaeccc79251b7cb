"""Catch up on several release months, each run building on what the last one left.

A month searches its titles, enriches the albums found and counts the result. The first
month enriches the albums of all hits; a later one adds only albums that no earlier hit
found, as the others would get the record they already have. So each month costs its own
hits and one scan of the stored album ids, and the albums and soundtracks tables are written
once, after the last month, with every month's records.

Each month keeps its tables in a folder of its own and ends with a marker. A restart skips
finished months and finished steps of the first unfinished one.
"""

from __future__ import annotations

import calendar
import datetime as _dt
import json
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundreel.plans import ingest, soundtracks
from soundreel.plans.refresh import SOURCE_TABLES, StepRun, default_run_folder, next_free_batch, this_second
from soundreel.sources import Catalog, mark_done, publish_batch, publish_version, published, table_path
from soundreel.sources.schemas import ALBUM_HITS, ALBUMS, REJECTS

FIRST_MONTH, LAST_MONTH = "2025-01", "2025-06"
SUMMARY = ("month string, batch_id bigint, titles bigint, new_hits bigint, failed_searches bigint, "
           "new_albums bigint, albums_total bigint")


def months_between(first: str, last: str) -> list[str]:
    """Every month from ``first`` to ``last``, both as ``yyyy-MM``."""
    for name, month in (("first_month", first), ("last_month", last)):
        if not re.fullmatch("(?!0000)[0-9]{4}-(0[1-9]|1[0-2])", month):
            raise ValueError(f"{name} must be a month as yyyy-MM, got {month!r}")
    if first > last:
        raise ValueError(f"first_month {first} is after last_month {last}")
    numbers = [int(m[:4]) * 12 + int(m[5:]) - 1 for m in (first, last)]
    return [f"{n // 12:04d}-{n % 12 + 1:02d}" for n in range(numbers[0], numbers[1] + 1)]


def hits_of_new_albums(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """The hits of a batch whose album no earlier hit found.

    The batch is the small side of both joins, so that the earlier hits stay where they are."""
    album = F.col("raw_data.id")
    wanted = batch.select(album.alias("album_id")).distinct()
    seen = earlier.select(album.alias("album_id")).join(wanted, "album_id", "left_semi").distinct()
    return batch.join(seen, album == seen["album_id"], "left_anti")


def _stored_under(albums: DataFrame, records: DataFrame) -> tuple[int, int]:
    """How many albums of ``records`` are stored, and in how many rows."""
    ids = records.select(F.col("album_info.album_id").alias("album_id"))
    copies = albums.select(F.col("album_info.album_id").alias("album_id")).join(ids, "album_id", "left_semi")
    row = copies.groupBy("album_id").count().agg(F.count("count").alias("albums"), F.coalesce(F.sum("count"), F.lit(0)).alias("rows")).first()
    return row["albums"], row["rows"]


def _run_month(cat: Catalog, run: StepRun, month: str, batch_id: int, before: list[StepRun], albums_before: int,
               run_time: _dt.datetime | None) -> dict:
    """Search and enrich one month; returns its summary row."""
    last_day = calendar.monthrange(int(month[:4]), int(month[5:]))[1]
    titles = ingest.titles_by_date(cat.movies, f"{month}-01", f"{month}-{last_day}")
    run.write("album_hits", lambda: ingest.search_hits(titles, cat.search_responses, batch_id, run_time or this_second()))
    batch = run.read("album_hits", ALBUM_HITS)
    earlier = reduce(DataFrame.unionByName, [m.read("album_hits", ALBUM_HITS) for m in before], cat.album_hits)
    if before:
        run.write("to_enrich", lambda: hits_of_new_albums(batch, earlier))
        hits = run.read("to_enrich", ALBUM_HITS)
        found = hits.select(F.col("raw_data.id").alias("id")).distinct()
        details = cat.album_responses.join(found, "id", "left_semi")
    else:
        hits, details = earlier.unionByName(batch), cat.album_responses
    run.write("records", lambda: ingest.enrichment_records(hits, details))
    run.write("rejects", lambda: ingest.ingest_rejects(titles, cat.search_responses, hits, details))
    records = run.read("records", ALBUMS)
    n_records = records.count()
    albums, rows = _stored_under(cat.albums, records)
    return {
        "month": month, "batch_id": batch_id, "titles": titles.count(), "new_hits": batch.count(),
        "failed_searches": run.read("rejects", REJECTS).filter("stage = 'search'").count(),
        "new_albums": n_records - albums, "albums_total": albums_before + n_records - rows,
    }


def share_tables(spark: SparkSession, cat: Catalog, root: str) -> Catalog:
    """Make ``root`` a folder of tables that starts with ``cat``'s current ones; copies no data."""
    for name in SOURCE_TABLES:
        source, target = cat.path(name), table_path(root, name)
        if not published(spark, target, "version"):
            for batch_id, folder in published(spark, source, "batch").items():
                publish_batch(spark, target, batch_id, folder)
            versions = published(spark, source, "version")
            publish_version(spark, target, versions[max(versions)] if versions else source)
    return Catalog(spark, root)


def ingest_backfill(spark: SparkSession, cat: Catalog, first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH,
                    batch_id: int | None = None, run_folder: str | None = None, publish: bool = False,
                    run_time: _dt.datetime | None = None, stop_after: str | None = None) -> DataFrame:
    """Run (or resume) the months and return one summary row for each.

    Hits, albums and soundtracks become current tables that later jobs read: under ``cat``'s
    own root with ``publish``, or else under ``<run_folder>/tables``, which starts with ``cat``'s
    tables. ``batch_id`` is the first month's, by default the next free one. The run
    folder remembers it, so a run that is repeated there finds its batches and adds nothing.
    ``stop_after`` ends the run after the named month, as an interrupted run would.

    Without ``run_folder``, a restart finds the run by its parameters and the tables' state;
    name the folder to go on with a run after its tables were published."""
    months = months_between(first_month, last_month)
    given = batch_id
    batch_id = next_free_batch(cat) if given is None else given
    run = StepRun(spark, run_folder or default_run_folder(cat, "ingest_backfill", cat.root, first_month, last_month, batch_id))
    parameters = "first_month string, batch_id bigint"
    run.write("parameters", lambda: spark.createDataFrame([(first_month, batch_id)], parameters))
    begun = run.read("parameters", parameters).first()
    if begun["first_month"] != first_month or given not in (None, begun["batch_id"]):
        raise ValueError(f"{run.folder} holds a run from {begun['first_month']} with batch ids from {begun['batch_id']}")
    batch_id = begun["batch_id"]

    summary: list[dict] = []
    finished: list[StepRun] = []
    for number, month in enumerate(months):
        one = StepRun(spark, f"{run.folder}/{month}")
        if one.done("month") is None:
            total = summary[-1]["albums_total"] if summary else cat.albums.count()
            row = _run_month(cat, one, month, batch_id + number, finished, total, run_time)
            mark_done(spark, f"{one.folder}/month.done", json.dumps(row))
        summary.append(json.loads(one.done("month")))
        finished.append(one)
        if month == stop_after:
            return spark.createDataFrame(summary, SUMMARY)

    records = lambda: reduce(DataFrame.unionByName, [m.read("records", ALBUMS) for m in finished])
    run.write(f"albums_{last_month}", lambda: ingest.upsert_albums(cat.albums, records()))
    albums = run.read(f"albums_{last_month}", ALBUMS)
    run.write(f"soundtracks_{last_month}", lambda: soundtracks.soundtrack_clean(albums))
    current = cat if publish else share_tables(spark, cat, f"{run.folder}/tables")
    if batch_id + len(months) - 1 not in published(spark, current.path("album_hits"), "batch"):
        for name in ("albums", "soundtracks"):
            publish_version(spark, current.path(name), run.done(f"{name}_{last_month}"))
        for number, month in enumerate(finished):
            publish_batch(spark, current.path("album_hits"), batch_id + number, month.done("album_hits"))
    return spark.createDataFrame(summary, SUMMARY)
