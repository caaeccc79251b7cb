"""The whole soundtrack refresh as resumable steps, each writing one table.

Steps, in order, inside one run folder:

1. ``album_hits``   the new search batch, appended as partition ``batch_id=B``
2. ``albums``       enrichment records from all hits, upserted into a new snapshot
3. ``soundtracks``  the new albums cleaned (replaces any earlier output)
4. ``rejects``      what both ingest steps skipped
5. ``genre_report`` the report over the new albums

A step is done when its marker ``<step>.done`` exists; the marker is written after
the step's table is committed, and names the folder that holds it. A rerun skips
finished steps and resumes at the first unfinished one, and every step reads only
what earlier steps committed. By default the run folder is named after the
parameters and the state of the source tables: repeating a finished run changes nothing,
and once new answers have landed or tables were published, a new run begins.

With ``publish``, a finished run's batch, albums and soundtracks become the current tables
of the catalogue, and the next run builds on them. The batch is published last: a run that
stopped before it publishes again when it is repeated.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from soundreel.plans import ingest, report, soundtracks
from soundreel.sources import (
    Catalog,
    mark_done,
    new_attempt,
    path_exists,
    publish_batch,
    publish_version,
    published,
    read_marker,
    table_state,
    work_root,
    write_table,
)
from soundreel.sources.schemas import ALBUM_HITS, ALBUMS, SOUNDTRACKS

# Bumped when the layout of a run folder changes, so old runs are not reused.
RUN_LAYOUT = 7

# The tables that runs start from.
SOURCE_TABLES = ("genres", "movies", "search_responses", "album_hits", "album_responses", "albums")
PARAMETERS = "start_date string, end_date string, batch_id bigint"

STEPS = ("album_hits", "albums", "soundtracks", "rejects", "genre_report")


class StepRun:
    """The steps of one run, each a table that is written once and found again by a restart."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def done(self, step: str) -> str | None:
        """What a finished step left in its marker (its table's folder), or None."""
        marker = f"{self.folder}/{step}.done"
        return read_marker(self.spark, marker) if path_exists(self.spark, marker) else None

    def read(self, step: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.done(step))

    def write(self, step: str, build: Callable[[], DataFrame]) -> None:
        """Write the step's table, unless it is finished. An interrupted attempt's folder
        is left as it is and the next attempt takes a new one."""
        if self.done(step) is None:
            target = new_attempt(f"{self.folder}/{step}")
            write_table(build(), target)
            mark_done(self.spark, f"{self.folder}/{step}.done", target)


def default_run_folder(cat: Catalog, job: str, *parameters: object) -> str:
    """The folder of a run of ``job``: the same for equal parameters and unchanged tables,
    so that a restart finds it, and another one once a table has changed."""
    states = [table_state(cat.spark, cat.path(name)) for name in SOURCE_TABLES]
    key = hashlib.sha1("|".join(map(str, [RUN_LAYOUT, *parameters, *states])).encode()).hexdigest()[:16]
    return f"{work_root(cat.spark)}/soundreel/{job}/{key}"


def next_free_batch(cat: Catalog) -> int:
    """One above the largest batch id that is stored or published."""
    batches = published(cat.spark, cat.path("album_hits"), "batch")
    return max(int(ingest.next_batch_id(cat.album_hits).first()["batch_id"]), max(batches, default=-1) + 1)


def this_second() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0, tzinfo=None)


def soundtrack_refresh(spark: SparkSession, cat: Catalog, start_date: str = ingest.DEFAULT_START,
                       end_date: str = ingest.DEFAULT_END, batch_id: int | None = None,
                       run_folder: str | None = None, run_time: _dt.datetime | None = None,
                       stop_after: str | None = None, publish: bool = False) -> DataFrame:
    """Run (or resume) the refresh and return the genre report over the new albums.

    ``stop_after`` ends the run after the named step, as an interrupted run would.
    ``publish`` makes the results current for all readers of ``cat``'s tables."""
    ingest.validate_range(start_date, end_date)
    batches = published(spark, cat.path("album_hits"), "batch")
    if batch_id in batches and run_folder is None:
        # The tables have moved on since, but the batch still lies in the folder of its run.
        of_batch = batches[batch_id].rpartition("/album_hits/")[0]
        run_folder = of_batch if of_batch and StepRun(spark, of_batch).done("genre_report") else None
    batch_id = next_free_batch(cat) if batch_id is None else batch_id
    run = StepRun(spark, run_folder or default_run_folder(cat, "soundtrack_refresh", cat.root, start_date, end_date, batch_id))
    run.write("parameters", lambda: spark.createDataFrame([(start_date, end_date, batch_id)], PARAMETERS))
    if tuple(run.read("parameters", PARAMETERS).first()) != (start_date, end_date, batch_id):
        raise ValueError(f"{run.folder} holds a run with other dates or another batch id than {batch_id}")
    if publish and batch_id in batches and batches[batch_id] != run.done("album_hits"):
        raise ValueError(f"batch {batch_id} was published by another run")
    stored_hits = cat.album_hits
    titles = ingest.titles_by_date(cat.movies, start_date, end_date)
    hits = lambda: stored_hits.unionByName(run.read("album_hits", ALBUM_HITS))
    steps = {
        "album_hits": lambda: ingest.search_hits(titles, cat.search_responses, batch_id, run_time or this_second()),
        "albums": lambda: ingest.upsert_albums(cat.albums, ingest.enrichment_records(hits(), cat.album_responses)),
        "soundtracks": lambda: soundtracks.soundtrack_clean(run.read("albums", ALBUMS)),
        "rejects": lambda: ingest.ingest_rejects(titles, cat.search_responses, hits(), cat.album_responses),
        "genre_report": lambda: report.genre_report(cat.movies, cat.genres, run.read("soundtracks", SOUNDTRACKS)),
    }
    for step in STEPS:
        run.write(step, steps[step])
        if step == stop_after:
            break
    if run.done("genre_report") is None:
        return spark.createDataFrame([], report_schema())
    if publish and batch_id not in batches:
        for name in ("albums", "soundtracks"):
            publish_version(spark, cat.path(name), run.done(name))
        publish_batch(spark, cat.path("album_hits"), batch_id, run.done("album_hits"))
    return run.read("genre_report", report_schema())


def report_schema() -> str:
    return ("genre_id int, genre_name string, movie_avg_rating double, total_movie_counts bigint, "
            "avg_tracks double, r double, slope double, intercept double")
