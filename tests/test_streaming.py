"""Streaming jobs: restarts from a checkpoint, arrival order and late rows.

Hit rows written here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from soundreel import jobs, steps
from soundreel.plans.relations import soundtrack_rows
from soundreel.sources import Catalog
from soundreel.sources.schemas import ALBUM_HITS
from soundreel.streaming import queries as streaming
from tests.conftest import copy_tables


def test_restart_neither_loses_nor_repeats(spark, sf0001, tmp_path):
    folder = str(tmp_path / "dedup")
    first = sorted(tuple(r) for r in streaming.hit_dedup(spark, sf0001, folder).collect())
    second = sorted(tuple(r) for r in streaming.hit_dedup(spark, sf0001, folder).collect())
    assert first == second

    hits_folder = str(tmp_path / "hits")
    one = streaming.search_hits(spark, sf0001, hits_folder).count()
    assert streaming.search_hits(spark, sf0001, hits_folder).count() == one


def _hit(i, when, term, album, batch=0, seq=None):
    raw = (album, f"Album {album}", "2020", 10, {}, [])
    return (f"{i:024x}", batch, seq or i, when, term, raw)


def _write_batches(spark, folder, batches):
    """Append each list of rows as its own run, one file each, in order of arrival."""
    for rows in batches:
        spark.createDataFrame(rows, ALBUM_HITS).coalesce(1).write.mode("append").parquet(folder)


def test_hourly_counts_include_rows_three_days_late(spark, tmp_path):
    root = tmp_path / "tables"
    table = str(root / "album_hits.parquet")
    t0 = dt.datetime(2024, 3, 1, 10, 15)
    early = [_hit(1, t0, "A", "x"), _hit(2, t0 + dt.timedelta(minutes=5), "B", "x"),
             _hit(3, t0 + dt.timedelta(days=4), "C", "y")]
    # Arrives after a row four days newer; three days (minus a minute) older than it.
    late = [_hit(4, t0 + dt.timedelta(days=1, minutes=1), "A", "z", batch=1, seq=1)]
    _write_batches(spark, table, [early, late])
    got = {r["window_start"]: (r["hits"], r["albums"], r["terms"])
           for r in streaming.hourly_hits(spark, str(root), str(tmp_path / "hourly"), max_files_per_trigger=1).collect()}
    assert got == {
        dt.datetime(2024, 3, 1, 10): (2, 1, 2),
        dt.datetime(2024, 3, 2, 10): (1, 1, 1),
        dt.datetime(2024, 3, 5, 10): (1, 1, 1),
    }


def test_earliest_hit_wins_whatever_the_arrival_order(spark, tmp_path):
    root = tmp_path / "tables"
    table = str(root / "album_hits.parquet")
    t0 = dt.datetime(2024, 3, 1)
    later = [_hit(10, t0, "A", "x", batch=5, seq=1)]
    earlier = [_hit(11, t0, "A", "x", batch=2, seq=7)]
    _write_batches(spark, table, [later, earlier])
    rows = streaming.hit_dedup(spark, str(root), str(tmp_path / "dedup"), max_files_per_trigger=1).collect()
    assert [(r["batch_id"], r["hit_seq"], r["hits"]) for r in rows] == [(2, 7, 2)]


def test_newest_album_record_wins_within_a_micro_batch(spark, sf0001, tmp_path):
    albums = Catalog(spark, sf0001).albums.limit(50).coalesce(1).cache()
    table = str(tmp_path / "albums")
    newer = albums.withColumn("movie_title", F.lit("made up for the test"))
    for version in (albums, newer):
        version.write.mode("append").parquet(table)
        time.sleep(1.1)  # file times may be whole seconds
    rows = streaming.soundtrack_refresh(spark, sf0001, str(tmp_path / "run"), albums_path=table).collect()
    assert len(rows) == 50 and {r["movie_title"] for r in rows} == {"made up for the test"}


def test_streams_follow_published_tables(spark, sf0001, tmp_path):
    """Hits and albums published after a stream's first run appear in its next one."""
    root = str(tmp_path / "tables")
    copy_tables(sf0001, root)
    runs = {job: str(tmp_path / job.__name__) for job in (streaming.hit_dedup, streaming.hourly_hits, streaming.soundtrack_refresh)}
    for job, folder in runs.items():
        job(spark, root, folder)
    n_hits = Catalog(spark, root).album_hits.count()
    for start, end in (("2000-01-01", "2012-12-31"), ("2013-01-01", "2025-12-31")):
        jobs.soundtrack_refresh(spark, root, start, end, publish=True)
        cat = Catalog(spark, root)
        assert cat.album_hits.count() > n_hits
        n_hits = cat.album_hits.count()
        deduped, hourly, cleaned = (job(spark, root, folder) for job, folder in runs.items())
        assert deduped.agg(F.sum("hits")).first()[0] == hourly.agg(F.sum("hits")).first()[0] == n_hits
        assert sorted(map(tuple, cleaned.collect())) == sorted(map(tuple, soundtrack_rows(cat.albums).collect()))
        assert steps.scan_collection_inferred(spark, root).count() == cat.albums.count()
