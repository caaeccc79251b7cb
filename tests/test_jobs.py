"""Write-side jobs: appends that a restart does not duplicate, resumable refresh runs,
replace-not-append outputs, and global positions."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from soundreel import jobs
from soundreel.plans import refresh
from soundreel.sources import Catalog, published, read_published
from tests.conftest import copy_tables


def _files(folder):
    out = []
    for base, _, names in os.walk(folder):
        out += [os.path.join(base, n) for n in names if n.endswith(".parquet")]
    return sorted(out)


def test_search_batch_restart_keeps_one_copy(spark, sf0001, tmp_path):
    out = str(tmp_path / "album_hits")
    stored = Catalog(spark, sf0001).album_hits
    n_stored = stored.count()
    batch = stored.agg(F.max("batch_id")).first()[0] + 1
    wide = dict(start_date="2000-01-01", end_date="2025-12-31", batch_id=batch)
    first = jobs.search_hits_ingest(spark, sf0001, **wide, out=out, run_time=dt.datetime(2026, 1, 1))
    n_first = first.count()
    assert first.filter(F.col("batch_id") == batch).count() > 0
    again = jobs.search_hits_ingest(spark, sf0001, **wide, out=out, run_time=dt.datetime(2026, 1, 2))
    assert again.count() == n_first
    assert again.filter(F.col("batch_id") < batch).count() == n_stored
    seqs = sorted(r[0] for r in again.filter(F.col("batch_id") == batch).select("hit_seq").collect())
    assert seqs == list(range(1, len(seqs) + 1))
    ids = [r[0] for r in again.select("hit_id").collect()]
    assert len(ids) == len(set(ids))


def test_second_search_adds_its_hits_whatever_was_left_over(spark, sf0001, tmp_path):
    out = str(tmp_path / "album_hits")
    os.makedirs(f"{out}.batch/attempt=interrupted")
    early = jobs.search_hits_ingest(spark, sf0001, "2000-01-01", "2009-12-31", out=out)
    n_stored, n_early = Catalog(spark, sf0001).album_hits.count(), early.count()
    later = jobs.search_hits_ingest(spark, sf0001, "2010-01-01", "2025-12-31", out=out)
    alone = jobs.search_hits_ingest(spark, sf0001, "2010-01-01", "2025-12-31").count() - n_stored
    assert alone > 0 and later.count() == n_early + alone


def test_batch_joins_the_hit_table_that_jobs_read(spark, sf0001, tmp_path):
    root = tmp_path / "tables"
    copy_tables(sf0001, root)
    n = Catalog(spark, str(root)).album_hits.count()
    hits = jobs.search_hits_ingest(spark, str(root), out=str(root / "album_hits.parquet"))
    ids = [r[0] for r in hits.select("hit_id").collect()]
    assert len(ids) > n and len(ids) == len(set(ids))
    assert Catalog(spark, str(root)).album_hits.count() == len(ids)


def test_refresh_resumes_and_repeats_without_change(spark, sf0001, tmp_path):
    cat = Catalog(spark, sf0001)
    folder = str(tmp_path / "run")
    when = dt.datetime(2026, 1, 1)
    partial = refresh.soundtrack_refresh(spark, cat, run_folder=folder, run_time=when, stop_after="albums")
    assert partial.count() == 0
    assert os.path.exists(os.path.join(folder, "albums.done"))
    assert not os.path.exists(os.path.join(folder, "soundtracks.done"))
    assert not os.path.exists(os.path.join(folder, "soundtracks"))
    albums_files = _files(os.path.join(folder, "albums"))
    done = refresh.soundtrack_refresh(spark, cat, run_folder=folder, run_time=when)
    assert _files(os.path.join(folder, "albums")) == albums_files  # the finished step was not redone
    report = {r["genre_id"]: tuple(r) for r in done.collect()}
    before = {step: _files(os.path.join(folder, step)) for step in refresh.STEPS}
    repeated = refresh.soundtrack_refresh(spark, cat, run_folder=folder, run_time=when)
    assert {step: _files(os.path.join(folder, step)) for step in refresh.STEPS} == before
    assert {r["genre_id"]: tuple(r) for r in repeated.collect()} == report

    fresh = refresh.soundtrack_refresh(spark, cat, run_folder=str(tmp_path / "fresh"), run_time=when)
    assert {r["genre_id"]: tuple(r) for r in fresh.collect()} == report
    genres = {r[0] for r in Catalog(spark, sf0001).genres.selectExpr("explode(genres.id)").collect()}
    assert set(report) == {g for g in genres if g is not None}


def test_published_refresh_is_what_the_next_one_builds_on(spark, sf0001, tmp_path):
    root = str(tmp_path / "tables")
    copy_tables(sf0001, root)
    n_hits, n_albums = Catalog(spark, root).album_hits.count(), Catalog(spark, root).albums.count()
    days = [("2000-01-01", "2012-12-31"), ("2013-01-01", "2025-12-31")]
    for start, end in days:
        jobs.soundtrack_refresh(spark, root, start, end, publish=True)
    cat = Catalog(spark, root)
    batches = published(spark, cat.path("album_hits"), "batch")
    new = [spark.read.parquet(folder).count() for folder in batches.values()]
    assert len(new) == 2 and min(new) > 0
    assert cat.album_hits.count() == n_hits + sum(new)
    albums = cat.albums.count()
    assert albums >= n_albums
    assert read_published(spark, cat.path("soundtracks")).count() == albums

    jobs.soundtrack_refresh(spark, root, *days[1], batch_id=max(batches), publish=True)  # repeated: nothing changes
    assert published(spark, cat.path("album_hits"), "batch") == batches
    assert len(published(spark, cat.path("albums"), "version")) == 2
    with pytest.raises(ValueError):
        jobs.soundtrack_refresh(spark, root, *days[0], batch_id=max(batches), publish=True)


def test_soundtrack_clean_writes_a_new_table_each_run(spark, sf0001, tmp_path):
    out = str(tmp_path / "soundtracks")
    n = jobs.soundtrack_clean(spark, sf0001, out=out).count()
    assert n == Catalog(spark, sf0001).albums.count()
    assert read_published(spark, out).count() == n
    assert jobs.soundtrack_clean(spark, sf0001, out=out).count() == n
    assert read_published(spark, out).count() == n  # the new version replaces the old one
    assert len(published(spark, out, "version")) == 2
    assert jobs.soundtrack_clean(spark, sf0001).count() == n
    assert jobs.soundtrack_clean(spark, sf0001).count() == n


def test_interrupted_refresh_step_leaves_its_folder(spark, sf0001, tmp_path):
    cat = Catalog(spark, sf0001)
    folder = str(tmp_path / "run")
    when = dt.datetime(2026, 1, 1)
    refresh.soundtrack_refresh(spark, cat, run_folder=folder, run_time=when, stop_after="albums")
    os.makedirs(os.path.join(folder, "soundtracks", "attempt=interrupted"))
    done = refresh.soundtrack_refresh(spark, cat, run_folder=folder, run_time=when)
    assert done.count() > 0
    assert os.path.isdir(os.path.join(folder, "soundtracks", "attempt=interrupted"))


def test_album_ids_positions_are_dense_and_ordered(spark, sf0001):
    rows = jobs.album_ids(spark, sf0001).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(len(rows)))
    keys = [(r["batch_id"], r["hit_seq"]) for r in rows]
    assert keys == sorted(keys)


def test_enrichment_slice_credits_first_search(spark, sf001):
    full = {r["album_info"]["album_id"]: r["movie_title"] for r in jobs.album_enrichment(spark, sf001).collect()}
    part = jobs.album_enrichment(spark, sf001, start=1000, stop=1500).collect()
    assert part and all(full[r["album_info"]["album_id"]] == r["movie_title"] for r in part)


def test_upsert_changes_one_row_per_album(spark, odd_dir, tmp_path):
    changes = jobs.upsert_changes(spark, odd_dir, out=str(tmp_path / "upsert")).collect()
    ids = [r["album_id"] for r in changes]
    assert len(ids) == len(set(ids))
    c = Catalog(spark, odd_dir)
    stored = {r[0] for r in c.albums.select("album_info.album_id").collect()}
    incoming = {r["album_info"]["album_id"] for r in jobs.album_enrichment(spark, odd_dir).collect()}
    assert set(ids) == stored | incoming
    kinds = {r["album_id"]: r["change"] for r in changes}
    assert {a for a, k in kinds.items() if k == "insert"} == incoming - stored
    assert {a for a, k in kinds.items() if k == "kept"} == stored - incoming
    snapshot = spark.read.parquet(str(tmp_path / "upsert" / "albums"))
    assert {r[0] for r in snapshot.select("album_info.album_id").collect()} == stored | incoming
