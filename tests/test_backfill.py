"""The backfill against single refreshes month by month, and its restarts."""

from __future__ import annotations

import calendar
import datetime as dt

import pytest

from soundreel import jobs
from soundreel.plans import backfill, refresh
from soundreel.sources import Catalog, published, read_published, table_path
from soundreel.sources.schemas import ALBUMS
from tests.conftest import copy_tables

MONTHS = ["2024-12", "2025-01", "2025-02", "2025-03"]
WHEN = dt.datetime(2026, 1, 1)


def _albums(rows):
    return sorted((r["album_info"]["album_id"], r["movie_title"], str(r["album_details"])) for r in rows)


@pytest.fixture(scope="module")
def month_by_month(spark, sf0001, tmp_path_factory):
    """Tables after one published refresh for each month, and the counts that they show."""
    root = str(tmp_path_factory.mktemp("refreshed") / "tables")
    copy_tables(sf0001, root)
    summary = []
    for month in MONTHS:
        cat = Catalog(spark, root)
        start, end = f"{month}-01", f"{month}-{calendar.monthrange(*map(int, month.split('-')))[1]}"
        before = {r[0] for r in cat.albums.select("album_info.album_id").collect()}
        batch = refresh.next_free_batch(cat)
        titles = jobs.titles_by_date(spark, root, start, end).count()
        failed = jobs.ingest_rejects(spark, root, start, end).filter("stage = 'search'").count()
        refresh.soundtrack_refresh(spark, cat, start, end, run_time=WHEN, publish=True)
        after = Catalog(spark, root)
        ids = {r[0] for r in after.albums.select("album_info.album_id").collect()}
        hits = after.album_hits.filter(f"batch_id = {batch}").count()
        summary.append((month, batch, titles, hits, failed, len(ids - before), after.albums.count()))
    return root, summary


def test_backfill_equals_single_refreshes(spark, sf0001, month_by_month, tmp_path):
    refreshed, summary = month_by_month
    folder = str(tmp_path / "run")
    rows = backfill.ingest_backfill(spark, Catalog(spark, sf0001), MONTHS[0], MONTHS[-1], run_folder=folder, run_time=WHEN).collect()
    assert [tuple(r) for r in rows] == summary and sum(r["new_hits"] for r in rows) > 0
    got, want = Catalog(spark, f"{folder}/tables"), Catalog(spark, refreshed)
    assert _albums(got.albums.collect()) == _albums(want.albums.collect())
    hits = lambda c: sorted(tuple(r) for r in c.album_hits.select("hit_id", "batch_id", "hit_seq", "search_term", "raw_data.id").collect())
    assert hits(got) == hits(want)
    cleaned = read_published(spark, table_path(f"{folder}/tables", "soundtracks"))
    assert cleaned.count() == got.albums.count()
    assert jobs.top_movies(spark, f"{folder}/tables").count() == jobs.top_movies(spark, refreshed).count()


def test_backfill_resumes_at_the_stopped_month_and_repeats_without_change(spark, sf0001, month_by_month, tmp_path):
    root, folder = str(tmp_path / "tables"), str(tmp_path / "run")
    copy_tables(sf0001, root)
    run = lambda **more: [tuple(r) for r in backfill.ingest_backfill(
        spark, Catalog(spark, root), MONTHS[0], MONTHS[-1], run_folder=folder, publish=True, **more).collect()]
    assert run(stop_after=MONTHS[1]) == month_by_month[1][:2]
    assert published(spark, table_path(root, "album_hits"), "batch") == {}
    kept = [refresh.StepRun(spark, f"{folder}/{m}").done("album_hits") for m in MONTHS[:2]]
    assert run() == month_by_month[1]
    assert [refresh.StepRun(spark, f"{folder}/{m}").done("album_hits") for m in MONTHS[:2]] == kept
    state = [published(spark, table_path(root, n), k) for n in ("album_hits", "albums", "soundtracks") for k in ("batch", "version")]
    assert len(state[0]) == len(MONTHS) and len(state[3]) == len(state[5]) == 1
    n = Catalog(spark, root).album_hits.count()
    assert run() == run(batch_id=month_by_month[1][0][1]) == month_by_month[1]
    assert state == [published(spark, table_path(root, n), k) for n in ("album_hits", "albums", "soundtracks") for k in ("batch", "version")]
    assert Catalog(spark, root).album_hits.count() == n
    with pytest.raises(ValueError):
        run(batch_id=5000)


def test_later_hit_of_a_stored_album_renames_it(spark, sf0001, tmp_path):
    """An album that is stored but that no hit found is replaced once a later month finds it."""
    root = str(tmp_path / "tables")
    copy_tables(sf0001, root)
    first = backfill.ingest_backfill(spark, Catalog(spark, root), "2025-01", "2025-02", run_folder=str(tmp_path / "a"))
    records = refresh.StepRun(spark, str(tmp_path / "a" / "2025-02")).read("records", ALBUMS)
    if not records.count():
        pytest.skip("no album of the second month is new")
    stored = records.selectExpr("'made up for the test' AS movie_title", "album_info", "album_details")
    Catalog(spark, root).albums.unionByName(stored).write.parquet(str(tmp_path / "albums"))
    cat = Catalog(spark, root, {"albums": str(tmp_path / "albums")})
    again = backfill.ingest_backfill(spark, cat, "2025-01", "2025-02", run_folder=str(tmp_path / "b")).collect()
    assert [r["albums_total"] for r in again][-1] == first.collect()[-1]["albums_total"]
    assert again[-1]["new_albums"] == 0
    titles = {r[0] for r in Catalog(spark, str(tmp_path / "b" / "tables")).albums.select("movie_title").collect()}
    assert "made up for the test" not in titles


def test_months_are_checked():
    assert backfill.months_between("2024-11", "2025-02") == ["2024-11", "2024-12", "2025-01", "2025-02"]
    for first, last in (("2025-1", "2025-02"), ("2025-02", "2025-01"), ("2025-13", "2026-01"), ("0000-01", "0000-02")):
        with pytest.raises(ValueError):
            backfill.months_between(first, last)
