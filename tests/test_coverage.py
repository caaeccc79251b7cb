"""Movie choice, movie status and the dashboard of one genre on small tables.

All titles, names and ids below are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

from soundreel import jobs
from soundreel.plans import coverage
from soundreel.sources import Catalog
from soundreel.sources.schemas import ALBUM_HITS, ALBUM_RESPONSES, ALBUMS, MOVIES, SEARCH_RESPONSES


def _movie(movie_id, title, date=None):
    return (movie_id, title, None, None, None, None, None, date, None)


def _album(album_id, title, date=None):
    return (title, (album_id, "x", date, 1, None, []), None)


def _hit(n, term, album):
    return (f"{n:024x}", 1, n, None, term, (album, "x", None, 1, None, None))


def _answer(title, error=None, items=None):
    return (f"{title}Movie Sound Track", error, None if items is None else (items,))


def test_closest_movie_of_a_title(spark):
    movies = [_movie(1, "Remake", "1960-05-01"), _movie(2, "REMAKE", "1999-01-01"), _movie(3, "Remake", "2001-12-31"),
              _movie(4, "Remake", "1999-02-30"), _movie(5, "Undated", None), _movie(6, "undated", ""), _movie(7, None, "2000-01-01"),
              _movie(8, "Remake ", "2000-01-01")]
    albums = [_album("a", "remake", "1961"), _album("b", "Remake", "2000-06-01"), _album("c", "Remake", "2000-6-1"),
              _album("d", "Undated", "1990"), _album("e", "Nowhere", "1990"), _album("b", "Remake", "2000-06-01"), _album("f", "Remake", "2001-01-01")]
    rows = coverage.soundtrack_movie_choice(spark.createDataFrame(movies, MOVIES), spark.createDataFrame(albums, ALBUMS)).collect()
    assert sorted((r["album_id"], r["movie_id"], r["year_gap"], r["candidates"]) for r in rows) == sorted([
        ("a", 1, 1, 4), ("b", 2, 1, 4), ("b", 2, 1, 4), ("f", 3, 0, 4), ("c", 1, None, 4), ("d", 5, None, 2)],
        key=lambda r: r[:2])


def test_closest_movie_matches_brute_force_on_a_shared_title(spark):
    rng = random.Random(1)
    years = {i: rng.choice([None, *range(1920, 2025)]) for i in range(4000)}
    wanted = {f"a{i}": rng.choice([None, *range(1900, 2030)]) for i in range(300)}
    movies = spark.createDataFrame([_movie(i, rng.choice(["Same", "SAME"]), y and f"{y}-01-01") for i, y in years.items()], MOVIES)
    albums = spark.createDataFrame([_album(a, "same", y and str(y)) for a, y in wanted.items()], ALBUMS)
    plan = coverage.soundtrack_movie_choice(movies, albums)
    got = {r["album_id"]: (r["movie_id"], r["year_gap"]) for r in plan.collect()}
    for album, year in wanted.items():
        known = year is not None
        best = min(years, key=lambda m: (not known or years[m] is None, abs(year - years[m]) if known and years[m] else 0, m))
        assert got[album] == (best, year - years[best] if known and years[best] else None)


def test_each_status_of_a_movie(spark):
    movies = [_movie(1, "STORED"), _movie(2, None), _movie(3, ""), _movie(4, "Elsewhere"), _movie(5, "Landed"), _movie(6, "Bare"),
              _movie(7, "Never"), _movie(8, "Broken"), _movie(9, "Nothing"), _movie(10, "Waiting"), _movie(11, " "), _movie(12, "waiting"),
              _movie(13, "No list"), _movie(14, "Waiting")]
    albums = [_album("s1", "Stored"), _album("s2", "Other")]
    hits = [_hit(1, "Elsewhere", "s2"), _hit(2, "Elsewhere", "zz"), _hit(3, "Landed", "r1"), _hit(4, "Bare", "zz"), _hit(5, "Bare", "yy")]
    details = [(i, *[None] * 10) for i in ("r1", "r1", "s2")]
    album = ("n1", "x", None, 1, None, None)
    answers = [_answer("Broken", "timeout"), _answer("Broken", "timeout"), _answer("Nothing", None, []), _answer("Waiting", None, [album]),
               _answer(" ", "timeout"), _answer("No list")]
    rows = coverage.movie_soundtrack_status(
        spark.createDataFrame(movies, MOVIES), spark.createDataFrame(answers, SEARCH_RESPONSES), spark.createDataFrame(hits, ALBUM_HITS),
        spark.createDataFrame(details, ALBUM_RESPONSES), spark.createDataFrame(albums, ALBUMS)).collect()
    assert len(rows) == len(movies) and {r["movie_id"]: r["status"] for r in rows} == {
        1: "matched", 2: "no title", 3: "no title", 4: "other title", 5: "not enriched", 6: "no details", 7: "not landed", 8: "failed",
        9: "no album", 10: "not ingested", 11: "failed", 12: "not landed", 13: "no album", 14: "not ingested"}


def test_dashboard_of_one_genre(spark, sf0001):
    by_name = sorted(map(tuple, jobs.genre_dashboard(spark, sf0001, "aDVENTURE").collect()), key=str)
    genre_id = jobs.genre_lookup(spark, sf0001).first()["genre_id"]
    assert by_name == sorted(map(tuple, jobs.genre_dashboard(spark, sf0001, genre_id).collect()), key=str) != []
    assert jobs.genre_dashboard(spark, sf0001, "no such genre").count() == jobs.genre_dashboard(spark, sf0001, -5).count() == 0


def test_dashboard_of_genre_zero_matches_its_queries(spark, sf0001):
    listed = {r[0] for r in Catalog(spark, sf0001).genres.selectExpr("explode(genres.id)").collect()}
    assert 0 in listed
    rows = jobs.genre_dashboard(spark, sf0001, 0).collect()
    field = {(r["section"], r["position"], r["field"]): r["number"] if r["text"] is None else r["text"] for r in rows}
    assert len(field) == len(rows)
    stats = jobs.genre_stats(spark, sf0001).filter("genre_id = 0").first()
    assert field["stats", 1, "total_movie_counts"] == stats["total_movie_counts"]
    assert field["stats", 1, "movie_avg_rating"] == pytest.approx(stats["movie_avg_rating"])
    years = jobs.genre_timeline(spark, sf0001).filter("genre_id = 0").dropna().orderBy("release_year").collect()
    assert [field["timeline", i + 1, "release_year"] for i in range(len(years))] == [r["release_year"] for r in years]
    top = jobs.top_composers(spark, sf0001).filter("genre_id = 0").collect()
    assert {(r["rank"], r["composer"]) for r in top} == {(p, v) for (s, p, f), v in field.items() if (s, f) == ("top_composers", "composer")}
