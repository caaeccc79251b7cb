"""Golden answers on small tables built here, each row chosen to pin one rule.

All titles, names and ids below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from soundreel.functions import artist_names_json
from soundreel.plans import analytics, genres as genre_plans, ingest, matching, report
from soundreel.plans.relations import soundtrack_rows
from soundreel.sources import scan_collection
from soundreel.sources.schemas import ALBUM_RESPONSES, GENRES, MOVIES, SEARCH_RESPONSES, SOUNDTRACKS
from tests.compare import assert_same_rows

GENRE_DOCS = [
    {"doc_id": 1, "genres": [{"id": 12, "name": "Adventure"}, {"id": 18, "name": "Drama"}, {"id": 0, "name": "Zero"}]},
    {"doc_id": 2, "genres": [{"id": 18, "name": "Drama"}, {"id": 37, "name": "Western"}]},
]

MOVIE_ROWS = [
    (1, "Alpha", [12, 18], 8.5, 20000, 100.0, "2001-05-01"),
    (2, "ALPHA", [12], 7.0, 15000, 50.0, "2019-07-01"),
    (3, "Alpha", [12], 6.0, 12000, 30.0, "2019-01-01"),
    (4, "Beta", [12, 12], 8.0, 10001, 40.0, "2001-12-31"),
    (5, "Gamma", [12], 9.0, 10000, 20.0, ""),
    (6, "Delta", [12], 7.5, 30000, 60.0, None),
    (7, "Epsilon", [12], 6.5, 11000, None, "2019-03-03"),
    (8, "Zeta", [18], None, 5, 10.0, "2020-02-30"),
    (9, "Eta", [], 5.0, 50000, 5.0, "2001-01-01"),
    (10, None, [0], 9.5, 40000, 1.0, "2001-06-06"),
    (11, "", None, 4.0, 1, 2.0, "2001-07-07"),
]

SOUNDTRACK_ROWS = [
    ("a1", "alpha", 70, 20, 3600000, "Ann Lee, Bo Ray"),
    ("a2", "Alpha", 40, 10, 1800000, "Ann Lee"),
    ("a3", "Beta", 55, 12, 2400000, "Cy Dunn, Jr."),
    ("a4", "Gamma", 30, 8, 0, ""),
    ("a5", "Epsilon", None, 15, 1000, "Bo Ray"),
    ("a6", "Orphan", 99, 1, 1, "Nobody"),
]


def _json_table(spark, tmp_path, name, schema, rows):
    path = tmp_path / f"{name}.json"
    path.write_text("\n".join(json.dumps(r) for r in rows))
    return scan_collection(spark, str(path), fmt="json", schema=schema)


@pytest.fixture()
def tables(spark, tmp_path):
    genres = _json_table(spark, tmp_path, "genres", GENRES, GENRE_DOCS)
    movies = spark.createDataFrame(
        [(*r[:1], r[1], None, r[2], r[3], r[4], r[5], r[6], None) for r in MOVIE_ROWS], MOVIES
    )
    soundtracks = spark.createDataFrame(SOUNDTRACK_ROWS, SOUNDTRACKS)
    return genres, movies, soundtracks


def _genre(df, gid):
    return df.filter(F.col("genre_id") == gid)


def test_genre_lookup_and_names(tables):
    genres, _, _ = tables
    assert [r[0] for r in genre_plans.genre_lookup(genres, "aDvEnTuRe").collect()] == [12]
    assert [r[0] for r in genre_plans.genre_lookup(genres, "zero").collect()] == [0]
    assert genre_plans.genre_lookup(genres, "Noir").collect() == []
    assert [r[0] for r in genre_plans.genre_names(genres).collect()] == ["Adventure", "Drama", "Western", "Zero"]


def test_genre_stats(tables):
    genres, movies, _ = tables
    stats = analytics.genre_stats(movies, genres)
    assert_same_rows(_genre(stats, 12).collect(), [(12, 7.5, 15428.714286, 50.0, 7)], tol=1e-6)
    assert_same_rows(_genre(stats, 37).collect(), [(37, None, None, None, 0)])


def test_genre_timeline(tables):
    genres, movies, _ = tables
    got = _genre(analytics.genre_timeline(movies, genres), 12).collect()
    assert_same_rows(got, [(12, None, 9.0, 20.0, 1), (12, 2001, 8.25, 70.0, 2), (12, 2019, 6.5, 40.0, 3)])


def test_top_movies(tables):
    genres, movies, soundtracks = tables
    top = analytics.top_movies(movies, genres, soundtracks)
    got = [(r["movie_id"], r["album_id"]) for r in _genre(top, 12).orderBy("rank").collect()]
    assert got == [(1, "a1"), (4, "a3"), (2, "a1")]
    three = analytics.top_movies(movies, genres, soundtracks, candidates=3)
    got = [(r["movie_id"], r["album_id"]) for r in _genre(three, 12).orderBy("rank").collect()]
    assert got == [(1, "a1"), (4, "a3")]
    assert _genre(top, 0).collect() == []
    first = _genre(top, 12).orderBy("rank").first()
    assert first["movie_title"] == "alpha"  # the soundtrack's spelling


def test_avg_track_count(tables):
    genres, movies, soundtracks = tables
    got = {r["genre_id"]: r["avg_tracks"] for r in analytics.avg_track_count(movies, genres, soundtracks).collect()}
    assert got[12] == 13.89 and got[18] == 15.0 and got[37] == 0.0


def test_top_composers(tables):
    genres, movies, soundtracks = tables
    top = _genre(analytics.top_composers(movies, genres, soundtracks), 12).orderBy("rank")
    assert [(r["composer"], r["credit_count"]) for r in top.collect()] == [("Ann Lee", 6), ("Bo Ray", 4), ("", 1)]


def test_rating_fit(tables):
    genres, movies, soundtracks = tables
    fit = analytics.top_movie_fit(analytics.top_movies(movies, genres, soundtracks), genres)
    g12 = _genre(fit, 12).first()
    assert g12["r"] == pytest.approx(-0.188982, abs=1e-6)
    assert g12["slope"] == pytest.approx(-2.142857, abs=1e-6)
    assert g12["intercept"] == pytest.approx(81.785714, abs=1e-6)
    g18 = _genre(fit, 18).first()
    assert (g18["r"], g18["slope"], g18["intercept"]) == (None, None, None)


def test_correlation_of_constant_side_is_null(spark):
    top = spark.createDataFrame([(1, 1.0, 2), (1, 1.0, 3)], "genre_id int, vote_average double, soundtrack_popularity int")
    genres = spark.createDataFrame([(1, [(1, "One")])], GENRES)
    row = analytics.top_movie_fit(top, genres).first()
    assert row["n_top"] == 2 and row["r"] is None and row["slope"] is None


def test_genre_report_keeps_empty_genres(tables):
    genres, movies, soundtracks = tables
    rows = {r["genre_id"]: r for r in report.genre_report(movies, genres, soundtracks).collect()}
    assert set(rows) == {0, 12, 18, 37}
    assert rows[37]["total_movie_counts"] == 0 and rows[37]["avg_tracks"] == 0.0
    assert rows[12]["genre_name"] == "Adventure"


def test_orphans_and_matches(tables):
    _, movies, soundtracks = tables
    assert [r["album_id"] for r in matching.orphan_soundtracks(movies, soundtracks).collect()] == ["a6"]
    pairs = matching.movie_soundtrack_matches(movies, soundtracks)
    # three Alpha spellings times two Alpha albums, plus Beta, Gamma and Epsilon
    assert pairs.count() == 3 * 2 + 3


SEARCH_ROWS = [
    {"query": "AlphaMovie Sound Track", "albums": {"items": [
        {"id": "b1", "total_tracks": 20, "external_urls": {"spotify": "https://example.com/b1"},
         "artists": [{"name": "Ann Lee"}, {"name": "Bo Ray"}]}, {"id": "b9"}]}},
    {"query": "ALPHAMovie Sound Track", "albums": {"items": [{"id": "b1", "total_tracks": 99}]}},
    {"query": "BetaMovie Sound Track", "albums": {"items": [
        {"id": "b2", "total_tracks": 12, "artists": [{"name": "Cy Dunn, Jr."}, {"name": None}]}]}},
    {"query": "EpsilonMovie Sound Track", "albums": {"items": [{"id": "b3"}]}},
    {"query": "EtaMovie Sound Track", "albums": {"items": []}},
    {"query": "ZetaMovie Sound Track", "error": "timeout"},
]

DETAIL_ROWS = [
    {"id": "b1", "album_type": "album", "total_tracks": 21, "popularity": 70,
     "tracks": {"items": [{"duration_ms": 1000}, {"duration_ms": 2500}, {}]}},
    {"id": "b2", "album_type": "single", "total_tracks": 12, "popularity": 55},
]


@pytest.fixture()
def landed(spark, tmp_path, tables):
    _, movies, _ = tables
    responses = _json_table(spark, tmp_path, "search_responses", SEARCH_RESPONSES, SEARCH_ROWS)
    details = _json_table(spark, tmp_path, "album_responses", ALBUM_RESPONSES, DETAIL_ROWS)
    return movies, responses, details


RUN = dt.datetime(2026, 5, 1, 12, 0, 0)


def test_ingest_chain(landed):
    movies, responses, details = landed
    titles = ingest.titles_by_date(movies, "2001-01-01", "2020-12-31")
    assert sorted(r["movie_id"] for r in titles.collect()) == [1, 2, 3, 4, 7, 8, 9]

    hits = ingest.search_hits(titles, responses, 0, RUN)
    got = sorted((r["hit_seq"], r["search_term"], r["raw_data"]["id"]) for r in hits.collect())
    assert got == [(1, "Alpha", "b1"), (2, "ALPHA", "b1"), (3, "Alpha", "b1"), (4, "Beta", "b2"), (5, "Epsilon", "b3")]
    assert len({r["hit_id"] for r in hits.collect()}) == 5

    records = ingest.enrichment_records(hits, details)
    assert sorted((r["album_info"]["album_id"], r["movie_title"]) for r in records.collect()) == [
        ("b1", "Alpha"), ("b2", "Beta")]
    sliced = ingest.enrichment_records(hits, details, start=1, stop=2)
    assert [(r["album_info"]["album_id"], r["movie_title"]) for r in sliced.collect()] == [("b1", "Alpha")]

    cleaned = soundtrack_rows(records).collect()
    assert_same_rows(cleaned, [("b1", "Alpha", 70, 20, 3500, "Ann Lee, Bo Ray"),
                               ("b2", "Beta", 55, 12, 0, "Cy Dunn, Jr.")])

    rejects = ingest.ingest_rejects(titles, responses, hits, details).collect()
    assert sorted(tuple(r) for r in rejects) == [("enrich", "b3", "no details"), ("search", "Zeta", "timeout")]


def _as_json(df):
    return sorted(r[0] for r in df.select(F.to_json(F.struct(*df.columns))).collect())


def test_upsert_twice_equals_once(landed):
    movies, responses, details = landed
    titles = ingest.titles_by_date(movies, "2001-01-01", "2020-12-31")
    hits = ingest.search_hits(titles, responses, 0, RUN)
    records = ingest.enrichment_records(hits, details)
    empty = records.limit(0)
    once = ingest.upsert_albums(empty, records)
    twice = ingest.upsert_albums(once, records)
    key = F.col("album_info.album_id")
    assert [r[0] for r in once.select(key).orderBy(key).collect()] == ["b1", "b2"]
    assert _as_json(once) == _as_json(twice)
    changes = {r["album_id"]: r["change"] for r in ingest.upsert_changes(once, records).collect()}
    assert changes == {"b1": "same", "b2": "same"}


def test_bad_bounds_fail_before_reading(tables):
    _, movies, _ = tables
    for start, end in [("2001-1-01", "2001-12-31"), ("2001-02-30", "2001-12-31"), ("2001-01-01", "2001")]:
        with pytest.raises(ValueError):
            ingest.titles_by_date(movies, start, end)


@pytest.mark.parametrize(
    "text,expected",
    [
        ('["A",{"name":"B"},{"id":1},"",7,null,["Z"]]', "A, B"),
        ('{"name":"C"}', "C"),
        ('"D"', "D"),
        ('{"id":1}', ""),
        ("42", ""),
        ("null", ""),
        ("[]", ""),
        (None, ""),
    ],
)
def test_artist_names_from_untyped_json(spark, text, expected):
    df = spark.createDataFrame([(text,)], "j string")
    assert df.select(artist_names_json("j")).first()[0] == expected
