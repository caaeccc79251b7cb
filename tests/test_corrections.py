"""Single rules with hand-written rows; titles and ids are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from soundreel import jobs
from soundreel.functions.text import blank
from soundreel.operators import connected_components
from soundreel.plans import matching, models, quality
from soundreel.sources import published, read_published, upsert_by_key
from soundreel.sources.schemas import ALBUMS, GENRES, MOVIES, SOUNDTRACKS


def test_only_spaces_tabs_and_newlines_are_blank(spark):
    rows = [("", True), (" \t\n", True), ("\r", False), ("a\n", False), (None, True)]
    got = spark.createDataFrame(rows, "title string, want boolean").select(blank("title").alias("b"), "want").collect()
    assert all(r["b"] == r["want"] for r in got)


def test_each_mismatching_album_row_is_listed(spark):
    albums = spark.range(2).select(F.lit("t").alias("movie_title"), F.lit("a1").alias("id"))
    schema = spark.createDataFrame([], ALBUMS).schema
    info, details = (schema[c].dataType.simpleString() for c in ("album_info", "album_details"))
    albums = albums.select(
        "movie_title",
        F.from_json(F.lit('{"album_id": "a1", "total_tracks": 3}'), info).alias("album_info"),
        F.from_json(F.lit('{"total_tracks": 2}'), details).alias("album_details"),
    )
    assert [tuple(r) for r in quality.album_track_count_mismatch(albums).collect()] == [("a1", 3, 2, 0)] * 2


def test_correlation_of_nearly_equal_ratings(spark):
    n = 100_000
    genres = spark.createDataFrame([(1, [(7, "G")])], GENRES)
    title = F.concat(F.lit("t"), F.col("id") % 1000)
    blank_row = {f.name: F.lit(None).cast(f.dataType) for f in spark.createDataFrame([], MOVIES).schema}
    movies = spark.range(n).select(*[
        {"movie_id": F.col("id"), "title": title, "genre_ids": F.array(F.lit(7)),
         "vote_average": 7.0 + (F.col("id") % 1000) * 1e-9}.get(c, v).alias(c) for c, v in blank_row.items()])
    blank_row = {f.name: F.lit(None).cast(f.dataType) for f in spark.createDataFrame([], SOUNDTRACKS).schema}
    tracks = spark.range(1000).select(*[
        {"movie_title": F.concat(F.lit("t"), F.col("id")), "soundtrack_popularity": (F.col("id") % 90).cast("int")}.get(c, v).alias(c)
        for c, v in blank_row.items()])
    got = matching.pair_rating_correlation(movies, genres, tracks).first()
    want = movies.join(tracks, F.col("title") == F.col("movie_title")).select(
        F.corr((F.col("vote_average") - 7.0) * 1e9, F.col("soundtrack_popularity").cast("double"))).first()[0]
    assert got["n"] == n and got["r"] == pytest.approx(want, abs=1e-5)


def test_every_genre_is_a_feature(spark):
    genres = spark.createDataFrame([(1, [(i, f"g{i}") for i in range(1500)])], GENRES)
    blank_row = {f.name: F.lit(None).cast(f.dataType) for f in spark.createDataFrame([], MOVIES).schema}
    movies = spark.range(30).select(*[{"movie_id": F.col("id"), "title": F.lit("t"), "genre_ids": F.array(F.lit(1499), F.lit(1499))}.get(c, v).alias(c) for c, v in blank_row.items()])
    tracks = spark.createDataFrame([("a", "T", 5, 1, 1, "x")], "album_id string, movie_title string, soundtrack_popularity int, total_tracks int, total_soundtrack_duration_ms bigint, artists string")
    rows, features = models.popularity_training_rows(movies, genres, tracks)
    first = rows.select("genre_flags", "holdout").collect()
    assert "genre_flags" in features and first[0]["genre_flags"].size == 1500 and first[0]["genre_flags"][1499] == 1.0
    assert len({r["holdout"] for r in first}) == 1  # one title, one side


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 300)] + [(1, k) for k in range(2, 60)] + [(70, 70), (None, 5)]
    got = {r["node"]: r["label"] for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {**{i: 100 for i in range(100, 301)}, **{i: 1 for i in range(1, 60)}, 70: 70}


@pytest.mark.parametrize("job", [jobs.genre_stats, jobs.top_movies, jobs.genre_report])
def test_one_genre_equals_its_part_of_all_genres(spark, sf001, job):
    whole = {repr(r) for r in job(spark, sf001).filter("genre_id = 18").collect()}
    assert whole and {repr(r) for r in job(spark, sf001, genre_id=18).collect()} == whole


def test_upsert_keeps_fields_that_new_records_lack(spark):
    stored = spark.createDataFrame([(1, "old", "note"), (2, "kept", "other")], "id long, name string, note string")
    new = spark.createDataFrame([(1, "new", 5), (3, None, 6)], "id long, name string, rank long")
    got = upsert_by_key(stored, new, F.col("id"), F.col("id")).select("id", "name", "note", "rank").collect()
    assert sorted(map(tuple, got)) == [(1, "new", "note", 5), (2, "kept", "other", None), (3, None, None, 6)]


def test_composer_named_twice_on_an_album(spark):
    rows = [("a", "T", 10, 1, 1, "Ann, Ben, Ann"), ("b", "t", 20, 1, 1, "Ann"), ("c", "u", None, 1, 1, None)]
    tracks = spark.createDataFrame(rows, SOUNDTRACKS)
    got = {r["composer"]: (r["n_albums"], r["credits"], r["mean_popularity"], r["n_titles"]) for r in matching.composer_profiles(tracks).collect() if r["composer"] in ("Ann", "Ben")}
    assert got == {"Ann": (2, 3, 15.0, 1), "Ben": (1, 1, 10.0, 1)}


def test_search_rejects_lie_beside_the_new_hits(spark, sf001, tmp_path):
    for _ in range(2):  # a restart adds nothing
        jobs.search_hits_ingest(spark, sf001, batch_id=900, out=f"{tmp_path}/album_hits").count()
    rejects = read_published(spark, f"{tmp_path}/ingest_rejects")
    want = jobs.ingest_rejects(spark, sf001).filter("stage = 'search'")
    assert list(published(spark, f"{tmp_path}/ingest_rejects", "batch")) == [900]
    assert sorted(map(tuple, rejects.collect())) == sorted(map(tuple, want.collect())) and rejects.count()
