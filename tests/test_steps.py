"""Single steps, the upsert audit and both learned views on hand-written rows.

All titles, names, ids and figures below are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from soundreel import jobs, steps
from soundreel.plans import models
from soundreel.sources import table_path
from soundreel.sources.schemas import GENRES, MOVIES, SOUNDTRACKS, TABLE_SCHEMAS


def _raw(album, artists=("Ann Lee",), url="http://x"):
    return (album, f"Album {album}", "2020", 3, {"spotify": url} if url else {}, [(a,) for a in artists])


def _details(album, popularity):
    return (album, f"Album {album}", "2020", 3, "album", "u", [("Ann Lee",)], ([(1000, 1), (None, 2)],), popularity, "L", None)


TABLES = {
    "genres": [(1, [(12, "Adventure"), (18, "Drama")])],
    "movies": [
        (1, "Alpha", "en", [12], 8.0, 20_000, 5.0, "2025-01-01", None), (2, "Beta", "en", [12, 18], 6.0, 10, 1.0, "2025-01-02", None),
        (3, "", "en", [12], 7.0, 10, 1.0, "2025-01-01", None), (4, "Gamma", "en", None, 7.0, 10, 1.0, "2025-01-03", None),
        (5, None, "en", [18], 5.0, 10, 1.0, "1999-02-30", None),
    ],
    "search_responses": [
        ("AlphaMovie Sound Track", None, ([_raw("a1"), _raw("a2")],)), ("AlphaMovie Sound Track", None, ([_raw("a1"), _raw("a2")],)),
        ("BetaMovie Sound Track", "timeout", None),
    ],
    "album_hits": [
        ("h1", 1, 1, None, "Alpha", _raw("a1")), ("h2", 1, 2, None, "Beta", _raw("a1", url=None)), ("h3", 2, 1, None, None, _raw("a3")),
    ],
    "album_responses": [_details("a1", 50), _details("a1", 50), _details("a4", 10)],
    "albums": [
        ("Alpha", ("a1", "Album a1", "2020", 3, "http://x", ["Ann Lee", "", "Bo, Jr."]), _details("a1", 40)),
        ("Old", ("a9", "Album a9", "2020", 3, "http://x", None), _details("a9", None)),
    ],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small") / "tables")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(table_path(folder, name))
    return folder


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_projected_scan(spark, root):
    assert _rows(steps.scan_projected_titles(spark, root)) == [("", "2025-01-01"), ("Alpha", "2025-01-01"), ("Beta", "2025-01-02")]


def test_appending_twice_stores_rows_twice(spark, root, tmp_path):
    rows = [("a1", "Alpha", 40, 3, 1000, "Ann Lee, Bo, Jr."), ("a9", "Old", None, 3, 1000, "")]
    out = str(tmp_path / "soundtracks")
    assert _rows(steps.sink_append(spark, root, out)) == rows
    assert _rows(steps.sink_append(spark, root, out)) == sorted(rows * 2, key=str)


def test_titles_with_their_answers(spark, root):
    rows = {r["title"]: (r["movie_id"], r["error"], r["items"]) for r in steps.join_search(spark, root).collect()}
    assert rows == {"Alpha": (1, None, 2), "Beta": (2, "timeout", None), "Gamma": (4, None, None)}


def test_first_hits_with_details(spark, root):
    assert _rows(steps.join_details(spark, root)) == [("a1", "Alpha", True), ("a3", None, False)]


def test_defaults_of_missing_fields(spark, root):
    assert _rows(steps.nested_defaults(spark, root)) == [("h1", "Alpha", "http://x"), ("h2", "Beta", None), ("h3", "UNKNOWN TITLE", "http://x")]


def test_years_as_numbers(spark, root):
    assert _rows(steps.coerce_numeric_years(spark, root)) == sorted([(12, 2025.0, 7.0), (18, 2025.0, 6.0), (18, None, 5.0)], key=str)


def test_upsert_audit_of_each_kind(spark, root):
    assert _rows(jobs.upsert_changes(spark, root)) == [("a1", "update"), ("a9", "kept")]
    assert "insert" not in {r[1] for r in _rows(jobs.upsert_changes(spark, root))}


def test_albums_current_after_an_upsert_are_the_same(spark, root, tmp_path):
    fresh = str(tmp_path / "tables")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(table_path(fresh, name)) if name != "albums" else None
    jobs.album_enrichment_upsert(spark, root, out=table_path(fresh, "albums"))
    assert _rows(jobs.upsert_changes(spark, fresh)) == [("a1", "same"), ("a9", "kept")]


def test_popularity_model_learns_a_line(spark):
    """Popularity follows rating exactly, so the model must too; the baseline can't."""
    rng = random.Random(4)
    ratings = {i: rng.choice(range(10, 90)) / 10 for i in range(300)}
    movies = spark.createDataFrame([(i, f"T{i}", "en", [12], r, 100, 1.0, "2001-01-01", None) for i, r in ratings.items()], MOVIES)
    tracks = spark.createDataFrame([(f"a{i}", f"t{i}", int(10 * r), 1, 1, "") for i, r in ratings.items()], SOUNDTRACKS)
    genres = spark.createDataFrame(TABLES["genres"], GENRES)
    rows = {r["split"]: r for r in models.soundtrack_popularity_model(movies, genres, tracks).collect()}
    assert rows["train"]["movies"] + rows["holdout"]["movies"] == 300
    assert all(r["rmse"] < 0.5 < 15 < r["baseline_rmse"] and r["r2"] > 0.99 for r in rows.values())


def test_genres_of_like_profile_share_a_cluster(spark):
    """Genres 1 to 4 hold loved films, 5 to 8 obscure ones; 9 holds none."""
    genres = spark.createDataFrame([(1, [(g, f"G{g}") for g in range(1, 10)])], GENRES)
    films = [(10 * g + i, f"F{g} {i}", "en", [g], *((9.0, 50_000, 90.0) if g <= 4 else (3.0, 50, 1.0)), "2001-01-01", None) for g in range(1, 9) for i in range(3)]
    none = spark.createDataFrame([], SOUNDTRACKS)
    rows = {r["genre_id"]: r for r in models.genre_profile_clusters(spark.createDataFrame(films, MOVIES), genres, none, k=2).collect()}
    assert len({rows[g]["cluster"] for g in (1, 2, 3, 4)}) == len({rows[g]["cluster"] for g in (5, 6, 7, 8)}) == 1
    assert rows[1]["cluster"] != rows[5]["cluster"] and rows[9]["cluster"] is None
    assert np.isclose([rows[g]["distance"] for g in range(1, 9)], 0, atol=1e-6).all()


def test_slices_read_only_their_batches(spark, tmp_path):
    """Whole batches before and after the slice stay unread; positions go on from the hits left out."""
    from soundreel.plans import ingest
    hits = [(f"h{b}-{s}", b, s, None, "T", _raw(f"a{b}-{s}")) for b in (0, 3, 4, 9) for s in (5, 2, 8)]
    table = spark.createDataFrame(hits, TABLE_SCHEMAS["album_hits"])
    order = [f"a{b}-{s}" for b in (0, 3, 4, 9) for s in (2, 5, 8)]
    table.write.parquet(str(tmp_path / "hits"))
    stored = spark.read.schema(TABLE_SCHEMAS["album_hits"]).parquet(str(tmp_path / "hits"))
    read = []
    whole = ingest.album_ids
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ingest, "album_ids", lambda df: read.append({r[0] for r in df.select("batch_id").collect()}) or whole(df))
        for start, stop in ((4, 8), (0, 3), (None, 2), (11, None), (12, 20), (5, 5)):
            got = ingest.album_id_slice(stored, start, stop).orderBy("position").collect()
            assert [(r["position"], r["album_id"]) for r in got] == list(enumerate(order))[start:stop]
    assert read == [{3, 4}, {0}, {0}, {9}, set(), read[-1]] and len(read[-1]) <= 1
