"""Approximate queries against exact answers and their error budgets (sf0.01)."""

from __future__ import annotations

import math

from soundreel import jobs


def test_distinct_titles_within_five_percent(spark, sf001, duck001):
    exact = dict(duck001.execute(
        "WITH ids AS (SELECT DISTINCT g.id FROM (SELECT unnest(genres) g FROM genres)), "
        "mg AS (SELECT title, unnest(list_distinct(genre_ids)) gid FROM movies) "
        "SELECT ids.id, count(DISTINCT CASE WHEN title IS NOT NULL THEN title END) FROM ids LEFT JOIN mg "
        "ON mg.gid = ids.id GROUP BY 1").fetchall())
    # DuckDB's lower differs from Unicode default casing; count exact keys in Python instead.
    rows = duck001.execute(
        "SELECT gid, title FROM (SELECT title, unnest(list_distinct(genre_ids)) gid FROM movies) "
        "WHERE title IS NOT NULL").fetchall()
    keys = {}
    for gid, title in rows:
        keys.setdefault(gid, set()).add(title.lower())
    got = {r["genre_id"]: r["approx_titles"] for r in jobs.approx_distinct_titles(spark, sf001).collect()}
    assert set(got) == set(exact)
    for gid in got:
        n = len(keys.get(gid, ()))
        assert abs(got[gid] - n) <= 0.05 * n


def test_rating_quartiles_within_rank_budget(spark, sf001, duck001):
    rows = duck001.execute(
        "WITH ids AS (SELECT DISTINCT g.id FROM (SELECT unnest(genres) g FROM genres)) "
        "SELECT gid, list_sort(list(vote_average)) FROM (SELECT vote_average, unnest(list_distinct(genre_ids)) gid "
        "FROM movies) WHERE vote_average IS NOT NULL AND gid IN (SELECT id FROM ids) GROUP BY gid").fetchall()
    values = dict(rows)
    got = {r["genre_id"]: r for r in jobs.approx_rating_quantiles(spark, sf001).collect()}
    assert set(got) == set(values)
    for gid, vals in values.items():
        n = len(vals)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[gid][col]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_top_composers_heavy_hitter_bounds(spark, sf001):
    credits = {}
    for r in jobs.soundtrack_clean(spark, sf001).collect():
        for piece in r["artists"].split(","):
            name = piece.strip(" ")
            credits[name] = credits.get(name, 0) + 1
    total = sum(credits.values())
    got = {r["composer"]: r["approx_credits"] for r in jobs.approx_top_composers(spark, sf001).collect()}
    for name, n in credits.items():
        if n >= 0.01 * total:
            assert name in got
        if n < 0.0025 * total:
            assert name not in got
    for name, n in got.items():
        assert abs(n - credits[name]) <= 0.001 * total


def test_albums_per_batch_within_five_percent(spark, sf001, duck001):
    exact = dict(((b, (h, a)) for b, h, a in duck001.execute(
        "SELECT batch_id, count(*), count(DISTINCT raw_data.id) FROM album_hits GROUP BY 1").fetchall()))
    got = {r["batch_id"]: (r["hits"], r["approx_albums"]) for r in jobs.approx_albums_per_batch(spark, sf001).collect()}
    assert set(got) == set(exact)
    for b, (hits, approx) in got.items():
        assert hits == exact[b][0]
        assert abs(approx - exact[b][1]) <= 0.05 * exact[b][1]
