"""Graph queries against brute force: union-find components and a dense PageRank
solve. Artist names and album ids in the built tables are made up for the tests."""

from __future__ import annotations

from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from soundreel.operators import graph
from soundreel.operators import co_membership_pagerank, connected_components
from soundreel.plans import graphs
from soundreel.sources import Catalog
from tests.conftest import scale_dir


def _union_find_components(groups):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in groups:
        members = list(members)
        for m in members:
            find(m)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for x in parent:
        comps[find(x)].append(x)
    return comps


def _exact_pagerank(groups, d=0.85):
    names = sorted({m for g in groups for m in g})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for g in groups:
        for a in g:
            for b in g:
                if a != b:
                    w[idx[a], idx[b]] += 1
    deg = w.sum(1)
    p = np.zeros((n, n))
    has = deg > 0
    p[has] = w[has] / deg[has, None]
    a = np.eye(n) - d * p.T - d * np.outer(np.ones(n), (~has).astype(float)) / n
    r = np.linalg.solve(a, np.full(n, (1 - d) / n))
    return dict(zip(names, r))


def test_components_of_built_graph(spark):
    edges = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("d", "d"), ("e", "f"), ("f", "e"), ("c", "a")], "src string, dst string"
    )
    got = {r["node"]: r["label"] for r in connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e", "f": "e"}


def test_pagerank_of_built_incidence(spark):
    groups = [["x", "y"], ["y", "z"], ["w"], ["x", "y", "z"], ["v", "u"]]
    rows = [(f"g{i}", m) for i, g in enumerate(groups) for m in g]
    inc = spark.createDataFrame(rows, "group string, node string")
    got = {r["node"]: r["rank_value"] for r in co_membership_pagerank(inc).collect()}
    exact = _exact_pagerank(groups)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for k, v in exact.items():
        assert got[k] == pytest.approx(v, rel=1e-7)


@pytest.fixture(scope="module")
def album_artists():
    root = scale_dir("sf0.001")
    rows = duckdb.connect().execute(
        f"SELECT album_info.album_id, album_info.artists FROM '{root}/albums.parquet'").fetchall()
    return root, [sorted({a for a in (arts or []) if a}) for _, arts in rows]


def test_artist_components_match_union_find(spark, album_artists):
    root, groups = album_artists
    comps = _union_find_components(groups)
    expected = {m: (min(v), len(v)) for v in comps.values() for m in v}
    got = {r["artist"]: (r["component"], r["component_size"])
           for r in graphs.artist_collaboration_components(Catalog(spark, root).albums).collect()}
    assert got == expected


def test_composer_rank_matches_dense_solve(spark, album_artists):
    root, groups = album_artists
    exact = _exact_pagerank([g for g in groups if g])
    got = {r["artist"]: r["rank_value"] for r in graphs.composer_rank(Catalog(spark, root).albums).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert got[k] == pytest.approx(v, rel=1e-6)


def test_title_clusters_match_union_find(spark):
    root = scale_dir("sf0.001")
    pairs = duckdb.connect().execute(
        f"SELECT DISTINCT search_term, raw_data.id FROM '{root}/album_hits.parquet'").fetchall()
    comps = _union_find_components([[("t", t), ("a", a)] for t, a in pairs])
    expected = {}
    for members in comps.values():
        albums = sorted(m[1] for m in members if m[0] == "a")
        terms = [m[1] for m in members if m[0] == "t"]
        for t in terms:
            expected[t] = (albums[0], len(terms), len(albums))
    got = {r["search_term"]: (r["cluster"], r["cluster_terms"], r["cluster_albums"])
           for r in graphs.title_album_clusters(Catalog(spark, root).album_hits).collect()}
    assert got == expected


def test_components_of_long_paths_take_many_rounds_of_known_size(spark, monkeypatch):
    """A path cut in two places, in an order that hides its ends; no round may trust a growing estimate."""
    n, cuts = 60_000, {20_000, 20_001}
    place = (F.col("id") * 7919) % n
    edges = spark.range(n - 1).filter(~F.col("id").isin(cuts)).select(
        place.alias("src"), ((F.col("id") + 1) * 7919 % n).alias("dst"))
    sizes = []
    write = graph.write_new_table

    def measured(df, path):
        table = write(df, path)
        sizes.append(int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        return table

    monkeypatch.setattr(graph, "write_new_table", measured)
    want = {p * 7919 % n: None for p in range(n)}
    for part in (range(0, 20_001), range(20_002, n)):
        low = min(p * 7919 % n for p in part)
        want.update({p * 7919 % n: low for p in part})
    for finish in (0, 1_000):
        sizes.clear()
        got = {r["node"]: r["label"] for r in connected_components(edges, finish_edges=finish).collect()}
        assert got == {k: v for k, v in want.items() if v is not None}
        assert len(sizes) > (30 if finish == 0 else 10) and max(sizes) < 10_000_000
