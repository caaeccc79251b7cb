"""Properties: all-genre results filtered to one genre equal the single-genre
computation, and results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from soundreel.plans import analytics
from soundreel.plans.relations import soundtrack_rows
from soundreel.sources import Catalog
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def tables(spark, sf001):
    c = Catalog(spark, sf001)
    return c.movies, c.genres, soundtrack_rows(c.albums)


@pytest.mark.parametrize("genre_id", [12, 18, 10402])
def test_one_genre_equals_its_slice(spark, tables, genre_id):
    movies, genres, soundtracks = tables
    one = movies.filter(F.array_contains("genre_ids", genre_id))
    direct = one.agg(F.avg("vote_average"), F.avg("vote_count"), F.avg("popularity"), F.count(F.lit(1))).collect()
    sliced = analytics.genre_stats(movies, genres).filter(F.col("genre_id") == genre_id).drop("genre_id").collect()
    assert_same_rows(sliced, direct)

    keys = one.filter(F.col("title").isNotNull()).select(F.lower("title").alias("k"))
    pairs = keys.join(soundtracks.select(F.lower("movie_title").alias("k"), "total_tracks"), "k")
    mean = pairs.agg(F.avg("total_tracks")).first()[0]
    got = analytics.avg_track_count(movies, genres, soundtracks).filter(F.col("genre_id") == genre_id).first()
    assert got["avg_tracks"] == (round(mean + 1e-12, 2) if mean is not None else 0.0)


def test_results_ignore_input_partitioning(spark, tables):
    movies, genres, soundtracks = tables
    base = analytics.top_composers(movies, genres, soundtracks).collect()
    shuffled = analytics.top_composers(movies.repartition(5, "title"), genres,
                                       soundtracks.repartition(3)).collect()
    assert_same_rows(shuffled, base)
    base = analytics.genre_timeline(movies, genres).collect()
    assert_same_rows(analytics.genre_timeline(movies.repartition(7), genres).collect(), base, tol=1e-9)


def test_split_hot_join_equals_plain_join(spark):
    # A made-up table where one key holds most rows of the big side.
    big = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i % 7}") for i in range(300)], "id long, key string")
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("k0", 3), ("k3", 4), ("none", 5)], "key string, v int")
    from soundreel.operators import skew

    expected = big.join(small, "key").collect()
    assert_same_rows(skew.split_hot_join(big, small, "key").collect(), expected)
    # Force the salted path by allowing no broadcast of the hot keys' rows.
    original = skew.DEFAULT_BROADCAST_ROWS
    skew.DEFAULT_BROADCAST_ROWS = 0
    try:
        salted = skew.split_hot_join(big, small, "key", salt_from=["id"], salts=4).collect()
    finally:
        skew.DEFAULT_BROADCAST_ROWS = original
    assert_same_rows(salted, expected)


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_positions_follow_the_total_order(spark, partitions):
    # Made-up rows: few distinct leading keys, so some range partitions stay empty.
    rows = [(i % 3, (i * 7919) % 1000, i) for i in range(1000)]
    df = spark.createDataFrame(rows, "a int, b int, c int").repartition(5)
    from soundreel.operators import with_positions

    got = sorted((r["position"], r["a"], r["b"], r["c"])
                 for r in with_positions(df, ["a", "b", "c"], start=1, partitions=partitions).collect())
    expected = [(i + 1, *t) for i, t in enumerate(sorted(rows))]
    assert got == expected
