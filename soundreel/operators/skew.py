"""Joins that stay even when one key holds a large share of a side.

A key holding a third of one side would send a third of that side to one task in a
shuffle join. ``split_hot_join`` finds the keys holding at least ``share`` of the big
side, by default as much as an even shuffle partition or 1%, whichever is less (there are
at most ``1 / share`` of them, a proven bound), joins their rows on
the map side against a broadcast of the other side's rows for just those keys, and
shuffles only the remaining keys. When the other side's rows for the hot keys are
too many to broadcast, those rows are salted instead: each big-side row of a hot key
goes to one of ``salts`` buckets, chosen by a hash of its own columns, and the
other side's rows for hot keys are copied into every bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundreel.operators.broadcast import DEFAULT_BROADCAST_ROWS, row_count_at_most

HOT_SHARE = 0.01
SALTS = 64


def hot_keys(df: DataFrame, key: str, share: float | None = None) -> DataFrame:
    """``key`` values holding at least ``share`` of the rows of ``df`` (map-side
    combined count; at most ``1 / share`` rows)."""
    share = share or min(HOT_SHARE, 1 / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    return counts.filter(F.col("_n") >= total * F.lit(share)).select(key)


def split_hot_join(big: DataFrame, small: DataFrame, key: str, share: float | None = None,
                   salt_from: Sequence[str] | None = None, salts: int = SALTS) -> DataFrame:
    """Inner equi-join of ``big`` and ``small`` on ``key``, with hot keys of ``big``
    joined without a skewed shuffle. ``salt_from`` names ``big`` columns whose hash
    spreads a hot key's rows (default: all of ``big``'s columns)."""
    hot = F.broadcast(hot_keys(big, key, share).checkpoint(eager=True))
    big_hot = big.join(hot, key, "left_semi")
    small_hot = small.join(hot, key, "left_semi")
    cold = big.join(hot, key, "left_anti").join(small.join(hot, key, "left_anti"), key)
    if row_count_at_most(small_hot, DEFAULT_BROADCAST_ROWS):
        warm = big_hot.join(F.broadcast(small_hot), key)
    else:
        spread = F.abs(F.xxhash64(*(salt_from or big.columns))) % salts
        warm = (big_hot.withColumn("_salt", spread)
                .join(small_hot.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))),
                      [key, "_salt"])
                .drop("_salt"))
    return cold.unionByName(warm)
