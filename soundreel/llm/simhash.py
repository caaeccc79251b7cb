"""SimHash votes and Hamming blocks as plain DataFrame expressions.

Each hash votes for or against every bit of a 64-bit fingerprint. The votes of a text
are sums over its exploded terms, so Spark combines them before the shuffle and one row
for each text leaves a task, however long the text is.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_LANES = (1 << 32) | 1


def signed64(x: int) -> int:
    """The signed 64-bit integer with the bits of an unsigned one."""
    return x - (1 << 64) if x >= 1 << 63 else x


def fingerprints(terms: DataFrame, keys: list[str], hashed: Column, weight: Column | None = None) -> DataFrame:
    """One row for each combination of ``keys`` with its long ``fingerprint``.

    A bit is 1 if the hashes in which it is set hold over half of the total weight; rows
    with a null hash have no vote, and a key without votes gets fingerprint 0. Two bits
    share each sum, 32 bits apart, which holds for a total weight below 2^32 a key.
    """
    weight = F.when(hashed.isNotNull(), F.lit(1) if weight is None else weight).cast("long")
    votes = terms.select(*keys, hashed.alias("_h"), weight.alias("_w")).groupBy(*keys).agg(
        F.coalesce(F.sum("_w"), F.lit(0)).alias("_total"),
        *[F.sum(F.shiftrightunsigned("_h", i).bitwiseAND(F.lit(_TWO_LANES)) * F.col("_w")).alias(f"_v{i}") for i in range(32)],
    )
    bits = F.lit(0).cast("long")
    for i in range(32):
        low, high = F.col(f"_v{i}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"_v{i}", 32)
        for bit, count in ((i, low), (i + 32, high)):
            bits = bits.bitwiseOR(F.when(count * 2 > F.col("_total"), F.lit(signed64(1 << bit))).otherwise(F.lit(0)).cast("long"))
    return votes.select(*keys, bits.alias("fingerprint"))


def as_hex(fingerprint: Column) -> Column:
    """16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def distance(a: Column, b: Column) -> Column:
    """Number of differing bits."""
    return F.bit_count(a.bitwiseXOR(b))


def block_count(rows: int, radius: int, rows_per_key: int = 64) -> int:
    """Fewest blocks whose keys are long enough that random fingerprints rarely share one."""
    blocks = radius + 1
    while rows / 2 ** (64 * (blocks - radius) // blocks) > rows_per_key and blocks < 2 * radius + 4:
        blocks += 1
    return blocks


def block_tables(radius: int, blocks: int) -> list[int]:
    """Masks such that fingerprints within ``radius`` agree under at least one of them.

    64 bits are cut into ``blocks`` blocks; at most ``radius`` of them can differ, so
    some choice of the others agrees. Each mask keeps one such choice.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    spans = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [signed64(sum(kept)) for kept in combinations(spans, blocks - radius)]


def in_block_tables(df: DataFrame, fingerprint: str, masks: list[int]) -> DataFrame:
    """Each row once for every table, with the table's number and its kept bits as ``block``."""
    entries = [F.struct(F.lit(i).alias("table"), F.col(fingerprint).bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)]
    return df.withColumn("block", F.explode(F.array(*entries)))
