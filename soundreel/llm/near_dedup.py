"""Near-duplicate documents by SimHash and pivot distance tables.

Every distinct fingerprint carries its Hamming distances to a fixed set of reference
fingerprints, the pivots. By the triangle inequality two fingerprints within d bits of
each other have distances to every pivot that differ by d at most, so a pair whose
largest difference is greater is discarded without comparing the fingerprints, and only
the survivors are verified. Distances to pivots alone cannot place random 64-bit
fingerprints in small groups (they all lie near 32), so the tables are searched within
groups that agree on a block of bits, which loses no pair.

Defined results: a null text counts as empty; texts without words get fingerprint 0 and
are linked like any other; repeated rows and exact copies share a fingerprint; rows with
a null ``doc_id`` are linked too but name a component only if it has no other id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soundreel.llm.simhash import as_hex, block_count, block_tables, distance, fingerprints, in_block_tables, signed64
from soundreel.operators.graph import connected_components
from soundreel.operators.skew import split_hot_join
from soundreel.sources.sinks import work_root

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Reference fingerprints; eight distances share a long.
PIVOTS = 16
_WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def shingle_fingerprints(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_hash, fingerprint``, one row for each row of ``docs``."""
    tokens = F.filter(F.split(F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER), _WHITE_SPACE), lambda w: w != "")
    rows = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), tokens.alias("w"), F.monotonically_increasing_id().alias("row"))
    # Explode the positions and build each shingle from its row's words: no array of shingles is held.
    last = F.greatest(F.size("w") - words, F.lit(0))
    shingles = rows.select("row", "doc_id", "text_hash", "w", F.explode(F.sequence(F.lit(0), last)).alias("i")).select(
        "row", "doc_id", "text_hash",
        F.when(F.size("w") >= words, F.concat_ws(" ", *[F.get("w", F.col("i") + k) for k in range(words)]))
        .when(F.size("w") > 0, F.concat_ws(" ", "w")).alias("shingle"),
    )
    hashed = F.when(F.col("shingle").isNotNull(), F.xxhash64("shingle"))
    return fingerprints(shingles, ["row", "doc_id", "text_hash"], hashed).drop("row")


def _pivot_distances(fingerprint: Column) -> list[Column]:
    """The distances to all pivots, eight in a long."""
    pivots = [signed64((0x9E3779B97F4A7C15 * (2 * i + 1)) % 2**64) for i in range(PIVOTS)]
    longs = []
    for i in range(0, PIVOTS, 8):
        packed = F.lit(0).cast("long")
        for k, pivot in enumerate(pivots[i : i + 8]):
            packed = packed.bitwiseOR(F.shiftleft(distance(fingerprint, F.lit(pivot)).cast("long"), 8 * k))
        longs.append(packed)
    return longs


def _within_pivots(a: str, b: str, max_bits: int) -> Column:
    """Whether no pivot's distances differ by more than ``max_bits``."""
    lane = lambda side, i: F.shiftrightunsigned(f"{side}.pivots{i // 8}", 8 * (i % 8)).bitwiseAND(F.lit(255))
    close = F.lit(True)
    for i in range(PIVOTS):
        close = close & (F.abs(lane(a, i) - lane(b, i)) <= max_bits)
    return close


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``src, dst``: pairs of different ``fingerprint`` values at most ``max_bits`` apart.

    ``distinct`` holds each fingerprint once. A pair may come up more than once.
    """
    masks = block_tables(max_bits, block_count(distinct.count(), max_bits))
    pivots = [c.alias(f"pivots{i}") for i, c in enumerate(_pivot_distances(F.col("fingerprint")))]
    entries = in_block_tables(distinct.select("fingerprint", *pivots), "fingerprint", masks)
    a, b = F.col("a.fingerprint"), F.col("b.fingerprint")
    return (
        entries.alias("a")
        .join(entries.alias("b"), (F.col("a.block") == F.col("b.block")) & (a < b) & _within_pivots("a", "b", max_bits) & (distance(a, b) <= max_bits))
        .select(a.alias("src"), b.alias("dst"))
    )


def near_duplicate_components(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, text_hash, fingerprint, component_id, kept_id, kept_hash`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links of at most ``max_bits``
    differing bits reach. The ``kept_`` columns name the row that stands for the
    component: the one with the smallest ``doc_id``, ties to the smaller text hash.
    """
    work_root(docs.sparkSession)
    each = shingle_fingerprints(docs, text, words).checkpoint()
    first = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    distinct = each.groupBy("fingerprint").agg(F.min(first).alias("first")).checkpoint()
    found = connected_components(fingerprint_links(distinct, max_bits)).select(F.col("node").alias("fingerprint"), "label")
    linked = distinct.join(found, "fingerprint")
    firsts = linked.groupBy("label").agg(F.min("first").alias("of_all"))
    linked = linked.join(firsts, "label").select("fingerprint", "of_all")
    groups = distinct.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("of_all", "first").alias("kept"))
    # The copies of one text may be a large share of all rows.
    return split_hot_join(each, groups.checkpoint(), "fingerprint", salt_from=["doc_id"]).select(
        "doc_id", "text_hash", "fingerprint", F.col("kept.id").alias("component_id"), F.col("kept.id").alias("kept_id"), F.col("kept.hash").alias("kept_hash")
    )


def drop_near_duplicates(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one row of each component stays.

    Of repeated rows (same ``doc_id`` and text) one stays.
    """
    # One key that is never null, for the join and the window alike: texts are shuffled once.
    key = lambda doc_id, text_hash: F.concat_ws(":", doc_id, text_hash).alias("key")
    kept = near_duplicate_components(docs, text, words, max_bits).select(key("kept_id", "kept_hash")).distinct()
    rows = docs.select(key("doc_id", F.xxhash64(text)), F.struct(*docs.columns).alias("row"))
    copy = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return rows.join(kept, "key", "left_semi").withColumn("copy", copy).filter("copy = 1").select("row.*")


def near_duplicates_of_documents(spark, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return near_duplicate_components(docs).select("doc_id", as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")
