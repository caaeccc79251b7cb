"""Document fingerprints: SimHash over weighted words, searched by permuted block tables.

Everything here is DataFrame expressions. A word votes with its length on every bit,
once for each occurrence, so longer and repeated words count for more.

Defined results: a null text counts as empty; a text without words has fingerprint 0;
equal texts, repeated rows included, have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soundreel.llm.simhash import as_hex, block_count, block_tables, distance, fingerprints, in_block_tables
from soundreel.sources.sinks import work_root

SEARCH_BITS = 3


def text_fingerprints(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys, fingerprint`` for rows that ``keys`` tell apart."""
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), "\\s+")
    exploded = texts.select(*keys, F.explode(words).alias("word"))
    hashed = F.when(F.col("word") != "", F.xxhash64("word"))
    return fingerprints(exploded, keys, hashed, F.length("word"))


def within_bits(queries: DataFrame, stored: DataFrame, radius: int = SEARCH_BITS) -> DataFrame:
    """Every pair of distinct ``fingerprint`` values at most ``radius`` bits apart.

    Returns ``query, found``. 64 bits are cut into blocks; the tables keep each choice of
    blocks that ``radius`` flipped bits can leave untouched, so an equality join on the
    kept bits finds every pair, whichever bits differ.
    """
    q, s = queries.select("fingerprint").distinct(), stored.select("fingerprint").distinct()
    masks = block_tables(radius, block_count(s.count(), radius))
    a, b = in_block_tables(q, "fingerprint", masks).alias("a"), in_block_tables(s, "fingerprint", masks).alias("b")
    near = distance(F.col("a.fingerprint"), F.col("b.fingerprint")) <= radius
    return (
        a.join(b, (F.col("a.block") == F.col("b.block")) & near)
        .select(F.col("a.fingerprint").alias("query"), F.col("b.fingerprint").alias("found"))
        .distinct()
    )


def count_within_bits(queries: DataFrame, stored: DataFrame, radius: int = SEARCH_BITS) -> DataFrame:
    """``fingerprint, rows``: stored rows, not only distinct values, near each query value."""
    copies = stored.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("copies"))
    return (
        within_bits(queries, copies, radius)
        .join(copies, F.col("found") == F.col("fingerprint"))
        .groupBy("query").agg(F.sum("copies").alias("rows"))
        .withColumnRenamed("query", "fingerprint")
    )


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text, next_text``: each text and that of the next document by ``doc_id``.

    The last document is followed by the first; a lone document by itself. Rows with the
    same ``doc_id`` are ordered by their text's hash; nulls come first. Documents go to
    ranges of ids and look ahead within their range, and the last one of a range takes
    the first text of the next range, of which there is one for each range.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.select(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 10_000).alias("cuts")).first()["cuts"]
    bounds = F.array(*[F.lit(c) for c in sorted(set(cuts or []))]).cast("array<long>")
    part = F.when(F.col("doc_id").isNull(), -1).otherwise(F.size(F.filter(bounds, lambda b: b < F.col("doc_id"))))
    # Ranges are dealt to tasks in order; a hash would give some tasks several and others none.
    rows = rows.withColumn("part", part)
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text"), F.col("text")]
    firsts = rows.groupBy("part").agg(F.min_by("text", F.struct("doc_id", F.xxhash64("text"), "text")).alias("first_text"))
    # One row for each range: the first text of the range after it, around the end.
    whole = Window.orderBy("part")
    start = F.first("first_text").over(whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    follow = firsts.select("part", F.coalesce(F.lead("first_text").over(whole), start).alias("after"))
    ahead = F.lead("text").over(Window.partitionBy("part").orderBy(*order))
    return (
        rows.repartitionByRange(ranges, "part").withColumn("ahead", ahead)
        .join(follow, "part")
        .select("doc_id", "text", F.coalesce("ahead", "after").alias("next_text"))
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, 0 to 1."""
    return 1 - distance(a, b) / F.lit(64.0)


def edited_document_fingerprints(spark, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it.

    The edited copy has the last half of the text replaced by the beginning of the next
    document. ``near_docs`` counts the other documents within three bits, for documents
    whose id is divisible by 50, which serve as the search's queries.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    work_root(spark)
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    texts = with_next_text(docs).select(
        "doc_id", n.cast("long").alias("n_chars"), "text", "next_text",
        F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half)).alias("edited"),
        F.monotonically_increasing_id().alias("row"),
    )
    versions = texts.select(
        "row", "doc_id", "n_chars",
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        F.explode(F.array(*[F.struct(F.lit(i).alias("version"), F.col(c).alias("body")) for i, c in enumerate(("text", "edited", "next_text"))])).alias("v"),
    ).select("row", "doc_id", "n_chars", "edited_sha256", "v.version", "v.body")
    keys = ["row", "doc_id", "n_chars", "edited_sha256"]
    prints = text_fingerprints(versions, [*keys, "version"], "body")
    of = lambda i: F.max(F.when(F.col("version") == i, F.col("fingerprint")))
    each = prints.groupBy(*keys).agg(of(0).alias("own"), of(1).alias("edited"), of(2).alias("next")).checkpoint()
    asked = F.col("doc_id") % 50 == 0
    stored = each.select("doc_id", F.col("own").alias("fingerprint"))
    near = count_within_bits(stored.filter(asked), stored).withColumnRenamed("fingerprint", "own")
    return each.join(near, "own", "left").select(
        "doc_id", "n_chars", "edited_sha256",
        as_hex(F.col("own")).alias("fingerprint"), as_hex(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"),
        F.when(asked, F.col("rows") - 1).alias("near_docs"),
    )
