"""Approximate nearest neighbours by largest inner product, with an adaptive scan.

Vectors are grouped into lists around centroids, and a query looks through the lists
nearest to it. Inner products become distances by one more column that brings all vectors
to the same length. All vectors are rotated at random, so that any few columns are a fair
sample of the distance: within a list the columns are read block by block, and a candidate
whose partial distance already speaks against it, by a hypothesis test, is abandoned. The
survivors get their exact inner product. A query searches its few nearest lists first, and
candidates of the other lists have to beat what it found there.

The centroids are fitted on a bounded sample (``SAMPLE_ROWS``); every vector is indexed.
Defined results: vectors that are null, zero, hold null or non-finite numbers, or have
another length than most take no part; rows that share a ``vec_id`` count as one candidate
with its best score; ties go to the smaller ``vec_id``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soundreel.sources.sinks import new_run_dir, write_new_table

NEIGHBOURS = 20
SAMPLE_ROWS = 20_000
MOST_LISTS = 4096
#: Queries look through so many lists that this share of true neighbours would be in them.
#: The number is measured on the sample, with this many of its rows as queries.
COVERED, TRIAL_QUERIES = 0.97, 500
#: Most candidates, and most queries, that one search task call holds.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 4096
#: Partial distances that are held at a time.
BLOCK_PAIRS = 1 << 20
#: Lists that a query looks through first, to bound what it needs from the others.
FIRST_LISTS = 4
COLUMN_BLOCK = 16
#: Distances are worked out for whole blocks until fewer than one pair in so many is left.
FEW = 16
#: How many standard errors a partial distance may lie above the limit.
ERRORS = 2.5


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` (doubles) of the rows that can be compared."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).filter(F.col("vec_id").isNotNull())
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = rows.filter(finite & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("vector") == (usual["n"] if usual else 0))


def fit_centroids(sample: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """k-means centroids of the sample."""
    rng = np.random.default_rng(5)
    centroids = sample[rng.choice(len(sample), min(count, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = np.argmin((centroids**2).sum(1) - 2 * sample @ centroids.T, 1)
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.stack([np.bincount(nearest, column, len(centroids)) for column in sample.T], 1)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def lists_to_probe(lifted: np.ndarray, turned: np.ndarray, centroids: np.ndarray, k: int) -> int:
    """How many of its nearest lists hold the share COVERED of a query's neighbours.

    Counted for the first sampled rows against the whole sample, by brute force.
    """
    lengths = (centroids**2).sum(1)
    home = np.argmin(lengths - 2 * lifted @ centroids.T, 1)
    asked = turned[:TRIAL_QUERIES]
    far = (lifted**2).sum(1) - 2 * asked @ lifted.T
    np.fill_diagonal(far, np.inf)
    near = np.argsort(far, 1)[:, : min(k, len(lifted) - 1)]
    rank = np.argsort(np.argsort(lengths - 2 * asked @ centroids.T, 1), 1)
    places = np.take_along_axis(rank, home[near], 1)
    return int(np.quantile(places, COVERED)) + 1 if places.size else 1


class Space:
    """Lifts vectors to one length and rotates them."""

    def __init__(self, columns: int, longest: float):
        self.longest = longest
        self.rotation = np.linalg.qr(np.random.default_rng(3).normal(size=(columns + 1, columns + 1)))[0]

    def stored(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (x**2).sum(1), 0))
        return np.column_stack([x, rest]) @ self.rotation

    def query(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([x, np.zeros(len(x))]) @ self.rotation


def scan_list(ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, space: Space, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` candidates of each query: the query's position, their ids and inner products.

    Candidates that score below the query's ``least`` may be left out.
    """
    stored, asked = space.stored(vectors), space.query(queries)
    distances = lambda a, b: (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T
    columns, slack = stored.shape[1], 1e-9 * space.longest**2
    # Some rows of different ids bound the distance of the k-th best; one more, for the query itself.
    some = np.unique(ids, return_index=True)[1][:: max(1, min(16, len(ids) // (4 * k)))]
    found = []
    for at in range(0, len(queries), step := max(1, BLOCK_PAIRS // len(ids))):
        turned = asked[at : at + step]
        limit = space.longest**2 + (turned**2).sum(1) - 2 * least[at : at + step]
        if len(some) > k:
            limit = np.minimum(limit, np.partition(distances(turned, stored[some]), k, 1)[:, k])
        partial, pairs = np.zeros((len(turned), len(ids))), None
        for begin in range(0, columns, COLUMN_BLOCK):
            block = slice(begin, begin + COLUMN_BLOCK)
            if pairs is None:
                partial += distances(turned[:, block], stored[:, block])
            else:
                partial += ((turned[pairs[0], block] - stored[pairs[1], block]) ** 2).sum(1)
            # The whole distance is estimated from the columns seen; the last test is exact.
            seen = min(begin + COLUMN_BLOCK, columns)
            most = (limit * (1 + ERRORS / np.sqrt(seen)) ** 2 * seen / columns if seen < columns else limit) + slack
            stay = partial <= (most[:, None] if pairs is None else most[pairs[0]])
            if pairs is not None:
                pairs, partial = (pairs[0][stay], pairs[1][stay]), partial[stay]
            elif seen == columns or np.count_nonzero(stay) * FEW < stay.size:
                # Few enough are left to go on with each pair by itself.
                pairs, partial = np.nonzero(stay), partial[stay]
        query, row = pairs[0] + at, pairs[1]
        other = ids[row] != query_ids[query]
        query, row = query[other], row[other]
        pieces = [slice(i, i + BLOCK_ROWS) for i in range(0, len(query), BLOCK_ROWS)]
        score = np.concatenate([np.empty(0), *[(vectors[row[i]] * queries[query[i]]).sum(1) for i in pieces]])
        found.append(_best(query, ids[row], score, k))
    return tuple(map(np.concatenate, zip(*found)))


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best scores of each query; a repeated id counts once, with its best score."""
    order = np.lexsort((-score, ids, query))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(query[order]) != 0) | (np.diff(ids[order]) != 0)
    order = order[new]
    order = order[np.lexsort((ids[order], -score[order], query[order]))]
    rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    order = order[rank < k]
    return query[order], ids[order], score[order]


def search_lists(stored: DataFrame, asked: DataFrame, sizes: np.ndarray, space: Space, k: int) -> DataFrame:
    """``query_id, vec_id, score, rank``: the best ``k`` that the queries find in the lists they were sent to."""
    askers = np.zeros(len(sizes), np.int64)
    for row in asked.groupBy("list").count().collect():  # a row for each of at most MOST_LISTS lists
        askers[row["list"]] = row["count"]
    # Large lists, and lists that many queries probe, are searched in blocks of bounded size.
    per_list = lambda counts, most: F.get(F.array(*[F.lit(int(-(-c // most)) or 1) for c in counts]), F.col("list").cast("int"))
    row_blocks, query_blocks = per_list(sizes, BLOCK_ROWS), per_list(askers, BLOCK_QUERIES)
    in_block = lambda blocks: F.pmod(F.xxhash64("vec_id"), blocks)
    all_of = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), (blocks - 1).cast("long")))
    candidates = stored.select("list", in_block(row_blocks).alias("row_block"), all_of(query_blocks).alias("query_block"), "vec_id", "vector")
    queries = asked.select("list", all_of(row_blocks).alias("row_block"), in_block(query_blocks).alias("query_block"), "vec_id", "vector", "least")

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        query_ids, near, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        if candidates.num_rows and queries.num_rows:
            x, q = (_matrix(t["vector"].combine_chunks()) for t in (candidates, queries))
            asking = queries["vec_id"].to_numpy()
            query, near, scores = scan_list(candidates["vec_id"].to_numpy(), x, q, asking, queries["least"].to_numpy(), space, k)
            query_ids = asking[query]
        return pa.table({"query_id": query_ids, "vec_id": near, "score": scores})

    cell = ["list", "row_block", "query_block"]
    found = candidates.groupBy(*cell).cogroup(queries.groupBy(*cell)).applyInArrow(search, "query_id long, vec_id long, score double")
    return _ranked(found, k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, query_filter: str, folder: str, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest ``k`` found for each row that passes the filter."""
    spark = vectors.sparkSession
    usable = usable_vectors(vectors)
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    rows, longest = usable.agg(F.count(F.lit(1)), F.sqrt(F.max(square))).first()
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    space = Space(len(sample[0]), longest)
    lifted = space.stored(_matrix(sample))
    centroids = fit_centroids(lifted, min(MOST_LISTS, max(1, int(rows**0.5))))
    probed = lists_to_probe(lifted, space.query(_matrix(sample)), centroids, k)
    lengths = (centroids**2).sum(1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.argmin(lengths - 2 * space.stored(_matrix(batch["vector"])) @ centroids.T, 1) if batch.num_rows else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(near, pa.int64()), batch["vec_id"], batch["vector"]], ["list", "vec_id", "vector"])

    stored = write_new_table(usable.mapInArrow(assign, "list long, vec_id long, vector array<double>"), f"{folder}/lists")
    sizes = np.zeros(len(centroids), np.int64)
    for row in stored.groupBy("list").count().collect():  # a row for each of at most MOST_LISTS lists
        sizes[row["list"]] = row["count"]

    def probes(queries: DataFrame, later: bool) -> DataFrame:
        """Each query with each list that it looks through, at first or later."""

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                order = np.argsort(lengths - 2 * space.query(_matrix(batch["vector"])) @ centroids.T, 1, kind="stable")
                # The nearest lists, and as many more as it takes to hold k others.
                place, before = np.arange(len(centroids)), np.cumsum(sizes[order], 1) - sizes[order]
                first = (place < min(FIRST_LISTS, probed)) | (before <= k)
                query, at = np.nonzero(~first & (place < probed) if later else first)
                yield pa.RecordBatch.from_arrays([pa.array(order[query, at], pa.int64()), *[batch[c].take(pa.array(query)) for c in ("vec_id", "vector", "least")]], ["list", "vec_id", "vector", "least"])

        return queries.select("vec_id", "vector", "least").mapInArrow(probe, "list long, vec_id long, vector array<double>, least double")

    queries, anything = stored.filter(query_filter), F.lit(float("-inf"))
    first = write_new_table(search_lists(stored, probes(queries.withColumn("least", anything), False), sizes, space, k), f"{folder}/first")
    # What a query has found in its nearest lists is what candidates of the others have to beat.
    least = first.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    bounded = queries.join(least, "vec_id", "left").withColumn("least", F.coalesce("least", anything))
    later = search_lists(stored, probes(bounded, True), sizes, space, k)
    return _ranked(first.unionByName(later), k).select("query_id", "rank", "vec_id", "score")


def neighbours_of_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_neighbours(vectors, "vec_id % 20 = 0", new_run_dir(spark, "vector_search"))
