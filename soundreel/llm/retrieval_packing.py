"""Pack documents into training windows with lexically similar neighbours.

Documents are sharded so that texts with rare tokens in common tend to meet. Each shard builds a
BM25 inverted index of its documents; a seed document asks it for unused neighbours, best
first, and they fill the seed's window. The neighbour that no longer fits is cut, and its
rest seeds the next window, so windows are full. What is left at the end of a shard goes
into windows whose lengths are powers of two, which need no padding either.

Terms are token ids, so document frequencies over the whole corpus are a table no longer
than the vocabulary, and every shard scores with the same statistics.

Defined results: a null or empty text is its end id alone; repeated rows are packed like
any others; a null ``doc_id`` stays null; an empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundreel.llm.tokens import TextEncoder, default_file, read_definition
from soundreel.llm.words import text_parts
from soundreel.sources.sinks import new_run_dir, write_new_table

WINDOW = 4096
#: Ids that one index holds; a task with more builds several, one after the other.
SHARD_IDS = 1 << 21
#: Documents are put in order by so many min-hashes, one after the other.
MIN_HASHES = 3
COMMON = 8
BM25_K1, BM25_B = 1.2, 0.75


def rare_id_keys(ids: int) -> np.ndarray:
    """MIN_HASHES rows with a random key for each token id below ``ids`` (or the next power of two).

    A document's lowest key is that of any one of its ids with a chance in proportion to the
    id's weight, and two documents agree on it the likelier the more weight they share.
    Tokenizers number frequent tokens first, so the id itself serves as the weight.
    """
    size = 1 << max(ids - 1, 1).bit_length()
    number = np.arange(1, size + 1, dtype=np.uint64)
    keys = []
    for salt in range(MIN_HASHES):
        mixed = (number + np.uint64(salt << 32)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        chance = ((mixed ^ (mixed >> np.uint64(32))) >> np.uint64(11)).astype(np.float64) / 2**53
        keys.append((-np.log(chance + 2**-54) / number).astype(np.float32))
    return np.stack(keys)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int, text: str = "text") -> DataFrame:
    """``doc_id, n_tokens, likeness, ids`` of each row.

    ``ids`` are compressed 32-bit integers. ``likeness`` holds min-hashes of the document's
    distinct ids, weighted so that rare ones count for more: see :func:`rare_id_keys`.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pack = TextEncoder.of(definition.value), zstandard.ZstdCompressor(level=1)
        keys = rare_id_keys(0)
        for part, texts in (p for batch in batches for p in text_parts(batch, batch["text"])):
            ids, ends = encoder.encode(texts, end_id)
            if len(ids) and ids.max() >= keys.shape[1]:
                keys = rare_id_keys(int(ids.max()) + 1)
            starts = np.concatenate([[0], ends[:-1]])
            lowest = np.stack([np.minimum.reduceat(key[ids], starts) for key in keys], 1)
            likeness = pa.ListArray.from_arrays(pa.array(np.arange(len(lowest) + 1, dtype=np.int32) * len(keys)), pa.array(lowest.ravel()))
            data = [pack.compress(ids[a:b].tobytes()) for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ends - starts), likeness, pa.array(data, pa.binary())], ["doc_id", "n_tokens", "likeness", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, n_tokens long, likeness array<float>, ids binary")


def document_frequencies(tokenized: DataFrame) -> np.ndarray:
    """In how many documents each id occurs, over all of them; one number for each id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, unpack = np.zeros(0, np.int64), zstandard.ZstdDecompressor()
        last = np.zeros(0, np.int64)
        for batch in batches:
            for data in batch["ids"]:
                ids = np.frombuffer(unpack.decompress(data.as_buffer()), np.uint32)
                if (most := int(ids.max())) >= len(total):
                    total, last = np.pad(total, (0, most + 1 - len(total))), np.zeros(most + 1, np.int64)
                # Of an id's places in the document only the one written last counts.
                places = np.arange(len(ids))
                last[ids] = places
                total[ids[last[ids] == places]] += 1
        terms = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(total[terms])], ["term", "documents"])

    rows = tokenized.select("ids").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))
    found = rows.toArrow()  # at most a row for each id of the vocabulary
    terms = found["term"].to_numpy()
    frequencies = np.zeros(int(terms.max()) + 1 if len(terms) else 0, np.int64)
    frequencies[terms] = found["documents"].to_numpy()
    return frequencies


class Bm25Index:
    """Inverted index of a shard: for each term its documents and their weights.

    Terms in more than one of COMMON documents have a weight for every document instead,
    in a row of a matrix, which is faster to add up than a long list.
    """

    def __init__(self, documents: list[np.ndarray], idf: np.ndarray, mean_length: float):
        self.size = len(documents)
        lengths = np.array([len(d) for d in documents])
        owner = np.repeat(np.arange(self.size), lengths)
        pairs, times = np.unique(np.concatenate(documents).astype(np.int64) * self.size + owner, return_counts=True)
        terms, self._owners = pairs // self.size, pairs % self.size
        self._terms, starts = np.unique(terms, return_index=True)
        self._bounds = np.append(starts, len(terms))
        norm = BM25_K1 * (1 - BM25_B + BM25_B * lengths[self._owners] / mean_length)
        self._weights = idf[terms] * times * (BM25_K1 + 1) / (times + norm)
        common = np.flatnonzero(np.diff(self._bounds) * COMMON > self.size)
        self._row = np.full(len(self._terms), -1)
        self._row[common] = np.arange(len(common))
        self._matrix = np.zeros((len(common), self.size), np.float32)
        row = np.repeat(self._row, np.diff(self._bounds))
        self._matrix[row[row >= 0], self._owners[row >= 0]] = self._weights[row >= 0]

    def scores(self, query: np.ndarray) -> np.ndarray:
        """BM25 of every document for the distinct terms of ``query``."""
        lists = np.searchsorted(self._terms, np.unique(query))
        rows = self._row[lists]
        asked = np.zeros(len(self._matrix), np.float32)
        asked[rows[rows >= 0]] = 1
        lists = lists[rows < 0]
        postings = [slice(*ends) for ends in zip(self._bounds[lists].tolist(), self._bounds[lists + 1].tolist())]
        owners = np.concatenate([self._owners[:0], *[self._owners[p] for p in postings]])
        weights = np.concatenate([self._weights[:0], *[self._weights[p] for p in postings]])
        return np.bincount(owners, weights, self.size) + asked @ self._matrix


def pack_shard(documents: list[np.ndarray], idf: np.ndarray, mean_length: float, window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Windows as lists of pieces ``(document, start, length)`` that cover every id once."""
    windows, size = [], np.array([len(d) for d in documents])
    # A document longer than a window fills windows of its own; its tail is packed with others.
    start = size // window * window
    for d in np.flatnonzero(start):
        windows += [[(int(d), s, window)] for s in range(0, int(start[d]), window)]
    free = np.flatnonzero(size > start)
    index = Bm25Index([documents[d][start[d] :] for d in free], idf, mean_length) if len(free) else None
    unused, cut, first = np.ones(len(free), bool), None, 0
    while cut is not None or first < len(free):
        if cut is None:
            seed, first = first, first + 1
            if not unused[seed]:
                continue
        else:
            seed, cut = cut, None
        unused[seed] = False
        d = free[seed]
        pieces, room = [(int(d), int(start[d]), int(size[d] - start[d]))], window - int(size[d] - start[d])
        if room and unused.any():
            waiting = np.flatnonzero(unused)
            scores = index.scores(documents[d][start[d] :])[waiting]
            best = waiting[np.argsort(-scores, kind="stable")]
            filled = np.cumsum(size[free[best]] - start[free[best]])
            whole = int(np.searchsorted(filled, room, side="right"))
            for item in best[:whole]:
                d = free[item]
                pieces.append((int(d), int(start[d]), int(size[d] - start[d])))
            unused[best[:whole]] = False
            room -= int(filled[whole - 1]) if whole else 0
            if room and whole < len(best):
                cut = int(best[whole])
                d = free[cut]
                pieces.append((int(d), int(start[d]), room))
                start[d] += room
                unused[cut], room = False, 0
        windows += [pieces] if not room else _by_powers_of_two(pieces)
    return windows


def _by_powers_of_two(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Deal the pieces of one short window out to windows whose lengths are powers of two."""
    left, windows = sum(p[2] for p in pieces), []
    pieces = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left, now = left - room, []
        while room:
            d, start, length = pieces.pop()
            taken = min(length, room)
            now.append((d, start, taken))
            room -= taken
            if taken < length:
                pieces.append((d, start + taken, length - taken))
        windows.append(now)
    return windows


def pack_documents(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Every piece of every window: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    spark = docs.sparkSession
    tokenized = write_new_table(tokenize(docs, tokenizer_file, end_id, text), f"{folder}/tokenized")
    count, total = tokenized.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_tokens"), F.lit(0))).first()
    frequencies = document_frequencies(tokenized)
    idf = spark.sparkContext.broadcast(np.log1p((count - frequencies + 0.5) / (frequencies + 0.5)))
    mean_length = total / max(count, 1)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, doc_ids, documents, held, sequence = zstandard.ZstdDecompressor(), [], [], 0, 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            rows = []
            for pieces in pack_shard(documents, idf.value, mean_length, window):
                offset = 0
                for d, start, length in pieces:
                    rows.append((doc_ids[d], start, length, documents[d][start : start + length].tobytes(), len(documents[d]), task + sequence, offset))
                    offset += length
                sequence += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            task = batch["task"][0].as_py() << 33 if batch.num_rows else 0
            for doc_id, data in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                doc_ids.append(doc_id)
                documents.append(np.frombuffer(unpack.decompress(data.as_buffer()), "<u4"))
                held += len(documents[-1])
                if held >= SHARD_IDS:
                    yield from packed()
                    doc_ids, documents, held = [], [], 0
        if documents:
            yield from packed()

    # The row's hash splits a large group of equal texts over several tasks.
    order = ["likeness", F.xxhash64("doc_id")]
    sharded = tokenized.repartitionByRange(*order).sortWithinPartitions(*order, "doc_id").select(F.spark_partition_id().cast("long").alias("task"), "doc_id", "ids")
    return sharded.mapInArrow(pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_pieces(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each text lies, with a checksum of its ids."""
    folder = new_run_dir(docs.sparkSession, "packing")
    pieces = pack_documents(docs, folder, tokenizer_file or default_file("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_sequences_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into windows of 4096 ids."""
    return packed_pieces(spark.read.parquet(f"{root}/documents.parquet"))
