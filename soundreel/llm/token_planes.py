"""Token ids of a corpus as compressed byte or bit planes in binary shards.

A shard holds the ids of consecutive documents in blocks of fixed size. The ids of a
block are transposed, so that equal bytes (or bits) of all its ids lie together, and each
plane is compressed by zstandard on its own: the high planes of small ids shrink to a few
bytes. After the blocks come the document table and the chunk index, which gives the
place of every block, so a reader can fetch any range of ids without the rest.

    block     planes, each a zstandard frame
    documents doc_id (int64) and token count (int64) of each document, zstandard
    index     offset of each block and length of each plane (int64), zstandard
    footer    FOOTER: documents' and index's place, counts and the kind of planes

Defined results: a null or empty text is the end id alone; rows with a null ``doc_id``
come first, and rows with the same ``doc_id`` follow the order of their texts' hashes; an
empty table gives no shard.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soundreel.llm.shared_files import new_file, open_input, open_output
from soundreel.llm.tokens import TextEncoder, default_file, read_definition
from soundreel.llm.words import text_parts
from soundreel.sources.sinks import new_run_dir, write_new_table

BLOCK_IDS = 1 << 16
#: A task starts another shard when one holds this many ids.
SHARD_IDS = 1 << 28
NO_ID = -(1 << 63)
FOOTER = struct.Struct("<8q8s")  # documents at, size; index at, size; documents, blocks, ids, bit planes; magic
MAGIC = b"idplane1"


def to_planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """The byte planes, or bit planes, of 32-bit ids, lowest first."""
    octets = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    if not bits:
        return [plane.tobytes() for plane in octets]
    return [np.packbits((plane >> k) & 1).tobytes() for plane in octets for k in range(8)]


def from_planes(planes: list[bytes], count: int, bits: bool) -> np.ndarray:
    """The ids whose planes :func:`to_planes` made."""
    if bits:
        rows = np.stack([np.unpackbits(np.frombuffer(p, np.uint8), count=count) for p in planes])
        octets = np.stack([sum(rows[8 * b + k] << k for k in range(8)) for b in range(4)]).astype(np.uint8)
    else:
        octets = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    return np.ascontiguousarray(octets.T).view("<u4").ravel()


class ShardWriter:
    """Writes one shard; holds one block of ids and 16 bytes for each document."""

    def __init__(self, folder: str, bits: bool = False):
        self.path = new_file(folder, ".ids")
        self._out, self._bits, self._pack = open_output(self.path), bits, zstandard.ZstdCompressor(level=3)
        self._rest, self._at, self._index = np.empty(0, np.uint32), 0, []
        self._documents: list[np.ndarray] = []
        self.ids = self.documents = 0

    def _put(self, data: bytes) -> int:
        self._out.write(data)
        self._at += len(data)
        return len(data)

    def _block(self, ids: np.ndarray) -> None:
        self._index += [self._at, *[self._put(self._pack.compress(p)) for p in to_planes(ids, self._bits)]]

    def add(self, doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        """Append documents with their ids, one document's after the other's."""
        self._documents.append(np.stack([doc_ids, counts], 1).astype("<i8"))
        self.documents, self.ids = self.documents + len(doc_ids), self.ids + len(ids)
        ids = np.concatenate([self._rest, ids])
        full = len(ids) - len(ids) % BLOCK_IDS
        for i in range(0, full, BLOCK_IDS):
            self._block(ids[i : i + BLOCK_IDS])
        self._rest = ids[full:].copy()

    def close(self) -> None:
        if len(self._rest):
            self._block(self._rest)
        places = []
        for table in (np.concatenate(self._documents), np.array(self._index, "<i8")):
            at = self._at
            places += [at, self._put(self._pack.compress(table.tobytes()))]
        blocks = -(-self.ids // BLOCK_IDS)
        self._put(FOOTER.pack(*places, self.documents, blocks, self.ids, int(self._bits), MAGIC))
        self._out.close()


class ShardReader:
    """Reads a shard's document table, and its ids block by block or by range."""

    def __init__(self, path: str):
        self._in = open_input(path)
        tail = self._in.size() - FOOTER.size
        docs_at, docs_size, index_at, index_size, self.documents, blocks, self.ids, bits, magic = FOOTER.unpack(self._in.read_at(FOOTER.size, tail))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a shard of id planes")
        self._bits, self._unpack = bool(bits), zstandard.ZstdDecompressor()
        load = lambda at, size: np.frombuffer(self._unpack.decompress(self._in.read_at(size, at)), "<i8")
        table = load(docs_at, docs_size).reshape(-1, 2)
        self.doc_ids, self.counts = table[:, 0], table[:, 1]
        self._index = load(index_at, index_size).reshape(blocks, -1)

    def block(self, i: int) -> np.ndarray:
        at, *sizes = map(int, self._index[i])
        data, planes, start = self._in.read_at(sum(sizes), at), [], 0
        for size in sizes:
            planes.append(self._unpack.decompress(data[start : start + size]))
            start += size
        return from_planes(planes, min(BLOCK_IDS, self.ids - i * BLOCK_IDS), self._bits)

    def read(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from ``start`` on, reading only the blocks that hold them."""
        first, last = start // BLOCK_IDS, -(-(start + count) // BLOCK_IDS)
        ids = np.concatenate([np.empty(0, np.uint32), *[self.block(i) for i in range(first, last)]])
        return ids[start - first * BLOCK_IDS :][:count]

    def document_crcs(self) -> np.ndarray:
        """CRC-32 of each document's ids as little-endian 32-bit integers."""
        crcs, ends = np.zeros(self.documents, np.int64), np.cumsum(self.counts)
        doc = at = 0
        for i in range(len(self._index)):
            ids = self.block(i)
            data, upto = memoryview(ids.tobytes()), at + len(ids)
            begin = at
            while begin < upto:
                while ends[doc] <= begin:
                    doc += 1
                end = min(int(ends[doc]), upto)
                crcs[doc] = zlib.crc32(data[4 * (begin - at) : 4 * (end - at)], int(crcs[doc]))
                begin = end
            at = upto
        return crcs


def write_shards(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, text: str = "text", bits: bool = False) -> DataFrame:
    """Encode whole texts and write them in ascending ``doc_id`` order.

    Returns the manifest, one row for each shard: ``task, number, path, documents, ids,
    start``, where ``start`` counts the ids of all shards before it.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))
    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
        .repartitionByRange(F.col("doc_id").asc_nulls_first(), "hash")
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "hash")
        .select(F.spark_partition_id().alias("task"), "doc_id", "text")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, number, task = TextEncoder.of(definition.value), None, 0, 0
        done = lambda: pa.RecordBatch.from_pydict({"task": [task], "number": [number], "path": [shard.path], "documents": [shard.documents], "ids": [shard.ids]}, schema)
        for batch, texts in (part for whole in batches for part in text_parts(whole, whole["text"]) if whole.num_rows):
            task = batch["task"][0].as_py()
            ids, ends = encoder.encode(texts, end_id)
            shard = shard or ShardWriter(f"{folder}/shards", bits)
            shard.add(batch["doc_id"].fill_null(NO_ID).to_numpy(), np.diff(ends, prepend=0), ids)
            if shard.ids >= SHARD_IDS:
                shard.close()
                yield done()
                shard, number = None, number + 1
        if shard:
            shard.close()
            yield done()

    schema = pa.schema([("task", pa.int32()), ("number", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())])
    shards = write_new_table(ordered.mapInArrow(write, "task int, number int, path string, documents long, ids long"), f"{folder}/manifest")
    # One row for each shard of up to SHARD_IDS ids, so a single task can add them up.
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_documents(manifest: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, read from the shards."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = ShardReader(row["path"])
                starts = row["start"] + np.cumsum(shard.counts) - shard.counts
                doc_ids = pa.array(shard.doc_ids, mask=shard.doc_ids == NO_ID)
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array(starts), pa.array(shard.counts), pa.array(shard.document_crcs())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # A task for each shard, whatever the small manifest's own partitions.
    spread = manifest.repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_planes_of_documents(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the documents' ids as planes and describe each document as read back."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    manifest = write_shards(docs, new_run_dir(spark, "token_planes"), tokenizer_file or default_file("word_bpe_49k.json"), end_id=2)
    return read_documents(manifest)
