"""Byte-level BPE where the whole corpus encodes each distinct word once.

Tasks cut chunks of texts into pre-tokens. The position of every occurrence stays in a
file of the shared folder; only the chunk's distinct words travel, packed by their hash. A
shuffle by hash brings equal words of all chunks together, where each is encoded once;
their ids return to the chunk and are put in place by position. A word thus travels once
for each chunk that holds it, not once for each occurrence, and the most frequent words
weigh no more than rare ones.

Decoding looks every id up in the table of token bytes, which the vocabulary bounds.

Defined results: a null or empty text has no ids; repeated rows each get a row of their
own; a null ``doc_id`` stays null.
"""

from __future__ import annotations

import base64
import pickle
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundreel.llm.shared_files import new_file, open_input, open_output
from soundreel.llm.tokens import default_file
from soundreel.llm.words import gather, split_words, text_parts
from soundreel.sources.sinks import new_run_dir, write_new_table

# The split pattern of the vocabulary; white space is named, as engines differ on what \s holds.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
#: Texts of about this many bytes share a dictionary.
CHUNK_BYTES = 10 << 20


@lru_cache(maxsize=2)
def _encoding(rank_file: bytes, pattern: str) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(rank_file: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes by id, one after the other, and their lengths."""
    table = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, rank_file.splitlines()))
    lengths = np.zeros(table[-1][0] + 1, np.int64)
    lengths[[rank for rank, _ in table]] = [len(token) for _, token in table]
    return np.frombuffer(b"".join(token for _, token in table), np.uint8), lengths


def _pack(value: object) -> bytes:
    return zstandard.compress(pickle.dumps(value, protocol=5), 3)


def _unpack(data: bytes) -> object:
    return pickle.loads(zstandard.decompress(data))


def _planes(values: np.ndarray) -> bytes:
    """Integers by byte, which packs better than number by number."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _distinct_pretokens(texts: pa.Array, pattern: regex.Pattern) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct pre-tokens, the code of every occurrence, and where each text's codes end."""
    words, codes, ends = split_words(texts)
    known: dict[str, int] = {}
    parts = [[known.setdefault(p, len(known)) for p in pattern.findall(w)] for w in words]
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    flat = np.fromiter((c for part in parts for c in part), np.int64, int(lengths.sum()))
    positions, word_ends = gather(flat, lengths, codes)
    return list(known), positions, np.concatenate([[0], word_ends])[ends]


def encode_texts(docs: DataFrame, rank_file: str, folder: str, text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """``doc_id, ids`` of each row; ``ids`` are little-endian unsigned 32-bit integers."""
    spark = docs.sparkSession
    with open(rank_file, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = regex.compile(pattern)
        for batch, texts in (part for whole in batches for part in text_parts(whole, whole["text"], CHUNK_BYTES)):
            words, positions, ends = _distinct_pretokens(texts, splitter)
            owner = np.fromiter((zlib.crc32(w.encode()) % ranges for w in words), np.int64, len(words))
            # By frequency, so that most positions are small numbers.
            rank = np.empty(len(words), np.int64)
            order = np.lexsort((-np.bincount(positions, minlength=len(words)), owner))
            rank[order] = np.arange(len(words))
            cuts = np.searchsorted(owner[order], np.arange(ranges + 1))
            chunk, rows = uuid.uuid4().hex, []
            for i in np.flatnonzero(np.diff(cuts)):
                rows.append((chunk, int(i), _pack([words[k] for k in order[cuts[i] : cuts[i + 1]]])))
            path = new_file(f"{folder}/positions", ".zst")
            with open_output(path) as out:
                out.write(_pack((batch["doc_id"].to_pylist(), ends, _planes(rank[positions]))))
            rows.append((chunk, -1, path.encode()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], schema=pa.schema([("chunk", pa.string()), ("owner", pa.int64()), ("data", pa.binary())]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, owner, known = _encoding(ranks.value, pattern), None, {}
        for batch in batches:
            packed = []
            for now, data in zip(batch["owner"].to_pylist(), batch["data"]):
                if now != owner:  # rows come sorted by owner, so only its words are held
                    owner, known = now, {}
                runs = []
                for word in _unpack(data.as_py()):
                    if word not in known:
                        known[word] = np.array(encoding.encode_ordinary(word), "<u4").tobytes()
                    runs.append(known[word])
                packed.append(_pack((np.fromiter(map(len, runs), np.int64, len(runs)) // 4, b"".join(runs))))
            yield pa.RecordBatch.from_arrays([batch["chunk"], batch["owner"], pa.array(packed, pa.binary())], ["chunk", "owner", "data"])

    def assemble(placed: pa.Table, encoded: pa.Table) -> pa.Table:
        runs = [_unpack(data.as_py()) for data in encoded.sort_by("owner")["data"]]
        lengths = np.concatenate([np.empty(0, np.int64), *[r[0] for r in runs]])
        values = np.frombuffer(b"".join(r[1] for r in runs), "<u4")
        with open_input(placed["data"][0].as_py().decode()) as source:
            doc_ids, ends, positions = _unpack(source.read())
        ids, word_ends = gather(values, lengths, _from_planes(positions))
        offsets = 4 * np.concatenate([[0], np.concatenate([[0], word_ends])[ends]])
        data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc_ids), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids.tobytes())])
        return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "ids": data.cast(pa.binary())})

    rows = docs.select(F.col("doc_id").cast("long"), F.col(text).alias("text"))
    chunks = write_new_table(rows.mapInArrow(split, "chunk string, owner long, data binary"), f"{folder}/chunks")
    words = chunks.filter("owner >= 0").repartition("owner").sortWithinPartitions("owner").mapInArrow(encode, chunks.schema)
    placed = chunks.filter("owner = -1")
    return placed.groupBy("chunk").cogroup(words.groupBy("chunk")).applyInArrow(assemble, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``: the bytes that the ``ids`` stand for."""
    spark = encoded.sparkSession
    with open(rank_file, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, lengths = _token_bytes(ranks.value)
        for batch in batches:
            texts = [gather(values, lengths, np.frombuffer(ids.as_buffer(), "<u4"))[0].tobytes() for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")


def byte_bpe_of_documents(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the bytes decoded from them."""
    rank_file = rank_file or default_file("byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    encoded = encode_texts(docs, rank_file, new_run_dir(spark, "byte_bpe"))
    return decode_ids(encoded, rank_file).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
