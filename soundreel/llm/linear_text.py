"""Hashed text features and labelled samples for the linear classifiers."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from soundreel.llm.words import gather, split_words, text_parts

#: Features are hashed to this many numbers.
DIMENSIONS = 1 << 20
HELD_OUT = 2
#: Runs of letters with their marks, of digits, and of other characters but white space.
_RUNS = regex.compile(r"\p{L}[\p{L}\p{M}]*|\p{N}+|[^\s\p{L}\p{N}]+")

#: Takes texts; returns the distinct features of each, one text after the other, and their ends.
Featurizer = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def held_out(doc_id: Column) -> Column:
    """Whether labels of this document are kept from training: a quarter, by its id's CRC-32."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == HELD_OUT, F.lit(False))


def hash_text(text: str) -> int:
    return zlib.crc32(text.encode()) % DIMENSIONS


def run_features(texts: pa.Array, of_run: Callable[[str], list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """``of_run`` of each lower-cased run of letters, digits or punctuation, in text order, and each text's end."""
    words, codes, ends = split_words(texts)
    parts = [[f for run in _RUNS.findall(w.lower()) for f in of_run(run)] for w in words]
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    flat = np.fromiter((f for part in parts for f in part), np.int64, int(lengths.sum()))
    features, word_ends = gather(flat, lengths, codes)
    return features, np.concatenate([[0], word_ends])[ends]


def distinct_per_text(features: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's features once, sorted."""
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    pairs = np.unique(text * DIMENSIONS + features)
    return pairs % DIMENSIONS, np.searchsorted(pairs, np.arange(1, len(ends) + 1) * DIMENSIONS)


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id, label`` of the labelled documents that are not held out.

    Where a document is labelled more than once, the largest label counts.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    return known.groupBy("doc_id").agg(F.max(label).alias("label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> DataFrame:
    """``text, label`` of up to ``rows_per_class`` documents of either class, held-out rows aside.

    Documents are taken by a hash of their id, so the same ones serve every run.
    """
    known = training_labels(labels, label)
    taken = [known.filter(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for c in (0, 1)]
    # At most 2 * rows_per_class ids, so shipping them leaves the texts where they are.
    return docs.select("doc_id", "text").join(F.broadcast(taken[0].unionByName(taken[1])), "doc_id").select("text", "label")


def collect_features(sample: DataFrame, featurize: Featurizer) -> tuple[list[np.ndarray], np.ndarray]:
    """The features and labels of a bounded sample, in a fixed order."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in (part for whole in batches for part in text_parts(whole, whole["text"])):
            features, ends = featurize(texts)
            data = [part.astype("<i4").tobytes() for part in np.split(features, ends[:-1])] if len(ends) else []
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(data, pa.binary())], ["label", "features"])

    rows = sample.select("text", F.col("label").cast("int")).mapInArrow(extract, "label int, features binary").toArrow().to_pylist()
    rows.sort(key=lambda r: (r["label"], r["features"]))
    order = np.random.default_rng(7).permutation(len(rows))
    return [np.frombuffer(rows[i]["features"], "<i4") for i in order], np.array([rows[i]["label"] for i in order], np.int64)


def score_texts(docs: DataFrame, featurize: Featurizer, weights: np.ndarray, finish: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``row, score``: each row of ``docs``, and ``finish`` of its text's summed feature weights."""
    shipped = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    text_at = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in (part for whole in batches for part in text_parts(whole, whole["row"].field(text_at))):
            features, ends = featurize(texts)
            sums = np.concatenate([[0.0], np.cumsum(shipped.value[features], dtype=np.float64)])
            scores = finish(np.diff(sums[np.concatenate([[0], ends])]))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(scores)], ["row", "score"])

    return rows.mapInArrow(score, StructType([*rows.schema.fields, StructField("score", DoubleType())]))


def same_score(docs: DataFrame, score: float) -> DataFrame:
    """``row, score`` where nothing could be learned."""
    return docs.select(F.struct(*docs.columns).alias("row"), F.lit(score).alias("score"))
