"""Toxic text by non-negative positive-unlabelled learning.

Only confirmed toxic texts are labelled; everything else is unlabelled and holds toxic
texts too. With the share of toxic texts (the class prior) known, the risk on harmless
texts is the risk on unlabelled texts less what toxic texts add to it. On a finite sample
that difference can go below zero, which means the model has begun to learn the sample
by heart; the step then goes back instead of further down.

The model is fitted on a bounded sample (``TOXIC_ROWS``, ``UNLABELLED_ROWS``) and scores every whole text.
Defined results: null and empty texts get the score of a text without known words; with
no confirmed toxic text every text scores 0; an empty table gives an empty one, and columns of any name pass through in ``row``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundreel.llm.linear_text import DIMENSIONS, collect_features, distinct_per_text, hash_text, held_out, labelled_sample, run_features, same_score, score_texts, training_labels

#: Most confirmed toxic texts, and most unlabelled texts, that the model is fitted on.
TOXIC_ROWS, UNLABELLED_ROWS = 4000, 12_000
THRESHOLD = 0.3
#: Lengths of the word beginnings that count as features beside the words themselves.
STEMS = (4, 5, 6)
#: A word must occur in this many confirmed toxic texts to count, however many there are.
MIN_TOXIC_TEXTS = 4
#: Weights decay by this over the number of confirmed toxic texts, as each text weighs less the more there are.
DECAY = 0.04


def word_features(word: str) -> list[int]:
    """The hashed word and its beginnings, which inflected forms share; nothing for digits and punctuation."""
    if not word[0].isalpha():
        return []
    return [hash_text(word), *[hash_text(f"{word[:n]}-") for n in STEMS if len(word) >= n]]


def words_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words and word beginnings of each text."""
    return distinct_per_text(*run_features(texts, word_features))


def toxic_and_unlabelled(docs: DataFrame, labels: DataFrame, toxic_rows: int, unlabelled_rows: int) -> tuple[DataFrame, float]:
    """A sample with label 1 for confirmed toxic texts and 0 for unlabelled ones, and the class prior.

    Held-out rows serve as neither. The prior is the share of toxic texts among those
    that were looked at.
    """
    sample = labelled_sample(docs, labels, "toxic", toxic_rows).filter("label = 1")
    open_rows = docs.select("doc_id").filter(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    taken = open_rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(unlabelled_rows).distinct()
    unlabelled = docs.select("doc_id", "text").join(F.broadcast(taken), "doc_id").select("text", F.lit(0).alias("label"))
    return sample.unionByName(unlabelled), training_labels(labels, "toxic").agg(F.avg("label")).first()[0] or 0.0


def without_copies(texts: list[np.ndarray], labels: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """One text of each group with the same features, whose words would all seem to be telling."""
    first = {(int(y), t.tobytes()): i for i, (t, y) in reversed(list(enumerate(zip(texts, labels))))}
    kept = sorted(first.values())
    return [texts[i] for i in kept], labels[kept]


def telling_features(texts: list[np.ndarray], labels: np.ndarray, prior: float) -> np.ndarray:
    """Features of which at least half of the occurrences should be in toxic texts."""
    toxic, other = (np.bincount(np.concatenate([t for t, y in zip(texts, labels) if y == c]), minlength=DIMENSIONS) for c in (1, 0))
    toxic_share, share = toxic / np.sum(labels == 1), (other + 1) / np.sum(labels == 0)
    return np.flatnonzero((toxic >= MIN_TOXIC_TEXTS) & (prior * toxic_share >= 0.5 * share))


def fit_positive_unlabelled(texts: list[np.ndarray], labels: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model under the non-negative risk estimate."""
    chosen = telling_features(texts, labels, prior)
    decay = DECAY / np.sum(labels == 1)
    place = np.full(DIMENSIONS, -1)
    place[chosen] = np.arange(len(chosen))
    columns = [place[t][place[t] >= 0] for t in texts]
    owner, column = np.repeat(np.arange(len(texts)), [len(c) for c in columns]), np.concatenate(columns)
    toxic, n = labels == 1, len(texts)
    share = np.where(toxic, 1 / toxic.sum(), 1 / (~toxic).sum())
    theta, mean, spread = np.zeros(len(chosen) + 1), 0.0, 0.0
    theta[-1] = usual = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        margin = np.bincount(owner, theta[column], n) + theta[-1]
        p = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        # Risk on harmless texts: that of all unlabelled texts less the toxic texts' part in it.
        as_harmless = share * np.where(toxic, -prior, 1.0)
        harmless_risk = np.sum(as_harmless * np.logaddexp(0, margin))
        if harmless_risk >= 0:
            slope = as_harmless * p + np.where(toxic, prior * share * (p - 1), 0.0)
        else:
            slope = -as_harmless * p
        gradient = np.append(np.bincount(column, slope[owner], len(chosen)), slope.sum()) + decay * np.append(theta[:-1], 0)
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.999 * spread + 0.001 * gradient**2
        theta -= rate * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        theta[-1] = min(theta[-1], usual)  # a text without telling words is no likelier toxic than others
    weights = np.zeros(DIMENSIONS)
    weights[chosen] = theta[:-1]
    return weights, float(theta[-1])


def score_toxicity(docs: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_ROWS, unlabelled_rows: int = UNLABELLED_ROWS) -> DataFrame:
    """``row, score``: each row of ``docs`` and the probability that the text is toxic."""
    sample, prior = toxic_and_unlabelled(docs, labels, toxic_rows, unlabelled_rows)
    texts, known = collect_features(sample, words_and_stems) if prior else ([], np.empty(0, np.int64))
    if len(set(known.tolist())) < 2:
        return same_score(docs, 0.0)
    weights, bias = fit_positive_unlabelled(*without_copies(texts, known), min(prior, 0.95))
    return score_texts(docs, words_and_stems, weights, lambda sums: 1 / (1 + np.exp(-np.clip(sums + bias, -30, 30))))


def drop_toxic_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose toxicity score stays below the threshold."""
    return score_toxicity(docs, labels).filter(F.col("score") < threshold).select("row.*")


def toxicity_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and verdict for every document."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    return score_toxicity(docs.select("doc_id", "text"), labels).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
