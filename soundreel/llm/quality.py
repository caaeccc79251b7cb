"""Text quality by Naive Bayes support vectors.

A text's features are the word n-grams that it holds, present or not. Each is scaled by
its class log-count ratio: how much more often texts of label 1 hold it than texts of
label 0. A linear hinge-loss model is then fitted to the scaled features by dual
coordinate descent, and its margins are turned into probabilities on texts it has not
seen.

The model is fitted on a bounded sample of labelled rows (``rows_per_class``) and scores
every whole text. Defined results: null and empty texts, like any
without known n-grams, get the share of label 1; if either label is missing from the sample, every text scores 1;
an empty table gives an empty one, and columns of any name pass through in ``row``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundreel.llm.linear_text import DIMENSIONS, collect_features, distinct_per_text, hash_text, held_out, labelled_sample, run_features, same_score, score_texts, training_labels

ROWS_PER_CLASS = 3000
THRESHOLD = 0.7
#: N-grams in fewer sampled texts say nothing about others.
MIN_TEXTS = 5
LONGEST_REPEAT = 5


def word_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, word pairs, and runs of one word of up to LONGEST_REPEAT."""
    hashed, ends = run_features(texts, lambda run: [hash_text(run)])
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    inside = text[1:] == text[:-1]
    pairs = ((hashed[:-1] * 31 + hashed[1:]) * 0x9E3779B1 >> 7) % DIMENSIONS
    features, owners = [hashed, pairs[inside]], [text, text[1:][inside]]
    same = inside & (hashed[1:] == hashed[:-1])
    for n in range(2, LONGEST_REPEAT + 1):
        owners.append(text[n - 1 :][same])
        features.append(np.full(len(owners[-1]), hash_text(f"one word {n} times")))
        same = same[1:] & same[:-1]
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return distinct_per_text(np.concatenate(features)[order], np.searchsorted(owners[order], np.arange(len(ends)), side="right"))


def log_count_ratios(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """For each feature, the log of its smoothed share in class 1 over that in class 0."""
    counts = [np.bincount(np.concatenate([t for t, y in zip(texts, labels) if y == c]), minlength=DIMENSIONS) for c in (0, 1)]
    shares = [(n + 1) / (np.sum(labels == c) + 2) for c, n in enumerate(counts)]
    return np.where(counts[0] + counts[1] >= MIN_TEXTS, np.log(shares[1] / shares[0]), 0.0)


def fit_hinge(texts: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, cost: float = 0.01, passes: int = 20) -> np.ndarray:
    """Weights of a linear support vector machine, by dual coordinate descent.

    Each step solves the dual problem for one text exactly, with the others fixed.
    Classes weigh the same whatever their sizes. There is no bias: a text without known
    n-grams lies between the classes.
    """
    rng, weights = np.random.default_rng(11), np.zeros(len(scale))
    texts = [t[scale[t] != 0] for t in texts]
    sign, alpha = np.where(labels == 1, 1.0, -1.0), np.zeros(len(texts))
    norms = np.array([max(np.sum(scale[t] ** 2), 1e-9) for t in texts])
    limit = cost * len(labels) / (2 * np.bincount(labels, minlength=2)[labels])
    for _ in range(passes):
        for i in rng.permutation(len(texts)):
            t, y = texts[i], sign[i]
            gradient = y * np.dot(weights[t], scale[t]) - 1
            step = min(max(alpha[i] - gradient / norms[i], 0.0), limit[i]) - alpha[i]
            if step:
                alpha[i] += step
                weights[t] += step * y * scale[t]
    return weights * scale


def fit_slope(margins: np.ndarray, labels: np.ndarray, offset: float) -> float:
    """Slope of the logistic curve through ``offset`` that turns margins into probabilities."""
    counts = np.bincount(labels, minlength=2)
    target = np.where(labels == 1, (counts[1] + 1) / (counts[1] + 2), 1 / (counts[0] + 2))
    slope = 1.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
        slope -= margins @ (p - target) / (margins**2 @ (p * (1 - p)) + 1e-6)
        slope = min(max(slope, 0.1), 100.0)
    return float(slope)


def every_fourth(labels: np.ndarray) -> np.ndarray:
    """Marks a quarter of the rows of either class; none if a class has fewer than four."""
    place = np.where(labels == 1, np.cumsum(labels == 1), np.cumsum(labels == 0))
    return (place % 4 == 0) & (np.bincount(labels, minlength=2).min() >= 4)


def score_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> DataFrame:
    """``row, score``: each row of ``docs`` and the probability of quality label 1."""
    texts, known = collect_features(labelled_sample(docs, labels, "quality", rows_per_class), word_ngrams)
    if len(set(known.tolist())) < 2:
        return same_score(docs, 1.0)
    unseen = every_fourth(known)
    fitted = [t for t, u in zip(texts, unseen) if not u]
    trial = fit_hinge(fitted, known[~unseen], log_count_ratios(fitted, known[~unseen]))
    good = training_labels(labels, "quality").agg(F.avg("label")).first()[0]
    offset = float(np.log(good / (1 - good)))
    judged = unseen if unseen.any() else ~unseen
    slope = fit_slope(np.array([trial[t].sum() for t, j in zip(texts, judged) if j]), known[judged], offset)
    # The slope comes from texts set aside; the weights themselves from all of them.
    weights = fit_hinge(texts, known, log_count_ratios(texts, known)) if unseen.any() else trial
    return score_texts(docs, word_ngrams, weights, lambda sums: 1 / (1 + np.exp(-np.clip(slope * sums + offset, -30, 30))))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose quality score reaches the threshold."""
    return score_quality(docs, labels).filter(F.col("score") >= threshold).select("row.*")


def quality_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and verdict for every document."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    return score_quality(docs.select("doc_id", "text"), labels).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
