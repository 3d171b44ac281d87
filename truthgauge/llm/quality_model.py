"""Document quality classifier: averaged subword embeddings with a softmax output.

Words and character n-grams are hashed to buckets, each with a learned vector. A
document is the mean of its vectors; a softmax layer turns it into class
probabilities. Both are trained by stochastic gradient descent in NumPy. Since
mean and output layer are linear, a trained model keeps one number per bucket (the
difference of the two class scores), and scoring sums those numbers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import Grams, slices, words
from .frames import text_batches, unit_hash

ORDERS = (2, 3)
BITS = 16
# Labelled documents per class that training reads (about; drawn by hash).
SAMPLE_PER_CLASS = 1_500


def _word_ids(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words. A word that repeats the one before it has a bucket of
    its own, so that stuttering texts look alike whatever word they repeat."""
    h, offsets = words(texts)
    again = np.zeros(len(h) + 1, bool)
    again[1:-1] = h[1:] == h[:-1]
    again[offsets] = False
    return np.where(again[:-1], 0, h >> np.uint64(64 - BITS)).astype(np.int64), offsets


def features(texts: Sequence[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its buckets and the share of its words and n-grams in each."""
    out = []
    for part in slices(texts):
        own = texts[part]
        grams = Grams(own, max(ORDERS))
        ids = [grams.ids(n, BITS) for n in ORDERS]
        w, offsets = _word_ids(own)
        for i in range(len(own)):
            every = np.concatenate([grams.of(i, x) for x in ids] + [w[offsets[i]:offsets[i + 1]]])
            buckets, counts = np.unique(every.astype(np.int64), return_counts=True)
            out.append((buckets, counts / max(1, len(every))))
    return out


@dataclass
class QualityModel:
    """``weights`` by bucket and ``bias``: the log odds that a document is good."""

    weights: np.ndarray
    bias: float

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability of class 1 for each text; a NULL text counts as empty."""
        texts = ["" if t is None else t for t in texts]
        out = np.empty(len(texts))
        for part in slices(texts):
            own = texts[part]
            grams = Grams(own, max(ORDERS))
            total = np.zeros(len(own))
            for n in ORDERS:
                total += grams.sums(self.weights[grams.ids(n, BITS)])
            w, offsets = _word_ids(own)
            total += np.diff(np.concatenate(([0.0], np.cumsum(self.weights[w], dtype=np.float64)))[offsets])
            size = len(ORDERS) * grams.lengths + np.diff(offsets)
            out[part] = total / np.maximum(1, size) + self.bias
        return 1.0 / (1.0 + np.exp(-np.clip(out, -50, 50)))


def fit(rows: Sequence[tuple[np.ndarray, np.ndarray]], labels: Sequence[int], dim: int = 8,
        epochs: int = 12, rate: float = 0.5, seed: int = 1) -> QualityModel:
    """Train bucket vectors and the two-class softmax layer on documents given by ``features``."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (1 << BITS, dim))
    output, bias = np.zeros((2, dim)), np.zeros(2)
    steps, done = epochs * len(rows), 0
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            buckets, share = rows[i]
            step = rate * (1 - done / steps)
            done += 1
            mean = share @ vectors[buckets]
            z = output @ mean + bias
            p = np.exp(z - z.max())
            error = p / p.sum()
            error[labels[i]] -= 1.0
            back = error @ output
            output -= step * np.outer(error, mean)
            bias -= 0.1 * step * error
            # Shares are small numbers; their gradient is scaled to the usual step per feature.
            vectors[buckets] -= step * np.outer(share / share.max() if len(share) else share, back)
    difference = output[1] - output[0]
    return QualityModel((vectors @ difference).astype(np.float32), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit the classifier on documents (doc_id, text) with labels (doc_id, quality 0 or 1).

    Of a class with more than ``per_class`` labels about so many are drawn by the
    hash of doc_id; the bias is then moved back to the share of the classes among
    all labels. Labels other than 0 and 1 are left out. Without labels of both
    classes every document scores the share of class 1, or 0.5 without any label.
    """
    text_batches(docs.sparkSession)
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).filter("quality IN (0, 1)")
    sizes = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    if len(sizes) < 2:
        odds = {0: -6.0, 1: 6.0}[next(iter(sizes))] if sizes else 0.0
        return QualityModel(np.zeros(1 << BITS, np.float32), odds)
    share = F.when(F.col("quality") == 1, per_class / sizes[1]).otherwise(per_class / sizes[0])
    drawn = known.filter(unit_hash(F.col("doc_id"), F.lit("quality")) < share)

    @F.pandas_udf("buckets binary, share binary")
    def sparse(texts: pd.Series) -> pd.DataFrame:
        rows = features(["" if t is None else t for t in texts])
        return pd.DataFrame({"buckets": [b.astype(np.int32).tobytes() for b, _ in rows],
                             "share": [s.astype(np.float32).tobytes() for _, s in rows]})

    # The drawn labels are bounded by per_class, so they can go to every task.
    sample = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
              .select("doc_id", "quality", sparse("text").alias("f")).collect())
    sample.sort(key=lambda r: r.doc_id)
    rows = [(np.frombuffer(r.f.buckets, np.int32), np.frombuffer(r.f.share, np.float32)) for r in sample]
    counts = np.bincount([r.quality for r in sample], minlength=2) + 1.0
    model = fit(rows, [r.quality for r in sample])
    model.bias += float(np.log(sizes[1] / sizes[0]) - np.log(counts[1] / counts[0]))
    return model


def quality(model: QualityModel, text: Column, df: DataFrame) -> Column:
    """The probability that each text of ``df`` is of good quality."""
    spark = df.sparkSession
    text_batches(spark)
    shared = spark.sparkContext.broadcast(model)  # 65,536 numbers

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(list(texts)))

    return score.asNondeterministic()(text)
