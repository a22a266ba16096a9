"""A supervised subword-embedding classifier for text quality.

A text is the average of learned vectors of its words, its character 3- and 4-grams
and its pairs of neighbouring words, all hashed into one table; a softmax over that
average gives the classes.  Training is stochastic gradient descent in NumPy on a
bounded sample.  For two classes the softmax depends on one number per vector, so
scoring sums a single value per feature.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.labelled_texts import labelled_sample
from barwise.llm.text_blocks import SPACES, blocks, prefix_hash, span_hash, table, word_spans

BUCKETS = 1 << 18
TRAINING_ROWS = 5_000


def features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Kinds of features as pairs of buckets and the offsets of the rows."""
    starts, ends, rows = word_spans(data, offsets, ~SPACES)
    words = span_hash(prefix_hash(data), starts, ends)
    # Two equal neighbours always fall in the same bucket, whatever the word.
    pairs = words[1:] ^ words[:-1]
    inner = np.ones(len(pairs), bool)
    inner[rows[(rows > 0) & (rows < len(words))] - 1] = False
    counts = np.concatenate([[0], np.cumsum(inner)])
    out = [((words >> np.uint64(46)).astype(np.int64), rows),
           ((pairs[inner] >> np.uint64(46)).astype(np.int64), counts[np.maximum(rows - 1, 0)])]
    space = SPACES[data]
    four = np.zeros(len(data) + 3, np.uint32)
    for k in range(min(4, len(data))):
        four[:len(data) - k] |= data[k:].astype(np.uint32) << np.uint32(8 * k)
    for n in (3, 4):
        # Spaces may mark the ends of a gram but not lie inside it.
        good = ~np.concatenate([space, [True] * 3])[1:len(data) + 1]
        if n == 4:
            good &= ~np.concatenate([space, [True] * 3])[2:len(data) + 2]
        for k in range(1, n):
            edge = offsets[1:] - k
            good[edge[edge >= offsets[:-1]]] = False
        at = np.flatnonzero(good)
        gram = four[at] & np.uint32(2**(8 * n) - 1 if n < 4 else 0xFFFFFFFF)
        out.append(((gram * np.uint32(2654435761) + np.uint32(n * 97) >> np.uint32(14)).astype(np.int64),
                    np.searchsorted(at, offsets)))
    return out


def train(data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, size: int = 8,
          epochs: int = 6, rate: float = 0.5, seed: int = 7) -> tuple[np.ndarray, float]:
    """What each bucket adds to the log-odds of label 1, and the log-odds of an empty text."""
    texts = []
    for a, b in zip(offsets[:-1], offsets[1:]):
        own = np.concatenate([f for f, _ in features(data[a:b], np.array([0, b - a]))])
        bucket, count = np.unique(own, return_counts=True)
        texts.append((bucket.astype(np.int32), (count / max(len(own), 1)).astype(np.float32)))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    weights = np.zeros((size, 2), np.float32)
    # A constant keeps the share of the classes; it alone scores an empty text.
    bias = np.log(np.bincount(labels, minlength=2) + 1.0).astype(np.float32) if len(labels) else np.zeros(2, np.float32)
    steps, done = max(epochs * len(texts), 1), 0
    for _ in range(epochs):
        for k in random.permutation(len(texts)):
            bucket, share = texts[k]
            step = rate * (1 - done / steps)
            done += 1
            mean = share @ vectors[bucket]
            score = mean @ weights + bias
            error = np.exp(score - score.max())
            error /= error.sum()
            error[labels[k]] -= 1
            back = weights @ error
            weights -= step * np.outer(mean, error)
            # The average makes each vector's gradient small; a larger step evens that out.
            vectors[bucket] -= (step * 30 * share)[:, None] * back
    return vectors @ (weights[:, 1] - weights[:, 0]), float(bias[1] - bias[0])


def log_odds(data: np.ndarray, offsets: np.ndarray, table_: np.ndarray, bias: float) -> np.ndarray:
    """The log-odds of label 1 for every row."""
    total, number = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
    for bucket, rows in features(data, offsets):
        total += np.diff(np.concatenate([[0], np.cumsum(table_[bucket], dtype=np.float64)])[rows])
        number += np.diff(rows)
    return total / np.maximum(number, 1) + bias


def quality_scores(docs: DataFrame, labels: DataFrame, learn: Column, rows: int = TRAINING_ROWS) -> DataFrame:
    """The probability that a text is of good quality (label 1), for every document.

    The model learns from at most ``rows`` labelled documents where ``learn`` holds.  A
    null or empty text gets the share of label 1 in the sample, or 0.5 without labels.
    Repeated rows score alike; other columns are ignored.
    """
    weights, bias = train(*labelled_sample(docs, labels, "quality", learn, rows))
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in blocks(batches):
            odds = log_odds(data, offsets, shared.value, bias)
            yield table(doc_id=batch.column("doc_id"), score=1 / (1 + np.exp(-np.clip(odds, -50, 50))))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
