"""Toxic spans tagged by a linear-chain conditional random field.

Only whole documents carry labels, so the words of the training sample are labelled
first: a word of a toxic document is toxic if it, or its first four to eight bytes,
occurs in toxic documents far more often than chance allows.  The field then learns
from the tagged sentences how such features and neighbouring tags speak for a toxic
word.  Forward-backward marginals give every word its probability, the most certain
one the document's score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.labelled_texts import labelled_sample
from barwise.llm.text_blocks import LETTERS_DIGITS, LOWER, blocks, mix, prefix_hash, ragged, span_hash, table, word_spans

TRAINING_ROWS = 4_000
TRAINING_SENTENCES = 8_000
STEMS = (4, 5, 6, 7, 8)
_STOPS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


@dataclass
class Words:
    """The words of a block: places, feature hashes, and offsets of sentences and rows."""
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    sentences: np.ndarray
    rows: np.ndarray


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split rows into lower-cased words and sentences; a feature of 0 is absent."""
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets, LETTERS_DIGITS)
    prefix = prefix_hash(data)
    features = np.zeros((len(starts), 1 + len(STEMS)), np.uint64)
    features[:, 0] = span_hash(prefix, starts, ends)
    for k, n in enumerate(STEMS, 1):
        long = ends - starts >= n
        features[long, k] = span_hash(prefix, starts[long], starts[long] + n) + np.uint64(k)
    stops = np.concatenate([[0], np.cumsum(_STOPS[data])])[starts]
    first = np.ones(len(starts), bool)
    first[1:] = stops[1:] != stops[:-1]
    first[rows[rows < len(starts)]] = True
    return Words(starts, ends, features, np.append(np.flatnonzero(first), len(starts)), rows)


def sample_words(data: np.ndarray, offsets: np.ndarray, rows: int = 200) -> Words:
    """The words of many rows, read some rows at a time to keep memory low."""
    parts = [words_of(data[offsets[k]:offsets[min(k + rows, len(offsets) - 1)]], offsets[k:k + rows + 1] - offsets[k])
             for k in range(0, max(len(offsets) - 1, 1), rows)]
    before = np.cumsum([0] + [len(p.starts) for p in parts])
    ends = [np.concatenate([[0], *(getattr(p, name)[1:] + b for p, b in zip(parts, before))]) for name in ("sentences", "rows")]
    return Words(*(np.concatenate([getattr(p, name) for p in parts]) for name in ("starts", "ends", "features")), *ends)


def _log_ratio(tag1: np.ndarray, tag0: np.ndarray) -> np.ndarray:
    return np.log(tag1) - np.log(tag0)


def forward_backward(odds: np.ndarray, lengths: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log-odds of tag 1 for padded sentences.

    ``odds`` holds what the features of each word add; ``links[a, b]`` scores tag b
    after tag a.  Their sum is the log-odds of the word's marginal.
    """
    width = odds.shape[1]
    forward, backward, t = odds.copy(), np.zeros_like(odds), np.exp(links)
    for k in range(1, width):
        before = np.exp(np.clip(forward[:, k - 1], -60, 60))
        forward[:, k] += _log_ratio(t[0, 1] + t[1, 1] * before, t[0, 0] + t[1, 0] * before)
    for k in range(width - 2, -1, -1):
        after = np.exp(np.clip(odds[:, k + 1] + backward[:, k + 1], -60, 60))
        backward[:, k] = np.where(k + 1 < lengths, _log_ratio(t[1, 0] + t[1, 1] * after, t[0, 0] + t[0, 1] * after), 0)
    return forward, backward


@dataclass
class Field:
    """Known features in ascending order, their weights, the bias and the links of tags."""
    known: np.ndarray
    weights: np.ndarray
    bias: float
    links: np.ndarray

    def index(self, features: np.ndarray) -> np.ndarray:
        """The position of every feature, or one past the last for unknown ones."""
        if not len(self.known):
            return np.zeros(features.shape, np.int64)
        at = np.minimum(np.searchsorted(self.known, features), len(self.known) - 1)
        return np.where(self.known[at] == features, at, len(self.known))

    def marginals(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Words in sentences with a known feature, and their probabilities of being toxic."""
        index = self.index(words.features)
        told = np.flatnonzero((index < len(self.known)).any(axis=1))
        which = np.unique(np.searchsorted(words.sentences, told, "right") - 1)
        lengths = np.diff(words.sentences)[which]
        order = np.argsort(lengths, kind="stable")
        weights, places, chances = np.append(self.weights, 0.0), [], []
        # Sentences of similar length share a grid of at most about a million words.
        while len(order):
            longest = lengths[order[-1]]
            take = order[-max(1, int(min((lengths[order] * 2 > longest).sum(), 1_000_000 // longest))):]
            order = order[:len(order) - len(take)]
            own, row = lengths[take], np.repeat(np.arange(len(take)), lengths[take])
            at, column = ragged(words.sentences[which[take]], own), ragged(np.zeros(len(take), np.int64), own)
            odds = np.zeros((len(take), longest))
            odds[row, column] = self.bias + weights[index[at]].sum(axis=1)
            places.append(at)
            chances.append(sum(forward_backward(odds, own, self.links))[row, column])
        if not places:
            return np.zeros(0, np.int64), np.zeros(0)
        return np.concatenate(places), 1 / (1 + np.exp(-np.clip(np.concatenate(chances), -50, 50)))


def telling_features(words: Words, toxic: np.ndarray) -> np.ndarray:
    """Features that toxic documents hold far more often than chance allows.

    A feature counts once between the same two neighbouring words, so copies of a
    toxic text do not make its other words look toxic.
    """
    label = np.repeat(toxic, np.diff(words.rows)).astype(np.int64)
    around = np.zeros(len(label) + 2, np.uint64)
    around[1:-1] = words.features[:, 0]
    around = mix(around[:-2] ^ mix(around[2:]))
    share, found = label.mean() if len(label) else 0.0, []
    for feature in words.features.T:
        present = np.flatnonzero(feature)
        _, once = np.unique(mix(feature[present] ^ mix(around[present] + label[present].astype(np.uint64))), return_index=True)
        value, number = np.unique(feature[present[once]], return_inverse=True)
        places = np.bincount(number, minlength=len(value))
        bad = np.bincount(number, label[present[once]], minlength=len(value))
        excess = (bad - places * share) / np.sqrt(np.maximum(places * share * (1 - share), 1e-9))
        found.append(value[(excess > 7) & (bad > 0.7 * places) & (bad >= 5)])
    return np.unique(np.concatenate(found))


def train(data: np.ndarray, offsets: np.ndarray, toxic: np.ndarray, steps: int = 100, seed: int = 7) -> Field:
    """Learn a field from labelled texts."""
    links = np.zeros((2, 2))
    words = sample_words(data, offsets)
    field = Field(telling_features(words, toxic), np.zeros(0), -6.0, links)
    field.weights = np.zeros(len(field.known))
    if not len(field.known):
        return field
    index = field.index(words.features)
    told = (index < len(field.known)).any(axis=1)
    tag = told & np.repeat(toxic, np.diff(words.rows)).astype(bool)
    # Sentences with a telling word, and as many without; long ones are cut.
    ends = np.unique(np.concatenate([words.sentences, np.arange(0, len(told), 40)]))
    has = np.add.reduceat(told, ends[:-1]) > 0
    random = np.random.default_rng(seed)
    pick = np.concatenate([random.permutation(np.flatnonzero(has == k))[:TRAINING_SENTENCES // 2] for k in (True, False)])
    lengths = np.diff(ends)[pick]
    row, column = np.repeat(np.arange(len(pick)), lengths), ragged(np.zeros(len(pick), np.int64), lengths)
    at = ragged(ends[pick], lengths)
    shape = (len(pick), int(lengths.max()))
    truth = np.zeros(shape)
    truth[row, column] = tag[at]
    inside = np.arange(shape[1]) < lengths[:, None]
    both = inside[:, 1:]
    seen = np.stack([((truth[:, :-1] == a) & (truth[:, 1:] == b) & both).sum() for a in (0, 1) for b in (0, 1)])
    speed = np.zeros(len(field.known) + 5)
    for _ in range(steps):
        odds = np.zeros(shape)
        odds[row, column] = field.bias + np.append(field.weights, 0.0)[index[at]].sum(axis=1)
        forward, backward = forward_backward(odds, lengths, links)
        error = np.where(inside, truth - 1 / (1 + np.exp(-np.clip(forward + backward, -50, 50))), 0)
        after = (odds + backward)[:, 1:]
        pair = np.stack([links[a, b] + a * forward[:, :-1] + b * after for a in (0, 1) for b in (0, 1)])
        pair = np.exp(pair - pair.max(axis=0))
        expected = (pair / pair.sum(axis=0) * both).sum(axis=(1, 2))
        gradient = np.zeros(len(field.known) + 1)
        np.add.at(gradient, index[at].ravel(), np.repeat(error[row, column], index.shape[1]))
        slope = np.concatenate([gradient[:-1] - 0.01 * field.weights, [error.sum() - 0.01 * field.bias],
                                seen - expected - 0.01 * links.ravel()])
        speed += slope**2
        move = 0.5 * slope / np.sqrt(speed + 1e-9)
        field.weights += move[:-5]
        field.bias += move[-5]
        links += move[-4:].reshape(2, 2)
    return field


def toxicity(docs: DataFrame, labels: DataFrame, learn: Column, rows: int = TRAINING_ROWS) -> DataFrame:
    """The probability that a document is toxic, and the offending words.

    Returns doc_id, ``score`` and ``spans``: start and length, in characters, of every
    word that is rather toxic than not.  The field learns from at most ``rows`` labelled
    documents where ``learn`` holds.  A text without telling words, such as a null or
    empty one, gets the score of a single plain word.  Repeated rows score alike.
    """
    field = train(*labelled_sample(docs, labels, "toxic", learn, rows))
    shared, floor = docs.sparkSession.sparkContext.broadcast(field), 1 / (1 + np.exp(-field.bias))

    def tag(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in blocks(batches):
            words = words_of(data, offsets)
            place, chance = shared.value.marginals(words)
            row = np.searchsorted(words.rows, place, "right") - 1
            score = np.full(batch.num_rows, floor)
            np.maximum.at(score, row, chance)
            bad = np.sort(place[chance > 0.5])
            letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            start, end = letters[words.starts[bad]], letters[words.ends[bad]]
            own = np.searchsorted(words.rows, bad, "right") - 1
            spans = pa.StructArray.from_arrays([pa.array(start - letters[offsets[own]]), pa.array(end - start)], ["start", "length"])
            yield table(doc_id=batch.column("doc_id"), score=score, spans=pa.ListArray.from_arrays(
                pa.array(np.searchsorted(bad, words.rows), pa.int32()), spans))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tag, "doc_id long, score double, spans array<struct<start: long, length: long>>")
