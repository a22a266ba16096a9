"""Verbatim benchmark passages in training texts, found with suffix arrays.

Each block of documents gets a suffix array over its words, ordered by the first
twelve.  Every benchmark window is searched in it by bisection, one word after the
other, which gives all its places at once.  From there a match is followed along the
words of its own item for as long as both agree.  The benchmark lies in shared files that workers read in bounded pieces, so
neither side has to fit in memory.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.shared_files import new_folder
from barwise.llm.text_blocks import LETTERS_DIGITS, LOWER, blocks, prefix_hash, ragged, span_hash, table, text_bytes, word_spans

WINDOW = 10
ITEMS_PER_FILE = 20_000
HELD_PLACES = 1_000_000
MATCHES = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int64()), ("length", pa.int64())]))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all rows, and the offsets of the rows."""
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets, LETTERS_DIGITS)
    return span_hash(prefix_hash(data), starts, ends), rows


@functools.lru_cache(maxsize=8)
def item_windows(uri: str) -> tuple[np.ndarray, ...]:
    """The distinct windows of a file of items: word hashes, lengths, and their items.

    Items of fewer words than a window are one window; the next three arrays pair a
    window with each item that holds it and its place there.  Places count in the last
    array, the words of all items with a one after each item.
    """
    files, path = fs.FileSystem.from_uri(uri)
    items = pq.read_table(path, filesystem=files).combine_chunks()
    text = items["text"].combine_chunks() if items.num_rows else pa.array([], pa.string())
    words, rows = word_hashes(*text_bytes(text))
    size = np.diff(rows)
    count = np.where(size > 0, np.maximum(size - WINDOW + 1, 1), 0)
    start, length = ragged(rows[:-1], count), np.repeat(np.minimum(size, WINDOW), count)
    grid = np.concatenate([words, np.zeros(WINDOW, np.uint64)])[start[:, None] + np.arange(WINDOW)]
    grid[np.arange(WINDOW) >= length[:, None]] = 0
    distinct, window = np.unique(grid, axis=0, return_inverse=True)
    ids = np.repeat(items["item_id"].to_numpy(zero_copy_only=False), count) if len(start) else np.zeros(0, object)
    order = np.argsort(window.ravel(), kind="stable")
    item = np.repeat(np.arange(len(size)), size)
    sequence = np.ones(len(words) + len(size) + 1, np.uint64)
    sequence[np.arange(len(words)) + item] = words
    place = start + np.repeat(np.arange(len(size)), count)
    return distinct, (distinct != 0).sum(axis=1), window.ravel()[order], ids[order], place[order], sequence


class SuffixArray:
    """All suffixes of a block's word sequences, ordered by their first twelve words."""

    def __init__(self, words: np.ndarray, rows: np.ndarray):
        self.known, ranks = np.unique(words, return_inverse=True)
        # A zero after each row ends its suffixes.
        self.row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        self.sequence = np.zeros(len(words) + len(rows) - 1 + 12, np.int64)
        self.place = np.arange(len(words)) + self.row
        self.sequence[self.place] = ranks + 1
        n = len(words) + len(rows) - 1
        depth3 = self._ranked(self.sequence, 1, 3, n)
        depth9 = self._ranked(depth3, 3, 3, n)
        key = self._joined(depth9, 9, 2, n, depth3)
        self.order = np.argsort(key, kind="stable")

    @staticmethod
    def _joined(ranks: np.ndarray, step: int, times: int, n: int, then: np.ndarray | None = None) -> np.ndarray:
        base, key = int(max(ranks.max(), 0 if then is None else then.max())) + 1, ranks[:n]
        for k in range(1, times):
            if base**(k + 1) >= 2**63:
                key = np.unique(key, return_inverse=True)[1]
            key = key * base + (ranks if then is None else then)[k * step:k * step + n]
        return key

    def _ranked(self, ranks: np.ndarray, step: int, times: int, n: int) -> np.ndarray:
        out = np.zeros(n + 12, np.int64)
        out[:n] = np.unique(self._joined(ranks, step, times, n), return_inverse=True)[1] + 1
        return out

    def search(self, windows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every place of every window: the window's number and its first word's position."""
        number = np.minimum(np.searchsorted(self.known, windows), max(len(self.known) - 1, 0))
        if not len(self.known):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        wanted = np.where(self.known[number] == windows, number + 1, -1)
        live = np.flatnonzero(((wanted > 0) | (np.arange(WINDOW) >= lengths[:, None])).all(axis=1))
        low, high = np.zeros(len(live), np.int64), np.full(len(live), len(self.order))
        for depth in range(WINDOW):
            word = wanted[live, depth]
            deep = lengths[live] > depth
            ends = []
            for after in (0, 1):
                a, b = low.copy(), high.copy()
                while (a < b).any():
                    middle = (a + b) // 2
                    found = self.sequence[self.order[np.minimum(middle, len(self.order) - 1)] + depth]
                    right = (found < word + after) & (a < b)
                    a, b = np.where(right, middle + 1, a), np.where(right | (a >= b), b, middle)
                ends.append(a)
            low, high = np.where(deep, ends[0], low), np.where(deep, ends[1], high)
            live, low, high = (x[low < high] for x in (live, low, high))
        return np.repeat(live, high - low), self.order[ragged(low, high - low)]


def _followed(text: np.ndarray, item: np.ndarray, at: np.ndarray, own: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The lengths of matches that start at the given places of both and hold for ``length`` words at least."""
    length, live = length.copy(), np.arange(len(at))
    while len(live):
        live = live[text[at[live] + length[live]] == item[own[live] + length[live]]]
        length[live] += 1
    return length


def _matches(data: np.ndarray, offsets: np.ndarray, files: list[str],
             spans: list[set] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[set]]:
    """Of each row: offsets of its words, whether each word is hit, and the items found.

    Adds the item, first word and length of each longest match to the row's set in ``spans``.
    """
    words, rows = word_hashes(data, offsets)
    suffixes = SuffixArray(words, rows)
    cover, items = np.zeros(len(suffixes.sequence) + 1, np.int64), [set() for _ in offsets[1:]]
    row_of = np.zeros(len(suffixes.sequence), np.int64)
    row_of[suffixes.place] = suffixes.row
    # A zero follows each row, so no match leaves it.
    text = np.zeros(len(suffixes.sequence), np.uint64)
    text[suffixes.place] = words
    for uri in files:
        windows, lengths, owned, ids, places, sequence = item_windows(uri)
        window, place = suffixes.search(windows, lengths)
        np.add.at(cover, place, 1)
        np.add.at(cover, place + lengths[window], -1)
        pairs = np.unique(np.stack([row_of[place], window]), axis=1)
        first, last = np.searchsorted(owned, pairs[1]), np.searchsorted(owned, pairs[1], "right")
        for row, a, b in zip(pairs[0], first, last):
            items[row].update(ids[a:b].tolist())
        if spans is None or not len(place):
            continue
        first, count = np.searchsorted(owned, window), np.searchsorted(owned, window, "right")
        count -= first
        cuts = np.unique(np.searchsorted(np.cumsum(count), np.arange(0, count.sum(), HELD_PLACES), "right"))
        for a, b in zip(cuts, np.append(cuts[1:], len(count))):
            at, pair = np.repeat(place[a:b], count[a:b]), ragged(first[a:b], count[a:b])
            # Where the words before agree too, the match started earlier.
            new = text[at - 1] != sequence[places[pair] - 1]
            at, pair = at[new], pair[new]
            length = _followed(text, sequence, at, places[pair], lengths[owned[pair]])
            row = row_of[at]
            for k, *span in zip(row, ids[pair], (at - rows[row] - row).tolist(), length.tolist()):
                spans[k].add(tuple(span))
    return rows, np.cumsum(cover)[suffixes.place] > 0, suffixes.row, items


def _item_files(benchmark: DataFrame) -> list[str]:
    """Write the benchmark to shared files of bounded size; returns their URIs."""
    folder = new_folder(benchmark.sparkSession, "benchmark")
    (benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
     .write.option("maxRecordsPerFile", ITEMS_PER_FILE).parquet(folder))
    return benchmark.sparkSession.read.parquet(folder).inputFiles()


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What every document shares with the benchmark, in windows of ten words.

    Returns doc_id, ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``longest`` (words of the longest match), ``matches`` (item, first word and length of each)
    and ``item_ids`` (as strings; items without an id are left out).  A null text has no
    words.  Repeated rows of either table change nothing else; an empty benchmark hits
    nothing.
    """
    files = _item_files(benchmark)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in blocks(batches):
            spans = [set() for _ in offsets[1:]]
            rows, hit, _, items = _matches(data, offsets, files, spans)
            matches = [[{"item": item, "start": start, "length": length} for item, start, length in
                        sorted(own, key=lambda x: (x[1], -x[2], x[0] or ""))] for own in spans]
            yield table(
                doc_id=batch.column("doc_id"), n_words=np.diff(rows),
                n_hit=np.diff(np.concatenate([[0], np.cumsum(hit)])[rows]),
                longest=np.array([max((x[2] for x in own), default=0) for own in spans], np.int64),
                matches=pa.array(matches, MATCHES),
                item_ids=pa.array([sorted(x for x in own if x is not None) for own in items], pa.list_(pa.string())))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, n_words long, n_hit long, longest long, "
                "matches array<struct<item: string, start: long, length: long>>, item_ids array<string>")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with the benchmark, with all their columns."""
    files = _item_files(benchmark)

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in blocks(batches):
            rows, hit, _, _ = _matches(data, offsets, files)
            yield batch.filter(pa.array(np.diff(np.concatenate([[0], np.cumsum(hit)])[rows]) == 0))

    return docs.mapInArrow(clean, docs.schema)
