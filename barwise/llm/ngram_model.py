"""An interpolated modified Kneser-Ney model over words, of any order from two.

Spark counts words, then runs of ``order`` words, in bulk: tasks send sorted arrays of
keys and counts, cut by part, and each part is merged once.  Every merged run tells its
two shorter runs, the first and the last words of it, what follows and precedes them; so
the shorter orders need no further pass over the texts.  The model lies in shared files
of sorted arrays, which workers map into memory to score texts.  Words are numbered by the
order of their hashes, runs are looked up by a hash of their numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from barwise.llm.shared_files import HeldFiles, new_folder, read_array, write_arrays
from barwise.llm.text_blocks import LOWER, SPACES, blocks, mix, prefix_hash, span_hash, table, word_spans

HELD_KEYS = 2_000_000
# Tokens of a part's runs, while there are at most four parts per shuffle partition.
PART_TOKENS = 1_000_000
_START, _END = np.uint64(1), np.uint64(2)
_HALF = np.uint64(32)
# What a run knows: how many words precede it, how many follow it once, twice and more often, and the sum of those.
_FOLLOW = ("one", "two", "more", "totals")
_STATISTICS = ("before", *_FOLLOW)


def token_sequence(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of start, lower-cased words and end of every row, and the rows' offsets."""
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets, ~SPACES)
    places = rows + 2 * np.arange(len(rows))
    out = np.empty(places[-1], np.uint64)
    out[places[:-1]], out[places[1:] - 1] = _START, _END
    words = np.ones(len(out), bool)
    words[places[:-1]] = words[places[1:] - 1] = False
    out[words] = span_hash(prefix_hash(data), starts, ends)
    return out, places


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts keys, each a column of 32-bit values, and where equal ones start in it."""
    if not keys.shape[1]:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    bits = max(int(keys.max()).bit_length(), 1)
    wide = []
    for at in range(0, len(keys), 64 // bits):
        value = np.zeros(keys.shape[1], np.uint64)
        for row in keys[at:at + 64 // bits]:
            value = value << np.uint64(bits) | row
        wide.append(value)
    order = np.argsort(wide[0]) if len(wide) == 1 else np.lexsort(wide[::-1])
    new = np.zeros(len(order), bool)
    new[0] = True
    for value in wide:
        value = value[order]
        new[1:] |= value[1:] != value[:-1]
    return order, np.flatnonzero(new)


def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, the sums of their counts, and a place of each."""
    key, count = np.concatenate(keys, axis=1), np.concatenate(counts, axis=1)
    order, first = grouped(key)
    kind = np.uint32 if count.sum(dtype=np.float64) < 1 << 32 else np.uint64
    total = np.add.reduceat(count[:, order], first, axis=1, dtype=kind) if len(first) else count
    return key[:, order[first]], _narrow(total), order[first]


def _narrow(counts: np.ndarray) -> np.ndarray:
    """The counts in 32 bits if all of them fit, else in 64."""
    return counts.astype("<u4" if not counts.size or counts.max() < 1 << 32 else "<u8", copy=False)


def _squeezed(values: np.ndarray) -> bytes:
    """Rows of whole numbers, compressed: in sorted runs, bytes of equal rank are much alike."""
    values = np.ascontiguousarray(_narrow(values))
    width = values.itemsize
    data = values.view(np.uint8).reshape(len(values), -1, width).transpose(0, 2, 1).tobytes()
    return bytes([width]) + len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unsqueezed(data: bytes, rows: int) -> np.ndarray:
    width, size = data[0], int.from_bytes(data[1:9], "little")
    plain = np.frombuffer(pa.decompress(data[9:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(plain.reshape(rows, width, -1).transpose(0, 2, 1)).view(f"<u{width}")[..., 0]


def _packed(key: np.ndarray, count: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
    """One row of keys and counts per part."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
    own = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    return table(part=part[cuts[:-1]].astype(np.int64), keys=pa.array([_squeezed(key[:, at]) for at in own], pa.binary()),
                 counts=pa.array([_squeezed(count[:, at]) for at in own], pa.binary()))


def _counted(docs: DataFrame, keys_of: Callable) -> GroupedData:
    """Count the keys of all texts in every task, as packed rows per part.

    ``keys_of`` gives the keys of a block and their parts.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, parts, held = [], [], [], 0

        def packed() -> pa.RecordBatch:
            # Equal keys have equal parts, so any of them can tell it.
            key, number, place = summed(keys, counts)
            return _packed(key, number, np.concatenate(parts)[place])

        for _, data, offsets in blocks(batches):
            key, part = keys_of(data, offsets)
            key, number, place = summed([key], [np.ones((1, key.shape[1]), np.uint32)])
            keys.append(key)
            counts.append(number)
            parts.append(part[place].astype(np.int32))
            held += len(place)
            if held > HELD_KEYS:
                yield packed()
                keys, counts, parts, held = [], [], [], 0
        if held:
            yield packed()

    return docs.select("text").mapInArrow(count, "part long, keys binary, counts binary").groupBy("part")


def _unpacked(group: pa.Table, length: int, width: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The keys of a part, of ``length`` values each, and the sums of their ``width`` counts."""
    return summed([_unsqueezed(x.as_py(), length) for x in group["keys"]],
                  [_unsqueezed(x.as_py(), width) for x in group["counts"]])[:2]


def discounts(n: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and more, from how many keys occur 1 to 4 times."""
    if min(n) <= 0:
        return np.array([0.0, 0.5, 0.75, 0.9])
    y = n[0] / (n[0] + 2 * n[1])
    # Something always stays for what was not seen, also in texts whose counts suggest otherwise.
    return np.clip([0.0, *(k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3))], [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.85])


@dataclass(frozen=True)
class Model:
    """Where the files of a model lie, and its totals."""
    folder: str
    order: int
    bases: tuple[int, ...]
    tokens: int
    words: int
    frequent: int
    run_parts: int
    # By length of the run, from 1.
    discounts: tuple[tuple[float, ...], ...] = ()
    word_rest: float = 1.0
    pairs: int = 1


_files = HeldFiles(96 << 20)


def write_counts(uri: str, counts: np.ndarray) -> None:
    """Write counts in as few bytes each as the largest needs."""
    largest = int(counts.max()) if len(counts) else 0
    write_arrays(uri, [counts.astype(next(f"<u{n}" for n in (1, 2, 4, 8) if largest < 1 << 8 * n))])


def _counts(uri: str, number: int) -> np.ndarray:
    """A file of so many counts; its size tells the bytes of each."""
    data = _files.get(uri, "u1").view(np.ndarray)
    return data.view(f"<u{len(data) // number}")


def _bucket_places(key: np.ndarray, bits: int) -> np.ndarray:
    """The bucket of each hash, its lowest bits, and below it the next 32 bits."""
    low = np.uint64(bits)
    return (key & np.uint64((1 << bits) - 1)) << _HALF | key >> low & np.uint64(0xFFFFFFFF)


def hash_table(key: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The order in which hashes are stored, and what is stored of them.

    Four to eight hashes share a bucket on average.  As the bucket tells their lowest
    bits, 32 more are enough to know each, however many there are.
    """
    bits = max(len(key).bit_length() - 3, 0)
    place = _bucket_places(key, bits)
    order = np.argsort(place)
    place = place[order]
    starts = np.searchsorted(place, np.arange((1 << bits) + 1, dtype=np.uint64) << _HALF)
    return order, [x.astype("<u4") for x in (np.array([bits]), starts, place & np.uint64(0xFFFFFFFF))] if len(key) else []


def find_hashes(stored: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Which hashes a stored table holds, the place of each of those, and the table's length."""
    if not len(stored):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    # A plain view: slices of mapped arrays are slow to make.
    stored = stored.view(np.ndarray)
    bits = int(stored[0])
    starts, known = stored[1:2 + (1 << bits)], stored[2 + (1 << bits):]
    place = _bucket_places(key, bits)
    bucket, wanted = (place >> _HALF).astype(np.int64), place.astype(np.uint32)
    low, end = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
    # Halve every bucket at once until one hash of it is left.
    width = end - low
    for _ in range(int(width.max(initial=0)).bit_length()):
        half = width >> 1
        right = known[np.minimum(low + half, len(known) - 1)] <= wanted
        low = np.where(right, low + half, low)
        width = np.where(right, width - half, half)
    found = np.flatnonzero((low < end) & (known[np.minimum(low, len(known) - 1)] == wanted))
    return found, low[found], len(known)


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Parts of equal ranges of hashes, in their order."""
    return ((hashes >> _HALF) * np.uint64(parts) >> _HALF).astype(np.int64)


def word_values(model: Model, hashes: np.ndarray, names: Iterable[str]) -> tuple[np.ndarray, ...]:
    """The number of each hashed word, from 1, or 0 if unknown, and values from the named files."""
    distinct, back = np.unique(hashes, return_inverse=True)
    parts = len(model.bases)
    number, values = np.zeros(len(distinct), np.int64), {n: np.zeros(len(distinct)) for n in names}
    ends = np.searchsorted(_part(distinct, parts), np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(ends)):
        own = distinct[ends[p]:ends[p + 1]]
        known = _files.get(f"{model.folder}/words-{p}", "<u8") if model.bases[p] >= 0 else own[:0]
        if not len(known):
            continue
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        found = np.flatnonzero(known[at] == own)
        number[ends[p] + found] = model.bases[p] + at[found] + 1
        for name in names:
            values[name][ends[p] + found] = _counts(f"{model.folder}/{name}-{p}", len(known))[at[found]]
    return number[back], *(values[n][back] for n in names)


def run_hash(run: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of word numbers."""
    out = np.zeros(run.shape[1], np.uint64)
    for number in run:
        out = mix(out + number + np.uint64(0x9E3779B97F4A7C15))
    return out


def runs(number: np.ndarray, hashes: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """The run of word numbers that ends at each token; before a start lie more starts."""
    place, first = np.arange(len(number)), np.repeat(offsets[:-1], np.diff(offsets))
    out = np.empty((length, len(number)), np.uint32)
    for k in range(length):
        at = place - (length - 1 - k)
        out[k] = np.where((at >= first) | (hashes[first] == _START), number[np.maximum(at, first)], 0)
    return out


def longest_parts(model: Model, run: np.ndarray, count: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The part of each token's longest run.

    Runs that differ in their last word lie together, those after frequent words only are spread.
    """
    place, first = np.arange(len(count)), np.repeat(offsets[:-1], np.diff(offsets))
    rarest = np.min([count[np.maximum(place - k, first)] for k in range(1, model.order)], axis=0)
    return _part(np.where(rarest > model.frequent, run_hash(run), run_hash(run[:-1])), model.run_parts)


def train(docs: DataFrame, order: int = 3) -> Model:
    """Count all texts and write a model of runs of up to ``order`` words."""
    if order < 2:
        raise ValueError(f"order must be 2 or more, not {order}")
    spark = docs.sparkSession
    folder, parts = new_folder(spark, "ngrams"), int(spark.conf.get("spark.sql.shuffle.partitions"))

    def store_words(group: pa.Table) -> pa.Table:
        key, count = _unpacked(group, 2)
        key, count, part = key[0].astype(np.uint64) << _HALF | key[1], count[0], group["part"][0].as_py()
        write_arrays(f"{folder}/words-{part}", [key])
        write_counts(f"{folder}/counts-{part}", count)
        real = key != _START
        return pa.table({"part": [part], "n": [len(key)], "words": [int(real.sum())], "tokens": [int(count[real].sum())]})

    def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = token_sequence(data, offsets)[0]
        return np.stack([hashes >> _HALF, hashes & np.uint64(0xFFFFFFFF)]).astype(np.uint32), _part(hashes, parts)

    rows = _counted(docs, words).applyInArrow(store_words, "part long, n long, words long, tokens long").collect()
    bases, base = [-1] * parts, 0
    for r in sorted(rows):
        bases[r["part"]] = base
        base += r["n"]
    if base >= 1 << 32:
        raise ValueError(f"{base} distinct words: runs hold word numbers of 32 bits")
    tokens = sum(r["tokens"] for r in rows)
    run_parts = min(max(tokens // PART_TOKENS, parts), 4 * parts)
    model = Model(folder, order, tuple(bases), tokens, sum(r["words"] for r in rows), max(tokens // (10 * run_parts), 1000),
                  run_parts)
    starts = np.array([b for b in bases if b >= 0], np.int64)
    filled = np.flatnonzero(np.array(bases) >= 0)

    def longest(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes, offsets = token_sequence(data, offsets)
        number, count = word_values(model, hashes, ["counts"])
        run = runs(number, hashes, offsets, order)
        real = hashes != _START
        return run[:, real], longest_parts(model, run, count, offsets)[real]

    def times(group: pa.Table, length: int, count: np.ndarray) -> np.ndarray:
        """By length, how many runs occur once to four times, more than twice, and at all; longer ones as told."""
        told = [x for x in group["times"].to_pylist() if x] if "times" in group.column_names else []
        out = np.sum([np.zeros(6 * order, np.int64), *told], axis=0).astype(np.int64)
        out[6 * length - 6:6 * length] = [*((count == k).sum() for k in (1, 2, 3, 4)), (count > 2).sum(), (count > 0).sum()]
        return out

    def store_runs(length: int) -> Callable[[pa.Table], pa.Table]:
        """Write a part's runs; return what they add to the statistics of their shorter runs."""
        def store(group: pa.Table) -> pa.Table:
            names = ("counts",) if length == order else ("counts", *_FOLLOW)
            run, values = _unpacked(group, length, len(names))
            part, count, key = group["part"][0].as_py(), values[0], run_hash(run)
            # Most runs occur once and are followed once: they need no values.
            once = (count == 1) & (values[-1] == 1)
            write_arrays(f"{folder}/once{length}-{part}", hash_table(key[once])[1])
            order_of, stored = hash_table(key[~once])
            write_arrays(f"{folder}/runs{length}-{part}", stored)
            for name, value in zip(names, values):
                write_counts(f"{folder}/{name}{length}-{part}", value[~once][order_of])
            n = len(count)
            stats = np.zeros((len(_STATISTICS), 2 * n), count.dtype)
            stats[np.minimum(count, 3), np.arange(n)] = 1
            # Nothing precedes a run of starts: it is no continuation.
            stats[0, :n], stats[0, n:], stats[4, :n] = 0, count > 0, count
            shorter, stats, _ = summed([run[:-1], run[1:]], [stats])
            own = _part(run_hash(shorter), run_parts) if length > 2 else \
                filled[np.searchsorted(starts, shorter[0].astype(np.int64) - 1, "right") - 1]
            rows = pa.Table.from_batches([_packed(shorter, stats, own)])
            told = [times(group, length, count).tolist()] + [None] * (rows.num_rows - 1)
            return rows.append_column("times", pa.array(told, pa.list_(pa.int64())))
        return store

    def store_statistics(group: pa.Table) -> pa.Table:
        word, stats = _unpacked(group, 1, len(_STATISTICS))
        part = group["part"][0].as_py()
        full = np.zeros((len(_STATISTICS), len(read_array(f"{folder}/words-{part}", "<u8"))), np.uint64)
        full[:, word[0].astype(np.int64) - 1 - bases[part]] = stats
        for name, value in zip(_STATISTICS, full):
            write_counts(f"{folder}/{name}-{part}", value)
        return pa.table({"times": pa.array([times(group, 1, full[0]).tolist()], pa.list_(pa.int64()))})

    groups = _counted(docs, longest)
    for length in range(order, 1, -1):
        groups = groups.applyInArrow(store_runs(length), "part long, keys binary, counts binary, times array<long>").groupBy("part")
    total = groups.applyInArrow(store_statistics, "times array<long>").select(
        *(F.sum(F.col("times")[k]) for k in range(6 * order))).first()
    seen = np.array([n or 0 for n in total]).reshape(order, 6)
    cuts = [discounts(n[:4].tolist()) for n in seen]
    pairs = max(int(seen[1, 5]), 1)
    left = cuts[0][1:] @ seen[0, [0, 1, 4]] / pairs if seen[1, 5] else 1.0
    return replace(model, discounts=tuple(map(tuple, cuts)), word_rest=float(left), pairs=pairs)


def run_values(model: Model, run: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The count of each run, and how many words follow it once, twice and more often, and their sum."""
    length, key = len(run), run_hash(run)
    order = np.lexsort((key, part))
    names = ("counts",) if length == model.order else ("counts", *_FOLLOW)
    values = np.zeros((len(names), len(key)))
    ends = np.searchsorted(part[order], np.arange(model.run_parts + 1))
    for p in np.flatnonzero(np.diff(ends)) if model.tokens else []:
        own = order[ends[p]:ends[p + 1]]
        for kind in ("once", "runs"):
            try:
                stored = _files.get(f"{model.folder}/{kind}{length}-{p}", "<u4")
            except FileNotFoundError:  # no run fell into this part
                break
            found, place, known = find_hashes(stored, key[own])
            if kind == "once":
                values[:, own[found]] = np.array([1, 1, 0, 0, 1])[:len(names), None]
                own = np.delete(own, found)
            elif len(found):
                for k, name in enumerate(names):
                    values[k, own[found]] = _counts(f"{model.folder}/{name}{length}-{p}", known)[place]
    return values[0], values[1:]


def token_probabilities(model: Model, hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every token but the first of its row: its place, probability after those before it, and training count."""
    number, count, seen, *follow = word_values(model, hashes, ("counts", *_STATISTICS))
    later = np.ones(len(hashes), bool)
    later[offsets[:-1]] = False
    at, cuts = np.flatnonzero(later), np.array(model.discounts)

    def kept(seen: np.ndarray, cut: np.ndarray) -> np.ndarray:
        return seen - cut[np.minimum(seen, 3).astype(int)]

    chance = kept(seen[at], cuts[0]) / model.pairs + model.word_rest / (model.words + 1)
    for length, cut in enumerate(cuts[1:], 2):
        run = runs(number, hashes, offsets, length)
        part = longest_parts(model, run, count, offsets) if length == model.order else _part(run_hash(run), model.run_parts)
        *after, total = (x[at - 1] for x in follow)
        seen, follow = run_values(model, run, part)
        # What the discounts take goes to the chance after fewer words.
        chance = np.where(total > 0, (kept(seen[at], cut) + cut[1:] @ after * chance) / np.maximum(total, 1), chance)
    return at, chance, count[at]


def score_texts(docs: DataFrame, learn: Column, order: int = 3) -> DataFrame:
    """Log10 probability of every text under a model of the texts where ``learn`` holds.

    Every word is judged by the ``order`` - 1 words before it.  Tokens are the lower-cased
    words and one end.  Returns doc_id, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (single words
    with half a count added to each) and ``score``.  A null or empty text is one end.
    Without training texts every word is unknown.  Repeated rows score alike.
    """
    model = train(docs.where(learn), order)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in blocks(batches):
            hashes, rows = token_sequence(data, offsets)
            at, chance, count = token_probabilities(model, hashes, rows)
            base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.words + 1)))
            own = rows - np.arange(len(rows))
            # Every row has at least its end, so the sums of rows are those between their starts.
            total = [np.add.reduceat(x, own[:-1]) for x in ((count > 0).astype(np.int64), base, np.log10(chance))]
            yield table(doc_id=batch.column("doc_id"), n_tokens=np.diff(own), n_known=total[0],
                        train_tokens=np.full(batch.num_rows, model.tokens), base_score=total[1], score=total[2])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
