"""Removal of long repeated strings by prefix-free parsing.

A rolling hash picks triggers in the text such that every 100-byte string holds one and
equal strings hold the same.  All strings that share a trigger form a phrase.  The
dictionary of distinct phrases is small for repetitive text: a later occurrence of a
phrase is repeated as a whole.  Only phrases that share a trigger but differ can have
strings in common; these are looked up by a fingerprint of their 100 bytes.  The first
places in the corpus then tell which occurrence stays.

Every step reads the texts where they are.  What the steps find out, keys that occur
more than once with their first places, lies in shared sorted files that workers map
into memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.shared_files import HeldFiles, new_folder, write_arrays
from barwise.llm.text_blocks import blocks, mix, powers, prefix_hash, ragged, span_hash, table

LENGTH = 100
TRIGGER = 32
# A text block needs some hundred times its size for a moment, where many phrases are alike.
BLOCK = 1 << 19
HELD_KEYS = 400_000
_PLACE_BITS = np.uint64(24)
_SLICE = 1 << 23
_FIELDS = {"keys": "<u8", "counts": "<i8", "docs": "<i8", "places": "<i8"}
# Keys are merged part by part, in the memory of one task: a part stands for so much text,
# and there are several times as many parts as a shuffle has partitions.
PART_BYTES = 32 << 20
_PARTS_PER_PARTITION = 4


@dataclass
class Phrases:
    """Phrases of a block: first and last string start, trigger and phrase hash, row."""
    first: np.ndarray
    last: np.ndarray
    trigger: np.ndarray
    phrase: np.ndarray
    row: np.ndarray
    prefix: np.ndarray


def parse(data: np.ndarray, offsets: np.ndarray) -> Phrases:
    """Cut the rows into phrases; rows shorter than a string have none."""
    prefix, found = prefix_hash(data), []
    width = LENGTH - TRIGGER + 1
    fits = np.zeros(len(data) + 1, np.int64)
    long = np.diff(offsets) >= LENGTH
    np.add.at(fits, offsets[:-1][long], 1)
    np.add.at(fits, offsets[1:][long] - LENGTH + 1, -1)
    fits = np.cumsum(fits)[:-1] > 0
    for start in range(0, max(len(data) - LENGTH + 1, 0), _SLICE):
        end = min(start + _SLICE + LENGTH - 1, len(data))
        n = end - start - TRIGGER + 1
        grams = mix((prefix[start + TRIGGER:end + 1] - prefix[start:start + n]) * powers(end)[1][start:start + n])
        # The least hash in reach of a string is its trigger, the leftmost of equals.
        least = grams >> _PLACE_BITS << _PLACE_BITS | np.arange(n, dtype=np.uint64)
        reach = 1
        while reach * 2 <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < width:
            least = np.minimum(least[:reach - width], least[width - reach:])
        at = np.flatnonzero(fits[start:start + len(least)][:_SLICE])
        trigger = (least[at] & np.uint64((1 << 24) - 1)).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], trigger[1:] != trigger[:-1]])) if len(at) else at
        ends = np.append(new[1:], len(at)) - 1 if len(at) else at
        found.append((at[new] + start, at[ends] + start, grams[trigger[new]], trigger[new] + start))
    first, last, trigger, place = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4
    phrase = mix(span_hash(prefix, first, last + LENGTH) ^ mix((place - first).astype(np.uint64)))
    return Phrases(first, last, trigger.astype(np.uint64), phrase, np.searchsorted(offsets, first, "right") - 1, prefix)


def _firsts(fields: list[np.ndarray]) -> list[np.ndarray]:
    """Distinct keys in ascending order, their total counts and, if given, first places."""
    keys, counts, *where = fields
    order = np.lexsort((*where[::-1], keys))
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    total = np.add.reduceat(counts[order], first) if len(keys) else counts
    return [keys[first], total, *(x[order[first]] for x in where)]


_files = HeldFiles()


@dataclass(frozen=True)
class RepeatedKeys:
    """Shared files of the keys that occur more than once."""
    folder: str
    parts: frozenset[int]
    number: int

    def find(self, keys: np.ndarray, *names: str) -> np.ndarray:
        """The named fields of each key, or 0 where it occurs only once."""
        order = np.argsort(keys, kind="stable")
        out, part = np.zeros((len(names), len(keys)), np.int64), _part(keys[order], self.number)
        for p, start, end in _runs(part):
            if p in self.parts:
                own = order[start:end]
                known = _files.get(f"{self.folder}/{p}.keys", "<u8")
                at = np.minimum(np.searchsorted(known, keys[own]), len(known) - 1)
                hit = known[at] == keys[own]
                for k, name in enumerate(names):
                    out[k, own[hit]] = _files.get(f"{self.folder}/{p}.{name}", _FIELDS[name])[at[hit]]
        return out


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _runs(part: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each part in an ascending array with the places of its first value and after its last."""
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    return zip(part[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(part)])


def number_of_parts(docs: DataFrame) -> int:
    """How many parts keep each one's share of the texts small, whatever their size."""
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * _PARTS_PER_PARTITION
    return max(least, size // PART_BYTES)


def repeated_keys(docs: DataFrame, keys_of: Callable, name: str, parts: int, places: bool = True) -> RepeatedKeys:
    """Find the keys that occur more than once in all texts, with their first ``places``.

    ``keys_of`` gives the keys of a block and, for places, their documents and places there.  Tasks send one
    entry per distinct key, so a passage in a third of all texts stays small.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, name)
    names = list(_FIELDS)[:4 if places else 2]
    schema = "part long, " + ", ".join(f"{f} binary" for f in names)

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def packed() -> pa.RecordBatch:
            fields = _firsts([np.concatenate(x) for x in zip(*held)])
            runs = list(_runs(_part(fields[0], parts)))
            return table(part=[p for p, _, _ in runs], **{f: pa.array([x[a:b].tobytes() for _, a, b in runs], pa.binary())
                                                          for f, x in zip(names, fields)})

        for batch, data, offsets in blocks(batches, limit=BLOCK):
            keys, *where = keys_of(_doc_ids(batch), data, offsets)
            held.append(_firsts([keys, np.ones(len(keys), np.int64), *where]))
            size += len(held[-1][0])
            if size > HELD_KEYS:
                yield packed()
                held, size = [], 0
        if size:
            yield packed()

    def store(group: pa.Table) -> pa.Table:
        fields = _firsts([np.concatenate([np.frombuffer(x, _FIELDS[f]) for x in group[f].to_pylist()]) for f in names])
        again = fields[1] > 1
        part = group["part"][0].as_py()
        for field_, values in zip(names, fields):
            write_arrays(f"{folder}/{part}.{field_}", [values[again]])
        return pa.table({"part": [part], "n": [int(again.sum())]})

    rows = (docs.select("doc_id", "text").mapInArrow(collect, schema)
            .groupBy("part").applyInArrow(store, "part long, n long").where("n > 0").collect())
    return RepeatedKeys(folder, frozenset(r["part"] for r in rows), parts)


def _doc_ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()


def _judged(phrases: Phrases, docs: np.ndarray, offsets: np.ndarray, triggers: RepeatedKeys,
            dictionary: RepeatedKeys) -> tuple[np.ndarray, np.ndarray]:
    """Phrases that occurred before as a whole, and first ones that share a trigger with others."""
    uses = triggers.find(phrases.trigger, "counts")[0]
    some = np.flatnonzero(uses)
    count, doc, place = dictionary.find(phrases.phrase[some], "counts", "docs", "places")
    row = phrases.row[some]
    later = (count > 0) & ((doc != docs[row]) | (place != phrases.first[some] - offsets[row]))
    return some[later], some[~later & (np.maximum(count, 1) != uses[some])]


def _strings(phrases: Phrases, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints, starts and rows of all strings of the chosen phrases."""
    number = phrases.last[chosen] - phrases.first[chosen] + 1
    start = ragged(phrases.first[chosen], number)
    return span_hash(phrases.prefix, start, start + LENGTH), start, np.repeat(phrases.row[chosen], number)


def _repeated_bytes(docs: DataFrame) -> Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]:
    """Run the counting steps; returns what marks the repeated bytes of a block."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    parts = number_of_parts(docs)

    def triggers_of(ids: np.ndarray, data: np.ndarray, offsets: np.ndarray):
        return [parse(data, offsets).trigger]

    triggers = repeated_keys(docs, triggers_of, "triggers", parts, places=False)

    def phrases_of(ids: np.ndarray, data: np.ndarray, offsets: np.ndarray):
        found = parse(data, offsets)
        some = triggers.find(found.trigger, "counts")[0] > 0
        row = found.row[some]
        return found.phrase[some], ids[row], found.first[some] - offsets[row]

    dictionary = repeated_keys(docs, phrases_of, "phrases", parts)

    def strings_of(ids: np.ndarray, data: np.ndarray, offsets: np.ndarray):
        found = parse(data, offsets)
        keys, start, row = _strings(found, _judged(found, ids, offsets, triggers, dictionary)[1])
        return keys, ids[row], start - offsets[row]

    strings = repeated_keys(docs, strings_of, "strings", parts)

    def gone(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        ids, found = _doc_ids(batch), parse(data, offsets)
        later, mixed = _judged(found, ids, offsets, triggers, dictionary)
        keys, start, row = _strings(found, mixed)
        count, doc, place = strings.find(keys, "counts", "docs", "places")
        again = start[(count > 0) & ((doc != ids[row]) | (place != start - offsets[row]))]
        cover = np.zeros(len(data) + 1, np.int64)
        np.add.at(cover, np.concatenate([found.first[later], again]), 1)
        np.add.at(cover, np.concatenate([found.last[later], again]) + LENGTH, -1)
        return np.cumsum(cover)[:-1] > 0

    return gone


def without_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every text without 100-byte strings that start earlier too.

    Earlier means in a document of smaller ``doc_id``, or before in the same one; strings
    are judged on the input.  Returns doc_id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    of removed bytes) and ``kept``, the remaining bytes.  A null text is empty.  Rows of
    equal doc_id count as one document and are treated alike; a null doc_id comes first.
    """
    repeated = _repeated_bytes(docs)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in blocks(batches, limit=BLOCK):
            gone = repeated(batch, data, offsets)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            edges = offsets[:-1][np.diff(offsets) > 0]
            begins[edges] = gone[edges]
            removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[offsets]) for x in (gone, begins))
            yield table(doc_id=batch.column("doc_id"), n_bytes=np.diff(offsets), n_removed=removed, n_spans=spans,
                        kept=pa.array([data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary()))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def with_shorter_texts(docs: DataFrame) -> DataFrame:
    """The documents with all their columns, their texts cut as by without_repeats.

    A character stays if any of its bytes does, so texts remain valid.  A null text
    stays null.
    """
    repeated = _repeated_bytes(docs)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in blocks(batches, limit=BLOCK):
            letter = np.cumsum((data & 0xC0) != 0x80)
            keep = np.bincount(letter, ~repeated(batch, data, offsets), minlength=1)[letter] > 0
            old = batch.column("text").is_valid().to_pylist()
            texts = [data[a:b][keep[a:b]].tobytes().decode() if some else None
                     for some, a, b in zip(old, offsets, offsets[1:])]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(cut, docs.schema)
