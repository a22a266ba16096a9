"""Packing documents into training sequences of fixed length by minimum bin slack.

Each document is cut into full windows and one rest.  Rests are packed by length
alone: a subset-sum over a bitset finds the multiset of remaining lengths that comes
closest to the free space beside the longest one left, and backtracking gives how
many of each length it takes.  The same choice is repeated as often as the counts
allow, so the plan depends on the number of different lengths, not of documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.shared_files import stored
from barwise.llm.text_blocks import blocks, table
from barwise.llm.token_ids import checksum, encoder

WINDOW = 4096
# Bytes of text encoded at a time.
TEXT_BYTES = 512 << 10


def closest_fill(counts: dict[int, int], space: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``space``."""
    reach, limit, steps = 1, (1 << (space + 1)) - 1, []
    for length in sorted((x for x in counts if counts[x] and x <= space), reverse=True):
        left, take = min(counts[length], space // length), 1
        while left:
            take = min(take, left)
            steps.append((reach, length, take))
            reach |= reach << (length * take) & limit
            left -= take
            take *= 2
        if reach >> space & 1:
            break
    total, taken = reach.bit_length() - 1, {}
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + take
            total -= length * take
    return taken


def plan_sequences(counts: dict[int, int], window: int = WINDOW) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go.

    Rows of (length, first, last, sequence, each, offset): pieces ``first`` up to
    ``last`` of that length fill the sequences from ``sequence`` on, ``each`` in every
    one, side by side from ``offset``.
    """
    counts, used, rows, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    for longest in sorted(counts, reverse=True):
        while counts[longest]:
            counts[longest] -= 1
            choice = closest_fill(counts, window - longest)
            counts[longest] += 1
            choice[longest] = choice.get(longest, 0) + 1
            times = min(counts[x] // n for x, n in choice.items())
            offset = 0
            for length, n in choice.items():
                rows.append((length, used[length], used[length] + n * times, sequence, n, offset))
                used[length] += n * times
                counts[length] -= n * times
                offset += n * length
            sequence += times
    return rows


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """Every document's tokens cut into full windows and a rest, one row per piece.

    ``part`` and ``place`` number the pieces of equal length that one task has made.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, part = np.zeros(window + 1, np.int64), TaskContext.get().partitionId()
        for batch, data, offsets in blocks(batches, limit=TEXT_BYTES):
            ids, ends = encoder(tokenizer).encode(data, offsets, end_id)
            tokens = np.diff(ends)
            pieces = -(-tokens // window)
            row = np.repeat(np.arange(len(tokens)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
            length = np.minimum(window, tokens[row] - start)
            first = ends[row] + start
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            place = np.empty_like(length)
            place[order] = seen[ranked] + np.arange(len(ranked)) - np.searchsorted(ranked, ranked)
            seen += np.bincount(length, minlength=window + 1)
            yield table(doc_id=batch.column("doc_id").take(pa.array(row)), start=start, length=length,
                        ids_crc32=np.array([checksum(ids[a:a + n]) for a, n in zip(first, length)], np.int64),
                        doc_tokens=tokens[row], part=np.full(len(row), part), place=place)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part long, place long")


def pack(docs: DataFrame, tokenizer: str, end_id: int = 2, window: int = WINDOW) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    One row per piece: its document, start and length there, the CRC-32 of its ids, the
    document's tokens with the end id, its sequence and the offset in it.  A null text
    is empty and holds only the end id.  Rows with equal or null ``doc_id`` are packed
    as separate documents.  Other columns are ignored; an empty table gives no rows.
    """
    pieces = stored(cut_pieces(docs, tokenizer, end_id, window), "pieces")
    made = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = made.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part"))
                                            - F.col("n")).alias("before"))
    # At most one row per length, whatever the number of documents.
    counts = {r["length"]: r["n"] for r in made.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(sorted(plan_sequences(counts, window)), np.int64).reshape(-1, 6)
    lengths, first, _, sequence, each, offset = plan.T.copy()
    # Ranges of one length are side by side; (length, rank) finds its range by one search.
    span = max(counts.values(), default=0) + 1

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            k = np.searchsorted(lengths * span + first, length * span + rank, "right") - 1
            ahead = rank - first[k]
            yield table(**{c: batch.column(c) for c in batch.schema.names if c != "rank"},
                        sequence_id=sequence[k] + ahead // each[k],
                        offset=offset[k] + ahead % each[k] * length)

    ranked = pieces.join(before, ["length", "part"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("before") + F.col("place")).alias("rank"))
    return ranked.mapInArrow(place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                    "sequence_id long, offset long")
