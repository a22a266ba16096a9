"""Text columns as flat byte arrays, for operators that work on Arrow batches.

A block is a slice of an Arrow batch that holds a bounded number of text bytes
(or one longer text), so memory in a task follows the longest text and not the
partition.  Words and hashes are computed for a whole block at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

# Bytes that separate words: space, tab, line feed, vertical tab, form feed, return.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# ASCII letters and digits, and every byte of a non-ASCII character.
LETTERS_DIGITS = np.array([chr(b).isalnum() or b > 0x7F for b in range(256)])
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

_random = np.random.default_rng(20240607)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with their text bytes and row offsets."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
            end = min(end, batch.num_rows)
            yield (batch.slice(row, end - row), data[offsets[row]:offsets[end]],
                   offsets[row:end + 1] - offsets[row])
            row = end
        # Workers outlive their tasks and would keep the memory of earlier batches.
        pa.default_memory_pool().release_unused()


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of ``inside`` bytes, and the offsets of each row's runs.

    ``inside`` is a truth table over byte values.  A run never crosses a row.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    member = inside[data]
    starts = member.copy()
    starts[1:] &= ~member[:-1]
    ends = member.copy()
    ends[:-1] &= ~member[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = member[edges]
    ends[edges - 1] = member[edges - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers[0][:n], _powers[1][:n]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash, from which span_hash takes any span."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(len(data))[0], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A mixed 64-bit hash of each span of bytes; equal bytes have equal hashes."""
    return mix((prefix[ends] - prefix[starts]) * powers(len(prefix))[1][starts])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all bits."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every span, one span after another."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


def table(schema: pa.Schema | None = None, **columns) -> pa.RecordBatch:
    """A record batch of the given arrays."""
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()],
                                      names=list(columns))
