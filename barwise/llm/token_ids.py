"""Token ids of whole texts, and a flat binary corpus of them.

The tokenizer splits text at white space and between letters and punctuation, so
the ids of a text are those of its pieces in order.  Each worker therefore encodes
a piece once and looks it up afterwards.

The binary corpus holds, per part, one flat file of unsigned ids in document order,
one of 64-bit offsets (one more than documents) and one of 64-bit document ids.
A part's place in the corpus is the sum of the tokens of the parts before it.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barwise.llm.shared_files import new_folder, read_array, write_arrays
from barwise.llm.text_blocks import LOWER, blocks, ragged, table

CACHED_PIECES = 400_000
_LETTERS = np.array([97 <= b <= 122 for b in range(256)])
# ASCII punctuation but the apostrophe, which belongs to endings such as 's.
_PUNCTUATION = np.array([33 <= b <= 126 and not chr(b).isalnum() and b != 39 for b in range(256)])
_PLAIN = re.compile(rb"[a-z]+").fullmatch


class _Pieces(dict):
    """Numbers pieces in order of first use; new ones wait in ``waiting``."""

    def __init__(self):
        self.waiting: list[bytes] = []

    def __missing__(self, piece: bytes) -> int:
        number = self[piece] = len(self)
        self.waiting.append(piece)
        return number


class TextEncoder:
    """Encodes blocks of texts with a lower-casing, white-space-dropping tokenizer."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.clear()

    def clear(self) -> None:
        self.pieces = _Pieces()
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _learn(self) -> None:
        """Encode the pieces seen for the first time."""
        new, self.pieces.waiting = self.pieces.waiting, []
        model = self.tokenizer.model
        found = [[t.id for t in model.tokenize(p.decode())] if _PLAIN(p) else None for p in new]
        odd = [k for k, ids in enumerate(found) if ids is None]
        for k, ids in zip(odd, self.whole([new[k].decode() for k in odd])):
            found[k] = ids
        flat = np.fromiter((i for ids in found for i in ids), np.uint32)
        ends = self.ends[-1] + np.cumsum([len(ids) for ids in found], dtype=np.int64)
        while len(self.ids) < ends[-1]:
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.ends[-1]:ends[-1]] = flat
        self.ends = np.concatenate([self.ends, ends])

    def whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of every text, each followed by ``end_id``, and the offsets of the texts."""
        if len(self.pieces) > CACHED_PIECES:
            self.clear()
        # Texts that may spell a special token are encoded whole.
        special = np.searchsorted(offsets, np.flatnonzero((data[:-1] == 60) & (data[1:] == 124)), "right") - 1
        lower = LOWER[data]
        letter, mark = _LETTERS[lower], _PUNCTUATION[lower]
        cuts = np.flatnonzero(letter[:-1] & mark[1:] | mark[:-1] & letter[1:]) + 1
        spaced = np.insert(lower, cuts, 32).tobytes()
        places = offsets + np.searchsorted(cuts, offsets)
        pieces, counts = [], np.zeros(len(offsets) - 1, np.int64)
        for row in range(len(counts)):
            own = spaced[places[row]:places[row + 1]].split()
            counts[row] = len(own) + 1
            pieces += own
            pieces.append(b"")
        if b"" not in self.pieces:
            self.pieces[b""]
        numbers = np.fromiter(map(self.pieces.__getitem__, pieces), np.int64, len(pieces))
        if self.pieces.waiting:
            self._learn()
        # The empty piece after each text stands for the end id.
        last = np.cumsum(counts) - 1
        lengths = self.ends[numbers + 1] - self.ends[numbers]
        lengths[last] = 1
        ids = self.ids[ragged(self.ends[numbers], lengths)]
        token_ends = np.cumsum(lengths)[last]
        ids[token_ends - 1] = end_id
        out = np.concatenate([[0], token_ends])
        for row in np.unique(special)[::-1]:
            text = data[offsets[row]:offsets[row + 1]].tobytes().decode()
            own = np.array([*self.whole([text])[0], end_id], np.uint32)
            more = len(own) - (out[row + 1] - out[row])
            ids = np.concatenate([ids[:out[row]], own, ids[out[row + 1]:]])
            out[row + 1:] += more
        return ids, out


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return TextEncoder(path)


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4", copy=False).data.cast("B")) if len(ids) else 0


def write_corpus(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Write the token ids of all documents as a binary corpus in ``doc_id`` order.

    Returns one row per part: its number, folder, width of an id in bytes, documents,
    tokens and ``base``, the tokens of the parts before it.  A null text is empty and
    holds only the end id.  Rows with equal or null ``doc_id`` stay side by side, nulls
    first.  Other columns are ignored.  An empty table gives no parts.
    """
    spark = docs.sparkSession
    folder = folder or new_folder(spark, "token-ids")
    width = 2 if Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16 else 4

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, names = [], [np.zeros(1, np.int64)], []
        for batch, data, offsets in blocks(batches):
            own, ends = encoder(tokenizer).encode(data, offsets, end_id)
            ids.append(own.astype(f"<u{width}"))
            sizes.append(np.diff(ends))
            names.append(batch.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy())
        if names:
            part = TaskContext.get().partitionId()
            offsets = np.cumsum(np.concatenate(sizes))
            write_arrays(f"{folder}/{part:06d}.ids", ids)
            write_arrays(f"{folder}/{part:06d}.offsets", [offsets])
            write_arrays(f"{folder}/{part:06d}.docs", names)
            yield table(part=[part], n_docs=[len(offsets) - 1], n_tokens=[int(offsets[-1])])

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    parts = ordered.mapInArrow(write, "part long, n_docs long, n_tokens long").collect()
    rows, base = [], 0
    for part, n_docs, n_tokens in sorted(parts):
        rows.append((part, folder, width, n_docs, n_tokens, base))
        base += n_tokens
    return spark.createDataFrame(rows, "part long, folder string, width int, n_docs long, n_tokens long, base long")


def read_corpus(parts: DataFrame) -> DataFrame:
    """One row per document of a binary corpus, from its memory-mapped files.

    ``start`` counts the ids of all documents before it; ``n_tokens`` and ``ids_crc32``
    include the end id.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                name = f"{row['folder']}/{row['part']:06d}"
                ids = read_array(f"{name}.ids", f"<u{row['width']}")
                offsets, docs = read_array(f"{name}.offsets", "<i8"), read_array(f"{name}.docs", "<i8")
                for k in range(0, len(docs), 10_000):
                    own = offsets[k:k + 10_001]
                    keys = pa.array(docs[k:k + 10_000], mask=docs[k:k + 10_000] == np.iinfo(np.int64).min)
                    yield table(doc_id=keys, start=row["base"] + own[:-1], n_tokens=np.diff(own),
                                ids_crc32=np.array([checksum(ids[a:b]) for a, b in zip(own, own[1:])], np.int64))

    spread = parts.repartition(max(1, parts.count()), "part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")

