"""Exact nearest neighbours by inner product, as a join of blocks of vectors.

Every vector is rounded to 8-bit codes with a scale of its own.  The product of two blocks
of codes gives all inner products of a tile at once, each within a known distance of the
true one.  Only pairs that could still reach a query's best are computed from the original
numbers, and heaps keep the best of them while a task goes from block to block.

Copies of a vector are as near as the vector itself, so only the least ids of each can be
among the best, and queries with equal vectors are answered once.  The work therefore does
not grow with the number of copies.
"""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.shared_files import new_folder, read_array, stored, write_arrays
from barwise.llm.text_blocks import table

BLOCK_BYTES = 16 << 20
TILE_QUERIES, TILE_OTHERS = 512, 8192
# Each query block is searched by at most so many tasks, whose heaps are then merged.
STRIPS = 32
# Products of 8-bit codes add up to whole numbers that a 32-bit float holds up to this length.
EXACT_LENGTH = 1040


def usable(column: str) -> Column:
    """Whether a vector has entries, all of them finite."""
    return F.coalesce((F.size(column) > 0) & F.forall(
        column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))), F.lit(False))


@dataclass
class Block:
    """Vectors of one length with their codes; ``values`` is about ``scale * codes``."""
    ids: np.ndarray
    values: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    length: np.ndarray
    error: np.ndarray

    @staticmethod
    def of(ids: np.ndarray, values: np.ndarray) -> Block:
        exact = values.astype(np.float64)
        scale = np.abs(exact).max(axis=1) / 127
        codes = np.rint(exact / scale[:, None]).astype(np.int8)
        error = np.linalg.norm(exact - codes * scale[:, None], axis=1)
        return Block(ids, values, codes, scale, np.linalg.norm(exact, axis=1), error)

    def write(self, uri: str) -> None:
        write_arrays(uri, [self.ids, self.scale, self.length, self.error, self.values.ravel(), self.codes.ravel()])

    @staticmethod
    def read(uri: str, rows: int, width: int, kind: str) -> Block:
        data, at, fields = read_array(uri, "u1"), 0, []
        for kind_, number in (("<i8", 1), ("<f8", 1), ("<f8", 1), ("<f8", 1), (kind, width), ("i1", width)):
            size = rows * number * np.dtype(kind_).itemsize
            fields.append(data[at:at + size].view(kind_).reshape((rows, width) if number > 1 or len(fields) > 3 else rows))
            at += size
        ids, scale, length, error, values, codes = fields
        return Block(ids, values, codes, scale, length, error)


class Search:
    """The best ``k`` others of every vector of a query block, among the blocks met so far."""

    def __init__(self, queries: Block, k: int):
        self.queries, self.k = queries, k
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
        # No pair below its query's floor can be among the best.
        self.floor = np.full(len(queries.ids), -np.inf)

    def meet(self, others: Block) -> None:
        for a in range(0, len(self.queries.ids), TILE_QUERIES):
            for b in range(0, len(others.ids), TILE_OTHERS):
                self._tile(slice(a, a + TILE_QUERIES), others, slice(b, b + TILE_OTHERS))

    def _tile(self, own: slice, others: Block, part: slice) -> None:
        q, kind = self.queries, np.float32 if self.queries.codes.shape[1] <= EXACT_LENGTH else np.float64
        product = q.codes[own].astype(kind) @ others.codes[part].astype(kind).T
        product *= others.scale[part].astype(kind)
        # What rounding both vectors can change at most, and a little for the 32-bit numbers here.
        longest = others.length[part].max()
        slack = (q.length[own] + q.error[own]) * others.error[part].max() + q.error[own] * longest
        slack += 1e-6 * q.length[own] * longest
        floor = self.floor[own]
        if np.isinf(floor).any() and product.shape[1] >= self.k:
            reached = np.partition(product, -self.k, axis=1)[:, -self.k] * q.scale[own] - slack
            floor = np.maximum(floor, reached)
        rows, columns = np.nonzero(product >= ((floor - slack) / q.scale[own])[:, None])
        for at in range(0, len(rows), TILE_OTHERS):
            i, j = rows[at:at + TILE_OTHERS] + own.start, columns[at:at + TILE_OTHERS] + part.start
            score = (q.values[i].astype(np.float64) * others.values[j]).sum(axis=1)
            good = score >= self.floor[i]
            for row, one in zip(i[good].tolist(), zip(score[good].tolist(), (-others.ids[j[good]]).tolist())):
                heap = self.heaps[row]
                if len(heap) < self.k:
                    heapq.heappush(heap, one)
                elif one > heap[0]:
                    heapq.heapreplace(heap, one)
                if len(heap) == self.k:
                    self.floor[row] = heap[0][0]

    def found(self) -> pa.RecordBatch:
        flat = [one for heap in self.heaps for one in heap]
        ends = np.concatenate([[0], np.cumsum([len(heap) for heap in self.heaps])])
        best = pa.StructArray.from_arrays([pa.array([-s for s, _ in flat], pa.float64()),
                                           pa.array([-i for _, i in flat], pa.int64())], ["farness", "vec_id"])
        return table(query=self.queries.ids, best=pa.ListArray.from_arrays(pa.array(ends, pa.int32()), best))


def _blocks(vectors: DataFrame, like: DataFrame, folder: str, kind: str) -> DataFrame:
    """Write the vectors as files of blocks; returns file, number of rows and vector length of each.

    ``like`` is a stored table of about the same size, or more.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(width: int) -> pa.RecordBatch:
            ids, values = (np.concatenate(x) for x in zip(*held.pop(width)))
            file = f"{folder}/{uuid.uuid4().hex}"
            Block.of(ids, values).write(file)
            return table(file=[file], n=[len(ids)], width=[width])

        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for width in np.unique(lengths).tolist():
                rows = batch.filter(pa.array(lengths == width))
                values = rows.column("vector").flatten().to_numpy().astype(kind).reshape(-1, width)
                step = max(1, BLOCK_BYTES // (width * values.itemsize))
                for at in range(0, len(values), step):
                    parts = held.setdefault(width, [])
                    parts.append((rows.column("vec_id").to_numpy()[at:at + step], values[at:at + step]))
                    if sum(len(ids) for ids, _ in parts) >= step:
                        yield block(width)
        for width in list(held):
            yield block(width)

    # Few large blocks make the most of each file read; a part holds about one.
    entries = like.agg(F.sum(F.size("vector").cast("long"))).first()[0] or 0
    parts = max(1, -(-entries * np.dtype(kind).itemsize // BLOCK_BYTES))
    return stored(vectors.repartition(parts).mapInArrow(write, "file string, n long, width long"), "blocks")


def nearest(vectors: DataFrame, column: str, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` other vectors with the largest inner product to each query.

    ``queries`` says which rows of ``vectors`` (``vec_id`` and the vector ``column``) are
    queries; the candidates are all rows.  Returns query_id, rank (from 1), vec_id and
    score, the inner product in double precision; ties go to the smaller vec_id.  Rows
    without an id, and vectors that are null, empty, zero or not finite throughout, take no
    part.  Only vectors of equal length are compared.  Of repeated rows of a vec_id, the
    least vector counts.
    """
    kind = "<f4" if "float" in vectors.schema[column].dataType.simpleString() else "<f8"
    rows = stored(vectors.where(usable(column) & F.exists(column, lambda x: x != 0) & F.col("vec_id").isNotNull())
                  .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(column).alias("vector")), "vectors")
    copies = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    others = rows.withColumn("copy", copies).where(F.col("copy") <= k + 1).select("vec_id", "vector")
    asked = rows.where(queries)
    # One query stands for all with its vector; its k + 1 best leave k for each of them.
    first = stored(asked.groupBy("vector").agg(F.min("vec_id").alias("vec_id")), "queries")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, found = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["queries"] != file:
                    if found:
                        yield found.found()
                    file = row["queries"]
                    found = Search(Block.read(file, row["n_queries"], row["width"], kind), k + 1)
                found.meet(Block.read(row["file"], row["n"], row["width"], kind))
        if found:
            yield found.found()

    folder = new_folder(vectors.sparkSession, "vector-blocks")
    left = _blocks(first, first, folder, kind).select(F.col("file").alias("queries"), F.col("n").alias("n_queries"), "width")
    right = _blocks(others, rows, folder, kind)
    tiles = left.join(right, "width").withColumn("strip", F.pmod(F.xxhash64("file"), F.lit(STRIPS)))
    found = (tiles.repartition("queries", "strip").sortWithinPartitions("queries")
             .mapInArrow(search, "query long, best array<struct<farness double, vec_id long>>")
             .groupBy("query").agg(F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k + 1).alias("best")))
    answered = first.join(found, first["vec_id"] == found["query"]).select("vector", "best")
    best = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (asked.withColumnRenamed("vec_id", "query_id").join(answered, "vector")
            .select("query_id", F.posexplode(best).alias("rank", "one"))
            .select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "one.vec_id", (-F.col("one.farness")).alias("score")))
