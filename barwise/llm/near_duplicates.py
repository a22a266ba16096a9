"""Near-duplicate documents by MinHash bands and odd sketches.

Documents with equal shingle sets form a class, of which one represents all.  Classes
that agree in a band of MinHash samples are candidates.  Within a band's bucket, odd
sketches are compared block by block: a sketch folds a set's bottom samples into a
bitmap of parities, so the bits in which two sketches differ tell how many samples do.
Only pairs that look similar enough leave the comparison, and their full sets decide.
Buckets of any size are cut into blocks, so no task holds a whole one.  Each bucket is
first linked by stars; afterwards only members that are still apart are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.components import components
from barwise.llm.shared_files import stored
from barwise.llm.text_blocks import LOWER, SPACES, blocks, mix, prefix_hash, ragged, span_hash, table, word_spans

ROWS = 5
MISSED = 1e-5
SAMPLES, BITS = 1024, 2048
BLOCK = 1000
# Sketches made, pairs compared, and bytes of text hashed at a time.
SKETCHES, PAIRS, TEXT_BYTES = 250, 20_000, 512 << 10


def bands_for(similarity: float) -> int:
    """How many bands miss a pair of this similarity once in 100,000 times."""
    return math.ceil(math.log(MISSED) / math.log(1 - similarity**ROWS))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed shingles of every row in ascending order, and the rows' offsets.

    A row with fewer words than a shingle has its whole sequence as the only one; a
    row without words has none.
    """
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets, ~SPACES)
    words, sets = span_hash(prefix_hash(data), starts, ends), []
    grams = words.copy()
    for k in range(1, width):
        grams[:len(words) - k] = mix(grams[:len(words) - k] * np.uint64(3) + words[k:])
    for a, b in zip(rows[:-1], rows[1:]):
        if b - a >= width:
            sets.append(np.unique(grams[a:b - width + 1]))
        else:
            value = np.uint64(b - a)
            for word in words[a:b]:
                value = mix(np.array([value ^ word]))[0]
            sets.append(np.array([value] if b > a else [], np.uint64))
    sizes = np.array([len(s) for s in sets], np.int64)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.concatenate([[0], np.cumsum(sizes)])


def band_keys(shingles: np.ndarray, offsets: np.ndarray, bands: int) -> np.ndarray:
    """One key per band from its MinHash samples, for every set that is not empty."""
    random = np.random.default_rng(11)
    starts = offsets[:-1][np.diff(offsets) > 0]
    keys = np.zeros((len(starts), bands), np.uint64)
    for band in range(bands if len(starts) else 0):
        keys[:, band] = band
        for _ in range(ROWS):
            turn, factor = random.integers(0, 2**63, 2, dtype=np.uint64)
            least = np.minimum.reduceat((shingles ^ turn) * (factor | np.uint64(1)), starts)
            keys[:, band] = mix(keys[:, band] * np.uint64(3) + least)
    return keys


def odd_sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Parity bitmaps of the lowest samples of every set; sets are in ascending order."""
    taken, out = np.minimum(np.diff(offsets), SAMPLES), []
    for at in range(0, len(taken), SKETCHES):
        own = taken[at:at + SKETCHES]
        bit = (mix(shingles[ragged(offsets[at:at + len(own)], own)]) >> np.uint64(53)).astype(np.int64)
        parity = np.bincount(np.repeat(np.arange(len(own)), own) * BITS + bit, minlength=len(own) * BITS) & 1
        out.append(np.packbits(parity.astype(np.uint8).reshape(-1, BITS), axis=1))
    return np.concatenate(out) if out else np.zeros((0, BITS // 8), np.uint8)


def may_be_similar(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether two sketches leave room for this similarity, with a wide margin for chance."""
    small, large = np.minimum(size_a, size_b), np.maximum(size_a, size_b)
    differing = np.bitwise_count(a.view(np.uint64) ^ b.view(np.uint64)).sum(axis=1, dtype=np.int64)
    # Similar sets differ in at most this share of both; a larger set's samples reach less far.
    most = (1 - similarity) / (1 + similarity) * np.minimum(size_a + size_b, 2 * SAMPLES)
    most = np.where(large > SAMPLES, 2 * (1 - similarity) * SAMPLES, most)
    spread = np.where(large > SAMPLES, 6 * np.sqrt(most), 0) + 1e-6
    return (small >= similarity * large - 1e-9) & (differing <= most + spread)


def _described(docs: DataFrame, width: int, bands: int) -> DataFrame:
    """Per document: set size, a 128-bit digest of the set, band keys and odd sketch."""
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in blocks(batches, limit=TEXT_BYTES):
            shingles, ends = shingle_sets(data, offsets, width)
            sizes = np.diff(ends)
            digests = [np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(k)))])[ends])
                       .astype(np.int64) for k in (1, 2)]
            keys = band_keys(shingles, ends, bands).astype(np.int64)
            sketches = odd_sketches(shingles, ends)
            yield table(
                doc_id=batch.column("doc_id"), n_shingles=sizes, d1=digests[0], d2=digests[1],
                bands=pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes > 0)]) * bands, pa.int32()), pa.array(keys.ravel())),
                sketch=pa.array([s.tobytes() for s in sketches], pa.binary()))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, d1 long, d2 long, bands array<long>, sketch binary")


def _compared(rows: DataFrame, similarity: float, stars: bool) -> DataFrame:
    """Pairs within groups whose sketches look similar: columns a < b.

    Groups are the rows of equal ``key``, ``p`` and ``q``.  With ``stars``, the first of each
    is compared with the others, else all that do not have the same ``root``; where p and q
    differ, only rows of different ``side`` meet.
    """
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            group = np.stack([rows[c].to_numpy() for c in ("key", "p", "q")])
            node, root, size, side = (rows[c].to_numpy() for c in ("node", "root", "n_shingles", "side"))
            sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(-1, BITS // 8)
            first = np.flatnonzero(np.concatenate([[True], (group[:, 1:] != group[:, :-1]).any(axis=0)]))
            last = np.repeat(np.append(first[1:], len(node)), np.diff(np.append(first, len(node))))
            # Every row against the later rows of its group, so many pairs at a time.
            left = last - np.arange(len(node)) - 1
            if stars:
                left[np.setdiff1d(np.arange(len(node)), first)] = 0
            total, at = np.cumsum(left), 0
            while at < len(node):
                end = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + PAIRS, "right")))
                own = np.arange(at, end)
                a, b = np.repeat(own, left[own]), ragged(own + 1, left[own])
                meet = ((side[a] != side[b]) | (group[1][a] == group[2][a])) & (root[a] != root[b])
                a, b = a[meet], b[meet]
                good = may_be_similar(sketch[a], sketch[b], size[a], size[b], similarity) if len(a) else np.zeros(0, bool)
                x, y = node[a[good]], node[b[good]]
                yield table(a=np.minimum(x, y), b=np.maximum(x, y))
                at = end

        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]).combine_chunks() if rest is not None else rows
            if not rows.num_rows:
                continue
            # The last group may go on in the next batch.
            open_ = np.ones(rows.num_rows, bool)
            for c in ("key", "p", "q"):
                open_ &= rows[c].to_numpy() == rows[c][-1].as_py()
            cut = int(np.argmax(open_))
            if cut:
                yield from pairs(rows.slice(0, cut))
            rest = rows.slice(cut)
        if rest is not None and rest.num_rows:
            yield from pairs(rest)

    # The order within a group differs between bands, and so does the centre of its star.
    ordered = (rows.select("key", "p", "q", "side", "node", "root", "n_shingles", "sketch")
               .repartition("key", "p", "q").sortWithinPartitions("key", "p", "q", F.xxhash64("key", "node")))
    return ordered.mapInArrow(compare, "a long, b long").distinct()


def _block(number: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.ceil(F.col(number) / BLOCK))


def _star_pairs(members: DataFrame, similarity: float) -> DataFrame:
    """Similar pairs that join most of every bucket, from a number of comparisons in proportion to it.

    A bucket's blocks are stars of their own; then their centres are compared in the same way.
    """
    found, n = None, "n"
    while True:
        blocks_ = members.withColumn("p", _block(n)).withColumns(
            {"q": F.col("p"), "side": F.lit(0).cast("long"), "root": F.col("node")})
        pairs = stored(_compared(blocks_, similarity, stars=True), "stars")
        found = pairs if found is None else found.unionByName(pairs)
        centres = stored(blocks_.where(F.col(n) > BLOCK).groupBy("key", "p").agg(
            F.min_by(F.struct("node", "n_shingles", "sketch"), F.xxhash64("key", "node")).alias("c")).select("key", "c.*"), "centres")
        if centres.isEmpty():
            return found.distinct()
        members = centres.join(centres.groupBy("key").agg(F.count("*").alias("n")), "key")


def _remaining_pairs(members: DataFrame, similarity: float) -> DataFrame:
    """Similar pairs among members of a bucket that have different roots.

    Most buckets have one root by now and are left out.  In the others, the members of the
    most frequent root lie in blocks, each once or nearly so, and only the rest goes to all of them.
    """
    roots = members.groupBy("key", "root").agg(F.count("*").alias("n_root"))
    apart = roots.groupBy("key").agg(F.count("*").alias("n_roots"), F.sum("n_root").alias("n"), F.max(
        F.struct("n_root", "root")).alias("most")).where("n_roots > 1").select(
        "key", F.col("most.root").alias("main"), F.col("most.n_root").alias("n_main"), (F.col("n") - F.col("most.n_root")).alias("n_rest"))
    rows = members.drop("n").join(apart, "key")
    main, rest = rows.where("root = main"), rows.where("root != main")
    # Blocks of the main root have numbers from 0, those of the rest negative ones.
    own = -1 - _block("n_rest")
    blocks_of_main = F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("n_main") / BLOCK) - 1))
    blocks_of_rest = F.explode(F.sequence(-F.ceil(F.col("n_rest") / BLOCK), F.lit(-1).cast("long")))
    across = (main.withColumn("p", _block("n_main")).withColumn("q", blocks_of_rest).withColumn("side", F.col("p"))
              .unionByName(rest.withColumn("q", own).withColumn("p", blocks_of_main).withColumn("side", F.col("q"))))
    within = rest.withColumn("side", own).withColumn("other", blocks_of_rest).withColumns(
        {"p": F.least("side", "other"), "q": F.greatest("side", "other")}).drop("other")
    return stored(_compared(across.unionByName(within), similarity, stars=False), "pairs")


def _confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity.

    Spark compares the two sets of a pair row by row, so no batch of whole sets is held.
    """
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in blocks(batches, limit=TEXT_BYTES):
            shingles, ends = shingle_sets(data, offsets, width)
            yield table(node=batch.column("doc_id"), shingles=pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(shingles.view(np.int64))))

    nodes = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidates")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(nodes, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    full = stored(texts.mapInArrow(sets, "node long, shingles array<long>"), "shingle-sets")
    both = (pairs.join(full.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(full.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b"))
    common = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    return both.where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Every document with the group of near duplicates it belongs to.

    Two documents are linked if their sets of ``width``-word shingles, lower-cased in
    A-Z, have at least ``percent`` hundredths of their union in common.  Returns doc_id,
    ``n_shingles``, ``component_id`` (the least doc_id that links reach) and ``kept``
    (whether that is its own).  A text without words is linked with nothing; so is a
    null doc_id, whose component is null and which is kept.  ``doc_id`` names a document:
    repeated rows of one are alike.
    """
    bands = bands_for(percent / 100)
    rows = stored(_described(docs, width, bands), "signatures")
    same = ["n_shingles", "d1", "d2"]
    classes = stored(rows.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                     .agg(F.min("doc_id").alias("node")), "classes")
    nodes = rows.join(classes.select("node"), rows["doc_id"] == classes["node"], "left_semi").dropDuplicates(["doc_id"])
    entries = stored(nodes.select(F.explode("bands").alias("key"), F.col("doc_id").alias("node")), "bands")
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(entries.join(shared, "key").join(
        nodes.select(F.col("doc_id").alias("node"), "n_shingles", "sketch"), "node"), "members")
    # Stars first: they join large groups with few links, after which few members are apart.
    links = stored(_confirmed(_star_pairs(members, percent / 100), docs, width, percent), "links")
    joined = members.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    more = _confirmed(_remaining_pairs(joined, percent / 100), docs, width, percent)
    roots = components(links.unionByName(more))
    of_class = classes.join(roots, "node", "left").select(*same, F.coalesce("root", "node").alias("root"))
    return (rows.join(of_class, same, "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with all its columns."""
    dropped = stored(near_duplicates(docs, width, percent).where("not kept").select("doc_id").distinct(), "dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
