"""Remove long passages that already occur earlier in the corpus.

The words of a text are a path through a De Bruijn graph whose edges are windows of
``length`` words.  An edge that occurs in several documents belongs, wherever it comes
later, to a repeat of the earliest document holding it.  The work is spread so that only
possible repeats are shuffled:

1. Every edge has an anchor, the smallest hash among its short word k-mers.  Equal edges have
   equal anchors, and neighbouring edges mostly share one, so anchors are few.  Anchors seen
   once rule out their edges; a fixed-size bit filter carries the others to the next scan.
2. A stretch of neighbouring edges with one anchor is a path.  Paths compact first: joined by a
   128-bit hash of their words, every later copy of a path is a repeat of its first one.
3. Where several different paths share an anchor the graph branches.  Only there, and only for
   the first copy of each path, single edges are compared to find their earliest source.
4. Neighbouring pieces that follow the same source at the same distance merge into one span,
   which keeps its source coordinates.

Repeats inside one document are found while its text is cut, without a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.session import new_work_dir, ship_package

ANCHOR_WORDS = 8
FILTER_BITS = 29
CHUNK_BYTES = 1 << 20
_rng = np.random.default_rng(20)
BYTE_VALUE = _rng.integers(1, 2**64, 256, dtype=np.uint64)
BYTE_VALUE[[9, 10, 11, 12, 13, 32]] = 0  # spaces add nothing to a word's hash
SPACE = BYTE_VALUE == 0
ODD = [int(x) | 1 for x in _rng.integers(1, 2**63, 3)]


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def inverse(base: int) -> int:
    """The odd number's inverse modulo 2 ** 64."""
    return pow(base, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F) ^ (x >> np.uint64(32))


class WordStream:
    """Hashes of all words of several texts, and of their windows."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
        ends = np.cumsum([len(t) + 1 for t in texts])
        inside = ~SPACE[data]
        starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        self.doc = np.searchsorted(ends, starts, side="right")
        if len(starts):
            sums = np.add.reduceat(BYTE_VALUE[data] * powers(ODD[0], len(data)), starts)
            self.words = mix(sums * powers(inverse(ODD[0]), len(data))[starts])
        else:
            self.words = np.zeros(0, dtype=np.uint64)
        self.first = np.searchsorted(self.doc, np.arange(len(texts)))  # each text's first word

    def windows(self, length: int, key: int = 1) -> np.ndarray:
        """Hash of every window of ``length`` words, also those that run into the next text."""
        n = len(self.words) - length + 1
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        words = self.words if key == 1 else mix(self.words + np.uint64(key))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers(ODD[key], len(words)), dtype=np.uint64)))
        return mix((sums[length:] - sums[:-length]) * powers(inverse(ODD[key]), n))

    def whole(self, length: int) -> np.ndarray:
        """Which windows lie inside one text."""
        return self.doc[length - 1:] == self.doc[:len(self.doc) - length + 1]

    def anchors(self, length: int) -> np.ndarray:
        """The smallest k-mer hash of every window."""
        kmers = self.windows(ANCHOR_WORDS)
        n = len(self.words) - length + 1
        best = kmers[:max(n, 0)].copy()
        for i in range(1, length - ANCHOR_WORDS + 1):
            np.minimum(best, kmers[i:i + len(best)], out=best)
        return best


def chunks(batch: pa.RecordBatch) -> Iterator[tuple[list[int], list[bytes]]]:
    """Rows of a (doc_id, text) batch in groups of about a megabyte of text."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        ids.append(doc_id)
        texts.append(text)
        size += len(text)
        if size >= CHUNK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    """Anchor of every stretch of edges that share it."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in chunks(batch):
                stream = WordStream(texts)
                best, whole = stream.anchors(length), stream.whole(length)
                if len(best):
                    new = np.concatenate(([True], (best[1:] != best[:-1]) | (stream.doc[1:len(best)] != stream.doc[:len(best) - 1])))
                    yield pa.record_batch({"anchor": best[new & whole].view(np.int64)})

    return docs.mapInArrow(scan, "anchor bigint")


def bit_table(hashes: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """Bits of the different values of column ``anchor``, in a table sized by their number and
    never above 2 ** ``bits`` bits.  A bit may be shared by chance."""
    place = F.shiftrightunsigned("anchor", 64 - bits)
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    words = (hashes.select(place.alias("place"))
             .groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow())
    # Some 64 bits an anchor keep chance hits near one in 64.
    size = min(max(words.num_rows, 1024).bit_length(), bits - 6)
    table = np.zeros(1 << size, dtype=np.int64)
    np.bitwise_or.at(table, words.column("word").to_numpy() & (len(table) - 1), words.column("bits").to_numpy())
    return table


def _filter(anchors: DataFrame) -> np.ndarray:
    """Bits of the anchors that occur twice or more.  A bit shared by chance only lets an edge
    through to the exact comparison."""
    return bit_table(anchors.groupBy("anchor").count().where("count > 1"))


def passes(table: np.ndarray, anchors: np.ndarray, bits: int = FILTER_BITS) -> np.ndarray:
    """Which anchors have their bit set in a table of ``bit_table``."""
    place = anchors >> np.uint64(64 - bits)
    word = (place >> np.uint64(6)) & np.uint64(len(table) - 1)
    return ((table[word.astype(np.int64)] >> (place & np.uint64(63)).astype(np.int64)) & 1).astype(bool)


def _paths(docs: DataFrame, length: int, seen: np.ndarray) -> DataFrame:
    """(doc_id, at, anchor, h1, h2, edges) of every path whose anchor occurs more than once."""
    shared = docs.sparkSession.sparkContext.broadcast(seen)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for ids, texts in chunks(batch):
                stream = WordStream(texts)
                anchor, whole = stream.anchors(length), np.flatnonzero(stream.whole(length))
                if not len(whole):
                    continue
                rows = whole[passes(table, anchor[whole])]
                if not len(rows):
                    continue
                doc, edges = stream.doc[rows], stream.windows(length)[rows]
                new = np.concatenate(([True], (anchor[rows][1:] != anchor[rows][:-1]) | (doc[1:] != doc[:-1])
                                      | (rows[1:] != rows[:-1] + 1)))
                first = np.flatnonzero(new)
                size = np.diff(np.append(first, len(rows)))
                # A path's hash mixes its edges' hashes with their places in it.
                order = (np.arange(len(rows)) - np.repeat(first, size)).astype(np.uint64)
                second = stream.windows(length, key=2)[rows]
                yield pa.record_batch({
                    "doc_id": np.array(ids, dtype=np.int64)[doc[first]],
                    "at": (rows[first] - stream.first[doc[first]]).astype(np.int32),
                    "anchor": anchor[rows[first]].view(np.int64),
                    "h1": np.add.reduceat(mix(edges + order), first).view(np.int64),
                    "h2": np.add.reduceat(mix(second + order), first).view(np.int64),
                    "edges": pa.ListArray.from_arrays(np.append(first, len(rows)).astype(np.int32), edges.view(np.int64))})

    return docs.mapInArrow(scan, "doc_id bigint, at int, anchor bigint, h1 bigint, h2 bigint, edges array<bigint>")


def _probable(paths: DataFrame, wanted: DataFrame) -> DataFrame:
    """The paths whose (h1, h2, doc_id) is in ``wanted``, and a few others that share a bit with them.

    Edges take far more room than hashes, so most of those not wanted are left out before a shuffle.
    """
    mark = F.xxhash64("h1", "h2", "doc_id")
    shared = paths.sparkSession.sparkContext.broadcast(bit_table(wanted.select(mark.alias("anchor"))))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column("mark").to_numpy().view(np.uint64)
            yield batch.filter(pa.array(passes(shared.value, marks))).drop_columns(["mark"])

    return paths.withColumn("mark", mark).mapInArrow(choose, paths.schema)


def _later(pieces: DataFrame, keys: list[str], n: Column) -> DataFrame:
    """Pieces (doc_id, at and ``keys``) that an earlier document holds, with their source."""
    # One shuffle serves the grouping and the join: both read the same columns and rows.  The join
    # asks for values that are not NULL, so the filter says it in the same words.
    pieces = pieces.where(" AND ".join(f"{c} IS NOT NULL" for c in ("doc_id", *keys))).repartition(*keys)
    source = (pieces.groupBy(*keys).agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("_last"),
                                        F.min_by("at", "doc_id").alias("source_at"))
              .where("_last > source_id").drop("_last"))
    return (pieces.join(source, keys).where("doc_id > source_id")
            .select("doc_id", "at", n.cast("int").alias("n"), "source_id", (F.col("source_at") - F.col("at")).alias("shift")))


def repeated_spans(docs: DataFrame, length: int = 20) -> DataFrame:
    """(doc_id, start, n_words, source_id, source_start): passages of ``length`` or more words
    that an earlier document (smaller doc_id) holds too.

    ``docs`` has doc_id and text as binary, neither NULL.
    """
    work = new_work_dir(docs.sparkSession, "repeats")
    _paths(docs, length, _filter(_anchors(docs, length))).write.parquet(f"{work}/paths")
    paths = docs.sparkSession.read.parquet(f"{work}/paths")
    copies = _later(paths.select("doc_id", "at", "h1", "h2", F.size("edges").alias("n")), ["h1", "h2", "n"], F.col("n"))

    kinds = paths.groupBy("anchor", "h1", "h2").agg(F.min("doc_id").alias("doc_id"))
    branching = kinds.groupBy("anchor").count().where("count > 1").select("anchor")
    kinds.join(branching, "anchor").write.parquet(f"{work}/branches")
    first = docs.sparkSession.read.parquet(f"{work}/branches")
    edges = (_probable(paths, first).join(first, ["anchor", "h1", "h2", "doc_id"])
             .select("doc_id", "at", F.posexplode("edges").alias("i", "edge"))
             .select("doc_id", (F.col("at") + F.col("i")).alias("at"), "edge"))
    pieces = copies.unionAll(_later(edges, ["edge"], F.lit(1)))

    # Pieces that follow each other have one start once the edges before them are taken off.
    before = (Window.partitionBy("doc_id", "source_id", "shift").orderBy("at")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (pieces.repartition("doc_id").withColumn("run", F.col("at") - F.coalesce(F.sum("n").over(before), F.lit(0)))
            .groupBy("doc_id", "source_id", "shift", "run").agg(F.min("at").alias("start"), F.max(F.col("at") + F.col("n")).alias("end"))
            .select("doc_id", "start", (F.col("end") - F.col("start") + length - 1).cast("int").alias("n_words"), "source_id",
                    (F.col("start") + F.col("shift")).alias("source_start")))


def repeats_within(stream: WordStream, length: int) -> np.ndarray:
    """Places of windows that occur earlier in the same text."""
    hashes, whole = stream.windows(length), np.flatnonzero(stream.whole(length))
    if not len(whole):
        return whole
    keys = hashes[whole] ^ mix(stream.doc[whole].astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    again = np.concatenate(([False], keys[order][1:] == keys[order][:-1]))
    return whole[order[again]]


def remove_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) per row of ``docs`` (doc_id and text).

    Words covered by a window of ``length`` words that starts earlier (in a smaller doc_id, or
    before in the same text) are removed; the rest is joined by single spaces.  NULL and
    blank texts have no words.  doc_id must be unique: rows repeating one are not compared
    with each other.  Rows without a doc_id are compared with themselves only.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    spans = (repeated_spans(texts.where("doc_id IS NOT NULL"), length).groupBy(F.col("doc_id").alias("id"))
             .agg(F.collect_list("start").alias("starts"), F.collect_list("n_words").alias("lengths")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = list(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()))
            rows, done = [], 0
            for ids, texts in chunks(batch):
                stream = WordStream(texts)
                steps = np.zeros(len(stream.words) + 1, dtype=np.int64)
                within = repeats_within(stream, length)
                np.add.at(steps, within, 1)
                np.add.at(steps, within + length, -1)
                for k, (starts, lengths) in enumerate(spans[done:done + len(ids)]):
                    if starts:
                        begin = stream.first[k] + np.array(starts)
                        np.add.at(steps, begin, 1)
                        np.add.at(steps, begin + np.array(lengths), -1)
                done += len(ids)
                keep = np.cumsum(steps[:-1]) == 0
                for k, (doc_id, text) in enumerate(zip(ids, texts)):
                    words = text.split()
                    mask = keep[stream.first[k]:stream.first[k] + len(words)]
                    kept = words if mask.all() else [words[i] for i in np.flatnonzero(mask)]
                    rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "n_words", "n_removed", "kept"]) if rows else batch.slice(0, 0)

    out = (texts.join(spans, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "starts", "lengths")
           .mapInArrow(remove, "doc_id bigint, n_words bigint, n_removed bigint, kept binary"))
    return out.select("doc_id", "n_words", "n_removed", F.col("kept").cast("string").alias("kept_text"))
