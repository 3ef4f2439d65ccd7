"""Align the tokens of two tokenizers on the same texts.

Both tokenizers cover the bytes of a text without gaps.  The byte offsets where tokens of both
sides end, in order, cut the two id lists into groups that cover the same bytes.  Inside a group
every pair of tokens whose bytes overlap is linked.  Over the whole corpus the links show which
ids of the two vocabularies stand for each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.encoders import ByteEncoder, PieceEncoder
from daybook.llm.substring_dedup import chunks
from daybook.session import new_work_dir, ship_package

# An id pair (a, b) is stored as a * PIECES + b.
PIECES = 1 << 16
# Pairs that make up at least one link in so many are broadcast: there cannot be more of them.
FREQUENT = 100_000

ALIGNED = "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, times array<bigint>"


class Aligner:
    """Both tokenizers, and the alignment of their tokens for many texts at once."""

    def __init__(self, byte_ranks: bytes, piece_model: bytes):
        self.a, self.b = ByteEncoder(byte_ranks), PieceEncoder(piece_model)
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in side.tokens]) for side in (self.a, self.b))
        # Every id as text with what can follow it: A ids with , and |, then B ids with , and ; and nothing.
        ends = [(self.a, ","), (self.a, "|"), (self.b, ","), (self.b, ";"), (self.b, "")]
        self.names = pa.array([f"{i}{end}" for side, end in ends for i in range(len(side.tokens))])

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """The ids of both sides; none where a side does not reproduce the text."""
        if text:
            ids_a, ids_b, whole = self.a.encode(" " + text), self.b.encode(text), b" " + text.encode()
            if b"".join(map(self.a.tokens.__getitem__, ids_a)) == whole == b"".join(map(self.b.tokens.__getitem__, ids_b)):
                return ids_a, ids_b
        return [], []

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        """Per text the numbers of tokens, groups and links, the groups as ``a1,a2|b1;a3|b2``, and
        the linked id pairs with how often each is linked."""
        encoded = [self.encode(text) for text in texts]
        ids_a, ids_b = (np.fromiter(chain.from_iterable(side), np.int64) for side in zip(*encoded))
        # All texts lie end to end; a mark at a byte offset says that a token ends there.
        ends_a, ends_b = np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b])
        in_a, in_b = np.zeros((2, ends_a[-1] + 1 if len(ends_a) else 1), dtype=bool)
        in_a[ends_a] = in_b[ends_b] = True
        shared, either = in_a & in_b, in_a | in_b
        done_a, done_b = np.cumsum(in_a), np.cumsum(in_b)
        tokens_a = np.cumsum([0] + [len(a) for a, _ in encoded])
        bounds = np.append(0, ends_a)[tokens_a]
        within = lambda marks: np.diff(np.cumsum(marks)[bounds])
        n_a, n_b, n_groups, n_links = map(within, (in_a, in_b, shared, either))

        # In the text of the groups, an A token follows the B tokens of earlier groups, and a B
        # token also the A tokens of its own group.
        cuts, before = np.flatnonzero(shared), np.cumsum(shared) - shared
        order = np.empty(len(ids_a) + len(ids_b), dtype=np.int64)
        order[np.arange(len(ids_a)) + np.append(0, done_b[cuts])[before[ends_a]]] = ids_a + len(self.sizes_a) * shared[ends_a]
        last = np.zeros(len(shared), dtype=bool)
        last[bounds[1:]] = True
        follows = shared[ends_b].astype(np.int64) + last[ends_b]
        order[np.arange(len(ids_b)) + done_a[cuts][before[ends_b]]] = 2 * len(self.sizes_a) + ids_b + len(self.sizes_b) * follows
        groups = pc.binary_join(lists(n_a + n_b, self.names.take(pa.array(order))), "")

        # Between two neighbouring marks lies the overlap of one A token and one B token.
        stops = np.flatnonzero(either)
        pairs = ids_a[(done_a - in_a)[stops]] * PIECES + ids_b[(done_b - in_b)[stops]]
        span = len(self.sizes_a) * PIECES
        keys, times = np.unique(np.repeat(np.arange(len(texts)), n_links) * span + pairs, return_counts=True)
        kinds = np.bincount(keys // span, minlength=len(texts))
        return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "groups": groups,
                "pairs": lists(kinds, keys % span), "times": lists(kinds, times)}


def lists(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Values cut into lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values)


def align_documents(docs: DataFrame, byte_ranks: bytes, piece_model: bytes) -> DataFrame:
    """The aligned token groups of every row of ``docs`` (doc_id and text; other columns are ignored).

    ``byte_ranks`` is the content of a byte-level BPE rank file, which reads a space and the text;
    ``piece_model`` that of a SentencePiece model, which adds the space itself.  Returns ``row`` (unique),
    doc_id, the numbers of tokens, groups and links, the groups as text, and each linked id pair with
    how often this text links it.  Texts that are NULL or empty, or that either side does not
    reproduce byte for byte, have no tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast((byte_ranks, piece_model))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for batch in batches:
            for names, texts in chunks(batch):
                ids = {name: pa.array([n[name] for n in names], pa.int64()) for name in ("row", "doc_id")}
                yield pa.record_batch(ids | aligner.align(texts))

    names = F.struct(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
    return docs.select(names.alias("names"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(rows, ALIGNED)


def link_strength(aligned: DataFrame) -> DataFrame:
    """Per ``row`` of a stored ``align_documents`` result: how many of its links join a B id with
    the A id it is linked to most often in the corpus (``n_best``), and the corpus-wide counts
    of its links' pairs, added up (``count_sum``).

    Frequent pairs occur in nearly every text.  They are few, whatever the size of the corpus,
    and are broadcast; only the rare ones are joined by shuffle.  Rows without links are left out.
    """
    spark = aligned.sparkSession
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select("row", "l.pairs", "l.times")
    counts = links.groupBy("pairs").agg(F.sum("times").alias("n"))
    path = f"{new_work_dir(spark, 'token-links')}/pairs"
    counts.withColumn("b", F.col("pairs") % PIECES).write.parquet(path)
    counts = spark.read.parquet(path)
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    known = counts.join(most, "b").select("pairs", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = F.broadcast(known.where(F.col("n") * FREQUENT >= total))
    rare = known.where(F.col("n") * FREQUENT < total)
    met = links.join(common, "pairs").unionByName(links.join(common.select("pairs"), "pairs", "left_anti").join(rare, "pairs"))
    return met.groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
