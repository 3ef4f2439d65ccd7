"""Pack tokenized documents into sequences of a fixed length, leaving little padding.

Only documents longer than a sequence are cut; the odd piece comes first, so all others fill
a sequence each.  Shorter pieces are dealt into large groups and packed per group: best fit
on falling lengths gives the start, then a local search exchanges documents between
underfull sequences (moves, one for one, two for one), always making the fuller one fuller,
which raises the sum of squared fills until the emptiest sequences run out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.encoders import ByteEncoder
from daybook.session import new_work_dir, ship_package

#: Pieces packed together: the search takes up to seconds for so many, and leaves at most one odd sequence.
GROUP_PIECES = 10_000
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def cut(ids: np.ndarray, length: int) -> list[tuple[int, int]]:
    """(start, end) of each piece: the remainder first, then full pieces."""
    first = len(ids) % length or min(length, len(ids))
    return [(0, first)] + [(i, i + length) for i in range(first, len(ids), length)]


def tokenize(docs: DataFrame, ranks: bytes, special: dict[str, int], length: int, end_id: int) -> DataFrame:
    """The pieces of every document: place, length and checksum of their ids."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = ByteEncoder(shared.value, special)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encoder.encode(text), end_id], dtype="<u4")
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(cut(ids, length))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(pieces, PIECES))


def pack(lengths: np.ndarray, size: int) -> np.ndarray:
    """Sequence number of every piece; no sequence holds more than ``size`` tokens."""
    bins: list[list[int]] = []
    room: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    open_rooms = 0  # bit g is set when some sequence has g tokens free
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        fitting = open_rooms >> need
        if fitting:
            free = need + (fitting & -fitting).bit_length() - 1
            at = by_room[free].pop()
            if not by_room[free]:
                open_rooms ^= 1 << free
        else:
            at, free = len(bins), size
            bins.append([])
            room.append(0)
        bins[at].append(item)
        room[at] = free - need
        if room[at]:
            by_room[room[at]].append(at)
            open_rooms |= 1 << room[at]
    exchange(bins, room, lengths, size)
    out = np.empty(len(lengths), dtype=np.int64)
    for k, items in enumerate(x for x in bins if x):
        out[items] = k
    return out


def least_sequences(lengths: np.ndarray, size: int) -> int:
    """A number of sequences that no packing can go below.

    For each limit up to half a sequence: pieces over half need one sequence each, and pieces from
    the limit to half only fit beside those that leave at least the limit free.
    """
    counts = np.bincount(lengths, minlength=size + 1)
    number, tokens = np.cumsum(counts), np.cumsum(counts * np.arange(size + 1))
    half = size // 2
    limit = np.arange(half + 1)
    below = np.maximum(limit - 1, 0)
    beside = (number[size - limit] - number[half]) * size - (tokens[size - limit] - tokens[half])
    small = tokens[half] - tokens[below]
    return int((number[size] - number[half] + np.maximum(0, -((beside - small) // size))).max())


def exchange(bins: list[list[int]], room: list[int], lengths: np.ndarray, size: int) -> None:
    """Empty sequences by exchanges that raise the sum of squared fills.

    The least filled sequence gives first: one or two of its documents, for one or none of a
    fuller sequence.  Ends when no packing can be smaller, or when no exchange with any
    underfull sequence has emptied another one.
    """
    least, used = least_sequences(lengths, size), len(bins)
    free = np.array(room, dtype=np.int64)
    emptied = True
    while emptied and used > least:
        emptied = False
        under = np.array(sorted((k for k in range(len(bins)) if bins[k] and free[k]), key=lambda k: -free[k]), dtype=np.int64)
        # What a receiver may give back: one of its documents, or nothing (the last len(under) places).
        items = np.array([i for k in under for i in bins[k]], dtype=np.int64)
        place_of = {int(i): at for at, i in enumerate(items)}
        owner = np.concatenate([np.repeat(under, [len(bins[k]) for k in under]), under])
        given = np.concatenate([lengths[items], np.zeros(len(under), dtype=np.int64)])
        for donor in under:
            while bins[donor]:
                # Totals above ``low`` and up to ``high`` fit and leave the receiver fuller than the donor was.
                high = given + free[owner]
                low = np.maximum(given, high - free[donor])
                low[owner == donor] = high[owner == donor]
                low[free[owner] == size] = high[free[owner] == size]
                fits = np.cumsum(np.bincount(low + 1, minlength=2 * size + 2) - np.bincount(high + 1, minlength=2 * size + 2)) > 0
                out = chosen(bins[donor], lengths, fits)
                if not out:
                    break
                total = int(lengths[out].sum())
                slots = np.flatnonzero((low < total) & (high >= total))
                slot = slots[np.lexsort((high[slots], given[slots]))[0]]
                receiver = owner[slot]
                for x in out:
                    bins[donor].remove(x)
                    bins[receiver].append(x)
                    owner[place_of[x]] = receiver
                if slot < len(items):
                    back = int(items[slot])
                    bins[receiver].remove(back)
                    bins[donor].append(back)
                    owner[slot] = donor
                free[receiver] -= total - given[slot]
                free[donor] += total - given[slot]
            if not bins[donor]:
                used, emptied = used - 1, True
                if used <= least:
                    return


def chosen(items: list[int], lengths: np.ndarray, fits: np.ndarray) -> list[int]:
    """One document, or else two, whose total length fits somewhere: the largest such total."""
    sizes = lengths[items]
    single = np.where(fits[sizes], sizes, 0)
    if single.any():
        return [items[int(single.argmax())]]
    # Documents of one length are alike, so pairs of lengths stand for all pairs.
    values, first, counts = np.unique(sizes, return_index=True, return_counts=True)
    totals = values[:, None] + values[None, :]
    pairs = np.where(fits[totals], totals, 0)
    pairs[np.diag_indices(len(values))] *= counts > 1
    if not pairs.any():
        return []
    a, b = np.unravel_index(int(pairs.argmax()), pairs.shape)
    second = first[b] if a != b else np.flatnonzero(sizes == values[a])[1]
    return [items[int(first[a])], items[int(second)]]


def pack_documents(docs: DataFrame, ranks: bytes, length: int = 1024, end_id: int = 2,
                   special: dict[str, int] | None = None) -> DataFrame:
    """Per piece of every row of ``docs`` (doc_id and text): doc_id, piece, start, length,
    ids_crc32, sequence_id and offset.

    ``ranks`` is the content of a byte-level BPE rank file; ``end_id`` closes each document;
    ``special`` maps the texts of special tokens to their ids.
    A NULL or empty text is one piece holding just ``end_id``.  Rows that repeat a doc_id are
    packed separately.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = f"{new_work_dir(spark, 'packing')}/pieces"
    tokenize(docs, ranks, special or {}, length, end_id).write.parquet(path)
    pieces = spark.read.schema(PIECES).parquet(path)
    groups = max(1, -(-pieces.where(F.col("length") < length).count() // GROUP_PIECES))

    def packed(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.assign(sequence_id=pack(group["length"].to_numpy(), length)).sort_values("sequence_id", kind="stable")
        group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        group["sequence_id"] += (key[0] + 1) << 32
        return group

    part = pieces.where(F.col("length") < length).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    short = part.groupBy("part").applyInPandas(packed, f"{PIECES}, part bigint, sequence_id bigint, offset bigint")
    # Full pieces fill a sequence each; negative numbers keep them apart from packed ones.
    full = pieces.where(F.col("length") == length).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return short.drop("part").unionByName(full)
