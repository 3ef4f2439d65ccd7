"""Near-duplicate groups from 64-bit SimHash fingerprints, compared bit plane by bit plane.

A fingerprint bit is set when it is set in more than half of the text's shingle hashes.
Two fingerprints within ``radius`` bits agree in at least one of ``radius + 1`` bit fields,
so distinct fingerprints are dealt into small cells by each field's value.  A cell stores
bit planes vertically (64 fingerprints to a machine word), adds up the differing bits of all
its members at once with carry-save counters, and stops as soon as everything left exceeds
the radius.  A crowded cell is cut into chunks, and each pair of chunks becomes a task of
its own, so no group of copies lands in one task.  Cells report one star of links per
cluster instead of all pairs; connected components join the stars into groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from daybook.operators.components import connected_components
from daybook.session import new_work_dir, ship_package

CELL_ROWS = 2048
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: bytes, shingle: int) -> int:
    """The signed 64-bit fingerprint of one text (ASCII letters lower-cased)."""
    words = text.lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(p), 42) for p in parts], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """Fingerprint column; NULL and blank texts give 0."""
    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of(F.coalesce(text, F.lit("")).cast("binary"))


def near_matrix(prints: np.ndarray, radius: int) -> np.ndarray:
    """Packed matrix of uint64 words: bit j of row i is set when i and j differ in at most
    ``radius`` bits."""
    n = len(prints)
    lanes = -(-n // 64)
    bits = np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").astype(bool)
    padded = np.zeros((64, lanes * 64), dtype=bool)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    width = max(1, radius.bit_length())
    exact = np.zeros(lanes * 64, dtype=bool)
    exact[:n] = True
    real = np.packbits(exact, bitorder="little").view("<u8")
    near = np.zeros((n, lanes), dtype=np.uint64)
    for at in range(0, n, 256):
        flips = np.where(bits[at:at + 256], ALL, np.uint64(0))
        digits = [np.zeros((len(flips), lanes), dtype=np.uint64) for _ in range(width)]
        over = np.broadcast_to(~real, digits[0].shape).copy()
        for plane in range(64):
            carry = planes[plane] ^ flips[:, plane, None]
            for d in digits:
                d ^= carry
                carry &= ~d
            over |= carry | _exceeds(digits, radius)
            if plane % 4 == 3 and plane > 8 and _only_self(over, at):
                break
        near[at:at + 256] = ~over
    return near


def _exceeds(digits: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose binary counter holds more than ``radius``."""
    more, equal = np.uint64(0), ALL
    for k in reversed(range(len(digits))):
        if radius >> k & 1:
            equal = equal & digits[k]
        else:
            more, equal = more | (equal & digits[k]), equal & ~digits[k]
    return more if isinstance(more, np.ndarray) else np.zeros_like(digits[0])


def _only_self(over: np.ndarray, at: int) -> bool:
    """Whether no lane but each row's own is still within the radius."""
    return int(np.bitwise_count(~over).sum()) == len(over)


def cell_links(cell: pd.DataFrame, radius: int) -> pd.DataFrame:
    """One star of links per cluster of a cell (columns ``print`` and ``node``)."""
    cell = cell.sort_values("node")
    nodes = cell["node"].to_numpy()
    near = near_matrix(cell["print"].to_numpy().astype("<i8").view("<u8"), radius)
    linked = np.flatnonzero(np.bitwise_count(near).sum(axis=1) > 1)
    waiting, stars = set(linked.tolist()), []
    for seed in linked:
        if seed not in waiting:
            continue
        waiting.discard(seed)
        front = [seed]
        while front:
            reach = np.bitwise_or.reduce(near[front], axis=0)
            found = np.flatnonzero(np.unpackbits(reach.view(np.uint8), bitorder="little"))
            front = [i for i in found.tolist() if i in waiting]
            waiting.difference_update(front)
            stars += [(nodes[seed], nodes[i]) for i in front]
    return pd.DataFrame(stars, columns=["a", "b"], dtype="int64")


def near_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) between the ``node`` values of distinct ``print`` values that connect
    every pair within ``radius`` bits, directly or through other links."""
    n = prints.count()
    step = 64 / (radius + 1)
    edges = [round(step * i) for i in range(radius + 2)]
    fields = [F.shiftrightunsigned(F.shiftleft("print", 64 - hi), 64 - hi + lo) for lo, hi in zip(edges, edges[1:])]
    cells = max(1, -(-n * len(fields) // CELL_ROWS))
    dealt = prints.select("print", "node", F.explode(F.array_distinct(F.array(*[
        F.pmod(F.xxhash64(F.lit(i), f), F.lit(cells)) for i, f in enumerate(fields)]))).alias("cell"))
    crowded = (dealt.groupBy("cell").count().where(F.col("count") > 2 * CELL_ROWS)
               .select("cell", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("chunks")))
    own = F.pmod(F.xxhash64("print"), F.coalesce("chunks", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("chunks", F.lit(1)) - 1))
    tiles = (dealt.join(crowded, "cell", "left").select("print", "node", "cell", own.alias("own"), other.alias("other"))
             .select("print", "node", "cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    return tiles.groupBy("cell", "i", "j").applyInPandas(
        lambda cell: cell_links(cell, radius), "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, print, component_id) per row of ``docs`` (columns doc_id and text).

    component_id is the smallest doc_id reachable over links of at most ``radius`` bits.
    NULL and blank texts share fingerprint 0 and link like any other.  Rows repeating a
    doc_id each return their own row; a NULL doc_id is kept and never names a group unless
    it stands alone.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = f"{new_work_dir(spark, 'simhash')}/prints"
    docs.select(F.col("doc_id").cast("long"), fingerprint(F.col("text"), shingle).alias("print")).write.parquet(path)
    prints = spark.read.schema("doc_id bigint, print bigint").parquet(path)
    first = prints.groupBy("print").agg(F.min("doc_id").alias("node"))
    groups = connected_components(near_links(first.where("node IS NOT NULL"), radius))
    named = (first.join(groups, "node", "left")
             .select("print", F.coalesce("component", "node").alias("component_id")))
    return prints.join(named, "print").select("doc_id", "print", "component_id")


def hex_digits(value: Column) -> Column:
    """A 64-bit value as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
