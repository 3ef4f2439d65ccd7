"""Split a corpus into shards of nearly equal bytes without separating equal texts.

Documents with the same text form an atomic group, and groups are ordered by a hash of
their text.  The smallest feasible shard capacity is found by binary search: a capacity is
feasible when greedily filling shards in order needs no more shards than allowed.  The
search runs over the sizes of at most ``2 ** GROUP_BITS`` neighbouring-hash groups, a
summary whose size does not grow with the corpus; documents and texts stay on the cluster.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.session import new_work_dir

GROUP_BITS = 16


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """Index of the first group of every shard after the first, for the smallest largest
    shard that contiguous cuts can reach.  Trailing shards may stay empty."""
    ends = list(accumulate(sizes, initial=0))

    def fill(capacity: int) -> list[int]:
        cuts = [0]
        while cuts[-1] < len(sizes) and len(cuts) <= shards:
            cuts.append(bisect_right(ends, ends[cuts[-1]] + capacity) - 1)
        return cuts

    low, high = max(sizes, default=0), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if fill(middle)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    cuts = fill(low)[1:shards]
    return cuts + [len(sizes)] * (shards - 1 - len(cuts))


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) per row of ``docs`` (doc_id and text).

    Size is the text's UTF-8 bytes plus 8; a NULL text has no bytes and counts as empty.
    Slots number each shard's rows from 0 without gaps.  Rows with equal texts share a
    shard, however many there are.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "shards")
    body = F.coalesce("text", F.lit(""))
    (docs.select("doc_id", (F.octet_length(body) + 8).cast("long").alias("size"),
                 F.crc32(body.cast("binary")).alias("text_crc32"),
                 F.shiftrightunsigned(F.xxhash64(body), 64 - GROUP_BITS).cast("int").alias("part"))
     .write.parquet(f"{work}/sizes"))
    sized = spark.read.parquet(f"{work}/sizes")
    groups = sorted(sized.groupBy("part").agg(F.sum("size").alias("size")).collect())
    starts = [groups[i]["part"] if i < len(groups) else 1 << GROUP_BITS
              for i in cut_points([g["size"] for g in groups], shards)]
    shard = sum(((F.col("part") >= s).cast("int") for s in starts), F.lit(0))
    # Rows sorted by shard within range partitions get running numbers; a slot then only needs
    # the number of rows that earlier partitions hold of its shard.
    (sized.select("doc_id", "size", "text_crc32", shard.alias("shard"))
     .repartitionByRange("shard", "doc_id").sortWithinPartitions("shard", "doc_id")
     .select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("row"))
     .write.parquet(f"{work}/numbered"))
    numbered = spark.read.parquet(f"{work}/numbered")
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shares = (numbered.groupBy("shard", "task").agg(F.count(F.lit(1)).alias("rows"), F.min("row").alias("first"))
              .select("shard", "task", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    # One share for each task and shard boundary: small enough to send to every executor.
    return (numbered.join(F.broadcast(shares), ["shard", "task"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("row") + F.col("shift")).alias("slot")))
