"""Draw the documents that resemble a target corpus, by importance resampling.

Texts are bags of hashed runs of one to three words.  A bucket's gain compares its frequency in
the target texts with that in all documents; a document's weight is the sum of its gains, and
reproducible Gumbel noise turns the highest scores into a weighted draw without replacement.
The draw never sorts the table: exact counts over the stored scores close in on the lowest score
that is drawn, then on the last of the documents that tie there, and only drawn rows are ranked.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.session import new_work_dir, ship_package

BUCKETS = 10_000

# ASCII upper case to lower case; every ASCII character but letters and digits separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def feature_buckets(text: bytes | None) -> tuple[int, list[int]]:
    """How many words a text has, and the bucket of every run of one to three words."""
    words = (text or b"").translate(_WORD_BYTES).split()
    crc32 = zlib.crc32
    later = [b" " + w for w in words[1:]]
    # A checksum goes on from the shorter run's, so no run is put together as text.
    ones = list(map(crc32, words))
    twos = list(map(crc32, later, ones))
    return len(words), ones + twos + list(map(crc32, later[1:], twos))


def count_buckets(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all rows of ``texts`` (text)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(np.array(feature_buckets(text)[1], dtype=np.int64) % BUCKETS, minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total})

    sums = texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n"))
    total = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in sums.collect():  # at most one row for each bucket
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log frequency ratio of each bucket, in thousandths, rounded down."""
    all_source, all_target = float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_source + BUCKETS) / ((s + 1.0) * (all_target + BUCKETS))))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(row, doc_id, n_words, n_features, weight) per row of ``docs``; ``row`` is unique."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = shared.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                n_words, runs = feature_buckets(text)
                rows.append((n_words, len(runs), int(table[np.array(runs, dtype=np.int64) % BUCKETS].sum())))
            out = pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])
            yield pd.concat([batch[["row", "doc_id"]].reset_index(drop=True), out], axis=1)

    return (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
            .mapInPandas(add_up, "row bigint, doc_id bigint, n_words bigint, n_features bigint, weight bigint"))


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, that depends on the seed and doc_id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    part = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((part + 0.5) / F.lit(4294967296.0)))).cast("long")


def smallest_reaching(rows: DataFrame, key: str, wanted: int) -> int:
    """The smallest value v with at least ``wanted`` rows of ``key`` <= v, by bisection; each
    step is one exact count over the stored rows."""
    low, high = rows.agg(F.min(key), F.max(key)).first()
    while low < high:
        middle = (low + high) // 2
        if rows.where(F.col(key) <= middle).count() >= wanted:
            high = middle
        else:
            low = middle + 1
    return low


def first_rows(rows: DataFrame, keys: list[str], wanted: int) -> Column:
    """A condition that holds for exactly the ``wanted`` first rows in the order of ``keys``;
    the last key must be unique."""
    inside, tied = F.lit(False), F.lit(True)
    for key in keys:
        if wanted <= 0:
            break
        cut = smallest_reaching(rows.where(tied), key, wanted)
        wanted -= rows.where(tied & (F.col(key) < cut)).count()
        inside = inside | (tied & (F.col(key) < cut))
        tied = tied & (F.col(key) == cut)
    else:
        inside = inside | tied  # the last key is unique, so the tie is the last wanted row
    return inside


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) per row of ``docs`` (doc_id and text).

    Of the rows with at least ``least_words`` words, ``percent`` in a hundred with the highest
    scores are drawn and ranked from 1, ties to the smaller doc_id; all others have a NULL rank.
    NULL and empty texts have no features and weight 0.  A NULL doc_id comes after all others
    that tie; rows that repeat a doc_id are drawn one by one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = new_work_dir(spark, "target-sampling")
    weighed = weigh(docs, bucket_gains(count_buckets(docs), count_buckets(target)))
    (weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
     .withColumn("fall", -F.col("score")).withColumn("id", F.coalesce("doc_id", F.lit(2**63 - 1)))
     .write.parquet(f"{work}/scores"))
    scores = spark.read.parquet(f"{work}/scores")
    eligible = F.col("n_words") >= least_words
    able = scores.where(eligible)
    drawn = eligible & first_rows(able, ["fall", "id", "row"], able.count() * percent // 100)

    result = ["doc_id", "n_features", "weight", "score"]
    # Ordered partitions: a row's place in its own, plus the rows of all partitions before it.
    order = [F.col("fall").asc(), F.col("id").asc(), F.col("row").asc()]
    (scores.where(drawn).repartitionByRange(*order).sortWithinPartitions(*order)
     .select(*result, F.monotonically_increasing_id().alias("place")).write.parquet(f"{work}/drawn"))
    placed = spark.read.parquet(f"{work}/drawn").withColumn("part", F.shiftright("place", 33))
    before, parts = 0, []
    for part, n in sorted(placed.groupBy("part").count().collect()):  # one row for each partition
        parts.append((part, before))
        before += n
    ahead = F.broadcast(spark.createDataFrame(parts, "part bigint, ahead bigint"))
    ranked = placed.join(ahead, "part").select(
        *result, (F.col("ahead") + F.col("place") - F.shiftleft("part", 33) + 1).alias("rank"))
    return ranked.unionByName(scores.where(~drawn).select(*result, F.lit(None).cast("long").alias("rank")))
