"""Judge text quality by perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney word bigram model, counted over all words of
all trusted documents.  A text's log probability is a sum of weights: one for each of its
words, and one for each word pair that trusted text has too.  So scoring is a join of the
corpus with the table of weights.  The most frequent entries of that table are broadcast and
summed up where the text is read.  Only words and pairs with rarer entries are shuffled.  A
document is kept while its perplexity stays within what nearly all trusted documents of its
language reach.  So that these are judged like new texts, words and pairs that only one trusted
document has count as unseen in that document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.substring_dedup import WordStream, bit_table, chunks, passes
from daybook.session import new_work_dir, ship_package

BROADCAST_ROWS = 4_000_000
FILTER_BITS = 27


def discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """What a count of 1, 2 and 3 or more gives up, from how many counts are 1, 2, 3 and 4."""
    if not n1 or not n2:
        return [0.5, 0.5, 0.5]
    y = n1 / (n1 + 2 * n2)
    wanted = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 1.5
    return [min(max(d, 0.05), most) for d, most in zip(wanted, (0.95, 1.9, 2.9))]


def given_up(count: str, by: list[float]) -> Column:
    """The discount of a count column; nothing for a count of 0."""
    n = F.col(count)
    return F.when(n == 0, 0.0).when(n == 1, by[0]).when(n == 2, by[1]).otherwise(by[2])


def counts_of(table: DataFrame, count: str) -> list[int]:
    """How many rows have a count of 1, 2, 3 and 4, how many a higher one, and how many rows there are."""
    n = F.col(count)
    return list(table.agg(*[F.count_if(n == k) for k in (1, 2, 3, 4)], F.count_if(n > 4), F.count("*")).first())


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for two neighbouring words, from theirs."""
    return first ^ (second << np.uint64(17) | second >> np.uint64(47))


@dataclass
class BigramWeights:
    """What each word and word pair adds to a text's log10 probability.

    ``table`` holds (key, weight, n).  The key of a word is its hash, or the complement of its
    hash at the end of a text; n is how often trusted text has the pair, or in how many places of
    pairs it has the word.  A word without an entry adds nothing to ``unknown``, which every word adds.
    """

    table: DataFrame
    unknown: float


def count_pairs(docs: DataFrame) -> DataFrame:
    """(a, b, n): how often word b follows word a, by their hashes."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in chunks(batch):
                stream = WordStream(texts)
                if len(stream.words) > 1:
                    inside, words = stream.whole(2), stream.words.view(np.int64)
                    yield pa.record_batch({"a": words[:-1][inside], "b": words[1:][inside]})

    return (docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(read, "a bigint, b bigint")
            .groupBy("a", "b").agg(F.count("*").alias("n")))


def train(docs: DataFrame, trusted_ids: DataFrame, folder: str) -> BigramWeights:
    """Fit the model on all texts of the trusted documents; its tables are written to ``folder``."""
    spark = docs.sparkSession
    # Only ids are sent around; no text is shuffled.
    trusted = docs.where("text IS NOT NULL").join(F.broadcast(trusted_ids), "doc_id", "left_semi")
    count_pairs(trusted).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    *few, _, n_pairs = counts_of(pairs, "n")
    by = discounts(*few)
    firsts = pairs.groupBy(F.col("a").alias("word")).agg(F.sum("n").alias("total"), F.sum(given_up("n", by)).alias("spare"))
    seconds = pairs.groupBy(F.col("b").alias("word")).agg(F.count("*").alias("kinds"), F.sum("n").alias("after"))  # kinds: different words before it
    (firsts.join(seconds, "word", "full")
     .select("word", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("kinds", F.lit(0)).alias("kinds"),
             (F.coalesce("total", F.lit(0)) + F.coalesce("after", F.lit(0))).alias("places"),
             F.coalesce(F.col("spare") / F.col("total"), F.lit(1.0)).alias("spare"))
     .write.parquet(f"{folder}/words"))
    words = spark.read.parquet(f"{folder}/words")
    *few, more, n_words = counts_of(words, "kinds")
    lower = discounts(*few)
    everywhere = max(n_pairs, 1)
    uniform = max((few[0] * lower[0] + few[1] * lower[1] + (few[2] + few[3] + more) * lower[2]) / everywhere, 0.01) / (n_words + 1)
    unknown = float(np.log10(uniform))

    words = words.withColumn("single", (F.col("kinds") - given_up("kinds", lower)) / everywhere + uniform)
    near = F.broadcast if n_words <= BROADCAST_ROWS else lambda table: table
    joint = (F.col("n") - given_up("n", by)) / F.col("total") + F.col("spare") * F.col("single")
    key = F.col("a").bitwiseXOR(F.shiftleft("b", 17).bitwiseOR(F.shiftrightunsigned("b", 47)))  # as in pair_keys
    of_pairs = (pairs.join(near(words.select(F.col("word").alias("a"), "total", "spare")), "a")
                .join(near(words.select(F.col("word").alias("b"), "single")), "b")
                .select(key.alias("key"), F.log10(joint / F.col("spare") / F.col("single")).alias("weight"), "n"))
    inner = words.select(F.col("word").alias("key"), (F.log10(F.col("single") * F.col("spare")) - unknown).alias("weight"), F.col("places").alias("n"))
    final = words.select(F.bitwise_not("word").alias("key"), (F.log10("single") - unknown).alias("weight"), F.col("places").alias("n"))
    of_pairs.unionAll(inner).unionAll(final).write.parquet(f"{folder}/weights")
    return BigramWeights(spark.read.parquet(f"{folder}/weights"), unknown)


def frequent_from(table: DataFrame, most: int) -> int:
    """The smallest n such that at most ``most`` rows have it or a higher one."""
    least, rows = 1 << 20, 0
    steps = table.groupBy(F.least("n", F.lit(least)).alias("n")).count().orderBy(F.desc("n")).collect()
    for n, count in steps:
        rows += count
        if rows > most:
            return n + 1
    return 0


def own_counts(stream: WordStream, pairs: np.ndarray, inside: np.ndarray, trusted: np.ndarray) -> np.ndarray:
    """What each text itself adds to the n of its words and then of its pairs; 0 if it is not trusted."""
    places = np.zeros(len(stream.words), dtype=np.int64)
    places[:-1] += inside
    places[1:] += inside
    of, keys = np.concatenate((stream.doc, stream.doc[1:][inside])), np.concatenate((stream.words, pairs))
    adds, out = np.concatenate((places, np.ones(len(pairs), dtype=np.int64))), np.zeros(len(keys), dtype=np.int64)
    rows = np.flatnonzero(trusted[of])
    if len(rows):
        rows = rows[np.lexsort((keys[rows], of[rows]))]
        new = np.flatnonzero(np.concatenate(([True], (np.diff(of[rows]) != 0) | (keys[rows][1:] != keys[rows][:-1]))))
        out[rows] = np.repeat(np.add.reduceat(adds[rows], new), np.diff(np.append(new, len(rows))))
    return out


def perplexities(docs: DataFrame, trusted_ids: DataFrame, model: BigramWeights, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """(doc_id, n_words, perplexity) per row; NULL perplexity for texts without words.

    At most ``broadcast_rows`` weights are broadcast; the others are joined.
    """
    least = frequent_from(model.table, broadcast_rows)
    frequent = model.table.where(F.col("n") >= least).select("key", "weight", "n").toArrow()
    keys, weights = frequent.column("key").to_numpy().view(np.uint64), frequent.column("weight").to_numpy()
    order, often = np.argsort(keys), frequent.column("n").to_numpy()
    rare = model.table.where(F.col("n") < least).select("key", "weight", "n")
    # Keys without any weight are mostly told by a missing bit, and not shuffled.
    bits = bit_table(rare.select(F.col("key").alias("anchor")), FILTER_BITS) if least else None
    shared = docs.sparkSession.sparkContext.broadcast((keys[order], weights[order], often[order], bits))
    unknown = model.unknown

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, weights, often, bits = shared.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for ids, texts in chunks(batch):
                stream = WordStream(texts)
                words, doc = stream.words, stream.doc
                inside = stream.whole(2) if len(words) else np.zeros(0, dtype=bool)
                ends = np.append(~inside, True)[:len(words)]
                pairs = pair_keys(words[:-1], words[1:])[inside]
                asked = np.concatenate((np.where(ends, ~words, words), pairs))
                own = own_counts(stream, pairs, inside, np.array([i["trusted"] for i in ids], dtype=bool))
                of = np.concatenate((doc, doc[1:][inside]))
                place = np.minimum(np.searchsorted(keys, asked), max(len(keys) - 1, 0))
                known = keys[place] == asked if len(keys) else np.zeros(len(asked), dtype=bool)
                sizes = np.bincount(doc, minlength=len(texts))
                add = known.copy()
                add[known] = often[place[known]] > own[known]
                sums = sizes * unknown + np.bincount(of[add], weights[place[add]], len(texts))
                rows = np.arange(row, row + len(texts))
                row += len(texts)
                none = np.zeros(0, dtype=np.int64)
                left = np.flatnonzero(~known)[passes(bits, asked[~known], FILTER_BITS)] if bits is not None else none
                # One row with the sum so far for each text, and one for each key still to be joined.
                open_keys = np.ones(len(left), dtype=bool)
                whole = lambda values: pa.concat_arrays([pa.array(values, pa.int64()), pa.nulls(len(left), pa.int64())])
                yield pa.record_batch({
                    "row": np.concatenate((rows, rows[of[left]])), "key": np.concatenate((rows, asked[left].view(np.int64))),
                    "open": np.concatenate((~np.ones(len(texts), dtype=bool), open_keys)), "doc_id": whole([i["doc_id"] for i in ids]),
                    "n_words": whole(sizes), "own": np.concatenate((np.zeros(len(texts), dtype=np.int64), own[left])), "log": np.concatenate((sums, np.zeros(len(left))))})

    flagged = docs.join(F.broadcast(trusted_ids.withColumn("trusted", F.lit(True))), "doc_id", "left")
    names = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("trusted", F.lit(False)).alias("trusted"))
    read = (flagged.select(names.alias("names"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
            .mapInArrow(measure, "row bigint, key bigint, open boolean, doc_id bigint, n_words bigint, own bigint, log double"))
    if least:
        joined = read.join(rare, "key", "left").where("NOT open OR n > own")
        total = F.sum(F.when(F.col("open"), F.col("weight")).otherwise(F.col("log")))
        read = joined.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), total.alias("log"))
    return read.select("doc_id", "n_words", F.when(F.col("n_words") > 0, F.pow(F.lit(10.0), -F.col("log") / F.col("n_words"))).alias("perplexity"))


def judge(docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.995, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """(doc_id, lang, n_words, perplexity, threshold, kept) per row of ``docs`` (doc_id, text
    and lang); ``trusted_ids`` holds the doc_ids of trusted documents.

    The threshold is the ``quantile`` of the perplexities of all trusted documents of the same
    language, or of all trusted documents where a language (or NULL) has none.  Texts without
    words are not kept; without any trusted document every other text is.
    """
    spark = docs.sparkSession
    ship_package(spark)
    trusted_ids = trusted_ids.select("doc_id").distinct()
    folder = new_work_dir(spark, "perplexity")
    model = train(docs.select("doc_id", "text"), trusted_ids, folder)
    path = f"{folder}/all"
    perplexities(docs, trusted_ids, model, broadcast_rows).write.parquet(path)
    measured = spark.read.parquet(path).join(docs.select("doc_id", "lang").distinct(), "doc_id", "left")
    trusted = measured.join(trusted_ids, "doc_id", "left_semi")
    limit = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000))
    overall = trusted.agg(limit).first()[0]
    limits = trusted.where("lang IS NOT NULL").groupBy("lang").agg(limit.alias("own"))
    threshold = F.coalesce("own", F.lit(overall).cast("double"))
    return (measured.join(limits, "lang", "left")
            .select("doc_id", "lang", "n_words", "perplexity", threshold.alias("threshold"),
                    F.coalesce(F.col("perplexity") <= F.coalesce(threshold, "perplexity"), F.lit(False)).alias("kept")))
