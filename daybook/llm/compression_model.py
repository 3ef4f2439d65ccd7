"""Score texts by prediction by partial matching (PPM) over the bytes of their words.

A trie of byte contexts, counted over all training texts, predicts each byte of a word from
up to ``ORDER`` bytes before it.  A byte that a context never saw costs an escape to the
next shorter context, where the symbols just ruled out are excluded.  Contexts start at the
beginning of a word, so a word costs the same wherever it stands: each distinct word of the
corpus is coded once, and a text's code length is the sum over its words and its end.

All counted contexts are kept, in a stored table.  It is joined with the words' symbols by the
last two bytes of the context, so a task sees every longer context it needs.  Only contexts
of one byte or none, and those at the start of a word, are few enough to be sent to all tasks.

Each common kind of training text, such as a language, has a trie of its own.  A text's kind
is never looked at when it is scored: its probability is the mean of what all tries give it,
so the trie that fits the text decides.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.session import new_work_dir, ship_package

ORDER = 6
#: Symbols that no word holds: before a word, after a word, end of the text.
BEFORE, AFTER, END = 9, 32, 10
#: What each symbol seen after a context gives up to the escape.
DISCOUNT = 0.5
#: Contexts shorter than this many bytes are sent to all tasks; longer ones are joined.
JOINED = 2
#: Words with at least this share of all tokens are looked up while a text is cut, without a
#: shuffle; there are at most 1 / share of them.
COMMON_SHARE = 1 / 300_000
#: The commonest kinds of text have a trie each; all other texts share one more.
MOST_KINDS = 7
#: The trie's number stands above the packed bytes.
TRIE_SHIFT = 56
TRIE_BITS = 127 << TRIE_SHIFT


def low_bytes(n: int) -> int:
    """Mask that keeps the last ``n`` bytes of a gram and its trie."""
    return TRIE_BITS | (1 << 8 * n) - 1


def byte_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ORDER bytes before each symbol and the symbol itself, packed into one number, for
    every symbol of every word; and the word each belongs to."""
    data = np.frombuffer(b"".join(bytes([BEFORE]) * ORDER + w + bytes([AFTER]) for w in words), dtype=np.uint8).astype(np.int64)
    sizes = np.array([len(w) + 1 for w in words])
    owner = np.repeat(np.arange(len(words)), sizes)
    at = np.arange(len(owner)) + ORDER * (owner + 1)
    grams = np.zeros(len(at), dtype=np.int64)
    for back in range(ORDER, -1, -1):
        grams = grams << 8 | data[at - back]
    return grams, owner


END_GRAM = int.from_bytes(bytes([BEFORE] * ORDER + [END]), "big")


@dataclass
class Level:
    """Counts of one context length, sorted by key."""

    grams: np.ndarray  # context and symbol
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray  # symbols seen after each context
    kinds: np.ndarray  # distinct ones
    excluded: np.ndarray  # in the next shorter context, the count of this context's symbols


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted key and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def build_levels(table: pd.DataFrame, shorter: list[Level] | None = None) -> list[Level]:
    """Levels by context length from rows (level, gram, n), after those of ``shorter`` contexts."""
    levels = list(shorter or [])
    for k in range(len(levels), int(table["level"].max()) + 1 if len(table) else ORDER + 1):
        rows = table[table["level"] == k].sort_values("gram")
        grams, counts = rows["gram"].to_numpy(np.int64), rows["n"].to_numpy(np.float64)
        contexts, first = np.unique(grams >> 8, return_index=True)
        totals = np.add.reduceat(counts, first) if len(first) else counts
        kinds = np.diff(np.append(first, len(grams))).astype(np.float64)
        excluded = np.zeros(len(contexts))
        if k and len(grams):
            at, _ = find(levels[-1].grams, grams & low_bytes(k))
            excluded = np.add.reduceat(levels[-1].counts[at], first)
        levels.append(Level(grams, counts, contexts, totals, kinds, excluded))
    return levels


def code_lengths(levels: list[Level], grams: np.ndarray) -> np.ndarray:
    """log10 probability of each gram's symbol after its context."""
    out = np.zeros(len(grams))
    todo = np.arange(len(grams))
    lost_count, lost_kinds = np.zeros(len(grams)), np.zeros(len(grams))  # symbols excluded so far
    for k in range(ORDER, -1, -1):
        level, keys = levels[k], grams[todo] & low_bytes(k + 1)
        context, known = find(level.contexts, keys >> 8)
        if not len(level.contexts):
            continue
        at, seen = find(level.grams, keys)
        kinds = level.kinds[context] - lost_kinds[todo]
        weight = level.totals[context] - lost_count[todo]
        hit, miss = known & seen, known & ~seen & (kinds > 0)
        out[todo[hit]] += np.log10((level.counts[at[hit]] - DISCOUNT) / weight[hit])
        out[todo[miss]] += np.log10(DISCOUNT * kinds[miss] / weight[miss])
        lost_count[todo[known]] = level.excluded[context[known]]
        lost_kinds[todo[known]] = level.kinds[context[known]]
        todo = todo[~hit]
    out[todo] -= np.log10(np.maximum(256 - lost_kinds[todo], 1))
    return out


def rows_by_level(grams: np.ndarray, counts: np.ndarray, lengths: range) -> pd.DataFrame:
    """Rows (level, gram, n) for each context length from the counts of longer grams."""
    parts = []
    for k in lengths:
        unique, place = np.unique(grams & low_bytes(k + 1), return_inverse=True)
        parts.append(pd.DataFrame({"level": k, "gram": unique, "n": np.bincount(place, counts, len(unique))}))
    return pd.concat(parts)


def count_grams(vocabulary: DataFrame, ends: list[int]) -> DataFrame:
    """(gram, n) of all tries from (word, c0, c1, ...), a count for each trie, and how many texts
    of each end."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams, owner = byte_grams(batch["word"].tolist())
            for trie in range(len(ends)):
                n = batch[f"c{trie}"].to_numpy()[owner]
                unique, place = np.unique(grams[n > 0] | trie << TRIE_SHIFT, return_inverse=True)
                yield pd.DataFrame({"gram": unique, "n": np.bincount(place, n[n > 0], len(unique)).astype(np.int64)})

    end_rows = [(END_GRAM | trie << TRIE_SHIFT, n) for trie, n in enumerate(ends)]
    return (vocabulary.where("c > 0").select("word", *[f"c{trie}" for trie in range(len(ends))]).mapInPandas(count, "gram bigint, n bigint")
            .unionAll(vocabulary.sparkSession.createDataFrame(end_rows, "gram bigint, n bigint").where("n > 0"))
            .groupBy("gram").agg(F.sum("n").alias("n")))


def code_words(words: DataFrame, grams: DataFrame, tries: int) -> tuple[DataFrame, list[float]]:
    """(id, p0, p1, ...) for each row of ``words`` (id and word), its log10 probability under each
    trie of ``grams``; and the log10 probability of a text's end."""
    spark = words.sparkSession
    names = [f"p{i}" for i in range(tries)]
    near = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * JOINED) - 1)).cast("int")
    short = (grams.groupBy(F.col("gram").bitwiseAND(F.lit(low_bytes(JOINED))).alias("gram")).agg(F.sum("n").alias("n")).toArrow().to_pandas())
    levels = build_levels(rows_by_level(short["gram"].to_numpy(np.int64), short["n"].to_numpy(np.float64), range(JOINED)))
    shared = spark.sparkContext.broadcast(levels)

    def all_levels(table: pd.DataFrame, shorter: list[Level]) -> list[Level]:
        return build_levels(rows_by_level(table["gram"].to_numpy(np.int64), table["n"].to_numpy(np.float64), range(JOINED, ORDER + 1)), shorter)

    # All words begin in one context; its few symbols are coded here instead of in one task.
    start = int.from_bytes(bytes([BEFORE] * JOINED), "big")
    begin = all_levels(grams.where(near == start).toArrow().to_pandas(), levels)
    symbols = (END_GRAM >> 8 << 8) + np.arange(256)
    first = np.array([code_lengths(begin, symbols | i << TRIE_SHIFT) for i in range(tries)])
    first_bytes = spark.createDataFrame([(f"{b:02X}", *map(float, first[:, b])) for b in range(256)],
                                        "byte string, " + ", ".join(f"{p} float" for p in names))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, owner = byte_grams(batch["word"].tolist())
            later = found >> 8 != END_GRAM >> 8
            yield pd.DataFrame({"id": batch["id"].to_numpy()[owner[later]], "gram": found[later]})

    def code(table: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        known = all_levels(table, shared.value)
        unique, place = np.unique(wanted["gram"].to_numpy(np.int64), return_inverse=True)
        return pd.DataFrame({"id": wanted["id"], **{p: code_lengths(known, unique | i << TRIE_SHIFT)[place] for i, p in enumerate(names)}})

    schema = "id bigint, " + ", ".join(f"{p} float" for p in names)
    later = (grams.withColumn("near", near).groupBy("near")
             .cogroup(words.select("id", "word").mapInPandas(cut, "id bigint, gram bigint").withColumn("near", near).groupBy("near"))
             .applyInPandas(code, schema))
    begun = words.select("id", F.hex(F.substring("word", 1, 1)).alias("byte")).join(F.broadcast(first_bytes), "byte").select("id", *names)
    sums = later.unionAll(begun).groupBy("id").agg(*[F.sum(p).cast("float").alias(p) for p in names])
    return sums, [float(x) for x in first[:, END]]


def count_words(docs: DataFrame, tries: int) -> DataFrame:
    """(word, c0, c1, ..., c, uses): occurrences of every word in the training texts of each
    trie, in all training texts and in all texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counters = [Counter() for _ in range(tries + 1)]  # the last one for texts not learned from
            for text, train, trie in zip(batch["text"], batch["train"], batch["trie"]):
                counters[trie if train else tries].update(text.lower().split())
            for trie, counter in enumerate(counters):
                yield pd.DataFrame({"word": list(counter), "trie": trie, "n": np.fromiter(counter.values(), dtype=np.int64, count=len(counter))})

    learned = [F.sum(F.when(F.col("trie") == trie, F.col("n")).otherwise(0)).alias(f"c{trie}") for trie in range(tries)]
    return (docs.select("text", "train", "trie").mapInPandas(count, "word binary, trie int, n bigint")
            .groupBy("word").agg(*learned, F.sum(F.when(F.col("trie") < tries, F.col("n")).otherwise(0)).alias("c"), F.sum("n").alias("uses")))


def split_sums(docs: DataFrame, common: pd.DataFrame) -> DataFrame:
    """Per text one row with the sums over its ``common`` words, whose ``word`` is NULL, and one
    row for each other word.  ``common`` has the word and the columns to sum."""
    shared = docs.sparkSession.sparkContext.broadcast(common)
    names = [c for c in common.columns if c != "word"]

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = shared.value
        place = dict(zip(table["word"], range(len(table))))
        values = np.vstack([table[names].to_numpy(np.float64), np.zeros(len(names))])
        for batch in batches:
            rest, owner, sums, sizes = [], [], [], []
            for k, text in enumerate(batch["text"]):
                words = text.lower().split()
                at = np.fromiter((place.get(w, -1) for w in words), dtype=np.int64, count=len(words))
                other = np.flatnonzero(at < 0)
                rest += [words[i] for i in other]
                owner += [k] * len(other)
                sums.append(values[at].sum(axis=0))
                sizes.append(len(words) - len(other))
            ids = batch["doc_id"].to_numpy()
            yield pd.DataFrame({"doc_id": ids, "word": None, "n": sizes, **dict(zip(names, np.array(sums).T))})
            yield pd.DataFrame({"doc_id": ids[owner], "word": rest, "n": 1, **dict.fromkeys(names, 0.0)})

    return docs.select("doc_id", "text").mapInPandas(
        look_up, "doc_id bigint, word binary, n bigint, " + ", ".join(f"{c} double" for c in names))


def score_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) per row of ``docs``
    (doc_id, text, the boolean ``train`` and, if texts are of several kinds, ``kind``).

    Tokens are the words (ASCII letters lower-cased) and one end per text; NULL text is empty.
    ``n_known`` tokens occur in training texts, ``base_score`` sums their smoothed log10
    frequencies and ``score`` is the log10 probability of the text under the PPM tries.
    ``kind`` only sorts training texts into tries; texts of unknown or rare kinds share one.
    Rows that share a doc_id are scored as one text in several parts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = new_work_dir(spark, "scores")
    kind = F.col("kind").cast("string") if "kind" in docs.columns else F.lit(None).cast("string")
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"),
                       F.coalesce("train", F.lit(False)).alias("train"), kind.alias("kind"))
    learned = docs.where("train")
    kinds = (learned.where("kind IS NOT NULL").groupBy("kind").count().orderBy(F.desc("count"), "kind").limit(MOST_KINDS).collect())
    ends = learned.count()
    texts = [r["count"] for r in kinds]
    if not kinds or sum(texts) < ends:
        texts.append(ends - sum(texts))
    trie = F.coalesce(*[F.when(F.col("kind") == r["kind"], i) for i, r in enumerate(kinds)], F.lit(len(texts) - 1))
    count_words(docs.withColumn("trie", trie), len(texts)).withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts")
    seen, distinct, uses = counts.agg(F.sum("c"), F.count(F.when(F.col("c") > 0, 1)), F.sum("uses")).first()
    total, vocabulary = (seen or 0) + ends, distinct + (ends > 0)

    tries = [f"p{i}" for i in range(len(texts))]
    count_grams(counts, texts).write.parquet(f"{work}/grams")
    codes, last = code_words(counts, spark.read.parquet(f"{work}/grams"), len(tries))

    base = lambda c: F.log10((c + 0.5) / (total + 0.5 * (vocabulary + 1)))
    counts.select("id", "word", "c", "uses").join(codes, "id").drop("id").write.parquet(f"{work}/coded")
    coded = spark.read.parquet(f"{work}/coded")
    is_common = F.col("uses") >= math.ceil((uses or 0) * COMMON_SHARE)
    measures = [(F.col("c") > 0).cast("double").alias("known"), base(F.col("c")).alias("base"), *tries]
    split_sums(docs, coded.where(is_common).select("word", *measures).toArrow().to_pandas()).write.parquet(f"{work}/sums")
    sums = spark.read.parquet(f"{work}/sums")
    columns = ["doc_id", "n", "known", "base", *tries]
    rare = (sums.where("word IS NOT NULL").select("doc_id", "word", "n")
            .join(coded.where(~is_common).drop("uses"), "word").select("doc_id", "n", *measures))
    end = docs.select("doc_id", F.lit(1).cast("long").alias("n"), F.lit(float(ends > 0)).alias("known"),
                      base(F.lit(ends)).alias("base"), *[F.lit(x).alias(p) for x, p in zip(last, tries)])
    per_text = (sums.where("word IS NULL").select(columns).unionAll(rare).unionAll(end).groupBy("doc_id")
                .agg(*[F.sum(c).alias(c) for c in columns[1:]]).withColumn("best", F.array_max(F.array(*tries))))
    shares = sum((F.pow(F.lit(10.0), F.col(p) - F.col("best")) for p in tries), F.lit(0.0))
    return per_text.select("doc_id", F.col("n").alias("n_tokens"), F.col("known").cast("long").alias("n_known"),
                           F.lit(total).cast("long").alias("train_tokens"), F.col("base").alias("base_score"),
                           (F.col("best") + F.log10(shares / len(tries))).alias("score"))
