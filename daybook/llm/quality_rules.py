"""Line-first cleaning: drop bad lines, then reject documents that lose too much text.

Every line is judged by itself.  It fails as *punctuation* when symbols and exclamation
marks crowd out words or when a short line just stops without an end mark, as *navigation*
when it is mostly separators between a few words each, and as *boilerplate* when it holds a
stock phrase of web pages.  A document is rejected when failing lines hold more than
``max_lost`` of its characters, when it has fewer than ``min_words`` words, or when more
than half of its words lie in repeated three-word windows.  One narrow pass, no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.words import SPACES, bind, count_of, split_words

SYMBOLS = "#*$%&|<>"
SEPARATORS = "|>»•·"
MANY = 2**30
END_MARKS = r"""[.!?:;…。！？)\]"'”’»]\s*$"""
BOILERPLATE = ("all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy",
               "accept cookies", "enable javascript", "click here", "sign up for", "subscribe to our",
               "powered by", "back to top")


def line_passes(line: Column) -> Column:
    """Whether one line is kept; blank lines are."""
    size = F.length(line)
    marked = line.rlike(f"[{SYMBOLS}{SEPARATORS}!]")
    crowded = count_of(line, SYMBOLS + "!") > 0.08 * size
    navigation = count_of(line, SEPARATORS) > 0.04 * size
    broken_off = (size < 60) & ~line.rlike(END_MARKS)
    phrases = reduce(Column.__or__, (F.contains(F.lower(line), F.lit(p)) for p in BOILERPLATE))
    boilerplate = (size < 200) & phrases
    return ~((marked & (crowded | navigation)) | broken_off | boilerplate) | (F.btrim(line, F.lit(SPACES)) == "")


def triple_hashes(words: Column) -> Column:
    """A hash for every window of three words."""
    pairs = F.zip_with(words, F.slice(words, 2, MANY), lambda a, b: F.xxhash64(a, b))
    triples = F.zip_with(pairs, F.slice(words, 3, MANY), lambda a, b: F.xxhash64(a, b))
    return F.slice(triples, 1, F.greatest(F.size(words) - 2, F.lit(0)))


def repeated_words(hashes: Column) -> Column:
    """Words inside windows whose hash occurs twice or more.

    The low digits of a hash make room for the window's place, so that one sort of plain
    numbers puts equal windows side by side (about 60 - log2(n) hash bits are left, enough
    to tell the windows of one text apart).
    """
    return bind(hashes, _covered_words)


def _covered_words(hashes: Column) -> Column:
    n = F.size(hashes)
    packed = F.sort_array(F.transform(hashes, lambda h, i: F.shiftright(h, 2) - F.pmod(F.shiftright(h, 2), n) + i))

    def covered(windows: Column) -> Column:
        near = F.filter(F.zip_with(windows, F.slice(windows, 2, MANY), lambda a, b: F.when(b - a < n, F.array(a, b))),
                        lambda pair: pair.isNotNull())
        equal = F.filter(F.flatten(F.transform(near, lambda pair: F.when(
            F.get(pair, 0) - F.pmod(F.get(pair, 0), n) == F.get(pair, 1) - F.pmod(F.get(pair, 1), n), pair)
            .otherwise(F.array().cast("array<bigint>")))), lambda x: x.isNotNull())
        places = F.array_distinct(F.transform(equal, lambda x: F.pmod(x, n)))
        return F.size(F.array_distinct(F.flatten(F.transform(places, lambda x: F.array(x, x + 1, x + 2)))))

    return F.when(F.size(F.array_distinct(hashes)) == n, F.lit(0)).otherwise(bind(packed, covered))


def apply_rules(docs: DataFrame, min_words: int = 50, max_repeat: float = 0.5, max_lost: float = 0.5) -> DataFrame:
    """Every row of ``docs`` (any columns, among them ``text``) as the struct ``row``, with
    its measures, ``kept`` and ``clean_text`` (the text without failing lines).

    NULL text counts as no words and is rejected; its ``clean_text`` is empty.  Repeated
    rows are judged one by one.
    """
    body = F.coalesce("text", F.lit(""))
    split = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), body.alias("body"),
                        split_words(F.col("text")).alias("words"), F.split(body, "\n").alias("lines"))
    hashed = split.select(
        "row", "body", "words", "lines",
        triple_hashes(F.col("words")).alias("windows"),
        F.filter("lines", lambda x: F.btrim(x, F.lit(SPACES)) != "").alias("full_lines"),
        F.filter("lines", line_passes).alias("good_lines"))
    measured = hashed.select(
        "row", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count_of(F.col("body"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
        F.array_join("good_lines", "\n").alias("clean_text"), F.length("body").alias("chars"))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat * F.col("n_words"))
    lost = F.col("chars") - F.length("clean_text")
    return measured.select("*", failed.alias("base_failed"),
                           (~failed & (lost <= max_lost * F.col("chars"))).alias("kept")).drop("chars")


def kept_rows(judged: DataFrame) -> DataFrame:
    """The documents that :func:`apply_rules` keeps.  A filter on the exploded verdict, unlike
    one on the verdict, does not make the optimizer compute all measures a second time."""
    once = F.explode_outer(F.array("kept")).alias("_kept")
    return judged.select("row", "clean_text", once).where("_kept").drop("_kept")
