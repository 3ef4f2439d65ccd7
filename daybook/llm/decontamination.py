"""Find benchmark items in training documents, also with their numbers or names changed.

Texts turn into templates: numbers, units after numbers and capitalised words become typed
placeholders.  Hashes of eight-token template windows join documents with benchmark items,
whose windows also exist in lower case.  Windows of little but placeholders, as in tables and
lists of names, would match any other table, so their values are hashed as they stand.  A
matching window fixes a diagonal (the distance between both places), along which all tokens are
compared.  Tokens that match without a gap form a stretch.  If values differ, it must hold enough
words of its own, and the values must be consistent, as in a re-parameterised question: one value
of the item always stands for one value in the document, and different names for different ones.
Of other stretches the verbatim parts count.  Only SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.words import bind, combine_windows, window_hashes
from daybook.session import new_work_dir

DOUBLINGS = 3
WINDOW = 2**DOUBLINGS
#: Words that are no placeholders which a template window needs.
MIN_LITERALS = 3
MAX_BROADCAST_WINDOWS = 1_000_000
NUMBER = r"\p{N}+(?:[.,]\p{N}+)*"
UNITS = "km|cm|mm|m|kg|g|mg|lb|oz|l|ml|mph|kmh|s|sec|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|miles?|dollars?|euros?|cents?|percent"
#: Placeholders: private-use characters, which no tokenized word holds.
NUM, UNIT, NAME = "\ue000", "\ue001", "\ue002"
TOKEN = rf"{NUMBER}|[\p{{L}}\p{{M}}]+"


def template(text: Column) -> Column:
    """Lower-case tokens with placeholders, one for each token of :func:`tokens`."""
    named = F.regexp_replace(text, r"(?<![\p{L}\p{M}])\p{Lu}\p{Ll}+(?![\p{L}\p{M}])", NAME)
    united = F.regexp_replace(named, rf"(?<=\p{{N}}\x20?)(?:{UNITS})(?![\p{{L}}\p{{M}}])", UNIT)
    numbered = F.regexp_replace(united, NUMBER, NUM)
    return F.regexp_extract_all(F.lower(numbered), F.lit(rf"[{NUM}{UNIT}{NAME}]|[\p{{L}}\p{{M}}]+"), F.lit(0))


def tokens(text: Column) -> Column:
    """The same tokens with the values that the template replaces."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN), F.lit(0))


def is_slot(kind: Column) -> Column:
    return kind.isin(NUM, UNIT, NAME)


def window_keys(kinds: Column, values: Column) -> Column:
    """The hash of every window: of its template, or of its values if it has too few literal words."""
    literals = combine_windows(F.transform(kinds, lambda k: F.when(is_slot(k), 0).otherwise(1)), DOUBLINGS, lambda a, b: a + b)
    templates = F.zip_with(literals, window_hashes(kinds, DOUBLINGS), lambda n, h: F.when(n >= MIN_LITERALS, h))
    return F.zip_with(templates, window_hashes(values, DOUBLINGS), lambda h, verbatim: F.coalesce(h, verbatim))


def windows(table: DataFrame, id_col: str) -> DataFrame:
    """(id, place, h) of every window of a table with a ``text`` column."""
    text = F.coalesce("text", F.lit(""))
    keys = bind(F.struct(template(text).alias("kinds"), tokens(text).alias("values")), lambda t: window_keys(t["kinds"], t["values"]))
    # The outer form keeps the optimizer from computing the hashes again to filter empty ones.
    return table.select(F.col(id_col).alias("id"), F.posexplode_outer(keys).alias("place", "h"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_tokens: int = 13) -> DataFrame:
    """One row per passage of a benchmark item in a document: doc_id, item_id, start (token in
    the document), n_tokens (matched length), coverage (of the item) and n_changed (values
    that differ from the item's).

    A passage counts from ``min_tokens`` tokens on, or when it covers a whole shorter item.
    Items with fewer than ``WINDOW`` tokens and NULL texts match nothing.  Repeated rows
    give each passage once.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "leaks")
    benchmark.dropDuplicates(["item_id"]).select("item_id", "text").write.parquet(f"{work}/texts")
    texts = spark.read.parquet(f"{work}/texts")
    lowered = texts.withColumn("text", F.lower("text"))
    windows(texts, "item_id").unionAll(windows(lowered, "item_id")).distinct().write.parquet(f"{work}/items")
    wanted = spark.read.parquet(f"{work}/items").select(F.col("id").alias("item_id"), F.col("place").alias("item_place"), "h")
    if wanted.count() <= MAX_BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)
    (windows(docs, "doc_id").join(wanted, "h")
     .select(F.col("id").alias("doc_id"), "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
     .distinct().write.parquet(f"{work}/diagonals"))
    _aligned(spark.read.parquet(f"{work}/diagonals"), docs, texts).write.parquet(f"{work}/aligned")
    return _passages(spark.read.parquet(f"{work}/aligned"), min_tokens)


def _aligned(diagonals: DataFrame, docs: DataFrame, items: DataFrame) -> DataFrame:
    """The token pairs along each diagonal: whether they are ``equal``, and how many pairs up
    to each one do not match (``gaps``) or differ (``edits``)."""
    first = F.greatest("shift", F.lit(0))
    size = F.size("item_values")
    items = items.select("item_id", template(F.col("text")).alias("item_kinds"), tokens(F.col("text")).alias("item_values"))
    pairs = F.arrays_zip(F.slice("item_kinds", first - F.col("shift") + 1, size).alias("item_kind"),
                         F.slice("item_values", first - F.col("shift") + 1, size).alias("item"),
                         F.slice(template(F.col("text")), first + 1, size).alias("doc_kind"),
                         F.slice(tokens(F.col("text")), first + 1, size).alias("doc"))
    rows = (diagonals.join(docs.select("doc_id", "text"), "doc_id").join(items, "item_id")
            .select("doc_id", "item_id", size.alias("item_tokens"), first.alias("first"),
                    F.monotonically_increasing_id().alias("diagonal"), pairs.alias("pairs"))
            .select("doc_id", "item_id", "item_tokens", "first", "diagonal", F.posexplode("pairs").alias("i", "t"))
            .select("*", "t.*").drop("t"))
    equal = F.coalesce(F.col("item") == F.col("doc"), F.lit(False))
    alike = equal | F.coalesce(F.col("item_kind") == F.col("doc_kind"), F.lit(False))
    so_far = Window.partitionBy("diagonal").orderBy("i")
    return (rows.select("diagonal", "doc_id", "item_id", "item_tokens", (F.col("first") + F.col("i")).alias("place"), "i",
                        "item", "doc", is_slot(F.col("item_kind")).alias("slot"), (F.col("item_kind") == NAME).alias("name"), equal.alias("equal"), alike.alias("alike"))
            .withColumn("gaps", F.sum((~F.col("alike")).cast("int")).over(so_far))
            .withColumn("edits", F.sum((~F.col("equal")).cast("int")).over(so_far))
            .where("alike"))


def _passages(aligned: DataFrame, min_tokens: int) -> DataFrame:
    """Stretches that are verbatim or a consistent rewrite, and the verbatim parts of all others."""
    keys = ["diagonal", "doc_id", "item_id", "item_tokens", "gaps"]
    needed = F.least(F.lit(min_tokens), "item_tokens")
    long_enough = F.col("n_tokens") >= needed
    measures = [F.min("place").alias("start"), F.count("*").cast("int").alias("n_tokens")]
    pair = F.struct("item", "doc", "name")
    stretches = aligned.groupBy(*keys).agg(*measures, F.collect_set(F.when(F.col("slot"), pair)).alias("slots"),
                                           F.collect_set(F.when(~F.col("slot"), F.col("item"))).alias("literals")).where(long_enough)

    def unique(pairs: Column, side: str) -> Column:
        return F.size(pairs) == F.size(F.array_distinct(F.transform(pairs, lambda x: x[side])))

    changed = F.size(F.filter("slots", lambda x: x["item"] != x["doc"]))
    worded = F.size("literals") * WINDOW >= needed * MIN_LITERALS
    rewrite = worded & unique(F.col("slots"), "item") & unique(F.filter("slots", lambda x: x["name"]), "doc")
    stretches = stretches.withColumn("n_changed", changed).withColumn("whole", (changed == 0) | rewrite)
    verbatim = (aligned.where("equal").join(stretches.where("NOT whole").select("diagonal", "gaps"), ["diagonal", "gaps"], "left_semi")
                .groupBy(*keys, "edits").agg(*measures).where(long_enough).withColumn("n_changed", F.lit(0)))
    columns = ["doc_id", "item_id", "start", "n_tokens", (F.col("n_tokens") / F.col("item_tokens")).alias("coverage"), "n_changed"]
    return stretches.where("whole").select(columns).unionAll(verbatim.select(columns)).distinct()
