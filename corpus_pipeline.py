"""Prepare the ``documents`` table for training: clean, deduplicate, decontaminate, remove
secrets and pack.

Each stage takes (spark, docs, root) and returns a DataFrame that is written as Parquet and
read back for the next one.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import decontamination, packing, quality_rules, secret_scan, simhash
from daybook.llm.queries import SPECIAL_TOKENS, rank_file
from daybook.session import new_work_dir
from daybook.sources.tables import read_table


def with_text(columns: list[str], text: Column) -> list[Column]:
    """The columns of a row struct with a new text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return [new.get(c, F.col(f"row.`{c}`")).alias(c) for c in columns]


def clean_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop navigation, boilerplate and broken lines, and documents that fail."""
    kept = quality_rules.kept_rows(quality_rules.apply_rules(docs))
    return kept.select(with_text(docs.columns, F.col("clean_text")))


def numbered_rows(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a unique number, and its column's name; a doc_id may be NULL or repeated.

    A row's number is that of its file and its place there, so it stays the same however often and
    wherever the rows are read, and no text is copied.  Rows that do not come from files are stored first.
    """
    number = "_row"
    while number in docs.columns:
        number += "_"
    file, place = F.col("_metadata.file_path").alias(f"{number}file"), F.col("_metadata.row_index").alias(f"{number}place")
    try:
        placed = docs.select("*", file, place)
    except AnalysisException:
        path = f"{new_work_dir(spark, 'rows')}/docs"
        docs.write.parquet(path)
        placed = spark.read.parquet(path).select("*", file, place)
    # One row for each input file, of which the scan already holds a list.
    files = sorted(r[0] for r in placed.select(f"{number}file").distinct().collect())
    numbers = spark.createDataFrame([(f, k << 40) for k, f in enumerate(files)], f"{number}file string, {number}first bigint")
    return placed.join(F.broadcast(numbers), f"{number}file").select(
        *[F.col(f"`{c}`") for c in docs.columns], (F.col(f"{number}first") + F.col(f"{number}place")).alias(number)), number


def without(spark: SparkSession, rows: DataFrame, dropped: DataFrame, number: str) -> DataFrame:
    """``rows`` but those in ``dropped``, whose numbers are stored first: with their size known, Spark
    broadcasts them while they are few, and shuffles texts only beyond that."""
    path = f"{new_work_dir(spark, 'dropped')}/rows"
    dropped.select(number).distinct().write.parquet(path)
    return rows.join(spark.read.parquet(path), number, "left_anti").drop(number)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of every near-duplicate group: that of the smallest doc_id, if it has any."""
    rows, number = numbered_rows(spark, docs)
    groups = simhash.near_duplicate_groups(rows.select(F.col(number).alias("doc_id"), "text"))
    members = (groups.select(F.col("doc_id").alias(number), "component_id").join(rows.select(number, "doc_id"), number)
               .select("component_id", F.struct(F.col("doc_id").isNull(), "doc_id", number).alias("member")))
    first = members.groupBy("component_id").agg(F.min("member").alias("first"), F.count("*").alias("n")).where("n > 1")
    others = members.join(first, "component_id").where("member != first").select(f"member.{number}")
    return without(spark, rows, others, number)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows, number = numbered_rows(spark, docs)
    leaks = decontamination.find_leaks(rows.select(F.col(number).alias("doc_id"), "text"),
                                       read_table(spark, root, "benchmark", ["item_id", "text"]))
    return without(spark, rows, leaks.select(F.col("doc_id").alias(number)), number)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets inside texts; every document stays."""
    found = secret_scan.scan(docs)
    return found.select(with_text(docs.columns, secret_scan.redact(F.col("row.text"), F.col("spans"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every document in training sequences of 1024 tokens."""
    return packing.pack_documents(docs, rank_file(), length=1024, end_id=2, special=SPECIAL_TOKENS)


STAGES = [
    ("clean lines", clean_lines),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("redact secrets", redact_secrets),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared folder."""
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{work}/{k}")
        docs = spark.read.parquet(f"{work}/{k}")
    return docs
