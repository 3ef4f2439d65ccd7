"""Data-quality gates.

Every gate first builds a report DataFrame ``(..., observed, passed)`` whose rows are
counts computed on the cluster; only those few rows reach the driver.  ``assert_passed``
turns a report into a hard stop, raising ``GateFailed`` before any table changes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.history import longest_string
from daybook.schema import MAX_STRING_LENGTH


class GateFailed(ValueError):
    """A data-quality gate did not pass; ``rows`` holds the failing report rows."""

    def __init__(self, gate: str, rows: list):
        self.gate = gate
        self.rows = rows
        super().__init__(f"gate {gate} failed: {rows}")


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per listed table: ``table_name``, ``row_count`` (repeats counted)."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), F.col("row_count").cast("long"))
                   for name, df in tables.items()])


def nonempty_report(subjects: Mapping[str, DataFrame]) -> DataFrame:
    """One row per subject: ``subject``, ``observed`` row count, ``passed`` when > 0."""
    counts = count_rows(subjects)
    return counts.select(F.col("table_name").alias("subject"), F.col("row_count").alias("observed"),
                         (F.col("row_count") > 0).alias("passed"))


def assert_passed(report: DataFrame, gate: str, allow_empty: bool = False,
                  fatal_checks: Sequence[str] | None = None) -> DataFrame:
    """Raise ``GateFailed`` when a report row failed; return the report otherwise.

    With ``allow_empty`` an emptiness gate never fails.  ``fatal_checks`` limits the
    stop to rows whose ``check`` column is listed (other failures are reported only).
    """
    if allow_empty:
        return report
    failed = report.where(~F.col("passed"))
    if fatal_checks is not None:
        failed = failed.where(F.col("check").isin(list(fatal_checks)))
    rows = failed.limit(20).collect()
    if rows:
        raise GateFailed(gate, [r.asDict() for r in rows])
    return report


def query_returns_rows(spark: SparkSession, sql: str, args: Mapping | None = None) -> DataFrame:
    """Report whether a caller's query returns at least one row, never fetching its rows."""
    df = spark.sql(sql, args=dict(args) if args else None)
    n = df.limit(1).count()
    return spark.createDataFrame([(sql, int(n), n > 0)], "query string, observed long, passed boolean")


def increment_loaded_report(target: DataFrame, increment: DataFrame) -> DataFrame:
    """'any' and 'all' rows: distinct staged ids, how many are in the target, passed."""
    staged = increment.select("id").where(F.col("id").isNotNull()).distinct()
    present = target.select("id").where(F.col("id").isNotNull()).distinct().withColumn("_found", F.lit(1))
    counts = staged.join(present, "id", "left").agg(
        F.count(F.lit(1)).alias("staged_ids"), F.count("_found").alias("found_ids"))
    return counts.select(F.explode(F.array(F.lit("any"), F.lit("all"))).alias("mode"),
                         "staged_ids", "found_ids").select(
        "mode", "staged_ids", "found_ids",
        F.when(F.col("mode") == "any", F.col("found_ids") > 0)
         .otherwise(F.col("found_ids") == F.col("staged_ids")).alias("passed"))


def _check_rows(df: DataFrame, key: str, checks: dict) -> DataFrame:
    stacked = F.explode(F.array(*[F.struct(F.lit(name).alias("check"), F.col(name).cast("long").alias("observed"))
                                  for name in checks]))
    return (df.select(key, stacked.alias("_c"))
            .select(key, "_c.check", "_c.observed")
            .withColumn("passed", F.col("observed") == 0))


def column_contract_report(rows: DataFrame, key: str = "dt") -> DataFrame:
    """Per ``key`` value: null_id, too_long and repeated_id counts (passed when 0).

    One pass: rows are reduced per (key, id), then per key, both combining map-side.
    """
    per_id = rows.groupBy(key, "id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(longest_string() > MAX_STRING_LENGTH).alias("_long"))
    per_key = per_id.groupBy(key).agg(
        F.sum(F.when(F.col("id").isNull(), F.col("_n")).otherwise(0)).alias("null_id"),
        F.sum("_long").alias("too_long"),
        F.count_if(F.col("id").isNotNull() & (F.col("_n") > 1)).alias("repeated_id"))
    return _check_rows(per_key, key, {"null_id": 1, "too_long": 1, "repeated_id": 1})


CONTRACT_FATAL = ("null_id", "too_long")


def quality_report_one_pass(classified: DataFrame, days: list[str]) -> DataFrame:
    """Per data day and check: staged_rows (passes when > 0), bad_records, null_id,
    too_long, out_of_day and repeated_id (pass when 0), from one pass over classified
    records (``classify_all``).

    Counts are first reduced per (dt, id) and then per dt, both combining map-side, so
    the payloads are parsed once and a frequent id is reduced before any shuffle.
    """
    spark = classified.sparkSession
    good = F.col("reason").isNull()
    start = F.col("dt").cast("timestamp_ntz")
    end = F.timestamp_add("DAY", F.lit(1), start)
    out_of_day = F.col("created_at").isNull() | (F.col("created_at") < start) | (F.col("created_at") >= end)
    per_id = classified.groupBy("dt", "id").agg(
        F.count_if(good).alias("_good"),
        F.count_if(~good).alias("_bad"),
        F.count_if(good & (longest_string() > MAX_STRING_LENGTH)).alias("_long"),
        F.count_if(good & out_of_day).alias("_out"))
    per_day = per_id.groupBy("dt").agg(
        F.sum("_good").alias("staged_rows"),
        F.sum("_bad").alias("bad_records"),
        F.sum(F.when(F.col("id").isNull(), F.col("_good")).otherwise(0)).alias("null_id"),
        F.sum("_long").alias("too_long"),
        F.sum("_out").alias("out_of_day"),
        F.count_if(F.col("id").isNotNull() & (F.col("_good") > 1)).alias("repeated_id"))
    day_frame = spark.createDataFrame([(d,) for d in days], "d string").select(F.col("d").cast("date").alias("dt"))
    names = ["staged_rows", "bad_records", "null_id", "too_long", "out_of_day", "repeated_id"]
    joined = day_frame.join(per_day, "dt", "left").fillna(0, names)
    rep = _check_rows(joined, "dt", dict.fromkeys(names, 1))
    return rep.withColumn("passed", F.when(F.col("check") == "staged_rows", F.col("observed") > 0)
                          .otherwise(F.col("observed") == 0))
