"""Reports on the feed service's fetches: failures, their history, late and edited records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.schema import FIELD_NAMES
from daybook.sources.fetches import DAY_KEY, FETCH_KEY, defining_fetches


def source_error_guard(summary: DataFrame) -> DataFrame:
    """Fetches that must not land, with reason 'error' (and its text) or 'incomplete'."""
    return summary.where(~F.col("good")).select(*FETCH_KEY, "reason", "error")


def fetch_audit(summary: DataFrame, records_per_page: DataFrame, responses: DataFrame) -> DataFrame:
    """Every fetch: pages, records, good, used (defines its day), first/last fetched_at.

    ``records_per_page`` holds (response_id, n) counts of record rows per page.
    """
    recs = (responses.select("response_id", *FETCH_KEY)
            .join(records_per_page, "response_id", "left")
            .groupBy(*FETCH_KEY).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("records")))
    used = defining_fetches(summary).withColumn("used", F.lit(True))
    return (summary.join(recs, FETCH_KEY, "left").join(used, FETCH_KEY, "left")
            .select(*FETCH_KEY, F.col("pages").cast("long").alias("pages"),
                    F.coalesce("records", F.lit(0)).cast("long").alias("records"), "good",
                    F.coalesce("used", F.lit(False)).alias("used"),
                    "first_fetched_at", "last_fetched_at"))


def earliest_and_latest_good(summary: DataFrame) -> DataFrame:
    """Per (workspace, feed, dt): run ids of its earliest and latest good fetch."""
    order = F.struct("first_page_fetched_at", "run_id")
    return (summary.where("good").groupBy(*DAY_KEY)
            .agg(F.min_by("run_id", order).alias("first_run"), F.max_by("run_id", order).alias("last_run")))


def late_arrivals(good_records: DataFrame, summary: DataFrame) -> DataFrame:
    """Records of the latest good fetch of a day that its earliest good fetch lacked.

    ``good_records`` holds records of good fetches with the fetch key.
    """
    ends = earliest_and_latest_good(summary).where(F.col("first_run") != F.col("last_run"))
    recs = good_records.select(*FETCH_KEY, "record_id", "record_created")
    latest = (recs.join(ends.withColumnRenamed("last_run", "run_id"), FETCH_KEY, "left_semi")
              .groupBy(*DAY_KEY, "record_id").agg(F.max("record_created").alias("record_created")))
    earliest = (recs.join(ends.withColumnRenamed("first_run", "run_id"), FETCH_KEY, "left_semi")
                .select(*DAY_KEY, "record_id"))
    late = latest.join(earliest, [*DAY_KEY, "record_id"], "left_anti")
    day_end = F.timestamp_add("DAY", F.lit(1), F.col("dt").cast("timestamp_ntz"))
    lag = F.timestamp_diff("MICROSECOND", day_end, F.col("record_created")) / F.lit(3_600_000_000.0)
    return late.select(*DAY_KEY, "record_id", "record_created", lag.cast("double").alias("lag_hours"))


def record_edits(good_records: DataFrame, summary: DataFrame, fields: list[str] = FIELD_NAMES) -> DataFrame:
    """Field values of a record that differ between its earliest and latest good fetch."""
    fetch_time = summary.where("good").select(*FETCH_KEY, "first_page_fetched_at")
    recs = good_records.join(fetch_time, FETCH_KEY, "inner")
    order = F.struct("first_page_fetched_at", "run_id")
    values = F.struct(*[F.col(f) for f in fields])
    ends = recs.groupBy(*DAY_KEY, "record_id").agg(
        F.min_by(values, order).alias("_first"), F.max_by(values, order).alias("_last"))
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("field"),
                                         F.col("_first").getField(f).alias("first_value"),
                                         F.col("_last").getField(f).alias("last_value")) for f in fields]))
    return (ends.select(*DAY_KEY, "record_id", pairs.alias("_p"))
            .select(*DAY_KEY, "record_id", "_p.field", "_p.first_value", "_p.last_value")
            .where(~F.col("first_value").eqNullSafe(F.col("last_value"))))


def fetch_latency(summary: DataFrame, runs: DataFrame) -> DataFrame:
    """Per (workspace, feed, dt): fetches tried and failed, and the defining fetch's run
    kind and its delay in hours after the day ended (NULL when no fetch was good)."""
    tried = summary.groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if(~F.col("good")).alias("failed"))
    chosen = defining_fetches(summary).join(summary.select(*FETCH_KEY, "first_page_fetched_at"), FETCH_KEY)
    day_end = F.timestamp_add("DAY", F.lit(1), F.col("dt").cast("timestamp_ntz"))
    delay = F.timestamp_diff("MICROSECOND", day_end, F.col("first_page_fetched_at")) / F.lit(3_600_000_000.0)
    return (tried.join(chosen, DAY_KEY, "left").join(runs.select("run_id", "kind"), "run_id", "left")
            .select(*DAY_KEY, "fetches", "failed", F.col("run_id").alias("defining_run_id"),
                    F.col("kind").alias("defining_kind"), delay.cast("double").alias("delay_hours")))
