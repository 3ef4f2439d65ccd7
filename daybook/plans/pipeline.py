"""The daily load, step by step, and the jobs built from those steps.

Steps: land a run's good fetches in the raw zone; process landed records into the
processed zone and quarantine; stage one day; admit and load it into the event table
(replacing its partition); check the load; rebuild event_sequence.  Every gate runs
before the table it protects is written, and every write replaces whole partitions, so
any step can be rerun after a failure or a lost executor.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.operators import quality
from daybook.operators.history import admit_increment, stamp
from daybook.operators.transform import classify_all, quarantine_of
from daybook.plans.links import write_sequence
from daybook.plans.store import (
    EventStore, days_between, read_event, read_or_empty, read_processed, read_staging, write_partitions,
)
from daybook.schema import APP_FEED, EVENT_NAMES, WEB_FEED
from daybook.session import load_time_literal, new_work_dir
from daybook.sources.fetches import FETCH_KEY, fetch_summary, landed_records, read_responses, records_of_fetches
from daybook.sources.raw_zone import envelopes, scan_raw, write_envelopes

FEEDS = (APP_FEED, WEB_FEED)


# --- landing ---------------------------------------------------------------------------

def land_fetches(spark: SparkSession, root: str, store: EventStore, fetches: DataFrame,
                 responses: DataFrame) -> None:
    """Write the envelopes of the given (good) fetches, replacing their raw partitions."""
    pages = responses.join(fetches.select(*FETCH_KEY), FETCH_KEY, "left_semi")
    records = records_of_fetches(spark, root, fetches, responses, FEEDS,
                                 pages=pages.select("response_id", *FETCH_KEY))
    write_envelopes(envelopes(pages, records), store.raw)
    note_landing(store, pages.select("dt"))


def note_landing(store: EventStore, days: DataFrame) -> None:
    """Add one row, in a file of its own, for each landed day; the catch-up stream reads them.

    Written once the raw zone holds the whole day.  Landing names sort by time.
    """
    landing = f"{_dt.datetime.now(_dt.timezone.utc).isoformat()}-{uuid.uuid4().hex[:8]}"
    (days.select("dt").distinct().coalesce(1).withColumn("landing", F.lit(landing))
     .write.mode("append").partitionBy("dt").parquet(store.landed))


def land_run(spark: SparkSession, root: str, store: EventStore, run_id: int) -> str:
    """Land one run's fetches; stop before writing anything if one is not good.

    Returns the run's data day.
    """
    responses = read_responses(spark, root).where(F.col("run_id") == run_id)
    # One small collect: the run's fetches (a handful per workspace and feed).
    fetches = fetch_summary(responses).select(*FETCH_KEY, "good", "reason", "error").collect()
    bad = [r.asDict() for r in fetches if not r["good"]]
    if bad or not fetches:
        raise quality.GateFailed("source_error_guard", bad or [{"run_id": run_id, "reason": "no fetch"}])
    days = {str(r["dt"]) for r in fetches}
    if len(days) != 1:
        raise ValueError(f"run {run_id} fetched several days: {sorted(days)}")
    chosen = spark.createDataFrame([tuple(r[k] for k in FETCH_KEY) for r in fetches],
                                   responses.select(*FETCH_KEY).schema)
    land_fetches(spark, root, store, chosen, responses)
    return days.pop()


def land_defining_fetches(spark: SparkSession, root: str, store: EventStore,
                          days: Sequence[str] | None = None) -> None:
    """Land, for every (workspace, feed, dt), its defining fetch: the end state of
    replaying all runs, written in one job."""
    from daybook.sources.fetches import defining_fetches
    responses = read_responses(spark, root, days)
    chosen = defining_fetches(fetch_summary(responses))
    land_fetches(spark, root, store, chosen, responses)


# --- processing ------------------------------------------------------------------------

def process_days(store: EventStore, records: DataFrame, days: Sequence[str]) -> None:
    """Typed events to the processed zone and bad records to the quarantine.

    Only the ``days`` partitions are replaced; a processed day without rows is cleared.
    Records are parsed once: the classified rows are stored in the shared folder, which both
    writes read.
    """
    spark = records.sparkSession
    path = f"{new_work_dir(spark, 'classified')}/records"
    classify_all(records).write.parquet(path, compression="zstd")
    classified = spark.read.parquet(path)
    good = classified.where(F.col("reason").isNull()).select(*EVENT_NAMES, "dt")
    write_partitions(good, store.processed, "dt", days)
    write_partitions(quarantine_of(classified), store.quarantine, "dt", days)


def stage_day(spark: SparkSession, store: EventStore, day: str, allow_empty: bool = False) -> DataFrame:
    """Overwrite the staging table with one processed day; fail if it is empty."""
    read_processed(spark, store, [day]).select(*EVENT_NAMES).write.mode("overwrite").parquet(store.staging)
    report = quality.nonempty_report({f"event_inc {day}": read_staging(spark, store)})
    return quality.assert_passed(report, "check_tables_nonempty", allow_empty=allow_empty)


# --- loading ---------------------------------------------------------------------------

def load_increment(spark: SparkSession, store: EventStore, increment: DataFrame, days: Sequence[str],
                   load_time: Column, day_col: Column | None = None, fixed_day: str | None = None,
                   strict: bool = False) -> DataFrame:
    """Admit increment rows and replace the ``days`` partitions of the event table.

    Rows with a NULL id, an over-long string or a time outside their day are written to
    ``rejected`` with their reason.  The column contract is checked on all increment rows
    before anything is written.  With ``strict``, NULL ids and over-long strings stop the load
    and leave the table as it was.  Repeated ids are reported and kept.  Returns the contract
    report.
    """
    day = F.lit(fixed_day).cast("date") if fixed_day is not None else day_col
    inc = increment.withColumn("_day", day)
    accepted, rejected = admit_increment(inc, F.col("_day"), keep=("_day",))
    report = quality.column_contract_report(inc.withColumnRenamed("_day", "day"), key="day")
    # The report has three rows per loaded day, so it is collected once and reused.
    rows = report.collect()
    failed = [r.asDict() for r in rows if not r["passed"] and r["check"] in quality.CONTRACT_FATAL]
    if failed and strict:
        raise quality.GateFailed("enforce_column_contract", failed)
    report = spark.createDataFrame(rows, report.schema)
    # Keep the report (repeated ids included) beside the tables, one partition per day.
    write_partitions(report.withColumn("reported_at", load_time), store.path("reports/column_contract"), "day", days,
                     present={r["day"] for r in rows})
    stamped = stamp(accepted, load_time, F.col("_day"))
    write_partitions(rejected.withColumnRenamed("_day", "day"), store.rejected, "day", days)
    write_partitions(stamped, store.event, "event_date", days)
    return report


def loaded_check(spark: SparkSession, store: EventStore, day: str, mode: str = "all") -> DataFrame:
    """Every admitted staged id (``all``) or any of them (``any``) is in the event table."""
    staged, _ = admit_increment(read_staging(spark, store), day)
    report = quality.increment_loaded_report(read_event(spark, store), staged).where(F.col("mode") == mode)
    return quality.assert_passed(report, "check_increment_loaded")


def rebuild_sequence(spark: SparkSession, store: EventStore, load_time: Column) -> None:
    """Overwrite event_sequence from the whole event table; fail first if it would be empty."""
    write_sequence(spark, store, read_event(spark, store), load_time)


# --- jobs ------------------------------------------------------------------------------

def run_daily(spark: SparkSession, root: str, store: EventStore, run_id: int,
              load_time: Column | None = None, strict: bool = False) -> str:
    """One scheduled run end to end; stops at the first failed step.  Returns the day.

    With ``strict``, rows that break the column contract stop the load instead of being set aside.
    """
    load_time = load_time if load_time is not None else load_time_literal()
    day = land_run(spark, root, store, run_id)
    records = scan_raw(spark, store.raw, [day], run_id=run_id)
    process_days(store, records, [day])
    stage_day(spark, store, day, allow_empty=False)
    load_increment(spark, store, read_staging(spark, store), [day], load_time, fixed_day=day, strict=strict)
    loaded_check(spark, store, day, mode="all")
    rebuild_sequence(spark, store, load_time)
    return day


def backfill(spark: SparkSession, root: str, store: EventStore, start: str, end: str,
             load_time: Column | None = None, days: Sequence[str] | None = None,
             rebuild: bool = True, days_at_once: int = 8) -> list[str]:
    """Load every day of [start, end], then rebuild the sequence once.

    Each day comes from its defining fetches.  All records are processed in one job; then
    ``days_at_once`` days at a time are loaded and marked as done, so that a stopped backfill
    resumes after the last group.  Days whose records are all empty clear their partition.
    """
    load_time = load_time if load_time is not None else load_time_literal()
    days = list(days) if days is not None else days_between(start, end)
    process_days(store, landed_records(spark, root, days), days)
    for at in range(0, len(days), days_at_once):
        publish_days(spark, store, days[at:at + days_at_once], load_time)
    if rebuild:
        rebuild_sequence(spark, store, load_time)
    return days


DAY_STATES = T.StructType([T.StructField("state", T.StringType()), T.StructField("landing", T.StringType()), T.StructField("day", T.DateType())])


def publish_days(spark: SparkSession, store: EventStore, days: Sequence[str], load_time: Column,
                 landings: Mapping[str, str] | None = None) -> None:
    """Load processed days into the event table and mark them done; until then they count as
    unfinished, also if they were done before.  ``landings`` names the landing each day comes from."""
    mark_days(spark, store, days, "loading", landings)
    load_increment(spark, store, read_processed(spark, store, days), days, load_time, day_col=F.col("dt"))
    mark_days(spark, store, days, "done", landings)


def mark_days(spark: SparkSession, store: EventStore, days: Sequence[str], state: str, landings: Mapping[str, str] | None = None) -> None:
    """Record the state of some days (one small partition per day)."""
    rows = [(state, (landings or {}).get(d), _dt.date.fromisoformat(d)) for d in days]
    write_partitions(spark.createDataFrame(rows, DAY_STATES).coalesce(1), f"{store.state}/days", "day")


def done_days(spark: SparkSession, store: EventStore) -> dict[str, str | None]:
    """The fully loaded days and the landing each was loaded from, if known."""
    states = read_or_empty(spark, f"{store.state}/days", DAY_STATES).where("state = 'done'")
    return {str(r["day"]): r["landing"] for r in states.collect()}


def resume_backfill(spark: SparkSession, root: str, store: EventStore, start: str, end: str,
                    load_time: Column | None = None) -> list[str]:
    """Finish a stopped backfill: load every day that is not marked done, then rebuild.

    A half-written day is not done, so its partition is replaced in full.
    """
    done = done_days(spark, store)
    todo = [d for d in days_between(start, end) if d not in done]
    load_time = load_time if load_time is not None else load_time_literal()
    if todo:
        backfill(spark, root, store, start, end, load_time, days=todo, rebuild=False)
    rebuild_sequence(spark, store, load_time)
    return todo


def land_source_pages(spark: SparkSession, store: EventStore, pages: DataFrame) -> None:
    """Land pages read with the ``feed_pages`` data source.

    The pages are fetched once and kept in the shared folder.  Any page carrying an error
    fails the landing before the raw zone is written; otherwise each page body is written as
    one envelope line, replacing the raw partitions of its workspace, feed and day.
    """
    path = f"{new_work_dir(spark, 'pages')}/pages"
    pages.write.parquet(path, compression="zstd")
    answers = spark.read.schema(pages.schema).parquet(path)
    error = F.get_json_object("body", "$.error")
    errors = answers.where(error.isNotNull()).select("workspace", "feed", "dt", "page", error.alias("error")).limit(20).collect()
    if errors:
        raise quality.GateFailed("source_error_guard", [r.asDict() for r in errors])
    write_envelopes(answers.select(F.col("body").alias("value"), "dt", "feed", "workspace"), store.raw)
    note_landing(store, answers)


def load_from_source(spark: SparkSession, store: EventStore, pages: DataFrame, days: Sequence[str],
                     load_time: Column | None = None) -> None:
    """Fetch, guard, land, process and load ``days`` from the feed service, then rebuild the sequence.

    ``pages`` comes from ``fetch_pages`` for the same days.  An error answer, "not found"
    included, stops the load before anything is landed.
    """
    load_time = load_time if load_time is not None else load_time_literal()
    land_source_pages(spark, store, pages)
    process_days(store, scan_raw(spark, store.raw, days), days)
    publish_days(spark, store, days, load_time)
    rebuild_sequence(spark, store, load_time)
