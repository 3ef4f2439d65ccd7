"""Ready-to-run jobs over one data folder: each takes ``(spark, root)`` and returns a
DataFrame.

``root`` holds the service's tables (``app_records``, ``web_records``,
``feed_responses``, ``run_log``, ``feeds``) and the existing event history
(``event_history``).  Jobs that load tables build a fresh store under the session's
shared folder (``spark.checkpoint.dir``), seed its event table from the history, run
the load, and return the written table read back.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.dates import data_day, dt_key, window_end, window_start
from daybook.functions.payloads import has_kind, is_object, parse_payload, present_at, read_key
from daybook.functions.records_json import record_json
from daybook.functions.timestamps import event_time_readable, parse_event_time
from daybook.operators import analytics, audit, journeys, quality
from daybook.operators import history as hist
from daybook.operators.chains import event_position as chain_event_position
from daybook.operators.chains import event_sequence as chain_event_sequence
from daybook.operators.chains import lag_previous_event as chain_lag
from daybook.operators.chains import lead_next_event as chain_lead
from daybook.operators.components import device_user_components as components_of
from daybook.operators.discovery import discover_payload_keys as discover_keys
from daybook.operators.experiments import experiment_results as results_of
from daybook.operators.heavy_hitters import heavy_hitters
from daybook.operators.linked_list import rank_chains
from daybook.operators.model import next_event_type_model as fit_next_type
from daybook.operators.pseudonyms import share_safe
from daybook.operators.tracing import carried_records, trace_records as fates_of
from daybook.operators.transform import (
    classify_all, classify_records, feed_specs_from_table, process_records, to_event_frame, typed_events,
    union_feeds as stack_feeds,
)
from daybook.plans import catalog, erasure, pipeline, sql_steps
from daybook.plans.links import relink_days, write_sequence
from daybook.plans.replay import replay_runs
from daybook.plans.store import (
    EventStore, days_between, read_event, read_processed, read_sequence, read_staging, seed_event_table,
    write_partitions,
)
from daybook.schema import APP_FEED, APP_SPEC, EVENT_NAMES, FEED_SPECS, SEQUENCE_NAMES, TABLE_NAMES, WEB_FEED
from daybook.session import load_time_literal, new_work_dir
from daybook.sources.fetches import (
    FETCH_KEY, fetch_summary, landed_records, read_responses, records_of_fetches,
)
from daybook.sources.raw_zone import scan_raw
from daybook.sources.tables import RECORD_TABLES, read_table

# The data days the feed schedule covers.
FIRST_DAY = "2021-05-01"
LAST_DAY = "2021-05-31"


def event_history(spark: SparkSession, root: str) -> DataFrame:
    """The existing event table the loads start from."""
    return read_table(spark, root, "event_history").select(*TABLE_NAMES)


def fresh_store(spark: SparkSession, root: str, label: str, seed: bool = True) -> EventStore:
    store = EventStore(new_work_dir(spark, label))
    if seed:
        seed_event_table(store, event_history(spark, root))
    return store


def specs(spark: SparkSession, root: str):
    return feed_specs_from_table(read_table(spark, root, "feeds"))


def increment_of(spark: SparkSession, root: str, day: str) -> DataFrame:
    """process_events rows of one data day, from the landed records.

    Only that day's records are parsed, once, and stored in the shared folder: a load reads its
    increment several times.  Choosing good records in the same plan would parse those of all days,
    since Spark moves that filter ahead of the join that picks the day's pages.
    """
    path = f"{new_work_dir(spark, 'increment')}/records"
    classify_all(landed_records(spark, root, [day]), specs(spark, root)).write.parquet(path, compression="zstd")
    return to_event_frame(spark.read.parquet(path).where("reason IS NULL"))


# --- transform -------------------------------------------------------------------------

def transform_app_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed app events (15 columns and dt) from each day's defining app fetches; bad records left out."""
    spec = specs(spark, root)[APP_FEED]
    recs = landed_records(spark, root, feeds=[APP_FEED])
    return typed_events(classify_records(recs, spec), spec)


def transform_web_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed web events (15 columns and dt) from each day's defining web fetches; bad records left out."""
    spec = specs(spark, root)[WEB_FEED]
    recs = landed_records(spark, root, feeds=[WEB_FEED])
    return typed_events(classify_records(recs, spec), spec)


def union_feeds(spark: SparkSession, root: str) -> DataFrame:
    """App and web events stacked by name into the 22 event columns plus dt, duplicates kept."""
    return stack_feeds([transform_app_events(spark, root), transform_web_events(spark, root)])


def parse_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Every record's event-time text with its UTC instant and whether it is readable."""
    parts = []
    for feed in (APP_FEED, WEB_FEED):
        recs = read_table(spark, root, RECORD_TABLES[feed], ["record_id", "response_id", "CREATED_AT"])
        parts.append(recs.select(F.lit(feed).alias("feed"), "record_id", "response_id",
                                 F.col("CREATED_AT").alias("created_at_text"),
                                 parse_event_time(F.col("CREATED_AT")).alias("created_at"),
                                 event_time_readable(F.col("CREATED_AT")).alias("readable")))
    return parts[0].union(parts[1])


def parse_json_payload(spark: SparkSession, root: str) -> DataFrame:
    """Every app record's payload status (absent, malformed, mistyped, ok) and its five typed keys."""
    spec = APP_SPEC
    recs = read_table(spark, root, "app_records", ["record_id", "response_id", "EVENT_PROPERTIES"])
    v = parse_payload(F.col("EVENT_PROPERTIES"))
    parsed = recs.select("record_id", "response_id", "EVENT_PROPERTIES", v.alias("_v"))
    vv = F.col("_v")
    mistyped = F.lit(False)
    for path, dtype in spec.payload_keys.items():
        if dtype.simpleString() in ("bigint", "boolean"):
            mistyped = mistyped | (present_at(vv, path) & ~has_kind(vv, path, dtype))
    status = (F.when(F.col("EVENT_PROPERTIES").isNull(), "absent")
              .when(~F.coalesce(is_object(vv), F.lit(False)), "malformed")
              .when(mistyped, "mistyped").otherwise("ok"))
    cols = [F.when(F.col("status") == "ok", read_key(vv, p, t, F.col("EVENT_PROPERTIES"))).cast(t).alias(spec.column_for(p))
            for p, t in spec.payload_keys.items()]
    return parsed.withColumn("status", status).select("record_id", "response_id", "status", *cols)


def normalize_column_names(spark: SparkSession, root: str) -> DataFrame:
    """Source field and prefixed payload-key names mapped to event columns, with collisions."""
    rows = []
    for feed, table in RECORD_TABLES.items():
        for c in read_table(spark, root, table).columns:
            rows.append((feed, c))
    base = spark.createDataFrame(rows, "feed string, source_name string")
    feeds = read_table(spark, root, "feeds")
    keys = (feeds.where(F.col("allowlist").isNotNull())
            .select("feed", "prefix", F.explode("allowlist").alias("_key"))
            .select("feed", F.concat("prefix", "_key").alias("source_name")))
    names = base.unionByName(keys).distinct()
    col = F.regexp_replace(F.lower("source_name"), r"\.", "_")
    clash = F.count(F.lit(1)).over(Window.partitionBy("feed", "column_name")) > 1
    return names.withColumn("column_name", col).withColumn("collides", clash)


def process_events(spark: SparkSession, root: str) -> DataFrame:
    """Write the processed zone and quarantine for every data day; return the processed rows."""
    store = fresh_store(spark, root, "process_events", seed=False)
    days = days_between(FIRST_DAY, LAST_DAY)
    pipeline.process_days(store, landed_records(spark, root), days)
    return read_processed(spark, store)


def quarantine_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Landed records that cannot become events, with the first reason and the offending text."""
    _, bad = process_records(landed_records(spark, root), specs(spark, root))
    return bad


def serialize_events_json(spark: SparkSession, root: str) -> DataFrame:
    """Each history row encoded back into the service's record JSON."""
    return event_history(spark, root).select("id", "event_source", record_json().alias("record_json"))


def discover_payload_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every leaf key path of the landed payloads per feed: column name, value kind, rows, clashes."""
    recs = landed_records(spark, root)
    payload = F.coalesce(*[F.when(F.col("feed") == f, F.col(s.payload_field)) for f, s in FEED_SPECS.items()])
    prefixes = {f: s.prefix for f, s in FEED_SPECS.items()}
    return discover_keys(recs.select("feed", payload.alias("text")), prefixes)


# --- fetches and the raw zone -----------------------------------------------------------

def source_error_guard(spark: SparkSession, root: str) -> DataFrame:
    """Fetches that must not land: an error page, or an incomplete page chain."""
    return audit.source_error_guard(fetch_summary(read_responses(spark, root)))


def fetch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every fetch with its pages, records, goodness and whether it defines its day."""
    responses = read_responses(spark, root)
    per_page = None
    for feed in (APP_FEED, WEB_FEED):
        c = read_table(spark, root, RECORD_TABLES[feed], ["response_id"]).groupBy("response_id").agg(
            F.count(F.lit(1)).alias("n"))
        per_page = c if per_page is None else per_page.unionByName(c)
    return audit.fetch_audit(fetch_summary(responses), per_page, responses)


def good_fetch_records(spark: SparkSession, root: str):
    responses = read_responses(spark, root)
    summary = fetch_summary(responses)
    recs = records_of_fetches(spark, root, summary.where("good").select(*FETCH_KEY), responses)
    return recs, summary


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    """Records in a day's latest good fetch that its earliest good fetch lacked, with their lag."""
    recs, summary = good_fetch_records(spark, root)
    return audit.late_arrivals(recs, summary)


def record_edits(spark: SparkSession, root: str) -> DataFrame:
    """Field values of a record that changed between its earliest and latest good fetch."""
    recs, summary = good_fetch_records(spark, root)
    return audit.record_edits(recs, summary)


def land_raw_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Land every day's defining fetches as raw envelopes and read all records back."""
    store = fresh_store(spark, root, "land_raw_feeds", seed=False)
    pipeline.land_defining_fetches(spark, root, store)
    return scan_raw(spark, store.raw)


def scan_raw_json(spark: SparkSession, root: str, day: str = "2021-05-09") -> DataFrame:
    """Land the raw zone, then read one day of it with the declared envelope schema."""
    store = fresh_store(spark, root, "scan_raw_json", seed=False)
    pipeline.land_defining_fetches(spark, root, store)
    return scan_raw(spark, store.raw, [day]).drop("dt")


def run_date_window(spark: SparkSession, root: str) -> DataFrame:
    """Each run's data day, UTC window and raw-zone partition key."""
    runs = read_table(spark, root, "run_log", ["run_id", "ds"])
    return runs.select("run_id", "ds", data_day(F.col("ds")).alias("day"),
                       window_start(F.col("ds")).alias("window_start"),
                       window_end(F.col("ds")).alias("window_end"), dt_key(F.col("ds")).alias("dt_key"))


# --- filters ---------------------------------------------------------------------------

def filter_time_window(spark: SparkSession, root: str, day: str = "2021-04-27") -> DataFrame:
    """History rows of one UTC day with half-open bounds."""
    start, end = hist.day_bounds(day)
    return (event_history(spark, root).where((F.col("created_at") >= start) & (F.col("created_at") < end))
            .select("id", "created_at", "user_id", "event_source"))


def filter_time_window_exclusive(spark: SparkSession, root: str, day: str = "2021-04-27") -> DataFrame:
    """History rows of one UTC day with both bounds strict (midnight excluded)."""
    start, end = hist.day_bounds(day)
    return (event_history(spark, root).where((F.col("created_at") > start) & (F.col("created_at") < end))
            .select("id", "created_at", "user_id", "event_source"))


def filter_date_between(spark: SparkSession, root: str, start: str = "2021-04-25",
                        end: str = "2021-04-27") -> DataFrame:
    """History rows whose UTC calendar day lies in an inclusive range."""
    return (event_history(spark, root).where(hist.date_in_range(start, end))
            .select("id", "created_at", "user_id", "event_source", "event_date"))


# --- loads -----------------------------------------------------------------------------

def load_staging(spark: SparkSession, root: str, day: str = "2021-05-18") -> DataFrame:
    """Process one day and overwrite the staging table with it; return the staging table."""
    store = fresh_store(spark, root, "load_staging", seed=False)
    pipeline.process_days(store, landed_records(spark, root, [day]), [day])
    pipeline.stage_day(spark, store, day, allow_empty=False)
    return read_staging(spark, store)


def replace_day(spark: SparkSession, root: str, day: str = FIRST_DAY) -> DataFrame:
    """Load one day into a copy of the history, replacing its partition; return the event table."""
    store = fresh_store(spark, root, "replace_day")
    pipeline.process_days(store, landed_records(spark, root, [day]), [day])
    pipeline.stage_day(spark, store, day, allow_empty=True)
    pipeline.load_increment(spark, store, read_staging(spark, store), [day], load_time_literal(), fixed_day=day)
    return read_event(spark, store)


def append_increment(spark: SparkSession, root: str, day: str = FIRST_DAY) -> DataFrame:
    """A plain append: the staged day added as is, with no deletion or dedup, so loading
    the same day twice adds it twice (kept to compare against the safe replace)."""
    store = fresh_store(spark, root, "append_increment")
    rows = hist.stamp(increment_of(spark, root, day).select(*EVENT_NAMES), load_time_literal())
    rows.write.mode("append").partitionBy("event_date").parquet(store.event)
    return read_event(spark, store)


def delete_date_range(spark: SparkSession, root: str, start: str = "2021-04-28",
                      end: str = "2021-04-30") -> DataFrame:
    """Delete the rows of a day range, rewriting only the partitions that hold them."""
    store = fresh_store(spark, root, "delete_date_range")
    event = read_event(spark, store)
    touched = [r[0] for r in event.where(hist.date_in_range(start, end)).select("event_date").distinct().collect()]
    if touched:
        nulls = any(t is None for t in touched)
        dated = [t for t in touched if t is not None]
        part = F.col("event_date").isin(dated) if dated else F.lit(False)
        if nulls:
            part = part | F.col("event_date").isNull()
        kept = hist.delete_date_range(event.where(part), start, end).checkpoint()
        write_partitions(kept, store.event, "event_date", touched)
    return read_event(spark, store)


def upsert_increment(spark: SparkSession, root: str, day: str = FIRST_DAY) -> DataFrame:
    """Merge a day's loadable rows by id, rewriting only partitions with matched or new ids."""
    store = fresh_store(spark, root, "upsert_increment")
    loadable, _ = hist.admit_increment(increment_of(spark, root, day), day)
    loadable = loadable.checkpoint()
    event = read_event(spark, store)
    matched = event.join(loadable.select("id").distinct(), "id", "left_semi")
    touched = {r[0] for r in matched.select("event_date").distinct().collect()} | {
        r[0] for r in loadable.select(F.to_date("created_at")).distinct().collect()}
    dated = [t for t in touched if t is not None]
    part = F.col("event_date").isin(dated) if dated else F.lit(False)
    if None in touched:
        part = part | F.col("event_date").isNull()
    merged = hist.upsert_increment(event.where(part), loadable, load_time_literal()).checkpoint()
    write_partitions(merged, store.event, "event_date", touched)
    return read_event(spark, store)


def dedup_event_history(spark: SparkSession, root: str) -> DataFrame:
    """Keep the latest version of each id, rewriting the partitions that held copies."""
    store = fresh_store(spark, root, "dedup_event_history")
    event = read_event(spark, store)
    dup_ids = event.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("id")
    affected = event.join(dup_ids, "id", "left_semi")
    touched = [r[0] for r in affected.select("event_date").distinct().collect()]
    if touched:
        dated = [t for t in touched if t is not None]
        part = F.col("event_date").isin(dated) if dated else F.lit(False)
        if None in touched:
            part = part | F.col("event_date").isNull()
        deduped = hist.dedup_event_history(event.where(part)).checkpoint()
        write_partitions(deduped, store.event, "event_date", touched)
    return read_event(spark, store)


def cluster_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite event as a table bucketed by id, sorted by created_at, and the sequence by event_id,
    sorted by user_id; the rows do not change."""
    store = fresh_store(spark, root, "cluster_tables", seed=False)
    event, _ = catalog.cluster_tables(spark, store, event_history(spark, root), load_time_literal())
    return spark.table(event).select(*TABLE_NAMES)


def erase_user(spark: SparkSession, root: str, user: str = "usr_k7q2m9x4b1zt") -> DataFrame:
    """Erase one user from a store with all zones filled; rows erased and kept per zone and day."""
    store = fresh_store(spark, root, "erase_user")
    pipeline.land_defining_fetches(spark, root, store)
    pipeline.process_days(store, landed_records(spark, root), days_between(FIRST_DAY, LAST_DAY))
    pipeline.rebuild_sequence(spark, store, load_time_literal())
    return erasure.erase_user(spark, store, user)


def rebuild_event_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild event_sequence from the history; return it with its rebuild time."""
    store = fresh_store(spark, root, "rebuild_event_sequence", seed=False)
    write_sequence(spark, store, event_history(spark, root), load_time_literal())
    return read_sequence(spark, store)


def run_daily(spark: SparkSession, root: str, run_id: int = 2021050201) -> DataFrame:
    """Run one scheduled run end to end on a copy of the history; return event_sequence."""
    store = fresh_store(spark, root, "run_daily")
    pipeline.run_daily(spark, root, store, run_id)
    return read_sequence(spark, store).select(*SEQUENCE_NAMES)


def backfill(spark: SparkSession, root: str) -> DataFrame:
    """Load every May day in one job on a copy of the history; return the event table."""
    store = fresh_store(spark, root, "backfill")
    pipeline.backfill(spark, root, store, FIRST_DAY, LAST_DAY)
    return read_event(spark, store)


def backfill_event_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Backfill May, rebuild the sequence once, and return event_sequence."""
    store = fresh_store(spark, root, "backfill_event_sequence")
    pipeline.backfill(spark, root, store, FIRST_DAY, LAST_DAY)
    return read_sequence(spark, store).select(*SEQUENCE_NAMES)


def replay_run_log(spark: SparkSession, root: str) -> DataFrame:
    """Run every logged run in start order on a copy of the history; return the event table."""
    store = fresh_store(spark, root, "replay_run_log")
    replay_runs(spark, root, store)
    return read_event(spark, store)


def refresh_sequence_for_day(spark: SparkSession, root: str, day: str = FIRST_DAY) -> DataFrame:
    """Replace a day, then relink only the parts of event_sequence whose users it touches."""
    store = fresh_store(spark, root, "refresh_sequence_for_day")
    load_time = load_time_literal()
    pipeline.rebuild_sequence(spark, store, load_time)
    pipeline.process_days(store, landed_records(spark, root, [day]), [day])
    pipeline.stage_day(spark, store, day, allow_empty=True)
    pipeline.load_increment(spark, store, read_staging(spark, store), [day], load_time, fixed_day=day)
    relink_days(spark, store, [day], load_time)
    return read_sequence(spark, store).select(*SEQUENCE_NAMES)


def replace_day_diff(spark: SparkSession, root: str, day: str = FIRST_DAY) -> DataFrame:
    """Per id, what replacing a day changes: added, removed, same or changed."""
    old = event_history(spark, root).where(F.col("event_date") == F.lit(day).cast("date"))
    new, _ = hist.admit_increment(increment_of(spark, root, day), day)
    return hist.replace_day_diff(old, new)


def run_sql_steps(spark: SparkSession, root: str, ds: str = "2021-05-02") -> DataFrame:
    """Example steps over the history: the run's data day, counted per feed and user state."""
    event_history(spark, root).createOrReplaceTempView("event")
    steps = [
        "CREATE OR REPLACE TEMP VIEW event_day AS SELECT * FROM event",
        "SELECT event_source, user_id IS NOT NULL AS identified, count(*) AS events "
        "FROM event_day WHERE event_date = date_sub(CAST(:ds AS DATE), 1) GROUP BY 1, 2",
    ]
    return sql_steps.run_sql_steps(spark, steps, {"ds": ds})


# --- gates -----------------------------------------------------------------------------

def count_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the feed and history tables."""
    names = ["app_records", "web_records", "feed_responses", "event_history"]
    return quality.count_rows({n: read_table(spark, root, n) for n in names})


def check_tables_nonempty(spark: SparkSession, root: str, day: str = "2021-05-26") -> DataFrame:
    """Emptiness gate report for the input tables and one day's staged app and web slices."""
    inc = increment_of(spark, root, day)
    subjects = {n: read_table(spark, root, n) for n in ["app_records", "web_records", "event_history"]}
    subjects[f"app {day}"] = inc.where(F.col("event_source") == "APP")
    subjects[f"web {day}"] = inc.where(F.col("event_source") == "WEB")
    return quality.nonempty_report(subjects)


def check_query_returns_rows(spark: SparkSession, root: str) -> DataFrame:
    """Gate report for a caller's query, computed without fetching its rows."""
    event_history(spark, root).createOrReplaceTempView("event")
    return quality.query_returns_rows(
        spark, "SELECT id FROM event WHERE event_date = CAST(:day AS DATE)", {"day": FIRST_DAY})


def check_increment_loaded(spark: SparkSession, root: str, day: str = FIRST_DAY) -> DataFrame:
    """Whether any / all of one day's staged ids are already in the history."""
    return quality.increment_loaded_report(event_history(spark, root), increment_of(spark, root, day))


def enforce_column_contract(spark: SparkSession, root: str) -> DataFrame:
    """Per processed day: NULL ids, over-long strings and repeated ids."""
    events, _ = process_records(landed_records(spark, root), specs(spark, root))
    return quality.column_contract_report(events, "dt")


def semi_join_increment(spark: SparkSession, root: str, day: str = FIRST_DAY) -> DataFrame:
    """History ids that occur in one day's increment, history repeats kept."""
    return hist.semi_join_increment(event_history(spark, root), increment_of(spark, root, day))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per May day, every check a load depends on, before anything is written."""
    classified = classify_all(landed_records(spark, root), specs(spark, root))
    return quality.quality_report_one_pass(classified, days_between(FIRST_DAY, LAST_DAY))


def duplicate_event_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids on several history rows: row count, distinct versions and insert times."""
    ev = event_history(spark, root)
    version = F.struct(*[F.col(c) for c in EVENT_NAMES])
    agg = ev.groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct(version).alias("n_versions"),
                               F.min("insert_dtime").alias("first_insert"), F.max("insert_dtime").alias("last_insert"))
    return agg.where(F.col("n_rows") >= 2).select(
        "id", "n_rows", "n_versions", (F.col("n_versions") == 1).alias("identical"), "first_insert", "last_insert")


# --- chains ----------------------------------------------------------------------------

def event_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Previous and next event id of every identified history row (the flagship query)."""
    return chain_event_sequence(event_history(spark, root))


def lag_previous_event(spark: SparkSession, root: str) -> DataFrame:
    """Previous event id of every identified history row."""
    return chain_lag(event_history(spark, root))


def lead_next_event(spark: SparkSession, root: str) -> DataFrame:
    """Next event id of every identified history row."""
    return chain_lead(event_history(spark, root))


def event_position(spark: SparkSession, root: str) -> DataFrame:
    """Position of every identified history row in its user's chain, and the chain length."""
    return chain_event_position(event_history(spark, root))


def chain_positions_from_links(spark: SparkSession, root: str) -> DataFrame:
    """Rank the links stored for the deduplicated history, using the links alone."""
    from daybook.session import shared_dir
    shared_dir(spark)
    links = chain_event_sequence(hist.dedup_event_history(event_history(spark, root))).checkpoint()
    return rank_chains(links.select("event_id", "user_id", "event_previous_id"))


def device_user_components(spark: SparkSession, root: str) -> DataFrame:
    """Users grouped by shared devices, with each group's anonymous events."""
    from daybook.session import shared_dir
    shared_dir(spark)
    return components_of(event_history(spark, root))


# --- reports ---------------------------------------------------------------------------

def daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct ids and identified rows per day, feed and event type."""
    return analytics.daily_event_counts(event_history(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct users per day for APP, WEB and ALL."""
    return analytics.daily_active_users(event_history(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct users per day and scope."""
    return analytics.approx_daily_active_users(event_history(spark, root))


def top_page_paths(spark: SparkSession, root: str) -> DataFrame:
    """The five most viewed web paths of each day."""
    return analytics.top_page_paths(event_history(spark, root))


def approx_top_page_paths(spark: SparkSession, root: str) -> DataFrame:
    """Paths above 1% of web page rows, estimated within 0.05% of them."""
    web = event_history(spark, root).where(F.col("event_source") == "WEB")
    hh = heavy_hitters(web.select("meta_page_path"), "meta_page_path", share=0.01, error=0.0005)
    return hh.withColumnRenamed("estimate", "views_estimate")


def top_users(spark: SparkSession, root: str) -> DataFrame:
    """The ten users with most rows and their share of identified rows."""
    return analytics.top_users(event_history(spark, root))


def user_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per user: chain ends, first and last time, rows and active days."""
    return analytics.user_first_last_seen(event_history(spark, root))


def app_session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user and app session: rows, first/last time, duration and screens."""
    return analytics.app_session_summary(event_history(spark, root))


def next_event_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often each (feed, type) is followed by each other (feed, type) in user chains."""
    return analytics.next_event_transitions(event_history(spark, root))


def cross_feed_handoffs(spark: SparkSession, root: str) -> DataFrame:
    """Per user, consecutive app-to-web and web-to-app switches."""
    return analytics.cross_feed_handoffs(event_history(spark, root))


def time_to_next_event(spark: SparkSession, root: str) -> DataFrame:
    """Per (feed, type): pairs, zero gaps, mean and max seconds to the user's next event."""
    return analytics.time_to_next_event(event_history(spark, root))


def approx_gap_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per (feed, type): approximate median, p90 and p99 of the gap to the next event."""
    return analytics.approx_gap_quantiles(event_history(spark, root))


def next_event_type_model(spark: SparkSession, root: str, split_day: str = "2021-04-29") -> DataFrame:
    """Predicted next event type for pairs on or after the split day, trained before it."""
    return fit_next_type(event_history(spark, root), split_day).select("event_id", "user_id", "predicted_type")


# --- streams ---------------------------------------------------------------------------

def catch_up_stream(spark: SparkSession, root: str) -> DataFrame:
    """Land the feeds, then let the catch-up stream load every landed day."""
    from daybook.streaming.catch_up import catch_up_stream as run_catch_up
    store = fresh_store(spark, root, "catch_up_stream")
    pipeline.land_defining_fetches(spark, root, store)
    return run_catch_up(spark, store, store.path("_catch_up_checkpoint"), days_at_once=16)


# --- further reports -------------------------------------------------------------------

def user_sessions(spark: SparkSession, root: str, gap_minutes: float = 30.0) -> DataFrame:
    """Sessions of every identified user across both feeds, split at 30-minute gaps."""
    from daybook.operators.sessions import user_sessions as sessions_of
    return sessions_of(event_history(spark, root), gap_minutes * 60.0)


def sequence_gap_sessions_by_feed(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of identified users, stored by the feed they start in."""
    from daybook.operators.sessions import user_sessions as sessions_of
    timed = event_history(spark, root).where("created_at IS NOT NULL")
    report = sessions_of(timed, carry=["event_source"]).select(
        F.col("start_event_source").alias("start_source"), "user_id", F.col("start_at").alias("started_at"),
        F.col("end_at").alias("ended_at"), "n_events", "duration_seconds")
    path = f"{new_work_dir(spark, 'sessions_by_feed')}/sessions"
    write_partitions(report, path, "start_source")
    return spark.read.schema(report.schema).parquet(path).select(report.columns)


def funnel_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Share of users who view a page, start a form and submit it within one session."""
    return journeys.funnel(read_table(spark, root, "visit_events"), ["page_view", "form_start", "form_submit"])


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many users first seen in a week return in later weeks, after all of May is loaded."""
    store = fresh_store(spark, root, "weekly_retention")
    pipeline.backfill(spark, root, store, FIRST_DAY, LAST_DAY, rebuild=False)
    return journeys.weekly_retention(read_event(spark, store))


def campaign_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Quotes completed in the app, credited to the campaign of the latest web visit before."""
    return journeys.campaign_attribution(event_history(spark, root))


def stitched_event_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Chains that include anonymous events of the user last seen on the same device."""
    return journeys.stitched_event_sequence(event_history(spark, root))


def fetch_latency_report(spark: SparkSession, root: str) -> DataFrame:
    """How late, and after how many tries, each data day got its defining fetch."""
    return audit.fetch_latency(fetch_summary(read_responses(spark, root)), read_table(spark, root, "run_log"))


def trace_records(spark: SparkSession, root: str) -> DataFrame:
    """What became of every record the feeds sent for May: loaded, or where it was lost."""
    return fates_of(carried_records(spark, root, days_between(FIRST_DAY, LAST_DAY)), specs(spark, root))


def experiment_results(spark: SparkSession, root: str) -> DataFrame:
    """Users of every app experiment's variants, and how many of them complete a quote."""
    return results_of(classify_records(landed_records(spark, root, feeds=[APP_FEED]), specs(spark, root)[APP_FEED]))


def share_safe_history(spark: SparkSession, root: str, secret: bytes | None = None) -> DataFrame:
    """A copy of the history for outsiders, with its event_sequence beside it and no personal identifier.

    Copies made with the same ``secret`` share their pseudonyms.  Without one, a random secret is
    used and forgotten, so that this copy can be joined with no other.
    """
    copy = fresh_store(spark, root, "share_safe_history", seed=False)
    seed_event_table(copy, share_safe(event_history(spark, root), secret or secrets.token_bytes(32)))
    write_sequence(spark, copy, read_event(spark, copy), load_time_literal())
    return read_event(spark, copy)
