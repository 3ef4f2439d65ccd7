"""Reports over the event table: daily counts, active users, paths, chains and sessions.

All reports are grouped aggregates whose partial (map-side) step runs before the
shuffle, so a user or day holding a large share of the rows is combined early.  Chain
reports reuse the skew-safe ``link_chains`` operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.chains import link_chains

SCOPES = ("APP", "WEB", "ALL")


def seconds_between(start: Column, end: Column) -> Column:
    return (F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)).cast("double")


def daily_event_counts(event: DataFrame) -> DataFrame:
    """Rows, distinct ids and identified rows per (event_date, event_source, event_type).

    Two-level aggregation (per group and id, then per group) instead of a distinct count
    next to plain counts, so rows are not duplicated and both levels combine map-side.
    """
    keys = ["event_date", "event_source", "event_type"]
    per_id = event.groupBy(*keys, "id").agg(
        F.count(F.lit(1)).alias("_n"), F.count("user_id").alias("_u"))
    return per_id.groupBy(*keys).agg(
        F.sum("_n").cast("long").alias("events"),
        F.count("id").alias("distinct_ids"),
        F.sum("_u").cast("long").alias("identified"))


def _per_scope(event: DataFrame, count_distinct) -> DataFrame:
    users = {s: F.when(F.col("event_source") == s, F.col("user_id")) for s in ("APP", "WEB")}
    users["ALL"] = F.col("user_id")
    per_day = event.where(F.col("event_date").isNotNull()).groupBy("event_date").agg(
        *[count_distinct(users[s]).alias(s) for s in SCOPES])
    return _stack_scopes(per_day)


def _stack_scopes(per_day: DataFrame) -> DataFrame:
    stacked = F.explode(F.array(*[F.struct(F.lit(s).alias("scope"), F.col(s).alias("n")) for s in SCOPES]))
    return per_day.select("event_date", stacked.alias("_s")).select("event_date", "_s.scope", "_s.n")


def daily_active_users(event: DataFrame) -> DataFrame:
    """Exact distinct users per day and scope (APP, WEB, ALL); 0 where none.

    Rows are first reduced to one per day and user, so no row is expanded for a scope.
    """
    per_user = event.where(F.col("event_date").isNotNull()).groupBy("event_date", "user_id").agg(
        *[F.bool_or(F.col("event_source") == s).alias(s) for s in ("APP", "WEB")])
    known = F.col("user_id").isNotNull()
    per_day = per_user.groupBy("event_date").agg(
        F.count_if(known & F.col("APP")).alias("APP"), F.count_if(known & F.col("WEB")).alias("WEB"), F.count_if(known).alias("ALL"))
    return _stack_scopes(per_day).select("event_date", "scope", F.col("n").cast("long").alias("users"))


def approx_daily_active_users(event: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per day and scope.

    ``rsd`` is the relative standard deviation of each estimate; the default keeps
    estimates well inside a 5% error while each sketch stays a few kilobytes.
    """
    out = _per_scope(event, lambda c: F.approx_count_distinct(c, rsd))
    return out.select("event_date", "scope", F.col("n").cast("double").alias("users_estimate"))


def top_page_paths(event: DataFrame, k: int = 5, buckets: int = 64) -> DataFrame:
    """The ``k`` most viewed web paths of each day (views desc, then path).

    Ranking is two-phase so no window holds all distinct paths of a day: first the top
    ``k`` per (day, hash bucket of the path), then the top ``k`` among those at most
    ``k * buckets`` candidates per day.  Exact, since every path lives in one bucket.
    """
    views = (event.where((F.col("event_source") == "WEB") & F.col("event_date").isNotNull()
                         & F.col("meta_page_path").isNotNull())
             .groupBy("event_date", "meta_page_path").agg(F.count(F.lit(1)).alias("views")))
    order = [F.col("views").desc(), F.col("meta_page_path").asc()]
    bucket = F.pmod(F.xxhash64("meta_page_path"), F.lit(buckets))
    local = (views.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy("event_date", "_b").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_b", "_r"))
    w = Window.partitionBy("event_date").orderBy(*order)
    return (local.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("event_date", F.col("rank").cast("int"), "meta_page_path", "views"))


def top_users(event: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most rows, with their share of all identified rows."""
    identified = event.where(F.col("user_id").isNotNull())
    total = identified.agg(F.count(F.lit(1))).scalar()
    counts = identified.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    top = counts.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(k)
    w = Window.orderBy(F.col("events").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "events",
                      (F.col("events") / total).cast("double").alias("share"))


def _chain_order_key() -> Column:
    return F.struct(F.col("created_at").isNull(), F.col("created_at"), F.col("id").isNull(), F.col("id"))


def user_first_last_seen(event: DataFrame) -> DataFrame:
    """Per user: chain ends, first/last time, row count and active days."""
    key = _chain_order_key()
    return event.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min_by("id", key).alias("first_event_id"),
        F.max_by("id", key).alias("last_event_id"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("event_date").alias("n_days"))


def app_session_summary(event: DataFrame) -> DataFrame:
    """Per (user, app session): rows, first/last time, duration and distinct screens."""
    rows = event.where((F.col("event_source") == "APP") & F.col("user_id").isNotNull()
                       & F.col("ep_session_id").isNotNull())
    agg = rows.groupBy("user_id", "ep_session_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.countDistinct("ep_screen").alias("n_screens"))
    return agg.select("user_id", "ep_session_id", "n_events", "first_at", "last_at",
                      seconds_between(F.col("first_at"), F.col("last_at")).alias("duration_seconds"),
                      "n_screens")


def chain_links(event: DataFrame) -> DataFrame:
    """Every identified row with its source/type and those of the next row in its chain."""
    return link_chains(event.select("id", "user_id", "created_at", "event_source", "event_type"),
                       ["event_source", "event_type"])


def next_event_transitions(event: DataFrame) -> DataFrame:
    pairs = chain_links(event).where(F.col("position") < F.col("chain_length"))
    return pairs.groupBy(
        F.col("event_source").alias("from_source"), F.col("event_type").alias("from_type"),
        F.col("next_event_source").alias("to_source"), F.col("next_event_type").alias("to_type"),
    ).agg(F.count(F.lit(1)).alias("n"))


def cross_feed_handoffs(event: DataFrame) -> DataFrame:
    links = chain_links(event)
    has_next = F.col("position") < F.col("chain_length")
    return links.groupBy("user_id").agg(
        F.count_if(has_next & (F.col("event_source") == "APP") & (F.col("next_event_source") == "WEB")).alias("app_to_web"),
        F.count_if(has_next & (F.col("event_source") == "WEB") & (F.col("next_event_source") == "APP")).alias("web_to_app"),
        F.count_if(has_next).alias("pairs"))


def timed_pairs(event: DataFrame) -> DataFrame:
    """Consecutive chain pairs where both rows have a time, with the gap in seconds."""
    links = chain_links(event)
    return (links.where((F.col("position") < F.col("chain_length")) & F.col("created_at").isNotNull()
                        & F.col("next_created_at").isNotNull())
            .withColumn("gap", seconds_between(F.col("created_at"), F.col("next_created_at"))))


def time_to_next_event(event: DataFrame) -> DataFrame:
    return timed_pairs(event).groupBy("event_source", "event_type").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("gap") == 0).alias("zero_gaps"),
        F.avg("gap").alias("mean_gap_seconds"),
        F.max("gap").alias("max_gap_seconds"))


def approx_gap_quantiles(event: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 gap per kind; rank error at most 1/accuracy of the group."""
    q = F.percentile_approx("gap", [0.5, 0.9, 0.99], accuracy)
    agg = timed_pairs(event).groupBy("event_source", "event_type").agg(
        F.count(F.lit(1)).alias("n_pairs"), q.alias("_q"))
    return agg.select("event_source", "event_type", "n_pairs",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
