"""What users do over time: funnels, returning users, credited campaigns, stitched identities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.analytics import seconds_between
from daybook.operators.carry import carry_forward
from daybook.operators.chains import link_chains


def funnel(events: DataFrame, steps: Sequence[str], gap_seconds: float = 1800.0) -> DataFrame:
    """Users who pass each of ``steps`` (event types, in order) within one session.

    Other events may lie between two steps.  ``share`` is of all users with any event, NULL if
    there are none.
    """
    rows = link_chains(events.where("created_at IS NOT NULL").select("id", "user_id", "created_at", "event_type"), ["event_type"])
    gap = seconds_between(F.col("prev_created_at"), F.col("created_at"))
    rows = rows.select("user_id", "event_type", "position",
                       F.when((F.col("position") == 1) | (gap > gap_seconds), F.col("position")).alias("start"),
                       F.when(F.col("event_type") == steps[0], F.col("position")).alias("step"))
    rows = carry_forward(rows, "user_id", [F.col("position").asc()], ["start", "step"])
    reached = events.where("user_id IS NOT NULL").select("user_id", F.lit(0).alias("level"))
    reached = reached.unionAll(rows.where("step IS NOT NULL").select("user_id", F.lit(1)))
    rows = rows.where(F.col("event_type").isin(*steps)).withColumnRenamed("latest_start", "session")
    for level, kind in enumerate(steps[1:], 2):
        passed = (F.col("event_type") == kind) & (F.col("latest_step") >= F.col("session"))
        rows = rows.select("user_id", "event_type", "position", "session", F.when(passed, F.col("position")).alias("step"))
        reached = reached.unionAll(rows.where("step IS NOT NULL").select("user_id", F.lit(level)))
        if level < len(steps):
            rows = carry_forward(rows, "user_id", [F.col("position").asc()], ["step"])
    levels = reached.groupBy("user_id").agg(F.max("level").alias("level"))
    counts = levels.agg(F.count(F.lit(1)).alias("everyone"),
                        F.array(*[F.count_if(F.col("level") >= k) for k in range(1, len(steps) + 1)]).alias("users"))
    return (counts.select("everyone", F.posexplode("users").alias("at", "users"))
            .select((F.col("at") + 1).alias("step"), F.get(F.array(*map(F.lit, steps)), F.col("at")).alias("event_type"), "users",
                    F.try_divide(F.col("users").cast("double"), F.col("everyone")).alias("share")))


def weekly_retention(event: DataFrame) -> DataFrame:
    """Users active in each week after the (Monday-based) week they were first seen in."""
    weeks = (event.where("user_id IS NOT NULL AND event_date IS NOT NULL")
             .select("user_id", F.date_trunc("week", "event_date").cast("date").alias("week")).distinct())
    since = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    active = since.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("active_users"))
    everyone = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_users", everyone).select(
        "cohort_week", "weeks_later", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def campaign_of(search: Column) -> Column:
    """Campaign named by a page's query string, undecoded; NULL if none is named."""
    parts = F.split(F.regexp_replace(search, r"^\?", ""), "&")
    first = F.get(F.filter(parts, lambda p: p.startswith("utm_campaign=")), F.lit(0))
    return F.nullif(F.substring(first, len("utm_campaign=") + 1, 2**31 - 1), F.lit(""))


def campaign_attribution(event: DataFrame, conversion: str = "quote_completed") -> DataFrame:
    """App conversions per campaign of the user's latest web visit that names one, however old."""
    is_conversion = (F.col("event_source") == "APP") & (F.col("event_type") == conversion)
    rows = (event.where("user_id IS NOT NULL AND created_at IS NOT NULL")
            .select("id", "user_id", "created_at", F.coalesce(is_conversion, F.lit(False)).alias("converts"),
                    F.when(F.col("event_source") == "WEB", campaign_of(F.col("meta_page_search"))).alias("campaign"))
            .where("converts OR campaign IS NOT NULL"))
    # Visits come before conversions of the same instant, the smallest campaign last.
    order = [F.col("created_at").asc(), F.col("converts").asc(), F.col("campaign").desc()]
    credited = carry_forward(rows, "user_id", order, ["campaign"]).where("converts")
    return credited.groupBy(F.col("latest_campaign").alias("campaign")).agg(
        F.count_distinct("id").alias("conversions"), F.count_distinct("user_id").alias("users"))


def stitched_event_sequence(event: DataFrame) -> DataFrame:
    """Chains of identified events and of anonymous ones claimed by the device's latest user.

    Events without a device or time neither claim nor are claimed; unclaimed ones are left out.
    """
    rows = event.select("id", "user_id", "device_id", "created_at", F.col("user_id").isNull().alias("claimed"))
    # Identified events come before anonymous ones of the same instant, the smallest user last.
    order = [F.col("created_at").asc(), F.col("claimed").asc(), F.col("user_id").desc()]
    seen = carry_forward(rows.where("device_id IS NOT NULL AND created_at IS NOT NULL"), "device_id", order, ["user_id"])
    claimed = seen.where("claimed AND latest_user_id IS NOT NULL").withColumn("user_id", F.col("latest_user_id"))
    columns = ["id", "user_id", "created_at", "claimed"]
    linked = link_chains(rows.where("NOT claimed").select(columns).unionAll(claimed.select(columns)), ["claimed"])
    return linked.select(F.col("id").alias("event_id"), "user_id", "claimed",
                         F.col("prev_id").alias("event_previous_id"), F.col("next_id").alias("event_next_id"))
