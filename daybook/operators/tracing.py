"""Account for every record the feeds ever sent: loaded, or where it was lost."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.history import day_bounds, longest_string
from daybook.operators.transform import RECORD_KEY, classify_all
from daybook.schema import MAX_STRING_LENGTH, FeedSpec
from daybook.sources.fetches import FETCH_KEY, defining_fetches, fetch_summary, read_responses, records_of_fetches

#: What can become of a record.  If its rows fare differently, the first of these counts.
FATES = ("loaded", "outside_day", "no_id", "too_long", "unreadable", "dropped", "never_good")


def carried_records(spark: SparkSession, root: str, days: Sequence[str]) -> DataFrame:
    """The records of every fetch of ``days``, good or not, with ``lost``: NULL for the fetch that
    defines its day, 'dropped' for other good fetches, 'never_good' for failed ones."""
    responses = read_responses(spark, root, days)
    summary = fetch_summary(responses)
    defining = defining_fetches(summary).withColumn("defines", F.lit(True))
    lost = F.when(F.col("defines"), F.lit(None)).when(F.col("good"), "dropped").otherwise("never_good")
    standing = summary.join(defining, FETCH_KEY, "left").select(*FETCH_KEY, lost.alias("lost"))
    pages = responses.select("response_id", *FETCH_KEY).join(standing, FETCH_KEY)
    return records_of_fetches(spark, root, standing, responses, pages=pages)


def trace_records(records: DataFrame, specs: Mapping[str, FeedSpec]) -> DataFrame:
    """Per record of :func:`carried_records`: its fate and how many runs fetched it."""
    rows = classify_all(records, dict(specs), keep=("run_id", "lost"))
    start, end = day_bounds(F.col("dt"))
    in_day = F.coalesce((F.col("created_at") >= start) & (F.col("created_at") < end), F.lit(False))
    fate = (F.when(F.col("lost").isNotNull(), F.col("lost"))
            .when(F.col("reason").isNotNull(), "unreadable")
            .when(~in_day, "outside_day")
            .when(F.col("id").isNull(), "no_id")
            .when(longest_string() > MAX_STRING_LENGTH, "too_long")
            .otherwise("loaded"))
    names = F.array(*map(F.lit, FATES))
    # Combined per run first, so that the many fetches of a record shrink before the shuffle.
    per_run = rows.groupBy(*RECORD_KEY, "run_id").agg(F.min(F.array_position(names, fate)).alias("fate"))
    return per_run.groupBy(*RECORD_KEY).agg(F.element_at(names, F.min("fate").cast("int")).alias("fate"),
                                            F.count("*").alias("fetches")).select(
        "workspace", "feed", "dt", "record_id", "fate", "fetches")
