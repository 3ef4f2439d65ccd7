"""Fetches of the feed service: which page chains are good and which one defines a day.

A fetch is the set of response pages sharing (workspace, feed, dt, run_id).  It is good
when no page carries an error, its pages are exactly 0..n-1, and exactly page n-1 has no
continuation token.  The fetch that defines a (workspace, feed, dt) is its good fetch
whose first page arrived last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.schema import APP_FEED, WEB_FEED
from daybook.sources.tables import read_records, read_table

FETCH_KEY = ["workspace", "feed", "dt", "run_id"]
DAY_KEY = ["workspace", "feed", "dt"]


def read_responses(spark: SparkSession, root: str, days: Sequence[str] | None = None,
                   feeds: Sequence[str] | None = None) -> DataFrame:
    df = read_table(spark, root, "feed_responses")
    if days is not None:
        df = df.where(F.col("dt").isin([F.lit(d).cast("date") for d in days]))
    if feeds is not None:
        df = df.where(F.col("feed").isin(list(feeds)))
    return df


def fetch_summary(responses: DataFrame) -> DataFrame:
    """One row per fetch with its page counts, goodness and failure reason.

    Columns: the fetch key, pages, good, reason ('error', 'incomplete' or NULL), error
    (text of the lowest error page), first_page_fetched_at, first_fetched_at,
    last_fetched_at.
    """
    agg = responses.groupBy(*FETCH_KEY).agg(
        F.count(F.lit(1)).alias("pages"),
        F.countDistinct("page").alias("_distinct_pages"),
        F.min("page").alias("_min_page"),
        F.max("page").alias("_max_page"),
        F.expr("count(*) FILTER (WHERE error IS NOT NULL)").alias("_errors"),
        F.expr("min_by(error, page) FILTER (WHERE error IS NOT NULL)").alias("error"),
        F.expr("count(*) FILTER (WHERE offset IS NULL)").alias("_last_pages"),
        F.expr("max(page) FILTER (WHERE offset IS NULL)").alias("_last_page"),
        F.min_by("fetched_at", "page").alias("first_page_fetched_at"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    chain_ok = ((F.col("_min_page") == 0)
                & (F.col("_max_page") == F.col("pages") - 1)
                & (F.col("_distinct_pages") == F.col("pages"))
                & (F.col("_last_pages") == 1)
                & (F.col("_last_page") == F.col("_max_page")))
    reason = (F.when(F.col("_errors") > 0, F.lit("error"))
              .when(~chain_ok, F.lit("incomplete")))
    return agg.select(
        *FETCH_KEY, "pages",
        reason.isNull().alias("good"),
        reason.alias("reason"),
        F.when(F.col("_errors") > 0, F.col("error")).alias("error"),
        "first_page_fetched_at", "first_fetched_at", "last_fetched_at",
    )


def defining_fetches(summary: DataFrame) -> DataFrame:
    """The good fetch with the latest first page per (workspace, feed, dt)."""
    return (summary.where("good")
            .groupBy(*DAY_KEY)
            .agg(F.max_by("run_id", F.struct("first_page_fetched_at", "run_id")).alias("run_id")))


def fetch_pages(responses: DataFrame, fetches: DataFrame) -> DataFrame:
    """Pages (response ids with their fetch key) of the given fetches."""
    return (responses.select("response_id", *FETCH_KEY)
            .join(fetches.select(*FETCH_KEY), FETCH_KEY, "left_semi"))


def records_of_fetches(spark: SparkSession, root: str, fetches: DataFrame,
                       responses: DataFrame, feeds: Sequence[str] = (APP_FEED, WEB_FEED),
                       pages: DataFrame | None = None) -> DataFrame:
    """All record rows carried by the pages of the given fetches, repeats kept.

    ``fetches`` holds fetch keys; the result adds workspace, dt and run_id to each record.
    ``pages`` may pass the fetches' pages when the caller already has them.
    The page table is joined first, so the large record tables meet only the page ids of
    the chosen fetches; Spark turns that into a broadcast or a runtime filter when small.
    """
    pages = pages if pages is not None else fetch_pages(responses, fetches)
    parts = []
    for feed in feeds:
        recs = read_records(spark, root, feed)
        feed_pages = pages.where(F.col("feed") == feed).drop("feed")
        parts.append(recs.join(feed_pages, "response_id", "inner"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landed_records(spark: SparkSession, root: str, days: Sequence[str] | None = None,
                   feeds: Sequence[str] = (APP_FEED, WEB_FEED)) -> DataFrame:
    """Records of the defining fetch of every (workspace, feed, dt): what the raw zone holds."""
    responses = read_responses(spark, root, days, feeds)
    chosen = defining_fetches(fetch_summary(responses))
    return records_of_fetches(spark, root, chosen, responses, feeds)


def in_days(col: Column, days: Sequence[str]) -> Column:
    return col.isin([F.lit(d).cast("date") for d in days])
