"""Read the input tables of one data folder, pruned to the columns a job needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.schema import APP_FEED, FIELD_NAMES, WEB_FEED

RECORD_TABLES = {APP_FEED: "app_records", WEB_FEED: "web_records"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """One input table; selecting ``columns`` lets the Parquet scan read only those."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_records(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Record rows of one feed with every source field, NULL where the feed lacks it."""
    df = read_table(spark, root, RECORD_TABLES[feed])
    present = set(df.columns)
    cols = [F.lit(feed).alias("feed"), "record_id", "response_id", "record_created"]
    cols += [F.col(f) if f in present else F.lit(None).cast("string").alias(f) for f in FIELD_NAMES]
    return df.select(*cols)
