"""Erase one user from every zone of a store.

An index lists, for each data file, the users in it and their rows.  It is brought up to date by
reading only the files it does not know; entries of files that are gone are ignored.  An erasure
looks the user up there and rewrites only the days that hold them.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators import quality
from daybook.plans.store import (
    EVENT_TABLE_SCHEMA, PROCESSED_SCHEMA, SEQUENCE_TABLE_SCHEMA, EventStore, partition_values, read_or_empty, write_partitions,
)
from daybook.sources.raw_zone import RAW_PARTITIONS, RAW_SCHEMA, scan_raw, write_envelopes

INDEX = "file string, day date, part string, user_id string, rows bigint, zone string"
# Zone -> its declared columns and the one that tells a row's day.
ZONES = {"raw": (RAW_SCHEMA, "dt"), "processed": (PROCESSED_SCHEMA, "dt"), "event": (EVENT_TABLE_SCHEMA, "event_date"),
         "sequence": (SEQUENCE_TABLE_SCHEMA, None)}


def zone_path(store: EventStore, zone: str) -> str:
    return store.sequence if zone == "sequence" else store.path(zone)


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """(file) of every data file below ``path``; their content is not read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*")
            .load(path).select(F.col("_metadata.file_path").alias("file")))


def file_users(spark: SparkSession, store: EventStore, zone: str, files: list[str]) -> DataFrame:
    """How many rows each user has in each of ``files``; rows without a user are counted under NULL."""
    schema, day = ZONES[zone]
    rows = (spark.read.schema(schema).option("basePath", zone_path(store, zone)).format("json" if zone == "raw" else "parquet")
            .load([unquote(f) for f in files]).withColumn("file", F.col("_metadata.file_path")))
    if zone == "raw":
        rows = rows.select("file", "dt", F.explode("records.fields.USER_ID").alias("user_id"))
    return (rows.select("file", (F.col(day) if day else F.lit(None).cast("date")).alias("day"),
                        (F.col("part") if zone == "sequence" else F.lit(None).cast("string")).alias("part"), "user_id")
            .groupBy("file", "day", "part", "user_id").agg(F.count("*").alias("rows")))


def unindexed(files: DataFrame, index: DataFrame) -> DataFrame:
    """Those of ``files`` that the index lacks.  It names a file once for each user in it, so the names
    are made distinct first: what the join then holds in memory grows with files, not with users."""
    return files.join(index.select("file").distinct(), "file", "left_anti")


def index_users(spark: SparkSession, store: EventStore) -> DataFrame:
    """The index of users in all files that now exist, after adding the files it lacked."""
    path, current = store.path("user_files"), []
    known = read_or_empty(spark, path, spark.createDataFrame([], INDEX).schema)
    for zone in ZONES:
        if not partition_values(spark, zone_path(store, zone), "part" if zone == "sequence" else ZONES[zone][1]):
            continue
        files = data_files(spark, zone_path(store, zone))
        fresh = [r["file"] for r in unindexed(files, known).collect()]
        if fresh:
            (file_users(spark, store, zone, fresh).withColumn("zone", F.lit(zone)).repartitionByRange("user_id").sortWithinPartitions("user_id")
             .write.mode("append").partitionBy("zone").parquet(path))
        current.append(files)
    known = read_or_empty(spark, path, known.schema)
    return known.join(reduce(DataFrame.unionAll, current), "file", "left_semi") if current else known.limit(0)


def rows_by_day(index: DataFrame, user: str) -> DataFrame:
    """(zone, day, part, mine, others): the user's rows and all others in each day (or part) of each zone."""
    mine = F.coalesce(F.col("user_id") == user, F.lit(False))
    return index.groupBy("zone", "day", "part").agg(F.sum(F.when(mine, F.col("rows")).otherwise(0)).alias("mine"),
                                                    F.sum(F.when(mine, 0).otherwise(F.col("rows"))).alias("others"))


def erase_user(spark: SparkSession, store: EventStore, user: str) -> DataFrame:
    """Remove every row of ``user`` from the raw and processed zones, the event table, event_sequence,
    the quarantine and the rejected rows.

    Returns, per zone and day that held rows, how many were erased and how many were kept.  Only days
    with the user are rewritten, so a second run changes nothing.  Fails if a row is left, or if the
    number of other rows changed.
    """
    before = rows_by_day(index_users(spark, store), user).collect()  # one row for each day and sequence part
    held = {zone: [r for r in before if r["zone"] == zone and r["mine"]] for zone in ZONES}
    others = lambda column: F.coalesce(F.col(column) != user, F.lit(True))

    days = sorted({str(r["day"]) for r in held["raw"]})
    if days:
        erase_set_aside(spark, store, user, days)
        keep = F.filter("records", lambda r: F.coalesce(r["fields"]["USER_ID"] != user, F.lit(True)))
        pages = spark.read.schema(RAW_SCHEMA).option("basePath", store.raw).json([f"{store.raw}/dt={d}" for d in days])
        body = F.to_json(F.struct(keep.alias("records"), "error", "offset", "run_id", "page"))
        write_envelopes(pages.select(body.alias("value"), *RAW_PARTITIONS), store.raw)
    for zone, column in (("processed", "dt"), ("event", "event_date"), ("sequence", "part")):
        touched = [r["part" if zone == "sequence" else "day"] for r in held[zone]]
        if touched:
            here = F.col(column).isin([t for t in touched if t is not None])
            rows = spark.read.schema(ZONES[zone][0]).parquet(zone_path(store, zone)).where(
                F.coalesce(here, F.lit(None in touched)) & others("user_id"))
            write_partitions(rows, zone_path(store, zone), column, touched,
                             present=[t for t, r in zip(touched, held[zone]) if r["others"]])

    after = rows_by_day(index_users(spark, store), user).groupBy("zone").agg(F.sum("mine").alias("mine"), F.sum("others").alias("others")).collect()
    expected = {zone: sum(r["others"] for r in before if r["zone"] == zone) for zone in ZONES}
    wrong = [r.asDict() for r in after if r["mine"] or r["others"] != expected[r["zone"]]]
    if wrong:
        raise quality.GateFailed("erase_user", wrong)
    report = spark.createDataFrame([(r["zone"], r["day"], r["mine"], r["others"]) for r in before],
                                   "zone string, day date, erased bigint, kept bigint")
    return report.groupBy("zone", "day").agg(F.sum("erased").alias("erased"), F.sum("kept").alias("kept"))


def erase_set_aside(spark: SparkSession, store: EventStore, user: str, days: list[str]) -> None:
    """Remove the user's records from the quarantine, which only names records, and from the rejected rows."""
    key = ["workspace", "feed", "dt", "record_id"]
    dates = [F.lit(d).cast("date") for d in days]
    theirs = scan_raw(spark, store.raw, days).where(F.col("USER_ID") == user).select(*key)
    for path, column in ((store.quarantine, "dt"), (store.rejected, "day")):
        if not partition_values(spark, path, column):
            continue
        rows = spark.read.parquet(path).where(F.col(column).isin(dates))
        kept = rows.join(theirs, key, "left_anti") if column == "dt" else rows.where(F.coalesce(F.col("user_id") != user, F.lit(True)))
        present = [r[0] for r in kept.select(column).distinct().collect()]
        write_partitions(kept.select(rows.columns), path, column, days, present=present)
