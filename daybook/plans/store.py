"""Where a deployment keeps its zones and tables, and how it rewrites them.

All tables are plain Parquet folders under one root:

- ``raw/dt=/feed=/workspace=``: one JSON envelope per response page, as landed
- ``processed/dt=`` and ``quarantine/dt=``: typed events and the records set aside
- ``event_inc``: staging, the current increment only
- ``event/event_date=``: the event history
- ``rejected/day=``: increment rows refused at load time, with their reason
- ``reports/column_contract/day=``: the contract checks of each load, repeated ids included
- ``event_sequence/part=``: previous/next links, cut by a hash of the user, so that a load
  relinks only the parts whose users it touches
- ``landings/run=``: the envelopes of many runs, landed at once for a replay
- ``_state/landed/dt=``: one row for every landing of a day
- ``_state/days/day=``: whether a day's load is under way or done, and of which landing

Partitions are replaced, never appended to, so reruns are idempotent.  A partition whose
new content is empty is replaced by an empty file, which clears it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from daybook.schema import EVENT_COLUMNS, EVENT_NAMES, SEQUENCE_NAMES, TABLE_NAMES

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

EVENT_TABLE_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in EVENT_COLUMNS]
    + [T.StructField("insert_dtime", T.TimestampNTZType()), T.StructField("event_date", T.DateType())])
STAGING_SCHEMA = T.StructType([T.StructField(n, t) for n, t in EVENT_COLUMNS])
PROCESSED_SCHEMA = T.StructType(list(STAGING_SCHEMA.fields) + [T.StructField("dt", T.DateType())])
SEQUENCE_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in SEQUENCE_NAMES]
                               + [T.StructField("insert_dtime", T.TimestampNTZType())])
# The stored sequence also keeps each event's time and partition day, which relinking needs.
SEQUENCE_TABLE_SCHEMA = T.StructType(SEQUENCE_SCHEMA.fields + [
    T.StructField("created_at", T.TimestampNTZType()), T.StructField("event_date", T.DateType()), T.StructField("part", T.StringType())])


@dataclass(frozen=True)
class EventStore:
    """Paths of one deployment's zones and tables under ``root``."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def raw(self) -> str:
        return self.path("raw")

    @property
    def processed(self) -> str:
        return self.path("processed")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def staging(self) -> str:
        return self.path("event_inc")

    @property
    def event(self) -> str:
        return self.path("event")

    @property
    def rejected(self) -> str:
        return self.path("rejected")

    @property
    def sequence(self) -> str:
        return self.path("event_sequence")

    @property
    def landed(self) -> str:
        return self.path("_state/landed")

    @property
    def state(self) -> str:
        return self.path("_state")


def _partition_dir(path: str, column: str, value) -> str:
    text = NULL_PARTITION if value is None else str(value)
    return f"{path.rstrip('/')}/{column}={text}"


def existing_partitions(spark: SparkSession, path: str, column: str, values: Iterable) -> list:
    """The partition values among ``values`` whose folder exists under ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for v in values:
        p = jvm.org.apache.hadoop.fs.Path(_partition_dir(path, column, v))
        if p.getFileSystem(conf).exists(p):
            found.append(v)
    return found


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """The values of all ``column`` folders under ``path``; none when it was never written."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(n.split("=", 1)[1] for n in names if n.startswith(f"{column}="))


def write_partitions(df: DataFrame, path: str, column: str, values: Iterable | None = None,
                     present: Iterable | None = None) -> None:
    """Replace the ``column`` partitions present in ``df``, and clear ``values`` it lacks.

    Writes go through dynamic partition overwrite, so partitions not named are left as
    they are.  ``rebalance`` lets adaptive execution split a large day into several
    tasks instead of one.  Existing partitions listed in ``values`` that receive no rows
    are cleared by overwriting them with an empty file (concurrent small jobs).
    ``present``, when the caller already knows which partitions ``df`` fills, saves the
    job that would find out.
    """
    spark = df.sparkSession
    (df.hint("rebalance", column).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(column).parquet(path))
    if values is None:
        return
    wanted = {None if v is None else str(v) for v in values}
    existing = set(existing_partitions(spark, path, column, wanted))
    if not existing:
        return
    if present is None:
        present_rows = [r[0] for r in df.select(column).distinct().collect()]
    else:
        present_rows = list(present)
    written = {None if v is None else str(v) for v in present_rows}
    stale = existing - written
    if not stale:
        return
    schema = T.StructType([f for f in df.schema.fields if f.name != column])

    def clear(value) -> None:
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(_partition_dir(path, column, value))

    with ThreadPoolExecutor(max_workers=min(8, len(stale))) as pool:
        list(pool.map(clear, sorted(stale, key=lambda x: (x is None, x))))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table, or an empty frame of ``schema`` when it was never written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # an absent table reads as empty
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_event(spark: SparkSession, store: EventStore) -> DataFrame:
    return read_or_empty(spark, store.event, EVENT_TABLE_SCHEMA).select(*TABLE_NAMES)


def read_processed(spark: SparkSession, store: EventStore, days: Iterable[str] | None = None) -> DataFrame:
    """The processed zone, or only its ``days`` partitions (listing only those folders)."""
    if days is None:
        return read_or_empty(spark, store.processed, PROCESSED_SCHEMA).select(*EVENT_NAMES, "dt")
    present = existing_partitions(spark, store.processed, "dt", [str(d) for d in days])
    if not present:
        return spark.createDataFrame([], PROCESSED_SCHEMA).select(*EVENT_NAMES, "dt")
    df = (spark.read.schema(PROCESSED_SCHEMA).option("basePath", store.processed)
          .parquet(*[_partition_dir(store.processed, "dt", d) for d in present]))
    return df.select(*EVENT_NAMES, "dt")


def read_staging(spark: SparkSession, store: EventStore) -> DataFrame:
    return read_or_empty(spark, store.staging, STAGING_SCHEMA).select(*EVENT_NAMES)


def read_sequence(spark: SparkSession, store: EventStore) -> DataFrame:
    return read_or_empty(spark, store.sequence, SEQUENCE_TABLE_SCHEMA).select(*SEQUENCE_SCHEMA.names)


def read_event_days(spark: SparkSession, store: EventStore, days: Iterable[str]) -> DataFrame:
    """The event table's rows of ``days``, listing only their folders."""
    present = existing_partitions(spark, store.event, "event_date", [str(d) for d in days])
    if not present:
        return spark.createDataFrame([], EVENT_TABLE_SCHEMA).select(*TABLE_NAMES)
    return (spark.read.schema(EVENT_TABLE_SCHEMA).option("basePath", store.event)
            .parquet(*[_partition_dir(store.event, "event_date", d) for d in present]).select(*TABLE_NAMES))


def seed_event_table(store: EventStore, history: DataFrame) -> None:
    """Create the event table from an existing history (e.g. an older loader's table)."""
    write_partitions(history.select(*TABLE_NAMES), store.event, "event_date")


def days_between(start: str, end: str) -> list[str]:
    a, b = _dt.date.fromisoformat(str(start)), _dt.date.fromisoformat(str(end))
    return [str(a + _dt.timedelta(days=i)) for i in range((b - a).days + 1)]
