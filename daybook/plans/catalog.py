"""Declare the store's tables in the session catalog so they can be queried by name.

``create_tables`` registers ``event`` (partitioned by ``event_date``), ``event_inc`` and
``event_sequence`` of a store in one namespace, with their declared column types, as
Parquet tables over the store's folders.  Names are bound as identifiers, never
formatted into SQL text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from daybook.operators.chains import event_sequence
from daybook.plans.store import EVENT_TABLE_SCHEMA, SEQUENCE_TABLE_SCHEMA, STAGING_SCHEMA, EventStore, partition_values


def _columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _location(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_tables(spark: SparkSession, store: EventStore, namespace: str = "daybook") -> list[str]:
    """Create the namespace and the three tables if absent; returns their full names."""
    spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:ns)", args={"ns": namespace})
    tables = {
        "event": (EVENT_TABLE_SCHEMA, store.event, "PARTITIONED BY (event_date)"),
        "event_inc": (STAGING_SCHEMA, store.staging, ""),
        "event_sequence": (SEQUENCE_TABLE_SCHEMA, store.sequence, "PARTITIONED BY (part)"),
    }
    names = []
    for name, (schema, path, extra) in tables.items():
        full = f"{namespace}.{name}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:t) ({_columns(schema)}) USING parquet {extra} "
                  f"LOCATION {_location(path)}", args={"t": full})
        if extra and partition_values(spark, path, extra.split("(")[1].rstrip(")")):
            spark.sql("MSCK REPAIR TABLE IDENTIFIER(:t)", args={"t": full})
        names.append(full)
    return names


def truncate_staging(spark: SparkSession, store: EventStore) -> None:
    """Empty the staging table, keeping it (an overwrite with no rows)."""
    spark.createDataFrame([], STAGING_SCHEMA).write.mode("overwrite").parquet(store.staging)


def cluster_tables(spark: SparkSession, store: EventStore, event: DataFrame, load_time: Column,
                   namespace: str = "daybook_clustered", file_rows: int = 5_000_000) -> list[str]:
    """Write ``event`` and its event_sequence as catalog tables bucketed by event id.

    Equal bucket counts let Spark join the two on the event id without a shuffle.  Rows are dealt to
    buckets before the write, so that each day has one file per bucket, sorted by time; the
    sequence's are sorted by user.  The bucket count grows with the table.  Returns the table names.
    """
    spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:ns)", args={"ns": namespace})
    buckets = max(8, -(-event.count() // file_rows))
    sequence = event_sequence(event).withColumn("insert_dtime", load_time)
    names = [f"{namespace}.event", f"{namespace}.event_sequence"]
    (event.repartition(buckets, "id").write.mode("overwrite").partitionBy("event_date").bucketBy(buckets, "id").sortBy("created_at")
     .option("path", store.event).saveAsTable(names[0]))
    (sequence.repartition(buckets, "event_id").write.mode("overwrite").bucketBy(buckets, "event_id").sortBy("user_id")
     .option("path", store.sequence).saveAsTable(names[1]))
    return names
