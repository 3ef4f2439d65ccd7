"""Process response pages as they arrive, one good fetch at a time.

The source delivers pages (with their records) in arrival order.  Each micro-batch
appends its pages to a page log under the checkpoint folder, then, for every data day
the batch touched, recomputes the day's defining fetches from all pages seen so far.  A
fetch whose last page has not arrived is not good yet, so its pages simply wait in the
log; an error or stopped fetch never becomes good and changes nothing.  The touched days
are reprocessed whole into the processed zone and quarantine, replacing their partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.plans.pipeline import process_days
from daybook.plans.store import EventStore, read_processed
from daybook.schema import FIELD_NAMES
from daybook.sources.fetches import FETCH_KEY, defining_fetches, fetch_summary
from daybook.sources.raw_zone import ENVELOPE_SCHEMA
from daybook.streaming.runner import drain

PAGE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("workspace", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("dt", T.DateType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("error", T.StringType()),
    T.StructField("offset", T.StringType()),
    T.StructField("records", ENVELOPE_SCHEMA["records"].dataType),
])


def page_records(pages: DataFrame) -> DataFrame:
    """Record rows of pages: workspace, feed, dt, run_id, record_id and the fields."""
    rec = pages.select(*FETCH_KEY, "response_id", F.explode("records").alias("r"))
    return rec.select(*FETCH_KEY, "response_id", F.col("r.id").alias("record_id"),
                      *[F.col("r.fields").getField(f).alias(f) for f in FIELD_NAMES])


def process_page_stream(spark: SparkSession, source: str, checkpoint: str, store: EventStore,
                        max_files: int | None = None) -> DataFrame:
    log_path = f"{checkpoint.rstrip('/')}/tables/page_log"
    log_schema = T.StructType(list(PAGE_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])

    def apply(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(log_path, compression="zstd"))
        days = [str(r["dt"]) for r in batch.select("dt").distinct().collect()]
        if not days:
            return
        log = spark.read.schema(log_schema).parquet(log_path).where(
            F.col("dt").isin([F.lit(d).cast("date") for d in days]))
        chosen = defining_fetches(fetch_summary(log.drop("records", "batch_id")))
        pages = log.join(chosen, FETCH_KEY, "left_semi")
        process_days(store, page_records(pages), days)

    reader = spark.readStream.schema(PAGE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    drain(reader.json(source), checkpoint, apply)
    return read_processed(spark, store)
