"""Running event counts per day and feed over a stream of loaded events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.streaming.runner import drain


def daily_counts_stream(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str,
                        out: str, max_files: int | None = None) -> DataFrame:
    """Count rows per (event_date, event_source) as event files arrive.

    The counts are streaming aggregation state (one row per day and feed, small and
    bounded by the calendar), so late rows and rows dated far back are counted like the
    rest.  Each micro-batch replaces the whole result table with the current counts.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    counts = reader.parquet(source).groupBy("event_date", "event_source").agg(F.count(F.lit(1)).alias("events"))

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    drain(counts, checkpoint, write, output_mode="complete", name=None)
    return spark.read.parquet(out)
