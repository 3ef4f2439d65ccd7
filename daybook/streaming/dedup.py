"""Drop repeated event ids from a stream, keeping each id's first arrival."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from daybook.session import ship_package


def earliest(rows: pd.DataFrame, arrival: str) -> pd.DataFrame:
    """The row with the first ``arrival``.  Most keys have a single row, which is returned as it is:
    sorting it would take most of the stream's time."""
    return rows if len(rows) == 1 else rows.sort_values(arrival, kind="stable", na_position="last").head(1)


def dedup_stream(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, out: str,
                 columns: list[str], key: str = "id", arrival: str = "insert_dtime", max_files: int | None = 1) -> DataFrame:
    """Emit each ``key`` once, as its row with the earliest ``arrival``.

    Files arrive in load order.  Seen keys are state of the stream, kept under its checkpoint, and
    results go to a file sink that records finished batches: a restart emits no key twice, and no
    batch reads earlier results.
    """
    ship_package(spark)
    result = T.StructType([schema[c] for c in columns])

    def first_arrival(_key: tuple, frames: Iterator[pd.DataFrame], seen: GroupState) -> Iterator[pd.DataFrame]:
        best = None
        for rows in frames:  # a key with many rows comes in several frames
            if not seen.exists:
                best = earliest(rows if best is None else pd.concat([best, rows]), arrival)
        if best is not None:
            seen.update((True,))
            yield best

    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    firsts = reader.parquet(source).select(*columns).groupBy(key).applyInPandasWithState(
        first_arrival, result, "seen boolean", "append", GroupStateTimeout.NoTimeout)
    (firsts.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
     .outputMode("append").trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(result).parquet(out)
