"""Carry the latest known value forward along each key's ordered rows.

One window per key would send a key with a third of all rows to a single task.  Rows are
range-partitioned on (key, order) instead, so such a key is cut into segments.  Values are
carried inside each segment, then each segment takes over what the ones before it ended with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.session import shared_dir


def carry_forward(rows: DataFrame, key: str, order: Sequence[Column], values: Sequence[str]) -> DataFrame:
    """``rows`` with ``latest_<value>``: the last non-NULL value up to and including each row.

    ``key`` must not be NULL.  Rows that tie in ``order`` are taken in any order.
    """
    shared_dir(rows.sparkSession)
    # Stored once, so that both uses below see the same segments.
    cut = (rows.repartitionByRange(F.col(key).asc(), *order)
           .withColumn("_segment", F.spark_partition_id()).checkpoint())
    inside = Window.partitionBy(key, "_segment").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = cut.select("*", *[F.last(v, ignorenulls=True).over(inside).alias(f"latest_{v}") for v in values])

    place = F.struct("_segment", "_row")
    ends = (local.withColumn("_row", F.row_number().over(Window.partitionBy(key, "_segment").orderBy(*order)))
            .groupBy(key, "_segment").agg(*[F.max_by(f"latest_{v}", place).alias(f"_end_{v}") for v in values]))
    before = Window.partitionBy(key).orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    known = ends.select(key, "_segment", *[F.last(f"_end_{v}", ignorenulls=True).over(before).alias(f"_before_{v}") for v in values])
    return local.join(known, [key, "_segment"]).select(
        *rows.columns, *[F.coalesce(f"latest_{v}", f"_before_{v}").alias(f"latest_{v}") for v in values])
