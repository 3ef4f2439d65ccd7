"""Frequent items in one pass with bounded memory."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Spark's sketch of n tracked items is at most this many n-ths of the rows off.
SKETCH_ERROR = 2.625


def heavy_hitters(values: DataFrame, column: str, share: float, error: float) -> DataFrame:
    """Values taking more than ``share`` of the non-NULL rows, with estimated counts.

    Estimates are off by less than ``error`` of the rows.  A value is returned when its estimate
    exceeds ``share - error``: every one above ``share`` is found, none below ``share - 2 * error``.
    """
    tracked = ceil(SKETCH_ERROR / error)
    most = min(tracked, ceil(1 / (share - 2 * error)))
    top = F.call_function("approx_top_k", F.col(column), F.lit(most), F.lit(tracked))
    found = values.where(F.col(column).isNotNull()).agg(top.alias("top"), F.count("*").alias("total"))
    return (found.select("total", F.inline("top").alias("item", "count")).where(F.col("count") > (share - error) * F.col("total"))
            .select(F.col("item").alias(column), F.col("count").cast("double").alias("estimate")))
