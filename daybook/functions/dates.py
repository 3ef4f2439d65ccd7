"""Run-date arithmetic: data day, its UTC window and the raw-zone partition key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def data_day(ds: Column) -> Column:
    """A run handles the day before its run date."""
    return F.date_sub(ds, 1)


def window_start(ds: Column) -> Column:
    return data_day(ds).cast("timestamp_ntz")


def window_end(ds: Column) -> Column:
    return ds.cast("timestamp_ntz")


def dt_key(ds: Column) -> Column:
    return F.concat(F.lit("dt="), F.date_format(data_day(ds), "yyyy-MM-dd"))
