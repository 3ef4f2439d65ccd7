"""Edits of the event table as DataFrame transforms.

These functions compute table contents; ``daybook.plans.store`` writes them so that only
the affected ``event_date`` partitions are replaced.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.schema import EVENT_NAMES, MAX_STRING_LENGTH, STRING_EVENT_COLUMNS, TABLE_NAMES


def as_date(day: str | _dt.date) -> Column:
    return F.lit(str(day)).cast("date")


def day_bounds(day: str | _dt.date | Column) -> tuple[Column, Column]:
    """Half-open UTC window [day 00:00, day+1 00:00) as timestamp_ntz values."""
    d = day if isinstance(day, Column) else as_date(day)
    start = d.cast("timestamp_ntz")
    return start, F.timestamp_add("DAY", F.lit(1), start)


def longest_string(cols: list[str] = STRING_EVENT_COLUMNS) -> Column:
    """Length in characters of the longest string among ``cols`` (0 if all NULL)."""
    return F.coalesce(F.greatest(*[F.length(c) for c in cols]), F.lit(0))


def admission_reason(day: str | _dt.date | Column) -> Column:
    """Why an increment row cannot be loaded into ``day``: NULL when it can.

    ``day`` may be a column (e.g. ``dt``) when several days are admitted at once.
    """
    start, end = day_bounds(day)
    in_day = (F.col("created_at") >= start) & (F.col("created_at") < end)
    return (F.when(F.col("id").isNull(), F.lit("null_id"))
            .when(longest_string() > MAX_STRING_LENGTH, F.lit("too_long"))
            .when(~F.coalesce(in_day, F.lit(False)), F.lit("out_of_day")))


def admit_increment(increment: DataFrame, day: str | _dt.date | Column,
                    keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(loadable rows, rejected rows with ``reason``) of an increment."""
    flagged = increment.withColumn("reason", admission_reason(day))
    accepted = flagged.where(F.col("reason").isNull()).select(*EVENT_NAMES, *keep)
    rejected = flagged.where(F.col("reason").isNotNull()).select(*EVENT_NAMES, *keep, "reason")
    return accepted, rejected


def stamp(rows: DataFrame, load_time: Column, event_date: Column | None = None) -> DataFrame:
    """The 24 stored columns: the event columns, the load time and the partition date."""
    event_date = event_date if event_date is not None else F.to_date("created_at")
    return rows.select(*EVENT_NAMES, load_time.alias("insert_dtime"), event_date.alias("event_date"))


def replace_day(event: DataFrame, loadable: DataFrame, day: str | _dt.date, load_time: Column) -> DataFrame:
    """The whole event table after replacing ``day`` with ``loadable`` rows."""
    keep = event.where(F.col("event_date").isNull() | (F.col("event_date") != as_date(day)))
    return keep.select(*TABLE_NAMES).unionByName(stamp(loadable, load_time, as_date(day)))


def append_increment(event: DataFrame, increment: DataFrame, load_time: Column) -> DataFrame:
    """The event table with the increment appended as is: no deletion, no dedup."""
    return event.select(*TABLE_NAMES).unionByName(stamp(increment, load_time))


def date_in_range(start: str, end: str) -> Column:
    """The UTC calendar day of ``created_at`` lies in [start, end]; NULL never matches."""
    return F.coalesce(F.to_date("created_at").between(as_date(start), as_date(end)), F.lit(False))


def delete_date_range(event: DataFrame, start: str, end: str) -> DataFrame:
    return event.where(~date_in_range(start, end))


def latest_per_id(rows: DataFrame, order: list[str]) -> DataFrame:
    """One row per id, the one with the greatest ``order`` key (NULLs lowest).

    A grouped ``max_by`` combines map-side, so an id repeated on very many rows is
    reduced before the shuffle instead of landing whole in one task.
    """
    cols = [c for c in rows.columns if c != "id"]
    best = rows.groupBy("id").agg(
        F.max_by(F.struct(*cols), F.struct(*[F.col(c) for c in order])).alias("_row"))
    return best.select("id", *[F.col("_row").getField(c).alias(c) for c in cols]).select(*rows.columns)


def dedup_event_history(event: DataFrame) -> DataFrame:
    """One row per id: latest insert_dtime, then latest created_at."""
    return latest_per_id(event.select(*TABLE_NAMES), ["insert_dtime", "created_at"])


def upsert_increment(event: DataFrame, loadable: DataFrame, load_time: Column) -> DataFrame:
    """The event table after merging ``loadable`` by id (latest created_at per id wins)."""
    winners = latest_per_id(loadable.select(*EVENT_NAMES), ["created_at"])
    kept = event.select(*TABLE_NAMES).join(winners.select("id"), "id", "left_anti")
    return kept.unionByName(stamp(winners, load_time))


def semi_join_increment(target: DataFrame, increment: DataFrame) -> DataFrame:
    """Target ids that occur in the increment; target repeats kept, NULL never matches."""
    inc_ids = increment.select("id").where(F.col("id").isNotNull())
    return target.select("id").join(inc_ids, "id", "left_semi")


def replace_day_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per id on either side of a day replacement: added, removed, same or changed.

    Equal rows are counted per side, so ``same`` means that both sides hold exactly the same
    rows equally often, however many an id has.
    """
    def side(df: DataFrame, in_old: int) -> DataFrame:
        return df.select(*EVENT_NAMES, F.lit(in_old).cast("long").alias("_old"), F.lit(1 - in_old).cast("long").alias("_new"))

    rows = (side(old, 1).unionByName(side(new, 0)).groupBy(*EVENT_NAMES)
            .agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new")))
    per_id = rows.groupBy("id").agg(F.sum("_old").alias("old_rows"), F.sum("_new").alias("new_rows"),
                                    F.max(F.col("_old") != F.col("_new")).alias("_differs"))
    status = (F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed")
              .when(F.col("_differs"), "changed").otherwise("same"))
    return per_id.select("id", status.alias("status"), "old_rows", "new_rows")
