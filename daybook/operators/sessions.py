"""Sessions of a user's chain: runs of events with no gap above a threshold.

A row starts a session when it is the first of its user's chain or when it follows the
previous row by more than ``gap_seconds`` (rows without a time continue the current
session).  Sessions are found without a per-user running window: the start rows are
themselves linked with the skew-safe chain operator, so each start learns the position
and previous-row time of the next start, which bound its session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.analytics import seconds_between
from daybook.operators.chains import link_chains


def user_sessions(event: DataFrame, gap_seconds: float = 1800.0, carry: Sequence[str] = ()) -> DataFrame:
    """One row per session: user, index, first event, start/end time, rows, duration, and
    ``start_<column>`` of the first event for every column in ``carry``."""
    rows = link_chains(event.select("id", "user_id", "created_at", *carry), carry)
    gap = seconds_between(F.col("prev_created_at"), F.col("created_at"))
    starts = rows.where((F.col("position") == 1) | (gap > gap_seconds))
    last_seen = rows.groupBy("user_id").agg(F.max("created_at").alias("_last_at"))
    marks = starts.select("id", "user_id", "created_at", *carry,
                          F.col("position").alias("start_pos"), F.col("chain_length").alias("user_rows"),
                          F.col("prev_created_at").alias("before_at"))
    linked = link_chains(marks, [*carry, "start_pos", "user_rows", "before_at"])
    sessions = linked.join(last_seen, "user_id", "left").select(
        "user_id",
        F.col("position").alias("session_index"),
        F.col("id").alias("first_event_id"),
        F.col("created_at").alias("start_at"),
        F.coalesce(F.col("next_before_at"), F.col("_last_at")).alias("end_at"),
        (F.coalesce(F.col("next_start_pos"), F.col("user_rows") + 1) - F.col("start_pos")).alias("n_events"),
        *[F.col(c).alias(f"start_{c}") for c in carry],
    )
    return sessions.withColumn("duration_seconds", seconds_between(F.col("start_at"), F.col("end_at")))
