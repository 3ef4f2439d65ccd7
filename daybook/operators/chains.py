"""Per-user event chains: previous and next event, position and chain length.

A user's chain is their rows ordered by ``created_at`` ascending (NULL last), then ``id``.
The plain plan, one window partitioned by ``user_id``, sends each user to one task; a
monitoring account holding a third of all rows would then land in a single task.  This
operator is skew-safe instead:

1. Range-partition the rows on the chain order ``(user_id, created_at, id, ...)``.  Range
   bounds come from a sample of the composite key, so a hot user is cut into several
   contiguous segments while small users stay whole.
2. Link rows inside each (user, segment) with ``lag``/``lead``; every window group is at
   most one range partition.
3. Summarise each (user, segment) by its row count and its first and last row (a partial
   aggregate, tiny), order those summaries per user, and stitch the ends: the first row
   of a segment gets the last row of the user's previous segment, and so on.

Ties in (created_at, id) are broken by the carried columns, so every step sees the same
total order and the links form one permutation per user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(carry: Sequence[str]) -> list[Column]:
    return ([F.col("created_at").asc_nulls_last(), F.col("id").asc_nulls_last()]
            + [F.col(c).asc_nulls_last() for c in carry])


def _order_key(carry: Sequence[str]) -> Column:
    """A struct whose natural ordering equals the chain order (NULLs last)."""
    parts = []
    for c in ["created_at", "id", *carry]:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def link_chains(events: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Rows with non-NULL ``user_id`` (columns id, user_id, created_at and ``carry``),
    plus chain links.

    Adds ``position`` (1-based), ``chain_length``, and for ``id``, ``created_at`` and every
    carried column ``c``: ``prev_c`` and ``next_c`` (the neighbouring rows' values, NULL at
    the ends).
    """
    carry = [c for c in carry if c not in ("id", "created_at", "user_id")]
    linked_cols = ["id", "created_at", *carry]
    # Exactly these columns, so both branches below need the same range shuffle output
    # (and adaptive execution reuses it rather than sampling bounds twice).
    rows = events.where(F.col("user_id").isNotNull()).select("id", "user_id", "created_at", *carry)
    segmented = (rows.repartitionByRange(F.col("user_id").asc(), *_order(carry))
                 .withColumn("_seg", F.spark_partition_id()))
    conf = segmented.sparkSession.conf
    if (conf.get("spark.sql.exchange.reuse", "true") != "true"
            or conf.get("spark.sql.adaptive.enabled", "true") != "true"):
        # Both branches below must see one range shuffle: adaptive execution reuses the
        # shuffle stage, but the static planner would sample range bounds twice, so the
        # segments are pinned in the shared folder first.
        from daybook.session import shared_dir
        shared_dir(segmented.sparkSession)
        segmented = segmented.checkpoint()

    w = Window.partitionBy("user_id", "_seg").orderBy(*_order(carry))
    payload = F.struct(*[F.col(c) for c in linked_cols])
    local = segmented.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        F.lag(payload).over(w).alias("_prev"),
        F.lead(payload).over(w).alias("_next"),
    )

    key = _order_key(carry)
    ends = segmented.groupBy("user_id", "_seg").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.min_by(payload, key).alias("_first"),
        F.max_by(payload, key).alias("_last"),
    )
    wu = Window.partitionBy("user_id").orderBy("_seg")
    stitched = ends.select(
        "user_id", "_seg", "_cnt",
        F.lag("_last").over(wu).alias("_seg_prev"),
        F.lead("_first").over(wu).alias("_seg_next"),
        F.coalesce(F.sum("_cnt").over(wu.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy("user_id")).alias("chain_length"),
    )

    joined = local.join(stitched, ["user_id", "_seg"], "inner")
    prev = F.when(F.col("_rn") == 1, F.col("_seg_prev")).otherwise(F.col("_prev"))
    nxt = F.when(F.col("_rn") == F.col("_cnt"), F.col("_seg_next")).otherwise(F.col("_next"))
    out_cols = [c for c in rows.columns]
    out_cols += [(F.col("_offset") + F.col("_rn")).cast("long").alias("position"),
                 F.col("chain_length").cast("long").alias("chain_length")]
    out_cols += [prev.getField(c).alias(f"prev_{c}") for c in linked_cols]
    out_cols += [nxt.getField(c).alias(f"next_{c}") for c in linked_cols]
    return joined.select(*out_cols)


def event_sequence(events: DataFrame) -> DataFrame:
    """Each identified event with its user's previous and next event id."""
    linked = link_chains(events.select("id", "user_id", "created_at"))
    return linked.select(
        F.col("id").alias("event_id"), "user_id",
        F.col("prev_id").alias("event_previous_id"),
        F.col("next_id").alias("event_next_id"),
    )


def lag_previous_event(events: DataFrame) -> DataFrame:
    return event_sequence(events).select("event_id", "user_id", "event_previous_id")


def lead_next_event(events: DataFrame) -> DataFrame:
    return event_sequence(events).select("event_id", "user_id", "event_next_id")


def event_position(events: DataFrame) -> DataFrame:
    """Each identified event's 1-based place in its user's chain and the chain length."""
    linked = link_chains(events.select("id", "user_id", "created_at"))
    return linked.select(F.col("id").alias("event_id"), "user_id", "position", "chain_length")
