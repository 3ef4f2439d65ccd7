"""Recover chain heads and positions from stored previous-links alone (list ranking).

Pointer jumping: every row keeps a ``jump`` target and the number of steps to it.  Each
round joins pending rows with the current state of their target, doubling the distance
covered, so a chain of n rows is ranked in about log2(n) rounds of distributed joins on
the unique event id, however long a single user's chain is.  The state is written to the
shared folder and read back every round, so plans start from real file sizes and a lost
executor recomputes only the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.session import new_work_dir


def rank_chains(links: DataFrame) -> DataFrame:
    """(event_id, user_id, head_id, position, chain_length) from unique-id links.

    Raises ValueError when links run in a circle, which has no head.
    """
    spark, work = links.sparkSession, new_work_dir(links.sparkSession, "chains")

    def stored(df: DataFrame, step: int) -> DataFrame:
        df.write.parquet(f"{work}/{step}")
        return spark.read.schema(df.schema).parquet(f"{work}/{step}")

    state = stored(links.select(
        "event_id", "user_id",
        F.coalesce("event_previous_id", "event_id").alias("jump"),
        F.when(F.col("event_previous_id").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        F.col("event_previous_id").isNull().alias("done"),
    ), 0)
    step, pending = 0, None
    while left := state.where(~F.col("done")).count():
        if left == pending:
            raise ValueError(f"{left} events link in a circle")
        step, pending = step + 1, left
        target = state.select(F.col("event_id").alias("jump"), F.col("jump").alias("_jump"),
                              F.col("dist").alias("_dist"), F.col("done").alias("_done"))
        stepped = (state.where(~F.col("done")).join(target, "jump", "left")
                   .select("event_id", "user_id",
                           F.coalesce("_jump", "jump").alias("jump"),
                           (F.col("dist") + F.coalesce("_dist", F.lit(0))).alias("dist"),
                           F.coalesce("_done", F.lit(True)).alias("done")))
        state = stored(state.where("done").unionByName(stepped), step)
    sizes = state.groupBy("jump").agg(F.count(F.lit(1)).alias("chain_length"))
    return state.join(sizes, "jump", "inner").select(
        "event_id", "user_id", F.col("jump").alias("head_id"),
        (F.col("dist") + 1).alias("position"), F.col("chain_length").cast("long"))
