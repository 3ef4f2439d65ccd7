"""Keep event_sequence current while events stream in, in any order.

State is the linked table itself (id, user, time and both links) in two alternating
slots under the checkpoint folder: micro-batch N reads the state left by batch N-1 from
slot (N-1) mod 2 and writes its result to slot N mod 2, so a batch replayed after a
failure reads the same input and rewrites the same output.

For each user a batch touches, only the part of the chain from the batch's earliest new
event onwards is relinked, together with the one existing row just before it (whose
next link changes); rows before that keep their links.  Events arriving in time order
therefore cost only their own size, and an event arriving between two others updates
the links of its neighbours.  Relinking uses the skew-safe chain operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.operators.chains import link_chains
from daybook.streaming.runner import drain


def _order_key() -> Column:
    return F.struct(F.col("created_at").isNull(), F.col("created_at"), F.col("id").isNull(), F.col("id"))


def relink(state: DataFrame, arrivals: DataFrame) -> DataFrame:
    """New state after adding ``arrivals`` (id, user_id, created_at) to ``state``."""
    new = arrivals.where(F.col("user_id").isNotNull()).select("id", "user_id", "created_at")
    low = new.groupBy("user_id").agg(F.min(_order_key()).alias("_low"))
    marked = state.join(low, "user_id", "left")
    untouched = marked.where(F.col("_low").isNull()).drop("_low")
    touched = marked.where(F.col("_low").isNotNull())
    before = touched.where(_order_key() < F.col("_low"))
    after = touched.where(_order_key() >= F.col("_low")).select("id", "user_id", "created_at")
    # The predecessor is the last existing row before the first arrival, with all its
    # exact copies (same id and time); they are relinked together.  Its previous link is
    # that of the first copy: the one whose previous id is not its own.
    last_key = before.groupBy("user_id").agg(F.max(_order_key()).alias("_pk"))
    split = before.join(last_key, "user_id")
    keep = split.where(_order_key() < F.col("_pk"))
    copies = split.where(_order_key() == F.col("_pk"))
    pred = copies.groupBy("user_id").agg(
        F.min_by("event_previous_id", F.col("event_previous_id").eqNullSafe(F.col("id"))).alias("_keep_prev"))
    suffix = after.unionByName(new).unionByName(copies.select("id", "user_id", "created_at"))
    linked = link_chains(suffix).join(pred.select("user_id", "_keep_prev"), "user_id", "left")
    relinked = linked.select(
        "id", "user_id", "created_at",
        F.when(F.col("position") == 1, F.col("_keep_prev")).otherwise(F.col("prev_id")).alias("event_previous_id"),
        F.col("next_id").alias("event_next_id"))
    cols = ["id", "user_id", "created_at", "event_previous_id", "event_next_id"]
    return (untouched.select(*cols).unionByName(keep.select(*cols)).unionByName(relinked))


def sequence_stream(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str,
                    max_files: int | None = None) -> DataFrame:
    """Run the stream over ``source`` and return the current event_sequence."""
    slots = f"{checkpoint.rstrip('/')}/tables/sequence_state"
    state_schema = T.StructType([schema["id"], schema["user_id"], schema["created_at"],
                                 T.StructField("event_previous_id", T.StringType()),
                                 T.StructField("event_next_id", T.StringType()),
                                 T.StructField("batch_id", T.LongType())])

    def read_slot(slot: int) -> DataFrame:
        try:
            return spark.read.schema(state_schema).parquet(f"{slots}/slot={slot}")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return spark.createDataFrame([], state_schema)
            raise

    def apply(batch: DataFrame, batch_id: int) -> None:
        prior = read_slot((batch_id - 1) % 2).where(F.col("batch_id") == batch_id - 1).drop("batch_id") \
            if batch_id > 0 else spark.createDataFrame([], state_schema).drop("batch_id")
        new_state = relink(prior, batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
        # Reads one slot and writes the other, so no read of the written path is pending.
        new_state.write.mode("overwrite").parquet(f"{slots}/slot={batch_id % 2}")

    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    drain(reader.parquet(source).select("id", "user_id", "created_at"), checkpoint, apply)
    latest = read_slot(0).unionByName(read_slot(1))
    top = latest.agg(F.max("batch_id")).first()[0]
    return (latest.where(F.col("batch_id") == top)
            .select(F.col("id").alias("event_id"), "user_id", "event_previous_id", "event_next_id"))
