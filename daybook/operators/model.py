"""Predict a user's next event type from the current event (a back-off Markov model).

Training counts next types per context on the cluster: first per (previous kind, current
kind), then per current kind, then overall.  Prediction uses the most specific context
seen at least ``min_support`` times in training and backs off otherwise; the overall
most frequent label is the last resort, so accuracy is never planned below that
baseline.  Features use only the current row and the user's earlier row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.chains import link_chains
from daybook.session import new_work_dir


def labelled_pairs(event: DataFrame) -> DataFrame:
    """Chain pairs with both rows timed and typed: context columns and the label."""
    links = link_chains(event.select("id", "user_id", "created_at", "event_source", "event_type", "event_date"),
                        ["event_source", "event_type", "event_date"])
    return links.where(
        (F.col("position") < F.col("chain_length")) & F.col("created_at").isNotNull()
        & F.col("next_created_at").isNotNull() & F.col("event_type").isNotNull()
        & F.col("next_event_type").isNotNull()
    ).select(F.col("id").alias("event_id"), "user_id", "event_date",
             F.concat_ws("/", "event_source", "event_type").alias("cur"),
             F.concat_ws("/", "prev_event_source", "prev_event_type").alias("prev"),
             F.col("next_event_type").alias("label"))


def _best(counts: DataFrame, keys: list[str], min_support: int, name: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("n").desc(), F.col("label").asc())
    tot = F.sum("n").over(Window.partitionBy(*keys))
    return (counts.select(*keys, "label", "n", tot.alias("_tot"), F.row_number().over(w).alias("_r"))
            .where((F.col("_r") == 1) & (F.col("_tot") >= min_support))
            .select(*keys, F.col("label").alias(name)))


def fit_and_predict(train: DataFrame, test: DataFrame, min_support: int = 5) -> DataFrame:
    """Predictions for ``test`` pairs from counts over ``train`` pairs.

    The pairs are counted once.  The counts and the two lookup tables made from them are stored,
    so that Spark knows their sizes and broadcasts them while they are small.
    """
    spark = train.sparkSession
    work = new_work_dir(spark, "next-type")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{work}/{name}")
        return spark.read.schema(table.schema).parquet(f"{work}/{name}")

    pairs = stored(train.groupBy("prev", "cur", "label").agg(F.count(F.lit(1)).alias("n")), "counts")
    m2 = stored(_best(pairs, ["prev", "cur"], min_support, "_p2"), "by-two")
    m1 = stored(_best(pairs.groupBy("cur", "label").agg(F.sum("n").alias("n")), ["cur"], 1, "_p1"), "by-one")
    most = pairs.groupBy("label").agg(F.sum("n").alias("n")).orderBy(F.col("n").desc(), F.col("label").asc()).first()
    scored = test.join(m2, ["prev", "cur"], "left").join(m1, ["cur"], "left")
    return scored.select("event_id", "user_id",
                         F.coalesce("_p2", "_p1", F.lit(most["label"] if most else None)).alias("predicted_type"), "label")


def next_event_type_model(event: DataFrame, split_day: str, min_support: int = 5) -> DataFrame:
    """Train on pairs whose first row is before ``split_day``, predict those on or after."""
    pairs = labelled_pairs(event)
    cut = F.lit(split_day).cast("date")
    train = pairs.where(F.col("event_date") < cut)
    test = pairs.where(F.col("event_date") >= cut)
    return fit_and_predict(train, test, min_support)
