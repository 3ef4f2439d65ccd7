"""Compare the variants of app experiments by the users who reach a goal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.payloads import json_path, kind_at

Z_95 = 1.96


def text_at(payload: Column, path: str) -> Column:
    """The JSON string at ``path``; NULL for a missing key or a value of another kind."""
    return F.when(kind_at(payload, path) == "STRING", F.try_variant_get(payload, json_path(path), "string"))


def wilson_interval(hits: Column, total: Column, z: float = Z_95) -> tuple[Column, Column]:
    """Ends of the Wilson score interval of a rate, exactly 0 without hits and 1 without misses."""
    middle = (hits + z * z / 2) / (total + z * z)
    reach = z / (total + z * z) * F.sqrt(hits * (total - hits) / total + z * z / 4)
    return (F.when(hits == 0, 0.0).otherwise(middle - reach), F.when(hits == total, 1.0).otherwise(middle + reach))


def experiment_results(classified: DataFrame, goal: str = "quote_completed") -> DataFrame:
    """Users, switchers and converted users of every variant, with the rate's 95 % interval.

    ``classified`` holds classified app records.  A user belongs to the variant seen first, at
    equal times to the smallest, and converts with a ``goal`` event at that time or later.
    """
    name, variant = text_at(F.col("_payload"), "experiment.name"), text_at(F.col("_payload"), "experiment.variant")
    rows = (classified.where("_reason IS NULL AND USER_ID IS NOT NULL AND _created_at IS NOT NULL")
            .select(F.col("USER_ID").alias("user_id"), F.col("_created_at").alias("at"), name.alias("name"),
                    variant.alias("variant"), (F.col("EVENT_TYPE") == goal).alias("is_goal")))
    exposed = F.col("name").isNotNull() & F.col("variant").isNotNull()
    rows = rows.where(exposed | F.col("is_goal")).select(
        "user_id", F.when(exposed, F.col("name")).alias("experiment"), F.when(exposed, F.col("variant")).alias("variant"), "at", "is_goal")
    # One row per user and experiment, and one for goal events outside any (experiment NULL).
    users = rows.groupBy("user_id", "experiment").agg(
        F.min(F.struct("at", "variant")).alias("first"), (F.min("variant") != F.max("variant")).alias("switched"),
        F.max(F.when(F.col("is_goal"), F.col("at"))).alias("goal_at"))
    reached = F.max("goal_at").over(Window.partitionBy("user_id")) >= F.col("first.at")
    counts = (users.withColumn("converts", F.coalesce(reached, F.lit(False))).where("experiment IS NOT NULL")
              .groupBy("experiment", F.col("first.variant").alias("variant"))
              .agg(F.count("*").alias("users"), F.count_if("switched").alias("switched"), F.count_if("converts").alias("converted")))
    low, high = wilson_interval(F.col("converted").cast("double"), F.col("users").cast("double"))
    return counts.select("experiment", "variant", "users", "switched", "converted",
                         (F.col("converted") / F.col("users")).alias("rate"), low.alias("rate_low"), high.alias("rate_high"))
