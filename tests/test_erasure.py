"""Erasing a user from all zones of a store."""

from pyspark.sql import functions as F
from daybook.plans.erasure import erase_user, unindexed

DAYS = ["2021-05-01", "2021-05-02", "2021-05-03"]
USER = "usr_k7q2m9x4b1zt"


def test_file_names_are_joined_once_not_once_a_user(spark):
    index = spark.range(5000).select(F.concat(F.lit("file-"), F.col("id") % 3).alias("file"), F.col("id").cast("string").alias("user_id"))
    files = spark.createDataFrame([("file-0",), ("file-2",), ("file-9",)], "file string")
    missing = unindexed(files, index)
    assert [r["file"] for r in missing.collect()] == ["file-9"]
    join = missing._jdf.queryExecution().optimizedPlan()
    assert join.nodeName() == "Join" and join.children().apply(1).nodeName() == "Aggregate"
