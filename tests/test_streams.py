"""Streams resume from their checkpoint and end in the batch result."""

from pyspark.sql import functions as F
from daybook.session import new_work_dir
from daybook.sources.fetches import defining_fetches, fetch_summary, read_responses


def test_repeated_ids_are_dropped_across_restarts(spark):
    from daybook.streaming.dedup import dedup_stream
    work = new_work_dir(spark, "dedup")
    batches = [[("a", "late", "2021-05-01 02:00:00"), ("a", "first", "2021-05-01 01:00:00"), ("b", "only", "2021-05-01 01:00:00")],
               [("a", "again", "2021-05-02 01:00:00"), ("c", "new", "2021-05-02 01:00:00")], [("c", "again", "2021-05-03 01:00:00")]]
    for rows in batches:
        table = spark.createDataFrame(rows, "id string, note string, t string")
        arrived = table.select("id", "note", F.col("t").cast("timestamp_ntz").alias("insert_dtime"))
        arrived.write.mode("append").parquet(f"{work}/source")
        got = dedup_stream(spark, f"{work}/source", arrived.schema, f"{work}/ckpt", f"{work}/out", ["id", "note", "insert_dtime"], max_files=None)
    assert sorted((r["id"], r["note"]) for r in got.collect()) == [("a", "first"), ("b", "only"), ("c", "new")]


def test_single_rows_are_not_sorted():
    import pandas as pd
    from daybook.streaming.dedup import earliest
    rows = pd.DataFrame({"id": ["a", "a", "a"], "t": pd.to_datetime([None, "2021-05-02", "2021-05-01"])})
    single = rows.head(1)
    assert earliest(single, "t") is single
    assert earliest(rows, "t").index.tolist() == [2]


def test_defining_fetch_is_latest_good(spark, data_dir):
    responses = read_responses(spark, f"{data_dir}/sf0.01")
    summary = fetch_summary(responses)
    chosen = defining_fetches(summary).join(summary, ["workspace", "feed", "dt", "run_id"])
    assert chosen.where(~F.col("good")).count() == 0
    later_good = (chosen.alias("c").join(summary.where("good").alias("s"), ["workspace", "feed", "dt"])
                  .where(F.col("s.first_page_fetched_at") > F.col("c.first_page_fetched_at")))
    assert later_good.count() == 0
