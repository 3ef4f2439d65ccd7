"""Physical-plan properties that matter at scale."""

import datetime as dt

from daybook.operators.chains import event_sequence
from daybook.operators.transform import process_records
from daybook.plans import jobs
from daybook.schema import FEED_SPECS
from daybook.sources.fetches import landed_records
from daybook.sources.tables import RECORD_TABLES


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sequence_scan_is_pruned_and_filtered(spark, data_dir):
    p = plan(event_sequence(jobs.event_history(spark, f"{data_dir}/sf0.01")))
    assert "ReadSchema: struct<id:string,created_at:timestamp_ntz,user_id:string>" in p
    assert "IsNotNull(user_id)" in p
    assert "rangepartitioning" in p


def test_transform_stays_in_the_jvm(spark, data_dir):
    events, bad = process_records(landed_records(spark, f"{data_dir}/sf0.01"))
    for df in (events, bad):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_a_day_s_increment_is_parsed_once(spark, tmp_path):
    root = str(tmp_path)
    feeds = [(s.feed, s.tag, s.payload_field, s.prefix, None) for s in FEED_SPECS.values()]
    pages = [(f"{feed}{day}", "main", feed, dt.date(2021, 5, day), day, 0, None, None, dt.datetime(2021, 5, day + 1))
             for feed in FEED_SPECS for day in (1, 2)]
    tables = {
        "feeds": (feeds, "feed string, tag string, payload_field string, prefix string, allowlist array<string>"),
        "feed_responses": (pages, "response_id string, workspace string, feed string, dt date, run_id int, page int, "
                                  "offset string, error string, fetched_at timestamp_ntz")}
    for feed, table in RECORD_TABLES.items():
        records = [(f"r{day}{i}", f"{feed}{day}", None, f"{feed}-{day}-{i}", payload)
                   for day in (1, 2) for i, payload in enumerate(("{}", "{}", None, "not JSON"))]
        tables[table] = records, f"record_id string, response_id string, record_created string, ID string, {FEED_SPECS[feed].payload_field} string"
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")

    increment = jobs.increment_of(spark, root, "2021-05-02")
    assert "parse_json" not in plan(increment) and "_records.parquet" not in plan(increment)
    assert sorted(r["id"] for r in increment.collect()) == sorted(f"{feed}-2-{i}" for feed in FEED_SPECS for i in range(3))


def test_daily_reports_read_few_columns(spark, data_dir):
    from daybook.operators.analytics import daily_active_users
    p = plan(daily_active_users(jobs.event_history(spark, f"{data_dir}/sf0.01")))
    assert "ReadSchema: struct<user_id:string,event_source:string,event_date:date>" in p


def test_chain_segments_come_from_one_range_shuffle(spark, data_dir):
    df = event_sequence(jobs.event_history(spark, f"{data_dir}/sf0.01"))
    df.collect()
    executed = df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in executed
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        static = event_sequence(jobs.event_history(spark, f"{data_dir}/sf0.01"))
        p = static._jdf.queryExecution().executedPlan().toString()
        # the segments were materialized once, so the final plan samples no range bounds
        assert p.count("Exchange rangepartitioning") == 0
        from daybook.sql import oracles
        from tests.compare import compare, duck
        assert compare(static, duck(f"{data_dir}/sf0.01"), oracles.EVENT_SEQUENCE) == ""
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
